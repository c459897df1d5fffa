"""Words of many texts at once, as 64-bit hashes.

A word's hash is a polynomial in its bytes, computed for whole batches with array operations
instead of a Python string for each word. Upper-case A-Z count as lower case unless asked otherwise.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_PIECE = 1 << 17
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64

_BYTES = np.arange(256)
SPACES = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
# Words between white space, punctuation included.
BETWEEN_SPACES = ~SPACES
# Words of letters and digits; every byte of a non-ASCII character counts as a letter.
LETTERS_DIGITS = (_BYTES >= 128) | np.isin(_BYTES, list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))


@lru_cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        power = np.full(n, base, np.uint64)
        power[0] = 1
        out.append(np.cumprod(power, dtype=np.uint64))
    return out[0], out[1]


@lru_cache
def _byte_values(word_bytes: bytes, exact: bool = False) -> np.ndarray:
    """A random number for each byte; 0 for bytes outside words."""
    values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
    if not exact:
        values[65:91] = values[97:123]
    return np.where(np.frombuffer(word_bytes, bool), values, np.uint64(0))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hash_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = BETWEEN_SPACES, begin: int | None = None, exact: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): the words of text i are ``hashes[bounds[i]:bounds[i + 1]]``. With ``begin``,
    only the first so many bytes of each word count. With ``exact``, upper case differs from lower.

    ``data`` is worked through in short pieces, cut between words, so memory stays
    near eight bytes a word however long a text is.
    """
    values, hashes, places = _byte_values(word_bytes.tobytes(), exact), [], []
    at, end = int(offsets[0]), int(offsets[-1])
    while at < end:
        stop = min(at + _PIECE, end)
        while stop < end and word_bytes[data[stop - 1]] and word_bytes[data[stop]]:
            outside = np.flatnonzero(~word_bytes[data[stop : stop + 4096]])
            stop += int(outside[0]) if len(outside) else len(data[stop : min(stop + 4096, end)])
        stop = min(stop, end)
        piece = data[at:stop]
        inside = word_bytes[piece]
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        edges = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, stop)] - at
        starts[edges] = inside[edges]
        first = np.flatnonzero(starts)
        if len(first):
            power, inverse = _powers(max(_PIECE, 1 << (len(piece) - 1).bit_length()))
            terms = values[piece] * power[: len(piece)]
            if begin:
                near = starts.copy()
                for shift in range(1, begin):
                    near[shift:] |= starts[:-shift]
                terms *= near
            hashes.append(mix(np.add.reduceat(terms, first) * inverse[first]))
            places.append(first + at)
        at = stop
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)
