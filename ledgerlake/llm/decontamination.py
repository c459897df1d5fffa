"""Find benchmark passages in documents, also when they were edited.

Texts are compared as lower-case words with single spaces, so case and punctuation don't matter. An
item of m bytes that a document holds with at most k edits still shares m - q + 1 - kq of its q-grams
(runs of q bytes) with it, and these lie on diagonals (place in the document minus place in the item)
that differ by k at most. Shared q-grams are therefore counted in overlapping bands of diagonals; only
bands that reach this bound are aligned, within the band, to get the true number of edits.

q is seven, and less where a short item would have no q-gram left after its edits. Short items must also
begin and end with a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import read

Q = 7
MOST_EDITS = 0.1
ITEM_BYTES = 4_000_000
# Pairs of equal q-grams that are looked at together.
_PAIRS = 1 << 20
_TABLE = 1 << 20
_SHIFT = 1 << 32  # keeps diagonals positive


def plain(text: str | None) -> bytes:
    """The words of a text in lower case, with single spaces."""
    return re.sub(r"[\W_]+", " ", (text or "").lower()).strip().encode()


def _grams(data: np.ndarray, q: int = Q) -> np.ndarray:
    # Eight bytes from each place on, as one number each, without those beyond the gram.
    eights = np.ndarray(max(0, len(data) - q + 1), "<u8", data.tobytes() + bytes(8), strides=(1,))
    return eights & np.uint64((1 << 8 * q) - 1)


def _slot(grams: np.ndarray) -> np.ndarray:
    return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)


def edits_within(item: np.ndarray, text: np.ndarray, first: int, width: int) -> int:
    """The fewest edits that turn ``item`` into some part of ``text``, along alignments on the
    ``width`` diagonals from ``first`` on."""
    # Beyond the text stands a byte that no UTF-8 text has: it costs as much as leaving a letter out.
    beyond = np.full(len(item) + width + abs(first), 255, np.uint8)
    text = np.concatenate([beyond, text, beyond])
    at = len(beyond) + first
    row, steps = np.zeros(width, np.int64), np.arange(width)
    for i, letter in enumerate(item.tolist()):
        new = row + (text[at + i : at + i + width] != letter)
        np.minimum(new[:-1], row[1:] + 1, out=new[:-1])
        row = np.minimum.accumulate(new - steps) + steps
    return int(row.min())


def gram_length(size: int, most_edits: float = MOST_EDITS) -> int:
    """The longest q-grams, up to ``Q``, of which an item of ``size`` bytes keeps one whatever its edits. Shorter
    ones are for items with a space added at both ends."""
    parts = int(size * most_edits) + 1
    return Q if size // parts >= Q else min(Q - 1, (size + 2) // parts)


@dataclass
class Items:
    """A block of benchmark items with the places of their q-grams. Items whose q-grams are shorter than ``Q`` have a
    space before and behind them, as words have in a text."""

    ids: list[int]
    texts: list[bytes]
    most_edits: float = MOST_EDITS
    q: int = Q
    grams: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.sizes = np.array([len(t) for t in self.texts], np.int64)
        self.edits = (self.sizes * self.most_edits).astype(np.int64)
        if self.q < Q:
            self.texts = [b" %s " % t for t in self.texts]
        # Each edit spoils q grams, and one at least is left to find.
        self.needed = np.array([len(t) for t in self.texts], np.int64) - self.q + 1 - self.edits * self.q
        parts = [_grams(np.frombuffer(t, np.uint8), self.q) for t in self.texts]
        grams, item = np.concatenate([np.zeros(0, np.uint64), *parts]), np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(p)) for p in parts)])
        order = np.argsort(grams, kind="stable")
        self.item, self.place = item[order], place[order]
        self.grams, self.starts = np.unique(grams[order], return_index=True)
        self.counts = np.diff(np.append(self.starts, len(order)))
        self.table = np.zeros(_TABLE, bool)
        self.table[_slot(self.grams)] = True

    def _shared(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(item, place in it, diagonal) of all pairs of equal q-grams, in parts of bounded size: a text and an
        item that say one thing over and over have very many."""
        for start in range(0, len(data), 1 << 18):
            grams = _grams(data[start : start + (1 << 18) + self.q - 1], self.q)
            at = np.flatnonzero(self.table[_slot(grams)])
            row = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
            known = self.grams[row] == grams[at]
            at, row = at[known], row[known]
            so_far = np.cumsum(self.counts[row])
            parts = [(at, row)] if len(row) else []
            if parts and so_far[-1] > _PAIRS:
                cuts = np.searchsorted(so_far, np.arange(_PAIRS, so_far[-1], _PAIRS))
                parts = zip(np.split(at, cuts), np.split(row, cuts))
            for part_at, part_row in parts:
                n = self.counts[part_row]
                which = np.repeat(self.starts[part_row] - np.cumsum(n) + n, n) + np.arange(n.sum())
                yield self.item[which], self.place[which], np.repeat(part_at + start, n) - self.place[which]

    def found_in(self, text: bytes) -> list[tuple[int, int]]:
        """(item number, edits) of the items that a plain text holds."""
        text = text if self.q == Q else b" %s " % text
        data = np.frombuffer(text, np.uint8)
        total, seen, pairs = np.zeros(len(self.ids), np.int64), [], 0
        for part in self._shared(data):
            total += np.bincount(part[0], minlength=len(total))
            pairs += len(part[0])
            # Usually there are few, which needn't be looked up again.
            seen = [*seen, part] if pairs <= _PAIRS else []
        best = {i: 0 for i in np.flatnonzero(total >= self.needed).tolist() if self.texts[i] in text}
        total[list(best)] = 0
        open_ = total >= self.needed
        if not open_.any():
            return sorted(best.items())
        # Bands are twice as wide as they are apart, so any k + 1 diagonals lie in one of them.
        bands, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for item, _, diagonal in seen if pairs <= _PAIRS else self._shared(data):
            rows = open_[item]
            item, diagonal = item[rows], diagonal[rows]
            band = (diagonal + _SHIFT) // (self.edits[item] + 1)
            codes, n = np.unique(np.concatenate([item << 44 | band, item << 44 | band - 1]), return_counts=True)
            if len(bands):
                codes, back = np.unique(np.concatenate([bands, codes]), return_inverse=True)
                n = np.bincount(back, np.concatenate([counts, n]), len(codes)).astype(np.int64)
            bands, counts = codes, n
        full = counts >= self.needed[bands >> 44]
        for code in bands[full][np.argsort(-counts[full], kind="stable")].tolist():
            i, k = code >> 44, int(self.edits[code >> 44])
            if i in best:
                continue
            first = (code & (1 << 44) - 1) * (k + 1) - _SHIFT
            begin = max(0, first - k)
            part = data[begin : max(begin, first + 3 * k + 2 + len(self.texts[i]))]
            # A gram that the text repeats counts once for each place in the item.
            places = np.zeros(len(self.texts[i]), bool)
            for item, place, diagonal in self._shared(part):
                places[place[(item == i) & (diagonal + begin >= first) & (diagonal + begin < first + 2 * (k + 1))]] = True
            if places.sum() < self.needed[i]:
                continue
            edits = edits_within(np.frombuffer(self.texts[i], np.uint8), part, first - k - begin, 4 * k + 2)
            if edits <= k:
                best[i] = edits
        return sorted(best.items())


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The items (``item_id``, ``text``) in blocks of a few megabytes, one at a time. Items without a letter or
    digit are nowhere."""
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // ITEM_BYTES)
    for block in range(blocks):
        by_q: dict[int, list[tuple[int, bytes]]] = {}
        for item_id, text in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect():
            if words := plain(text):
                by_q.setdefault(gram_length(len(words)), []).append((item_id, words))
        for q, rows in sorted(by_q.items()):
            yield Items(*map(list, zip(*sorted(rows))), q=q)


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item found in it: ``doc_id``, ``item_id``, ``edits``
    (in bytes, at the best matching place) and ``item_length``.

    An item counts as found with edits up to a tenth of its length. Whole texts are searched; NULL and empty ones hold nothing. Each block of items is one
    pass over the documents.
    """
    schema = "doc_id long, item_id long, edits int, item_length int"
    out = docs.sparkSession.createDataFrame([], schema)
    for items in item_blocks(benchmark):
        sent = docs.sparkSession.sparkContext.broadcast(items)

        def searched(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            items = sent.value
            for batch in batches:
                rows = [(doc.as_py(), items.ids[i], edits, int(items.sizes[i])) for doc, text in zip(batch.column(0), batch.column(1)) for i, edits in items.found_in(plain(text.as_py()))]
                columns = list(zip(*rows)) or [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))], names=["doc_id", "item_id", "edits", "item_length"])

        out = out.unionByName(docs.select("doc_id", "text").mapInArrow(searched, schema))
    return out.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"), F.max("item_length").alias("item_length"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``text`` holds a benchmark item, by the same rule."""
    at = docs.columns.index("text")
    for items in item_blocks(benchmark):
        sent = docs.sparkSession.sparkContext.broadcast(items)

        def clean(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not sent.value.found_in(plain(text.as_py())) for text in batch.column(at)], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def run_find_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All benchmark items found in all documents."""
    return find_passages(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
