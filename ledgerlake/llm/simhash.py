"""Near-duplicate documents by SimHash, found with a covering code.

A document's 64-bit fingerprint has a bit set where most of its shingles' hashes have it, so similar
documents differ in few bits. To find all pairs within a few bits without comparing everything,
each fingerprint is copied to fixed anchor points near it, and only fingerprints at the same anchor
are compared.

Two fingerprints within 4 bits differ by at most 2 in one of their halves. The anchors of a half are
the codewords of the Hamming code of length 31: it covers the space with radius 1, that is, every
point has an anchor within one bit. The midpoint of a pair that differs in two bits is one bit from
either, so its anchor is within 1 + 1 bits of both. Each fingerprint is therefore copied to the
anchors within two bits, 16 at most for each half, out of 67 million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.components import components
from ledgerlake.llm.tables import read, written

MOST_BITS = 4
# An anchor with more fingerprints than this is compared in blocks of about this size, two at a time.
BLOCK = 4096
_LOWER = bytes(i + 32 if 65 <= i <= 90 else i for i in range(256))


def fingerprint(text: bytes, words_in_shingle: int = 4, seed: int = 42) -> int:
    """SimHash of one UTF-8 text: upper-case A-Z count as lower case, shingles are runs of words
    between white space, repeats included. Fewer words than that make one shingle; none give 0."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - words_in_shingle + 1)
    last = ends[min(words_in_shingle, len(words)) - 1 :]
    total, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for i in range(0, n, 1 << 16):
        hashes = np.fromiter((digest(joined[a:b], seed) for a, b in zip(starts[i : min(n, i + (1 << 16))].tolist(), last[i : i + (1 << 16)].tolist())), np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(total * 2 > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words_in_shingle: int = 4) -> DataFrame:
    """``doc_id``, of whatever type, and ``fingerprint`` (its 64 bits as a long) of every row; NULL
    text is empty."""

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "").cast(pa.binary())
            found = np.fromiter((fingerprint(text.as_py(), words_in_shingle) for text in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(computed, docs.select("doc_id").schema.add("fingerprint", "long"))


def _near_anchors() -> list[np.ndarray]:
    """For each of the 32 syndromes of a point: what to flip to reach the codewords within 2 bits."""
    flips: list[list[int]] = [[0], *([1 << s - 1] for s in range(1, 32))]
    for i in range(1, 32):
        for j in range(i + 1, 32):
            flips[i ^ j].append(1 << i - 1 | 1 << j - 1)
    return [np.array(f, np.uint64) for f in flips]


def anchors(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row numbers, anchors): the codewords within two bits of each 31-bit point."""
    # Bit i of a point contributes i + 1 to the syndrome, which is 0 for a codeword.
    syndromes = np.zeros(len(points), np.int64)
    for bit in range(31):
        syndromes ^= (points >> np.uint64(bit) & np.uint64(1)).astype(np.int64) * (bit + 1)
    rows, found = [], []
    for syndrome, flips in enumerate(_near_anchors()):
        at = np.flatnonzero(syndromes == syndrome)
        rows.append(np.repeat(at, len(flips)))
        found.append((points[at][:, None] ^ flips[None, :]).ravel())
    return np.concatenate(rows), np.concatenate(found)


def _linked(members: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links that join what is connected among the fingerprints of one anchor, one for each member
    reached. A member that is reached is not compared again, so groups of close copies cost little."""
    found, left = [], members
    while len(left) > 1:
        frontier, left = left[:1], left[1:]
        while len(frontier) and len(left):
            reached = np.zeros(len(left), bool)
            for one in frontier.tolist():
                open_ = np.flatnonzero(~reached)
                near = open_[np.bitwise_count(left[open_] ^ np.uint64(one)) <= bits]
                found += [(one, other) for other in left[near].tolist()]
                reached[near] = True
                if reached.all():
                    break
            frontier, left = left[reached], left[~reached]
    return found


def spread(copies: DataFrame) -> DataFrame:
    """``copies`` (``anchor``, ``fingerprint``) with crowded anchors split up, so that no group grows
    with the number of fingerprints at one anchor.

    Such an anchor's fingerprints are dealt into blocks by hash. Each pair of blocks becomes an anchor
    of its own, numbered above the 32 bits of the others, so any two fingerprints still meet.
    """
    crowded = written(copies.groupBy("anchor").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1"), "crowded_anchors")
    blocks, own = F.col("blocks"), F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: other != own)
    pairs = F.transform(others, lambda other: F.col("anchor") + (F.least(other, own) * blocks + F.greatest(other, own)) * F.lit(2**32))
    at = F.when(blocks.isNull(), F.array("anchor")).otherwise(pairs)
    return copies.join(crowded, "anchor", "left").select(F.explode(at).alias("anchor"), "fingerprint")


def links(prints: DataFrame, bits: int = MOST_BITS) -> DataFrame:
    """Pairs (``a``, ``b``) of the distinct fingerprints in ``prints`` that connect all fingerprints
    within ``bits`` (4 at most) of one another; pairs that others already connect are left out."""
    if not 0 <= bits <= MOST_BITS:
        raise ValueError(f"the anchors cover up to {MOST_BITS} bits")

    def copied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for half in (0, 1):
                rows, near = anchors(found >> np.uint64(32 * half) & np.uint64(2**31 - 1))
                yield pa.RecordBatch.from_arrays([pa.array((near | np.uint64(half << 31)).astype(np.int64)), pa.array(found[rows].view(np.int64))], names=["anchor", "fingerprint"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest_at, rest = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def pairs(at: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
            ends = np.append(starts[1:], len(at))
            out = [pair for a, b in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()) for pair in _linked(found[a:b], bits)]
            table = np.array(out, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(table[:, 0]), pa.array(table[:, 1])], names=["a", "b"])

        for batch in batches:
            at = np.concatenate([rest_at, batch.column(0).to_numpy()])
            found = np.concatenate([rest, batch.column(1).to_numpy().view(np.uint64)])
            if len(at):
                # The last anchor may go on in the next batch.
                cut = np.searchsorted(at, at[-1])
                rest_at, rest = at[cut:], found[cut:]
                if cut:
                    yield pairs(at[:cut], found[:cut])
        if len(rest):
            yield pairs(rest_at, rest)

    copies = prints.select("fingerprint").distinct().mapInArrow(copied, "anchor long, fingerprint long")
    return spread(copies).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compared, "a long, b long")


def near_duplicates(docs: DataFrame, words_in_shingle: int = 4, bits: int = MOST_BITS) -> DataFrame:
    """One row for each document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest ``doc_id`` that links of at most ``bits`` differing bits lead to, its own included.

    Texts without words have fingerprint 0 and are linked like others. Equal fingerprints are
    compared once, whatever the number of documents that share them.
    """
    prints = written(fingerprints(docs, words_in_shingle), "fingerprints")
    groups = components(links(prints, bits))
    members = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    members = members.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    # As tables of their own, both sides can be split where very many fingerprints are in one component.
    first = written(members.groupBy("component").agg(F.min("first").alias("component_id")), "first_documents")
    of = written(members.join(first, "component").select("fingerprint", "component_id"), "fingerprint_components")
    return prints.join(of, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def run_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: shingles of four words, at most four differing bits."""
    return near_duplicates(read(spark, base_dir, "documents"))
