"""Exact nearest vectors by inner product, with bounds from segment statistics.

The inner product of two vectors follows from their lengths and their distance, so a lower bound on
the distance is an upper bound on the product. Cut both vectors into segments: within a segment of n
components, the squared distance is at least n times the squared difference of the means plus n times
that of the standard deviations. Few long segments give a coarse bound for little work, more and
shorter ones a finer bound for the candidates that are left. Only what survives all levels is
multiplied out, in whole numbers.

Vectors with very large components could exceed 64-bit sums. Their products are bounded in floating
point, and what may be among the best is multiplied out in Python's integers.
"""

from __future__ import annotations

import heapq
import math
import operator
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.llm.tables import read, written

LEVELS = (2, 8)
QUERY_CELLS = 4_000_000
# Components below this, after scaling, are multiplied in 64 bits.
_WIDE = 2.0**24
_ROWS = 4096


def statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """For each segment its mean and standard deviation, both times the root of its length: the
    product of two such rows is at least the inner product of their vectors."""
    parts = np.array_split(vectors.astype(np.float64), min(segments, max(1, vectors.shape[1])), axis=1)
    return np.concatenate([f(part, axis=1, keepdims=True) * np.sqrt(part.shape[1]) for part in parts if part.shape[1] for f in (np.mean, np.std)] or [np.zeros((len(vectors), 1))], axis=1)


class _Queries:
    """A block of queries of one length with the best scores found so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.levels = [statistics(vectors, segments) for segments in LEVELS]
        self.best = np.zeros((0, 3), np.int64)
        self.least = np.full(len(ids), -np.inf)

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in candidates, keeping for each query those that may be among its k best."""
        rows, columns = np.arange(len(self.ids)).repeat(len(ids)), np.tile(np.arange(len(ids)), len(self.ids))
        if np.isfinite(self.least).any():
            for level, (segments, own) in enumerate(zip(LEVELS, self.levels)):
                theirs = statistics(vectors, segments)
                # Rounding follows the vectors' lengths, also where their product is near zero.
                slack = 1e-6 + 1e-14 * np.linalg.norm(own, axis=1).max() * np.linalg.norm(theirs, axis=1).max(initial=0)
                if level == 0:
                    most = own @ theirs.T
                    rows, columns = np.nonzero(most + 1e-9 * np.abs(most) + slack >= self.least[:, None])
                else:
                    kept = [np.zeros(0, np.int64)]
                    for i in range(0, len(rows), 1 << 18):
                        r, c = rows[i : i + (1 << 18)], columns[i : i + (1 << 18)]
                        most = np.einsum("ij,ij->i", own[r], theirs[c])
                        kept.append(i + np.flatnonzero(most + 1e-9 * np.abs(most) + slack >= self.least[r]))
                    kept = np.concatenate(kept)
                    rows, columns = rows[kept], columns[kept]
        other = self.ids[rows] != ids[columns]
        rows, columns = rows[other], columns[other]
        scores = np.concatenate([np.zeros(0, np.int64)] + [np.einsum("ij,ij->i", self.vectors[rows[i : i + (1 << 18)]], vectors[columns[i : i + (1 << 18)]]) for i in range(0, len(rows), 1 << 18)])
        found = np.concatenate([self.best, np.stack([rows, ids[columns], scores], axis=1)])
        found = found[np.lexsort((found[:, 1], -found[:, 2], found[:, 0]))]
        first = np.searchsorted(found[:, 0], found[:, 0])
        place = np.arange(len(found)) - first
        self.best = found[place < self.k]
        full = found[place == self.k - 1]
        self.least[full[:, 0]] = full[:, 2]


class _WideQueries:
    """A block of queries of one length, for pairs in which either vector has large components."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, scale: int) -> None:
        self.ids, self.vectors, self.k, self.scale = ids, vectors, k, scale
        self.best: list[list[tuple[int, int]]] = [[] for _ in ids]  # (-score, vec_id)

    def _whole(self, vector: np.ndarray) -> list[int]:
        return [int(x) * self.scale if abs(x) >= 2**53 else math.floor(x * self.scale) for x in vector.tolist()]

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        with np.errstate(over="ignore", invalid="ignore"):
            own, theirs = np.floor(self.vectors * self.scale), np.floor(vectors * self.scale)
            most = own @ theirs.T
            slack = 1e-15 * (own.shape[1] + 8) * np.linalg.norm(own, axis=1)[:, None] * np.linalg.norm(theirs, axis=1)
            low, high = most - slack, most + slack
        whole: dict[int, list[int]] = {}
        for i, query in enumerate(self.ids):
            other = np.flatnonzero(ids != query)
            if len(other) > self.k:
                # Sums that overflowed are not numbers: they give no bound and are never left out.
                least = np.partition(np.nan_to_num(low[i, other], nan=-np.inf, posinf=np.inf, neginf=-np.inf), len(other) - self.k)[len(other) - self.k]
                other = other[~(high[i, other] < least)]
            mine = self._whole(self.vectors[i])
            for j in other.tolist():
                if j not in whole:
                    whole[j] = self._whole(vectors[j])
                self.best[i].append((-sum(map(operator.mul, mine, whole[j])), int(ids[j])))
            self.best[i] = heapq.nsmallest(self.k, self.best[i])


def _ranked(score: int) -> tuple[int | None, int, bytes | None]:
    """(score, reach, rest): a score beyond 64 bits is NULL and ordered by its signed length in bits,
    then by its digits."""
    if -(2**63) <= score < 2**63:
        return score, 0, None
    bits = abs(score).bit_length()
    digits = abs(score) if score > 0 else (1 << bits) - 1 - abs(score)
    return None, bits if score > 0 else -bits, digits.to_bytes(bits // 8 + 1, "big")


def _matrices(ids: np.ndarray, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, matrix) for each vector length in a batch."""
    lengths = np.array([len(v) for v in vectors], np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield ids[at], values[starts[at][:, None] + np.arange(length)[None, :]]


def _large(vectors: np.ndarray, scale: int) -> np.ndarray:
    return (np.abs(vectors) >= _WIDE / scale).any(axis=1)


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` greatest inner products of each query with all other rows.

    ``vectors`` has ``vec_id`` and ``embedding``, whose components x become floor(``scale`` * x).
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores go to the smaller
    ``vec_id``, and fewer rows than ``k`` are all returned. Rows that are NULL or hold NULL or
    non-finite components take no part, and vectors of different length are not compared. A score
    that doesn't fit 64 bits is ranked exactly and returned as NULL.

    Queries are sent to the executors in blocks of a fixed number of components; each block is one
    pass over the vectors, in which every task keeps k rows for each query. Its results are written before the
    next block is sent, so no more than one is in memory.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound).select("vec_id", numbers.alias("v"), is_query.alias("asks"))
    asking = usable.where("asks").select("vec_id", "v")
    cells = asking.agg(F.sum(F.size("v"))).first()[0] or 0
    blocks = -(-cells // QUERY_CELLS) or 1

    names = ["query_id", "vec_id", "score", "reach", "rest"]

    def nearest(block: int) -> DataFrame:
        got = asking.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        sent = vectors.sparkSession.sparkContext.broadcast([(i, m) for part in got.to_batches() for i, m in _matrices(part.column(0).to_numpy(), part.column(1))])

        def offered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            queries: dict[int, list[_Queries]] = {}
            # For each length: the queries with large components, and the others.
            wide: dict[int, tuple[list[_WideQueries], list[_WideQueries]]] = {}
            for ids, matrix in sent.value:
                large = _large(matrix, scale)
                small = np.floor(matrix[~large] * scale).astype(np.int64)
                queries.setdefault(matrix.shape[1], []).extend(_Queries(ids[~large][i : i + 512], small[i : i + 512], k) for i in range(0, len(small), 512))
                for those, of in zip((large, ~large), wide.setdefault(matrix.shape[1], ([], []))):
                    of.extend(_WideQueries(ids[those][i : i + 512], matrix[those][i : i + 512], k, scale) for i in range(0, int(those.sum()), 512))
            for batch in batches:
                for ids, matrix in _matrices(batch.column(0).to_numpy(), batch.column(1)):
                    large = _large(matrix, scale)
                    small = np.floor(matrix[~large] * scale).astype(np.int64)
                    for q in queries.get(matrix.shape[1], []):
                        for i in range(0, len(small), _ROWS):
                            q.offer(ids[~large][i : i + _ROWS], small[i : i + _ROWS])
                    of_large, of_small = wide.get(matrix.shape[1], ([], []))
                    for those, asked in ((slice(None), of_large), (large, of_small)):
                        for i in range(0, len(ids[those]) if asked else 0, _ROWS):
                            for w in asked:
                                w.offer(ids[those][i : i + _ROWS], matrix[those][i : i + _ROWS])
            for q in (q for of_length in queries.values() for q in of_length):
                n = len(q.best)
                yield pa.RecordBatch.from_arrays([pa.array(q.ids[q.best[:, 0]]), pa.array(q.best[:, 1]), pa.array(q.best[:, 2]), pa.array(np.zeros(n, np.int32)), pa.nulls(n, pa.binary())], names=names)
            for w in (w for both in wide.values() for of in both for w in of):
                rows = [(int(query), other, *_ranked(-less)) for query, best in zip(w.ids, w.best) for less, other in best]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()))], names=names)

        found = written(usable.select("vec_id", "v").mapInArrow(offered, "query_id long, vec_id long, score long, reach int, rest binary"), "nearest")
        sent.destroy()
        return found

    found = reduce(DataFrame.union, map(nearest, range(blocks)))
    best = Window.partitionBy("query_id").orderBy(F.desc("reach"), F.desc("score"), F.desc("rest"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return top_products(read(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)
