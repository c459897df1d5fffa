"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. Three neighbouring letters are bound to one
vector by multiplying theirs, each first rotated by its place, and a text is the sum (bundle) of
its three-letter vectors. Random vectors of this length are nearly orthogonal, so texts that share
letter sequences point the same way. The bundle of a language's documents is its prototype; a
document gets the language whose prototype has the greatest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import flat_text, fold, read, slices

DIMENSIONS = 512
UNDETERMINED = "und"
_BITS = 6


@lru_cache
def _letter_ids() -> np.ndarray:
    """code point -> 0 for what isn't a letter, a-z their own numbers, other letters one of 37."""
    ids = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000).astype(np.int64)
    other = np.flatnonzero(ids)
    ids[other] = 27 + other * 2654435761 % 2**32 % 37
    ids[97:123] = np.arange(1, 27)
    return ids


class LetterVectors:
    """Vectors of three-letter sequences, bound when a text first has them."""

    def __init__(self) -> None:
        letters = np.random.default_rng(9).choice(np.float32([-1, 1]), (1 << _BITS, DIMENSIONS))
        self.turned = [np.roll(letters, turn, axis=1) for turn in (2, 1, 0)]
        self.row = np.full(1 << 3 * _BITS, -1, np.int32)
        self.bound = np.zeros((0, DIMENSIONS), np.float32)

    def of(self, sequences: np.ndarray) -> np.ndarray:
        new = np.unique(sequences[self.row[sequences] < 0])
        if len(new):
            if len(self.bound) + len(new) > 50_000:
                self.row[:], self.bound = -1, self.bound[:0]
                new = np.unique(sequences)
            first, second, third = (part[new >> shift & (1 << _BITS) - 1] for part, shift in zip(self.turned, (2 * _BITS, _BITS, 0)))
            self.row[new] = len(self.bound) + np.arange(len(new))
            self.bound = np.concatenate([self.bound, first * second * third])
        return self.bound[self.row[sequences]]

    def bundles(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The unit vector of each text; zeros for a text without letters."""
        out = np.zeros((len(offsets) - 1, DIMENSIONS), np.float32)
        for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
            text = f" {data[start:end].tobytes().decode(errors='replace').lower()} "
            ids = _letter_ids()[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
            codes = (ids[:-2] << 2 * _BITS | ids[1:-1] << _BITS | ids[2:])[ids[1:-1] > 0]
            if len(codes):
                sequences, counts = np.unique(codes, return_counts=True)
                vector = counts.astype(np.float32) @ self.of(sequences)
                out[i] = vector / max(np.linalg.norm(vector), 1e-6)
        return out


@lru_cache
def _vectors() -> LetterVectors:
    return LetterVectors()


def learn_prototypes(docs: DataFrame) -> dict[str, np.ndarray]:
    """language -> prototype, from all rows with ``text`` and a known ``lang``. Every document
    counts alike, however long. What returns to the driver is one vector for each language."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            data, offsets = flat_text(batch.column(0))
            langs = np.array(batch.column(1).to_pylist(), object)
            for first, last in slices(offsets):
                vectors = _vectors().bundles(data, offsets[first : last + 1])
                for lang in set(langs[first:last]):
                    sums[lang] = sums.get(lang, 0) + vectors[langs[first:last] == lang].sum(axis=0, dtype=np.float64)
        for lang, vector in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()), pa.array(vector)], names=["lang", "at", "value"])

    known = docs.where("text is not null and lang is not null").select("text", "lang")
    prototypes: dict[str, np.ndarray] = {}
    for lang, at, value in known.mapInArrow(summed, "lang string, at int, value double").groupBy("lang", "at").agg(F.sum("value")).collect():
        prototypes.setdefault(lang, np.zeros(DIMENSIONS))[at] = value
    return {lang: (v / n).astype(np.float32) for lang, v in sorted(prototypes.items()) if (n := np.linalg.norm(v)) > 0}


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` with two more columns: ``lang_pred``, the language with the nearest prototype, and
    ``score``, their cosine (0 if it is negative). A text that is NULL or has no letter is
    ``und`` with score 0, as is every text when no prototype was learned. Equal scores go to the
    first language by name."""
    names = np.array([*prototypes, UNDETERMINED], object)
    matrix = np.stack([*prototypes.values(), np.zeros(DIMENSIONS, np.float32)])

    @F.arrow_udf("lang string, score double")
    def nearest(texts: pa.Array) -> pa.Array:
        data, offsets = flat_text(texts)
        best, scores = [], []
        for first, last in slices(offsets):
            vectors = _vectors().bundles(data, offsets[first : last + 1])
            cosines = vectors @ matrix.T
            pick = np.where(vectors.any(axis=1) & (len(names) > 1), cosines[:, : max(1, len(names) - 1)].argmax(axis=1), len(names) - 1)
            best.append(names[pick])
            scores.append(np.clip(cosines[np.arange(len(pick)), pick], 0, 1))
        found = [pa.array(np.concatenate(best) if best else [], pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())]
        return pa.StructArray.from_arrays(found, ["lang", "score"])

    # Not to be repeated for each use of its result, as Spark does with what it takes for cheap.
    found = docs.select("*", nearest.asNondeterministic()(F.col(text)).alias("_found"))
    return found.select(*(docs[c] for c in docs.columns if c not in ("lang_pred", "score")), F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"))


def learn_from(docs: DataFrame, left_out: int | None = 1) -> dict[str, np.ndarray]:
    """Prototypes from the documents outside one of three folds (None: from all)."""
    return learn_prototypes(docs if left_out is None else docs.where(fold(F.col("doc_id"), 3) != left_out))


def run_identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them; ``held_out``
    marks the others."""
    docs = read(spark, base_dir, "documents")
    found = identify_languages(docs.select("doc_id", "text"), learn_from(docs))
    return found.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "lang_pred", "score")
