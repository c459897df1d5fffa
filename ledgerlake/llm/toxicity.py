"""Toxicity scores from a logistic regression trained with FTRL-proximal.

A text's features are its words, each also by its first letters alone so that inflected forms
support one another, its pairs of neighbouring words and its pairs with one word
between them (skip-grams), hashed to a fixed number of coordinates; a feature counts once however
often it occurs. FTRL-proximal ("follow the regularised leader") gives every coordinate its own
learning rate and keeps at exactly zero those without steady evidence, so the learned weights are
few and cheap to send to every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import flat_text, fold, read, slices
from ledgerlake.llm.words import LETTERS_DIGITS, hash_words, mix

COORDINATES = 1 << 20
STEM = 5
# Bytes of text worked on at once: their features take some forty times as much memory.
SLICE = 1 << 20


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(coordinates, text numbers) of all features of the texts, repeats included."""
    words, bounds = hash_words(data, offsets, LETTERS_DIGITS)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    found, of = [words, mix(hash_words(data, offsets, LETTERS_DIGITS, begin=STEM)[0] + np.uint64(1))], [text, text]
    for gap, factor in ((1, 3), (2, 5)):
        together = text[gap:] == text[:-gap]
        found.append(mix(words[:-gap] * np.uint64(factor) + words[gap:])[together])
        of.append(text[gap:][together])
    return (np.concatenate(found) & np.uint64(COORDINATES - 1)).astype(np.int64), np.concatenate(of)


@dataclass(frozen=True)
class Settings:
    """``alpha`` and ``beta`` set the learning rates, ``l1`` how much evidence a coordinate needs to
    get a weight. ``positive_weight`` makes up for labels that are mostly 0. ``max_rows`` bounds
    the labelled documents learned from; their features are held in memory by one task."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 14.0
    l2: float = 1.0
    positive_weight: float = 4.0
    passes: int = 6
    max_rows: int = 20_000


class FollowTheLeader:
    """The learner's state; coordinate 0 is also the constant feature of every text."""

    def __init__(self, settings: Settings) -> None:
        self.s, self.z, self.n = settings, np.zeros(COORDINATES), np.zeros(COORDINATES)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.s.l1, 0.0, (np.sign(z) * self.s.l1 - z) / ((self.s.beta + np.sqrt(n)) / self.s.alpha + self.s.l2))

    def learn(self, at: np.ndarray, label: int) -> None:
        """One step on a text with the distinct coordinates ``at``."""
        w = self.weights(at)
        gradient = (1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label) * (self.s.positive_weight if label else 1)
        rate = (np.sqrt(self.n[at] + gradient**2) - np.sqrt(self.n[at])) / self.s.alpha
        self.z[at] += gradient - rate * w
        self.n[at] += gradient**2


@dataclass(frozen=True)
class Model:
    """The coordinates with a weight, and their weights."""

    at: np.ndarray
    weight: np.ndarray

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of the label for each text."""
        dense = np.zeros(COORDINATES, np.float32)
        dense[self.at] = self.weight
        out = []
        for first, last in slices(offsets, SLICE):
            at, text = features(data, offsets[first : last + 1])
            kept = dense[at] != 0
            pairs = np.unique(text[kept] * COORDINATES + at[kept])
            pairs = pairs[pairs % COORDINATES > 0]
            total = np.bincount(pairs // COORDINATES, dense[pairs % COORDINATES], last - first) + dense[0]
            out.append(1 / (1 + np.exp(-np.clip(total, -35, 35))))
        return np.concatenate(out) if out else np.zeros(0)


def examples(batches: Iterator[pa.RecordBatch]) -> list[tuple[np.ndarray, np.ndarray, list[int]]]:
    """(coordinates, bounds, labels) for each slice of the texts: text i of a slice has the distinct
    ``coordinates[bounds[i]:bounds[i + 1]]``."""
    seen = []
    for batch in batches:
        data, offsets = flat_text(batch.column(0))
        labels = batch.column(1).to_pylist()
        for first, last in slices(offsets, SLICE):
            found = [np.unique(np.append(features(data, offsets[i : i + 2])[0], 0)).astype(np.int32) for i in range(first, last)]
            seen.append((np.concatenate(found), np.cumsum([0, *map(len, found)]), labels[first:last]))
    return seen


def train(labelled: DataFrame, settings: Settings = Settings()) -> Model:
    """Learn from rows (``key``, ``text``, ``label`` 0 or 1), of which at most about ``max_rows``
    are expected. They are learned one after the other, in an order drawn from their keys. Without rows every text scores 0.5."""

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = FollowTheLeader(settings)
        seen = examples(batches)
        for _ in range(settings.passes):
            for coordinates, bounds, labels in seen:
                for i, label in enumerate(labels):
                    learner.learn(coordinates[bounds[i] : bounds[i + 1]], label)
        weights = learner.weights()
        found = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(weights[found])], names=["at", "weight"])

    order = F.xxhash64(F.col("key"), F.lit(17))
    rows = labelled.select("text", "label", order.alias("turn")).repartition(1).sortWithinPartitions("turn", "text").select("text", "label")
    got = rows.mapInArrow(learned, "at long, weight double").toPandas()
    return Model(got["at"].to_numpy(np.int64), got["weight"].to_numpy(np.float64))


def learn_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, settings: Settings = Settings()) -> Model:
    """Train on the documents (``doc_id``, ``text``) that ``labels`` marks in ``toxic``. ``usable``
    narrows the labels by ``doc_id``. Of more than ``max_rows`` labels a share drawn from their ids
    is used, so the rows to look up always fit a broadcast."""
    marked = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("label"))
    if usable is not None:
        marked = marked.where(usable)
    share = settings.max_rows / max(marked.count(), 1)
    if share < 1:
        marked = marked.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) < int(share * 1_000_000))
    marked = marked.groupBy("doc_id").agg(F.max("label").alias("label"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(marked), "doc_id")
    return train(texts.select(F.col("doc_id").alias("key"), "text", "label"), settings)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score``, the probability (0 to 1) that a text is toxic. Whole texts are
    read; an empty or NULL text gets the score of a text without features."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(*flat_text(texts)), pa.float64())

    return docs.withColumn("score", score.asNondeterministic()("text"))


def run_score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four folds out of five;
    ``held_out`` marks the fifth."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 0
    scored = score_toxicity(docs, learn_toxicity(docs, read(spark, base_dir, "labels"), ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
