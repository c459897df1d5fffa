"""Document quality by co-training two classifiers with separate views.

One classifier sees only the text's own statistics, the other only the page's metadata. Both start from
the labelled documents. Over several rounds each labels all unlabelled documents, and those it is
surest of join the other's training set, so each learns from what the other can see. At the end both
are calibrated together on labelled documents kept apart from their training, and every document is
scored from both views.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import flat_text, fold, read, slices, written
from ledgerlake.llm.words import BETWEEN_SPACES, hash_words

STATISTICS = ("length", "distinct", "repeated", "marks", "capitals", "digits", "word_length", "line_length")
BINS = 12
PLACES = 64  # for hashed source and language names


def content(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The statistics of each text: log length in words; shares of distinct words, of words equal to
    the one before, of punctuation, capitals and digits; mean length of words and of lines."""
    byte = np.arange(256)
    letters = (byte >= 128) | (byte >= 65) & (byte <= 90) | (byte >= 97) & (byte <= 122)
    digits = (byte >= 48) & (byte <= 57)
    kinds = (~letters & ~digits & BETWEEN_SPACES, (byte >= 65) & (byte <= 90), digits)
    out = []
    for first, last in slices(offsets):
        at = offsets[first : last + 1]
        words, bounds = hash_words(data, at)
        n, size = np.diff(bounds), np.diff(at)
        text = np.repeat(np.arange(last - first), n)
        order = np.lexsort((words, text))
        new = np.concatenate([[True], (words[order][1:] != words[order][:-1]) | (text[order][1:] != text[order][:-1])])[: len(words)]
        again = np.concatenate([[False], (words[1:] == words[:-1]) & (text[1:] == text[:-1])])[: len(words)]
        piece = data[at[0] : at[-1]]
        some = np.maximum(size, 1)

        def share(kind: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(kind[piece], dtype=np.int64)])
            return (sums[at[1:] - at[0]] - sums[at[:-1] - at[0]]) / some

        lines = share(byte == 10) * some + 1
        words_in = np.maximum(n, 1)
        out.append(np.stack([np.log1p(n), np.bincount(text[order], new, last - first) / words_in, np.bincount(text, again, last - first) / words_in, *map(share, kinds), size / words_in, np.log1p(size / lines)], axis=1))
    return np.concatenate(out) if out else np.zeros((0, len(STATISTICS)))


def metadata(source: pd.Series, lang: pd.Series, n_chars: pd.Series) -> np.ndarray:
    """Places of a page's source, language and length class; NULL is a value like others."""
    place = lambda values, salt: values.map(lambda v: zlib.crc32(f"{salt}{v}".encode()) % PLACES, na_action=None).to_numpy(np.int64)
    size = np.log2(np.clip(n_chars.astype("float64").fillna(0).to_numpy(), 0, 2**60) + 1).astype(np.int64)
    return np.stack([place(source, "source "), PLACES + place(lang, "lang "), 2 * PLACES + np.minimum(size * 2, PLACES - 1)], axis=1)


def _one_hot(places: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros((len(places), width + 1))
    out[np.arange(len(places))[:, None], places] = 1
    out[:, -1] = 1
    return out


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), x.T @ (p - y) + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


@dataclass(frozen=True)
class Settings:
    """``max_labelled`` bounds the labelled documents learned from. In each of ``rounds``, a view looks at all
    unlabelled documents and passes on those it is surest of: up to ``passed_on`` of either class that it
    gives at least ``sure``."""

    max_labelled: int = 20_000
    rounds: int = 4
    passed_on: int = 500
    sure: float = 0.95


@dataclass(frozen=True)
class Model:
    """``edges`` cut the text statistics into bins; ``text`` and ``page`` are the two views' weights and
    ``both`` those of their log-odds and a constant."""

    edges: np.ndarray
    text: np.ndarray
    page: np.ndarray
    both: np.ndarray

    def views(self, stats: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _one_hot(_bins(stats, self.edges), BINS * len(STATISTICS)), _one_hot(places, 3 * PLACES)

    def scores(self, stats: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Columns: the text view's, the page view's and the joint probability of good quality."""
        odds = [x @ w for x, w in zip(self.views(stats, places), (self.text, self.page))]
        joint = np.stack([*odds, np.ones(len(stats))], axis=1) @ self.both
        return 1 / (1 + np.exp(-np.clip(np.stack([*odds, joint], axis=1), -30, 30)))


def _bins(stats: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.stack([BINS * i + np.searchsorted(edges[i], stats[:, i], side="right") for i in range(len(STATISTICS))], axis=1)


def co_train(known: pd.DataFrame, edges: np.ndarray, surest: Callable[[Model, int, int, int], pd.DataFrame], settings: Settings = Settings()) -> Model:
    """Learn from ``known`` documents (``doc_id``, ``seen``, ``label`` 0 or 1) and those passed on between the views.
    ``surest`` gives up to so many unlabelled ones that a view of the model takes for a class, surest first. A
    fifth of the labelled rows only calibrates. Without labels of both classes every score is 0.5."""
    model = Model(edges, np.zeros(BINS * len(STATISTICS) + 1), np.zeros(3 * PLACES + 1), np.zeros(3))
    labels, apart = known["label"].to_numpy(), np.arange(len(known)) % 5 == 4
    if len(set(labels[~apart])) < 2:
        return model
    views = model.views(*_split(known["seen"]))
    # What each view was passed by the other: its features and class, by document.
    passed: list[dict[int, tuple[np.ndarray, int]]] = [{}, {}]
    for turn in range(settings.rounds + 1):
        weights = []
        for v in (0, 1):
            x, y = [views[v][~apart]], [labels[~apart]]
            if passed[v]:
                x.append(np.stack([features for features, _ in passed[v].values()]))
                y.append(np.array([label for _, label in passed[v].values()]))
            weights.append(_fit(np.concatenate(x), np.concatenate(y)))
        model = Model(edges, *weights, np.zeros(3))
        for v in (0, 1) if turn < settings.rounds else ():
            to = passed[1 - v]
            for label in (1, 0):
                found = surest(model, v, label, settings.passed_on + len(to))
                found = found[~found["doc_id"].isin(list(to))][: settings.passed_on]
                if len(found):
                    to.update(zip(found["doc_id"], ((features, label) for features in model.views(*_split(found["seen"]))[1 - v])))
    odds = np.stack([views[0] @ model.text, views[1] @ model.page, np.ones(len(labels))], axis=1)
    # A few labels may leave no class to calibrate with; all labelled rows then do.
    check = apart if len(set(labels[apart])) > 1 else np.ones(len(labels), bool)
    return Model(edges, model.text, model.page, _fit(odds[check], labels[check]))


def _split(seen: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The statistics and the places of page data in what ``learn_quality`` keeps of each document."""
    values = np.stack(seen) if len(seen) else np.zeros((0, len(STATISTICS) + 3))
    return values[:, : len(STATISTICS)], values[:, len(STATISTICS) :].astype(np.int64)


def _views(text: pd.Series, source: pd.Series, lang: pd.Series, n_chars: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    return content(*flat_text(pa.array(text, pa.large_string(), from_pandas=True))), metadata(source, lang, n_chars)


def learn_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None, settings: Settings = Settings()) -> Model:
    """Co-train on ``docs`` (``doc_id``, ``text``, ``source``, ``lang``, ``n_chars``) and ``labels``
    (``doc_id``, ``quality``), which ``usable`` narrows by ``doc_id``. Labelled rows are drawn by hashed ids down to
    their bound; all others are unlabelled and take part in every round. Their features are written once, and only
    those of labelled and passed-on documents come to the driver."""
    marked = labels.where("quality in (0, 1) and doc_id is not null")
    marked = marked if usable is None else marked.where(usable)
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000)) < int(1_000_000 * min(1, settings.max_labelled / max(marked.count(), 1)))
    marked = marked.where(drawn).groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))

    @F.pandas_udf("array<double>")
    def seen(text: pd.Series, source: pd.Series, lang: pd.Series, n_chars: pd.Series) -> pd.Series:
        return pd.Series(list(np.concatenate(_views(text, source, lang, n_chars), axis=1)))

    docs = docs if usable is None else docs.where(usable)
    features = written(docs.select("doc_id", seen("text", "source", "lang", "n_chars").alias("seen")).join(F.broadcast(marked), "doc_id", "left"), "quality_features")
    cuts = [i / BINS for i in range(1, BINS)]
    edges = features.agg(*[F.percentile_approx(F.col("seen")[i], cuts, 10_000) for i in range(len(STATISTICS))]).first()
    edges = np.array([e or [0.0] * (BINS - 1) for e in edges])

    def surest(model: Model, view: int, label: int, most: int) -> pd.DataFrame:
        @F.pandas_udf("double")
        def chance(seen: pd.Series) -> pd.Series:
            return pd.Series(model.scores(*_split(seen))[:, view])

        certain = chance("seen") if label else 1 - chance("seen")
        found = features.where("label is null").withColumn("certain", certain).where(F.col("certain") >= settings.sure)
        return found.orderBy(F.desc("certain"), "doc_id").limit(most).select("doc_id", "seen").toPandas()

    known = features.where("label is not null").toPandas().sort_values("doc_id", kind="stable")
    return co_train(known, edges, surest, settings)


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``text_score``, ``page_score`` and ``score``: the probabilities (0 to 1) of good
    quality by either view and by both. Empty and NULL texts are scored like others."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("text_score double, page_score double, score double")
    def scored(text: pd.Series, source: pd.Series, lang: pd.Series, n_chars: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(sent.value.scores(*_views(text, source, lang, n_chars)), columns=["text_score", "page_score", "score"])

    found = docs.withColumn("_found", scored.asNondeterministic()("text", "source", "lang", "n_chars"))
    return found.withColumns({c: F.col(f"_found.{c}") for c in ("text_score", "page_score", "score")}).drop("_found")


def run_score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of four folds out of five; ``held_out``
    marks the fifth."""
    docs = read(spark, base_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    scored = score_quality(docs, learn_quality(docs, read(spark, base_dir, "labels"), ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "text_score", "page_score", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
