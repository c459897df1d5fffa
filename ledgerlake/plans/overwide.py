"""Rescue feed lines that are too wide because a field with commas lost its quotes.

The pieces between a line's commas are divided among the header's columns in the most likely way. How likely
a piece is in a column, as the beginning of a field or after a comma in it, is learned from accepted lines:
from the column's commonest values, and from the shape of all others (where digits and letters are). A line stays
rejected when another division is nearly as likely, when a piece fits nowhere, or when a column would have to
hold commas that never does.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions import delimited as dl
from ledgerlake.plans import feeds
from ledgerlake.sources.collections import staged

# Accepted lines are learned from in parts, so that a line can be judged without its like.
FOLDS = 5
# Values, and shapes of other values, that are kept for each column: the model is no larger than its headers.
COMMONEST = 200
# A piece less likely than this fits nowhere, and a second division this near in likelihood makes a line ambiguous.
UNFIT, MARGIN = math.log(1e-4), math.log(20)


def fold_of(line: Column) -> Column:
    """The part that lines with this text belong to."""
    return F.pmod(F.xxhash64(line), F.lit(FOLDS)).cast("int")


def without_spaces(fields: Column) -> Column:
    """Fields with each comma and space in them as a comma, as they stand in a line without quotes."""
    return F.transform(fields, lambda f: F.replace(f, F.lit(", "), F.lit(",")))


def shape(value: Column) -> Column:
    return F.left(F.regexp_replace(F.regexp_replace(value, "[0-9]", "9"), r"\p{L}+", "a"), F.lit(12))


class Counts(NamedTuple):
    """How often a column's pieces were seen, by fold: each common value, each shape of others, and all."""

    values: dict[str, list[int]]
    shapes: dict[str, list[int]]
    total: list[int]


# By dataset and column, for pieces that begin a field and for those after a comma.
Model = dict[tuple[str, str, bool], Counts]


def learn_columns(accepted: DataFrame) -> Model:
    """What the columns of ``accepted`` lines (``dataset``, ``columns``, ``fields``) hold. Values seen once count by
    their shape: they show what new values of the column look like."""
    lines = accepted.select("dataset", "columns", "fields", fold_of(F.array_join(without_spaces(F.col("fields")), ",")).alias("fold"))
    lines = lines.select("dataset", "fold", "columns", F.posexplode("fields").alias("column", "field"))
    cut = F.split(F.replace("field", F.lit(", "), F.lit(",")), ",", -1)
    pieces = lines.select("dataset", "fold", F.get("columns", "column").alias("name"), F.posexplode(cut).alias("at", "piece"))
    by_fold = [F.count_if(F.col("fold") == i).alias(f"n{i}") for i in range(FOLDS)]
    seen = ["dataset", "name", "later"]
    # Read several times below, but counted once.
    values = staged(pieces.groupBy("dataset", "name", (F.col("at") > 0).alias("later"), "piece").agg(*by_fold), "pieces")
    n = sum((F.col(f"n{i}") for i in range(FOLDS)), F.lit(0))
    commonest = Window.partitionBy(*seen, "common").orderBy(n.desc(), "piece")
    ranked = values.where(n > 1).withColumn("common", F.lit(True)).withColumn("rank", F.row_number().over(commonest))
    top = ranked.where(F.col("rank") <= COMMONEST).drop("rank")
    others = values.join(top.select(*seen, "piece"), [*seen, "piece"], "left_anti")
    sums = [F.sum(f"n{i}").alias(f"n{i}") for i in range(FOLDS)]
    others = others.groupBy(*seen, shape(F.col("piece")).alias("piece")).agg(*sums).withColumn("common", F.lit(False))
    others = others.withColumn("rank", F.row_number().over(commonest)).where(F.col("rank") <= COMMONEST).drop("rank")
    model: Model = {}
    for row in top.unionByName(others).collect():
        counts = model.setdefault((row["dataset"], row["name"], row["later"]), Counts({}, {}, [0] * FOLDS))
        own = [row[f"n{i}"] for i in range(FOLDS)]
        (counts.values if row["common"] else counts.shapes)[row["piece"]] = own
        counts.total[:] = map(sum, zip(counts.total, own))
    return model


class Seen(NamedTuple):
    """A column's counts outside one fold."""

    values: dict[str, int]
    shapes: dict[str, int]
    total: int


class Known(NamedTuple):
    """What is known about a column outside one fold: pieces that begin a field, those after a comma, and the
    log-likelihoods that a field goes on after a piece and that it ends."""

    first: Seen | None
    later: Seen | None
    on: float
    end: float


def outside(counts: Counts | None, fold: int) -> Seen | None:
    rest = lambda own: sum(own) - own[fold]
    return counts and Seen({v: rest(n) for v, n in counts.values.items()}, {s: rest(n) for s, n in counts.shapes.items()}, rest(counts.total))


def known_column(model: Model, dataset: str, name: str, fold: int) -> Known:
    first, later = (outside(model.get((dataset, name, after)), fold) for after in (False, True))
    n, more = (seen.total if seen else 0 for seen in (first, later))
    return Known(first, later, math.log(more / (n + more)) if more else -math.inf, math.log((n or 1) / (n + more or 1)))


def _log_chance(seen: Seen | None, piece: str, form: str) -> float:
    """Log-likelihood of a piece in a column."""
    if seen is None:
        return -math.inf
    # A known value is at least as likely as a new one of its shape.
    return math.log((seen.values.get(piece, 0) + seen.shapes.get(form, 0) + 1e-3) / (seen.total + 1))


def divide(pieces: list[str], forms: list[str], columns: list[Known]) -> list[str] | None:
    """The pieces joined to one field for each column, or None if that isn't clear."""
    spare = len(pieces) - len(columns)
    if spare < 0:
        return None
    # The two most likely ways to divide the pieces so far, by the column that holds the last one: their
    # log-likelihood and where fields begin, linked from the last to the first.
    best: list[list[tuple]] = [[] for _ in columns]
    for i, (whole, form) in enumerate(zip(pieces, forms)):
        piece = whole.split(",", 1)[0]  # a field that kept its quotes is known by its beginning
        now: list[list[tuple]] = [[] for _ in columns]
        # Every column takes at least one piece, which leaves few columns for this one.
        for j in range(max(0, i - spare), min(i + 1, len(columns))):
            column, ways = columns[j], []
            if best[j - 1] if j else i == 0:
                begin = _log_chance(column.first, piece, form)
                if begin > UNFIT:
                    ways += [(chance + columns[j - 1].end + begin, (i, starts)) for chance, starts in best[j - 1]] if j else [(begin, (0, None))]
            if best[j] and column.on > -math.inf:
                after = _log_chance(column.later, piece.lstrip(" "), form.lstrip(" "))
                if after > UNFIT:
                    ways += [(chance + column.on + after, starts) for chance, starts in best[j]]
            now[j] = sorted(ways, key=lambda w: -w[0])[:2]
        best = now
    if not best[-1] or (len(best[-1]) > 1 and best[-1][0][0] - best[-1][1][0] < MARGIN):
        return None
    starts, link = [len(pieces)], best[-1][0][1]
    while link:
        starts.append(link[0])
        link = link[1]
    starts.reverse()
    return [",".join(pieces[a:b]) for a, b in zip(starts, starts[1:])]


def recover_fields(lines: DataFrame, model: Model) -> DataFrame:
    """``lines`` with their ``fields``, or NULL where a line stays ambiguous. They need ``dataset``, ``columns`` and
    ``pieces``: the line cut at each comma that isn't known to lie in a field."""

    names = lines.columns

    def divided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = cache(lambda dataset, name, fold: known_column(model, dataset, name, fold))
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("pieces", "forms", "dataset", "columns", "fold")))
            fields = [divide(pieces, forms, [known(dataset, name, fold) for name in columns]) for pieces, forms, dataset, columns, fold in rows]
            yield pa.RecordBatch.from_arrays([*batch.select(names).columns, pa.array(fields, pa.list_(pa.string()))], names=[*names, "fields"])

    asked = lines.select("*", F.transform("pieces", lambda p: shape(F.substring_index(p, ",", 1))).alias("forms"), fold_of(F.array_join("pieces", ",")).alias("fold"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in lines.schema), "fields array<string>"])
    return asked.mapInArrow(divided, schema)


def recover_rejects(spark: SparkSession, store: str) -> DataFrame:
    """Repair the lines in ``store`` that were rejected as too wide, and return the repaired ones.

    They move to the accepted lines of their file. Files without a repaired line aren't written again.
    """
    stored = feeds.read_documents(spark, store)
    accepted = stored.where("reason is null and line_no > 0").select("dataset", F.col("document.name").alias("columns"), F.col("document.value").alias("fields"))
    layouts = feeds.read_layouts(spark, store).where(F.col("delimiter") == dl.COMMA).select(*feeds.FILE_KEY, "columns")
    wide = stored.where(F.col("reason") == dl.TOO_MANY_FIELDS).join(layouts, feeds.FILE_KEY)
    pieces = dl.split_fields(dl.decoded(F.col("value")), F.lit(dl.COMMA))
    wide = wide.select("dataset", *feeds.LINE_KEY, "columns", pieces.alias("pieces"))
    repaired = recover_fields(wide, learn_columns(accepted)).where("fields is not null")
    repaired = repaired.select(*feeds.LINE_KEY, dl.named_fields(F.col("columns"), F.col("fields")).alias("repaired"))
    repaired = staged(repaired, "repaired_lines")
    files = stored.join(repaired.select(*feeds.FILE_KEY).distinct(), feeds.FILE_KEY, "left_semi").join(repaired, feeds.LINE_KEY, "left")
    now = files.select(
        *[F.when(F.col("repaired").isNull(), F.col(c)).alias(c) for c in ("reason", "value")], F.coalesce("repaired", "document").alias("document"),
        "run", "dataset", *feeds.LINE_KEY,
    )
    if not repaired.isEmpty():
        feeds.write_files(now, store, feeds.DOCUMENTS, ("dataset", *feeds.FILE_KEY))
    return repaired
