"""Grouped counts, rates and the data behind bar charts.

Every grouped operator here is one ``groupBy`` with partial (map-side) aggregation, so a
group holding a third of the rows costs no more than any other: each task pre-aggregates
its share before the shuffle. NULL group keys are dropped explicitly, since the reports
this serves leave them out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def non_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def count_by(df: DataFrame, keys: Sequence[str], counted: Sequence[str] = ()) -> DataFrame:
    """Per non-NULL key, the number of non-NULL values of each ``counted`` column ('' counts).

    With no ``counted`` columns, the row count per key as ``rows``.
    """
    keys = list(keys)
    aggs = [F.count(c).alias(c) for c in counted] or [F.count(F.lit(1)).alias("rows")]
    return non_null_keys(df, keys).groupBy(*keys).agg(*aggs)


def rate_by(df: DataFrame, keys: Sequence[str], predicate: Column, *, with_counts: bool = False) -> DataFrame:
    """Per non-NULL key, the share of rows for which ``predicate`` is true (0.0 when none).

    One scan and one shuffle: both counts come from the same aggregate.
    """
    keys = list(keys)
    out = non_null_keys(df, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.coalesce(predicate, F.lit(False))).alias("hits")
    )
    out = out.withColumn("rate", F.col("hits") / F.col("rows"))
    return out if with_counts else out.drop("rows", "hits")


def count_where(df: DataFrame, predicate: Column, name: str = "rows") -> DataFrame:
    """One row: the number of rows for which ``predicate`` is true (0 when none)."""
    return df.agg(F.count_if(F.coalesce(predicate, F.lit(False))).alias(name))


def aligned_ratio(num: DataFrame, den: DataFrame, keys: Sequence[str], num_col: str, den_col: str, out: str) -> DataFrame:
    """Divide one keyed count by another, aligning the keys as a full outer equi-join.

    A key missing on either side gives NULL, as index-aligned series division does.
    """
    keys = list(keys)
    joined = den.join(num, keys, "full")
    return joined.select(*keys, F.try_divide(F.col(num_col).cast("double"), F.col(den_col)).alias(out))


def to_series(df: DataFrame, key: str, measures: Sequence[str], series_col: str = "series", value_col: str = "value") -> DataFrame:
    """Long form of a wide per-category table: one row per (category, measure)."""
    return df.unpivot([key], list(measures), series_col, value_col)


def top_groups(df: DataFrame, measure: str) -> DataFrame:
    """Rows whose ``measure`` equals its greatest value (all ties kept).

    The maximum is a scalar subquery, computed once and compared in a filter: no join.
    """
    best = df.agg(F.max(measure)).scalar()
    return df.where(F.col(measure) == best)
