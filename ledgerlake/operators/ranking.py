"""Ranking operators that stay parallel when one group holds a large share of the rows.

* :func:`top_k_with_ties` keeps each group's best rows; Spark drops the others before the shuffle.
* :func:`rank_within` ranks every row: approximate per-group quantiles cut each group into
  value ranges, counts per range give each range's offset, and rows are ranked inside their
  range. Equal values always share a range, so the rank is exact.

Ranks follow SQL ``rank()``: 1 plus the number of rows of the group with a strictly
better value, so ties share a rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGE_BUCKETS = 32


def _order(value_col: str, descending: bool) -> Column:
    return F.col(value_col).desc() if descending else F.col(value_col).asc()


def top_k_with_ties(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    k: int,
    rank_col: str = "rank",
    *,
    descending: bool = True,
) -> DataFrame:
    """Rows whose rank within ``group_cols`` by ``value_col`` is at most ``k``.

    Spark limits every group to its ``k`` best rows (and ties) before the shuffle, so no task
    gets a whole group, also without ``group_cols``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    best = Window.partitionBy(*group_cols).orderBy(_order(value_col, descending))
    return df.withColumn(rank_col, F.rank().over(best)).where(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("int"))


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    rank_col: str = "rank",
    *,
    descending: bool = True,
    range_buckets: int = DEFAULT_RANGE_BUCKETS,
    accuracy: int = 10_000,
) -> DataFrame:
    """Every row of ``df`` with its rank within ``group_cols`` by ``value_col`` (non-NULL).

    The input is read three times (quantiles, range counts, ranks), so it is first
    checkpointed to the shared checkpoint folder: computed once, and cut from its lineage.
    """
    from ledgerlake.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    df = df.checkpoint(eager=True)
    group_cols = list(group_cols)
    fractions = [i / range_buckets for i in range(1, range_buckets)]
    bounds = df.groupBy(*group_cols).agg(
        F.percentile_approx(value_col, fractions, accuracy).alias("_bounds")
    )
    value = F.col(value_col)
    # Range index: how many bounds lie strictly below the value. It never decreases as the
    # value grows and equal values share it, so a row in a higher range is strictly greater.
    if group_cols:
        ranged = df.join(bounds, group_cols, "inner")
    else:
        # One row of bounds for the whole table: a scalar subquery, no join.
        ranged = df.withColumn("_bounds", bounds.scalar())
    ranged = ranged.withColumn("_range", F.size(F.filter(F.col("_bounds"), lambda b: b < value))).drop("_bounds")
    better_first = F.col("_range").desc() if descending else F.col("_range").asc()
    per_range = ranged.groupBy(*group_cols, "_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy(better_first).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    inside = Window.partitionBy(*group_cols, "_range").orderBy(_order(value_col, descending))
    return (
        ranged.join(offsets, [*group_cols, "_range"], "inner")
        .withColumn(rank_col, (F.rank().over(inside) + F.col("_offset")).cast("int"))
        .drop("_range", "_offset")
    )
