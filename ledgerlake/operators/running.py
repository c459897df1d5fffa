"""Running totals that do not put a whole group into one task.

A running sum ordered by ``(block..., tie-breakers...)`` is split at block boundaries: the
per-(group, block) sums are pre-aggregated (a map-side combined shuffle), a window over
those few rows per group gives each block its starting offset, and rows are then summed
inside their (group, block) partition only. A card with a third of all transactions is
spread over as many tasks as it has blocks (days, for card statements).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    block_cols: Sequence[str],
    tie_cols: Sequence[str],
    value: Column,
    out_col: str,
) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over this row and all earlier rows of its group.

    Rows are ordered by ``block_cols`` then ``tie_cols`` (all ascending); ``block_cols`` must
    be a prefix of that order. ``value`` NULLs count as 0.
    """
    group_cols, block_cols, tie_cols = list(group_cols), list(block_cols), list(tie_cols)
    amount = F.coalesce(value, F.lit(0.0))
    keyed = df.withColumn("_amount", amount)
    blocks = keyed.groupBy(*group_cols, *block_cols).agg(F.sum("_amount").alias("_block_sum"))
    before = Window.partitionBy(*group_cols).orderBy(*block_cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_block_sum").over(before), F.lit(0.0))).drop("_block_sum")
    inside = (
        Window.partitionBy(*group_cols, *block_cols)
        .orderBy(*block_cols, *tie_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        keyed.join(offsets, [*group_cols, *block_cols], "inner")
        .withColumn(out_col, F.col("_offset") + F.sum("_amount").over(inside))
        .drop("_amount", "_offset")
    )
