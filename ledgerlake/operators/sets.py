"""Set operations over the parts of one dataset."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_parts(parts: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL of a dataset's parts, matching columns by name.

    A column that a part lacks is NULL in that part's rows; duplicates are kept, since
    identical lines in different parts are different records.
    """
    parts = list(parts)
    if not parts:
        raise ValueError("no parts to unite")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def compare_copies(before: DataFrame, now: DataFrame) -> DataFrame:
    """Rows that two tables with the same columns hold in different numbers, and both numbers.

    Rows need no key: all columns count, and NULL equals NULL. Copies are counted where they are read,
    so one shuffle of the different rows is enough.
    """
    both = before.withColumn("_now", F.lit(0)).unionByName(now.withColumn("_now", F.lit(1)))
    counted = both.groupBy(*before.columns).agg(F.sum(1 - F.col("_now")).alias("copies_before"), F.sum("_now").alias("copies_now"))
    return counted.where("copies_before <> copies_now")
