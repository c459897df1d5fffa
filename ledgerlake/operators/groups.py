"""Groups of things that are connected through what they share, directly or through others."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import work_folder


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def connected_groups(links: DataFrame, member: str, shared: str) -> DataFrame:
    """(``member``, ``label``) for all members in ``links``: equal labels for members connected by a chain of
    ``shared`` values. Links with a NULL on either side connect nothing.

    In each round every label gives way to the first among those it shares something with, in an order drawn
    anew for the round. Long chains so lose a constant share of their labels in each round on average. Links are
    kept once for each label and shared value, so a value that millions share is soon a few rows.
    """
    folder = work_folder(links.sparkSession, "connected_groups", fresh=True)
    links = links.select(F.col(member).alias("label"), F.col(shared).alias("shared")).where("label is not null and shared is not null")
    links = _stored(links.distinct(), folder, "links")
    groups = links.select(F.col("label").alias(member), "label").distinct()
    for turn in count():
        place = F.struct(F.xxhash64("label", F.lit(turn)).alias("drawn"), "label")
        first = links.groupBy("shared").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
        into = _stored(links.join(first, "shared").groupBy("label").agg(F.min("first").alias("first")).select("label", F.col("first.label").alias("into")), folder, f"into_{turn}")
        if into.isEmpty():
            return groups
        groups = _stored(groups.join(into, "label", "left").select(member, F.coalesce("into", "label").alias("label")), folder, f"groups_{turn}")
        links = _stored(links.join(into, "label").select(F.col("into").alias("label"), "shared").distinct(), folder, f"links_{turn}")
