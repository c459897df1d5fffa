"""Joining texts that differ by a few characters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key(length: Column, i: Column, text: Column, start: Column, end: Column) -> Column:
    """A piece of text with the length of the whole text and its number there. Places count from 0."""
    return F.concat_ws(":", length, i, text.substr(start + 1, end - start))


def piece_keys(text: Column, edits: int) -> Column:
    """The text's ``edits + 1`` pieces of about equal length. At least one of them is left in any text that
    differs by ``edits`` characters at most."""
    n = F.length(text)
    cut = lambda i: F.floor(n * i / (edits + 1)).cast("int")
    return F.transform(F.sequence(F.lit(0), F.lit(edits)), lambda i: _key(n, i, text, cut(i), cut(i + 1)))


def similar_keys(text: Column, edits: int) -> Column:
    """The pieces that texts within ``edits`` characters of this one can share with it.

    Piece ``i`` of a text of ``n`` characters can have moved by no more than ``i``, if the edits before it are as few
    as that. If they aren't, few are left behind it, and then it is as near to its place counted from the end.
    """
    own = F.length(text)

    def of_length(n: Column) -> Column:
        def of_piece(i: Column) -> Column:
            start, end = (F.floor(n * j / (edits + 1)).cast("int") for j in (i, i + 1))
            low = F.greatest(start - i, start + own - n - (edits - i), F.lit(0))
            high = F.least(start + i, start + own - n + (edits - i), own - (end - start))
            places = F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<int>"))
            return F.transform(places, lambda at: _key(n, i, text, at, at + end - start))

        return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(edits)), of_piece))

    lengths = F.sequence(F.greatest(own - edits, F.lit(0)), own + edits)
    return F.array_distinct(F.flatten(F.transform(lengths, of_length)))


def join_similar(left: DataFrame, right: DataFrame, text: str, edits: int = 2) -> DataFrame:
    """All pairs of rows whose column ``text`` differs by at most ``edits`` inserted, deleted or replaced
    characters, with that number as ``edits``. The right side's ``text`` is named ``right_text``; other columns need
    different names. NULL is like nothing.

    Only rows that share a piece of text are compared. Pairs that share several appear once. Where very many rows
    share one, Spark splits them over tasks.
    """
    left = left.where(F.col(text).isNotNull()).withColumn("_key", F.explode(piece_keys(F.col(text), edits)))
    right = right.where(F.col(text).isNotNull()).withColumnRenamed(text, "right_text")
    right = right.withColumn("_key", F.explode(similar_keys(F.col("right_text"), edits)))
    distance = F.levenshtein(text, "right_text", edits)
    return left.join(right, "_key").drop("_key").withColumn("edits", distance).where("edits >= 0").distinct()
