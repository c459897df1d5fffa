"""Relational source: a partitioned JDBC scan of a whole table.

A plain JDBC read is one task for the whole table. Given a numeric (or date) column and its
bounds, Spark splits the table into ``num_partitions`` range queries that run in parallel;
rows outside the bounds still land in the first or last range, so nothing is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(
    url: str,
    table: str,
    *,
    driver: str | None = None,
    user: str | None = None,
    password: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> dict[str, str]:
    """Options for ``spark.read.format("jdbc")``; partitioning needs column, bounds and count."""
    options = {"url": url, "dbtable": table, "fetchsize": str(fetch_size)}
    if driver:
        options["driver"] = driver
    if user is not None:
        options["user"] = user
    if password is not None:
        options["password"] = password
    partitioning = (partition_column, lower_bound, upper_bound, num_partitions)
    if any(p is not None for p in partitioning):
        if any(p is None for p in partitioning):
            raise ValueError("partitioned JDBC reads need column, both bounds and a partition count")
        options.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    return options


def read_jdbc_table(spark: SparkSession, url: str, table: str, **kwargs) -> DataFrame:
    """Read a whole relational table, in parallel when partitioning options are given."""
    return spark.read.format("jdbc").options(**jdbc_options(url, table, **kwargs)).load()


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str, rows_per_task: int = 500_000) -> DataFrame:
    """Read a whole relational table by ranges of ``column`` (a number, date or timestamp), as many as
    its row count asks for. The database works out the bounds."""
    bounds = f"(SELECT MIN({column}) AS LEAST_VALUE, MAX({column}) AS GREATEST_VALUE, COUNT(*) AS ROW_COUNT FROM {table}) bounds"
    least, greatest, rows = read_jdbc_table(spark, url, bounds).first()
    if least is None or rows <= rows_per_task:
        return read_jdbc_table(spark, url, table)
    return read_jdbc_table(
        spark, url, table, partition_column=column, lower_bound=least, upper_bound=greatest, num_partitions=-(-rows // rows_per_task)
    )
