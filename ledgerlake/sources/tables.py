"""Reading the source tables.

The card bank's extract (``cdw_sapp_*``), the loaded marketplace collections
(``service_area``, ``benefits_cost_sharing``, ``insurance``) and the raw feed line log
(``feed_lines``) are stored as Parquet, one table per folder or file under a base folder.
Reads are lazy: Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.jdbc import read_jdbc_ranges

BRANCH = "cdw_sapp_branch"
CREDITCARD = "cdw_sapp_creditcard"
CUSTOMER = "cdw_sapp_customer"
CUSTOMER_CLOSURE = "cdw_sapp_customer_closure"
ACQUIRED_CUSTOMER = "acquired_customer"
SERVICE_AREA = "service_area"
SERVICE_AREA_RELOAD = "service_area_reload"
BENEFITS = "benefits_cost_sharing"
INSURANCE = "insurance"
FEED_LINES = "feed_lines"
FEED_FETCHES = "feed_fetches"
PLAN_ATTRIBUTES = "plan_attributes"


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir``: ``name.parquet`` if present, else ``name``."""
    jvm = SparkSession.active()._jvm
    candidate = jvm.org.apache.hadoop.fs.Path(os.path.join(base_dir, f"{name}.parquet"))
    file_system = candidate.getFileSystem(SparkSession.active().sparkContext._jsc.hadoopConfiguration())
    return os.path.join(base_dir, f"{name}.parquet" if file_system.exists(candidate) else name)


# The columns by whose ranges a database's tables are read in parallel.
RANGE_COLUMNS = {BRANCH: "BRANCH_CODE", CREDITCARD: "TRANSACTION_ID", CUSTOMER: "LAST_UPDATED", CUSTOMER_CLOSURE: "CLOSURE_ID", ACQUIRED_CUSTOMER: "MEMBER_NO"}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazily read one table: Parquet in ``base_dir`` or, where that is a ``jdbc:`` URL, from the database."""
    if base_dir.startswith("jdbc:"):
        return read_jdbc_ranges(spark, base_dir, name, RANGE_COLUMNS[name])
    return spark.read.parquet(table_path(base_dir, name))


PROJECT_TABLES = (
    BRANCH, CREDITCARD, CUSTOMER, CUSTOMER_CLOSURE, ACQUIRED_CUSTOMER, SERVICE_AREA, SERVICE_AREA_RELOAD, BENEFITS, INSURANCE, FEED_LINES, FEED_FETCHES,
    PLAN_ATTRIBUTES,
)


def register_views(spark: SparkSession, base_dir: str, names: tuple[str, ...] = PROJECT_TABLES) -> list[str]:
    """Name each table as a temporary view so it can be queried with ``spark.sql``."""
    registered = []
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
        registered.append(name)
    return registered
