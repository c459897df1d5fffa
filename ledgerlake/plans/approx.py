"""Approximate aggregates: distinct counts, quantiles and heavy hitters at scale.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``): a fixed-size sketch per
  group, merged map-side, so a group with a third of all rows costs one sketch, not a
  distinct set. With ``rsd = 0.01`` the estimate stays within a few percent (small
  cardinalities are counted almost exactly by the sparse representation).
* Quantiles use the Greenwald-Khanna sketch behind ``percentile_approx``; an accuracy of
  10,000 bounds the rank error by n / 10,000 and always returns a value of the group.
* Heavy hitters are found exactly: per-issuer counts are a map-side combined aggregate
  whose output has one row per issuer, and the share threshold is applied against the
  one-row total. This is as cheap as a sketch and never reports a wrong count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.operators.aggregates import non_null_keys
from ledgerlake.plans.cardbank import transaction_type_column
from ledgerlake.session import work_folder
from ledgerlake.sources.collections import read_collection, write_collection
from ledgerlake.sources.tables import BENEFITS, CREDITCARD, SERVICE_AREA, read_table

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.05


def _named(col: str):
    return F.when(F.col(col) != F.lit(""), F.col(col))


def approx_distinct_by(df: DataFrame, key: str, counted, out: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    return non_null_keys(df, [key]).groupBy(key).agg(F.approx_count_distinct(counted, rsd).cast("double").alias(out))


def approx_distinct_plans_by_state(benefits: DataFrame) -> DataFrame:
    return approx_distinct_by(benefits, "StateCode", _named("PlanId"), "plans_estimate")


def approx_distinct_counties_by_source(service_area: DataFrame) -> DataFrame:
    return approx_distinct_by(service_area, "SourceName", _named("County"), "counties_estimate")


def approx_distinct_customers_by_branch(txn: DataFrame) -> DataFrame:
    return approx_distinct_by(txn, "BRANCH_CODE", F.col("CUST_SSN"), "customers_estimate")


def approx_transaction_value_quantiles(txn: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile value per transaction type."""
    q = F.percentile_approx("TRANSACTION_VALUE", [0.5, 0.9, 0.99], accuracy)
    return (
        txn.withColumn("TRANSACTION_TYPE", transaction_type_column(txn))
        .where(F.col("TRANSACTION_TYPE").isNotNull() & F.col("TRANSACTION_VALUE").isNotNull())
        .groupBy("TRANSACTION_TYPE")
        .agg(q.alias("q"))
        .select("TRANSACTION_TYPE", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_top_issuers(benefits: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Issuers holding at least ``share`` of the rows with a non-NULL IssuerId."""
    rows = non_null_keys(benefits, ["IssuerId"]).select("IssuerId")
    per_issuer = rows.groupBy("IssuerId").agg(F.count(F.lit(1)).alias("rows_estimate"))
    # The total is a scalar subquery, computed once and compared in a filter: no join.
    total = rows.agg(F.count(F.lit(1))).scalar()
    return per_issuer.where(F.col("rows_estimate") >= total * F.lit(share))


# --- stored summaries ---------------------------------------------------------------

PLAN_SKETCHES = "plan_sketches"
# A sketch has 2**14 registers: estimates are off by less than 1 % as a rule, and small numbers are counted exactly.
SKETCH_BITS = 14


def add_plan_days(benefits: DataFrame, store: str) -> None:
    """Store one summary for each state and import day in ``benefits``: its documents, and a sketch of its plans.
    A day that is there already is replaced; no other day is read or written."""
    day = F.left("ImportDate", F.lit(10)).alias("import_day")
    named = benefits.where("StateCode <> '' and PlanId <> '' and ImportDate <> ''")
    days = named.groupBy("StateCode", day).agg(F.count("*").alias("documents"), F.hll_sketch_agg("PlanId", SKETCH_BITS).alias("plans"))
    write_collection(days.hint("rebalance", "import_day"), store, PLAN_SKETCHES, partition_by=("import_day",))


def plan_growth(spark: SparkSession, store: str) -> DataFrame:
    """Per state and import day, about how many different plans there were up to that day."""
    schema = "StateCode string, documents bigint, plans binary, import_day string"
    days = read_collection(spark, store, PLAN_SKETCHES, StructType.fromDDL(schema))
    so_far = Window.partitionBy("StateCode").orderBy("import_day")
    plans = F.hll_sketch_estimate(F.hll_union_agg("plans").over(so_far))
    return days.select("StateCode", "import_day", "documents", plans.cast("double").alias("plans_so_far"))


def run_plan_growth_by_state(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    store = store or work_folder(spark, "plan_growth", fresh=True)
    add_plan_days(read_table(spark, base_dir, BENEFITS), store)
    return plan_growth(spark, store)


def run_approx_distinct_plans_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_plans_by_state(read_table(spark, base_dir, BENEFITS))


def run_approx_distinct_counties_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_counties_by_source(read_table(spark, base_dir, SERVICE_AREA))


def run_approx_distinct_customers_by_branch(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_customers_by_branch(read_table(spark, base_dir, CREDITCARD))


def run_approx_transaction_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_transaction_value_quantiles(read_table(spark, base_dir, CREDITCARD))


def run_approx_top_issuers(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_top_issuers(read_table(spark, base_dir, BENEFITS))
