"""The bank's customers over time: who is a customer now, and what held on an earlier day.

The current-customer collection has one row for each SSN ever heard of: its latest version and its latest
closure. Both are greatest values, so versions and closures may come in any order, in any batches and more
than once. A customer who left keeps only the SSN and the two times, which are needed to tell an old version,
arriving late, from one that brings the customer back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from ledgerlake.functions.cleaning import calendar_date
from ledgerlake.operators.groups import connected_groups
from ledgerlake.operators.similar import join_similar
from ledgerlake.plans.cardbank import transaction_type_column
from ledgerlake.plans.migration import CLEAN_CUSTOMER_SQL, CUSTOMER_COLUMNS, clean_customer, replace_table
from ledgerlake.session import work_folder
from ledgerlake.sources.collections import read_collection, write_collection
from ledgerlake.sources.tables import ACQUIRED_CUSTOMER, CREDITCARD, CUSTOMER, CUSTOMER_CLOSURE, read_table

CURRENT = "cdw_sapp_customer_current"


def merge_customers(stored: DataFrame, versions: DataFrame | None = None, closures: DataFrame | None = None) -> DataFrame:
    """The rows of the current-customer collection after more ``versions`` (cleaned) and ``closures``. A stored
    version gives way to a later one only."""
    rows = stored.withColumn("stored", F.lit(1))
    if versions is not None:
        new = versions.where("SSN is not null").withColumn("stored", F.lit(0))
        rows = rows.unionByName(new, allowMissingColumns=True)
    if closures is not None:
        rows = rows.unionByName(closures.where("SSN is not null").select("SSN", "CLOSED_AT"), allowMissingColumns=True)
    version = F.struct(*[c for c in CUSTOMER_COLUMNS if c != "SSN"])
    order = F.when(F.col("LAST_UPDATED").isNotNull(), F.struct("LAST_UPDATED", "stored"))
    merged = rows.groupBy("SSN").agg(F.max_by(version, order).alias("v"), F.max("CLOSED_AT").alias("CLOSED_AT"))
    here = F.coalesce(F.col("CLOSED_AT") < F.col("v.LAST_UPDATED"), F.col("v.LAST_UPDATED").isNotNull())
    kept = [F.col(f"v.{c}") if c == "LAST_UPDATED" else F.when(here, F.col(f"v.{c}")) for c in CUSTOMER_COLUMNS[1:]]
    return merged.select("SSN", *[value.alias(c) for value, c in zip(kept, CUSTOMER_COLUMNS[1:])], "CLOSED_AT")


def update_current(store: str, versions: DataFrame, closures: DataFrame | None = None) -> DataFrame:
    """Merge ``versions`` (as the source has them) and ``closures`` into the collection in ``store``, and return
    the customers of now. The old content stays until the new one is complete."""
    spark, versions = versions.sparkSession, clean_customer(versions)
    schema = StructType([*versions.schema.fields, StructField("CLOSED_AT", TimestampType()), StructField("load_id", versions.schema["SSN"].dataType)])
    stored = read_collection(spark, store, CURRENT, schema).drop("load_id")
    merged = merge_customers(stored, versions, closures).withColumn("load_id", F.lit("current"))
    write_collection(merged.hint("rebalance"), store, CURRENT)
    left = F.coalesce(F.col("CLOSED_AT") >= F.col("LAST_UPDATED"), F.col("LAST_UPDATED").isNull())
    return read_collection(spark, store, CURRENT, schema).where(~left).select(*CUSTOMER_COLUMNS)


UPSERT_CUSTOMER_LATEST_SQL = f"""
SELECT * FROM ({CLEAN_CUSTOMER_SQL}) WHERE SSN IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY SSN ORDER BY LAST_UPDATED DESC) = 1
"""

RETIRE_CLOSED_CUSTOMERS_SQL = f"""
SELECT c.* FROM ({UPSERT_CUSTOMER_LATEST_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM cdw_sapp_customer_closure x WHERE x.SSN = c.SSN AND x.CLOSED_AT >= c.LAST_UPDATED)
"""


def transactions_as_of(txn: DataFrame, customers: DataFrame) -> DataFrame:
    """Transactions with the address that their customer had on that day.

    Versions are looked up once for each customer and day with transactions: such days and the days of
    versions are put in one order, in which each takes the version before it. A customer has no more
    of them than there are days, however many transactions there are, and Spark splits the days of a
    busy customer when the transactions are joined back.
    """
    txn_date = calendar_date("YEAR", "MONTH", "DAY").alias("txn_date")
    txn = txn.select("TRANSACTION_ID", txn_date, "CUST_SSN", transaction_type_column(txn).alias("TRANSACTION_TYPE"), "TRANSACTION_VALUE")
    address = F.struct("CUST_CITY", "CUST_STATE", "CUST_ZIP", F.col("LAST_UPDATED").alias("VERSION_FROM"))
    utc_day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("LAST_UPDATED") / 86400).cast("int"))
    versions = customers.where("SSN is not null").groupBy(F.col("SSN").alias("CUST_SSN"), utc_day.alias("txn_date")).agg(F.max_by(address, "LAST_UPDATED").alias("version"))
    asked = txn.where("txn_date is not null and CUST_SSN is not null").select("CUST_SSN", "txn_date").distinct()
    days = versions.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    # A version counts from its own day on.
    before = Window.partitionBy("CUST_SSN").orderBy("txn_date", "asked").rowsBetween(Window.unboundedPreceding, 0)
    found = days.withColumn("version", F.last("version", ignorenulls=True).over(before)).where("asked").drop("asked")
    return txn.join(found, ["CUST_SSN", "txn_date"], "left").select(
        "TRANSACTION_ID", "txn_date", "CUST_SSN", "TRANSACTION_TYPE", "TRANSACTION_VALUE",
        *[F.col(f"version.{c}").alias(c) for c in ("CUST_CITY", "CUST_STATE", "CUST_ZIP", "VERSION_FROM")],
    )


TRANSACTIONS_AS_OF_SQL = """
WITH t AS (SELECT TRANSACTION_ID, CUST_SSN, TANSACTION_TYPE AS TRANSACTION_TYPE, TRANSACTION_VALUE,
                  try_cast(printf('%04d-%02d-%02d', YEAR, MONTH, DAY) AS DATE) AS txn_date FROM cdw_sapp_creditcard),
v AS (SELECT DISTINCT SSN, CUST_CITY, CUST_STATE, CUST_ZIP, LAST_UPDATED FROM cdw_sapp_customer)
SELECT t.TRANSACTION_ID, t.txn_date, t.CUST_SSN, t.TRANSACTION_TYPE, t.TRANSACTION_VALUE,
       v.CUST_CITY, v.CUST_STATE, v.CUST_ZIP, v.LAST_UPDATED AS VERSION_FROM
FROM t ASOF LEFT JOIN v ON v.SSN = t.CUST_SSN AND v.LAST_UPDATED < t.txn_date + INTERVAL 1 DAY
"""


def link_customers(acquired: DataFrame, customers: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs of a ``MEMBER_NO`` of another bank and an ``SSN`` whose names and streets each differ by ``edits``
    characters at most, with the least sum of both as ``distance``. Any version of a customer may match; case and
    outer spaces don't count, and a NULL name or street matches nothing."""

    def person(df: DataFrame, key: str) -> DataFrame:
        first, last, street = (F.lower(F.trim(c)) for c in ("FIRST_NAME", "LAST_NAME", "STREET_NAME"))
        return df.select(key, F.concat(first, F.lit(" "), last).alias("name"), street.alias("street")).where("street is not null").distinct()

    pairs = join_similar(person(acquired, "MEMBER_NO"), person(customers.where("SSN is not null"), "SSN").withColumnRenamed("street", "other"), "name", edits)
    pairs = pairs.withColumn("more", F.levenshtein("street", "other", edits)).where("more >= 0")
    return pairs.groupBy("MEMBER_NO", "SSN").agg(F.min(F.col("edits") + F.col("more")).alias("distance"))


def card_sharing_groups(txn: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers connected through credit cards that they used or held, with their group's least SSN and its
    numbers of customers and cards. Customers connected with nobody are left out."""
    used = txn.select(F.col("CUST_SSN").cast("string").alias("SSN"), F.col("CREDIT_CARD_NO").cast("string").alias("card"))
    held = customers.select(F.col("SSN").cast("string"), F.col("CREDIT_CARD_NO").cast("string").alias("card"))
    links = used.unionByName(held).where("SSN != '' and card != ''").distinct()
    members = connected_groups(links, "SSN", "card")
    groups = members.groupBy("label").agg(F.min("SSN").alias("group_id"), F.count("*").alias("customers")).where("customers > 1")
    cards = links.join(members, "SSN").select("label", "card").distinct().groupBy("label").agg(F.count("*").alias("cards"))
    return members.join(groups.join(cards, "label"), "label").select("SSN", "group_id", "customers", "cards")


# --- jobs over a folder of tables ---------------------------------------------------


def run_upsert_customer_latest(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    return update_current(store or work_folder(spark, "upsert_customer", fresh=True), read_table(spark, base_dir, CUSTOMER))


def run_retire_closed_customers(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Merge customer versions and account closures into the current-customer collection."""
    store = store or work_folder(spark, "retire_customers", fresh=True)
    return update_current(store, read_table(spark, base_dir, CUSTOMER), read_table(spark, base_dir, CUSTOMER_CLOSURE))


def run_enrich_transactions_as_of(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Write the transactions with their customers' addresses of the day."""
    store = store or work_folder(spark, "enriched_as_of", fresh=True)
    transactions = read_table(spark, base_dir, CREDITCARD)
    enriched = transactions_as_of(transactions, read_table(spark, base_dir, CUSTOMER))
    return replace_table(enriched, store, "cdw_sapp_creditcard_as_of", transactions)


def run_link_acquired_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return link_customers(read_table(spark, base_dir, ACQUIRED_CUSTOMER), read_table(spark, base_dir, CUSTOMER))


def run_card_sharing_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return card_sharing_groups(read_table(spark, base_dir, CREDITCARD), read_table(spark, base_dir, CUSTOMER))
