"""Migrating the card bank's relational tables into document collections.

Each table has one cleaning transform (a single projection: no shuffle, fully inside
whole-stage code generation) and is appended to the collection named after the table,
stamped with a load id. Collections are overwritten per load-id partition, so re-running a
load leaves exactly one copy of its rows.

Beyond the plain copy this module builds the customer change history, loads transactions incrementally behind a committed
high-water mark, quarantines impossible transaction dates, checks card references, and
builds a wide enriched transaction table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerlake.functions.cleaning import (
    date_key,
    default_zip,
    format_phone7,
    format_phone10,
    lower_case,
    street_address,
    title_case,
    valid_calendar_date,
)
from ledgerlake.plans.cardbank import current_customer_fields, transaction_type_column
from ledgerlake.session import work_folder
from ledgerlake.sources.collections import read_collection, write_collection
from ledgerlake.sources.tables import BRANCH, CREDITCARD, CUSTOMER, read_table

# --- cleaning transforms ------------------------------------------------------------


def clean_branch(df: DataFrame) -> DataFrame:
    """Default missing ZIP codes and punctuate phone numbers; other columns pass through."""
    return df.select(
        "BRANCH_CODE",
        "BRANCH_NAME",
        "BRANCH_STREET",
        "BRANCH_CITY",
        "BRANCH_STATE",
        default_zip("BRANCH_ZIP").alias("BRANCH_ZIP"),
        format_phone10("BRANCH_PHONE").alias("BRANCH_PHONE"),
        "LAST_UPDATED",
    )


CLEAN_BRANCH_SQL = """
SELECT BRANCH_CODE, BRANCH_NAME, BRANCH_STREET, BRANCH_CITY, BRANCH_STATE,
       coalesce(CAST(BRANCH_ZIP AS VARCHAR), '999999') AS BRANCH_ZIP,
       '(' || substring(BRANCH_PHONE, 1, 3) || ')-' || substring(BRANCH_PHONE, 4, 3) || '-'
           || substring(BRANCH_PHONE, 7, 4) AS BRANCH_PHONE,
       LAST_UPDATED
FROM cdw_sapp_branch
"""


def clean_card_txn(df: DataFrame) -> DataFrame:
    """Fold DAY, MONTH and YEAR into the ddMMyyyy ``TIMEID`` and name the type column
    ``TRANSACTION_TYPE`` (the source may spell it either way)."""
    return df.select(
        "TRANSACTION_ID",
        date_key("DAY", "MONTH", "YEAR").alias("TIMEID"),
        "CREDIT_CARD_NO",
        "CUST_SSN",
        "BRANCH_CODE",
        transaction_type_column(df).alias("TRANSACTION_TYPE"),
        "TRANSACTION_VALUE",
    )


CLEAN_CARD_TXN_SQL = """
SELECT TRANSACTION_ID,
       left(lpad(CAST(DAY AS VARCHAR), 2, '0'), 2) || left(lpad(CAST(MONTH AS VARCHAR), 2, '0'), 2)
           || CAST(YEAR AS VARCHAR) AS TIMEID,
       CREDIT_CARD_NO, CUST_SSN, BRANCH_CODE, TANSACTION_TYPE AS TRANSACTION_TYPE, TRANSACTION_VALUE
FROM cdw_sapp_creditcard
"""


def clean_customer_columns() -> list[Column]:
    return [
        F.col("SSN"),
        title_case("FIRST_NAME").alias("FIRST_NAME"),
        lower_case("MIDDLE_NAME").alias("MIDDLE_NAME"),
        title_case("LAST_NAME").alias("LAST_NAME"),
        F.col("CREDIT_CARD_NO"),
        street_address("APT_NO", "STREET_NAME").alias("CUST_STREET"),
        F.col("CUST_CITY"),
        F.col("CUST_STATE"),
        F.col("CUST_COUNTRY"),
        F.col("CUST_ZIP"),
        format_phone7("CUST_PHONE").alias("CUST_PHONE"),
        F.col("CUST_EMAIL"),
        F.col("LAST_UPDATED"),
    ]


CUSTOMER_COLUMNS = [
    "SSN", "FIRST_NAME", "MIDDLE_NAME", "LAST_NAME", "CREDIT_CARD_NO", "CUST_STREET", "CUST_CITY", "CUST_STATE",
    "CUST_COUNTRY", "CUST_ZIP", "CUST_PHONE", "CUST_EMAIL", "LAST_UPDATED",
]


def clean_customer(df: DataFrame) -> DataFrame:
    """Recase names, join apartment and street, punctuate the 7-digit phone."""
    return df.select(*clean_customer_columns())


CLEAN_CUSTOMER_SQL = """
SELECT SSN,
       list_aggr(list_transform(string_split(FIRST_NAME, ' '), lambda w: upper(w[1]) || lower(w[2:])),
                 'string_agg', ' ') AS FIRST_NAME,
       lower(MIDDLE_NAME) AS MIDDLE_NAME,
       list_aggr(list_transform(string_split(LAST_NAME, ' '), lambda w: upper(w[1]) || lower(w[2:])),
                 'string_agg', ' ') AS LAST_NAME,
       CREDIT_CARD_NO, APT_NO || ' ' || STREET_NAME AS CUST_STREET, CUST_CITY, CUST_STATE, CUST_COUNTRY, CUST_ZIP,
       substring(CUST_PHONE, 1, 3) || '-' || substring(CUST_PHONE, 4, 4) AS CUST_PHONE, CUST_EMAIL, LAST_UPDATED
FROM cdw_sapp_customer
"""


TRANSFORMS: dict[str, Callable[[DataFrame], DataFrame]] = {
    BRANCH: clean_branch,
    CREDITCARD: clean_card_txn,
    CUSTOMER: clean_customer,
}


# --- migration ----------------------------------------------------------------------


def migrate(source: DataFrame, table: str, store: str, load_id: str, transform: Callable[[DataFrame], DataFrame] | None = None) -> str:
    """Clean ``source`` with the transform for ``table`` and write it to the collection named
    after the table, as load ``load_id``. Returns the collection path; raises on failure.

    A load of transactions also records the greatest TRANSACTION_ID, seen as it is written, so that
    incremental loads go on from it."""
    transform = transform or TRANSFORMS.get(table)
    if transform is None:
        raise KeyError(f"no transform for table {table!r}")
    cleaned = source.transform(transform)
    if table != CREDITCARD:
        return write_collection(cleaned, store, table, load_id=load_id, source=source)
    seen = Observation()
    path = write_collection(cleaned.observe(seen, F.max("TRANSACTION_ID").alias("mark")), store, table, load_id=load_id, source=source)
    mark = seen.get["mark"]
    if mark is not None:
        write_collection(source.sparkSession.createDataFrame([(CREDITCARD, int(mark), load_id)], MARK_SCHEMA), store, MARKS)
    return path


def read_load(spark: SparkSession, store: str, table: str, load_id: str, schema: StructType) -> DataFrame:
    """The rows, of the given ``schema``, that load ``load_id`` wrote to collection ``table``; no rows
    for an empty load. Load ids are text: '1' and '01' are different loads."""
    schema = StructType(list(schema.fields) + [StructField("load_id", StringType())])
    return read_collection(spark, store, table, schema).where(F.col("load_id") == F.lit(load_id)).drop("load_id")


def migrate_all(spark: SparkSession, sources: dict[str, DataFrame], store: str, load_id: str) -> DataFrame:
    """Migrate every table under one load id; report rows written per table.

    A failing table does not stop the others; after all have run, the failures are raised
    together, naming each table.
    """
    failures: dict[str, Exception] = {}
    counts: list[tuple[str, int]] = []
    for table, source in sources.items():
        try:
            migrate(source, table, store, load_id)
            schema = source.transform(TRANSFORMS[table]).schema
            counts.append((table, read_load(spark, store, table, load_id, schema).count()))
        except Exception as exc:
            failures[table] = exc
    if failures:
        names = ", ".join(sorted(failures))
        raise RuntimeError(f"migration failed for {names}: {failures}") from next(iter(failures.values()))
    schema = StructType([StructField("table_name", StringType(), False), StructField("rows_written", LongType(), False)])
    return spark.createDataFrame(counts, schema)


# --- change history -----------------------------------------------------------------


def next_within(df: DataFrame, group_cols: list[str], order_col: str, block: Column, out_col: str) -> DataFrame:
    """Add ``out_col``: the next greater ``order_col`` value of the same group, or NULL.

    Rows are first split into (group, block) partitions, where ``block`` is a coarse,
    order-preserving bucket of ``order_col`` (a month of timestamps). Inside a block the
    next value comes from ``lead``; the last row of a block takes the first value of the
    group's next block, found over one row per (group, block). A group with a large share
    of the rows is thus spread over as many tasks as it has blocks. ``order_col`` must be
    unique within a group.
    """
    keyed = df.withColumn("_block", block)
    inside = Window.partitionBy(*group_cols, "_block").orderBy(order_col)
    with_next = keyed.withColumn("_next_in_block", F.lead(order_col).over(inside))
    firsts = keyed.groupBy(*group_cols, "_block").agg(F.min(order_col).alias("_first"))
    following = Window.partitionBy(*group_cols).orderBy("_block")
    next_blocks = firsts.withColumn("_next_block_first", F.lead("_first").over(following)).drop("_first")
    return (
        with_next.join(next_blocks, [*group_cols, "_block"], "inner")
        .withColumn(out_col, F.coalesce("_next_in_block", "_next_block_first"))
        .drop("_block", "_next_in_block", "_next_block_first")
    )


def customer_version_history(customers: DataFrame) -> DataFrame:
    """Every distinct customer version with the interval during which it was current."""
    versions = customers.where(F.col("SSN").isNotNull()).dropDuplicates(["SSN", "LAST_UPDATED"])
    with_next = next_within(versions, ["SSN"], "LAST_UPDATED", F.date_trunc("month", "LAST_UPDATED"), "VALID_TO")
    return with_next.select(
        "SSN",
        F.col("LAST_UPDATED").alias("VALID_FROM"),
        "VALID_TO",
        F.col("VALID_TO").isNull().alias("IS_CURRENT"),
        title_case("FIRST_NAME").alias("FIRST_NAME"),
        lower_case("MIDDLE_NAME").alias("MIDDLE_NAME"),
        title_case("LAST_NAME").alias("LAST_NAME"),
        "CREDIT_CARD_NO",
        street_address("APT_NO", "STREET_NAME").alias("CUST_STREET"),
        "CUST_CITY",
        "CUST_STATE",
        "CUST_ZIP",
        format_phone7("CUST_PHONE").alias("CUST_PHONE"),
        "CUST_EMAIL",
    )


CUSTOMER_VERSION_HISTORY_SQL = """
WITH v AS (SELECT * FROM cdw_sapp_customer WHERE SSN IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY SSN, LAST_UPDATED) = 1),
h AS (SELECT *, lead(LAST_UPDATED) OVER (PARTITION BY SSN ORDER BY LAST_UPDATED) AS VALID_TO FROM v)
SELECT SSN, LAST_UPDATED AS VALID_FROM, VALID_TO, VALID_TO IS NULL AS IS_CURRENT,
       list_aggr(list_transform(string_split(FIRST_NAME, ' '), lambda w: upper(w[1]) || lower(w[2:])),
                 'string_agg', ' ') AS FIRST_NAME,
       lower(MIDDLE_NAME) AS MIDDLE_NAME,
       list_aggr(list_transform(string_split(LAST_NAME, ' '), lambda w: upper(w[1]) || lower(w[2:])),
                 'string_agg', ' ') AS LAST_NAME,
       CREDIT_CARD_NO, APT_NO || ' ' || STREET_NAME AS CUST_STREET, CUST_CITY, CUST_STATE, CUST_ZIP,
       substring(CUST_PHONE, 1, 3) || '-' || substring(CUST_PHONE, 4, 4) AS CUST_PHONE, CUST_EMAIL
FROM h
"""


def replace_table(df: DataFrame, store: str, name: str, source: DataFrame) -> DataFrame:
    """Make ``df`` the whole content of collection ``name`` and read it back. The earlier content
    stays until the new one is complete. ``source`` is the table that ``df`` has a row for each row of."""
    write_collection(df, store, name, load_id="current", source=source)
    return read_load(df.sparkSession, store, name, "current", df.schema)


# --- incremental transaction load ---------------------------------------------------

MARKS = "_high_water_marks"
MARK_SCHEMA = StructType(
    [
        StructField("collection", StringType(), False),
        StructField("mark", LongType(), True),
        StructField("load_id", StringType(), False),
    ]
)


def committed_mark(spark: SparkSession, store: str, collection: str = CREDITCARD) -> int | None:
    """The last committed high-water mark (a TRANSACTION_ID) of ``collection``, if any."""
    marks = read_collection(spark, store, MARKS, MARK_SCHEMA).where(F.col("collection") == collection)
    row = marks.agg(F.max("mark").alias("m")).collect()[0]
    return row["m"]


def migrate_creditcard_incremental(
    spark: SparkSession, source: DataFrame, store: str, mark: int | None = None, *, use_committed: bool = True
) -> DataFrame:
    """Append transactions newer than the high-water mark; return the rows this run appended.

    The load id is derived from the starting mark, so a run that stops after its append
    but before committing the new mark re-writes the same partition on restart instead of
    appending twice. The new mark is committed only after the append has committed.
    """
    if mark is None and use_committed:
        mark = committed_mark(spark, store)
    fresh = source if mark is None else source.where(F.col("TRANSACTION_ID") > F.lit(mark))
    load_id = f"after-{'start' if mark is None else mark}"
    migrate(fresh, CREDITCARD, store, load_id)
    return read_load(spark, store, CREDITCARD, load_id, clean_card_txn(fresh).schema)


# --- quarantine, reference checks, enrichment ---------------------------------------


def quarantine_invalid_card_dates(txn: DataFrame) -> DataFrame:
    """Transactions whose parts form no real date: 'missing_part' or 'not_a_date'."""
    valid = valid_calendar_date("YEAR", "MONTH", "DAY")
    reason = F.when(valid.isNull(), F.lit("missing_part")).when(~valid, F.lit("not_a_date"))
    return txn.select("TRANSACTION_ID", "DAY", "MONTH", "YEAR", reason.alias("reason")).where(F.col("reason").isNotNull())


QUARANTINE_INVALID_CARD_DATES_SQL = """
SELECT TRANSACTION_ID, DAY, MONTH, YEAR,
       CASE WHEN DAY IS NULL OR MONTH IS NULL OR YEAR IS NULL THEN 'missing_part' ELSE 'not_a_date' END AS reason
FROM cdw_sapp_creditcard
WHERE DAY IS NULL OR MONTH IS NULL OR YEAR IS NULL
   OR try_cast(printf('%04d-%02d-%02d', YEAR, MONTH, DAY) AS DATE) IS NULL
   OR MONTH NOT BETWEEN 1 AND 12 OR DAY < 1
"""


def card_reference_check(txn: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Transactions pointing to an unknown customer, an unknown branch, or a card that no
    version of the named customer holds. Lookups are distinct key sets joined to the
    transactions; AQE broadcasts a side when its measured size is small and splits hot
    join keys (a customer with many transactions) otherwise."""
    known_ssn = customers.select("SSN").where(F.col("SSN").isNotNull()).distinct().withColumn("_has_customer", F.lit(True))
    known_card = (
        customers.select("SSN", "CREDIT_CARD_NO")
        .where(F.col("SSN").isNotNull() & F.col("CREDIT_CARD_NO").isNotNull())
        .distinct()
        .withColumn("_has_card", F.lit(True))
    )
    known_branch = (
        branches.select("BRANCH_CODE").where(F.col("BRANCH_CODE").isNotNull()).distinct().withColumn("_has_branch", F.lit(True))
    )
    t = txn.select("TRANSACTION_ID", "CUST_SSN", "CREDIT_CARD_NO", "BRANCH_CODE")
    joined = (
        t.join(known_ssn, t["CUST_SSN"] == known_ssn["SSN"], "left")
        .drop("SSN")
        .join(known_card.withColumnRenamed("SSN", "_ssn").withColumnRenamed("CREDIT_CARD_NO", "_card"),
              (F.col("CUST_SSN") == F.col("_ssn")) & (F.col("CREDIT_CARD_NO") == F.col("_card")), "left")
        .join(known_branch, "BRANCH_CODE", "left")
    )
    has_customer = F.coalesce(F.col("_has_customer"), F.lit(False))
    flags = joined.select(
        "TRANSACTION_ID",
        (~has_customer).alias("missing_customer"),
        (~F.coalesce(F.col("_has_branch"), F.lit(False))).alias("missing_branch"),
        (has_customer & ~F.coalesce(F.col("_has_card"), F.lit(False))).alias("card_mismatch"),
    )
    return flags.where(F.col("missing_customer") | F.col("missing_branch") | F.col("card_mismatch"))


CARD_REFERENCE_CHECK_SQL = """
SELECT TRANSACTION_ID, missing_customer, missing_branch, card_mismatch FROM (
  SELECT t.TRANSACTION_ID,
         NOT EXISTS (SELECT 1 FROM cdw_sapp_customer c WHERE c.SSN = t.CUST_SSN) AS missing_customer,
         NOT EXISTS (SELECT 1 FROM cdw_sapp_branch b WHERE b.BRANCH_CODE = t.BRANCH_CODE) AS missing_branch,
         EXISTS (SELECT 1 FROM cdw_sapp_customer c WHERE c.SSN = t.CUST_SSN)
           AND NOT EXISTS (SELECT 1 FROM cdw_sapp_customer c WHERE c.SSN = t.CUST_SSN
                           AND c.CREDIT_CARD_NO = t.CREDIT_CARD_NO) AS card_mismatch
  FROM cdw_sapp_creditcard t)
WHERE missing_customer OR missing_branch OR card_mismatch
"""


def enrich_transactions(txn: DataFrame, branches: DataFrame, customers: DataFrame) -> DataFrame:
    """Cleaned transactions with the branch's state and the customer's current state and ZIP.

    Left joins keep every transaction. The branch side is one row per branch; the customer
    side one row per SSN (``max_by``), so neither join multiplies rows.
    """
    cleaned = clean_card_txn(txn)
    branch_state = branches.select("BRANCH_CODE", "BRANCH_STATE").dropDuplicates(["BRANCH_CODE"])
    current = current_customer_fields(customers, "CUST_STATE", "CUST_ZIP").withColumnRenamed("SSN", "CUST_SSN")
    return cleaned.join(branch_state, "BRANCH_CODE", "left").join(current, "CUST_SSN", "left").select(
        "TRANSACTION_ID",
        "TIMEID",
        "TRANSACTION_TYPE",
        "TRANSACTION_VALUE",
        "CREDIT_CARD_NO",
        "CUST_SSN",
        "BRANCH_CODE",
        "BRANCH_STATE",
        "CUST_STATE",
        "CUST_ZIP",
    )


ENRICH_TRANSACTIONS_SQL = """
WITH cur AS (SELECT SSN, CUST_STATE, CUST_ZIP FROM cdw_sapp_customer
             QUALIFY row_number() OVER (PARTITION BY SSN ORDER BY LAST_UPDATED DESC) = 1)
SELECT t.TRANSACTION_ID,
       left(lpad(CAST(t.DAY AS VARCHAR), 2, '0'), 2) || left(lpad(CAST(t.MONTH AS VARCHAR), 2, '0'), 2)
           || CAST(t.YEAR AS VARCHAR) AS TIMEID,
       t.TANSACTION_TYPE AS TRANSACTION_TYPE, t.TRANSACTION_VALUE, t.CREDIT_CARD_NO, t.CUST_SSN,
       t.BRANCH_CODE, b.BRANCH_STATE, cur.CUST_STATE, cur.CUST_ZIP
FROM cdw_sapp_creditcard t
LEFT JOIN cdw_sapp_branch b ON b.BRANCH_CODE = t.BRANCH_CODE
LEFT JOIN cur ON cur.SSN = t.CUST_SSN
"""


# --- jobs ---------------------------------------------------------------------------


def _run_migrate(spark: SparkSession, base_dir: str, table: str, store: str | None, load_id: str) -> DataFrame:
    store = store or work_folder(spark, "migrate", fresh=True)
    source = read_table(spark, base_dir, table)
    migrate(source, table, store, load_id)
    return read_load(spark, store, table, load_id, source.transform(TRANSFORMS[table]).schema)


def run_migrate_branch(spark: SparkSession, base_dir: str, store: str | None = None, load_id: str = "initial") -> DataFrame:
    return _run_migrate(spark, base_dir, BRANCH, store, load_id)


def run_migrate_creditcard(spark: SparkSession, base_dir: str, store: str | None = None, load_id: str = "initial") -> DataFrame:
    return _run_migrate(spark, base_dir, CREDITCARD, store, load_id)


def run_migrate_customer(spark: SparkSession, base_dir: str, store: str | None = None, load_id: str = "initial") -> DataFrame:
    return _run_migrate(spark, base_dir, CUSTOMER, store, load_id)


def run_migrate_all_tables(spark: SparkSession, base_dir: str, store: str | None = None, load_id: str = "initial") -> DataFrame:
    store = store or work_folder(spark, "migrate_all", fresh=True)
    sources = {t: read_table(spark, base_dir, t) for t in (BRANCH, CREDITCARD, CUSTOMER)}
    return migrate_all(spark, sources, store, load_id)


def run_customer_version_history(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    store = store or work_folder(spark, "customer_history", fresh=True)
    customers = read_table(spark, base_dir, CUSTOMER)
    return replace_table(customer_version_history(customers), store, "cdw_sapp_customer_history", customers.where("SSN is not null"))


def run_migrate_creditcard_incremental(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    store = store or work_folder(spark, "incremental", fresh=True)
    return migrate_creditcard_incremental(spark, read_table(spark, base_dir, CREDITCARD), store)


def run_quarantine_invalid_card_dates(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    store = store or work_folder(spark, "quarantine", fresh=True)
    invalid = quarantine_invalid_card_dates(read_table(spark, base_dir, CREDITCARD))
    write_collection(invalid, store, "cdw_sapp_creditcard_quarantine", load_id="initial")
    return read_load(spark, store, "cdw_sapp_creditcard_quarantine", "initial", invalid.schema)


def run_card_reference_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return card_reference_check(
        read_table(spark, base_dir, CREDITCARD), read_table(spark, base_dir, CUSTOMER), read_table(spark, base_dir, BRANCH)
    )


def run_enrich_transactions(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    store = store or work_folder(spark, "enriched", fresh=True)
    transactions = read_table(spark, base_dir, CREDITCARD)
    enriched = enrich_transactions(transactions, read_table(spark, base_dir, BRANCH), read_table(spark, base_dir, CUSTOMER))
    return replace_table(enriched, store, "cdw_sapp_creditcard_enriched", transactions)
