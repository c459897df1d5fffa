"""Reports over the card bank's tables: transactions, branches and customer versions.

Aggregations are pushed below joins where the result allows it (a per-branch total is
computed before the branch table is joined), rankings use the skew-safe operators of
:mod:`ledgerlake.operators.ranking`, and running totals the blocked sum of
:mod:`ledgerlake.operators.running`, because one card or branch may hold a large share of
all transactions.

Totals that the reports round to cents are summed as decimals: a double sum over billions
of amounts drifts by more than half a cent, a decimal sum is exact and does not depend on
how the rows are partitioned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.cleaning import calendar_date
from ledgerlake.operators.aggregates import non_null_keys
from ledgerlake.operators.ranking import rank_within, top_k_with_ties
from ledgerlake.operators.running import running_sum
from ledgerlake.sources.tables import BRANCH, CREDITCARD, CUSTOMER, read_table

# Exact sum type for amounts: 28 integer digits, 10 fractional.
EXACT_AMOUNT = "decimal(38,10)"


def transaction_type_column(txn: DataFrame) -> Column:
    """The transaction type, from the source's misspelt column or the corrected one."""
    return F.col("TANSACTION_TYPE") if "TANSACTION_TYPE" in txn.columns else F.col("TRANSACTION_TYPE")


def total_value() -> Column:
    """Sum of the non-NULL transaction values, 0.0 when there are none."""
    return F.coalesce(F.sum("TRANSACTION_VALUE"), F.lit(0.0))


def cents_total() -> Column:
    """Exact sum of the non-NULL values, rounded half up to cents, as a double."""
    exact = F.sum(F.col("TRANSACTION_VALUE").cast(EXACT_AMOUNT))
    return F.coalesce(F.round(exact, 2).cast("double"), F.lit(0.0))


def current_customer_fields(customers: DataFrame, *fields: str) -> DataFrame:
    """Per SSN, ``fields`` of its version with the greatest LAST_UPDATED.

    ``max_by`` is an ordinary aggregate with map-side partial aggregation, so no SSN's
    versions are ever gathered in one place. Rows sharing SSN and LAST_UPDATED are copies,
    so the pick is deterministic.
    """
    latest = F.max_by(F.struct(*[F.col(f) for f in fields]), F.col("LAST_UPDATED")).alias("_latest")
    return customers.where(F.col("SSN").isNotNull()).groupBy("SSN").agg(latest).select(
        "SSN", *[F.col(f"_latest.{f}").alias(f) for f in fields]
    )


# --- totals -------------------------------------------------------------------------


def transactions_by_type(txn: DataFrame) -> DataFrame:
    return (
        txn.withColumn("TRANSACTION_TYPE", transaction_type_column(txn))
        .where(F.col("TRANSACTION_TYPE").isNotNull())
        .groupBy("TRANSACTION_TYPE")
        .agg(F.count(F.lit(1)).alias("transactions"), total_value().alias("total_value"))
    )


TRANSACTIONS_BY_TYPE_SQL = """
SELECT TANSACTION_TYPE AS TRANSACTION_TYPE, count(*) AS transactions,
       coalesce(sum(TRANSACTION_VALUE), 0.0) AS total_value
FROM cdw_sapp_creditcard WHERE TANSACTION_TYPE IS NOT NULL GROUP BY TANSACTION_TYPE
"""


def transactions_by_branch_state(txn: DataFrame, branches: DataFrame) -> DataFrame:
    """Per branch state, transactions and their total value.

    Transactions are first reduced to one row per branch code (partial aggregation), so
    the join with the branch table moves one row per branch, not per transaction.
    """
    per_branch = (
        non_null_keys(txn, ["BRANCH_CODE"])
        .groupBy("BRANCH_CODE")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("TRANSACTION_VALUE").alias("v"))
    )
    states = branches.select("BRANCH_CODE", "BRANCH_STATE").where(F.col("BRANCH_STATE").isNotNull())
    return (
        per_branch.join(states, "BRANCH_CODE", "inner")
        .groupBy("BRANCH_STATE")
        .agg(F.sum("n").alias("transactions"), F.coalesce(F.sum("v"), F.lit(0.0)).alias("total_value"))
    )


TRANSACTIONS_BY_BRANCH_STATE_SQL = """
SELECT b.BRANCH_STATE, count(*) AS transactions, coalesce(sum(t.TRANSACTION_VALUE), 0.0) AS total_value
FROM cdw_sapp_creditcard t JOIN cdw_sapp_branch b ON t.BRANCH_CODE = b.BRANCH_CODE
WHERE b.BRANCH_STATE IS NOT NULL GROUP BY b.BRANCH_STATE
"""


def monthly_branch_totals(txn: DataFrame) -> DataFrame:
    return (
        non_null_keys(txn, ["BRANCH_CODE", "YEAR", "MONTH"])
        .groupBy("BRANCH_CODE", "YEAR", "MONTH")
        .agg(F.count(F.lit(1)).alias("transactions"), total_value().alias("total_value"))
    )


MONTHLY_BRANCH_TOTALS_SQL = """
SELECT BRANCH_CODE, YEAR, MONTH, count(*) AS transactions,
       coalesce(sum(TRANSACTION_VALUE), 0.0) AS total_value
FROM cdw_sapp_creditcard
WHERE BRANCH_CODE IS NOT NULL AND YEAR IS NOT NULL AND MONTH IS NOT NULL
GROUP BY BRANCH_CODE, YEAR, MONTH
"""


def customer_monthly_bill(txn: DataFrame) -> DataFrame:
    return (
        non_null_keys(txn, ["CREDIT_CARD_NO", "YEAR", "MONTH"])
        .groupBy("CREDIT_CARD_NO", "YEAR", "MONTH")
        .agg(F.count(F.lit(1)).alias("transactions"), total_value().alias("bill"))
    )


CUSTOMER_MONTHLY_BILL_SQL = """
SELECT CREDIT_CARD_NO, YEAR, MONTH, count(*) AS transactions,
       coalesce(sum(TRANSACTION_VALUE), 0.0) AS bill
FROM cdw_sapp_creditcard
WHERE CREDIT_CARD_NO IS NOT NULL AND YEAR IS NOT NULL AND MONTH IS NOT NULL
GROUP BY CREDIT_CARD_NO, YEAR, MONTH
"""


def branch_month_over_month(txn: DataFrame) -> DataFrame:
    """Monthly branch totals next to the previous calendar month's total and the change.

    The previous month is found by an equi-join on (branch, previous year and month) of the
    monthly totals with themselves: exact for gaps and year ends, and it joins one row per
    branch-month rather than per transaction.
    """
    monthly = monthly_branch_totals(txn).select("BRANCH_CODE", "YEAR", "MONTH", "total_value")
    previous = monthly.select(
        "BRANCH_CODE",
        F.when(F.col("MONTH") == 12, F.col("YEAR") + 1).otherwise(F.col("YEAR")).alias("YEAR"),
        F.when(F.col("MONTH") == 12, F.lit(1)).otherwise(F.col("MONTH") + 1).alias("MONTH"),
        F.col("total_value").alias("prev_total"),
    )
    return monthly.join(previous, ["BRANCH_CODE", "YEAR", "MONTH"], "left").select(
        "BRANCH_CODE",
        "YEAR",
        "MONTH",
        "total_value",
        "prev_total",
        (F.col("total_value") - F.col("prev_total")).alias("change"),
    )


BRANCH_MONTH_OVER_MONTH_SQL = """
WITH m AS (
  SELECT BRANCH_CODE, YEAR, MONTH, coalesce(sum(TRANSACTION_VALUE), 0.0) AS total_value
  FROM cdw_sapp_creditcard
  WHERE BRANCH_CODE IS NOT NULL AND YEAR IS NOT NULL AND MONTH IS NOT NULL
  GROUP BY BRANCH_CODE, YEAR, MONTH)
SELECT m.BRANCH_CODE, m.YEAR, m.MONTH, m.total_value, p.total_value AS prev_total,
       m.total_value - p.total_value AS change
FROM m LEFT JOIN m p ON p.BRANCH_CODE = m.BRANCH_CODE
  AND p.YEAR = CASE WHEN m.MONTH = 1 THEN m.YEAR - 1 ELSE m.YEAR END
  AND p.MONTH = CASE WHEN m.MONTH = 1 THEN 12 ELSE m.MONTH - 1 END
"""


# --- rankings -----------------------------------------------------------------------


def top_transactions_per_branch(txn: DataFrame, k: int = 3) -> DataFrame:
    """Each branch's ``k`` largest transactions by value, every tie at the cut kept."""
    rows = non_null_keys(txn, ["BRANCH_CODE", "TRANSACTION_VALUE"]).select(
        "BRANCH_CODE", "TRANSACTION_ID", "TRANSACTION_VALUE"
    )
    return top_k_with_ties(rows, ["BRANCH_CODE"], "TRANSACTION_VALUE", k, "value_rank")


TOP_TRANSACTIONS_PER_BRANCH_SQL = """
SELECT BRANCH_CODE, TRANSACTION_ID, TRANSACTION_VALUE, value_rank FROM (
  SELECT BRANCH_CODE, TRANSACTION_ID, TRANSACTION_VALUE,
         CAST(rank() OVER (PARTITION BY BRANCH_CODE ORDER BY TRANSACTION_VALUE DESC) AS INTEGER) AS value_rank
  FROM cdw_sapp_creditcard WHERE BRANCH_CODE IS NOT NULL AND TRANSACTION_VALUE IS NOT NULL)
WHERE value_rank <= 3
"""


def top_branches_by_value(txn: DataFrame, branches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` branches with the greatest total value (cents), names attached, ties kept."""
    totals = non_null_keys(txn, ["BRANCH_CODE"]).groupBy("BRANCH_CODE").agg(cents_total().alias("total_value"))
    top = top_k_with_ties(totals, [], "total_value", k, "branch_rank")
    names = branches.select("BRANCH_CODE", "BRANCH_NAME")
    return top.join(names, "BRANCH_CODE", "left").select("BRANCH_CODE", "BRANCH_NAME", "total_value", "branch_rank")


TOP_BRANCHES_BY_VALUE_SQL = """
SELECT t.BRANCH_CODE, b.BRANCH_NAME, t.total_value, t.branch_rank FROM (
  SELECT BRANCH_CODE, total_value,
         CAST(rank() OVER (ORDER BY total_value DESC) AS INTEGER) AS branch_rank FROM (
    SELECT BRANCH_CODE,
           coalesce(CAST(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(38,10))), 2) AS DOUBLE), 0.0) AS total_value
    FROM cdw_sapp_creditcard WHERE BRANCH_CODE IS NOT NULL GROUP BY BRANCH_CODE)) t
LEFT JOIN cdw_sapp_branch b ON b.BRANCH_CODE = t.BRANCH_CODE
WHERE t.branch_rank <= 10
"""


def customer_spend_rank_by_state(txn: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers ranked by total spend within their current state (equal spends share)."""
    spend = (
        txn.where(F.col("CUST_SSN").isNotNull())
        .groupBy(F.col("CUST_SSN").alias("SSN"))
        .agg(cents_total().alias("spend"))
    )
    states = current_customer_fields(customers, "CUST_STATE").where(F.col("CUST_STATE").isNotNull())
    kept = spend.join(states, "SSN", "inner")
    return rank_within(kept, ["CUST_STATE"], "spend", "state_rank").select("CUST_STATE", "SSN", "spend", "state_rank")


CUSTOMER_SPEND_RANK_BY_STATE_SQL = """
WITH cur AS (SELECT SSN, CUST_STATE FROM cdw_sapp_customer
             QUALIFY row_number() OVER (PARTITION BY SSN ORDER BY LAST_UPDATED DESC) = 1),
sp AS (SELECT CUST_SSN AS SSN,
              coalesce(CAST(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(38,10))), 2) AS DOUBLE), 0.0) AS spend
       FROM cdw_sapp_creditcard WHERE CUST_SSN IS NOT NULL GROUP BY CUST_SSN)
SELECT cur.CUST_STATE, sp.SSN, sp.spend,
       CAST(rank() OVER (PARTITION BY cur.CUST_STATE ORDER BY sp.spend DESC) AS INTEGER) AS state_rank
FROM sp JOIN cur ON cur.SSN = sp.SSN WHERE cur.CUST_STATE IS NOT NULL
"""


def card_running_balance(txn: DataFrame) -> DataFrame:
    """Per card, the running total in (YEAR, MONTH, DAY, TRANSACTION_ID) order.

    Split at day boundaries: a card with a large share of all transactions is summed in as
    many tasks as it has days.
    """
    kept = non_null_keys(txn, ["CREDIT_CARD_NO", "YEAR", "MONTH", "DAY"]).select(
        "CREDIT_CARD_NO", "TRANSACTION_ID", "YEAR", "MONTH", "DAY", "TRANSACTION_VALUE"
    )
    out = running_sum(
        kept, ["CREDIT_CARD_NO"], ["YEAR", "MONTH", "DAY"], ["TRANSACTION_ID"], F.col("TRANSACTION_VALUE"), "running_total"
    )
    return out.select("CREDIT_CARD_NO", "TRANSACTION_ID", "YEAR", "MONTH", "DAY", "running_total")


CARD_RUNNING_BALANCE_SQL = """
SELECT CREDIT_CARD_NO, TRANSACTION_ID, YEAR, MONTH, DAY,
       sum(coalesce(TRANSACTION_VALUE, 0.0)) OVER (PARTITION BY CREDIT_CARD_NO
           ORDER BY YEAR, MONTH, DAY, TRANSACTION_ID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM cdw_sapp_creditcard
WHERE CREDIT_CARD_NO IS NOT NULL AND YEAR IS NOT NULL AND MONTH IS NOT NULL AND DAY IS NOT NULL
"""


def customers_by_state(customers: DataFrame) -> DataFrame:
    """Per state, distinct customers whose latest version places them there."""
    current = current_customer_fields(customers, "CUST_STATE").where(F.col("CUST_STATE").isNotNull())
    return current.groupBy("CUST_STATE").agg(F.count(F.lit(1)).alias("customers"))


CUSTOMERS_BY_STATE_SQL = """
SELECT CUST_STATE, count(*) AS customers FROM (
  SELECT SSN, CUST_STATE FROM cdw_sapp_customer
  QUALIFY row_number() OVER (PARTITION BY SSN ORDER BY LAST_UPDATED DESC) = 1)
WHERE CUST_STATE IS NOT NULL GROUP BY CUST_STATE
"""


def card_spend_by_type_and_state(txn: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer's current state and transaction type: transactions and total value.

    Transactions are pre-aggregated per (SSN, type) before the join, so a customer with a
    very large share of the transactions reaches the join as a handful of rows; the
    customer side is one row per SSN. Transactions whose SSN has no customer, or whose
    customer's current state is NULL, are left out.
    """
    per_customer = (
        txn.withColumn("TRANSACTION_TYPE", transaction_type_column(txn))
        .where(F.col("CUST_SSN").isNotNull() & F.col("TRANSACTION_TYPE").isNotNull())
        .groupBy(F.col("CUST_SSN").alias("SSN"), "TRANSACTION_TYPE")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("TRANSACTION_VALUE").alias("v"))
    )
    states = current_customer_fields(customers, "CUST_STATE").where(F.col("CUST_STATE").isNotNull())
    return (
        per_customer.join(states, "SSN", "inner")
        .groupBy("CUST_STATE", "TRANSACTION_TYPE")
        .agg(F.sum("n").alias("transactions"), F.coalesce(F.sum("v"), F.lit(0.0)).alias("total_value"))
    )


CARD_SPEND_BY_TYPE_AND_STATE_SQL = """
WITH cur AS (SELECT SSN, CUST_STATE FROM cdw_sapp_customer
             QUALIFY row_number() OVER (PARTITION BY SSN ORDER BY LAST_UPDATED DESC) = 1)
SELECT cur.CUST_STATE, t.TANSACTION_TYPE AS TRANSACTION_TYPE, count(*) AS transactions,
       coalesce(sum(t.TRANSACTION_VALUE), 0.0) AS total_value
FROM cdw_sapp_creditcard t JOIN cur ON cur.SSN = t.CUST_SSN
WHERE cur.CUST_STATE IS NOT NULL AND t.TANSACTION_TYPE IS NOT NULL
GROUP BY cur.CUST_STATE, t.TANSACTION_TYPE
"""


def branch_daily_peaks(txn: DataFrame) -> DataFrame:
    """Per branch, the real calendar day(s) with the greatest total value (ties kept).

    Daily totals (cents, exact) are one row per branch-day, so a branch has no more rows to rank than
    there are days. Transactions without a real date are left out.
    """
    day = calendar_date("YEAR", "MONTH", "DAY")
    daily = (
        non_null_keys(txn, ["BRANCH_CODE"])
        .withColumn("txn_date", day)
        .where(F.col("txn_date").isNotNull())
        .groupBy("BRANCH_CODE", "txn_date")
        .agg(F.count(F.lit(1)).alias("transactions"), cents_total().alias("total_value"))
    )
    top = top_k_with_ties(daily, ["BRANCH_CODE"], "total_value", 1, "_rank")
    return top.select("BRANCH_CODE", "txn_date", "transactions", "total_value")


BRANCH_DAILY_PEAKS_SQL = """
WITH d AS (
  SELECT BRANCH_CODE, make_date(YEAR, MONTH, DAY) AS txn_date, count(*) AS transactions,
         coalesce(CAST(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(38,10))), 2) AS DOUBLE), 0.0) AS total_value
  FROM cdw_sapp_creditcard
  WHERE BRANCH_CODE IS NOT NULL AND YEAR IS NOT NULL AND MONTH BETWEEN 1 AND 12 AND DAY >= 1
    AND DAY <= day(last_day(make_date(YEAR, MONTH, 1)))
  GROUP BY 1, 2)
SELECT BRANCH_CODE, txn_date, transactions, total_value FROM d
QUALIFY rank() OVER (PARTITION BY BRANCH_CODE ORDER BY total_value DESC) = 1
"""


# --- lookups ------------------------------------------------------------------------


def customer_transactions_in_range(txn: DataFrame, ssn: str, date_from: dt.date, date_to: dt.date) -> DataFrame:
    """One customer's transactions with a real date in [date_from, date_to], newest first.

    The SSN test is a plain equality on a source column, so it reaches the Parquet scan as
    a pushed filter and row groups of other customers are skipped.
    """
    txn_date = calendar_date("YEAR", "MONTH", "DAY")
    return (
        txn.where(F.col("CUST_SSN") == F.lit(ssn))
        .select(
            "TRANSACTION_ID",
            txn_date.alias("txn_date"),
            transaction_type_column(txn).alias("TRANSACTION_TYPE"),
            "TRANSACTION_VALUE",
            "BRANCH_CODE",
        )
        .where(F.col("txn_date").between(F.lit(date_from), F.lit(date_to)))
        .orderBy(F.col("txn_date").desc(), F.col("TRANSACTION_ID").desc())
    )


def busiest_customer(txn: DataFrame) -> str | None:
    """The SSN with the most transactions (smallest on ties): a lookup default."""
    top = (
        txn.where(F.col("CUST_SSN").isNotNull())
        .groupBy("CUST_SSN")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("CUST_SSN"))
        .limit(1)
        .collect()
    )
    return top[0]["CUST_SSN"] if top else None


# --- jobs over a folder of tables ---------------------------------------------------


def run_transactions_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return transactions_by_type(read_table(spark, base_dir, CREDITCARD))


def run_transactions_by_branch_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return transactions_by_branch_state(read_table(spark, base_dir, CREDITCARD), read_table(spark, base_dir, BRANCH))


def run_monthly_branch_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_branch_totals(read_table(spark, base_dir, CREDITCARD))


def run_customer_monthly_bill(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_monthly_bill(read_table(spark, base_dir, CREDITCARD))


def run_branch_month_over_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return branch_month_over_month(read_table(spark, base_dir, CREDITCARD))


def run_top_transactions_per_branch(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_transactions_per_branch(read_table(spark, base_dir, CREDITCARD))


def run_top_branches_by_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_branches_by_value(read_table(spark, base_dir, CREDITCARD), read_table(spark, base_dir, BRANCH))


def run_customer_spend_rank_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_spend_rank_by_state(read_table(spark, base_dir, CREDITCARD), read_table(spark, base_dir, CUSTOMER))


def run_card_running_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return card_running_balance(read_table(spark, base_dir, CREDITCARD))


def run_card_spend_by_type_and_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return card_spend_by_type_and_state(read_table(spark, base_dir, CREDITCARD), read_table(spark, base_dir, CUSTOMER))


def run_branch_daily_peaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return branch_daily_peaks(read_table(spark, base_dir, CREDITCARD))


def run_customers_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers_by_state(read_table(spark, base_dir, CUSTOMER))


def run_customer_transactions_in_range(
    spark: SparkSession,
    base_dir: str,
    ssn: str | None = None,
    date_from: dt.date = dt.date(2018, 1, 1),
    date_to: dt.date = dt.date(2018, 12, 31),
) -> DataFrame:
    """Look up one customer's transactions; without an SSN, the busiest customer's."""
    txn = read_table(spark, base_dir, CREDITCARD)
    ssn = ssn if ssn is not None else busiest_customer(txn)
    return customer_transactions_in_range(txn, ssn or "", date_from, date_to)
