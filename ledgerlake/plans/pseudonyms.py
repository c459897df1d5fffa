"""Copies of the bank's tables for analysts, without the numbers that tell who somebody is.

An SSN or card number becomes a keyed hash (HMAC-SHA-256). Equal numbers have equal tokens, so the copies can be
joined. Without the key nobody can go through all possible numbers to find the one behind a token. The key is
kept in the Python function that the tasks run: as a constant in a query plan it would end up in Spark's logs.
"""

from __future__ import annotations

import hashlib
import hmac
import secrets
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans.cardbank import transaction_type_column
from ledgerlake.plans.migration import replace_table
from ledgerlake.session import work_folder
from ledgerlake.sources.tables import CREDITCARD, CUSTOMER, read_table

TRANSACTIONS, CUSTOMERS = "pseudonymous_transactions", "pseudonymous_customers"


def tokens(key: bytes, kind: str) -> Callable[[str], Column]:
    """The token of a text column under ``key``. Numbers of another ``kind`` have other tokens. NULL stays NULL."""
    own = hmac.new(key, kind.encode(), hashlib.sha256).digest()

    @F.pandas_udf("string")
    def token(numbers: pd.Series) -> pd.Series:
        return numbers.map(lambda n: hmac.new(own, n.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    return token


def pseudonymous_transactions(txn: DataFrame, key: bytes) -> DataFrame:
    return txn.select(
        "TRANSACTION_ID", "DAY", "MONTH", "YEAR", tokens(key, "customer")("CUST_SSN").alias("customer_token"),
        tokens(key, "card")("CREDIT_CARD_NO").alias("card_token"), "BRANCH_CODE", transaction_type_column(txn).alias("TRANSACTION_TYPE"),
        "TRANSACTION_VALUE",
    )


def pseudonymous_customers(customers: DataFrame, key: bytes) -> DataFrame:
    return customers.select(
        tokens(key, "customer")("SSN").alias("customer_token"), tokens(key, "card")("CREDIT_CARD_NO").alias("card_token"), "CUST_STATE", "LAST_UPDATED"
    )


def run_pseudonymise_bank_tables(spark: SparkSession, base_dir: str, store: str | None = None, key: bytes | None = None) -> DataFrame:
    """Write both copies and return the transactions. Without a ``key`` a new one is made for this run and then
    forgotten, so its tokens match no other copy."""
    store, key = store or work_folder(spark, "pseudonymous", fresh=True), key or secrets.token_bytes(32)
    txn, customers = read_table(spark, base_dir, CREDITCARD), read_table(spark, base_dir, CUSTOMER)
    replace_table(pseudonymous_customers(customers, key), store, CUSTOMERS, customers)
    return replace_table(pseudonymous_transactions(txn, key), store, TRANSACTIONS, txn)
