"""Pseudonymous copies join like the originals and keep no number."""

from pyspark.sql import functions as F

from ledgerlake.plans import pseudonyms
from ledgerlake.sources.tables import read_table

KEY = b"a key made up for this test"


def test_copies_join_like_the_originals(spark, odd, tmp_path):
    copy = pseudonyms.run_pseudonymise_bank_tables(spark, odd, str(tmp_path), KEY)
    customers = spark.read.parquet(str(tmp_path / pseudonyms.CUSTOMERS)).drop("load_id")
    txn, known = read_table(spark, odd, "cdw_sapp_creditcard"), read_table(spark, odd, "cdw_sapp_customer")
    assert copy.count() == txn.count() and customers.count() == known.count()
    assert customers.columns == ["customer_token", "card_token", "CUST_STATE", "LAST_UPDATED"]
    pairs = txn.join(known, F.col("CUST_SSN") == F.col("SSN")).select("TRANSACTION_ID", "LAST_UPDATED")
    assert copy.join(customers, "customer_token").select("TRANSACTION_ID", "LAST_UPDATED").exceptAll(pairs).count() == 0
    assert copy.join(customers, "customer_token").count() == pairs.count() > 0
    counts = lambda df, *columns: df.agg(*[F.count_distinct(c) for c in columns], *[F.count(c) for c in columns]).first()
    assert tuple(counts(copy, "customer_token", "card_token")) == tuple(counts(txn, "CUST_SSN", "CREDIT_CARD_NO"))


def test_tokens_depend_on_the_key_alone(spark, sf0001, tmp_path, capfd):
    run = lambda name, key: {r.TRANSACTION_ID: r.card_token for r in pseudonyms.run_pseudonymise_bank_tables(spark, sf0001, str(tmp_path / name), key).collect()}
    first = run("a", KEY)
    assert run("b", KEY) == first and not set(run("c", b"another").values()) & set(first.values())
    plan = pseudonyms.pseudonymous_transactions(read_table(spark, sf0001, "cdw_sapp_creditcard"), KEY)._jdf.queryExecution().toString()
    assert KEY.decode() not in plan and KEY.hex() not in plan.lower()
