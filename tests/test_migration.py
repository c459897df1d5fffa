"""Migration jobs: idempotent loads, merge laws, history laws, incremental marks."""

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import migration
from ledgerlake.sources.tables import read_table


def test_rerun_same_load_leaves_one_copy(spark, sf001, tmp_path):
    store = str(tmp_path / "s")
    n = read_table(spark, sf001, "cdw_sapp_branch").count()
    migration.run_migrate_branch(spark, sf001, store=store, load_id="L1")
    migration.run_migrate_branch(spark, sf001, store=store, load_id="L1")
    assert spark.read.parquet(f"{store}/cdw_sapp_branch").count() == n
    migration.run_migrate_branch(spark, sf001, store=store, load_id="L2")
    assert spark.read.parquet(f"{store}/cdw_sapp_branch").count() == 2 * n


def test_migrate_all_reports_counts_and_names_failures(spark, odd, tmp_path):
    store = str(tmp_path / "s")
    out = {r["table_name"]: r["rows_written"] for r in migration.run_migrate_all_tables(spark, odd, store=store).collect()}
    for table in ("cdw_sapp_branch", "cdw_sapp_creditcard", "cdw_sapp_customer"):
        assert out[table] == read_table(spark, odd, table).count()
    again = {r["table_name"]: r["rows_written"] for r in migration.run_migrate_all_tables(spark, odd, store=store).collect()}
    assert again == out
    sources = {t: read_table(spark, odd, t) for t in ("cdw_sapp_branch", "cdw_sapp_customer")}
    sources["cdw_sapp_creditcard"] = read_table(spark, odd, "cdw_sapp_creditcard").drop("DAY")
    with pytest.raises(RuntimeError, match="cdw_sapp_creditcard"):
        migration.migrate_all(spark, sources, str(tmp_path / "t"), "L")
    assert spark.read.parquet(str(tmp_path / "t" / "cdw_sapp_customer")).count() == sources["cdw_sapp_customer"].count()


def test_card_type_column_either_spelling(spark, sf0001):
    txn = read_table(spark, sf0001, "cdw_sapp_creditcard")
    a = migration.clean_card_txn(txn)
    b = migration.clean_card_txn(txn.withColumnRenamed("TANSACTION_TYPE", "TRANSACTION_TYPE"))
    assert a.exceptAll(b).count() == 0 and a.count() == b.count()


def test_history_laws(spark, odd):
    history = migration.customer_version_history(read_table(spark, odd, "cdw_sapp_customer"))
    rows = history.collect()
    by_ssn = {}
    for r in rows:
        by_ssn.setdefault(r["SSN"], []).append(r)
    for versions in by_ssn.values():
        versions.sort(key=lambda r: r["VALID_FROM"])
        assert sum(r["IS_CURRENT"] for r in versions) == 1
        for a, b in zip(versions, versions[1:]):
            assert a["VALID_TO"] == b["VALID_FROM"]
        assert versions[-1]["VALID_TO"] is None


def test_incremental_runs_union_to_full_load(spark, sf001, tmp_path):
    txn = read_table(spark, sf001, "cdw_sapp_creditcard")
    store = str(tmp_path / "s")
    first = migration.migrate_creditcard_incremental(spark, txn.where(F.col("TRANSACTION_ID") <= 5000), store)
    second = migration.migrate_creditcard_incremental(spark, txn, store)
    third = migration.migrate_creditcard_incremental(spark, txn, store)
    assert third.count() == 0
    full = migration.clean_card_txn(txn)
    assert first.unionByName(second).exceptAll(full).count() == 0
    assert first.count() + second.count() == full.count()
    # A restart before the mark was committed re-writes the same partition: no doubling.
    migration.migrate_creditcard_incremental(spark, txn, store, mark=5000, use_committed=False)
    assert spark.read.parquet(f"{store}/cdw_sapp_creditcard").count() == full.count()


def test_quarantine_reasons(spark, odd):
    rows = migration.quarantine_invalid_card_dates(read_table(spark, odd, "cdw_sapp_creditcard")).collect()
    assert {r["reason"] for r in rows} <= {"missing_part", "not_a_date"}
    for r in rows:
        if r["reason"] == "missing_part":
            assert None in (r["DAY"], r["MONTH"], r["YEAR"])


def test_incremental_first_run_on_empty_source(spark, sf0001, tmp_path):
    empty = read_table(spark, sf0001, "cdw_sapp_creditcard").where(F.lit(False))
    assert migration.migrate_creditcard_incremental(spark, empty, str(tmp_path / "s")).count() == 0


def test_customer_lookup_matches_plain_python(spark, odd):
    import datetime as dt

    from ledgerlake.plans import cardbank

    txn = read_table(spark, odd, "cdw_sapp_creditcard")
    ssn = cardbank.busiest_customer(txn)
    start, end = dt.date(2018, 3, 1), dt.date(2018, 9, 30)
    got = [tuple(r) for r in cardbank.customer_transactions_in_range(txn, ssn, start, end).collect()]
    expected = []
    for r in txn.where(F.col("CUST_SSN") == ssn).collect():
        try:
            day = dt.date(r["YEAR"], r["MONTH"], r["DAY"])
        except (TypeError, ValueError):
            continue
        if start <= day <= end:
            expected.append((r["TRANSACTION_ID"], day, r["TANSACTION_TYPE"], r["TRANSACTION_VALUE"], r["BRANCH_CODE"]))
    expected.sort(key=lambda t: (t[1], t[0]), reverse=True)
    assert got == expected and got
