"""Feed ingestion: every line accounted for, results equal a plain-Python parse."""

import collections
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import feeds

from test_delimited import tokenize


def python_classification(base):
    """Expected (dataset, outcome) counts of distinct data lines, parsed in plain Python."""
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT load_id, file_name, line_no, any_value(value) FROM '{os.path.join(base, 'feed_lines.parquet')}'"
        " GROUP BY ALL"
    ).fetchall()
    headers = {}
    for load, name, line_no, value in rows:
        if line_no == 0:
            text = value.decode("utf-8")
            headers[(load, name)] = text[1:] if text.startswith("﻿") else text
    out = collections.Counter()
    for load, name, line_no, value in rows:
        if line_no == 0:
            continue
        dataset = name.split(".")[0].split("_")[0]
        header = headers.get((load, name))
        try:
            text = value.decode("utf-8")
        except UnicodeDecodeError:
            out[(dataset, "malformed")] += 1
            continue
        d = "," if header is not None and "," in header else "\t"
        fields = tokenize(text, d) if text else None
        if fields is None:
            out[(dataset, "malformed")] += 1
        elif header is None:
            out[(dataset, "missing_header")] += 1
        else:
            width = len(header.split(d))
            out[(dataset, "accepted" if len(fields) == width else "too_many_fields" if len(fields) > width else "too_few_fields")] += 1
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reject_summary_and_ingest_counts(spark, request, folder, tmp_path):
    base = request.getfixturevalue(folder)
    expected = python_classification(base)
    summary = {(r["dataset"], r["reason"]): r["lines"] for r in feeds.run_feed_reject_summary(spark, base).collect()}
    assert summary == {k: v for k, v in expected.items() if k[1] != "accepted"}
    counts = feeds.run_ingest_all_feeds(spark, base, store=str(tmp_path / "store")).collect()
    for r in counts:
        assert r["accepted"] == expected.get((r["dataset"], "accepted"), 0)
        assert r["rejected"] == sum(v for (ds, o), v in expected.items() if ds == r["dataset"] and o != "accepted")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_line_accounting_law(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = feeds.run_feed_line_accounting(spark, base).collect()
    con = duckdb.connect()
    per_file = dict(
        ((r[0], r[1]), (r[2], r[3]))
        for r in con.execute(
            f"SELECT load_id, file_name, count(*), count(DISTINCT line_no) FROM '{os.path.join(base, 'feed_lines.parquet')}'"
            " GROUP BY ALL"
        ).fetchall()
    )
    assert len(rows) == len(per_file)
    for r in rows:
        assert r["distinct_lines"] == r["header_lines"] + r["accepted"] + r["rejected"]
        assert (r["delivered"], r["distinct_lines"]) == per_file[(r["load_id"], r["file_name"])]
        assert r["redelivered"] == r["delivered"] - r["distinct_lines"]


def test_collections_match_by_name_and_rerun_adds_nothing(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    first = feeds.run_ingest_benefits_cost_sharing(spark, sf001, store=store)
    n = first.count()
    again = feeds.run_ingest_benefits_cost_sharing(spark, sf001, store=store)
    assert again.count() == n
    part_three = again.where(F.col("file_name") == "BenefitsCostSharing_partThree.txt").limit(5).collect()
    assert all(r["BusinessYear"] and r["BusinessYear"].isdigit() and len(r["StateCode"]) == 2 for r in part_three)
    part_four = again.where(F.col("file_name") == "BenefitsCostSharing_partFour.txt")
    assert part_four.where(F.col("Explanation").isNotNull()).count() == 0
    rejects = feeds.read_rejects(spark, store).where(F.col("dataset") == "BenefitsCostSharing")
    assert {r["reason"] for r in rejects.collect()} <= {"malformed", "too_many_fields", "too_few_fields"}
    layouts = spark.read.parquet(os.path.join(store, feeds.LAYOUTS))
    assert layouts.count() == 4


def test_ingest_insurance_keeps_text(spark, sf001, tmp_path):
    rows = feeds.run_ingest_insurance(spark, sf001, store=str(tmp_path / "s"))
    assert rows.columns == ["load_id", "file_name", "line_no", "age", "sex", "bmi", "children", "smoker", "region", "charges"]
    assert rows.where(F.col("smoker").isNull()).count() == 0


def test_repair_law(spark, sf001):
    rows = feeds.run_repair_quoted_commas(spark, sf001).collect()
    assert rows
    con = duckdb.connect()
    originals = {
        (r[0], r[1], r[2]): r[3].decode("utf-8")
        for r in con.execute(
            f"SELECT load_id, file_name, line_no, any_value(value) FROM '{os.path.join(sf001, 'feed_lines.parquet')}'"
            " GROUP BY ALL"
        ).fetchall()
        if r[2] > 0 and r[1].endswith(".csv") or r[1] == "insurance.txt"
        if _utf8(r[3])
    }
    for r in rows:
        original = originals[(r["load_id"], r["file_name"], r["line_no"])]
        fields = tokenize(original, ",")
        if fields is None:
            assert r["repaired"] == original
        else:
            assert len(r["repaired"].split(",")) == len(fields)


def _utf8(b):
    try:
        b.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def test_publish_skips_committed_loads(spark, sf0001, tmp_path):
    log = str(tmp_path / "log")
    first = feeds.run_publish_feed_topics(spark, sf0001, log=log)
    assert first.count() > 0
    assert feeds.run_publish_feed_topics(spark, sf0001, log=log).count() == 0
    keys = spark.read.parquet(os.path.join(log, "messages")).select("key").distinct().count()
    assert keys == first.count()


def python_accepted_rows(base, dataset):
    """Expected collection rows of a dataset, parsed line by line in plain Python."""
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT load_id, file_name, line_no, any_value(value) FROM '{os.path.join(base, 'feed_lines.parquet')}'"
        f" WHERE starts_with(file_name, '{dataset}') GROUP BY ALL"
    ).fetchall()
    headers = {}
    for load, name, line_no, value in rows:
        if line_no == 0:
            text = value.decode("utf-8")
            headers[(load, name)] = text[1:] if text.startswith("﻿") else text
    out = []
    for load, name, line_no, value in rows:
        header = headers.get((load, name))
        if line_no == 0 or header is None:
            continue
        try:
            text = value.decode("utf-8")
        except UnicodeDecodeError:
            continue
        d = "," if "," in header else "\t"
        names = header.split(d)
        fields = tokenize(text, d) if text else None
        if fields is None or len(fields) != len(names):
            continue
        record = {}
        for n, f in zip(names, fields):
            record.setdefault(n, f)
        out.append((load, name, line_no, *[record.get(c) for c in feeds.DATASET_COLUMNS[dataset]]))
    return sorted(out, key=repr)


@pytest.mark.parametrize("dataset", sorted(feeds.DATASET_COLUMNS))
def test_collections_equal_plain_python_parse(spark, odd, tmp_path, dataset):
    jobs = {
        "ServiceArea": feeds.run_ingest_service_area,
        "BenefitsCostSharing": feeds.run_ingest_benefits_cost_sharing,
        "insurance": feeds.run_ingest_insurance,
        "Network": feeds.run_ingest_network,
        "PlanAttributes": feeds.run_ingest_plan_attributes,
    }
    got = sorted((tuple(r) for r in jobs[dataset](spark, odd, store=str(tmp_path / "s")).collect()), key=repr)
    assert got == python_accepted_rows(odd, dataset)


def python_repair(text):
    out, i, n, in_quote, field_start = [], 0, len(text), False, True
    while i < n:
        ch = text[i]
        if in_quote:
            if ch == '"' and i + 1 < n and text[i + 1] == '"':
                out.append('""')
                i += 2
                continue
            if ch == '"':
                in_quote = False
            out.append(" " if ch == "," else ch)
        else:
            if ch == '"' and field_start:
                in_quote = True
            out.append(ch)
            field_start = ch == ","
            i += 1
            continue
        field_start = False
        i += 1
    return text if in_quote else "".join(out)


def test_repair_matches_plain_python(spark, odd):
    con = duckdb.connect()
    lines = {
        (r[0], r[1], r[2]): r[3]
        for r in con.execute(
            f"SELECT load_id, file_name, line_no, any_value(value) FROM '{os.path.join(odd, 'feed_lines.parquet')}'"
            " WHERE line_no > 0 GROUP BY ALL"
        ).fetchall()
    }
    for r in feeds.run_repair_quoted_commas(spark, odd).collect():
        original = lines[(r["load_id"], r["file_name"], r["line_no"])].decode("utf-8")
        assert r["repaired"] == python_repair(original)


def test_header_only_dataset_is_reported(spark, tmp_path):
    import datetime as dt

    when = dt.datetime(2024, 1, 1)
    # Made-up feed lines: one file with only its header, one with a header and a data line.
    rows = [("L", "Network.csv", 0, b"a,b", when), ("L", "insurance.txt", 0, b"x,y", when), ("L", "insurance.txt", 1, b"1,2", when)]
    lines = spark.createDataFrame(rows, feeds.FEED_SCHEMA)
    summary, _ = feeds.ingest(spark, lines, str(tmp_path / "s"))
    assert sorted(tuple(r) for r in summary.collect()) == [("Network", 0, 0), ("insurance", 1, 0)]


def test_empty_fields_can_load_as_null(spark, tmp_path):
    import datetime as dt

    when = dt.datetime(2024, 1, 1)
    # Made-up insurance lines with empty fields.
    rows = [("L", "insurance.txt", 0, b"age,sex,bmi,children,smoker,region,charges", when),
            ("L", "insurance.txt", 1, b"30,,22.1,,no,,100.5", when)]
    lines = spark.createDataFrame(rows, feeds.FEED_SCHEMA)
    _, kept = feeds.ingest(spark, lines, str(tmp_path / "a"), ["insurance"])
    _, nulls = feeds.ingest(spark, lines, str(tmp_path / "b"), ["insurance"], empty_as_null=True)
    assert kept["insurance"].collect()[0]["sex"] == ""
    assert nulls["insurance"].collect()[0]["sex"] is None
