"""A stream that keeps a single report ends with the result of the batch."""

from collections import Counter

from pyspark.sql import functions as F

from ledgerlake.plans import feeds, marketplace
from ledgerlake.sources.tables import read_table
from ledgerlake.streaming import feed_stream


def test_benefits_and_insurance_equal_the_batch(spark, odd, tmp_path):
    batch, store = str(tmp_path / "batch"), str(tmp_path / "store")
    feeds.run_ingest_all_feeds(spark, odd, store=batch)
    benefits = feeds.read_dataset(spark, batch, "BenefitsCostSharing").where("StateCode is not null")
    want = {r[0]: r[1] for r in benefits.groupBy("StateCode").agg(F.count("BenefitName")).collect()}
    assert {r[0]: r[1] for r in feed_stream.run_stream_benefits_by_state(spark, odd, store).collect()} == want and want

    want = sorted(map(tuple, marketplace.rows_by_region(feeds.read_dataset(spark, batch, "insurance")).collect()))
    rates = feed_stream.run_stream_insurance_smoker_rate(spark, odd, store).collect()
    assert sorted((r["region"], r["rows"], r["smokers"]) for r in rates) == want and want


def test_arrivals_equal_a_plain_count(spark, odd, tmp_path):
    lines = read_table(spark, odd, "feed_lines").select("load_id", "file_name", "line_no", "fetched_at").collect()
    seen, new, again = set(), Counter(), Counter()
    for load_id, file_name, line_no, fetched_at in sorted(lines, key=lambda r: r["fetched_at"]):
        at = file_name.split(".")[0].split("_")[0], fetched_at.replace(minute=0, second=0, microsecond=0)
        (again if (load_id, file_name, line_no) in seen else new)[at] += 1
        seen.add((load_id, file_name, line_no))
    want = {at: (new[at], again[at]) for at in new | again}
    got = feed_stream.run_stream_feed_arrivals(spark, odd, str(tmp_path)).collect()
    assert {(r["dataset"], r["hour"]): (r["new_lines"], r["redeliveries"]) for r in got} == want
