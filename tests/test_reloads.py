"""Loading again replaces exactly what the same load wrote before."""

import datetime as dt

import pytest

from ledgerlake.plans import feeds, marketplace, migration
from ledgerlake.sources import http_lines
from ledgerlake.sources.collections import write_collection
from ledgerlake.sources.message_log import publish_to_log
from ledgerlake.sources.tables import read_table

AT = dt.datetime(2024, 1, 1)


def lines(spark, load, name, *texts):
    return spark.createDataFrame([(load, name, i, t.encode(), AT) for i, t in enumerate(texts)], feeds.FEED_SCHEMA)


def test_unknown_file_and_extra_column_are_loaded(spark, tmp_path):
    store = str(tmp_path)
    log = lines(spark, "1", "Rate.csv", "Plan,Rate", "a,1", "b,2").union(lines(spark, "1", "insurance.txt", "age\tplan", "30\tx"))
    summary, _ = feeds.ingest(spark, log, store)
    assert {tuple(r) for r in summary.collect()} == {("Rate", 2, 0), ("insurance", 1, 0)}
    assert [tuple(r)[3:] for r in feeds.read_dataset(spark, store, "Rate").orderBy("line_no").collect()] == [("a", "1"), ("b", "2")]
    assert "plan" in feeds.stored_columns(spark, store, "insurance")


def test_any_header_is_loaded_in_full(spark, tmp_path):
    # Made-up files: repeated names, names that differ in case, names of the line identity, a header that isn't UTF-8.
    log = lines(spark, "1", "ServiceArea.csv", "county,County,load_id,County,", "a,b,c,d,e", "short").union(lines(spark, "2", "ServiceArea_b.csv", "State,county", "x,y"))
    broken = spark.createDataFrame([("1", "Rate.csv", 0, b"a\xff,b", AT), ("1", "Rate.csv", 1, b"1,2", AT), ("1", "Rate.csv", 2, b'"', AT), ("3", "Late.csv", 4, b"", AT)], feeds.FEED_SCHEMA)
    summary, loaded = feeds.ingest(spark, log.union(broken), str(tmp_path))
    assert {tuple(r) for r in summary.collect()} == {("ServiceArea", 2, 1), ("Rate", 0, 2), ("Late", 0, 1)}
    documents = {r.load_id: [tuple(f) for f in r.document] for r in feeds.read_documents(spark, str(tmp_path)).where("reason is null and line_no > 0").collect()}
    assert documents == {"1": [("county", "a"), ("County", "b"), ("load_id", "c"), ("County", "d"), ("", "e")], "2": [("State", "x"), ("county", "y")]}
    assert {r.load_id: r.County for r in loaded["ServiceArea"].collect()} == {"1": "b", "2": None}
    assert {r.reason for r in feeds.read_rejects(spark, str(tmp_path)).where("dataset <> 'ServiceArea'").collect()} == {"missing_header"}


def test_a_file_that_lost_its_lines_replaces_them(spark, tmp_path):
    for texts in (("a,b", "1,2", "bad"), ("a,b",)):
        feeds.ingest(spark, lines(spark, "1", "Rate.csv", *texts), str(tmp_path))
    assert feeds.read_dataset(spark, str(tmp_path), "Rate").count() == 0 == feeds.read_rejects(spark, str(tmp_path)).count()


def test_parts_and_datasets_loaded_one_by_one_stay(spark, tmp_path):
    store = str(tmp_path)
    for name in ("BenefitsCostSharing_partOne.txt", "BenefitsCostSharing_partTwo.txt", "Rate.csv"):
        for _ in range(2):
            feeds.ingest(spark, lines(spark, "01", name, "PlanId\tStateCode" if "part" in name else "PlanId,StateCode", "p\tNY" if "part" in name else "p,NY"), store)
    assert feeds.read_dataset(spark, store, "BenefitsCostSharing").count() == 2
    layouts = spark.read.schema("load_id string, file_name string, dataset string").parquet(f"{store}/{feeds.LAYOUTS}")
    assert layouts.count() == 3 and {r.load_id for r in layouts.collect()} == {"01"}


def test_load_ids_are_text_and_empty_loads_replace(spark, sf0001, tmp_path):
    store, branches = str(tmp_path), read_table(spark, sf0001, "cdw_sapp_branch")
    schema = migration.clean_branch(branches).schema
    for load in ("1", "01"):
        migration.migrate(branches.limit(3), "cdw_sapp_branch", store, load)
    assert migration.read_load(spark, store, "cdw_sapp_branch", "1", schema).count() == 3
    migration.migrate(branches.limit(0), "cdw_sapp_branch", store, "1")
    assert migration.read_load(spark, store, "cdw_sapp_branch", "1", schema).count() == 0
    assert migration.read_load(spark, store, "cdw_sapp_branch", "01", schema).count() == 3


def test_incremental_load_goes_on_after_a_full_one(spark, sf0001, tmp_path):
    store = str(tmp_path)
    assert migration.run_migrate_creditcard(spark, sf0001, store=store).count() > 0
    assert migration.run_migrate_creditcard_incremental(spark, sf0001, store=store).count() == 0


def test_committed_load_with_a_number_as_id_is_sent_once(spark, tmp_path):
    feed = lines(spark, "20240101", "Network.csv", "a,b", "1,2")
    send = lambda: publish_to_log(spark, feeds.publishable_messages(feed), feeds.file_layouts(feed), str(tmp_path)).count()
    assert send() == 1 and send() == 0


def test_cut_off_download_fails(monkeypatch):
    class Response:
        status, headers = 200, {"Content-Length": "1000"}

        def __enter__(self):
            return self

        def __exit__(self, *_):
            return None

        def __iter__(self):
            return iter([b"short\n"])

    asked = []
    monkeypatch.setattr(http_lines.urllib.request, "urlopen", lambda url, timeout: asked.append(url) or Response())
    reader = http_lines.FeedFilesDataSource({"base_url": "http://host/folder", "files": '["a.csv"]'}).reader(None)
    with pytest.raises(OSError, match="announced 1000"):
        list(reader.read(reader.partitions()[0]))
    assert asked == ["http://host/folder/a.csv"]


def test_numbers_followed_by_a_line_break_are_set_aside(spark):
    row = lambda age: (age, "female", "20.5", "0", "no", "north", "10.0")
    people = spark.createDataFrame([row("12"), row("12\n")], "age string, sex string, bmi string, children string, smoker string, region string, charges string")
    assert people.where(people.age.rlike(marketplace.INTEGER_TEXT)).count() == 1
