"""Sources and sinks: JDBC scan, collections, SQL views, part union, topic log."""

import os

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlake.functions import delimited as dl
from ledgerlake.operators.aggregates import aligned_ratio
from ledgerlake.operators.sets import union_parts
from ledgerlake.plans import feeds
from ledgerlake.sources import jdbc
from ledgerlake.sources.collections import read_collection, write_collection
from ledgerlake.sources.message_log import subscribe_log
from ledgerlake.sources.tables import read_table, register_views


def test_partitioned_jdbc_scan_round_trip(spark, sf001):
    # An embedded in-memory Derby database lives inside this JVM: no server, no port.
    url = "jdbc:derby:memory:bank;create=true"
    branches = read_table(spark, sf001, "cdw_sapp_branch")
    branches.write.format("jdbc").options(url=url, dbtable="BRANCHES", driver="org.apache.derby.jdbc.EmbeddedDriver").mode("overwrite").save()
    back = jdbc.read_jdbc_table(
        spark, url, "BRANCHES", driver="org.apache.derby.jdbc.EmbeddedDriver",
        partition_column="BRANCH_CODE", lower_bound=1, upper_bound=10, num_partitions=4,
    )
    assert back.rdd.getNumPartitions() == 4
    got = sorted(tuple(r) for r in back.select("BRANCH_CODE", "BRANCH_ZIP", "BRANCH_PHONE").collect())
    want = sorted(tuple(r) for r in branches.select("BRANCH_CODE", "BRANCH_ZIP", "BRANCH_PHONE").collect())
    assert got == want


def test_jdbc_options_need_all_partitioning_parts():
    import pytest

    with pytest.raises(ValueError):
        jdbc.jdbc_options("jdbc:x", "t", partition_column="id")


def test_collection_round_trip_keeps_nulls_and_types(spark, odd, tmp_path):
    customers = read_table(spark, odd, "cdw_sapp_customer")
    store = str(tmp_path)
    write_collection(customers, store, "cdw_sapp_customer", load_id="L")
    schema = StructType(list(customers.schema.fields) + [StructField("load_id", StringType())])
    back = read_collection(spark, store, "cdw_sapp_customer", schema).drop("load_id")
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in customers.schema]
    assert back.exceptAll(customers).count() == 0 and back.count() == customers.count()


def test_sql_views(spark, sf001):
    register_views(spark, sf001, ("insurance",))
    n = spark.sql("SELECT count(*) AS n FROM insurance WHERE smoker = 'yes'").collect()[0]["n"]
    assert n == read_table(spark, sf001, "insurance").where("smoker = 'yes'").count()


def test_union_parts_by_name(spark):
    a = spark.createDataFrame([("1", "x")], "id string, name string")
    b = spark.createDataFrame([("y", "2"), ("y", "2")], "name string, id string")
    c = spark.createDataFrame([("3",)], "id string")
    rows = sorted(tuple(r) for r in union_parts([a, b, c]).collect())
    assert rows == [("1", "x"), ("2", "y"), ("2", "y"), ("3", None)]


def test_aligned_ratio_leaves_gaps(spark):
    den = spark.createDataFrame([("a", 4), ("b", 2)], "k string, n long")
    num = spark.createDataFrame([("a", 1), ("c", 5)], "k string, s long")
    got = {r["k"]: r["ratio"] for r in aligned_ratio(num, den, ["k"], "s", "n", "ratio").collect()}
    assert got == {"a": 0.25, "b": None, "c": None}


def test_payload_round_trip(spark):
    df = spark.createDataFrame([("a,é",), ("",)], "t string")
    back = df.select(dl.decode_payload(dl.encode_line(F.col("t"))).alias("t"))
    assert [r["t"] for r in back.collect()] == ["a,é", ""]
    bad = spark.createDataFrame([(bytearray(b"\xff\xfe"),)], "v binary")
    assert bad.select(dl.decode_payload(F.col("v"))).collect()[0][0] is None


def test_subscribed_topics_replay_published_lines(spark, sf0001, tmp_path):
    log = str(tmp_path / "log")
    published = feeds.run_publish_feed_topics(spark, sf0001, log=log)
    stream = subscribe_log(spark, log, ["insurance"])
    query = stream.writeStream.format("memory").queryName("insurance_topic").trigger(availableNow=True).start()
    query.awaitTermination()
    got = spark.table("insurance_topic")
    assert got.count() == published.where(F.col("topic") == "insurance").count()
    assert got.where(F.col("line_no") == 0).count() == 0
    headers = spark.read.parquet(os.path.join(log, "_headers"))
    assert headers.where(F.col("topic") == "insurance").count() == 1


def test_partition_sizing(spark, sf001):
    from ledgerlake.session import configure_for_input, folder_bytes, shuffle_partitions_for

    assert shuffle_partitions_for(0) == 200
    assert shuffle_partitions_for(100 * 1024**4) == 200_000
    assert shuffle_partitions_for(1024**4) == 4096
    assert folder_bytes(spark, sf001) > 0
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        settings = configure_for_input(spark, 10 * 1024**3)
        assert spark.conf.get("spark.sql.shuffle.partitions") == settings["spark.sql.shuffle.partitions"] == "200"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_command_line_lists_and_runs(spark, sf0001, capsys, tmp_path):
    from ledgerlake import cli

    assert cli.main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "smoker_rate_by_region" in listed and "ingest_all_feeds" in listed
    out = str(tmp_path / "rates")
    assert cli.main(["smoker_rate_by_region", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_migrate_from_jdbc_source(spark, sf001, tmp_path):
    from ledgerlake.plans import migration

    # An embedded in-memory Derby database inside this JVM stands in for the bank's server.
    url = "jdbc:derby:memory:bank_migrate;create=true"
    driver = "org.apache.derby.jdbc.EmbeddedDriver"
    customers = read_table(spark, sf001, "cdw_sapp_customer")
    customers.write.format("jdbc").options(url=url, dbtable="CDW_SAPP_CUSTOMER", driver=driver).mode("overwrite").save()
    source = jdbc.read_jdbc_table(spark, url, "CDW_SAPP_CUSTOMER", driver=driver)
    store = str(tmp_path / "s")
    migration.migrate(source, "cdw_sapp_customer", store, "L")
    schema = migration.clean_customer(customers).schema
    got = migration.read_load(spark, store, "cdw_sapp_customer", "L", schema)
    want = migration.clean_customer(customers)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_fetcher_numbers_lines_and_keeps_bytes(spark, tmp_path):
    import pytest

    from ledgerlake.sources import http_lines

    served = tmp_path / "served"
    served.mkdir()
    # Made-up file content: a BOM header, CRLF endings, an empty line and bytes that are not UTF-8.
    (served / "ServiceArea.csv").write_bytes(b"\xef\xbb\xbfa,b\r\n1,2\r\n\r\n\xff\xfe,3\r\n4,\"x, y\"\n5,6")
    (served / "insurance.txt").write_bytes(b"h1\th2\n")
    lines = http_lines.fetch_feed_files(
        spark, f"file://{served}/", ["ServiceArea.csv", "insurance.txt"], load_id="L1", batch_lines=4
    )
    got = sorted((r["file_name"], r["line_no"], bytes(r["value"])) for r in lines.collect())
    assert got == [
        ("ServiceArea.csv", 0, b"\xef\xbb\xbfa,b"), ("ServiceArea.csv", 1, b"1,2"), ("ServiceArea.csv", 2, b""),
        ("ServiceArea.csv", 3, b"\xff\xfe,3"), ("ServiceArea.csv", 4, b'4,"x, y"'), ("ServiceArea.csv", 5, b"5,6"),
        ("insurance.txt", 0, b"h1\th2"),
    ]
    assert lines.rdd.getNumPartitions() == 2
    assert {r["load_id"] for r in lines.collect()} == {"L1"}
    landed = http_lines.land_lines(lines, str(tmp_path / "landed"))
    assert spark.read.parquet(landed).count() == 7
    with pytest.raises(Exception):
        http_lines.fetch_feed_files(spark, f"file://{served}/", ["missing.csv"]).collect()


def test_one_scan_fetches_the_files_of_many_loads(spark, tmp_path):
    from ledgerlake.sources import http_lines

    # Made-up loads; both hold a file of the same name.
    for load_id, name, text in [("L 1", "a.csv", b"x\n1\n"), ("L2", "a.csv", b"x\n2\n"), ("L2", "b%20.csv", b"y\n")]:
        (tmp_path / load_id).mkdir(exist_ok=True)
        (tmp_path / load_id / name).write_bytes(text)
    lines = http_lines.fetch_feed_files(spark, f"file://{tmp_path}", [("L 1", "a.csv"), ("L2", "a.csv"), ("L2", "b%20.csv")])
    assert lines.rdd.getNumPartitions() == 3
    got = sorted((r["load_id"], r["file_name"], r["line_no"], bytes(r["value"])) for r in lines.collect())
    assert got == [("L 1", "a.csv", 0, b"x"), ("L 1", "a.csv", 1, b"1"), ("L2", "a.csv", 0, b"x"), ("L2", "a.csv", 1, b"2"), ("L2", "b%20.csv", 0, b"y")]


def test_mongo_options_name_the_collection():
    from ledgerlake.sources.collections import mongo_options

    assert mongo_options("mongodb://h:27017", "bank", "cdw_sapp_branch") == {
        "connection.uri": "mongodb://h:27017", "database": "bank", "collection": "cdw_sapp_branch",
    }
