"""The checkpointed stream ends equal to the batch jobs, across restarts and retries."""

import glob
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.functions import delimited as dl
from ledgerlake.plans import feeds, marketplace
from ledgerlake.sources import message_log
from ledgerlake.sources.tables import read_table
from ledgerlake.streaming import feed_stream as fs


def land_in_arrival_order(spark, base, folder, pieces=4):
    """Split the line log into single Parquet files by arrival time, as a fetcher lands them."""
    lines = read_table(spark, base, "feed_lines")
    order = Window.orderBy("fetched_at", "load_id", "file_name", "line_no")
    ordered = lines.withColumn("_piece", F.ntile(pieces).over(order))
    paths = []
    for piece in range(1, pieces + 1):
        out = os.path.join(folder, f"piece-{piece}")
        ordered.where(F.col("_piece") == piece).drop("_piece").coalesce(1).write.parquet(out)
        (part,) = glob.glob(os.path.join(out, "part-*.parquet"))
        target = os.path.join(folder, f"part-{piece:03d}.parquet")
        os.rename(part, target)
        paths.append(target)
    return paths


def batch_counts(spark, base, tmp):
    return sorted(tuple(r) for r in feeds.run_ingest_all_feeds(spark, base, store=str(tmp / "batch")).collect())


def test_stream_with_restart_equals_batch(spark, odd, tmp_path):
    staged = tmp_path / "staged"
    paths = land_in_arrival_order(spark, odd, str(staged))
    landing = tmp_path / "landing"
    landing.mkdir()
    store = str(tmp_path / "stream")
    # First run sees half of the files, then stops; the restart picks up the rest.
    for p in paths[:2]:
        os.rename(p, landing / os.path.basename(p))
    fs.run_feed_stream(spark, str(landing), store, max_files_per_trigger=1)
    for p in paths[2:]:
        os.rename(p, landing / os.path.basename(p))
    fs.run_feed_stream(spark, str(landing), store, max_files_per_trigger=1)
    fs.run_feed_stream(spark, str(landing), store, max_files_per_trigger=1)  # nothing new: adds nothing
    got = sorted(tuple(r) for r in fs.ingest_counts(spark, store).collect())
    assert got == batch_counts(spark, odd, tmp_path)

    batch_store = str(tmp_path / "batch")
    for dataset in feeds.DATASET_COLUMNS:
        a = feeds.read_dataset(spark, store, dataset)
        b = feeds.read_dataset(spark, batch_store, dataset)
        assert a.count() == b.count()
        assert a.exceptAll(b).count() == 0

    insurance = feeds.read_dataset(spark, batch_store, "insurance")
    expected_rates = sorted(tuple(r) for r in marketplace.rows_by_region(insurance).collect())
    got_rates = sorted((r["region"], r["rows"], r["smokers"]) for r in fs.insurance_smoker_rate(spark, store).collect())
    assert got_rates == expected_rates


def land(lines, folder, name):
    """Put ``lines`` into a landing folder as one new file."""
    lines.coalesce(1).write.parquet(os.path.join(folder, name))
    (part,) = glob.glob(os.path.join(folder, name, "part-*.parquet"))
    os.rename(part, os.path.join(folder, f"{name}.parquet"))


def forget_last_commit(checkpoint):
    """Make the stream's last micro-batch run again, as after a failure before its commit."""
    commits = os.path.join(checkpoint, "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_retried_batch_is_written_once(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, "feed_lines")
    landing, store = str(tmp_path / "landing"), str(tmp_path / "s")
    batch = sorted(tuple(r) for r in feeds.run_ingest_all_feeds(spark, sf0001, store=str(tmp_path / "b")).collect())
    counts = lambda: sorted(tuple(r) for r in fs.ingest_counts(spark, store).collect())
    land(lines.where(F.col("line_no") > 0), landing, "data")  # data before headers
    fs.run_feed_stream(spark, landing, store)
    # Until the headers come, all lines count as rejected, and are listed so.
    assert {(d, 0, a + r) for d, a, r in batch if a + r} == set(counts())
    assert {r["reason"] for r in feeds.read_rejects(spark, store).collect()} == {"missing_header"}
    land(lines.where(F.col("line_no") == 0), landing, "headers")
    fs.run_feed_stream(spark, landing, store)
    assert counts() == batch
    forget_last_commit(os.path.join(store, fs.CHECKPOINT))
    fs.run_feed_stream(spark, landing, store)  # the same batch again
    assert counts() == batch
    land(lines, landing, "again")  # everything redelivered
    fs.run_feed_stream(spark, landing, store)
    assert counts() == batch
    rejects = feeds.read_rejects(spark, store)
    assert rejects.exceptAll(feeds.read_rejects(spark, str(tmp_path / "b"))).count() == 0 and rejects.count() == sum(r for _, _, r in batch)


def test_arrivals_count_each_delivery_once(spark, sf001, tmp_path):
    rows = fs.run_stream_feed_arrivals(spark, sf001, str(tmp_path / "s")).collect()
    total = read_table(spark, sf001, "feed_lines").count()
    distinct = read_table(spark, sf001, "feed_lines").select("load_id", "file_name", "line_no").distinct().count()
    assert sum(r["new_lines"] for r in rows) == distinct
    assert sum(r["new_lines"] + r["redeliveries"] for r in rows) == total


def brute_force_arrivals(base):
    """Per (dataset, UTC hour): deliveries that are the earliest of their line, and the rest."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(f"""
        SELECT split_part(split_part(file_name, '.', 1), '_', 1) AS dataset,
               date_trunc('hour', fetched_at) AS hour,
               count(*) FILTER (WHERE rn = 1) AS new_lines, count(*) FILTER (WHERE rn > 1) AS redeliveries
        FROM (SELECT *, row_number() OVER (PARTITION BY load_id, file_name, line_no ORDER BY fetched_at) AS rn
              FROM '{os.path.join(base, "feed_lines.parquet")}')
        GROUP BY 1, 2""").fetchall()
    return sorted((d, h.replace(tzinfo=None), n, r) for d, h, n, r in rows)


def test_arrivals_with_late_batches_match_brute_force(spark, odd, tmp_path):
    lines = read_table(spark, odd, "feed_lines")
    middle = lines.select(F.percentile_approx(F.unix_micros("fetched_at"), 0.5, 100000)).collect()[0][0]
    early = lines.where(F.unix_micros("fetched_at") <= middle)
    late = lines.where(F.unix_micros("fetched_at") > middle)
    for name, part in (("late", late), ("early", early)):  # earlier deliveries turn up afterwards
        land(part, str(tmp_path / "landing"), name)
        fs.run_arrivals_stream(spark, str(tmp_path / "landing"), str(tmp_path / "s"))
    got = sorted((r["dataset"], r["hour"], r["new_lines"], r["redeliveries"])
                 for r in fs.feed_arrivals(spark, str(tmp_path / "s")).collect())
    assert got == brute_force_arrivals(odd)


def test_publish_then_consume_topics_equals_batch(spark, sf0001, tmp_path):
    log = str(tmp_path / "log")
    feeds.run_publish_feed_topics(spark, sf0001, log=log)
    store = str(tmp_path / "consumer")
    fs.run_topic_ingest(spark, log, store, max_files_per_trigger=8)
    got = sorted(tuple(r) for r in fs.ingest_counts(spark, store).collect())
    assert got == batch_counts(spark, sf0001, tmp_path)
    batch_store = str(tmp_path / "batch")
    for dataset in feeds.DATASET_COLUMNS:
        a = feeds.read_dataset(spark, store, dataset)
        b = feeds.read_dataset(spark, batch_store, dataset)
        assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_arrival_hours_are_utc_in_any_session_zone(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 10, 59, 59),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    seen = []
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            seen.append(df.select(F.unix_seconds(fs.utc_hour(F.col("t")))).collect()[0][0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert len(set(seen)) == 1 and seen[0] % 3600 == 0


def test_messages_in_any_order_and_division(spark, odd, tmp_path):
    lines = read_table(spark, odd, "feed_lines")
    layouts = feeds.file_layouts(lines)
    feeds.run_ingest_all_feeds(spark, odd, store=str(tmp_path / "batch"))
    topic = dl.topic_of(F.col("file_name")).alias("topic")
    stored = feeds.read_documents(spark, str(tmp_path / "batch")).where("line_no > 0").groupBy(topic)
    want = stored.agg(F.count_if(F.col("reason").isNull()), F.count_if(F.col("reason").isNotNull())).collect()
    delivered = dict(lines.where("line_no > 0").groupBy(topic).count().collect())
    want = sorted((t, delivered[t], loaded, rejected) for t, loaded, rejected in want)

    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")
    messages = lines.where("line_no > 0").select(topic, message_log.message_key().cast("binary").alias("key"), "value")
    for i, part in enumerate(messages.orderBy(F.xxhash64("key", F.rand(3))).randomSplit([0.2, 0.5, 0.3], 1)):
        land(part, landing, str(i))
        stream = spark.readStream.schema(messages.schema).parquet(landing)
        got = fs.ingest_messages(stream, layouts, store)  # goes on from the checkpoint
    assert sorted(map(tuple, got.collect())) == want
    assert feeds.read_dataset(spark, store, "insurance").exceptAll(feeds.read_dataset(spark, str(tmp_path / "batch"), "insurance")).count() == 0
