"""Jobs give the same results from a database or from Kafka messages as from Parquet tables."""

from pyspark.sql import functions as F

from ledgerlake.plans import feeds, migration
from ledgerlake.sources import jdbc, message_log
from ledgerlake.sources.tables import read_table
from ledgerlake.streaming.feed_stream import FeedBatchLoader, ingest_counts


def test_migration_reads_a_database(spark, sf001, tmp_path):
    url = "jdbc:derby:memory:bank_jobs;create=true"
    branches = read_table(spark, sf001, "cdw_sapp_branch")
    branches.write.format("jdbc").options(url=url, dbtable="CDW_SAPP_BRANCH").mode("overwrite").save()
    got = migration.run_migrate_branch(spark, url, store=str(tmp_path / "database"))
    want = migration.run_migrate_branch(spark, sf001, store=str(tmp_path / "parquet"))
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0

    ranges = jdbc.read_jdbc_ranges(spark, url, "cdw_sapp_branch", "BRANCH_CODE", rows_per_task=3)
    assert ranges.rdd.getNumPartitions() > 1 and ranges.count() == branches.count()


def test_kafka_messages_go_through_the_ingest(spark, sf0001, tmp_path):
    log, store = str(tmp_path / "log"), str(tmp_path / "store")
    feeds.run_publish_feed_topics(spark, sf0001, log=log)
    messages = message_log.kafka_message_frame(message_log.read_log(spark, log)).withColumn("timestamp", F.current_timestamp())
    # A made-up message of another producer, which is no feed line.
    foreign = messages.limit(1).withColumn("key", F.lit("order 7").cast("binary"))
    lines = message_log.lines_from_messages(messages.unionByName(foreign))
    FeedBatchLoader(store, header_layouts=lambda s: message_log.read_headers(s, log))(lines, 0)
    want = feeds.run_ingest_all_feeds(spark, sf0001, store=str(tmp_path / "batch")).collect()
    assert sorted(map(tuple, ingest_counts(spark, store).collect())) == sorted(map(tuple, want))
