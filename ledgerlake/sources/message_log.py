"""Topics for feed lines: a Kafka transport, and a file-backed message log with the same shape.

Messages are ``(topic, key, value)``: the topic is named after the file, the key is the
line identity ``load_id/file_name/line_no`` and the value the line's bytes untouched.
Keying by line identity makes delivery idempotent downstream: a consumer that sees a
message twice (Spark's Kafka sink is at-least-once) recognises it by its key.

The file-backed log keeps messages as Parquet partitioned by ``topic`` and ``load_id``; a
load id that is already committed is never published again, and each file's header
layout is kept with its load so consumers can parse the messages.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType, TimestampType

from ledgerlake.session import work_folder
from ledgerlake.sources.collections import collection_exists, write_collection

MESSAGES = "messages"
HEADERS = "_headers"
COMMITS = "_commits"

MESSAGE_SCHEMA = StructType(
    [
        StructField("key", StringType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("value", BinaryType()),
        StructField("fetched_at", TimestampType()),
        StructField("topic", StringType()),
        StructField("load_id", StringType()),
    ]
)
HEADER_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("dataset", StringType()),
        StructField("topic", StringType()),
        StructField("delimiter", StringType()),
        StructField("columns", ArrayType(StringType())),
        StructField("load_id", StringType()),
    ]
)


def message_key() -> Column:
    """The message key: the line identity as text, ``load_id/file_name/line_no``."""
    return F.concat_ws("/", F.col("load_id"), F.col("file_name"), F.col("line_no").cast("string"))


def committed_loads(spark: SparkSession, log: str) -> DataFrame:
    """Load ids whose publication has committed (one row each)."""
    if not collection_exists(spark, log, COMMITS):
        return spark.createDataFrame([], "load_id string")
    commits = spark.read.schema("committed boolean, load_id string").parquet(os.path.join(log, COMMITS))
    return commits.select("load_id").distinct()


def publish_to_log(spark: SparkSession, messages: DataFrame, headers: DataFrame, log: str) -> DataFrame:
    """Publish ``messages`` (topic, load_id, file_name, line_no, value, fetched_at) to the log.

    Loads already committed are skipped. The messages, then the headers, then the commit
    records are written; a publication that fails before its commit is redone in full by
    the next attempt, replacing its partial partitions. Returns the messages this call published.
    """
    # The commit table changes below; the loads to publish are fixed before.
    new_loads = messages.select("load_id").distinct().join(committed_loads(spark, log), "load_id", "left_anti")
    new_loads = new_loads.persist()
    if new_loads.isEmpty():
        return spark.createDataFrame([], MESSAGE_SCHEMA)
    attempt = work_folder(spark, "publishing", fresh=True)
    new_loads.write.parquet(attempt)
    new_loads.unpersist()
    new_loads = spark.read.schema("load_id string").parquet(attempt)
    fresh = messages.join(new_loads, "load_id", "left_semi")
    keyed = fresh.withColumn("key", message_key()).select(*[f.name for f in MESSAGE_SCHEMA.fields])
    write_collection(keyed, log, MESSAGES, partition_by=("topic", "load_id"))
    write_collection(headers.join(new_loads, "load_id", "left_semi"), log, HEADERS)
    write_collection(new_loads.select(F.lit(True).alias("committed"), "load_id"), log, COMMITS)
    return read_log(spark, log).join(new_loads, "load_id", "left_semi")


def read_log(spark: SparkSession, log: str) -> DataFrame:
    if not collection_exists(spark, log, MESSAGES):
        return spark.createDataFrame([], MESSAGE_SCHEMA)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(os.path.join(log, MESSAGES))


def read_headers(spark: SparkSession, log: str, loads: list[str] | None = None) -> DataFrame:
    """Header layouts kept beside the published loads (optionally only some loads)."""
    if not collection_exists(spark, log, HEADERS):
        return spark.createDataFrame([], HEADER_SCHEMA)
    headers = spark.read.schema(HEADER_SCHEMA).parquet(os.path.join(log, HEADERS))
    return headers.where(F.col("load_id").isin(loads)) if loads is not None else headers


def subscribe_log(
    spark: SparkSession, log: str, topics: list[str] | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the log's messages from the beginning, optionally for some topics only."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(os.path.join(log, MESSAGES))
    return stream.where(F.col("topic").isin(topics)) if topics else stream


def kafka_message_frame(messages: DataFrame) -> DataFrame:
    """The Kafka sink's columns: topic, key and value as binary."""
    return messages.select("topic", message_key().cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))


def publish_kafka(messages: DataFrame, bootstrap_servers: str, **options: str) -> None:
    """Send messages to Kafka (needs the spark-sql-kafka package on the classpath)."""
    writer = kafka_message_frame(messages).write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()


def lines_from_messages(messages: DataFrame) -> DataFrame:
    """Feed lines from messages with ``key`` and ``value``. The key gives back the line identity; messages
    without one are not feed lines and are left out."""
    load_id, file_name, line_no = (
        F.regexp_extract(F.col("key").cast("string"), r"(?s)^(.*)/([^/]*)/(\d+)$", i) for i in (1, 2, 3)
    )
    lines = messages.select(load_id.alias("load_id"), file_name.alias("file_name"), line_no.try_cast("bigint").alias("line_no"), "value")
    return lines.where("line_no is not null")


def subscribe_kafka(spark: SparkSession, bootstrap_servers: str, topics: list[str]) -> DataFrame:
    """Stream the feed lines of topics from their earliest offsets."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .load()
        .transform(lines_from_messages)
    )
