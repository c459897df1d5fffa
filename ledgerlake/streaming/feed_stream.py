"""Checkpointed Structured Streaming ingest of feed lines.

Lines arrive in any order and may be delivered again, even days later. Spark's own keyed state
remembers which lines were seen: it lies in the stream's checkpoint, so a restart knows it too, and a
batch costs no more when much came before it. What is left, each line once, is parsed and written
in micro-batches to the collections that the batch jobs write (see :mod:`ledgerlake.plans.feeds`):

* ``documents``: accepted lines with all header columns, and rejected lines with their reason;
* ``_layouts``: each file's header layout, saved in the batch in which the header arrived;
* ``_region_counts`` and ``_state_counts``: what a batch adds to the running reports.

Every table is partitioned by batch, and a batch that is retried after a failure replaces exactly what it
wrote before. A data line whose file's header hasn't arrived yet is stored as rejected, with its bytes.
The batch in which the header arrives parses it again, and from then on the rejection no longer counts.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerlake.functions import delimited as dl
from ledgerlake.plans import feeds
from ledgerlake.plans.marketplace import is_smoker
from ledgerlake.session import work_folder
from ledgerlake.sources.collections import collection_exists, write_collection
from ledgerlake.sources.message_log import lines_from_messages, read_headers, subscribe_log
from ledgerlake.sources.tables import FEED_LINES, table_path

LINE_KEY = feeds.LINE_KEY
FILE_KEY = feeds.FILE_KEY

REGION_COUNTS = "_region_counts"
STATE_COUNTS = "_state_counts"
ARRIVALS = "_arrivals"
MESSAGE_COUNTS = "_message_counts"
CHECKPOINT = "_checkpoint"

SCHEMAS = {
    REGION_COUNTS: "region string, rows bigint, smokers bigint, batch_id bigint",
    STATE_COUNTS: "StateCode string, BenefitName bigint, batch_id bigint",
    ARRIVALS: "dataset string, hour timestamp, new_lines bigint, redeliveries bigint, batch_id bigint",
    MESSAGE_COUNTS: "topic string, messages bigint, load_id string",
}

# Reports that a stream can keep alone, and how the names of the files they read begin.
REPORT_FILES = {REGION_COUNTS: "insurance", STATE_COUNTS: "BenefitsCostSharing"}

# Keeps the state on disk beside the executors' memory, for more keys than fit there.
_STATE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to the hour in UTC, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def read_state(spark: SparkSession, store: str, name: str) -> DataFrame:
    """One of the tables in ``SCHEMAS`` (empty when nothing was written yet)."""
    if not collection_exists(spark, store, name):
        return spark.createDataFrame([], SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(store, name))


# --- loading a micro-batch ----------------------------------------------------------


def region_counts(documents: DataFrame) -> DataFrame:
    """Rows and smokers per region among the accepted insurance lines."""
    people = feeds.typed_rows(documents.where(F.col("file_name").startswith("insurance")), feeds.DATASET_COLUMNS["insurance"])
    return people.where("region is not null").groupBy("region").agg(F.count("*").alias("rows"), F.count_if(is_smoker()).alias("smokers"))


def state_counts(documents: DataFrame) -> DataFrame:
    """Benefit rows per state among the accepted lines."""
    own = documents.where(F.col("file_name").startswith("BenefitsCostSharing"))
    benefits = feeds.typed_rows(own, ["StateCode", "BenefitName"])
    return benefits.where("StateCode is not null").groupBy("StateCode").agg(F.count("BenefitName").alias("BenefitName"))


class FeedBatchLoader:
    """``foreachBatch`` function that loads lines which no earlier batch had.

    ``header_layouts(spark)``, when given, supplies layouts that are kept outside the stream, for messages
    without header lines. ``report``, one of ``REPORT_FILES``, limits the writes to that report and
    what it needs.
    """

    def __init__(self, store: str, header_layouts: Callable[[SparkSession], DataFrame] | None = None, report: str | None = None) -> None:
        self.store, self.header_layouts, self.report = store, header_layouts, report

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        # The batch is read for its headers and for its data; its state is worked out once.
        lines = lines.persist()
        try:
            self._load(lines, batch_id)
        finally:
            lines.unpersist()

    def _layouts(self, spark: SparkSession) -> DataFrame:
        if not collection_exists(spark, self.store, feeds.LAYOUTS):
            return spark.createDataFrame([], f"{feeds.LAYOUT_SCHEMA}, batch_id bigint")
        return spark.read.schema(f"{feeds.LAYOUT_SCHEMA}, batch_id bigint").parquet(os.path.join(self.store, feeds.LAYOUTS))

    def _load(self, lines: DataFrame, batch_id: int) -> None:
        spark, store = lines.sparkSession, self.store
        arrived = feeds.file_layouts(lines).where("columns is not null")
        if self.header_layouts is not None:
            before = self._layouts(spark).where(F.col("batch_id") < batch_id)
            arrived = arrived.unionByName(self.header_layouts(spark).select(*arrived.columns)).join(before, FILE_KEY, "left_anti")
        write_collection(arrived.withColumn("batch_id", F.lit(batch_id)), store, feeds.LAYOUTS, partition_by=("batch_id",))
        layouts = self._layouts(spark).where(F.col("batch_id") <= batch_id)
        arrived = layouts.where(F.col("batch_id") == batch_id).drop("batch_id")

        due = lines.select(*LINE_KEY, "value")
        if not arrived.isEmpty():
            waiting = self._stored(spark).where((F.col("reason") == dl.MISSING_HEADER) & (F.col("batch_id") < batch_id))
            due = due.unionByName(waiting.join(arrived, FILE_KEY, "left_semi").select(*due.columns))
        rows = feeds.as_documents(feeds.parse_data_lines(due, layouts.drop("batch_id")))
        headers = arrived.select("dataset", *FILE_KEY, F.lit(0).cast("bigint").alias("line_no"))
        rows = rows.unionByName(headers, allowMissingColumns=True)
        kept = rows if self.report is None else rows.where(F.col("reason") == dl.MISSING_HEADER)
        write_collection(kept.withColumn("batch_id", F.lit(batch_id)), store, feeds.DOCUMENTS, partition_by=("dataset", "batch_id"))
        if self.report is None:
            rows = self._stored(spark).where(F.col("batch_id") == batch_id)
        for name, counted in ((REGION_COUNTS, region_counts), (STATE_COUNTS, state_counts)):
            if self.report in (None, name):
                write_collection(counted(rows).withColumn("batch_id", F.lit(batch_id)), store, name, partition_by=("batch_id",))

    def _stored(self, spark: SparkSession) -> DataFrame:
        schema = f"{feeds.DOCUMENTS_SCHEMA}, batch_id bigint"
        if not collection_exists(spark, self.store, feeds.DOCUMENTS):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(os.path.join(self.store, feeds.DOCUMENTS))


# --- running streams ----------------------------------------------------------------


# Landed files that one micro-batch takes in unless stated otherwise.
FILES_PER_TRIGGER = 1000


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of feed line deliveries from Parquet files landing in ``source``.

    ``source`` is a folder of Parquet files, or one Parquet file (its folder is watched,
    restricted to that file name).
    """
    reader = spark.readStream.schema(feeds.FEED_SCHEMA)
    reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger or FILES_PER_TRIGGER))
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isFile():
        reader = reader.option("pathGlobFilter", path.getName())
        source = path.getParent().toString()
    return reader.parquet(source)


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state as ``_STATE`` says, unless the session has a setting."""
    own = {k: v for k, v in _STATE.items() if not spark.sparkContext.getConf().contains(k)}
    before = {k: spark.conf.get(k) for k in own}
    for k, v in own.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def _start(stream: DataFrame, load: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool, mode: str = "append"):
    writer = stream.writeStream.outputMode(mode).foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with _state_on_disk(stream.sparkSession):
        query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def load_lines(lines: DataFrame, store: str, *, available_now: bool = True, **loader):
    """Load a stream of feed lines, each once. ``loader`` goes to :class:`FeedBatchLoader`."""
    once = lines.select(*LINE_KEY, "value").dropDuplicates(LINE_KEY)
    return _start(once, FeedBatchLoader(store, **loader), os.path.join(store, CHECKPOINT), available_now)


def run_feed_stream(
    spark: SparkSession, source: str, store: str, *, max_files_per_trigger: int | None = None, available_now: bool = True,
    report: str | None = None,
):
    """Start the checkpointed ingest stream over landed line files; with ``available_now``
    it processes everything that has landed and stops (awaited here). With ``report`` it reads
    only that report's files and keeps only the report."""
    stream = feed_stream(spark, source, max_files_per_trigger)
    if report is not None:
        stream = stream.where(F.col("file_name").startswith(REPORT_FILES[report]))
    return load_lines(stream, store, available_now=available_now, report=report)


def run_topic_ingest(
    spark: SparkSession, log: str, store: str, *, max_files_per_trigger: int | None = None, available_now: bool = True,
    lines: DataFrame | None = None,
):
    """Consume published topic messages into the collections.

    Messages come from the log, or from ``lines``, such as those of
    :func:`ledgerlake.sources.message_log.subscribe_kafka`. They carry no header line; each
    file's layout comes from the headers kept beside its load in the log. Lines of a file whose
    layout is not there yet wait until a later batch finds it.
    """
    stream = subscribe_log(spark, log, max_files_per_trigger=max_files_per_trigger) if lines is None else lines
    return load_lines(stream, store, available_now=available_now, header_layouts=lambda s: read_headers(s, log))


def ingest_messages(messages: DataFrame, layouts: DataFrame, store: str) -> DataFrame:
    """Load all that a stream of ``topic``, ``key`` and ``value`` has to offer into the collections, and count it.

    ``layouts`` has each file's layout, as :func:`ledgerlake.plans.feeds.file_layouts` gives it. Per topic, the
    result counts all ``messages``, and the different lines that were ``loaded`` or ``rejected``. It covers
    everything since the checkpoint in ``store`` began.
    """
    spark = messages.sparkSession

    def count(topics: DataFrame, _: int) -> None:
        write_collection(topics, store, MESSAGE_COUNTS, load_id="current")

    per_topic = messages.groupBy("topic").agg(F.count("*").alias("messages"))
    _start(per_topic, count, os.path.join(store, f"{CHECKPOINT}{MESSAGE_COUNTS}"), True, mode="complete")
    load_lines(lines_from_messages(messages), store, header_layouts=lambda _: layouts)
    lines = current_documents(spark, store).where("line_no > 0").groupBy(dl.topic_of(F.col("file_name")).alias("topic")).agg(
        F.count_if(F.col("reason").isNull()).alias("loaded"), F.count_if(F.col("reason").isNotNull()).alias("rejected")
    )
    counted = read_state(spark, store, MESSAGE_COUNTS).drop("load_id")
    return counted.join(lines, "topic", "left").select("topic", "messages", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("loaded", "rejected")])


# --- arrivals -----------------------------------------------------------------------

# Lines of a file that share one piece of state, and the time of lines that haven't arrived.
_BLOCK, _NEVER = 4096, np.iinfo(np.int64).max


def _count_arrivals(key: tuple, deliveries: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What a block of lines adds to the counts of each hour. The state is the block's first arrivals. When an
    earlier delivery than the known first turns up, the old one becomes a redelivery of its hour."""
    first = np.frombuffer(state.get[0], np.int64) if state.exists else np.full(_BLOCK, _NEVER)
    earliest, hours = first.copy(), []
    for frame in deliveries:
        at = frame["micros"].to_numpy()
        np.minimum.at(earliest, frame["line_no"].to_numpy() % _BLOCK, at)
        hours.append(at // 3_600_000_000)
    state.update((earliest.tobytes(),))
    moved = earliest != first
    gone, come = first[moved & (first != _NEVER)], earliest[moved]
    hour = np.concatenate([*hours, gone // 3_600_000_000, come // 3_600_000_000])
    delivered = sum(map(len, hours))
    new = np.repeat([0, -1, 1], [delivered, len(gone), len(come)])
    again = np.repeat([1, 1, -1], [delivered, len(gone), len(come)])
    counts = pd.DataFrame({"hour": hour, "new_lines": new, "redeliveries": again}).groupby("hour", as_index=False).sum()
    yield counts.assign(file_name=key[1])


def run_arrivals_stream(spark: SparkSession, source: str, store: str, *, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream that counts new lines and redeliveries by dataset and hour of arrival."""
    micros = F.unix_micros("fetched_at").alias("micros")
    deliveries = feed_stream(spark, source, max_files_per_trigger).select(*LINE_KEY, F.floor(F.col("line_no") / _BLOCK).alias("block"), micros)
    counts = deliveries.groupBy("load_id", "file_name", "block").applyInPandasWithState(
        _count_arrivals, "hour bigint, new_lines bigint, redeliveries bigint, file_name string", "first binary", "append", GroupStateTimeout.NoTimeout
    )

    def save(counts: DataFrame, batch_id: int) -> None:
        hour = F.timestamp_seconds(F.col("hour") * 3600).alias("hour")
        added = counts.groupBy(dl.dataset_of(F.col("file_name")).alias("dataset"), hour)
        added = added.agg(F.sum("new_lines").alias("new_lines"), F.sum("redeliveries").alias("redeliveries"))
        write_collection(added.withColumn("batch_id", F.lit(batch_id)), store, ARRIVALS, partition_by=("batch_id",))

    return _start(counts, save, os.path.join(store, f"{CHECKPOINT}{ARRIVALS}"), available_now)


# --- running reports ----------------------------------------------------------------


def current_documents(spark: SparkSession, store: str) -> DataFrame:
    """All lines loaded so far, without rejections that a later header has lifted."""
    headed = feeds.read_layouts(spark, store).select(*FILE_KEY, F.lit(dl.MISSING_HEADER).alias("reason"))
    return feeds.read_documents(spark, store).join(headed, [*FILE_KEY, "reason"], "left_anti")


def ingest_counts(spark: SparkSession, store: str) -> DataFrame:
    """Per dataset: accepted and rejected distinct data lines so far. Lines that wait for their file's
    header count as rejected until it arrives."""
    return feeds.count_lines(current_documents(spark, store))


def insurance_smoker_rate(spark: SparkSession, store: str) -> DataFrame:
    totals = read_state(spark, store, REGION_COUNTS).groupBy("region").agg(F.sum("rows").alias("rows"), F.sum("smokers").alias("smokers"))
    return totals.withColumn("smoker_rate", F.col("smokers") / F.col("rows"))


def benefits_by_state(spark: SparkSession, store: str) -> DataFrame:
    return read_state(spark, store, STATE_COUNTS).groupBy("StateCode").agg(F.sum("BenefitName").alias("BenefitName"))


def feed_arrivals(spark: SparkSession, store: str) -> DataFrame:
    totals = read_state(spark, store, ARRIVALS).groupBy("dataset", "hour").agg(F.sum("new_lines").alias("new_lines"), F.sum("redeliveries").alias("redeliveries"))
    return totals.where(F.col("new_lines") + F.col("redeliveries") > 0)


# --- jobs over a folder of tables ---------------------------------------------------


def _stream_folder(spark: SparkSession, base_dir: str, store: str | None, report: str | None = None) -> str:
    """Stream the line log and return the folder of what it wrote. A single report has a folder, and so a
    checkpoint, of its own within ``store``."""
    store = store or work_folder(spark, "feed_stream", fresh=True)
    if report is not None:
        store = os.path.join(store, f"report{report}")
    run_feed_stream(spark, table_path(base_dir, FEED_LINES), store, report=report)
    return store


def run_ingest_feeds_stream(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    return ingest_counts(spark, _stream_folder(spark, base_dir, store))


def run_stream_insurance_smoker_rate(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    return insurance_smoker_rate(spark, _stream_folder(spark, base_dir, store, REGION_COUNTS))


def run_stream_benefits_by_state(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    return benefits_by_state(spark, _stream_folder(spark, base_dir, store, STATE_COUNTS))


def run_stream_feed_arrivals(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    store = store or work_folder(spark, "feed_arrivals", fresh=True)
    run_arrivals_stream(spark, table_path(base_dir, FEED_LINES), store)
    return feed_arrivals(spark, store)
