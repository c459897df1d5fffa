"""Ingesting the marketplace's delimited feed files from the raw line log.

``feed_lines`` holds one row per delivered line: ``(load_id, file_name, line_no, value,
fetched_at)``. A line is identified by ``(load_id, file_name, line_no)``; the same line may
be delivered several times and counts once. Line 0 of each file is its header, which fixes
that file's delimiter and column names; every file is parsed with its own header, and the
parts of a dataset are united by column name.

Plan shape: headers are read with a pushed-down ``line_no = 0`` filter into a layout table
of one row per file, which is broadcast to the data lines after its row count is checked
(over the limit it is joined with a shuffle instead). Data lines are de-duplicated by their
identity (a shuffle on the full line key, so one large file is spread over all tasks) and
parsed with native expressions. Nothing but layouts and counts reaches the driver.

Loading writes all datasets in one pass, as documents: arrays of names and values in header order,
so any header fits, whatever its names. Each dataset has its own folder in the store. A file's lines
are one partition of it, accepted and rejected ones together, so loading a file again replaces all
that it left before and nothing else.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import delimited as dl
from ledgerlake.session import work_folder
from ledgerlake.sources.collections import collection_exists, write_collection
from ledgerlake.sources.tables import FEED_FETCHES, FEED_LINES, read_table

FEED_SCHEMA = "load_id string, file_name string, line_no bigint, value binary, fetched_at timestamp"

# The usual columns of known datasets, in collection order. Others are taken from the headers.
DATASET_COLUMNS: dict[str, list[str]] = {
    "ServiceArea": [
        "BusinessYear", "StateCode", "IssuerId", "SourceName", "ServiceAreaId", "ServiceAreaName",
        "CoverEntireState", "County", "PartialCounty", "ZipCodes", "MarketCoverage", "DentalOnlyPlan",
    ],
    "BenefitsCostSharing": [
        "BusinessYear", "StateCode", "IssuerId", "SourceName", "PlanId", "BenefitName", "IsCovered",
        "IsEHB", "CopayInnTier1", "CoinsInnTier1", "LimitQty", "LimitUnit", "Explanation",
    ],
    "insurance": ["age", "sex", "bmi", "children", "smoker", "region", "charges"],
    "Network": [
        "BusinessYear", "StateCode", "IssuerId", "SourceName", "NetworkName", "NetworkId",
        "NetworkURL", "MarketCoverage", "DentalOnlyPlan",
    ],
    "PlanAttributes": [
        "BusinessYear", "StateCode", "IssuerId", "PlanId", "PlanMarketingName", "PlanType",
        "MetalLevel", "IsNewPlan", "DentalOnlyPlan", "MarketCoverage",
    ],
}

LINE_KEY = ["load_id", "file_name", "line_no"]
FILE_KEY = ["load_id", "file_name"]
LAYOUTS = "_layouts"
LAYOUT_SCHEMA = "load_id string, file_name string, dataset string, topic string, delimiter string, columns array<string>"

# All data lines of fetched files: accepted ones as a document, rejected ones with a reason and their
# bytes. The header is there too, as line 0, so that a file without data lines also replaces its past.
DOCUMENTS = "documents"
DOCUMENT = "array<struct<name: string, value: string>>"
DOCUMENTS_SCHEMA = f"line_no bigint, reason string, value binary, document {DOCUMENT}, run string, dataset string, load_id string, file_name string"


def for_dataset(feed_lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of files whose name starts with ``prefix`` (pushed to the scan)."""
    return feed_lines.where(F.col("file_name").startswith(prefix))


# --- layouts ------------------------------------------------------------------------


def file_layouts(feed_lines: DataFrame) -> DataFrame:
    """One row per file with a header line: dataset, topic, delimiter and column names. Delimiter and
    columns are NULL when the header isn't UTF-8."""
    headers = (
        feed_lines.where(F.col("line_no") == 0)
        .groupBy(*FILE_KEY)
        .agg(F.any_value("value").alias("value"))
        .select(*FILE_KEY, dl.strip_bom(dl.decoded(F.col("value"))).alias("header"))
    )
    delimiter = dl.header_delimiter(F.col("header"))
    return headers.select(
        *FILE_KEY,
        dl.dataset_of(F.col("file_name")).alias("dataset"),
        dl.topic_of(F.col("file_name")).alias("topic"),
        delimiter.alias("delimiter"),
        dl.header_columns(F.col("header"), delimiter).alias("columns"),
    )


# --- line parsing -------------------------------------------------------------------


def distinct_lines(feed_lines: DataFrame) -> DataFrame:
    """One row per line identity: its bytes, first arrival and number of deliveries."""
    return feed_lines.groupBy(*LINE_KEY).agg(
        F.any_value("value").alias("value"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def parse_data_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse distinct data lines (``line_no > 0``) with their own file's header.

    Adds ``dataset``, ``delimiter``, ``columns``, ``fields`` (NULL unless accepted) and
    ``reason`` (NULL when accepted).
    """
    data = lines.where(F.col("line_no") > 0)
    joined = data.join(layouts.drop("dataset", "topic"), FILE_KEY, "left")
    text = dl.decoded(F.col("value"))
    delimiter = F.col("delimiter")
    width = F.when(F.col("columns").isNotNull(), F.size("columns"))
    staged = joined.withColumn("_text", text).withColumn(
        "_ok_quotes", F.col("_text").isNotNull() & dl.well_quoted(F.col("_text"), delimiter)
    )
    staged = staged.withColumn(
        "_fields", F.when(F.col("_ok_quotes"), dl.split_fields(F.col("_text"), delimiter))
    )
    reason = dl.reject_reason(F.col("_text"), delimiter, F.size("_fields"), width)
    return staged.select(
        *[c for c in lines.columns],
        dl.dataset_of(F.col("file_name")).alias("dataset"),
        "delimiter",
        "columns",
        reason.alias("reason"),
        F.when(reason.isNull(), F.col("_fields")).alias("fields"),
    )


def as_documents(parsed: DataFrame, empty_as_null: bool = False) -> DataFrame:
    """Parsed lines as they are stored in ``DOCUMENTS``."""
    fields = F.transform("fields", lambda v: F.when(v != "", v)) if empty_as_null else F.col("fields")
    return parsed.select(
        "dataset", *LINE_KEY, "reason", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        F.when(F.col("reason").isNull(), dl.named_fields(F.col("columns"), fields)).alias("document"),
    )


def typed_rows(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Accepted documents as rows: line identity, then ``columns`` matched by name. A column that the
    file's header lacks is NULL; an empty field stays ''."""
    accepted = documents.where(F.col("reason").isNull() & (F.col("line_no") > 0))
    return accepted.select(*LINE_KEY, *[dl.value_named(F.col("document"), c).alias(c) for c in columns])


def parse_feed(feed_lines: DataFrame, layouts: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Layouts and parsed distinct data lines of a line log."""
    layouts = file_layouts(feed_lines) if layouts is None else layouts
    lines = feed_lines.select(*LINE_KEY, "value").repartition(*LINE_KEY).dropDuplicates(LINE_KEY)
    return layouts, parse_data_lines(lines, layouts)


# --- reports on the line log --------------------------------------------------------


def feed_lines_delivered_once(feed_lines: DataFrame) -> DataFrame:
    return distinct_lines(feed_lines).select(*LINE_KEY, "value", "first_fetched_at", "deliveries")


FEED_LINES_DELIVERED_ONCE_SQL = """
SELECT load_id, file_name, line_no, any_value(value) AS value, min(fetched_at) AS first_fetched_at,
       count(*) AS deliveries
FROM feed_lines GROUP BY load_id, file_name, line_no
"""


def feed_file_layouts(feed_lines: DataFrame) -> DataFrame:
    """Every file's layout and its number of distinct data lines. Delimiter and columns are NULL for a
    file without a header."""
    lines = feed_lines.select(*LINE_KEY).distinct()
    counts = lines.groupBy(*FILE_KEY).agg(F.count_if(F.col("line_no") > 0).alias("data_lines"))
    layouts = file_layouts(feed_lines).drop("dataset", "topic")
    name = F.col("file_name")
    return counts.join(layouts, FILE_KEY, "left").select(
        *FILE_KEY, dl.dataset_of(name).alias("dataset"), dl.topic_of(name).alias("topic"), "delimiter", "columns", "data_lines"
    )


FEED_LAYOUTS_CTE = """
WITH h AS (SELECT load_id, file_name, decode(any_value(value)) AS raw FROM feed_lines
           WHERE line_no = 0 GROUP BY load_id, file_name),
t AS (SELECT load_id, file_name,
             CASE WHEN starts_with(raw, chr(65279)) THEN substr(raw, 2) ELSE raw END AS header FROM h),
l AS (SELECT load_id, file_name, split_part(file_name, '.', 1) AS topic,
             CASE WHEN contains(header, ',') THEN ',' ELSE chr(9) END AS delimiter, header FROM t)
"""

FEED_FILE_LAYOUTS_SQL = FEED_LAYOUTS_CTE + """
, d AS (SELECT load_id, file_name, count(DISTINCT line_no) FILTER (WHERE line_no > 0) AS n FROM feed_lines
        GROUP BY load_id, file_name)
SELECT d.load_id, d.file_name, split_part(split_part(d.file_name, '.', 1), '_', 1) AS dataset,
       split_part(d.file_name, '.', 1) AS topic, l.delimiter, string_split(l.header, l.delimiter) AS columns, d.n AS data_lines
FROM d LEFT JOIN l ON d.load_id = l.load_id AND d.file_name = l.file_name
"""

FEED_HEADER_DRIFT_SQL = FEED_LAYOUTS_CTE + """
SELECT split_part(topic, '_', 1) AS dataset, string_split(header, delimiter) AS columns, count(*) AS files
FROM l GROUP BY 1, 2
"""


def feed_header_drift(feed_lines: DataFrame) -> DataFrame:
    """Per dataset, each distinct ordered column list and how many files carry it."""
    return file_layouts(feed_lines).where("columns is not null").groupBy("dataset", "columns").agg(F.count(F.lit(1)).alias("files"))


def feed_line_accounting(feed_lines: DataFrame) -> DataFrame:
    """Per file: delivered, distinct, redelivered, header, accepted and rejected lines.

    Law: distinct_lines = header_lines + accepted + rejected.
    """
    lines = distinct_lines(feed_lines)
    layouts = file_layouts(feed_lines)
    parsed = parse_data_lines(lines.select(*LINE_KEY, "value", "deliveries"), layouts)
    data = parsed.groupBy(*FILE_KEY).agg(
        F.sum("deliveries").alias("data_delivered"),
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    headers = lines.where(F.col("line_no") == 0).select(*FILE_KEY, F.col("deliveries").alias("header_delivered"))
    both = data.join(headers, FILE_KEY, "full")
    delivered = F.coalesce("data_delivered", F.lit(0)) + F.coalesce("header_delivered", F.lit(0))
    header_lines = F.when(F.col("header_delivered").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    distinct_count = F.coalesce("data_lines", F.lit(0)) + header_lines
    return both.select(
        *FILE_KEY,
        delivered.cast("bigint").alias("delivered"),
        distinct_count.cast("bigint").alias("distinct_lines"),
        (delivered - distinct_count).cast("bigint").alias("redelivered"),
        header_lines.alias("header_lines"),
        F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
    )


def audit_feed_fetches(fetches: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Per file, the bytes that the server announced and those that arrived, and what follows:
    'failed', 'unverified', 'complete', 'truncated' or 'surplus'."""
    answered = F.col("status") == 200
    asked = fetches.groupBy(*FILE_KEY).agg(
        F.count("*").alias("requests"),
        F.max_by(F.struct("content_length"), F.when(answered, F.col("fetch_id"))).alias("last"),
        F.coalesce(F.max(answered), F.lit(False)).alias("answered"),
    )
    sizes = feed_lines.select(*LINE_KEY, (F.octet_length("value") + 1).cast("bigint").alias("bytes"))
    landed = sizes.groupBy(*LINE_KEY).agg(F.any_value("bytes").alias("bytes")).groupBy(*FILE_KEY).agg(F.sum("bytes").alias("landed"))
    both = asked.join(landed, FILE_KEY, "full").select(
        *FILE_KEY,
        F.coalesce("requests", F.lit(0)).alias("requests"),
        F.when(F.col("answered"), F.col("last.content_length")).alias("announced_bytes"),
        F.coalesce("landed", F.lit(0)).alias("landed_bytes"),
        F.coalesce("answered", F.lit(False)).alias("answered"),
    )
    announced, arrived = F.col("announced_bytes"), F.col("landed_bytes")
    outcome = F.when(~F.col("answered"), "failed").when(announced.isNull(), "unverified").when(arrived == announced, "complete")
    return both.withColumn("outcome", outcome.when(arrived < announced, "truncated").otherwise("surplus")).drop("answered")


AUDIT_FEED_FETCHES_SQL = """
WITH l AS (SELECT load_id, file_name, sum(b) AS landed FROM (SELECT load_id, file_name, line_no, octet_length(any_value(value)) + 1 AS b
           FROM feed_lines GROUP BY 1, 2, 3) GROUP BY 1, 2),
f AS (SELECT load_id, file_name, count(*) AS requests, coalesce(bool_or(status = 200), false) AS ok FROM feed_fetches GROUP BY 1, 2),
a AS (SELECT load_id, file_name, content_length FROM feed_fetches WHERE status = 200
      QUALIFY row_number() OVER (PARTITION BY load_id, file_name ORDER BY fetch_id DESC) = 1),
k AS (SELECT load_id, file_name FROM l UNION SELECT load_id, file_name FROM f)
SELECT load_id, file_name, coalesce(requests, 0) AS requests, content_length AS announced_bytes, coalesce(landed, 0) AS landed_bytes,
       CASE WHEN NOT coalesce(ok, false) THEN 'failed' WHEN content_length IS NULL THEN 'unverified'
            WHEN coalesce(landed, 0) = content_length THEN 'complete' WHEN coalesce(landed, 0) < content_length THEN 'truncated'
            ELSE 'surplus' END AS outcome
FROM k LEFT JOIN l USING (load_id, file_name) LEFT JOIN f USING (load_id, file_name) LEFT JOIN a USING (load_id, file_name)
"""


def feed_reject_summary(feed_lines: DataFrame) -> DataFrame:
    _, parsed = parse_feed(feed_lines)
    return parsed.where("reason is not null").groupBy("dataset", "reason").agg(F.count(F.lit(1)).alias("lines"))


def repair_quoted_comma_lines(feed_lines: DataFrame) -> DataFrame:
    """Comma-file data lines holding a quoted field, with commas inside quotes made spaces."""
    layouts = file_layouts(feed_lines).where(F.col("delimiter") == dl.COMMA)
    lines = feed_lines.where(F.col("line_no") > 0).dropDuplicates(LINE_KEY).select(*LINE_KEY, "value")
    text = dl.decoded(F.col("value"))
    comma = F.lit(dl.COMMA)
    return (
        lines.join(layouts.select(*FILE_KEY), FILE_KEY, "inner")
        .withColumn("_text", text)
        .where(F.col("_text").isNotNull() & dl.has_quoted_field(F.col("_text"), comma))
        .select(*LINE_KEY, dl.repair_quoted_commas(F.col("_text")).alias("repaired"))
    )


def publishable_messages(feed_lines: DataFrame) -> DataFrame:
    """One message per distinct data line, bytes untouched, keyed by its line identity, with
    the line's first arrival time."""
    return (
        distinct_lines(feed_lines.where(F.col("line_no") > 0))
        .select(dl.topic_of(F.col("file_name")).alias("topic"), *LINE_KEY, "value",
                F.col("first_fetched_at").alias("fetched_at"))
    )


PUBLISH_FEED_TOPICS_SQL = """
SELECT split_part(file_name, '.', 1) AS topic, load_id, file_name, line_no, any_value(value) AS value
FROM feed_lines WHERE line_no > 0 GROUP BY load_id, file_name, line_no
"""


# --- loading collections ------------------------------------------------------------


def write_files(rows: DataFrame, store: str, name: str, partition_by: tuple[str, ...] = ("load_id", "file_name")) -> None:
    """Write rows of fetched files, replacing what the same files wrote before. Rows are dealt by
    file first, so the number of written files follows the data, not the number of tasks."""
    write_collection(rows.hint("rebalance", *partition_by), store, name, partition_by=partition_by)


def ingest(
    spark: SparkSession,
    feed_lines: DataFrame,
    store: str,
    datasets: list[str] | None = None,
    *,
    by_prefix: bool = False,
    empty_as_null: bool = False,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Load fetched files into their datasets' collections.

    Every data line is written once, in a single pass over ``feed_lines``: to its dataset's folder within
    ``documents``, with all header columns, or with the reason why it was rejected. Each file's
    layout goes to ``_layouts``. Both replace what the same files of the same loads wrote before. A file
    belongs to a dataset by the part of its name before the first '.' and '_', or, with
    ``by_prefix``, when its name starts with the dataset name. Empty fields are stored as
    '' unless ``empty_as_null`` is set.

    Returns the per-dataset accepted and rejected counts (one row per dataset present) and
    the collections of ``datasets``, by default all, read back with their usual columns.
    """
    layouts = file_layouts(feed_lines)
    write_files(layouts, store, LAYOUTS)
    headers = layouts.select("dataset", *FILE_KEY, F.lit(0).cast("bigint").alias("line_no"))
    _, parsed = parse_feed(feed_lines, layouts)
    run = uuid.uuid4().hex
    rows = as_documents(parsed, empty_as_null).unionByName(headers, allowMissingColumns=True).withColumn("run", F.lit(run))
    write_files(rows, store, DOCUMENTS, ("dataset", *FILE_KEY))
    counts = count_lines(read_documents(spark, store).where(F.col("run") == run)).collect()
    summary = spark.createDataFrame(counts, "dataset string, accepted bigint, rejected bigint")
    wanted = sorted({*DATASET_COLUMNS, *(r["dataset"] for r in counts)}) if datasets is None else datasets
    return summary, {d: read_dataset(spark, store, d, by_prefix=by_prefix) for d in wanted}


def read_layouts(spark: SparkSession, store: str) -> DataFrame:
    """The layouts of all files in the store that have a header."""
    if not collection_exists(spark, store, LAYOUTS):
        return spark.createDataFrame([], LAYOUT_SCHEMA)
    layouts = spark.read.schema(LAYOUT_SCHEMA).parquet(os.path.join(store, LAYOUTS))
    return layouts.select(*[c.split()[0] for c in LAYOUT_SCHEMA.split(", ")]).where("columns is not null")


def read_documents(spark: SparkSession, store: str) -> DataFrame:
    """All stored lines, with the columns of ``DOCUMENTS_SCHEMA``."""
    if not collection_exists(spark, store, DOCUMENTS):
        return spark.createDataFrame([], DOCUMENTS_SCHEMA)
    stored = spark.read.schema(DOCUMENTS_SCHEMA).parquet(os.path.join(store, DOCUMENTS))
    # A partition of the empty name reads back as NULL.
    return stored.withColumn("dataset", F.coalesce("dataset", F.lit("")))


def read_dataset(spark: SparkSession, store: str, dataset: str, *, by_prefix: bool = False) -> DataFrame:
    """A dataset's collection with its columns in collection order (empty when absent). A dataset
    without usual columns has all those stored."""
    columns = DATASET_COLUMNS.get(dataset) or stored_columns(spark, store, dataset)
    own = F.col("file_name").startswith(dataset) if by_prefix else F.col("dataset") == dataset
    return typed_rows(read_documents(spark, store).where(own), columns)


def stored_columns(spark: SparkSession, store: str, dataset: str) -> list[str]:
    """All header names of ``dataset`` in the store that a table can have side by side, the usual ones
    first. A name that differs from an earlier one only in case is left to the documents, and so are
    empty ones and those of the line identity."""
    headers = read_layouts(spark, store).where(F.col("dataset") == dataset)
    found = {r["name"] for r in headers.select(F.explode("columns").alias("name")).distinct().collect()}
    names = {c.lower(): None for c in [*LINE_KEY, ""]}
    for name in [*DATASET_COLUMNS.get(dataset, []), *sorted(found)]:
        names.setdefault(name.lower(), name)
    return [name for name in names.values() if name]


def read_rejects(spark: SparkSession, store: str) -> DataFrame:
    """Rejected lines with their reason. A line that came before its file's header is no longer among them
    once the header is there."""
    rejected = read_documents(spark, store).where("reason is not null").select(*LINE_KEY, "dataset", "reason")
    headed = read_layouts(spark, store).select(*FILE_KEY, F.lit(dl.MISSING_HEADER).alias("reason"))
    return rejected.join(headed, [*FILE_KEY, "reason"], "left_anti").select(*LINE_KEY, "dataset", "reason")


def count_lines(documents: DataFrame) -> DataFrame:
    """Per dataset present: accepted and rejected data lines, zero where files have only a header."""
    data = F.col("line_no") > 0
    return documents.groupBy("dataset").agg(
        F.count_if(data & F.col("reason").isNull()).alias("accepted"),
        F.count_if(data & F.col("reason").isNotNull()).alias("rejected"),
    )


# --- jobs over a folder of tables ---------------------------------------------------


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, FEED_LINES)


def run_feed_file_layouts(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_file_layouts(_feed(spark, base_dir))


def run_feed_header_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_header_drift(_feed(spark, base_dir))


def run_feed_line_accounting(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_line_accounting(_feed(spark, base_dir))


def run_audit_feed_fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit_feed_fetches(read_table(spark, base_dir, FEED_FETCHES), _feed(spark, base_dir))


def run_feed_reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_reject_summary(_feed(spark, base_dir))


def run_feed_lines_delivered_once(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_lines_delivered_once(_feed(spark, base_dir))


def run_repair_quoted_commas(spark: SparkSession, base_dir: str) -> DataFrame:
    return repair_quoted_comma_lines(_feed(spark, base_dir))


def _run_ingest_one(spark: SparkSession, base_dir: str, dataset: str, store: str | None) -> DataFrame:
    store = store or work_folder(spark, "ingest", dataset, fresh=True)
    _, collections = ingest(spark, for_dataset(_feed(spark, base_dir), dataset), store, [dataset], by_prefix=True)
    return collections[dataset]


def run_ingest_service_area(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    return _run_ingest_one(spark, base_dir, "ServiceArea", store)


def run_ingest_benefits_cost_sharing(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    return _run_ingest_one(spark, base_dir, "BenefitsCostSharing", store)


def run_ingest_insurance(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    return _run_ingest_one(spark, base_dir, "insurance", store)


def run_ingest_network(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    return _run_ingest_one(spark, base_dir, "Network", store)


def run_ingest_plan_attributes(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    return _run_ingest_one(spark, base_dir, "PlanAttributes", store)


def run_collect_feed_documents(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Load every file of every load, whatever its name and header; return all documents."""
    store = store or work_folder(spark, "documents", fresh=True)
    ingest(spark, _feed(spark, base_dir), store, [])
    documents = read_documents(spark, store).where("reason is null and line_no > 0")
    return documents.select("dataset", *LINE_KEY, "document")


def run_publish_feed_topics(spark: SparkSession, base_dir: str, log: str | None = None) -> DataFrame:
    """Publish every distinct data line to its file's topic in a message log, with each
    file's header kept beside its load; returns the published messages."""
    from ledgerlake.sources.message_log import publish_to_log

    log = log or work_folder(spark, "topics", fresh=True)
    feed = _feed(spark, base_dir)
    published = publish_to_log(spark, publishable_messages(feed), file_layouts(feed), log)
    return published.select("topic", *LINE_KEY, "value")


def run_ingest_all_feeds(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Load every file of every load; report accepted and rejected lines per dataset."""
    store = store or work_folder(spark, "ingest_all", fresh=True)
    summary, _ = ingest(spark, _feed(spark, base_dir), store)
    return summary
