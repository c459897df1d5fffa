"""Fetching feed files from a base web address as numbered raw lines.

A Python Data Source (``spark.read.format("feed_files")``) plans one input partition per
file, so files are fetched in parallel, one task each, and every task streams its
response line by line instead of holding the body in memory. Each line becomes a row
``(load_id, file_name, line_no, value, fetched_at)`` with the line's bytes, without the
line break, exactly as served; line 0 is the header. Lines reach Spark as Arrow record
batches, not one Python object per row.

Any URL scheme that ``urllib`` opens works (``https://``, ``http://``, ``file://``). A
response other than 200 raises, failing the task rather than landing a partial file.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.parse
import urllib.request
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FEED_LINE_DDL = "load_id string, file_name string, line_no bigint, value binary, fetched_at timestamp"

# Lines per Arrow record batch handed from the fetching task to Spark.
BATCH_LINES = 10_000


class FeedFilesDataSource(DataSource):
    """Options: ``base_url``, ``files`` (JSON list of names, or of pairs of a load id and a name),
    optional ``load_id``, ``timeout`` (seconds) and ``batch_lines`` (lines per Arrow batch)."""

    @classmethod
    def name(cls) -> str:
        return "feed_files"

    def schema(self) -> str:
        return FEED_LINE_DDL

    def reader(self, schema) -> DataSourceReader:
        return FeedFilesReader(dict(self.options))


class FeedFilesReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.base_url = options["base_url"]
        self.files = json.loads(options["files"])
        # Fixed once, on the driver, so retried tasks stamp the same load id.
        self.load_id = options.get("load_id") or uuid.uuid4().hex
        self.timeout = float(options.get("timeout", "60"))
        self.batch_lines = int(options.get("batch_lines", BATCH_LINES))

    def __getstate__(self):
        # A task knows its file from its partition; the list of all files stays behind.
        return {**self.__dict__, "files": None}

    def partitions(self):
        named = lambda file: (self.load_id, file, file) if isinstance(file, str) else (*file, "/".join(file))
        return [InputPartition(named(file)) for file in self.files]

    def read(self, partition):
        """Stream one file, yielding Arrow record batches of up to ``batch_lines`` lines."""
        import pyarrow as pa

        load_id, name, path = partition.value
        url = f"{self.base_url.rstrip('/')}/{urllib.parse.quote(path)}"
        schema = pa.schema(
            [("load_id", pa.string()), ("file_name", pa.string()), ("line_no", pa.int64()),
             ("value", pa.binary()), ("fetched_at", pa.timestamp("us", tz="UTC"))]
        )

        def batch(first: int, lines: list[bytes]) -> pa.RecordBatch:
            n = len(lines)
            now = dt.datetime.now(dt.timezone.utc)
            return pa.RecordBatch.from_arrays(
                [pa.array([load_id] * n), pa.array([name] * n), pa.array(range(first, first + n), pa.int64()),
                 pa.array(lines, pa.binary()), pa.array([now] * n, pa.timestamp("us", tz="UTC"))],
                schema=schema,
            )

        with urllib.request.urlopen(url, timeout=self.timeout) as response:
            status = getattr(response, "status", None)
            if status not in (None, 200):
                raise OSError(f"fetching {url} returned HTTP {status}")
            pending: list[bytes] = []
            first = 0
            announced, received = response.headers.get("Content-Length"), 0
            for raw in response:
                received += len(raw)
                line = raw[:-1] if raw.endswith(b"\n") else raw
                pending.append(line[:-1] if line.endswith(b"\r") else line)
                if len(pending) == self.batch_lines:
                    yield batch(first, pending)
                    first += len(pending)
                    pending = []
            if announced is not None and received != int(announced):
                raise OSError(f"{url} announced {announced} bytes but sent {received}")
            if pending:
                yield batch(first, pending)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(FeedFilesDataSource)


def fetch_feed_files(
    spark: SparkSession, base_url: str, files: list[str] | list[tuple[str, str]], load_id: str | None = None, batch_lines: int = BATCH_LINES
) -> DataFrame:
    """Fetch ``files`` under ``base_url`` in parallel (one task per file) as numbered lines.

    Files of many loads are given as pairs of load id and name, and lie in a folder for each load. One
    scan fetches them all: in a union of scans, each task would report on every scan."""
    register(spark)
    reader = (
        spark.read.format(FeedFilesDataSource.name())
        .option("base_url", base_url)
        .option("files", json.dumps(files))
        .option("batch_lines", str(batch_lines))
    )
    if load_id:
        reader = reader.option("load_id", load_id)
    return reader.load()


def land_lines(lines: DataFrame, landing: str) -> str:
    """Append fetched lines to a raw line log partitioned by load (a re-fetched load id
    replaces its earlier landing)."""
    (
        lines.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_id")
        .parquet(landing)
    )
    return landing
