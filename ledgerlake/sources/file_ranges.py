"""Fetching large files in byte ranges, side by side, as numbered lines.

``fetch_ranges`` plans one task for each range, so one large file is fetched by many tasks. Ranges end
anywhere: within a character, beside a line break, or in the middle of a line that spans several of them.
``join_ranges`` puts the lines together again. The line breaks before a range, added up over the file, number its
lines; the pieces of a line that was cut thus have the same number, and only such pieces are shuffled.
"""

from __future__ import annotations

import json
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ledgerlake.sources.collections import staged

RANGE_BYTES = 64 << 20
RANGES = "load_id string, file_name string, first_byte bigint, content binary"
_FILE = ["load_id", "file_name"]


class FileRangesDataSource(DataSource):
    """Options: ``base_url``, ``files`` (JSON list of names), ``load_id``, ``range_bytes`` and ``timeout`` (seconds)."""

    @classmethod
    def name(cls) -> str:
        return "file_ranges"

    def schema(self) -> str:
        return RANGES

    def reader(self, schema) -> DataSourceReader:
        return FileRangesReader(dict(self.options))


class FileRangesReader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.base_url, self.load_id = options["base_url"].rstrip("/"), options["load_id"]
        self.files, self.timeout = json.loads(options["files"]), float(options.get("timeout", "60"))
        self.range_bytes = int(options.get("range_bytes", RANGE_BYTES))

    def _open(self, name: str, **request):
        return urllib.request.urlopen(urllib.request.Request(f"{self.base_url}/{urllib.parse.quote(name)}", **request), timeout=self.timeout)

    def partitions(self) -> list[InputPartition]:
        """The ranges of all files, by the sizes that the server announces."""
        ranges = []
        for name in self.files:
            with self._open(name, method="HEAD") as response:
                size = int(response.headers["Content-Length"])
            ranges += [InputPartition((name, first, min(first + self.range_bytes, size))) for first in range(0, size, self.range_bytes)]
        return ranges

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        name, first, end = partition.value
        with self._open(name, headers={"Range": f"bytes={first}-{end - 1}"}) as response:
            if response.status != 206:
                raise OSError(f"{name}: the server answered a request for a range with HTTP {response.status}")
            content = response.read()
        if len(content) != end - first:
            raise OSError(f"{name}: {end - first} bytes from {first} on were asked for, but {len(content)} came")
        yield self.load_id, name, first, content


def fetch_ranges(spark: SparkSession, base_url: str, files: list[str], load_id: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The ``files`` under ``base_url``, with the columns of ``RANGES``: a row for each range of at most ``range_bytes``."""
    spark.dataSource.register(FileRangesDataSource)
    reader = spark.read.format(FileRangesDataSource.name()).option("base_url", base_url).option("files", json.dumps(files))
    return reader.option("load_id", load_id).option("range_bytes", str(range_bytes)).load()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each line, or piece of one, with its number within the range. ``whole`` lines begin and end there."""
    for batch in batches:
        for load_id, name, first, content in zip(*batch.columns):
            pieces = content.as_py().split(b"\n")
            n, at = len(pieces), [first.as_py()]
            for piece in pieces[:-1]:
                at.append(at[-1] + len(piece) + 1)
            whole = [0 < i < n - 1 for i in range(n)]
            columns = [pa.array([load_id.as_py()] * n), pa.array([name.as_py()] * n), pa.array([first.as_py()] * n), pa.array(range(n), pa.int64()), pa.array(at, pa.int64()), pa.array(pieces, pa.binary()), pa.array(whole)]
            yield pa.RecordBatch.from_arrays(columns, names=[*_FILE, "range", "line", "first_byte", "value", "whole"])


def join_ranges(ranges: DataFrame) -> DataFrame:
    """The lines of files given in ranges: ``line_no`` from 0, ``first_byte`` in the file, and ``value`` without its line
    break. Nothing is decoded. A last line without a break counts; after a last break no line begins.

    What the ranges hold is written to the shared work folder first, so each is fetched once.
    """
    pieces = ranges.mapInArrow(_cut, "load_id string, file_name string, range bigint, line bigint, first_byte bigint, value binary, whole boolean")
    pieces = staged(pieces, "pieces")
    breaks = pieces.groupBy(*_FILE, "range").agg(F.max("line").alias("breaks"))
    of_file = Window.partitionBy(*_FILE)
    before = F.sum("breaks").over(of_file.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    breaks = breaks.select(*_FILE, "range", F.coalesce(before, F.lit(0)).alias("before"), F.sum("breaks").over(of_file).alias("all"))
    numbered = pieces.join(breaks, [*_FILE, "range"]).withColumn("line_no", F.col("before") + F.col("line"))
    lines = numbered.where("whole").select(*_FILE, "line_no", "first_byte", "value")
    # Bytes count as text here only because Spark joins no arrays of binaries; they stay as they are.
    parts = F.transform(F.sort_array(F.collect_list(F.struct("first_byte", "value"))), lambda p: p.value.cast("string"))
    cut = numbered.where("not whole").groupBy(*_FILE, "line_no").agg(F.min("first_byte").alias("first_byte"), F.array_join(parts, "").cast("binary").alias("value"), F.any_value("all").alias("all"))
    return lines.union(cut.where("line_no < all or octet_length(value) > 0").drop("all"))
