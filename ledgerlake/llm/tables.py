"""Reading the corpus tables, and the shared folder for results that several steps read."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import work_folder


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One corpus table. Only Spark touches the path, so any store it reads will do."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def fold(key: Column, folds: int) -> Column:
    """A row's fold, from the CRC-32 of its key as text: the same on every run and cluster."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def written(df: DataFrame, what: str) -> DataFrame:
    """``df`` as a Parquet table in the shared work folder: computed once, its lineage cut, and
    still there when an executor is lost."""
    path = work_folder(df.sparkSession, "llm", what, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def flat_text(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a text column: text i is ``bytes[offsets[i]:offsets[i + 1]]``. NULL
    counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), at


def slices(offsets: np.ndarray, size: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Runs of texts [first, last) of about ``size`` bytes together, one text at least."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, min(last, n)
        first = last
