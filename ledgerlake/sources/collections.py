"""Document collections backed by Parquet folders.

A collection is a folder ``<store>/<name>`` of Parquet files partitioned by the load (or
micro-batch) that wrote them. Writes use dynamic partition overwrite: a job replaces exactly
the partitions present in its output, so re-running a load id (or a retried micro-batch)
leaves one copy of its rows instead of appending a second one. Spark's commit protocol makes
each write all-or-nothing, and a failed write raises.

The same functions serve any file system Spark can write to (HDFS, object stores); a
deployment with a document database swaps these two functions for its connector.
"""

from __future__ import annotations

import os
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.session import work_folder


def collection_path(store: str, name: str) -> str:
    return os.path.join(store, name)


def load_folder(spark: SparkSession, load_id: str | None) -> str:
    """The folder name of a load within a collection."""
    names = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return names.getPartitionPathString("load_id", load_id)


def write_collection(
    df: DataFrame,
    store: str,
    name: str,
    *,
    load_id: str | None = None,
    partition_by: tuple[str, ...] = ("load_id",),
    source: DataFrame | None = None,
) -> str:
    """Write ``df`` into collection ``name``, replacing only the partitions it contains.

    When ``load_id`` is given it is stamped on every row, and that load is replaced even if it has
    no rows any more. ``source`` may name a table that is empty exactly when ``df`` is, but
    cheaper to look into. Rows are never deduplicated by content: identical rows of one load are all kept.
    """
    path = collection_path(store, name)
    if load_id is not None:
        if (df if source is None else source).isEmpty():
            df.write.mode("overwrite").parquet(os.path.join(path, load_folder(df.sparkSession, load_id)))
            return path
        df = df.withColumn("load_id", F.lit(load_id))
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return path


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared work folder: computed once, and there when an executor is lost."""
    path = work_folder(df.sparkSession, "staged", name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def collection_exists(spark: SparkSession, store: str, name: str) -> bool:
    path = collection_path(store, name)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_collection(spark: SparkSession, store: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read every document of a collection; an absent or empty one reads as no rows.

    Passing ``schema`` keeps columns that are NULL in every stored row, and lets an empty
    collection read with its full column list.
    """
    path = collection_path(store, name)
    if not collection_exists(spark, store, name):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


_POOL: ThreadPoolExecutor | None = None
_POOL_LOCK = threading.Lock()
POOL_WORKERS = 16


def _pool() -> ThreadPoolExecutor:
    """One long-lived pool: worker threads (and their JVM threads) are reused, not
    created afresh for every batch of writes."""
    global _POOL
    with _POOL_LOCK:
        if _POOL is None:
            _POOL = ThreadPoolExecutor(max_workers=POOL_WORKERS, thread_name_prefix="ledgerlake-write")
        return _POOL


def run_concurrently(tasks: list[Callable[[], object]]) -> list[object]:
    """Run independent Spark actions (writes) as concurrent jobs of one session.

    Small writes are dominated by per-job latency; submitted together they share the
    executors. Every task runs to the end; the first failure is then raised.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    futures = [_pool().submit(t) for t in tasks]
    errors = [f.exception() for f in futures]
    for error in errors:
        if error is not None:
            raise error
    return [f.result() for f in futures]


# --- MongoDB (needs the MongoDB Spark connector on the classpath) -----------------------


def mongo_options(uri: str, database: str, collection: str) -> dict[str, str]:
    """Connector options naming one collection of a MongoDB deployment."""
    return {"connection.uri": uri, "database": database, "collection": collection}


def write_mongo(df: DataFrame, uri: str, database: str, collection: str, *, key_cols: tuple[str, ...] = ()) -> None:
    """Append documents to a MongoDB collection.

    With ``key_cols`` (for example a load id and the line identity) the document ``_id`` is
    built from them, so a retried write replaces documents instead of adding copies.
    """
    if key_cols:
        df = df.withColumn("_id", F.concat_ws("/", *[F.col(c).cast("string") for c in key_cols]))
    writer = df.write.format("mongodb").mode("append").options(**mongo_options(uri, database, collection))
    if key_cols:
        writer = writer.option("operationType", "replace").option("idFieldList", "_id")
    writer.save()


def read_mongo(spark: SparkSession, uri: str, database: str, collection: str, schema: StructType | None = None) -> DataFrame:
    """Read every document of a MongoDB collection (``schema`` avoids sampling)."""
    reader = spark.read.format("mongodb").options(**mongo_options(uri, database, collection))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load()
