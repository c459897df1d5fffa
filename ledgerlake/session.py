"""Session settings and the shared work folder.

Jobs never start their own session; they take the caller's. This module holds the two
things every job needs from it: settings that suit these workloads, and a shared folder for
collections, checkpoints and lineage cuts.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on. AQE coalesces small shuffle partitions and splits skewed join
# partitions at run time; UTC keeps timestamp truncation and date keys stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "ledgerlake", **conf: str) -> SparkSession:
    """Start (or reuse) a session with the recommended settings; for scripts and tests."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.setdefault("spark.ui.enabled", "false")
    # Bound what a long-lived driver keeps about finished work (plans, jobs, stages).
    settings.update(
        {
            "spark.sql.ui.retainedExecutions": "50",
            "spark.ui.retainedJobs": "200",
            "spark.ui.retainedStages": "200",
            "spark.ui.retainedTasks": "10000",
        }
    )
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs depend on (idempotent)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting must exist: a machine-local folder would not survive the loss
    of an executor. Only a local-mode session without the setting gets a fresh folder under
    the system temp directory, which then also serves ``DataFrame.checkpoint()``.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="ledgerlake-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_folder(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder under the shared checkpoint root; ``fresh`` adds a unique leaf for one run."""
    path = os.path.join(checkpoint_root(spark), "ledgerlake", *parts)
    if fresh:
        path = os.path.join(path, uuid.uuid4().hex)
    return path


# Target size of one task's input and of one shuffle partition.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES,
                           minimum: int = 200, maximum: int = 200_000) -> int:
    """Initial shuffle partitions so that each holds about ``target_bytes`` of input.

    AQE then coalesces partitions that turn out small (after filters and partial
    aggregation), so erring high costs little while erring low spills or fails.
    """
    wanted = -(-int(input_bytes) // int(target_bytes))
    return max(minimum, min(maximum, wanted))


def configure_for_input(spark: SparkSession, input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Size scan splits and shuffle partitions for an input of ``input_bytes`` (runtime
    SQL settings only; returns what was set)."""
    settings = {
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.shuffle.partitions": str(shuffle_partitions_for(input_bytes, target_bytes)),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_bytes * 4),
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (from the file system's metadata)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hadoop_path).getLength())
