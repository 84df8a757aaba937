"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import atexit
import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "shoplens") -> SparkSession:
    """A local session with adaptive execution on and the web UI off.

    On a cluster, build the session with the cluster's own settings instead; the
    library only relies on ``spark.checkpoint.dir`` naming a shared folder.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def scale_settings(input_bytes: int, partition_bytes: int = 256 << 20, cores: int | None = None) -> dict[str, str]:
    """Spark settings for jobs over ``input_bytes`` of Parquet input.

    Shuffle partitions start at about one per ``partition_bytes`` of input (at
    least twice the cores, when known) and adaptive execution coalesces them to
    the same target size after each stage, so tiny shuffles after map-side
    aggregation do not leave thousands of empty tasks.  Skewed join partitions
    are split.  Scans read splits of up to 512 MB.  Automatic broadcast stays at
    a size Spark measures, never at a table that grows with the data.
    """
    partitions = max(-(-input_bytes // partition_bytes), 2 * (cores or 1), 8)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(512 << 20),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.session.timeZone": "UTC",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set runtime SQL settings on a running session."""
    for key, value in settings.items():
        spark.conf.set(key, value)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating a temporary one only for a one-machine session.

    A cluster names a folder that all its machines share in ``spark.checkpoint.dir``;
    that setting always wins.  Without it, a ``local[...]`` session gets a fresh
    temporary folder.  On any other master this raises ``ValueError``: executors
    would write to their own disks and later reads would miss those files.
    """
    context = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or context.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        configured = unshared_folder(context.master)
        spark.conf.set(CHECKPOINT_CONF, configured)
    if not (context.getCheckpointDir() or "").startswith(configured):
        context.setCheckpointDir(configured)
    return configured


def unshared_folder(master: str) -> str:
    """A new temporary folder, if the session runs on this machine only."""
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise ValueError(f"{CHECKPOINT_CONF} must name a folder shared by all machines of {master}")
    return tempfile.mkdtemp(prefix="shoplens-ckpt-")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder for one job's files.

    The folder is removed when this Python process ends.
    """
    context = spark.sparkContext
    base = ensure_checkpoint_dir(spark)
    folder = context._jvm.org.apache.hadoop.fs.Path(base)
    if folder.toUri().getScheme() is None:
        files = folder.getFileSystem(context._jsc.hadoopConfiguration())
        if files.getUri().getScheme() != "file":  # with a full address, Spark and Arrow open the same folder
            base = files.makeQualified(folder).toString()
    path = os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
    atexit.register(_remove, spark, path)
    return path


def _remove(spark: SparkSession, path: str) -> None:
    context = spark.sparkContext
    if context._jsc is not None and not context._jsc.sc().isStopped():
        delete_folder(spark, path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself, on whichever file system it lies."""
    context = spark.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(context._jsc.hadoopConfiguration()).delete(target, True)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage like a checkpoint, but computes ``df`` only once and keeps it
    compressed; lost executors do not lose it.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries in this block delete their shuffle files as soon as they end.

    Spark otherwise keeps them until it notices that nobody holds the query any more, so a
    row of large queries would fill the disks.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
