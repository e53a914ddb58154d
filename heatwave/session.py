"""Session helpers: UTC event time, adaptive execution and a shared work folder."""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every heatwave job relies on.  Event times are UTC instants, so the
# session zone must be UTC for hour/day truncation and text timestamps.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "heatwave",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict | None = None,
) -> SparkSession:
    """Create (or get) a session configured for heatwave jobs.

    ``checkpoint_dir`` must name a folder every executor can reach; jobs put
    stream checkpoints, sink outputs and lineage cuts below it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (all event times are UTC instants)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def writers(spark: SparkSession) -> int:
    """Tasks that write a partitioned folder.

    Such a write costs time for each file, however few rows there are, so adaptive execution
    must not join its tasks by size; an explicit number keeps them.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


# Rows that a task of a large shuffle gets, on average.
TASK_ROWS = 1 << 18


def tasks_for(rows: DataFrame) -> int:
    """Tasks over which to shuffle as many rows as ``rows`` has, so that what one task holds doesn't grow with them.

    Without a number, the tasks are as many as the session's setting allows at most, and
    adaptive execution joins them by compressed size, which says little about memory.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / TASK_ROWS))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required: a machine-local folder would be
    invisible to other executors and lost with its host.  Only a local-mode
    session without the setting gets a fresh folder on its own disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own disk is the shared folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="heatwave-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; heatwave needs a shared folder "
            "for stream checkpoints and job outputs"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path below the checkpoint root (not created)."""
    return f"{checkpoint_root(spark)}/heatwave-{purpose}-{uuid.uuid4().hex[:12]}"
