"""Spark session settings and the shared work location used by jobs that write tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall-clock semantics for timestamp_ntz work,
# ANSI arithmetic (division by zero and bad casts raise), adaptive execution for
# runtime coalescing and skew splitting.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app_name: str = "salesgrid",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above; the Spark UI stays off."""
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.ui.enabled", "false")
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_defaults(spark)
    return spark


def apply_session_defaults(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written intermediate tables and stream checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or the one set on the
    SparkContext).  When neither is set, the session's warehouse folder is used, which on a
    cluster is shared storage as well.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        configured = jdir.get() if jdir.isDefined() else None
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_salesgrid_work"
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The SparkContext's checkpoint folder, set to the shared work folder only when none is set."""
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    folder = f"{shared_work_dir(spark)}/salesgrid/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-reused folder under the shared work folder for one run of one job."""
    return f"{shared_work_dir(spark)}/salesgrid/{purpose}/run-{uuid.uuid4().hex[:12]}"


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Keep a DataFrame that a job reads more than once (such as a load batch used for its keys and
    its rows) in executor memory, spilling to disk, for the duration of the block. Lost blocks are
    recomputed from the plan."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()
