"""Intermediate tables of jobs that run in several steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesgrid.session import new_run_dir


def stored(rows: DataFrame) -> DataFrame:
    """The rows, written as Parquet to the cluster's shared folder and read again.

    That cuts the lineage like a checkpoint and survives lost executors. Unlike a checkpoint it is compressed,
    Spark knows its size when it plans joins, and a small table is read in few partitions."""
    path = new_run_dir(rows.sparkSession, "steps")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
