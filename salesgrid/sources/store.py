"""Publishing tables on plain Parquet: a new version is written beside the old one and becomes
current only once Spark's job commit has finished (its ``_SUCCESS`` marker exists).

Readers always pick the newest committed version, so a failed or interrupted write never
replaces a readable table. There is one writer per table; no transaction log is kept.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from salesgrid.session import shared_work_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def table_state(spark: SparkSession, path: str) -> str:
    """A table's path, size, number of files and time of change as text: equal while the table is the same."""
    fs, jpath = _fs(spark, path)
    content = fs.getContentSummary(jpath)
    return f"{path}:{content.getLength()}:{content.getFileCount()}:{fs.getFileStatus(jpath).getModificationTime()}"


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, data_dir: str, layer: str = "warehouse") -> "TableStore":
        """The store for tables built from one source folder, under the shared work folder."""
        tag = hashlib.md5(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
        return cls(spark, f"{shared_work_dir(spark)}/salesgrid/{layer}/{tag}")

    def current_path(self, name: str) -> str | None:
        """The newest committed version; versions are named so that names sort by write time."""
        table_dir = f"{self.root}/{name}"
        for v in reversed(list_children(self.spark, table_dir)):
            if v.startswith("v-") and path_exists(self.spark, f"{table_dir}/{v}/_SUCCESS"):
                return f"{table_dir}/{v}"
        return None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def publish(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as a new version of ``name`` and return the committed table."""
        version = f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(path)
