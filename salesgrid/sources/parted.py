"""Stored tables in parts, of which a load writes only those it touches.

Every load writes the parts it changes into a folder of its own, which counts once Spark has committed it. A part is read
from its newest folder, so files of untouched parts are neither read nor written, readers see a load as a whole or
not at all, and a load that stopped is simply repeated. There is one writer per table.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.sources.store import list_children, path_exists

Change = Callable[[DataFrame, DataFrame], DataFrame]


class RepeatedKeyError(ValueError):
    """A batch holds several rows for a key that must be unique."""


def key_bucket(*keys: str, buckets: int = 64) -> Column:
    """The part of a row by its key. Choose so many buckets that one is about as large as a task should read."""
    return F.format_string("key-%05d", F.pmod(F.xxhash64(*keys), F.lit(buckets)))


def month_of(column: str) -> Column:
    """The part of a row by the month of a date or time; rows without one have a part of their own."""
    return F.coalesce(F.date_format(column, "yyyy-MM"), F.lit("none"))


class PartedTable:
    """A table under ``path`` whose rows lie in the parts that ``part`` names."""

    def __init__(self, spark: SparkSession, path: str, part: Column):
        self.spark, self.path, self.part = spark, path.rstrip("/"), part

    def parts(self) -> dict[str, str]:
        """The folder of each part."""
        found: dict[str, str] = {}
        for load in list_children(self.spark, self.path):
            folder = f"{self.path}/{load}"
            if path_exists(self.spark, f"{folder}/_SUCCESS"):
                found |= {p.removeprefix("part="): f"{folder}/{p}" for p in list_children(self.spark, folder) if p.startswith("part=")}
        return found

    def _read(self, folders: list[str]) -> DataFrame:
        """Columns that later loads added are NULL in older parts."""
        return self.spark.read.option("mergeSchema", "true").parquet(*folders).where("kept").drop("kept")

    def read(self) -> DataFrame:
        return self._read(list(self.parts().values()))

    def write(self, rows: DataFrame, parts: list[str] = ()) -> None:
        """Replace the rows of all parts that ``rows`` or ``parts`` name. An emptied part keeps one row that isn't read."""
        named = rows.withColumns({"kept": F.lit(True), "part": F.col("part") if "part" in rows.columns else self.part})
        if parts:
            empty = self.spark.createDataFrame([(False, p) for p in parts], "kept boolean, part string")
            named = named.unionByName(empty, allowMissingColumns=True)
        named.hint("rebalance", F.col("part")).write.partitionBy("part").parquet(f"{self.path}/load-{time.time_ns():020d}")

    def append(self, rows: DataFrame, load_id: str) -> DataFrame:
        """Add rows as a part of their own; repeating a load replaces what it added before."""
        self.write(rows.withColumn("part", F.lit(f"load-{load_id}")), [f"load-{load_id}"])
        return self.read()

    def load(self, batch: DataFrame, change: Change, keys: list[str] = (), touched: Callable[[DataFrame], Column] | None = None) -> DataFrame:
        """Apply ``change(rows, batch)``, which returns the new rows, to the parts that the batch falls into and those with rows that
        ``touched`` selects. With ``keys``, a batch with several rows for a key is refused before anything is written."""
        counted = batch.groupBy(self.part.alias("part"), *keys).count()
        known = F.lit(bool(keys))
        for k in keys:
            known &= F.col(k).isNotNull()
        found = counted.groupBy("part").agg(F.max(F.when(known, F.col("count"))).alias("most")).collect()
        if any((r.most or 0) > 1 for r in found):
            raise RepeatedKeyError(f"the batch has several rows for one {', '.join(keys)}")
        names, folders = {r.part for r in found}, self.parts()
        if touched is not None:
            rows = self.read()
            names |= {r.part for r in rows.where(touched(rows)).select(self.part.alias("part")).distinct().collect()}
        old = [folders[n] for n in sorted(names) if n in folders]
        rows = self._read(old) if old else self.read().limit(0)
        if names:
            self.write(change(rows, batch), sorted(names))
        return self.read()
