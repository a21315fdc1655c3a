"""Running Python code of this package on the executors."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import salesgrid

_NAME = "salesgrid_package.zip"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def ship_package(spark: SparkSession) -> None:
    """Send this package's modules to the executors, once per Spark application, so that it need not be
    installed there. Arrow batches get a limit in bytes unless the session has one, as 10,000 texts, Spark's limit in
    rows, can take much of an executor's memory."""
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, str(4 << 20))
    context = spark.sparkContext
    if any(f.endswith(_NAME) for f in context.listFiles):
        return
    root = Path(salesgrid.__file__).parent
    path = os.path.join(tempfile.mkdtemp(prefix="salesgrid-"), _NAME)
    with zipfile.ZipFile(path, "w") as package:
        for module in sorted(root.rglob("*.py")):
            package.write(module, module.relative_to(root.parent))
    context.addPyFile(path)


def map_batches(rows: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``rows.mapInArrow`` for functions that use this package's modules."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(run, schema)
