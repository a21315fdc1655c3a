"""The daily run end to end: load the extracts into the raw tables, rebuild the marts over the
loaded tables, run the declared data tests and report row counts.

A run keeps its tables under its own folder, named by ``run_id``. Every step publishes through
the versioned store, so a stop at any point leaves committed tables readable; running again with
the same ``run_id`` skips the steps already committed and computes the rest from the same inputs,
which gives the same tables. A failing data test is recorded with its violating rows and does not
stop the run.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from salesgrid.plans.ingest import load_raw_layer
from salesgrid.plans.quality_jobs import model_frames, run_quality_report
from salesgrid.plans.star_jobs import MART_BUILDERS
from salesgrid.schemas import OBJECT_TABLES
from salesgrid.session import shared_work_dir
from salesgrid.sources.store import TableStore
from salesgrid.sources.tables import RawLayer

MARTS = ["dim_accounts", "dim_contacts", "dim_products", "dim_date", "fct_opportunities", "dim_campaigns",
         "fct_campaign_members"]


def run_root(spark: SparkSession, data_dir: str, run_id: str) -> str:
    tag = hashlib.md5(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_work_dir(spark)}/salesgrid/nightly/{tag}/{run_id}"


def loaded_raw_layer(spark: SparkSession, data_dir: str, store: TableStore) -> RawLayer:
    """The raw layer with the loaded tables taking the place of the delivered ones."""
    overrides = {t: store.read(t) for t in OBJECT_TABLES.values() if store.exists(t)}
    return RawLayer(spark, data_dir, overrides)


def nightly_refresh(spark: SparkSession, data_dir: str, load_time: dt.datetime | None = None,
                    run_id: str | None = None) -> DataFrame:
    root = run_root(spark, data_dir, run_id or uuid.uuid4().hex[:12])
    raw_store, marts, quality = (TableStore(spark, f"{root}/{part}") for part in ("raw", "marts", "quality"))
    load_raw_layer(spark, data_dir, load_time, store=raw_store, skip_loaded=True)
    raw = loaded_raw_layer(spark, data_dir, raw_store)
    counts = [(table, raw.table(table).count()) for table in OBJECT_TABLES.values()]
    frames = model_frames(raw)
    for name in MARTS:
        written = marts.read(name) if marts.exists(name) else marts.publish(name, MART_BUILDERS[name](raw))
        frames[name] = written
        counts.append((name, written.count()))
    # The declared tests run over the tables as written.
    if not quality.exists("quality_report"):
        run_quality_report(spark, data_dir, raw, frames, quality)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def nightly_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nightly_refresh(spark, data_dir)
