"""Streaming jobs over landed files written by the tests: results equal the batch computation,
and a restart from the checkpoint neither loses nor repeats input."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from salesgrid.plans.ingest import ingest_object
from salesgrid.sources.store import TableStore
from salesgrid.sources.tables import RawLayer
from salesgrid.streaming.upserts import (response_counts, stream_campaign_response_counts, stream_extract_upserts,
                                         stream_merge)


def folder() -> str:
    return tempfile.mkdtemp(prefix="salesgrid-stream-test-")


def test_stream_upserts_equal_batch_load_across_a_restart(spark, sf0001):
    raw = RawLayer(spark, sf0001)
    base = folder()
    extracts = raw.extract_files.where(F.col("object_name") == "Opportunity")
    days = sorted(r[0] for r in extracts.select(F.to_date("extracted_at")).distinct().collect())
    half = len(days) // 2
    store = TableStore(spark, f"{base}/tables")
    for i, chunk in enumerate([days[:half], days[half:]]):
        for j, d in enumerate(chunk):
            extracts.where(F.to_date("extracted_at") == F.lit(d)).coalesce(1).write.parquet(f"{base}/landing/w{i}d{j:03d}")
        # Files delivered twice land again; the merge is idempotent.
        if i == 0 and chunk:
            extracts.where(F.to_date("extracted_at") == F.lit(chunk[0])).coalesce(1).write.parquet(
                f"{base}/landing/w{i}again")
        result = stream_extract_upserts(spark, f"{base}/landing/*", raw.opportunities, store, f"{base}/ckpt",
                                        files_per_batch=3)
    expected = ingest_object(raw, "Opportunity")
    assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0


def test_stream_counts_resume_without_double_counting(spark, sf0001):
    members = RawLayer(spark, sf0001).campaign_members
    base = folder()
    store = TableStore(spark, f"{base}/tables")
    parts = members.withColumn("_p", F.pmod(F.xxhash64("id"), F.lit(4)))
    for wave, keep in enumerate([(0, 1), (2, 3)]):
        parts.where(F.col("_p").isin(*keep)).drop("_p").repartition(3).write.parquet(f"{base}/landing/w{wave}")
        result = stream_campaign_response_counts(spark, f"{base}/landing/*", store, f"{base}/ckpt", files_per_batch=2)
    expected = response_counts(members)
    assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0


def test_stream_merge_needs_a_key_and_merges_batches(spark):
    base = folder()
    store = TableStore(spark, f"{base}/tables")
    store.publish("t", spark.createDataFrame([("a", 1), ("b", 2)], "id string, n int"))
    spark.createDataFrame([("a", 10), ("c", 3)], "id string, n int").write.parquet(f"{base}/landing/one")
    stream = spark.readStream.schema("id string, n int").parquet(f"{base}/landing/*")
    out = {r["id"]: r["n"] for r in stream_merge(stream, store, "t", ["id"], f"{base}/ckpt").collect()}
    assert out == {"a": 10, "b": 2, "c": 3}
