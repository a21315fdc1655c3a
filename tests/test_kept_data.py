"""Loads, histories and verdicts keep every row and column they are given. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from salesgrid.operators import quality
from salesgrid.plans import ingest, monitoring
from salesgrid.sources.store import TableStore

NOON = dt.datetime(2025, 6, 1, 12)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, f"file://{tmp_path}/store")


def test_clean_run_replaces_stored_failures(spark, store):
    check = lambda rows: rows.where("id is null")
    quality.run_test(spark.createDataFrame([(None,), (1,)], "id int"), check, store=store, name="t")
    assert store.read("failures/t").count() == 1
    quality.run_test(spark.createDataFrame([(1,)], "id int"), check, store=store, name="t")
    assert store.read("failures/t").count() == 0


def test_load_without_records_is_measured(spark):
    body = '{"totalSize": 0, "done": true, "records": []}'
    files = spark.createDataFrame([("extract/opportunity/2025-06-01/1-1.json", "Opportunity", NOON, 1, body)],
                                  "file_name string, object_name string, extracted_at timestamp_ntz, page int, body string")
    assert [(r.metric, r.value) for r in monitoring.load_measures(files).collect()] == [("record_count", 0.0)]


def test_export_leaves_its_table_readable(spark, sf0001):
    rows = ingest.export_opportunities_as_extract_job(spark, sf0001).count()
    assert TableStore.for_source(spark, sf0001, "exports").read("opportunities_envelopes").count() == rows
