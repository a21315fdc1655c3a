"""Queries whose output is not fixed by SQL, checked against brute force or stated laws."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from oracle import duckdb_rows
from salesgrid.plans import analytics, ingest, monitoring, records, refresh


def test_percentiles_are_group_values_near_their_rank(spark, sf0001):
    got = {r["type"]: r for r in analytics.approx_sales_cycle_percentiles_job(spark, sf0001).collect()}
    _, rows = duckdb_rows(sf0001, """
        SELECT type, close_date - CAST(created_date AS DATE) AS c FROM opportunities
        WHERE is_closed AND close_date IS NOT NULL AND created_date IS NOT NULL""")
    groups: dict = {}
    for t, c in rows:
        groups.setdefault(t, []).append(c)
    assert set(got) == set(groups)
    for t, cycles in groups.items():
        assert got[t]["deals"] == len(cycles)
        for col, target in (("p50_days", 0.5), ("p90_days", 0.9)):
            v = got[t][col]
            assert v in cycles
            share = sum(1 for c in cycles if c <= v) / len(cycles)
            below = sum(1 for c in cycles if c < v) / len(cycles)
            assert below - 0.01 <= target <= share + 0.01, (t, col, v)


def test_reach_is_within_five_percent(spark, sf0001):
    got = {r["campaign_type"]: r for r in analytics.approx_distinct_campaign_reach_job(spark, sf0001).collect()}
    _, rows = duckdb_rows(sf0001, """
        SELECT c.type, COUNT(*), COUNT(DISTINCT COALESCE(m.contact_id, m.lead_id))
        FROM campaign_members m LEFT JOIN campaigns c ON m.campaign_id = c.id GROUP BY c.type""")
    assert len(got) == len(rows)
    for t, n, people in rows:
        assert got[t]["member_rows"] == n
        assert abs(got[t]["approx_people"] - people) <= 0.05 * people


def test_preview_rows_are_table_rows(spark, sf0001):
    preview = records.preview_opportunities_job(spark, sf0001)
    table = spark.read.parquet(f"{sf0001}/opportunities.parquet")
    assert preview.count() == min(100, table.count())
    assert preview.exceptAll(table).count() == 0


def test_raw_layer_counts_and_rerun(spark, sf0001):
    first = {r["object_name"]: r for r in ingest.load_raw_layer_job(spark, sf0001).collect()}
    _, audit = duckdb_rows(sf0001, "SELECT object_name, COUNT(DISTINCT file_name) FROM extract_files GROUP BY 1")
    for obj, files in audit:
        assert first[obj]["files"] == files
    assert set(first) == {"Account", "Opportunity", "CampaignMember"}
    opp = first["Opportunity"]
    assert opp["table_rows"] == spark.read.parquet(f"{sf0001}/opportunities.parquet").count() + (
        opp["ids_upserted"] - spark.read.parquet(f"{sf0001}/opportunities.parquet")
        .join(ingest.ex.object_records(spark.read.parquet(f"{sf0001}/extract_files.parquet"), "Opportunity",
                                       "opportunities").select("id").distinct(), "id", "left_semi").count())
    again = {r["object_name"]: r for r in ingest.load_raw_layer_job(spark, sf0001).collect()}
    assert again == first


def test_nightly_refresh_row_counts(spark, sf0001):
    counts = {r["table_name"]: r["row_count"] for r in refresh.nightly_refresh_job(spark, sf0001).collect()}
    assert counts["dim_date"] == 1826
    assert counts["dim_accounts"] == counts["accounts"]
    assert counts["fct_opportunities"] == counts["opportunities"]
    assert counts["fct_campaign_members"] == counts["campaign_members"]
    assert counts["dim_contacts"] == spark.read.parquet(f"{sf0001}/contacts.parquet").count()
    assert len(counts) == 10


def test_anomaly_detection_flags_a_planted_spike(spark, sf0001):
    files = spark.read.parquet(f"{sf0001}/extract_files.parquet")
    # A made-up delivery day with far more records than usual, and a half-empty amount field.
    spike = [{"Id": f"006SPIKE{i:010d}", "Amount": None if i % 2 else 10.0, "StageName": "Prospecting",
              "LastModifiedDate": "2025-07-15T00:00:00"} for i in range(400)]
    body = json.dumps({"totalSize": len(spike), "done": True, "records": spike})
    extra = spark.createDataFrame([("extract/opportunity/2025-07-15/spike.json", "Opportunity",
                                    dt.datetime(2025, 7, 15, 2), 1, body)], files.schema)
    out = monitoring.distribution_anomalies(files.unionByName(extra), spark.read.parquet(f"{sf0001}/opportunities.parquet"),
                                            spark.read.parquet(f"{sf0001}/campaign_members.parquet"))
    flagged = {(r["metric"]) for r in out.where(F.col("is_anomaly") & (F.col("extract_date") == F.lit("2025-07-15")
                                                                     .cast("date"))).collect()}
    assert "record_count" in flagged and "null_rate_Amount" in flagged


def test_nightly_refresh_goes_on_after_a_stop_at_any_table(spark, sf0001, monkeypatch):
    """The run is stopped before each table that it publishes; runs with the same id then give the same tables."""
    import uuid

    from salesgrid.plans.refresh import run_root
    from salesgrid.sources.store import TableStore, list_children

    class Stopped(Exception):
        pass

    publish, written = TableStore.publish, []

    def stop_once(self, name, df, partition_by=None):
        if name not in written:
            written.append(name)
            raise Stopped
        return publish(self, name, df, partition_by)

    whole, stopped = (f"{kind}-{uuid.uuid4().hex[:8]}" for kind in ("whole", "stopped"))
    expected = refresh.nightly_refresh(spark, sf0001, run_id=whole).collect()
    monkeypatch.setattr(TableStore, "publish", stop_once)
    result = None
    while result is None:
        try:
            result = refresh.nightly_refresh(spark, sf0001, run_id=stopped).collect()
        except Stopped:
            pass
    assert sorted(result) == sorted(expected) and {"quality_report", "failures", "opportunities", "dim_date"} <= set(written)
    for part in ("raw", "marts", "quality"):
        stores = [TableStore(spark, f"{run_root(spark, sf0001, run)}/{part}") for run in (whole, stopped)]
        for name in written:
            if list_children(spark, f"{stores[0].root}/{name}"):
                one, other = (s.read(name) for s in stores)
                assert one.exceptAll(other).isEmpty() and one.count() == other.count(), name
