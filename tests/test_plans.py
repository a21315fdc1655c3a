"""Plan checks: no Python evaluation, filters and column pruning reach the Parquet scan, the
calendar is the only forced broadcast, and published tables are readable only once committed."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from salesgrid.plans import analytics, ingest, quality_jobs, records, star_jobs
from salesgrid.sources.store import TableStore


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [star_jobs.contacts_enriched_job, star_jobs.deals_by_close_quarter_job, star_jobs.top_accounts_by_revenue_job,
        star_jobs.campaign_roi_analysis_job, analytics.account_health_summary_job, records.account_deal_name_list_job,
        records.fct_activities_job, ingest.typed_extract_fields_job, ingest.extract_file_audit_job,
        quality_jobs.table_profile_monitor_job]


def test_no_python_udfs_in_plans(spark, sf0001):
    for job in JOBS:
        text = plan_text(job(spark, sf0001))
        for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
            assert marker not in text, (job.__name__, marker)


def test_filters_and_pruning_reach_the_scan(spark, sf0001):
    df = analytics.stale_open_deals_job(spark, sf0001)
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(is_closed)" in text or "PushedFilters: [IsNotNull(close_date)" in text \
        or "EqualTo(is_closed,false)" in text
    assert "ReadSchema: struct<id:string,close_date:date,owner_id:string,is_closed:boolean>" in text \
        or "ReadSchema: struct<id:string,close_date:date,owner_id:string,is_closed:boolean" in text


def test_calendar_join_is_broadcast(spark, sf0001):
    """Also where the size of a table says nothing, as the calendar's is fixed."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(star_jobs.deals_by_close_quarter_job(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert text.count("BroadcastHashJoin") == 1 and "SortMergeJoin" not in text


def test_reports_and_checks_look_up_no_owners(spark, sf0001):
    for job in (star_jobs.deals_by_close_quarter_job, star_jobs.top_accounts_by_revenue_job, quality_jobs.check_opportunity_accounts_job,
                quality_jobs.check_amount_non_negative_job, quality_jobs.check_won_amount_positive_job):
        assert not any("/users.parquet" in f for f in job(spark, sf0001).inputFiles()), job.__name__


def test_store_reads_only_committed_versions(spark):
    root = tempfile.mkdtemp(prefix="salesgrid-store-test-")
    store = TableStore(spark, root)
    assert not store.exists("t")
    store.publish("t", spark.range(3))
    store.publish("t", spark.range(5))
    assert store.read("t").count() == 5
    # A version folder without a commit marker is ignored.
    spark.range(7).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{root}/t/v-99999999999999999999-unfinished")
    assert store.read("t").count() == 5
    assert store.read("t").where(F.col("id") >= 0).count() == 5


def test_grouped_totals_aggregate_before_the_shuffle(spark, sf0001):
    text = plan_text(analytics.owner_performance_scorecard_job(spark, sf0001))
    assert "partial_count" in text and "partial_sum" in text
    text = plan_text(records.duplicate_campaign_memberships_job(spark, sf0001))
    assert "partial_collect_list" in text


def test_no_cartesian_products(spark, sf0001):
    for job in JOBS + [analytics.activity_vs_wins_correlation_job, analytics.product_family_won_revenue_job]:
        text = plan_text(job(spark, sf0001))
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, job.__name__
