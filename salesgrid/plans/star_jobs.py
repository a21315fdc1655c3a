"""Jobs that build the staging views, enrichment models, marts and reports from a raw data folder.

Each job takes ``(spark, data_dir)``. Marts are published through :class:`TableStore`, so the
old version stays readable until the new one is fully written, and the job returns the table
as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesgrid.functions.dates import calendar
from salesgrid.plans import models, reports
from salesgrid.sources.store import TableStore
from salesgrid.sources.tables import RawLayer


def _raw(spark: SparkSession, data_dir: str) -> RawLayer:
    return RawLayer(spark, data_dir)


def build_opportunities_enhanced(raw: RawLayer) -> DataFrame:
    return models.opportunities_enhanced(raw.opportunities, raw.accounts, raw.users)


def build_fct_opportunities(raw: RawLayer) -> DataFrame:
    return models.fct_opportunities(build_opportunities_enhanced(raw))


def build_contacts_enriched(raw: RawLayer) -> DataFrame:
    return models.contacts_enriched(raw.contacts, raw.accounts, raw.tasks, raw.opportunities)


def build_campaign_performance(raw: RawLayer) -> DataFrame:
    return models.campaign_performance(raw.campaigns, raw.campaign_members)


def build_dim_campaigns(raw: RawLayer) -> DataFrame:
    return models.dim_campaigns(build_campaign_performance(raw))


MART_BUILDERS = {
    "dim_accounts": lambda raw: models.dim_accounts(raw.accounts),
    "dim_contacts": lambda raw: models.dim_contacts(build_contacts_enriched(raw)),
    "dim_products": lambda raw: models.dim_products(raw.products),
    "dim_date": lambda raw: calendar(raw.spark),
    "fct_opportunities": build_fct_opportunities,
    "dim_campaigns": build_dim_campaigns,
    "fct_campaign_members": lambda raw: models.fct_campaign_members(raw.campaign_members),
}


def publish_mart(spark: SparkSession, data_dir: str, name: str, raw: RawLayer | None = None) -> DataFrame:
    """Build one mart from ``data_dir`` and publish it, replacing the old version only when complete."""
    raw = raw or _raw(spark, data_dir)
    store = TableStore.for_source(spark, data_dir, "marts")
    return store.publish(name, MART_BUILDERS[name](raw))


# ------------------------------------------------------------------ jobs: (spark, data_dir) -> DataFrame


def stg_leads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.stg_leads(_raw(spark, data_dir).leads)


def stg_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.stg_accounts(_raw(spark, data_dir).accounts)


def stg_contacts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.stg_contacts(_raw(spark, data_dir).contacts)


def stg_opportunities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.stg_opportunities(_raw(spark, data_dir).opportunities)


def stg_campaigns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.stg_campaigns(_raw(spark, data_dir).campaigns)


def stg_campaign_members_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.stg_campaign_members(_raw(spark, data_dir).campaign_members)


def stg_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.stg_products(_raw(spark, data_dir).products)


def stg_tasks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.stg_tasks(_raw(spark, data_dir).tasks)


def stg_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.stg_users(_raw(spark, data_dir).users)


def opportunities_enhanced_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_opportunities_enhanced(_raw(spark, data_dir))


def contacts_enriched_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_contacts_enriched(_raw(spark, data_dir))


def campaign_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_campaign_performance(_raw(spark, data_dir))


def dim_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_mart(spark, data_dir, "dim_accounts")


def dim_contacts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_mart(spark, data_dir, "dim_contacts")


def dim_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_mart(spark, data_dir, "dim_products")


def fct_opportunities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_mart(spark, data_dir, "fct_opportunities")


def dim_campaigns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_mart(spark, data_dir, "dim_campaigns")


def fct_campaign_members_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_mart(spark, data_dir, "fct_campaign_members")


def deals_by_close_quarter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return reports.deals_by_close_quarter(models.deal_measures(raw.opportunities), calendar(spark))


def top_accounts_by_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return reports.top_accounts_by_revenue(models.dim_accounts(raw.accounts), models.deal_measures(raw.opportunities))


def campaign_roi_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.campaign_roi_analysis(build_dim_campaigns(_raw(spark, data_dir)))
