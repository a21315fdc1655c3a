"""Facts that point to dimension rows by surrogate keys, to versioned dimensions as they were at the time."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.functions.text import md5_text
from salesgrid.operators.history import version_key_at
from salesgrid.plans.history_jobs import dim_account_history_job
from salesgrid.sources.store import TableStore
from salesgrid.sources.tables import RawLayer


def date_key(day: Column) -> Column:
    """A date as the integer YYYYMMDD."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def keyed_opportunities(opportunities: DataFrame, users: DataFrame, account_history: DataFrame) -> DataFrame:
    """Deals with keys of their owner, dates and the account version that was valid when they closed."""
    known = users.select(F.col("id").alias("_user"))
    deals = version_key_at(opportunities, "account_id", F.col("close_date").cast("timestamp_ntz"), account_history,
                           "account_id", "account_key")
    created = F.to_date("created_date")
    return deals.join(known, F.col("owner_id") == F.col("_user"), "left").select(
        md5_text(F.col("id")).alias("opportunity_key"), F.col("id").alias("opportunity_id"), "account_key",
        md5_text(F.col("_user")).alias("owner_user_key"), date_key(created).alias("created_date_key"),
        date_key(F.col("close_date")).alias("close_date_key"), "stage_name", F.col("type").alias("opportunity_type"),
        "lead_source", "amount",
        (F.col("amount") * F.col("probability") * F.lit(Decimal("0.01"))).cast("decimal(19,4)").alias("expected_revenue"),
        "is_won", "is_closed", F.date_diff("close_date", created).alias("days_to_close"))


# ------------------------------------------------------------------ jobs: (spark, data_dir) -> DataFrame


def surrogate_key_fact_opportunities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    fact = keyed_opportunities(raw.opportunities, raw.users, dim_account_history_job(spark, data_dir))
    return TableStore.for_source(spark, data_dir, "marts").publish("fct_opportunities_keyed", fact)
