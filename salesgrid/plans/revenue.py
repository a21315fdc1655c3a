"""Where revenue comes from and how deals move: repeat business of accounts, campaigns behind won deals,
stays in each stage, and the open pipeline per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesgrid.functions.dates import datediff_boundaries
from salesgrid.functions.numeric import pct
from salesgrid.plans.history_jobs import JUNE_DAYS, snapshot_opportunities_timestamp_job, versions_per_day
from salesgrid.plans.models import DEFAULT_AS_OF
from salesgrid.sources.store import TableStore
from salesgrid.sources.tables import RawLayer


def account_revenue_cohorts(opportunities: DataFrame) -> DataFrame:
    """Accounts by the quarter of their first won deal, with the active accounts and won value of each quarter since."""
    quarter = F.to_date(F.date_trunc("quarter", F.col("close_date").cast("timestamp_ntz")))
    per_account = (opportunities.where("is_won and account_id is not null and close_date is not null")
                   .groupBy("account_id", quarter.alias("quarter"))
                   .agg(F.count("*").alias("deals"), F.sum("amount").alias("amount")))
    first = F.min("quarter").over(Window.partitionBy("account_id"))
    cohorts = (per_account.withColumn("cohort_quarter", first)
               .groupBy("cohort_quarter", datediff_boundaries(F.col("cohort_quarter"), F.col("quarter"), "quarter")
                        .cast("int").alias("quarters_since"))
               .agg(F.count("*").alias("active_accounts"), F.sum("deals").alias("won_deals"),
                    F.sum("amount").cast("decimal(25,2)").alias("won_amount")))
    # Every account is active in its first quarter, so the largest count is the cohort's size.
    size = F.max("active_accounts").over(Window.partitionBy("cohort_quarter"))
    return cohorts.withColumn("cohort_accounts", size).select(
        "cohort_quarter", "quarters_since", "cohort_accounts", "active_accounts",
        pct(F.col("active_accounts"), F.col("cohort_accounts"), None).alias("active_pct"), "won_deals", "won_amount")


def campaign_revenue_attribution(opportunities: DataFrame, contacts: DataFrame, members: DataFrame,
                                 campaigns: DataFrame) -> DataFrame:
    """Each won deal's amount, split evenly over the earlier campaign memberships of its account's contacts.

    Deals and memberships of an account aren't paired, as a key account has very many of both. Running totals per
    account and day give a day's deals their number of touches, and a day's touches what they earn from later deals."""
    deals = (opportunities.where("is_won and amount is not null and close_date is not null and account_id is not null")
             .groupBy("account_id", F.col("close_date").alias("day"))
             .agg(F.count("*").alias("deals"), F.sum("amount").cast("double").alias("amount")))
    people = contacts.where("account_id is not null").select(F.col("id").alias("contact_id"), "account_id")
    touches = (members.where("campaign_id is not null and created_date is not null").join(people, "contact_id")
               .groupBy("account_id", F.to_date("created_date").alias("day"), "campaign_id")
               .agg(F.count("*").alias("touches")))
    days = (touches.select("account_id", "day", "touches", F.lit(0).alias("deals"), F.lit(0.0).alias("amount"))
            .unionByName(deals.withColumn("touches", F.lit(0)))
            .groupBy("account_id", "day").agg(*[F.sum(c).alias(c) for c in ("touches", "deals", "amount")]))
    by_day = Window.partitionBy("account_id").orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earned = (days.withColumn("so_far", F.sum("touches").over(earlier)).where("so_far > 0")
              .select("account_id", "day", F.sum("deals").over(later).alias("later_deals"),
                      F.sum(F.col("amount") / F.col("so_far")).over(later).alias("each"))
              .where("later_deals > 0"))
    per_campaign = (touches.join(earned, ["account_id", "day"]).groupBy("campaign_id")
                    .agg(F.sum(F.col("touches") * F.col("later_deals")).alias("touches"),
                         F.sum(F.col("touches") * F.col("each")).alias("attributed_revenue")))
    names = campaigns.select(F.col("id").alias("campaign_id"), F.col("name").alias("campaign_name"))
    return per_campaign.join(names, "campaign_id", "left").select(
        "campaign_id", "campaign_name", "touches", "attributed_revenue")


def deal_stage_stays(history: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How long each deal stayed in each stage. Versions in a row with the same stage are one stay."""
    of_deal = Window.partitionBy("id").orderBy("valid_from")
    starts = (history.where("valid_from is not null")
              .select("id", "valid_from", "stage_name", F.row_number().over(of_deal).alias("version"),
                      F.lag("stage_name").over(of_deal).alias("before"))
              .where((F.col("version") == 1) | ~F.col("stage_name").eqNullSafe(F.col("before"))))
    stays = starts.select(F.col("id").alias("opportunity_id"), F.col("valid_from").alias("entered_at"), "stage_name",
                          F.lead("valid_from").over(of_deal).alias("left_at"),
                          F.lead("stage_name").over(of_deal).alias("next_stage_name"))
    end = F.coalesce(F.to_date("left_at"), F.lit(as_of))
    return stays.withColumns({"days_in_stage": F.datediff(end, F.to_date("entered_at")),
                              "is_current": F.col("left_at").isNull()})


def pipeline_snapshot(history: DataFrame, accounts: DataFrame, days: list[dt.date] = JUNE_DAYS) -> DataFrame:
    """Open deals at the end of each day by stage, owner and the account's billing region."""
    regions = accounts.select(F.col("id").alias("account_id"), "billing_country", "billing_state")
    open_versions = history.where("not is_closed").join(regions, "account_id", "left")
    expected = F.col("amount") * F.col("probability") / 100
    return (versions_per_day(open_versions, days)
            .groupBy("date_day", "stage_name", F.col("owner_id").alias("owner_user_id"), "billing_country", "billing_state")
            .agg(F.count("*").alias("open_deals"), F.sum("amount").cast("decimal(25,2)").alias("open_amount"),
                 F.sum(expected.cast("decimal(19,4)")).cast("decimal(29,4)").alias("expected_revenue")))


# ------------------------------------------------------------------ jobs: (spark, data_dir) -> DataFrame


def account_revenue_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_revenue_cohorts(RawLayer(spark, data_dir).opportunities)


def campaign_revenue_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    return campaign_revenue_attribution(raw.opportunities, raw.contacts, raw.campaign_members, raw.campaigns)


def deal_stage_stays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return deal_stage_stays(snapshot_opportunities_timestamp_job(spark, data_dir))


def pipeline_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    snapshot = pipeline_snapshot(snapshot_opportunities_timestamp_job(spark, data_dir), raw.accounts)
    return TableStore.for_source(spark, data_dir, "marts").publish("pipeline_snapshot", snapshot)
