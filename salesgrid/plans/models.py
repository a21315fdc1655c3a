"""The CRM star schema: staging views, enrichment models and the marts built on them.

Every function maps DataFrames to a DataFrame, so a mart is one logical plan from the raw scans
and Catalyst prunes columns and pushes filters down to Parquet. Lookups are left joins on the
exact, case-sensitive id; Spark chooses broadcast or sort-merge joins from table statistics and
adaptive execution splits skewed keys (a key account or an integration user owning a large share).
Aggregates are computed before they are joined, so joins never fan out.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesgrid.functions.numeric import dec, pct, round_div
from salesgrid.functions.text import concat_strict

DEFAULT_AS_OF = dt.date(2025, 7, 1)

# Stage name -> stage group used by the deal model. Exact, case-sensitive names; any other
# stage (including NULL) is Unknown.
STAGE_CATEGORIES = {
    "Prospecting": "Early",
    "Qualification": "Early",
    "Needs Analysis": "Middle",
    "Value Proposition": "Middle",
    "Proposal/Price Quote": "Middle",
    "Negotiation/Review": "Late",
    "Closed Won": "Late",
    "Closed Lost": "Late",
}


def _as_of(as_of: dt.date | str | None) -> Column:
    value = DEFAULT_AS_OF if as_of is None else as_of
    return F.lit(str(value)).cast("date")


def _days_since(as_of: Column, value: Column) -> Column:
    return F.datediff(as_of, F.to_date(value)).cast("int")


# ----------------------------------------------------------------------------- staging


def stg_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.select(
        F.col("id").alias("account_id"), F.col("name").alias("account_name"), "industry",
        F.col("type").alias("account_type"), "number_of_employees", "annual_revenue", "billing_street",
        "billing_city", "billing_state", "billing_postal_code", "billing_country",
        F.col("owner_id").alias("owner_user_id"), "created_date", "last_modified_date", "loaded_at")


def stg_contacts(contacts: DataFrame) -> DataFrame:
    return contacts.select(
        F.col("id").alias("contact_id"), "account_id", "first_name", "last_name",
        concat_strict(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "email", "phone", "title", "department", "lead_source", F.col("owner_id").alias("owner_user_id"),
        "created_date", "loaded_at")


def stg_leads(leads: DataFrame) -> DataFrame:
    """One row per lead, soft-deleted ones included; the free-text description is dropped."""
    return leads.select(
        F.col("id").alias("lead_id"), F.col("owner_id").alias("owner_user_id"), "first_name", "last_name",
        concat_strict(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "company", "title", "email", "phone", F.col("status").alias("lead_status"),
        F.col("rating").alias("lead_rating"), "lead_source", "industry", "annual_revenue",
        "number_of_employees", "street", "city", "state", "postal_code", "country", "is_converted",
        "converted_account_id", "converted_contact_id", "converted_opportunity_id", "converted_date",
        "created_date", "last_modified_date", "is_deleted", "loaded_at")


def stg_opportunities(opportunities: DataFrame) -> DataFrame:
    return opportunities.select(
        F.col("id").alias("opportunity_id"), "account_id", F.col("name").alias("opportunity_name"),
        "stage_name", "amount", "probability", "close_date", F.col("type").alias("opportunity_type"),
        "lead_source", F.col("owner_id").alias("owner_user_id"), "is_closed", "is_won", "created_date",
        "last_modified_date", "loaded_at")


def stg_campaigns(campaigns: DataFrame) -> DataFrame:
    return campaigns.select(
        F.col("id").alias("campaign_id"), F.col("name").alias("campaign_name"),
        F.col("type").alias("campaign_type"), F.col("status").alias("campaign_status"), "start_date",
        "end_date", "is_active", "description", "budgeted_cost", "actual_cost", "expected_revenue",
        "number_sent", F.col("parent_id").alias("parent_campaign_id"), F.col("owner_id").alias("owner_user_id"),
        "created_date", "last_modified_date", "is_deleted", "loaded_at")


def stg_campaign_members(members: DataFrame) -> DataFrame:
    return members.select(
        F.col("id").alias("campaign_member_id"), "campaign_id", "lead_id", "contact_id",
        F.col("status").alias("member_status"), "has_responded", "created_date", "last_modified_date",
        "loaded_at")


def stg_products(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"), "product_code",
        F.col("family").alias("product_family"), F.col("description").alias("product_description"),
        "is_active", "created_date", "loaded_at")


def stg_tasks(tasks: DataFrame) -> DataFrame:
    return tasks.select(
        F.col("id").alias("task_id"), F.col("who_id").alias("contact_id"),
        F.col("what_id").alias("related_to_id"), F.col("owner_id").alias("owner_user_id"), "subject",
        F.col("type").alias("task_type"), F.col("status").alias("task_status"),
        F.col("priority").alias("task_priority"), "activity_date", "description", "call_duration_in_seconds",
        "created_date", "loaded_at")


def stg_users(users: DataFrame) -> DataFrame:
    return users.select(
        F.col("id").alias("user_id"), F.col("name").alias("user_name"), "email", "username", "department",
        "user_role_id", F.col("manager_id").alias("manager_user_id"), "is_active", "created_date",
        "loaded_at")


# ----------------------------------------------------------------------------- enrichment


def _account_lookup(accounts: DataFrame) -> DataFrame:
    return accounts.select(
        F.col("id").alias("_acct_id"), F.col("name").alias("account_name"), "industry",
        F.col("type").alias("account_type"))


def stage_category(stage: Column, categories: dict[str, str] | None = None) -> Column:
    mapping = STAGE_CATEGORIES if categories is None else categories
    expr = None
    for group in dict.fromkeys(mapping.values()):
        names = [k for k, v in mapping.items() if v == group]
        expr = (F.when(stage.isin(names), F.lit(group)) if expr is None
                else expr.when(stage.isin(names), F.lit(group)))
    return expr.otherwise(F.lit("Unknown"))


def deal_status(is_won: Column, is_closed: Column) -> Column:
    return (F.when(is_won, F.lit("Won"))
            .when(is_closed & ~is_won, F.lit("Lost"))
            .when(~is_closed, F.lit("Open"))
            .otherwise(F.lit("Unknown")))


def expected_revenue(amount: Column, probability: Column) -> Column:
    """``amount * probability / 100``, exact, as decimal(19,4)."""
    return (amount * probability.cast("decimal(10,0)") * dec("0.01")).cast("decimal(19,4)")


def opportunities_enhanced(opportunities: DataFrame, accounts: DataFrame, users: DataFrame,
                           as_of: dt.date | str | None = None,
                           stage_categories: dict[str, str] | None = None) -> DataFrame:
    """Deals with account and owner attributes, age, cycle, weighted revenue, stage group, outcome.

    ``account_id`` and ``owner_user_id`` come from the matched rows, so an unknown key gives NULL.
    """
    as_of_col = _as_of(as_of)
    owners = users.select(F.col("id").alias("_owner_id"), F.col("name").alias("owner_name"),
                          F.col("email").alias("owner_email"), F.col("department").alias("owner_department"))
    o = opportunities
    joined = (o.join(_account_lookup(accounts), o["account_id"] == F.col("_acct_id"), "left")
               .join(owners, o["owner_id"] == F.col("_owner_id"), "left"))
    created = F.to_date(o["created_date"])
    return joined.select(
        o["id"].alias("opportunity_id"), o["name"].alias("opportunity_name"), o["stage_name"], o["amount"],
        o["probability"], o["close_date"], o["is_closed"], o["is_won"], o["lead_source"],
        o["type"].alias("opportunity_type"), o["created_date"].alias("opportunity_created_date"),
        o["loaded_at"],
        F.col("_acct_id").alias("account_id"), "account_name", "industry", "account_type",
        F.col("_owner_id").alias("owner_user_id"), "owner_name", "owner_email", "owner_department",
        F.datediff(as_of_col, created).cast("int").alias("deal_age_days"),
        F.datediff(o["close_date"], created).cast("int").alias("sales_cycle_days"),
        expected_revenue(o["amount"], o["probability"]).alias("expected_revenue"),
        stage_category(o["stage_name"], stage_categories).alias("stage_category"),
        deal_status(o["is_won"], o["is_closed"]).alias("deal_status"),
    )


def deal_measures(opportunities: DataFrame) -> DataFrame:
    """What reports sum up of a deal, without the attributes of its account and owner that the deal fact looks up."""
    o = opportunities
    return o.select(
        o["id"].alias("opportunity_id"), "account_id", "amount", "is_closed", "is_won", o["close_date"].alias("date_key"),
        F.datediff(o["close_date"], F.to_date(o["created_date"])).cast("int").alias("sales_cycle_days"),
        expected_revenue(o["amount"], o["probability"]).alias("expected_revenue"))


def task_activity_by_contact(tasks: DataFrame) -> DataFrame:
    """Task totals per contact (``who_id``), aggregated map-side before any join."""
    return (tasks.where(F.col("who_id").isNotNull())
            .groupBy(F.col("who_id").alias("_who_id"))
            .agg(F.count(F.lit(1)).alias("total_tasks"),
                 F.count_if(F.col("status") == "Completed").alias("completed_tasks"),
                 F.count_if(F.col("type") == "Call").alias("call_tasks"),
                 F.count_if(F.col("type") == "Email").alias("email_tasks"),
                 F.max("activity_date").alias("last_activity_date"),
                 F.sum("call_duration_in_seconds").alias("total_call_duration_seconds")))


def deal_totals_by_account(opportunities: DataFrame) -> DataFrame:
    """Deal totals per account id, aggregated map-side before any join."""
    won = F.col("is_won")
    return (opportunities.where(F.col("account_id").isNotNull())
            .groupBy(F.col("account_id").alias("_deal_account_id"))
            .agg(F.count(F.lit(1)).alias("total_opportunities"),
                 F.count_if(won).alias("won_opportunities"),
                 F.count_if(F.col("is_closed") & ~won).alias("lost_opportunities"),
                 F.sum("amount").alias("total_opportunity_value"),
                 F.sum(F.when(won, F.col("amount"))).alias("won_opportunity_value"),
                 F.max("close_date").alias("most_recent_close_date")))


def contacts_enriched(contacts: DataFrame, accounts: DataFrame, tasks: DataFrame, opportunities: DataFrame,
                      as_of: dt.date | str | None = None) -> DataFrame:
    """Contacts with account attributes, task activity, their account's deal totals and a tier.

    Deal totals are those of the contact's account, so they repeat across its contacts.
    """
    as_of_col = _as_of(as_of)
    c = contacts
    joined = (c.join(_account_lookup(accounts), c["account_id"] == F.col("_acct_id"), "left")
               .join(task_activity_by_contact(tasks), c["id"] == F.col("_who_id"), "left")
               .join(deal_totals_by_account(opportunities), c["account_id"] == F.col("_deal_account_id"), "left"))
    zero_l = F.lit(0).cast("bigint")
    zero_money = F.lit(Decimal("0.00")).cast("decimal(25,2)")
    total_tasks = F.coalesce("total_tasks", zero_l)
    total_opps = F.coalesce("total_opportunities", zero_l)
    completed = F.coalesce("completed_tasks", zero_l)
    won = F.coalesce("won_opportunities", zero_l)
    engagement = (F.when((total_tasks >= 10) & (total_opps >= 3), F.lit("High"))
                  .when((total_tasks >= 5) & (total_opps >= 1), F.lit("Medium"))
                  .otherwise(F.lit("Low")))
    return joined.select(
        c["id"].alias("contact_id"), c["first_name"], c["last_name"], c["email"], c["phone"], c["title"],
        c["department"], c["lead_source"], c["created_date"].alias("contact_created_date"), c["loaded_at"],
        F.col("_acct_id").alias("account_id"), "account_name", "industry", "account_type",
        total_tasks.alias("total_tasks"), completed.alias("completed_tasks"),
        F.coalesce("call_tasks", zero_l).alias("call_tasks"),
        F.coalesce("email_tasks", zero_l).alias("email_tasks"),
        F.col("last_activity_date"),
        F.coalesce("total_call_duration_seconds", zero_l).alias("total_call_duration_seconds"),
        total_opps.alias("total_opportunities"), won.alias("won_opportunities"),
        F.coalesce("lost_opportunities", zero_l).alias("lost_opportunities"),
        F.coalesce(F.col("total_opportunity_value").cast("decimal(25,2)"), zero_money).alias("total_opportunity_value"),
        F.coalesce(F.col("won_opportunity_value").cast("decimal(25,2)"), zero_money).alias("won_opportunity_value"),
        F.col("most_recent_close_date"),
        pct(completed, total_tasks).alias("task_completion_rate"),
        pct(won, total_opps).alias("win_rate"),
        _days_since(as_of_col, c["created_date"]).alias("contact_age_days"),
        F.datediff(as_of_col, F.col("last_activity_date")).cast("int").alias("days_since_last_activity"),
        engagement.alias("engagement_level"),
    )


def member_totals_by_campaign(members: DataFrame) -> DataFrame:
    return (members.where(F.col("campaign_id").isNotNull())
            .groupBy(F.col("campaign_id").alias("_member_campaign_id"))
            .agg(F.count(F.lit(1)).alias("total_members"),
                 F.count_if(F.col("has_responded")).alias("responded_members"),
                 F.count(F.col("contact_id")).alias("contact_members"),
                 F.count(F.col("lead_id")).alias("lead_members"),
                 F.max("created_date").alias("most_recent_member_date")))


def campaign_performance(campaigns: DataFrame, members: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Per campaign: member and response counts, cost ratios, expected return and a tier.

    A zero divisor gives 0; otherwise a NULL input gives NULL.
    """
    as_of_col = _as_of(as_of)
    c = campaigns
    joined = c.join(member_totals_by_campaign(members), c["id"] == F.col("_member_campaign_id"), "left")
    zero_l = F.lit(0).cast("bigint")
    total = F.coalesce("total_members", zero_l)
    responded = F.coalesce("responded_members", zero_l)
    rate = pct(responded, total)
    tier = (F.when(responded == 0, F.lit("No Response"))
            .when(rate >= 20, F.lit("High Performance"))
            .when(rate >= 10, F.lit("Medium Performance"))
            .otherwise(F.lit("Low Performance")))
    return joined.select(
        c["id"].alias("campaign_id"), c["name"].alias("campaign_name"), c["type"].alias("campaign_type"),
        c["status"].alias("campaign_status"), c["start_date"], c["end_date"], c["expected_revenue"],
        c["budgeted_cost"], c["actual_cost"], c["number_sent"], c["is_active"],
        c["created_date"].alias("campaign_created_date"), c["loaded_at"],
        total.alias("total_members"), responded.alias("responded_members"),
        F.coalesce("contact_members", zero_l).alias("contact_members"),
        F.coalesce("lead_members", zero_l).alias("lead_members"),
        F.col("most_recent_member_date"),
        rate.alias("response_rate"),
        pct(total, c["number_sent"]).alias("member_to_sent_ratio"),
        round_div(c["actual_cost"], total).alias("cost_per_member"),
        round_div(c["actual_cost"], responded).alias("cost_per_response"),
        pct(c["expected_revenue"] - c["actual_cost"], c["actual_cost"]).alias("expected_roi_percent"),
        F.datediff(c["end_date"], c["start_date"]).cast("int").alias("campaign_duration_days"),
        F.datediff(as_of_col, c["start_date"]).cast("int").alias("days_since_start"),
        tier.alias("performance_category"),
    )


# ----------------------------------------------------------------------------- marts


def dim_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.select(
        F.col("id").alias("account_id"), F.col("name").alias("account_name"), "industry",
        F.col("type").alias("account_type"), F.col("owner_id").alias("owner_user_id"), "created_date",
        "loaded_at")


DIM_CONTACT_COLUMNS = ["contact_id", "first_name", "last_name", "email", "phone", "title", "department",
                       "lead_source", "account_id", "account_name", "industry", "account_type", "total_tasks",
                       "completed_tasks", "total_opportunities", "won_opportunities", "engagement_level",
                       "contact_created_date", "loaded_at"]


def dim_contacts(enriched_contacts: DataFrame) -> DataFrame:
    return enriched_contacts.select(*DIM_CONTACT_COLUMNS)


def dim_products(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"), "product_code",
        F.col("family").alias("product_family"), F.col("description").alias("product_description"),
        "is_active", "created_date", "loaded_at")


FCT_OPPORTUNITY_COLUMNS = ["opportunity_id", "account_id", "owner_user_id", "date_key", "opportunity_name",
                           "stage_name", "stage_category", "deal_status", "lead_source", "opportunity_type",
                           "amount", "probability", "expected_revenue", "deal_age_days", "sales_cycle_days",
                           "is_closed", "is_won", "opportunity_created_date", "loaded_at"]

FCT_OPPORTUNITY_DDL = ("opportunity_id string, account_id string, owner_user_id string, date_key date, "
                       "opportunity_name string, stage_name string, stage_category string, deal_status string, "
                       "lead_source string, opportunity_type string, amount decimal(15,2), probability int, "
                       "expected_revenue decimal(19,4), deal_age_days int, sales_cycle_days int, "
                       "is_closed boolean, is_won boolean, opportunity_created_date timestamp_ntz, "
                       "loaded_at timestamp_ntz")


def fct_opportunities(enhanced: DataFrame) -> DataFrame:
    return enhanced.withColumn("date_key", F.col("close_date")).select(*FCT_OPPORTUNITY_COLUMNS)


DIM_CAMPAIGN_COLUMNS = ["campaign_id", "campaign_name", "campaign_type", "campaign_status", "is_active",
                        "budgeted_cost", "actual_cost", "expected_revenue", "total_members", "responded_members",
                        "response_rate", "performance_category", "start_date", "end_date",
                        "campaign_duration_days", "campaign_created_date", "loaded_at"]


def dim_campaigns(performance: DataFrame) -> DataFrame:
    return performance.select(*DIM_CAMPAIGN_COLUMNS)


def fct_campaign_members(members: DataFrame) -> DataFrame:
    return members.select(
        F.col("id").alias("campaign_member_id"), "campaign_id", "contact_id", "lead_id",
        F.col("created_date").alias("date_key"), F.col("status").alias("member_status"),
        F.when(F.col("has_responded"), 1).otherwise(0).cast("int").alias("responded_count"),
        F.lit(1).cast("int").alias("member_count"), "has_responded", "created_date", "last_modified_date",
        "loaded_at")
