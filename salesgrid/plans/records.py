"""Per-record derivations and small grouped views: hashed keys, owner matching, typed id
arrays, ordered name lists, representatives, period arithmetic, email parts, the user and
activity dimensions, line-item reconciliation, the lead funnel and set comparisons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.functions.dates import dateadd, date_trunc_ntz, datediff_boundaries, last_day_of
from salesgrid.functions.numeric import pct
from salesgrid.functions.text import (array_concat_or_empty, empty_array, md5_text, position, right,
                                      split_part, timestamp_text, version_key)
from salesgrid.operators.aggregates import any_value_bool_or, listagg, preview, set_except, set_intersect
from salesgrid.sources.tables import RawLayer

# SQL body of the registered ``pct`` function: round(100 * a / b, 2) half away from zero, exactly,
# NULL when b is 0 or NULL.
PCT_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION pct(a BIGINT, b BIGINT)
RETURNS DECIMAL(12,2)
RETURN CASE WHEN b IS NULL OR b = 0 OR a IS NULL THEN NULL
            ELSE CAST(CAST((CASE WHEN (a < 0) <> (b < 0) THEN -1 ELSE 1 END)
                           * ((20000 * abs(CAST(a AS DECIMAL(38,0))) + abs(b)) div (2 * abs(b))) AS DECIMAL(38,0))
                      / 100 AS DECIMAL(12,2)) END
"""


def record_hash_keys(opportunities: DataFrame) -> DataFrame:
    return opportunities.select(
        "id", md5_text(F.col("id")).alias("id_hash"),
        version_key(F.col("id"), timestamp_text(F.col("last_modified_date"))).alias("version_hash"),
        md5_text(F.col("owner_id")).alias("owner_hash"))


def owner_matches_account_owner(opportunities: DataFrame, accounts: DataFrame) -> DataFrame:
    owners = accounts.select(F.col("id").alias("_acc"), F.col("owner_id").alias("account_owner_id"))
    j = opportunities.join(owners, opportunities["account_id"] == owners["_acc"], "left")
    return j.select("id", "owner_id", "account_owner_id",
                    (F.col("owner_id") == F.col("account_owner_id")).alias("same_owner"),
                    F.col("owner_id").eqNullSafe(F.col("account_owner_id")).alias("same_owner_null_safe"))


def account_deal_id_arrays(opportunities: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per account: sorted deal ids, sorted won deal ids, and deal ids followed by task ids.

    The arrays are the output, so each account's ids are gathered; ``collect_list`` merges
    partial lists built map-side.
    """
    deals = (opportunities.where(F.col("account_id").isNotNull()).groupBy("account_id")
             .agg(F.sort_array(F.collect_list("id")).alias("deal_ids"),
                  F.sort_array(F.collect_list(F.when(F.col("is_won"), F.col("id")))).alias("won_deal_ids")))
    acct_tasks = (tasks.where(F.col("what_id").isNotNull()).join(deals.select("account_id"),
                                                                  F.col("what_id") == F.col("account_id"), "left_semi")
                  .groupBy(F.col("what_id").alias("_acc")).agg(F.sort_array(F.collect_list("id")).alias("_task_ids")))
    j = deals.join(acct_tasks, deals["account_id"] == acct_tasks["_acc"], "left")
    return j.select("account_id", "deal_ids", F.coalesce("won_deal_ids", empty_array("string")).alias("won_deal_ids"),
                    array_concat_or_empty(F.col("deal_ids"), F.col("_task_ids"), "string").alias("with_tasks"))


def register_sql_function(spark: SparkSession, name: str, arguments: str, returns: str, body: str) -> None:
    """Register a named SQL scalar function for the session, usable from SQL and DataFrames."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({arguments}) RETURNS {returns} RETURN {body}")


def register_pct_function(spark: SparkSession) -> None:
    spark.sql(PCT_FUNCTION_SQL)


def owner_win_rates(spark: SparkSession, opportunities: DataFrame) -> DataFrame:
    """Each owner's win rate over closed deals, through the registered SQL function ``pct``."""
    register_pct_function(spark)
    agg = (opportunities.where(F.col("owner_id").isNotNull()).groupBy("owner_id")
           .agg(F.count_if(F.col("is_closed")).alias("closed_deals"),
                F.count_if(F.col("is_won") & F.col("is_closed")).alias("won_deals")))
    return agg.select("owner_id", "closed_deals", "won_deals",
                      F.call_function("pct", F.col("won_deals"), F.col("closed_deals")).alias("win_pct"))


def dim_users(users: DataFrame) -> DataFrame:
    managers = users.select(F.col("id").alias("_mgr_id"), F.col("name").alias("manager_name"))
    j = users.join(managers, users["manager_id"] == managers["_mgr_id"], "left")
    return j.select(md5_text(F.col("id")).alias("user_key"), F.col("id").alias("user_id"),
                    F.col("name").alias("user_name"), "email", "department", "is_active",
                    F.col("manager_id").alias("manager_user_id"), "manager_name")


def fct_activities(tasks: DataFrame, opportunities: DataFrame) -> DataFrame:
    """One row per task with person and record split by id prefix (003 contact, 00Q lead,
    006 deal, 001 account); a deal's account fills the account when the task is on a deal."""
    deals = opportunities.select(F.col("id").alias("_deal_id"), F.col("account_id").alias("_deal_account"))
    j = tasks.join(deals, tasks["what_id"] == deals["_deal_id"], "left")
    who, what = F.col("who_id"), F.col("what_id")
    return j.select(
        F.col("id").alias("task_id"),
        F.when(who.startswith("003"), who).alias("contact_id"),
        F.when(who.startswith("00Q"), who).alias("lead_id"),
        F.when(what.startswith("006"), what).alias("opportunity_id"),
        F.when(what.startswith("001"), what).otherwise(F.col("_deal_account")).alias("account_id"),
        F.col("owner_id").alias("owner_user_id"), "activity_date",
        F.col("type").alias("task_type"), F.col("status").alias("task_status"),
        F.col("priority").alias("task_priority"),
        F.coalesce(F.col("status") == "Completed", F.lit(False)).alias("is_completed"),
        "call_duration_in_seconds")


def line_item_reconciliation(line_items: DataFrame, opportunities: DataFrame) -> DataFrame:
    per_deal = (line_items.where(F.col("opportunity_id").isNotNull()).groupBy("opportunity_id")
                .agg(F.count(F.lit(1)).alias("items"), F.sum("quantity").cast("bigint").alias("units"),
                     F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(38,2)").alias("list_value"),
                     F.sum("total_price").cast("decimal(25,2)").alias("billed_value")))
    amounts = opportunities.select(F.col("id").alias("_deal_id"), "amount")
    j = per_deal.join(amounts, per_deal["opportunity_id"] == amounts["_deal_id"], "left")
    return j.select("opportunity_id", "items", "units", "list_value", "billed_value",
                    (F.col("list_value") - F.col("billed_value")).cast("decimal(38,2)").alias("discount"),
                    "amount", (F.col("amount") - F.col("billed_value")).cast("decimal(38,2)").alias("amount_gap"))


def lead_conversion_by_source(leads: DataFrame) -> DataFrame:
    converted = F.col("is_converted")
    days = F.when(converted, F.datediff(F.col("converted_date"), F.to_date("created_date")))
    agg = leads.groupBy("lead_source").agg(F.count(F.lit(1)).alias("leads"), F.count_if(converted).alias("converted"),
                                           F.avg(days).cast("double").alias("avg_days_to_convert"))
    return agg.select("lead_source", "leads", "converted", pct(F.col("converted"), F.col("leads")).alias(
        "conversion_rate_pct"), "avg_days_to_convert")


def duplicate_campaign_memberships(members: DataFrame) -> DataFrame:
    """People listed more than once in one campaign (a NULL campaign is its own group), with their
    member ids. Counts and id lists are built map-side per task and merged after the shuffle."""
    person = F.coalesce(F.col("contact_id"), F.col("lead_id"))
    rows = members.select("id", "campaign_id", person.alias("person_id")).where(F.col("person_id").isNotNull())
    return (rows.groupBy("campaign_id", "person_id")
            .agg(F.count(F.lit(1)).alias("member_rows"), F.sort_array(F.collect_list("id")).alias("member_ids"))
            .where(F.col("member_rows") > 1))


def account_deal_name_list(opportunities: DataFrame, n: int = 5, delimiter: str = ", ") -> DataFrame:
    deals = opportunities.where(F.col("account_id").isNotNull())
    names = listagg(deals, ["account_id"], "name", [F.col("close_date").asc_nulls_last()], "id",
                    delimiter=delimiter, limit=n)
    counts = deals.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_deals"))
    return names.join(counts, "account_id").select("account_id", F.col("name").alias("deal_names"), "n_deals")


def account_any_value_bool_or(opportunities: DataFrame) -> DataFrame:
    agg = any_value_bool_or(opportunities.where(F.col("account_id").isNotNull()), ["account_id"], "lead_source", "is_won")
    return agg.select("account_id", F.col("any_lead_source"), F.col("any_is_won").alias("has_won"))


def deal_period_diffs(opportunities: DataFrame) -> DataFrame:
    a, b = F.to_date("created_date"), F.col("close_date")
    return opportunities.select("id", *[datediff_boundaries(a, b, p).cast("int").alias(f"{p}s")
                                        for p in ("day", "week", "month", "quarter", "year")])


def deal_period_bounds(opportunities: DataFrame) -> DataFrame:
    close = F.col("close_date")
    return opportunities.select(
        "id", date_trunc_ntz("month", close).alias("close_month_start"),
        last_day_of("quarter", close).alias("close_quarter_last_day"),
        dateadd("day", 30, close).alias("follow_up_at"),
        dateadd("month", 12, close).alias("renewal_at"))


def contact_email_parts(contacts: DataFrame) -> DataFrame:
    email = F.col("email")
    return contacts.select(
        "id", "email", F.char_length(email).alias("email_length"), position("@", email).alias("at_position"),
        F.substring_index(email, "@", 1).alias("email_local"), split_part(email, "@", 2).alias("email_domain"),
        right(email, 8).alias("email_tail"), F.replace(email, F.lit(" "), F.lit("")).alias("email_no_blanks"))


# ------------------------------------------------------------------ jobs: (spark, data_dir) -> DataFrame


def record_hash_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_hash_keys(RawLayer(spark, data_dir).opportunities)


def owner_matches_account_owner_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    return owner_matches_account_owner(raw.opportunities, raw.accounts)


def account_deal_id_arrays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    return account_deal_id_arrays(raw.opportunities, raw.tasks)


def pct_scalar_function_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return owner_win_rates(spark, RawLayer(spark, data_dir).opportunities)


def dim_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_users(RawLayer(spark, data_dir).users)


def fct_activities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    return fct_activities(raw.tasks, raw.opportunities)


def line_item_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    return line_item_reconciliation(raw.opportunity_line_items, raw.opportunities)


def lead_conversion_by_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lead_conversion_by_source(RawLayer(spark, data_dir).leads)


def duplicate_campaign_memberships_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_campaign_memberships(RawLayer(spark, data_dir).campaign_members)


def lead_contact_email_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    return set_intersect(raw.leads.select("email"), raw.contacts.select("email"))


def lead_emails_not_in_contacts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    return set_except(raw.leads.select("email"), raw.contacts.select("email"))


def preview_opportunities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview(RawLayer(spark, data_dir).opportunities, 100)


def account_deal_name_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_deal_name_list(RawLayer(spark, data_dir).opportunities)


def account_any_value_bool_or_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_any_value_bool_or(RawLayer(spark, data_dir).opportunities)


def deal_period_diffs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return deal_period_diffs(RawLayer(spark, data_dir).opportunities)


def deal_period_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return deal_period_bounds(RawLayer(spark, data_dir).opportunities)


def contact_email_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return contact_email_parts(RawLayer(spark, data_dir).contacts)
