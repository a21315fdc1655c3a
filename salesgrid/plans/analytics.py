"""Sales and marketing analytics over the raw tables: owner scorecards, account health, stale
deals, pipeline breakdowns, win rates, fiscal summaries, hierarchies and approximate metrics.

Per-key aggregates are computed before joins (partial aggregation happens map-side, so a hot
owner or account costs one row per task), and lookups are left joins on exact ids.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesgrid.functions.numeric import dec, pct
from salesgrid.operators.hierarchy import hierarchy_rollup
from salesgrid.sources.tables import RawLayer

DEFAULT_AS_OF = dt.date(2025, 7, 1)


def _date(value: dt.date | str) -> Column:
    return F.lit(str(value)).cast("date")


def _zero_money(col: str, dtype: str = "decimal(25,2)") -> Column:
    return F.coalesce(F.col(col).cast(dtype), F.lit(Decimal("0")).cast(dtype))


def _zero_count(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(0)).cast("bigint")


def owner_performance_scorecard(users: DataFrame, opportunities: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per user: open pipeline, won deals and revenue, completed tasks and call seconds."""
    closed, won, amount = F.col("is_closed"), F.col("is_won"), F.col("amount")
    deals = (opportunities.where(F.col("owner_id").isNotNull()).groupBy(F.col("owner_id").alias("_deal_owner"))
             .agg(F.count_if(~closed).alias("open_deals"), F.sum(F.when(~closed, amount)).alias("open_amount"),
                  F.count_if(won).alias("won_deals"), F.sum(F.when(won, amount)).alias("won_amount")))
    work = (tasks.where(F.col("owner_id").isNotNull()).groupBy(F.col("owner_id").alias("_task_owner"))
            .agg(F.count_if(F.col("status") == "Completed").alias("completed_tasks"),
                 F.sum("call_duration_in_seconds").alias("call_seconds")))
    j = (users.join(deals, users["id"] == deals["_deal_owner"], "left")
         .join(work, users["id"] == work["_task_owner"], "left"))
    return j.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"),
                    _zero_count("open_deals").alias("open_deals"), _zero_money("open_amount").alias("open_amount"),
                    _zero_count("won_deals").alias("won_deals"), _zero_money("won_amount").alias("won_amount"),
                    _zero_count("completed_tasks").alias("completed_tasks"),
                    _zero_count("call_seconds").alias("call_seconds"))


def activity_account_keys(tasks: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Tasks on a record, with the account they are logged on: ``what_id`` itself, or the account of the deal
    ``what_id`` names. Adds ``activity_account_id``."""
    deal_accounts = opportunities.select(F.col("id").alias("_deal_id"), F.col("account_id").alias("_deal_account"))
    tasks = tasks.where(F.col("what_id").isNotNull())  # many tasks are logged on nothing
    j = tasks.join(deal_accounts, tasks["what_id"] == deal_accounts["_deal_id"], "left")
    return j.withColumn("activity_account_id",
                        F.when(F.col("_deal_id").isNotNull(), F.col("_deal_account")).otherwise(F.col("what_id")))


def account_health_summary(accounts: DataFrame, contacts: DataFrame, opportunities: DataFrame, tasks: DataFrame,
                           as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Per account: contacts, open and won deals, recent activity count and latest activity date."""
    as_of_col = _date(as_of)
    closed, won, amount = F.col("is_closed"), F.col("is_won"), F.col("amount")
    people = (contacts.where(F.col("account_id").isNotNull()).groupBy(F.col("account_id").alias("_c_acc"))
              .agg(F.count(F.lit(1)).alias("contacts")))
    deals = (opportunities.where(F.col("account_id").isNotNull()).groupBy(F.col("account_id").alias("_o_acc"))
             .agg(F.count_if(~closed).alias("open_deals"), F.sum(F.when(~closed, amount)).alias("open_amount"),
                  F.sum(F.when(won, amount)).alias("won_amount")))
    recent = F.col("activity_date").between(F.date_sub(as_of_col, 90), F.date_sub(as_of_col, 1))
    acts = (activity_account_keys(tasks.select("what_id", "activity_date"), opportunities)
            .where(F.col("activity_account_id").isNotNull())
            .groupBy(F.col("activity_account_id").alias("_t_acc"))
            .agg(F.count_if(recent).alias("recent_activities"), F.max("activity_date").alias("last_activity_date")))
    j = (accounts.join(people, accounts["id"] == people["_c_acc"], "left")
         .join(deals, accounts["id"] == deals["_o_acc"], "left")
         .join(acts, accounts["id"] == acts["_t_acc"], "left"))
    return j.select(F.col("id").alias("account_id"), F.col("name").alias("account_name"),
                    _zero_count("contacts").alias("contacts"), _zero_count("open_deals").alias("open_deals"),
                    _zero_money("open_amount").alias("open_amount"), _zero_money("won_amount").alias("won_amount"),
                    _zero_count("recent_activities").alias("recent_activities"), F.col("last_activity_date"))


def stale_open_deals(opportunities: DataFrame, tasks: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                     quiet_days: int = 30) -> DataFrame:
    """Open deals past their close date with no activity on the deal in the last ``quiet_days``."""
    as_of_col = _date(as_of)
    overdue = opportunities.where(~F.col("is_closed") & (F.col("close_date") < as_of_col))
    last_task = (tasks.where(F.col("what_id").isNotNull()).groupBy(F.col("what_id").alias("_deal"))
                 .agg(F.max("activity_date").alias("last_task_date")))
    j = overdue.join(last_task, overdue["id"] == last_task["_deal"], "left")
    recent = F.col("last_task_date") >= F.date_sub(as_of_col, quiet_days)
    return (j.where(~F.coalesce(recent, F.lit(False)))
            .select("id", "owner_id", "close_date",
                    F.datediff(as_of_col, F.col("close_date")).cast("int").alias("days_overdue"), "last_task_date"))


def open_deals_by_stage_owner_state(opportunities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Open deals per (stage, owner, account billing state) with value and weighted value."""
    open_deals = opportunities.where(~F.col("is_closed"))
    states = accounts.select(F.col("id").alias("_acc"), "billing_state")
    j = open_deals.join(states, open_deals["account_id"] == states["_acc"], "left")
    weighted = F.col("amount") * F.col("probability").cast("decimal(10,0)") * dec("0.01")
    return (j.groupBy("stage_name", "owner_id", "billing_state")
            .agg(F.count(F.lit(1)).alias("open_deals"),
                 F.sum("amount").cast("decimal(25,2)").alias("open_amount"),
                 F.sum(weighted).cast("decimal(29,4)").alias("weighted_amount")))


def size_band(employees: Column) -> Column:
    return (F.when(employees.isNull() | (employees < 1), F.lit("unknown"))
            .when(employees < 50, F.lit("1-49"))
            .when(employees < 250, F.lit("50-249"))
            .when(employees < 1000, F.lit("250-999"))
            .otherwise(F.lit("1000+")))


def win_rate_by_industry_size(opportunities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Closed deals' win rate and won value by account industry and company size band."""
    closed = opportunities.where(F.col("is_closed"))
    acc = accounts.select(F.col("id").alias("_acc"), "industry", "number_of_employees")
    j = closed.join(acc, closed["account_id"] == acc["_acc"], "left")
    agg = (j.groupBy("industry", size_band(F.col("number_of_employees")).alias("size_band"))
           .agg(F.count(F.lit(1)).alias("closed_deals"), F.count_if(F.col("is_won")).alias("won_deals"),
                F.sum(F.when(F.col("is_won"), F.col("amount"))).alias("won_amount")))
    return agg.select("industry", "size_band", "closed_deals", "won_deals",
                      pct(F.col("won_deals"), F.col("closed_deals")).alias("win_rate_pct"),
                      _zero_money("won_amount").alias("won_amount"))


def activity_vs_wins_correlation(accounts: DataFrame, opportunities: DataFrame, tasks: DataFrame) -> DataFrame:
    """Pearson correlation across accounts with a deal between activity count and won deals."""
    acc_ids = accounts.select(F.col("id").alias("account_id"))
    deals = (opportunities.join(acc_ids, "account_id", "left_semi").groupBy("account_id")
             .agg(F.count_if(F.col("is_won")).alias("won")))
    acts = (activity_account_keys(tasks.select("what_id"), opportunities)
            .where(F.col("activity_account_id").isNotNull())
            .groupBy(F.col("activity_account_id").alias("account_id")).agg(F.count(F.lit(1)).alias("activities")))
    pop = deals.join(acts, "account_id", "left").select(
        F.coalesce(F.col("activities"), F.lit(0)).cast("double").alias("x"), F.col("won").cast("double").alias("y"))
    stats = pop.agg(F.count(F.lit(1)).alias("n"), F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
                    F.corr("x", "y").alias("r"))
    return stats.select(F.col("n").cast("bigint").alias("accounts"),
                        F.when((F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0), F.col("r"))
                        .cast("double").alias("correlation"))


def fiscal_quarter_summary(opportunities: DataFrame, fiscal_year_start_month: int = 2) -> DataFrame:
    """Won deals and value per fiscal year and quarter."""
    won = opportunities.where(F.col("is_won") & F.col("close_date").isNotNull())
    month, year = F.month("close_date"), F.year("close_date")
    fy = F.when(month >= fiscal_year_start_month, year).otherwise(year - 1)
    fq = (F.pmod(month - fiscal_year_start_month, F.lit(12)) / 3).cast("int") + 1
    return (won.groupBy(fy.cast("int").alias("fiscal_year"), fq.cast("int").alias("fiscal_quarter"))
            .agg(F.count(F.lit(1)).alias("won_deals"), F.sum("amount").cast("decimal(25,2)").alias("won_amount")))


def approx_sales_cycle_percentiles(opportunities: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of closed deals' cycle length per deal type.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial sketches, so a large
    or skewed group never holds all its values in one task; its rank error is 1 / ``accuracy``.
    """
    closed = opportunities.where(F.col("is_closed") & F.col("close_date").isNotNull()
                                 & F.col("created_date").isNotNull())
    cycle = F.datediff(F.col("close_date"), F.to_date("created_date"))
    return (closed.select("type", cycle.alias("cycle")).groupBy("type")
            .agg(F.count(F.lit(1)).alias("deals"),
                 F.percentile_approx("cycle", 0.5, accuracy).cast("int").alias("p50_days"),
                 F.percentile_approx("cycle", 0.9, accuracy).cast("int").alias("p90_days")))


def approx_distinct_campaign_reach(members: DataFrame, campaigns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Member rows and approximate distinct people (HyperLogLog++) per campaign type."""
    types = campaigns.select(F.col("id").alias("_cid"), F.col("type").alias("campaign_type"))
    j = members.join(types, members["campaign_id"] == types["_cid"], "left")
    person = F.coalesce(F.col("contact_id"), F.col("lead_id"))
    return (j.groupBy("campaign_type")
            .agg(F.count(F.lit(1)).alias("member_rows"),
                 F.approx_count_distinct(person, rsd).cast("bigint").alias("approx_people")))


def manager_hierarchy_rollup(users: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Each user's depth and root in the management tree, reports below them and team won revenue."""
    won = (opportunities.where(F.col("is_won") & F.col("owner_id").isNotNull())
           .groupBy(F.col("owner_id").alias("node"))
           .agg(F.sum("amount").cast("decimal(25,2)").alias("won_amount")))
    rolled = hierarchy_rollup(users, "id", "manager_id", won, {"won_amount": "team_won_amount"})
    return rolled.select(F.col("node").alias("user_id"), "depth", F.col("root").alias("root_user_id"),
                         F.col("descendants").alias("reports_total"),
                         F.col("team_won_amount").cast("decimal(25,2)").alias("team_won_amount"))


def campaign_hierarchy_rollup(campaigns: DataFrame, members: DataFrame) -> DataFrame:
    """Each campaign's depth and root, campaigns below it and members across its subtree."""
    per_campaign = (members.where(F.col("campaign_id").isNotNull()).groupBy(F.col("campaign_id").alias("node"))
                    .agg(F.count(F.lit(1)).alias("members"), F.count_if(F.col("has_responded")).alias("responded")))
    rolled = hierarchy_rollup(campaigns, "id", "parent_id", per_campaign,
                              {"members": "tree_members", "responded": "tree_responded"})
    return rolled.select(F.col("node").alias("campaign_id"), "depth", F.col("root").alias("root_campaign_id"),
                         "descendants", F.col("tree_members").cast("bigint").alias("tree_members"),
                         F.col("tree_responded").cast("bigint").alias("tree_responded"))


def product_family_won_revenue(line_items: DataFrame, opportunities: DataFrame, products: DataFrame) -> DataFrame:
    """Billed revenue of won deals per product family, with each family's share of the total.

    Line items of won deals are matched to products by exact id; an unknown product or a NULL
    family forms the NULL group. The share is taken over the few family rows after aggregation.
    """
    won = opportunities.where(F.col("is_won")).select(F.col("id").alias("_deal_id"))
    families = products.select(F.col("id").alias("_product_id"), F.col("family").alias("product_family"))
    items = (line_items.join(won, line_items["opportunity_id"] == won["_deal_id"], "left_semi")
             .join(families, line_items["product2_id"] == families["_product_id"], "left"))
    per_family = items.groupBy("product_family").agg(
        F.count_distinct("opportunity_id").alias("won_deals"), F.count(F.lit(1)).alias("line_items"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("total_price").cast("decimal(25,2)").alias("billed_revenue"))
    total = F.sum("billed_revenue").over(Window.partitionBy(F.lit(1)))
    return per_family.select("product_family", "won_deals", "line_items", "units", "billed_revenue",
                             pct(F.col("billed_revenue"), total, None).alias("revenue_share_pct"))


# ------------------------------------------------------------------ jobs: (spark, data_dir) -> DataFrame


def owner_performance_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    return owner_performance_scorecard(raw.users, raw.opportunities, raw.tasks)


def account_health_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    return account_health_summary(raw.accounts, raw.contacts, raw.opportunities, raw.tasks)


def stale_open_deals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    return stale_open_deals(raw.opportunities, raw.tasks)


def open_deals_by_stage_owner_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    return open_deals_by_stage_owner_state(raw.opportunities, raw.accounts)


def win_rate_by_industry_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    return win_rate_by_industry_size(raw.opportunities, raw.accounts)


def activity_vs_wins_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    return activity_vs_wins_correlation(raw.accounts, raw.opportunities, raw.tasks)


def fiscal_quarter_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fiscal_quarter_summary(RawLayer(spark, data_dir).opportunities)


def approx_sales_cycle_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_sales_cycle_percentiles(RawLayer(spark, data_dir).opportunities)


def approx_distinct_campaign_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    return approx_distinct_campaign_reach(raw.campaign_members, raw.campaigns)


def product_family_won_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    return product_family_won_revenue(raw.opportunity_line_items, raw.opportunities, raw.products)


def manager_hierarchy_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    return manager_hierarchy_rollup(raw.users, raw.opportunities)


def campaign_hierarchy_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    return campaign_hierarchy_rollup(raw.campaigns, raw.campaign_members)
