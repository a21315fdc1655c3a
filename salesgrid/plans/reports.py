"""Reports over the marts: pipeline by close quarter, top accounts, campaign return."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesgrid.functions.numeric import pct, round_div


def _deal_counts():
    won, closed = F.col("is_won"), F.col("is_closed")
    return [F.count(F.lit(1)).alias("total_opportunities"),
            F.count_if(won).alias("won_count"),
            F.count_if(closed & ~won).alias("lost_count"),
            F.count_if(~closed).alias("open_count")]


def deals_by_close_quarter(fct_opportunities: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Deal counts, value, expected revenue, mean size and cycle, and win rate per close quarter.

    The calendar has a fixed number of rows, so it is broadcast; deals closing outside it fall
    into one NULL quarter, presented last.
    """
    cal = F.broadcast(dim_date.select(F.col("date_day"), F.col("year_quarter")))
    joined = fct_opportunities.join(cal, fct_opportunities["date_key"] == cal["date_day"], "left")
    agg = joined.groupBy("year_quarter").agg(
        *_deal_counts(),
        F.count_if(F.col("is_closed")).alias("_closed"),
        F.sum("amount").cast("decimal(25,2)").alias("total_pipeline_value"),
        F.sum("expected_revenue").cast("decimal(29,4)").alias("total_expected_revenue"),
        F.avg("amount").cast("double").alias("avg_deal_size"),
        F.avg("sales_cycle_days").cast("double").alias("avg_sales_cycle_days"),
    )
    return (agg.select("year_quarter", "total_opportunities", "won_count", "lost_count", "open_count",
                       "total_pipeline_value", "total_expected_revenue", "avg_deal_size",
                       "avg_sales_cycle_days", pct(F.col("won_count"), F.col("_closed"), None).alias("win_rate_pct"))
            .orderBy(F.col("year_quarter").asc_nulls_last()))


def top_accounts_by_revenue(dim_accounts: DataFrame, fct_opportunities: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` accounts with the most won revenue among accounts having a deal.

    Deals are aggregated per account before the join (no fan-out), then an inner join keeps
    accounts with at least one deal. Ties break on account id so the ranking is repeatable.
    """
    won, closed, amount = F.col("is_won"), F.col("is_closed"), F.col("amount")
    per_account = (fct_opportunities.where(F.col("account_id").isNotNull())
                   .groupBy("account_id")
                   .agg(F.count(F.lit(1)).alias("total_opportunities"),
                        F.count_if(won).alias("won_opportunities"),
                        F.count_if(closed & ~won).alias("lost_opportunities"),
                        F.count_if(~closed).alias("open_opportunities"),
                        F.count_if(closed).alias("_closed"),
                        F.sum(amount).cast("decimal(25,2)").alias("total_pipeline_value"),
                        F.sum(F.when(won, amount).otherwise(F.lit(0))).cast("decimal(25,2)").alias("total_revenue"),
                        F.avg(amount).cast("double").alias("avg_deal_size")))
    joined = per_account.join(dim_accounts, "account_id", "inner")
    order = [F.col("total_revenue").desc_nulls_last(), F.col("account_id").asc()]
    top = joined.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "account_id", "account_name", "industry", "account_type", "total_opportunities", "won_opportunities",
        "lost_opportunities", "open_opportunities", "total_pipeline_value", "total_revenue", "avg_deal_size",
        pct(F.col("won_opportunities"), F.col("_closed"), None).alias("win_rate_pct"),
    ).orderBy("rank")


def campaign_roi_analysis(dim_campaigns: DataFrame) -> DataFrame:
    """Campaigns with spend: profit, return on cost, cost ratios and budget variance.

    Here a zero divisor or a NULL input gives NULL. Presented by return descending, NULL last.
    """
    c = dim_campaigns.where(F.col("actual_cost") > 0)
    profit = (F.col("expected_revenue") - F.col("actual_cost")).cast("decimal(16,2)")
    variance = (F.col("actual_cost") - F.col("budgeted_cost")).cast("decimal(16,2)")
    return (c.select(
        "campaign_id", "campaign_name", "campaign_type", "campaign_status", "start_date", "end_date",
        "campaign_duration_days", "total_members", "responded_members", "response_rate", "budgeted_cost",
        "actual_cost", "expected_revenue",
        profit.alias("expected_profit"),
        pct(profit, F.col("actual_cost"), None).alias("roi_percent"),
        round_div(F.col("actual_cost"), F.col("total_members"), zero_value=None).alias("cost_per_member"),
        round_div(F.col("actual_cost"), F.col("responded_members"), zero_value=None).alias("cost_per_response"),
        "performance_category",
        variance.alias("budget_variance"),
        pct(variance, F.col("budgeted_cost"), None).alias("budget_variance_pct"))
        .orderBy(F.col("roi_percent").desc_nulls_last(), F.col("campaign_id")))
