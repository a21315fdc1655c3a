"""Model rules on hand-made rows: tiers, stage groups and outcomes, orphan keys, ranking ties."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salesgrid.functions.dates import calendar
from salesgrid.plans import models, reports

OPPS = ("id string, account_id string, name string, stage_name string, amount decimal(15,2), probability int, "
        "close_date date, type string, lead_source string, owner_id string, is_closed boolean, is_won boolean, "
        "created_date timestamp_ntz, last_modified_date timestamp_ntz, loaded_at timestamp_ntz")
ACCTS = "id string, name string, industry string, type string"
USERS = "id string, name string, email string, department string"
T0 = dt.datetime(2025, 1, 1)


def deal(i, account, stage="Prospecting", amount="100.00", prob=10, closed=False, won=False, close=None):
    # Made-up deal row for the test.
    return (f"006{i}", account, f"d{i}", stage, Decimal(amount) if amount is not None else None, prob,
            close or dt.date(2025, 3, 1), "New Business", "Web", "005a", closed, won, T0, T0, T0)


def test_opportunity_rules_and_orphans(spark):
    opps = spark.createDataFrame([
        deal(1, "001a", "Negotiation"), deal(2, "001ghost", "Closed Won", closed=True, won=True),
        deal(3, None, None, closed=None, won=None), deal(4, "001A", "Closed Lost", closed=True, won=False),
    ], OPPS)
    accts = spark.createDataFrame([("001a", "Acme", "Tech", "Customer")], ACCTS)
    users = spark.createDataFrame([("005a", "Ann", "a@x", "Sales")], USERS)
    out = {r["opportunity_id"]: r for r in models.opportunities_enhanced(opps, accts, users).collect()}
    assert out["0061"]["stage_category"] == "Unknown" and out["0061"]["deal_status"] == "Open"
    assert out["0061"]["account_id"] == "001a" and out["0061"]["expected_revenue"] == Decimal("10.0000")
    assert out["0062"]["account_id"] is None and out["0062"]["deal_status"] == "Won"
    assert out["0063"]["deal_status"] == "Unknown" and out["0063"]["stage_category"] == "Unknown"
    assert out["0064"]["account_id"] is None and out["0064"]["deal_status"] == "Lost"
    assert out["0061"]["deal_age_days"] == (dt.date(2025, 7, 1) - dt.date(2025, 1, 1)).days


def test_engagement_tiers(spark):
    # Made-up contacts, tasks and deals for the test.
    contacts = spark.createDataFrame(
        [(f"003{i}", f"001{i}", "F", "L", None, None, None, None, None, None, T0, T0) for i in range(4)],
        "id string, account_id string, first_name string, last_name string, email string, phone string, "
        "title string, department string, lead_source string, owner_id string, created_date timestamp_ntz, "
        "loaded_at timestamp_ntz")
    shape = [(10, 3), (10, 2), (5, 1), (4, 9)]
    tasks = spark.createDataFrame(
        [(f"00T{i}-{k}", f"003{i}", "Completed", "Call", dt.date(2025, 1, 1), 60)
         for i, (n, _) in enumerate(shape) for k in range(n)],
        "id string, who_id string, status string, type string, activity_date date, call_duration_in_seconds int")
    opps = spark.createDataFrame([deal(f"{i}{k}", f"001{i}") for i, (_, m) in enumerate(shape) for k in range(m)], OPPS)
    accts = spark.createDataFrame([], ACCTS)
    out = {r["contact_id"]: r["engagement_level"]
           for r in models.contacts_enriched(contacts, accts, tasks, opps).collect()}
    assert [out[f"003{i}"] for i in range(4)] == ["High", "Medium", "Medium", "Low"]


def test_campaign_tiers_use_the_rounded_rate(spark):
    # Made-up campaigns and members for the test.
    campaigns = spark.createDataFrame(
        [(f"701{i}", f"c{i}", "Email", "Completed", dt.date(2025, 1, 1), None, True, None, Decimal("10.00"),
          Decimal("2.01"), Decimal("5.00"), 0, None, None, T0, T0, False, T0) for i in range(5)],
        "id string, name string, type string, status string, start_date date, end_date date, is_active boolean, "
        "description string, budgeted_cost decimal(15,2), actual_cost decimal(15,2), expected_revenue decimal(15,2), "
        "number_sent int, parent_id string, owner_id string, created_date timestamp_ntz, "
        "last_modified_date timestamp_ntz, is_deleted boolean, loaded_at timestamp_ntz")
    plan = {"7010": (1, 5), "7011": (1, 10), "7012": (1, 11), "7013": (4999, 25000)}
    members = spark.createDataFrame(
        [(f"00v{c}-{k}", c, None, "003x", k < responded, T0) for c, (responded, n) in plan.items() for k in range(n)],
        "id string, campaign_id string, lead_id string, contact_id string, has_responded boolean, "
        "created_date timestamp_ntz")
    out = {r["campaign_id"]: r for r in models.campaign_performance(campaigns, members).collect()}
    assert [out[c]["performance_category"] for c in ("7010", "7011", "7012", "7013")] == [
        "High Performance", "Medium Performance", "Low Performance", "High Performance"]
    assert out["7013"]["response_rate"] == Decimal("20.00")
    assert out["7014"]["performance_category"] == "No Response"
    assert out["7014"]["cost_per_member"] == Decimal("0.00") and out["7014"]["member_to_sent_ratio"] == Decimal("0.00")
    roi = {r["campaign_id"]: r for r in reports.campaign_roi_analysis(models.dim_campaigns(
        models.campaign_performance(campaigns, members))).collect()}
    assert roi["7014"]["cost_per_member"] is None


def test_top_accounts_tie_break_and_empty_quarter(spark):
    opps = spark.createDataFrame([deal(1, "001b", closed=True, won=True), deal(2, "001a", closed=True, won=True),
                                  deal(3, "001c", close=dt.date(2022, 1, 5))], OPPS)
    accts = spark.createDataFrame([("001a", "A", "x", "y"), ("001b", "B", "x", "y"), ("001c", "C", "x", "y")], ACCTS)
    users = spark.createDataFrame([], USERS)
    dims = spark.createDataFrame([(a, n, i, t, None, T0, T0) for a, n, i, t in accts.collect()],
                                 "account_id string, account_name string, industry string, account_type string, "
                                 "owner_user_id string, created_date timestamp_ntz, loaded_at timestamp_ntz")
    fct = models.fct_opportunities(models.opportunities_enhanced(opps, accts, users))
    top = reports.top_accounts_by_revenue(dims, fct, n=2).collect()
    assert [(r["rank"], r["account_id"]) for r in top] == [(1, "001a"), (2, "001b")]
    quarters = {r["year_quarter"]: r for r in reports.deals_by_close_quarter(fct, calendar(spark)).collect()}
    assert quarters["2022-1"]["win_rate_pct"] is None and quarters["2025-1"]["win_rate_pct"] == Decimal("100.00")
