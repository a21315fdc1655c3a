"""Data-quality jobs: single checks, the full declared test suite, freshness and profiling."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.functions.dates import calendar, ntz
from salesgrid.operators import quality as q
from salesgrid.plans import models
from salesgrid.plans.star_jobs import (build_campaign_performance, build_contacts_enriched,
                                       build_opportunities_enhanced)
from salesgrid.schemas import RAW_TABLES
from salesgrid.sources.store import TableStore
from salesgrid.sources.tables import RawLayer

# Accepted opportunity stage names.
ACCEPTED_STAGES = ["Prospecting", "Qualification", "Needs Analysis", "Value Proposition", "Negotiation",
                   "Closed Won", "Closed Lost"]

# Raw not-NULL checks beyond the ids, and raw relationships: (table, column, parent table, parent column).
RAW_NOT_NULL = [("campaign_members", "campaign_id"), ("opportunities", "account_id"),
                ("opportunity_line_items", "opportunity_id")]
RAW_RELATIONSHIPS = [
    ("accounts", "owner_id", "users", "id"),
    ("contacts", "account_id", "accounts", "id"),
    ("opportunities", "account_id", "accounts", "id"),
    ("campaign_members", "campaign_id", "campaigns", "id"),
    ("pricebook_entries", "product2_id", "products", "id"),
    ("opportunity_line_items", "opportunity_id", "opportunities", "id"),
]
# Model and mart keys (unique and not NULL), then further mart columns.
MODEL_KEYS = [("opportunities_enhanced", "opportunity_id"), ("contacts_enriched", "contact_id"),
              ("campaign_performance", "campaign_id"), ("dim_accounts", "account_id"),
              ("dim_contacts", "contact_id"), ("dim_products", "product_id"), ("dim_date", "date_day"),
              ("fct_opportunities", "opportunity_id"), ("dim_campaigns", "campaign_id"),
              ("fct_campaign_members", "campaign_member_id")]
MART_NOT_NULL = [("dim_accounts", "account_name"), ("dim_contacts", "last_name"), ("dim_products", "product_name"),
                 ("fct_opportunities", "account_id"), ("fct_opportunities", "amount"),
                 ("dim_campaigns", "campaign_name"), ("fct_campaign_members", "campaign_id")]
MART_UNIQUE = [("dim_contacts", "email")]


def model_frames(raw: RawLayer) -> dict[str, DataFrame]:
    """The enrichment models and marts as lazy DataFrames over the raw layer."""
    enhanced = build_opportunities_enhanced(raw)
    enriched = build_contacts_enriched(raw)
    performance = build_campaign_performance(raw)
    return {
        "opportunities_enhanced": enhanced,
        "contacts_enriched": enriched,
        "campaign_performance": performance,
        "dim_accounts": models.dim_accounts(raw.accounts),
        "dim_contacts": models.dim_contacts(enriched),
        "dim_products": models.dim_products(raw.products),
        "dim_date": calendar(raw.spark),
        "fct_opportunities": models.fct_opportunities(enhanced),
        "dim_campaigns": models.dim_campaigns(performance),
        "fct_campaign_members": models.fct_campaign_members(raw.campaign_members),
    }


def declared_tests(raw: RawLayer, frames: dict[str, DataFrame] | None = None) -> list[tuple[str, DataFrame]]:
    """The 63 declared tests as (test_name, violations) pairs."""
    frames = frames if frames is not None else model_frames(raw)
    tables = {t: raw.table(t) for t in RAW_TABLES}
    tests: list[tuple[str, DataFrame]] = []
    for t in RAW_TABLES:
        tests.append((f"unique.{t}.id", q.check_unique(tables[t], "id")))
        tests.append((f"not_null.{t}.id", q.check_not_null(tables[t], "id")))
    tests += [(f"not_null.{t}.{c}", q.check_not_null(tables[t], c)) for t, c in RAW_NOT_NULL]
    tests += [(f"relationships.{t}.{c}", q.check_relationships(tables[t], c, tables[p], pc))
              for t, c, p, pc in RAW_RELATIONSHIPS]
    for m, c in MODEL_KEYS:
        tests.append((f"unique.{m}.{c}", q.check_unique(frames[m], c)))
        tests.append((f"not_null.{m}.{c}", q.check_not_null(frames[m], c)))
    tests += [(f"not_null.{m}.{c}", q.check_not_null(frames[m], c)) for m, c in MART_NOT_NULL]
    tests += [(f"unique.{m}.{c}", q.check_unique(frames[m], c)) for m, c in MART_UNIQUE]
    fct, dim_acc, dim_camp = frames["fct_opportunities"], frames["dim_accounts"], frames["dim_campaigns"]
    tests += [("check_response_rate_range", q.check_response_rate_range(dim_camp)),
              ("check_opportunity_accounts", q.check_opportunity_accounts(fct, dim_acc)),
              ("check_amount_non_negative", q.check_amount_non_negative(fct)),
              ("check_won_amount_positive", q.check_won_amount_positive(fct))]
    return tests


def quality_report(tests: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row per test: failure count and 'pass'/'fail', computed as one union of aggregates."""
    counts = [v.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("test_name"), "failures")
              for name, v in tests]
    report = functools.reduce(DataFrame.unionByName, counts)
    return report.select("test_name", "failures",
                         F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"))


def violations_table(tests: list[tuple[str, DataFrame]]) -> DataFrame:
    """The given tests' violating rows in one table: ``test_name`` and the row as JSON text."""
    parts = [v.select(F.lit(name).alias("test_name"), F.to_json(F.struct(*v.columns)).alias("row_json"))
             for name, v in tests]
    return functools.reduce(DataFrame.unionByName, parts)


def relation_counts(name: str, df: DataFrame, unique_col: str | None, not_null_cols: list[str]) -> DataFrame:
    """Failure counts of one relation's unique and not-NULL tests in a single grouped pass.

    Rows are grouped by the unique column (partial counts per task first), each group carrying its
    row count and NULL counts of the other columns; a second, small aggregation turns the groups
    into verdict counts. Returns (test_name, failures) rows.
    """
    if unique_col is None:
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in not_null_cols])
        unique_expr = []
    else:
        others = [c for c in not_null_cols if c != unique_col]
        groups = df.groupBy(F.col(unique_col).alias("_k")).agg(
            F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"_nn_{c}") for c in others])
        aggs = [F.count_if(F.col("_k").isNotNull() & (F.col("_n") > 1)).alias(f"u_{unique_col}")]
        if unique_col in not_null_cols:
            aggs.append(F.sum(F.when(F.col("_k").isNull(), F.col("_n")).otherwise(0)).alias(f"nn_{unique_col}"))
        aggs += [F.sum(f"_nn_{c}").alias(f"nn_{c}") for c in others]
        agg = groups.agg(*aggs)
        unique_expr = [(f"unique.{name}.{unique_col}", f"u_{unique_col}")]
    pairs = unique_expr + [(f"not_null.{name}.{c}", f"nn_{c}") for c in not_null_cols]
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("test_name"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("failures"))
        for t, c in pairs])).alias("r")).select("r.*")


def verdict_counts(raw: RawLayer, frames: dict[str, DataFrame], tests: list[tuple[str, DataFrame]]) -> DataFrame:
    """Failure counts of all declared tests, one grouped pass per relation and column where possible."""
    specs: dict[str, tuple[DataFrame, list[str], list[str]]] = {}

    def add(relation: str, df: DataFrame, kind: str, col: str) -> None:
        entry = specs.setdefault(relation, (df, [], []))
        (entry[1] if kind == "unique" else entry[2]).append(col)

    for t in RAW_TABLES:
        add(t, raw.table(t), "unique", "id")
        add(t, raw.table(t), "not_null", "id")
    for t, c in RAW_NOT_NULL:
        add(t, raw.table(t), "not_null", c)
    for m, c in MODEL_KEYS:
        add(m, frames[m], "unique", c)
        add(m, frames[m], "not_null", c)
    for m, c in MART_NOT_NULL:
        add(m, frames[m], "not_null", c)
    parts = []
    for relation, (df, uniques, not_nulls) in specs.items():
        parts.append(relation_counts(relation, df, uniques[0] if uniques else None, not_nulls))
        for extra in uniques[1:]:
            parts.append(relation_counts(relation, df, extra, []))
    for m, c in MART_UNIQUE:
        parts.append(relation_counts(m, frames[m], c, []))
    grouped = {f"unique.{m}.{c}" for m, c in MART_UNIQUE}
    covered = set()
    for relation, (_, uniques, not_nulls) in specs.items():
        covered |= {f"unique.{relation}.{c}" for c in uniques} | {f"not_null.{relation}.{c}" for c in not_nulls}
    covered |= grouped
    for name, violations in tests:
        if name not in covered:
            parts.append(violations.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
                         .select(F.lit(name).alias("test_name"), "failures"))
    return functools.reduce(DataFrame.unionByName, parts)


def run_quality_report(spark: SparkSession, data_dir: str, raw: RawLayer | None = None,
                       frames: dict[str, DataFrame] | None = None, store: TableStore | None = None) -> DataFrame:
    """Run every declared test, store the violating rows of failing tests and then the verdicts.

    Failures are counted in one grouped pass per relation; the violating rows are then written, in one job, for the
    tests that failed (none after a clean run). Verdicts come last, so stored ones always have their rows.
    """
    raw = raw or RawLayer(spark, data_dir)
    frames = frames if frames is not None else model_frames(raw)
    tests = declared_tests(raw, frames)
    store = store or TableStore.for_source(spark, data_dir, "quality")
    order = spark.createDataFrame([(n, i) for i, (n, _) in enumerate(tests)], "test_name string, _order int")
    counts = store.publish("failure_counts", verdict_counts(raw, frames, tests))
    failing = {r["test_name"] for r in counts.where("failures > 0").select("test_name").collect()}
    rows = violations_table([(n, v) for n, v in tests if n in failing] or [("none", counts.limit(0))])
    store.publish("failures", rows, partition_by=["test_name"] if failing else None)
    return store.publish("quality_report", counts.join(order, "test_name").select(
        "test_name", "failures",
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"), "_order")
        .orderBy("_order").drop("_order"))


def source_freshness(raw: RawLayer, snapshotted_at: dt.datetime = dt.datetime(2025, 7, 1, 2, 0, 0),
                     tables: tuple[str, ...] = RAW_TABLES, loaded_at_field: str = "loaded_at") -> DataFrame:
    """Latest load time per table and its age in whole seconds at ``snapshotted_at``."""
    snap = ntz(snapshotted_at)
    parts = [raw.table(t).agg(F.max(loaded_at_field).alias("max_loaded_at"))
             .select(F.lit(t).alias("table_name"), "max_loaded_at") for t in tables]
    union = functools.reduce(DataFrame.unionByName, parts)
    return union.select("table_name", "max_loaded_at", snap.alias("snapshotted_at"),
                        F.timestamp_diff("SECOND", F.col("max_loaded_at"), snap).cast("bigint").alias("age_seconds"))


def table_profile(raw: RawLayer, tables: tuple[str, ...] = RAW_TABLES) -> DataFrame:
    """Per table and column: rows, NULL count, NULL rate and exact distinct non-NULL count.

    Each table is unpivoted to (column, value) cells in one scan; repeated cells collapse in a
    map-side aggregate before the shuffle, so a hot value costs one row per task.
    """
    spark = raw.spark
    parts, names = [], []
    for t in tables:
        df = raw.table(t)
        names += [(t, c) for c in df.columns]
        cells = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in df.columns
        ])).alias("cell")).select(F.lit(t).alias("table_name"), "cell.*")
        parts.append(cells)
    cells = functools.reduce(DataFrame.unionByName, parts)
    per_value = cells.groupBy("table_name", "column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    stats = per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("v").isNull(), F.col("n"))).alias("null_count"),
        F.count("v").alias("distinct_count"))
    catalog = spark.createDataFrame(names, "table_name string, column_name string")
    joined = catalog.join(stats, ["table_name", "column_name"], "left")
    row_count = F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint")
    null_count = F.coalesce(F.col("null_count"), F.lit(0)).cast("bigint")
    return joined.select(
        "table_name", "column_name", row_count.alias("row_count"), null_count.alias("null_count"),
        F.when(row_count > 0, null_count.cast("double") / row_count.cast("double")).alias("null_rate"),
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"))


# ------------------------------------------------------------------ jobs: (spark, data_dir) -> DataFrame


def check_unique_contact_email_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_unique(RawLayer(spark, data_dir).contacts, "email")


def check_not_null_opportunity_account_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_not_null(RawLayer(spark, data_dir).opportunities, "account_id")


def check_accepted_stage_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_accepted_values(RawLayer(spark, data_dir).opportunities, "stage_name", ACCEPTED_STAGES)


def check_contact_account_relationship_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    return q.check_relationships(raw.contacts, "account_id", raw.accounts, "id")


def check_aggregated_unique_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_aggregated_unique(RawLayer(spark, data_dir).accounts, ["id", "name", "billing_postal_code"])


def check_aggregated_not_null_opportunities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_aggregated_not_null(RawLayer(spark, data_dir).opportunities,
                                       ["account_id", "amount", "close_date", "stage_name", "is_closed", "is_won"])


def check_response_rate_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_response_rate_range(model_frames(RawLayer(spark, data_dir))["dim_campaigns"])


def check_opportunity_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    violations = q.check_opportunity_accounts(models.deal_measures(raw.opportunities), models.dim_accounts(raw.accounts))
    # The deal fact has no account where none matches.
    return violations.withColumn("account_id", F.lit(None).cast("string"))


def check_amount_non_negative_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    return q.check_amount_non_negative(models.deal_measures(raw.opportunities))


def check_won_amount_positive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    return q.check_won_amount_positive(models.deal_measures(raw.opportunities))


def quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_quality_report(spark, data_dir)


def source_freshness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_freshness(RawLayer(spark, data_dir))


def table_profile_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_profile(RawLayer(spark, data_dir))


def enforce_fct_opportunities_contract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the deal fact against its declared contract, then publish it in declared order."""
    raw = RawLayer(spark, data_dir)
    fct = models.fct_opportunities(build_opportunities_enhanced(raw))
    checked = q.enforce_contract(fct, models.FCT_OPPORTUNITY_DDL, not_null=["opportunity_id"],
                                 unique=["opportunity_id"])
    return TableStore.for_source(spark, data_dir, "marts").publish("fct_opportunities_contracted", checked)


def contact_account_test_verdict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relationship test on contacts created since 2024, warn above 0 and error above 100 failures."""
    raw = RawLayer(spark, data_dir)
    config = q.TestConfig(warn_if="> 0", error_if="> 100", where="created_date >= timestamp_ntz'2024-01-01 00:00:00'")

    def orphan_contacts(contacts: DataFrame) -> DataFrame:
        accounts = raw.accounts.select(F.col("id").alias("_acct"))
        return (contacts.where(F.col("account_id").isNotNull())
                .join(accounts, F.col("account_id") == F.col("_acct"), "left_anti"))

    store = TableStore.for_source(spark, data_dir, "quality")
    return q.run_test(raw.contacts, orphan_contacts, config, store, "contact_account_relationship_since_2024")


def check_case_colliding_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.case_colliding_ids(RawLayer(spark, data_dir).accounts, "id")
