"""Audit of all references between the raw tables in one pass."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.operators.quality import TestConfig, threshold
from salesgrid.sources.store import TableStore
from salesgrid.sources.tables import RawLayer

# Referencing table and column -> tables of which one must hold the id.
REFERENCES: dict[tuple[str, str], tuple[str, ...]] = {
    ("users", "manager_id"): ("users",),
    ("campaigns", "parent_id"): ("campaigns",),
    **{(t, "owner_id"): ("users",) for t in ("accounts", "contacts", "leads", "campaigns", "opportunities", "tasks")},
    ("contacts", "account_id"): ("accounts",),
    ("opportunities", "account_id"): ("accounts",),
    ("leads", "converted_account_id"): ("accounts",),
    ("leads", "converted_contact_id"): ("contacts",),
    ("campaign_members", "contact_id"): ("contacts",),
    ("leads", "converted_opportunity_id"): ("opportunities",),
    ("opportunity_line_items", "opportunity_id"): ("opportunities",),
    ("campaign_members", "campaign_id"): ("campaigns",),
    ("campaign_members", "lead_id"): ("leads",),
    ("pricebook_entries", "product2_id"): ("products",),
    ("opportunity_line_items", "product2_id"): ("products",),
    ("tasks", "who_id"): ("contacts", "leads"),
    ("tasks", "what_id"): ("accounts", "opportunities"),
}


def _cells(raw: RawLayer, references: dict[tuple[str, str], tuple[str, ...]]) -> DataFrame:
    """(reference, target, value, row_id) for every non-NULL reference, one scan per table."""
    numbers = {r: i for i, r in enumerate(references)}
    parts = []
    for table in dict.fromkeys(t for t, _ in references):
        cells = [F.struct(F.lit(i).alias("reference"), F.lit(" or ".join(references[t, c])).alias("target"), F.col(c).alias("value"))
                 for (t, c), i in numbers.items() if t == table]
        parts.append(raw.table(table).select(F.col("id").alias("row_id"), F.explode(F.array(*cells)).alias("cell"))
                     .select("cell.*", "row_id").where("value is not null"))
    return functools.reduce(DataFrame.union, parts)


def referenced_values(raw: RawLayer, references: dict[tuple[str, str], tuple[str, ...]] = REFERENCES) -> DataFrame:
    """(target, value, known, rows): every referenced id, whether a target holds it, and how many rows of each
    reference name it.

    References and ids meet in one grouping, which is summed up before the shuffle, so an id that very many rows name
    costs one row per task."""
    ids = [raw.table(t).select(F.lit(-1).alias("reference"), F.lit(" or ".join(group)).alias("target"), F.col("id").alias("value"))
           for group in dict.fromkeys(references.values()) for t in group]
    both = functools.reduce(DataFrame.union, [_cells(raw, references).drop("row_id"), *ids])
    counts = [F.count_if(F.col("reference") == i) for i in range(len(references))]
    return (both.groupBy("target", "value").agg(F.max(F.col("reference") == -1).alias("known"), F.array(*counts).alias("rows"))
            .where(F.exists("rows", lambda n: n > 0)))


def reference_verdicts(values: DataFrame, references: dict[tuple[str, str], tuple[str, ...]] = REFERENCES,
                       config: TestConfig = TestConfig("> 0", "> 100")) -> DataFrame:
    """One verdict per reference, judged by how many referenced ids are missing, not by rows."""
    def stats(i: int) -> list:
        rows = F.get("rows", F.lit(i))
        return [F.sum(rows), F.sum(F.when(~F.col("known"), rows)), F.count_if(~F.col("known") & (rows > 0))]

    names = ("referencing_rows", "orphan_rows", "missing_ids")
    verdicts = values.agg(F.array(*[F.struct(
        F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
        *[F.coalesce(s, F.lit(0)).cast("long").alias(n) for s, n in zip(stats(i), names)]) for i, (t, c) in enumerate(references)]).alias("r"))
    missing = F.col("missing_ids")
    return verdicts.select(F.explode("r").alias("r")).select(
        "r.*", threshold(config.warn_if)(missing).alias("should_warn"), threshold(config.error_if)(missing).alias("should_error"))


def orphan_rows(raw: RawLayer, values: DataFrame, references: dict[tuple[str, str], tuple[str, ...]] = REFERENCES) -> DataFrame:
    """(table_name, column_name, row_id, missing_id) of every row that names a missing id."""
    names = F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name")) for t, c in references])
    missing = values.where(~F.col("known")).select("target", "value")
    return (_cells(raw, references).join(missing, ["target", "value"], "left_semi")
            .select(F.get(names, F.col("reference")).alias("r"), "row_id", F.col("value").alias("missing_id"))
            .select("r.*", "row_id", "missing_id"))


# ------------------------------------------------------------------ jobs: (spark, data_dir) -> DataFrame


def reference_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the violating rows, then the verdicts, so that a stored verdict always has its rows."""
    raw = RawLayer(spark, data_dir)
    store = TableStore.for_source(spark, data_dir, "quality")
    values = store.publish("referenced_values", referenced_values(raw))
    store.publish("failures/reference_audit", orphan_rows(raw, values))
    return store.publish("reference_audit", reference_verdicts(values))
