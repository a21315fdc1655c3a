"""Load monitoring: flag extract loads whose volume or value distributions depart from the usual.

A load is one object's files of one extract day. For every load the job measures its record
count, the NULL rate of key fields, and a few value shares and means; each measure is compared
with the same measure over all loads of the object using a robust z-score (median and median
absolute deviation), so one unusual day cannot hide itself by moving the baseline. Where the
raw table holds the same measure (for example the share of won deals), its value is shown beside
the baseline for context.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.functions.dates import ntz
from salesgrid.sources import extracts as ex
from salesgrid.sources.tables import RawLayer

# Fields whose NULL rate is watched, per extract object.
WATCHED_FIELDS = {
    "Opportunity": ["AccountId", "Amount", "StageName", "CloseDate", "IsWon"],
    "Account": ["Name", "Industry", "Type", "OwnerId", "AnnualRevenue"],
    "CampaignMember": ["CampaignId", "Status", "HasResponded"],
}
# Modified z-score above which a load is flagged. The score is 0.6745 * deviation / MAD; when the
# MAD is 0 (most loads equal), the mean absolute deviation scaled by 1.2533 stands in for it.
Z_THRESHOLD = 3.5


def _rate(cond: Column) -> Column:
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


def load_measures(extract_files: DataFrame) -> DataFrame:
    """(object_name, extract_date, metric, value) for every load. A load that delivered files without any
    record has a record count of 0 and no other measure."""
    files = ex.distinct_files(extract_files)
    recs = ex.explode_records(files).withColumn("extract_date", F.to_date("extracted_at"))
    loads = extract_files.select("object_name", F.to_date("extracted_at").alias("extract_date")).distinct()
    parts = []
    for obj, fields in WATCHED_FIELDS.items():
        r = recs.where(F.col("object_name") == obj)
        aggs = [F.count(F.lit(1)).cast("double").alias("record_count")]
        aggs += [_rate(ex.field_text("record", f).isNull()).alias(f"null_rate_{f}") for f in fields]
        if obj == "Opportunity":
            amount = ex.typed_field("record", "Amount", "decimal(15,2)")
            aggs += [F.avg(amount).cast("double").alias("mean_amount"),
                     _rate(ex.typed_field("record", "IsWon", "boolean")).alias("won_share")]
        if obj == "CampaignMember":
            aggs += [_rate(ex.typed_field("record", "HasResponded", "boolean")).alias("response_share")]
        wide = (loads.where(F.col("object_name") == obj)
                .join(r.groupBy("object_name", "extract_date").agg(*aggs), ["object_name", "extract_date"], "left")
                .fillna(0.0, ["record_count"]))
        metrics = [c for c in wide.columns if c not in ("object_name", "extract_date")]
        parts.append(wide.select("object_name", "extract_date", F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
        ])).alias("m")).where("m.metric = 'record_count' or m.value is not null").select("object_name", "extract_date", "m.metric", "m.value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_measures(opportunities: DataFrame, campaign_members: DataFrame) -> DataFrame:
    """The same measures over the current raw tables, where they exist."""
    opp = opportunities.agg(
        _rate(F.col("account_id").isNull()).alias("null_rate_AccountId"),
        _rate(F.col("amount").isNull()).alias("null_rate_Amount"),
        _rate(F.col("stage_name").isNull()).alias("null_rate_StageName"),
        _rate(F.col("close_date").isNull()).alias("null_rate_CloseDate"),
        _rate(F.col("is_won").isNull()).alias("null_rate_IsWon"),
        F.avg("amount").cast("double").alias("mean_amount"), _rate(F.col("is_won")).alias("won_share"))
    mem = campaign_members.agg(
        _rate(F.col("campaign_id").isNull()).alias("null_rate_CampaignId"),
        _rate(F.col("status").isNull()).alias("null_rate_Status"),
        _rate(F.col("has_responded").isNull()).alias("null_rate_HasResponded"),
        _rate(F.col("has_responded")).alias("response_share"))

    def longify(df: DataFrame, obj: str) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(obj).alias("object_name"), F.lit(c).alias("metric"), F.col(c).cast("double").alias("table_value"))
            for c in df.columns])).alias("m")).select("m.*")

    return longify(opp, "Opportunity").unionByName(longify(mem, "CampaignMember"))


def distribution_anomalies(extract_files: DataFrame, opportunities: DataFrame, campaign_members: DataFrame) -> DataFrame:
    """Per load and measure: value, robust baseline, table value, robust z and the anomaly flag."""
    measures = load_measures(extract_files)
    median = measures.groupBy("object_name", "metric").agg(
        F.percentile("value", 0.5).alias("baseline_median"))
    with_median = measures.join(median, ["object_name", "metric"])
    abs_dev = F.abs(F.col("value") - F.col("baseline_median"))
    spread = with_median.groupBy("object_name", "metric").agg(
        F.percentile(abs_dev, 0.5).alias("baseline_mad"), F.avg(abs_dev).alias("_mean_abs_dev"))
    j = (with_median.join(spread, ["object_name", "metric"])
         .join(table_measures(opportunities, campaign_members), ["object_name", "metric"], "left"))
    deviation = F.col("value") - F.col("baseline_median")
    z = (F.when(F.col("baseline_mad") > 0, F.lit(0.6745) * deviation / F.col("baseline_mad"))
         .when(F.col("_mean_abs_dev") > 0, deviation / (F.lit(1.253314) * F.col("_mean_abs_dev")))
         .otherwise(F.lit(0.0)))
    return j.select("object_name", "extract_date", "metric", "value", "baseline_median", "baseline_mad",
                    "table_value", z.alias("robust_z"),
                    F.coalesce(F.abs(z) > Z_THRESHOLD, F.lit(False)).alias("is_anomaly"))


def extract_freshness(extract_files: DataFrame, now: dt.datetime = dt.datetime(2025, 7, 1, 2)) -> DataFrame:
    """Per delivered object its latest delivery, the latest one with records, and the latest change in the records.

    Only maxima are taken, so a file that is delivered again changes nothing and needs no removal."""
    files = ex.envelope(extract_files).select(
        "object_name", "extracted_at", F.expr("variant_get(envelope, '$.records', 'array<variant>')").alias("records"))
    changed = F.transform("records", lambda r: ex.typed_field(r, "LastModifiedDate", "timestamp_ntz"))
    latest = files.groupBy("object_name").agg(
        F.max("extracted_at").alias("last_delivery_at"),
        F.max(F.when(F.size("records") > 0, F.col("extracted_at"))).alias("max_loaded_at"),
        F.max(F.array_max(changed)).alias("max_changed_at"))
    return latest.withColumn("snapshotted_at", ntz(now)).withColumn(
        "age_seconds", F.timestamp_diff("SECOND", F.col("max_loaded_at"), F.col("snapshotted_at")))


def extract_freshness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_freshness(RawLayer(spark, data_dir).extract_files)


def distribution_anomaly_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    return distribution_anomalies(raw.extract_files, raw.opportunities, raw.campaign_members)
