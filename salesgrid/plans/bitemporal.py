"""Deal history in two times: when a version was valid, and when that was known."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesgrid.functions.dates import ntz
from salesgrid.sources import extracts as ex
from salesgrid.sources.store import TableStore
from salesgrid.sources.tables import RawLayer

TABLE_KNOWN_FROM = dt.datetime(2025, 5, 31, 3)
OPEN_END = dt.datetime(9999, 12, 31)
VALUES = ["account_id", "stage_name", "amount", "probability", "close_date", "owner_id", "is_closed", "is_won"]


def bitemporal_deal_history(opportunities: DataFrame, extract_files: DataFrame) -> DataFrame:
    """One row per version of a deal and span of time in which the same was known about it.

    A report as of day v, repeated as it looked on day k, reads the rows with known_from <= k < known_to and
    valid_from <= v < valid_to. A record that arrives late ends the version before it from then on, and leaves what was
    known earlier as it was. Records without a change time are left out. A deal's change times are held in one row."""
    def records(rows: DataFrame, known, file_name, place) -> DataFrame:
        return rows.where("id is not null and last_modified_date is not null").select(
            "id", F.col("last_modified_date").alias("valid_from"), known.alias("known"),
            F.struct(file_name.cast("string").alias("file_name"), place.cast("long").alias("place")).alias("delivery"), F.struct(*VALUES).alias("values"))

    delivered = ex.object_records(extract_files, "Opportunity", "opportunities")
    versions = (records(opportunities, ntz(TABLE_KNOWN_FROM), F.lit(None), F.lit(None))
                .union(records(delivered, F.col("extracted_at"), F.col("file_name"), F.col("record_index")))
                .groupBy("id", "valid_from", "known").agg(F.max_by("values", "delivery").alias("values"))
                .groupBy("id", "valid_from").agg(F.sort_array(F.collect_list(F.struct("known", "values"))).alias("records"))
                .withColumn("first_known", F.col("records")[0]["known"]))
    after = Window.partitionBy("id").orderBy("valid_from").rowsBetween(1, Window.unboundedFollowing)
    later = versions.withColumn("later", F.collect_list(F.struct("valid_from", "first_known")).over(after))

    # What is known of a version changes when it is delivered again, or when a later version becomes known.
    times = F.array_distinct(F.concat(
        F.transform("records", lambda r: r["known"]),
        F.transform(F.filter("later", lambda v: v["first_known"] > F.col("first_known")), lambda v: v["first_known"])))
    known = (later.withColumn("known_from", F.explode(times))
             .withColumn("ends", F.filter("later", lambda v: v["first_known"] <= F.col("known_from")))
             .withColumn("valid_to", F.coalesce(F.get("ends", F.lit(0))["valid_from"], ntz(OPEN_END)))
             .withColumn("values", F.element_at(F.filter("records", lambda r: r["known"] <= F.col("known_from")), -1)["values"])
             .select("id", "valid_from", "valid_to", "known_from", "values"))
    in_time = Window.partitionBy("id", "valid_from").orderBy("known_from")
    state = F.struct("valid_to", "values")
    changes = known.withColumn("same", F.lag(state).over(in_time).eqNullSafe(state)).where("not same")
    return changes.withColumn("known_to", F.lead("known_from", 1).over(in_time)).select(
        F.col("id").alias("opportunity_id"), "valid_from", "valid_to", "known_from",
        F.coalesce("known_to", ntz(OPEN_END)).alias("known_to"),
        *[F.col(f"values.{c}").alias("owner_user_id" if c == "owner_id" else c) for c in VALUES])


# ------------------------------------------------------------------ jobs: (spark, data_dir) -> DataFrame


def bitemporal_deal_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    history = bitemporal_deal_history(raw.opportunities, raw.extract_files)
    return TableStore.for_source(spark, data_dir, "marts").publish("bitemporal_deal_history", history)
