"""Why the open pipeline changed from week to week."""

from __future__ import annotations

import datetime as dt
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.plans.history_jobs import snapshot_opportunities_timestamp_job, versions_per_day

WEEK_ENDS = [dt.date(2025, 5, 31) + dt.timedelta(weeks=w) for w in range(5)]
MEASURES = ["opening_amount", "new_amount", "reopened_amount", "transferred_in", "revalued_amount", "won_amount",
            "lost_amount", "transferred_out", "closing_amount"]


def pipeline_movement_by_owner(history: DataFrame, ends: list[dt.date] = WEEK_ENDS) -> DataFrame:
    """Per week and owner the open value at both ends, and the deals that explain the difference.

    Each deal's states at the two ends of a week meet in one grouping. A deal then adds its amount to one or two measures
    of its owner at the start, at the end, or both. Deals without an amount count as 0."""
    states = versions_per_day(history, ends).where(F.col("date_day").isin(ends)).select(
        "id", "date_day", F.coalesce("amount", F.lit(0)).alias("amount"), "owner_id",
        F.coalesce(~F.col("is_closed"), F.lit(False)).alias("open"), F.coalesce("is_won", F.lit(False)).alias("won"))
    weeks = F.array(*[F.struct(F.lit(s).alias("start"), F.lit(e).alias("end")) for s, e in pairwise(ends)])
    sides = (states.select("id", "date_day", F.struct("amount", "owner_id", "open", "won").alias("state"), F.explode(weeks).alias("week"))
             .where("date_day = week.start or date_day = week.end"))
    moved = sides.groupBy("id", F.col("week.end").alias("week_end")).agg(
        F.max(F.when(F.col("date_day") == F.col("week.start"), F.col("state"))).alias("s"),
        F.max(F.when(F.col("date_day") == F.col("week.end"), F.col("state"))).alias("e"))

    was_open, is_open = F.coalesce("s.open", F.lit(False)), F.coalesce("e.open", F.lit(False))
    same_owner = F.col("s.owner_id").eqNullSafe(F.col("e.owner_id"))

    def part(measure: str, when: Column, side: str, amount: Column | None = None) -> Column:
        return F.when(when, F.struct(F.lit(measure).alias("measure"), F.col(f"{side}.owner_id").alias("owner_user_id"),
                                     (F.col(f"{side}.amount") if amount is None else amount).cast("decimal(25,2)").alias("amount")))

    won = F.coalesce("e.won", F.lit(False))
    parts = F.array_compact(F.array(
        part("opening_amount", was_open, "s"), part("closing_amount", is_open, "e"),
        part("new_amount", is_open & F.col("s").isNull(), "e"),
        part("reopened_amount", is_open & ~was_open & F.col("s").isNotNull(), "e"),
        part("won_amount", was_open & ~is_open & won, "s"), part("lost_amount", was_open & ~is_open & ~won, "s"),
        part("revalued_amount", was_open & is_open & same_owner, "e", F.col("e.amount") - F.col("s.amount")),
        part("transferred_out", was_open & is_open & ~same_owner, "s"),
        part("transferred_in", was_open & is_open & ~same_owner, "e")))
    sums = [F.coalesce(F.sum(F.when(F.col("p.measure") == m, F.col("p.amount"))), F.lit(0)).cast("decimal(25,2)").alias(m)
            for m in MEASURES]
    return (moved.select("week_end", F.explode(parts).alias("p"))
            .groupBy("week_end", F.col("p.owner_user_id").alias("owner_user_id")).agg(*sums))


# ------------------------------------------------------------------ jobs: (spark, data_dir) -> DataFrame


def pipeline_movement_by_owner_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline_movement_by_owner(snapshot_opportunities_timestamp_job(spark, data_dir))
