"""Incremental loads of the June extracts into raw tables, one job per strategy.

Each job stores the current table in parts, builds the batch from the extract files and applies the strategy, which
writes only the parts that the batch or its predicate touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession

from salesgrid.functions.dates import ntz
from salesgrid.operators import incremental as inc
from salesgrid.plans.ingest import object_batch, stored_in_parts
from salesgrid.session import staged
from salesgrid.sources.parted import key_bucket, month_of
from salesgrid.sources.tables import RawLayer

# Deal columns a merge updates from the latest extract record.
MERGE_UPDATE_COLUMNS = ["stage_name", "amount", "probability", "close_date", "is_closed", "is_won",
                        "last_modified_date", "loaded_at"]


DELETE_SINCE = dt.date(2024, 1, 1)
OVERWRITE_SINCE = dt.datetime(2025, 5, 1)


# ------------------------------------------------------------------ jobs: (spark, data_dir) -> DataFrame


def append_opportunity_extracts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every distinct file (repeats and NULL ids kept) added to the table, as one load that can be repeated."""
    raw = RawLayer(spark, data_dir)
    table = stored_in_parts(raw.opportunities, "opportunities", key_bucket("id"))
    return table.append(object_batch(raw.extract_files, "Opportunity", latest_only=False), "2025-06")


def delete_insert_opportunity_extracts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose id is in the batch and that were created since ``DELETE_SINCE`` make room for the whole batch."""
    raw = RawLayer(spark, data_dir)
    table = stored_in_parts(raw.opportunities, "opportunities", key_bucket("id"))
    with staged(object_batch(raw.extract_files, "Opportunity", latest_only=False)) as batch:
        return table.load(batch, lambda rows, new: inc.delete_insert(
            rows, new, "id", lambda t: t["created_date"] >= ntz(DELETE_SINCE)))


def merge_opportunity_extracts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched deals take the latest record's stage, amount, probability, dates and flags."""
    raw = RawLayer(spark, data_dir)
    table = stored_in_parts(raw.opportunities, "opportunities", key_bucket("id"))
    with staged(object_batch(raw.extract_files, "Opportunity")) as batch:
        return table.load(batch, lambda rows, new: inc.merge(rows, new, "id", update_columns=MERGE_UPDATE_COLUMNS), ["id"])


def insert_overwrite_recent_members_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members changed since ``OVERWRITE_SINCE`` make room for the accepted member batch; earlier months stay as they are."""
    raw = RawLayer(spark, data_dir)
    table = stored_in_parts(raw.campaign_members, "campaign_members", month_of("last_modified_date"))

    def recent(t: DataFrame) -> Column:
        return t["last_modified_date"] >= ntz(OVERWRITE_SINCE)

    with staged(object_batch(raw.extract_files, "CampaignMember")) as batch:
        return table.load(batch, lambda rows, new: inc.insert_overwrite(rows, new, recent), touched=recent)
