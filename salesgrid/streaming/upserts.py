"""Structured Streaming jobs over landed CRM data.

* Extract upserts: extract rows land as files in a folder; each micro-batch is merged into the
  opportunities table with the load rules (distinct files, NULL mapping, latest change per id),
  where rows remember the delivery of their record, so neither the size of batches nor files that
  arrive again change the table, and a micro-batch replayed after a failure leaves it as it is; the stream's checkpoint
  records which files were processed, so a restart neither loses nor repeats changes.
* Campaign response counts: campaign members land as files; a stateful aggregation keeps running
  counts per campaign in the checkpointed state store, so a restart resumes without double
  counting. Each micro-batch publishes the complete current counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.operators.incremental import merge
from salesgrid.plans.ingest import as_table_rows
from salesgrid.schemas import raw_column_names, schema_from_columns
from salesgrid.sources import extracts as ex
from salesgrid.sources.store import TableStore

EXTRACT_FILE_SCHEMA = schema_from_columns(
    "file_name string, object_name string, extracted_at timestamp_ntz, page int, body string")


# Where a row's record came from: with its change time, this orders all records of an id.
DELIVERY = ["extracted_at", "file_name", "record_index"]


def merge_later_records(table: DataFrame, records: DataFrame, key: str = "id",
                        changed_col: str = "last_modified_date") -> DataFrame:
    """Records replace rows with the same key that come before them by change time (NULL first) and delivery; new keys
    are added. Rows keep the delivery of their record, so a record that arrives again changes nothing, and records
    give the same table in whatever batches and order they come."""
    columns = table.columns
    old = table.select(*[F.col(c).alias(f"_t_{c}") for c in columns], F.lit(True).alias("_t_here"))
    new = records.select(*[F.col(c).alias(f"_b_{c}") for c in columns], F.lit(True).alias("_b_here"))
    both = old.join(new, F.col(f"_t_{key}") == F.col(f"_b_{key}"), "full_outer")
    before, after = (F.struct(*[F.col(f"{side}{c}").alias(c) for c in (changed_col, *DELIVERY)]) for side in ("_t_", "_b_"))
    take = F.col("_b_here").isNotNull() & (F.col("_t_here").isNull() | (after > before))
    return both.select(*[F.when(take, F.col(f"_b_{c}")).otherwise(F.col(f"_t_{c}")).alias(c) for c in columns])


def upsert_micro_batch(store: TableStore, table: str, extract_rows: DataFrame, object_name: str,
                       load_time: dt.datetime | None) -> None:
    """Apply one micro-batch of extract rows to the stored table and publish the new version."""
    records = ex.latest_per_id(ex.object_records(extract_rows, object_name, table))
    store.publish(table, merge_later_records(store.read(table), as_table_rows(records, table, load_time, DELIVERY)))


def stream_extract_upserts(spark: SparkSession, landing_dir: str, base_table: DataFrame, store: TableStore,
                           checkpoint_dir: str, object_name: str = "Opportunity", table: str = "opportunities",
                           load_time: dt.datetime | None = None, files_per_batch: int = 1) -> DataFrame:
    """Stream landed extract rows into ``table`` in landing order and return the table state.

    The table starts as ``base_table`` the first time. All landed files are applied; a stopped query
    goes on from ``checkpoint_dir``.
    """
    if not store.exists(table):
        unknown = {"extracted_at": "timestamp_ntz", "file_name": "string", "record_index": "int"}
        store.publish(table, base_table.select(*raw_column_names(table), *[F.lit(None).cast(t).alias(c) for c, t in unknown.items()]))
    rows = (spark.readStream.schema(EXTRACT_FILE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir).where(F.col("object_name") == object_name))

    def apply(batch_df: DataFrame, batch_id: int) -> None:
        upsert_micro_batch(store, table, batch_df, object_name, load_time)

    (rows.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
     .trigger(availableNow=True).start().awaitTermination())
    return store.read(table).drop(*DELIVERY)


CAMPAIGN_MEMBER_SCHEMA = schema_from_columns(
    "id string, campaign_id string, lead_id string, contact_id string, status string, has_responded boolean, "
    "created_date timestamp_ntz, last_modified_date timestamp_ntz, loaded_at timestamp_ntz")


def response_counts(members: DataFrame) -> DataFrame:
    """Running member and response counts per campaign (NULL campaign is its own group)."""
    return members.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("members"), F.count_if(F.col("has_responded")).alias("responded"),
        F.count("contact_id").alias("contact_members"), F.count("lead_id").alias("lead_members"),
        F.max("created_date").alias("last_member_created"))


def stream_campaign_response_counts(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint_dir: str,
                                    files_per_batch: int = 1) -> DataFrame:
    """Keep response counts per campaign while members land; return the latest published counts."""
    members = (spark.readStream.schema(CAMPAIGN_MEMBER_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
               .parquet(landing_dir))

    def publish(counts: DataFrame, batch_id: int) -> None:
        store.publish("campaign_response_counts", counts)

    (response_counts(members).writeStream.outputMode("complete").foreachBatch(publish)
      .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start().awaitTermination())
    return store.read("campaign_response_counts").select(
        "campaign_id", F.col("members").cast("bigint"), F.col("responded").cast("bigint"),
        F.col("contact_members").cast("bigint"), F.col("lead_members").cast("bigint"), "last_member_created")


def stream_merge(stream: DataFrame, store: TableStore, table: str, keys: list[str], checkpoint_dir: str,
                 update_columns: list[str] | None = None) -> DataFrame:
    """Apply each micro-batch of ``stream`` to a stored table as a merge on ``keys`` (required).

    Each batch is reduced to one row per key (its last row by the stream's order is not defined,
    so the batch must already hold one row per key) and merged; a replayed batch merges the same
    rows again and leaves the same table. Runs until the available input is processed.
    """
    if not keys:
        raise ValueError("a micro-batch merge needs a unique key")

    def apply(batch_df: DataFrame, batch_id: int) -> None:
        store.publish(table, merge(store.read(table), batch_df, keys, update_columns))

    (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
     .trigger(availableNow=True).start().awaitTermination())
    return store.read(table)
