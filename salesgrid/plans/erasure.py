"""Privacy erasure: people whose leads were deleted in the source leave every table and delivered file that holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.session import new_run_dir
from salesgrid.sources.store import TableStore
from salesgrid.sources.tables import RawLayer


class NotErasedError(RuntimeError):
    """An erased person's id is still in a table."""


def _record_leads(files: DataFrame) -> DataFrame:
    """(file_name, place, lead_id) of every record in campaign-member files."""
    records = F.variant_get(F.parse_json("body"), "$.records", "array<variant>")
    return (files.where("object_name = 'CampaignMember'").select("file_name", F.posexplode(records).alias("place", "record"))
            .select("file_name", "place", F.variant_get("record", "$.LeadId", "string").alias("lead_id")))


def without_records(files: DataFrame, places: DataFrame) -> DataFrame:
    """Extract files without the records at the given places (file_name, places); everything else in them stays.

    Files that lose nothing keep their text. In the others each remaining record and field keeps its value."""
    fields = F.from_json("body", "map<string,variant>")
    kept = F.filter(F.variant_get(F.parse_json("body"), "$.records", "array<variant>"),
                    lambda record, place: ~F.array_contains("places", place))
    others = F.map_filter(fields, lambda name, value: name != "records")
    body = F.to_json(F.map_concat(others, F.create_map(F.lit("records"), F.to_variant_object(kept))))
    return files.join(places, "file_name", "left").withColumn("body", F.when(F.col("places").isNull(), F.col("body")).otherwise(body)).select(files.columns)


def erase_deleted_leads(raw: RawLayer, store: TableStore) -> DataFrame:
    """Write leads, campaign_members, tasks and extract_files without the people of deleted leads to the store, and
    return (table_name, record_id, action) for every row this affects.

    The people and the affected rows are stored first, and a table that is stored already isn't written again. So after a
    stop, a call with the same store finishes the erasure and returns the same rows. NotErasedError is raised if an id is left."""
    def once(name: str, rows: DataFrame) -> DataFrame:
        return store.read(name) if store.exists(name) else store.publish(name, rows)

    people = once("erased_people", raw.leads.where("is_deleted").select(F.col("id").alias("person")).distinct())

    def of_people(rows: DataFrame, column: str, how: str) -> DataFrame:
        return rows.join(people, F.col(column) == F.col("person"), how)

    places = once("erased_places", of_people(_record_leads(raw.extract_files), "lead_id", "left_semi")
                  .groupBy("file_name").agg(F.collect_set("place").alias("places")))

    def affected(table: str, rows: DataFrame, record_id: str, action: str) -> DataFrame:
        return rows.select(F.lit(table).alias("table_name"), F.col(record_id).alias("record_id"), F.lit(action).alias("action"))

    report = once("erasure_report", affected("leads", people, "person", "removed")
                  .union(affected("campaign_members", of_people(raw.campaign_members, "lead_id", "left_semi"), "id", "removed"))
                  .union(affected("tasks", of_people(raw.tasks, "who_id", "left_semi"), "id", "cleared"))
                  .union(affected("extract_files", places, "file_name", "cleared")).distinct())

    gone = F.col("person").isNotNull()
    cleared = {c: F.when(~gone, F.col(c)) for c in ("who_id", "subject", "description")}
    files = once("extract_files", without_records(raw.extract_files, places))
    tasks = once("tasks", of_people(raw.tasks, "who_id", "left").withColumns(cleared).drop("person"))
    members = once("campaign_members", of_people(raw.campaign_members, "lead_id", "left_anti"))
    leads = once("leads", of_people(raw.leads, "id", "left_anti"))

    left = (leads.select("id").union(members.select("lead_id")).union(tasks.select("who_id"))
            .union(_record_leads(files).select("lead_id")))
    if not of_people(left, "id", "left_semi").isEmpty():
        raise NotErasedError(f"ids of erased people are left in the tables under {store.root}")
    return report


# ------------------------------------------------------------------ jobs: (spark, data_dir) -> DataFrame


def erase_deleted_leads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned tables are written to a new folder, as the data folder itself is only read."""
    return erase_deleted_leads(RawLayer(spark, data_dir), TableStore(spark, new_run_dir(spark, "erasure")))
