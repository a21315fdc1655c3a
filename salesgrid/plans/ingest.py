"""Loading extract files into the raw tables, auditing deliveries, and exporting tables back
to the extract format.

A load parses each distinct delivered file once, maps fields under the NULL rule, keeps per id
the latest change, and upserts into the raw table, which is then published as a new version
(the previous one stays readable until the write has committed). Campaign-member files that
break the id or exactly-one-person rule are rejected whole and quarantined with the reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesgrid.functions.dates import ntz

from salesgrid.operators.incremental import evolve_schema, upsert
from salesgrid.operators.quality import compare_expected
from salesgrid.functions.text import bool_to_text
from salesgrid.schemas import OBJECT_TABLES, pascal_case, raw_column_names, raw_schema
from salesgrid.sources import extracts as ex
from salesgrid.session import new_run_dir, staged
from salesgrid.sources.parted import PartedTable, key_bucket
from salesgrid.sources.store import TableStore
from salesgrid.sources.tables import RawLayer

DEFAULT_LOAD_TIME = dt.datetime(2025, 7, 1, 2, 0, 0)


def _load_time(load_time: dt.datetime | None) -> F.Column:
    return ntz(load_time or DEFAULT_LOAD_TIME)


def as_table_rows(records: DataFrame, table: str, load_time: dt.datetime | None = None,
                  extra_columns: list[str] = ()) -> DataFrame:
    """Records shaped as raw table rows, stamped with ``loaded_at`` = ``load_time``."""
    cols = raw_column_names(table, with_loaded_at=False)
    return records.select(*cols, _load_time(load_time).alias("loaded_at"), *extra_columns)


def file_verdicts(records: DataFrame, files: DataFrame) -> DataFrame:
    """Per distinct campaign-member file: whether it is accepted and why not.

    A file is rejected when any record lacks an id or has both or neither of lead and contact.
    Files without records are accepted.
    """
    per_file = records.groupBy("file_name").agg(
        F.count_if(F.col("id").isNull()).alias("records_without_id"),
        F.count_if(ex.member_rule_violation(F.col("lead_id"), F.col("contact_id"))).alias("rule_violations"))
    j = files.select("file_name", "object_name", "extracted_at").join(per_file, "file_name", "left")
    missing = F.coalesce(F.col("records_without_id"), F.lit(0))
    broken = F.coalesce(F.col("rule_violations"), F.lit(0))
    reason = F.concat_ws("; ", F.when(missing > 0, F.lit("record without Id")),
                         F.when(broken > 0, F.lit("member with both or neither of lead and contact")))
    return j.select("file_name", "object_name", "extracted_at", (missing + broken == 0).alias("accepted"),
                    F.when(missing + broken > 0, reason).alias("reason"))


def member_records(extract_files: DataFrame) -> DataFrame:
    """All records of the distinct campaign-member files, typed as raw table columns."""
    files = ex.distinct_files(extract_files, "CampaignMember")
    return ex.map_records(ex.explode_records(files), raw_schema("campaign_members", with_loaded_at=False))


def accepted_member_records(extract_files: DataFrame, records: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(records of accepted campaign-member files, per-file verdicts); ``records`` may be the
    already parsed records of the files."""
    files = ex.distinct_files(extract_files, "CampaignMember")
    records = records if records is not None else member_records(extract_files)
    verdicts = file_verdicts(records, files)
    accepted = records.join(verdicts.where("accepted").select("file_name"), "file_name", "left_semi")
    return accepted, verdicts


def object_batch(extract_files: DataFrame, object_name: str, load_time: dt.datetime | None = None,
                 latest_only: bool = True, extra_fields: dict[str, str] | None = None) -> DataFrame:
    """The batch an object's extract files load: accepted records, optionally latest per id."""
    table = OBJECT_TABLES[object_name]
    if object_name == "CampaignMember":
        records, _ = accepted_member_records(extract_files)
    else:
        records = ex.object_records(extract_files, object_name, table, extra_fields)
    if latest_only:
        records = ex.latest_per_id(records)
    return as_table_rows(records, table, load_time, list(extra_fields or {}))


def ingest_object(raw: RawLayer, object_name: str, load_time: dt.datetime | None = None) -> DataFrame:
    """New state of an object's raw table after upserting its extract files (not yet written)."""
    table = OBJECT_TABLES[object_name]
    return upsert(raw.table(table), object_batch(raw.extract_files, object_name, load_time), "id")


def load_object(spark: SparkSession, data_dir: str, object_name: str, load_time: dt.datetime | None = None,
                store: TableStore | None = None) -> DataFrame:
    """Upsert an object's extract files into its raw table and publish the new table.

    The batch is parsed once and kept while its keys (for the anti join) and rows are read.
    """
    raw = RawLayer(spark, data_dir)
    table = OBJECT_TABLES[object_name]
    store = store or TableStore.for_source(spark, data_dir, "raw")
    with staged(object_batch(raw.extract_files, object_name, load_time)) as batch:
        return store.publish(table, upsert(raw.table(table), batch, "id"))


def stored_in_parts(rows: DataFrame, name: str, part: Column) -> PartedTable:
    """A copy of a delivered table that loads can write to, in a new folder."""
    spark = rows.sparkSession
    table = PartedTable(spark, f"{new_run_dir(spark, 'loads')}/{name}", part)
    table.write(rows)
    return table


def extract_file_audit(extract_files: DataFrame) -> DataFrame:
    """Per delivered file: deliveries, records, id problems, member-rule violations, acceptance.

    Each distinct file is parsed once; ``posexplode_outer`` keeps files without records, so file
    and record counts come from the same pass.
    """
    deliveries = extract_files.groupBy("file_name").agg(F.count(F.lit(1)).alias("deliveries"))
    parsed = ex.envelope(ex.distinct_files(extract_files))
    recs = parsed.select(
        "file_name", "object_name", "extracted_at",
        F.expr("variant_get(envelope, '$.totalSize', 'bigint')").alias("declared_total"),
        F.posexplode_outer(F.expr("variant_get(envelope, '$.records', 'array<variant>')")).alias("pos", "record"))
    rid = ex.field_text("record", "Id")
    violation = (F.col("object_name") == "CampaignMember") & ex.member_rule_violation(
        ex.field_text("record", "LeadId"), ex.field_text("record", "ContactId"))
    per_file = recs.groupBy("file_name", "object_name", "extracted_at", "declared_total").agg(
        F.count("pos").cast("bigint").alias("records"),
        F.count_if(F.col("pos").isNotNull() & rid.isNull()).cast("bigint").alias("null_id_records"),
        F.count_distinct(rid).cast("bigint").alias("distinct_ids"),
        F.count_if(F.col("pos").isNotNull() & violation).cast("bigint").alias("rule_violations"))
    j = per_file.join(deliveries, "file_name")
    return j.select("file_name", "object_name", "extracted_at", F.col("deliveries").cast("bigint").alias("deliveries"),
                    "records", "null_id_records", "distinct_ids",
                    (F.col("records") - F.col("null_id_records") - F.col("distinct_ids")).alias("repeated_id_records"),
                    "rule_violations", "declared_total",
                    ((F.col("null_id_records") == 0) & (F.col("rule_violations") == 0)).alias("accepted"))


def parse_extract_records(extract_files: DataFrame) -> DataFrame:
    recs = ex.explode_records(ex.distinct_files(extract_files))
    return recs.select("file_name", F.col("record_index").cast("int").alias("record_index"), "object_name",
                       ex.field_text("record", "Id").alias("record_id"),
                       ex.typed_field("record", "LastModifiedDate", "timestamp_ntz").alias("last_modified"),
                       "raw_data")


def typed_extract_fields(extract_files: DataFrame) -> DataFrame:
    recs = ex.explode_records(ex.distinct_files(extract_files, "Opportunity"))
    typed = recs.select(
        "file_name", F.col("record_index").cast("int").alias("record_index"),
        ex.field_text("record", "Id").alias("record_id"),
        ex.typed_field("record", "Amount", "decimal(15,2)").alias("amount"),
        ex.typed_field("record", "Probability", "int").alias("probability"),
        ex.typed_field("record", "CloseDate", "date").alias("close_date"),
        ex.typed_field("record", "IsWon", "boolean").alias("is_won"),
        ex.typed_field("record", "LastModifiedDate", "timestamp_ntz").alias("last_modified"))
    return (typed.where(F.col("record_id").isNotNull())
            .select("file_name", "record_index", "record_id", "amount", "probability", "close_date", "is_won",
                    bool_to_text(F.col("is_won")).alias("is_won_text"), "last_modified"))


def daily_extract_volume(extract_files: DataFrame) -> DataFrame:
    files = ex.envelope(ex.distinct_files(extract_files)).select(
        "object_name", F.to_date("extracted_at").alias("extract_date"),
        F.coalesce(F.array_size(F.expr("variant_get(envelope, '$.records', 'array<variant>')")), F.lit(0)).alias("n"))
    daily = files.groupBy("object_name", "extract_date").agg(
        F.count(F.lit(1)).alias("files"), F.sum("n").cast("bigint").alias("records"))
    prev = F.lag("records").over(Window.partitionBy("object_name").orderBy("extract_date"))
    return daily.select("object_name", "extract_date", "files", "records", prev.alias("prev_records"),
                        (F.col("records") - prev).alias("change"))


def account_extract_diff(accounts: DataFrame, extract_files: DataFrame) -> DataFrame:
    """Raw accounts against their latest extracted records on business columns, tagged by side."""
    cols = ["id", "name", "industry", "type", "owner_id"]
    expected = ex.latest_per_id(ex.object_records(extract_files, "Account", "accounts")).select(*cols)
    actual = accounts.join(expected.select("id"), "id", "left_semi").select(*cols)
    return compare_expected(actual, expected, cols)


def upsert_with_new_columns(rows: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert by id where the batch may have columns that the rows lack; the result has them at its end."""
    return upsert(*evolve_schema(rows, batch, "append_new_columns"), "id")


EXPORT_COLUMNS = raw_column_names("opportunities", with_loaded_at=False)


def export_as_extract(table: DataFrame, columns: list[str], shard_by: str = "created_date",
                      shard_format: str = "yyyy-MM", shard: Column | None = None) -> DataFrame:
    """One extract envelope per shard (the ``shard_by`` period, or 'unknown'), records keyed in
    PascalCase with NULLs written as JSON null. A shard's records are gathered into one body, so
    ``shard_format`` should be fine enough to keep shards a manageable size."""
    record = F.to_json(F.struct(*[F.col(c).alias(pascal_case(c)) for c in columns]),
                       {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"})
    if shard is None:
        shard = F.coalesce(F.date_format(shard_by, shard_format), F.lit("unknown"))
    grouped = table.select(shard.alias("shard"), record.alias("r")).groupBy("shard").agg(
        F.count(F.lit(1)).alias("total_size"), F.collect_list("r").alias("records"))
    body = F.concat(F.lit('{"totalSize":'), F.col("total_size").cast("string"), F.lit(',"done":true,"records":['),
                    F.array_join("records", ","), F.lit("]}"))
    return grouped.select("shard", F.col("total_size").cast("bigint").alias("total_size"), body.alias("body"))


def write_envelopes(envelopes: DataFrame, folder: str) -> None:
    """Write each shard's body as its own JSON file under ``folder/shard=<shard>/``."""
    body = F.parse_json("body")
    (envelopes.select("shard", F.variant_get(body, "$.totalSize", "bigint").alias("totalSize"), F.lit(True).alias("done"),
                      F.variant_get(body, "$.records", "variant").alias("records"))
     .repartition("shard").write.mode("errorifexists").partitionBy("shard").json(folder))


# ------------------------------------------------------------------ jobs: (spark, data_dir) -> DataFrame


def ingest_opportunity_extracts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_object(spark, data_dir, "Opportunity")


def ingest_account_extracts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_object(spark, data_dir, "Account")


def ingest_campaign_member_extracts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected member files with their reason, then upsert the accepted records.

    The files are parsed once; the parsed records are kept for the verdicts and the load.
    """
    raw = RawLayer(spark, data_dir)
    store = TableStore.for_source(spark, data_dir, "raw")
    with staged(member_records(raw.extract_files)) as parsed:
        accepted, verdicts = accepted_member_records(raw.extract_files, parsed)
        store.publish("quarantine/campaign_member_files", verdicts.where(~F.col("accepted")))
        batch = as_table_rows(ex.latest_per_id(accepted), "campaign_members")
        return store.publish("campaign_members", upsert(raw.campaign_members, batch, "id"))


def load_raw_layer(spark: SparkSession, data_dir: str, load_time: dt.datetime | None = None,
                   store: TableStore | None = None, skip_loaded: bool = False) -> DataFrame:
    """Load every extract object into its raw table, each table written and committed on its own.

    Returns per object: files, rejected files, records loaded, ids upserted and table rows. An
    object's parsed records are kept for the two passes that read them (counts and the load).
    With ``skip_loaded`` an object whose table is already committed in ``store`` is not loaded
    again (a resumed run).
    """
    raw = RawLayer(spark, data_dir)
    store = store or TableStore.for_source(spark, data_dir, "raw")
    rows = []
    for object_name, table in OBJECT_TABLES.items():
        if skip_loaded and store.exists(table):
            continue
        if object_name == "CampaignMember":
            records, verdicts = accepted_member_records(raw.extract_files)
            verdicts = verdicts.persist()
            rejected_files = store.publish("quarantine/campaign_member_files", verdicts.where(~F.col("accepted")))
            n_files, rejected = verdicts.count(), rejected_files.count()
            verdicts.unpersist()
        else:
            records = ex.object_records(raw.extract_files, object_name, table)
            n_files, rejected = ex.distinct_files(raw.extract_files, object_name).count(), 0
        records = records.where(F.col("id").isNotNull()).persist()
        stats = records.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("ids")).first()
        if n_files:
            batch = as_table_rows(ex.latest_per_id(records), table, load_time)
            written = store.publish(table, upsert(raw.table(table), batch, "id"))
        else:
            written = raw.table(table)
        rows.append((object_name, n_files, rejected, stats["n"], stats["ids"], written.count()))
        records.unpersist()
    return spark.createDataFrame(rows, "object_name string, files bigint, files_rejected bigint, "
                                       "records_loaded bigint, ids_upserted bigint, table_rows bigint")


def load_raw_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_raw_layer(spark, data_dir)


def extract_file_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_file_audit(RawLayer(spark, data_dir).extract_files)


def parse_extract_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_extract_records(RawLayer(spark, data_dir).extract_files)


def typed_extract_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_extract_fields(RawLayer(spark, data_dir).extract_files)


def daily_extract_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_extract_volume(RawLayer(spark, data_dir).extract_files)


def account_extract_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    return account_extract_diff(raw.accounts, raw.extract_files)


def evolve_account_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accounts' extracts with their new field, which the stored table takes up as a column."""
    raw = RawLayer(spark, data_dir)
    table = stored_in_parts(raw.accounts, "accounts", key_bucket("id"))
    with staged(object_batch(raw.extract_files, "Account", extra_fields={"region__c": "string"})) as batch:
        return table.load(batch, upsert_with_new_columns, ["id"])


def export_opportunities_as_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes per created month; each is also written as one JSON file to the export folder."""
    envelopes = export_as_extract(RawLayer(spark, data_dir).opportunities, EXPORT_COLUMNS)
    store = TableStore.for_source(spark, data_dir, "exports")
    published = store.publish("opportunities_envelopes", envelopes)
    version = store.current_path("opportunities_envelopes").rsplit("/", 1)[1]
    write_envelopes(published, f"{store.root}/json/opportunities/{version}")
    return published
