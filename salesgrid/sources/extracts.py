"""Reading CRM extract envelopes: ``{"totalSize": n, "done": bool, "records": [...]}``.

Envelopes arrive as rows of an extract table (file_name, object_name, extracted_at, page, body).
A file delivered twice counts once. Bodies are parsed with ``parse_json`` into VARIANT values,
which keep JSON numbers exact (an amount never passes through floating point), and every
record becomes one row: its position in the list, its untouched JSON text and its fields.

Field values follow one NULL rule: an absent field, JSON null, ``""`` and exactly ``"null"`` are
NULL; any other text is kept unchanged. Typed columns are then cast strictly (ANSI), so a value
that does not convert fails the job instead of turning into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesgrid.schemas import pascal_case, raw_schema

NULL_TEXTS = ("", "null")


def distinct_files(extract_files: DataFrame, object_name: str | None = None) -> DataFrame:
    """One row per ``file_name`` (re-deliveries are copies), optionally for one object."""
    files = extract_files if object_name is None else extract_files.where(F.col("object_name") == object_name)
    return files.dropDuplicates(["file_name"])


def envelope(files: DataFrame) -> DataFrame:
    """Adds ``envelope`` (the parsed body as VARIANT)."""
    return files.withColumn("envelope", F.parse_json("body"))


def explode_records(files: DataFrame) -> DataFrame:
    """One row per element of ``records``: file columns plus ``record_index`` (0-based),
    ``record`` (VARIANT) and ``raw_data`` (the element's JSON text). No records gives no rows."""
    parsed = envelope(files)
    records = F.expr("variant_get(envelope, '$.records', 'array<variant>')")
    exploded = parsed.select("file_name", "object_name", "extracted_at",
                             F.posexplode(records).alias("record_index", "record"))
    return exploded.withColumn("raw_data", F.to_json("record"))


def field_text(record: Column | str, field: str) -> Column:
    """A field's text under the NULL rule (absent, null, "" and "null" are NULL)."""
    rec = F.col(record) if isinstance(record, str) else record
    text = F.variant_get(rec, f"$.{field}", "string")
    return F.when(~text.isin(*NULL_TEXTS), text)


def typed_field(record: Column | str, field: str, data_type: str) -> Column:
    """A field cast strictly to ``data_type`` after the NULL rule."""
    text = field_text(record, field)
    return text if data_type == "string" else text.cast(data_type)


def map_records(records: DataFrame, schema: StructType, extra_fields: dict[str, str] | None = None) -> DataFrame:
    """Typed columns named after ``schema`` from PascalCase record fields; unknown fields are ignored
    unless listed in ``extra_fields`` (column -> type). Keeps file columns, record_index, raw_data."""
    cols = [typed_field("record", pascal_case(f.name), f.dataType.simpleString()).alias(f.name)
            for f in schema.fields]
    cols += [typed_field("record", pascal_case(c), t).alias(c) for c, t in (extra_fields or {}).items()]
    return records.select("file_name", "object_name", "extracted_at", "record_index", "raw_data", *cols)


def object_records(extract_files: DataFrame, object_name: str, table: str,
                   extra_fields: dict[str, str] | None = None) -> DataFrame:
    """All records of one object's distinct files, typed as the raw table's columns."""
    return map_records(explode_records(distinct_files(extract_files, object_name)),
                       raw_schema(table, with_loaded_at=False), extra_fields)


def latest_per_id(records: DataFrame, id_col: str = "id", changed_col: str = "last_modified_date") -> DataFrame:
    """Per id the record with the greatest change time (NULL lowest); ties go to the later
    ``extracted_at``, then the greater ``file_name``, then the later position in the file.

    ``max_by`` over a struct is aggregated partially map-side, so an id changing many times
    costs one row per task before the shuffle.
    """
    payload = records.columns
    order = F.struct(F.col(changed_col), F.col("extracted_at"), F.col("file_name"), F.col("record_index"))
    best = (records.where(F.col(id_col).isNotNull())
            .groupBy(F.col(id_col).alias("_key"))
            .agg(F.max_by(F.struct(*payload), order).alias("_best")))
    return best.select("_best.*")


def member_rule_violation(lead: Column, contact: Column) -> Column:
    """True when a campaign member has both or neither of lead and contact."""
    return lead.isNull() == contact.isNull()


def read_envelope_folder(spark, folder: str) -> DataFrame:
    """Extract files delivered as JSON files under ``folder/<object>/<day>/<batch>-<page>.json``,
    read as extract rows (file_name, object_name, extracted_at, page, body): one row per file,
    the whole file as ``body``. ``extracted_at`` is the file's modification time (no zone) and the
    object name comes from the folder (``opportunity`` -> ``Opportunity``)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    path = F.col("path")
    obj = F.regexp_extract(path, r"/([^/]+)/[^/]+/[^/]+\.json$", 1)
    object_name = (F.when(obj == "campaignmember", F.lit("CampaignMember"))
                   .otherwise(F.replace(F.initcap(F.replace(obj, F.lit("_"), F.lit(" "))), F.lit(" "), F.lit(""))))
    page = F.regexp_extract(path, r"-(\d+)\.json$", 1)
    return (files.where(path.endswith(".json"))
            .select(F.regexp_extract(path, r"(extract/.*|[^/]+/[^/]+/[^/]+\.json)$", 1).alias("file_name"),
                    object_name.alias("object_name"),
                    F.col("modificationTime").cast("timestamp_ntz").alias("extracted_at"),
                    (F.when(page != "", page.cast("int") + 1)).alias("page"),
                    F.col("content").cast("string").alias("body")))


def read_object_records(spark, path: str, object_name: str) -> DataFrame:
    """The records of the JSON files at or below ``path``, all of one object, shaped like :func:`explode_records`
    output. Files are parsed as they are read, so a task holds a file's records but never its text."""
    files = (spark.read.schema("records array<variant>").option("multiLine", "true").option("mode", "FAILFAST")
             .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json").json(path))
    return files.select(F.col("_metadata.file_path").alias("file_name"), F.lit(object_name).alias("object_name"),
                        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("extracted_at"),
                        F.posexplode("records").alias("record_index", "record")).withColumn("raw_data", F.to_json("record"))


def read_json_lines_records(spark, folder: str, object_name: str) -> DataFrame:
    """Records delivered as JSON Lines (one record per line) under ``folder``, shaped like
    :func:`explode_records` output so they map and load the same way. Each file is split across
    tasks by Spark like any text file, so large deliveries scale with the cluster."""
    lines = spark.read.text(folder).where(F.length(F.trim("value")) > 0)
    return lines.select(
        F.input_file_name().alias("file_name"), F.lit(object_name).alias("object_name"),
        F.lit(None).cast("timestamp_ntz").alias("extracted_at"),
        F.monotonically_increasing_id().alias("record_index"),
        F.parse_json("value").alias("record")).withColumn("raw_data", F.to_json("record"))
