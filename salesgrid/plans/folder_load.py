"""Loading a folder of delivered JSON files into the raw tables."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.functions.text import version_key
from salesgrid.plans.ingest import as_table_rows
from salesgrid.schemas import raw_column_names, raw_schema, table_named
from salesgrid.sources import extracts as ex
from salesgrid.sources.store import TableStore, list_children


def load_json_folder(spark: SparkSession, folder: str, store: TableStore, load_time: dt.datetime | None = None) -> list[str]:
    """Load every object found in the folder, as a file (``users.json``) or a folder of files, and return the tables' names.

    Each table is replaced and committed on its own; tables without files stay as they are. Records without an id are
    left out, and of several with one id the latest change counts. A name that means no raw table is an error."""
    found = {name: table_named(name) for name in list_children(spark, folder) if name[0] not in "._"}
    if unknown := [name for name, table in found.items() if table is None]:
        raise ValueError(f"no raw table for {unknown} in {folder}")
    for table in sorted(set(found.values())):
        delivered = functools.reduce(DataFrame.union, [
            ex.read_object_records(spark, f"{folder}/{name}", table) for name, t in found.items() if t == table])
        records = ex.map_records(delivered, raw_schema(table, with_loaded_at=False)).drop("raw_data")
        changed = "last_modified_date" if "last_modified_date" in records.columns else "extracted_at"
        store.publish(table, as_table_rows(ex.latest_per_id(records, changed_col=changed), table, load_time))
    return sorted(set(found.values()))


def content_hashes(store: TableStore, tables: list[str]) -> DataFrame:
    """(table_name, id, content_hash): a fingerprint of every loaded row, without the time of the load."""
    return functools.reduce(DataFrame.union, [store.read(t).select(
        F.lit(t).alias("table_name"), "id",
        version_key(*[F.col(c) for c in raw_column_names(t, with_loaded_at=False) if c != "id"]).alias("content_hash")) for t in tables])
