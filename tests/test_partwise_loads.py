"""Loads that write only the parts they touch, and streams whose result doesn't depend on batches. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from salesgrid.operators import incremental as inc
from salesgrid.schemas import raw_column_names, table_named
from salesgrid.sources.parted import PartedTable, RepeatedKeyError, key_bucket, month_of
from salesgrid.sources.store import TableStore
from salesgrid.streaming.upserts import EXTRACT_FILE_SCHEMA, stream_extract_upserts


def files(path: str) -> dict[str, int]:
    return {str(p): p.stat().st_mtime_ns for p in Path(path).rglob("part-*.parquet")}


def test_a_merge_leaves_other_parts_alone(spark, tmp_path):
    table = PartedTable(spark, str(tmp_path / "t"), key_bucket("id", buckets=8))
    table.write(spark.range(200).select(F.col("id").cast("string").alias("id"), F.lit("old").alias("name")))
    before, folders = files(table.path), table.parts()
    batch = spark.createDataFrame([("5", "new", "north"), ("x1", "new", None)], "id string, name string, region string")
    result = table.load(batch, lambda rows, new: inc.upsert(*inc.evolve_schema(rows, new, "append_new_columns"), "id"), ["id"])
    assert {tuple(r) for r in result.where("name = 'new' or region is not null").collect()} == {("5", "new", "north"), ("x1", "new", None)}
    assert result.count() == 201 and result.columns == ["id", "name", "region"]
    changed = [p for p, folder in table.parts().items() if folder != folders.get(p)]
    assert 1 <= len(changed) <= 2 and files(table.path).items() >= before.items()


def test_repeated_keys_are_refused_before_anything_is_written(spark, tmp_path):
    table = PartedTable(spark, str(tmp_path / "t"), key_bucket("id"))
    table.write(spark.createDataFrame([("a", 1)], "id string, n int"))
    before = files(table.path)
    batch = spark.createDataFrame([("a", 2), ("a", 3)], "id string, n int")
    with pytest.raises(RepeatedKeyError):
        table.load(batch, lambda rows, new: inc.upsert(rows, new), ["id"])
    assert files(table.path) == before
    assert table.load(spark.createDataFrame([(None, 2), (None, 3)], "id string, n int"), inc.append, ["id"]).count() == 3


def test_a_month_that_loses_all_rows_is_empty(spark, tmp_path):
    rows = spark.createDataFrame([(1, dt.date(2025, 4, 3)), (2, dt.date(2025, 5, 3)), (3, None)], "id int, day date")
    table = PartedTable(spark, str(tmp_path / "t"), month_of("day"))
    table.write(rows)
    new = spark.createDataFrame([(4, dt.date(2025, 6, 1))], "id int, day date")
    recent = lambda t: t["day"] >= F.lit(dt.date(2025, 5, 1))
    assert sorted(r.id for r in table.load(new, lambda old, b: inc.insert_overwrite(old, b, recent), touched=recent).collect()) == [1, 3, 4]
    assert sorted(r.id for r in table.load(new.limit(0), lambda old, b: inc.insert_overwrite(old, b, recent), touched=recent).collect()) == [1, 3]


def test_a_repeated_append_replaces_its_own_rows(spark, tmp_path):
    table = PartedTable(spark, str(tmp_path / "t"), key_bucket("id"))
    table.write(spark.createDataFrame([("a", 1)], "id string, n int"))
    more = spark.createDataFrame([("a", 2), ("a", 2)], "id string, n int")
    assert table.append(more, "june").count() == 3
    assert table.append(more, "june").count() == 3
    assert table.append(more, "july").count() == 5


def test_an_unfinished_load_is_not_read(spark, tmp_path):
    table = PartedTable(spark, str(tmp_path / "t"), key_bucket("id", buckets=1))
    table.write(spark.createDataFrame([("a", 1)], "id string, n int"))
    (tmp_path / "t/load-99999999999999999999/part=key-00000").mkdir(parents=True)
    assert table.read().count() == 1


def test_names_of_files_and_folders_mean_tables():
    assert [table_named(n) for n in ("users.json", "CampaignMember", "opportunity_line_item", "pricebook_entries", "Opportunity", "other")] == [
        "users", "campaign_members", "opportunity_line_items", "pricebook_entries", "opportunities", None]


@pytest.mark.parametrize("per_batch", [1, 2, 9])
def test_streams_end_alike_whatever_the_batches(spark, tmp_path, per_batch):
    """Ties, undated records and a file that arrives again after newer ones."""
    def record(i, name, changed):
        return {"Id": i, "Name": name} | ({"LastModifiedDate": changed} if changed else {})

    deliveries = [("f1", 1, [record("a", "first", "2025-06-02T00:00:00"), record("u", "dated", "2025-06-01T00:00:00")]),
                  ("f2", 2, [record("a", "tie, later file", "2025-06-02T00:00:00"), record("u", "undated", None), record("n", "undated", None)]),
                  ("f3", 3, [record("a", "late", "2025-06-01T00:00:00"), record("t", "older than the row", "2020-01-01T00:00:00")]),
                  ("f1", 1, [record("a", "first", "2025-06-02T00:00:00"), record("u", "dated", "2025-06-01T00:00:00")]),
                  ("f4", 4, [record("n", "undated, later", None)])]
    for i, (name, day, records) in enumerate(deliveries):
        row = (name, "Opportunity", dt.datetime(2025, 6, day), 1, json.dumps({"records": records}))
        spark.createDataFrame([row], EXTRACT_FILE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"landing/d{i}"))
    base = spark.createDataFrame([("t", "newest", dt.datetime(2025, 5, 1)), ("n", "row without a date", None), ("q", "quiet", None)],
                                 "id string, name string, last_modified_date timestamp_ntz")
    from salesgrid.schemas import raw_schema
    base = base.select(*[(F.col(f.name) if f.name in base.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in raw_schema("opportunities").fields])
    store = TableStore(spark, str(tmp_path / "tables"))
    found = stream_extract_upserts(spark, f"{tmp_path}/landing/*", base, store, str(tmp_path / "checkpoint"), files_per_batch=per_batch)
    assert found.columns == raw_column_names("opportunities")
    assert {r.id: r.name for r in found.collect()} == {
        "a": "tie, later file", "u": "dated", "n": "undated, later", "t": "newest", "q": "quiet"}
