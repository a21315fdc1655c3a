"""Extract parsing and loading on made-up envelopes: NULL rules, exact amounts, record JSON,
whole-file rejection, latest-change selection and the export round trip."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from salesgrid.plans.ingest import (EXPORT_COLUMNS, accepted_member_records, export_as_extract,
                                    extract_file_audit, parse_extract_records)
from salesgrid.sources import extracts as ex

FILES = "file_name string, object_name string, extracted_at timestamp_ntz, page int, body string"
AT = dt.datetime(2025, 6, 2, 2, 0)


def envelope(records, **extra):
    return json.dumps({"totalSize": len(records), "done": True, "records": records, **extra})


def opp(i, **fields):
    # Made-up opportunity record for the test.
    base = {"attributes": {"type": "Opportunity"}, "Id": f"006TEST{i:011d}", "Name": f"Deal {i}",
            "Amount": 1000.5, "IsWon": False, "LastModifiedDate": "2025-06-01T10:00:00"}
    base.update(fields)
    return base


def test_null_rule_and_exact_amounts(spark):
    body = envelope([opp(1, Amount=12345678901.25, StageName="", Type="null", LeadSource="NULL"),
                     opp(2, Amount="null", StageName=None), opp(3, Probability=40, Region__c="EU")])
    files = spark.createDataFrame([("f1", "Opportunity", AT, 1, body)], FILES)
    recs = ex.object_records(files, "Opportunity", "opportunities")
    got = {r["id"]: r for r in recs.collect()}
    r1 = got["006TEST00000000001"]
    assert r1["amount"] == Decimal("12345678901.25")
    assert r1["stage_name"] is None and r1["type"] is None and r1["lead_source"] == "NULL"
    assert got["006TEST00000000002"]["amount"] is None and got["006TEST00000000002"]["stage_name"] is None
    assert got["006TEST00000000003"]["probability"] == 40 and got["006TEST00000000003"]["close_date"] is None


def test_empty_and_missing_record_lists_give_no_rows(spark):
    files = spark.createDataFrame([("f1", "Opportunity", AT, 1, envelope([])),
                                   ("f2", "Opportunity", AT, 1, json.dumps({"totalSize": 0, "done": True}))], FILES)
    assert ex.explode_records(files).count() == 0
    audit = {r["file_name"]: r for r in extract_file_audit(files).collect()}
    assert audit["f2"]["records"] == 0 and audit["f2"]["declared_total"] == 0 and audit["f2"]["accepted"]


def test_raw_data_parses_back_to_the_record(spark):
    records = [opp(1, Region__c="EU", Nested={"k": [1, 2.5]}), opp(2)]
    files = spark.createDataFrame([("f1", "Opportunity", AT, 1, envelope(records)),
                                   ("f1", "Opportunity", AT, 1, envelope(records))], FILES)
    out = sorted(parse_extract_records(files).collect(), key=lambda r: r["record_index"])
    assert len(out) == 2
    for r, original in zip(out, records):
        assert json.loads(r["raw_data"]) == original
    assert out[0]["last_modified"] == dt.datetime(2025, 6, 1, 10)


def test_strict_cast_fails_instead_of_nulling(spark):
    files = spark.createDataFrame([("f1", "Opportunity", AT, 1, envelope([opp(1, Probability="forty")]))], FILES)
    with pytest.raises(Exception):
        ex.object_records(files, "Opportunity", "opportunities").collect()


def member(i, lead=None, contact=None, rid=True):
    # Made-up campaign member record for the test.
    rec = {"CampaignId": "701TEST000000000001", "LeadId": lead, "ContactId": contact, "Status": "Sent",
           "HasResponded": False, "LastModifiedDate": "2025-06-01T00:00:00"}
    if rid:
        rec["Id"] = f"00vTEST{i:011d}"
    return rec


def test_member_files_breaking_the_rule_are_rejected_whole(spark):
    good = envelope([member(1, contact="003A"), member(2, lead="00QB")])
    both = envelope([member(3, contact="003C"), member(4, lead="00QD", contact="003D")])
    neither = envelope([member(5, lead="", contact="null")])
    no_id = envelope([member(6, contact="003E", rid=False)])
    files = spark.createDataFrame([(n, "CampaignMember", AT, 1, b) for n, b in
                                   [("good", good), ("both", both), ("neither", neither), ("no_id", no_id)]], FILES)
    accepted, verdicts = accepted_member_records(files)
    assert sorted(r["id"] for r in accepted.collect()) == ["00vTEST00000000001", "00vTEST00000000002"]
    reasons = {r["file_name"]: (r["accepted"], r["reason"]) for r in verdicts.collect()}
    assert reasons["good"] == (True, None)
    assert not reasons["both"][0] and not reasons["neither"][0] and "Id" in reasons["no_id"][1]


def test_latest_change_wins_with_tie_breaks(spark):
    a = envelope([opp(1, Name="older", LastModifiedDate="2025-06-01T00:00:00")])
    b = envelope([opp(1, Name="newer", LastModifiedDate="2025-06-03T00:00:00")])
    c = envelope([opp(1, Name="same-time-later-file", LastModifiedDate="2025-06-03T00:00:00")])
    files = spark.createDataFrame([("fa", "Opportunity", AT, 1, a), ("fb", "Opportunity", AT, 1, b),
                                   ("fc", "Opportunity", AT, 1, c)], FILES)
    latest = ex.latest_per_id(ex.object_records(files, "Opportunity", "opportunities")).collect()
    assert [r["name"] for r in latest] == ["same-time-later-file"]


def test_export_round_trip_is_exact(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/opportunities.parquet")
    envelopes = export_as_extract(table, EXPORT_COLUMNS).collect()
    assert sum(e["total_size"] for e in envelopes) == table.count()
    files = spark.createDataFrame([(f"export-{e['shard']}", "Opportunity", AT, 1, e["body"]) for e in envelopes],
                                  FILES)
    back = ex.object_records(files, "Opportunity", "opportunities").select(*EXPORT_COLUMNS)
    original = table.select(*EXPORT_COLUMNS)
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_envelope_folder_and_json_lines_sources(spark, sf0001):
    import os
    import tempfile

    from salesgrid.schemas import raw_schema

    files = spark.read.parquet(f"{sf0001}/extract_files.parquet").dropDuplicates(["file_name"])
    base = tempfile.mkdtemp(prefix="salesgrid-envelopes-")
    for r in files.where("object_name = 'Opportunity'").collect():
        target = os.path.join(base, r["file_name"])
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as fh:
            fh.write(r["body"])
    landed = ex.read_envelope_folder(spark, base)
    assert set(landed.select("object_name").distinct().toPandas()["object_name"]) == {"Opportunity"}
    cols = [f.name for f in raw_schema("opportunities", with_loaded_at=False).fields]
    from_folder = ex.object_records(landed, "Opportunity", "opportunities").select(*cols)
    from_table = ex.object_records(files, "Opportunity", "opportunities").select(*cols)
    assert from_folder.exceptAll(from_table).count() == 0 and from_table.exceptAll(from_folder).count() == 0

    lines_dir = tempfile.mkdtemp(prefix="salesgrid-jsonl-")
    raw_json = [r["raw_data"] for r in ex.explode_records(files.where("object_name = 'Opportunity'")).collect()]
    with open(os.path.join(lines_dir, "part.jsonl"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(raw_json) + "\n")
    from_lines = ex.map_records(ex.read_json_lines_records(spark, lines_dir, "Opportunity"),
                                raw_schema("opportunities", with_loaded_at=False)).select(*cols)
    assert from_lines.exceptAll(from_table).count() == 0 and from_table.exceptAll(from_lines).count() == 0
