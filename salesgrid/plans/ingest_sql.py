"""Reference SQL (DuckDB dialect) for the extract loads, over the raw tables and extract_files."""

from salesgrid.schemas import pascal_case, raw_schema

LOAD_TIME = "TIMESTAMP '2025-07-01 02:00:00'"


def records_sql(object_name: str | None) -> str:
    where = f"WHERE object_name = '{object_name}'" if object_name else ""
    return f"""(SELECT f.file_name, f.object_name, f.extracted_at, CAST(je.key AS INTEGER) AS record_index,
        je.value AS rec
 FROM (SELECT DISTINCT ON (file_name) * FROM extract_files {where}) f,
      json_each(json_extract(f.body, '$.records')) je)"""


def field_sql(field: str) -> str:
    return f"NULLIF(NULLIF(json_extract_string(rec, '$.{field}'), ''), 'null')"


def _duck_type(spark_type: str) -> str:
    return {"string": "VARCHAR", "int": "INTEGER", "boolean": "BOOLEAN", "date": "DATE",
            "timestamp_ntz": "TIMESTAMP"}.get(spark_type, spark_type.upper())


def typed_records_sql(object_name: str, table: str, extra: dict[str, str] | None = None) -> str:
    cols = [(f.name, f.dataType.simpleString()) for f in raw_schema(table, with_loaded_at=False).fields]
    cols += list((extra or {}).items())
    select = ", ".join(f"CAST({field_sql(pascal_case(c))} AS {_duck_type(t)}) AS {c}" for c, t in cols)
    return (f"(SELECT file_name, object_name, extracted_at, record_index, {select} "
            f"FROM {records_sql(object_name)} r)")


def latest_sql(typed: str) -> str:
    return (f"(SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY "
            f"last_modified_date DESC NULLS LAST, extracted_at DESC, file_name DESC, record_index DESC) AS rn "
            f"FROM {typed} t WHERE id IS NOT NULL) WHERE rn = 1)")


def _cols(table: str) -> str:
    return ", ".join(f.name for f in raw_schema(table, with_loaded_at=False).fields)


def upsert_sql(table: str, batch: str) -> str:
    cols = _cols(table)
    return (f"SELECT {cols}, loaded_at FROM {table} WHERE id NOT IN (SELECT id FROM {batch} b) "
            f"UNION ALL SELECT {cols}, {LOAD_TIME} AS loaded_at FROM {batch} b")


_MEMBER_TYPED = typed_records_sql("CampaignMember", "campaign_members")
_MEMBER_ACCEPTED = f"""(SELECT * FROM {_MEMBER_TYPED} m WHERE file_name NOT IN (
  SELECT file_name FROM {_MEMBER_TYPED} x
  WHERE id IS NULL OR (lead_id IS NULL) = (contact_id IS NULL)))"""

INGEST_OPPORTUNITY_EXTRACTS_SQL = upsert_sql(
    "opportunities", latest_sql(typed_records_sql("Opportunity", "opportunities")))
INGEST_ACCOUNT_EXTRACTS_SQL = upsert_sql("accounts", latest_sql(typed_records_sql("Account", "accounts")))
INGEST_CAMPAIGN_MEMBER_EXTRACTS_SQL = upsert_sql("campaign_members", latest_sql(_MEMBER_ACCEPTED))

EXTRACT_FILE_AUDIT_SQL = f"""
WITH d AS (SELECT file_name, COUNT(*) AS deliveries FROM extract_files GROUP BY file_name),
f AS (SELECT DISTINCT ON (file_name) file_name, object_name, extracted_at,
             COALESCE(json_array_length(json_extract(body, '$.records')), 0) AS records,
             CAST(json_extract(body, '$.totalSize') AS BIGINT) AS declared_total FROM extract_files),
r AS (SELECT file_name, COUNT(*) FILTER (WHERE {field_sql('Id')} IS NULL) AS null_ids,
             COUNT(DISTINCT {field_sql('Id')}) AS distinct_ids,
             COUNT(*) FILTER (WHERE object_name = 'CampaignMember'
                              AND ({field_sql('LeadId')} IS NULL) = ({field_sql('ContactId')} IS NULL)) AS viol
      FROM {records_sql(None)} x GROUP BY file_name)
SELECT f.file_name, f.object_name, f.extracted_at, d.deliveries::BIGINT AS deliveries, f.records::BIGINT AS records,
       COALESCE(r.null_ids, 0)::BIGINT AS null_id_records, COALESCE(r.distinct_ids, 0)::BIGINT AS distinct_ids,
       (f.records - COALESCE(r.null_ids, 0) - COALESCE(r.distinct_ids, 0))::BIGINT AS repeated_id_records,
       COALESCE(r.viol, 0)::BIGINT AS rule_violations, f.declared_total,
       COALESCE(r.null_ids, 0) = 0 AND COALESCE(r.viol, 0) = 0 AS accepted
FROM f JOIN d USING (file_name) LEFT JOIN r USING (file_name)
"""

TYPED_EXTRACT_FIELDS_SQL = f"""
SELECT file_name, record_index, {field_sql('Id')} AS record_id,
       CAST({field_sql('Amount')} AS DECIMAL(15,2)) AS amount, CAST({field_sql('Probability')} AS INTEGER) AS probability,
       CAST({field_sql('CloseDate')} AS DATE) AS close_date, CAST({field_sql('IsWon')} AS BOOLEAN) AS is_won,
       CASE WHEN CAST({field_sql('IsWon')} AS BOOLEAN) THEN 'true'
            WHEN NOT CAST({field_sql('IsWon')} AS BOOLEAN) THEN 'false' END AS is_won_text,
       CAST({field_sql('LastModifiedDate')} AS TIMESTAMP) AS last_modified
FROM {records_sql('Opportunity')} r WHERE {field_sql('Id')} IS NOT NULL
"""

DAILY_EXTRACT_VOLUME_SQL = """
WITH f AS (SELECT DISTINCT ON (file_name) object_name, CAST(extracted_at AS DATE) AS extract_date,
                  COALESCE(json_array_length(json_extract(body, '$.records')), 0) AS n FROM extract_files),
g AS (SELECT object_name, extract_date, COUNT(*)::BIGINT AS files, SUM(n)::BIGINT AS records FROM f GROUP BY 1, 2)
SELECT object_name, extract_date, files, records,
       LAG(records) OVER (PARTITION BY object_name ORDER BY extract_date) AS prev_records,
       records - LAG(records) OVER (PARTITION BY object_name ORDER BY extract_date) AS change
FROM g
"""

_ACCOUNT_LATEST = latest_sql(typed_records_sql("Account", "accounts"))

ACCOUNT_EXTRACT_DIFF_SQL = f"""
WITH e AS (SELECT id, name, industry, type, owner_id FROM {_ACCOUNT_LATEST} x),
a AS (SELECT id, name, industry, type, owner_id FROM accounts WHERE id IN (SELECT id FROM e))
SELECT 'actual' AS actual_or_expected, * FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM e)
UNION ALL SELECT 'expected', * FROM (SELECT * FROM e EXCEPT ALL SELECT * FROM a)
"""

_EVOLVE_BATCH = latest_sql(typed_records_sql("Account", "accounts", {"region__c": "string"}))

EVOLVE_ACCOUNT_SCHEMA_SQL = (
    f"SELECT {_cols('accounts')}, loaded_at, CAST(NULL AS VARCHAR) AS region__c FROM accounts "
    f"WHERE id NOT IN (SELECT id FROM {_EVOLVE_BATCH} b) "
    f"UNION ALL SELECT {_cols('accounts')}, {LOAD_TIME} AS loaded_at, region__c FROM {_EVOLVE_BATCH} b")

_OPP_ALL = typed_records_sql("Opportunity", "opportunities")
_OPP_COLS = _cols("opportunities")

APPEND_OPPORTUNITY_EXTRACTS_SQL = (
    f"SELECT {_OPP_COLS}, loaded_at FROM opportunities "
    f"UNION ALL SELECT {_OPP_COLS}, {LOAD_TIME} AS loaded_at FROM {_OPP_ALL} b")

DELETE_INSERT_OPPORTUNITY_EXTRACTS_SQL = (
    f"SELECT {_OPP_COLS}, loaded_at FROM opportunities o "
    f"WHERE NOT (o.id IN (SELECT id FROM {_OPP_ALL} b WHERE id IS NOT NULL) "
    f"AND COALESCE(o.created_date >= TIMESTAMP '2024-01-01', FALSE)) "
    f"UNION ALL SELECT {_OPP_COLS}, {LOAD_TIME} AS loaded_at FROM {_OPP_ALL} b")

_OPP_LATEST = latest_sql(_OPP_ALL)
_UPDATED = ["stage_name", "amount", "probability", "close_date", "is_closed", "is_won", "last_modified_date"]

MERGE_OPPORTUNITY_EXTRACTS_SQL = (
    "SELECT " + ", ".join(
        (f"CASE WHEN b.id IS NOT NULL THEN b.{c} ELSE o.{c} END AS {c}" if c in _UPDATED
         else f"CASE WHEN o.id IS NOT NULL THEN o.{c} ELSE b.{c} END AS {c}")
        for c in _OPP_COLS.split(", "))
    + f", CASE WHEN b.id IS NOT NULL THEN {LOAD_TIME} ELSE o.loaded_at END AS loaded_at "
    f"FROM opportunities o FULL OUTER JOIN {_OPP_LATEST} b ON o.id = b.id")

_MEMBER_COLS = _cols("campaign_members")

INSERT_OVERWRITE_RECENT_MEMBERS_SQL = (
    f"SELECT {_MEMBER_COLS}, loaded_at FROM campaign_members "
    f"WHERE NOT COALESCE(last_modified_date >= TIMESTAMP '2025-05-01 00:00:00', FALSE) "
    f"UNION ALL SELECT {_MEMBER_COLS}, {LOAD_TIME} AS loaded_at FROM {latest_sql(_MEMBER_ACCEPTED)} b")
