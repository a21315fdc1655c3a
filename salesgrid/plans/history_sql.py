"""Reference SQL (DuckDB dialect) for the history jobs, written in closed form: a version starts
wherever a run's source row passes the strategy's change test against the previous runs, and
ends where the next version of the key starts."""

from salesgrid.plans.ingest_sql import typed_records_sql
from salesgrid.schemas import raw_column_names

_OPP_COLS = ", ".join(raw_column_names("opportunities", with_loaded_at=False))


def _ts_text(col: str) -> str:
    return (f"(strftime({col}, '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond({col}) % 1000000 = 0 THEN '' "
            f"ELSE rtrim(strftime({col}, '.%f'), '0') END)")


def _daily(object_name: str, table: str) -> str:
    typed = typed_records_sql(object_name, table)
    return (f"(SELECT * EXCLUDE (rn) FROM (SELECT *, CAST(extracted_at AS DATE) AS run_date, ROW_NUMBER() OVER "
            f"(PARTITION BY id, CAST(extracted_at AS DATE) ORDER BY last_modified_date DESC NULLS LAST, "
            f"extracted_at DESC, file_name DESC, record_index DESC) AS rn FROM {typed} t WHERE id IS NOT NULL) "
            f"WHERE rn = 1)")


OPPORTUNITY_HISTORY_SQL = f"""
WITH cand AS (
  SELECT 0 AS run, {_OPP_COLS} FROM opportunities
  UNION ALL SELECT CAST(date_diff('day', DATE '2025-05-31', run_date) AS INTEGER), {_OPP_COLS}
  FROM {_daily('Opportunity', 'opportunities')} d WHERE run_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'),
w AS (SELECT *, MAX(last_modified_date) OVER (PARTITION BY id ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS prev_max,
             ROW_NUMBER() OVER (PARTITION BY id ORDER BY run) AS rn,
             FIRST_VALUE(last_modified_date) OVER (PARTITION BY id ORDER BY run) AS first_ts FROM cand),
acc AS (SELECT * FROM w WHERE rn = 1 OR (first_ts IS NOT NULL AND last_modified_date > prev_max))
SELECT {_OPP_COLS}, md5(id || '|' || COALESCE({_ts_text('last_modified_date')}, '')) AS scd_id,
       last_modified_date AS updated_at, last_modified_date AS valid_from,
       LEAD(last_modified_date) OVER (PARTITION BY id ORDER BY run) AS valid_to
FROM acc
"""

ACCOUNT_HISTORY_SQL = f"""
WITH cand AS (
  SELECT TIMESTAMP '2025-05-31 03:00:00' AS now, id, name, industry, type, owner_id FROM accounts
  UNION ALL SELECT CAST(run_date AS TIMESTAMP) + INTERVAL 3 HOUR, id, name, industry, type, owner_id
  FROM {_daily('Account', 'accounts')} d WHERE run_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'),
w AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY now) AS rn,
             LAG(struct_pack(name, industry, type, owner_id)) OVER (PARTITION BY id ORDER BY now) AS prev FROM cand),
acc AS (SELECT * FROM w WHERE rn = 1 OR struct_pack(name, industry, type, owner_id) IS DISTINCT FROM prev)
SELECT id, name, industry, type, owner_id, md5(id || '|' || {_ts_text('now')}) AS scd_id, now AS updated_at,
       now AS valid_from, LEAD(now) OVER (PARTITION BY id ORDER BY now) AS valid_to
FROM acc
"""

SNAPSHOT_OPPORTUNITIES_TIMESTAMP_SQL = OPPORTUNITY_HISTORY_SQL
SNAPSHOT_ACCOUNTS_CHECK_SQL = ACCOUNT_HISTORY_SQL

DAILY_DEAL_STATE_SQL = f"""
WITH h AS ({OPPORTUNITY_HISTORY_SQL}),
days AS (SELECT CAST(d AS DATE) AS date_day FROM range(DATE '2025-06-01', DATE '2025-07-01', INTERVAL 1 DAY) t(d))
SELECT days.date_day, h.id AS opportunity_id, h.stage_name, h.amount, h.is_closed, h.is_won, h.scd_id
FROM days JOIN h ON h.valid_from < CAST(days.date_day + 1 AS TIMESTAMP)
 AND (h.valid_to IS NULL OR h.valid_to >= CAST(days.date_day + 1 AS TIMESTAMP))
"""

WEEKLY_OPEN_VALUE_TREND_SQL = f"""
WITH s AS ({DAILY_DEAL_STATE_SQL}),
w AS (SELECT CAST(x AS DATE) AS week_end FROM (VALUES (DATE '2025-06-07'), (DATE '2025-06-14'), (DATE '2025-06-21'),
      (DATE '2025-06-28')) v(x)),
g AS (SELECT w.week_end, COUNT(s.opportunity_id)::BIGINT AS open_deals, SUM(s.amount)::DECIMAL(25,2) AS open_value
      FROM w LEFT JOIN s ON s.date_day = w.week_end AND NOT s.is_closed GROUP BY w.week_end),
l AS (SELECT *, LAG(open_value) OVER (ORDER BY week_end) AS prev_open_value FROM g)
SELECT week_end, open_deals, open_value, prev_open_value, (open_value - prev_open_value)::DECIMAL(26,2) AS change,
       CASE WHEN prev_open_value IS NULL OR prev_open_value = 0 THEN NULL
            ELSE (CASE WHEN (open_value - prev_open_value < 0) <> (prev_open_value < 0) THEN -1 ELSE 1 END
                  * ((200 * ABS(CAST(ROUND((open_value - prev_open_value) * 10000) AS HUGEINT))
                      + ABS(CAST(ROUND(prev_open_value * 100) AS HUGEINT)))
                     // (2 * ABS(CAST(ROUND(prev_open_value * 100) AS HUGEINT))))) / 100 END::DECIMAL(12,2) AS change_pct
FROM l ORDER BY week_end
"""

ACCOUNT_VERSION_AT_CLOSE_SQL = f"""
WITH h AS ({ACCOUNT_HISTORY_SQL}),
m AS (SELECT o.id AS oid, h.* FROM opportunities o JOIN h ON h.id = o.account_id
      AND h.valid_from <= CAST(o.close_date AS TIMESTAMP)
      AND (h.valid_to IS NULL OR CAST(o.close_date AS TIMESTAMP) < h.valid_to)),
e AS (SELECT * FROM (SELECT h.*, ROW_NUMBER() OVER (PARTITION BY id ORDER BY valid_from) AS rn FROM h) WHERE rn = 1)
SELECT o.id AS opportunity_id, o.close_date, o.account_id,
       CASE WHEN m.oid IS NULL AND CAST(o.close_date AS TIMESTAMP) < e.valid_from THEN e.name ELSE m.name END
         AS account_name_at_close,
       CASE WHEN m.oid IS NULL AND CAST(o.close_date AS TIMESTAMP) < e.valid_from THEN e.industry ELSE m.industry END
         AS industry_at_close,
       CASE WHEN m.oid IS NULL AND CAST(o.close_date AS TIMESTAMP) < e.valid_from THEN e.type ELSE m.type END
         AS account_type_at_close,
       CASE WHEN m.oid IS NULL AND CAST(o.close_date AS TIMESTAMP) < e.valid_from THEN e.owner_id ELSE m.owner_id END
         AS owner_id_at_close,
       CASE WHEN m.oid IS NULL AND CAST(o.close_date AS TIMESTAMP) < e.valid_from THEN e.scd_id ELSE m.scd_id END
         AS account_scd_id
FROM opportunities o LEFT JOIN m ON m.oid = o.id LEFT JOIN e ON e.id = o.account_id
"""

LEAD_HISTORY_INVALIDATE_DELETES_SQL = f"""
SELECT id, status, is_converted, owner_id, last_modified_date,
       md5(id || '|' || COALESCE({_ts_text('last_modified_date')}, '')) AS scd_id,
       last_modified_date AS updated_at, last_modified_date AS valid_from,
       CASE WHEN is_deleted THEN TIMESTAMP '2025-07-01 03:00:00' END AS valid_to
FROM leads
"""

LEAD_HISTORY_TOMBSTONES_SQL = """
SELECT id, status, is_converted, owner_id, md5(id || '|2025-06-01 03:00:00') AS scd_id,
       TIMESTAMP '2025-06-01 03:00:00' AS updated_at, TIMESTAMP '2025-06-01 03:00:00' AS valid_from,
       CASE WHEN is_deleted THEN TIMESTAMP '2025-07-01 03:00:00' END AS valid_to, 'False' AS is_deleted
FROM leads
UNION ALL
SELECT id, status, is_converted, owner_id, md5(id || '|2025-07-01 03:00:00'), TIMESTAMP '2025-07-01 03:00:00',
       TIMESTAMP '2025-07-01 03:00:00', TIMESTAMP '2025-08-01 03:00:00', 'True'
FROM leads WHERE is_deleted
UNION ALL
SELECT id, status, is_converted, owner_id, md5(id || '|2025-08-01 03:00:00'), TIMESTAMP '2025-08-01 03:00:00',
       TIMESTAMP '2025-08-01 03:00:00', NULL, 'False'
FROM leads WHERE is_deleted
"""
