"""Reference SQL (DuckDB dialect) for the quality jobs, over the raw tables as views."""

from salesgrid.plans.star_sql import (CAMPAIGN_PERFORMANCE_SQL, CONTACTS_ENRICHED_SQL, DIM_ACCOUNTS_SQL,
                                      DIM_CAMPAIGNS_SQL, DIM_CONTACTS_SQL, DIM_PRODUCTS_SQL,
                                      FCT_CAMPAIGN_MEMBERS_SQL, FCT_OPPORTUNITIES_SQL,
                                      OPPORTUNITIES_ENHANCED_SQL)
from salesgrid.plans.quality_jobs import MART_NOT_NULL, MART_UNIQUE, MODEL_KEYS, RAW_NOT_NULL, RAW_RELATIONSHIPS
from salesgrid.schemas import RAW_TABLES, raw_column_names

CHECK_UNIQUE_CONTACT_EMAIL_SQL = """
SELECT email AS unique_field, COUNT(*)::BIGINT AS n_records FROM contacts
WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1
"""

CHECK_NOT_NULL_OPPORTUNITY_ACCOUNT_SQL = "SELECT * FROM opportunities WHERE account_id IS NULL"

CHECK_ACCEPTED_STAGE_NAMES_SQL = """
SELECT stage_name AS value_field, COUNT(*)::BIGINT AS n_records FROM opportunities
WHERE stage_name IS NOT NULL AND stage_name NOT IN ('Prospecting', 'Qualification', 'Needs Analysis',
  'Value Proposition', 'Negotiation', 'Closed Won', 'Closed Lost')
GROUP BY stage_name
"""

CHECK_CONTACT_ACCOUNT_RELATIONSHIP_SQL = """
SELECT c.account_id AS from_field FROM contacts c
WHERE c.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = c.account_id)
"""

CHECK_AGGREGATED_UNIQUE_ACCOUNTS_SQL = """
SELECT column_name, unique_field, COUNT(*)::BIGINT AS n_records FROM (
  SELECT 'id' AS column_name, CAST(id AS VARCHAR) AS unique_field FROM accounts
  UNION ALL SELECT 'name', CAST(name AS VARCHAR) FROM accounts
  UNION ALL SELECT 'billing_postal_code', CAST(billing_postal_code AS VARCHAR) FROM accounts) t
WHERE unique_field IS NOT NULL GROUP BY column_name, unique_field HAVING COUNT(*) > 1
"""

CHECK_AGGREGATED_NOT_NULL_OPPORTUNITIES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name FROM opportunities WHERE {c} IS NULL"
    for c in ["account_id", "amount", "close_date", "stage_name", "is_closed", "is_won"])

CHECK_RESPONSE_RATE_RANGE_SQL = f"""
SELECT campaign_id, campaign_name, response_rate FROM ({DIM_CAMPAIGNS_SQL}) d
WHERE response_rate < 0 OR response_rate > 100
"""

CHECK_OPPORTUNITY_ACCOUNTS_SQL = f"""
SELECT f.opportunity_id, f.account_id FROM ({FCT_OPPORTUNITIES_SQL}) f
WHERE f.account_id IS NULL OR f.account_id NOT IN (SELECT id FROM accounts)
"""

CHECK_AMOUNT_NON_NEGATIVE_SQL = f"SELECT opportunity_id, amount FROM ({FCT_OPPORTUNITIES_SQL}) f WHERE amount < 0"

CHECK_WON_AMOUNT_POSITIVE_SQL = f"""
SELECT opportunity_id, amount, is_won FROM ({FCT_OPPORTUNITIES_SQL}) f WHERE is_won AND (amount IS NULL OR amount <= 0)
"""

SOURCE_FRESHNESS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, MAX(loaded_at) AS max_loaded_at, TIMESTAMP '2025-07-01 02:00:00' AS snapshotted_at, "
    f"CAST(date_diff('second', MAX(loaded_at), TIMESTAMP '2025-07-01 02:00:00') AS BIGINT) AS age_seconds FROM {t}"
    for t in RAW_TABLES)

TABLE_PROFILE_MONITOR_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*)::BIGINT AS row_count, "
    f"(COUNT(*) - COUNT({c}))::BIGINT AS null_count, "
    f"CASE WHEN COUNT(*) > 0 THEN (COUNT(*) - COUNT({c}))::DOUBLE / COUNT(*) END AS null_rate, "
    f"COUNT(DISTINCT {c})::BIGINT AS distinct_count FROM {t}"
    for t in RAW_TABLES for c in raw_column_names(t))

CONTACT_ACCOUNT_TEST_VERDICT_SQL = """
WITH v AS (SELECT COUNT(*)::BIGINT AS failures FROM contacts c
           WHERE c.created_date >= TIMESTAMP '2024-01-01' AND c.account_id IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = c.account_id))
SELECT failures, failures > 0 AS should_warn, failures > 100 AS should_error FROM v
"""

CHECK_CASE_COLLIDING_IDS_SQL = """
SELECT lower(id) AS folded_id, COUNT(DISTINCT id)::BIGINT AS n_ids,
       list_sort(list(DISTINCT id)) AS ids
FROM accounts WHERE id IS NOT NULL GROUP BY lower(id) HAVING COUNT(DISTINCT id) > 1
"""

ENFORCE_FCT_OPPORTUNITIES_CONTRACT_SQL = FCT_OPPORTUNITIES_SQL

_MODEL_SQL = {
    "opportunities_enhanced": OPPORTUNITIES_ENHANCED_SQL,
    "contacts_enriched": CONTACTS_ENRICHED_SQL,
    "campaign_performance": CAMPAIGN_PERFORMANCE_SQL,
    "dim_accounts": DIM_ACCOUNTS_SQL,
    "dim_contacts": DIM_CONTACTS_SQL,
    "dim_products": DIM_PRODUCTS_SQL,
    "dim_date": "SELECT CAST(d AS DATE) AS date_day FROM range(DATE '2022-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)",
    "fct_opportunities": FCT_OPPORTUNITIES_SQL,
    "dim_campaigns": DIM_CAMPAIGNS_SQL,
    "fct_campaign_members": FCT_CAMPAIGN_MEMBERS_SQL,
}


def _unique(rel: str, col: str) -> str:
    return f"(SELECT COUNT(*) FROM (SELECT {col} FROM {rel} WHERE {col} IS NOT NULL GROUP BY {col} HAVING COUNT(*) > 1))"


def _not_null(rel: str, col: str) -> str:
    return f"(SELECT COUNT(*) FROM {rel} WHERE {col} IS NULL)"


def _quality_report_sql() -> str:
    rows = []
    for t in RAW_TABLES:
        rows += [(f"unique.{t}.id", _unique(t, "id")), (f"not_null.{t}.id", _not_null(t, "id"))]
    rows += [(f"not_null.{t}.{c}", _not_null(t, c)) for t, c in RAW_NOT_NULL]
    rows += [(f"relationships.{t}.{c}",
              f"(SELECT COUNT(*) FROM {t} x WHERE x.{c} IS NOT NULL AND NOT EXISTS "
              f"(SELECT 1 FROM {p} y WHERE y.{pc} = x.{c}))") for t, c, p, pc in RAW_RELATIONSHIPS]
    for m, c in MODEL_KEYS:
        rows += [(f"unique.{m}.{c}", _unique(m, c)), (f"not_null.{m}.{c}", _not_null(m, c))]
    rows += [(f"not_null.{m}.{c}", _not_null(m, c)) for m, c in MART_NOT_NULL]
    rows += [(f"unique.{m}.{c}", _unique(m, c)) for m, c in MART_UNIQUE]
    rows += [("check_response_rate_range", f"(SELECT COUNT(*) FROM ({CHECK_RESPONSE_RATE_RANGE_SQL}))"),
             ("check_opportunity_accounts", f"(SELECT COUNT(*) FROM ({CHECK_OPPORTUNITY_ACCOUNTS_SQL}))"),
             ("check_amount_non_negative", f"(SELECT COUNT(*) FROM ({CHECK_AMOUNT_NON_NEGATIVE_SQL}))"),
             ("check_won_amount_positive", f"(SELECT COUNT(*) FROM ({CHECK_WON_AMOUNT_POSITIVE_SQL}))")]
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in _MODEL_SQL.items())
    body = " UNION ALL ".join(f"SELECT '{n}' AS test_name, CAST({e} AS BIGINT) AS failures" for n, e in rows)
    return (f"WITH {ctes}, r AS ({body})\n"
            "SELECT test_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM r")


QUALITY_REPORT_SQL = _quality_report_sql()
