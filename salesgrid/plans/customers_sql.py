"""Reference SQL (DuckDB dialect) for deal features, recommendations, pipeline movement, erasure and the
deal history in two times."""

from salesgrid.plans.history_sql import OPPORTUNITY_HISTORY_SQL
from salesgrid.plans.ingest_sql import typed_records_sql

DEAL_FEATURES_AT_CREATION_SQL = """
WITH d AS (SELECT *, CAST(created_date AS DATE) AS day FROM opportunities WHERE created_date IS NOT NULL),
     e AS (SELECT id, account_id, owner_id, is_won, close_date FROM opportunities WHERE is_closed AND close_date IS NOT NULL),
     a AS (SELECT d.id, COUNT(*) FILTER (e.is_won) AS won, COUNT(*) FILTER (NOT e.is_won) AS lost
           FROM d JOIN e ON e.account_id = d.account_id AND e.close_date < d.day AND e.id <> d.id GROUP BY 1),
     o AS (SELECT d.id, COUNT(*) FILTER (e.is_won) AS won, COUNT(*) FILTER (NOT e.is_won) AS lost
           FROM d JOIN e ON e.owner_id = d.owner_id AND e.close_date < d.day AND e.id <> d.id GROUP BY 1),
     w AS (SELECT id AS what_id, account_id FROM opportunities WHERE account_id IS NOT NULL
           UNION SELECT account_id, account_id FROM opportunities WHERE account_id IS NOT NULL),
     t AS (SELECT d.id, COUNT(*) AS n FROM d JOIN w ON w.account_id = d.account_id JOIN tasks k ON k.what_id = w.what_id
           AND k.activity_date BETWEEN d.day - 90 AND d.day - 1 AND k.created_date < d.day GROUP BY 1),
     r AS (SELECT d.id, COUNT(*) AS n FROM d JOIN contacts c ON c.account_id = d.account_id JOIN campaign_members m
           ON m.contact_id = c.id AND m.has_responded AND m.created_date < d.day GROUP BY 1)
SELECT d.id AS opportunity_id, day AS feature_date, type AS opportunity_type, lead_source,
       COALESCE(a.won, 0) AS account_won_deals, COALESCE(a.lost, 0) AS account_lost_deals,
       COALESCE(o.won, 0) AS owner_won_deals, COALESCE(o.lost, 0) AS owner_lost_deals,
       COALESCE(t.n, 0) AS account_activities_90d, COALESCE(r.n, 0) AS account_responses, is_won
FROM d LEFT JOIN a USING (id) LEFT JOIN o USING (id) LEFT JOIN t USING (id) LEFT JOIN r USING (id)
"""

CROSS_SELL_RECOMMENDATIONS_SQL = """
WITH b AS (SELECT DISTINCT account_id, product2_id AS p FROM opportunity_line_items l JOIN opportunities o
             ON o.id = l.opportunity_id WHERE is_won AND account_id IS NOT NULL AND product2_id IS NOT NULL),
     n AS (SELECT p, COUNT(*) AS n FROM b GROUP BY 1),
     s AS (SELECT x.p, y.p AS q, COUNT(*) AS shared FROM b x JOIN b y ON x.account_id = y.account_id AND x.p <> y.p GROUP BY 1, 2),
     j AS (SELECT s.p, s.q, shared / CAST(n.n + m.n - shared AS DOUBLE) AS score FROM s JOIN n ON n.p = s.p JOIN n m ON m.p = s.q),
     c AS (SELECT account_id, q, score, b.p, ROW_NUMBER() OVER (PARTITION BY account_id, q ORDER BY score DESC, b.p) AS best
           FROM b JOIN j ON j.p = b.p WHERE q IN (SELECT id FROM products WHERE is_active)
             AND (account_id, q) NOT IN (SELECT account_id, p FROM b)),
     r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY score DESC, q) AS INTEGER) AS rank
           FROM c WHERE best = 1)
SELECT account_id, rank, q AS product_id, score, p AS because_product_id FROM r WHERE rank <= 5
"""

PIPELINE_MOVEMENT_BY_OWNER_SQL = f"""
WITH h AS ({OPPORTUNITY_HISTORY_SQL}),
     w AS (SELECT CAST(d AS DATE) AS week_end FROM range(DATE '2025-06-07', DATE '2025-06-29', INTERVAL 7 DAY) t(d)),
     s AS (SELECT w.week_end - 7 * back AS day, id, COALESCE(amount, 0) AS amount, owner_id, COALESCE(NOT is_closed, FALSE) AS open,
                  COALESCE(is_won, FALSE) AS won, week_end, back
           FROM w, (VALUES (0), (1)) b(back), h WHERE valid_from < CAST(w.week_end - 7 * back + 1 AS TIMESTAMP)
             AND (valid_to IS NULL OR valid_to >= CAST(w.week_end - 7 * back + 1 AS TIMESTAMP))),
     m AS (SELECT COALESCE(a.week_end, z.week_end) AS week_end, a.id IS NULL AS fresh, COALESCE(a.open, FALSE) AS was_open,
                  COALESCE(z.open, FALSE) AS is_open, a.owner_id AS old_owner, z.owner_id AS new_owner, a.amount AS old,
                  z.amount AS new, COALESCE(z.won, FALSE) AS won
           FROM (SELECT * FROM s WHERE back = 1) a FULL JOIN (SELECT * FROM s WHERE back = 0) z
             ON a.id = z.id AND a.week_end = z.week_end),
     p AS (SELECT week_end, old_owner AS owner_user_id, old AS opening, 0 AS new, 0 AS reopened, 0 AS t_in, 0 AS revalued,
                  CASE WHEN NOT is_open AND won THEN old ELSE 0 END AS won, CASE WHEN NOT is_open AND NOT won THEN old ELSE 0 END AS lost,
                  CASE WHEN is_open AND old_owner IS DISTINCT FROM new_owner THEN old ELSE 0 END AS t_out, 0 AS closing
           FROM m WHERE was_open
           UNION ALL
           SELECT week_end, new_owner, 0, CASE WHEN fresh THEN new ELSE 0 END, CASE WHEN NOT fresh AND NOT was_open THEN new ELSE 0 END,
                  CASE WHEN was_open AND old_owner IS DISTINCT FROM new_owner THEN new ELSE 0 END,
                  CASE WHEN was_open AND old_owner IS NOT DISTINCT FROM new_owner THEN new - old ELSE 0 END, 0, 0, 0, new
           FROM m WHERE is_open)
SELECT week_end, owner_user_id, SUM(opening)::DECIMAL(25,2) AS opening_amount, SUM(new)::DECIMAL(25,2) AS new_amount,
       SUM(reopened)::DECIMAL(25,2) AS reopened_amount, SUM(t_in)::DECIMAL(25,2) AS transferred_in,
       SUM(revalued)::DECIMAL(25,2) AS revalued_amount, SUM(won)::DECIMAL(25,2) AS won_amount,
       SUM(lost)::DECIMAL(25,2) AS lost_amount, SUM(t_out)::DECIMAL(25,2) AS transferred_out,
       SUM(closing)::DECIMAL(25,2) AS closing_amount
FROM p GROUP BY week_end, owner_user_id
"""

ERASE_DELETED_LEADS_SQL = """
WITH p AS (SELECT DISTINCT id FROM leads WHERE is_deleted),
     r AS (SELECT file_name, json_extract_string(unnest(CAST(json_extract(body, '$.records') AS JSON[])), '$.LeadId') AS lead_id
           FROM extract_files WHERE object_name = 'CampaignMember')
SELECT 'leads' AS table_name, id AS record_id, 'removed' AS action FROM p
UNION SELECT 'campaign_members', id, 'removed' FROM campaign_members WHERE lead_id IN (SELECT id FROM p)
UNION SELECT 'tasks', id, 'cleared' FROM tasks WHERE who_id IN (SELECT id FROM p)
UNION SELECT 'extract_files', file_name, 'cleared' FROM r WHERE lead_id IN (SELECT id FROM p)
"""

_VALUES = "account_id, stage_name, amount, probability, close_date, owner_id, is_closed, is_won"

BITEMPORAL_DEAL_HISTORY_SQL = f"""
WITH r AS (SELECT id, last_modified_date AS m, TIMESTAMP '2025-05-31 03:00:00' AS k, NULL AS file_name, 0 AS place, {_VALUES}
           FROM opportunities WHERE last_modified_date IS NOT NULL
           UNION ALL SELECT id, last_modified_date, extracted_at, file_name, record_index, {_VALUES}
           FROM (SELECT DISTINCT * FROM {typed_records_sql("Opportunity", "opportunities")} t)
           WHERE id IS NOT NULL AND last_modified_date IS NOT NULL),
     t AS (SELECT DISTINCT id, k AS seen FROM r),
     s AS (SELECT r.*, seen FROM t JOIN r ON r.id = t.id AND r.k <= seen
           QUALIFY ROW_NUMBER() OVER (PARTITION BY r.id, seen, m ORDER BY k DESC, file_name DESC NULLS LAST, place DESC) = 1),
     v AS (SELECT *, COALESCE(LEAD(m) OVER (PARTITION BY id, seen ORDER BY m), TIMESTAMP '9999-12-31 00:00:00') AS n FROM s),
     c AS (SELECT *, row(n, {_VALUES})::VARCHAR AS now, LAG(row(n, {_VALUES})::VARCHAR) OVER (PARTITION BY id, m ORDER BY seen) AS before
           FROM v)
SELECT id AS opportunity_id, m AS valid_from, n AS valid_to, seen AS known_from,
       COALESCE(LEAD(seen) OVER (PARTITION BY id, m ORDER BY seen), TIMESTAMP '9999-12-31 00:00:00') AS known_to,
       account_id, stage_name, amount, probability, close_date, owner_id AS owner_user_id, is_closed, is_won
FROM c WHERE now IS DISTINCT FROM before
"""
