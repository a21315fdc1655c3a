"""Reference SQL (DuckDB dialect) for the revenue jobs, the price and holiday dimensions and extract freshness."""

from salesgrid.plans.history_sql import OPPORTUNITY_HISTORY_SQL

PRODUCT_PRICE_DIM_SQL = """
WITH e AS (SELECT product2_id, unit_price, pricebook_name, ROW_NUMBER() OVER (PARTITION BY product2_id, pricebook_name
             ORDER BY COALESCE(is_active, FALSE) DESC, loaded_at DESC, id DESC) AS rn
           FROM pricebook_entries JOIN pricebook_entry_books ON id = pricebook_entry_id)
SELECT md5(p.id) AS product_key, p.id AS product_id, p.name AS product_name, p.family AS product_family, p.product_code,
       p.is_active, s.unit_price AS standard_price, q.unit_price AS partner_price
FROM products p LEFT JOIN e s ON s.product2_id = p.id AND s.pricebook_name = 'Standard' AND s.rn = 1
LEFT JOIN e q ON q.product2_id = p.id AND q.pricebook_name = 'Partner' AND q.rn = 1
"""

HOLIDAY_CALENDAR_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date_day, year(d) AS year, quarter(d) AS quarter,
       month(d) AS month, CASE WHEN month(d) >= 2 THEN year(d) ELSE year(d) - 1 END AS fiscal_year,
       CASE WHEN month(d) IN (2, 3, 4) THEN 1 WHEN month(d) IN (5, 6, 7) THEN 2 WHEN month(d) IN (8, 9, 10) THEN 3
            ELSE 4 END AS fiscal_quarter,
       dayofweek(d) IN (0, 6) AS is_weekend,
       EXISTS (SELECT 1 FROM holidays h WHERE h.country = 'US' AND h.holiday_date = d) AS is_holiday
FROM (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS DATE) AS d)
"""

EXTRACT_FRESHNESS_SQL = """
WITH f AS (SELECT object_name, extracted_at, CAST(json_extract(body, '$.records') AS JSON[]) AS records FROM extract_files),
     t AS (SELECT object_name, json_extract_string(unnest(records), '$.LastModifiedDate') AS changed FROM f),
     c AS (SELECT object_name, MAX(CAST(changed AS TIMESTAMP)) AS m FROM t WHERE changed NOT IN ('', 'null') GROUP BY 1)
SELECT object_name, MAX(extracted_at) AS last_delivery_at, MAX(extracted_at) FILTER (len(records) > 0) AS max_loaded_at,
       ANY_VALUE(m) AS max_changed_at, TIMESTAMP '2025-07-01 02:00:00' AS snapshotted_at,
       date_sub('second', MAX(extracted_at) FILTER (len(records) > 0), TIMESTAMP '2025-07-01 02:00:00') AS age_seconds
FROM f LEFT JOIN c USING (object_name) GROUP BY object_name
"""

ACCOUNT_REVENUE_COHORTS_SQL = """
WITH w AS (SELECT account_id, amount, CAST(date_trunc('quarter', close_date) AS DATE) AS q FROM opportunities
           WHERE is_won AND account_id IS NOT NULL AND close_date IS NOT NULL),
     f AS (SELECT account_id, MIN(q) AS cohort_quarter FROM w GROUP BY 1),
     n AS (SELECT cohort_quarter, COUNT(*) AS cohort_accounts FROM f GROUP BY 1)
SELECT cohort_quarter, CAST(date_diff('quarter', cohort_quarter, q) AS INTEGER) AS quarters_since,
       ANY_VALUE(cohort_accounts) AS cohort_accounts, COUNT(DISTINCT account_id) AS active_accounts,
       CAST(round(CAST(100 * COUNT(DISTINCT account_id) AS DOUBLE) / ANY_VALUE(cohort_accounts), 2) AS DECIMAL(12,2))
         AS active_pct, COUNT(*) AS won_deals, SUM(amount) AS won_amount
FROM w JOIN f USING (account_id) JOIN n USING (cohort_quarter) GROUP BY 1, 2
"""

CAMPAIGN_REVENUE_ATTRIBUTION_SQL = """
WITH t AS (SELECT o.id, o.amount, m.campaign_id, COUNT(*) OVER (PARTITION BY o.id) AS n
           FROM opportunities o JOIN contacts c ON c.account_id = o.account_id JOIN campaign_members m ON m.contact_id = c.id
           WHERE o.is_won AND o.amount IS NOT NULL AND m.campaign_id IS NOT NULL
             AND CAST(m.created_date AS DATE) <= o.close_date)
SELECT campaign_id, ANY_VALUE(k.name) AS campaign_name, COUNT(*) AS touches,
       round(SUM(CAST(t.amount AS DOUBLE) / n), 2) AS attributed_revenue
FROM t LEFT JOIN campaigns k ON k.id = campaign_id GROUP BY campaign_id
"""

DEAL_STAGE_STAYS_SQL = f"""
WITH h AS ({OPPORTUNITY_HISTORY_SQL}),
     v AS (SELECT id, valid_from, stage_name, ROW_NUMBER() OVER w AS version, LAG(stage_name) OVER w AS before
           FROM h WHERE valid_from IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY valid_from)),
     s AS (SELECT id AS opportunity_id, valid_from AS entered_at, stage_name, LEAD(valid_from) OVER w AS left_at,
                  LEAD(stage_name) OVER w AS next_stage_name
           FROM v WHERE version = 1 OR stage_name IS DISTINCT FROM before
           WINDOW w AS (PARTITION BY id ORDER BY valid_from))
SELECT *, CAST(date_diff('day', CAST(entered_at AS DATE), COALESCE(CAST(left_at AS DATE), DATE '2025-07-01')) AS INTEGER)
         AS days_in_stage, left_at IS NULL AS is_current FROM s
"""

PIPELINE_SNAPSHOT_SQL = f"""
WITH h AS ({OPPORTUNITY_HISTORY_SQL}),
     d AS (SELECT CAST(unnest(generate_series(DATE '2025-06-01', DATE '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS date_day)
SELECT date_day, stage_name, h.owner_id AS owner_user_id, billing_country, billing_state, COUNT(*) AS open_deals,
       SUM(amount) AS open_amount, SUM(CAST(amount * probability AS DECIMAL(25,2)) * 0.01) AS expected_revenue
FROM d JOIN h ON valid_from < date_day + INTERVAL 1 DAY AND (valid_to IS NULL OR valid_to >= date_day + INTERVAL 1 DAY)
LEFT JOIN accounts a ON a.id = h.account_id WHERE NOT is_closed GROUP BY ALL
"""
