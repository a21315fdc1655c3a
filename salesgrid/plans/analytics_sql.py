"""Reference SQL (DuckDB dialect) for the analytics and per-record jobs, over the raw tables."""

from salesgrid.plans.star_sql import pct_sql

OWNER_PERFORMANCE_SCORECARD_SQL = """
WITH d AS (SELECT owner_id, COUNT(*) FILTER (WHERE NOT is_closed) AS open_deals,
                  SUM(CASE WHEN NOT is_closed THEN amount END) AS open_amount,
                  COUNT(*) FILTER (WHERE is_won) AS won_deals, SUM(CASE WHEN is_won THEN amount END) AS won_amount
           FROM opportunities GROUP BY owner_id),
t AS (SELECT owner_id, COUNT(*) FILTER (WHERE status = 'Completed') AS completed_tasks,
             SUM(call_duration_in_seconds) AS call_seconds FROM tasks GROUP BY owner_id)
SELECT u.id AS user_id, u.name AS user_name, COALESCE(d.open_deals, 0)::BIGINT AS open_deals,
       COALESCE(d.open_amount, 0)::DECIMAL(25,2) AS open_amount, COALESCE(d.won_deals, 0)::BIGINT AS won_deals,
       COALESCE(d.won_amount, 0)::DECIMAL(25,2) AS won_amount, COALESCE(t.completed_tasks, 0)::BIGINT AS completed_tasks,
       COALESCE(t.call_seconds, 0)::BIGINT AS call_seconds
FROM users u LEFT JOIN d ON d.owner_id = u.id LEFT JOIN t ON t.owner_id = u.id
"""

_TASK_ACCOUNT = """(SELECT t.*, CASE WHEN o.id IS NOT NULL THEN o.account_id ELSE t.what_id END AS act_acc
   FROM tasks t LEFT JOIN opportunities o ON t.what_id = o.id)"""

ACCOUNT_HEALTH_SUMMARY_SQL = f"""
WITH c AS (SELECT account_id, COUNT(*) AS n FROM contacts GROUP BY account_id),
d AS (SELECT account_id, COUNT(*) FILTER (WHERE NOT is_closed) AS open_deals,
             SUM(CASE WHEN NOT is_closed THEN amount END) AS open_amount,
             SUM(CASE WHEN is_won THEN amount END) AS won_amount FROM opportunities GROUP BY account_id),
t AS (SELECT act_acc, COUNT(*) FILTER (WHERE activity_date BETWEEN DATE '2025-07-01' - 90 AND DATE '2025-07-01' - 1)
             AS recent, MAX(activity_date) AS last_activity_date FROM {_TASK_ACCOUNT} x GROUP BY act_acc)
SELECT a.id AS account_id, a.name AS account_name, COALESCE(c.n, 0)::BIGINT AS contacts,
       COALESCE(d.open_deals, 0)::BIGINT AS open_deals, COALESCE(d.open_amount, 0)::DECIMAL(25,2) AS open_amount,
       COALESCE(d.won_amount, 0)::DECIMAL(25,2) AS won_amount, COALESCE(t.recent, 0)::BIGINT AS recent_activities,
       t.last_activity_date
FROM accounts a LEFT JOIN c ON c.account_id = a.id LEFT JOIN d ON d.account_id = a.id
LEFT JOIN t ON t.act_acc = a.id
"""

STALE_OPEN_DEALS_SQL = """
WITH lt AS (SELECT what_id, MAX(activity_date) AS last_task_date FROM tasks GROUP BY what_id)
SELECT o.id, o.owner_id, o.close_date, CAST(DATE '2025-07-01' - o.close_date AS INTEGER) AS days_overdue,
       lt.last_task_date
FROM opportunities o LEFT JOIN lt ON lt.what_id = o.id
WHERE NOT o.is_closed AND o.close_date < DATE '2025-07-01'
  AND NOT COALESCE(lt.last_task_date >= DATE '2025-07-01' - 30, FALSE)
"""

OPEN_DEALS_BY_STAGE_OWNER_STATE_SQL = """
SELECT o.stage_name, o.owner_id, a.billing_state, COUNT(*)::BIGINT AS open_deals,
       SUM(o.amount)::DECIMAL(25,2) AS open_amount,
       SUM(CAST(o.amount * o.probability AS DECIMAL(38,2)) * 0.01)::DECIMAL(29,4) AS weighted_amount
FROM opportunities o LEFT JOIN accounts a ON o.account_id = a.id
WHERE NOT o.is_closed GROUP BY o.stage_name, o.owner_id, a.billing_state
"""

WIN_RATE_BY_INDUSTRY_SIZE_SQL = f"""
WITH j AS (
  SELECT a.industry, CASE WHEN a.number_of_employees IS NULL OR a.number_of_employees < 1 THEN 'unknown'
                          WHEN a.number_of_employees < 50 THEN '1-49' WHEN a.number_of_employees < 250 THEN '50-249'
                          WHEN a.number_of_employees < 1000 THEN '250-999' ELSE '1000+' END AS size_band,
         o.is_won, o.amount
  FROM opportunities o LEFT JOIN accounts a ON o.account_id = a.id WHERE o.is_closed),
g AS (SELECT industry, size_band, COUNT(*) AS closed_deals, COUNT(*) FILTER (WHERE is_won) AS won_deals,
             SUM(CASE WHEN is_won THEN amount END) AS won_amount FROM j GROUP BY industry, size_band)
SELECT industry, size_band, closed_deals::BIGINT AS closed_deals, won_deals::BIGINT AS won_deals,
       {pct_sql('won_deals', 'closed_deals')} AS win_rate_pct, COALESCE(won_amount, 0)::DECIMAL(25,2) AS won_amount
FROM g
"""

ACTIVITY_VS_WINS_CORRELATION_SQL = f"""
WITH pop AS (SELECT account_id, COUNT(*) FILTER (WHERE is_won) AS won FROM opportunities
             WHERE account_id IN (SELECT id FROM accounts) GROUP BY account_id),
acts AS (SELECT act_acc, COUNT(*) AS n FROM {_TASK_ACCOUNT} x GROUP BY act_acc),
xy AS (SELECT COALESCE(acts.n, 0)::DOUBLE AS x, pop.won::DOUBLE AS y FROM pop LEFT JOIN acts ON acts.act_acc = pop.account_id)
SELECT COUNT(*)::BIGINT AS accounts,
       CASE WHEN COUNT(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END::DOUBLE AS correlation
FROM xy
"""

FISCAL_QUARTER_SUMMARY_SQL = """
SELECT CAST(CASE WHEN month(close_date) >= 2 THEN year(close_date) ELSE year(close_date) - 1 END AS INTEGER) AS fiscal_year,
       CAST(((month(close_date) - 2 + 12) % 12) // 3 + 1 AS INTEGER) AS fiscal_quarter,
       COUNT(*)::BIGINT AS won_deals, SUM(amount)::DECIMAL(25,2) AS won_amount
FROM opportunities WHERE is_won AND close_date IS NOT NULL GROUP BY 1, 2
"""

MANAGER_HIERARCHY_ROLLUP_SQL = """
WITH RECURSIVE e AS (
  SELECT u.id, p.id AS parent FROM users u LEFT JOIN users p ON u.manager_id = p.id),
walk(node, anc, steps) AS (
  SELECT id, parent, 1 FROM e WHERE parent IS NOT NULL
  UNION ALL SELECT w.node, e.parent, w.steps + 1 FROM walk w JOIN e ON w.anc = e.id WHERE e.parent IS NOT NULL),
depth AS (SELECT e.id, COALESCE(MAX(w.steps), 0) AS depth,
                 COALESCE(arg_max(w.anc, w.steps), e.id) AS root FROM e LEFT JOIN walk w ON w.node = e.id GROUP BY e.id),
won AS (SELECT owner_id, SUM(amount) AS amt FROM opportunities WHERE is_won GROUP BY owner_id),
pairs AS (SELECT node AS d, anc AS a FROM walk UNION ALL SELECT id, id FROM e)
SELECT d.id AS user_id, d.depth::INTEGER AS depth, d.root AS root_user_id,
       ((SELECT COUNT(*) FROM pairs p WHERE p.a = d.id) - 1)::BIGINT AS reports_total,
       COALESCE((SELECT SUM(won.amt) FROM pairs p JOIN won ON won.owner_id = p.d WHERE p.a = d.id), 0)::DECIMAL(25,2)
         AS team_won_amount
FROM depth d
"""

CAMPAIGN_HIERARCHY_ROLLUP_SQL = """
WITH RECURSIVE e AS (
  SELECT c.id, p.id AS parent FROM campaigns c LEFT JOIN campaigns p ON c.parent_id = p.id),
walk(node, anc, steps) AS (
  SELECT id, parent, 1 FROM e WHERE parent IS NOT NULL
  UNION ALL SELECT w.node, e.parent, w.steps + 1 FROM walk w JOIN e ON w.anc = e.id WHERE e.parent IS NOT NULL),
depth AS (SELECT e.id, COALESCE(MAX(w.steps), 0) AS depth,
                 COALESCE(arg_max(w.anc, w.steps), e.id) AS root FROM e LEFT JOIN walk w ON w.node = e.id GROUP BY e.id),
m AS (SELECT campaign_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE has_responded) AS r FROM campaign_members GROUP BY campaign_id),
pairs AS (SELECT node AS d, anc AS a FROM walk UNION ALL SELECT id, id FROM e)
SELECT d.id AS campaign_id, d.depth::INTEGER AS depth, d.root AS root_campaign_id,
       ((SELECT COUNT(*) FROM pairs p WHERE p.a = d.id) - 1)::BIGINT AS descendants,
       COALESCE((SELECT SUM(m.n) FROM pairs p JOIN m ON m.campaign_id = p.d WHERE p.a = d.id), 0)::BIGINT AS tree_members,
       COALESCE((SELECT SUM(m.r) FROM pairs p JOIN m ON m.campaign_id = p.d WHERE p.a = d.id), 0)::BIGINT AS tree_responded
FROM depth d
"""

RECORD_HASH_KEYS_SQL = """
SELECT id, md5(id) AS id_hash,
       md5(COALESCE(id, '') || '|' || COALESCE(strftime(last_modified_date, '%Y-%m-%d %H:%M:%S')
           || CASE WHEN microsecond(last_modified_date) % 1000000 = 0 THEN ''
                   ELSE rtrim(strftime(last_modified_date, '.%f'), '0') END, '')) AS version_hash,
       md5(owner_id) AS owner_hash
FROM opportunities
"""

OWNER_MATCHES_ACCOUNT_OWNER_SQL = """
SELECT o.id, o.owner_id, a.owner_id AS account_owner_id, o.owner_id = a.owner_id AS same_owner,
       o.owner_id IS NOT DISTINCT FROM a.owner_id AS same_owner_null_safe
FROM opportunities o LEFT JOIN accounts a ON o.account_id = a.id
"""

ACCOUNT_DEAL_ID_ARRAYS_SQL = """
WITH d AS (SELECT account_id, list_sort(list(id)) AS deal_ids,
                  list_sort(COALESCE(list(id) FILTER (WHERE is_won), [])) AS won_deal_ids
           FROM opportunities WHERE account_id IS NOT NULL GROUP BY account_id),
t AS (SELECT what_id, list_sort(list(id)) AS task_ids FROM tasks WHERE what_id IS NOT NULL GROUP BY what_id)
SELECT d.account_id, d.deal_ids, d.won_deal_ids, list_concat(d.deal_ids, COALESCE(t.task_ids, [])) AS with_tasks
FROM d LEFT JOIN t ON t.what_id = d.account_id
"""

PCT_SCALAR_FUNCTION_SQL = f"""
WITH g AS (SELECT owner_id, COUNT(*) FILTER (WHERE is_closed) AS closed_deals,
                  COUNT(*) FILTER (WHERE is_won AND is_closed) AS won_deals
           FROM opportunities WHERE owner_id IS NOT NULL GROUP BY owner_id)
SELECT owner_id, closed_deals::BIGINT AS closed_deals, won_deals::BIGINT AS won_deals,
       {pct_sql('won_deals', 'closed_deals', 'NULL')} AS win_pct
FROM g
"""

DIM_USERS_SQL = """
SELECT md5(u.id) AS user_key, u.id AS user_id, u.name AS user_name, u.email, u.department, u.is_active,
       u.manager_id AS manager_user_id, m.name AS manager_name
FROM users u LEFT JOIN users m ON u.manager_id = m.id
"""

FCT_ACTIVITIES_SQL = """
SELECT t.id AS task_id, CASE WHEN starts_with(t.who_id, '003') THEN t.who_id END AS contact_id,
       CASE WHEN starts_with(t.who_id, '00Q') THEN t.who_id END AS lead_id,
       CASE WHEN starts_with(t.what_id, '006') THEN t.what_id END AS opportunity_id,
       CASE WHEN starts_with(t.what_id, '001') THEN t.what_id ELSE o.account_id END AS account_id,
       t.owner_id AS owner_user_id, t.activity_date, t.type AS task_type, t.status AS task_status,
       t.priority AS task_priority, COALESCE(t.status = 'Completed', FALSE) AS is_completed, t.call_duration_in_seconds
FROM tasks t LEFT JOIN opportunities o ON t.what_id = o.id
"""

LINE_ITEM_RECONCILIATION_SQL = """
WITH g AS (SELECT opportunity_id, COUNT(*) AS items, SUM(quantity) AS units, SUM(quantity * unit_price) AS list_value,
                  SUM(total_price) AS billed_value FROM opportunity_line_items WHERE opportunity_id IS NOT NULL
           GROUP BY opportunity_id)
SELECT g.opportunity_id, g.items::BIGINT AS items, g.units::BIGINT AS units, g.list_value::DECIMAL(38,2) AS list_value,
       g.billed_value::DECIMAL(25,2) AS billed_value, (g.list_value - g.billed_value)::DECIMAL(38,2) AS discount,
       o.amount, (o.amount - g.billed_value)::DECIMAL(38,2) AS amount_gap
FROM g LEFT JOIN opportunities o ON o.id = g.opportunity_id
"""

LEAD_CONVERSION_BY_SOURCE_SQL = f"""
WITH g AS (SELECT lead_source, COUNT(*) AS leads, COUNT(*) FILTER (WHERE is_converted) AS converted,
                  AVG(CASE WHEN is_converted THEN converted_date - CAST(created_date AS DATE) END) AS avg_days
           FROM leads GROUP BY lead_source)
SELECT lead_source, leads::BIGINT AS leads, converted::BIGINT AS converted,
       {pct_sql('converted', 'leads')} AS conversion_rate_pct, avg_days::DOUBLE AS avg_days_to_convert
FROM g
"""

DUPLICATE_CAMPAIGN_MEMBERSHIPS_SQL = """
SELECT campaign_id, COALESCE(contact_id, lead_id) AS person_id, COUNT(*)::BIGINT AS member_rows,
       list_sort(list(id)) AS member_ids
FROM campaign_members WHERE COALESCE(contact_id, lead_id) IS NOT NULL
GROUP BY campaign_id, COALESCE(contact_id, lead_id) HAVING COUNT(*) > 1
"""

LEAD_CONTACT_EMAIL_OVERLAP_SQL = "SELECT email FROM leads INTERSECT SELECT email FROM contacts"

LEAD_EMAILS_NOT_IN_CONTACTS_SQL = "SELECT email FROM leads EXCEPT SELECT email FROM contacts"

ACCOUNT_DEAL_NAME_LIST_SQL = """
WITH r AS (SELECT account_id, name, ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY close_date ASC NULLS LAST, id) AS rn
           FROM opportunities WHERE account_id IS NOT NULL)
SELECT account_id, COALESCE(string_agg(name, ', ' ORDER BY rn) FILTER (WHERE rn <= 5), '') AS deal_names,
       COUNT(*)::BIGINT AS n_deals
FROM r GROUP BY account_id
"""

ACCOUNT_ANY_VALUE_BOOL_OR_SQL = """
SELECT account_id, MIN(lead_source) AS any_lead_source, bool_or(is_won) AS has_won
FROM opportunities WHERE account_id IS NOT NULL GROUP BY account_id
"""

DEAL_PERIOD_DIFFS_SQL = """
WITH x AS (SELECT id, CAST(created_date AS DATE) AS a, close_date AS b FROM opportunities)
SELECT id, CAST(b - a AS INTEGER) AS days,
       CAST(trunc((b - a) / 7) + CASE WHEN dayofweek(a) <= dayofweek(b) THEN CASE WHEN a <= b THEN 0 ELSE -1 END
                                      ELSE CASE WHEN a <= b THEN 1 ELSE 0 END END AS INTEGER) AS weeks,
       CAST((year(b) - year(a)) * 12 + month(b) - month(a) AS INTEGER) AS months,
       CAST((year(b) - year(a)) * 4 + quarter(b) - quarter(a) AS INTEGER) AS quarters,
       CAST(year(b) - year(a) AS INTEGER) AS years
FROM x
"""

DEAL_PERIOD_BOUNDS_SQL = """
SELECT id, CAST(date_trunc('month', close_date) AS TIMESTAMP) AS close_month_start,
       CAST(date_trunc('quarter', close_date) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS close_quarter_last_day,
       CAST(close_date + INTERVAL 30 DAY AS TIMESTAMP) AS follow_up_at,
       CAST(close_date + INTERVAL 12 MONTH AS TIMESTAMP) AS renewal_at
FROM opportunities
"""

CONTACT_EMAIL_PARTS_SQL = """
SELECT id, email, CAST(length(email) AS INTEGER) AS email_length, CAST(strpos(email, '@') AS INTEGER) AS at_position,
       CASE WHEN strpos(email, '@') = 0 THEN email ELSE substr(email, 1, strpos(email, '@') - 1) END AS email_local,
       split_part(email, '@', 2) AS email_domain,
       CASE WHEN length(email) <= 8 THEN email ELSE right(email, 8) END AS email_tail,
       replace(email, ' ', '') AS email_no_blanks
FROM contacts
"""

PRODUCT_FAMILY_WON_REVENUE_SQL = f"""
WITH g AS (
  SELECT p.family AS product_family, COUNT(DISTINCT li.opportunity_id) AS won_deals, COUNT(*) AS line_items,
         SUM(li.quantity) AS units, SUM(li.total_price) AS billed_revenue
  FROM opportunity_line_items li
  LEFT JOIN products p ON li.product2_id = p.id
  WHERE li.opportunity_id IN (SELECT id FROM opportunities WHERE is_won)
  GROUP BY p.family)
SELECT product_family, won_deals::BIGINT AS won_deals, line_items::BIGINT AS line_items, units::BIGINT AS units,
       billed_revenue::DECIMAL(25,2) AS billed_revenue,
       {pct_sql('billed_revenue', 'SUM(billed_revenue) OVER ()', 'NULL')} AS revenue_share_pct
FROM g
"""
