"""Reference SQL (DuckDB dialect) for the star-schema models and reports, written from their
definitions over the raw tables registered as views under their table names. The tests run it
beside the Spark jobs and compare the results row for row.

Percentages are computed in integer cents so they round half away from zero exactly.
"""


def pct_sql(a: str, b: str, zero: str = "0") -> str:
    """round(100 * a / b, 2) half away from zero for decimals with at most two fraction digits."""
    n = f"CAST(ROUND(({a}) * 10000) AS HUGEINT)"
    d = f"CAST(ROUND(({b}) * 100) AS HUGEINT)"
    k = f"((200 * ABS({n}) + ABS({d})) // (2 * ABS({d})))"
    sign = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END)"
    return (f"(CASE WHEN ({b}) IS NULL THEN NULL WHEN ({b}) = 0 THEN {zero} WHEN ({a}) IS NULL THEN NULL "
            f"ELSE CAST({sign} * {k} AS DECIMAL(38,0)) / 100 END)::DECIMAL(12,2)")


def div_sql(a: str, b: str, zero: str = "0", out: str = "DECIMAL(17,2)") -> str:
    """round(a / b, 2) half away from zero."""
    n = f"CAST(ROUND(({a}) * 100) AS HUGEINT)"
    d = f"CAST(ROUND(({b}) * 100) AS HUGEINT)"
    k = f"((200 * ABS({n}) + ABS({d})) // (2 * ABS({d})))"
    sign = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END)"
    return (f"(CASE WHEN ({b}) IS NULL THEN NULL WHEN ({b}) = 0 THEN {zero} WHEN ({a}) IS NULL THEN NULL "
            f"ELSE CAST({sign} * {k} AS DECIMAL(38,0)) / 100 END)::{out}")


AS_OF = "DATE '2025-07-01'"

STAGE_CATEGORY_SQL = """CASE
  WHEN o.stage_name IN ('Prospecting', 'Qualification') THEN 'Early'
  WHEN o.stage_name IN ('Needs Analysis', 'Value Proposition', 'Proposal/Price Quote') THEN 'Middle'
  WHEN o.stage_name IN ('Negotiation/Review', 'Closed Won', 'Closed Lost') THEN 'Late'
  ELSE 'Unknown' END"""

OPPORTUNITIES_ENHANCED_SQL = f"""
SELECT o.id AS opportunity_id, o.name AS opportunity_name, o.stage_name, o.amount, o.probability, o.close_date,
       o.is_closed, o.is_won, o.lead_source, o.type AS opportunity_type, o.created_date AS opportunity_created_date,
       o.loaded_at, a.id AS account_id, a.name AS account_name, a.industry, a.type AS account_type,
       u.id AS owner_user_id, u.name AS owner_name, u.email AS owner_email, u.department AS owner_department,
       CAST({AS_OF} - CAST(o.created_date AS DATE) AS INTEGER) AS deal_age_days,
       CAST(o.close_date - CAST(o.created_date AS DATE) AS INTEGER) AS sales_cycle_days,
       CAST(CAST(o.amount * o.probability AS DECIMAL(38,2)) * 0.01 AS DECIMAL(19,4)) AS expected_revenue,
       {STAGE_CATEGORY_SQL} AS stage_category,
       CASE WHEN o.is_won THEN 'Won' WHEN o.is_closed AND NOT o.is_won THEN 'Lost'
            WHEN NOT o.is_closed THEN 'Open' ELSE 'Unknown' END AS deal_status
FROM opportunities o
LEFT JOIN accounts a ON o.account_id = a.id
LEFT JOIN users u ON o.owner_id = u.id
"""

FCT_OPPORTUNITIES_SQL = f"""
SELECT opportunity_id, account_id, owner_user_id, close_date AS date_key, opportunity_name, stage_name,
       stage_category, deal_status, lead_source, opportunity_type, amount, probability, expected_revenue,
       deal_age_days, sales_cycle_days, is_closed, is_won, opportunity_created_date, loaded_at
FROM ({OPPORTUNITIES_ENHANCED_SQL}) e
"""

CONTACTS_ENRICHED_SQL = f"""
WITH t AS (
  SELECT who_id, COUNT(*) AS total_tasks,
         COUNT(*) FILTER (WHERE status = 'Completed') AS completed_tasks,
         COUNT(*) FILTER (WHERE type = 'Call') AS call_tasks,
         COUNT(*) FILTER (WHERE type = 'Email') AS email_tasks,
         MAX(activity_date) AS last_activity_date,
         SUM(call_duration_in_seconds) AS total_call_duration_seconds
  FROM tasks WHERE who_id IS NOT NULL GROUP BY who_id),
d AS (
  SELECT account_id, COUNT(*) AS total_opportunities,
         COUNT(*) FILTER (WHERE is_won) AS won_opportunities,
         COUNT(*) FILTER (WHERE is_closed AND NOT is_won) AS lost_opportunities,
         SUM(amount) AS total_opportunity_value,
         SUM(CASE WHEN is_won THEN amount END) AS won_opportunity_value,
         MAX(close_date) AS most_recent_close_date
  FROM opportunities WHERE account_id IS NOT NULL GROUP BY account_id),
j AS (
  SELECT c.*, a.id AS acct_id, a.name AS account_name, a.industry, a.type AS account_type,
         COALESCE(t.total_tasks, 0) AS tt, COALESCE(t.completed_tasks, 0) AS ct,
         COALESCE(t.call_tasks, 0) AS call_t, COALESCE(t.email_tasks, 0) AS email_t,
         t.last_activity_date, COALESCE(t.total_call_duration_seconds, 0) AS dur,
         COALESCE(d.total_opportunities, 0) AS tot, COALESCE(d.won_opportunities, 0) AS won,
         COALESCE(d.lost_opportunities, 0) AS lost,
         COALESCE(d.total_opportunity_value, 0) AS tval, COALESCE(d.won_opportunity_value, 0) AS wval,
         d.most_recent_close_date
  FROM contacts c
  LEFT JOIN accounts a ON c.account_id = a.id
  LEFT JOIN t ON c.id = t.who_id
  LEFT JOIN d ON c.account_id = d.account_id)
SELECT id AS contact_id, first_name, last_name, email, phone, title, department, lead_source,
       created_date AS contact_created_date, loaded_at, acct_id AS account_id, account_name, industry, account_type,
       tt::BIGINT AS total_tasks, ct::BIGINT AS completed_tasks, call_t::BIGINT AS call_tasks,
       email_t::BIGINT AS email_tasks, last_activity_date, dur::BIGINT AS total_call_duration_seconds,
       tot::BIGINT AS total_opportunities, won::BIGINT AS won_opportunities, lost::BIGINT AS lost_opportunities,
       tval::DECIMAL(25,2) AS total_opportunity_value, wval::DECIMAL(25,2) AS won_opportunity_value,
       most_recent_close_date,
       {pct_sql('ct', 'tt')} AS task_completion_rate,
       {pct_sql('won', 'tot')} AS win_rate,
       CAST({AS_OF} - CAST(created_date AS DATE) AS INTEGER) AS contact_age_days,
       CAST({AS_OF} - last_activity_date AS INTEGER) AS days_since_last_activity,
       CASE WHEN tt >= 10 AND tot >= 3 THEN 'High' WHEN tt >= 5 AND tot >= 1 THEN 'Medium' ELSE 'Low' END
         AS engagement_level
FROM j
"""

CAMPAIGN_PERFORMANCE_SQL = f"""
WITH m AS (
  SELECT campaign_id, COUNT(*) AS total_members,
         COUNT(*) FILTER (WHERE has_responded) AS responded_members,
         COUNT(contact_id) AS contact_members, COUNT(lead_id) AS lead_members,
         MAX(created_date) AS most_recent_member_date
  FROM campaign_members WHERE campaign_id IS NOT NULL GROUP BY campaign_id),
j AS (
  SELECT c.*, COALESCE(m.total_members, 0) AS tm, COALESCE(m.responded_members, 0) AS rm,
         COALESCE(m.contact_members, 0) AS cm, COALESCE(m.lead_members, 0) AS lm, m.most_recent_member_date
  FROM campaigns c LEFT JOIN m ON c.id = m.campaign_id)
SELECT id AS campaign_id, name AS campaign_name, type AS campaign_type, status AS campaign_status, start_date,
       end_date, expected_revenue, budgeted_cost, actual_cost, number_sent, is_active,
       created_date AS campaign_created_date, loaded_at, tm::BIGINT AS total_members,
       rm::BIGINT AS responded_members, cm::BIGINT AS contact_members, lm::BIGINT AS lead_members,
       most_recent_member_date,
       {pct_sql('rm', 'tm')} AS response_rate,
       {pct_sql('tm', 'number_sent')} AS member_to_sent_ratio,
       {div_sql('actual_cost', 'tm')} AS cost_per_member,
       {div_sql('actual_cost', 'rm')} AS cost_per_response,
       {pct_sql('expected_revenue - actual_cost', 'actual_cost')} AS expected_roi_percent,
       CAST(end_date - start_date AS INTEGER) AS campaign_duration_days,
       CAST({AS_OF} - start_date AS INTEGER) AS days_since_start,
       CASE WHEN rm = 0 THEN 'No Response'
            WHEN {pct_sql('rm', 'tm')} >= 20 THEN 'High Performance'
            WHEN {pct_sql('rm', 'tm')} >= 10 THEN 'Medium Performance'
            ELSE 'Low Performance' END AS performance_category
FROM j
"""

DIM_CAMPAIGNS_SQL = f"""
SELECT campaign_id, campaign_name, campaign_type, campaign_status, is_active, budgeted_cost, actual_cost,
       expected_revenue, total_members, responded_members, response_rate, performance_category, start_date,
       end_date, campaign_duration_days, campaign_created_date, loaded_at
FROM ({CAMPAIGN_PERFORMANCE_SQL}) p
"""

DIM_ACCOUNTS_SQL = """
SELECT id AS account_id, name AS account_name, industry, type AS account_type, owner_id AS owner_user_id,
       created_date, loaded_at
FROM accounts
"""

DIM_CONTACTS_SQL = f"""
SELECT contact_id, first_name, last_name, email, phone, title, department, lead_source, account_id, account_name,
       industry, account_type, total_tasks, completed_tasks, total_opportunities, won_opportunities,
       engagement_level, contact_created_date, loaded_at
FROM ({CONTACTS_ENRICHED_SQL}) e
"""

DIM_PRODUCTS_SQL = """
SELECT id AS product_id, name AS product_name, product_code, family AS product_family,
       description AS product_description, is_active, created_date, loaded_at
FROM products
"""

FCT_CAMPAIGN_MEMBERS_SQL = """
SELECT id AS campaign_member_id, campaign_id, contact_id, lead_id, created_date AS date_key,
       status AS member_status, CAST(CASE WHEN has_responded THEN 1 ELSE 0 END AS INTEGER) AS responded_count,
       CAST(1 AS INTEGER) AS member_count, has_responded, created_date, last_modified_date, loaded_at
FROM campaign_members
"""

STG_LEADS_SQL = """
SELECT id AS lead_id, owner_id AS owner_user_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
       company, title, email, phone, status AS lead_status, rating AS lead_rating, lead_source, industry,
       annual_revenue, number_of_employees, street, city, state, postal_code, country, is_converted,
       converted_account_id, converted_contact_id, converted_opportunity_id, converted_date, created_date,
       last_modified_date, is_deleted, loaded_at
FROM leads
"""

DEALS_BY_CLOSE_QUARTER_SQL = f"""
WITH f AS ({FCT_OPPORTUNITIES_SQL}),
cal AS (SELECT CAST(d AS DATE) AS date_day,
               CAST(year(d) AS VARCHAR) || '-' || CAST(quarter(d) AS VARCHAR) AS year_quarter
        FROM range(DATE '2022-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d))
SELECT cal.year_quarter,
       COUNT(*)::BIGINT AS total_opportunities,
       (COUNT(*) FILTER (WHERE is_won))::BIGINT AS won_count,
       (COUNT(*) FILTER (WHERE is_closed AND NOT is_won))::BIGINT AS lost_count,
       (COUNT(*) FILTER (WHERE NOT is_closed))::BIGINT AS open_count,
       SUM(amount)::DECIMAL(25,2) AS total_pipeline_value,
       SUM(expected_revenue)::DECIMAL(29,4) AS total_expected_revenue,
       AVG(amount)::DOUBLE AS avg_deal_size,
       AVG(sales_cycle_days)::DOUBLE AS avg_sales_cycle_days,
       {pct_sql('COUNT(*) FILTER (WHERE is_won)', 'COUNT(*) FILTER (WHERE is_closed)', 'NULL')} AS win_rate_pct
FROM f LEFT JOIN cal ON f.date_key = cal.date_day
GROUP BY cal.year_quarter
ORDER BY cal.year_quarter ASC NULLS LAST
"""

TOP_ACCOUNTS_BY_REVENUE_SQL = f"""
WITH f AS ({FCT_OPPORTUNITIES_SQL}),
agg AS (
  SELECT account_id, COUNT(*) AS total_opportunities,
         COUNT(*) FILTER (WHERE is_won) AS won_opportunities,
         COUNT(*) FILTER (WHERE is_closed AND NOT is_won) AS lost_opportunities,
         COUNT(*) FILTER (WHERE NOT is_closed) AS open_opportunities,
         COUNT(*) FILTER (WHERE is_closed) AS closed_n,
         SUM(amount) AS total_pipeline_value,
         SUM(CASE WHEN is_won THEN amount ELSE 0 END) AS total_revenue,
         AVG(amount) AS avg_deal_size
  FROM f WHERE account_id IS NOT NULL GROUP BY account_id),
ranked AS (
  SELECT ROW_NUMBER() OVER (ORDER BY g.total_revenue DESC NULLS LAST, g.account_id COLLATE "C" ASC) AS rk, g.*,
         d.name AS account_name, d.industry, d.type AS account_type
  FROM agg g JOIN accounts d ON g.account_id = d.id)
SELECT rk::INTEGER AS rank, account_id, account_name, industry, account_type,
       total_opportunities::BIGINT AS total_opportunities, won_opportunities::BIGINT AS won_opportunities,
       lost_opportunities::BIGINT AS lost_opportunities, open_opportunities::BIGINT AS open_opportunities,
       total_pipeline_value::DECIMAL(25,2) AS total_pipeline_value, total_revenue::DECIMAL(25,2) AS total_revenue,
       avg_deal_size::DOUBLE AS avg_deal_size,
       {pct_sql('won_opportunities', 'closed_n', 'NULL')} AS win_rate_pct
FROM ranked WHERE rk <= 20 ORDER BY rk
"""

CAMPAIGN_ROI_ANALYSIS_SQL = f"""
WITH d AS ({DIM_CAMPAIGNS_SQL})
SELECT campaign_id, campaign_name, campaign_type, campaign_status, start_date, end_date, campaign_duration_days,
       total_members, responded_members, response_rate, budgeted_cost, actual_cost, expected_revenue,
       (expected_revenue - actual_cost)::DECIMAL(16,2) AS expected_profit,
       {pct_sql('expected_revenue - actual_cost', 'actual_cost', 'NULL')} AS roi_percent,
       {div_sql('actual_cost', 'total_members', 'NULL')} AS cost_per_member,
       {div_sql('actual_cost', 'responded_members', 'NULL')} AS cost_per_response,
       performance_category,
       (actual_cost - budgeted_cost)::DECIMAL(16,2) AS budget_variance,
       {pct_sql('actual_cost - budgeted_cost', 'budgeted_cost', 'NULL')} AS budget_variance_pct
FROM d WHERE actual_cost > 0
ORDER BY roi_percent DESC NULLS LAST
"""

STG_ACCOUNTS_SQL = """
SELECT id AS account_id, name AS account_name, industry, type AS account_type, number_of_employees, annual_revenue,
       billing_street, billing_city, billing_state, billing_postal_code, billing_country, owner_id AS owner_user_id,
       created_date, last_modified_date, loaded_at
FROM accounts
"""

STG_CONTACTS_SQL = """
SELECT id AS contact_id, account_id, first_name, last_name, first_name || ' ' || last_name AS full_name, email, phone,
       title, department, lead_source, owner_id AS owner_user_id, created_date, loaded_at
FROM contacts
"""

STG_OPPORTUNITIES_SQL = """
SELECT id AS opportunity_id, account_id, name AS opportunity_name, stage_name, amount, probability, close_date,
       type AS opportunity_type, lead_source, owner_id AS owner_user_id, is_closed, is_won, created_date,
       last_modified_date, loaded_at
FROM opportunities
"""

STG_CAMPAIGNS_SQL = """
SELECT id AS campaign_id, name AS campaign_name, type AS campaign_type, status AS campaign_status, start_date, end_date,
       is_active, description, budgeted_cost, actual_cost, expected_revenue, number_sent,
       parent_id AS parent_campaign_id, owner_id AS owner_user_id, created_date, last_modified_date, is_deleted, loaded_at
FROM campaigns
"""

STG_CAMPAIGN_MEMBERS_SQL = """
SELECT id AS campaign_member_id, campaign_id, lead_id, contact_id, status AS member_status, has_responded, created_date,
       last_modified_date, loaded_at
FROM campaign_members
"""

STG_PRODUCTS_SQL = DIM_PRODUCTS_SQL

STG_TASKS_SQL = """
SELECT id AS task_id, who_id AS contact_id, what_id AS related_to_id, owner_id AS owner_user_id, subject,
       type AS task_type, status AS task_status, priority AS task_priority, activity_date, description,
       call_duration_in_seconds, created_date, loaded_at
FROM tasks
"""

STG_USERS_SQL = """
SELECT id AS user_id, name AS user_name, email, username, department, user_role_id, manager_id AS manager_user_id,
       is_active, created_date, loaded_at
FROM users
"""
