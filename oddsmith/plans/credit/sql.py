"""Reference SQL for the credit jobs."""

from oddsmith.plans import sql

CREDIT_CLEANING_SQL = f"""
SELECT loan_id, CASE status WHEN 1 THEN 'ok' WHEN 2 THEN 'default' END AS status,
    CASE home WHEN 0 THEN 'unk' WHEN 1 THEN 'rent' WHEN 2 THEN 'owner' WHEN 3 THEN 'private'
        WHEN 4 THEN 'ignore' WHEN 5 THEN 'parents' WHEN 6 THEN 'other' END AS home,
    CASE marital WHEN 0 THEN 'unk' WHEN 1 THEN 'single' WHEN 2 THEN 'married' WHEN 3 THEN 'widow'
        WHEN 4 THEN 'separated' WHEN 5 THEN 'divorced' END AS marital,
    CASE records WHEN 0 THEN 'unk' WHEN 1 THEN 'no' WHEN 2 THEN 'yes' END AS records,
    CASE job WHEN 0 THEN 'unk' WHEN 1 THEN 'fixed' WHEN 2 THEN 'partime' WHEN 3 THEN 'freelance'
        WHEN 4 THEN 'others' END AS job,
    seniority, age, {sql.format_each("nullif({}, 99999999) AS {}", ("income", "assets", "debt"))},
    amount, {sql.flag("loans.status = 2")} AS defaulted
FROM loans WHERE loans.status IS DISTINCT FROM 0"""

CREDIT_RULE_DECISIONS_SQL = f"""
SELECT loan_id,
    if(records = 'yes', if(job = 'partime', 'default', 'ok'), if(assets > 6000, 'ok', 'default'))
        AS decision,
    status, decision = status AS correct
FROM ({CREDIT_CLEANING_SQL})"""

CREDIT_SPLIT_SEARCH_SQL = f"""
WITH settled AS (FROM ({CREDIT_CLEANING_SQL}) WHERE status IS NOT NULL),
tried AS (
    SELECT 'assets' AS feature, coalesce(assets, 0) AS value, defaulted,
        unnest([0, 2000, 3000, 4000, 5000, 8000])::BIGINT AS threshold FROM settled
    UNION ALL
    SELECT 'debt', coalesce(debt, 0), defaulted, unnest([500, 1000, 2000, 3000]) FROM settled)
SELECT feature, threshold, count(*) FILTER (value <= threshold) AS left_rows,
    count(*) FILTER (value > threshold) AS right_rows,
    avg(defaulted) FILTER (value <= threshold) AS left_default_share,
    avg(defaulted) FILTER (value > threshold) AS right_default_share,
    (least(left_default_share, 1 - left_default_share)
        + least(right_default_share, 1 - right_default_share)) / 2 AS impurity,
    impurity IS NOT NULL
        AND row_number() OVER (ORDER BY impurity NULLS LAST, feature, threshold) = 1 AS is_best
FROM tried GROUP BY feature, threshold"""
