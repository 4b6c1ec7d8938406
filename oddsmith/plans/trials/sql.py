"""SQL equivalents of the trial jobs."""

from oddsmith.plans import sql

TRIAL_OUTCOMES_SQL = f"""
WITH earliest AS (
    SELECT * REPLACE (coalesce(trial_end, trial_start + INTERVAL 14 DAYS) AS trial_end),
        EXISTS (
            FROM subscriptions other
            WHERE other.customer_id = own.customer_id AND other.first_paid_at >= own.trial_start
        ) AS paid
    FROM subscriptions own WHERE trial_start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY trial_start, subscription_id) = 1)
SELECT customer_id, subscription_id AS trial_subscription_id, organization_id, workspace_id,
    trial_start, trial_end, if(paid, 'converted', 'churned') AS outcome,
    paid::INT AS converted_to_paid,
    floor((epoch_us(trial_end) - epoch_us(trial_start)) / 8.64e10)::INT AS trial_duration_days,
    hour(trial_start)::INT AS trial_start_hour,
    dayofweek(trial_start)::INT AS trial_start_day_of_week,
    (hour(trial_start) BETWEEN 9 AND 17)::INT AS trial_start_is_business_hours,
    {sql.is_free_mail("customer_email")} AS is_generic_email,
    {sql.flag("accepted_terms = 1")} AS accepted_terms
FROM earliest"""


def _join_trial_events(table: str, ts_col: str) -> str:
    """Build a subquery that left joins trials to in-period events, adding `hours` since the start."""
    return f"""(
        SELECT customer_id, trial_end, usage.*,
            (epoch_us(usage.{ts_col}) - epoch_us(trial_start)) / 3.6e9 AS hours
        FROM trials LEFT JOIN {table} usage ON usage.workspace_id = trials.workspace_id
            AND usage.{ts_col} >= trial_start AND usage.{ts_col} < trial_end)"""


TRIAL_USAGE_FEATURES_SQL = f"""
WITH trials AS MATERIALIZED ({TRIAL_OUTCOMES_SQL}),
executions AS (
    SELECT customer_id, coalesce(min(hours), 999) AS first_run, count(hours) AS total,
        count(*) FILTER (hours < 168) AS week1,
        count(*) FILTER (hours >= 168 AND hours < 336) AS week2,
        count(*) FILTER (run_status = 'failed') AS failed,
        count(*) FILTER (run_status = 'success') AS succeeded,
        avg({sql.finite("duration_seconds")}) AS mean_duration
    FROM {_join_trial_events("(SELECT DISTINCT * FROM runs)", "started_at")} GROUP BY 1),
objects AS (
    SELECT customer_id, coalesce(min(hours) FILTER (kind = 'report'), 999) AS first_report,
        coalesce(min(hours) FILTER (kind = 'connection'), 999) AS first_connection,
        count(*) FILTER (kind = 'report') AS reports_created,
        count(*) FILTER (kind = 'report' AND hours < 168) AS reports_week1
    FROM {_join_trial_events("workspace_objects", "created_at")} GROUP BY 1)
SELECT customer_id, first_run AS hours_to_first_execution, first_report AS hours_to_first_report,
    first_connection AS hours_to_first_sql_connection, (first_run <= 24)::INT AS activated_day1,
    (first_run <= 48)::INT AS activated_day2, (first_run <= 168)::INT AS activated_week1,
    reports_created, reports_week1, total AS executions_total, week1 AS executions_week1,
    week2 AS executions_week2, failed AS executions_failed,
    {sql.ratio_or_zero("succeeded", "total")} AS execution_success_rate,
    coalesce(mean_duration, 0) AS avg_execution_duration,
    {sql.ratio_or_zero("week2 - week1", "week1")} AS execution_growth_rate
FROM executions JOIN objects USING (customer_id)"""

_HAS_WAREHOUSE = (
    sql.flag("bool_or(kind = 'connection' AND db_type = '{}')") + " AS has_{}"
)
_HAS_BLOCK = sql.flag("bool_or(block_type = '{}')") + " AS has_{}_block"

TRIAL_ADOPTION_FEATURES_SQL = f"""
WITH trials AS MATERIALIZED ({TRIAL_OUTCOMES_SQL}),
built AS (
    SELECT customer_id, count(hours) AS blocks_created,
        {sql.format_each(_HAS_BLOCK, ("sql", "plotly", "kpi"))},
        {sql.flag("bool_or(block_type = 'parameter')")} AS has_parameters,
        {sql.flag("bool_or(block_type IN ('conditional', 'loop'))")} AS has_control_flow
    FROM {_join_trial_events("blocks", "created_at")} GROUP BY 1),
objects AS (
    SELECT customer_id, count(*) FILTER (kind = 'connection') AS sql_connections_count,
        count(DISTINCT db_type) FILTER (kind = 'connection') AS unique_db_types_count,
        {sql.format_each(_HAS_WAREHOUSE, ("bigquery", "snowflake", "redshift"))},
        count(*) FILTER (kind = 'schedule') AS schedules_created,
        count(*) FILTER (kind = 'schedule' AND is_active = 1) AS schedules_active,
        (schedules_created > 0)::INT AS created_schedule
    FROM {_join_trial_events("workspace_objects", "created_at")} GROUP BY 1),
team AS (
    SELECT customer_id, count(DISTINCT user_id) AS users_invited,
        count(DISTINCT user_id) FILTER (accepted_at < trial_end) AS active_users_count,
        {sql.ratio_or_zero("active_users_count", "users_invited")} AS team_engagement_rate
    FROM {_join_trial_events("memberships", "invited_at")} GROUP BY 1)
FROM built JOIN objects USING (customer_id) JOIN team USING (customer_id)"""

_TRIAL_FEATURES = f"""
FROM ({TRIAL_OUTCOMES_SQL}) JOIN ({TRIAL_USAGE_FEATURES_SQL}) USING (customer_id)
JOIN ({TRIAL_ADOPTION_FEATURES_SQL}) USING (customer_id)"""
_SEGMENTS = {
    "executed_within_24h": "hours_to_first_execution <= 24",
    "never_executed": "hours_to_first_execution >= 999",
    "generic_email": "is_generic_email = 1",
    "business_email": "is_generic_email = 0",
    "has_bigquery": "has_bigquery = 1",
    "has_snowflake": "has_snowflake = 1",
    "has_schedule": "schedules_created > 0",
    "no_schedule": "schedules_created = 0",
}
_SEGMENT_RATES = " UNION ALL ".join(
    f"SELECT '{name}', count(*), avg(converted_to_paid) FROM features WHERE {condition}"
    for name, condition in _SEGMENTS.items()
)

TRIAL_SEGMENT_RATES_SQL = f"""
WITH features AS MATERIALIZED ({_TRIAL_FEATURES})
SELECT 'invited_' || CASE WHEN users_invited < 2 THEN users_invited::VARCHAR
        WHEN users_invited < 4 THEN '2-3' WHEN users_invited < 6 THEN '4-5'
        WHEN users_invited < 11 THEN '6-10' ELSE '11+' END AS segment,
    count(*) AS n_trials, avg(converted_to_paid) AS conversion_rate
FROM features GROUP BY 1
UNION ALL {_SEGMENT_RATES}"""

TRIAL_CONVERSION_OVER_TIME_SQL = f"""
SELECT grain, period, period_order, n_rows AS n_trials, rate AS conversion_rate
FROM ({sql.rate_over_time(TRIAL_OUTCOMES_SQL, "trial_start", "converted_to_paid")})
WHERE grain <> 'day'"""

_FEATURE_VALUES = f"""
UNPIVOT ({_TRIAL_FEATURES})
ON COLUMNS(* EXCLUDE (customer_id, trial_subscription_id, organization_id, workspace_id,
    trial_start, trial_end, outcome, converted_to_paid))
INTO NAME feature VALUE value"""

TRIAL_FEATURE_CORRELATIONS_SQL = f"""
SELECT feature, {sql.correlation("value", "converted_to_paid")} AS correlation,
    row_number() OVER (ORDER BY round(correlation, 9) DESC NULLS LAST, feature)::INT AS place
FROM ({_FEATURE_VALUES}) GROUP BY feature"""

TRIAL_FEATURE_HISTOGRAMS_SQL = f"""
SELECT * RENAME (n_rows AS n_trials)
FROM ({sql.histogram(_FEATURE_VALUES, "least(greatest(count(DISTINCT value), 10), 30)")})"""
