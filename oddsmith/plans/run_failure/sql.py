"""Reference SQL queries for the run failure jobs."""

from oddsmith.plans import sql
from oddsmith.plans.run_failure.features import NUMERIC_FEATURES, STRUCTURE_COUNTS
from oddsmith.plans.run_failure.reports import CONTEXT_FEATURES
from oddsmith.plans.run_log.sql import FINISHED_RUNS_SQL, HOURS_SINCE_LAST_SUCCESS

_LOOKBACK_WINDOW = """(
    PARTITION BY report_id ORDER BY started_at
    RANGE BETWEEN INTERVAL 60 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)"""
_COUNTED_BLOCK_TYPES = (
    "sql",
    "writeback",
    "tableau",
    "email",
    "slack",
    "api",
    "sftp",
    "storage",
)

RUN_FAILURE_FEATURES_SQL = f"""
WITH structure AS (
    SELECT report_id, count(*) AS num_blocks,
        {sql.format_each("count(*) FILTER (block_type = '{}') AS num_{}_blocks", _COUNTED_BLOCK_TYPES)},
        count(*) FILTER (block_type IN ('plotly', 'table', 'kpi')) AS num_viz_blocks,
        count(*) FILTER (block_type IN ('conditional', 'loop')) AS num_control_blocks,
        count(*) FILTER (block_type = 'parameter') AS num_parameters,
        count(DISTINCT connection_id) AS num_databases,
        string_agg(DISTINCT db_type, ',' ORDER BY db_type) AS database_types
    FROM blocks LEFT JOIN workspace_objects ON connection_id = object_id GROUP BY report_id)
SELECT run_id AS execution_id, md5(report_id::VARCHAR) AS report_hash,
    md5(workspace_id::VARCHAR) AS workspace_hash, started_at::DATE AS execution_date,
    duration_seconds, failed, {sql.format_each("coalesce({}, 0)::INT AS {}", STRUCTURE_COUNTS)},
    count(*) FILTER (failed = 1) OVER recent AS historical_failure_count,
    count(*) OVER recent AS historical_executions,
    {sql.ratio_or_zero("historical_failure_count", "historical_executions")}
        AS historical_failure_rate,
    coalesce(avg(duration_seconds) OVER recent, 0) AS avg_historical_duration,
    {HOURS_SINCE_LAST_SUCCESS} AS hours_since_last_success,
    hour(started_at)::INT AS hour_of_day, dayofweek(started_at)::INT AS day_of_week,
    (day_of_week IN (0, 6))::INT AS is_weekend,
    (hour_of_day BETWEEN 9 AND 17)::INT AS is_business_hours,
    {sql.flag("is_rerun = 1")} AS is_rerun, {sql.flag("is_scheduled = 1")} AS is_scheduled,
    database_types
FROM ({FINISHED_RUNS_SQL}) LEFT JOIN structure USING (report_id) WINDOW recent AS {_LOOKBACK_WINDOW}"""

_FEATURES_CTE = f"WITH features AS MATERIALIZED ({RUN_FAILURE_FEATURES_SQL})"
_FAILURE_COUNTS = """
    count(*) AS n_runs, count(*) FILTER (failed = 1) AS n_failed,
    n_failed / n_runs AS failure_rate"""

FAILURE_BY_HISTORY_BAND_SQL = f"""
SELECT CASE WHEN rate < 0.25 THEN 'low' WHEN rate < 0.5 THEN 'medium' WHEN rate < 0.75 THEN 'high'
        ELSE 'critical' END AS risk_level,
    {_FAILURE_COUNTS}, failure_rate / nullif(any_value(overall), 0) AS risk
FROM (
    SELECT failed, coalesce(avg(failed) OVER {_LOOKBACK_WINDOW}, 0) AS rate, avg(failed) OVER () AS overall
    FROM ({FINISHED_RUNS_SQL}))
GROUP BY 1"""

FAILURE_CLASS_BALANCE_SQL = f"""
SELECT workspace_id, count(*) FILTER (failed = 1) AS n_failed,
    count(*) FILTER (failed = 0) AS n_success, avg(failed) AS failure_rate,
    n_failed / nullif(n_success, 0) AS failed_to_success,
    sum(n_failed) OVER () / sum(count(*)) OVER () AS overall_failure_rate
FROM ({FINISHED_RUNS_SQL}) GROUP BY workspace_id"""

FAILURE_RATE_OVER_TIME_SQL = f"""
SELECT grain, period, period_order, n_rows AS n_runs, n_positive AS n_failed, rate AS failure_rate
FROM ({sql.rate_over_time(FINISHED_RUNS_SQL, "started_at", "failed")})"""

FAILURE_RATE_BY_CONTEXT_SQL = f"""{_FEATURES_CTE}
SELECT feature, value AS feature_value, {_FAILURE_COUNTS},
    failure_rate / nullif((SELECT avg(failed) FROM features), 0) AS risk
FROM ({sql.unpivot("features", CONTEXT_FEATURES, "INT", "failed")}) GROUP BY 1, 2"""

DATABASE_FAILURE_RATES_SQL = f"""{_FEATURES_CTE}
SELECT *, row_number() OVER (ORDER BY failure_rate DESC, database_types)::INT AS place
FROM (
    SELECT database_types, {_FAILURE_COUNTS} FROM features WHERE database_types IS NOT NULL
    GROUP BY 1 ORDER BY n_runs DESC, database_types LIMIT 20)"""

_IS_LOW_CARDINALITY = "count(DISTINCT value) <= 10"
_STRUCTURE_HISTOGRAMS = sql.histogram(
    sql.unpivot("features", STRUCTURE_COUNTS, "DOUBLE"),
    bins=f"if({_IS_LOW_CARDINALITY}, max(value) + 1, least(count(DISTINCT value), 30))",
    low=f"if({_IS_LOW_CARDINALITY}, 0, min(value))",
    high=f"if({_IS_LOW_CARDINALITY}, max(value) + 1, max(value))",
)

BLOCK_COUNT_HISTOGRAMS_SQL = f"""{_FEATURES_CTE}
SELECT * RENAME (n_rows AS n_runs) FROM ({_STRUCTURE_HISTOGRAMS})"""

FAILURE_FEATURE_PROFILE_SQL = f"""{_FEATURES_CTE}
SELECT feature, count(value) AS n_values,
    CASE WHEN feature <> 'avg_historical_duration' THEN count(DISTINCT value) END AS n_distinct,
    avg(value) AS mean, stddev_samp(value) AS std, min(value) AS minimum,
    quantile_cont(value, 0.25) AS p25, median(value) AS median, quantile_cont(value, 0.75) AS p75,
    max(value) AS maximum, count(*) FILTER (value = 0) AS n_zero,
    count(*) FILTER (value > 0) AS n_positive, 100 * n_zero / nullif(n_values, 0) AS zero_percent
FROM ({sql.unpivot("features", NUMERIC_FEATURES, "DOUBLE")}) GROUP BY feature"""

FAILURE_CORRELATION_MATRIX_SQL = sql.correlation_matrix(
    RUN_FAILURE_FEATURES_SQL, "execution_id", ["failed", *NUMERIC_FEATURES]
)

RUN_HISTORY_REFRESH_SQL = f"""
SELECT run_id, report_id, count(*) OVER recent AS historical_executions,
    count(*) FILTER (failed = 1) OVER recent AS historical_failure_count,
    CASE WHEN is_new THEN 'inserted' WHEN bool_or(is_new) OVER recent THEN 'updated'
        ELSE 'kept' END AS merge_action
FROM (SELECT *, logged_at >= TIMESTAMP '2025-12-01' AS is_new FROM ({FINISHED_RUNS_SQL}))
WINDOW recent AS {_LOOKBACK_WINDOW}"""
