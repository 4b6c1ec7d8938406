"""Reference SQL queries for the run duration jobs."""

from oddsmith.plans import sql
from oddsmith.plans.run_duration.features import FEATURES
from oddsmith.plans.run_log.sql import (
    DISTINCT_RUNS_SQL,
    EARLIER_RUNS_WINDOW,
    TIMED_RUNS_SQL,
)

_COUNTED_BLOCK_TYPES = "sql tableau email slack parameter code plotly kpi api writeback conditional loop ai"
_HEAVY_TYPES = ("sql", "tableau", "email", "slack", "code", "writeback")
_DIMENSIONS = ("start_hour", "day_of_week", "month", "is_weekend")
_CALENDAR_COLUMNS = """
    hour(started_at)::INT AS start_hour, dayofweek(started_at)::INT AS day_of_week,
    month(started_at)::INT AS month, (dayofweek(started_at) IN (0, 6))::INT AS is_weekend"""

RUN_DURATION_FEATURES_SQL = f"""
WITH composition AS (
    SELECT report_id, count(*) AS total_blocks,
        {sql.format_each("count(*) FILTER (block_type = '{}') AS {}_blocks", _COUNTED_BLOCK_TYPES.split())},
        count(*) FILTER (block_type IN ('storage', 'sftp')) AS storage_blocks
    FROM blocks GROUP BY report_id)
SELECT run_id, md5(report_id::VARCHAR) AS page_hash, md5(workspace_id::VARCHAR) AS workspace_hash,
    run_status, duration_seconds, {_CALENDAR_COLUMNS},
    (start_hour BETWEEN 9 AND 17)::INT AS is_business_hours,
    coalesce(COLUMNS('.*_blocks'), 0)::INT AS '\\0',
    count(*) OVER earlier AS historical_run_count,
    coalesce(avg(duration_seconds) OVER earlier, 0) AS historical_avg_duration,
    coalesce(median(duration_seconds) OVER earlier, 0) AS historical_median_duration,
    coalesce(stddev_samp(duration_seconds) OVER earlier, 0) AS historical_stddev_duration,
    coalesce(avg(failed) OVER earlier, 0) AS historical_failure_rate
FROM ({TIMED_RUNS_SQL}) LEFT JOIN composition USING (report_id)
WINDOW earlier AS {EARLIER_RUNS_WINDOW}"""

DURATION_FEATURE_CORRELATIONS_SQL = f"""
WITH features AS MATERIALIZED ({RUN_DURATION_FEATURES_SQL})
SELECT feature, {sql.correlation("value", "duration_seconds")} AS correlation,
    row_number() OVER (ORDER BY round(correlation, 9) DESC NULLS LAST, feature)::INT AS place
FROM ({sql.unpivot("features", FEATURES, "DOUBLE", "duration_seconds")}) GROUP BY feature"""

_SCALES = f"""
SELECT unnest(['raw', 'log1p']) AS feature,
    unnest([duration_seconds, ln(1 + duration_seconds)]) AS value
FROM ({DISTINCT_RUNS_SQL}) WHERE duration_seconds >= 0"""

DURATION_DISTRIBUTION_SQL = f"""
SELECT feature AS scale, count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS minimum,
    {sql.format_each("quantile_cont(value, 0.{}) AS p{}", (25, 50, 75, 90, 95, 99))},
    max(value) AS maximum,
    CASE WHEN n_values > 2 THEN if(minimum = maximum, 0, skewness(value)) END AS skewness
FROM ({_SCALES} UNION ALL VALUES ('raw', NULL), ('log1p', NULL)) GROUP BY feature"""

DURATION_HISTOGRAMS_SQL = f"""
SELECT * RENAME (feature AS scale, n_rows AS n_runs)
FROM ({sql.histogram(_SCALES, "if(feature = 'raw', 100, 50)")})"""

DURATION_BY_CALENDAR_SQL = f"""
WITH dated AS MATERIALIZED (SELECT duration_seconds, {_CALENDAR_COLUMNS} FROM ({TIMED_RUNS_SQL}))
SELECT feature AS dimension, value AS dimension_value, count(*) AS n_runs,
    avg(duration_seconds) AS mean_duration, median(duration_seconds) AS median_duration
FROM ({sql.unpivot("dated", _DIMENSIONS, "INT", "duration_seconds")}) GROUP BY 1, 2"""

_HAS_TYPE = """
    SELECT '{}' AS block_type, duration_seconds,
        report_id IN (SELECT report_id FROM blocks WHERE blocks.block_type = '{}') AS has_type
    FROM timed"""

BLOCK_PRESENCE_IMPACT_SQL = f"""
WITH timed AS MATERIALIZED ({TIMED_RUNS_SQL})
SELECT block_type, count(*) FILTER (has_type) AS runs_with,
    count(*) FILTER (NOT has_type) AS runs_without,
    avg(duration_seconds) FILTER (has_type) AS mean_with,
    avg(duration_seconds) FILTER (NOT has_type) AS mean_without,
    mean_with - mean_without AS impact,
    row_number() OVER (ORDER BY impact DESC NULLS LAST, block_type)::INT AS place
FROM ({sql.format_each(_HAS_TYPE, _HEAVY_TYPES, " UNION ALL ")}) GROUP BY block_type"""

_RESIDUALS = f"""
SELECT workspace_id, duration_seconds AS actual, 'residual' AS feature,
    duration_seconds - avg(duration_seconds) OVER {EARLIER_RUNS_WINDOW} AS value
FROM ({TIMED_RUNS_SQL}) QUALIFY value IS NOT NULL"""

DURATION_BASELINE_ERRORS_SQL = f"""
SELECT workspace_id, count(*) AS n_runs, sqrt(avg(value * value)) AS rmse, avg(abs(value)) AS mae,
    CASE WHEN min(actual) < max(actual) THEN 1 - avg(value * value) / var_pop(actual) END AS r2,
    100 * avg(abs(value / (actual + 1e-8))) AS mape
FROM ({_RESIDUALS}) GROUP BY workspace_id"""

DURATION_RESIDUAL_PROFILE_SQL = f"""
WITH residuals AS MATERIALIZED ({_RESIDUALS})
SELECT bin, lower_edge, upper_edge, n_rows AS n_runs, mean, std, minimum, maximum
FROM ({sql.histogram("FROM residuals", "50")})
JOIN (
    SELECT feature, avg(value) AS mean, stddev_pop(value) AS std, min(value) AS minimum,
        max(value) AS maximum
    FROM residuals GROUP BY feature) USING (feature)"""

_NUMERIC_TERMS = ("intercept", *FEATURES, "duration_seconds")
_CATEGORIES = ("page_hash", "workspace_hash", "start_date")

RUN_DURATION_WIDE_GRAM_SQL = f"""
WITH features AS MATERIALIZED (
    SELECT *, 1 AS intercept FROM ({RUN_DURATION_FEATURES_SQL})
    JOIN (SELECT DISTINCT run_id, started_at::DATE AS start_date FROM runs) USING (run_id)),
terms AS MATERIALIZED (
    SELECT run_id, feature AS term, value
    FROM ({sql.unpivot("features", _NUMERIC_TERMS, "DOUBLE", "run_id")})
    UNION ALL SELECT run_id, feature || '=' || value, 1
    FROM ({sql.unpivot("features", _CATEGORIES, "VARCHAR", "run_id")}))
SELECT a.term AS row_term, b.term AS column_term, sum(a.value * b.value) AS product_sum
FROM terms a JOIN terms b USING (run_id) WHERE a.term <= b.term GROUP BY 1, 2"""
