"""Reference SQL for the model-independent parts of the forecast jobs."""

from oddsmith.plans.run_duration.sql import RUN_DURATION_FEATURES_SQL
from oddsmith.plans.run_failure.sql import RUN_FAILURE_FEATURES_SQL

RUN_FORECAST_AUDIT_SQL = """
SELECT run_id,
    CASE WHEN actual IS NULL THEN 'no_outcome' WHEN probability IS NULL THEN 'no_forecast'
        ELSE 'matched' END AS match_status,
    probability, (probability >= 0.5)::INT AS prediction, actual, prediction = actual AS correct
FROM (
    SELECT run_id, actual, avg(actual) OVER (
        PARTITION BY report_id ORDER BY started_at
        RANGE BETWEEN INTERVAL 60 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    ) AS probability
    FROM (
        SELECT DISTINCT run_id, report_id, started_at,
            CASE run_status WHEN 'failed' THEN 1 WHEN 'success' THEN 0 END AS actual
        FROM runs))
WHERE actual IS NOT NULL OR probability IS NOT NULL"""

# The run log as of the start of 2026, plus one synthetic run per report at that timestamp.
# Synthetic runs are identified by a non-null workspace ID.
_WITH_NEXT_RUNS = """
WITH runs AS (
    SELECT * REPLACE (NULL::BIGINT AS workspace_id) FROM main.runs
    WHERE logged_at < TIMESTAMP '2026-01-01'
    UNION ALL BY NAME
    SELECT object_id AS run_id, object_id AS report_id, 0 AS workspace_id,
        TIMESTAMP '2026-01-01' AS started_at, 0 AS duration_seconds, 'success' AS run_status,
        1 AS is_scheduled, 0 AS is_rerun
    FROM workspace_objects WHERE kind = 'report')"""

NEXT_RUN_FAILURE_FEATURES_SQL = f"""{_WITH_NEXT_RUNS}
SELECT * RENAME (execution_id AS report_id) FROM ({RUN_FAILURE_FEATURES_SQL})
WHERE workspace_hash IS NOT NULL"""

NEXT_RUN_DURATION_FEATURES_SQL = f"""{_WITH_NEXT_RUNS}
SELECT * RENAME (run_id AS report_id) FROM ({RUN_DURATION_FEATURES_SQL})
WHERE workspace_hash IS NOT NULL"""
