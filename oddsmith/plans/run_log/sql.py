"""Reference SQL queries for the run log jobs."""

from oddsmith.plans import sql
from oddsmith.plans.requests.sql import json_entries, last_value

DISTINCT_RUNS_SQL = f"""
SELECT DISTINCT * REPLACE ({sql.finite("duration_seconds")} AS duration_seconds),
    {sql.flag("run_status = 'failed'")} AS failed
FROM runs"""

FINISHED_RUNS_SQL = (
    f"FROM ({DISTINCT_RUNS_SQL}) WHERE run_status IN ('success', 'failed')"
)

TIMED_RUNS_SQL = f"""
FROM ({DISTINCT_RUNS_SQL})
WHERE run_status IN ('success', 'failed', 'cancelled') AND duration_seconds IS NOT NULL"""

EARLIER_RUNS_WINDOW = """(
    PARTITION BY report_id ORDER BY started_at
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)"""

HOURS_SINCE_LAST_SUCCESS = f"""(epoch_us(started_at)
    - max(epoch_us(started_at)) FILTER (failed = 0) OVER {EARLIER_RUNS_WINDOW}) / 3.6e9"""

_COLUMN_ROLES = {
    "run_id": "excluded",
    "report_id": "excluded",
    "workspace_id": "excluded",
    "started_at": "excluded",
    "duration_seconds": "excluded",
    "run_status": "target",
    "is_scheduled": "numeric",
    "is_rerun": "numeric",
    "error_message": "categorical",
    "logged_at": "excluded",
}
_COLUMN_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, '{role}' AS column_role, count(*) AS n_rows,
        count(*) - count({name}) AS n_missing,
        100 * n_missing / nullif(n_rows, 0) AS missing_percent,
        count(DISTINCT {name}) AS n_distinct FROM log"""
    for name, role in _COLUMN_ROLES.items()
)

RUN_COLUMN_PROFILE_SQL = f"""
WITH log AS (SELECT * REPLACE ({sql.finite("duration_seconds")} AS duration_seconds) FROM runs)
SELECT *, (count(*) FILTER (n_missing > 0) OVER ())::INT AS columns_with_missing
FROM ({_COLUMN_COUNTS})"""

RUN_SYSTEMATIC_SAMPLE_SQL = f"""
SELECT row_number() OVER (ORDER BY started_at, run_id) - 1 AS row_index,
    run_id, report_id, started_at, run_status
FROM ({DISTINCT_RUNS_SQL}) QUALIFY row_index % 10 = 0"""

RUN_SUCCESS_GAPS_SQL = f"""
SELECT failed, median(gap) AS median_hours, quantile_cont(gap, 0.9) AS p90_hours,
    quantile_cont(gap, 0.99) AS p99_hours
FROM (SELECT failed, {HOURS_SINCE_LAST_SUCCESS} AS gap FROM ({FINISHED_RUNS_SQL}))
WHERE gap IS NOT NULL GROUP BY failed"""

RUN_SPLIT_SUMMARY_SQL = f"""
SELECT split, count(*) AS n_runs, count(*) / sum(count(*)) OVER () AS share,
    min(started_at)::DATE AS first_date, max(started_at)::DATE AS last_date,
    avg(failed) AS failure_rate, avg(duration_seconds) AS mean_duration,
    median(duration_seconds) AS median_duration
FROM ({sql.with_split(FINISHED_RUNS_SQL, "run_id", 1)}) GROUP BY split"""

BLOCK_INTEGRATION_AUDIT_SQL = f"""
FROM (
    SELECT block_id, workspace_id, report_id,
        {last_value("'integration_id'")} ->> '$' AS integration_id
    FROM (SELECT *, {json_entries("content_json")} FROM blocks WHERE block_type = 'slack'))
WHERE integration_id <> 'hub-main'"""
