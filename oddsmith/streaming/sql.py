"""Reference SQL for each stream's output table after all input has been processed."""

from oddsmith.plans.leads.sql import LEAD_SCORING_BY_VERSION_SQL
from oddsmith.plans.run_log.sql import FINISHED_RUNS_SQL, TIMED_RUNS_SQL

LEAD_OUTREACH_STREAM_SQL = f"""
SELECT DISTINCT request_id, received_at, scored.model_version, conversion_probability
FROM ({LEAD_SCORING_BY_VERSION_SQL}) scored JOIN score_requests USING (request_id)
WHERE round(conversion_probability, 9) >= 0.5"""

DAILY_FAILURE_STREAM_SQL = f"""
SELECT workspace_id, started_at::DATE AS run_date, count(*) AS n_runs,
    count(*) FILTER (failed = 1) AS n_failed, avg(failed) AS failure_rate
FROM ({FINISHED_RUNS_SQL}) GROUP BY 1, 2"""

REPORT_HISTORY_STREAM_SQL = f"""
SELECT report_id, count(*) AS historical_run_count,
    avg(duration_seconds) AS historical_avg_duration,
    coalesce(stddev_samp(duration_seconds), 0) AS historical_stddev_duration,
    avg(failed) AS historical_failure_rate, max(started_at) AS last_started_at,
    max(started_at) FILTER (run_status = 'success') AS last_success_at
FROM ({TIMED_RUNS_SQL}) GROUP BY report_id"""
