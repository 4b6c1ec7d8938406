"""Profiles, samples and splits of the run log, and an audit of block settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions.times import month_start
from oddsmith.functions.values import nested_literal
from oddsmith.jobs import job
from oddsmith.operators.cleaning import column_roles, filter_json_field
from oddsmith.operators.distributions import group_stats, quantiles
from oddsmith.operators.history import hours_since_last_success
from oddsmith.operators.ordering import ordered_slice
from oddsmith.operators.profiling import (
    approximate_distinct_profile,
    distinct_profile,
    null_profile,
)
from oddsmith.operators.splits import SPLIT, check_splits, random_split, split_summary
from oddsmith.plans.run_log.selections import deduplicate_runs, finished_runs
from oddsmith.runtime import materialize
from oddsmith.sources.outputs import Outputs
from oddsmith.sources.tables import read_table

ID_COLUMNS = ("run_id", "report_id", "workspace_id")
# The duration is known only after the run.
NON_FEATURE_COLUMNS = (*ID_COLUMNS, "started_at", "logged_at", "duration_seconds")


@job
def run_column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Report the role, missing count and distinct count of each column in the raw run log."""
    runs = read_table(spark, tables, "runs")
    roles = nested_literal(
        column_roles(runs, "run_status", NON_FEATURE_COLUMNS), "map<string, string>"
    )
    profile = null_profile(runs).join(
        distinct_profile(runs, runs.columns), "column_name"
    )
    return profile.select(
        "column_name",
        roles[F.col("column_name")].alias("column_role"),
        "n_rows",
        "n_missing",
        "missing_percent",
        "n_distinct",
        "columns_with_missing",
    )


@job
def run_distinct_counts_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate distinct counts of IDs and error messages per month."""
    runs = read_table(spark, tables, "runs").withColumn(
        "month_start", month_start("started_at")
    )
    return approximate_distinct_profile(
        runs, [*ID_COLUMNS, "error_message"], ["month_start"]
    )


@job
def run_systematic_sample(
    spark: SparkSession, tables: str, step: int = 10
) -> DataFrame:
    """Sample every `step`-th distinct run, ordered by start time."""
    runs = deduplicate_runs(
        read_table(spark, tables, "runs"), "report_id", "started_at", "run_status"
    )
    return ordered_slice(runs, ["started_at", "run_id"], step=step)


@job
def run_success_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Compute quantiles of hours since the report's last success, grouped by run outcome."""
    runs = finished_runs(read_table(spark, tables, "runs"), "report_id", "started_at")
    gaps = hours_since_last_success(
        runs, "report_id", "started_at", F.col("failed") == 0
    )
    probs = {"median_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    return quantiles(gaps, "hours_since_last_success", probs, ["failed"])


@job
def run_split_summary(
    spark: SparkSession, tables: str, output: str | None = None, seed: int = 1
) -> DataFrame:
    """Split finished runs 60/20/20, write them partitioned by split, and summarize each split."""
    run_log = read_table(spark, tables, "runs")
    runs = materialize(
        finished_runs(run_log, "report_id", "started_at", "duration_seconds")
    )
    split_runs = Outputs.at(spark, output).table(
        "runs", random_split(runs, "run_id", seed), [SPLIT]
    )
    check_splits(split_runs, "run_id")
    duration_stats = group_stats(split_runs, [SPLIT], "duration_seconds")
    return (
        split_summary(split_runs, "failed", "started_at")
        .join(duration_stats, SPLIT, "left")
        .selectExpr(
            SPLIT,
            "n_rows as n_runs",
            "share",
            "first_date",
            "last_date",
            "target_mean as failure_rate",
            "mean as mean_duration",
            "median as median_duration",
        )
    )


@job
def block_integration_audit(
    spark: SparkSession,
    tables: str,
    block_type: str = "slack",
    expected: str = "hub-main",
) -> DataFrame:
    """List blocks of `block_type` whose configured `integration_id` differs from `expected`."""
    blocks = read_table(spark, tables, "blocks").filter(
        F.col("block_type") == block_type
    )
    mismatched_blocks = filter_json_field(
        blocks, "content_json", "integration_id", lambda v: v != expected
    )
    return mismatched_blocks.select(
        "block_id", "workspace_id", "report_id", "integration_id"
    )
