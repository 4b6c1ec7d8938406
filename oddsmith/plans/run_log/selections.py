"""Shared run filters. The log contains duplicate rows, so each filter deduplicates by `run_id`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.values import finite_or_null, to_flag
from oddsmith.operators.copies import deduplicate_by_key

FINISHED_STATUSES = ("success", "failed")
TERMINAL_STATUSES = (*FINISHED_STATUSES, "cancelled")


def deduplicate_runs(runs: DataFrame, *cols: Column | str) -> DataFrame:
    """Return one row per run, with `run_id` and the given columns."""
    return deduplicate_by_key(runs.select("run_id", *cols), "run_id")


def _failed_flag() -> Column:
    return to_flag(F.col("run_status") == "failed").alias("failed")


def finished_runs(runs: DataFrame, *cols: Column | str) -> DataFrame:
    """Return distinct runs that succeeded or failed, with the `failed` label."""
    return deduplicate_runs(
        runs.filter(F.col("run_status").isin(*FINISHED_STATUSES)), _failed_flag(), *cols
    )


def select_timed_runs(runs: DataFrame, *cols: Column | str) -> DataFrame:
    """Return distinct terminal runs that have a finite `duration_seconds`, with the `failed` flag."""
    timed_runs = runs.filter(
        F.col("run_status").isin(*TERMINAL_STATUSES)
        & finite_or_null("duration_seconds").isNotNull()
    )
    return deduplicate_runs(timed_runs, "duration_seconds", _failed_flag(), *cols)
