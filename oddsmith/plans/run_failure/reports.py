"""Exploratory analysis of run failures: rates, time trends and correlated features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions.bands import FAILURE_RISK, risk_band
from oddsmith.functions.values import normalize_flag
from oddsmith.jobs import job
from oddsmith.operators.association import correlation_matrix
from oddsmith.operators.derived import calendar_features
from oddsmith.operators.distributions import sparsity_profile
from oddsmith.operators.histograms import adaptive_histogram
from oddsmith.operators.history import lookback_history
from oddsmith.operators.rates import (
    class_balance,
    group_risk,
    rate_over_time,
    top_category_rates,
)
from oddsmith.plans.run_failure.features import (
    CALENDAR_FEATURES,
    INPUT_TABLES,
    LABEL,
    NUMERIC_FEATURES,
    STRUCTURE_COUNTS,
    read_failure_features,
    with_report_structure,
)
from oddsmith.plans.run_log.selections import finished_runs
from oddsmith.sources.tables import read_table

CONTEXT_FEATURES = (
    "hour_of_day",
    "day_of_week",
    "is_weekend",
    "is_business_hours",
    "is_scheduled",
    "is_rerun",
)
_FAILURE_COUNTS = ("n_rows as n_runs", "n_positive as n_failed", "rate as failure_rate")


def _read_runs_with_structure(spark: SparkSession, tables: str) -> DataFrame:
    """Read finished runs with their report structure, skipping the expensive history features."""
    runs, blocks, objects = (read_table(spark, tables, name) for name in INPUT_TABLES)
    return with_report_structure(finished_runs(runs, "report_id"), blocks, objects)


@job
def failure_by_history_band(spark: SparkSession, tables: str) -> DataFrame:
    """Compute run failure rates by the risk band of the report's trailing 60-day failure rate."""
    runs = finished_runs(read_table(spark, tables, "runs"), "report_id", "started_at")
    history = lookback_history(runs, "report_id", "started_at", LABEL)
    banded_runs = history.withColumn(
        "risk_level", risk_band("historical_failure_rate", FAILURE_RISK)
    )
    risks = group_risk(banded_runs, ["risk_level"], LABEL)
    return risks.selectExpr("category as risk_level", *_FAILURE_COUNTS, "risk")


@job
def failure_class_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Count failures and successes per workspace, and include the overall failure rate."""
    runs = finished_runs(read_table(spark, tables, "runs"), "workspace_id")
    return class_balance(runs, LABEL, ["workspace_id"]).selectExpr(
        "workspace_id",
        "n_positive as n_failed",
        "n_negative as n_success",
        "rate as failure_rate",
        "odds as failed_to_success",
        "overall_rate as overall_failure_rate",
    )


@job
def failure_rate_over_time(spark: SparkSession, tables: str) -> DataFrame:
    """Compute run volume and failure rate by start day, month and weekday."""
    runs = finished_runs(read_table(spark, tables, "runs"), "started_at")
    rates = rate_over_time(runs, "started_at", LABEL)
    return rates.selectExpr("grain", "period", "period_order", *_FAILURE_COUNTS)


@job
def failure_rate_by_context(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the failure rate by calendar feature and by the scheduled and rerun flags."""
    flags = (normalize_flag(name).alias(name) for name in ("is_scheduled", "is_rerun"))
    runs = finished_runs(read_table(spark, tables, "runs"), "started_at", *flags)
    risks = group_risk(
        calendar_features(runs, "started_at", CALENDAR_FEATURES),
        CONTEXT_FEATURES,
        LABEL,
    )
    return risks.selectExpr(
        "feature", "int(category) as feature_value", *_FAILURE_COUNTS, "risk"
    )


@job
def database_failure_rates(
    spark: SparkSession, tables: str, top: int = 20
) -> DataFrame:
    """Compute failure rates for the `top` most frequent combinations of database types."""
    rates = top_category_rates(
        _read_runs_with_structure(spark, tables), "database_types", LABEL, top
    )
    return rates.selectExpr("database_types", *_FAILURE_COUNTS, "place")


@job
def block_count_histograms(spark: SparkSession, tables: str) -> DataFrame:
    """Build a histogram of runs for each report structure count, using adaptive binning."""
    bins = adaptive_histogram(
        _read_runs_with_structure(spark, tables), STRUCTURE_COUNTS
    )
    return bins.withColumnRenamed("n_rows", "n_runs")


@job
def failure_feature_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the distribution and sparsity of each numeric feature."""
    profile = sparsity_profile(read_failure_features(spark, tables), NUMERIC_FEATURES)
    # Floating-point error can make equal means differ, so their distinct count is meaningless.
    is_countable = F.col("feature") != "avg_historical_duration"
    return profile.withColumn("n_distinct", F.when(is_countable, F.col("n_distinct")))


@job
def failure_correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute pairwise correlations among the numeric features and the label."""
    return correlation_matrix(
        read_failure_features(spark, tables), [LABEL, *NUMERIC_FEATURES]
    )
