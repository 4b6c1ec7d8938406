"""Exploratory analysis of run durations: skew, seasonality and baseline forecast accuracy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.jobs import job
from oddsmith.operators.association import presence_impact, target_correlation
from oddsmith.operators.derived import calendar_features
from oddsmith.operators.distributions import (
    approximate_percentiles,
    group_stats,
    raw_and_log_scales,
    skewness_profile,
)
from oddsmith.operators.histograms import histogram
from oddsmith.operators.history import with_prior_mean
from oddsmith.operators.regression import regression_metrics, residual_profile
from oddsmith.operators.relations import with_child_counts
from oddsmith.operators.reshaping import stack
from oddsmith.plans.run_duration.features import (
    CALENDAR_FEATURES,
    FEATURES,
    TARGET,
    read_duration_features,
)
from oddsmith.plans.run_log.selections import deduplicate_runs, select_timed_runs
from oddsmith.sources.tables import read_table

PERCENTILES = (25, 50, 75, 90, 95, 99)
RAW_BINS, LOG_BINS = 100, 50
CALENDAR_DIMENSIONS = ("start_hour", "day_of_week", "month", "is_weekend")
HEAVY_BLOCK_TYPES = ("sql", "tableau", "email", "slack", "code", "writeback")


@job
def duration_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Profile run durations with exact percentiles and skewness, on raw and log scales."""
    runs = deduplicate_runs(read_table(spark, tables, "runs"), TARGET)
    return skewness_profile(
        runs, TARGET, {f"p{percent}": percent / 100 for percent in PERCENTILES}
    )


@job
def duration_histograms(spark: SparkSession, tables: str) -> DataFrame:
    """Compute equal-width histograms of run duration on raw and log scales."""
    runs = deduplicate_runs(read_table(spark, tables, "runs"), TARGET)
    n_bins = F.when(F.col("feature") == "raw", RAW_BINS).otherwise(LOG_BINS)
    counts = histogram(runs, raw_and_log_scales(TARGET), n_bins)
    return counts.withColumnsRenamed({"feature": "scale", "n_rows": "n_runs"})


@job
def duration_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate duration percentiles per workspace using mergeable sketches."""
    runs = deduplicate_runs(read_table(spark, tables, "runs"), "workspace_id", TARGET)
    estimates = approximate_percentiles(runs, TARGET, PERCENTILES, ["workspace_id"])
    return estimates.selectExpr("workspace_id", "pct", "n_values as n_runs", "estimate")


@job
def duration_by_calendar(spark: SparkSession, tables: str) -> DataFrame:
    """Compute mean and exact median run duration by hour, day of week, month and weekend flag."""
    runs = select_timed_runs(read_table(spark, tables, "runs"), "started_at")
    keys = ("dimension", "dimension_value")
    calendar_df = calendar_features(runs, "started_at", CALENDAR_FEATURES)
    stats = group_stats(
        stack(calendar_df, CALENDAR_DIMENSIONS, "int", [TARGET], keys), keys, TARGET
    )
    return stats.toDF(*keys, "n_runs", "mean_duration", "median_duration")


@job
def block_presence_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Rank block types by the increase in mean run duration for reports that contain them."""
    reports = (
        select_timed_runs(read_table(spark, tables, "runs"), "report_id")
        .groupBy("report_id")
        .agg(F.count("*").alias("runs"), F.avg(TARGET).alias("mean_duration"))
    )
    count_exprs = {
        block_type: F.count_if(F.col("block_type") == block_type)
        for block_type in HEAVY_BLOCK_TYPES
    }
    reports = with_child_counts(
        reports, read_table(spark, tables, "blocks"), "report_id", count_exprs
    )
    impacts = presence_impact(
        reports, HEAVY_BLOCK_TYPES, "mean_duration", weight="runs"
    )
    return impacts.withColumnsRenamed(
        {
            "feature": "block_type",
            "rows_with": "runs_with",
            "rows_without": "runs_without",
        }
    )


@job
def duration_feature_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Rank features by their correlation with run duration, in descending order."""
    return target_correlation(read_duration_features(spark, tables), FEATURES, TARGET)


def _build_baseline_forecasts(
    spark: SparkSession, tables: str, *cols: str
) -> DataFrame:
    runs = select_timed_runs(
        read_table(spark, tables, "runs"), "report_id", "started_at", *cols
    )
    return with_prior_mean(runs, "report_id", "started_at", TARGET, "forecast")


@job
def duration_baseline_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Compute errors per workspace, using each report's historical mean duration as the forecast."""
    forecasts = _build_baseline_forecasts(spark, tables, "workspace_id")
    metrics = regression_metrics(forecasts, TARGET, "forecast", ["workspace_id"])
    return metrics.withColumnRenamed("n_rows", "n_runs")


@job
def duration_residual_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the residuals of run durations against each report's historical mean."""
    profile = residual_profile(
        _build_baseline_forecasts(spark, tables), TARGET, "forecast"
    )
    return profile.withColumnRenamed("n_rows", "n_runs")
