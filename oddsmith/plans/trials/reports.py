"""Exploratory reports on trial conversion."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.jobs import job
from oddsmith.operators.association import target_correlation
from oddsmith.operators.cleaning import select_features
from oddsmith.operators.histograms import adaptive_histogram, clamped_bins
from oddsmith.operators.rates import bucket_rates, rate_over_time, segment_rates
from oddsmith.plans.trials.features import (
    LABEL,
    NO_EVENT_HOURS,
    NON_FEATURE_COLUMNS,
    get_first_trials,
    read_trial_features,
)
from oddsmith.runtime import materialize
from oddsmith.sources.tables import read_table

# Inclusive upper bound on invited users for each team size bucket.
TEAM_SIZE_BUCKETS = {
    "invited_0": 0,
    "invited_1": 1,
    "invited_2-3": 3,
    "invited_4-5": 5,
    "invited_6-10": 10,
    "invited_11+": math.inf,
}
_CONVERSION_COUNTS = ("n_rows as n_trials", "rate as conversion_rate")


def _feature_names(trials: DataFrame) -> list[str]:
    return select_features(trials, exclude=[*NON_FEATURE_COLUMNS, LABEL]).columns


@job
def trial_segment_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the conversion rate for key trial segments and each team size bucket."""
    segments = {
        "executed_within_24h": F.col("activated_day1") == 1,
        "never_executed": F.col("hours_to_first_execution") >= NO_EVENT_HOURS,
        "generic_email": F.col("is_generic_email") == 1,
        "business_email": F.col("is_generic_email") == 0,
        "has_bigquery": F.col("has_bigquery") == 1,
        "has_snowflake": F.col("has_snowflake") == 1,
        "has_schedule": F.col("schedules_created") > 0,
        "no_schedule": F.col("schedules_created") == 0,
    }
    trials = materialize(read_trial_features(spark, tables))
    edges = [-1, *TEAM_SIZE_BUCKETS.values()]
    team_size_rates = bucket_rates(
        trials, "users_invited", edges, list(TEAM_SIZE_BUCKETS), LABEL
    )
    rates = segment_rates(trials, segments, LABEL).unionByName(team_size_rates)
    return rates.selectExpr("segment", *_CONVERSION_COUNTS)


@job
def trial_conversion_over_time(spark: SparkSession, tables: str) -> DataFrame:
    """Compute trial counts and conversion rates by start month and by start weekday."""
    trials = get_first_trials(read_table(spark, tables, "subscriptions"))
    rates = rate_over_time(trials, "trial_start", LABEL, ["month", "weekday"])
    return rates.selectExpr("grain", "period", "period_order", *_CONVERSION_COUNTS)


@job
def trial_feature_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the trial features by their correlation with conversion, highest first."""
    trials = read_trial_features(spark, tables)
    return target_correlation(trials, _feature_names(trials), LABEL)


@job
def trial_feature_histograms(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a histogram of each trial feature, with 10 to 30 bins depending on its cardinality."""
    trials = read_trial_features(spark, tables)
    bins = adaptive_histogram(trials, _feature_names(trials), clamped_bins)
    return bins.withColumnRenamed("n_rows", "n_trials")
