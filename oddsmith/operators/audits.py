"""Reconcile stored predictions with ground-truth labels from a separate table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.values import finite_or_null
from oddsmith.operators.classification import DECISION_THRESHOLD, prediction_audit

MATCHED = "matched"
NO_OUTCOME = "no_outcome"
NO_FORECAST = "no_forecast"


def audit_predictions(
    predictions: DataFrame,
    labels: DataFrame,
    key: str,
    score: str,
    label: str,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Full outer join predictions to labels and return `prediction_audit` with a `match_status`.

    Unmatched keys have a null `correct`. Rows with a null key or a missing value are dropped. Both
    sides are deduplicated to prevent join fan-out; conflicting values for the same key within
    either table raise an error.
    """
    scores_df = _deduplicate_by_key(
        predictions, key, finite_or_null(score).cast("double"), "probability"
    )
    actuals_df = _deduplicate_by_key(labels, key, F.col(label).cast("int"), "actual")
    joined_df = scores_df.join(actuals_df, key, "full")
    audit_df = prediction_audit(joined_df, key, "actual", "probability", threshold)
    status = F.when(F.isnull("actual"), NO_OUTCOME).when(
        F.isnull("probability"), NO_FORECAST
    )
    non_key_cols = audit_df.drop(key).columns
    return audit_df.select(
        key, status.otherwise(MATCHED).alias("match_status"), *non_key_cols
    )


def audit_summary(audit_df: DataFrame) -> DataFrame:
    """Count keys by match status and compute accuracy over the matched keys."""
    statuses = (MATCHED, NO_OUTCOME, NO_FORECAST)
    counts = (
        F.count_if(F.col("match_status") == name).alias(f"n_{name}")
        for name in statuses
    )
    return audit_df.agg(*counts, F.avg(F.col("correct").cast("int")).alias("accuracy"))


def _deduplicate_by_key(df: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    message = F.format_string(
        "Different values of %s for %s %s", F.lit(name), F.lit(key), key
    )
    conflict_error = F.raise_error(message)
    unique_value = F.when(F.min(name) == F.max(name), F.min(name)).otherwise(
        conflict_error
    )
    return (
        df.select(key, value.alias(name))
        .dropna()
        .groupBy(key)
        .agg(unique_value.alias(name))
    )
