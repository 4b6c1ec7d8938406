"""Exploratory reports on categorical subscriber features and their association with churn."""

from pyspark.sql import DataFrame, SparkSession

from oddsmith.jobs import job
from oddsmith.operators.association import mutual_information
from oddsmith.operators.profiling import describe_categorical, value_counts
from oddsmith.operators.rates import group_risk
from oddsmith.plans.subscribers.features import (
    CATEGORICAL_COLUMNS,
    LABEL,
    subscriber_cleaning,
)
from oddsmith.sources.tables import read_table

GROUPING_COLUMNS = (*CATEGORICAL_COLUMNS, "seniorcitizen")


@job
def subscriber_value_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Compute value counts and shares for each raw categorical column, and flag the mode."""
    return value_counts(
        read_table(spark, tables, "subscribers"), [*CATEGORICAL_COLUMNS, LABEL]
    )


@job
def subscriber_category_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return the non-null count, distinct count and mode of each cleaned categorical column."""
    return describe_categorical(subscriber_cleaning(spark, tables), CATEGORICAL_COLUMNS)


@job
def subscriber_group_risk(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each category's churn rate with the overall rate, as a difference and a risk ratio."""
    return group_risk(
        subscriber_cleaning(spark, tables), GROUPING_COLUMNS, LABEL
    ).selectExpr(
        "feature", "category", "n_rows", "rate as churn_rate", "difference", "risk"
    )


@job
def subscriber_mutual_information(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the categorical features by their mutual information with churn."""
    return mutual_information(
        subscriber_cleaning(spark, tables), GROUPING_COLUMNS, LABEL
    )
