"""Preprocessing of telecom subscriber data for churn models."""

from pyspark.sql import DataFrame, SparkSession

from oddsmith.jobs import job
from oddsmith.operators.cleaning import (
    binarize_label,
    coerce_numeric,
    fill_values,
    normalize_strings,
)
from oddsmith.operators.reshaping import column_names
from oddsmith.sources.tables import SCHEMAS, read_table

KEY, LABEL = "customerid", "churn"
NUMERIC_COLUMNS = ("seniorcitizen", "tenure", "monthlycharges", "totalcharges")
CATEGORICAL_COLUMNS = tuple(
    name
    for name in column_names(SCHEMAS["subscribers"])
    if name not in (KEY, LABEL, *NUMERIC_COLUMNS)
)


@job
def subscriber_cleaning(spark: SparkSession, tables: str) -> DataFrame:
    """Normalize categories, cast charges, zero-fill missing numbers and binarize the churn label."""
    raw_df = read_table(spark, tables, "subscribers")
    normalized_df = coerce_numeric(
        normalize_strings(raw_df, [*CATEGORICAL_COLUMNS, LABEL]), ["totalcharges"]
    )
    return binarize_label(
        fill_values(normalized_df, dict.fromkeys(NUMERIC_COLUMNS, 0)), LABEL, "yes"
    )
