"""Regression metrics and residual analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.values import finite_or_null
from oddsmith.operators.histograms import histogram
from oddsmith.operators.joins import join_single_row
from oddsmith.runtime import materialize

# Added to the MAPE denominator to avoid division by zero when the actual value is 0.
PERCENTAGE_EPSILON = 1e-8


def _residuals(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    residual = finite_or_null(F.col(actual).cast("double") - F.col(predicted)).alias(
        "residual"
    )
    return df.select(*by, F.col(actual).alias("actual"), residual).dropna(
        subset="residual"
    )


def regression_metrics(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute RMSE, MAE, R-squared and MAPE. R-squared is null if all actual values are equal."""
    residual = F.col("residual")
    mse = F.avg(residual * residual)
    r2 = 1 - F.try_divide(mse, F.var_pop("actual"))
    relative_error = F.try_divide(residual, F.col("actual") + PERCENTAGE_EPSILON)
    return (
        _residuals(df, actual, predicted, by)
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            F.sqrt(mse).alias("rmse"),
            F.avg(F.abs(residual)).alias("mae"),
            F.when(F.min("actual") < F.max("actual"), r2).alias("r2"),
            (100 * F.avg(F.abs(relative_error))).alias("mape"),
        )
    )


def residual_profile(
    df: DataFrame, actual: str, predicted: str, bins: int = 50
) -> DataFrame:
    """Return a histogram of residuals (actual - predicted), with summary statistics on each row."""
    residuals = materialize(_residuals(df, actual, predicted).select("residual"))
    summary_stats = residuals.agg(
        F.avg("residual").alias("mean"),
        F.stddev_pop("residual").alias("std"),
        F.min("residual").alias("minimum"),
        F.max("residual").alias("maximum"),
    )
    bin_counts = histogram(residuals, ["residual"], bins, by_edges=True).drop("feature")
    return join_single_row(bin_counts, summary_stats)
