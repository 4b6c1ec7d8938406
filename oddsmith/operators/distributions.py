"""Exact quantiles and other summary statistics for numeric columns.

Spark's `percentile` and `median` collect a group's values in one task. This module instead counts
value frequencies and ranks them in chunks, so groups of any size are spread across the cluster.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.values import ColumnOrName, finite_or_null, zero_if_null
from oddsmith.operators.joins import join_lookup
from oddsmith.operators.ordering import RunningAggregate, running_totals
from oddsmith.operators.reshaping import (
    Columns,
    stack,
    stack_numeric,
    add_missing_groups,
)
from oddsmith.runtime import materialize

QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}
IQR_MULTIPLIER = 1.5


def value_frequencies(
    df: DataFrame, col: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `frequency` of each non-missing `value` per group."""
    values_df = df.select(
        *by, finite_or_null(col).cast("double").alias("value")
    ).dropna(subset="value")
    return values_df.groupBy(*by, "value").agg(F.count("*").alias("frequency"))


def describe_frequencies(
    freq_df: DataFrame, by: Sequence[str], probs: Mapping[str, float]
) -> DataFrame:
    """Compute per-group counts, moments, min, max and quantiles from `value_frequencies` output."""
    value = F.col("value")
    frequency = F.col("frequency")
    aggs = {
        "_below": RunningAggregate("frequency"),
        "_n": RunningAggregate("frequency", "all"),
        "_sum": RunningAggregate("_mass", "all"),
    }
    ranked_df = running_totals(
        freq_df.withColumn("_mass", value * frequency), by, "value", aggs
    )
    deviation = value - F.col("_sum") / F.col("_n")
    n = F.sum(frequency).cast("double")
    has_variance = F.count("*") > 1
    m2, m3 = (F.sum(frequency * deviation**power) / n for power in (2, 3))
    std = F.when(has_variance, F.sqrt(m2 * n / (n - 1))).when(n > 1, 0.0)
    skewness = F.when(
        has_variance, F.try_divide(m3, m2**1.5) * F.sqrt(n * (n - 1)) / (n - 2)
    )
    return ranked_df.groupBy(*by).agg(
        zero_if_null(F.sum(frequency)).alias("n_values"),
        F.count("*").alias("n_distinct"),
        (F.sum("_mass") / n).alias("mean"),
        std.alias("std"),
        F.min(value).alias("minimum"),
        *(_quantile(prob).alias(name) for name, prob in probs.items()),
        F.max(value).alias("maximum"),
        F.when(n > 2, zero_if_null(skewness)).alias("skewness"),
        zero_if_null(F.sum(F.when(value == 0, frequency))).alias("n_zero"),
        zero_if_null(F.sum(F.when(value > 0, frequency))).alias("n_positive"),
    )


def _quantile(prob: float) -> Column:
    """Linearly interpolate the sorted values at zero-based position `prob * (n - 1)`."""
    position = (F.col("_n") - 1) * float(prob)
    n_below, value = F.col("_below"), F.col("value")
    lower = F.max(F.when(n_below <= position, value))
    upper = F.max(F.when(n_below <= F.ceil(position), value))
    return lower + (upper - lower) * F.max(position % 1)


def quantiles(
    df: DataFrame, col: ColumnOrName, probs: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact quantiles of each group's non-missing values, one column per `probs` key."""
    return describe_frequencies(value_frequencies(df, col, by), by, probs).select(
        *by, *probs
    )


def approximate_percentiles(
    df: DataFrame,
    col: str,
    percents: Sequence[int],
    by: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles in one pass, with a relative rank error of at most `1 / accuracy`.

    The result has one `estimate` per group and `pct`.
    """
    probs = [percent / 100 for percent in percents]
    percentiles_df = (
        df.filter(finite_or_null(col).isNotNull())
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx(col, probs, accuracy).alias("_at"),
        )
    )
    estimates = F.explode(F.map_from_arrays(F.lit(list(percents)), "_at")).alias(
        "pct", "estimate"
    )
    return percentiles_df.select(*by, "n_values", estimates)


def _describe_columns(
    df: DataFrame, cols: Columns, probs: Mapping[str, float]
) -> DataFrame:
    freq_df = value_frequencies(stack_numeric(df, cols), "value", ["feature"])
    stats_df = describe_frequencies(freq_df, ["feature"], probs)
    count_cols = ["n_values", "n_distinct", "n_zero", "n_positive"]
    return add_missing_groups(stats_df, "feature", list(cols), zero=count_cols)


def describe_numeric(
    df: DataFrame, cols: Columns, probs: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute each feature's count, mean, sample stddev, min, max, quantiles and skewness."""
    return _describe_columns(df, cols, probs).drop("n_distinct", "n_zero", "n_positive")


def sparsity_profile(df: DataFrame, cols: Columns) -> DataFrame:
    """Compute each feature's summary statistics and its distinct, zero and positive counts."""
    zero_percent = F.try_divide(100.0 * F.col("n_zero"), "n_values")
    stats_df = _describe_columns(df, cols, QUARTILES)
    return stats_df.drop("skewness").withColumn("zero_percent", zero_percent)


def raw_and_log_scales(col: str) -> dict[str, Column]:
    """Return raw and log1p expressions for the column's non-negative values, for comparison."""
    value = F.when(F.col(col) >= 0, F.col(col))
    return {"raw": value, "log1p": F.log1p(value)}


def skewness_profile(
    df: DataFrame, col: str, probs: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Run `describe_numeric` on each `scale` to show whether a log transform reduces skewness."""
    stats_df = describe_numeric(df, raw_and_log_scales(col), probs)
    return stats_df.withColumnRenamed("feature", "scale")


def group_stats(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Compute the count, mean and exact median of each group's non-missing values."""
    stats_df = describe_frequencies(
        value_frequencies(df, value, by), by, {"median": 0.5}
    )
    return stats_df.select(*by, "n_values", "mean", "median")


def mode_fill_effect(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Report each feature's missing count, mode, and median before and after mode imputation."""
    value = F.col("value")
    frequency = F.col("frequency")
    counts = stack_numeric(df, cols).groupBy("feature", "value")
    counts = materialize(counts.agg(F.count("*").alias("frequency")))
    mode_entry = F.min(F.when(value.isNotNull(), F.struct(-frequency, value)))
    modes_df = counts.groupBy("feature").agg(
        F.sum(F.when(value.isNull(), frequency)).alias("n_filled"),
        mode_entry["value"].alias("fill_value"),
    )
    versions = {"median_before": value, "median_after": F.coalesce(value, "fill_value")}
    joined_df = counts.join(F.broadcast(modes_df), "feature")
    freq_df = (
        stack(
            joined_df,
            versions,
            "double",
            [*modes_df.columns, "frequency"],
            ("version", "value"),
        )
        .dropna(subset="value")
        .groupBy(*modes_df.columns, "version", "value")
        .agg(F.sum(frequency).alias("frequency"))
    )
    medians_df = describe_frequencies(
        freq_df, [*modes_df.columns, "version"], {"median": 0.5}
    )
    pivoted_df = (
        medians_df.groupBy(*modes_df.columns)
        .pivot("version", list(versions))
        .max("median")
    )
    return add_missing_groups(pivoted_df, "feature", cols, zero=["n_filled"])


def box_stats(df: DataFrame, cols: Columns, by: Sequence[str] = ()) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts (Tukey's fences) per feature and group."""
    keys = ["feature", *by]
    freq_df = materialize(value_frequencies(stack_numeric(df, cols, by), "value", keys))
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    quartiles_df = describe_frequencies(freq_df, keys, probs).select(
        *keys, "n_values", *probs
    )
    value = F.col("value")
    fence_offset = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    is_inlier = value.between(F.col("q1") - fence_offset, F.col("q3") + fence_offset)
    return (
        join_lookup(freq_df, quartiles_df, keys)
        .groupBy(*quartiles_df.columns)
        .agg(
            F.min(F.when(is_inlier, value)).alias("whisker_low"),
            F.max(F.when(is_inlier, value)).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("frequency"))).alias(
                "n_outliers"
            ),
        )
    )
