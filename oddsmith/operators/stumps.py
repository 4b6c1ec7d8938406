"""Decision stumps: find the feature threshold that best separates a target."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.values import finite_or_zero
from oddsmith.operators.ordering import (
    RunningAggregate,
    is_highest,
    is_lowest,
    running_totals,
)
from oddsmith.operators.reshaping import stack


def split_search(
    df: DataFrame, thresholds: Mapping[str, Sequence[float]], target: str
) -> DataFrame:
    """Evaluate each feature's candidate thresholds against a 0/1 target in a single scan.

    Missing values are treated as 0. Rows at or below the threshold go to the left child. A child's
    error is its minority class fraction, and `impurity` is the unweighted mean of both errors.
    """

    def aggregate_split_counts(feature: str, threshold: float) -> Column:
        is_left = finite_or_zero(feature) <= threshold
        is_positive = F.col(target) == 1
        return F.struct(
            F.lit(feature).alias("feature"),
            F.lit(threshold).alias("threshold"),
            F.count_if(is_left).alias("left_rows"),
            F.count_if(~is_left).alias("right_rows"),
            F.count_if(is_left & is_positive).alias("left_positive"),
            F.count_if(~is_left & is_positive).alias("right_positive"),
        )

    def compute_error_rate(side: str) -> Column:
        n_rows = F.col(f"{side}_rows")
        n_positive = F.col(f"{side}_positive")
        return F.try_divide(F.least(n_positive, n_rows - n_positive), n_rows)

    candidates = (
        aggregate_split_counts(name, value)
        for name, values in thresholds.items()
        for value in values
    )
    counts_df = df.agg(F.array(*candidates).alias("candidates")).select(
        F.inline("candidates")
    )
    return counts_df.select(
        "feature",
        "threshold",
        "left_rows",
        "right_rows",
        F.try_divide("left_positive", "left_rows").alias("left_share"),
        F.try_divide("right_positive", "right_rows").alias("right_share"),
        ((compute_error_rate("left") + compute_error_rate("right")) / 2).alias(
            "impurity"
        ),
    ).withColumn("is_best", is_lowest("impurity", "feature", "threshold"))


def best_variance_splits(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Find each feature's exact best split for a numeric target, treating missing values as 0.

    Every midpoint between adjacent values is a candidate. `variance_drop` is the reduction in the
    target's population variance, and `is_root` flags the root split of a regression tree.
    """
    value_stats_df = (
        stack(df, {name: finite_or_zero(name) for name in cols}, "double", [target])
        .groupBy("feature", "value")
        .agg(F.count("*").alias("rows"), F.sum(target).alias("total"))
    )
    running_aggs = {
        "previous": RunningAggregate("value", fold="max"),
        "left_rows": RunningAggregate("rows"),
        "left_total": RunningAggregate("total"),
        "right_rows": RunningAggregate("rows", "onward"),
        "right_total": RunningAggregate("total", "onward"),
    }
    candidates_df = running_totals(
        value_stats_df, ["feature"], "value", running_aggs
    ).filter(F.col("left_rows") > 0)
    left_mean = F.try_divide("left_total", "left_rows")
    right_mean = F.try_divide("right_total", "right_rows")
    left_share = F.col("left_rows") / (F.col("left_rows") + F.col("right_rows"))
    split = F.struct(
        (left_share * (1 - left_share) * (left_mean - right_mean) ** 2).alias(
            "variance_drop"
        ),
        (F.col("previous") / 2 + F.col("value") / 2).alias("threshold"),
        "left_rows",
        left_mean.alias("left_mean"),
        right_mean.alias("right_mean"),
    )
    best_df = (
        candidates_df.groupBy("feature")
        .agg(F.max(split).alias("best"))
        .select("feature", "best.*")
    )
    return best_df.withColumn("is_root", is_highest("variance_drop", "feature"))
