"""Feature-target and pairwise feature association measures."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsmith.functions.values import finite_or_zero, zero_if_null
from oddsmith.operators.folding import as_matrix, fold_batches
from oddsmith.operators.joins import join_null_safe
from oddsmith.operators.ordering import place
from oddsmith.operators.reshaping import stack, stack_numeric, add_missing_groups
from oddsmith.runtime import checkpointed, materialize, small_frame

# Round to these decimal places before ranking, since further digits depend on summation order.
CORRELATION_PLACES = 9
INFORMATION_PLACES = 12


def class_mean_gap(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Compute each feature's class means and their gap as a percent of the negative class mean."""
    mean_neg, mean_pos = (
        F.avg(F.when(F.col(target) == label, F.col("value"))) for label in (0, 1)
    )
    gap = F.when(mean_neg != 0, 100 * (mean_pos - mean_neg) / mean_neg)
    gaps_df = (
        stack_numeric(df, cols, [target])
        .groupBy("feature")
        .agg(
            mean_neg.alias("mean_negative"),
            mean_pos.alias("mean_positive"),
            gap.when((mean_neg == 0) & mean_pos.isNotNull(), 0.0).alias("gap_percent"),
        )
    )
    return add_missing_groups(gaps_df, "feature", cols)


def target_correlation(
    df: DataFrame, cols: Sequence[str], target: str, by_abs: bool = False
) -> DataFrame:
    """Rank features by Pearson correlation with the target (null if either is constant)."""
    has_variance = (F.min("value") < F.max("value")) & (F.min(target) < F.max(target))
    std_product = F.stddev_pop("value") * F.stddev_pop(target)
    correlation = F.try_divide(F.covar_pop("value", target), std_product)
    correlations_df = (
        stack_numeric(df, cols, [target])
        .dropna()
        .groupBy("feature")
        .agg(F.when(has_variance, correlation).alias("correlation"))
    )
    sort_key = F.round(
        F.abs("correlation") if by_abs else "correlation", CORRELATION_PLACES
    )
    rank = place(sort_key.desc_nulls_last(), "feature")
    return add_missing_groups(correlations_df, "feature", cols).withColumn(
        "place", rank
    )


def presence_impact(
    df: DataFrame, cols: Sequence[str], value: str, weight: str | None = None
) -> DataFrame:
    """Rank count features by the difference in mean `value` between positive and zero counts.

    `weight` is an optional frequency weight for pre-aggregated rows whose `value` is a mean.
    """
    weighted_df = df.select(
        *cols,
        F.col(value).alias("_value"),
        (F.col(weight) if weight else F.lit(1)).alias("_rows"),
    )

    row_weight = F.when(F.isnotnull("_value"), F.col("_rows"))
    group_weights = {
        "with": F.when(F.col("value") > 0, row_weight),
        "without": F.when(F.col("value") == 0, row_weight),
    }
    counts = (
        zero_if_null(F.sum(n)).alias(f"rows_{group}")
        for group, n in group_weights.items()
    )
    means = (
        F.try_divide(F.sum(n * F.col("_value")), F.sum(n)).alias(f"mean_{group}")
        for group, n in group_weights.items()
    )
    stats_df = (
        stack_numeric(weighted_df, cols, ["_value", "_rows"])
        .groupBy("feature")
        .agg(*counts, *means)
    )
    return (
        add_missing_groups(
            stats_df, "feature", cols, zero=["rows_with", "rows_without"]
        )
        .withColumn("impact", F.col("mean_with") - F.col("mean_without"))
        .withColumn("place", place(F.desc_nulls_last("impact"), "feature"))
    )


def mutual_information(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Rank categorical features by mutual information with the class label, in nats.

    Null is treated as a separate category.
    """
    stacked_df = stack(df, cols, "string", [target])
    joint_counts_df = checkpointed(
        stacked_df.groupBy("feature", "value", target).count()
    )
    n = F.col("count").cast("double")
    class_counts_df = (
        joint_counts_df.groupBy("feature", target)
        .agg(F.sum(n).alias("in_class"))
        .withColumn("total", F.sum("in_class").over(Window.partitionBy("feature")))
    )
    category_count = F.sum(n).over(Window.partitionBy("feature", "value"))
    lift = n * F.col("total") / (category_count * F.col("in_class"))
    mutual_info_df = (
        join_null_safe(joint_counts_df, class_counts_df, ["feature", target])
        .select("feature", (n / F.col("total") * F.log(lift)).alias("term"))
        .groupBy("feature")
        .agg(F.greatest(F.sum("term"), F.lit(0.0)).alias("mutual_information"))
    )
    rank = place(F.round("mutual_information", INFORMATION_PLACES).desc(), "feature")
    result_df = add_missing_groups(
        mutual_info_df, "feature", cols, zero=["mutual_information"]
    )
    return result_df.withColumn("place", rank)


def gram_matrix(
    df: DataFrame,
    cols: Sequence[str],
    target: str | None = None,
    intercept: bool = False,
) -> DataFrame:
    """Compute the Gram matrix X'X, plus X'y if `target` is given, treating missing values as 0.

    Runs as a single aggregation, which suits a few columns. Use `wide_gram_matrix` for many
    columns or categorical features.
    """
    intercept_term = {"intercept": F.lit(1.0)} if intercept else {}
    row_terms = intercept_term | {
        name: finite_or_zero(name).cast("double") for name in cols
    }
    column_terms = row_terms | ({target: finite_or_zero(target)} if target else {})
    cells = (
        F.struct(
            F.lit(row).alias("row_term"),
            F.lit(column).alias("column_term"),
            zero_if_null(F.sum(row_terms[row] * column_terms[column])).alias(
                "product_sum"
            ),
        )
        for row in row_terms
        for column in column_terms
    )
    return df.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation matrix using pairwise-complete observations.

    All pairs are computed in one pass with matrix products. Pairs with a constant column get null.
    """
    numeric_df = materialize(df.select(*(F.col(name).cast("double") for name in cols)))
    moments = fold_batches(numeric_df, _pair_moments, _merge_pair_moments)
    n, _, sum_squares, sum_products, mins, maxs = moments or np.zeros(
        (6, len(cols), len(cols))
    )
    norms = np.sqrt(sum_squares.clip(0)) * (mins < maxs)
    scale = norms * norms.T
    correlations = (sum_products / np.where(scale > 0, scale, 1)).clip(-1, 1)
    cells = (
        (a, b, int(n[i, j]), float(correlations[i, j]) if scale[i, j] > 0 else None)
        for i, a in enumerate(cols)
        for j, b in enumerate(cols)
    )
    schema = "feature_a string, feature_b string, n_rows long, correlation double"
    return small_frame(df.sparkSession, cells, schema)


def _pair_moments(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return the pairwise count, mean, centred sums of squares and products, min and max.

    Entry (i, j) describes column i over the rows where both i and j are finite.
    """
    values = as_matrix(batch, batch.schema.names)
    is_finite = np.isfinite(values)
    weights = is_finite.astype(np.float64)
    means = np.where(is_finite, values, 0).sum(axis=0) / weights.sum(axis=0).clip(1)
    centred = np.where(is_finite, values - means, 0)
    n = weights.T @ weights
    offset = centred.T @ weights / n.clip(1)
    pair_masks = [is_finite & column_mask[:, None] for column_mask in is_finite.T]
    return (
        n,
        means[:, None] + offset,
        (centred**2).T @ weights - n * offset**2,
        centred.T @ centred - n * (offset * offset.T),
        np.column_stack(
            [values.min(0, where=mask, initial=np.inf) for mask in pair_masks]
        ),
        np.column_stack(
            [values.max(0, where=mask, initial=-np.inf) for mask in pair_masks]
        ),
    )


def _merge_pair_moments(first: tuple, second: tuple) -> tuple[np.ndarray, ...]:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque."""
    n1, mean1, sum_squares1, sum_products1, min1, max1 = first
    n2, mean2, sum_squares2, sum_products2, min2, max2 = second
    weight = n2 / (n1 + n2).clip(1)
    delta = mean2 - mean1
    return (
        n1 + n2,
        mean1 + delta * weight,
        sum_squares1 + sum_squares2 + n1 * weight * delta**2,
        sum_products1 + sum_products2 + n1 * weight * (delta * delta.T),
        np.minimum(min1, min2),
        np.maximum(max1, max2),
    )
