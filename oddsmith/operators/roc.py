"""Exact ROC curves and AUC. Scores are never binned."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.hashing import seeded_uniform
from oddsmith.functions.values import (
    ColumnOrName,
    finite_or_zero,
    to_flag,
    zero_if_null,
)
from oddsmith.operators.chunks import CHUNK
from oddsmith.operators.classification import (
    class_counts,
    labelled_scores,
    threshold_sweep,
)
from oddsmith.operators.joins import join_single_row
from oddsmith.operators.ordering import (
    RunningAggregate,
    build_window,
    is_highest,
    number_rows,
    assign_range_chunks,
    running_totals,
)
from oddsmith.operators.reshaping import stack, add_missing_groups


def _counts_per_score(
    df: DataFrame, label: str, score: ColumnOrName, by: Sequence[str]
) -> DataFrame:
    return (
        labelled_scores(df, label, score, by).groupBy(*by, "score").agg(*class_counts())
    )


def roc_auc(
    df: DataFrame, label: str, score: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Compute AUC as the fraction of concordant (positive, negative) pairs, counting ties as half.

    `auc` is null if either class is absent. Pairs within a chunk of scores are counted locally, and
    pairs across chunks are derived from the per-chunk class counts.
    """
    pos = F.col("pos").cast("double")
    neg = F.col("neg")
    neg_below_in_chunk = zero_if_null(
        F.sum(neg).over(build_window([CHUNK, *by], "score", "before"))
    )
    neg_in_lower_chunks = zero_if_null(
        F.sum(neg).over(build_window(by, CHUNK, "before"))
    )
    return (
        assign_range_chunks(_counts_per_score(df, label, score, by), *by, "score")
        .withColumn("wins", pos * (neg_below_in_chunk + neg / 2))
        .groupBy(CHUNK, *by)
        .agg(*(F.sum(name).alias(name) for name in ("pos", "neg", "wins")))
        .withColumn("wins", F.col("wins") + pos * neg_in_lower_chunks)
        .groupBy(*by)
        .agg(
            zero_if_null(F.sum("pos")).alias("n_positive"),
            zero_if_null(F.sum("neg")).alias("n_negative"),
            F.try_divide(F.sum("wins"), F.sum(pos) * F.sum(neg)).alias("auc"),
        )
    )


def feature_auc(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Compute each feature's univariate AUC, inverted if below 0.5. Missing values count as 0."""
    long_df = stack(
        df, {name: finite_or_zero(name) for name in cols}, "double", [label]
    )
    auc = F.col("auc")
    auc_df = roc_auc(long_df, label, "value", ["feature"]).select(
        "feature", F.greatest(auc, 1 - auc).alias("auc"), (auc < 0.5).alias("inverted")
    )
    is_best = is_highest("auc", "feature")
    return add_missing_groups(auc_df, "feature", cols).withColumn("is_best", is_best)


def roc_curve(
    df: DataFrame,
    label: str,
    score: ColumnOrName,
    by: Sequence[str] = (),
    drop_intermediate: bool = True,
) -> DataFrame:
    """Return the ROC points from (0, 0) by descending threshold, with the cumulative `area`.

    `drop_intermediate` drops points whose incoming and outgoing steps are equal. Groups missing
    either class produce no rows.
    """
    score_counts = _counts_per_score(df, label, score, by).withColumn(
        "fall", -F.col("score")
    )
    aggregates = {
        "tp": RunningAggregate("pos", "through"),
        "fp": RunningAggregate("neg", "through"),
        "positives": RunningAggregate("pos", "all"),
        "negatives": RunningAggregate("neg", "all"),
    }
    cumulative_counts = running_totals(
        score_counts.withColumn("step", F.struct("fall", "pos", "neg")),
        by,
        "fall",
        aggregates | {"following": RunningAggregate("step", "after", "min")},
    ).filter((F.col("positives") > 0) & (F.col("negatives") > 0))

    pos, neg, tp, fp = map(F.col, ("pos", "neg", "tp", "fp"))
    is_intermediate = (F.col("following.pos") == pos) & (F.col("following.neg") == neg)
    keep_flag = 1 - to_flag(is_intermediate & (tp + fp > pos + neg) & drop_intermediate)
    trapezoid_area = neg * (tp - pos / 2)
    points = running_totals(
        cumulative_counts.select(
            *by,
            "fall",
            *aggregates,
            keep_flag.alias("kept"),
            trapezoid_area.alias("strip"),
        ),
        by,
        "fall",
        {
            "point": RunningAggregate("kept", "through"),
            "pairs": RunningAggregate("strip", "through"),
        },
    ).filter(F.col("kept") == 1)

    # Add the origin by duplicating the first point and scaling the copy by 0.
    scale = F.col("scale")
    scales = F.when(F.col("point") == 1, F.lit([0, 1])).otherwise(F.lit([1]))
    return points.withColumn("scale", F.explode(scales)).select(
        *by,
        (scale * F.col("point")).alias("point"),
        F.when(scale == 1, 0 - F.col("fall")).alias("threshold"),
        (scale * tp).alias("tp"),
        (scale * fp).alias("fp"),
        (scale * tp / F.col("positives")).alias("tpr"),
        (scale * fp / F.col("negatives")).alias("fpr"),
        (scale * F.col("pairs") / F.col("positives") / F.col("negatives")).alias(
            "area"
        ),
    )


def curve_area(curve: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the area under a curve by the trapezoidal rule. `y` must be non-decreasing in `x`."""
    grouped_points = curve.dropna(subset=[x, y]).groupBy(*by, x)
    y_ranges = grouped_points.agg(F.min(y).alias("_arrives"), F.max(y).alias("_leaves"))
    lag_aggs = {
        "_x": RunningAggregate(x, fold="max"),
        "_y": RunningAggregate("_leaves", fold="max"),
    }
    trapezoid_area = (F.col(x) - F.col("_x")) * (F.col("_arrives") + F.col("_y")) / 2
    with_previous = running_totals(y_ranges, by, x, lag_aggs)
    return with_previous.groupBy(*by).agg(
        zero_if_null(F.sum(trapezoid_area)).alias("area")
    )


def sampled_pair_auc(
    df: DataFrame, key: str, label: str, score: ColumnOrName, n_pairs: int, seed: int
) -> DataFrame:
    """Estimate AUC as the fraction of sampled pairs in which the positive scores strictly higher.

    Samples (positive, negative) pairs with replacement. Returns no rows if either class is absent.
    """
    scored_df = labelled_scores(df, label, score, [key])
    pos, neg = F.col("pos"), F.col("neg")
    class_sizes = scored_df.agg(*class_counts()).filter((pos > 0) & (neg > 0))
    # Negatives are indexed first, so each class has a contiguous index range to sample from.
    sample_indexes = F.array(
        F.floor(seeded_uniform(f"negative{seed}", "id") * neg),
        F.floor(seeded_uniform(f"positive{seed}", "id") * pos) + neg,
    )
    pairs = join_single_row(df.sparkSession.range(n_pairs), class_sizes)
    sampled_df = number_rows(scored_df, ["is_positive", key], "index").join(
        pairs.select(
            F.col("id").alias("pair"), F.explode(sample_indexes).alias("index")
        ),
        "index",
    )
    signed_score = F.when(F.col("is_positive"), F.col("score")).otherwise(
        -F.col("score")
    )
    margins = sampled_df.groupBy("pair").agg(F.sum(signed_score).alias("margin"))
    pair_counts = margins.agg(F.count("*"), F.count_if(F.col("margin") > 0)).toDF(
        "n_pairs", "n_wins"
    )
    result = join_single_row(class_sizes.toDF("n_positive", "n_negative"), pair_counts)
    return result.withColumn("sampled_auc", F.try_divide("n_wins", "n_pairs"))


def baseline_curves(
    df: DataFrame, key: str, label: str, seed: int, steps: int = 101
) -> DataFrame:
    """Return the true and false positive rates of an ideal and a random scorer at each threshold.

    The ideal scorer ranks negatives below positives with scores evenly spaced from 0 to 1, so its
    rates depend only on the class sizes. Returns no rows if either class is absent.
    """
    random_metrics = threshold_sweep(
        df, label, seeded_uniform(f"baseline{seed}", key), steps=steps
    )
    n_positive = F.col("tp") + F.col("fn")
    n_negative = F.col("fp") + F.col("tn")
    n_predicted_positive = _count_evenly_spaced_at_least(
        F.col("threshold"), n_positive + n_negative
    )
    return random_metrics.filter((n_positive > 0) & (n_negative > 0)).select(
        "step",
        "threshold",
        (F.least(n_predicted_positive, n_positive) / n_positive).alias("ideal_tpr"),
        (F.greatest(n_predicted_positive - n_positive, F.lit(0)) / n_negative).alias(
            "ideal_fpr"
        ),
        F.col("recall").alias("random_tpr"),
        F.col("fpr").alias("random_fpr"),
    )


def _count_evenly_spaced_at_least(threshold: Column, n: Column) -> Column:
    """Count the doubles `k / (n - 1)`, for `0 <= k < n`, that are at or above the threshold."""
    approx_index = F.ceil(threshold * (n - 1))
    return (
        n
        - approx_index
        + to_flag((approx_index - 1) / (n - 1) >= threshold)
        - to_flag(approx_index / (n - 1) < threshold)
    )
