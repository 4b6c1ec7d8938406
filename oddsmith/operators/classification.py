"""Classification metrics.

Inputs have a 0/1 label and a score, and a row is predicted positive if its score is at least the
threshold. Rows with any other label or a missing score are excluded. Use `by` to evaluate multiple
models, splits or segments in one job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.arrays import argmax, log_sum_exp
from oddsmith.functions.decisions import softplus
from oddsmith.functions.values import (
    ColumnOrName,
    as_column,
    finite_or_null,
    to_flag,
    zero_if_null,
    ratio_or_zero,
)
from oddsmith.operators.ordering import build_window, is_highest, is_lowest

DECISION_THRESHOLD = 0.5
CONFUSION_CELLS = ("tn", "fp", "fn", "tp")


def labelled_scores(
    df: DataFrame, label: str, score: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Select `by`, `is_positive` and `score` from rows with a 0/1 label and a finite score."""
    valid_df = df.filter(F.col(label).isin(0, 1) & finite_or_null(score).isNotNull())
    is_positive = (F.col(label) == 1).alias("is_positive")
    return valid_df.select(
        *by, is_positive, as_column(score).cast("double").alias("score")
    )


def class_counts() -> list[Column]:
    """Return the `pos` and `neg` count aggregates for the output of `labelled_scores`."""
    is_positive = F.col("is_positive")
    return [F.count_if(is_positive).alias("pos"), F.count_if(~is_positive).alias("neg")]


def confusion_matrix(
    df: DataFrame,
    label: str,
    score: ColumnOrName,
    by: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute each group's confusion matrix as counts, and as proportions in `cell_shares`."""
    actual = F.col("is_positive")
    predicted = F.col("score") >= threshold
    masks = (
        ~actual & ~predicted,
        ~actual & predicted,
        actual & ~predicted,
        actual & predicted,
    )
    counts = [
        F.count_if(mask).alias(cell) for cell, mask in zip(CONFUSION_CELLS, masks)
    ]
    proportions = F.array(*(F.try_divide(count, F.count("*")) for count in counts))
    scores_df = labelled_scores(df, label, score, by)
    return scores_df.groupBy(*by).agg(*counts, proportions.alias("cell_shares"))


def _with_rates(confusion_df: DataFrame) -> DataFrame:
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    return confusion_df.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tn + fp + fn + tp),
            "baseline_accuracy": ratio_or_zero(tn + fp, tn + fp + fn + tp),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
            "fpr": F.try_divide(fp, fp + tn),
        }
    )


def precision_recall(
    df: DataFrame,
    label: str,
    score: ColumnOrName,
    by: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute the confusion matrix with accuracy, precision, recall, F1 and false positive rate."""
    return _with_rates(confusion_matrix(df, label, score, by, threshold))


def accuracy(
    df: DataFrame,
    label: str,
    score: ColumnOrName,
    by: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute accuracy and the baseline accuracy of always predicting negative."""
    metrics_df = precision_recall(df, label, score, by, threshold)
    return metrics_df.select(*by, "accuracy", "baseline_accuracy")


def classification_report(
    df: DataFrame,
    label: str,
    score: ColumnOrName,
    by: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, with macro and weighted averages."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    n = tn + fp + fn + tp
    class_metrics = {
        "precision": (ratio_or_zero(tn, tn + fn), F.col("precision")),
        "recall": (ratio_or_zero(tn, tn + fp), F.col("recall")),
        "f1": (ratio_or_zero(2 * tn, 2 * tn + fp + fn), F.col("f1")),
    }

    def build_report_row(
        name: str, positive_weight: Column | float, support: Column
    ) -> Column:
        metrics = (
            (negative * (1 - positive_weight) + positive * positive_weight).alias(
                metric
            )
            for metric, (negative, positive) in class_metrics.items()
        )
        return F.struct(F.lit(name).alias("line"), *metrics, support.alias("support"))

    report_rows = F.array(
        build_report_row("class_0", 0.0, tn + fp),
        build_report_row("class_1", 1.0, tp + fn),
        build_report_row("macro_avg", 0.5, n),
        build_report_row("weighted_avg", ratio_or_zero(tp + fn, n), n),
    )
    metrics_df = precision_recall(df, label, score, by, threshold).filter(n > 0)
    return metrics_df.select(*by, F.inline(report_rows), "accuracy")


def threshold_sweep(
    df: DataFrame,
    label: str,
    score: ColumnOrName,
    by: Sequence[str] = (),
    steps: int = 101,
) -> DataFrame:
    """Compute the `precision_recall` metrics at evenly spaced thresholds from 0 to 1.

    Scores are binned by threshold in one scan, and the metrics come from cumulative bin counts.
    """
    width = 1 / (steps - 1)
    clipped = F.least(F.greatest("score", F.lit(-1.0)), F.lit(2.0))
    raw_bin = F.floor(clipped / width)
    bin_index = (
        raw_bin
        - to_flag(raw_bin * width > clipped)
        + to_flag((raw_bin + 1) * width <= clipped)
    )
    step = (
        F.least(F.greatest(bin_index, F.lit(-1)), F.lit(steps - 1))
        .cast("int")
        .alias("step")
    )

    counts_df = (
        labelled_scores(df, label, score, by).groupBy(*by, step).agg(*class_counts())
    )
    counts_by_step = F.map_from_entries(
        F.collect_list(F.struct("step", F.struct("pos", "neg")))
    )
    grid_df = (
        counts_df.groupBy(*by)
        .agg(counts_by_step.alias("cells"))
        .withColumn("step", F.explode(F.sequence(F.lit(-1), F.lit(steps - 1))))
        .select(*by, "step", F.col("cells")[F.col("step")].alias("cell"))
    )
    at_or_above = build_window(by, "step", "onward")
    below = build_window(by, "step", "before")
    confusion_df = grid_df.select(
        *by,
        "step",
        (F.col("step") * width).alias("threshold"),
        zero_if_null(F.sum("cell.pos").over(at_or_above)).alias("tp"),
        zero_if_null(F.sum("cell.neg").over(at_or_above)).alias("fp"),
        zero_if_null(F.sum("cell.pos").over(below)).alias("fn"),
        zero_if_null(F.sum("cell.neg").over(below)).alias("tn"),
    )
    return _with_rates(confusion_df.filter(F.col("step") >= 0))


def best_threshold(sweep_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Flag the first step with the best F1 and the step closest to precision-recall break-even."""
    gap = F.when(F.col("tp") > 0, F.abs(F.col("precision") - F.col("recall")))
    return sweep_df.withColumns(
        {
            "is_best_f1": is_highest("f1", "step", by=by),
            "is_crossing": is_lowest(gap, "step", by=by),
        }
    )


def prediction_audit(
    df: DataFrame,
    key: str,
    label: str,
    score: str,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Return each row's probability, predicted and actual labels, and whether they match."""
    prediction = (finite_or_null(score) >= threshold).cast("int")
    return df.select(
        key,
        F.col(score).alias("probability"),
        prediction.alias("prediction"),
        F.col(label).alias("actual"),
        (prediction == F.col(label)).alias("correct"),
    )


def logit_loss(
    df: DataFrame, label: str, logit: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Compute mean log loss and accuracy from logits. A logit of 0 predicts negative."""
    actual, z = F.col("is_positive"), F.col("score")
    return (
        labelled_scores(df, label, logit, by)
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(softplus(F.when(actual, -z).otherwise(z))).alias("log_loss"),
            F.avg(to_flag((z > 0) == actual)).alias("accuracy"),
        )
    )


def multiclass_metrics(
    df: DataFrame, label: str, logits: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Compute softmax cross-entropy and accuracy from an array of logits and a class index."""
    logits_df = df.select(
        *by, F.col(label).alias("_label"), as_column(logits).alias("_logits")
    )
    return logits_df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.avg(log_sum_exp("_logits") - F.get("_logits", "_label")).alias(
            "cross_entropy"
        ),
        F.avg(to_flag(argmax("_logits") == F.col("_label"))).alias("accuracy"),
    )


def top_classes(
    df: DataFrame, key: str, scores: str, class_names: Sequence[str], k: int = 5
) -> DataFrame:
    """Return each row's top `k` classes and scores, breaking ties by lowest class index."""
    sort_keys = F.transform(
        scores, lambda score, index: F.struct(0 - score, index.alias("i"))
    )
    top_indices = F.slice(F.array_sort(sort_keys), 1, k)["i"]
    return df.select(
        key, scores, F.posexplode(top_indices).alias("position", "class_index")
    ).select(
        key,
        (F.col("position") + 1).alias("place"),
        "class_index",
        F.get(F.lit(list(class_names)), "class_index").alias("class_name"),
        F.get(scores, "class_index").alias("score"),
    )
