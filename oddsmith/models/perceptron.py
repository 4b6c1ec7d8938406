"""Perceptron trained by iterative parameter mixing (McDonald, Hall and Mann, 2010).

Rows are grouped by their integer key modulo the group count. In each epoch, every group starts from
the same weights and applies the standard update rule to its rows in key order. The resulting
weights are then averaged. A single group is equivalent to the standard perceptron. Each task
vectorises updates across its groups, processing one row per group at each step.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsmith.functions.values import finite_or_zero
from oddsmith.operators.folding import as_matrix, fold_partitions
from oddsmith.runtime import cached, small_frame

ROWS_PER_GROUP = 500
GROUPS_PER_TASK = 512
MIN_GROUPS = 13
INIT_WEIGHT_STDDEV = 0.01


def fit_perceptron(
    df: DataFrame,
    key_col: str,
    feature_cols: Sequence[str],
    label_col: str,
    *,
    eta: float = 0.01,
    epochs: int = 50,
    seed: int = 1,
    groups: int | None = None,
) -> DataFrame:
    """Fit a perceptron on labels of -1 or 1, treating missing feature values as 0.

    Returns one row per `epoch` (0 is the random initialisation) with `n_groups`, the
    misclassification count `n_updates`, and `weights`, bias first.
    """
    groups = groups or _next_prime(
        max(MIN_GROUPS, math.ceil(df.count() / ROWS_PER_GROUP))
    )
    features = [
        F.lit(1.0),
        *(finite_or_zero(name).cast("double") for name in feature_cols),
    ]
    n_partitions = max(2, math.ceil(groups / GROUPS_PER_TASK))
    group_id = F.col("group")
    train_df = (
        df.select(
            F.row_number()
            .over(Window.partitionBy(F.pmod(key_col, groups)).orderBy(key_col))
            .alias("turn"),
            F.pmod(key_col, groups).alias("group"),
            F.col(label_col).alias("actual"),
            *(x.alias(f"x{i}") for i, x in enumerate(features)),
        )
        .repartitionById(n_partitions, (group_id % n_partitions).cast("int"))
        .sortWithinPartitions("turn")
        .withColumn("group", F.floor(group_id / n_partitions))
    )
    weights = (
        np.random.default_rng(seed)
        .normal(0, INIT_WEIGHT_STDDEV, len(features))
        .tolist()
    )
    history = [(0, groups, 0, weights)]
    with cached(train_df):
        for epoch in range(1, epochs + 1):
            totals = fold_partitions(
                train_df, partial(_run_epoch, start=weights, eta=eta), np.add
            )
            n_trained_groups, n_updates, *weight_sums = (
                [1, 0, *weights] if totals is None else totals.tolist()
            )
            weights = [total / n_trained_groups for total in weight_sums]
            history.append((epoch, groups, int(n_updates), weights))
    schema = "epoch int, n_groups int, n_updates long, weights array<double>"
    return small_frame(df.sparkSession, history, schema)


def _next_prime(n: int) -> int:
    """Return the smallest prime >= `n`. A prime group count avoids skew from strided keys."""
    return next(k for k in count(n) if all(k % d for d in range(2, math.isqrt(k) + 1)))


def _run_epoch(
    batches: Iterator[pa.RecordBatch], start: list, eta: float
) -> np.ndarray | None:
    """Train one epoch on a partition; return its group count, update count and summed weights."""
    weights = np.tile(start, (GROUPS_PER_TASK, 1))
    n_updates = 0
    has_rows = np.zeros(GROUPS_PER_TASK, bool)
    for batch in batches:
        rows = as_matrix(batch, batch.schema.names)
        for step_rows in np.split(rows, np.flatnonzero(np.diff(rows[:, 0])) + 1):
            group_ids = step_rows[:, 1].astype(np.intp)
            labels = step_rows[:, 2]
            features = step_rows[:, 3:]
            errors = labels - np.where(
                (weights[group_ids] * features).sum(axis=1) >= 0, 1, -1
            )
            weights[group_ids] += eta * errors[:, None] * features
            has_rows[group_ids], n_updates = True, n_updates + np.count_nonzero(errors)
    return (
        np.r_[has_rows.sum(), n_updates, weights[has_rows].sum(axis=0)]
        if has_rows.any()
        else None
    )
