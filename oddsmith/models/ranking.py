"""Exact AUCs for multiple sets of predictions stored as per-partition arrays.

Only the two class counts per distinct score are shuffled, partitioned by score range. This avoids
skew from frequently repeated scores, and the rows themselves are never shuffled.
"""

from collections.abc import Hashable, Iterable, Iterator
from itertools import pairwise

import numpy as np
from pyspark import RDD

# Approximate limit on distinct scores per shuffle record, so that `groupByKey` can spill to disk.
SCORES_PER_RANGE = 10_000

# Sorted distinct scores, with the positive and negative counts for each.
ClassCounts = tuple[np.ndarray, np.ndarray, np.ndarray]


def exact_aucs(scored_rdd: RDD) -> dict[Hashable, float | None]:
    """Compute the AUC per key of a (key, (0/1 labels, scores)) RDD, or None if a class is absent.

    Ties count as half. Each partition must contain a key at most once and should be a random sample
    of the rows: the first partition sets the range boundaries, which affect only load balancing.
    """
    n_partitions = scored_rdd.getNumPartitions()
    counts_rdd = scored_rdd.filter(lambda pair: len(pair[1][0])).mapValues(
        _class_counts
    )

    def compute_boundaries(class_counts: ClassCounts) -> np.ndarray:
        scores = class_counts[0]
        n_ranges = max(n_partitions, len(scores) // SCORES_PER_RANGE)
        return scores[np.arange(1, n_ranges) * len(scores) // n_ranges]

    boundaries = dict(
        scored_rdd.context.runJob(counts_rdd.mapValues(compute_boundaries), list, [0])
    )

    def split_by_range(pair: tuple) -> Iterator[tuple]:
        key, class_counts = pair
        ends = np.searchsorted(class_counts[0], boundaries.get(key, [])).tolist()
        for range_id, (start, stop) in enumerate(
            pairwise([0, *ends, len(class_counts[0])])
        ):
            if start < stop:
                yield (key, range_id), tuple(
                    array[start:stop] for array in class_counts
                )

    ranges = (
        counts_rdd.flatMap(split_by_range)
        .groupByKey(n_partitions)
        .map(_summarize_score_range)
    )
    auc_rdd = ranges.groupByKey(n_partitions).mapValues(_auc_from_ranges)
    aucs = auc_rdd.collectAsMap()
    auc_rdd.cleanShuffleDependencies()
    return aucs


def _class_counts(rows: tuple[np.ndarray, np.ndarray]) -> ClassCounts:
    """Count classes per score, sorting only the scores and using the smallest dtype that fits."""
    labels, scores = rows
    distinct_scores, counts = np.unique(scores, return_counts=True)

    def count_where(mask: np.ndarray) -> np.ndarray:
        matched_scores, matched_counts = np.unique(
            scores.compress(mask), return_counts=True
        )
        per_score = np.zeros(len(distinct_scores), np.min_scalar_type(counts.max()))
        per_score[np.searchsorted(distinct_scores, matched_scores)] = matched_counts
        return per_score

    positives = count_where(labels == 1)
    invalid = count_where((labels != 0) & (labels != 1))
    return (
        distinct_scores,
        positives,
        counts.astype(positives.dtype) - positives - invalid,
    )


def _summarize_score_range(group: tuple) -> tuple:
    (key, range_id), partial_counts = group
    scores, *counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(scores, kind="stable")
    run_ends = np.flatnonzero(np.append(scores[order[1:]] != scores[order[:-1]], True))
    cumulative_counts = (
        np.append(0, array.take(order).cumsum(dtype=float).take(run_ends))
        for array in counts
    )
    positives, negatives = cumulative_counts
    u_statistic = (np.diff(positives) * (negatives[:-1] + negatives[1:])).sum() / 2
    return key, (range_id, positives[-1], negatives[-1], u_statistic)


def _auc_from_ranges(ranges: Iterable[tuple]) -> float | None:
    _, positives, negatives, u_statistics = np.array(sorted(ranges)).T
    n_pairs = positives.sum() * negatives.sum()
    negatives_below = np.cumsum(negatives) - negatives
    return (
        float((u_statistics + positives * negatives_below).sum() / n_pairs)
        if n_pairs
        else None
    )
