"""Test the per-score class counts that are shuffled to compute exact AUC."""

import numpy as np

from oddsmith.models.ranking import _class_counts


def test_class_counts_use_ten_bytes_per_distinct_score():
    counts = _class_counts((np.arange(1000) % 2, np.arange(1000) / 1000))
    assert sum(array.nbytes for array in counts) == 10_000


def test_class_counts_avoid_overflow_and_ignore_non_binary_labels():
    labels, scores = np.repeat(
        [[1, 0, 2, 0], [0.5, 0.5, 0.5, 0.1]], [300, 70_000, 5, 1], axis=1
    )
    assert np.array(_class_counts((labels, scores))).tolist() == [
        [0.1, 0.5],
        [0, 300],
        [1, 70_000],
    ]
