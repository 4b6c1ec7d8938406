"""Test that histogram aggregation is exact and needs few additions per row."""

import pickle
from unittest.mock import Mock, patch

import numpy as np
import pytest

from oddsmith.models import growth
from oddsmith.models.binning import _build_bins
from oddsmith.models.encoding import Encoder

SIZES = [2, 1, 7, 300, 16, 3, 2, 12]
BINS = _build_bins(
    Encoder(tuple("abcdefgh"), {}), [np.arange(size - 1) for size in SIZES]
)


def make_synthetic_rows(n, kind):
    rng = np.random.default_rng(n)
    sample_counts = rng.integers(1, 6, n)
    weight, target = {
        "errors": (np.full(n, 1 << 32), rng.integers(-(1 << 28), 1 << 28, n)),
        "slopes": (rng.integers(1, 1 << 30, n), rng.integers(-(1 << 32), 1 << 32, n)),
        "classes": (sample_counts << 32, sample_counts * rng.integers(2, size=n) << 32),
        "huge": (rng.integers(1, 1 << 46, n), -rng.integers(1 << 46, size=n)),
        "none": (sample_counts, np.zeros(n, int)),
    }[kind]
    codes = rng.integers(SIZES, size=(n, len(SIZES))).astype(np.uint16)
    return {"codes": codes, "weight": weight, "target": target}


@pytest.mark.parametrize("kind", ["errors", "slopes", "classes", "huge", "none"])
@pytest.mark.parametrize(
    "n_rows, n_nodes", [(1, 1), (70_000, 1), (70_000, 5), (900, 300)]
)
@pytest.mark.parametrize("is_shared", [True, False])
def test_histograms_match_row_by_row_aggregation(kind, n_rows, n_nodes, is_shared):
    rng = np.random.default_rng(0)
    rows = make_synthetic_rows(n_rows, kind)
    node_indices = rng.integers(n_nodes, size=n_rows)
    candidate_columns = np.array(
        [rng.permutation(8)[:6] for _ in range(1 if is_shared else n_nodes)]
    )
    expected = np.zeros((n_nodes, 3, len(BINS.column)), np.int64)
    for stat_index, values in enumerate(
        [np.ones(n_rows, int), rows["weight"], rows["target"]]
    ):
        np.add.at(
            expected,
            (node_indices[:, None], stat_index, BINS.first + rows["codes"]),
            values[:, None],
        )
    expected *= (BINS.column[:, None] == candidate_columns[:, None]).any(axis=2)[
        :, None
    ]
    batch_indices = np.array_split(np.arange(n_rows), 3)
    batches = [
        (node_indices[indices], growth._take_rows(rows, indices))
        for indices in batch_indices
    ]
    np.testing.assert_array_equal(
        growth._compute_node_histograms(batches, n_nodes, candidate_columns, BINS),
        expected,
    )


def test_large_node_needs_fewer_additions_per_row_than_columns():
    batch = np.zeros(30_000, np.intp), make_synthetic_rows(30_000, "errors")
    with patch.object(np, "add", Mock(wraps=np.add)) as add_spy:
        growth._compute_node_histograms([batch], 1, np.arange(8)[None], BINS)
    assert 0 < add_spy.at.call_count <= 3


@pytest.mark.parametrize("kind", ["errors", "slopes", "classes", "huge", "none"])
@pytest.mark.parametrize("n_rows", [0, 1, 150])
def test_task_histograms_compress_to_under_a_third_and_merge_exactly(kind, n_rows):
    rows = make_synthetic_rows(n_rows, kind)
    constraints = growth.TreeConstraints(3, np.arange(8))
    root = np.array([(1, (0, 0, 0), growth.OPEN, 0.0)], growth.NODE_DTYPE)
    selector = growth._RowSelector(
        lambda *_: rows, growth.build_binned_routes(root, BINS), np.zeros(1, int)
    )
    block = {"codes": rows["codes"], "n_train": n_rows}
    (payload,) = growth._compute_level_histograms(
        BINS, [(0, selector, root, constraints)], 1, [block]
    )
    (histogram,) = growth._compute_node_histograms(
        [(np.zeros(n_rows, int), rows)], 1, constraints.features[None], BINS
    )
    assert len(pickle.dumps(payload)) < histogram.nbytes / 3
    np.testing.assert_array_equal(
        growth._merge_histograms_by_shard([payload] * 40)[0, 0][1], 40 * histogram
    )
