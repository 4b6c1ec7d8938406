"""Test that growing a subtree within a task does only the work its splits require."""

from unittest.mock import patch

import numpy as np
import pytest

from oddsmith.models import splitting
from oddsmith.models.binning import _build_bins
from oddsmith.models.encoding import Encoder
from oddsmith.models.splitting import LEAF, NODE_DTYPE, OPEN, TreeConstraints

BINS = _build_bins(Encoder(("a", "b", "c"), {}), [np.arange(7) + 0.5] * 3)


def test_pure_nodes_skip_split_search():
    codes = np.random.default_rng(0).integers(8, size=(200, 3), dtype=np.uint8)
    row_stats = np.array([np.ones(200), codes[:, 1] > 3], np.int64)
    root = np.array([(2, (200, *row_stats.sum(axis=1)), OPEN, 0.0)], NODE_DTYPE)
    with patch.object(
        splitting, "sums_by_bin", wraps=splitting.sums_by_bin
    ) as sums_spy:
        nodes = splitting.grow_subtree(
            root, codes, row_stats, BINS, TreeConstraints(30, np.arange(3))
        )
    assert nodes[["node", "bin"]].tolist() == [(2, 11), (4, LEAF), (5, LEAF)]
    assert sums_spy.call_count == 1


@pytest.mark.parametrize("n_nodes", [1, 3, 400])
def test_bin_sums_are_exact_and_cover_only_candidate_columns(n_nodes):
    rng, expected = np.random.default_rng(1), {}
    codes = rng.integers(8, size=(500, 3), dtype=np.uint8)
    node_indices = np.arange(500) % n_nodes
    row_stats = rng.integers(1 << 55, size=(2, 500))
    candidate_columns = np.array([rng.permutation(3)[:2] for _ in range(n_nodes)])
    for row, node_index in enumerate(node_indices):
        for column in candidate_columns[node_index]:
            cell = 24 * node_index + 8 * column + codes[row, column]
            expected[cell] = expected.get(cell, 0) + np.array([1, *row_stats[:, row]])
    cells, sums = splitting.sums_by_bin(
        codes, row_stats, node_indices, candidate_columns, BINS
    )
    assert cells.tolist() == sorted(expected)
    np.testing.assert_array_equal(sums.T, [expected[cell] for cell in cells])


def make_synthetic_branch(n_rows):
    rng = np.random.default_rng(2)
    encoder = Encoder(("a", "b", "c"), {"d": ["x", "y", "z"]})
    bins = _build_bins(encoder, [np.arange(39) + 0.5] * 3)
    codes = rng.integers([40, 40, 40, 4], size=(n_rows, 4)).astype(np.uint8)
    label = (codes[:, :3] > 35).sum(axis=1) * 30 + (codes[:, 3] == 1) * 9
    sample_weights = rng.integers(1, 4, n_rows)
    row_stats = np.array(
        [sample_weights, sample_weights * (label + rng.integers(-50, 50, n_rows))]
    )
    root = np.array([(3, (n_rows, *row_stats.sum(axis=1)), OPEN, 0.0)], NODE_DTYPE)
    return root, codes, row_stats, bins


@pytest.mark.parametrize("per_split", [None, 2])
@pytest.mark.parametrize("max_depth, min_rows", [(2, 1), (9, 700), (30, 3)])
def test_large_and_small_node_code_paths_grow_same_subtree(
    per_split, max_depth, min_rows
):
    subtree_args = make_synthetic_branch(20_000)
    constraints = TreeConstraints(
        max_depth, np.array([0, 1, 3, 4, 5]), min_rows, per_split=per_split
    )
    with patch.multiple(splitting, MIN_TABLED_ROWS=10**6, GROUP_ROWS=10**6):
        expected = splitting.grow_subtree(*subtree_args, constraints)
    np.testing.assert_array_equal(
        splitting.grow_subtree(*subtree_args, constraints), expected
    )


def test_large_subtree_does_not_aggregate_every_row_at_every_level():
    with patch.object(np, "add", wraps=np.add) as add_spy:
        nodes = splitting.grow_subtree(
            *make_synthetic_branch(20_000), TreeConstraints(7, np.arange(6))
        )
    assert nodes["node"][-1] >= 1 << 7
    assert (
        sum(len(call.args[1]) for call in add_spy.at.call_args_list)
        < 20_000 * 4 * 6 / 2
    )


def test_many_small_nodes_are_aggregated_without_sorting():
    _, codes, row_stats, bins = make_synthetic_branch(2_000)
    node_indices = np.arange(2_000) // 4
    candidate_columns = np.arange(6)[None]
    expected = np.zeros((3, 500, len(bins.column)), np.int64)
    for totals, values in zip(expected, [np.ones(2_000, int), *row_stats]):
        np.add.at(totals, (node_indices[:, None], bins.first + codes), values[:, None])
    with patch.object(np, "sort", wraps=np.sort) as sort_spy:
        cells, sums = splitting.sums_by_bin(
            codes, row_stats, node_indices, candidate_columns, bins
        )
    assert (
        not sort_spy.called and cells.tolist() == np.flatnonzero(expected[0]).tolist()
    )
    np.testing.assert_array_equal(sums, expected.reshape(3, -1)[:, cells])
