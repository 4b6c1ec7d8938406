"""Test that tree traversal matches a naive reference and avoids per-row lookups in upper levels."""

import numpy as np
import pytest

from oddsmith.models.ensembles import (
    traverse_to_depths,
    find_leaf_indices,
    build_routes,
)


def make_random_tree(rng, depth, dtype, root=1):
    """Build a random tree and return its splits, node IDs and routes.

    The splits map each internal node ID to (column, split value, is_indicator).
    """
    splits, node_ids = {}, [root]
    for node_id in node_ids:
        if node_id < root << depth and (node_id < 4 * root or rng.random() < 0.8):
            column, code = rng.integers(4), rng.integers(9)
            is_continuous = column > 0 and np.dtype(dtype).kind == "f"
            splits[node_id] = column, code / 10 if is_continuous else code, column == 0
            node_ids += 2 * node_id, 2 * node_id + 1
    fields = map(
        np.array, zip(*(splits.get(node_id, (0, 0, False)) for node_id in node_ids))
    )
    node_ids = np.array(node_ids)
    return (
        splits,
        node_ids,
        build_routes(node_ids, np.isin(node_ids, list(splits)), *fields),
    )


@pytest.mark.parametrize("dtype", [np.uint8, np.uint16, np.float32, np.float64])
@pytest.mark.parametrize("order", ["C", "F"])
@pytest.mark.parametrize("n_rows, root", [(0, 1), (1, 1), (3_000, 5), (25_000, 1)])
def test_traversal_matches_node_by_node_evaluation(dtype, order, n_rows, root):
    rng = np.random.default_rng(n_rows)
    splits, node_ids, routes = make_random_tree(rng, 12, dtype, root)
    # In float32, some multiples of 0.1 round to just above their split values and some just below.
    scale = [1, 10, 10, 10] if np.dtype(dtype).kind == "f" else 1
    matrix = (rng.integers(10, size=(n_rows, 4)) / scale).astype(dtype, order=order)
    depths = [0, 1, 3, 7, 30]
    matrix_f64 = matrix.astype(float)
    for depth, node_indices in zip(
        depths, list(traverse_to_depths(routes, matrix, depths)), strict=True
    ):
        expected = np.full(n_rows, root)
        for node_id, (column, split_value, is_indicator) in splits.items():
            if node_id < root << depth:
                values = matrix_f64[in_node := expected == node_id, column]
                expected[in_node] = 2 * node_id + (
                    values == split_value if is_indicator else values > split_value
                )
        np.testing.assert_array_equal(node_ids[node_indices], expected)


def test_shallow_tree_avoids_per_row_lookups():
    take_calls = []

    class SpyArray(np.ndarray):
        def take(self, *args, **kwargs):
            take_calls.append(args)
            return super().take(*args, **kwargs)

    rng = np.random.default_rng(0)
    *_, routes = make_random_tree(rng, 5, np.uint8)
    find_leaf_indices(
        routes, rng.integers(10, size=(20_000, 4), dtype=np.uint8).view(SpyArray)
    )
    assert not take_calls
