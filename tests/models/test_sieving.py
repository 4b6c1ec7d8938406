"""Test that routing plans match tree traversal and select rows in blocks that are cheap to read."""

import numpy as np
import pytest

from oddsmith.models import sieving
from oddsmith.models.binning import take_code_rows
from oddsmith.models.ensembles import find_leaf_indices
from tests.models.test_walking import make_random_tree


@pytest.mark.parametrize("depth", [0, 1, 7, 16])
@pytest.mark.parametrize("order", ["C", "F"])
@pytest.mark.parametrize("n_rows, root", [(0, 1), (1, 1), (3_001, 5), (70_003, 1)])
def test_routing_plan_matches_tree_traversal(depth, order, n_rows, root):
    rng = np.random.default_rng(n_rows)
    splits, node_ids, routes = make_random_tree(rng, depth, np.uint8, root)
    codes = rng.integers(10, size=(n_rows, 4)).astype(np.uint8, order=order)
    expected_leaves = find_leaf_indices(routes, codes)
    is_leaf = ~np.isin(node_ids, list(splits))
    node_sizes = 0.8 ** np.frexp(node_ids)[1] * 0.3 ** np.bitwise_count(
        node_ids
    ).astype(float)
    for plan in (
        sieving.build_routing_plan(routes, is_leaf),
        sieving.build_routing_plan(routes, is_leaf, node_sizes),
    ):
        np.testing.assert_array_equal(sieving.ends_of(plan, codes), expected_leaves)
    for fraction in (0, 0.3, 1):
        is_selected = is_leaf & (rng.random(len(node_ids)) < fraction)
        leaves, row_indices = sieving.find_rows_in_nodes(
            sieving.build_routing_plan(routes, is_selected, node_sizes), codes
        )
        np.testing.assert_array_equal(
            np.sort(row_indices), np.flatnonzero(is_selected[expected_leaves])
        )
        np.testing.assert_array_equal(leaves, expected_leaves[row_indices])


@pytest.mark.parametrize("order", ["C", "F"])
@pytest.mark.parametrize(
    "places", [[], [7, 3, 3], range(9, 200), [*range(200, 300), *range(90)]]
)
def test_take_code_rows_matches_numpy_indexing(order, places):
    codes = np.arange(900).reshape(300, 3).copy(order)
    places = np.array(places, np.intp)
    np.testing.assert_array_equal(take_code_rows(codes, places), codes[places])
