"""Test that forests sharing computation across leaf sizes match independently trained ones."""

import numpy as np
import pytest

from oddsmith.models import growth, trees
from oddsmith.models.binning import _build_bins
from oddsmith.models.encoding import Encoder
from oddsmith.models.splitting import NODE_DTYPE, OPEN, TreeConstraints, grow_subtree
from tests.support import rows_of


@pytest.mark.parametrize("per_split", [None, 3])
@pytest.mark.parametrize("n_labels", [2, 50])
def test_regrown_subtree_matches_subtree_grown_from_scratch(per_split, n_labels):
    rng, n = np.random.default_rng(n_labels), 12_000
    encoder = Encoder(("a", "b", "c"), {"d": list("uvwxyz")})
    bins = _build_bins(encoder, [np.arange(size - 1) for size in (30, 9, 2)])
    codes = (rng.random((n, 4)) ** 3 * [30, 9, 2, 7]).astype(np.uint8)
    sample_weights = rng.integers(1, 4, n)
    row_stats = np.array(
        [sample_weights, sample_weights * rng.integers(n_labels, size=n)]
    )
    root = np.array([(5, (n, *row_stats.sum(axis=1)), OPEN, 0.0)], NODE_DTYPE)
    leaf_sizes = 1, 2, 7, 60, 2_000, 7_000, 13_000
    base_constraints, *other_constraints = (
        TreeConstraints(16, np.arange(9), size, per_split=per_split)
        for size in leaf_sizes
    )
    base_subtree = grow_subtree(root, codes, row_stats, bins, base_constraints)
    regrown_subtrees = growth._regrow_for_leaf_sizes(
        base_subtree, codes, row_stats, bins, other_constraints
    )
    for nodes, constraints in zip(regrown_subtrees, other_constraints, strict=True):
        np.testing.assert_array_equal(
            nodes, grow_subtree(root, codes, row_stats, bins, constraints)
        )
