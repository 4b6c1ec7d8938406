"""Test that tree growth keeps data passes cheap and avoids collecting histograms to the driver."""

import pickle

import numpy as np
import pytest

from oddsmith.models import growth, trees
from oddsmith.models.dataset import fit_model
from tests.support import rows_of


def fit_and_collect_nodes(data, learner):
    return sorted(
        rows_of(fit_model(data, learner).own_nodes(data.spark)),
        key=lambda node: node[:2],
    )


def test_aggregates_only_smaller_sibling():
    node_sizes = {1: 100, 2: 70, 3: 30, 4: 10, 5: 60, 6: 20, 7: 10}
    nodes = np.array(
        [(node_id, (n, n, 0), -2, 0.0) for node_id, n in node_sizes.items()],
        growth.NODE_DTYPE,
    )
    is_requested = np.isin(nodes["node"], [5, 6, 7])
    selected = growth._select_nodes_to_aggregate(
        nodes, is_requested, growth.TreeConstraints(5, np.arange(2))
    )
    assert nodes["node"][selected].tolist() == [4, 7]
