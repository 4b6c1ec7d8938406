"""Tests for neural network gradients, export, inference and distributed training."""

import numpy as np
import pytest
from oddsmith.vision.network import Architecture, log_softmax

SHAPE = (3, 7, 6)
NETWORKS = {
    "linear": Architecture(SHAPE, 4),
    "hidden": Architecture(SHAPE, 4, hidden=5, dropout=0.3),
}
_rng = np.random.default_rng(0)
INPUTS = _rng.normal(size=(600, np.prod(SHAPE)))
LABELS = _rng.integers(0, 4, 600)
INPUTS[np.arange(600), LABELS] += 4


def cross_entropy(logits, labels):
    return -log_softmax(logits)[np.arange(len(labels)), labels].mean()


@pytest.mark.parametrize("name", NETWORKS)
def test_gradients_match_finite_differences(name):
    network = NETWORKS[name]
    x = INPUTS[:5]
    y = LABELS[:5]
    weights = np.random.default_rng(1).normal(0, 0.3, network.parameter_count)

    def evaluate(params):
        return network.gradient(params, x, y, np.random.default_rng(2))

    numerical_gradient = [
        (
            cross_entropy(evaluate(weights + step)[0], y)
            - cross_entropy(evaluate(weights - step)[0], y)
        )
        / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    np.testing.assert_allclose(evaluate(weights)[1], numerical_gradient, atol=1e-6)
