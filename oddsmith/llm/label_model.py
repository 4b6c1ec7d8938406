"""Weak supervision models trained on labeler votes, without ground-truth labels.

Both models are fitted on summaries computed in Spark: vote pattern counts and a bounded sample.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Prior labeler accuracy, and the strength of that prior as a pseudo-count of votes.
PRIOR_ACCURACY, PRIOR_VOTES = 0.85, 20
# Accuracies are clipped so that no labeler is treated as worse than random or as perfect.
ACCURACY_RANGE = (0.5, 0.99)
MAX_STEPS = 1_000_000
MAX_NEWTON_STEPS = 200
TOLERANCE = 1e-8
CLASSIFIER_PENALTY = 1.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def logit(probability: np.ndarray) -> np.ndarray:
    """Convert probabilities to log-odds."""
    return np.log(probability / (1 - probability))


@dataclass(frozen=True)
class Reliabilities:
    """Each labeler's accuracy, excluding abstentions, and each group's positive class prior."""

    accuracies: np.ndarray
    shares: np.ndarray

    def posterior(self, groups: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each item is positive, given its group and votes."""
        return sigmoid(logit(self.shares)[groups] + votes @ logit(self.accuracies))


def estimate_reliabilities(
    groups: np.ndarray, votes: np.ndarray, counts: np.ndarray, n_groups: int
) -> Reliabilities:
    """Fit by expectation-maximisation, assuming independent errors (Dawid and Skene, 1979).

    Each row is a vote pattern within a group, observed `counts` times.
    """
    model = Reliabilities(
        np.full(votes.shape[1], PRIOR_ACCURACY), np.full(n_groups, 0.5)
    )
    for _ in range(MAX_STEPS):
        positives = counts * model.posterior(groups, votes)
        n_correct = positives @ (votes > 0) + (counts - positives) @ (votes < 0)
        accuracies = (n_correct + PRIOR_ACCURACY * PRIOR_VOTES) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        group_positives, group_totals = (
            np.bincount(groups, weights, n_groups) for weights in (positives, counts)
        )
        previous = model
        model = Reliabilities(
            accuracies.clip(*ACCURACY_RANGE), (group_positives + 1) / (group_totals + 2)
        )
        deltas = np.concatenate(
            [model.accuracies - previous.accuracies, model.shares - previous.shares]
        )
        if np.abs(deltas).max() < TOLERANCE:
            return model
    raise ArithmeticError(f"The reliabilities have not converged in {MAX_STEPS} steps")


def fit_soft_logistic(
    features: np.ndarray, targets: np.ndarray, n_weights: int
) -> np.ndarray:
    """Fit ridge logistic regression on soft labels; each `features` row lists its active indices.

    Uses Newton's method with a backtracking line search that halves the step size.
    """

    def sum_by_feature(row_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            features.ravel(), np.repeat(row_values, features.shape[1]), n_weights
        )

    def objective(weights: np.ndarray) -> float:
        logits = weights[features].sum(axis=1)
        loss = (np.logaddexp(0, logits) - targets * logits).sum()
        return loss + CLASSIFIER_PENALTY * weights @ weights / 2

    def hessian_vector_product(vector: np.ndarray) -> np.ndarray:
        return (
            sum_by_feature(variances * vector[features].sum(axis=1))
            + CLASSIFIER_PENALTY * vector
        )

    weights = np.zeros(n_weights)
    for _ in range(MAX_NEWTON_STEPS):
        predictions = sigmoid(weights[features].sum(axis=1))
        current_loss = objective(weights)
        variances = predictions * (1 - predictions)
        gradient = sum_by_feature(predictions - targets) + CLASSIFIER_PENALTY * weights
        step = _solve_conjugate_gradient(
            hessian_vector_product,
            sum_by_feature(variances) + CLASSIFIER_PENALTY,
            gradient,
        )
        if gradient @ step <= TOLERANCE * current_loss:
            return weights - step
        while objective(weights - step) > current_loss:
            step /= 2
        weights -= step
    raise ArithmeticError(
        f"The span classifier has not converged in {MAX_NEWTON_STEPS} steps"
    )


def _solve_conjugate_gradient(
    times: Callable, diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve by Jacobi-preconditioned conjugate gradients to a relative residual of 1%."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    initial_norm_sq = norm_sq = residual @ direction
    while norm_sq > 1e-4 * initial_norm_sq:
        product = times(direction)
        step_size = norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_norm_sq = norm_sq
        norm_sq = residual @ (residual / diagonal)
        direction = residual / diagonal + norm_sq / prev_norm_sq * direction
    return solution
