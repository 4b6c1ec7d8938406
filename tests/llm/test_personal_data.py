"""Test PII detection: strict spans against reference regexes, and the weak supervision models.

All names, addresses, numbers and keys in this file are synthetic.
"""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oddsmith.llm import label_model
from oddsmith.llm.label_model import estimate_reliabilities, fit_soft_logistic, sigmoid
from oddsmith.llm.span_candidates import (
    STRICT_PATTERNS,
    find_candidate_spans,
    extract_digits,
    passes_luhn,
)

REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"a_@.+- (é0",
    "25",
    "256",
    "1.2.",
    "b@c.d",
    "4111111111111111",
    "+1 555 010",
    "😀",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_strict_spans_match_reference_detectors(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert [
        span for span in find_candidate_spans(text) if span.kind in STRICT_PATTERNS
    ] == expected


def test_luhn_checksum():
    assert passes_luhn("4111111111111111") and passes_luhn("79927398713")
    assert not passes_luhn("4111111111111112")


@pytest.mark.parametrize("run", ["a", "1", "1.", "1 ", "a.", "A", "Ab ", "+1", "a@"])
def test_long_runs_are_scanned_in_linear_time(run):
    assert ("email", 0, 5) in find_candidate_spans("a@b.c [at] 1, " + run * 200_000)


@pytest.mark.parametrize("length", [20, 202, 500_000])
def test_secrets_of_any_length_are_candidates(length):
    assert ("secret", 8, 8 + length) in find_candidate_spans(
        "token = " + "x" * (length - 1) + "7"
    )


def test_solvers_converge_or_raise(monkeypatch):
    rng = np.random.default_rng(0)
    features = rng.integers([1, 5, 40], size=(3000, 3)) + [0, 1, 6]
    targets = (features[:, 1] > 3) * rng.uniform(0.8, 1, 3000)
    weights = fit_soft_logistic(features, targets, 50)
    errors = sigmoid(weights[features].sum(axis=1)) - targets
    gradient = np.eye(50)[features].sum(axis=1).T @ errors + weights
    assert np.abs(gradient).max() < 1e-3

    monkeypatch.setattr(label_model, "MAX_NEWTON_STEPS", 1)
    monkeypatch.setattr(label_model, "MAX_STEPS", 1)
    with pytest.raises(ArithmeticError):
        fit_soft_logistic(features, targets, 50)
    with pytest.raises(ArithmeticError):
        estimate_reliabilities(np.zeros(1, int), np.ones((1, 2)), np.array([99]), 1)


def test_em_recovers_accuracies_without_labels():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.8, 0.7, 0.6])
    groups = rng.integers(2, size=40_000)
    true_labels = np.where(rng.random(40_000) < np.array([0.2, 0.7])[groups], 1, -1)
    votes = np.where(rng.random((40_000, 4)) < accuracies, 1, -1) * true_labels[:, None]
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(
        np.column_stack([groups, votes]), axis=0, return_counts=True
    )
    model = estimate_reliabilities(patterns[:, 0], patterns[:, 1:], counts, 2)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.shares == pytest.approx([0.2, 0.7], abs=0.02)
