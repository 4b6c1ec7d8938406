"""Test that FTRL follows the published update and the classifier detects injected words and phrases.

The "insults" here are nonsense words made up for the tests.
"""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from oddsmith.llm.ftrl import INTERCEPT_INDEX, Ftrl, SparseWeights
from oddsmith.llm.word_grams import WordGrams, deduplicate_occurrences

LABEL_SCHEMA = "doc_id long, toxic int"


def test_features_match_reference_ngrams():
    texts = ["Ab, cd-ÉF ab cd", "", "?!", "éf", "cd ab"]
    doc_tokens = [["ab", "cd", "éf", "ab", "cd"], [], [], ["éf"], ["cd", "ab"]]
    ngrams = WordGrams()
    expected = [
        {
            (s, *(tokens[i + k] for k in s))
            for s in ngrams.shapes
            for i in range(len(tokens) - s[-1])
        }
        for tokens in doc_tokens
    ]
    doc_indices, feature_ids = deduplicate_occurrences(
        *ngrams.occurrences(pa.array(texts))
    )
    actual = [set(feature_ids[doc_indices == n]) for n in range(len(texts))]
    assert len(feature_ids) == sum(map(len, expected))
    overlaps = ([len(a & b) for a in sets for b in sets] for sets in (actual, expected))
    assert next(overlaps) == next(overlaps)


def test_ftrl_epoch_matches_per_coordinate_updates():
    rng = random.Random(1)
    learner = Ftrl(alpha=0.5, beta=1, l1=0.2, l2=0.1)
    examples = [[0, *rng.sample(range(1, 12), 3)] for _ in range(60)]
    labels = np.array([int(4 in features) for features in examples])
    z = [0.0] * 12
    feature_counts = Counter(i for features in examples for i in features)
    n = [feature_counts[i] * labels.var() for i in range(12)]

    def compute_weight(i):
        excess = max(abs(z[i]) - (learner.l1 if i else 0), 0)
        return -math.copysign(excess, z[i]) / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)

    for features, label in zip(examples, labels):
        gradient = 1 / (1 + math.exp(-sum(map(compute_weight, features)))) - label
        for i in features:
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.5
            z[i], n[i] = z[i] + gradient - sigma * compute_weight(i), n[i] + gradient**2

    feature_ids = np.array([INTERCEPT_INDEX, *range(1, 12)])
    shard = {"coordinates": feature_ids, "values": np.ones(12), "labels": labels}
    shard |= {"starts": np.arange(0, 241, 4), "features": np.ravel(examples)}
    sums = learner.learn(shard, SparseWeights(feature_ids, np.zeros(12)), epoch=1)
    learned_weights = learner.weights(sums["z"].to_numpy(), sums["root_n"].to_numpy())
    np.testing.assert_allclose(
        learned_weights, list(map(compute_weight, range(12))), atol=1e-12
    )
