"""Test that the discriminant matches its Gaussian densities and detects low-quality text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from oddsmith.llm import quality

# Corrupt clean prose to produce synthetic low-quality examples.
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(text.split()[:2] * 50),
]
_rng = random.Random(9)
LABELS = [(n, int(n % 4 > 0)) for n in range(400)]


def test_document_statistics_match_hand_computed_values():
    empty_stats, actual, _ = quality.compute_document_statistics(
        pa.array(["", "Go go go, 4ever #go go go,", "go"])
    )
    sqrt_ratios = np.sqrt([1 / 20, 1 / 20, 1 / 20, 2 / 7, 6 / 7, 3 / 7])
    lexical_diversity = np.log(5) / np.log(8)
    assert actual == pytest.approx(
        [np.log(8), np.log(1 + 20 / 7), *sqrt_ratios, lexical_diversity, np.sqrt(1 / 7)]
    )
    assert not empty_stats.any()
