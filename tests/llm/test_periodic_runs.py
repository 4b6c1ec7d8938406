"""Test longest common extensions and periodic runs against brute force on repetitive texts."""

import hashlib
import random
import re
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest

from oddsmith.llm.common_extension import COVER, MODULUS, CommonExtensionIndex


def reference_runs(words, min_length=6, min_repeats=4):
    """Find maximal periodic runs by brute force, reporting each only at its smallest period."""
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            n = len(list(group))
            if is_match and n + period >= max(min_length, min_repeats * period):
                run = words[start : start + n + period]
                if not any(run[shift:] == run[:-shift] for shift in range(1, period)):
                    runs.append((start, n + period, period))
            start += n
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_summary(doc_id, words):
    runs = reference_runs(words)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    cleaned_text = " ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )
    runs_csv = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    longest = max(runs, key=lambda run: run[1], default=None)
    longest_run_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    )
    digests = (
        hashlib.sha256(text.encode()).hexdigest() for text in (runs_csv, cleaned_text)
    )
    return (
        doc_id,
        len(runs),
        *longest_run_stats,
        *digests,
        len(words),
        len(dropped_indices),
    )


def make_nested_repeats(rng, depth=3):
    """Generate words with nested repeats, where the last repetition of each may be truncated."""
    if not depth:
        return rng.choices(["a", "A", "b", "é"], k=rng.randrange(1, 3))
    pattern = make_nested_repeats(rng, depth - 1)
    repeats = (pattern * 7)[: rng.randrange(1, 7 * len(pattern))]
    return (
        make_nested_repeats(rng, rng.randrange(depth))
        + repeats
        + make_nested_repeats(rng, rng.randrange(depth))
    )


def test_difference_cover_generates_all_residues():
    assert {(a - b) % MODULUS for a in COVER for b in COVER} == set(range(MODULUS))


@pytest.mark.parametrize("n", [2, MODULUS - 1, MODULUS, 3 * MODULUS + 1, 2000])
@pytest.mark.parametrize("faults", [0, 0.002, 0.3])
def test_common_extensions_match_brute_force(n, faults):
    rng = np.random.default_rng(n)
    symbols = np.where(rng.random(n) < faults, 70_000, np.arange(n) % 3 * 255)
    first = rng.integers(n, size=400)
    second = (first + rng.integers(1, n, size=400)) % n
    symbol_list = symbols.tolist()
    expected = [
        len(commonprefix([symbol_list[i:], symbol_list[j:]]))
        for i, j in zip(first, second)
    ]
    assert CommonExtensionIndex(symbols).lengths(first, second).tolist() == expected
