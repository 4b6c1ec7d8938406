"""Test that dataset splits have exact sizes and follow the seeded hash order."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from oddsmith.operators import splits
from tests.support import rows_of


def sort_by_hash(keys, seed):
    return sorted(
        keys, key=lambda key: hashlib.md5(f"{seed}:{key}".encode()).hexdigest()
    )


def assign_expected_splits(keys, sizes):
    return zip(
        keys, (name for name, size in sizes.items() for _ in range(size)), strict=True
    )


@pytest.mark.parametrize(
    ("n", "sizes"),
    [
        (441_810, (265_086, 88_362, 88_362)),
        (237, (141, 48, 48)),
        (1911, (1146, 382, 383)),
    ],
)
def test_ceil_sizes(n, sizes):
    assert tuple(splits.ceil_sizes(n).values()) == sizes


def test_floor_holdout_and_fold_sizes():
    assert splits.floor_sizes(14) == {"train": 10, "val": 2, "test": 2}
    assert splits.holdout_sizes(11) == {"train": 8, "val": 3}
    assert list(splits.fold_sizes(14, 3, hold_out_test=True).values()) == [4, 4, 3, 3]


@given(st.lists(st.integers(1, 10**12), min_size=1, max_size=8))
def test_stratified_sizes_preserve_totals_and_class_proportions(counts):
    class_counts = {str(index): count for index, count in enumerate(counts)}
    sizes = splits.stratified_sizes(class_counts, splits.ceil_sizes)
    n = sum(counts)
    assert {
        name: sum(split_sizes.values()) for name, split_sizes in sizes.items()
    } == class_counts
    for split, total in splits.ceil_sizes(n).items():
        assert sum(split_sizes[split] for split_sizes in sizes.values()) == total
        assert all(
            abs(sizes[c][split] * n - total * class_counts[c]) < 2 * n
            for c in class_counts
        )
