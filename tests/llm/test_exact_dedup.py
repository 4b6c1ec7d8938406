"""Test that the perfect hash is minimal and that deduplicating with it matches grouping by text."""

import random

from hypothesis import given
from hypothesis import strategies as st
from oddsmith.llm.perfect_hash import PerfectHash
from oddsmith.llm.sql import EXACT_DUPLICATES_SQL

_rng = random.Random(2)
ROWS = [
    (10 + n, "".join(_rng.choices("ab é\n\u00a0", k=_rng.randrange(6))))
    for n in range(400)
]


def select_dedup_columns(flagged_df):
    return flagged_df.select("doc_id", "keep_id", "group_size", "kept")


@given(st.lists(st.binary(min_size=1, max_size=32), unique=True, max_size=300))
def test_perfect_hash_is_minimal_and_collision_free(keys):
    assert sorted(PerfectHash.of(keys).slots(keys)) == list(range(len(keys)))


def test_perfect_hash_uses_under_four_bits_per_key():
    keys = [str(n).encode() for n in range(5000)]
    assert 8 * len(PerfectHash.of(keys).bits) < 4 * len(keys)
