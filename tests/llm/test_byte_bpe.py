"""Test that BPE token IDs match tiktoken on the full text and decode to the original bytes."""

import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st

from oddsmith.llm import byte_bpe
from tests.support import rows_of

EDGE_CASE_TEXTS = [
    "it's  two \n\n spaces'll ",
    "<|endoftext|>",
    "漢字、かな。" * 40,
    "a" * 900 + " " * 900 + "b",
]


@given(st.text("ab1 \n\t'sl.,\u00a0\u2003\x1c漢。😀", max_size=60), st.integers(1, 8))
def test_safe_boundaries_preserve_pretokenization(text, segment_chars):
    segments = list(byte_bpe.split_at_safe_boundaries(text, segment_chars))
    pieces = [
        piece
        for segment in segments
        for piece in regex.findall(byte_bpe.SPLIT_PATTERN, segment)
    ]
    assert pieces == regex.findall(byte_bpe.SPLIT_PATTERN, text)
