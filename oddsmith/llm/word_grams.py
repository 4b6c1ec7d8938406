"""Text features from hashed word n-grams and skip-grams.

A word is a lowercased run of letters and digits in any script. Features record presence rather than
frequency, so a word carries the same weight in a long text as in a short one.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from oddsmith.functions.hashing import splitmix64_mix
from oddsmith.llm.batches import sizes_to_offsets, row_sizes, split_words

NON_WORD_PATTERN = r"[^\pL\pM\pN]+"


@dataclass(frozen=True)
class WordGrams:
    """A feature hasher for word n-grams and skip-grams.

    Each entry in `shapes` lists relative word offsets: (0, 1) is a bigram and (0, 2) skips one
    word. Each shape has its own range of 2^`bits` feature ids, so the many rare phrases cannot
    collide with informative words. Single words have the value 1 and phrases have `phrase_value`,
    because phrases are far more numerous and should need more evidence to get a non-zero weight.
    """

    shapes: tuple[tuple[int, ...], ...] = ((0,), (0, 1), (0, 2), (0, 3))
    bits: int = 24
    phrase_value: float = 0.25

    def __post_init__(self) -> None:
        if not 0 < len(self.shapes) << self.bits <= 1 << 31:
            raise ValueError("There must be 1 to 2^31 coordinates")

    def values(self, feature_ids: np.ndarray) -> np.ndarray:
        """Return the value each feature takes when present."""
        shape_values = [
            1.0 if len(shape) == 1 else self.phrase_value for shape in self.shapes
        ]
        return np.array(shape_values)[feature_ids >> self.bits]

    def occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and feature id of each occurrence in non-null, valid UTF-8 texts."""
        word_row_ids, hashes = _hash_words(texts)
        row_ids, feature_ids = [], []
        for shape_index, shape in enumerate(self.shapes):
            n = max(len(hashes) - max(shape), 0)
            gram_hashes = np.zeros(n, np.uint64)
            for offset in shape:
                gram_hashes = splitmix64_mix(gram_hashes + hashes[offset:][:n])
            in_same_text = word_row_ids[:n] == word_row_ids[max(shape) :]
            buckets = (gram_hashes[in_same_text] >> np.uint64(64 - self.bits)).astype(
                np.int32
            )
            row_ids.append(word_row_ids[:n][in_same_text])
            feature_ids.append(buckets + (shape_index << self.bits))
        return np.concatenate(row_ids), np.concatenate(feature_ids)


def deduplicate_occurrences(
    row_ids: np.ndarray, feature_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct occurrences, sorted by row index and then feature id."""
    pairs = np.sort((row_ids.astype(np.int64) << 32) | feature_ids)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs.astype(np.int32)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each word.

    Each distinct whitespace-delimited token is split and hashed only once.
    """
    tokens = split_words(texts)
    encoded = tokens.values.dictionary_encode()
    parts = pc.split_pattern_regex(pc.utf8_lower(encoded.dictionary), NON_WORD_PATTERN)
    is_word = row_sizes(parts.values) > 0
    words = (
        parts.values.filter(is_word).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    lookup = pa.ListArray.from_arrays(
        sizes_to_offsets(is_word)[parts.offsets.to_numpy()], hashes
    )
    by_token = lookup.take(encoded.indices)
    n_words = np.diff(sizes_to_offsets(row_sizes(by_token))[tokens.offsets.to_numpy()])
    return (
        np.repeat(np.arange(len(texts), dtype=np.int32), n_words),
        by_token.flatten().to_numpy(),
    )
