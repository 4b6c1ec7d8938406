"""Detect periodic runs (maximal repetitions) in text and collapse each to its first period.

A *run* is a word sequence in which words one *period* apart are identical, which cannot be extended
in either direction, and which has no smaller period. A long enough run of period q covers a point
of a grid whose spacing is proportional to q. Across all grids, the number of points per word is a
harmonic sum, and two longest common extension (LCE) queries at a point recover the run covering it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from oddsmith.llm.batches import (
    sizes_to_offsets,
    slice_by_size,
    split_words,
    with_computed_columns,
)
from oddsmith.llm.common_extension import CommonExtensionIndex
from oddsmith.llm.corpus import text_or_empty

GRID_POINTS_PER_BATCH = 1 << 16

_RUNS_SCHEMA = """runs array<struct<start: long, length: long, period: long>>,
    collapsed string, n_words long, n_dropped long"""


def find_periodic_runs(
    docs: DataFrame, min_length: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Add all `runs` of at least `min_length` words and `min_repeats` periods, with no upper limit.

    Runs are sorted by `start` (a zero-based word index), then by `period`. `collapsed` is the text
    with all words after the first period of any run removed, joined by single spaces; `n_dropped`
    of the `n_words` words are removed. Word matching is exact and case-sensitive.

    A null, empty or blank text has no runs and collapses to an empty string. A text of n words
    takes O(n log n) time and is never truncated. Duplicate rows are processed independently,
    existing columns with the output names are replaced, and empty input gives empty output. No
    shuffle is required.
    """
    if min_repeats < 2:
        raise ValueError("A run has at least two periods")

    def process_batch(texts: pa.Array) -> tuple:
        words = split_words(texts)
        offsets = words.offsets.to_numpy().astype(np.int64)
        starts, lengths, periods = _detect_runs(
            words.values, offsets, min_length, min_repeats
        )
        run_offsets = np.searchsorted(starts, offsets)
        local_starts = starts - np.repeat(offsets[:-1], np.diff(run_offsets))
        runs = pa.record_batch(
            {"start": local_starts, "length": lengths, "period": periods}
        )

        drop_starts, drop_ends = (
            np.bincount(starts + n, None, offsets[-1] + 1) for n in (periods, lengths)
        )
        keep_mask = np.cumsum(drop_starts - drop_ends)[:-1] == 0
        collapsed_offsets = sizes_to_offsets(keep_mask)[offsets]
        collapsed_words = pa.ListArray.from_arrays(
            collapsed_offsets, words.values.filter(keep_mask)
        )
        return (
            pa.ListArray.from_arrays(run_offsets, runs.to_struct_array()),
            pc.binary_join(collapsed_words, pa.scalar(" ", texts.type)),
            np.diff(offsets),
            np.diff(offsets - collapsed_offsets),
        )

    return with_computed_columns(docs, text_or_empty(), process_batch, _RUNS_SCHEMA)


def _detect_runs(
    words: pa.Array, offsets: np.ndarray, min_length: int, min_repeats: int
) -> np.ndarray:
    """Return the starts, lengths and periods of the runs in a batch's flattened word array.

    The texts are indexed together, with unique separators so matches cannot cross text boundaries.
    """
    word_ids = words.dictionary_encode().indices.to_numpy()
    symbols = np.insert(word_ids + len(offsets), offsets, np.arange(len(offsets)))
    separators = offsets + np.arange(len(offsets))
    forward_lce = CommonExtensionIndex(symbols)
    backward_lce = CommonExtensionIndex(symbols[::-1])

    run_batches = [np.zeros((3, 0), np.int64)]
    for points, periods, spacings in _iter_grid_point_batches(
        separators, min_length, min_repeats
    ):
        is_repeat = symbols[points] == symbols[points + periods]
        points = points[is_repeat]
        periods = periods[is_repeat]
        spacings = spacings[is_repeat]
        left_lengths = backward_lce.lengths(
            len(symbols) - points, len(symbols) - points - periods
        )
        match_lengths = left_lengths + forward_lce.lengths(points, points + periods)
        # Emit each run only at its first grid point to avoid duplicates.
        emit_mask = (match_lengths >= spacings) & (left_lengths < spacings)
        run_batches.append(
            np.stack([points - left_lengths, match_lengths + periods, periods])[
                :, emit_mask
            ]
        )

    # Deduplicate: a run is also detected at multiples of its period, with identical bounds.
    runs = np.concatenate(run_batches, axis=1)
    starts, lengths, periods = runs[:, np.lexsort((runs[2], runs[0]))]
    primitive_indices = np.sort(
        np.unique(starts * len(symbols) + lengths, return_index=True)[1]
    )
    return np.stack([starts - np.searchsorted(separators, starts), lengths, periods])[
        :, primitive_indices
    ]


def _iter_grid_point_batches(
    separators: np.ndarray, min_length: int, min_repeats: int
) -> Iterator[tuple]:
    """Yield batches of grid points for all texts, with each point's period and grid spacing.

    The spacing is the minimum number of words in a run that recur one period later.
    """
    text_lengths = np.diff(separators) - 1
    text_indices, periods = _expand_ranges(text_lengths // min_repeats)
    spacings = np.maximum(min_length, min_repeats * periods) - periods
    n_points = (text_lengths[text_indices] - periods) // spacings
    for batch_slice in slice_by_size(n_points, GRID_POINTS_PER_BATCH):
        grid_indices, multiples = _expand_ranges(n_points[batch_slice])
        grid_indices += batch_slice.start
        points = (
            separators[text_indices[grid_indices]] + multiples * spacings[grid_indices]
        )
        yield points, periods[grid_indices], spacings[grid_indices]


def _expand_ranges(limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs `(i, k)` with `1 <= k <= limits[i]` as two parallel arrays."""
    indices = np.repeat(np.arange(len(limits)), limits)
    return indices, np.arange(1, len(indices) + 1) - sizes_to_offsets(limits)[indices]
