"""Build exact histograms for large nodes with as few additions per row as possible.

Each row contributes three statistics: a count of 1, a non-negative weight and a target. When they
fit, these are bit-packed into one or two 64-bit words. Low-cardinality columns are aggregated
together in a joint histogram, which is then marginalised to get each column's histogram.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np

from oddsmith.models.binning import Bins, take_code_rows

# Rows aggregated per chunk. Limits the bit width of the sums and keeps the arrays in CPU cache.
CHUNK_ROWS = 32_000
# Maximum bins in a joint histogram, and the rows a node needs per joint bin.
MAX_JOINT_BINS, ROWS_PER_JOINT_BIN = 4_096, 6

# The word arrays (one entry per row), and each statistic's (word, bit offset, bit width, scale).
PackedStats = tuple[list[np.ndarray], list[tuple[int, int, int, int]]]


def pack_stats(row_stats: np.ndarray) -> PackedStats:
    """Bit-pack count, weight and target into words that can be summed over any subset of rows."""
    used_bits = count_bits = row_stats.shape[1].bit_length() + 1
    words = [np.ones(row_stats.shape[1], np.int64)]
    fields = [(0, 0, count_bits, 1)]
    for values in row_stats:
        if values.min() == values.max():
            fields.append((0, 0, count_bits, int(values[0])))
            continue
        values = values >> (shift := _count_trailing_zeros(values))
        bit_width = min(
            int(1.001 * np.abs(values).sum(dtype=float)).bit_length() + 1, 64
        )
        if used_bits + bit_width > 64:
            words, used_bits = [*words, 0], 0
        words[-1] += values << used_bits
        fields.append((len(words) - 1, used_bits, bit_width, 1 << shift))
        used_bits += bit_width
    return words, fields


def unpack_stats(totals: np.ndarray, fields: Sequence[tuple]) -> np.ndarray:
    """Unpack the count, weight and target sums from the summed words."""
    sums = np.empty((3, *totals.shape[1:]), np.int64)
    for stat_sums, (word_index, bit_offset, bit_width, scale) in zip(sums, fields):
        np.left_shift(totals[word_index], 64 - bit_offset - bit_width, out=stat_sums)
        stat_sums >>= 64 - bit_width
        stat_sums *= scale
    return sums


def build_shared_feature_histograms(
    codes: np.ndarray,
    row_stats: np.ndarray,
    node_rows: Sequence[np.ndarray],
    features: np.ndarray,
    bins: Bins,
) -> np.ndarray:
    """Build (statistic, node, bin) histograms of the features' columns from each node's rows."""
    sums = np.zeros((3, len(node_rows), len(bins.column)), np.int64)
    columns = np.unique(bins.source[features])
    bin_counts = dict(zip(columns.tolist(), np.bincount(bins.column)[columns].tolist()))
    all_rows = np.concatenate(node_rows)
    slots = np.repeat(
        np.arange(len(node_rows), dtype=np.int32), list(map(len, node_rows))
    )
    for start in range(0, len(all_rows), CHUNK_ROWS):
        rows = all_rows[start : start + CHUNK_ROWS]
        chunk_slots = slots[start : start + CHUNK_ROWS]
        words, fields = pack_stats(row_stats.take(rows, 1))
        totals = _build_packed_histograms(
            take_code_rows(codes, rows),
            words,
            chunk_slots - chunk_slots[0],
            bin_counts,
            bins,
        )
        sums[:, chunk_slots[0] : chunk_slots[-1] + 1] += unpack_stats(totals, fields)
    return sums


def build_per_node_feature_histograms(
    codes: np.ndarray,
    packed_stats: PackedStats,
    node_rows: Sequence[np.ndarray],
    node_features: np.ndarray,
    bins: Bins,
) -> np.ndarray:
    """Like `build_shared_feature_histograms`, but with one row of `node_features` per node."""
    (words, fields), flat_codes, bin_offsets = (
        packed_stats,
        codes.ravel(),
        bins.first.tolist(),
    )
    histograms = np.zeros((len(words), len(node_rows), len(bins.column)), np.int64)
    for slot, (rows, columns) in enumerate(
        zip(node_rows, bins.source[node_features].tolist())
    ):
        row_offsets = rows * codes.shape[1]
        node_words = [word.take(rows) for word in words]
        for column in set(columns):
            row_codes = flat_codes[column:].take(row_offsets).astype(np.intp)
            for totals, word in zip(
                histograms[:, slot, bin_offsets[column] :], node_words
            ):
                np.add.at(totals, row_codes, word)
    return unpack_stats(histograms, fields)


def compress_histograms(histograms: np.ndarray) -> tuple:
    """Compress histograms for transfer by dropping empty bins and minimising byte widths."""
    is_nonempty = histograms[0].ravel() != 0
    encoded_stats = []
    for values in histograms.reshape(3, -1).compress(is_nonempty, axis=1):
        values = values >> (shift := _count_trailing_zeros(values))
        byte_width = int(np.abs(values).max(initial=0)).bit_length() // 8 + 1
        payload = (
            values.astype("<i8").view(np.uint8).reshape(-1, 8).T[:byte_width].tobytes()
        )
        encoded_stats.append((shift, byte_width, payload))
    return histograms.shape, np.packbits(is_nonempty).tobytes(), encoded_stats


def merge_compressed_histograms(partials: Sequence[tuple]) -> np.ndarray:
    """Decompress and sum outputs of `compress_histograms`, which must have the same shape."""
    merged = np.zeros(partials[0][0], np.int64)
    for _, bitmap, encoded_stats in partials:
        nonempty = np.flatnonzero(
            np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)
        )
        for stat_sums, (shift, byte_width, payload) in zip(
            merged.reshape(3, -1), encoded_stats
        ):
            # Fill the high bytes of each word so that the right shift sign-extends the value.
            words = np.zeros((len(nonempty), 8), np.uint8)
            words.T[-byte_width:] = np.frombuffer(payload, np.uint8).reshape(
                byte_width, -1
            )
            np.add.at(
                stat_sums,
                nonempty,
                words.view("<i8")[:, 0] >> (64 - 8 * byte_width) << shift,
            )
    return merged


def _build_packed_histograms(
    codes: np.ndarray,
    words: Sequence[np.ndarray],
    slots: np.ndarray,
    bin_counts: Mapping[int, int],
    bins: Bins,
) -> np.ndarray:
    """Build (word, slot, bin) histograms of the columns in `bin_counts`. `slots` must be sorted."""
    shape = len(words), int(slots[-1]) + 1
    histograms = np.zeros((*shape, len(bins.column)), np.int64)
    max_joint_bins = min(len(slots) // shape[1] // ROWS_PER_JOINT_BIN, MAX_JOINT_BINS)
    for group in _group_columns(bin_counts, max_joint_bins):
        joint = np.zeros((*shape, math.prod(map(bin_counts.get, group))), np.int64)
        cells = slots.astype(np.min_scalar_type(joint[0].size))
        for column in group:
            cells *= bin_counts[column]
            cells += codes[:, column].astype(cells.dtype)
        cells = cells.astype(np.intp)
        for totals, word in zip(joint, words):
            np.add.at(totals.ravel(), cells, word)
        for column in group[:-1]:
            offset = bins.first[column]
            joint = joint.reshape(*shape, bin_counts[column], -1)
            histograms[:, :, offset : offset + bin_counts[column]] = joint.sum(axis=3)
            joint = joint.sum(axis=2)
        offset = bins.first[group[-1]]
        histograms[:, :, offset : offset + joint.shape[2]] = joint
    return histograms


def _group_columns(
    bin_counts: Mapping[int, int], max_joint_bins: int
) -> list[list[int]]:
    """Group columns for joint histograms, with each group's highest-cardinality column last.

    Only a single-column group may exceed `max_joint_bins`.
    """
    remaining = sorted(bin_counts, key=bin_counts.get)
    groups = []
    while remaining:
        group = [remaining.pop()]
        capacity = max_joint_bins // bin_counts[group[0]]
        for column in remaining[::-1]:
            if bin_counts[column] <= capacity:
                group = [column, *group]
                capacity = capacity // bin_counts[column]
                remaining.remove(column)
        groups.append(group)
    return groups


def _count_trailing_zeros(values: np.ndarray) -> int:
    """Count the trailing zero bits common to all values, or return 0 if all values are 0."""
    combined_bits = int(np.bitwise_or.reduce(values)) or 1
    return (combined_bits & -combined_bits).bit_length() - 1
