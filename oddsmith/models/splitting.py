"""Task-local tree growth: build histograms for the assigned nodes and find their best splits.

Each row has two `amounts`, its weight and its weighted target, and a node predicts their ratio.
Split gain is the reduction in weighted squared error. For a binary label this is half the decrease
in Gini impurity, and for Newton targets it is the second-order boosting gain.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np

from oddsmith.functions.hashing import splitmix64_mix
from oddsmith.models.binning import Bins
from oddsmith.models.summing import (
    pack_stats,
    build_per_node_feature_histograms,
    build_shared_feature_histograms,
    unpack_stats,
)

# The root is node 1, and node k has children 2k and 2k + 1. `sums` holds the row count, weight and
# weighted target. `bin` is the split bin, LEAF, or OPEN if the node has not been evaluated yet.
NODE_DTYPE = np.dtype(
    [("node", np.int64), ("sums", np.int64, 3), ("bin", np.int64), ("gain", float)]
)
LEAF, OPEN = -1, -2
ROWS, WEIGHT, TARGET = range(3)
# Maximum histogram cells per input value at which dense and sparse aggregation, respectively, are
# fastest. Sort-based aggregation is used above both thresholds.
MAX_CELLS_PER_ENTRY, MAX_MARKS_PER_ENTRY = 2, 24
# A subtree node gets a dense histogram if its row count is at least MIN_TABLED_ROWS and at least
# half the bin count, and such nodes on its level have at least MIN_TABLED_LEVEL rows in total.
MIN_TABLED_ROWS, MIN_TABLED_LEVEL = 400, 8_000
# The remaining nodes are grown in batches of about this many rows, so the arrays fit in CPU cache.
GROUP_ROWS = 15_000


class TreeConstraints(NamedTuple):
    """Constraints on tree growth. Weights and gains use the same scale as `amounts`.

    `features` holds the indices of the features eligible for splitting. If `per_split` is set, each
    node samples that many based on `seed` and its node ID, so every task draws the same sample.
    """

    max_depth: int
    features: np.ndarray
    min_rows: int = 1
    min_weight: float = 0.0
    min_gain: float = 0.0
    per_split: int | None = None
    seed: int = 0


def candidate_features(nodes: np.ndarray, constraints: TreeConstraints) -> np.ndarray:
    """Return the candidate split features, as one row per node or a single shared row."""
    if not constraints.per_split:
        return constraints.features[None]
    node_hashes = splitmix64_mix(
        nodes["node"].astype(np.uint64) + np.uint64(constraints.seed)
    )
    draws = splitmix64_mix(
        node_hashes[:, None] + constraints.features.astype(np.uint64)
    )
    return constraints.features[
        np.argpartition(draws, constraints.per_split - 1)[:, : constraints.per_split]
    ]


def sums_by_bin(
    codes: np.ndarray,
    amounts: np.ndarray,
    slots: np.ndarray,
    tried: np.ndarray,
    bins: Bins,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted non-empty histogram cells and their count, weight and target sums.

    `slots` holds each row's node index, and `tried` the candidate features. A cell's index is
    `slot * n_bins + bin`.
    """
    words, fields = pack_stats(amounts)
    cells, totals = _packed_sums_by_bin(codes, words, slots, tried, bins)
    return cells, unpack_stats(totals, fields)


def _packed_sums_by_bin(
    codes: np.ndarray,
    words: Sequence[np.ndarray],
    slots: np.ndarray,
    tried: np.ndarray,
    bins: Bins,
) -> tuple[np.ndarray, np.ndarray]:
    n_bins = len(bins.column)
    n_columns = codes.shape[1]
    column_mask = _indices_to_mask(bins.source[tried], n_columns)
    offsets = slots * n_bins
    n_cells = int(offsets.max()) + n_bins
    if len(tried) == 1:
        columns = np.flatnonzero(column_mask)
        if n_cells <= MAX_CELLS_PER_ENTRY * len(columns) * len(codes):
            entries = (
                (bins.first[column], offsets + codes[:, column]) for column in columns
            )
            return _aggregate_dense(entries, words, n_cells)
        cells, rows = codes.T[columns] + offsets, np.arange(len(codes))
        cells += bins.first[columns, None]
    else:
        flat_indices = np.flatnonzero(column_mask.take(slots, axis=0))
        rows = flat_indices // n_columns
        cells = (
            bins.first.take(flat_indices - rows * n_columns)
            + offsets.take(rows)
            + codes.take(flat_indices)
        )
        if n_cells <= MAX_CELLS_PER_ENTRY * len(cells):
            return _aggregate_dense(
                [(0, cells)], [word.take(rows) for word in words], n_cells
            )
    if n_cells <= MAX_MARKS_PER_ENTRY * cells.size:
        return _aggregate_sparse(
            np.atleast_2d(cells), [word.take(rows) for word in words], n_cells
        )
    return _aggregate_by_sort(cells, rows, words)


def _aggregate_dense(
    entries: Iterable[tuple[int, np.ndarray]], words: Sequence[np.ndarray], n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate into a dense histogram. An entry is an offset and each row's cell relative to it."""
    histogram = np.zeros((len(words), n_cells), np.int64)
    for offset, cells in entries:
        for totals, word in zip(histogram[:, offset:], words):
            np.add.at(totals, cells, word)
    nonempty = np.flatnonzero(histogram[0] != 0)
    return nonempty, histogram.take(nonempty, axis=1)


def _aggregate_sparse(
    entries: np.ndarray, words: Sequence[np.ndarray], n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate a mostly empty histogram by indexing the non-empty cells and summing only those."""
    is_nonempty = np.zeros(n_cells, bool)
    cell_positions = np.empty(n_cells, np.int32)
    is_nonempty[entries] = True
    nonempty = np.flatnonzero(is_nonempty)
    cell_positions[nonempty] = np.arange(len(nonempty), dtype=np.int32)
    histogram = np.zeros((len(words), len(nonempty)), np.int64)
    for cells in entries:
        positions = cell_positions.take(cells).astype(np.intp)
        for totals, word in zip(histogram, words):
            np.add.at(totals, positions, word)
    return nonempty, histogram


def _aggregate_by_sort(
    cells: np.ndarray, rows: np.ndarray, words: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate an extremely sparse histogram by sorting packed (cell, row) keys."""
    row_bits = len(words[0]).bit_length()
    sorted_keys = np.sort((cells << row_bits) | rows, axis=None)
    cells = sorted_keys >> row_bits
    rows = sorted_keys & ((1 << row_bits) - 1)
    run_ends = np.append(_find_run_starts(cells)[1:], len(cells)) - 1
    prefix_sums = np.zeros((len(words), len(run_ends) + 1), np.int64)
    # A prefix sum may overflow and wrap around, but the differences are still exact.
    for prefix_sum, word in zip(prefix_sums, words):
        prefix_sum[1:] = word.take(rows).cumsum().take(run_ends)
    return cells.take(run_ends), prefix_sums[:, 1:] - prefix_sums[:, :-1]


def split_nodes(
    nodes: np.ndarray,
    cells: np.ndarray,
    sums: np.ndarray,
    tried: np.ndarray,
    bins: Bins,
    constraints: TreeConstraints,
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each node its best split or mark it as a leaf; return the nodes and their children.

    Ties go to the first split. The nodes' `sums` field must already be populated.
    """
    slots = cells // len(bins.column)
    bin_ids = cells - slots * len(bins.column)
    column_starts = _find_run_starts(cells - bin_ids + bins.column.take(bin_ids))
    nodes, node_sums = nodes.copy(), nodes["sums"].T.copy()

    # Subtract the previous column's total so that a single cumsum resets at each column boundary.
    left_sums = sums.copy()
    prev_slots = slots.take(column_starts[:-1])
    indicators = np.flatnonzero(bins.is_indicator.take(bin_ids))
    for prefix_sum, bin_sums, total in zip(left_sums, sums, node_sums):
        prefix_sum[column_starts[1:]] -= total.take(prev_slots)
        prefix_sum.cumsum(out=prefix_sum)
        prefix_sum[indicators] = total.take(slots.take(indicators)) - bin_sums.take(
            indicators
        )

    feature_mask = _indices_to_mask(tried, len(bins.source) + 1)
    feature = bins.feature.take(bin_ids)
    is_candidate = (
        feature_mask[0].take(feature)
        if len(tried) == 1
        else feature_mask[slots, feature]
    )
    smaller_child_size = np.minimum(
        left_sums[ROWS], node_sums[ROWS].take(slots) - left_sums[ROWS]
    )
    valid = np.flatnonzero(
        is_candidate & (smaller_child_size >= max(constraints.min_rows, 1))
    )
    valid_slots = slots.take(valid)

    weight = left_sums[WEIGHT].take(valid)
    target = left_sums[TARGET].take(valid)
    left_weight = weight.astype(float)
    right_weight = (node_sums[WEIGHT].take(valid_slots) - weight).astype(float)
    mean_diff = (
        target / left_weight
        - (node_sums[TARGET].take(valid_slots) - target) / right_weight
    )
    gains = (
        mean_diff
        * mean_diff
        * (left_weight * right_weight / (left_weight + right_weight))
    )
    if constraints.min_weight:
        gains[np.minimum(left_weight, right_weight) < constraints.min_weight] = -np.inf
    best_gains = np.zeros(len(nodes))
    np.maximum.at(best_gains, valid_slots, gains)
    should_split = (best_gains > constraints.min_gain) & (
        nodes["node"] < 1 << constraints.max_depth
    )
    chosen = valid[gains == np.where(should_split, best_gains, -1).take(valid_slots)]
    chosen = chosen[_find_run_starts(slots[chosen])]
    nodes["gain"], nodes["bin"] = best_gains, LEAF
    # Split midway through any empty bins, so that unseen values go to the nearer side.
    midpoints = (bin_ids[chosen] + bin_ids.take(chosen + 1, mode="clip")) // 2
    nodes["bin"][should_split] = np.where(
        bins.is_indicator[bin_ids[chosen]], bin_ids[chosen], midpoints
    )
    left_sums = left_sums.take(chosen, axis=1)
    return nodes, _create_child_nodes(
        nodes["node"][should_split],
        left_sums,
        node_sums[:, should_split] - left_sums,
        constraints,
    )


def split_nodes_from_histograms(
    nodes: np.ndarray,
    sums: np.ndarray,
    tried: np.ndarray,
    bins: Bins,
    constraints: TreeConstraints,
) -> tuple[np.ndarray, np.ndarray]:
    """Run `split_nodes` on dense histograms indexed by (statistic, node, bin)."""
    cells = np.flatnonzero(sums[ROWS] != 0)
    return split_nodes(
        nodes, cells, sums.reshape(3, -1).take(cells, axis=1), tried, bins, constraints
    )


def grow_subtree(
    nodes: np.ndarray,
    codes: np.ndarray,
    amounts: np.ndarray,
    bins: Bins,
    constraints: TreeConstraints,
    node_rows: Sequence[np.ndarray] | None = None,
) -> np.ndarray:
    """Grow the subtree rooted at an open node, given all of that node's rows.

    To grow several nodes at once, pass each node's row indices in `node_rows`.
    """
    node_rows = node_rows or [np.arange(len(codes))]
    levels, small_nodes, node_rows = _grow_large_nodes(
        nodes, node_rows, codes, amounts, bins, constraints
    )
    batch_starts = _find_run_starts(small_nodes["sums"][:, ROWS].cumsum() // GROUP_ROWS)
    for start, stop in pairwise([*batch_starts, len(small_nodes)]):
        batch = small_nodes[start:stop]
        rows = np.concatenate(node_rows[start:stop])
        slots = np.repeat(np.arange(len(batch)), batch["sums"][:, ROWS])
        levels += _grow_levelwise(
            batch, codes.take(rows, 0), amounts.take(rows, 1), slots, bins, constraints
        )
    return sort_nodes(np.concatenate(levels, dtype=NODE_DTYPE))


def _grow_large_nodes(
    nodes: np.ndarray,
    node_rows: Sequence[np.ndarray],
    codes: np.ndarray,
    amounts: np.ndarray,
    bins: Bins,
    constraints: TreeConstraints,
) -> tuple[list[np.ndarray], np.ndarray, list[np.ndarray]]:
    """Split a subtree's large nodes; return finished nodes, open nodes and the open nodes' rows.

    Rows are not moved; each node tracks its own row indices. When siblings share candidate
    features, only the smaller is aggregated and the larger is derived by histogram subtraction.
    """
    levels, small_nodes, small_node_rows = [], [], []
    min_dense_rows = max(MIN_TABLED_ROWS, len(bins.column) // 2)
    sums = None
    packed_stats = pack_stats(amounts) if constraints.per_split else None
    while True:
        is_open = nodes["bin"] == OPEN
        sizes = nodes["sums"][:, ROWS]
        is_dense = is_open & (sizes >= min_dense_rows)
        is_dense &= sizes[is_dense].sum() >= MIN_TABLED_LEVEL
        levels.append(nodes[~is_open])
        small_nodes.append(nodes[is_open & ~is_dense])
        small_node_rows += compress(node_rows, is_open & ~is_dense)
        if not is_dense.any():
            return (
                levels,
                np.concatenate(small_nodes, dtype=NODE_DTYPE),
                small_node_rows,
            )

        candidates = candidate_features(nodes[is_dense], constraints)
        dense_rows = list(compress(node_rows, is_dense))
        if packed_stats:
            sums = build_per_node_feature_histograms(
                codes, packed_stats, dense_rows, candidates, bins
            )
        elif sums is None:
            sums = build_shared_feature_histograms(
                codes, amounts, dense_rows, constraints.features, bins
            )
        else:
            dense_slots = np.flatnonzero(is_dense)
            pairs, pair_indices = np.unique(dense_slots // 2, return_inverse=True)
            smaller_slots = 2 * pairs + (sizes[2 * pairs + 1] < sizes[2 * pairs])
            parent_sums = sums
            smaller_rows = [node_rows[slot] for slot in smaller_slots]
            sums = build_shared_feature_histograms(
                codes, amounts, smaller_rows, constraints.features, bins
            )
            sums = sums.take(pair_indices, 1)
            is_larger = dense_slots != smaller_slots[pair_indices]
            sums[:, is_larger] = (
                parent_sums[:, dense_slots[is_larger] // 2] - sums[:, is_larger]
            )
        parents, nodes = split_nodes_from_histograms(
            nodes[is_dense], sums, candidates, bins, constraints
        )
        levels.append(parents)
        node_rows = list(_child_row_indices(parents, dense_rows, codes, bins))
        sums = None if packed_stats else sums.compress(parents["bin"] >= 0, axis=1)


def _child_row_indices(
    parents: np.ndarray, node_rows: Sequence[np.ndarray], codes: np.ndarray, bins: Bins
) -> Iterator[np.ndarray]:
    """Yield the row indices of the left and then the right child of each split parent."""
    flat_codes = codes.ravel()
    for split_bin, rows in compress(
        zip(parents["bin"].tolist(), node_rows), parents["bin"] >= 0
    ):
        column = bins.column[split_bin]
        row_codes = flat_codes[column:].take(rows * codes.shape[1])
        split_code = int(split_bin - bins.first[column])
        goes_right = (
            row_codes == split_code
            if bins.is_indicator[split_bin]
            else row_codes > split_code
        )
        yield from (rows.compress(~goes_right), rows.compress(goes_right))


def _grow_levelwise(
    nodes: np.ndarray,
    codes: np.ndarray,
    amounts: np.ndarray,
    slots: np.ndarray,
    bins: Bins,
    constraints: TreeConstraints,
) -> list[np.ndarray]:
    """Grow the subtrees of several open nodes together, one level at a time."""
    levels = []
    is_binary = ((amounts[1] == 0) | (amounts[1] == amounts[0])).all()
    while len(nodes):
        candidates = candidate_features(nodes, constraints)
        cells, sums = sums_by_bin(codes, amounts, slots, candidates, bins)
        parents, children = split_nodes(
            nodes, cells, sums, candidates, bins, constraints
        )
        if is_binary:
            _, weight, target = children["sums"].T
            children["bin"][(target == 0) | (target == weight)] = LEAF
        is_open = children["bin"] == OPEN
        levels += [parents, children.compress(~is_open)]
        if len(nodes := children.compress(is_open)):
            slots = _next_slots(parents, is_open, codes, slots, bins)
            if len(rows := np.flatnonzero(slots >= 0)) < len(slots):
                codes = codes.take(rows, 0)
                amounts = amounts.take(rows, 1)
                slots = slots.take(rows)
    return levels


def sort_nodes(nodes: np.ndarray) -> np.ndarray:
    """Return the nodes sorted by ascending node ID."""
    return nodes.take(np.argsort(nodes["node"]))


def _next_slots(
    parents: np.ndarray,
    is_open: np.ndarray,
    codes: np.ndarray,
    slots: np.ndarray,
    bins: Bins,
) -> np.ndarray:
    """Return each row's node index among the open children, or -1 if it has reached a leaf."""
    split_bins = parents["bin"].clip(0)
    child_slots = np.full((len(parents), 2), -1)
    child_slots[parents["bin"] >= 0] = np.where(
        is_open, is_open.cumsum() - 1, -1
    ).reshape(-1, 2)
    column = bins.column[split_bins]
    split_codes = (split_bins - bins.first[column]).astype(codes.dtype).take(slots)
    row_codes = codes.take(
        np.arange(0, codes.size, codes.shape[1]) + column.take(slots)
    )
    is_indicator = bins.is_indicator[split_bins].take(slots)
    goes_right = (is_indicator & (row_codes == split_codes)) | (
        ~is_indicator & (row_codes > split_codes)
    )
    return child_slots.take(2 * slots + goes_right)


def _create_child_nodes(
    parents: np.ndarray,
    left_sums: np.ndarray,
    right_sums: np.ndarray,
    constraints: TreeConstraints,
) -> np.ndarray:
    children = np.zeros(2 * len(parents), NODE_DTYPE)
    node_ids = children["node"]
    sums = children["sums"]
    node_ids[::2], node_ids[1::2] = 2 * parents, 2 * parents + 1
    sums[::2], sums[1::2] = left_sums.T, right_sums.T
    can_split = (sums[:, ROWS] >= 2 * constraints.min_rows) & (
        sums[:, WEIGHT] >= 2 * constraints.min_weight
    )
    children["bin"] = np.where(
        can_split & (node_ids < 1 << constraints.max_depth), OPEN, LEAF
    )
    return children


def _indices_to_mask(indices: np.ndarray, width: int) -> np.ndarray:
    """Convert each row of indices to a boolean mask of length `width`."""
    mask = np.zeros((len(indices), width), bool)
    mask[np.arange(len(indices))[:, None], indices] = True
    return mask


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)
