"""Grow multiple trees top-down in shared Spark jobs (Panda et al., 2009).

Each level of all trees takes one pass over the blocks, which aggregates the rows into histograms by
tree, node, feature and bin. Only the histograms are sent over the network. When siblings share
their candidate features, only the smaller one is aggregated and the other is derived by subtraction
from the parent. Deeper in the tree, a node has fewer rows than its descendants would need histogram
entries. The rows of these *subtrees* are shuffled once, to tasks that grow them locally. Sums are
exact, so both strategies produce identical trees.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD

from oddsmith.models.binning import Bins, Block, FixedPointScales, take_code_rows
from oddsmith.models.ensembles import (
    NODE_ARROW_SCHEMA,
    Routes,
    find_leaf_indices,
    build_routes,
)
from oddsmith.models.sieving import build_routing_plan, find_rows_in_nodes
from oddsmith.models.splitting import (
    LEAF,
    NODE_DTYPE,
    OPEN,
    ROWS,
    TARGET,
    WEIGHT,
    TreeConstraints,
    grow_subtree,
    sort_nodes,
    split_nodes_from_histograms,
    candidate_features,
)
from oddsmith.models.summing import (
    CHUNK_ROWS,
    compress_histograms,
    pack_stats,
    build_per_node_feature_histograms,
    build_shared_feature_histograms,
    merge_compressed_histograms,
)
from oddsmith.runtime import begin_short_task, pickled_once

# Maximum rows in a non-root node whose subtree is grown by a single task.
SUBTREE_ROWS = 400_000
# Number of rows worth shuffling to a single task for each pass that this saves.
ROWS_PER_PASS = 100_000
# Bounds on the total rows in a task's subtrees, and the fixed cost of each subtree in rows.
MIN_TASK_ROWS = 6_000
MAX_TASK_ROWS = 1_000_000
BRANCH_OVERHEAD = 1_000
# Maximum bins, across all tasks, trees and levels, for merging histograms without a shuffle.
MAX_COLLECTED_BINS = 20_000
# Target shuffled bins per reducer, and maximum bins in trees grown without subtree tasks.
BINS_PER_MERGER = 250_000
MAX_SHALLOW_BINS = 1 << 25
# A reducer merges the partial histograms for the same nodes once it has buffered this many.
MAX_BUFFERED_PARTS = 16
# Top trees (the nodes above the subtrees) are sent to every task, at 48 bytes per node.
MAX_TOP_TREE_NODES = 4_000_000
# Approximate cap on the rows that a pass coalesces from its blocks before aggregating by node.
MAX_COALESCED_ROWS = 250_000

# Columnar row data: at least the statistics `weight` and `target`, plus `codes` in a subtree.
# A weight of 0 means that the row was not sampled.
RowBatch = dict[str, np.ndarray]
# The index of a `TreeSpec` and a subset of that tree's nodes.
TreeFragment = tuple[int, np.ndarray]
# Row count, weight sum and target sum per bin, keyed by node ID.
NodeHistograms = dict[int, np.ndarray]


class TreeSpec(NamedTuple):
    """A tree to grow: its constraints and a function returning its rows at indices in a block.

    If another tree depends on this one, `successor` maps a subtree's rows and nodes to the next
    tree's rows, which the subtree tasks then also aggregate. Passing the result as `root_sums` lets
    the next tree skip the pass for its root.

    `is_variant` means that the spec shares the previous spec's top tree and differs only by a
    larger minimum leaf size. Its subtrees are then derived from that spec's, in the same tasks.
    """

    limits: TreeConstraints
    rows_of: Callable[[Block, np.ndarray], RowBatch]
    successor: Callable[[RowBatch, np.ndarray], RowBatch] | None = None
    root_sums: np.ndarray | None = None
    is_variant: bool = False


class _RowSelector(NamedTuple):
    """Selector for the rows in a subset of a tree's nodes. `slots` is -1 for unselected nodes."""

    rows_of: Callable[[Block, np.ndarray], RowBatch]
    routes: Routes
    slots: np.ndarray
    sizes: np.ndarray | int = 0
    with_undrawn: bool = False


def grow_trees(
    blocks: RDD, bins: Bins, saplings: Sequence[TreeSpec]
) -> list[tuple[np.ndarray, np.ndarray | None]]:
    """Return each tree's sorted nodes and, if its subtrees cover all rows, its successor's root sums.

    The trees are collected to the driver, so the depth limits must keep them small.
    """
    top_trees = grow_top_trees(blocks, bins, saplings)
    with grown_in_pieces(blocks, bins, saplings, top_trees) as (
        top_fragments,
        subtrees_rdd,
    ):
        all_subtrees = subtrees_rdd.collect() if subtrees_rdd else []
    trees = []
    for index, top_tree in top_fragments:
        subtrees = [subtree for subtree in all_subtrees if subtree[0] == index]
        nodes = np.concatenate(
            [top_tree, *(nodes for _, nodes, _ in subtrees)], dtype=NODE_DTYPE
        )
        successor_sums = [sums for *_, sums in subtrees if sums is not None]
        trees.append(
            (
                sort_nodes(nodes),
                (
                    merge_compressed_histograms(successor_sums)[:, 0]
                    if successor_sums
                    else None
                ),
            )
        )
    return trees


def grow_top_trees(
    blocks: RDD, bins: Bins, saplings: Sequence[TreeSpec]
) -> list[np.ndarray]:
    """Grow all trees down to their subtree roots, which stay open, using one pass per level.

    After the first few nodes, reducers merge the histograms and only the splits are collected.
    Nodes are sharded by ancestor, and each shard always maps to the same reducer, so the reducer
    can read the histograms of earlier levels from the previous shuffles.
    """
    top_trees = [_init_nodes(spec, bins) for spec in saplings]
    histogram_cache = [_get_root_histograms(spec, bins) for spec in saplings]
    limits = [spec.limits for spec in saplings]
    bins_per_node = blocks.getNumPartitions() * len(bins.column)
    max_level_bins = (
        bins_per_node * sum(1 << tree_limits.max_depth for tree_limits in limits) // 4
    )
    n_reducers = max(
        2, min(max_level_bins // BINS_PER_MERGER, blocks.context.defaultParallelism)
    )
    n_shards = 1 << ((n_reducers - 1) // len(saplings)).bit_length()

    def get_partition_id(key: tuple[int, int]) -> int:
        return key[0] * n_shards + key[1]

    all_histograms, n_bins = None, 0
    while any(
        map(np.any, split_masks := _select_nodes_for_pass(top_trees, limits, bins))
    ):
        trees = []
        for index, (spec, top_tree) in enumerate(zip(saplings, top_trees)):
            if (
                aggregate_mask := _select_nodes_to_aggregate(
                    top_tree, split_masks[index], spec.limits
                )
            ).any():
                slots = np.where(aggregate_mask, aggregate_mask.cumsum() - 1, -1)
                selector = _build_row_selector(spec, top_tree, bins, slots)
                trees.append((index, selector, top_tree[aggregate_mask], spec.limits))
                n_bins += bins_per_node * int(aggregate_mask.sum())
        nodes_to_split = [
            top_tree[mask] for top_tree, mask in zip(top_trees, split_masks)
        ]
        if n_bins <= MAX_COLLECTED_BINS:
            histograms = blocks.mapPartitions(
                partial(pickled_once(_compute_level_histograms), bins, trees, 1)
            )
            for (index, _), tree_histograms in _merge_histograms_by_shard(
                histograms.collect()
            ).items():
                histogram_cache[index] |= tree_histograms
            decisions = [
                (
                    n,
                    *_find_splits(
                        nodes_to_split[n], histogram_cache[n], bins, limits[n]
                    ),
                )
                for n, *_ in trees
            ]
        else:
            histograms = blocks.mapPartitions(
                partial(pickled_once(_compute_level_histograms), bins, trees, n_shards)
            )
            histograms = histograms.partitionBy(n_reducers, get_partition_id)
            histograms = (
                all_histograms.union(histograms) if all_histograms else histograms
            )
            all_histograms = histograms.partitionBy(n_reducers, get_partition_id)
            find_splits = partial(
                pickled_once(_find_splits_by_shard),
                bins,
                limits,
                nodes_to_split,
                histogram_cache,
                n_shards,
            )
            decisions = all_histograms.mapPartitions(find_splits).collect()
        top_trees = _apply_split_decisions(top_trees, decisions)
        if sum(map(len, top_trees)) > MAX_TOP_TREE_NODES:
            raise ValueError(
                f"Over {MAX_TOP_TREE_NODES} nodes are large; lower the depth limit"
            )
    if all_histograms:
        all_histograms.cleanShuffleDependencies()
    return top_trees


@contextmanager
def grown_in_pieces(
    blocks: RDD, bins: Bins, saplings: Sequence[TreeSpec], crowns: Sequence[np.ndarray]
) -> Iterator[tuple[list[TreeFragment], RDD | None]]:
    """Yield the top tree fragments and a lazily evaluated RDD of their subtrees, if any.

    Each RDD element is a `TreeFragment` followed by its contribution to the successor's root sums.
    Shuffle data is cleaned up at the end of the `with` block.
    """
    subtree_masks, successors = [], []
    for spec, top_tree in zip(saplings, crowns):
        is_terminal = top_tree["bin"] < 0
        can_collect = (
            len(saplings) * is_terminal.sum() * len(bins.column) <= MAX_COLLECTED_BINS
        )
        precompute_root = (
            spec.successor
            and can_collect
            and not _is_large(top_tree, 1)[is_terminal].any()
        )
        subtree_masks.append(
            is_terminal if precompute_root else top_tree["bin"] == OPEN
        )
        successors.append(spec.successor if precompute_root else None)
    subtrees_rdd = _grow_subtrees(
        blocks, bins, saplings, crowns, subtree_masks, successors
    )
    yield [
        (index, top_tree[~subtree_masks[index]])
        for index, top_tree in enumerate(crowns)
    ], subtrees_rdd
    if subtrees_rdd:
        subtrees_rdd.cleanShuffleDependencies()


def build_binned_routes(nodes: np.ndarray, bins: Bins) -> Routes:
    """Build the routes for traversing one tree with rows of bin codes."""
    bin_indices = nodes["bin"].clip(0)
    column = bins.column[bin_indices]
    code = bin_indices - bins.first[column]
    routes = build_routes(
        nodes["node"], nodes["bin"] >= 0, column, code, bins.is_indicator[bin_indices]
    )
    depth, column, low, high, left = routes
    return depth, column, low.astype(np.float32), high.astype(np.float32), left


def node_values(nodes: np.ndarray, units: FixedPointScales) -> np.ndarray:
    """Return each node's weighted mean target, or 0 for a root with no sampled rows."""
    sums = nodes["sums"]
    return sums[:, TARGET] / sums[:, WEIGHT].clip(1) * (units.target / units.weight)


def node_table(
    pieces: Sequence[TreeFragment],
    bins: Bins,
    units: FixedPointScales,
    origin: float = 0.0,
) -> pa.Table:
    """Convert tree fragments to a `NODE_ARROW_SCHEMA` table, adding `origin` back to targets."""
    tree_ids, node_arrays = zip(*pieces)
    nodes = np.concatenate(node_arrays, dtype=NODE_DTYPE)
    bin_indices = nodes["bin"].clip(0)
    is_leaf = nodes["bin"] < 0
    weight = nodes["sums"][:, WEIGHT] * units.weight
    columns = {
        "tree": np.repeat(tree_ids, list(map(len, node_arrays))),
        "node": nodes["node"],
        "feature_index": pa.array(bins.feature[bin_indices], mask=is_leaf),
        "threshold": pa.array(bins.threshold[bin_indices], mask=is_leaf),
        "n_rows": nodes["sums"][:, ROWS],
        "weight": weight,
        "total": nodes["sums"][:, TARGET] * units.target + origin * weight,
        "value": node_values(nodes, units) + origin,
        "gain": pa.array(
            nodes["gain"] * units.target / units.weight * units.target, mask=is_leaf
        ),
    }
    return pa.table(columns).cast(NODE_ARROW_SCHEMA)


def _get_root_histograms(spec: TreeSpec, bins: Bins) -> NodeHistograms:
    """Return the precomputed root histogram, if any, masked to the tree's candidate columns."""
    if spec.root_sums is None:
        return {}
    return {1: spec.root_sums * np.isin(bins.column, bins.source[spec.limits.features])}


def _init_nodes(spec: TreeSpec, bins: Bins) -> np.ndarray:
    root = np.array([(1, (0, 0, 0), OPEN, 0.0)], NODE_DTYPE)
    if not (histograms := _get_root_histograms(spec, bins)):
        return root
    return np.concatenate(
        _find_splits(root, histograms, bins, spec.limits), dtype=NODE_DTYPE
    )


def _is_large(nodes: np.ndarray, passes_saved: np.ndarray | int) -> np.ndarray:
    """Flag the nodes that are too large for a single task, given the passes that it would save."""
    max_rows = np.minimum(passes_saved * ROWS_PER_PASS, SUBTREE_ROWS)
    return (nodes["node"] == 1) | (nodes["sums"][:, ROWS] > max_rows)


def _select_nodes_for_pass(
    crowns: Sequence[np.ndarray], limits: Sequence[TreeConstraints], bins: Bins
) -> list[np.ndarray]:
    """Return a mask of the large open nodes for each tree.

    If a tree has fewer histogram bins than rows, all its open nodes are selected, provided that a
    pass is needed anyway or that many rows would otherwise be shuffled.
    """
    split_masks = []
    for top_tree, tree_limits in zip(crowns, limits):
        levels_left = tree_limits.max_depth + 1 - np.frexp(top_tree["node"])[1]
        split_masks.append((top_tree["bin"] == OPEN) & _is_large(top_tree, levels_left))
    needs_pass = any(map(np.any, split_masks))
    for index, (top_tree, tree_limits) in enumerate(zip(crowns, limits)):
        n_rows = int(top_tree["sums"][0, ROWS])
        n_bins = len(bins.column) << tree_limits.max_depth
        is_shallow = n_bins <= min(n_rows, MAX_SHALLOW_BINS // len(crowns))
        if (
            is_shallow
            and not tree_limits.per_split
            and (needs_pass or n_rows * len(crowns) > 4 * SUBTREE_ROWS)
        ):
            split_masks[index] = top_tree["bin"] == OPEN
    return split_masks


def _select_nodes_to_aggregate(
    top_tree: np.ndarray, split_mask: np.ndarray, limits: TreeConstraints
) -> np.ndarray:
    """Flag the nodes that must be aggregated to derive histograms for those in `split_mask`."""
    if limits.per_split or split_mask[0]:
        return split_mask
    # After the root, the nodes of a top tree are stored in sibling pairs.
    pair_mask = split_mask[1::2] | split_mask[2::2]
    sizes = top_tree["sums"][:, ROWS]
    is_left_smaller = sizes[1::2] <= sizes[2::2]
    return np.append(
        False,
        np.column_stack([pair_mask & is_left_smaller, pair_mask & ~is_left_smaller]),
    )


def _apply_split_decisions(
    crowns: Sequence[np.ndarray], decisions: Iterable[tuple]
) -> list[np.ndarray]:
    nodes_by_tree = [[top_tree.copy()] for top_tree in crowns]
    for index, nodes, children in decisions:
        nodes_by_tree[index][0][
            np.searchsorted(crowns[index]["node"], nodes["node"])
        ] = nodes
        nodes_by_tree[index].append(children)
    return [
        sort_nodes(np.concatenate(node_arrays, dtype=NODE_DTYPE))
        for node_arrays in nodes_by_tree
    ]


def _shard_for_node(node_id: int, n_lanes: int) -> int:
    return (node_id >> max(node_id.bit_length() - n_lanes.bit_length(), 0)) % n_lanes


def _compute_level_histograms(
    bins: Bins, trees: Sequence[tuple], n_lanes: int, partition: Iterable[Block]
) -> Iterator[tuple]:
    """Yield a partition's node IDs and histograms by tree and shard. Topmost nodes go to all shards."""
    begin_short_task()
    blocks = list(partition) if len(trees) > 1 else partition
    for index, selector, nodes, limits in trees:
        batches = _select_node_rows(selector, blocks, by_row=bool(limits.per_split))
        histograms = _compute_node_histograms(
            batches, len(nodes), candidate_features(nodes, limits), bins
        )
        node_ids = nodes["node"]
        shards = np.array(
            [_shard_for_node(node_id, n_lanes) for node_id in node_ids.tolist()]
        )
        for shard in range(n_lanes):
            if (in_shard := (shards == shard) | (node_ids < 2 * n_lanes)).any():
                compressed = compress_histograms(histograms[in_shard].swapaxes(0, 1))
                yield (index, shard), (tuple(node_ids[in_shard].tolist()), compressed)


def _merge_histograms_by_shard(
    messages: Iterable[tuple],
) -> dict[tuple[int, int], NodeHistograms]:
    buffers = defaultdict(list)
    by_shard = defaultdict(dict)
    for key, (node_ids, compressed) in messages:
        (buffer := buffers[key, node_ids]).append(compressed)
        if len(buffer) == MAX_BUFFERED_PARTS:
            buffer[:] = [compress_histograms(merge_compressed_histograms(buffer))]
    for (key, node_ids), buffer in buffers.items():
        by_shard[key].update(
            zip(node_ids, merge_compressed_histograms(buffer).swapaxes(0, 1))
        )
    return by_shard


def _find_splits_by_shard(
    bins: Bins,
    limits: Sequence[TreeConstraints],
    asked: Sequence[np.ndarray],
    known: Sequence[NodeHistograms],
    n_lanes: int,
    messages: Iterable[tuple],
) -> Iterator[tuple]:
    begin_short_task()
    for (index, shard), histograms in _merge_histograms_by_shard(messages).items():
        in_shard = [
            _shard_for_node(node_id, n_lanes) == shard
            for node_id in asked[index]["node"].tolist()
        ]
        if any(in_shard):
            yield index, *_find_splits(
                asked[index][in_shard], known[index] | histograms, bins, limits[index]
            )


def _grow_subtrees(
    blocks: RDD,
    bins: Bins,
    saplings: Sequence[TreeSpec],
    crowns: Sequence[np.ndarray],
    subtree_masks: Sequence[np.ndarray],
    successors: Sequence[Callable | None],
) -> RDD | None:
    """Build an RDD of the subtrees rooted at the masked nodes, assigned to tasks largest first."""
    base_indices = [index for index, spec in enumerate(saplings) if not spec.is_variant]
    variants = {
        index: range(index + 1, end)
        for index, end in pairwise([*base_indices, len(saplings)])
    }
    sizes = {
        (index, node_index): int(crowns[index]["sums"][node_index, ROWS])
        + BRANCH_OVERHEAD
        for index in base_indices
        for node_index in np.flatnonzero(subtree_masks[index]).tolist()
    }
    if not sizes:
        return None
    total_size = sum(sizes.values())
    limits = [spec.limits for spec in saplings]
    parallelism = min(
        total_size // MIN_TASK_ROWS, len(sizes), blocks.context.defaultParallelism
    )
    n_tasks = max(2, parallelism, math.ceil(total_size / MAX_TASK_ROWS))
    selectors = {}
    for index, (spec, top_tree, mask) in enumerate(
        zip(saplings, crowns, subtree_masks)
    ):
        if mask.any() and not spec.is_variant:
            selector = _build_row_selector(
                spec, top_tree, bins, np.where(mask, np.arange(len(mask)), -1)
            )
            selectors[index] = selector._replace(with_undrawn=bool(successors[index]))
    rows_by_node = blocks.mapPartitions(
        partial(pickled_once(_group_rows_by_node), selectors)
    )
    grow_partition = partial(
        pickled_once(_grow_partition_subtrees),
        bins,
        limits,
        crowns,
        successors,
        variants,
    )
    return rows_by_node.partitionBy(
        n_tasks, _assign_subtrees_to_tasks(sizes, n_tasks).get
    ).mapPartitions(grow_partition)


def _assign_subtrees_to_tasks(
    sizes: dict[tuple, int], n_tasks: int
) -> dict[tuple, int]:
    """Assign each subtree to the least loaded task, in descending order of size."""
    loads = [(0, task) for task in range(n_tasks)]
    assignments = {}
    for key in sorted(sizes, key=sizes.get, reverse=True):
        load, assignments[key] = loads[0]
        heapq.heapreplace(loads, (load + sizes[key], assignments[key]))
    return assignments


def _grow_partition_subtrees(
    bins: Bins,
    limits: Sequence[TreeConstraints],
    crowns: Sequence[np.ndarray],
    successors: Sequence[Callable | None],
    variants: dict[int, range],
    messages: Iterable[tuple],
) -> Iterator[tuple]:
    """Grow a partition's subtrees from row batches keyed by tree index and node index."""
    begin_short_task()
    batches_by_node = defaultdict(list)
    for key, rows in messages:
        batches_by_node[key].append(rows)
    for (index, node_index), batches in batches_by_node.items():
        rows = _concat_batches(batches)
        nodes = crowns[index][[node_index]]
        successor_sums = None
        if nodes["bin"] == OPEN:
            nodes = grow_subtree(nodes, *_get_sampled_rows(rows), bins, limits[index])
        if successors[index]:
            all_features = np.arange(len(bins.source))
            codes, stats = _get_sampled_rows(successors[index](rows, nodes))
            node_rows = [np.arange(len(codes))]
            successor_sums = compress_histograms(
                build_shared_feature_histograms(
                    codes, stats, node_rows, all_features, bins
                )
            )
        yield index, nodes, successor_sums
        if variant_indices := variants[index]:
            variant_subtrees = _regrow_for_leaf_sizes(
                nodes,
                *_get_sampled_rows(rows),
                bins,
                [limits[n] for n in variant_indices],
            )
            yield from (
                (variant, subtree, None)
                for variant, subtree in zip(variant_indices, variant_subtrees)
            )


def _regrow_for_leaf_sizes(
    nodes: np.ndarray,
    codes: np.ndarray,
    stats: np.ndarray,
    bins: Bins,
    limits: Sequence[TreeConstraints],
) -> Iterator[np.ndarray]:
    """Yield a finished subtree regrown under each of `limits`, given in ascending `min_rows` order.

    A best split remains the best under a stricter constraint as long as it is still valid, so only
    nodes whose split has become invalid are regrown.
    """
    leaf_indices = find_leaf_indices(build_binned_routes(nodes, bins), codes)
    for tree_limits in limits:
        prune_points = _find_prune_points(nodes, tree_limits.min_rows)
        if (is_root := prune_points == np.arange(len(nodes))).any():
            roots = nodes[is_root]
            slots = np.append(is_root.cumsum() - 1, -1)[prune_points].take(leaf_indices)
            roots["bin"] = np.where(
                roots["sums"][:, ROWS] >= 2 * tree_limits.min_rows, OPEN, LEAF
            )
            roots["gain"], row_indices = 0.0, np.flatnonzero(slots >= 0)
            affected_codes = codes.take(row_indices, 0)
            node_rows = _row_indices_by_slot(slots.take(row_indices), len(roots))
            regrown = grow_subtree(
                roots,
                affected_codes,
                stats.take(row_indices, 1),
                bins,
                tree_limits,
                node_rows,
            )
            prev_nodes = nodes
            nodes = sort_nodes(
                np.concatenate([nodes[prune_points < 0], regrown], dtype=NODE_DTYPE)
            )
            leaf_indices = np.searchsorted(nodes["node"], prev_nodes["node"]).take(
                leaf_indices
            )
            leaf_indices[row_indices] = find_leaf_indices(
                build_binned_routes(nodes, bins), affected_codes
            )
        yield nodes


def _find_prune_points(nodes: np.ndarray, min_rows: int) -> np.ndarray:
    """Return each node's highest ancestor (or itself) with a child under `min_rows`, or -1."""
    node_ids = nodes["node"]
    prune_points = np.full(len(nodes), -1)
    parents = np.searchsorted(node_ids, node_ids >> 1)
    invalid_splits = parents[1:][nodes["sums"][1:, ROWS] < min_rows]
    prune_points[invalid_splits] = invalid_splits
    level_starts = np.flatnonzero(np.diff(np.frexp(node_ids)[1])) + 1
    for start, end in pairwise([*level_starts, len(nodes)]):
        parent_points = prune_points[parents[start:end]]
        np.copyto(prune_points[start:end], parent_points, where=parent_points >= 0)
    return prune_points


def _build_row_selector(
    spec: TreeSpec, top_tree: np.ndarray, bins: Bins, slots: np.ndarray
) -> _RowSelector:
    return _RowSelector(
        spec.rows_of,
        build_binned_routes(top_tree, bins),
        slots,
        top_tree["sums"][:, ROWS],
    )


def _select_node_rows(
    selector: _RowSelector, blocks: Iterable[Block], by_row: bool
) -> Iterator[tuple]:
    """Yield `(slots, rows)` for each block's training rows in the selected nodes.

    With `by_row`, codes are read from a row-major copy that is cached on the block for reuse.
    """
    routing_plan = build_routing_plan(
        selector.routes, selector.slots >= 0, selector.sizes
    )
    for block in blocks:
        node_indices, row_indices = find_rows_in_nodes(
            routing_plan, block["codes"][: block["n_train"]]
        )
        rows = selector.rows_of(block, row_indices)
        if not selector.with_undrawn:
            rows = {name: rows[name] for name in ("weight", "target")}
            if not (is_sampled := rows["weight"] > 0).all():
                sampled = np.flatnonzero(is_sampled)
                node_indices, row_indices, rows = (
                    node_indices.take(sampled),
                    row_indices.take(sampled),
                    _take_rows(rows, sampled),
                )
        if by_row and "by_row" not in block:
            block["by_row"] = np.ascontiguousarray(block["codes"][: block["n_train"]])
        codes = take_code_rows(block["by_row" if by_row else "codes"], row_indices)
        yield selector.slots.take(node_indices), rows | {"codes": codes}


def _group_rows_by_node(
    searches: dict[int, _RowSelector], partition: Iterable[Block]
) -> Iterator[tuple]:
    """Yield a partition's rows grouped by tree index and slot."""
    begin_short_task()
    if not (blocks := list(partition)):
        return
    for index, selector in searches.items():
        slots, batches = zip(*_select_node_rows(selector, blocks, by_row=True))
        slots = np.concatenate(slots)
        rows = _concat_batches(batches)
        for slot, row_indices in enumerate(
            _row_indices_by_slot(slots, len(selector.slots))
        ):
            if len(row_indices):
                yield (index, slot), _take_rows(rows, row_indices)


def _row_indices_by_slot(slots: np.ndarray, n_slots: int) -> list[np.ndarray]:
    """Return the row indices for each slot."""
    if n_slots == 1:
        return [np.arange(len(slots))]
    order = np.argsort(slots.astype(np.min_scalar_type(n_slots)), kind="stable")
    return np.split(order, np.searchsorted(slots, np.arange(1, n_slots), sorter=order))


def _concat_batches(batches: Sequence[RowBatch]) -> RowBatch:
    if len(batches) == 1:
        return batches[0]
    return {
        name: np.concatenate([batch[name] for batch in batches]) for name in batches[0]
    }


def _take_rows(rows: RowBatch, indices: np.ndarray) -> RowBatch:
    return {name: values.take(indices, 0) for name, values in rows.items()}


def _get_sampled_rows(rows: RowBatch) -> tuple[np.ndarray, np.ndarray]:
    sampled = np.flatnonzero(rows["weight"])
    stats = np.array(
        [rows["weight"].take(sampled), rows["target"].take(sampled)], np.int64
    )
    return rows["codes"].take(sampled, 0), stats


def _compute_node_histograms(
    batches: Iterable[tuple[np.ndarray, RowBatch]],
    n_nodes: int,
    features: np.ndarray,
    bins: Bins,
) -> np.ndarray:
    """Compute each node's histogram over its candidate features from slots and sampled rows."""
    histograms = np.zeros((3, n_nodes, len(bins.column)), np.int64)
    for slots, rows in _coalesce_batches(
        batches, min(n_nodes * CHUNK_ROWS // 2, MAX_COALESCED_ROWS)
    ):
        codes = rows["codes"]
        node_rows = _row_indices_by_slot(slots, n_nodes)
        stats = np.array([rows["weight"], rows["target"]], np.int64)
        if len(features) > 1:
            histograms += build_per_node_feature_histograms(
                codes, pack_stats(stats), node_rows, features, bins
            )
        else:
            histograms += build_shared_feature_histograms(
                codes, stats, node_rows, features[0], bins
            )
    return histograms.swapaxes(0, 1)


def _coalesce_batches(
    batches: Iterable[tuple[np.ndarray, RowBatch]], min_rows: int
) -> Iterator[tuple]:
    """Coalesce slots and rows into batches of at least `min_rows` rows; the last may be smaller."""
    slot_buffer, row_buffer = [], []
    for slots, rows in batches:
        slot_buffer = [*slot_buffer, slots]
        row_buffer = [*row_buffer, rows]
        if sum(map(len, slot_buffer)) >= min_rows:
            yield np.concatenate(slot_buffer), _concat_batches(row_buffer)
            slot_buffer, row_buffer = [], []
    if any(map(len, slot_buffer)):
        yield np.concatenate(slot_buffer), _concat_batches(row_buffer)


def _get_node_histogram(node_id: int, histograms: NodeHistograms) -> np.ndarray:
    if node_id not in histograms:
        histograms[node_id] = (
            _get_node_histogram(node_id >> 1, histograms) - histograms[node_id ^ 1]
        )
    return histograms[node_id]


def _find_splits(
    nodes: np.ndarray, histograms: NodeHistograms, bins: Bins, limits: TreeConstraints
) -> tuple[np.ndarray, np.ndarray]:
    stacked = np.stack(
        [
            _get_node_histogram(node_id, histograms)
            for node_id in nodes["node"].tolist()
        ],
        axis=1,
    )
    column_totals, nodes = np.add.reduceat(stacked, bins.first, axis=2), nodes.copy()
    nodes["sums"] = column_totals[
        :, np.arange(len(nodes)), column_totals[ROWS].argmax(axis=1)
    ].T
    return split_nodes_from_histograms(
        nodes, stacked, candidate_features(nodes, limits), bins, limits
    )
