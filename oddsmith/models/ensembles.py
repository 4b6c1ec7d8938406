"""Tree ensembles stored as node tables, with scoring in batches of trees.

A deep forest grows with its training data, so it is kept in a stored table and loaded a few trees
at a time. Each partition of trees is size-checked, broadcast, added to every row's running sums and
released before the next is loaded. If the shared folder is mounted, large forests bypass the
driver: the scoring tasks read them directly from that folder, one tree at a time.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from oddsmith.functions.decisions import LINKS
from oddsmith.functions.values import nested_literal
from oddsmith.models.dataset import SCORE, Model
from oddsmith.models.encoding import Encoder, unpack
from oddsmith.runtime import shared_folder, store_in_turn, stored_step, temporary_folder
from oddsmith.sources import files

# Maximum depth at which node IDs still fit in an int. Used to mean "no depth limit".
UNLIMITED_DEPTH = 30
# A tree partition takes 32 bytes per node. It only exceeds PART_NODES if it is a single tree, or
# the entire model for a streaming DataFrame, which cannot be materialized between partitions.
PART_NODES, MAX_PART_NODES = 500_000, 16_000_000
# Tasks read larger stored forests directly, once per VALUES_PER_READING feature values and sums.
MAX_BROADCAST_NODES = 1_000_000
VALUES_PER_READING = 16_000_000
# Rows per tree traversal batch, sized to keep the arrays in the CPU cache.
SCORING_BATCH_ROWS = 20_000
# The top levels of a tree use one column scan per split, as long as each level has at most
# MAX_SWEPT_SPLITS splits and there are at least ROWS_PER_SWEPT_SPLIT rows per split.
MAX_SWEPT_SPLITS, ROWS_PER_SWEPT_SPLIT = 20, 800

# The root is node 1. Node k routes rows with feature <= threshold to 2k and all others to 2k + 1.
# `weight` and `total` are the sums of the weights and weighted targets of the node's `n_rows`
# training rows, and `gain` is the reduction in their weighted squared error. Feature, threshold
# and gain are null for leaves.
NODE_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(("tree", "node", "feature_index"), pa.int32())
    | {"threshold": pa.float64(), "n_rows": pa.int64()}
    | dict.fromkeys(("weight", "total", "value", "gain"), pa.float64())
)
NODE_SCHEMA = from_arrow_schema(NODE_ARROW_SCHEMA)

# Tree depth, followed by per-node arrays: split column, exclusive lower and inclusive upper bound
# of the values routed right, and left child index. A leaf points to itself.
Routes = tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]

_PACKED, _SUMS = "_packed", "_sums"
_TRAVERSAL_COLUMNS = ("tree", "node", "feature_index", "threshold", "value")


class TrainValMetric(NamedTuple):
    """A metric's value on the training rows and on the `val` split; None if undefined."""

    train: float | None
    val: float | None


@dataclass(frozen=True, eq=False)
class TreeModel:
    """A regression tree ensemble that applies one of `LINKS` to `offset + weight * sum(trees)`.

    The model uses the first `n_trees` trees in `nodes`, truncated at `max_depth`, so the models in
    a parameter grid can share one table. With per-tree feature subsampling, `drawn` holds the
    sampled feature indices. A newly trained boosting model also has `curve`, the errors after each
    attempted round, and `auc_curve` if requested.
    """

    encoder: Encoder
    nodes: DataFrame | pa.Table
    n_trees: int
    weight: float
    max_depth: int = UNLIMITED_DEPTH
    offset: float = 0.0
    link: str = "identity"
    drawn: Sequence[Sequence[int]] = ()
    curve: Sequence[TrainValMetric] = ()
    auc_curve: Sequence[TrainValMetric] = ()

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the model's predictions as the `SCORE` column."""
        score = LINKS[self.link](self.offset + self.weight * F.col(_SUMS)[0])
        return _with_tree_sums(df, [self]).withColumn(SCORE, score).drop(_SUMS)

    def own_nodes(self, spark: SparkSession) -> DataFrame:
        """Return the node table limited to this model's `n_trees` and `max_depth`."""
        nodes = (
            self.nodes
            if isinstance(self.nodes, DataFrame)
            else _nodes_to_dataframe(spark, self.nodes)
        )
        node = F.col("node")
        last_level_start = 1 << self.max_depth
        split_cols = ("feature_index", "threshold", "gain")
        model_nodes = nodes.where(
            (F.col("tree") < self.n_trees) & (node < 2 * last_level_start)
        )
        return model_nodes.withColumns(
            {name: F.when(node < last_level_start, F.col(name)) for name in split_cols}
        )


def score_models_jointly(
    df: DataFrame, models: Sequence[Model], index_col: str
) -> DataFrame:
    """Return one row per input row and model, with the model index in `index_col` and its `SCORE`.

    The models must either share the same underlying trees or all be untrained. Each tree is
    traversed once, and the scores are identical to scoring each model separately.
    """
    model = models[0]
    if not isinstance(model, TreeModel):
        model_index = F.explode(F.sequence(F.lit(0), F.lit(len(models) - 1)))
        return model.transform(df).withColumn(index_col, model_index)
    sums_df = _with_tree_sums(df, models).select(
        "*", F.posexplode_outer(_SUMS).alias(index_col, "_sum")
    )
    weight = F.get(
        nested_literal([m.weight for m in models], "array<double>"), index_col
    )
    score = LINKS[model.link](model.offset + weight * F.col("_sum"))
    return sums_df.withColumn(SCORE, score).drop(_SUMS, "_sum")


def build_routes(
    node_ids: np.ndarray,
    is_internal: np.ndarray,
    column: np.ndarray,
    split_value: np.ndarray,
    is_indicator: np.ndarray,
) -> Routes:
    """Build a tree's routes. Rows go right if above the split value, or equal for an indicator."""
    low = np.where(is_internal, split_value - 0.5 * is_indicator, np.inf)
    high = np.where(is_indicator, split_value, np.inf)
    left = np.searchsorted(node_ids, node_ids << is_internal).astype(np.int32)
    depth = int(node_ids[-1]).bit_length() - int(node_ids[0]).bit_length()
    return depth, column.astype(np.int32), low, high, left


def traverse_to_depths(
    routes: Routes, matrix: np.ndarray, depths: Iterable[int]
) -> Iterator[np.ndarray]:
    """Yield every row's node index at each of `depths`, which must be in ascending order.

    Prefer a column-major matrix when traversing many trees with the same rows.
    """
    tree_depth, column, low, high, left = routes
    if matrix.flags.f_contiguous:
        flat = matrix.ravel("F")
        row_stride = 1
        column = column * np.intp(len(matrix))
    else:
        flat, row_stride = matrix.ravel(), matrix.shape[1]
    row_starts = np.arange(0, len(matrix) * row_stride, row_stride)
    top_levels = _traverse_top_levels(routes, matrix)
    node_indices = np.zeros(len(matrix), np.uint8)
    has_indicators = high.min() < np.inf
    for prev_depth, depth in pairwise([0, *depths]):
        for _ in range(prev_depth, min(depth, tree_depth)):
            if (next_indices := next(top_levels, None)) is not None:
                node_indices = next_indices
                continue
            node_indices = node_indices.astype(np.intp, copy=False)
            values = flat.take(
                row_starts + column.take(node_indices, mode="wrap"), mode="wrap"
            )
            goes_right = values > low.take(node_indices, mode="wrap")
            if has_indicators:
                goes_right &= values <= high.take(node_indices, mode="wrap")
            node_indices = np.add(
                left.take(node_indices, mode="wrap"), goes_right, dtype=np.intp
            )
        yield node_indices.astype(np.intp, copy=False)


def _traverse_top_levels(routes: Routes, matrix: np.ndarray) -> Iterator[np.ndarray]:
    """Yield every row's node index after each narrow top level, reusing a single uint8 array.

    Each split scans its entire column, which is much cheaper per row than looking up a row's split.
    """
    _, column, low, high, left = routes
    max_splits = min(MAX_SWEPT_SPLITS, len(matrix) // ROWS_PER_SWEPT_SPLIT)
    node_indices, level, column_cache = np.zeros(len(matrix), np.uint8), [0], {}
    while max_splits and (internal := [node for node in level if left[node] != node]):
        if (
            len(internal) > max_splits
            or left[internal[-1]] >= np.iinfo(node_indices.dtype).max
        ):
            return
        is_indicator, level = high[internal] < np.inf, []
        split_values = _round_down_to_dtype(
            np.where(is_indicator, high[internal], low[internal]), matrix.dtype
        )
        fields = (
            field.tolist()
            for field in (column[internal], split_values, is_indicator, left[internal])
        )
        for node, col, value, must_equal, child in zip(internal, *fields):
            if col not in column_cache:
                column_cache[col] = np.ascontiguousarray(matrix[:, col])
            offsets = (
                column_cache[col] == value if must_equal else column_cache[col] > value
            ).view(np.uint8)
            offsets += child - node
            offsets *= (node_indices == node).view(np.uint8)
            node_indices += offsets
            level += child, child + 1
        yield node_indices


def _round_down_to_dtype(values: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Round each value down to the nearest number representable in `dtype`."""
    if dtype.kind != "f":
        return np.floor(values).astype(np.int64)
    nearest = values.astype(dtype)
    return np.where(nearest > values, np.nextafter(nearest, -np.inf), nearest)


def find_leaf_indices(routes: Routes, matrix: np.ndarray) -> np.ndarray:
    """Return the index of the leaf node that each row reaches."""
    return next(traverse_to_depths(routes, matrix, [UNLIMITED_DEPTH]))


def _nodes_to_dataframe(spark: SparkSession, nodes: pa.Table) -> DataFrame:
    """Convert in-memory nodes to a DataFrame, sending one row per tree to keep the plan small."""
    offsets = np.append(np.flatnonzero(nodes["node"].to_numpy() == 1), len(nodes))
    list_arrays = [
        pa.ListArray.from_arrays(offsets, column.combine_chunks())
        for column in nodes.columns
    ]
    trees_df = spark.createDataFrame(pa.table(list_arrays, NODE_ARROW_SCHEMA.names))
    return trees_df.select(F.inline(F.arrays_zip(*NODE_ARROW_SCHEMA.names)))


def _with_tree_sums(df: DataFrame, models: Sequence[TreeModel]) -> DataFrame:
    """Add the `_SUMS` array column with the sum of each model's tree predictions."""
    sizes = np.array([(model.n_trees, model.max_depth) for model in models])
    n_trees, max_depth = sizes.max(axis=0).tolist()
    full_model = replace(models[0], n_trees=n_trees, max_depth=max_depth)
    spark = df.sparkSession
    indexed_df, packed = full_model.encoder.pack(df)
    zeros = F.array_repeat(F.lit(0.0), len(models))
    rows = indexed_df.select(*df.columns, packed.alias(_PACKED), zeros.alias(_SUMS))
    n_nodes = _tree_sizes(spark, full_model)
    parts = _partition_trees(n_nodes, n_trees, np.inf if df.isStreaming else PART_NODES)
    is_large = (
        isinstance(full_model.nodes, DataFrame) and sum(n_nodes) > MAX_BROADCAST_NODES
    )
    if (
        is_large
        and not df.isStreaming
        and files.get_local_path(spark, shared_folder(spark))
    ):
        return _score_with_stored_trees(rows, full_model, sizes)

    def broadcast_trees(tree_ids: range) -> Broadcast:
        return spark.sparkContext.broadcast(
            _load_tree_partition(spark, full_model, tree_ids)
        )

    def iter_scoring_steps() -> Iterator[Callable[[DataFrame], DataFrame]]:
        for part in map(broadcast_trees, parts):
            yield partial(_add_partial_predictions, part, sizes)
            part.destroy()

    if len(parts) == 1:
        return _add_partial_predictions(broadcast_trees(*parts), sizes, rows).drop(
            _PACKED
        )
    return store_in_turn(rows, iter_scoring_steps()).drop(_PACKED)


@stored_step
def _score_with_stored_trees(
    rows: DataFrame, model: TreeModel, sizes: np.ndarray
) -> DataFrame:
    """Compute `_SUMS` from `_PACKED`, passing routes to the scoring tasks through Parquet files."""
    spark = rows.sparkSession
    sources = model.encoder.sources
    n_trees = model.n_trees
    path = f"{temporary_folder(spark)}/routes"
    folder = files.get_local_path(spark, path)
    rows_per_batch = VALUES_PER_READING // (
        len(model.encoder.features.columns) + len(sizes)
    )

    def serialize_tree(nodes: pa.Table) -> pa.Table:
        tree_id = nodes["tree"][0].as_py()
        (unpacked_tree,) = _unpack_trees(nodes, sources, range(tree_id, tree_id + 1))
        return pa.table({"tree": [tree_id], "routes": [pickle.dumps(unpacked_tree)]})

    def read_tree(tree_id: int) -> tuple:
        table = pq.read_table(
            f"{folder}/tree={tree_id}", partitioning=None, use_threads=False
        )
        return pickle.loads(table["routes"][0].as_buffer())

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for matrix in _rebatch_matrices(map(unpack, batches), rows_per_batch):
            sums = np.zeros((len(sizes), len(matrix)))
            _accumulate_tree_predictions(
                sums, map(read_tree, range(n_trees)), n_trees - 1, sizes, matrix
            )
            for start in range(0, len(matrix), SCORING_BATCH_ROWS):
                yield _to_list_array(sums[:, start : start + SCORING_BATCH_ROWS])

    nodes_df = model.own_nodes(spark).select(*_TRAVERSAL_COLUMNS)
    trees_df = nodes_df.groupBy("tree").applyInArrow(
        serialize_tree, "tree long, routes binary"
    )
    trees_df.write.partitionBy("tree").parquet(path)
    return rows.withColumn(
        _SUMS, F.arrow_udf(score_batches, "array<double>")(_PACKED)
    ).drop(_PACKED)


def _rebatch_matrices(
    matrices: Iterable[np.ndarray], min_rows: int
) -> Iterator[np.ndarray]:
    """Concatenate matrices into batches of at least `min_rows` rows; the last may be smaller."""
    buffer = []
    for matrix in matrices:
        buffer.append(matrix)
        if sum(map(len, buffer)) >= min_rows:
            batch, buffer = np.concatenate(buffer), []
            yield batch
    if buffer:
        yield np.concatenate(buffer)


def _tree_sizes(spark: SparkSession, model: TreeModel) -> Sequence[int]:
    if isinstance(model.nodes, DataFrame):
        return [
            n
            for _, n in sorted(model.own_nodes(spark).groupBy("tree").count().collect())
        ]
    return np.bincount(model.nodes["tree"].to_numpy())[: model.n_trees]


def _partition_trees(
    sizes: Sequence[int], n_trees: int, max_nodes: float
) -> list[range]:
    """Group trees into contiguous ranges that hold at most `max_nodes` nodes, or a single tree."""
    starts, n_nodes = [0], 0
    for tree_id, size in enumerate(sizes):
        if n_nodes and n_nodes + size > max_nodes:
            starts, n_nodes = [*starts, tree_id], 0
        if (n_nodes := n_nodes + size) > MAX_PART_NODES:
            raise ValueError(
                f"A tree, or a stream's model, has more than {MAX_PART_NODES} nodes"
            )
    return [range(*bounds) for bounds in pairwise([*starts, n_trees])]


def _load_tree_partition(
    spark: SparkSession, model: TreeModel, tree_ids: range
) -> list[tuple]:
    """Load the ID, routes and node values of each tree in `tree_ids`."""
    if isinstance(model.nodes, DataFrame):
        nodes_df = model.own_nodes(spark).where(
            F.col("tree").between(tree_ids[0], tree_ids[-1])
        )
        nodes = nodes_df.select(*_TRAVERSAL_COLUMNS).toArrow()
    else:
        nodes = model.nodes.filter(
            pc.is_in(model.nodes["tree"], pa.array(tree_ids, pa.int32()))
        )
    return _unpack_trees(nodes, model.encoder.sources, tree_ids)


def _unpack_trees(nodes: pa.Table, sources: np.ndarray, tree_ids: range) -> list[tuple]:
    tree, node = (nodes[name].to_numpy().astype(np.int64) for name in ("tree", "node"))
    nodes = nodes.take(np.argsort(tree << 32 | node))
    feature = nodes["feature_index"].fill_null(-1).to_numpy()
    column, category = sources[feature].T
    split_value = np.where(
        category >= 0, category, nodes["threshold"].fill_null(0).to_numpy()
    )
    fields = nodes["node"].to_numpy(), feature >= 0, column, split_value, category >= 0
    values = nodes["value"].to_numpy()
    bounds = np.searchsorted(nodes["tree"], [*tree_ids, tree_ids.stop])
    return [
        (
            tree_id,
            build_routes(*(field[start:end] for field in fields)),
            values[start:end],
        )
        for tree_id, (start, end) in zip(tree_ids, pairwise(bounds))
    ]


def _add_partial_predictions(
    part: Broadcast, sizes: np.ndarray, rows: DataFrame
) -> DataFrame:
    def update_sums(packed: pa.Array, prev_sums: pa.Array) -> pa.Array:
        sums = prev_sums.flatten().to_numpy().reshape(-1, len(sizes)).T.copy()
        _accumulate_tree_predictions(
            sums, part.value, part.value[-1][0], sizes, unpack(packed)
        )
        return _to_list_array(sums)

    return rows.withColumn(
        _SUMS, F.arrow_udf(update_sums, "array<double>")(_PACKED, _SUMS)
    )


def _accumulate_tree_predictions(
    sums: np.ndarray,
    trees: Iterable[tuple],
    last_tree_id: int,
    sizes: np.ndarray,
    matrix: np.ndarray,
) -> None:
    """Add each model's tree predictions up to `last_tree_id` to `sums`, always in tree order."""
    tree_counts = sizes[:, 0]
    depths, depth_indices = np.unique(sizes[:, 1], return_inverse=True)
    # For each depth, the model with the most trees holds the running sum.
    running_sums = sums[
        [
            np.argmax(tree_counts * (depth_indices == index))
            for index in range(len(depths))
        ]
    ]
    row_slices = [
        slice(start, start + SCORING_BATCH_ROWS)
        for start in range(0, len(matrix), SCORING_BATCH_ROWS)
    ]
    batches = [np.asfortranarray(matrix[row_slice]) for row_slice in row_slices]
    for tree_id, routes, values in trees:
        for row_slice, batch in zip(row_slices, batches):
            for total, node_indices in zip(
                running_sums, traverse_to_depths(routes, batch, depths)
            ):
                total[row_slice] += values.take(node_indices)
        needs_update = (
            tree_counts > tree_id
            if tree_id == last_tree_id
            else tree_counts == tree_id + 1
        )
        sums[needs_update] = running_sums[depth_indices[needs_update]]


def _to_list_array(sums: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(sums.shape[1] + 1) * len(sums), sums.T.ravel()
    )
