"""Training data for tree models, binned once and stored in blocks of arrays.

A *block* holds a subset of a partition's rows: their `codes` (one small bin index per row and
feature column), their `label` and a hash of their `key`. The first `n_train` rows are used for
training and the rest only for evaluation. A categorical column has one code, however many indicator
features it expands to. Codes are stored column-major to match how splits and aggregation read them.

Blocks are kept in an RDD. A search makes thousands of small passes over them, and query planning
alone for a DataFrame pass takes several times as long as an entire RDD pass.
"""

import math
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.values import finite_or_null, finite_or_zero
from oddsmith.models.dataset import Dataset, Fit
from oddsmith.models.encoding import Encoder, unpack
from oddsmith.operators.ordering import RunningAggregate, running_totals

# Partitions shrink so every core gets one, down to MIN_PARTITION_ROWS. MAX_PARTITION_CODES lowers
# the row limit for wide tables.
MIN_PARTITION_ROWS = 5_000
MAX_PARTITION_ROWS = 1_500_000
MAX_PARTITION_CODES = 48_000_000
# Flush a block at this many rows so that the arrays used in a pass fit in the CPU cache.
BLOCK_ROWS = 40_000
# Minimum average run length at which consecutive rows are copied as slices.
MIN_RUN_ROWS = 50
MAX_PRECISION_BITS = 32

Block = dict


class Bins(NamedTuple):
    """Bin metadata, with bins indexed consecutively across all feature columns.

    `first` is each column's first bin index, and `source` is each encoded feature's source column.
    The other fields are per bin: a split at that bin compares `feature` with `threshold`. If
    `is_indicator` is set, the bin's own rows go right; otherwise the rows of all later bins do. A
    `feature` of -1 means the bin is not a split candidate.
    """

    first: np.ndarray
    source: np.ndarray
    column: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    is_indicator: np.ndarray


class FixedPointScales(NamedTuple):
    """Power-of-two fixed-point scales for a row's `weight` and its weighted `target`.

    Integer sums are exact, so neither partitioning nor task retries can change a tree.
    """

    weight: float
    target: float


@dataclass(frozen=True)
class BinnedDataset:
    """Blocks of `n_train` training rows and `n_watched` evaluation rows, with their metadata."""

    pickled_blocks: RDD
    bins: Bins
    units: FixedPointScales
    n_train: int
    n_watched: int
    lowest_label: float

    def blocks(self) -> RDD:
        """Return the blocks as a new RDD that the caller can cache, checkpoint and unpersist."""
        return self.pickled_blocks.map(lambda row: pickle.loads(row.block))


def bin_rows(
    data: Dataset,
    fit: Fit,
    encoder: Encoder,
    max_bins: int,
    watched: Sequence[str] = (),
) -> BinnedDataset | None:
    """Bin the training rows of `fit` and the rows of the `watched` evaluation splits.

    Rows with a missing label are dropped. Returns None if there are no training rows or features.
    """
    indexed, packed = encoder.pack(
        data.rows.filter(F.col(fit.split_column).isin(*fit.on, *watched))
    )
    rows = indexed.select(
        packed.alias("values"),
        finite_or_null(F.col(data.label).cast("double")).alias("label"),
        F.xxhash64(data.key).alias("key"),
        fit.learns_from().alias("is_train"),
    ).dropna(subset="label")
    train_label = F.when(F.col("is_train"), F.col("label"))
    aggregates = (
        F.count("*"),
        F.count(train_label),
        F.min(train_label),
        F.max(train_label),
    )
    n, n_train, min_label, max_label = rows.agg(*aggregates).first()
    if not n_train or not encoder.names:
        return None

    edges = compute_bin_edges(rows.filter("is_train"), len(encoder.numeric), max_bins)
    n_cores = data.spark.sparkContext.defaultParallelism
    max_rows = min(
        MAX_PARTITION_ROWS, MAX_PARTITION_CODES // len(encoder.features.columns)
    )
    n_partitions = max(
        2, min(n // MIN_PARTITION_ROWS, n_cores * math.ceil(n / max_rows / n_cores))
    )
    partitioned = rows.repartition(n_partitions, "key")
    blocks = partitioned.mapInArrow(partial(_blocks, edges), "block binary")

    # Sums over all rows must fit in a long, with headroom for errors several times the label range.
    scale = 2.0 ** -min(MAX_PRECISION_BITS, 59 - n_train.bit_length())
    scales = FixedPointScales(
        scale, scale * 2.0 ** math.ceil(math.log2(max_label - min_label or 1))
    )
    return BinnedDataset(
        blocks.rdd, _build_bins(encoder, edges), scales, n_train, n - n_train, min_label
    )


def compute_bin_edges(df: DataFrame, n_columns: int, max_bins: int) -> list[np.ndarray]:
    """Return the midpoints between adjacent bins for each of the first `n_columns` of `values`.

    Edges are derived from exact ranks over all rows. If there are more distinct values than bins,
    half of the bins are allocated by row frequency and half by distinct-value rank, so a column
    dominated by one value still has bins for the rest.
    """
    cells = df.select(
        F.posexplode(F.slice("values", 1, n_columns)).alias("column", "value")
    )
    counts = cells.groupBy(
        "column", finite_or_zero("value").cast("double").alias("value")
    ).count()
    aggregates = {
        "rows_below": RunningAggregate("count"),
        "rows": RunningAggregate("count", "all"),
        "rank": RunningAggregate("one"),
        "distinct": RunningAggregate("one", "all"),
    }
    ranked = running_totals(
        counts.withColumn("one", F.lit(1)), ["column"], "value", aggregates
    )
    row_quantile = (F.col("rows_below") + F.col("count") / 2) / F.col("rows")
    blended_bin = F.floor(
        max_bins * (row_quantile + F.col("rank") / F.col("distinct")) / 2
    )
    bin_index = F.when(F.col("distinct") <= max_bins, F.col("rank")).otherwise(
        blended_bin
    )
    ranges = ranked.groupBy("column", bin_index).agg(F.min("value"), F.max("value"))

    edges = [[] for _ in range(n_columns)]
    for (column, _, _, bin_max), (next_column, _, next_min, _) in pairwise(
        sorted(ranges.collect())
    ):
        if column == next_column:
            edges[column].append((bin_max + next_min) / 2)
    return list(map(np.array, edges))


def take_code_rows(codes: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Select rows of `codes`, preserving row-major or column-major layout.

    The result may be a view, so treat it as read-only.
    """
    if codes.flags.c_contiguous:
        return codes.take(indices, 0)
    is_gap = np.diff(indices) != 1
    if (np.count_nonzero(is_gap) + 1) * MIN_RUN_ROWS > len(indices):
        return codes.T.take(indices, 1, mode="wrap").T
    run_starts = indices[np.append(True, is_gap)]
    run_ends = indices[np.append(is_gap, True)]
    runs = [
        codes[start : end + 1]
        for start, end in zip(run_starts.tolist(), run_ends.tolist())
    ]
    return np.concatenate(runs) if len(runs) > 1 else runs[0]


def _build_bins(encoder: Encoder, edges: Sequence[np.ndarray]) -> Bins:
    """Build bin metadata. Categorical columns get a bin per category and a final catch-all bin."""
    source, category = encoder.sources.T
    sizes = np.bincount(source) + 1
    sizes[: len(edges)] = [len(column_edges) + 1 for column_edges in edges]
    offsets = np.cumsum(sizes) - sizes
    column = np.repeat(np.arange(len(sizes)), sizes)
    feature = np.full(len(column), -1)
    threshold = np.full(len(column), 0.5)
    feature[(offsets[source] + category)[category >= 0]] = np.flatnonzero(category >= 0)
    for start, name, column_edges in zip(offsets, encoder.numeric, edges):
        feature[start : start + len(column_edges)] = encoder.positions[name]
        threshold[start : start + len(column_edges)] = column_edges
    return Bins(offsets, source, column, feature, threshold, column >= len(edges))


def _blocks(
    edges: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def bin_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        codes = unpack(batch["values"])
        for column, column_edges in enumerate(edges):
            codes[:, column] = np.searchsorted(column_edges, codes[:, column])
        other_columns = (
            np.asarray(batch[name]) for name in ("label", "key", "is_train")
        )
        return codes.astype(np.min_scalar_type(int(codes.max()))), *other_columns

    def serialize_block(binned_batches: Sequence[tuple]) -> pa.RecordBatch:
        codes, labels, keys, is_train = map(np.concatenate, zip(*binned_batches))
        order = np.argsort(~is_train, kind="stable")
        column_major = np.asfortranarray(codes[order])
        block = {
            "codes": column_major,
            "label": labels[order],
            "key": keys[order].view(np.uint64),
        }
        return pa.record_batch(
            {"block": [pickle.dumps(block | {"n_train": int(is_train.sum())})]}
        )

    buffer = []
    for batch in batches:
        buffer.append(bin_batch(batch))
        if sum(len(codes) for codes, *_ in buffer) >= BLOCK_ROWS:
            yield serialize_block(buffer)
            buffer = []
    if buffer:
        yield serialize_block(buffer)
