"""Mitigate data skew by range-partitioning hot groups into task-sized chunks.

A window function sends all rows of a group to one task. To avoid this, a small sample is used to
detect oversized groups and choose chunk boundaries along their sort order. There are at most a few
boundaries per shuffle partition regardless of table size, so the boundaries, and any table with one
row per chunk, are safe to broadcast. Sampling affects only how work is distributed, not the result.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from oddsmith.functions.values import nested_literal
from oddsmith.operators.joins import join_null_safe
from oddsmith.runtime import shuffle_partitions, small_frame

CHUNK, HOT, TIED = "_chunk", "_hot", "_tied"
MIN_CHUNK_ROWS = 25_000
CHUNKS_PER_PARTITION = 4
# Gives chunk sizes a relative standard deviation of about 10%.
SAMPLES_PER_CHUNK = 100


@dataclass(frozen=True)
class ChunkedData:
    """Rows tagged with a `CHUNK` ID, which is -1 unless their group is flagged `HOT`.

    Every other chunk ID belongs to one group and increases with its sort order. Equal values share
    a chunk. An integer value that is itself hot gets a dedicated chunk, flagged `TIED`. Only these
    chunks can be much larger than `size`.
    """

    rows: DataFrame
    n_rows: int
    size: int
    has_cuts: bool


def is_integer_column(df: DataFrame, col: str) -> bool:
    """Return whether the column has an integer type."""
    return isinstance(df.schema[col].dataType, IntegralType)


def chunk_hot_groups(
    df: DataFrame, by: Sequence[str], order: str, max_rows: int | None = None
) -> ChunkedData:
    """Split hot groups into chunks by `order`, which must be numeric, finite and non-null.

    `df` is read twice, so materialize it first. For operations that cannot spill, set `max_rows` to
    cap the target chunk size; this can produce one boundary per `max_rows` rows.
    """
    spark, n_rows = df.sparkSession, df.count()
    chunk_size = max(
        MIN_CHUNK_ROWS, n_rows // (CHUNKS_PER_PARTITION * shuffle_partitions(spark))
    )
    chunk_size = min(chunk_size, max_rows or chunk_size)
    group_bounds = (
        _sample_chunk_boundaries(df, by, order, chunk_size)
        if n_rows > chunk_size
        else {}
    )
    if not group_bounds:
        default_cols = {HOT: F.lit(False), CHUNK: F.lit(-1), TIED: F.lit(False)}
        return ChunkedData(
            df.withColumns(default_cols), n_rows, chunk_size, has_cuts=False
        )

    # starts[k] is the lower bound of chunk k, or None for a group's first chunk.
    starts, chunk_ranges = [], []
    for group, bounds in group_bounds.items():
        chunk_ranges.append((*group, len(starts), len(starts) + len(bounds)))
        starts += [None, *bounds]
    if by:
        schema = StructType(
            [*df.select(*by).schema, *StructType.fromDDL("_first int, _last int")]
        )
        chunked_df = join_null_safe(
            df, F.broadcast(small_frame(spark, chunk_ranges, schema)), by
        )
    else:
        chunked_df = df.withColumns(
            {"_first": F.lit(0), "_last": F.lit(len(starts) - 1)}
        )

    starts_array = nested_literal(
        starts, f"array<{df.schema[order].dataType.simpleString()}>"
    )
    matched_chunk = _binary_search(
        starts_array, F.col(order), max(map(len, group_bounds.values()))
    )
    is_hot = F.isnotnull("_first")
    chunk = F.col(CHUNK)
    is_tied = (
        F.get(starts_array, chunk) + 1 == F.get(starts_array, chunk + 1)
    ) & is_integer_column(df, order)
    chunked_df = chunked_df.withColumns(
        {HOT: is_hot, CHUNK: F.when(is_hot, matched_chunk).otherwise(-1)}
    )
    chunked_df = chunked_df.withColumn(TIED, is_tied.eqNullSafe(True)).drop(
        "_first", "_last"
    )
    return ChunkedData(chunked_df, n_rows, chunk_size, has_cuts=True)


def _binary_search(starts: Column, value: Column, max_boundaries: int) -> Column:
    """Find the last chunk in [`_first`, `_last`] whose lower bound is at most `value`."""

    def advance(chunk: Column, stride: Column) -> Column:
        candidate = F.least(chunk + stride, "_last")
        return F.when(F.get(starts, candidate) <= value, candidate).otherwise(chunk)

    strides = [2**power for power in reversed(range(max_boundaries.bit_length()))]
    return F.aggregate(nested_literal(strides, "array<int>"), "_first", advance)


def _sample_chunk_boundaries(
    df: DataFrame, by: Sequence[str], order: str, chunk_size: int
) -> dict[tuple, list]:
    """Estimate the boundaries between each hot group's chunks from a sample."""
    step = min(SAMPLES_PER_CHUNK, chunk_size)
    samples_df = (
        df.sample(step / chunk_size, seed=0)
        .groupBy(*by)
        .agg(F.array_sort(F.collect_list(order)).alias("values"))
        .filter(F.size("values") > step)
    )
    group_bounds = {}
    for *group, values in samples_df.collect():
        hot_values = [value for value, count in Counter(values).items() if count > step]
        hot_bounds = {
            *hot_values,
            *(value + 1 for value in hot_values if isinstance(value, int)),
        }
        group_bounds[tuple(group)] = sorted({*values[step::step], *hot_bounds})
    return group_bounds
