"""Running aggregates, row numbers and rankings that never process a large group in one task."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from oddsmith.functions.values import ColumnOrName, zero_if_null
from oddsmith.operators.chunks import (
    CHUNK,
    HOT,
    TIED,
    chunk_hot_groups,
    is_integer_column,
)
from oddsmith.operators.joins import join_null_safe
from oddsmith.runtime import materialize

FrameExtent = Literal["before", "through", "onward", "after", "all"]

# Approximate maximum number of rows that one window task sorts. Larger inputs use more tasks.
WINDOW_ROWS = 400_000
# Chunks are hash-partitioned, so several can land in one task. Keep each to a fraction of a task.
CHUNKS_PER_TASK = 8

_AGG_FUNCTIONS = {"sum": F.sum, "min": F.min, "max": F.max}
_MERGE_FUNCTIONS = {
    "sum": lambda a, b: zero_if_null(a) + zero_if_null(b),
    "min": F.least,
    "max": F.greatest,
}
_EXCLUSIVE_EXTENTS = {"through": "before", "onward": "after"}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `column` over a window frame relative to each row of a group.

    `before` and `after` exclude the current row and its ties; `through` and `onward` include them.
    `within` names a low-cardinality bucketing of the order column, such as its month; the aggregate
    resets whenever that value changes. The sum of an empty frame is 0.
    """

    column: str
    over: FrameExtent = "before"
    fold: Literal["sum", "min", "max"] = "sum"
    within: str | None = None


def build_window(
    by: Sequence[str], order: str | None, extent: FrameExtent, allow_ties: bool = False
) -> WindowSpec:
    """Build a window spec for the given frame extent. The caller must ensure groups are small.

    With `allow_ties`, `order` is an integer column that may repeat; otherwise it must be unique.
    """
    window = Window.partitionBy(*by)
    if extent == "all":
        return window
    # Spark recomputes an unbounded-following frame for every row, so reverse the sort instead.
    window = window.orderBy(order if extent in ("before", "through") else F.desc(order))
    frame_end = -1 if extent in ("before", "after") else Window.currentRow
    return (window.rangeBetween if allow_ties else window.rowsBetween)(
        Window.unboundedPreceding, frame_end
    )


def global_window() -> WindowSpec:
    """Return an unpartitioned window, for summaries whose size does not grow with the data."""
    return Window.partitionBy()


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    aggregates: Mapping[str, RunningAggregate],
    materialized: bool = False,
) -> DataFrame:
    """Add each named running aggregate over a numeric `order` column. Only integers may have ties.

    Skewed groups are split into chunks. Windows run within each chunk and are then merged with the
    aggregates of the group's other chunks. The input is shuffled once, and is materialized first
    unless it is already `materialized`.
    """
    materialized_df = df if materialized else materialize(df)
    chunked = chunk_hot_groups(
        materialized_df, by, order, WINDOW_ROWS // CHUNKS_PER_TASK
    )
    result, partition_cols, allow_ties = (
        chunked.rows,
        list(by),
        is_integer_column(df, order),
    )
    if chunked.has_cuts:
        # Tied rows get their values entirely from the chunk offsets, so they can be salted freely.
        result = result.withColumn("_salt", F.when(F.col(TIED), F.spark_partition_id()))
        partition_cols += [CHUNK, "_salt"]
    n_partitions = math.ceil(chunked.n_rows / WINDOW_ROWS)
    if (
        partition_cols
        and n_partitions > df.sparkSession.sparkContext.defaultParallelism
    ):
        result = result.repartition(n_partitions, *partition_cols)

    # Compute whole-group aggregates first, so the finer-grained windows need no extra shuffle.
    for within in sorted({agg.within for agg in aggregates.values()}, key=bool):
        level_aggs = {
            name: agg for name, agg in aggregates.items() if agg.within == within
        }
        within_cols = [within] if within else []
        windows = {
            agg.over: build_window(
                [*partition_cols, *within_cols], order, agg.over, allow_ties
            )
            for agg in level_aggs.values()
        }
        result = result.withColumns(
            {
                name: _AGG_FUNCTIONS[agg.fold](agg.column).over(windows[agg.over])
                for name, agg in level_aggs.items()
            }
        )
        if chunked.has_cuts:
            result = _add_chunk_offsets(
                result, chunked.rows, by, within_cols, level_aggs
            )
    filled_sums = {
        name: zero_if_null(name)
        for name, agg in aggregates.items()
        if agg.fold == "sum"
    }
    return result.withColumns(filled_sums).select(*df.columns, *aggregates)


def _add_chunk_offsets(
    df: DataFrame,
    chunked_df: DataFrame,
    by: Sequence[str],
    within_cols: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Merge each chunk's partial running aggregates with the aggregates of the other chunks."""
    chunk_aggs = []
    offset_exprs = []
    merged_exprs = {}
    for name, agg in aggregates.items():
        agg_fn, offset_col = _AGG_FUNCTIONS[agg.fold], f"_carried_{name}"
        tied_offset, untied_offset = (
            agg_fn(name).over(build_window([*by, *within_cols], CHUNK, extent))
            for extent in (agg.over, _EXCLUSIVE_EXTENTS.get(agg.over, agg.over))
        )
        chunk_aggs.append(agg_fn(agg.column).alias(name))
        offset_exprs.append(
            F.when(F.col(TIED), tied_offset).otherwise(untied_offset).alias(offset_col)
        )
        merge_fn = F.coalesce if agg.over == "all" else _MERGE_FUNCTIONS[agg.fold]
        merged_exprs[name] = merge_fn(offset_col, F.when(~F.col(TIED), F.col(name)))
    offsets = (
        chunked_df.filter(HOT).groupBy(*by, *within_cols, CHUNK, TIED).agg(*chunk_aggs)
    )
    offsets = F.broadcast(offsets.select(CHUNK, *within_cols, *offset_exprs))
    return join_null_safe(df, offsets, [CHUNK, *within_cols]).withColumns(merged_exprs)


def assign_range_chunks(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Range-partition by the given columns and add the partition ID as `CHUNK`.

    Range boundaries are resampled on each evaluation, so materialize the result before reusing it.
    """
    return df.repartitionByRange(*order_by).withColumn(CHUNK, F.spark_partition_id())


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a consecutive zero-based row index in the given order. The data is shuffled once."""
    sorted_df = assign_range_chunks(df, *order_by).sortWithinPartitions(*order_by)
    chunked_df = materialize(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    chunk_stats = chunked_df.groupBy(CHUNK).agg(
        F.count("*").alias("_rows"), F.min(output_col).alias("_first")
    )
    n_preceding = zero_if_null(F.sum("_rows").over(build_window([], CHUNK, "before")))
    offsets = chunk_stats.select(CHUNK, (n_preceding - F.col("_first")).alias("_shift"))
    joined_df = chunked_df.join(F.broadcast(offsets), CHUNK)
    return joined_df.select(
        (F.col(output_col) + F.col("_shift")).alias(output_col), *df.columns
    )


def with_start_offsets(
    df: DataFrame, order_by: Sequence[str], length_cols: Mapping[str, str]
) -> DataFrame:
    """Add each row's start offsets, the exclusive prefix sums of lengths in the given order.

    `length_cols` maps each output column to the length column it sums. Tied rows still get
    successive offsets. The result is materialized so that their order stays stable.
    """
    chunked_df = materialize(assign_range_chunks(df, *order_by))
    chunk_lengths = chunked_df.groupBy(CHUNK).agg(
        *[F.sum(c).alias(name) for name, c in length_cols.items()]
    )
    chunk_window = build_window([], CHUNK, "before")
    chunk_offsets = chunk_lengths.withColumns(
        {name: zero_if_null(F.sum(name).over(chunk_window)) for name in length_cols}
    )
    row_window = (
        Window.partitionBy(CHUNK)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_exprs = {
        name: F.col(name) + zero_if_null(F.sum(c).over(row_window))
        for name, c in length_cols.items()
    }
    return materialize(
        chunked_df.join(F.broadcast(chunk_offsets), CHUNK)
        .withColumns(offset_exprs)
        .drop(CHUNK)
    )


def ordered_slice(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    start: int = 0,
    stop: int | None = None,
    step: int = 1,
) -> DataFrame:
    """Return the `start:stop:step` slice of the sorted rows, with each position as `row_index`."""
    index = F.col("row_index")
    indexed_df = number_rows(df, order_by, "row_index")
    indexed_df = indexed_df.filter((index >= start) & ((index - start) % step == 0))
    return indexed_df if stop is None else indexed_df.filter(index < stop)


def place(*order_by: ColumnOrName, by: Sequence[str] = ()) -> Column:
    """Return the one-based row number in a bounded-size summary, such as one row per feature."""
    return F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))


def is_highest(value: str, *tie_break: ColumnOrName, by: Sequence[str] = ()) -> Column:
    """Flag the single row of a summary with the highest non-null value."""
    return (place(F.desc_nulls_last(value), *tie_break, by=by) == 1) & F.isnotnull(
        value
    )


def is_lowest(
    value: ColumnOrName, *tie_break: ColumnOrName, by: Sequence[str] = ()
) -> Column:
    """Flag the single row of a summary with the lowest non-null value."""
    return (place(F.asc_nulls_last(value), *tie_break, by=by) == 1) & F.isnotnull(value)


def top_k(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `k` rows of each group, with their rank as `place`.

    Spark keeps only each partition's top rows before the shuffle, as long as `k` is within
    `spark.sql.optimizer.windowGroupLimitThreshold`. A larger `k` falls back to chunked ranking.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return df.withColumn("place", place(*order_by, by=by)).filter(
            F.col("place") <= k
        )
    indexed_df = number_rows(df, [*by, *order_by], "_index")
    ranked_df = running_totals(
        indexed_df, by, "_index", {"_top": RunningAggregate("_index", "all", "min")}
    )
    ranked_df = ranked_df.withColumn("place", F.col("_index") - F.col("_top") + 1)
    return ranked_df.filter(F.col("place") <= k).select(
        *df.columns, F.col("place").cast("int")
    )
