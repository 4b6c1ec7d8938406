"""Tree aggregation into small NumPy values with no SQL type, such as matrices and gradients."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAN_IN = 32

State = TypeVar("State")

_PARTIAL_STATE_SCHEMA = "part long, state binary"


def fold_partitions(
    df: DataFrame,
    summarize: Callable[[Iterator[pa.RecordBatch]], State | None],
    merge: Callable[[State, State], State],
    fan_in: int | None = None,
) -> State | None:
    """Compute a partial state per partition and merge the states. Return None if there are none.

    States are tree-reduced, so no task or process receives more than `fan_in` of them. They are
    merged in partition order, so sums do not depend on task completion order. States must be plain
    values or arrays. `df` should be a scan, or a cached or materialized table, because this
    function reads its partition count.
    """
    fan_in = fan_in or FAN_IN

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _serialize_partial_state(
            TaskContext.get().partitionId(), summarize(batches)
        ).to_batches()

    def merge_partials(partials: pa.Table) -> State | None:
        return _merge_states(
            map(pickle.loads, partials.sort_by("part")["state"].to_pylist()), merge
        )

    def merge_group(key: tuple, partials: pa.Table) -> pa.Table:
        return _serialize_partial_state(key[0].as_py(), merge_partials(partials))

    partials_df = df.mapInArrow(summarize_partition, _PARTIAL_STATE_SCHEMA)
    n_partials = df.rdd.getNumPartitions()
    while n_partials > fan_in:
        n_partials = -(-n_partials // fan_in)
        grouped_df = partials_df.withColumn("group", F.floor(F.col("part") / fan_in))
        partials_df = grouped_df.groupBy("group").applyInArrow(
            merge_group, _PARTIAL_STATE_SCHEMA
        )
    return merge_partials(partials_df.toArrow())


def fold_batches(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], State],
    merge: Callable[[State, State], State],
    fan_in: int | None = None,
) -> State | None:
    """Run `fold_partitions`, applying `summarize` to each record batch independently."""
    return fold_partitions(
        df, lambda batches: _merge_states(map(summarize, batches), merge), merge, fan_in
    )


def add_sums(first: list[tuple], second: list[tuple]) -> list[tuple]:
    """Add two states element-wise, where each holds one tuple of sums per model."""
    return [tuple(a + b for a, b in zip(*pair)) for pair in zip(first, second)]


def as_matrix(batch: pa.RecordBatch, names: Iterable[str]) -> np.ndarray:
    """Convert the named columns to a float64 matrix, with nulls as NaN."""
    columns = [batch[name].to_numpy(zero_copy_only=False) for name in names]
    return np.array(columns, dtype=np.float64).reshape(len(columns), batch.num_rows).T


def _serialize_partial_state(partition_id: int, state: object) -> pa.Table:
    return pa.table({"part": [partition_id], "state": [pickle.dumps(state)]})


def _merge_states(
    states: Iterable[State | None], merge: Callable[[State, State], State]
) -> State | None:
    acc = None
    for state in states:
        if state is not None:
            acc = state if acc is None else merge(acc, state)
    return acc
