"""Helpers for processing Arrow string arrays in size-bounded batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices, each no larger than `limit` plus the size of one row."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def row_sizes(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list."""
    is_list = pa.types.is_nested(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return sizes.fill_null(0).to_numpy()


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their start offsets, plus the end."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[binary.offset :][: len(binary) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_lowercase_words(texts: pa.Array) -> pa.ListArray:
    """Split each non-null text into words, lowercasing ASCII letters only."""
    return split_words(pc.ascii_lower(texts))


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each non-null text into words on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = row_sizes(tokens.values) > 0
    offsets = sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]
    return pa.ListArray.from_arrays(offsets, tokens.values.filter(is_word))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to Arrow-style offsets: the cumulative sum with a leading zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute_fn: Callable[[pa.Array], Sequence],
    schema_ddl: str,
) -> DataFrame:
    """Add the columns in `schema_ddl` by applying `compute_fn` to each slice of `input_col`.

    Only `input_col` is sent to Python and only the new columns are returned, so Spark can still
    prune the other columns.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_schema(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_size(row_sizes(batch)):
                results = zip(compute_fn(batch[row_slice]), fields, strict=True)
                arrays = [pa.array(result, field.type) for result, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    result = F.arrow_udf(process_batches, schema)(input_col)
    return df.withColumns({name: result[name] for name in schema.names})
