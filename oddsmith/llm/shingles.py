"""Word shingling and detection of shingles shared by multiple texts."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from oddsmith.functions.values import zero_if_null
from oddsmith.llm.batches import sizes_to_offsets, row_sizes, slice_by_size
from oddsmith.runtime import shuffle_partitions

BUCKET_BYTES = 4 << 20

_NO_NODE = -1
_RESULT_FIELDS = {
    "node": pa.int64(),
    "size": pa.int64(),
    "shared": pa.list_(pa.int64()),
}
_REQUEST_FIELDS = {"checks": pa.list_(pa.int32()), "holders": pa.list_(pa.int64())}
_MESSAGE_SCHEMA = pa.schema({"bucket": pa.int64()} | _REQUEST_FIELDS | _RESULT_FIELDS)


def shingle_set(text: bytes, width: int) -> set[bytes]:
    """Return distinct ASCII-lowercased `width`-word shingles. A shorter text forms one shingle."""
    words = text.lower().split()
    ngrams = zip(*(words[offset:] for offset in range(min(width, len(words)))))
    return set(map(b" ".join, ngrams))


def find_shared_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return the shingle set `size` and `shared` tokens for each `node`.

    The input has a `node`, a binary `text` and its length `n_bytes`. A token is a shingle hashed to
    a bucket id and 32 check bits. Every shingle that also occurs in another text is included. Rare
    hash collisions add false positives, so similarity can be overestimated but never underestimated.

    Each task resolves tokens repeated within a chunk of its texts map-side, and shuffles the rest
    to their buckets as arrays. A bucket receives a token once per chunk, however frequent it is.
    """
    (n_bytes,) = texts.agg(zero_if_null(F.sum("n_bytes"))).first()
    n_buckets = max(n_bytes // BUCKET_BYTES, shuffle_partitions(texts.sparkSession))
    bucketize = partial(_bucket_tokens, width=width, n_buckets=n_buckets)
    messages = texts.select("node", "text").mapInArrow(
        bucketize, from_arrow_schema(_MESSAGE_SCHEMA)
    )
    resolved = messages.groupBy("bucket").applyInArrow(
        _resolve_shared_tokens, from_arrow_schema(pa.schema(_RESULT_FIELDS))
    )
    return resolved.groupBy("node").agg(
        F.max("size").alias("size"), F.flatten(F.collect_list("shared")).alias("shared")
    )


def _bucket_tokens(
    batches: Iterator[pa.RecordBatch], width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_size(row_sizes(batch["text"]), BUCKET_BYTES):
            nodes = batch["node"][chunk].to_numpy()
            hashes = [
                np.fromiter(map(xxh3_64_intdigest, shingle_set(text, width)), np.uint64)
                for text in batch["text"][chunk].to_pylist()
            ]
            sizes = np.array(list(map(len, hashes)))
            tokens = (np.concatenate(hashes) % np.uint64(n_buckets << 32)).astype(
                np.int64
            )
            distinct, inverse, counts = np.unique(
                tokens, return_inverse=True, return_counts=True
            )
            is_shared = counts[inverse] > 1
            offsets = sizes_to_offsets(is_shared)[sizes_to_offsets(sizes)]
            shared = pa.ListArray.from_arrays(offsets, tokens[is_shared])
            yield _build_message_batch(
                bucket=nodes % n_buckets, node=nodes, size=sizes, shared=shared
            )

            owners = np.full(len(distinct), _NO_NODE)
            owners[inverse[~is_shared]] = np.repeat(nodes, sizes)[~is_shared]
            buckets, bucket_sizes = np.unique(distinct >> 32, return_counts=True)
            check_bits, owners = (
                pa.ListArray.from_arrays(sizes_to_offsets(bucket_sizes), values)
                for values in (distinct.astype(np.int32), owners)
            )
            yield _build_message_batch(
                bucket=buckets, checks=check_bits, holders=owners
            )


def _build_message_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    null_columns = {
        field.name: pa.nulls(len(columns["bucket"]), field.type)
        for field in _MESSAGE_SCHEMA
    }
    return pa.record_batch(null_columns | columns, _MESSAGE_SCHEMA)


def _resolve_shared_tokens(key: tuple, messages: pa.Table) -> pa.Table:
    """Emit a row per owner of each token shared across chunks, plus the rows resolved map-side."""
    check_bits, owners = (
        messages[name].combine_chunks().flatten().to_numpy() for name in _REQUEST_FIELDS
    )
    _, inverse, counts = np.unique(check_bits, return_inverse=True, return_counts=True)
    is_shared = (counts[inverse] > 1) & (owners != _NO_NODE)
    tokens = (key[0].as_py() << 32) + check_bits[is_shared].view(np.uint32).astype(
        np.int64
    )
    singleton_lists = pa.ListArray.from_arrays(np.arange(len(tokens) + 1), tokens)
    matches = pa.table(
        [owners[is_shared], np.zeros_like(tokens), singleton_lists],
        pa.schema(_RESULT_FIELDS).names,
    )
    map_side_results = messages.select(list(_RESULT_FIELDS)).drop_null()
    return pa.concat_tables([matches, map_side_results.cast(matches.schema)])
