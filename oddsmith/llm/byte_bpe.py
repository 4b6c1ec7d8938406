"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
import os
import re
from collections.abc import Iterator
from itertools import cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding

from oddsmith.llm.batches import sizes_to_offsets, with_computed_columns
from oddsmith.llm.corpus import text_or_empty

# Pre-tokenization pattern for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Boundaries that no SPLIT_PATTERN match or lookahead crosses: the start of a whitespace run, and
# punctuation after a character that is a letter or digit in every Unicode version.
SAFE_BOUNDARY = r"(?<=[^\s\x1c-\x1f])[ \t\r\n]|(?<=[A-Za-z0-9ぁ-ゔ一-龥])\p{P}"
# Unicode White_Space characters, which are stable across recent Unicode versions.
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Matches what SPLIT_PATTERN would in a long whitespace run. These runs are handled separately
# because a very long one would overflow the stack in tiktoken's pre-tokenizer.
LONG_WHITESPACE_PATTERN = re.compile(
    rf"([{_SPACES}](?<![{_SPACES}]{{2}})[{_SPACES}]{{10000,}})(?![^{_SPACES}])"
)
SEGMENT_CHARS = 20_000
MAX_RANK_FILE_BYTES = 64 << 20
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

_ENCODED_SCHEMA = "token_ids array<int>, n_tokens long"


def broadcast_vocabulary(
    spark: SparkSession, rank_file: str | None = None
) -> Broadcast:
    """Broadcast encoders for a local rank file, by default the 50k one in `$TOKENIZER_DIR`.

    Executors do not need a copy of the file, and each Python worker builds its encoders once.
    """
    path = Path(rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
    if path.stat().st_size > MAX_RANK_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_RANK_FILE_BYTES} bytes")
    lines = (line.split() for line in path.read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} does not rank every single byte")
    split_encoding, no_split_encoding = (
        Encoding(path.stem, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        for pattern in (SPLIT_PATTERN, r"[\s\S]+")
    )
    return spark.sparkContext.broadcast((split_encoding, no_split_encoding))


def encode_texts(
    docs: DataFrame, vocabulary: Broadcast, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Tokenize each text in full, adding `token_ids` and `n_tokens` without a shuffle.

    Long texts are encoded in segments of about `segment_chars`, which never changes the ids. Null
    or empty text yields no tokens, special tokens such as `<|endoftext|>` are treated as ordinary
    text, and invalid UTF-8 is replaced with U+FFFD. Duplicate rows are each encoded, existing
    columns with the output names are overwritten, and empty input produces an empty result.
    """

    def encode_batch(texts: pa.Array) -> tuple:
        ids = _encode(texts, *vocabulary.value, segment_chars)
        return ids, ids.value_lengths()

    return with_computed_columns(
        docs, F.make_valid_utf8(text_or_empty()), encode_batch, _ENCODED_SCHEMA
    )


def decode_tokens(df: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column.

    The bytes may not be valid UTF-8, since a partial token sequence can end mid-character. The
    result is null if the list is null or contains a null or out-of-vocabulary id.
    """

    def decode_batch(ids: pa.ListArray) -> tuple:
        return (_decode(ids, vocabulary.value[0]),)

    return with_computed_columns(df, F.col("token_ids"), decode_batch, "decoded binary")


def encode_and_decode(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Run the equivalent of `encode_texts` followed by `decode_tokens` in a single UDF."""

    def round_trip_batch(texts: pa.Array) -> tuple:
        ids = _encode(texts, *vocabulary.value, SEGMENT_CHARS)
        return ids, ids.value_lengths(), _decode(ids, vocabulary.value[0])

    schema_ddl = f"{_ENCODED_SCHEMA}, decoded binary"
    return with_computed_columns(
        docs, F.make_valid_utf8(text_or_empty()), round_trip_batch, schema_ddl
    )


def split_at_safe_boundaries(text: str, segment_chars: int) -> Iterator[str]:
    """Yield segments, ending each at the first safe boundary after `segment_chars` characters."""
    start = 0
    while len(text) - start > segment_chars:
        if not (
            boundary := regex.search(SAFE_BOUNDARY, text, pos=start + segment_chars)
        ):
            break
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _encode(
    texts: pa.Array,
    split_encoding: Encoding,
    no_split_encoding: Encoding,
    segment_chars: int,
) -> pa.ListArray:
    def encode_segments(text: str) -> Iterator[list[int]]:
        for encoding, span in zip(
            cycle([split_encoding, no_split_encoding]),
            LONG_WHITESPACE_PATTERN.split(text),
        ):
            yield from map(
                encoding.encode_ordinary, split_at_safe_boundaries(span, segment_chars)
            )

    ids = [
        np.concatenate([np.array(p, np.int32) for p in encode_segments(t)])
        for t in texts.to_pylist()
    ]
    return pa.ListArray.from_arrays(
        sizes_to_offsets(list(map(len, ids))), np.concatenate(ids)
    )


def _decode(ids: pa.ListArray, encoding: Encoding) -> list[bytes | None]:
    def decode_row(tokens: pa.Array | None) -> bytes | None:
        if tokens is None or tokens.null_count:
            return None
        try:
            return encoding.decode_bytes(tokens.to_numpy().tolist())
        except (KeyError, OverflowError):
            return None

    return [decode_row(row.values) for row in ids]
