"""A word unigram model with add-one smoothing, used as the baseline for other language models."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.values import zero_if_null
from oddsmith.llm.batches import split_lowercase_words
from oddsmith.llm.units import (
    MAX_BROADCAST_UNITS,
    Tokenizer,
    count_units,
    sum_over_units,
)

# End-of-text marker. Words are never empty, so it cannot collide with one.
END = ""


def _tokenize_with_end_marker(texts: pa.Array) -> pa.ListArray:
    words = split_lowercase_words(texts)
    offsets = words.offsets.to_numpy()
    n_words = len(words.values)
    tokens = pa.concat_arrays([words.values, pa.array([END], words.values.type)])
    indices = np.insert(np.arange(n_words), offsets[1:], n_words)
    return pa.ListArray.from_arrays(
        offsets + np.arange(len(offsets)), tokens.take(indices)
    )


WORD_TOKENIZER = Tokenizer(_tokenize_with_end_marker, "string")


def compute_unigram_scores(
    docs: DataFrame, train_docs: DataFrame, broadcast_units: int = MAX_BROADCAST_UNITS
) -> DataFrame:
    """Score each row of `docs` with a unigram model fitted on `train_docs`.

    Returns `locator`, `n_tokens`, `n_known`, `train_tokens` and `log10_probability`.

    Tokens are the ASCII-lowercased words followed by one end marker. With N training tokens and
    vocabulary size V, a token seen c times has probability (c + 1) / (N + V + 1), and is known if
    c > 0.

    A null or empty text yields only the end marker, and long texts are not truncated. Duplicate
    rows each count in training and get identical scores. Other columns are ignored, and empty input
    gives empty output.
    """
    counts = count_units(train_docs, WORD_TOKENIZER)
    n_tokens, n_vocab = counts.agg(zero_if_null(F.sum("count")), F.count("*")).first()

    def with_scores(tokens: DataFrame) -> DataFrame:
        score_columns = {
            "known": F.isnotnull("count").cast("double"),
            "log10_probability": F.log10(
                (zero_if_null("count") + 1) / (n_tokens + n_vocab + 1)
            ),
        }
        return (
            tokens.join(counts, "unit", "left").withColumns(score_columns).drop("count")
        )

    return sum_over_units(
        docs, WORD_TOKENIZER, counts, with_scores, broadcast_units
    ).select(
        "locator",
        F.col("n_units").alias("n_tokens"),
        F.col("known").cast("long").alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        "log10_probability",
    )
