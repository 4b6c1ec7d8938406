"""Skew-tolerant joins between a large table and a lookup table with one row per key."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.runtime import materialize

# A Bloom filter of this many 64-bit words has a 1% false positive rate at 1.5 million keys.
FILTER_WORDS, BITS_PER_KEY = 1 << 18, 4


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join with null-safe equality, so null keys match each other as they do in `groupBy`."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, "left").drop(
        *right_keys.values()
    )


def join_lookup(facts: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join `facts` to a lookup table with one row per key. Unmatched rows get nulls.

    `lookup` is materialized first, so Spark knows its size and broadcasts it only if it is small.
    Otherwise both sides are shuffled and Spark splits skewed keys across tasks, which it cannot do
    when one side comes directly from an aggregation on the join keys.
    """
    return join_null_safe(facts, materialize(lookup), keys)


def join_single_row(df: DataFrame, single_row_df: DataFrame) -> DataFrame:
    """Add the columns of a DataFrame with at most one row, such as a total, to every row."""
    row_struct = single_row_df.select(F.struct(*single_row_df.columns)).scalar()
    return df.withColumn("_row", row_struct).select(*df.columns, "_row.*")


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose `key` is in `keys_df`, plus some false positives, without shuffling `df`.

    Use it as a pre-filter to avoid most of a selective join's shuffle. The keys are broadcast as a
    blocked Bloom filter of at most `FILTER_WORDS` rows. Too many keys saturate the filter, in which
    case all rows pass. Null is treated as a regular key.
    """
    return df.join(*_bloom_filter(df, keys_df, key), "left_semi")


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows that `bloom_semi_join` filters out."""
    return df.join(*_bloom_filter(df, keys_df, key), "left_anti")


def _bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, Column]:
    key_hash = F.xxhash64(F.col(key).try_cast(df.schema[key].dataType))
    word_index = F.shiftrightunsigned(key_hash, 32) % FILTER_WORDS
    bit_offsets = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in bit_offsets
    )
    mask = reduce(Column.bitwiseOR, bits)
    filter_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == filter_df["_word"]) & (
        mask.bitwiseAND(filter_df["_bits"]) == mask
    )
    return F.broadcast(filter_df), might_contain
