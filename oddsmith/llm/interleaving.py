"""Stratified sharding that preserves the corpus's source proportions in every shard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.hashing import seeded_uniform
from oddsmith.operators.joins import join_lookup
from oddsmith.operators.ordering import number_rows
from oddsmith.runtime import stored_step


def interleave(
    docs: DataFrame, n_shards: int, by: str = "source", seed: int = 0
) -> DataFrame:
    """Assign each row a `shard` and a `slot` within it, both numbered consecutively from 0.

    Rows are shuffled by the seed and ranked within each source, sorted globally by fractional
    rank, and split into shards whose row counts differ by at most one. Every contiguous range of
    that order, and therefore every shard, matches the overall source distribution.

    Null is treated as a regular source. Rows with null or duplicate ids and duplicate rows each get
    their own slot. The result does not depend on the input's order or partitioning. Both sorts are
    range-partitioned, so a large source is ranked by many tasks. Rows count equally regardless of
    text length, existing `shard` and `slot` columns are replaced, and empty input stays empty.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    ranked = _compute_fractional_ranks(docs, by, seed)
    n_rows = F.lit(max(ranked.count(), 1)).cast("long")
    position = F.col("position")
    shard = F.call_function("div", position * n_shards, n_rows)
    shard_start = F.call_function("div", shard * n_rows + n_shards - 1, F.lit(n_shards))
    return number_rows(ranked, ["fraction", "index"], "position").select(
        "row.*",
        shard.cast("int").alias("shard"),
        (position - shard_start).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with file names in slot order."""
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


@stored_step
def _compute_fractional_ranks(docs: DataFrame, by: str, seed: int) -> DataFrame:
    rows = docs.select(
        F.struct("*").dropFields("shard", "slot").alias("row"),
        F.col(by).alias("stratum"),
        seeded_uniform(f"interleave {seed}", "doc_id").alias("draw"),
        F.xxhash64(F.struct("*").cast("string")).alias("content"),
        # Rows tied on all other keys are interchangeable; this lets large ties span partitions.
        F.spark_partition_id().alias("origin"),
    )
    shuffled = number_rows(rows, ["stratum", "draw", "content", "origin"], "index")
    strata = shuffled.groupBy("stratum").agg(
        F.min("index").alias("first"), F.count("*").alias("n")
    )
    # Add a random offset per source so that small sources do not all land in the middle shard.
    rank = F.col("index") - F.col("first") + seeded_uniform(f"phase {seed}", "stratum")
    return join_lookup(shuffled, strata, ["stratum"]).select(
        "row", "index", (rank / F.col("n")).alias("fraction")
    )
