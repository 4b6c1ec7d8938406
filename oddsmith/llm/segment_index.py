"""Partition-based candidate generation for a Jaccard join (Deng, Li, Wen and Feng, 2015).

Two sets that meet the threshold differ in a bounded number of tokens. Tokens are hashed into
segments, whose count depends on the size band of the larger set. If a set probes segment i for an
exact match (v = 1) or a match within one token (v = 2), every unmatched set differs from it in at
least sum(v) tokens. It is therefore enough to allocate one probe unit more than the bound, across
any segments, and the lowest-cost ones are chosen.

Tokens unique to one set are not indexed. They reduce that set's `slack`, its share of a pair's
budget of differing tokens, and they limit its `reach`, the size of the largest set that its
remaining tokens could still match.

Pages built from the same template share many whole segments without meeting the threshold. To prune
them, each set also has a small bitmap holding the parity of its token count in each hash bucket.
The Hamming distance between two bitmaps is a lower bound on the number of differing tokens (Sandes,
Teodoro and Melo, 2020), and this filter is applied inside the join. The bound is tight for sets of
a few hundred tokens, but does not prune any pairs of long texts.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from math import ceil, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from oddsmith.functions.hashing import splitmix64_mix
from oddsmith.llm.batches import row_sizes, slice_by_size, with_computed_columns
from oddsmith.operators.ordering import number_rows
from oddsmith.runtime import materialize, stored_step

BAND_RATIO = Fraction(8, 5)
# With fewer segments, all tokens of a tiny set often hash to the same one, forcing a lookup of the
# empty subset.
MIN_SEGMENTS = 16
TOKENS_PER_BATCH = 100_000
PARITY_WORDS = 8
# Posting lists with more components than this are split into blocks handled by separate tasks.
BLOCK_COMPONENTS = 1024

_POSTING_SCHEMA = pa.schema(
    {
        "signature": pa.int64(),
        "segment": pa.int32(),
        "deleted": pa.bool_(),
        "band": pa.int32(),
    }
    | dict.fromkeys(("node", "size", "reach", "slack"), pa.int64())
)
_SIZE_FILTER = "reach >= smallest and furthest >= size"


@stored_step
def segment_index(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index from sets given as `node`, `size` and `shared` tokens.

    Each posting holds the `signature` of one `segment` of a `node` in a `band`, either whole or
    with one token `deleted`. Postings that no other set could match are dropped.
    """
    generate_batches = partial(_generate_posting_batches, threshold=threshold)
    postings = sets.repartition("node").mapInArrow(
        generate_batches, from_arrow_schema(_POSTING_SCHEMA)
    )
    matchable = postings.join(_find_shared_signatures(postings), "signature").where(
        _SIZE_FILTER
    )
    return matchable.select(postings.columns)


def find_likely_pairs(index: DataFrame) -> DataFrame:
    """Pair each node with the most frequent leader of its posting lists, as (`node`, `other`).

    A posting list's leader is the member with the greatest slack. Verifying these pairs first
    connects most of even a very large near-duplicate cluster with one comparison per member.
    """
    exact_postings = index.where(~F.col("deleted"))
    leaders = exact_postings.groupBy("signature").agg(
        F.max(F.struct("slack", "node")).alias("leader")
    )
    followers = exact_postings.join(materialize(leaders), "signature").where(
        "node != leader.node"
    )
    votes = followers.groupBy("node", "leader").count()
    top_leaders = votes.groupBy("node").agg(
        F.max(F.struct("count", "leader"))["leader"].alias("leader")
    )
    pair = F.sort_array(F.array("node", "leader.node"))
    return top_leaders.select(pair[0].alias("node"), pair[1].alias("other")).distinct()


@stored_step
def parity_bitmaps(sets: DataFrame) -> DataFrame:
    """Compute the `parity` bitmap of the `shared` tokens for each `node`."""

    def compute_bitmaps(shared: pa.ListArray) -> tuple:
        buckets = splitmix64_mix(shared.flatten().to_numpy().view(np.uint64)) % (
            64 * PARITY_WORDS
        )
        row_indices = np.repeat(np.arange(len(shared)), row_sizes(shared))
        words = np.zeros((len(shared), PARITY_WORDS), np.uint64)
        np.bitwise_xor.at(
            words, (row_indices, buckets // 64), np.uint64(1) << buckets % 64
        )
        return (list(words.view(np.int64)),)

    with_parity = with_computed_columns(
        sets, F.col("shared"), compute_bitmaps, "parity array<long>"
    )
    return with_parity.select("node", "parity")


@stored_step
def remaining_pairs(
    index: DataFrame, parities: DataFrame, components: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return all pairs (`node`, `other`) from different `components` that may meet the threshold.

    The set in the smaller component is the probe side, so a large cluster performs no lookups. A
    lookup's cost is the number of entries in its posting list outside the set's own component.
    Lists are joined by component and then by member, so intra-component pairs are never generated.
    """
    members = index.join(_relabel_components_by_size(components), "node", "left")
    members = materialize(
        members.withColumn("component", F.coalesce("component", "node"))
    )
    parts = materialize(
        members.groupBy("signature", "component").agg(
            F.count_if(~F.col("deleted")).alias("n_whole"),
            F.count_if("deleted").alias("n_deleted"),
            F.max("slack").alias("most_slack"),
            F.when(F.min("node") == F.max("node"), F.min("node")).alias("only_member"),
            *_size_bound_aggregates(),
        )
    )
    lookups = _allocate_lookups(
        members, _count_entries_outside_component(parts), threshold
    )
    candidate_components = _find_candidate_components(
        lookups, parts, parities, threshold
    )
    target_members = members.selectExpr(
        "signature",
        "deleted",
        "component as target",
        "struct(node, size, reach, slack) as other",
    )
    pairs = (
        candidate_components.join(target_members, ["signature", "deleted", "target"])
        .where(
            "other.slack >= least_slack and reach >= other.size and other.reach >= size"
        )
        .selectExpr("node", "other.node as other", "slack + other.slack as slacks")
        .distinct()
    )
    with_parity = pairs.join(parities, "node").join(
        parities.toDF("other", "other_parity"), "other"
    )
    return with_parity.where(_passes_parity_filter(F.col("slacks"), threshold)).select(
        "node", "other"
    )


def _find_candidate_components(
    lookups: DataFrame, parts: DataFrame, parities: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join each lookup to the `target` components in its posting list that may contain a match."""
    probe_keys = materialize(lookups.select("signature").distinct())
    candidates = materialize(
        parts.withColumnRenamed("component", "target").join(probe_keys, "signature")
    )
    n_blocks = F.ceil(F.count("*") / BLOCK_COMPONENTS).alias("n_blocks")
    block_counts = materialize(candidates.groupBy("signature").agg(n_blocks))

    singletons = candidates.join(
        parities.toDF("only_member", "other_parity"), "only_member"
    )
    targets = singletons.unionByName(
        candidates.where("only_member is null"), allowMissingColumns=True
    )
    block = F.pmod(F.xxhash64("target"), "n_blocks")
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    return (
        lookups.join(parities, "node")
        .join(block_counts, "signature")
        .withColumn("block", all_blocks)
        .join(
            targets.join(block_counts, "signature").withColumn("block", block),
            ["signature", "block"],
        )
        .where(f"target < component and most_slack >= least_slack and {_SIZE_FILTER}")
        .where(
            F.isnull("only_member")
            | _passes_parity_filter(F.expr("slack + most_slack"), threshold)
        )
        .select(*lookups.columns, "target")
    )


def _passes_parity_filter(total_slack: Column, threshold: Fraction) -> Column:
    """Check that the Hamming distance of `parity` and `other_parity` fits the combined slack."""
    words = (
        F.col("parity")[n].bitwiseXOR(F.col("other_parity")[n])
        for n in range(PARITY_WORDS)
    )
    return (
        sum(map(F.bit_count, words)) * sum(threshold.as_integer_ratio()) <= total_slack
    )


@stored_step
def _relabel_components_by_size(components: DataFrame) -> DataFrame:
    """Relabel components so that larger ones have lower ids, all below any node id."""
    ranked = number_rows(
        components.groupBy("component").count(), ["count", "component"], "index"
    )
    nodes = components.union(ranked.select("component", "component"))
    return nodes.join(ranked, "component").selectExpr("node", "-1 - index as component")


def _size_bound_aggregates() -> tuple[Column, Column]:
    return F.min("size").alias("smallest"), F.max("reach").alias("furthest")


@stored_step
def _find_shared_signatures(postings: DataFrame) -> DataFrame:
    """Return signatures with multiple postings, at least one of which is a whole subset."""
    signature_stats = postings.groupBy("signature").agg(
        F.count("*").alias("n"),
        F.min("deleted").alias("all_deleted"),
        *_size_bound_aggregates(),
    )
    return signature_stats.where("n > 1 and not all_deleted").drop("n", "all_deleted")


@stored_step
def _count_entries_outside_component(parts: DataFrame) -> DataFrame:
    """Count each posting list's entries outside each component by kind, skipping its largest."""
    sums = [F.sum(f"n_{kind}").alias(f"all_{kind}") for kind in ("whole", "deleted")]
    bounds = (F.min("component").alias("head"), F.max("component").alias("tail"))
    multi_component = materialize(
        parts.groupBy("signature").agg(*sums, *bounds).where("head != tail")
    )
    outside_counts = [
        f"all_{kind} - n_{kind} as n_{kind}" for kind in ("whole", "deleted")
    ]
    smaller_components = parts.join(multi_component, "signature").where(
        "component != head"
    )
    return smaller_components.selectExpr("signature", "component", *outside_counts)


@stored_step
def _allocate_lookups(
    members: DataFrame, outside: DataFrame, threshold: Fraction
) -> DataFrame:
    """Select the lowest-cost lookups for each set; `deleted` is the kind of posting to match.

    A segment's first probe unit matches its subset against whole subsets. Its second matches the
    subset against deletion variants, and its own deletion variants against whole subsets. Zero-cost
    units produce no rows.

    At a threshold of p / q, matching sets differ in at most their combined slack / (p + q) tokens.
    A unit is therefore needed only for candidates with at least `least_slack`; cheaper units find
    all other matches.
    """
    own_deleted = F.col("own_deleted")
    target_deleted = F.col("deleted")
    kinds = F.when(own_deleted, F.array(F.lit(False))).otherwise(
        F.array(F.lit(False), F.lit(True))
    )
    lookups = (
        members.withColumnRenamed("deleted", "own_deleted")
        .join(outside, ["signature", "component"])
        .withColumn("deleted", F.explode(kinds))
        .withColumn(
            "cost",
            F.when(target_deleted, F.col("n_deleted")).otherwise(F.col("n_whole")),
        )
        .where("cost > 0 or n_whole > 0")
    )
    probe_cols = ("node", "component", "size", "reach", "slack")
    unit_keys = (
        *probe_cols,
        "band",
        "segment",
        (own_deleted | target_deleted).alias("is_second"),
    )
    probe_keys = F.collect_list(F.struct("signature", "deleted")).alias("seek")
    units = (
        lookups.repartition("node")
        .groupBy(*unit_keys)
        .agg(F.sum("cost").alias("cost"), probe_keys)
    )

    # A segment's second unit requires the first, so its effective cost is at least as high.
    set_window = Window.partitionBy("node", "band")
    segment_window = Window.partitionBy("node", "band", "segment").orderBy("is_second")
    cost_desc_window = set_window.orderBy(
        F.desc("price"), F.desc("is_second"), "segment"
    )
    p, q = threshold.as_integer_ratio()
    n_cheaper_units = 2 * F.col("band").cast("long") - F.row_number().over(
        cost_desc_window
    )
    return (
        units.withColumn("price", F.max("cost").over(segment_window))
        .withColumn("least_slack", (p + q) * n_cheaper_units - F.col("slack"))
        .where(F.col("least_slack") <= (q - p) * F.col("reach"))
        .select(*probe_cols, "least_slack", F.inline("seek"))
    )


def _get_size_band(size: int, threshold: Fraction) -> int:
    """Return the size band as its segment count. Matching sets are at most one band apart."""
    max_size = 1
    while max_size < size:
        max_size = ceil(max_size * max(BAND_RATIO, 1 / threshold))
    return max(
        floor(2 * max_size * (1 - threshold) / (1 + threshold)) + 1, MIN_SEGMENTS
    )


def _generate_posting_batches(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_size(row_sizes(batch["shared"]), TOKENS_PER_BATCH):
            nodes, sizes = (batch[name][chunk].to_pylist() for name in ("node", "size"))
            postings = [
                columns
                for node, size, tokens in zip(nodes, sizes, batch["shared"][chunk])
                for columns in _generate_postings(
                    node, size, tokens.values.to_numpy(), threshold
                )
            ]
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*postings)], _POSTING_SCHEMA
            )


def _generate_postings(
    node: int, size: int, tokens: np.ndarray, threshold: Fraction
) -> Iterator[tuple]:
    """Yield a set's postings for its own size band and that of the largest set it could match.

    A subset's signature is a sum of token hashes, so deleting a token takes one subtraction.
    """
    p, q = threshold.as_integer_ratio()
    slack = (p + q) * len(tokens) - 2 * p * size
    reach = size + slack // p
    hashes = splitmix64_mix(tokens.view(np.uint64) + np.uint64(1))
    for band in {
        _get_size_band(size, threshold),
        _get_size_band(max(size, reach), threshold),
    }:
        segments = (splitmix64_mix(hashes) % np.uint64(band)).astype(np.int32)
        signatures = splitmix64_mix(
            ~(np.arange(band, dtype=np.uint64) + np.uint64(band << 32))
        )
        np.add.at(signatures, segments, hashes)
        n = band + len(tokens)
        yield (
            np.concatenate([signatures, signatures[segments] - hashes]).view(np.int64),
            np.concatenate([np.arange(band, dtype=np.int32), segments]),
            np.arange(n) >= band,
            np.full(n, band, np.int32),
            *(np.full(n, value) for value in (node, size, reach, slack)),
        )
