"""Mixing sources to target weights by Sainte-Laguë apportionment of equal-token blocks."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.hashing import seeded_uniform
from oddsmith.functions.values import finite_or_zero, zero_if_null
from oddsmith.llm.corpus import locator, select_rows_by_locator, word_count
from oddsmith.operators.joins import join_null_safe
from oddsmith.operators.ordering import with_start_offsets, number_rows
from oddsmith.runtime import materialize, stored_step

# Allocation group id (`party`) of the pooled small sources. Other sources use their own offset.
_SHARED_GROUP_ID = -1
# Fixed-point scale: targets are summed as integers at this many units per token, so sums are exact.
_TOKEN_PARTS = 1024


@dataclass(frozen=True)
class Mixture:
    """The documents and token spans selected for a data mixture.

    `documents` has one row per input row: `locator`, `doc_id`, `source`, `size`, `source_size`, the
    source's `target`, and the tokens `taken` from the row across all epochs. `quotas` has the
    number of `blocks` per `shard` and `source`; a shared block is attributed to its first source.
    `pieces` lists the spans in each `block` of each `shard`: `length` tokens from offset `start` of
    the row identified by `locator`.
    """

    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs`, each repeated as many times as it was sampled.

        At most one document per source is partially sampled; it is rounded to whole copies.
        """
        n_copies = F.round(F.try_divide("taken", "size")).cast("int")
        repeated_locators = F.explode(F.array_repeat("locator", n_copies)).alias(
            "locator"
        )
        return select_rows_by_locator(docs, self.documents.select(repeated_locators))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order, nulls last."""
    sources = materialize(docs.select("source").distinct())
    numbered = number_rows(sources, [F.asc_nulls_last("source")], "index")
    weights = F.array(*[F.lit(float(weight)) for weight in cycle])
    cycle_index = (F.col("index") % len(cycle)).cast("int")
    return numbered.select("source", F.get(weights, cycle_index).alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    share: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 128,
    shards: int = 16,
    seed: int = 0,
) -> Mixture:
    """Sample `share` of all tokens from sources in proportion to `weights` (`source`, `weight`).

    Targets are capped at `max_epochs` times the source size; the excess is redistributed by weight.
    Each source is shuffled by the seed, repeated for its epochs and split into blocks of
    `block_tokens`. The k-th block of a source has the quotient target / (2k + 1), and the highest
    quotients are selected. Splitting these blocks, in order, into equal shards gives each shard
    integer quotas with no cumulative rounding error. A seeded shuffle then fills each quota.

    For any number of sources, each ends within one block of its target: it is guaranteed the full
    blocks its target covers and is not eligible for blocks beyond it. Sources too small for one
    block per shard are pooled into shared blocks, and each meets its target to the token. The block
    in which a source's last epoch ends is left partially filled.

    Token counts default to word counts unless `size` is given. Rows without tokens and sources
    without a positive weight are never sampled; multiple weights for a source are summed. Null is
    treated as a regular source, duplicate rows count separately, and tied quotients are broken by
    source order. Only a row's `locator` is shuffled, not its text, and no source has to fit in one
    task. Long texts span multiple blocks, other columns are ignored, and empty input gives an
    empty mixture.
    """
    if min(max_epochs, block_tokens, shards) < 1 or share < 0:
        raise ValueError(
            "Epochs, block size and shards must be positive, the share not negative"
        )
    token_count = F.greatest(
        (word_count() if size is None else size).cast("long"), F.lit(0)
    )
    doc_sizes = materialize(
        docs.select(locator().alias("locator"), "source", token_count.alias("size"))
    )
    rows = with_start_offsets(
        doc_sizes.withColumn("draw", seeded_uniform(f"mix {seed}", "locator")),
        ["source", "draw", "locator"],
        {"offset": "size"},
    )
    sources = _apportion(
        _compute_token_targets(rows, weights, share, max_epochs),
        block_tokens,
        shards,
        seed,
    )
    rows = join_null_safe(rows, sources, ["source"])
    (n_blocks,) = sources.agg(
        zero_if_null(F.ceil(F.sum("allowance") / block_tokens))
    ).first()

    spans = _split_rows_by_block(rows, max_epochs, block_tokens)
    blocks = _permute_blocks(
        _rank_blocks_by_quotient(spans.filter("opens_block")), seed
    ).withColumn(
        "shard", F.floor(F.col("block") * shards / max(n_blocks, 1)).cast("int")
    )
    spans = spans.join(blocks, ["party", "turn"])
    sampled_tokens = spans.groupBy("offset", "size").agg(F.sum("length").alias("taken"))
    documents = rows.join(sampled_tokens, ["offset", "size"], "left").withColumn(
        "taken", zero_if_null("taken")
    )
    return Mixture(
        documents.select(
            "locator",
            "locator.doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "taken",
        ),
        spans.groupBy("shard", "source").agg(F.count_if("opens_block").alias("blocks")),
        spans.select("shard", "block", "source", "locator", "start", "length"),
    )


@stored_step
def _compute_token_targets(
    rows: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size, global token offset, and token target by water-filling."""
    sizes = rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("offset").alias("source_offset")
    )
    weights = weights.groupBy("source").agg(
        F.sum(finite_or_zero("weight")).alias("weight")
    )
    sources = join_null_safe(sizes, weights, ["source"]).withColumns(
        {
            "weight": F.greatest(F.col("weight").cast("double"), F.lit(0.0)),
            "cap": F.col("source_size") * max_epochs,
        }
    )
    sources = materialize(sources.withColumn("full_at", F.try_divide("cap", "weight")))
    total_tokens, total_weight = sources.agg(
        zero_if_null(F.sum("source_size")), zero_if_null(F.sum("weight"))
    ).first()

    # Sources reach their caps in `full_at` order. Assuming that exactly the preceding sources are
    # capped gives a candidate level (tokens per unit weight); the true level is the maximum.
    cumulative = with_start_offsets(
        sources.filter("weight > 0"),
        ["full_at", "source"],
        {"capped": "cap", "spent": "weight"},
    )
    remaining_weight = F.greatest(total_weight - F.col("spent"), "weight")
    candidate_level = (share * total_tokens - F.col("capped")) / remaining_weight
    (level,) = cumulative.agg(zero_if_null(F.max(candidate_level))).first()
    target = F.least(F.col("cap").cast("double"), level * F.col("weight"))
    return sources.select(
        "source", "source_size", "source_offset", target.alias("target")
    )


@stored_step
def _apportion(
    sources: DataFrame, block_tokens: int, shards: int, seed: int
) -> DataFrame:
    """Add each source's group (`party`), group target (`votes`) and token budget (`allowance`).

    The budget starts at token offset `lead` within the group's blocks. After full blocks are
    allocated, the remaining slots go to the partially filled blocks with the highest quotients.
    """
    target = F.col("target")
    is_small = target < shards * block_tokens
    full_blocks = F.floor(target / block_tokens)
    remainder = F.when(is_small, 0).otherwise(target / block_tokens - full_blocks)
    random_key = seeded_uniform(f"shared {seed}", "source")
    candidates = sources.withColumns(
        {
            "parts": F.when(is_small, F.round(target * _TOKEN_PARTS))
            .otherwise(0)
            .cast("long"),
            "bids": (remainder > 0).cast("long"),
            "order": F.when(is_small, random_key).otherwise(
                -target / (2 * full_blocks + 1)
            ),
        }
    )
    pooled_units, remaining_blocks = candidates.agg(
        zero_if_null(F.sum("parts")), zero_if_null(F.sum(remainder))
    ).first()
    cumulative = with_start_offsets(
        candidates, ["order", "source"], {"before": "parts", "ahead": "bids"}
    )

    bounds = F.col("before"), F.col("before") + F.col("parts")
    start, end = (F.round(bound / _TOKEN_PARTS).cast("long") for bound in bounds)
    n_blocks = full_blocks + F.when(
        F.col("ahead") < round(remaining_blocks), F.col("bids")
    ).otherwise(0)
    return cumulative.select(
        *sources.columns,
        F.when(is_small, _SHARED_GROUP_ID)
        .otherwise(F.col("source_offset"))
        .alias("party"),
        F.when(is_small, pooled_units / _TOKEN_PARTS).otherwise(target).alias("votes"),
        F.when(is_small, start).otherwise(0).alias("lead"),
        F.when(is_small, end - start)
        .otherwise(n_blocks * block_tokens)
        .alias("allowance"),
    )


def _split_rows_by_block(
    rows: DataFrame, max_epochs: int, block_tokens: int
) -> DataFrame:
    """Split each row into spans at its group's block boundaries; `turn` is the block index."""
    row_start = F.col("begin")
    block_index = F.col("turn")
    budget_start = F.col("lead")
    row_end = F.least(row_start + F.col("size"), budget_start + F.col("allowance"))
    offset_in_source = (
        F.col("offset") - F.col("source_offset") + F.col("epoch") * F.col("source_size")
    )
    block_indices = F.sequence(
        F.floor(row_start / block_tokens), F.floor((row_end - 1) / block_tokens)
    )
    span_start = F.greatest(row_start, block_index * block_tokens)
    return (
        rows.filter("size > 0 and allowance > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn("begin", budget_start + offset_in_source)
        .withColumn("turn", F.explode(F.when(row_start < row_end, block_indices)))
        .withColumns(
            {
                "start": span_start - row_start,
                "length": F.least(row_end, (block_index + 1) * block_tokens)
                - span_start,
                "opens_block": row_start <= block_index * block_tokens,
            }
        )
    )


def _rank_blocks_by_quotient(blocks: DataFrame) -> DataFrame:
    """Assign each block a `block` rank by descending Sainte-Laguë quotient."""
    quotient = F.col("votes") / (2 * F.col("turn") + 1)
    quotients = blocks.select("party", "turn", quotient.alias("quotient"))
    return number_rows(quotients, [F.desc("quotient"), "party", "turn"], "block").drop(
        "quotient"
    )


@stored_step
def _permute_blocks(winners: DataFrame, seed: int) -> DataFrame:
    """Assign each group's blocks to its positions in the mixture using a seeded permutation."""
    random_key = seeded_uniform(f"blocks {seed}", "party", "turn")
    blocks = winners.select("party", "turn", random_key.alias("draw"))
    shuffled = number_rows(blocks, ["party", "draw", "turn"], "index").drop("draw")
    positions = number_rows(winners.drop("turn"), ["party", "block"], "index")
    return shuffled.join(positions.drop("party"), "index").drop("index")
