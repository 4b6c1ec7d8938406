"""Exact deduplication against a minimal perfect hash index of previously seen documents.

Texts are duplicates if they are byte-identical after removing all whitespace. The canonical row is
the one with the most code points, with ties broken by smallest id (nulls last).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.llm.corpus import (
    WHITESPACE_PATTERN,
    filter_marked_rows,
    locator,
    text_or_empty,
)
from oddsmith.llm.perfect_hash import PerfectHash
from oddsmith.operators.joins import join_lookup, bloom_semi_join
from oddsmith.runtime import materialize, shuffle_partitions, stored_step
from oddsmith.sources import files

DIGESTS_PER_SHARD = 2048

_LOCATOR_TYPE = "struct<lacks_id: boolean, doc_id: bigint, checksum: bigint>"
_SLOT_FIELDS = f"digest: binary, winner: {_LOCATOR_TYPE}"


def sha256(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text column."""
    return F.unhex(F.sha2(content, 256))


@dataclass(frozen=True)
class HistoryIndex:
    """Index of the distinct texts in `history`, with one `shards` row per few thousand digests.

    Each row holds a minimal perfect hash function whose slots store a full digest and the locator
    of the canonical row in `history`. The index is never collected or broadcast.
    """

    history: DataFrame
    shards: DataFrame
    n_shards: int
    digest: Callable[[Column], Column] = sha256

    def save(self, path: str) -> None:
        """Write the index to a new directory. The history data is not copied."""
        self.shards.write.parquet(f"{path}/shards")
        files.write_json_file(
            self.shards.sparkSession, f"{path}/index.json", [self.n_shards]
        )

    @classmethod
    def load(cls, path: str, history: DataFrame) -> "HistoryIndex":
        """Load a saved SHA-256 index of `history`."""
        spark = history.sparkSession
        (n_shards,) = files.read_json_file(spark, f"{path}/index.json")
        return cls(history, spark.read.parquet(f"{path}/shards"), n_shards)


def build_history_index(
    history: DataFrame, digest: Callable[[Column], Column] = sha256
) -> HistoryIndex:
    """Index the distinct texts of the documents seen so far."""
    return _index(history, _compute_digests(history, digest), digest)


def mark_exact_duplicates(
    docs: DataFrame, index: HistoryIndex | None = None
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `locator` for every row.

    Each distinct digest is looked up in the index. A row is a duplicate of the indexed row only if
    both the full digests and the text bytes match. History always takes precedence, even over a
    row with the same id. The remaining rows are deduplicated against each other, also by bytes.
    With no index, or an index built from this same DataFrame, `docs` serves as its own history.

    `group_size` counts the rows of `docs` with that text. Null, empty and blank texts are all
    equal. If the canonical row occurs more than once, one copy is kept. A Bloom filter limits the
    shuffle to texts that may need a byte comparison, and large duplicate groups are verified across
    many tasks. Long texts are compared in full, other columns are ignored, and empty input gives
    empty output.
    """
    rows = _compute_digests(docs, index.digest if index else sha256)
    index = index or _index(docs, rows, sha256)
    resolved = _resolve_duplicates(
        docs,
        _find_duplicate_candidates(rows, index, is_own=index.history is docs),
        index,
    )
    rows = rows.join(resolved, "locator", "left")
    rows = materialize(rows.withColumn("winner", F.coalesce("winner", "locator")))
    is_canonical = (F.col("locator") == F.col("winner")) & ~F.col(
        "is_repeat"
    ).eqNullSafe(True)
    groups = rows.groupBy("winner").agg(
        F.count("*").alias("group_size"),
        F.min(F.when(is_canonical, F.col("row"))).alias("kept_row"),
    )
    return join_lookup(rows, groups, ["winner"]).select(
        "locator.doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        F.col("row").eqNullSafe(F.col("kept_row")).alias("kept"),
        "digest",
        "locator",
    )


def drop_exact_duplicates(
    docs: DataFrame, index: HistoryIndex | None = None
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` marks as kept, with all their columns."""
    return filter_marked_rows(docs, lambda rows: mark_exact_duplicates(rows, index))


def _text_without_whitespace() -> Column:
    return F.regexp_replace(text_or_empty(), WHITESPACE_PATTERN, "")


def _canonical_locator() -> Column:
    return F.min_by("locator", F.struct(-F.col("chars"), "locator"))


def _digest_shard_id(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(n_shards)).alias("shard")


@stored_step
def _compute_digests(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    return docs.select(
        F.monotonically_increasing_id().alias("row"),
        locator().alias("locator"),
        F.length(text_or_empty()).alias("chars"),
        digest(_text_without_whitespace()).alias("digest"),
    )


def _index(history: DataFrame, rows: DataFrame, digest: Callable) -> HistoryIndex:
    n_shards = max(
        rows.count() // DIGESTS_PER_SHARD, shuffle_partitions(rows.sparkSession)
    )
    canonical_rows = rows.groupBy("digest").agg(_canonical_locator().alias("winner"))
    by_shard = canonical_rows.select(
        _digest_shard_id(n_shards), "digest", "winner"
    ).groupBy("shard")
    schema = f"shard long, levels array<long>, bits binary, slots array<struct<{_SLOT_FIELDS}>>"
    shards = materialize(by_shard.applyInArrow(_build_shard, schema))
    return HistoryIndex(history, shards, n_shards, digest)


def _build_shard(winners: pa.Table) -> pa.Table:
    digests = winners["digest"].to_pylist()
    perfect_hash = PerfectHash.of(digests)
    slots = winners.select(["digest", "winner"]).take(
        np.argsort(perfect_hash.slots(digests))
    )
    slots = _cast_to_nullable(slots).to_struct_array().combine_chunks()
    return pa.table(
        {
            "shard": winners["shard"][:1],
            "levels": [perfect_hash.levels],
            "bits": [perfect_hash.bits],
            "slots": pa.ListArray.from_arrays([0, len(slots)], slots),
        }
    )


def _probe_shard(asked: pa.Table, shard: pa.Table) -> pa.Table:
    """Return the shard's slots that match a digest in `asked`."""
    slots = pa.Table.from_struct_array(shard["slots"].combine_chunks().flatten())
    if not len(shard):
        return slots
    perfect_hash = PerfectHash(shard["levels"][0].as_py(), shard["bits"][0].as_py())
    candidates = slots.take(perfect_hash.slots(asked["digest"].to_pylist()).clip(min=0))
    return candidates.filter(pc.equal(candidates["digest"], asked["digest"]))


def _cast_to_nullable(slots: pa.Table) -> pa.Table:
    locator_type = pa.struct(
        {"lacks_id": pa.bool_(), "doc_id": pa.int64(), "checksum": pa.int64()}
    )
    return slots.cast(pa.schema({"digest": pa.binary(), "winner": locator_type}))


@stored_step
def _find_duplicate_candidates(
    rows: DataFrame, index: HistoryIndex, is_own: bool
) -> DataFrame:
    """Return locators that share a digest with another row, with their `indexed` match, if any."""
    has_multiple_locators = (F.min("locator") != F.max("locator")).alias("has_rivals")
    digests = materialize(rows.groupBy("digest").agg(has_multiple_locators))
    probes = digests.select(_digest_shard_id(index.n_shards), "digest").groupBy("shard")
    matches = probes.cogroup(index.shards.groupBy("shard")).applyInArrow(
        _probe_shard, _SLOT_FIELDS
    )
    digest_lookup = digests.join(
        matches.withColumnRenamed("winner", "indexed"), "digest", "left"
    )
    if is_own:
        is_candidate = F.col("locator") != F.col("indexed")
    else:
        is_candidate = F.isnotnull("indexed") | F.col("has_rivals")
    candidates = join_lookup(rows, digest_lookup, ["digest"]).filter(is_candidate)
    return candidates.select("locator", "chars", "indexed").distinct()


@stored_step
def _fetch_contents(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the whitespace-free text for each locator in the single-column DataFrame `wanted`."""
    # The locators grow with the corpus, so they are never broadcast. A shuffle hash join avoids
    # sorting the texts.
    locators = materialize(wanted.toDF("locator").distinct())
    texts = bloom_semi_join(docs, locators.select("locator.doc_id"), "doc_id")
    texts = texts.select(locator().alias("locator"), "text")
    texts = texts.join(locators.hint("shuffle_hash"), "locator", "left_semi")
    return texts.dropDuplicates(["locator"]).select(
        "locator", _text_without_whitespace().alias("content")
    )


@stored_step
def _resolve_duplicates(
    docs: DataFrame, claims: DataFrame, index: HistoryIndex
) -> DataFrame:
    """Map each candidate `locator` to its canonical row (`winner`) by byte comparison.

    `is_repeat` flags duplicates of a row in the history.
    """
    candidate_locators = claims.select("locator")
    indexed_locators = claims.select("indexed")
    if index.history is docs:
        new_texts = history_texts = _fetch_contents(
            docs, candidate_locators.union(indexed_locators)
        )
    else:
        new_texts = _fetch_contents(docs, candidate_locators)
        history_texts = _fetch_contents(index.history, indexed_locators)
    paired = claims.join(new_texts, "locator").join(
        history_texts.toDF("indexed", "original"), "indexed", "left"
    )
    content_differs = ~F.col("content").eqNullSafe(F.col("original"))
    compared = materialize(
        paired.select(
            "locator",
            "chars",
            "indexed",
            F.when(content_differs, F.col("content")).alias("new"),
        )
    )
    duplicates = compared.filter("new is null").select(
        "locator", F.col("indexed").alias("winner")
    )
    unmatched = compared.filter("new is not null")
    grouped = join_lookup(
        unmatched,
        unmatched.groupBy("new").agg(_canonical_locator().alias("winner")),
        ["new"],
    )
    return duplicates.withColumn("is_repeat", F.lit(True)).unionByName(
        grouped.select("locator", "winner", F.lit(False).alias("is_repeat"))
    )
