"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

Each document is a set of `width`-word shingles with ASCII letters lowercased; a shorter document
has a single shingle. Two documents share an edge if their Jaccard similarity is at least
`threshold`. Documents without words have no edges. Identical texts are deduplicated before the
join, and candidate pairs from `segment_index` are verified on the actual shingles, so hash
collisions cannot cause false positives.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.llm.components import connected_components
from oddsmith.llm.corpus import filter_marked_rows, locator, text_or_empty
from oddsmith.llm.segment_index import (
    find_likely_pairs,
    parity_bitmaps,
    remaining_pairs,
    segment_index,
)
from oddsmith.llm.shingles import find_shared_shingles, shingle_set
from oddsmith.operators.joins import join_lookup, bloom_semi_join
from oddsmith.runtime import materialize, small_frame, stored_step

WIDTH, THRESHOLD = 5, 0.75


@dataclass(frozen=True)
class SimilarityGraph:
    """All edges between distinct texts, and the mapping from documents to those texts.

    `pairs` holds the representative locators `first` and `second` and their `jaccard` similarity.
    `members` maps the `locator` of every input row to the `representative` of its text.
    """

    pairs: DataFrame
    members: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = WIDTH
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `locator` and the group's `first` per row.

    `component_id` is the smallest id in the row's connected component, and is null only if all ids
    in it are null. Duplicate rows are all returned. Pairs already known to be connected are
    skipped, so most members of a near-duplicate cluster need only one comparison, and no edge that
    would merge two groups is missed. Texts of any length are compared in full, other columns are
    ignored, and empty input gives empty output.
    """
    join = _Join.prepare(docs, threshold, width)
    components = connected_components(
        join.verified(find_likely_pairs(join.index)).drop("jaccard")
    )
    cross_component_edges = join.links_between(components)
    if cross_component_edges.count():
        components = connected_components(
            components.union(cross_component_edges.drop("jaccard"))
        )

    nodes = join.texts.select("node", "digest", "first").join(
        join.sets.drop("shared"), "node"
    )
    nodes = nodes.join(components, "node", "left")
    nodes = materialize(nodes.withColumn("component", F.coalesce("component", "node")))
    representatives = nodes.groupBy("component").agg(F.min("first").alias("first"))
    rows = join_lookup(
        _compute_digests(docs),
        join_lookup(nodes.drop("first"), representatives, ["component"]),
        ["digest"],
    )
    representative = F.when(F.col("size") > 0, F.col("first")).otherwise(
        F.col("locator")
    )
    return rows.select(
        "locator.doc_id",
        F.col("size").alias("n_shingles"),
        representative["doc_id"].alias("component_id"),
        "locator",
        representative.alias("first"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = WIDTH
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`."""

    def mark_representatives(rows: DataFrame) -> DataFrame:
        groups = find_near_duplicate_groups(rows, threshold, width)
        return groups.withColumn("kept", F.col("locator") == F.col("first"))

    return filter_marked_rows(docs, mark_representatives)


def build_similarity_graph(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = WIDTH
) -> SimilarityGraph:
    """Find all edges between distinct texts. Exact duplicates are not expanded into pairs.

    A cluster of n near duplicates can have n^2 / 2 edges; `find_near_duplicate_groups` avoids
    enumerating them.
    """
    join = _Join.prepare(docs, threshold, width)
    empty_components = small_frame(docs.sparkSession, [], "node long, component long")
    edges = join.links_between(empty_components)
    locators = join.texts.select("node", "first")
    edges = edges.join(locators.toDF("node", "a"), "node").join(
        locators.toDF("other", "b"), "other"
    )
    members = _compute_digests(docs).join(
        join.texts.select("digest", "first"), "digest"
    )
    return SimilarityGraph(
        edges.selectExpr("least(a, b) as first", "greatest(a, b) as second", "jaccard"),
        members.select("locator", F.col("first").alias("representative")),
    )


@dataclass(frozen=True)
class _Join:
    """Self-join state: distinct texts as numbered nodes, shingle sets, and the candidate index."""

    threshold: Fraction
    width: int
    texts: DataFrame
    sets: DataFrame
    index: DataFrame
    parities: DataFrame
    indexed_texts: DataFrame

    @classmethod
    def prepare(cls, docs: DataFrame, threshold: float, width: int) -> "_Join":
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, the width at least 1"
            )
        exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
        texts = _deduplicate_texts(docs)
        sets = _build_shingle_sets(texts, exact_threshold, width)
        candidates = sets.filter("shared is not null")
        index = segment_index(candidates, exact_threshold)
        parities = parity_bitmaps(candidates)
        return cls(
            exact_threshold,
            width,
            texts,
            sets,
            index,
            parities,
            _filter_texts_by_node(candidates, texts),
        )

    def links_between(self, components: DataFrame) -> DataFrame:
        """Return all edges between nodes in different components."""
        return self.verified(
            remaining_pairs(self.index, self.parities, components, self.threshold)
        )

    @stored_step
    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the (`node`, `other`) pairs that meet the threshold, with their `jaccard`."""
        width, (p, q) = self.width, self.threshold.as_integer_ratio()

        def compute_overlap(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
            # The join emits a text's pairs consecutively, so a small LRU cache is enough.
            get_shingles = lru_cache(4)(partial(shingle_set, width=width))
            sets = (
                (get_shingles(a.as_py()), get_shingles(b.as_py()))
                for a, b in zip(texts, other_texts)
            )
            sizes = [[len(a & b), len(a) + len(b)] for a, b in sets]
            return pa.array(sizes, pa.list_(pa.int64()))

        text_pairs = pairs.join(self.indexed_texts, "node")
        text_pairs = text_pairs.join(
            self.indexed_texts.toDF("other", "other_text"), "other"
        )
        sizes = F.arrow_udf(compute_overlap, "array<long>")("text", "other_text")
        overlaps = materialize(
            text_pairs.select(
                "node",
                "other",
                sizes[0].alias("both"),
                (sizes[1] - sizes[0]).alias("any"),
            )
        )
        edges = overlaps.filter(q * F.col("both") >= p * F.col("any"))
        return edges.select(
            "node", "other", (F.col("both") / F.col("any")).alias("jaccard")
        )


def _compute_digests(docs: DataFrame) -> DataFrame:
    text = text_or_empty().cast("binary")
    digest = F.unhex(F.sha2(text, 256))
    return docs.select(
        locator().alias("locator"), digest.alias("digest"), text.alias("text")
    )


@stored_step
def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    aggregations = [F.min("locator").alias("first"), F.first("text").alias("text")]
    node_columns = {
        "node": F.monotonically_increasing_id(),
        "n_bytes": F.octet_length("text"),
    }
    return (
        _compute_digests(docs)
        .groupBy("digest")
        .agg(*aggregations)
        .withColumns(node_columns)
    )


@stored_step
def _build_shingle_sets(texts: DataFrame, threshold: Fraction, width: int) -> DataFrame:
    """Return each node's `size` and `shared` tokens (null if too few to reach the threshold)."""
    p, q = threshold.as_integer_ratio()
    can_match = q * F.size("shared").cast("long") >= p * F.greatest("size", F.lit(1))
    return find_shared_shingles(texts, width).withColumn(
        "shared", F.when(can_match, F.col("shared"))
    )


@stored_step
def _filter_texts_by_node(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    prefiltered = bloom_semi_join(texts.select("node", "text"), nodes, "node")
    return prefiltered.join(nodes.hint("shuffle_hash"), "node", "left_semi")
