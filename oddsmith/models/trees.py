"""Decision trees and random forests.

Classifiers are regression trees on the 0/1 label. The variance of such a label is half its Gini
impurity, so the splits are the same, and a leaf's mean is its predicted probability.

A forest's k-th tree is independent of the number of trees, and the depth limit only truncates it.
Fits that differ only in those settings therefore share trees, each grown to the greatest depth
required. Trees that differ only in minimum leaf size are *variants*, and share every split that is
valid for all of them.
"""

import math
import random
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import zip_longest
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions.hashing import seeded_uniform_from_hashes
from oddsmith.models.binning import (
    BinnedDataset,
    Bins,
    Block,
    FixedPointScales,
    bin_rows,
)
from oddsmith.models.dataset import Dataset, Fit, Learner, Model, Untrained
from oddsmith.models.encoding import Encoder
from oddsmith.models.ensembles import NODE_SCHEMA, UNLIMITED_DEPTH, TreeModel
from oddsmith.models.growth import (
    RowBatch,
    TreeSpec,
    grow_top_trees,
    grown_in_pieces,
    node_table,
)
from oddsmith.models.splitting import NODE_DTYPE, ROWS, TreeConstraints
from oddsmith.runtime import CarriedState, concurrently, small_frame, temporary_folder

# Trees are grown in batches to bound shuffle size: the target total rows per batch, and the
# (min, max) trees per batch. Trees that share a top tree (their upper levels) count as one.
PART_ROWS, PART_TREES = 10_000_000, (4, 400)
# Top trees need no row shuffle, so several batches grow theirs in the same passes over the data.
TOP_TREE_ROWS = 200_000_000
# Poisson(1) CDF: the probability that a bootstrap sample draws a row at most 0, 1, 2, ... times.
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(16)])


def derive_tree_seed(seed: int, index: int) -> int:
    """Derive a deterministic seed for one tree of an ensemble."""
    return random.Random(f"{seed}:{index}").getrandbits(62)


@dataclass(frozen=True)
class TreeLearner(Learner):
    """A learner that grows trees from binned rows."""

    watched_splits: ClassVar[tuple[str, ...]] = ()

    def __post_init__(self) -> None:
        if not 0 <= self.max_depth <= UNLIMITED_DEPTH:
            raise ValueError(f"The depth limit must be from 0 to {UNLIMITED_DEPTH}")

    @classmethod
    def grow(
        cls,
        spark: SparkSession,
        binned: BinnedDataset,
        encoder: Encoder,
        learners: Sequence["TreeLearner"],
    ) -> list[TreeModel]:
        """Fit all learners in shared passes over the binned data."""
        raise NotImplementedError

    @classmethod
    def fit_together(
        cls, dataset: Dataset, encoders: Mapping[Fit, Encoder]
    ) -> list[Model]:
        """Fit all models, binning each distinct training set only once."""
        groups = defaultdict(list)
        for spec in encoders:
            groups[spec.selection, spec.features, spec.learner.max_bins].append(spec)

        def fit_group(key: tuple) -> dict[Fit, Model]:
            group = groups[key]
            eval_splits = cls.watched_splits
            first_spec, encoder = group[0], encoders[group[0]]
            bin_dataset = partial(
                bin_rows,
                dataset,
                first_spec,
                encoder,
                first_spec.learner.max_bins,
                eval_splits,
            )
            if (
                binned := dataset.prepared(("bins", *key, eval_splits), bin_dataset)
            ) is None:
                return dict.fromkeys(group, Untrained(encoder))
            return dict(
                zip(
                    group,
                    cls.grow(
                        dataset.spark, binned, encoder, [s.learner for s in group]
                    ),
                )
            )

        fitted_groups = concurrently(dataset.spark, fit_group, groups)
        models = {
            spec: model for group in fitted_groups for spec, model in group.items()
        }
        return [models[spec] for spec in encoders]


@dataclass(frozen=True)
class Averaging(TreeLearner):
    """A learner whose model averages `trees` independent trees."""

    @property
    def family(self) -> "Averaging":
        """Grouping key for learners that can share trees."""
        return replace(self, max_depth=0)

    def sapling(self, index: int, depth: int, binned: BinnedDataset) -> TreeSpec:
        """Build the spec for the tree at `index`, with the given depth limit."""
        raise NotImplementedError

    @classmethod
    def grow(
        cls,
        spark: SparkSession,
        binned: BinnedDataset,
        encoder: Encoder,
        learners: Sequence["Averaging"],
    ) -> list[TreeModel]:
        """Fit all learners, growing each shared tree only once."""
        depths = defaultdict(list)
        for learner in learners:
            learner_depths = [learner.max_depth] * learner.trees
            family_depths = depths[learner.family]
            family_depths[:] = map(
                max, zip_longest(learner_depths, family_depths.copy(), fillvalue=0)
            )
        tree_specs = []
        offsets = {}
        variant_groups = defaultdict(list)
        for family in sorted(depths, key=lambda family: family.min_leaf):
            offsets[family] = len(tree_specs)
            for index, depth in enumerate(depths[family]):
                variant_groups[replace(family, min_leaf=0), index, depth].append(
                    len(tree_specs)
                )
                tree_specs.append(family.sapling(index, depth, binned))

        nodes_df = _grow_and_store(
            spark, binned, tree_specs, list(variant_groups.values())
        )
        tree_id = F.col("tree")
        family_nodes = {
            f: nodes_df.filter(tree_id >= n).withColumn("tree", tree_id - n)
            for f, n in offsets.items()
        }
        return [
            TreeModel(
                encoder,
                family_nodes[learner.family],
                learner.trees,
                1 / learner.trees,
                learner.max_depth,
            )
            for learner in learners
        ]


@dataclass(frozen=True)
class Tree(Averaging):
    """A single decision tree for a binary or numeric label, with up to `max_bins` bins per feature.

    A split must reduce the sum of squared errors by more than `min_gain`.
    """

    max_depth: int = UNLIMITED_DEPTH
    min_leaf: int = 1
    max_bins: int = 128
    min_gain: float = 0.0

    trees: ClassVar[int] = 1

    def sapling(self, index: int, depth: int, binned: BinnedDataset) -> TreeSpec:
        """Build the spec for a tree that uses all rows and features."""
        scaled_min_gain = (
            self.min_gain
            * binned.units.weight
            / binned.units.target
            / binned.units.target
        )
        constraints = TreeConstraints(
            depth,
            np.arange(len(binned.bins.source)),
            self.min_leaf,
            min_gain=scaled_min_gain,
        )
        return TreeSpec(
            constraints,
            partial(_labelled_rows, binned.units, binned.lowest_label, None),
        )


@dataclass(frozen=True)
class Forest(Averaging):
    """A random forest grown on bootstrap samples. Each leaf has at least `min_leaf` distinct rows.

    `features_per_split` is "sqrt" (typical for a binary label), "all", or a fraction such as "0.5".
    """

    trees: int = 100
    max_depth: int = UNLIMITED_DEPTH
    min_leaf: int = 1
    features_per_split: str = "sqrt"
    max_bins: int = 32
    seed: int = 1

    @property
    def family(self) -> "Forest":
        """Grouping key that ignores the tree count and depth limit."""
        return replace(self, trees=0, max_depth=0)

    def sapling(self, index: int, depth: int, binned: BinnedDataset) -> TreeSpec:
        """Build the spec for a tree with its own bootstrap sample and feature subsampling."""
        n_features = len(binned.bins.source)
        seed = derive_tree_seed(self.seed, index)
        preset_count = {"sqrt": math.sqrt(n_features), "all": n_features}.get(
            self.features_per_split
        )
        n_candidates = math.ceil(
            preset_count or n_features * float(self.features_per_split)
        )
        per_split = n_candidates if n_candidates < n_features else None
        constraints = TreeConstraints(
            depth, np.arange(n_features), self.min_leaf, per_split=per_split, seed=seed
        )
        return TreeSpec(
            constraints,
            partial(_labelled_rows, binned.units, binned.lowest_label, seed),
        )


def _labelled_rows(
    units: FixedPointScales,
    origin: float,
    seed: int | None,
    block: Block,
    places: np.ndarray,
) -> RowBatch:
    """Return weights and label-based targets. With a seed, rows are weighted by bootstrap count."""
    sample_counts = np.ones(len(places))
    if seed is not None:
        draws = seeded_uniform_from_hashes(seed, block["key"].take(places))
        sample_counts = np.zeros_like(sample_counts, np.int8)
        for threshold in _POISSON_CDF[_POISSON_CDF < draws.max(initial=0)]:
            sample_counts += draws > threshold
    target = np.rint((block["label"].take(places) - origin) / units.target)
    return {"weight": sample_counts / units.weight, "target": sample_counts * target}


def _grow_shared_top_trees(
    blocks: RDD,
    bins: Bins,
    tree_specs: Sequence[TreeSpec],
    variant_groups: Sequence[list[int]],
    batch_size: int,
) -> Iterator[list[tuple[np.ndarray, list[int]]]]:
    """Yield batches of top trees, each paired with the IDs of the trees that share it.

    Each variant group must be sorted by ascending minimum leaf size. Variants whose minimum leaf
    size the top tree violates are requeued to get their own.
    """
    pending = list(variant_groups)
    while pending:
        groups, pending, assignments = pending[:batch_size], pending[batch_size:], []
        top_trees = grow_top_trees(
            blocks, bins, [tree_specs[group[0]] for group in groups]
        )
        for top_tree, group in zip(top_trees, groups):
            node_sizes = top_tree["sums"][1:, ROWS]
            compatible = [
                tree_id
                for tree_id in group
                if (node_sizes >= tree_specs[tree_id].limits.min_rows).all()
            ]
            assignments.append((top_tree, compatible))
            if len(compatible) < len(group):
                pending.append(group[len(compatible) :])
        yield assignments


def _grow_and_store(
    spark: SparkSession,
    binned: BinnedDataset,
    tree_specs: Sequence[TreeSpec],
    variant_groups: Sequence[list[int]],
) -> DataFrame:
    """Grow the trees in batches. The tasks that grow the subtrees also write them to Parquet."""
    path, (min_trees, max_trees) = f"{temporary_folder(spark)}/nodes", PART_TREES
    batch_size = min(max(PART_ROWS // binned.n_train, min_trees), max_trees)
    top_batch_size = batch_size * max(
        min(TOP_TREE_ROWS // binned.n_train, max_trees) // batch_size, 1
    )
    to_node_table = partial(
        node_table, bins=binned.bins, units=binned.units, origin=binned.lowest_label
    )

    def serialize_fragment(
        tree_ids: Sequence[int], fragment: tuple
    ) -> tuple[int, bytes]:
        return tree_ids[fragment[0]], fragment[1].tobytes()

    def deserialize_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = (
                np.frombuffer(payload, NODE_DTYPE)
                for payload in batch["nodes"].to_pylist()
            )
            yield from to_node_table(
                list(zip(batch["tree"].to_pylist(), nodes))
            ).to_batches()

    def grow_and_write_batch(
        blocks: RDD, assignments: Sequence[tuple[np.ndarray, list[int]]]
    ) -> None:
        batch_specs = [
            tree_specs[i]._replace(is_variant=i != group[0])
            for _, group in assignments
            for i in group
        ]
        top_trees, tree_ids = zip(
            *((top_tree, i) for top_tree, group in assignments for i in group)
        )
        serialize = partial(serialize_fragment, tree_ids)
        schema = "tree int, nodes binary"
        with grown_in_pieces(blocks, binned.bins, batch_specs, top_trees) as (
            top_fragments,
            subtrees,
        ):
            fragments_df = small_frame(
                spark, map(serialize, top_fragments), schema
            ).coalesce(1)
            if subtrees:
                fragments_df = fragments_df.union(
                    spark.createDataFrame(subtrees.map(serialize), schema)
                )
            fragments_df.mapInArrow(deserialize_nodes, NODE_SCHEMA).write.parquet(
                path, "append"
            )

    with CarriedState(spark, binned.blocks()) as blocks:
        for assignments in _grow_shared_top_trees(
            blocks.latest, binned.bins, tree_specs, variant_groups, top_batch_size
        ):
            for start in range(0, len(assignments), batch_size):
                grow_and_write_batch(
                    blocks.latest, assignments[start : start + batch_size]
                )
    return spark.read.schema(NODE_SCHEMA).parquet(path)
