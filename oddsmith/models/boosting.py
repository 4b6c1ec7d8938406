"""Newton boosting that trains any number of candidate models in shared passes over the data.

A model is initialized with the optimal constant score. Each round fits a tree to -g / h with sample
weights h, where g and h are the gradient and Hessian of the loss at the current scores, and adds
that tree scaled by the learning rate `eta`.

The rows are binned once. Each block then stores the cumulative tree predictions of every candidate.
Rounds are grouped into checkpoint intervals. At the end of an interval, a single pass evaluates all
of its rounds, and a new checkpoint of the blocks replaces the previous one. Between checkpoints,
blocks are trimmed to the data needed for training, because every level of every tree reads them.
"""

import math
import random
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from operator import add, itemgetter
from typing import ClassVar, NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import SparkSession

from oddsmith.functions.hashing import seeded_uniform_from_hashes
from oddsmith.models.binning import (
    BinnedDataset,
    Bins,
    Block,
    FixedPointScales,
    take_code_rows,
)
from oddsmith.models.encoding import Encoder
from oddsmith.models.ensembles import MAX_PART_NODES, TrainValMetric, TreeModel
from oddsmith.models.growth import (
    RowBatch,
    TreeSpec,
    build_binned_routes,
    grow_trees,
    node_table,
    node_values,
)
from oddsmith.models.ranking import exact_aucs
from oddsmith.models.sieving import RoutingPlan, ends_of, build_routing_plan
from oddsmith.models.splitting import ROWS, TreeConstraints
from oddsmith.models.trees import TreeLearner, derive_tree_seed
from oddsmith.runtime import CarriedState, pickled_once

ROUNDS_PER_CHECKPOINT = 25
# Each pass recomputes the pending trees' predictions until pending trees * training rows exceeds
# this threshold. Only then is it worth re-caching the blocks.
MAX_PENDING_ROWS = 50_000
# Lower bound on the Hessian. Keeps Newton steps finite when a predicted probability is 0 or 1.
MIN_CURVATURE = 1e-6


@dataclass(frozen=True)
class Boosting(TreeLearner):
    """Base class with the hyperparameters and training loop shared by all loss functions.

    `min_child_weight` is the minimum Hessian sum in a leaf. Each tree samples `row_share` of the
    rows and `feature_share` of the features. If `patience` is set, training stops early after that
    many rounds without improvement on the `val` split, and the model is truncated to its best round.
    """

    rounds: int = 100
    eta: float = 0.1
    max_depth: int = 6
    min_child_weight: float = 1
    row_share: float = 1.0
    feature_share: float = 1.0
    patience: int | None = None
    max_bins: int = 64
    seed: int = 1

    watched_splits: ClassVar[tuple[str, ...]] = ("val",)
    link: ClassVar[str]

    @staticmethod
    def best_constant(mean: float) -> float:
        """Return the constant score that minimizes the loss for the given label mean."""
        raise NotImplementedError

    @staticmethod
    def predict(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the predictions and the Hessian of the loss for the given raw scores."""
        raise NotImplementedError

    @staticmethod
    def loss(labels: np.ndarray, scores: np.ndarray) -> float:
        """Return the total loss over the given rows."""
        raise NotImplementedError

    @staticmethod
    def error(mean_loss: float) -> float:
        """Convert a mean loss to the reported error metric."""
        return mean_loss

    @classmethod
    def grow(
        cls,
        spark: SparkSession,
        rows: BinnedDataset,
        encoder: Encoder,
        learners: Sequence["Boosting"],
    ) -> list[TreeModel]:
        """Train all learners together, each until it reaches its round limit or stops early."""
        with CarriedState(spark, rows.blocks()) as blocks:
            offset = cls.best_constant(_mean_label(blocks.latest, rows))
            runs = [
                _TrainingRun(index, learner, rows, offset)
                for index, learner in enumerate(learners)
            ]
            active = runs
            while active:
                n_rounds = min(
                    ROUNDS_PER_CHECKPOINT, *(run.rounds_left for run in active)
                )
                for _ in range(n_rounds):
                    if (
                        sum(len(run.pending) for run in active) * rows.n_train
                        > MAX_PENDING_ROWS
                    ):
                        blocks.advance(
                            _make_flush_step(active, trim=True), much_read=True
                        )
                    trees = grow_trees(
                        blocks.latest, rows.bins, [r.sapling() for r in active]
                    )
                    for run, tree in zip(active, trees):
                        run.add(*tree)
                blocks.rewind()
                _update_learning_curves(blocks, active)
                if active := [run for run in active if run.rounds_left]:
                    blocks.advance(_make_flush_step(active), checkpoint=True)
        return [run.model(encoder) for run in runs]


@dataclass(frozen=True)
class BoostedClassifier(Boosting):
    """Boosted trees with logistic loss, initialized to the log-odds. Row weights are p(1 - p).

    If `trace_auc` is set, the model also records the exact AUC after every round.
    """

    trace_auc: bool = False

    link: ClassVar[str] = "sigmoid"

    @staticmethod
    def best_constant(mean: float) -> float:
        """Return the log-odds, clipped to stay finite if a class is absent."""
        return math.log(max(mean, MIN_CURVATURE) / max(1 - mean, MIN_CURVATURE))

    @staticmethod
    def predict(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted probabilities and the clipped Hessian p(1 - p)."""
        with np.errstate(over="ignore"):
            probabilities = 1 / (1 + np.exp(-scores))
        return probabilities, np.maximum(
            probabilities * (1 - probabilities), MIN_CURVATURE
        )

    @staticmethod
    def loss(labels: np.ndarray, scores: np.ndarray) -> float:
        """Return the total logistic loss."""
        return float((np.logaddexp(0, scores) - scores * labels).sum())


@dataclass(frozen=True)
class BoostedRegressor(Boosting):
    """Boosted trees with squared loss, initialized to the label mean. Row weights are 1."""

    link: ClassVar[str] = "identity"
    trace_auc: ClassVar[bool] = False

    @staticmethod
    def best_constant(mean: float) -> float:
        """Return the label mean."""
        return mean

    @staticmethod
    def predict(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the raw scores and a constant Hessian of 1."""
        return scores, np.ones(len(scores))

    @staticmethod
    def loss(labels: np.ndarray, scores: np.ndarray) -> float:
        """Return the sum of squared errors."""
        return float(np.square(labels - scores).sum())

    @staticmethod
    def error(mean_loss: float) -> float:
        """Return the root mean squared error."""
        return math.sqrt(mean_loss)


class _NewtonStep(NamedTuple):
    """Parameters for computing one tree's row weights and targets from earlier trees' predictions."""

    predict: Callable
    offset: float
    eta: float
    row_share: float
    seed: int
    units: FixedPointScales


@dataclass
class _TrainingRun:
    """Training state of one learner.

    Recent trees are also stored as (routing plan, node values) pairs. They stay in `pending` until
    their predictions are added to the blocks, and in `unmeasured` until their errors are added to
    the learning curves.
    """

    index: int
    learner: Boosting
    rows: BinnedDataset
    offset: float
    trees: list[np.ndarray] = field(default_factory=list)
    root_sums: np.ndarray | None = None
    pending: list[tuple] = field(default_factory=list)
    unmeasured: list[tuple] = field(default_factory=list)
    curve: list[TrainValMetric] = field(default_factory=list)
    auc_curve: list[TrainValMetric] = field(default_factory=list)

    @property
    def stops_early(self) -> bool:
        return bool(self.learner.patience and self.rows.n_watched)

    @property
    def best_round(self) -> int:
        if not (self.stops_early and self.curve):
            return len(self.curve)
        return int(np.argmin([errors.val for errors in self.curve])) + 1

    @property
    def rounds_left(self) -> int:
        """The number of rounds remaining if the validation error does not improve."""
        stop_round = (
            self.best_round + self.learner.patience if self.stops_early else math.inf
        )
        return min(self.learner.rounds, stop_round) - len(self.curve)

    def drawn_features(self, tree_index: int) -> list[int]:
        n_features = len(self.rows.bins.source)
        seed = derive_tree_seed(self.learner.seed, tree_index)
        sample_size = max(
            1, math.floor(round(n_features * self.learner.feature_share, 9))
        )
        return sorted(random.Random(seed).sample(range(n_features), sample_size))

    def sapling(self) -> TreeSpec:
        max_nodes = 2 * min(1 << self.learner.max_depth, self.rows.n_train)
        if sum(map(len, self.trees)) + max_nodes > MAX_PART_NODES:
            raise ValueError(
                f"Boosting could grow over {MAX_PART_NODES} nodes; lower its depth"
            )
        current_step, next_step = (
            self._newton_step(len(self.trees) + i) for i in (0, 1)
        )
        features = np.array(self.drawn_features(len(self.trees)))
        min_weight = self.learner.min_child_weight / self.rows.units.weight
        constraints = TreeConstraints(
            self.learner.max_depth, features, min_weight=min_weight
        )
        prepare_rows = partial(
            pickled_once(_prepare_block_rows), current_step, self.index, self.pending
        )
        prepare_next_rows = partial(
            pickled_once(_prepare_branch_rows), next_step, self.rows.bins
        )
        return TreeSpec(constraints, prepare_rows, prepare_next_rows, self.root_sums)

    def _newton_step(self, tree_index: int) -> _NewtonStep:
        learner, units = self.learner, self.rows.units
        predict = pickled_once(learner.predict)
        seed = derive_tree_seed(learner.seed, tree_index)
        return _NewtonStep(
            predict, self.offset, learner.eta, learner.row_share, seed, units
        )

    def add(self, nodes: np.ndarray, root_sums: np.ndarray | None) -> None:
        self.trees.append(nodes)
        tree = _prepare_tree_for_scoring(nodes, self.rows.bins, self.rows.units)
        self.root_sums, self.pending = root_sums, [*self.pending, tree]
        self.unmeasured.append(tree)

    def record(
        self, losses: list[list[float]], aucs: dict[tuple, float | None]
    ) -> None:
        sizes = (self.rows.n_train, self.rows.n_watched)
        error = self.learner.error
        for round_index, totals in enumerate(losses):
            errors = (
                error(total / n) if n else None for total, n in zip(totals, sizes)
            )
            self.curve.append(TrainValMetric(*errors))
            if self.learner.trace_auc:
                round_aucs = (
                    aucs.get((self.index, round_index, split))
                    for split in TrainValMetric._fields
                )
                self.auc_curve.append(TrainValMetric(*round_aucs))
        self.pending, self.unmeasured = [], []

    def model(self, encoder: Encoder) -> TreeModel:
        learner, n_trees = self.learner, self.best_round
        return TreeModel(
            encoder,
            node_table(
                list(enumerate(self.trees[:n_trees])), self.rows.bins, self.rows.units
            ),
            n_trees=n_trees,
            weight=float(learner.eta),
            offset=self.offset,
            link=learner.link,
            drawn=(
                list(map(self.drawn_features, range(n_trees)))
                if learner.feature_share < 1
                else ()
            ),
            curve=self.curve,
            auc_curve=self.auc_curve,
        )


def _mean_label(blocks: RDD, rows: BinnedDataset) -> float:
    min_label = rows.lowest_label
    scale = rows.units.target

    def sum_quantized_labels(block: Block) -> int:
        return int(
            np.rint((block["label"][: block["n_train"]] - min_label) / scale).sum()
        )

    return min_label + blocks.map(sum_quantized_labels).sum() / rows.n_train * scale


def _get_tree_sums(block: Block, index: int) -> np.ndarray:
    return block["sums"][index] if block.get("sums") else np.zeros(len(block["label"]))


def _prepare_tree_for_scoring(
    nodes: np.ndarray, bins: Bins, units: FixedPointScales
) -> tuple[RoutingPlan, np.ndarray]:
    routing_plan = build_routing_plan(
        build_binned_routes(nodes, bins), nodes["bin"] < 0, nodes["sums"][:, ROWS]
    )
    return routing_plan, node_values(nodes, units)


def _add_tree_predictions(
    sums: np.ndarray, trees: Iterable[tuple], codes: np.ndarray
) -> np.ndarray:
    for routing_plan, values in trees:
        sums = sums + values.take(ends_of(routing_plan, codes))
    return sums


def _prepare_block_rows(
    step: _NewtonStep,
    index: int,
    pending: Sequence[tuple],
    block: Block,
    places: np.ndarray,
) -> RowBatch:
    """Build a training batch for the row indices in `places`, applying the run's pending trees."""
    rows = {
        name: block[name].take(places) for name in ("label", "key") if name in block
    }
    sums = _get_tree_sums(block, index).take(places)
    if pending:
        sums = _add_tree_predictions(
            sums, pending, take_code_rows(block["codes"], places)
        )
    return _with_weights_and_targets(step, rows, sums)


def _prepare_branch_rows(
    step: _NewtonStep, bins: Bins, rows: RowBatch, nodes: np.ndarray
) -> RowBatch:
    """Build a training batch from the rows and nodes of one branch of the previous tree."""
    branch = _prepare_tree_for_scoring(nodes, bins, step.units)
    return _with_weights_and_targets(
        step, rows, _add_tree_predictions(rows["sums"], [branch], rows["codes"])
    )


def _with_weights_and_targets(
    step: _NewtonStep, rows: RowBatch, sums: np.ndarray
) -> RowBatch:
    predictions, hessian = step.predict(step.offset + step.eta * sums)
    weight = np.maximum(np.rint(hessian / step.units.weight), 1)
    if step.row_share < 1:
        weight *= seeded_uniform_from_hashes(step.seed, rows["key"]) < step.row_share
    target = np.rint((rows["label"] - predictions) / step.units.target)
    return rows | {"sums": sums, "weight": weight, "target": target}


def _make_flush_step(
    runs: Sequence[_TrainingRun], trim: bool = False
) -> Callable[[Block], Block]:
    """Drain the runs' pending trees into a step that applies them and drops other runs' sums."""
    trees_by_run = {run.index: run.pending for run in runs}
    for run in runs:
        run.pending = []
    with_keys = any(run.learner.row_share < 1 for run in runs)

    def flush_pending(block: Block) -> Block:
        block = _trim_to_training_rows(block, with_keys) if trim else block
        sums = {
            i: _add_tree_predictions(
                _get_tree_sums(block, i), trees_by_run[i], block["codes"]
            )
            for i in trees_by_run
        }
        return block | {"sums": sums}

    return flush_pending


def _trim_to_training_rows(block: Block, with_keys: bool) -> Block:
    """Keep only training rows, cast binary labels to uint8, and drop keys unless sampling needs them."""
    n_train = block["n_train"]
    names = ("codes", "label", "key") if with_keys else ("codes", "label")
    rows = {name: np.asfortranarray(block[name][:n_train]) for name in names}
    if ((rows["label"] == 0) | (rows["label"] == 1)).all():
        rows["label"] = rows["label"].astype(np.uint8)
    sums = {
        index: run_sums[:n_train] for index, run_sums in block.get("sums", {}).items()
    }
    return rows | {"n_train": n_train, "sums": sums}


def _replay_scores(start: RDD, runs: Sequence[_TrainingRun]) -> RDD:
    """Return each partition's labels and scores, keyed and ordered by (run, round in interval, split)."""
    run_specs = [
        (run.index, run.offset, run.learner.eta, run.unmeasured) for run in runs
    ]

    def score_partition(partition: Iterable[Block]) -> Iterator[tuple]:
        if not (blocks := list(partition)):
            return
        labels = _concat_by_split(blocks, [block["label"] for block in blocks])
        for index, offset, eta, trees in run_specs:
            sums = [_get_tree_sums(block, index) for block in blocks]
            for round_index, tree in enumerate(trees):
                sums = [
                    _add_tree_predictions(block_sums, [tree], b["codes"])
                    for block_sums, b in zip(sums, blocks)
                ]
                for split, split_labels, split_sums in zip(
                    TrainValMetric._fields, labels, _concat_by_split(blocks, sums)
                ):
                    yield (index, round_index, split), (
                        split_labels,
                        offset + eta * split_sums,
                    )

    return start.mapPartitions(score_partition)


def _concat_by_split(
    blocks: Sequence[Block], values: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Concatenate per-block arrays into one training array and one validation array."""
    split_pairs = [
        (array[: b["n_train"]], array[b["n_train"] :])
        for array, b in zip(values, blocks)
    ]
    return list(map(np.concatenate, zip(*split_pairs)))


def _make_loss_step(runs: Sequence[_TrainingRun]) -> Callable[[Block], Block]:
    """Build a step that applies the interval's trees and records `losses` by run, round and split."""
    run_specs = [
        (run.index, run.offset, run.learner.eta, run.unmeasured) for run in runs
    ]
    loss = runs[0].learner.loss

    def compute_losses(block: Block) -> Block:
        sums = {}
        losses = []
        labels = np.split(block["label"], [block["n_train"]])
        for index, offset, eta, trees in run_specs:
            sums[index] = _get_tree_sums(block, index)
            for tree in trees:
                sums[index] = _add_tree_predictions(sums[index], [tree], block["codes"])
                scores = np.split(offset + eta * sums[index], [block["n_train"]])
                losses += map(loss, labels, scores)
        return block | {"sums": sums, "losses": np.array(losses)}

    return compute_losses


def _update_learning_curves(blocks: CarriedState, runs: Sequence[_TrainingRun]) -> None:
    """Append the latest rounds to the learning curves, updating the blocks' sums in the same pass."""
    start = blocks.latest
    predict = runs[0].learner.predict
    blocks.advance(_make_loss_step(runs))
    losses = blocks.latest.map(itemgetter("losses")).treeReduce(add)
    losses = losses.reshape(len(runs), -1, len(TrainValMetric._fields))
    aucs = {}
    if auc_runs := [run for run in runs if run.learner.trace_auc]:
        scored_rdd = _replay_scores(start, auc_runs).mapValues(
            lambda rows: (rows[0], predict(rows[1])[0])
        )
        aucs = exact_aucs(scored_rdd)
    for run, run_losses in zip(runs, losses.tolist()):
        run.record(run_losses, aucs)
