"""Data-parallel training of dense heads using federated averaging (McMahan et al., 2017).

Each epoch is one pass over the data. Every shard runs mini-batch updates from the same starting
weights, and the shards' weights and optimiser state are then averaged, weighted by row count. The
same pass evaluates the starting weights on the validation rows and can train any number of networks
at once. If there are more cores than shards, the networks are distributed across concurrent jobs.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.hashing import seeded_uniform
from oddsmith.operators.folding import add_sums, fold_partitions
from oddsmith.runtime import concurrently
from oddsmith.vision.network import Architecture, log_softmax

ADAM_DECAYS, ADAM_EPSILON = (0.9, 0.999), 1e-7
# Approximate fixed cost of a training step, expressed as an equivalent number of weight updates.
STEP_OVERHEAD = 30_000
EPOCH_SCHEMA = """
    epoch int, train_loss double, train_accuracy double, val_loss double, val_accuracy double"""

_EMPTY_METRIC_SUMS = np.zeros(3)


@dataclass(frozen=True)
class TrainingConfig:
    """A network architecture and the hyperparameters for training it with Adam."""

    architecture: Architecture
    learning_rate: float
    batch_size: int = 16
    seed: int = 1


@dataclass(frozen=True, eq=False)
class EpochResult:
    """Weights and metrics after an epoch. Training metrics are averaged over the epoch's steps."""

    number: int
    weights: np.ndarray
    train_loss: float | None
    train_accuracy: float | None
    val_loss: float | None
    val_accuracy: float | None

    def figures(self) -> tuple:
        """Return the epoch number and metrics as a row matching `EPOCH_SCHEMA`."""
        return (
            self.number,
            self.train_loss,
            self.train_accuracy,
            self.val_loss,
            self.val_accuracy,
        )


def shard_by_key(df: DataFrame, key: str, n_shards: int) -> DataFrame:
    """Partition and order rows pseudo-randomly, based only on their keys.

    The shard count is a hyperparameter: more shards increase parallelism, but each then takes
    fewer steps per epoch. Rows are streamed, so a shard can be of any size.
    """
    return df.repartition(n_shards, key).sortWithinPartitions(
        seeded_uniform("shard", key)
    )


def to_training_examples(
    df: DataFrame, features_col: str, label_col: str, is_train: Column
) -> DataFrame:
    """Select the training columns. Rows where `is_train` is false are used for validation."""
    return df.select(
        F.col(features_col).cast("array<float>"), label_col, is_train
    ).toDF("x", "y", "is_train")


def train_networks(
    examples_df: DataFrame, recipes: Sequence[TrainingConfig], epochs: int
) -> Iterator[list[EpochResult]]:
    """Train one network per config and yield the results for all networks after each epoch."""
    states = [_State.initial(config) for config in recipes]
    spark, pending_results = examples_df.sparkSession, []
    n_jobs = spark.sparkContext.defaultParallelism // max(
        examples_df.rdd.getNumPartitions(), 1
    )
    groups = _balance_config_groups(recipes, max(n_jobs, 1))

    def run_epoch(df: DataFrame, epoch: int) -> list[tuple]:
        def run_group(group: list[int]) -> list[tuple]:
            group_kwargs = {
                "recipes": [recipes[i] for i in group],
                "states": [states[i] for i in group],
            }
            shard_fn = partial(_run_shard, **group_kwargs, epoch=epoch)
            return fold_partitions(df, shard_fn, add_sums) or [
                (_EMPTY_METRIC_SUMS, _EMPTY_METRIC_SUMS)
            ] * len(group)

        sums = dict(zip(chain(*groups), chain(*concurrently(spark, run_group, groups))))
        return [sums[index] for index in range(len(recipes))]

    def add_validation_metrics(sums: list[tuple]) -> list[EpochResult]:
        return [
            EpochResult(*result, *_average_metrics(val_sums))
            for result, (_, val_sums, *_) in zip(pending_results, sums)
        ]

    for epoch_number in range(1, epochs + 1):
        sums = run_epoch(examples_df, epoch_number)
        if pending_results:
            yield add_validation_metrics(sums)
        pending_results = []
        for index, (train_sums, _, *weighted_state) in enumerate(sums):
            if n_rows := int(train_sums[0]):
                states[index] = _State(*(total / n_rows for total in weighted_state))
            pending_results.append(
                (epoch_number, states[index].weights, *_average_metrics(train_sums))
            )
    if pending_results:
        yield add_validation_metrics(
            run_epoch(examples_df.filter(~F.col("is_train")), epoch_number)
        )


def _balance_config_groups(
    recipes: Sequence[TrainingConfig], max_groups: int
) -> list[list[int]]:
    """Assign config indices to at most `max_groups` groups of similar cost, largest first."""
    costs = [config.architecture.parameter_count + STEP_OVERHEAD for config in recipes]
    groups = [[] for _ in range(min(max_groups, len(recipes)))]
    for index in sorted(range(len(recipes)), key=costs.__getitem__, reverse=True):
        min(groups, key=lambda group: sum(costs[i] for i in group)).append(index)
    return groups


class _State(NamedTuple):
    """Weights, Adam's first (`velocity`) and second (`energy`) moments, and the step count."""

    weights: np.ndarray
    velocity: np.ndarray
    energy: np.ndarray
    steps: float

    @classmethod
    def initial(cls, config: TrainingConfig) -> "_State":
        weights = config.architecture.initial_weights(config.seed)
        return cls(weights, np.zeros_like(weights), np.zeros_like(weights), 0)

    def step(self, gradient: np.ndarray, config: TrainingConfig) -> "_State":
        steps, (beta1, beta2) = self.steps + 1, ADAM_DECAYS
        first_moment = beta1 * self.velocity + (1 - beta1) * gradient
        second_moment = beta2 * self.energy + (1 - beta2) * gradient**2
        bias_correction = math.sqrt(1 - beta2**steps) / (1 - beta1**steps)
        direction = (
            bias_correction * first_moment / (np.sqrt(second_moment) + ADAM_EPSILON)
        )
        return _State(
            self.weights - config.learning_rate * direction,
            first_moment,
            second_moment,
            steps,
        )


def _compute_metric_sums(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the row count, total cross-entropy loss and number of correct predictions."""
    loss = -log_softmax(logits)[np.arange(len(labels)), labels].sum(dtype=float)
    return np.array([len(labels), loss, (logits.argmax(axis=1) == labels).sum()])


def _average_metrics(metric_sums: np.ndarray) -> tuple[float | None, float | None]:
    n, loss, n_correct = metric_sums.tolist()
    return (loss / n, n_correct / n) if n else (None, None)


def _iter_mini_batches(indices: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    return (
        indices[start : start + batch_size]
        for start in range(0, len(indices), batch_size)
    )


def _run_shard(
    batches: Iterator[pa.RecordBatch],
    recipes: Sequence[TrainingConfig],
    states: list[_State],
    epoch: int,
) -> list[tuple]:
    """Run one epoch on a single shard.

    For each config, returns the training and validation metric sums, followed by the updated state
    weighted by the number of training rows.
    """
    partition_id = TaskContext.get().partitionId()
    rngs = [
        np.random.default_rng([config.seed, epoch, partition_id]) for config in recipes
    ]
    local_states, (train_sums, val_sums) = list(states), np.zeros((2, len(recipes), 3))
    for batch in batches:
        x = batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)
        y = batch["y"].to_numpy()
        is_train = batch["is_train"].to_numpy(zero_copy_only=False)
        for i, (config, rng) in enumerate(zip(recipes, rngs)):
            network = config.architecture
            for indices in _iter_mini_batches(
                np.flatnonzero(~is_train), config.batch_size
            ):
                val_sums[i] += _compute_metric_sums(
                    network.logits(states[i].weights, x[indices]), y[indices]
                )
            for indices in _iter_mini_batches(
                rng.permutation(np.flatnonzero(is_train)), config.batch_size
            ):
                logits, gradient = network.gradient(
                    local_states[i].weights, x[indices], y[indices], rng
                )
                local_states[i] = local_states[i].step(gradient, config)
                train_sums[i] += _compute_metric_sums(logits, y[indices])
    return [
        (
            train_sums[i],
            val_sums[i],
            *(field * int(train_sums[i, 0]) for field in state),
        )
        for i, state in enumerate(local_states)
    ]
