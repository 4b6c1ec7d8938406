"""Sparse logistic regression with FTRL-Proximal (McMahan et al., 2013) on sharded examples.

The optimiser keeps two accumulators per coordinate: `z`, the sum of gradients minus the proximal
term, and `n`, the sum of squared gradients, which sets the per-coordinate learning rate. In each
epoch, every shard makes a sequential pass from the same initial weights. The accumulators are
averaged before the L1 threshold is applied, so features supported by few shards get zero weight.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import tanh

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The coordinate of the intercept. It sorts first and is not regularised.
INTERCEPT_INDEX = -1
# Weights are collected and broadcast, at 12 bytes each.
MAX_WEIGHTS = 4_000_000

# A shard stores sorted `coordinates` and their `values`, intercept first. Examples use a CSR-style
# layout: example i has `features[starts[i]:starts[i + 1]]`, which index into those two arrays.
SHARD_SCHEMA = """coordinates array<int>, values array<float>,
    starts array<long>, features array<int>, labels array<byte>"""


@dataclass(frozen=True)
class SparseWeights:
    """Nonzero `weights` at sorted `coordinates`. The intercept is always included."""

    coordinates: np.ndarray
    weights: np.ndarray

    def at(self, coordinates: np.ndarray) -> np.ndarray:
        """Look up the weights at `coordinates`, returning zero for missing ones."""
        indices = np.searchsorted(self.coordinates, coordinates, "right") - 1
        return np.where(
            self.coordinates[indices] == coordinates, self.weights[indices], 0.0
        )


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with per-coordinate learning rate `alpha` / (`beta` + sqrt(n)).

    The L1 and L2 penalties apply per shard and epoch.
    """

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.4
    l2: float = 0.0
    epochs: int = 6

    def fit(self, shards: DataFrame, intercept: float) -> SparseWeights:
        """Train on materialized `SHARD_SCHEMA` rows, starting from an intercept-only model."""
        model = SparseWeights(
            np.array([INTERCEPT_INDEX], np.int32), np.array([intercept])
        )
        n_shards = shards.count()
        for epoch in range(1, self.epochs + 1) if n_shards else ():
            model = self._epoch(shards, n_shards, model, epoch)
        return model

    def learn(self, shard: dict, start: SparseWeights, epoch: int) -> pa.RecordBatch:
        """Run one pass over a shard; return `z` and sqrt(n) for existing or newly nonzero weights.

        Only the weights are carried between epochs, which keeps the state sparse. To avoid large
        initial steps for frequent features, n is initialised to the squared gradients that a
        constant prediction would have accumulated over `epoch` passes.
        """
        coordinates = shard["coordinates"]
        values = shard["values"]
        labels = shard["labels"]
        feature_counts = np.bincount(shard["features"], minlength=len(coordinates))
        root_n = values * np.sqrt(epoch * feature_counts * labels.var())
        z = -start.at(coordinates) * (self.beta + root_n) / self.alpha
        for (row_start, row_end), label in zip(
            pairwise(shard["starts"].tolist()), labels.tolist()
        ):
            active = shard["features"][row_start:row_end].astype(np.intp)
            x = values[active]
            active_z = z[active]
            old_root_n = root_n[active]
            weights = self.weights(active_z, old_root_n)
            gradient = ((1 + tanh(weights @ x / 2)) / 2 - label) * x
            root_n[active] = new_root_n = np.sqrt(
                old_root_n * old_root_n + gradient * gradient
            )
            z[active] = (
                active_z + gradient - (new_root_n - old_root_n) / self.alpha * weights
            )

        emit_mask = (np.abs(z) > self.l1) | np.isin(coordinates, start.coordinates)
        unseen_mask = ~np.isin(start.coordinates, coordinates[emit_mask])
        return pa.record_batch(
            {
                "coordinate": np.append(
                    coordinates[emit_mask], start.coordinates[unseen_mask]
                ),
                "z": np.append(
                    z[emit_mask], -start.weights[unseen_mask] * self.beta / self.alpha
                ),
                "root_n": np.append(root_n[emit_mask], np.zeros(unseen_mask.sum())),
            }
        )

    def weights(self, z: np.ndarray, root_n: np.ndarray) -> np.ndarray:
        """Compute weights from the accumulators. The first entry must be the intercept."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        thresholded[0] = -z[0]
        return thresholded / ((self.beta + root_n) / self.alpha + self.l2)

    def _epoch(
        self, shards: DataFrame, n_shards: int, start: SparseWeights, epoch: int
    ) -> SparseWeights:
        broadcast_weights = shards.sparkSession.sparkContext.broadcast(
            (start.coordinates, start.weights)
        )

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    shard = {
                        name: column.values.to_numpy() for name, column in row.items()
                    }
                    yield self.learn(
                        shard, SparseWeights(*broadcast_weights.value), epoch
                    )

        accumulators = shards.mapInArrow(
            train_partition, "coordinate int, z double, root_n double"
        )
        means = ((F.sum(name) / n_shards).alias(name) for name in ("z", "root_n"))
        has_weight = (F.abs("z") > self.l1) | (F.col("coordinate") == INTERCEPT_INDEX)
        nonzero = accumulators.groupBy("coordinate").agg(*means).filter(has_weight)
        nonzero = nonzero.limit(MAX_WEIGHTS + 1).toArrow().sort_by("coordinate")
        broadcast_weights.destroy()
        if len(nonzero) > MAX_WEIGHTS:
            raise ValueError(f"More than {MAX_WEIGHTS} weights are not zero; raise l1")
        coordinates, z, root_n = (column.to_numpy() for column in nonzero.columns)
        return SparseWeights(coordinates, self.weights(z, root_n))
