"""L2-regularised logistic regression on unscaled features.

Gradient methods converge slowly on unscaled numeric features combined with full one-hot encodings.
Newton's method is unaffected and reaches the exact minimum in about ten passes. Each pass
aggregates the loss, gradient and Hessian for all models, so a cross-validated search takes as many
passes as a single fit.

The one-hot columns of a categorical feature are mutually exclusive, so their Hessian block is
diagonal. For the highest-cardinality feature that block is neither computed nor transferred, so
the aggregates grow linearly rather than quadratically with its cardinality.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.models.dataset import Dataset, Fit, Learner, Model, Untrained
from oddsmith.models.encoding import Encoder
from oddsmith.models.linear import (
    MAX_DENSE_FEATURES,
    DesignLayout,
    LinearModel,
    Solver,
    design_matrix,
    build_sparse_training_data,
    extract_sparse_coefficients,
)
from oddsmith.operators.folding import FAN_IN, add_sums, fold_batches
from oddsmith.runtime import cached, spread

MAX_PASSES = 100
# A fit converges when a step's predicted decrease is below this fraction of the objective.
TOLERANCE = 1e-11
# Partial aggregates are merged with a smaller fan-in if their total size would exceed this.
MAX_COLLECTED_BYTES = 8_000_000

_COMPACT_SCHEMA = "marks binary, others array<double>, y double"


@dataclass(frozen=True)
class Logistic(Learner):
    """Minimises `c` times the total logistic loss plus half the sum of squared weights.

    Setting `solver` to "l-bfgs" uses MLlib, which supports any number of sparse features but needs
    many more passes.
    """

    c: float = 1.0
    penalize_intercept: bool = False
    solver: Solver = "exact"

    @classmethod
    def fit_together(cls, data: Dataset, fits: Mapping[Fit, Encoder]) -> list[Model]:
        """Fit the models jointly, taking a Newton step for every unconverged fit in each pass."""
        if any(fit.learner.solver == "l-bfgs" for fit in fits):
            return super().fit_together(data, fits)
        design = DesignLayout(fits)
        states = [
            _OptimizerState(
                fit.learner, design.selection_of(fit), design.columns_of(encoder)
            )
            for fit, encoder in fits.items()
        ]
        with cached(spread(design.rows(data))) as train_df:
            expand = partial(design_matrix, width=design.width)
            _run_optimizers(
                train_df, expand, states, design.width, design.widest_text()
            )
        return [state.model(encoder) for state, encoder in zip(states, fits.values())]

    def fit_arrays(
        self, df: DataFrame, features: Column, label: Column
    ) -> list[float] | None:
        """Fit on an array column; return the intercept and weights, or None if a class is absent."""
        return self.fit_arrays_together([self], df, features, label)[0]

    @staticmethod
    def fit_arrays_together(
        learners: Sequence["Logistic"], df: DataFrame, features: Column, label: Column
    ) -> list[list[float] | None]:
        """Fit multiple learners as in `fit_arrays`, sharing each pass over the data."""
        arrays_df = df.select(features.alias("x"), label.cast("double").alias("y"))
        first_row = arrays_df.select(F.size("x")).first()
        if (width := 1 + (first_row[0] if first_row else 0)) > MAX_DENSE_FEATURES:
            raise ValueError(f"{width} terms are too many to solve exactly")
        states = [
            _OptimizerState(learner, 0, list(range(width))) for learner in learners
        ]
        with cached(
            arrays_df.mapInArrow(partial(map, _compact_batch), _COMPACT_SCHEMA)
        ) as train_df:
            _run_optimizers(
                train_df, partial(_batch_to_design_matrix, width=width), states, width
            )
        return [
            state.weights.tolist() if state.has_both_classes else None
            for state in states
        ]

    def fit(self, data: Dataset, fit: Fit, encoder: Encoder) -> Model:
        """Fit a single model with L-BFGS, which supports any number of features."""
        train_df = build_sparse_training_data(
            data, fit, encoder, self.penalize_intercept
        )
        n_rows, n_positive = train_df.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if n_positive in (0, n_rows):
            return Untrained(encoder)
        estimator = LogisticRegression(
            regParam=1 / (self.c * n_rows),
            fitIntercept=not self.penalize_intercept,
            standardization=False,
            maxIter=1000,
            tol=1e-12,
        )
        flipped_df = train_df.withColumn(
            "label", 0.5 + (F.col("label") - 0.5) * F.col("sign")
        )
        solution = extract_sparse_coefficients(
            estimator.fit(flipped_df), self.penalize_intercept
        )
        return LinearModel.from_solution(encoder, solution, "sigmoid")


class _OptimizerState:
    """Newton solver state for one fit. Backtracks by halving any step that raises the objective."""

    def __init__(self, learner: Logistic, selection: int, columns: list[int]) -> None:
        self.selection, self.columns = selection, columns
        self.penalty = np.full(len(self.columns), 1 / learner.c)
        self.penalty[0] *= learner.penalize_intercept
        self.weights = np.zeros(len(self.columns))
        self.step = np.zeros(len(self.columns))
        self.objective = np.inf
        self.has_both_classes = False
        self.finished = False

    def advance(
        self, n_rows: int, n_positive: int, loss: float, loss_gradient, loss_hessian
    ) -> None:
        self.has_both_classes = 0 < n_positive < n_rows
        objective = loss + self.penalty @ self.weights**2 / 2
        if not self.has_both_classes:
            self.finished = True
        elif objective > self.objective * (1 + TOLERANCE):
            self.step = self.step / 2
            self.weights = self.weights - self.step
        else:
            gradient = loss_gradient + self.penalty * self.weights
            hessian = loss_hessian + np.diag(self.penalty)
            scale = np.sqrt(np.diag(hessian))
            self.step = (
                -np.linalg.solve(hessian / np.outer(scale, scale), gradient / scale)
                / scale
            )
            self.weights, self.objective = self.weights + self.step, objective
            self.finished = -gradient @ self.step <= TOLERANCE * objective

    def model(self, encoder: Encoder) -> Model:
        if not self.has_both_classes:
            return Untrained(encoder)
        return LinearModel.from_solution(encoder, self.weights, "sigmoid")


def _run_optimizers(
    df: DataFrame,
    expand: Callable,
    states: Sequence[_OptimizerState],
    width: int,
    exclusive: range = range(0),
) -> None:
    """Run all fits to convergence. `expand` converts a batch to the `design_matrix` output format.

    Of the `width` columns, those in `exclusive` are mutually exclusive one-hot indicators.
    """
    dense_cols = np.delete(np.arange(width), exclusive)
    for passes in count():
        if not (active_states := [state for state in states if not state.finished]):
            break
        if passes == MAX_PASSES:
            raise ArithmeticError(
                f"A logistic fit has not converged in {passes} passes"
            )
        points = [
            (s.selection, np.bincount(s.columns, s.weights, width))
            for s in active_states
        ]
        summarize = partial(_sums, expand=expand, points=points, exclusive=exclusive)
        fan_in = min(
            max(
                MAX_COLLECTED_BYTES
                // (8 * len(dense_cols) * width * len(active_states)),
                4,
            ),
            FAN_IN,
        )
        if (sums := fold_batches(df, summarize, add_sums, fan_in)) is None:
            break
        for state, (*stats, gradient, dense_rows) in zip(active_states, sums):
            # An indicator equals its square, so the intercept row (row 0) gives its diagonal entry.
            hessian = np.diag(dense_rows[0])
            fit_cols = state.columns
            hessian[:, dense_cols], hessian[dense_cols] = dense_rows.T, dense_rows
            state.advance(
                *stats, gradient[fit_cols], hessian[np.ix_(fit_cols, fit_cols)]
            )


def _compact_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Store non-binary values in `others`, with a bitmap of the intercept, ones and those values."""
    x = batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)
    is_nonbinary = (x != 0) & (x != 1)
    bits = np.packbits(
        np.column_stack([np.ones(len(x), bool), x == 1, is_nonbinary]), axis=1
    )
    buffer = pa.py_buffer(bits.ravel())
    bitmaps = pa.Array.from_buffers(pa.binary(bits.shape[1]), len(x), [None, buffer])
    nonbinary_values = pa.ListArray.from_arrays(
        np.append(0, is_nonbinary.sum(axis=1).cumsum()), x[is_nonbinary]
    )
    return pa.record_batch(
        {
            "marks": bitmaps.cast(pa.binary()),
            "others": nonbinary_values,
            "y": batch["y"],
        }
    )


def _batch_to_design_matrix(
    batch: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    bits = np.frombuffer(
        b"".join(batch["marks"].to_numpy(zero_copy_only=False)), np.uint8
    )
    bitmaps = np.unpackbits(
        bits.reshape(batch.num_rows, -1), axis=1, count=2 * width - 1
    )
    matrix = bitmaps[:, :width].astype(float)
    matrix[:, 1:][bitmaps[:, width:] == 1] = batch["others"].flatten().to_numpy()
    return matrix, batch["y"].to_numpy(), np.ones((1, batch.num_rows), bool)


def _sums(
    batch: pa.RecordBatch, expand: Callable, points: list[tuple], exclusive: range
) -> list[tuple]:
    """Compute a batch's row count, positive count, loss, gradient and Hessian at each fit's weights.

    The Hessian omits the rows for the `exclusive` columns.
    """
    matrix, labels, masks = expand(batch)
    width = matrix.shape[1]
    indicators = matrix[:, exclusive.start : exclusive.stop]
    dense_cols = np.delete(np.arange(width), exclusive)
    # Column index of each row's active indicator, or 0 if none. Rows are sorted by this index.
    active_cols = (indicators @ np.array(exclusive, float)).astype(np.intp)
    order = np.argsort(active_cols, kind="stable")
    dense_features = np.ascontiguousarray(matrix.T[dense_cols])

    sums = {}
    for selection in {selection for selection, _ in points}:
        row_indices = order[masks[selection][order]]
        x = dense_features.take(row_indices, axis=1)
        y = labels[row_indices]
        col_indices = active_cols[row_indices]
        starts = np.flatnonzero(np.diff(col_indices, prepend=0))
        for index, (_, weights) in filter(
            lambda item: item[1][0] == selection, enumerate(points)
        ):
            logit = weights[dense_cols] @ x + weights[col_indices] * (col_indices > 0)
            odds = np.exp(-np.abs(logit))
            loss = np.log1p(odds).sum() + y @ (-logit).clip(0) + (1 - y) @ logit.clip(0)
            error = np.where(logit > 0, 1, odds) / (1 + odds) - y
            weighted_x = x * (odds / (1 + odds) ** 2)
            gradient = np.zeros(width)
            hessian = np.zeros((len(dense_cols), width))
            gradient[dense_cols], hessian[:, dense_cols] = x @ error, weighted_x @ x.T
            gradient[col_indices[starts]] = np.add.reduceat(error, starts)
            hessian[:, col_indices[starts]] = np.add.reduceat(
                weighted_x, starts, axis=1
            )
            sums[index] = len(y), y.sum(), loss, gradient, hessian
    return [sums[index] for index in range(len(points))]
