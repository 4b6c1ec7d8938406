"""Linear models and the design matrix shared across their fits."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Interaction, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions.decisions import LINKS
from oddsmith.functions.hashing import seeded_uniform
from oddsmith.functions.values import (
    prevent_filter_pushdown,
    nested_literal,
    zero_if_null,
)
from oddsmith.models.dataset import SCORE, Dataset, Fit
from oddsmith.models.encoding import FEATURES_COLUMN, Encoder
from oddsmith.operators.folding import as_matrix
from oddsmith.runtime import small_frame

# The exact solvers transfer square matrices, which take 128 MB at this width.
MAX_DENSE_FEATURES = 4096

Solver = Literal["exact", "l-bfgs"]


@dataclass(frozen=True)
class LinearModel:
    """An intercept, one weight per encoded feature, and a link function from `LINKS`."""

    encoder: Encoder
    intercept: float
    weights: Mapping[str, float]
    link: str = "identity"

    @classmethod
    def from_solution(
        cls, encoder: Encoder, solution: Sequence[float], link: str
    ) -> "LinearModel":
        """Build a model from a coefficient vector whose first element is the intercept."""
        intercept, *weights = map(float, solution)
        return cls(
            encoder, intercept, dict(zip(encoder.names, weights, strict=True)), link
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the model's predictions as the `SCORE` column."""
        return score_linear_models(df, [self], F.lit(0))


def score_linear_models(
    df: DataFrame, models: Sequence[LinearModel], model_index: Column
) -> DataFrame:
    """Add `SCORE` using the model at each row's `model_index`, or null if no model matches.

    Weights come from a single lookup table, so the query plan does not grow with the model count.
    """
    encoder = Encoder.union([model.encoder for model in models])
    weight_table = [
        [m.intercept, *(m.weights.get(name, 0.0) for name in encoder.names)]
        for m in models
    ]
    indexed_df, entries = encoder.entries(df)
    weights = F.col("_weights")
    raw_score = sum(
        (zero_if_null(F.get(weights, index + 1) * x) for index, x in entries),
        F.get(weights, 0),
    )

    link = F.get(
        nested_literal([model.link for model in models], "array<string>"), model_index
    )
    score_exprs = (
        F.when(link == name, LINKS[name](F.col(SCORE)))
        for name in {m.link for m in models}
    )
    return (
        indexed_df.withColumn(
            "_weights",
            F.get(nested_literal(weight_table, "array<array<double>>"), model_index),
        )
        .withColumn(SCORE, prevent_filter_pushdown(raw_score))
        .select(*df.columns, F.coalesce(*score_exprs).alias(SCORE))
    )


def coefficient_table(spark: SparkSession, model: object) -> DataFrame:
    """Return the intercept and feature weights, or an empty DataFrame for an untrained model."""
    is_linear = isinstance(model, LinearModel)
    terms = (
        [("intercept", model.intercept), *model.weights.items()] if is_linear else []
    )
    return small_frame(spark, terms, "term string, weight double")


class DesignLayout:
    """Combined design matrix layout that lets multiple fits share one pass over the data.

    Column 0 is the constant 1. Each fit uses a subset of the matrix's columns and rows.
    """

    def __init__(self, fits: Mapping[Fit, Encoder]) -> None:
        self.layout = Encoder.union(list(fits.values()))
        self.width = len(self.layout.names) + 1
        self._selections = {fit.selection: fit for fit in fits}
        if self.width > MAX_DENSE_FEATURES:
            raise ValueError(
                f'{self.width} terms are too many to solve exactly; use "l-bfgs"'
            )

    def columns_of(self, encoder: Encoder) -> list[int]:
        """Return the matrix column indices for one fit, intercept first."""
        return [0, *(self.layout.positions[name] + 1 for name in encoder.names)]

    def widest_text(self) -> range:
        """Return the one-hot column indices of the highest-cardinality categorical feature."""
        categories = self.layout.categories.items()
        blocks = [
            (len(values), f"{column}={values[0]}")
            for column, values in categories
            if values
        ]
        cardinality, first_name = max(blocks, default=(0, None))
        start = self.layout.positions.get(first_name, 0) + 1
        return range(start, start + cardinality)

    def selection_of(self, fit: Fit) -> int:
        """Return the index of the mask that selects the fit's training rows."""
        return list(self._selections).index(fit.selection)

    def rows(self, data: Dataset) -> DataFrame:
        """Return the training rows in the sparse format that `design_matrix` expands."""
        indexed_df, entries = self.layout.entries(data.rows)
        masks = [fit.learns_from() for fit in self._selections.values()]
        return indexed_df.filter(F.array_contains(F.array(*masks), True)).select(
            F.col(data.label).cast("double").alias("label"),
            *(
                zero_if_null(index + 1).alias(f"at{i}")
                for i, (index, _) in enumerate(entries)
            ),
            *(
                zero_if_null(value).alias(f"value{i}")
                for i, (_, value) in enumerate(entries)
            ),
            *(mask.alias(f"mask{i}") for i, mask in enumerate(masks)),
        )


def design_matrix(
    batch: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expand a `DesignLayout.rows` batch into a matrix, labels and one row mask per selection."""

    def select_by_prefix(prefix: str) -> np.ndarray:
        return as_matrix(
            batch, (name for name in batch.schema.names if name.startswith(prefix))
        )

    matrix = np.zeros((batch.num_rows, width))
    np.put_along_axis(
        matrix,
        select_by_prefix("at").astype(np.intp),
        select_by_prefix("value"),
        axis=1,
    )
    matrix[:, 0] = 1
    return matrix, select_by_prefix("label")[:, 0], select_by_prefix("mask").T == 1


def build_sparse_training_data(
    data: Dataset, fit: Fit, encoder: Encoder, penalize_intercept: bool
) -> DataFrame:
    """Build a fit's MLlib training data with columns `label`, `sign` and `FEATURES_COLUMN`.

    MLlib never penalises its intercept and ignores constant features. With `penalize_intercept`,
    a 1 is prepended to each vector and a random half of the vectors is negated. The caller must
    flip those rows' labels, which preserves the loss and makes the intercept an ordinary weight.
    """
    train_df = encoder.vectorize(data.rows.filter(fit.learns_from()))
    train_df = train_df.withColumn("sign", F.lit(1.0))
    label = F.col(data.label).cast("double").alias("label")
    if not penalize_intercept:
        return train_df.select(label, "sign", FEATURES_COLUMN)
    train_df = VectorAssembler(
        inputCols=["sign", FEATURES_COLUMN], outputCol="_terms"
    ).transform(train_df)
    is_negated = seeded_uniform("sign", data.key) < 0.5
    train_df = train_df.withColumn("sign", F.when(is_negated, -1.0).otherwise(1.0))
    train_df = Interaction(inputCols=["sign", "_terms"], outputCol="_signed").transform(
        train_df
    )
    return train_df.select(label, "sign", F.col("_signed").alias(FEATURES_COLUMN))


def extract_sparse_coefficients(model, penalize_intercept: bool) -> list[float]:
    """Return the intercept and weights of an MLlib model fitted on `build_sparse_training_data`."""
    weights = list(model.coefficients.toArray())
    return weights if penalize_intercept else [model.intercept, *weights]
