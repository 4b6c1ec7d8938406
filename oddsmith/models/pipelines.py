"""MLlib pipeline stages for feature encoding and exact logistic regression.

The stages work in any `Pipeline` with any MLlib estimator, and are saved and loaded with it. This
lets MLlib's tuning tools refit the encoder for every fold, and saved pipelines score raw rows.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from statistics import fmean

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.decisions import sigmoid
from oddsmith.functions.values import prevent_filter_pushdown, nested_literal
from oddsmith.models.dataset import SCORE
from oddsmith.models.encoding import Encoder, Features, fit_encoders
from oddsmith.models.logistic import Logistic
from oddsmith.operators.classification import DECISION_THRESHOLD
from oddsmith.operators.reshaping import stack, union_all
from oddsmith.operators.roc import roc_auc
from oddsmith.runtime import concurrently, materialize


def _param(name: str, doc: str, converter=TypeConverters.identity) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _Stage(HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable):
    """Base stage that stores all its state in params, set through keyword arguments."""

    def __init__(self, **parameters: object) -> None:
        super().__init__()
        for name, value in parameters.items():
            self.set(self.getParam(name), value)


class _EncoderStage(_Stage):
    numericCols = _param(
        "numericCols", "columns that pass through", TypeConverters.toListString
    )
    textCols = _param(
        "textCols", "columns that become indicators", TypeConverters.toListString
    )

    def __init__(self, **parameters: object) -> None:
        super().__init__(**{"numericCols": [], "textCols": []} | parameters)


class FeatureEncoder(_EncoderStage, Estimator):
    """Learns the categories of `textCols` to one-hot encode and assemble with `numericCols`."""

    def _fit(self, dataset: DataFrame) -> "FeatureEncoderModel":
        numeric_cols = self.getOrDefault(self.numericCols)
        text_cols = self.getOrDefault(self.textCols)
        (encoder,) = fit_encoders(
            dataset, Features(tuple(numeric_cols), tuple(text_cols)), [F.lit(True)]
        )
        categories = [encoder.categories[column] for column in text_cols]
        return self._copyValues(FeatureEncoderModel(categories=categories))


class FeatureEncoderModel(_EncoderStage, Model):
    """Adds `featuresCol`. Missing numbers and null or unseen categories are encoded as zeros."""

    categories = _param("categories", "the sorted values of each text column")

    def encoder(self) -> Encoder:
        """Return the fitted encoder, whose `names` label the feature vector's entries."""
        categories = zip(
            self.getOrDefault(self.textCols), self.getOrDefault(self.categories)
        )
        return Encoder(self.getOrDefault(self.numericCols), dict(categories))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.encoder().vectorize(dataset, self.getFeaturesCol())


class _ClassifierStage(_Stage, HasLabelCol, HasProbabilityCol, HasPredictionCol):
    """Base stage with MLlib's standard classifier column params."""


class ExactLogistic(_ClassifierStage, Estimator):
    """Fits `Logistic` on a vector column. Unlike `regParam`, `c` means the same in every fold."""

    c = _param(
        "c", "the weight of the summed loss against the penalty", TypeConverters.toFloat
    )

    def __init__(self, **parameters: object) -> None:
        super().__init__(**{"c": Logistic.c} | parameters)

    def _fit(self, dataset: DataFrame) -> "ExactLogisticModel":
        return self.fit(dataset, [{}])[0]

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple]:
        """Return (index, model) per param map. Fits that differ only in `c` share data passes."""
        if any(param != self.c for param_map in paramMaps for param in param_map):
            return super().fitMultiple(dataset, paramMaps)
        features = vector_to_array(self.getFeaturesCol())
        label = F.col(self.getLabelCol())
        learners = [
            Logistic(self.copy(param_map).getOrDefault("c")) for param_map in paramMaps
        ]
        if None in (
            solutions := Logistic.fit_arrays_together(
                learners, dataset, features, label
            )
        ):
            raise ValueError("A logistic model needs rows of both classes")
        return enumerate(
            [
                self._copyValues(ExactLogisticModel(weights=weights))
                for weights in solutions
            ]
        )


class ExactLogisticModel(_ClassifierStage, Model):
    """Adds the class probability vector and the predicted class."""

    weights = _param(
        "weights", "the intercept, then one per feature", TypeConverters.toListFloat
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        intercept, *weights = self.getOrDefault(self.weights)
        features = vector_to_array(self.getFeaturesCol())
        probability_col = self.getProbabilityCol()
        terms = F.zip_with(
            features, nested_literal(weights, "array<double>"), lambda x, w: x * w
        )
        logit = F.aggregate(terms, F.lit(intercept), lambda acc, term: acc + term)
        return dataset.withColumn(
            probability_col, prevent_filter_pushdown(sigmoid(logit))
        ).withColumns(
            {
                probability_col: array_to_vector(
                    F.array(1 - F.col(probability_col), probability_col)
                ),
                self.getPredictionCol(): (
                    F.col(probability_col) >= DECISION_THRESHOLD
                ).cast("double"),
            }
        )


@dataclass(frozen=True)
class TunedPipeline:
    """Tuning results: each candidate's mean held-out AUC and the best candidate's fitted pipelines.

    `refitted` is trained on all folds, and `without_fold[i]` on all folds except fold i.
    """

    candidates: list[dict]
    mean_aucs: list[float]
    best: dict
    refitted: PipelineModel
    without_fold: list[PipelineModel]

    def held_out_scores(self, df: DataFrame, fold_col: str) -> DataFrame:
        """Return each fold's rows with their out-of-fold predictions as `SCORE`."""
        fold_models = enumerate(self.without_fold)
        return union_all(
            [
                score_pipeline(model, df.filter(F.col(fold_col) == i))
                for i, model in fold_models
            ]
        )


def tune_pipeline(
    df: DataFrame,
    features: Features,
    estimator: Estimator,
    param_grid: Mapping[str, Sequence],
    fold_col: str,
    n_folds: int,
) -> TunedPipeline:
    """Cross-validate a pipeline of the feature encoder and any probabilistic MLlib classifier.

    `param_grid` maps estimator param names to candidate values, and `fold_col` holds zero-based
    fold indices. The first candidate with the highest mean exact AUC is selected. The encoder is
    refitted for each fold and shared by that fold's candidates.
    """
    encoder = FeatureEncoder(
        numericCols=features.numeric,
        textCols=features.categorical,
        featuresCol=estimator.getFeaturesCol(),
    )
    candidates = [
        dict(zip(param_grid, values)) for values in product(*param_grid.values())
    ]
    param_maps = [
        {estimator.getParam(k): v for k, v in params.items()} for params in candidates
    ]
    df = materialize(df.select(*features.columns, estimator.getLabelCol(), fold_col))
    if {row[0] for row in df.select(fold_col).distinct().take(n_folds + 1)} != set(
        range(n_folds)
    ):
        raise ValueError(
            f"The column '{fold_col}' must hold just the folds 0 to {n_folds - 1}"
        )

    def evaluate_fold(fold: int) -> tuple[list[PipelineModel], list[float]]:
        train_df = df.filter(F.col(fold_col) != fold)
        val_df = df.filter(F.col(fold_col) == fold)
        encoder_model = encoder.fit(train_df)
        models = estimator.fit(encoder_model.transform(train_df), param_maps)
        aucs = _compute_aucs(
            models, encoder_model.transform(val_df), estimator.getLabelCol()
        )
        return [PipelineModel([encoder_model, model]) for model in models], aucs

    fold_pipelines, fold_aucs = zip(
        *concurrently(df.sparkSession, evaluate_fold, range(n_folds))
    )
    aucs = list(map(fmean, zip(*fold_aucs)))
    best_index = aucs.index(max(aucs))
    best_model = Pipeline(stages=[encoder, estimator]).fit(df, param_maps[best_index])
    return TunedPipeline(
        candidates,
        aucs,
        candidates[best_index],
        best_model,
        [pipelines[best_index] for pipelines in fold_pipelines],
    )


def _compute_aucs(
    models: Sequence[Model], encoded_df: DataFrame, label_col: str
) -> list[float]:
    """Compute each classifier's AUC in one scan. For single-class data, each AUC is that label."""
    score_cols = [f"_score{index}" for index in range(len(models))]
    for name, model in zip(score_cols, models):
        score = vector_to_array(model.getProbabilityCol())[1]
        encoded_df = model.transform(encoded_df).select(
            *encoded_df.columns, score.alias(name)
        )
    auc_df = roc_auc(
        stack(encoded_df, score_cols, "double", [label_col]),
        label_col,
        "value",
        ["feature"],
    )
    aucs = dict(
        auc_df.select("feature", F.coalesce("auc", F.signum("n_positive"))).collect()
    )
    return [aucs[name] for name in score_cols]


def score_pipeline(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the positive-class probability as `SCORE`. The pipeline must end in a classifier."""
    probabilities = vector_to_array(model.stages[-1].getProbabilityCol())
    return model.transform(df).select(*df.columns, probabilities[1].alias(SCORE))
