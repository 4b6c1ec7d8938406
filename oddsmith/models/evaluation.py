"""Score and evaluate multiple fitted models in a single job."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.values import nested_literal
from oddsmith.models.dataset import SCORE, Dataset, Fit, Model, fit_models
from oddsmith.models.linear import LinearModel, score_linear_models
from oddsmith.operators.classification import accuracy
from oddsmith.operators.ordering import is_highest, is_lowest
from oddsmith.operators.regression import regression_metrics
from oddsmith.operators.reshaping import union_all
from oddsmith.operators.roc import roc_auc
from oddsmith.operators.splits import SPLIT

MODEL = "model"


@dataclass(frozen=True)
class Metric:
    """An evaluation metric: its output column, the operator that computes it and its direction."""

    name: str
    operator: Callable[[DataFrame, str, str, Sequence[str]], DataFrame]
    maximize: bool

    def is_best(self, value: Column | str, *tie_breakers: str) -> Column:
        """Return a boolean column that flags the summary row with the best non-null value."""
        return (is_highest if self.maximize else is_lowest)(value, *tie_breakers)

    def best_of(self, values: Sequence[float | None]) -> int:
        """Return the index of the best value (the first on ties), or 0 if all are None."""
        valid_indices = [
            index for index, value in enumerate(values) if value is not None
        ]
        return (max if self.maximize else min)(
            valid_indices, key=values.__getitem__, default=0
        )


AUC = Metric("auc", roc_auc, maximize=True)
ACCURACY = Metric("accuracy", accuracy, maximize=True)
RMSE = Metric("rmse", regression_metrics, maximize=False)
MAE = Metric("mae", regression_metrics, maximize=False)
R2 = Metric("r2", regression_metrics, maximize=True)

Scores = dict[str, dict[str, float | None]]


@dataclass(frozen=True)
class EvaluationResult:
    """A fitted model and its metrics, keyed by split and metric name."""

    fit: Fit
    model: Model
    scores: Scores

    def score(self, split: str, metric: Metric) -> float | None:
        """Return the value of `metric` on `split`, or None if it is undefined."""
        return self.scores.get(split, {}).get(metric.name)


def predictions(
    data: Dataset, fits: Sequence[Fit], models: Sequence[Model]
) -> DataFrame:
    """Return each model's `SCORE` on its evaluation rows. `MODEL` holds the index into `fits`."""
    linear_indices = [
        index for index, model in enumerate(models) if isinstance(model, LinearModel)
    ]
    scored_dfs = [
        model.transform(_select_evaluation_rows(data, fits, [index]))
        for index, model in enumerate(models)
        if index not in linear_indices
    ]
    if linear_indices:
        eval_df = _select_evaluation_rows(data, fits, linear_indices)
        scored_dfs.append(
            score_linear_models(
                eval_df, [models[i] for i in linear_indices], F.col("_choice")
            )
        )
    return union_all(
        [df.select(MODEL, data.key, SPLIT, data.label, SCORE) for df in scored_dfs]
    )


def _select_evaluation_rows(
    data: Dataset, fits: Sequence[Fit], fit_indices: Sequence[int]
) -> DataFrame:
    """Return a copy of each row per selected fit that is evaluated on it, using a single scan."""
    splits = F.array(*(fits[index].split_column for index in fit_indices))
    eval_splits = nested_literal(
        [fits[index].judged_on for index in fit_indices], "array<array<string>>"
    )
    model_index = F.get(nested_literal(list(fit_indices), "array<int>"), "_choice")
    return (
        data.rows.select("*", F.posexplode(splits).alias("_choice", "_split"))
        .filter(F.array_contains(F.get(eval_splits, "_choice"), F.col("_split")))
        .withColumns({MODEL: model_index, SPLIT: F.col("_split")})
    )


def measure(
    scored_df: DataFrame, label_col: str, metrics: Sequence[Metric]
) -> dict[int, Scores]:
    """Compute metrics on the output of `predictions`, keyed by model index, split and name."""
    scores = defaultdict(dict)
    for operator in dict.fromkeys(metric.operator for metric in metrics):
        for row in operator(scored_df, label_col, SCORE, [MODEL, SPLIT]).collect():
            metric_values = {
                m.name: row[m.name] for m in metrics if m.operator is operator
            }
            scores[row[MODEL]].setdefault(row[SPLIT], {}).update(metric_values)
    return scores


def evaluate(
    data: Dataset, fits: Sequence[Fit], *metrics: Metric
) -> list[EvaluationResult]:
    """Fit the models and compute the metrics on each model's evaluation splits."""
    models = fit_models(data, fits)
    scores = measure(predictions(data, fits, models), data.label, metrics)
    return [
        EvaluationResult(fit, model, scores[i])
        for i, (fit, model) in enumerate(zip(fits, models))
    ]
