"""Model selection, hyperparameter tuning, feature selection and imputation comparison."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product
from statistics import fmean, pstdev
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.values import nested_literal, finite_or_null
from oddsmith.models.dataset import Dataset, Fit, Learner, Model, fit_models
from oddsmith.models.encoding import Features
from oddsmith.models.ensembles import TreeModel, score_models_jointly
from oddsmith.models.evaluation import (
    AUC,
    MODEL,
    Metric,
    EvaluationResult,
    Scores,
    evaluate,
    measure,
    predictions,
)
from oddsmith.models.trees import Forest
from oddsmith.operators.cleaning import column_means
from oddsmith.operators.ordering import place, global_window
from oddsmith.operators.splits import (
    SPLIT,
    SPLITS,
    SplitSizer,
    fold_names,
    random_splits,
)
from oddsmith.runtime import materialize, small_frame, spread

ParamGrid = Mapping[str, Sequence]

_PARAM_TYPES = {bool: "boolean", int: "int", float: "double", str: "string"}


def _expand_param_grid(param_grid: ParamGrid) -> list[dict]:
    return [dict(zip(param_grid, values)) for values in product(*param_grid.values())]


def _param_schema(param_grid: ParamGrid) -> str:
    def infer_type(values: Sequence) -> type:
        return (
            float
            if any(isinstance(value, float) for value in values)
            else type(values[0])
        )

    return ", ".join(
        f"{name} {_PARAM_TYPES[infer_type(values)]}"
        for name, values in param_grid.items()
    )


def grid_search(
    data: Dataset,
    learner: Learner,
    param_grid: ParamGrid,
    metric: Metric,
    decimals: int | None = None,
) -> DataFrame:
    """Fit each parameter combination on the training split and evaluate it on every split.

    `is_best` flags the first combination with the best validation score, rounded to `decimals`
    places if given. `gap` is the absolute difference between the train and validation scores.
    """
    combinations = _expand_param_grid(param_grid)
    fits = [
        Fit(learner.with_settings(**c), data.features, judged_on=SPLITS)
        for c in combinations
    ]
    rows = (
        (index, *params.values(), *(result.score(split, metric) for split in SPLITS))
        for index, (params, result) in enumerate(
            zip(combinations, evaluate(data, fits, metric))
        )
    )
    train_col, val_col, test_col = (f"{split}_{metric.name}" for split in SPLITS)
    schema = f"_order int, {_param_schema(param_grid)}, {train_col} double, {val_col} double, {test_col} double"
    ranking_col = val_col if decimals is None else F.round(val_col, decimals)
    derived_cols = {
        "gap": F.abs(F.col(train_col) - F.col(val_col)),
        "is_best": metric.is_best(ranking_col, "_order"),
    }
    return (
        small_frame(data.spark, rows, schema).withColumns(derived_cols).drop("_order")
    )


def build_fold_fits(learner: Learner, features: Features, k: int) -> list[Fit]:
    """Build `k` fit specs, each evaluated on one fold and trained on the rest."""
    folds = fold_names(k)
    return [
        Fit(
            learner, features, tuple(other for other in folds if other != fold), (fold,)
        )
        for fold in folds
    ]


def summarize_fold_scores(
    scores: Sequence[float | None],
) -> tuple[float | None, float | None]:
    """Return the mean and population standard deviation, both None if any score is undefined."""
    return (None, None) if None in scores else (fmean(scores), pstdev(scores))


def cross_validate(
    data: Dataset, learner: Learner, param_grid: ParamGrid, metric: Metric, k: int
) -> DataFrame:
    """Score each parameter combination on the data's `k` folds, refitting the encoder per fold."""
    combinations = _expand_param_grid(param_grid)
    learners = [learner.with_settings(**params) for params in combinations]
    fits = [
        fit
        for candidate in learners
        for fit in build_fold_fits(candidate, data.features, k)
    ]
    results = evaluate(data, fits, metric)
    scores = [result.score(*result.fit.judged_on, metric) for result in results]
    rows = []
    for index, params in enumerate(combinations):
        fold_scores = scores[index * k : (index + 1) * k]
        rows.append(
            (index, *params.values(), fold_scores, *summarize_fold_scores(fold_scores))
        )
    name = metric.name
    score_schema = f"fold_{name}s array<double>, mean_{name} double, std_{name} double"
    scores_df = small_frame(
        data.spark, rows, f"_order int, {_param_schema(param_grid)}, {score_schema}"
    )
    return scores_df.withColumn(
        "is_best", metric.is_best(f"mean_{name}", "_order")
    ).drop("_order")


@dataclass(frozen=True)
class SearchStage:
    """Results for one hyperparameter's candidate values, and the best among them."""

    outcomes: list[EvaluationResult]
    winner: EvaluationResult


def sequential_search(
    data: Dataset,
    learner: Learner,
    param_grid: ParamGrid,
    metric: Metric,
    evaluate_fn: Callable = evaluate,
) -> list[SearchStage]:
    """Tune one hyperparameter at a time by validation score. No combination is fitted twice.

    `evaluate_fn` fits and scores the candidates with the same interface as `evaluate`. The encoder
    and bins are fitted once and reused across stages.
    """
    result_cache: dict[Fit, EvaluationResult] = {}
    data, stages = data.for_search(), []
    for param_name, values in param_grid.items():
        candidates = [learner.with_settings(**{param_name: value}) for value in values]
        fits = [
            Fit(candidate, data.features, judged_on=("train", "val"))
            for candidate in candidates
        ]
        if pending_fits := [fit for fit in fits if fit not in result_cache]:
            result_cache |= zip(pending_fits, evaluate_fn(data, pending_fits, metric))
        results = [result_cache[fit] for fit in fits]
        best_result = results[
            metric.best_of([result.score("val", metric) for result in results])
        ]
        stages.append(SearchStage(results, best_result))
        learner = best_result.fit.learner
    return stages


def evaluate_from_history(
    data: Dataset, fits: Sequence[Fit], metric: Metric
) -> list[EvaluationResult]:
    """Like `evaluate`, but read boosted models' metrics from training history to save a pass."""

    def get_final_scores(model: Model) -> Scores:
        if not isinstance(model, TreeModel):
            return {}
        last_round = (model.auc_curve if metric is AUC else model.curve)[
            model.n_trees - 1
        ]
        return {
            split: {metric.name: value} for split, value in last_round._asdict().items()
        }

    return [
        EvaluationResult(fit, model, get_final_scores(model))
        for fit, model in zip(fits, fit_models(data, fits))
    ]


def seed_stability(
    data: Dataset,
    learner: Learner,
    seeds: Sequence[int],
    split_sizer: SplitSizer,
    metric: Metric,
) -> DataFrame:
    """Return the validation scores for each seed's split and their population standard deviation."""
    seed_by_column = {f"_split{index}": seed for index, seed in enumerate(seeds)}
    split_df = random_splits(spread(data.rows), data.key, seed_by_column, split_sizer)
    split_data = replace(data, rows=materialize(split_df))
    fits = [
        Fit(learner, data.features, split_column=column) for column in seed_by_column
    ]
    scores = [
        result.score("val", metric) for result in evaluate(split_data, fits, metric)
    ]
    scores_df = small_frame(
        data.spark, zip(seeds, scores), f"seed int, val_{metric.name} double"
    )
    stddev = F.stddev_pop(f"val_{metric.name}").over(global_window())
    return scores_df.withColumn(f"{metric.name}_std", stddev)


def feature_elimination(
    data: Dataset, learner: Learner, candidates: Sequence[str], metric: Metric
) -> DataFrame:
    """Rank features by the baseline validation score minus the score without each, ascending."""
    feature_sets = [data.features, *map(data.features.without, candidates)]
    results = evaluate(
        data, [Fit(learner, features) for features in feature_sets], metric
    )
    baseline, *ablation_scores = (result.score("val", metric) for result in results)
    baseline_col = f"baseline_{metric.name}"
    ablation_col = f"{metric.name}_without"
    rows = [(name, baseline, score) for name, score in zip(candidates, ablation_scores)]
    schema = f"feature_dropped string, {baseline_col} double, {ablation_col} double"
    return (
        small_frame(data.spark, rows, schema)
        .withColumn("difference", F.col(baseline_col) - F.col(ablation_col))
        .withColumn("place", place("difference", "feature_dropped"))
    )


def build_imputation_fits(
    data: Dataset, learner: Learner, col: str
) -> tuple[Dataset, dict[str, Fit], dict[str, float]]:
    """Impute `col` with 0 and with its training mean; return the data, fit specs and fill values."""
    train_df = data.rows.filter(F.col(SPLIT) == "train")
    fill_values = {"zero": 0.0, "mean": column_means(train_df, [col])[col]}
    imputed_cols = {
        f"{col}_{name}": F.coalesce(finite_or_null(col), F.lit(value))
        for name, value in fill_values.items()
    }
    other_features = data.features.without(col)
    feature_sets = [
        Features.union([other_features, Features((column,))]) for column in imputed_cols
    ]
    fits = [
        Fit(learner, features, judged_on=("train", "val")) for features in feature_sets
    ]
    return (
        replace(data, rows=data.rows.withColumns(imputed_cols)),
        dict(zip(fill_values, fits)),
        fill_values,
    )


def compare_imputations(
    data: Dataset, learner: Learner, col: str, metric: Metric
) -> DataFrame:
    """Return the train and validation scores for each strategy in `build_imputation_fits`."""
    imputed_data, fits, fill_values = build_imputation_fits(data, learner, col)
    rows = (
        (
            name,
            fill_values[name],
            result.score("train", metric),
            result.score("val", metric),
        )
        for name, result in zip(
            fits, evaluate(imputed_data, list(fits.values()), metric)
        )
    )
    score_schema = f"train_{metric.name} double, val_{metric.name} double"
    return small_frame(
        data.spark, rows, f"strategy string, fill_value double, {score_schema}"
    )


def build_final_fit(learner: Learner, features: Features) -> Fit:
    """Build the fit spec that trains on the train and validation splits and evaluates on test."""
    return Fit(learner, features, ("train", "val"), ("test",))


def refit_and_test(
    data: Dataset, learner: Learner, *metrics: Metric
) -> EvaluationResult:
    """Refit on the train and validation splits, then evaluate on the test split."""
    return evaluate(data, [build_final_fit(learner, data.features)], *metrics)[0]


def fit_and_predict(
    data: Dataset, fits: Mapping[str, Fit]
) -> tuple[dict[str, Model], DataFrame]:
    """Return the fitted models by name, and their `predictions` with the name in `MODEL`."""
    models = fit_models(data, list(fits.values()))
    model_name = F.get(nested_literal(list(fits), "array<string>"), MODEL)
    predictions_df = predictions(data, list(fits.values()), models).withColumn(
        MODEL, model_name
    )
    return dict(zip(fits, models)), predictions_df


def compare_models(
    data: Dataset, predictions_df: DataFrame, model_names: Sequence[str], metric: Metric
) -> DataFrame:
    """Report split sizes, scores, overfitting and `is_best` per model from `fit_and_predict`."""
    scores = measure(predictions_df, data.label, [metric])
    rows = []
    for index, name in enumerate(model_names):
        split_scores = (
            scores[name].get(split, {}).get(metric.name) for split in SPLITS
        )
        rows.append((index, name, *map(data.size, SPLITS), *split_scores))
    train_col, val_col, test_col = (f"{split}_{metric.name}" for split in SPLITS)
    schema = f"""_order int, {MODEL} string, train_rows long, val_rows long, test_rows long,
        {train_col} double, {val_col} double, {test_col} double"""
    derived_cols = {
        "overfitting": F.abs(F.col(train_col) - F.col(val_col)),
        "is_best": metric.is_best(val_col, "_order"),
    }
    return (
        small_frame(data.spark, rows, schema).withColumns(derived_cols).drop("_order")
    )


class TreeParams(NamedTuple):
    """Hyperparameters for one forest or tree in a grid search."""

    n_trees: int
    max_depth: int
    min_leaf: int

    def applied_to(self, learner: Learner) -> Learner:
        """Return a `Tree` or `Forest` configured with these hyperparameters."""
        forest_params = {"trees": self.n_trees} if isinstance(learner, Forest) else {}
        return learner.with_settings(
            max_depth=self.max_depth, min_leaf=self.min_leaf, **forest_params
        )


def build_tree_param_grid(*param_values: Sequence[int]) -> list[TreeParams]:
    """Return all combinations of tree count, depth and leaf size, with the last varying fastest."""
    return [TreeParams(*values) for values in product(*param_values)]


@dataclass(frozen=True)
class TreeGridResult:
    """Evaluation results for each parameter combination in a tree grid search."""

    data: Dataset
    metric: Metric
    outcomes: dict[TreeParams, EvaluationResult]

    def score(self, params: TreeParams, split: str = "val") -> float | None:
        """Return the metric for `params` on `split`, or None if it is undefined."""
        return self.outcomes[params].score(split, self.metric)

    @property
    def best(self) -> TreeParams:
        """The first parameter combination with the best validation score."""
        candidates = list(self.outcomes)
        return candidates[self.metric.best_of(list(map(self.score, candidates)))]

    def table(self) -> DataFrame:
        """Return one row per parameter combination with its train and validation scores."""
        rows = [
            (*params, self.score(params, "train"), self.score(params))
            for params in self.outcomes
        ]
        score_schema = f"train_{self.metric.name} double, val_{self.metric.name} double"
        schema = f"n_trees int, max_depth int, min_leaf int, {score_schema}"
        return small_frame(self.data.spark, rows, schema)

    def predictions(self, params: TreeParams) -> DataFrame:
        """Return validation predictions from the model fitted with `params`."""
        result = self.outcomes[params]
        return predictions(self.data, [result.fit], [result.model]).drop(MODEL)


def evaluate_tree_grid(
    data: Dataset,
    learner: Learner,
    param_grid: Sequence[TreeParams],
    metric: Metric,
    splits: Sequence[str] = ("val",),
) -> TreeGridResult:
    """Evaluate a `Tree` or `Forest` for each parameter combination.

    Combinations with the same leaf size share trees, which are trained and traversed only once.
    Each model is still identical to one trained separately with the same parameters.
    """
    fits = {
        params: Fit(params.applied_to(learner), data.features) for params in param_grid
    }
    models, scores = dict(zip(fits, fit_models(data, list(fits.values())))), {}
    for min_leaf in dict.fromkeys(params.min_leaf for params in param_grid):
        param_group = [params for params in fits if params.min_leaf == min_leaf]
        scores |= zip(
            param_group,
            evaluate_shared_tree_models(
                data, [models[p] for p in param_group], metric, splits
            ),
        )
    return TreeGridResult(
        data, metric, {p: EvaluationResult(fits[p], models[p], scores[p]) for p in fits}
    )


def evaluate_shared_tree_models(
    data: Dataset, models: Sequence[Model], metric: Metric, splits: Sequence[str]
) -> list[Scores]:
    """Compute the metric on `splits` for models that are truncations of the same trees."""
    eval_df = data.rows.filter(F.col(SPLIT).isin(*splits))
    eval_df = spread(
        eval_df.select(SPLIT, data.label, *models[0].encoder.features.columns)
    )
    scores = measure(score_models_jointly(eval_df, models, MODEL), data.label, [metric])
    return [scores[index] for index in range(len(models))]
