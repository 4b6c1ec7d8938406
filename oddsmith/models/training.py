"""Steps shared by all training jobs: fit, predict, evaluate and save."""

import logging
import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.models.boosting import BoostedRegressor
from oddsmith.models.bundle import (
    SavedModelLoader,
    has_model,
    load_card,
    load_model,
    save_model,
    build_training_record,
)
from oddsmith.models.dataset import SCORE, Dataset, Fit, Learner, Model, fit_models
from oddsmith.models.ensembles import TreeModel
from oddsmith.models.evaluation import (
    AUC,
    MODEL,
    Metric,
    EvaluationResult,
    measure,
    predictions,
)
from oddsmith.models.inspection import gain_importance, tree_nodes
from oddsmith.models.selection import compare_models, fit_and_predict
from oddsmith.operators.classification import classification_report, confusion_matrix
from oddsmith.operators.roc import roc_curve
from oddsmith.operators.splits import SPLIT, SPLITS
from oddsmith.runtime import materialize, shared_folder
from oddsmith.sources import files
from oddsmith.sources.outputs import Outputs
from oddsmith.sources.tables import table_path

MODEL_FOLDER, EXTRACT_FOLDER = "model", "extract"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """Predictions for every row of the dataset, and the training record saved in the model card."""

    predictions: DataFrame
    record: dict


def train_pipeline(
    dataset: Dataset, learner: Learner, metrics: Sequence[Metric], outputs: Outputs
) -> TrainingResult:
    """Fit on the train split, write `predictions` for all splits, and save `model` and its card."""
    fit_specs = [Fit(learner, dataset.features, judged_on=SPLITS)]
    (model,) = fit_models(dataset, fit_specs)
    scored_df = materialize(predictions(dataset, fit_specs, [model]))
    outputs.table("predictions", scored_df.drop(MODEL))

    record = build_training_record(
        dataset, learner, measure(scored_df, dataset.label, metrics)[0]
    )
    if isinstance(learner, BoostedRegressor) and isinstance(model, TreeModel):
        record["best_round"] = model.n_trees
    log.info("%s of %s: %s", record["model_type"], dataset.label, record["metrics"])
    save_model(dataset.spark, model, outputs.path(MODEL_FOLDER), record)
    return TrainingResult(scored_df.drop(MODEL), record)


def save_evaluated_model(
    dataset: Dataset, result: EvaluationResult, model_dir: str
) -> str:
    """Save an evaluated model with its model card, and return the directory."""
    record = build_training_record(dataset, result.fit.learner, result.scores)
    save_model(dataset.spark, result.model, model_dir, record)
    return model_dir


def report_classification_metrics(
    test_df: DataFrame, label_col: str, outputs: Outputs
) -> None:
    """Report the confusion matrix and per-class metrics for a classifier's test predictions."""
    outputs.report("test_confusion_matrix", confusion_matrix(test_df, label_col, SCORE))
    outputs.report(
        "test_class_report", classification_report(test_df, label_col, SCORE)
    )


def compare_classifiers(
    dataset: Dataset, candidates: Mapping[str, Learner | str], outputs: Outputs
) -> tuple[DataFrame, dict[str, Model]]:
    """Compare by AUC and save `best_model` with its test ROC curve and classification metrics.

    Each candidate is a learner to fit on the train split, or the directory of a model already
    fitted on it. Returns the comparison and all models keyed by name.
    """
    models, scored_df = candidate_predictions(dataset, candidates)
    scored_df = outputs.table("predictions", scored_df)
    comparison_df = compare_models(dataset, scored_df, list(candidates), AUC)
    if best := comparison_df.filter("is_best").first():
        test_df = scored_df.filter(
            (F.col(MODEL) == best[MODEL]) & (F.col(SPLIT) == "test")
        )
        outputs.table("test_roc_curve", roc_curve(test_df, dataset.label, SCORE))
        report_classification_metrics(test_df, dataset.label, outputs)
        if isinstance(best_candidate := candidates[best[MODEL]], Learner):
            record = build_training_record(
                dataset, best_candidate, {s: {"auc": best[f"{s}_auc"]} for s in SPLITS}
            )
        else:
            record = load_card(dataset.spark, best_candidate)
        save_model(
            dataset.spark, models[best[MODEL]], outputs.path("best_model"), record
        )
    return comparison_df, models


def candidate_predictions(
    dataset: Dataset, candidates: Mapping[str, Learner | str]
) -> tuple[dict[str, Model], DataFrame]:
    """Run `fit_and_predict` for learners or saved model directories, scoring all splits."""
    learners = {
        name: SavedModelLoader(c) if isinstance(c, str) else c
        for name, c in candidates.items()
    }
    fit_specs = {
        name: Fit(learners[name], dataset.features, judged_on=SPLITS)
        for name in learners
    }
    return fit_and_predict(dataset, fit_specs)


def saved_gain_importance(model_dir: str, outputs: Outputs) -> DataFrame:
    """Write a saved tree model's `inner_nodes`, and rank its features by mean gain."""
    inner_nodes_df = tree_nodes(
        outputs.spark, load_model(outputs.spark, model_dir)
    ).dropna(subset="feature")
    inner_nodes_df = inner_nodes_df.select(
        "tree", "node", "feature", "threshold", "gain"
    )
    return gain_importance(outputs.table("inner_nodes", inner_nodes_df))


class DefaultModel:
    """The model that a product's training job produces from the tables with default settings.

    Model reports fall back to it when no model is specified; scoring jobs never do. It is trained
    on demand and cached for the lifetime of the Spark application, as long as the named input
    tables are unchanged.
    """

    def __init__(self, input_tables: Sequence[str]) -> None:
        self._inputs = input_tables
        self._folders: dict[tuple, str] = {}
        self._training = threading.Lock()

    def remember(self, tables: str, outputs: Outputs) -> None:
        """Cache the location of the model that the training job just saved for these tables."""
        self._folders[self._state(outputs.spark, tables)] = outputs.path(MODEL_FOLDER)

    def folder(
        self,
        spark: SparkSession,
        tables: str,
        train_job: Callable,
        extract_df: DataFrame | None = None,
    ) -> str:
        """Return the model directory for these tables, running `train_job` on a cache miss.

        If the dataset has already been derived from the tables, pass it as `extract_df`. The job
        then uses it as its extract instead of recomputing it.
        """
        cache_key = self._state(spark, tables)
        with self._training:
            if cache_key not in self._folders or not has_model(
                spark, self._folders[cache_key]
            ):
                outputs = Outputs.at(spark, None)
                if extract_df is not None:
                    outputs.extract(EXTRACT_FOLDER, extract_df)
                    train_job = partial(train_job, extract=outputs.path(EXTRACT_FOLDER))
                train_job(spark, tables, outputs.folder)
                self._folders[cache_key] = outputs.path(MODEL_FOLDER)
        return self._folders[cache_key]

    def _state(self, spark: SparkSession, tables: str) -> tuple:
        paths = (table_path(spark, tables, name) for name in self._inputs)
        return shared_folder(spark), *(files.fingerprint(spark, path) for path in paths)
