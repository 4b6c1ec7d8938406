"""Cross-validation, training and interpretation of logistic regression models for telecom churn."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from oddsmith.jobs import job
from oddsmith.models.bundle import save_model, build_training_record
from oddsmith.models.dataset import Dataset, Fit, fit_model, assign_all_to_train
from oddsmith.models.encoding import Features
from oddsmith.models.evaluation import AUC, evaluate
from oddsmith.models.linear import coefficient_table
from oddsmith.models.logistic import Logistic
from oddsmith.models.selection import (
    cross_validate,
    build_fold_fits,
    summarize_fold_scores,
)
from oddsmith.models.training import MODEL_FOLDER, DefaultModel
from oddsmith.operators.splits import fold_names, kfold_assign
from oddsmith.plans.subscribers.features import (
    CATEGORICAL_COLUMNS,
    KEY,
    LABEL,
    NUMERIC_COLUMNS,
    subscriber_cleaning,
)
from oddsmith.runtime import materialize, small_frame
from oddsmith.sources.outputs import Outputs

SPLIT_SEED = 1
C, FOLDS = 1.0, 5
C_VALUES = (0.001, 0.01, 0.1, 0.5, 1, 5, 10)
FEATURES = Features(NUMERIC_COLUMNS, CATEGORICAL_COLUMNS)
INTERPRETABLE_FEATURES = Features(("tenure", "monthlycharges"), ("contract",))
STANDARD_MODEL = DefaultModel(["subscribers"])


def build_subscriber_folds(spark: SparkSession, tables: str, folds: int) -> Dataset:
    """Randomly assign cleaned subscribers to a test set and `folds` cross-validation folds."""
    subscribers = subscriber_cleaning(spark, tables)
    split_df = kfold_assign(subscribers, KEY, folds, SPLIT_SEED, hold_out_test=True)
    return Dataset(materialize(split_df), KEY, LABEL, FEATURES)


@job
def subscriber_churn_training(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    c: float = C,
    folds: int = FOLDS,
) -> DataFrame:
    """Cross-validate the churn model, refit on all folds, evaluate on the test set and save it."""
    learner = Logistic(c)
    outputs = Outputs.at(spark, output)
    dataset = build_subscriber_folds(spark, tables, folds)
    final_spec = Fit(learner, FEATURES, fold_names(folds), ("test",))
    results = evaluate(
        dataset, [*build_fold_fits(learner, FEATURES, folds), final_spec], AUC
    )
    stage_results = {result.fit.judged_on[0]: result for result in results}
    aucs = {stage: result.score(stage, AUC) for stage, result in stage_results.items()}

    summary = summarize_fold_scores([aucs[fold] for fold in fold_names(folds)])
    outputs.report(
        "folds", small_frame(spark, [summary], "mean_auc double, std_auc double")
    )
    record = build_training_record(
        dataset, learner, {stage: {"auc": auc} for stage, auc in aucs.items()}
    )
    save_model(spark, stage_results["test"].model, outputs.path(MODEL_FOLDER), record)
    if (output, c, folds) == (None, C, FOLDS):
        STANDARD_MODEL.remember(tables, outputs)

    rows = [
        (
            name,
            dataset.size(*stage_results[name].fit.on),
            dataset.size(name),
            aucs[name],
        )
        for name in stage_results
    ]
    return small_frame(
        spark, rows, "stage string, fit_rows long, eval_rows long, auc double"
    )


def get_standard_model_path(spark: SparkSession, tables: str) -> str:
    """Return the directory of the default churn model for the given input tables."""
    return STANDARD_MODEL.folder(spark, tables, subscriber_churn_training)


@job
def subscriber_penalty_cross_validation(
    spark: SparkSession,
    tables: str,
    strengths: Sequence[float] = C_VALUES,
    folds: int = FOLDS,
) -> DataFrame:
    """Select the churn model's regularization parameter `c` from `strengths` by cross-validation."""
    dataset = build_subscriber_folds(spark, tables, folds)
    return cross_validate(dataset, Logistic(), {"c": strengths}, AUC, folds)


@job
def subscriber_logistic_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a small, interpretable churn model on all subscribers and return its coefficients."""
    dataset = Dataset(
        assign_all_to_train(subscriber_cleaning(spark, tables)),
        KEY,
        LABEL,
        INTERPRETABLE_FEATURES,
    )
    return coefficient_table(spark, fit_model(dataset, Logistic()))
