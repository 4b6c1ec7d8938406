"""Training, comparison and tuning of trial conversion models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.jobs import job, storing_job
from oddsmith.models import training, tuning
from oddsmith.models.boosting import BoostedClassifier
from oddsmith.models.dataset import SCORE, Dataset, Learner
from oddsmith.models.encoding import Features
from oddsmith.models.evaluation import AUC
from oddsmith.models.logistic import Logistic
from oddsmith.models.selection import build_tree_param_grid
from oddsmith.models.trees import UNLIMITED_DEPTH, Forest
from oddsmith.operators.splits import SPLIT, stratified_split
from oddsmith.plans.trials.features import (
    INPUT_TABLES,
    KEY,
    LABEL,
    NON_FEATURE_COLUMNS,
    read_trial_features,
)
from oddsmith.plans.searches import BOOSTING_AXES, BOOSTING_START
from oddsmith.sources.outputs import Outputs

SPLIT_SEED = 1
FOREST = Forest(trees=50, max_depth=5, min_leaf=5)
BOOSTED = BoostedClassifier(rounds=200, eta=0.1, max_depth=10, min_child_weight=1)
LOGISTIC = Logistic(penalize_intercept=True)
STANDARD_MODEL = training.DefaultModel(INPUT_TABLES)


def trial_dataset(features_df: DataFrame) -> Dataset:
    """Build the dataset from materialized trial features, with splits stratified by conversion."""
    split_df = stratified_split(features_df, KEY, LABEL, SPLIT_SEED)
    return Dataset(
        split_df, KEY, LABEL, Features.of(features_df, LABEL, NON_FEATURE_COLUMNS)
    )


@storing_job
def trial_conversion_training(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    learner: Learner = FOREST,
) -> DataFrame:
    """Build the trial dataset, train and save the conversion random forest, and score every trial."""
    outputs = Outputs.at(spark, output)
    features_df = read_trial_features(spark, tables)
    outputs.extract("trial_features", features_df)
    scored = training.train_pipeline(
        trial_dataset(features_df), learner, [AUC], outputs
    ).predictions
    if (output, learner) == (None, FOREST):
        STANDARD_MODEL.remember(tables, outputs)
    training.report_classification_metrics(
        scored.filter(F.col(SPLIT) == "test"), LABEL, outputs
    )
    return scored.withColumnRenamed(SCORE, "probability")


def get_standard_model_path(spark: SparkSession, tables: str) -> str:
    """Return the path of the standard conversion model for `tables`."""
    return STANDARD_MODEL.folder(spark, tables, trial_conversion_training)


@job
def trial_conversion_model_comparison(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    model: str | None = None,
    boosted: Learner = BOOSTED,
) -> DataFrame:
    """Compare logistic regression, the saved forest `model` and boosting by AUC; save the best."""
    forest_path = model or get_standard_model_path(spark, tables)
    dataset = trial_dataset(read_trial_features(spark, tables))
    candidates = {"logistic": LOGISTIC, "forest": forest_path, "boosted": boosted}
    comparison, _ = training.compare_classifiers(
        dataset, candidates, Outputs.at(spark, output)
    )
    return comparison


@job
def trial_conversion_tuning(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    strengths: Sequence[float] = (0.001, 0.01, 0.1, 0.5, 1, 5, 10),
    tree_counts: Sequence[int] = (50, 100, 150, 200),
    depths: Sequence[int] = (5, 10, 15, UNLIMITED_DEPTH),
    min_leaves: Sequence[int] = (1, 3, 5, 10),
    boosted: Learner = BOOSTING_START,
) -> DataFrame:
    """Tune logistic, forest and boosted conversion models, then compare them and save the best."""
    dataset = trial_dataset(read_trial_features(spark, tables))
    outputs = Outputs.at(spark, output)
    forest_grid = build_tree_param_grid(tree_counts, depths, min_leaves)
    return tuning.tune_classifiers(
        dataset, strengths, forest_grid, boosted, BOOSTING_AXES, outputs
    )
