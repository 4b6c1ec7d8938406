"""Out-of-fold and test set churn probabilities for all subscribers."""

from collections.abc import Mapping, Sequence
from pkgutil import resolve_name

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.jobs import storing_job
from oddsmith.models.dataset import SCORE
from oddsmith.models.pipelines import ExactLogistic, score_pipeline, tune_pipeline
from oddsmith.operators.classification import DECISION_THRESHOLD, accuracy
from oddsmith.operators.roc import roc_auc
from oddsmith.operators.splits import SPLIT
from oddsmith.plans.subscribers.features import KEY, LABEL
from oddsmith.plans.subscribers.modelling import (
    FEATURES,
    FOLDS,
    C_VALUES,
    build_subscriber_folds,
)
from oddsmith.sources import files
from oddsmith.sources.outputs import Outputs


@storing_job
def subscriber_held_out_scoring(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    subscribers: str | None = None,
    fold: str = "fold",
    learner: Estimator | str | None = None,
    grid: Mapping[str, Sequence] | None = None,
) -> DataFrame:
    """Tune and save an encoder and classifier `pipeline`, and return held-out subscriber scores.

    `learner` is an MLlib classifier or its class name, and `grid` is its hyperparameter grid; the
    default is logistic regression over `C_VALUES`. `subscribers` is the path to a Parquet table of
    cleaned rows whose `fold` column is zero-based and null for test rows; if omitted, folds are
    assigned randomly. If any fold is missing a class, tuning is skipped and the result is empty.
    """
    outputs = Outputs.at(spark, output)
    if learner is None:
        learner, grid = ExactLogistic(), grid or {"c": list(map(float, C_VALUES))}
    learner, grid = (
        resolve_name(learner)() if isinstance(learner, str) else learner
    ), grid or {}
    df = (
        spark.read.parquet(subscribers)
        if subscribers
        else _with_folds(spark, tables, fold)
    )
    df = df.select(KEY, F.col(fold).cast("int"), LABEL, *FEATURES.columns)
    train_df = df.filter(F.isnotnull(fold))
    test_df = df.filter(F.isnull(fold))

    classes_per_fold = dict(
        train_df.groupBy(fold).agg(F.count_distinct(LABEL)).collect()
    )
    if len(classes_per_fold) < 2 or classes_per_fold != dict.fromkeys(
        range(len(classes_per_fold)), 2
    ):
        placeholder_params = {name: values[0] for name, values in grid.items()}
        return _build_offer_decisions(
            df.limit(0).withColumn(SCORE, F.lit(0.0)), fold, placeholder_params
        )

    learner = learner.copy({learner.labelCol: LABEL})
    cv_result = tune_pipeline(
        train_df, FEATURES, learner, grid, fold, len(classes_per_fold)
    )
    candidate_scores = [
        params | {"mean_auc": auc}
        for params, auc in zip(cv_result.candidates, cv_result.mean_aucs)
    ]
    files.write_json_file(spark, outputs.path("candidates.json"), candidate_scores)
    cv_result.refitted.write().overwrite().save(outputs.path("pipeline"))

    test_scores = score_pipeline(PipelineModel.load(outputs.path("pipeline")), test_df)
    scores = cv_result.held_out_scores(train_df, fold).unionByName(test_scores)
    offers = outputs.table(
        "scores", _build_offer_decisions(scores, fold, cv_result.best)
    )
    for metric_fn in (accuracy, roc_auc):
        metrics = metric_fn(
            offers.filter(F.col("stage") == "test"), LABEL, "probability"
        )
        outputs.report(f"test_{metric_fn.__name__}", metrics)
    return offers


def _with_folds(spark: SparkSession, tables: str, fold: str) -> DataFrame:
    fold_index = F.regexp_substr(SPLIT, F.lit("[0-9]+"))
    return build_subscriber_folds(spark, tables, FOLDS).rows.withColumn(
        fold, fold_index
    )


def _build_offer_decisions(
    scores: DataFrame, fold: str, params: Mapping[str, object]
) -> DataFrame:
    stage = F.coalesce(
        F.concat(F.lit("fold"), F.col(fold).cast("string")), F.lit("test")
    )
    return scores.select(
        KEY,
        stage.alias("stage"),
        LABEL,
        *(F.lit(value).alias(name) for name, value in params.items()),
        F.col(SCORE).alias("probability"),
        (F.col(SCORE) >= DECISION_THRESHOLD).alias("send_offer"),
    )
