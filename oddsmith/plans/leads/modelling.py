"""Training, cataloguing and feature ablation for linear lead conversion models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.jobs import job
from oddsmith.models.bundle import (
    load_model_cards,
    save_encoder,
    save_model,
    build_training_record,
)
from oddsmith.models.dataset import SCORE, Dataset, Fit, Untrained
from oddsmith.models.encoding import Features, encode_features, fit_encoders
from oddsmith.models.evaluation import ACCURACY, AUC, evaluate
from oddsmith.models.logistic import Logistic
from oddsmith.models.perceptron import fit_perceptron
from oddsmith.models.selection import cross_validate, feature_elimination
from oddsmith.models.training import train_pipeline
from oddsmith.operators.classification import prediction_audit
from oddsmith.operators.cleaning import binarize_label
from oddsmith.operators.ordering import is_highest
from oddsmith.operators.splits import SPLIT, check_splits, kfold_assign, random_split
from oddsmith.plans.leads.features import (
    CATEGORICAL_FEATURES,
    KEY,
    LABEL,
    NUMERIC_FEATURES,
    clean_leads,
    load_labelled_leads,
)
from oddsmith.runtime import materialize
from oddsmith.sources.outputs import Outputs

SPLIT_SEED = 42
FEATURES = Features(NUMERIC_FEATURES, CATEGORICAL_FEATURES)
LOGISTIC = Logistic(c=1.0, penalize_intercept=True)


def lead_dataset(spark: SparkSession, tables: str) -> Dataset:
    """Build a dataset of cleaned leads with a random train/validation/test split."""
    leads_df = random_split(clean_leads(spark, tables), KEY, SPLIT_SEED)
    return Dataset(materialize(leads_df), KEY, LABEL, FEATURES)


@job
def lead_feature_encoding(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit a one-hot feature encoder on the training split only, save it and encode all leads."""
    leads_df = random_split(clean_leads(spark, tables), KEY, SPLIT_SEED)
    (encoder,) = fit_encoders(leads_df, FEATURES, [F.col(SPLIT) == "train"])
    save_encoder(spark, encoder, Outputs.at(spark, output).folder)
    return encode_features(leads_df, encoder, [KEY, SPLIT])


@job
def lead_conversion_training(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit and save the logistic conversion model, then audit its validation predictions."""
    dataset = lead_dataset(spark, tables)
    check_splits(dataset.rows, KEY)
    scored_df = train_pipeline(
        dataset, LOGISTIC, [ACCURACY, AUC], Outputs.at(spark, output)
    ).predictions
    return prediction_audit(
        scored_df.filter(F.col(SPLIT) == "val").dropna(), KEY, LABEL, SCORE
    )


@job
def lead_model_catalog(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    strengths: Sequence[float] = (0.01, 0.1, 1, 10, 100),
) -> DataFrame:
    """Save a conversion model per `c` in `strengths` and select the best from the model cards."""
    outputs = Outputs.at(spark, output)
    dataset = lead_dataset(spark, tables)
    fit_specs = [Fit(LOGISTIC.with_settings(c=float(c)), FEATURES) for c in strengths]
    model_dirs = []
    for result in evaluate(dataset, fit_specs, ACCURACY, AUC):
        if not isinstance(result.model, Untrained):
            model_dirs.append(outputs.path(f"models/c_{result.fit.learner.c}"))
            record = build_training_record(dataset, result.fit.learner, result.scores)
            save_model(spark, result.model, model_dirs[-1], record)
    catalog_df = load_model_cards(spark, model_dirs).selectExpr(
        "double(parameters.c) as c",
        "encoded_features as feature_names",
        "n_features",
        "rows.train as train_rows",
        "metrics.val.accuracy as val_accuracy",
        "metrics.val.auc as val_auc",
    )
    return catalog_df.withColumn("is_best", is_highest("val_accuracy", "c"))


@job
def lead_penalty_cross_validation(
    spark: SparkSession,
    tables: str,
    strengths: Sequence[float] = (1e-6, 1e-3, 1),
    folds: int = 5,
) -> DataFrame:
    """Select the conversion model's `c` from `strengths` by cross-validated AUC."""
    leads_df = kfold_assign(
        clean_leads(spark, tables), KEY, folds, SPLIT_SEED, hold_out_test=True
    )
    dataset = Dataset(materialize(leads_df), KEY, LABEL, FEATURES)
    return cross_validate(dataset, LOGISTIC, {"c": strengths}, AUC, folds)


@job
def lead_feature_elimination(
    spark: SparkSession,
    tables: str,
    candidates: Sequence[str] = ("industry", "employment_status", "lead_score"),
) -> DataFrame:
    """Measure the drop in validation accuracy when each candidate feature is removed."""
    return feature_elimination(
        lead_dataset(spark, tables), LOGISTIC, candidates, ACCURACY
    ).dropna()


@job
def lead_perceptron(spark: SparkSession, tables: str, epochs: int = 50) -> DataFrame:
    """Train a perceptron on lead score and interactions; return updates and weights per epoch."""
    leads_df = binarize_label(
        load_labelled_leads(spark, tables), LABEL, 1, codes=(-1, 1)
    )
    history_df = fit_perceptron(
        leads_df, KEY, ["lead_score", "interaction_count"], LABEL, epochs=epochs
    )
    return history_df.selectExpr(
        "epoch",
        "n_groups",
        "n_updates",
        "weights[0] as bias",
        "weights[1] as score_weight",
        "weights[2] as interaction_weight",
    )
