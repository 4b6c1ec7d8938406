"""Exploratory analysis of lead features and evaluation of the sales lead score as a classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions.decisions import linear_score
from oddsmith.functions.text import normalize_text
from oddsmith.jobs import job
from oddsmith.operators import classification, roc
from oddsmith.operators.association import correlation_matrix, mutual_information
from oddsmith.plans.leads.features import (
    CATEGORICAL_FEATURES,
    KEY,
    LABEL,
    NUMERIC_FEATURES,
    clean_leads,
    load_labelled_leads,
)

RATING = "lead_score"
ALL_SOURCES = "ALL"
# The sales heuristic, expressed as the weights and intercept of a logistic model.
BASELINE_COEFFICIENTS = ({"lead_score": 4, "interaction_count": 0.5}, -3)


def _read_leads_with_source(spark: SparkSession, tables: str) -> DataFrame:
    source = F.coalesce(normalize_text("lead_source"), F.lit("NA"))
    return load_labelled_leads(spark, tables).withColumn("source", source)


@job
def lead_feature_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the numeric features by their univariate ROC AUC for predicting conversion."""
    return roc.feature_auc(load_labelled_leads(spark, tables), NUMERIC_FEATURES, LABEL)


@job
def lead_correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the correlation matrix of the cleaned leads' numeric features and label."""
    return correlation_matrix(clean_leads(spark, tables), [*NUMERIC_FEATURES, LABEL])


@job
def lead_mutual_information(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the cleaned leads' categorical features by mutual information with conversion."""
    return mutual_information(clean_leads(spark, tables), CATEGORICAL_FEATURES, LABEL)


@job
def lead_confusion_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the lead score's confusion matrix, accuracy, precision and recall per source."""
    return classification.precision_recall(
        _read_leads_with_source(spark, tables), LABEL, RATING, ["source"]
    )


@job
def lead_classification_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report the lead score's precision, recall, F1 and support per class, with averages."""
    return classification.classification_report(
        load_labelled_leads(spark, tables), LABEL, RATING
    )


@job
def lead_threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate 101 lead score thresholds and flag the best F1 and precision-recall crossover."""
    sweep = classification.threshold_sweep(
        load_labelled_leads(spark, tables), LABEL, RATING
    )
    return classification.best_threshold(sweep).drop("baseline_accuracy")


@job
def lead_sweep_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the AUC per source from a 101-threshold ROC curve, in a single scan."""
    sweep = classification.threshold_sweep(
        _read_leads_with_source(spark, tables), LABEL, RATING, ["source"]
    )
    with_both_classes = sweep.filter(F.col("tp") + F.col("fn") > 0).dropna(subset="fpr")
    endpoints = (
        F.struct(F.lit(rate).alias("fpr"), F.lit(rate).alias("recall"))
        for rate in (0.0, 1.0)
    )
    points = F.inline(F.array(F.struct("fpr", "recall"), *endpoints))
    return roc.curve_area(
        with_both_classes.select("source", points), "fpr", "recall", ["source"]
    )


@job
def lead_roc_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the lead score's exact ROC curve and AUC, dropping redundant points."""
    return roc.roc_curve(load_labelled_leads(spark, tables), LABEL, RATING)


@job
def lead_auc_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the lead score's exact AUC per source and overall."""
    source_groups = F.explode(F.array("source", F.lit(ALL_SOURCES)))
    leads = _read_leads_with_source(spark, tables).withColumn("source", source_groups)
    return roc.roc_auc(leads, LABEL, RATING, ["source"])


@job
def lead_sampled_auc(
    spark: SparkSession, tables: str, pairs: int = 50_000, seed: int = 1
) -> DataFrame:
    """Estimate the lead score's AUC from random pairs of a converted and an unconverted lead."""
    return roc.sampled_pair_auc(
        load_labelled_leads(spark, tables), KEY, LABEL, RATING, pairs, seed
    )


@job
def lead_baseline_curves(spark: SparkSession, tables: str, seed: int = 1) -> DataFrame:
    """Compute the ROC curves of a random and an ideal classifier as baselines for comparison."""
    return roc.baseline_curves(load_labelled_leads(spark, tables), KEY, LABEL, seed)


@job
def lead_log_loss(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the log loss and accuracy of the sales heuristic per source."""
    logit = linear_score(*BASELINE_COEFFICIENTS)
    losses = classification.logit_loss(
        _read_leads_with_source(spark, tables), LABEL, logit, ["source"]
    )
    return losses.withColumnRenamed("n_rows", "n_leads")
