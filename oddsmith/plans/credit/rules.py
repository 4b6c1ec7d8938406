"""Interpretable credit models: hand-written rules, a decision stump and a shallow tree."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions.decisions import Rule, rule_classifier
from oddsmith.jobs import job
from oddsmith.models.dataset import Dataset, fit_model, assign_all_to_train
from oddsmith.models.inspection import indented_rules, tree_rules
from oddsmith.models.trees import Tree
from oddsmith.operators.stumps import split_search
from oddsmith.plans.credit.features import KEY, LABEL, credit_cleaning
from oddsmith.plans.credit.modelling import FEATURES
from oddsmith.sources.outputs import Outputs

HIGH_ASSETS_THRESHOLD = 6000
THRESHOLDS = {
    "assets": (0, 2000, 3000, 4000, 5000, 8000),
    "debt": (500, 1000, 2000, 3000),
}
# `min_gain` rejects splits whose gain is only floating-point rounding error.
INTERPRETABLE_TREE = Tree(max_depth=3, max_bins=1024, min_gain=1e-14)


@job
def credit_rule_decisions(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each application with hand-written rules, as a baseline for trained models."""
    rules = Rule(
        F.col("records") == "yes",
        then=Rule(F.col("job") == "partime", then="default", otherwise="ok"),
        otherwise=Rule(
            F.col("assets") > HIGH_ASSETS_THRESHOLD, then="ok", otherwise="default"
        ),
    )
    decisions_df = credit_cleaning(spark, tables).withColumn(
        "decision", rule_classifier(rules)
    )
    return decisions_df.selectExpr(
        KEY, "decision", "status", "decision = status as correct"
    )


@job
def credit_split_search(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate asset and debt thresholds to find the single split that best separates defaults."""
    labelled_df = credit_cleaning(spark, tables).dropna(subset="status")
    return split_search(labelled_df, THRESHOLDS, LABEL).selectExpr(
        "feature",
        "bigint(threshold) as threshold",
        "left_rows",
        "right_rows",
        "left_share as left_default_share",
        "right_share as right_default_share",
        "impurity",
        "is_best",
    )


@job
def credit_tree_rules(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit a shallow decision tree on all applications, export it as text and return its nodes."""
    dataset = Dataset(
        assign_all_to_train(credit_cleaning(spark, tables)), KEY, LABEL, FEATURES
    )
    rules_df = tree_rules(spark, fit_model(dataset, INTERPRETABLE_TREE))
    Outputs.at(spark, output).text("rules.txt", indented_rules(rules_df))
    return rules_df.selectExpr(
        "node",
        "feature",
        "threshold",
        "n_rows as n_loans",
        "bigint(total) as n_defaults",
        "value as default_share",
    )
