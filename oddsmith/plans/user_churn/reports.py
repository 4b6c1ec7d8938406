"""Exploratory reports comparing churned and active users."""

from pyspark.sql import DataFrame, SparkSession

from oddsmith.jobs import job
from oddsmith.operators.association import class_mean_gap, target_correlation
from oddsmith.operators.distributions import box_stats
from oddsmith.operators.rates import group_risk
from oddsmith.plans.user_churn.features import FEATURES, LABEL, read_churn_features
from oddsmith.runtime import materialize

ENGAGEMENT_FEATURES = (
    "login_count",
    "fail_login_count",
    "days_since_signup",
    "days_since_last_login",
    "workspace_count",
    "organization_count",
    "role_count",
    "login_frequency",
    "profile_completeness",
)
FLAG_FEATURES = (
    "account_active",
    "mfa_enabled",
    *(name for name in FEATURES if name.startswith(("is_", "has_"))),
)


@job
def churn_box_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute box plot statistics for each engagement feature, grouped by churn label."""
    stats = box_stats(read_churn_features(spark, tables), ENGAGEMENT_FEATURES, [LABEL])
    return stats.withColumnRenamed("n_values", "n_users")


@job
def churn_feature_contrast(spark: SparkSession, tables: str) -> DataFrame:
    """Compare feature means of churned and active users, ranked by absolute correlation with churn."""
    users = materialize(read_churn_features(spark, tables).select(LABEL, *FEATURES))
    renames = {"mean_negative": "mean_active", "mean_positive": "mean_churned"}
    mean_gaps = class_mean_gap(users, FEATURES, LABEL).withColumnsRenamed(renames)
    return mean_gaps.join(
        target_correlation(users, FEATURES, LABEL, by_abs=True), "feature"
    )


@job
def churn_flag_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the churn rate for each account flag value, and its ratio to the overall rate."""
    return group_risk(
        read_churn_features(spark, tables), FLAG_FEATURES, LABEL
    ).selectExpr(
        "feature",
        "int(category) as flag",
        "n_rows as n_users",
        "rate as churn_rate",
        "risk",
    )
