"""Request scoring for the churn service."""

from pyspark.sql import DataFrame, SparkSession

from oddsmith.functions.bands import CHURN_RISK
from oddsmith.jobs import storing_job
from oddsmith.models.bundle import load_model
from oddsmith.models.scoring import STATUS, parse_requests, score_classifier
from oddsmith.plans.requests.handling import (
    Responder,
    publish,
    responses,
    service_requests,
)
from oddsmith.plans.user_churn.features import FEATURES
from oddsmith.sources.outputs import Outputs

# Defaults for features missing from a request. They represent an active user with one role.
DEFAULTS = dict.fromkeys(FEATURES, 0) | {
    "account_active": 1,
    "signup_hour": 12,
    "signup_day_of_week": 1,
    "signup_month": 1,
    "last_login_hour": 12,
    "last_login_day_of_week": 1,
    "workspace_count": 1,
    "organization_count": 1,
    "role_count": 1,
}


def _parse_churn_requests(requests: DataFrame) -> DataFrame:
    return parse_requests(requests, allow_empty=False)


def parsed_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Read and parse the churn service's requests, rejecting those with an empty payload."""
    return _parse_churn_requests(service_requests(spark, tables, "churn"))


def load_churn_responder(
    spark: SparkSession, model_path: str, *passthrough_cols: str
) -> Responder:
    """Load a saved model and return a request handler whose responses include `passthrough_cols`."""
    classifier = load_model(spark, model_path)

    def respond(requests: DataFrame) -> DataFrame:
        return responses(
            score_classifier(
                _parse_churn_requests(requests), classifier, CHURN_RISK, DEFAULTS
            ),
            *passthrough_cols,
            STATUS,
            "defaults_used",
            "probability as churn_probability",
            "decision as will_churn",
            "risk_level",
            "recommendation",
        )

    return respond


@storing_job
def user_churn_scoring(
    spark: SparkSession, tables: str, model: str, output: str | None = None
) -> DataFrame:
    """Score user records with the saved churn `model`, and add a risk level and recommendation."""
    respond = load_churn_responder(spark, model)
    return publish(
        respond(service_requests(spark, tables, "churn")), Outputs.at(spark, output)
    )
