"""Score lead service requests with the model version specified in each request."""

from pyspark.sql import DataFrame, SparkSession

from oddsmith.jobs import storing_job
from oddsmith.models.bundle import load_versions, save_model
from oddsmith.models.dataset import SCORE
from oddsmith.models.encoding import Encoder
from oddsmith.models.linear import LinearModel
from oddsmith.models.scoring import STATUS, parse_requests, score_by_version
from oddsmith.plans.requests.handling import (
    Responder,
    publish,
    responses,
    service_requests,
)
from oddsmith.runtime import fresh_folder
from oddsmith.sources.outputs import Outputs

DEFAULT_VERSION = "v1"
PROBABILITY = "conversion_probability"
# The intercept and weights of the logistic models that ship with the service.
BUILTIN_MODEL_VERSIONS = {
    "v1": {
        "intercept": -1.2,
        "number_of_courses_viewed": 0.4,
        "annual_income": 0.000008,
        "lead_source=paid_ads": -0.6,
        "lead_source=word_of_mouth": 0.9,
    },
    "v2": {
        "intercept": -1.0,
        "number_of_courses_viewed": 0.45,
        "annual_income": 0.000005,
        "lead_source=paid_ads": -0.7,
        "lead_source=word_of_mouth": 0.8,
        "lead_source=newsletter": 0.1,
    },
}


def save_builtin_models(spark: SparkSession, models_dir: str) -> str:
    """Save each built-in model as a bundle at `<models_dir>/<version>` and return `models_dir`."""
    for version, coefficients in BUILTIN_MODEL_VERSIONS.items():
        weights = {
            name: weight for name, weight in coefficients.items() if name != "intercept"
        }
        model = LinearModel(
            Encoder.from_names(weights), coefficients["intercept"], weights, "sigmoid"
        )
        save_model(spark, model, f"{models_dir}/{version}", {"model_type": "Logistic"})
    return models_dir


def load_lead_responder(
    spark: SparkSession, models: str | None, *keep_cols: str
) -> Responder:
    """Build a responder from all versions in `models`, defaulting to the built-in models."""
    models_dir = models or save_builtin_models(
        spark, fresh_folder(spark, "lead-models")
    )
    versions = load_versions(spark, models_dir)

    def respond(requests: DataFrame) -> DataFrame:
        scored = score_by_version(parse_requests(requests), versions, DEFAULT_VERSION)
        return responses(
            scored, *keep_cols, "model_version", STATUS, f"{SCORE} as {PROBABILITY}"
        )

    return respond


@storing_job
def lead_scoring_by_version(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Score each lead request with its requested model version.

    `models` is a directory with one saved model per version. Saving a new version there deploys it.
    """
    responses_df = load_lead_responder(spark, models)(
        service_requests(spark, tables, "lead")
    )
    return publish(responses_df, Outputs.at(spark, output))
