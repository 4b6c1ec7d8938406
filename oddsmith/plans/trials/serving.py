"""Request scoring for the conversion service."""

from pyspark.sql import DataFrame, SparkSession

from oddsmith.functions.bands import CONVERSION_RISK
from oddsmith.jobs import storing_job
from oddsmith.models.bundle import load_model
from oddsmith.models.scoring import STATUS, parse_requests, score_classifier
from oddsmith.plans.requests.handling import (
    Responder,
    publish,
    responses,
    service_requests,
)
from oddsmith.sources.outputs import Outputs


def load_conversion_responder(
    spark: SparkSession, model_path: str, *passthrough_cols: str
) -> Responder:
    """Load a saved model and return a request handler whose responses include `passthrough_cols`."""
    classifier = load_model(spark, model_path)

    def respond(requests: DataFrame) -> DataFrame:
        return responses(
            score_classifier(parse_requests(requests), classifier, CONVERSION_RISK),
            *passthrough_cols,
            STATUS,
            "probability as conversion_probability",
            "decision as will_convert",
            "risk_level",
            "recommendation",
        )

    return respond


@storing_job
def trial_conversion_scoring(
    spark: SparkSession, tables: str, model: str, output: str | None = None
) -> DataFrame:
    """Score partial trial records with the saved `model`, and flag those that need outreach."""
    responses_df = load_conversion_responder(spark, model)(
        service_requests(spark, tables, "conversion")
    )
    return publish(responses_df, Outputs.at(spark, output))
