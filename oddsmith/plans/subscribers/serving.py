"""Request scoring for the subscriber service."""

from pyspark.sql import DataFrame, SparkSession

from oddsmith.jobs import storing_job
from oddsmith.models.bundle import load_model
from oddsmith.models.dataset import SCORE
from oddsmith.models.scoring import STATUS, parse_requests, score_requests
from oddsmith.operators.classification import DECISION_THRESHOLD
from oddsmith.plans.requests.handling import publish, responses, service_requests
from oddsmith.sources.outputs import Outputs


@storing_job
def subscriber_offer_scoring(
    spark: SparkSession, tables: str, model: str, output: str | None = None
) -> DataFrame:
    """Score subscriber requests with the saved `model`, and select retention offer recipients."""
    outputs = Outputs.at(spark, output)
    classifier = load_model(spark, model)
    responses_df = responses(
        score_requests(
            parse_requests(service_requests(spark, tables, "subscriber")), classifier
        ),
        STATUS,
        f"{SCORE} as churn_probability",
        f"{SCORE} >= {DECISION_THRESHOLD} as send_offer",
    )
    scored = (
        publish(responses_df, outputs).dropna(subset="churn_probability").drop(STATUS)
    )
    outputs.table("offers", scored.filter("send_offer").select("request_id"))
    return scored
