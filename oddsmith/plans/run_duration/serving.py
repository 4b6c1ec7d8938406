"""Score requests to the run duration service."""

from pyspark.sql import DataFrame, SparkSession

from oddsmith.jobs import storing_job
from oddsmith.models.bundle import load_model
from oddsmith.models.scoring import STATUS, parse_requests, score_regressor
from oddsmith.plans.requests.handling import (
    Responder,
    publish,
    responses,
    service_requests,
)
from oddsmith.plans.run_duration.features import FEATURES
from oddsmith.sources.outputs import Outputs

# Defaults for features missing from a request, describing a small report run at noon on a Tuesday.
FEATURE_DEFAULTS = dict.fromkeys(FEATURES, 0) | {
    "start_hour": 12,
    "day_of_week": 2,
    "month": 6,
    "is_business_hours": 1,
    "total_blocks": 5,
    "sql_blocks": 1,
    "email_blocks": 1,
    "historical_run_count": 10,
    "historical_avg_duration": 10,
    "historical_median_duration": 8,
    "historical_stddev_duration": 5,
    "historical_failure_rate": 0.05,
}


def _parse_duration_requests(requests: DataFrame) -> DataFrame:
    return parse_requests(requests, null_is_empty=True)


def read_parsed_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Read and parse duration requests. An empty object or `null` body uses all defaults."""
    return _parse_duration_requests(service_requests(spark, tables, "duration"))


def load_duration_responder(
    spark: SparkSession, model_dir: str, *keep_cols: str
) -> Responder:
    """Build a responder from a saved model. `keep_cols` are passed through to the responses."""
    regressor = load_model(spark, model_dir)

    def respond(requests: DataFrame) -> DataFrame:
        return responses(
            score_regressor(
                _parse_duration_requests(requests), regressor, FEATURE_DEFAULTS
            ),
            *keep_cols,
            STATUS,
            "defaults_used",
            "predicted_duration",
            "duration_category",
            "duration_description",
            "recommendation",
        )

    return respond


@storing_job
def run_duration_scoring(
    spark: SparkSession, tables: str, model: str, output: str | None = None
) -> DataFrame:
    """Predict run duration per request with the saved `model` and add scheduling advice."""
    respond = load_duration_responder(spark, model)
    return publish(
        respond(service_requests(spark, tables, "duration")), Outputs.at(spark, output)
    )
