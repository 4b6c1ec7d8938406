"""Reports on the request payloads that clients send."""

from pyspark.sql import DataFrame, SparkSession

from oddsmith.jobs import job
from oddsmith.models.scoring import feature_origins
from oddsmith.plans.requests.handling import service_requests
from oddsmith.plans.run_duration import serving as duration
from oddsmith.plans.user_churn import serving as churn
from oddsmith.sources.json_lines import parse_json_records

LEAD_RECORD_SCHEMA = (
    "lead_source string, number_of_courses_viewed int, annual_income double"
)


@job
def request_feature_defaults(spark: SparkSession, tables: str) -> DataFrame:
    """Apply defaults to churn and duration requests; tag each value as sent, zeroed or default."""
    keep_cols = ["request_id", "service"]
    return feature_origins(
        churn.parsed_requests(spark, tables), churn.DEFAULTS, keep_cols
    ).unionByName(
        feature_origins(
            duration.read_parsed_requests(spark, tables),
            duration.FEATURE_DEFAULTS,
            keep_cols,
        )
    )


@job
def lead_request_records(spark: SparkSession, tables: str) -> DataFrame:
    """Parse lead requests into a typed table for analysis, flagging malformed records."""
    requests = service_requests(spark, tables, "lead").select("request_id", "body")
    return parse_json_records(requests, LEAD_RECORD_SCHEMA).drop("body")
