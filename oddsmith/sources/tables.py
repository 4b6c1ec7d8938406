"""Schemas, path resolution and readers for the input tables."""

import json

from pyspark.sql import DataFrame, SparkSession

from oddsmith.sources import files
from oddsmith.sources.delimited import read_csv
from oddsmith.sources.image_folder import read_image_folder

# Session config keys for CSV tables: a JSON list of strings to read as null (empty by default), and
# whether fields may contain line breaks. Files can only be split across tasks when multiline
# parsing is disabled.
CSV_NULL_TOKENS = "spark.oddsmith.csv.nullTokens"
CSV_MULTILINE = "spark.oddsmith.csv.multiline"
SCHEMAS = {
    "runs": """
        run_id bigint, report_id bigint, workspace_id bigint, started_at timestamp_ntz,
        duration_seconds double, run_status string, is_scheduled int, is_rerun int,
        error_message string, logged_at timestamp_ntz""",
    "workspace_objects": """
        object_id bigint, workspace_id bigint, kind string, title string,
        created_at timestamp_ntz, db_type string, is_active int""",
    "blocks": """
        block_id bigint, report_id bigint, workspace_id bigint, block_type string,
        connection_id bigint, content_json string, created_at timestamp_ntz""",
    "subscriptions": """
        subscription_id string, customer_id string, organization_id bigint, workspace_id bigint,
        customer_email string, accepted_terms int, created_at timestamp_ntz,
        trial_start timestamp_ntz, trial_end timestamp_ntz, first_paid_at timestamp_ntz,
        billing_status string""",
    "accounts": """
        user_id bigint, email string, first_name string, last_name string, avatar_url string,
        account_active int, mfa_enabled int, created_at timestamp_ntz,
        last_login_at timestamp_ntz, login_count int, fail_login_count int""",
    "memberships": """
        user_id bigint, workspace_id bigint, organization_id bigint, role_name string,
        invited_at timestamp_ntz, accepted_at timestamp_ntz""",
    "score_requests": """
        request_id bigint, received_at timestamp_ntz, service string, model_version string,
        body string""",
    "subscribers": """
        customerid string, gender string, seniorcitizen int, partner string, dependents string,
        phoneservice string, multiplelines string, internetservice string, onlinesecurity string,
        onlinebackup string, deviceprotection string, techsupport string, streamingtv string,
        streamingmovies string, contract string, paperlessbilling string, paymentmethod string,
        tenure int, monthlycharges double, totalcharges string, churn string""",
    "leads": """
        lead_id bigint, lead_source string, industry string, employment_status string,
        location string, number_of_courses_viewed int, annual_income double,
        interaction_count int, lead_score double, converted int""",
    "loans": """
        loan_id bigint, status int, home int, marital int, records int, job int, seniority int,
        age int, income bigint, assets bigint, debt bigint, amount bigint""",
    "cars": """
        car_id bigint, origin string, fuel_type string, engine_displacement double,
        horsepower double, vehicle_weight double, acceleration double, model_year int,
        fuel_efficiency_mpg double""",
    "photos": "file_path string, content binary",
    "photo_embeddings": "vector_id bigint, file_path string, embedding array<float>",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def table_path(spark: SparkSession, base_path: str, name: str) -> str:
    """Resolve a table's path under `base_path`: `name.parquet`, `name.csv` or `photos/`."""
    candidates = [f"{name}.parquet", name if name == "photos" else f"{name}.csv"]
    for candidate in candidates:
        if files.exists(spark, f"{base_path}/{candidate}"):
            return f"{base_path}/{candidate}"
    raise FileNotFoundError(
        f"The input '{name}' is absent: {base_path} has no {' or '.join(candidates)}"
    )


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, detecting the format from its path."""
    path = table_path(spark, base_path, name)
    if path.endswith(".parquet"):
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    if path.endswith(".csv"):
        null_tokens = json.loads(spark.conf.get(CSV_NULL_TOKENS, "[]"))
        multiline = json.loads(spark.conf.get(CSV_MULTILINE, "true"))
        return read_csv(
            spark, path, SCHEMAS[name], null_tokens=null_tokens, multiline=multiline
        )
    return read_image_folder(spark, path)


def stream_table(
    spark: SparkSession, base_path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's Parquet files as a stream, with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{base_path}/{name}.parquet"
    # The streaming file source accepts a folder or a glob, but not a plain path to a single file.
    return reader.parquet(
        f"{base_path}/{{{name}.parquet}}" if files.is_file(spark, path) else path
    )
