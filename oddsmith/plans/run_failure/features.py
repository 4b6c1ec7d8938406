"""Point-in-time features for failure prediction, as of the start of each finished run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions.values import finite_or_null, normalize_flag
from oddsmith.jobs import storing_job
from oddsmith.operators.derived import calendar_features, pseudonymize
from oddsmith.operators.history import lookback_history
from oddsmith.operators.joins import join_lookup
from oddsmith.operators.relations import child_composition, child_type_list
from oddsmith.operators.reshaping import column_names, conform_to_schema
from oddsmith.plans.run_log.selections import finished_runs
from oddsmith.sources.outputs import Outputs
from oddsmith.sources.tables import read_table

INPUT_TABLES = ("runs", "blocks", "workspace_objects")
SCHEMA = """
    execution_id bigint, report_hash string, workspace_hash string, execution_date date,
    duration_seconds double, failed int,
    num_blocks int, num_sql_blocks int, num_writeback_blocks int, num_viz_blocks int,
    num_tableau_blocks int, num_email_blocks int, num_slack_blocks int, num_api_blocks int,
    num_sftp_blocks int, num_storage_blocks int, num_control_blocks int, num_parameters int,
    num_databases int,
    historical_failure_count bigint, historical_executions bigint, historical_failure_rate double,
    avg_historical_duration double, hours_since_last_success double,
    hour_of_day int, day_of_week int, is_weekend int, is_business_hours int,
    is_rerun int, is_scheduled int, database_types string"""
KEY, LABEL = "execution_id", "failed"
# Exclude IDs, the date, and the duration, which is known only after the run.
NON_FEATURE_COLUMNS = (
    KEY,
    "report_hash",
    "workspace_hash",
    "execution_date",
    "duration_seconds",
)
NUMERIC_FEATURES = [
    name
    for name in column_names(SCHEMA)
    if name not in (*NON_FEATURE_COLUMNS, LABEL, "database_types")
]
STRUCTURE_COUNTS = [name for name in NUMERIC_FEATURES if name.startswith("num_")]

# Block types included in each count column.
BLOCK_GROUPS = {
    "num_sql_blocks": ["sql"],
    "num_writeback_blocks": ["writeback"],
    "num_viz_blocks": ["plotly", "table", "kpi"],
    "num_tableau_blocks": ["tableau"],
    "num_email_blocks": ["email"],
    "num_slack_blocks": ["slack"],
    "num_api_blocks": ["api"],
    "num_sftp_blocks": ["sftp"],
    "num_storage_blocks": ["storage"],
    "num_control_blocks": ["conditional", "loop"],
    "num_parameters": ["parameter"],
}
CALENDAR_FEATURES = {
    "execution_date": "date",
    "hour_of_day": "hour",
    "day_of_week": "day_of_week",
    "is_weekend": "is_weekend",
    "is_business_hours": "is_business_hours",
}


def with_report_structure(
    runs: DataFrame, blocks: DataFrame, objects: DataFrame
) -> DataFrame:
    """Enrich each run with its report's block counts, connection count and database types."""
    connections = (
        blocks.selectExpr("report_id", "connection_id as object_id").dropna().distinct()
    )
    database_counts = connections.groupBy("report_id").agg(
        F.count("*").alias("num_databases")
    )
    connection_types = connections.join(
        objects.select("object_id", "db_type"), "object_id"
    )
    structure = (
        child_composition(blocks, "report_id", "block_type", BLOCK_GROUPS, "num_blocks")
        .join(database_counts, "report_id", "left")
        .join(
            child_type_list(connection_types, "report_id", "db_type", "database_types"),
            "report_id",
            "left",
        )
    )
    return join_lookup(runs, structure, ["report_id"]).fillna(0, STRUCTURE_COUNTS)


def build_failure_features(
    runs: DataFrame, blocks: DataFrame, objects: DataFrame
) -> DataFrame:
    """Build one row per finished run, conforming to `SCHEMA`, with hashed report and workspace IDs."""
    labeled_runs = finished_runs(
        runs,
        "report_id",
        "workspace_id",
        "started_at",
        finite_or_null("duration_seconds").alias("duration_seconds"),
        normalize_flag("is_rerun").alias("is_rerun"),
        normalize_flag("is_scheduled").alias("is_scheduled"),
    )
    features = lookback_history(
        labeled_runs,
        "report_id",
        "started_at",
        LABEL,
        "duration_seconds",
        success=F.col(LABEL) == 0,
    )
    features = calendar_features(
        with_report_structure(features, blocks, objects),
        "started_at",
        CALENDAR_FEATURES,
    )
    features = pseudonymize(
        features, {"report_id": "report_hash", "workspace_id": "workspace_hash"}
    )
    return conform_to_schema(features.withColumnRenamed("run_id", KEY), SCHEMA)


def read_failure_features(spark: SparkSession, tables: str) -> DataFrame:
    """Read the input tables from the `tables` directory and build the failure features."""
    return build_failure_features(
        *(read_table(spark, tables, name) for name in INPUT_TABLES)
    )


@storing_job
def run_failure_features(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export report structure, 60-day history and timing features of finished runs to CSV."""
    features = read_failure_features(spark, tables)
    return Outputs.at(spark, output).extract("run_failure_features", features)
