"""The run duration dataset: point-in-time features as of the start of each timed run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from oddsmith.jobs import job, storing_job
from oddsmith.operators.derived import calendar_features, pseudonymize
from oddsmith.operators.expanding import expanding_history
from oddsmith.operators.joins import join_lookup
from oddsmith.operators.relations import child_composition
from oddsmith.operators.reshaping import column_names, conform_to_schema
from oddsmith.plans.run_log.selections import select_timed_runs
from oddsmith.sources.outputs import Outputs
from oddsmith.sources.tables import read_table

INPUT_TABLES = ("runs", "blocks")
SCHEMA = """
    run_id bigint, page_hash string, workspace_hash string, run_status string,
    duration_seconds double,
    start_hour int, day_of_week int, month int, is_weekend int, is_business_hours int,
    total_blocks int, sql_blocks int, tableau_blocks int, email_blocks int, slack_blocks int,
    parameter_blocks int, code_blocks int, plotly_blocks int, kpi_blocks int, api_blocks int,
    writeback_blocks int, conditional_blocks int, loop_blocks int, ai_blocks int,
    storage_blocks int,
    historical_run_count bigint, historical_avg_duration double, historical_median_duration double,
    historical_stddev_duration double, historical_failure_rate double"""
KEY, TARGET = "run_id", "duration_seconds"
NON_FEATURE_COLUMNS = (KEY, "page_hash", "workspace_hash", "run_status", TARGET)
FEATURES = tuple(
    name for name in column_names(SCHEMA) if name not in NON_FEATURE_COLUMNS
)

# Each `<type>_blocks` column counts blocks of that type; SFTP blocks count as storage.
BLOCK_GROUPS = {
    name: [name.removesuffix("_blocks")]
    for name in FEATURES
    if name.endswith("_blocks") and name != "total_blocks"
} | {"storage_blocks": ["storage", "sftp"]}
CALENDAR_FEATURES = {
    "start_date": "date",
    "start_hour": "hour",
    "day_of_week": "day_of_week",
    "month": "month",
    "is_weekend": "is_weekend",
    "is_business_hours": "is_business_hours",
}


def _with_history(runs: DataFrame, median_error: float = 0.0) -> DataFrame:
    return expanding_history(
        runs, KEY, "report_id", "started_at", "failed", TARGET, median_error
    )


def with_block_counts(runs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add the block counts of each run's report."""
    block_counts = child_composition(
        blocks, "report_id", "block_type", BLOCK_GROUPS, "total_blocks"
    )
    return join_lookup(runs, block_counts, ["report_id"]).fillna(
        0, ["total_blocks", *BLOCK_GROUPS]
    )


def build_duration_features(
    runs: DataFrame, blocks: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Build one row per timed run, conforming to `SCHEMA`, with report and workspace IDs hashed.

    `keep_cols` lists additional run columns to retain, such as `start_date`.
    """
    df = _with_history(
        select_timed_runs(runs, "report_id", "workspace_id", "started_at", "run_status")
    )
    df = with_block_counts(df, blocks)
    df = pseudonymize(df, {"report_id": "page_hash", "workspace_id": "workspace_hash"})
    return conform_to_schema(
        calendar_features(df, "started_at", CALENDAR_FEATURES), SCHEMA, keep_cols
    )


def read_duration_features(
    spark: SparkSession, tables: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Read the input tables from the `tables` directory and apply `build_duration_features`."""
    return build_duration_features(
        *(read_table(spark, tables, name) for name in INPUT_TABLES), keep_cols
    )


@storing_job
def run_duration_features(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export timing features, block counts and statistics over all prior runs as CSV."""
    features = read_duration_features(spark, tables)
    return Outputs.at(spark, output).extract("run_duration_features", features)


@job
def history_median_approx(
    spark: SparkSession, tables: str, error: float = 0.005
) -> DataFrame:
    """For each run, estimate the median duration of its report's prior runs to within `error`."""
    runs = select_timed_runs(
        read_table(spark, tables, "runs"), "report_id", "started_at"
    )
    return _with_history(runs, error).selectExpr(
        KEY,
        "report_id",
        "historical_run_count",
        "historical_median_duration as approx_median",
    )
