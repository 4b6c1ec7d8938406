"""Streaming jobs that incrementally update aggregate tables from the run log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions.values import zero_if_null
from oddsmith.jobs import storing_job
from oddsmith.plans.run_log.selections import finished_runs, select_timed_runs
from oddsmith.sources.keyed_table import KeyedTable
from oddsmith.sources.outputs import Outputs
from oddsmith.sources.tables import stream_table
from oddsmith.streaming.runner import run_stream


def _stream_upserts(
    agg_df: DataFrame,
    keys: Sequence[str],
    path: str,
    checkpoint: str | None,
    interval: str | None,
) -> DataFrame:
    """Upsert each micro-batch's updated aggregates into the table at `path`; return the table."""
    table = KeyedTable(agg_df.sparkSession, path, agg_df.schema, keys)
    checkpoint = checkpoint or f"{path}.checkpoint"
    run_stream(agg_df, lambda batch_df, _: table.upsert(batch_df), checkpoint, interval)
    return table.read()


@storing_job
def daily_failure_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    checkpoint: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain daily run counts and failure rates per workspace, including late-arriving runs."""
    runs_df = stream_table(spark, tables, "runs", files_per_batch)
    keys = ["workspace_id", "run_date"]
    daily_stats_df = (
        finished_runs(
            runs_df, "workspace_id", F.to_date("started_at").alias("run_date")
        )
        .groupBy(*keys)
        .agg(F.count("*").alias("n_runs"), F.sum("failed").alias("n_failed"))
        .withColumn("failure_rate", F.col("n_failed") / F.col("n_runs"))
    )
    path = Outputs.at(spark, output).path("daily_failures")
    return _stream_upserts(daily_stats_df, keys, path, checkpoint, every)


@storing_job
def report_history_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    checkpoint: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each report's historical features for use in its next scoring request."""
    runs_df = stream_table(spark, tables, "runs", files_per_batch)
    succeeded_at = F.when(F.col("run_status") == "success", F.col("started_at"))
    history_df = (
        select_timed_runs(
            runs_df, "report_id", "started_at", succeeded_at.alias("succeeded_at")
        )
        .groupBy("report_id")
        .agg(
            F.count("*").alias("historical_run_count"),
            F.avg("duration_seconds").alias("historical_avg_duration"),
            zero_if_null(F.stddev_samp("duration_seconds")).alias(
                "historical_stddev_duration"
            ),
            F.avg("failed").alias("historical_failure_rate"),
            F.max("started_at").alias("last_started_at"),
            F.max("succeeded_at").alias("last_success_at"),
        )
    )
    path = Outputs.at(spark, output).path("report_history")
    return _stream_upserts(history_df, ["report_id"], path, checkpoint, every)
