"""Incremental refresh of stored history features, with support for late-arriving runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions.times import timestamp_ntz_literal, month_start, add_days
from oddsmith.jobs import storing_job
from oddsmith.operators.history import LOOKBACK_DAYS, lookback_history
from oddsmith.operators.joins import join_lookup
from oddsmith.operators.reshaping import conform_to_schema
from oddsmith.plans.run_log.selections import finished_runs
from oddsmith.runtime import materialize
from oddsmith.sources.keyed_table import KeyedTable
from oddsmith.sources.outputs import Outputs
from oddsmith.sources.tables import read_table

HISTORY_SCHEMA = """
    run_id bigint, report_id bigint, started_at timestamp_ntz, failed int,
    historical_executions bigint, historical_failure_count bigint, merge_action string,
    start_month date"""
_COUNT_COLUMNS = ("historical_executions", "historical_failure_count")


def open_history_table(spark: SparkSession, location: str) -> KeyedTable:
    """Open the history feature table, keyed by `run_id` and partitioned by `start_month`."""
    return KeyedTable(spark, location, HISTORY_SCHEMA, ["run_id"], "start_month")


def merge_runs(table: KeyedTable, run_log: DataFrame, action: str = "inserted") -> None:
    """Upsert new finished runs, tagged with `action`, and the runs they affect, tagged `updated`.

    A new run affects only its report's runs in the next 60 days, and depends only on those in the
    previous 60 days. Only that range is read and recomputed; other month partitions are pruned.
    """
    time_bounds = {
        "reach_from": add_days(F.min("started_at"), -LOOKBACK_DAYS),
        "reach_to": add_days(F.max("started_at"), LOOKBACK_DAYS),
    }
    month_bounds = run_log.agg(*map(month_start, time_bounds.values())).first()
    stored_runs = table.read().filter(F.col("start_month").between(*month_bounds))
    unmatched_runs = finished_runs(run_log, "report_id", "started_at").join(
        stored_runs, "run_id", "left_anti"
    )
    new_runs = materialize(
        unmatched_runs.withColumn("start_month", month_start("started_at"))
    )
    if new_runs.isEmpty():
        return

    report_bounds = new_runs.groupBy("report_id").agg(
        F.min("started_at").alias("first_new"),
        *(bound.alias(name) for name, bound in time_bounds.items())
    )
    stored_in_range = (
        join_lookup(stored_runs, report_bounds, ["report_id"])
        .filter(F.col("started_at").between(*map(F.col, time_bounds)))
        .select(
            *new_runs.columns,
            "first_new",
            F.struct(*_COUNT_COLUMNS).alias("stored_counts")
        )
    )
    combined_runs = stored_in_range.unionByName(new_runs, allowMissingColumns=True)
    is_new = F.isnull("stored_counts")
    is_affected = F.col("started_at") > F.col("first_new")
    changes = (
        lookback_history(combined_runs, "report_id", "started_at", "failed")
        .filter(
            is_new
            | (is_affected & (F.struct(*_COUNT_COLUMNS) != F.col("stored_counts")))
        )
        .withColumn("merge_action", F.when(is_new, action).otherwise("updated"))
    )
    table.upsert(conform_to_schema(changes, HISTORY_SCHEMA))


@storing_job
def run_history_refresh(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    cutoff: str = "2025-12-01",
) -> DataFrame:
    """Backfill history for runs logged before `cutoff`, then merge in those logged since.

    Writes to the `run_history` table in the output directory. Runs already in the table are
    skipped, so the job is idempotent and safe to rerun after an interruption.
    """
    table = open_history_table(spark, Outputs.at(spark, output).path("run_history"))
    run_log = read_table(spark, tables, "runs")
    is_before_cutoff = F.col("logged_at") < timestamp_ntz_literal(cutoff)
    merge_runs(table, run_log.filter(is_before_cutoff), action="kept")
    merge_runs(table, run_log.filter(~is_before_cutoff))
    return table.read().select("run_id", "report_id", *_COUNT_COLUMNS, "merge_action")
