"""Audit stored forecasts against actual outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.jobs import storing_job
from oddsmith.operators.audits import audit_predictions, audit_summary
from oddsmith.operators.classification import DECISION_THRESHOLD
from oddsmith.operators.history import lookback_history
from oddsmith.plans.run_log.selections import (
    FINISHED_STATUSES,
    deduplicate_runs,
    finished_runs,
)
from oddsmith.sources.outputs import Outputs
from oddsmith.sources.tables import read_table


def history_forecasts(runs: DataFrame) -> DataFrame:
    """Estimate each run's failure `probability` as its report's recent failure rate.

    Runs of any status are scored, provided a run of the same report finished in the prior 60 days.
    """
    failed = F.when(
        F.col("run_status").isin(*FINISHED_STATUSES), F.col("run_status") == "failed"
    )
    events_df = deduplicate_runs(
        runs, "report_id", "started_at", failed.cast("int").alias("failed")
    )
    history_df = lookback_history(
        events_df, "report_id", "started_at", "failed", counted=F.isnotnull("failed")
    )
    with_history_df = history_df.filter(F.col("historical_executions") > 0)
    return with_history_df.selectExpr(
        "run_id", "historical_failure_rate as probability"
    )


@storing_job
def run_forecast_audit(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    predictions: str | None = None,
    labels: str | None = None,
    key: str = "run_id",
    score: str = "probability",
    label: str = "failed",
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compare the `predictions` and `labels` Parquet tables, joined on `key`.

    Omitted inputs are first derived from the run log and written as `forecasts` (each report's
    recent failure rate) and `outcomes`. The `audit` table retains unmatched keys from both sides.
    """
    outputs = Outputs.at(spark, output)

    def read_or_derive(
        path: str | None, name: str, derive_fn, column: str
    ) -> DataFrame:
        if path:
            return spark.read.parquet(path)
        return outputs.table(
            name, derive_fn(read_table(spark, tables, "runs")).toDF(key, column)
        )

    forecasts_df = read_or_derive(predictions, "forecasts", history_forecasts, score)
    outcomes_df = read_or_derive(labels, "outcomes", finished_runs, label)
    audit_df = audit_predictions(
        forecasts_df, outcomes_df, key, score, label, threshold
    )
    audit_df = outputs.table("audit", audit_df, partition_by=["match_status"])
    outputs.report("summary", audit_summary(audit_df))
    return audit_df
