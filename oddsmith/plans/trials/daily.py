"""Daily trial scoring to identify trials that need outreach before they end."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions.bands import CONVERSION_RISK, risk_band
from oddsmith.functions.times import days_between
from oddsmith.jobs import storing_job
from oddsmith.models.bundle import load_model
from oddsmith.models.dataset import SCORE
from oddsmith.plans.trials.features import KEY, get_first_trials, with_activity_features
from oddsmith.runtime import materialize, stored_step
from oddsmith.sources.outputs import Outputs
from oddsmith.sources.tables import read_table

DAY = "trial_day"
REPORTED_FEATURES = (
    "hours_to_first_execution",
    "reports_created",
    "executions_total",
    "execution_success_rate",
    "blocks_created",
    "unique_db_types_count",
    "users_invited",
    "active_users_count",
)


def explode_trial_days(trials: DataFrame) -> DataFrame:
    """Return one row per trial and 1-based `trial_day`, with the day's end timestamp in `as_of`.

    The last `as_of` is capped at `trial_end`. Trials without a positive duration produce no rows.
    """
    n_days = F.ceil(days_between("trial_start", "trial_end")).cast("int")
    days = trials.withColumn(
        DAY, F.explode(F.when(n_days > 0, F.sequence(F.lit(1), n_days)))
    )
    day_end = F.col("trial_start") + F.make_dt_interval(F.col(DAY))
    return days.withColumn("as_of", F.least(day_end, "trial_end"))


@stored_step
def read_daily_features(spark: SparkSession, tables: str) -> DataFrame:
    """Return point-in-time conversion features as of the end of each trial day."""
    days = explode_trial_days(
        get_first_trials(read_table(spark, tables, "subscriptions"))
    )
    truncated_trials = days.withColumns(
        {"planned_end": F.col("trial_end"), "trial_end": F.col("as_of")}
    )
    features_df = with_activity_features(
        spark, tables, materialize(truncated_trials), by=[DAY]
    )
    return features_df.drop("trial_end").withColumnRenamed("planned_end", "trial_end")


@storing_job
def trial_daily_risk(
    spark: SparkSession, tables: str, model: str, output: str | None = None
) -> DataFrame:
    """Score every trial at the end of each trial day with the saved `model`.

    The `daily_scores` table also includes all features. The `outreach` table holds each trial's
    first high-risk day.
    """
    outputs = Outputs.at(spark, output)
    scored = load_model(spark, model).transform(read_daily_features(spark, tables))
    scored = scored.withColumn("risk_level", risk_band(SCORE, CONVERSION_RISK))
    daily = outputs.table(
        "daily_scores", scored.withColumnRenamed(SCORE, "conversion_probability")
    )

    high_risk = daily.filter(F.col("risk_level") == "high").groupBy(KEY)
    first_day = F.min(F.struct(DAY, "as_of", "trial_end", "conversion_probability"))
    outputs.table(
        "outreach", high_risk.agg(first_day.alias("first")).select(KEY, "first.*")
    )
    return daily.select(
        KEY, DAY, "as_of", *REPORTED_FEATURES, "conversion_probability", "risk_level"
    )
