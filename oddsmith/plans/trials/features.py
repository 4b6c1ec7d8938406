"""Outcome labels and activity features for each customer's first trial."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions.text import is_free_mail
from oddsmith.functions.times import days_between, add_days
from oddsmith.functions.values import (
    finite_or_null,
    to_flag,
    normalize_flag,
    ratio_or_zero,
)
from oddsmith.jobs import storing_job
from oddsmith.operators.derived import calendar_features
from oddsmith.operators.periods import (
    Measure,
    count_of,
    events_in_entity_range,
    hours_to_first,
    period_totals,
)
from oddsmith.operators.reshaping import conform_to_schema, union_all
from oddsmith.plans.run_log.selections import deduplicate_runs
from oddsmith.runtime import concurrently, materialize, stored_step
from oddsmith.sources.outputs import Outputs
from oddsmith.sources.tables import read_table

USAGE_TABLES = ("runs", "workspace_objects")
ADOPTION_TABLES = ("workspace_objects", "blocks", "memberships")
INPUT_TABLES = ("subscriptions", "runs", *ADOPTION_TABLES)
KEY, LABEL = "customer_id", "converted_to_paid"
ID_COLUMNS = (KEY, "trial_subscription_id", "organization_id", "workspace_id")
NON_FEATURE_COLUMNS = (*ID_COLUMNS, "trial_start", "trial_end", "outcome")
OUTCOME_SCHEMA = """
    customer_id string, trial_subscription_id string, organization_id bigint, workspace_id bigint,
    trial_start timestamp_ntz, trial_end timestamp_ntz, outcome string, converted_to_paid int,
    trial_duration_days int, trial_start_hour int, trial_start_day_of_week int,
    trial_start_is_business_hours int, is_generic_email int, accepted_terms int"""
USAGE_SCHEMA = """
    customer_id string, hours_to_first_execution double, hours_to_first_report double,
    hours_to_first_sql_connection double, activated_day1 int, activated_day2 int,
    activated_week1 int, reports_created bigint, reports_week1 bigint, executions_total bigint,
    executions_week1 bigint, executions_week2 bigint, executions_failed bigint,
    execution_success_rate double, avg_execution_duration double, execution_growth_rate double"""
ADOPTION_SCHEMA = """
    customer_id string, blocks_created bigint, has_sql_block int, has_plotly_block int,
    has_kpi_block int, has_parameters int, has_control_flow int, sql_connections_count bigint,
    unique_db_types_count bigint, has_bigquery int, has_snowflake int, has_redshift int,
    schedules_created bigint, schedules_active bigint, created_schedule int, users_invited bigint,
    active_users_count bigint, team_engagement_rate double"""

TRIAL_DAYS = 14
WEEK_HOURS = 168
# Sentinel for the `hours_to_first_*` features when the event never occurred.
NO_EVENT_HOURS = 999
ACTIVATION_HOURS = {
    "activated_day1": 24,
    "activated_day2": 48,
    "activated_week1": WEEK_HOURS,
}
BLOCK_FLAGS = {
    "has_sql_block": ["sql"],
    "has_plotly_block": ["plotly"],
    "has_kpi_block": ["kpi"],
    "has_parameters": ["parameter"],
    "has_control_flow": ["conditional", "loop"],
}
WAREHOUSES = ("bigquery", "snowflake", "redshift")
CALENDAR_FEATURES = {
    "trial_start_hour": "hour",
    "trial_start_day_of_week": "day_of_week",
    "trial_start_is_business_hours": "is_business_hours",
}


def get_first_trials(subscriptions: DataFrame) -> DataFrame:
    """Return each customer's earliest trial with its conversion label.

    A trial converted if any of the customer's subscriptions was first paid at or after its start.
    """
    start = F.col("trial_start")
    trial = F.struct(
        start,
        F.col("subscription_id").alias("trial_subscription_id"),
        "organization_id",
        "workspace_id",
        F.coalesce("trial_end", add_days(start, TRIAL_DAYS)).alias("trial_end"),
        to_flag(is_free_mail("customer_email")).alias("is_generic_email"),
        normalize_flag("accepted_terms").alias("accepted_terms"),
    )
    customers = subscriptions.groupBy(KEY).agg(
        F.min(F.when(start.isNotNull(), trial)).alias("trial"),
        F.max("first_paid_at").alias("paid"),
    )
    is_converted = F.col("paid") >= start
    trials = customers.filter(F.isnotnull("trial")).select(KEY, "trial.*", "paid")
    trials = calendar_features(trials, "trial_start", CALENDAR_FEATURES).withColumns(
        {
            LABEL: to_flag(is_converted),
            "outcome": F.when(is_converted, "converted").otherwise("churned"),
            "trial_duration_days": F.floor(days_between(start, "trial_end")),
        }
    )
    return conform_to_schema(trials, OUTCOME_SCHEMA)


def _to_events(df: DataFrame, source: str, ts_col: str, *cols: str) -> DataFrame:
    return df.select(
        "workspace_id", F.col(ts_col).alias("at"), F.lit(source).alias("source"), *cols
    )


def _aggregate_trial_events(
    trials: DataFrame,
    by: Sequence[str],
    event_dfs: list[DataFrame],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Aggregate events per trial period. The event tables are unioned to avoid join fan-out."""
    return period_totals(
        trials.select(KEY, *by, "workspace_id", "trial_start", "trial_end"),
        union_all(event_dfs, allow_missing_columns=True),
        measures,
        entity="workspace_id",
        start="trial_start",
        end="trial_end",
        ts="at",
    )


def _is_object_kind(kind: str) -> Column:
    return F.col("kind") == kind


def with_activation_features(df: DataFrame) -> DataFrame:
    """Fill null `hours_to_first_*` values with `NO_EVENT_HOURS`, and add the activation flags."""
    hours_cols = [name for name in df.columns if name.startswith("hours_to_first_")]
    first_run_hours = F.col("hours_to_first_execution")
    flags = {
        name: to_flag(first_run_hours <= hours)
        for name, hours in ACTIVATION_HOURS.items()
    }
    return df.fillna(NO_EVENT_HOURS, hours_cols).withColumns(flags)


def usage_features(
    trials: DataFrame, runs: DataFrame, objects: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute time-to-first-use and usage features from workspace activity during each trial.

    The `by` columns distinguish multiple periods for the same customer.
    """
    # Filter before deduplicating, since few runs fall within a trial.
    runs = events_in_entity_range(
        trials, runs, "workspace_id", "trial_start", "trial_end", "started_at"
    )
    runs = deduplicate_runs(
        runs, "workspace_id", "started_at", "run_status", "duration_seconds"
    )
    event_dfs = [
        _to_events(runs, "run", "started_at", "run_status", "duration_seconds"),
        _to_events(objects, "object", "created_at", "kind"),
    ]
    is_run = F.col("source") == "run"
    status = F.col("run_status")
    measures = {
        "hours_to_first_execution": hours_to_first(is_run),
        "hours_to_first_report": hours_to_first(_is_object_kind("report")),
        "hours_to_first_sql_connection": hours_to_first(_is_object_kind("connection")),
        "reports_created": count_of(_is_object_kind("report")),
        "reports_week1": count_of(_is_object_kind("report"), WEEK_HOURS),
        "executions_total": count_of(is_run),
        "executions_week1": count_of(is_run, WEEK_HOURS),
        "two_weeks": count_of(is_run, 2 * WEEK_HOURS),
        "executions_failed": count_of(status == "failed"),
        "succeeded": count_of(status == "success"),
        "timed": Measure("count", finite_or_null("duration_seconds")),
        "seconds": Measure("sum", finite_or_null("duration_seconds")),
    }
    week1 = F.col("executions_week1")
    week2 = F.col("two_weeks") - week1
    usage = with_activation_features(
        _aggregate_trial_events(trials, by, event_dfs, measures)
    ).withColumns(
        {
            "executions_week2": week2,
            "execution_success_rate": ratio_or_zero("succeeded", "executions_total"),
            "avg_execution_duration": ratio_or_zero("seconds", "timed"),
            "execution_growth_rate": ratio_or_zero(week2 - week1, week1),
        }
    )
    return conform_to_schema(usage, USAGE_SCHEMA, by)


def adoption_features(
    trials: DataFrame,
    objects: DataFrame,
    blocks: DataFrame,
    memberships: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute features from the blocks, connections, schedules and members added in each trial."""
    event_dfs = [
        _to_events(blocks, "block", "created_at", "block_type"),
        _to_events(objects, "object", "created_at", "kind", "db_type", "is_active"),
        _to_events(memberships, "invitation", "invited_at", "user_id", "accepted_at"),
    ]
    db_type = F.when(_is_object_kind("connection"), F.col("db_type"))
    flag_conditions = {
        **{
            name: F.col("block_type").isin(*types)
            for name, types in BLOCK_FLAGS.items()
        },
        **{f"has_{warehouse}": db_type == warehouse for warehouse in WAREHOUSES},
        "created_schedule": _is_object_kind("schedule"),
    }
    measures = {
        name: count_of(condition) for name, condition in flag_conditions.items()
    } | {
        "blocks_created": count_of(F.col("source") == "block"),
        "sql_connections_count": count_of(_is_object_kind("connection")),
        "unique_db_types_count": Measure("distinct", db_type),
        "schedules_created": count_of(_is_object_kind("schedule")),
        "schedules_active": count_of(
            _is_object_kind("schedule") & (F.col("is_active") == 1)
        ),
        "users_invited": Measure("distinct", F.col("user_id")),
        "active_users_count": Measure(
            "distinct", F.col("user_id"), settled_at="accepted_at"
        ),
    }
    adoption = _aggregate_trial_events(trials, by, event_dfs, measures).withColumns(
        {name: to_flag(F.col(name) > 0) for name in flag_conditions}
        | {"team_engagement_rate": ratio_or_zero("active_users_count", "users_invited")}
    )
    return conform_to_schema(adoption, ADOPTION_SCHEMA, by)


def _read_trials(
    spark: SparkSession, tables: str, trials_path: str | None = None
) -> DataFrame:
    if trials_path:
        return spark.read.schema(OUTCOME_SCHEMA).parquet(trials_path)
    return materialize(get_first_trials(read_table(spark, tables, "subscriptions")))


def _read_tables(
    spark: SparkSession, tables: str, names: Sequence[str]
) -> list[DataFrame]:
    return [read_table(spark, tables, name) for name in names]


def with_activity_features(
    spark: SparkSession, tables: str, trials: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add usage and adoption features to materialized trial periods keyed by `KEY` and `by`."""
    inputs = {usage_features: USAGE_TABLES, adoption_features: ADOPTION_TABLES}
    usage, adoption = concurrently(
        spark,
        lambda builder: builder(
            trials, *_read_tables(spark, tables, inputs[builder]), by
        ),
        inputs,
    )
    return trials.join(usage, [KEY, *by]).join(adoption, [KEY, *by])


@stored_step
def read_trial_features(spark: SparkSession, tables: str) -> DataFrame:
    """Return each trial's outcome joined with its usage and adoption features."""
    return with_activity_features(spark, tables, _read_trials(spark, tables))


@storing_job
def trial_outcomes(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Extract each customer's trial period and conversion outcome from the billing export."""
    trials = get_first_trials(read_table(spark, tables, "subscriptions"))
    return Outputs.at(spark, output).table("trial_outcomes", trials)


@storing_job
def trial_usage_features(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    trials: str | None = None,
) -> DataFrame:
    """Compute each trial's time to first use, weekly run counts, success rate and growth rate.

    `trials` is the path of the `trial_outcomes` table; if omitted, the periods are recomputed.
    """
    usage = usage_features(
        _read_trials(spark, tables, trials), *_read_tables(spark, tables, USAGE_TABLES)
    )
    return Outputs.at(spark, output).table("trial_usage_features", usage)


@storing_job
def trial_adoption_features(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    trials: str | None = None,
) -> DataFrame:
    """Compute each trial's adoption features: block types, connections, schedules and members.

    `trials` is the path of the `trial_outcomes` table; if omitted, the periods are recomputed.
    """
    periods = _read_trials(spark, tables, trials)
    adoption = adoption_features(periods, *_read_tables(spark, tables, ADOPTION_TABLES))
    return Outputs.at(spark, output).table("trial_adoption_features", adoption)
