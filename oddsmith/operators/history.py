"""Point-in-time features computed from each entity's prior events.

An event's features exclude the event itself, events with the same timestamp, and later events.
Events with a null timestamp are dropped. The features are running aggregates over event time, so
they need one shuffle, and a hot entity or timestamp (say, with a third of all events) is spread
across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.times import DAY_MICROS, HOUR_MICROS, to_epoch_micros
from oddsmith.functions.values import finite_or_null, to_flag, ratio_or_zero
from oddsmith.operators.ordering import RunningAggregate, running_totals
from oddsmith.runtime import materialize

LOOKBACK_DAYS = 60
EVENT_TIME = "_at"

_LAST_SUCCESS = {"_last_success": RunningAggregate("_succeeded_at", fold="max")}


def with_event_time(df: DataFrame, ts: str) -> DataFrame:
    """Drop events with a null timestamp and add `EVENT_TIME` in epoch microseconds."""
    return df.filter(F.isnotnull(ts)).withColumn(EVENT_TIME, to_epoch_micros(ts))


def _hours_since_success() -> Column:
    return ((F.col(EVENT_TIME) - F.col("_last_success")) / HOUR_MICROS).alias(
        "hours_since_last_success"
    )


def lookback_history(
    df: DataFrame,
    entity: str,
    ts: str,
    failed: str,
    duration: str | None = None,
    days: int = LOOKBACK_DAYS,
    success: Column | None = None,
    counted: Column | None = None,
) -> DataFrame:
    """Add the entity's event count, failure count and failure rate over `[ts - days, ts)`.

    If `duration` is set, also add the mean duration. If `success` is set, also add
    `hours_since_last_success` in the same pass. Rates and means are 0 for an empty window. If
    `counted` is set, only matching events count towards the window, but all events get features.

    Each event emits an extra expiry row just after the last timestamp whose window includes it.
    Time is split into blocks of the lookback length, so a window consists of the earlier events in
    the block plus those that expire later in it. Nothing is subtracted, so an expired outlier
    leaves no floating-point error behind.
    """
    metrics = {"events": F.lit(1), "failures": to_flag(F.col(failed) == 1)}
    if duration:
        metrics |= {
            "timed": to_flag(finite_or_null(duration).isNotNull()),
            "seconds": finite_or_null(duration),
        }
    if counted is not None:
        metrics = {name: F.when(counted, metric) for name, metric in metrics.items()}

    # Positions are in half-microseconds so that expiry rows sort between consecutive timestamps.
    block_size = 2 * days * DAY_MICROS
    position = 2 * F.col(EVENT_TIME) + F.col("_delay")
    is_event = F.col("_delay") == 0
    helper_cols = {
        "_position": position,
        "_block": position - F.pmod(position, F.lit(block_size)),
    }
    aggs = {}
    for name, metric in metrics.items():
        helper_cols[f"_new_{name}"] = F.when(is_event, metric)
        helper_cols[f"_old_{name}"] = F.when(~is_event, metric)
        aggs[f"_head_{name}"] = RunningAggregate(
            f"_new_{name}", "before", within="_block"
        )
        aggs[f"_tail_{name}"] = RunningAggregate(
            f"_old_{name}", "after", within="_block"
        )
    if success is not None:
        helper_cols["_succeeded_at"] = F.when(is_event & success, F.col(EVENT_TIME))
        aggs |= _LAST_SUCCESS

    exploded_df = materialize(with_event_time(df, ts)).withColumn(
        "_delay", F.explode(F.lit([0, block_size + 1]))
    )
    exploded_df = exploded_df.withColumns(helper_cols)
    totals_df = running_totals(
        exploded_df, [entity], "_position", aggs, materialized=True
    )

    window_totals = {
        name: F.col(f"_head_{name}") + F.col(f"_tail_{name}") for name in metrics
    }
    features = [
        window_totals["events"].alias("historical_executions"),
        window_totals["failures"].alias("historical_failure_count"),
        ratio_or_zero(window_totals["failures"], window_totals["events"]).alias(
            "historical_failure_rate"
        ),
    ]
    if duration:
        mean_duration = ratio_or_zero(window_totals["seconds"], window_totals["timed"])
        features.append(mean_duration.alias("avg_historical_duration"))
    if success is not None:
        features.append(_hours_since_success())
    return totals_df.filter(is_event).select(*df.columns, *features)


def hours_since_last_success(
    df: DataFrame, entity: str, ts: str, success: Column
) -> DataFrame:
    """Add the hours since the entity's last prior success (unbounded lookback), or null if none."""
    events_df = with_event_time(df, ts).withColumn(
        "_succeeded_at", F.when(success, F.col(EVENT_TIME))
    )
    totals_df = running_totals(events_df, [entity], EVENT_TIME, _LAST_SUCCESS)
    return totals_df.select(*df.columns, _hours_since_success())


def with_prior_mean(
    df: DataFrame, entity: str, ts: str, value: str, name: str
) -> DataFrame:
    """Add the mean of the entity's prior non-missing values, or null if there are none."""
    helper_cols = {
        "_value": finite_or_null(value),
        "_known": to_flag(finite_or_null(value).isNotNull()),
    }
    aggs = {"_total": RunningAggregate("_value"), "_n": RunningAggregate("_known")}
    totals_df = running_totals(
        with_event_time(df, ts).withColumns(helper_cols), [entity], EVENT_TIME, aggs
    )
    return totals_df.select(*df.columns, F.try_divide("_total", "_n").alias(name))
