"""Aggregate an entity's events over each of its periods, which may overlap.

Entities with few periods are joined to their events, which duplicates each event a bounded number
of times. For entities with many periods that join would be quadratic, so a sweep line with running
totals is used instead. Both strategies give the same exact result.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.times import HOUR_MICROS, to_epoch_micros
from oddsmith.functions.values import zero_if_null
from oddsmith.operators.joins import join_lookup
from oddsmith.operators.ordering import RunningAggregate, running_totals
from oddsmith.operators.reshaping import union_all
from oddsmith.runtime import materialize, stored_step

MAX_JOIN_PERIODS = 16

_PERIOD_KEYS = ["_entity", "_start", "_end"]


@dataclass(frozen=True, eq=False)
class Measure:
    """An aggregate over a period's events. Events with a null `value` are ignored.

    `count` and `distinct` count values, `sum` adds them, and `hours_to_first` is the time from the
    period's start to its first event. `hours` limits the measure to the period's first hours. With
    `settled_at`, an event is included only if that timestamp is also before the period's end.
    """

    kind: Literal["count", "distinct", "sum", "hours_to_first"]
    value: Column
    hours: int | None = None
    settled_at: str | None = None

    def last_instant(self) -> Column:
        """Return the latest of an event's timestamps that must precede the period's end."""
        if self.settled_at is None:
            return F.col("_at")
        return F.when(
            F.isnotnull(self.settled_at),
            F.greatest("_at", to_epoch_micros(self.settled_at)),
        )

    def end(self) -> Column:
        """Return the effective end of the period for this measure."""
        if self.hours is None:
            return F.col("_end")
        return F.least("_end", F.col("_start") + self.hours * HOUR_MICROS)

    def result(self, aggregate: Column) -> Column:
        """Convert a raw aggregate, which is null if no event matched, to the output value."""
        if self.kind == "hours_to_first":
            return (aggregate - F.col("_start")) / HOUR_MICROS
        return zero_if_null(aggregate).cast("double" if self.kind == "sum" else "long")


def count_of(condition: Column, hours: int | None = None) -> Measure:
    """Build a measure that counts the events matching a condition."""
    return Measure("count", F.when(condition, 1), hours)


def hours_to_first(condition: Column) -> Measure:
    """Build a measure of the hours until the first matching event, or null if there is none."""
    return Measure("hours_to_first", F.when(condition, 1))


def _is_in_period(ts: str, start: str, end: str) -> Column:
    return (F.col(ts) >= F.col(start)) & (F.col(ts) < F.col(end))


def events_in_period(
    periods: DataFrame, events: DataFrame, entity: str, start: str, end: str, ts: str
) -> DataFrame:
    """Join each period to its entity's events in `[start, end)`, returning one row per pair."""
    return events.join(periods, entity).filter(_is_in_period(ts, start, end))


def events_in_entity_range(
    periods: DataFrame, events: DataFrame, entity: str, start: str, end: str, ts: str
) -> DataFrame:
    """Filter to events between their entity's first period start and last end, without fan-out."""
    entity_ranges = periods.groupBy(entity).agg(
        F.min(start).alias("_from"), F.max(end).alias("_to")
    )
    joined_df = join_lookup(events, entity_ranges.filter(F.isnotnull(entity)), [entity])
    return joined_df.filter(_is_in_period(ts, "_from", "_to")).select(*events.columns)


def period_totals(
    periods: DataFrame,
    events: DataFrame,
    measures: Mapping[str, Measure],
    *,
    entity: str,
    start: str,
    end: str,
    ts: str,
    max_joined: int = MAX_JOIN_PERIODS,
) -> DataFrame:
    """Add each named measure over the entity's events in `[start, end)`. Nulls never match."""
    keyed_periods = periods.withColumns(
        dict(
            zip(
                _PERIOD_KEYS,
                [F.col(entity), to_epoch_micros(start), to_epoch_micros(end)],
            )
        )
    )
    events = events.withColumns({"_entity": F.col(entity), "_at": to_epoch_micros(ts)})
    distinct_periods = (
        keyed_periods.select(*_PERIOD_KEYS)
        .dropna()
        .filter(F.col("_start") < F.col("_end"))
        .distinct()
    )
    distinct_periods = _with_count_per_entity(distinct_periods)
    use_join = F.col("count") <= max_joined
    use_sweep = F.col("count") > max_joined

    totals = _aggregate_by_join(
        distinct_periods.filter(use_join).select(*_PERIOD_KEYS), events, measures
    )
    if not (
        sweep_periods := distinct_periods.filter(use_sweep).select(*_PERIOD_KEYS)
    ).isEmpty():
        totals = totals.unionByName(
            _aggregate_by_sweep(sweep_periods, events, measures)
        )
    result_exprs = {
        name: measure.result(F.col(name)) for name, measure in measures.items()
    }
    return (
        join_lookup(keyed_periods, totals, _PERIOD_KEYS)
        .withColumns(result_exprs)
        .drop(*_PERIOD_KEYS)
    )


@stored_step
def _with_count_per_entity(spans: DataFrame) -> DataFrame:
    return join_lookup(spans, spans.groupBy("_entity").count(), ["_entity"])


def _aggregate_by_join(
    periods: DataFrame, events: DataFrame, measures: Mapping[str, Measure]
) -> DataFrame:
    """Compute the measures by joining periods to events.

    Distinct counts are aggregated separately. In a single aggregation, Spark would keep a buffer
    row with every aggregate for each period and value.
    """
    values = {
        name: F.when(m.last_instant() < m.end(), m.value)
        for name, m in measures.items()
    }
    distinct_names = [
        name for name, measure in measures.items() if measure.kind == "distinct"
    ]

    def build_aggregate(name: str) -> Column:
        if (kind := measures[name].kind) == "hours_to_first":
            return F.min(F.when(values[name].isNotNull(), F.col("_at"))).alias(name)
        return {"count": F.count, "sum": F.sum}[kind](values[name]).alias(name)

    def build_sparse_struct(name: str) -> Column:
        return F.struct(
            *(
                F.when(F.lit(field == name), values[field]).alias(field)
                for field in distinct_names
            )
        )

    # Spark will not split a join's skewed keys if the next step reuses its partitioning by entity.
    # Grouping by a single struct prevents that reuse, and shuffles only partial aggregates.
    period_events = events_in_period(periods, events, *_PERIOD_KEYS, "_at")
    period_key = F.struct(*_PERIOD_KEYS).alias("period")
    agg_dfs = []
    if non_distinct_names := [name for name in measures if name not in distinct_names]:
        agg_dfs.append(
            period_events.groupBy(period_key).agg(
                *map(build_aggregate, non_distinct_names)
            )
        )
    if distinct_names:
        distinct_values = period_events.select(
            period_key, F.inline(F.array(*map(build_sparse_struct, distinct_names)))
        )
        distinct_values = distinct_values.dropna(
            "all", subset=distinct_names
        ).distinct()
        agg_dfs.append(
            distinct_values.groupBy("period").agg(
                *(F.count(name).alias(name) for name in distinct_names)
            )
        )
    totals = union_all(agg_dfs, allow_missing_columns=True)
    if distinct_names and non_distinct_names:
        totals = totals.groupBy("period").agg(
            *(F.max(name).alias(name) for name in measures)
        )
    return totals.select("period.*", *measures)


def _aggregate_by_sweep(
    periods: DataFrame, events: DataFrame, measures: Mapping[str, Measure]
) -> DataFrame:
    """Compute the measures with a sweep line, without joining each period to its events.

    An event is included if `start <= first` and `last < end`. The first predicate becomes a
    comparison of ranks among the entity's period boundaries, and a binary tree over the ranks turns
    that into an equality: a lower and a higher rank split at exactly one node, and each belongs to
    O(log n) nodes. Within a node, the second predicate is evaluated as a running total over time.
    """
    spans = _event_spans(periods, events, measures)
    spans, ranked_periods = _rank_among_boundaries(spans, periods, measures)
    measure_ends = (
        F.struct(F.lit(name).alias("measure"), m.end().alias("at"))
        for name, m in measures.items()
    )
    query_points = ranked_periods.select("*", F.inline(F.array(*measure_ends)))
    node_dfs = [
        _explode_to_tree_nodes(query_points, side=0),
        _explode_to_tree_nodes(spans, side=1),
    ]
    timeline = union_all(node_dfs, allow_missing_columns=True)
    aggregates = {
        "total": RunningAggregate("amount"),
        "earliest": RunningAggregate("first", fold="min"),
    }
    cumulative_df = running_totals(
        timeline, ["_entity", "measure", "node"], "at", aggregates
    )

    def build_aggregate(name: str, measure: Measure) -> Column:
        agg_fn, column = (
            (F.min, "earliest")
            if measure.kind == "hours_to_first"
            else (F.sum, "total")
        )
        return agg_fn(F.when(F.col("measure") == name, F.col(column))).alias(name)

    period_groups = cumulative_df.dropna(subset="_start").groupBy(*_PERIOD_KEYS)
    return period_groups.agg(
        *(build_aggregate(name, measure) for name, measure in measures.items())
    )


def _event_spans(
    periods: DataFrame, events: DataFrame, measures: Mapping[str, Measure]
) -> DataFrame:
    """Convert each measure's events to spans adding `amount` to periods covering `[first, last]`."""

    def build_span(name: str, measure: Measure) -> Column:
        amount = (
            measure.value
            if measure.kind == "sum"
            else F.when(measure.value.isNotNull(), 1)
        )
        distinct_value = measure.value if measure.kind == "distinct" else F.lit(None)
        return F.struct(
            F.lit(name).alias("measure"),
            distinct_value.cast("string").alias("identity"),
            F.col("_at").alias("first"),
            measure.last_instant().alias("last"),
            amount.cast("double").alias("amount"),
        )

    spans = materialize(
        events_in_entity_range(periods, events, *_PERIOD_KEYS, "_at")
        .select(
            "_entity",
            F.inline(F.array(*(build_span(name, m) for name, m in measures.items()))),
        )
        .dropna(subset=["last", "amount"])
    )
    # Deduplicate values: offset each repeat by -1 in periods that also contain an earlier occurrence.
    dedup_keys = ["_entity", "measure", "identity"]
    occurrences = spans.dropna(subset="identity").groupBy(*dedup_keys, "last")
    occurrences = occurrences.agg(
        F.max("first").alias("first"), F.lit(1.0).alias("amount")
    )
    with_previous = running_totals(
        occurrences, dedup_keys, "last", {"seen": RunningAggregate("first", fold="max")}
    )
    corrections = with_previous.dropna(subset="seen").withColumns(
        {"first": F.least("first", "seen"), "amount": F.lit(-1.0)}
    )
    return union_all(
        [spans.filter(F.isnull("identity")), occurrences, corrections.drop("seen")]
    )


def _rank_among_boundaries(
    spans: DataFrame, periods: DataFrame, measures: Mapping[str, Measure]
) -> tuple[DataFrame, DataFrame]:
    """Rank spans and periods so that `start <= first` if and only if the period's rank is lower."""
    measure_ends = {
        measure.hours: measure.end() for measure in measures.values()
    }.values()
    boundaries = periods.select(
        "_entity", F.explode(F.array("_start", *measure_ends)).alias("first")
    )
    timeline = boundaries.distinct().withColumn("boundary", F.lit(1))
    timeline = timeline.unionByName(spans.drop("identity"), allowMissingColumns=True)
    # Sort each boundary before the spans that start at the same timestamp.
    timeline = timeline.withColumn(
        "position", 2 * F.col("first") - zero_if_null("boundary")
    )
    aggregates = {
        "rank": RunningAggregate("boundary"),
        "ranks": RunningAggregate("boundary", "all"),
    }
    ranked_df = materialize(
        running_totals(timeline, ["_entity"], "position", aggregates)
    )

    # Point events between the same two boundaries fall in the same periods, so pre-aggregate them.
    span_end = F.when(F.col("last") > F.col("first"), F.col("last")).alias("own_end")
    span_groups = ranked_df.dropna(subset="measure").groupBy(
        "_entity", "measure", "rank", "ranks", span_end
    )
    merged_spans = span_groups.agg(
        F.min("last").alias("at"),
        F.min("first").alias("first"),
        F.sum("amount").alias("amount"),
    )
    start_ranks = ranked_df.filter(F.col("boundary") == 1).select(
        "_entity", F.col("first").alias("_start"), "rank", "ranks"
    )
    return merged_spans.drop("own_end"), periods.join(
        start_ranks, ["_entity", "_start"]
    )


def _explode_to_tree_nodes(ranked_df: DataFrame, side: int) -> DataFrame:
    """Explode each row to the tree nodes whose left (0) or right (1) subtree contains its rank."""
    levels = F.sequence(F.lit(0), F.length(F.bin("ranks")) - 1)
    return (
        ranked_df.withColumn("level", F.explode(levels))
        .filter(F.bit_get("rank", "level") == side)
        .withColumn("node", F.expr("shiftleft(shiftright(rank, level) | 1, level)"))
        .drop("level", "ranks")
    )
