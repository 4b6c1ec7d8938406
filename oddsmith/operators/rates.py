"""Positive rates of a binary target by group, segment, bucket and period."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.bands import cut
from oddsmith.functions.times import WEEKDAY_NAMES
from oddsmith.operators.derived import CALENDAR_PARTS
from oddsmith.operators.joins import join_single_row
from oddsmith.operators.ordering import place
from oddsmith.operators.reshaping import stack
from oddsmith.runtime import checkpointed, small_frame


def _count_rows_and_positives(
    df: DataFrame, by: Sequence[Column | str], target: str
) -> DataFrame:
    n_positive = F.count_if(F.col(target) == 1)
    return df.groupBy(*by).agg(
        F.count("*").alias("n_rows"), n_positive.alias("n_positive")
    )


def _with_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn("rate", F.try_divide("n_positive", "n_rows"))


def _overall_rate() -> Column:
    return F.try_divide(F.sum("n_positive"), F.sum("n_rows")).alias("overall_rate")


def class_balance(df: DataFrame, target: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the class counts, positive rate and odds per group, along with the overall rate."""
    counts = checkpointed(_count_rows_and_positives(df, by, target))
    n_negative = F.col("n_rows") - F.col("n_positive")
    return join_single_row(_with_rate(counts), counts.agg(_overall_rate())).withColumns(
        {"n_negative": n_negative, "odds": F.try_divide("n_positive", n_negative)}
    )


def group_risk(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Return the rate per feature and category, with its difference and ratio to the overall rate.

    Null categories are excluded from the output but included in the overall rate.
    """
    long_df = stack(df, cols, "string", [target], names=("feature", "category"))
    counts = checkpointed(
        _count_rows_and_positives(long_df, ["feature", "category"], target)
    )
    overall_rates = F.broadcast(counts.groupBy("feature").agg(_overall_rate()))
    rates = _with_rate(counts.dropna(subset="category")).join(overall_rates, "feature")
    return rates.withColumns(
        {
            "difference": F.col("rate") - F.col("overall_rate"),
            "risk": F.try_divide("rate", "overall_rate"),
        }
    )


def segment_rates(
    df: DataFrame, segments: Mapping[str, Column], target: str
) -> DataFrame:
    """Return the row count and positive rate per segment. Segments may overlap or be empty."""
    segment_counts = (
        F.struct(
            F.lit(name).alias("segment"),
            F.count_if(condition).alias("n_rows"),
            F.count_if(condition & (F.col(target) == 1)).alias("n_positive"),
        )
        for name, condition in segments.items()
    )
    return _with_rate(
        df.agg(F.array(*segment_counts).alias("segments")).select(F.inline("segments"))
    )


def bucket_rates(
    df: DataFrame, col: str, edges: Sequence[float], labels: Sequence[str], target: str
) -> DataFrame:
    """Return the row count and positive rate for each non-empty, right-closed bucket of `col`."""
    counts = _count_rows_and_positives(
        df, [cut(col, edges, labels).alias("segment")], target
    )
    return _with_rate(counts.dropna(subset="segment"))


def top_category_rates(df: DataFrame, col: str, target: str, k: int = 20) -> DataFrame:
    """Return the `k` most frequent non-null categories, ranked by descending positive rate."""
    counts = _count_rows_and_positives(df.dropna(subset=col), [col], target)
    top_categories = _with_rate(counts.orderBy(F.desc("n_rows"), col).limit(k))
    return top_categories.withColumn("place", place(F.desc("rate"), col))


def rate_over_time(
    df: DataFrame,
    ts: str,
    target: str,
    grains: Sequence[str] = ("day", "month", "weekday"),
) -> DataFrame:
    """Compute volume and rate per grain and period in one scan. Empty weekdays get zero counts."""
    daily_counts = _count_rows_and_positives(
        df.dropna(subset=ts), [F.to_date(ts).alias("date")], target
    )
    date_str = F.col("date").cast("string")
    period_exprs = {
        "day": date_str,
        "month": F.substring_index(date_str, "-", 2),
        "weekday": CALENDAR_PARTS["day_name"]("date"),
    }
    weekday_defaults = small_frame(
        df.sparkSession,
        [("weekday", name, 0, 0) for name in WEEKDAY_NAMES],
        "grain string, period string, n_rows long, n_positive long",
    )
    totals = (
        stack(
            daily_counts,
            period_exprs,
            "string",
            ["n_rows", "n_positive"],
            names=("grain", "period"),
        )
        .unionByName(weekday_defaults)
        .filter(F.col("grain").isin(*grains))
        .groupBy("grain", "period")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_positive").alias("n_positive"))
    )
    weekday_index = F.array_position(F.lit(list(WEEKDAY_NAMES)), F.col("period"))
    return _with_rate(
        totals.withColumn("period_order", place(weekday_index, "period", by=["grain"]))
    )
