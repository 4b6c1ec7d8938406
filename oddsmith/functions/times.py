"""Calendar features and date arithmetic for timezone-naive timestamps.

Results are independent of the session time zone: every day has 24 hours.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from oddsmith.functions.values import ColumnOrName, as_column, to_flag

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS
BUSINESS_HOURS = (9, 17)
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def timestamp_ntz_literal(iso_string: str) -> Column:
    """Convert an ISO date or datetime string to a `timestamp_ntz` literal."""
    return F.lit(iso_string).cast("timestamp_ntz")


def to_epoch_micros(ts: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    elapsed = as_column(ts).cast("timestamp_ntz") - timestamp_ntz_literal("1970-01-01")
    return (elapsed.cast("decimal(18,6)") * 1_000_000).cast("long")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional number of days from `start` to `end`."""
    return (to_epoch_micros(end) - to_epoch_micros(start)) / DAY_MICROS


def add_days(ts: ColumnOrName, days: int) -> Column:
    """Add `days` to a timestamp, preserving the time of day."""
    return as_column(ts) + F.make_dt_interval(F.lit(days))


def month_start(ts: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(as_column(ts).cast("date"), "month")


def day_of_week(ts: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(ts) - 1


def is_weekend(ts: ColumnOrName) -> Column:
    """Return 1 on Saturday and Sunday, otherwise 0."""
    return to_flag(day_of_week(ts).isin(0, 6))


def is_business_hours(ts: ColumnOrName) -> Column:
    """Return 1 from 09:00 to 17:59 on any day, otherwise 0."""
    return to_flag(F.hour(ts).between(*BUSINESS_HOURS))
