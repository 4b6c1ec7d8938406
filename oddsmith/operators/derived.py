"""Row-level derived features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.functions import times
from oddsmith.functions.text import FREE_MAIL_DOMAINS, has_text, is_free_mail, pseudonym
from oddsmith.functions.values import finite_or_null, to_flag

CALENDAR_PARTS = {
    "date": F.to_date,
    "hour": F.hour,
    "day_of_week": times.day_of_week,
    "day_name": lambda ts: F.get(F.lit(list(times.WEEKDAY_NAMES)), F.weekday(ts)),
    "month": F.month,
    "is_weekend": times.is_weekend,
    "is_business_hours": times.is_business_hours,
}


def calendar_features(
    df: DataFrame, ts: str, parts: Mapping[str, str] | None = None
) -> DataFrame:
    """Add calendar features derived from a timestamp or timestamp string column.

    `parts` maps each output column name to a key of `CALENDAR_PARTS`; by default all are added.
    """
    timestamp = F.col(ts).try_cast("timestamp_ntz")
    parts = parts or {part: part for part in CALENDAR_PARTS}
    return df.withColumns(
        {name: CALENDAR_PARTS[part](timestamp) for name, part in parts.items()}
    )


def log_transform(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Apply log1p to the given long-tailed columns, returning null where it is undefined."""
    return df.withColumns({name: F.log1p(finite_or_null(name)) for name in cols})


def pseudonymize(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Pseudonymize and rename identifier columns. `names` maps input names to output names."""
    return df.withColumns({name: pseudonym(name) for name in names}).withColumnsRenamed(
        dict(names)
    )


def profile_flags(
    df: DataFrame,
    email: str,
    name_cols: Sequence[str],
    domains: Sequence[str] = FREE_MAIL_DOMAINS,
) -> DataFrame:
    """Add `is_generic_email`, a `has_*` flag per name column, and `profile_completeness`.

    `profile_completeness` is the sum of the `has_*` flags.
    """
    presence_flags = {f"has_{name}": to_flag(has_text(name)) for name in name_cols}
    return df.withColumns(
        {
            "is_generic_email": to_flag(is_free_mail(email, domains)),
            **presence_flags,
            "profile_completeness": sum(presence_flags.values(), F.lit(0)),
        }
    )
