"""Column helpers for missing values, flags, ratios and literals."""

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: ColumnOrName) -> Column:
    """Normalize missing values (null, NaN or infinite) to null."""
    value = as_column(value)
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.when(F.abs(value.cast("double")) < math.inf, value)


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def finite_or_zero(value: ColumnOrName) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return zero_if_null(finite_or_null(value))


def is_floating(df: DataFrame, col_name: str) -> bool:
    """Check whether the column has a floating-point type and can therefore hold NaN."""
    return isinstance(df.schema[col_name].dataType, FloatType | DoubleType)


def known(df: DataFrame, col_name: str) -> Column:
    """Return a column of any type with its missing values normalized to null."""
    return finite_or_null(col_name) if is_floating(df, col_name) else F.col(col_name)


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def normalize_flag(value: ColumnOrName) -> Column:
    """Normalize a flag column to 0 or 1. Only the value 1 counts as set."""
    return to_flag(as_column(value) == 1)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either input is null."""
    return zero_if_null(F.try_divide(numerator, denominator))


def nested_literal(value: list | tuple | dict, data_type: str) -> Column:
    """Build a nested literal, sending it to the JVM in one call regardless of its size."""
    return F.parse_json(F.lit(json.dumps(value))).cast(data_type)


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap an expensive `withColumn` expression so that filter pushdown cannot duplicate it."""
    return F.explode(F.array(value))
