"""Column selection, row filtering, text normalization and missing value imputation."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from oddsmith.functions.records import json_field
from oddsmith.functions.text import normalize_text, parse_number
from oddsmith.functions.values import finite_or_null, known
from oddsmith.operators.profiling import column_mode


def select_features(
    df: DataFrame, include: Sequence[str] | None = None, exclude: Sequence[str] = ()
) -> DataFrame:
    """Select the columns in `include` (all by default) that are not in `exclude`."""
    return df.select(*(name for name in include or df.columns if name not in exclude))


def column_roles(
    df: DataFrame, target: str, exclude: Sequence[str] = ()
) -> dict[str, str]:
    """Classify each column as target, excluded or, based on its type, numeric or categorical."""

    def infer_role(name: str) -> str:
        if name == target:
            return "target"
        if name in exclude:
            return "excluded"
        is_numeric = isinstance(df.schema[name].dataType, NumericType | BooleanType)
        return "numeric" if is_numeric else "categorical"

    return {name: infer_role(name) for name in df.columns}


def filter_rows(
    df: DataFrame, predicate: Column, keep_nulls: bool = False
) -> DataFrame:
    """Filter rows by `predicate`, optionally keeping those where it evaluates to null."""
    return df.filter(predicate | predicate.isNull() if keep_nulls else predicate)


def filter_json_field(
    df: DataFrame, col: str, field: str, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Extract a top-level JSON field as a string column and filter on it with `predicate`."""
    return df.withColumn(field, json_field(col, field)).filter(predicate(F.col(field)))


def normalized_names(names: Sequence[str]) -> list[str]:
    """Lowercase names and replace spaces with underscores. Raise ValueError on collisions."""
    normalized = [name.lower().replace(" ", "_") for name in names]
    if duplicates := [name for name, count in Counter(normalized).items() if count > 1]:
        raise ValueError(f"Column names collide once normalised: {duplicates}")
    return normalized


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename all columns using `normalized_names`."""
    return df.toDF(*normalized_names(df.columns))


def _columns_of_type(df: DataFrame, data_type: type) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def normalize_strings(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Lowercase the given string columns (all by default) and replace spaces with underscores."""
    string_cols = _columns_of_type(df, StringType) if cols is None else cols
    return df.withColumns({name: normalize_text(name) for name in string_cols})


def coerce_numeric(
    df: DataFrame, cols: Sequence[str], fill: float | None = None
) -> DataFrame:
    """Parse string columns as numbers, replacing invalid or non-finite values with `fill`."""
    return df.withColumns(
        {name: F.coalesce(parse_number(name), F.lit(fill)) for name in cols}
    )


def fill_values(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill missing values (null, NaN or infinite) with the value given for each column."""
    filled = {
        name: F.coalesce(known(df, name), F.lit(value))
        for name, value in values.items()
    }
    return df.withColumns(filled)


def fill_constant(
    df: DataFrame,
    numeric: float = 0,
    categorical: str = "NA",
    overrides: Mapping[str, object] | None = None,
) -> DataFrame:
    """Fill missing values with a constant per data type, with optional per-column `overrides`."""
    numeric_defaults = dict.fromkeys(_columns_of_type(df, NumericType), numeric)
    string_defaults = dict.fromkeys(_columns_of_type(df, StringType), categorical)
    return fill_values(df, numeric_defaults | string_defaults | dict(overrides or {}))


def column_means(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Return the mean of each column's non-missing values."""
    return (
        df.agg(*(F.avg(finite_or_null(name)).alias(name) for name in cols))
        .first()
        .asDict()
    )


def column_modes(df: DataFrame, cols: Sequence[str]) -> dict[str, object]:
    """Return the most frequent non-missing value of each column."""
    return column_mode(df, cols).first().asDict()


def impute_mean(
    df: DataFrame, cols: Sequence[str], fit_on: Column | None = None
) -> DataFrame:
    """Fill missing values with the column's mean over the `fit_on` rows, such as the train set."""
    return fill_values(
        df, column_means(df if fit_on is None else df.filter(fit_on), cols)
    )


def impute_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill missing values with the column's most frequent value."""
    return fill_values(df, column_modes(df, cols))


def sentinel_to_null(df: DataFrame, cols: Sequence[str], sentinel: float) -> DataFrame:
    """Replace a numeric missing-value sentinel with null."""
    return df.withColumns({name: F.nullif(name, F.lit(sentinel)) for name in cols})


def decode_codes(df: DataFrame, mappings: Mapping[str, Mapping[int, str]]) -> DataFrame:
    """Map each column's codes to their labels. Unmapped codes become null."""

    def build_map(codes: Mapping[int, str]) -> Column:
        return F.create_map(*(F.lit(item) for pair in codes.items() for item in pair))

    return df.withColumns(
        {name: build_map(codes)[F.col(name)] for name, codes in mappings.items()}
    )


def binarize_label(
    df: DataFrame,
    col: str,
    value: object,
    codes: tuple[int, int] = (0, 1),
    name: str | None = None,
) -> DataFrame:
    """Encode a binary label as `codes[1]` where `col` equals `value` and `codes[0]` otherwise."""
    negative, positive = codes
    return df.withColumn(
        name or col, F.when(F.col(col) == value, positive).otherwise(negative)
    )
