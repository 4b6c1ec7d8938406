"""Reshape DataFrames to long format, so that a single aggregation covers many columns."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.values import finite_or_null
from oddsmith.runtime import small_frame

Columns = Sequence[str] | Mapping[str, Column]


def stack(
    df: DataFrame,
    cols: Columns,
    data_type: str,
    id_cols: Sequence[str] = (),
    names: tuple[str, str] = ("feature", "value"),
) -> DataFrame:
    """Unpivot `cols` into (name, value) rows, casting the values to `data_type`."""
    exprs = cols if isinstance(cols, Mapping) else {name: F.col(name) for name in cols}
    value_cols = [expr.cast(data_type).alias(name) for name, expr in exprs.items()]
    return df.unpivot(list(id_cols), value_cols, *names)


def stack_numeric(
    df: DataFrame, cols: Columns, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into `feature` and `value` rows. Non-finite values become null."""
    return stack(df, cols, "double", id_cols).withColumn(
        "value", finite_or_null("value")
    )


def add_missing_groups(
    summary: DataFrame, group_col: str, names: Sequence[str], zero: Sequence[str] = ()
) -> DataFrame:
    """Add a row for each name missing from `summary`, with 0 in the `zero` columns, else null."""
    all_groups = small_frame(
        summary.sparkSession, [(name,) for name in names], f"{group_col} string"
    )
    joined_df = all_groups.join(summary, group_col, "left")
    return joined_df.fillna(0, list(zero)) if zero else joined_df


def column_names(schema: str) -> list[str]:
    """Parse the column names from a DDL schema of simple types, e.g. "id bigint, name string"."""
    return [field.split()[0] for field in schema.split(",")]


def conform_to_schema(
    df: DataFrame, schema: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select and cast columns to match a DDL schema of simple types, followed by `extra_cols`."""
    fields = (field.split() for field in schema.split(","))
    return df.selectExpr(
        *(f"cast({name} as {data_type}) as {name}" for name, data_type in fields),
        *extra_cols,
    )


def union_all(
    dfs: Sequence[DataFrame], allow_missing_columns: bool = False
) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing_columns), dfs)
