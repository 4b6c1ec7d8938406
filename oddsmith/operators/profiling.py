"""Profile the missing, distinct and most frequent values of many columns in a single scan."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.values import known
from oddsmith.operators.ordering import global_window
from oddsmith.operators.reshaping import stack, add_missing_groups
from oddsmith.runtime import checkpointed


def null_profile(df: DataFrame) -> DataFrame:
    """Return the count and percentage of missing values per column, with table-level totals."""
    missing_counts = [
        F.count_if(known(df, name).isNull()).alias(name) for name in df.columns
    ]
    counts = df.agg(F.count("*").alias("_rows"), *missing_counts)
    n_cols_with_missing = F.count_if(F.col("n_missing") > 0).over(global_window())
    return counts.unpivot("_rows", df.columns, "column_name", "n_missing").select(
        "column_name",
        F.col("_rows").alias("n_rows"),
        "n_missing",
        F.try_divide(100.0 * F.col("n_missing"), "_rows").alias("missing_percent"),
        n_cols_with_missing.cast("int").alias("columns_with_missing"),
    )


def distinct_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count distinct non-missing values per column exactly. Use `value_counts` to list them."""
    counts = df.agg(*(F.count_distinct(known(df, name)).alias(name) for name in cols))
    return counts.unpivot([], list(cols), "column_name", "n_distinct")


def approximate_distinct_profile(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), rsd: float = 0.01
) -> DataFrame:
    """Return the non-missing count and approximate distinct count per group and column.

    `rsd` is the estimate's relative standard deviation. Only the sketches are shuffled.
    """
    hashes = {
        name: F.when(known(df, name).isNotNull(), F.xxhash64(name)) for name in cols
    }
    return (
        stack(df, hashes, "long", by, names=("column_name", "value"))
        .groupBy(*by, "column_name")
        .agg(
            F.count("value").alias("n_values"),
            F.approx_count_distinct("value", rsd).alias("approx_distinct"),
        )
    )


def _category_counts(df: DataFrame, cols: Sequence[str], dropna: bool) -> DataFrame:
    category_exprs = {name: known(df, name) for name in cols}
    long_df = stack(df, category_exprs, "string", names=("column_name", "category"))
    long_df = long_df.dropna() if dropna else long_df
    return long_df.groupBy("column_name", "category").agg(F.count("*").alias("n_rows"))


def _summarize_category_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("column_name").agg(
        F.sum("n_rows").alias("n_values"),
        F.count("*").alias("n_distinct"),
        F.min_by("category", F.struct(-F.col("n_rows"), "category")).alias("top"),
        F.max("n_rows").alias("top_rows"),
    )


def describe_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return each column's non-missing count, distinct count, mode and mode frequency."""
    summary = _summarize_category_counts(_category_counts(df, cols, dropna=True))
    return add_missing_groups(
        summary, "column_name", cols, zero=["n_values", "n_distinct"]
    )


def value_counts(df: DataFrame, cols: Sequence[str], dropna: bool = True) -> DataFrame:
    """Return the row count and share per column and category, flagging each column's mode."""
    counts = checkpointed(_category_counts(df, cols, dropna))
    return counts.join(
        F.broadcast(_summarize_category_counts(counts)), "column_name"
    ).select(
        *counts.columns,
        (F.col("n_rows") / F.col("n_values")).alias("share"),
        "n_distinct",
        F.col("category").eqNullSafe(F.col("top")).alias("is_mode"),
    )


def column_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return one row with each column's most frequent non-missing value (the smallest if tied)."""
    source_col = F.col("_column")
    sparse_df = df.withColumn("_column", F.explode(F.lit(list(cols)))).select(
        *(F.when(source_col == name, known(df, name)).alias(name) for name in cols)
    )
    counts = sparse_df.groupBy(*cols).agg((-F.count("*")).alias("_rarity"))
    modes = (
        F.min(F.when(F.isnotnull(name), F.struct("_rarity", name)))[name]
        for name in cols
    )
    return counts.agg(*modes).toDF(*cols)


def filtered_aggregate(
    df: DataFrame, predicate: Column, col: str, agg_fn: Callable[[Column], Column]
) -> DataFrame:
    """Return one row with `agg_fn`, such as `F.max`, applied to `col` where the predicate holds."""
    return df.filter(predicate).agg(agg_fn(known(df, col)).alias(col))
