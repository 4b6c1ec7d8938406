"""Parent-level features aggregated from child rows.

Children are always aggregated to one row per parent before the join, which prevents fan-out
between relations.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.operators.joins import join_lookup


def with_child_counts(
    parents: DataFrame, children: DataFrame, key: str, count_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add each named aggregate of a parent's children as an int, or 0 if it has no children."""
    child_counts = children.groupBy(key).agg(
        *(expr.cast("int").alias(name) for name, expr in count_exprs.items())
    )
    return join_lookup(parents, child_counts, [key]).fillna(0, list(count_exprs))


def child_composition(
    children: DataFrame,
    key: str,
    type_col: str,
    type_groups: Mapping[str, Sequence[str]],
    total_col: str,
) -> DataFrame:
    """Count the children of each parent key, in total and for each named group of types."""
    count_exprs = {total_col: F.count("*")} | {
        name: F.count_if(F.col(type_col).isin(*types))
        for name, types in type_groups.items()
    }
    return children.groupBy(key).agg(
        *(expr.cast("int").alias(name) for name, expr in count_exprs.items())
    )


def child_type_list(
    children: DataFrame, key: str, type_col: str, output_col: str
) -> DataFrame:
    """Return each parent's distinct non-null child types, sorted and comma-joined, and their count.

    Parents with no non-null child types are omitted.
    """
    distinct_types = F.array_sort(F.collect_set(type_col))
    return (
        children.dropna(subset=type_col)
        .groupBy(key)
        .agg(
            F.array_join(distinct_types, ",").alias(output_col),
            F.size(distinct_types).alias(f"n_{output_col}"),
        )
    )
