"""Helpers for building tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from oddsmith.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples of Python values."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_pandas(df: DataFrame, *index_cols: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame, indexed and sorted by `index_cols` if given."""
    pdf = df.toArrow().to_pandas()
    return pdf.set_index(list(index_cols)).sort_index() if index_cols else pdf


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def _sort_rows(rows: list[tuple], float_mask: Sequence[bool]) -> list[tuple]:
    """Sort by non-float columns first so rounding errors cannot misalign the compared rows."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            str(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        rounded_values = [
            f"{value:.6e}" for value in row if isinstance(value, float | int)
        ]
        return exact_values, rounded_values

    return sorted(rows, key=sort_key)


def assert_rows_equal(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that `df` has exactly the expected rows, in any order, with floats within tolerance."""
    float_mask = ["double" in dtype or "float" in dtype for _, dtype in df.dtypes]
    actual, expected = rows_of(df), [tuple(row) for row in expected]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        _sort_rows(actual, float_mask), _sort_rows(expected, float_mask)
    ):
        for name, value, expected_value in zip(
            df.columns, actual_row, expected_row, strict=True
        ):
            assert _is_close(
                value, expected_value, tolerance
            ), f"{name} is {value}, not {expected_value}, in {actual_row}"


def run_sql(query: str, tables_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `tables_dir`."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            if path.stem in SCHEMAS:
                source = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(source)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, query: str, tables_dir: str) -> None:
    """Assert that `df` matches the DuckDB query's column names, column order and rows."""
    expected = run_sql(query, tables_dir)
    assert df.columns == expected.column_names
    assert_rows_equal(df, rows_of(expected))


def write_table(
    tables_dir: Path, name: str, rows: Iterable[Mapping], part_name: str = "part"
) -> str:
    """Write rows to a Parquet part file of an input table, filling missing columns with null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    (tables_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(list(rows), schema)
    pq.write_table(table, tables_dir / f"{name}.parquet" / f"{part_name}.parquet")
    return str(tables_dir)


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute a reference ROC AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(margins).mean() + 1) / 2)
