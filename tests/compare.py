"""Helpers for comparing Spark results with DuckDB queries and expected rows."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "integer": "int",
    "varchar": "string",
    "double[]": "array<double>",
    "timestamp": "timestamp_ntz",
}


def run_sql(data_dir: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the tables with DuckDB and return the schema, using Spark type names, and the rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(query)
        dtypes = [str(dtype).lower() for dtype in result.types]
        columns = list(
            zip(result.columns, (SPARK_TYPES.get(dtype, dtype) for dtype in dtypes))
        )
        return columns, result.fetchall()


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples."""
    return sorted((tuple(row) for row in df.collect()), key=_null_safe_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual = sorted(actual, key=_null_safe_sort_key)
    expected = sorted(expected, key=_null_safe_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the column names, types and rows match the result of a DuckDB query."""
    columns, expected = run_sql(data_dir, query)
    assert df.dtypes == columns
    assert_same_rows(rows(df), expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Collect all rows into pandas, for checks that are easier on the driver."""
    return df.toArrow().to_pandas()


def sql_to_pandas(data_dir: str, query: str) -> pd.DataFrame:
    """Query the tables with DuckDB and return a pandas DataFrame."""
    columns, records = run_sql(data_dir, query)
    return pd.DataFrame(records, columns=[name for name, _ in columns])


def auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute the area under the ROC curve from the mean rank of the positives."""
    is_positive = labels == 1
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def best_single_feature_auc(pdf: pd.DataFrame, label_col: str, feature_cols) -> float:
    """Return the highest AUC of any single feature, ranked in either direction."""
    return max(0.5 + abs(auc(pdf[label_col], pdf[name]) - 0.5) for name in feature_cols)


def _null_safe_sort_key(value):
    if isinstance(value, (tuple, list)):
        return 1, [_null_safe_sort_key(element) for element in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.9e}"))
    return (0, 0) if value is None else (1, value)


def _is_close(left, right) -> bool:
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
