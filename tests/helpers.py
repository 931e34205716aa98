"""Shared assertion helpers and single-machine reference implementations."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a directory of Parquet tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_rows(
    actual: DataFrame | list, expected: list, tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order, with a tolerance for floating-point values."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    assert len(rows) == len(expected), f"{len(rows)} rows, expected {len(expected)}"
    for row, expected_row in zip(
        sorted(rows, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            row, expected_row, tolerance
        ), f"{tuple(row)} differs from {tuple(expected_row)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names and rows as the result of a DuckDB query."""
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns, f"columns {df.columns}, expected {columns}"
    assert_rows(df, rows)


def read_pandas(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read an entire sample table into a pandas DataFrame."""
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def fit_reference_logistic(
    features: np.ndarray, labels: np.ndarray, weights=1.0, penalty: float = 0.0
) -> np.ndarray:
    """Fit a logistic regression with Newton's method and return the intercept followed by the coefficients.

    Minimises the weighted sum of log losses plus ``penalty`` / 2 times the squared L2 norm of the coefficients.
    The intercept is not regularised.
    """
    design = np.column_stack([np.ones(len(labels)), features])
    ridge = penalty * np.diag([0.0] + [1.0] * features.shape[1])
    params = np.zeros(design.shape[1])
    for _ in range(30):
        probs = logistic(design @ params)
        hessian = (design.T * (weights * probs * (1 - probs))) @ design + ridge
        params -= np.linalg.solve(
            hessian, design.T @ (weights * (probs - labels)) + ridge @ params
        )
    return params


def logistic(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    labels = np.asarray(labels, bool)
    scores = np.asarray(scores)
    return float((np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2)


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (3, float(f"{value + 1:.9g}"))
    if isinstance(value, int):
        return (3, value + 1)
    return (4, value.isoformat() if isinstance(value, datetime) else value)


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, int | float):
        return (
            math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right
