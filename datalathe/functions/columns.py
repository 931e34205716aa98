"""Helpers for referencing and validating columns."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, from_json, inline, lit, struct

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots, spaces and brackets are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Convert a literal column name to a Column. Column expressions are returned unchanged."""
    return col(quoted(column)) if isinstance(column, str) else column


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal, sending the values to the JVM in a single call regardless of length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def select_without_pushdown(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select expensive expressions, blocking predicate pushdown so downstream filters don't re-evaluate them."""
    return df.select(inline(array(struct(*columns))))


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ValueError if any of the named columns is missing from ``df``."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise ValueError(f"unknown columns {missing}; the table has {df.columns}")
