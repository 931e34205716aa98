"""Correlations match whether ranks are broadcast or shuffled, and rows are only shuffled when necessary."""

import math
import random
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from datalathe.operators.correlation import correlations
from datalathe.operators.joins import BROADCAST_SETTING
from datalathe.runtime import session_settings
from tests.helpers import assert_rows

COLUMNS = ["few", "many", "more", "nothing"]
SCHEMA = ", ".join(f"{name} DOUBLE" for name in COLUMNS)
PAIRS = list(combinations(COLUMNS, 2))


def make_edge_case_rows() -> list[tuple]:
    """Build rows with ties, signed zeros, nulls, NaN, an all-null column, an all-null row and duplicates."""
    rng = random.Random(0)
    low_cardinality_values = [0.0, -0.0, 1.0, -2.5, None, math.nan]
    rows = [
        (
            rng.choice(low_cardinality_values),
            rng.random(),
            rng.choice([None, rng.random(), 0.5]),
            None,
        )
        for _ in range(90)
    ]
    return [*rows, *rows[:20], (None,) * 4]


@pytest.mark.parametrize(
    "broadcast_bytes, columns_in_place", [(0, 1), (1000, 2), (1 << 20, 4)]
)
def test_only_columns_above_broadcast_threshold_are_shuffled(
    spark, table, capsys, broadcast_bytes, columns_in_place
):
    input_pdf = pd.DataFrame(make_edge_case_rows(), columns=COLUMNS, dtype=float)
    expected = []
    for name, subset_pdf in {
        "all": input_pdf,
        "high": input_pdf[input_pdf.more > 0.3],
    }.items():
        for pair in PAIRS:
            complete_pdf = subset_pdf[list(pair)].dropna()
            coefficients = (
                values.corr().iloc[0, 1]
                for values in (complete_pdf, complete_pdf.rank())
            )
            expected.append(
                (
                    name,
                    *pair,
                    len(complete_pdf),
                    *(None if math.isnan(value) else value for value in coefficients),
                )
            )
    with session_settings(spark, {BROADCAST_SETTING: str(broadcast_bytes)}):
        result_df = correlations(
            table(make_edge_case_rows(), SCHEMA),
            PAIRS,
            {"all": lit(True), "high": col("more") > 0.3},
        )
        result_df.explain()
        assert_rows(result_df, expected)
    plan = capsys.readouterr().out
    assert ("hashpartitioning(row_id" in plan) == (columns_in_place < len(COLUMNS))
    assert plan.count("BroadcastHashJoin [key") == columns_in_place


def test_empty_input_returns_null_correlations(table):
    assert_rows(
        correlations(table([], SCHEMA), PAIRS),
        [("all", *pair, 0, None, None) for pair in PAIRS],
    )
