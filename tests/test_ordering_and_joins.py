import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import desc

from datalathe.operators import joins
from datalathe.operators.joins import Lookup, lookup_join, tile, tiled_join
from datalathe.operators.ordering import (
    top_per_group,
    uniform_sample,
    with_position,
    with_running_totals,
    with_forward_backward_fill,
)
from datalathe.operators.quantiles import quantile, quantiles
from tests.helpers import assert_rows

SKEWED_ROWS = [
    ("hot" if n % 3 else random.Random(n).choice(["a", None]), n * 37 % 200)
    for n in range(200)
]


def test_positions_span_partitions_and_reset_per_group(table, as_if_large):
    expected = []
    for group, value in SKEWED_ROWS:
        group_values = [v for key, v in SKEWED_ROWS if key == group]
        expected.append(
            (group, value, sum(v > value for v in group_values), len(group_values))
        )
    assert_rows(
        with_position(table(SKEWED_ROWS, "g STRING, v INT"), [desc("v")], ["g"]),
        expected,
    )


@pytest.mark.parametrize("count", [2, 1001])
def test_top_rows_per_group(spark, count):
    top_df = top_per_group(
        spark.range(3000).selectExpr("id % 2 AS g", "id"), ["g"], [desc("id")], count
    )
    assert_rows(
        top_df,
        [
            (g, 2998 + g - 2 * offset, offset + 1)
            for g in (0, 1)
            for offset in range(count)
        ],
    )


def test_with_position_handles_empty_input(table):
    assert with_position(table([], "v INT"), ["v"]).collect() == []


def test_running_totals_span_partitions(table, as_if_large):
    expected = []
    for group, value in SKEWED_ROWS:
        group_values = [v for key, v in SKEWED_ROWS if key == group]
        expected.append(
            (group, value, sum(v for v in group_values if v < value), sum(group_values))
        )
    assert_rows(
        with_running_totals(table(SKEWED_ROWS, "g STRING, v INT"), ["v"], ["v"], ["g"]),
        expected,
    )


def test_forward_backward_fill_spans_all_null_partitions(table, as_if_large):
    non_null_values = [5, 7, 190]
    rows = [
        (value, value if value in non_null_values else None) for value in range(200)
    ]
    expected = [
        (
            v,
            mark,
            max((m for m in non_null_values if m <= v), default=None),
            min((m for m in non_null_values if m >= v), default=None),
        )
        for v, mark in rows
    ]
    assert_rows(
        with_forward_backward_fill(table(rows, "v INT, mark INT"), "v", ["mark"]),
        expected,
    )


def test_quantiles_match_numpy_with_many_ties_and_missing_values(table, as_if_large):
    rng = np.random.default_rng(1)
    groups = {
        "tied": [0.0] * 300 + rng.normal(size=200).tolist(),
        "one": [4.0],
        "two": [1.0, 2.0],
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, float("nan")]
    ]
    levels = {"low": 0, "p10": 0.1, "median": 0.5, "p99": 0.99, "high": 1}
    expected = [
        (name, len(values), *np.quantile(values, list(levels.values())))
        for name, values in groups.items()
    ]
    assert_rows(
        quantiles(table(rows, "g STRING, v DOUBLE"), "v", levels, ["g"]), expected
    )


def test_quantile_rejects_out_of_range_level(spark):
    with pytest.raises(ValueError, match="from 0 to 1"):
        quantile(50)


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    samples = [
        sorted(
            row.id
            for row in uniform_sample(spark.range(0, 5000, 1, n), "id", 1000).collect()
        )
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(set(samples[0])) == 1000
    assert np.abs(np.array(samples[0]) / 5000 - np.arange(1000) / 1000).max() < 0.06


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_too_large_to_broadcast_matches_standard_join(
    table, as_if_large, monkeypatch, how
):
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    skewed_df = table(
        [(key,) for key in [1] * 50 + [None] * 30 + [99] * 20 + list(range(12))],
        "k INT",
    )
    lookup_df = table(
        [(key, f"n{key}") for key in [None, *range(1, 9)]], "k INT, name STRING"
    )
    assert not Lookup(lookup_df, ["k"]).fits_broadcast
    assert_rows(
        lookup_join(skewed_df, lookup_df, ["k"], how),
        skewed_df.join(lookup_df, "k", how).collect(),
    )


def test_lookup_broadcast_check_uses_byte_size_not_row_count(spark):
    assert Lookup(spark.range(1000), ["id"]).fits_broadcast
    wide_df = spark.range(40).selectExpr(
        "id", "array(struct(repeat('x', 1000000))) AS wide"
    )
    assert not Lookup(wide_df, ["id"]).fits_broadcast


def test_tiled_join_emits_each_pair_once_with_bounded_tile_size(table):
    left = table([(i % 5 if i < 20 else 0, i) for i in range(120)], "k INT, a INT")
    right = table([(i % 7 if i < 20 else 0, i) for i in range(90)], "k INT, b INT")
    assert_rows(
        tiled_join(left, right, ["k"], ("a", "b"), tile_rows=10),
        left.join(right, "k").collect(),
    )
    tiles = tile(left, right, ["k"], ("a", "b"), tile_rows=10, partitions=4)
    assert max(Counter(tiles.left.select(*tiles.keys).collect()).values()) < 25
