"""Test cluster-scale behaviour: scan pruning, data skew handling and recovery from executor loss."""

import re

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from datalathe.operators import joins, similarity
from datalathe.operators.entity_resolution import with_records
from datalathe.operators.graph import messages
from datalathe.operators.graph.messages import adjacency_of
from datalathe.operators.graph.pagerank import pagerank
from datalathe.operators.graph.structure import Graph
from datalathe.operators.joins import find_hot_keys, lookup_join, tiled_join
from datalathe.operators.ordering import with_position
from datalathe.plans import geocoding, property_roll, shoppers
from datalathe.runtime import session_settings
from tests.helpers import assert_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def many_partitions(spark, as_if_large):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        yield


def max_partition_fraction(df, weight_expr="1") -> float:
    """Return the largest partition's fraction of the total rows, optionally weighted by a SQL expression."""
    sizes = [
        size
        for _, size in df.groupBy(spark_partition_id())
        .agg(expr(f"sum({weight_expr})"))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_tables, plan_of):
    plan = plan_of(property_roll.price_year_hexbin(spark, small_tables))
    assert (
        "StringStartsWith(property_postal_code,V6A)" in plan
        and "GreaterThanOrEqual(year_built,1900)" in plan
    )
    assert "narrative_legal" not in plan


def test_only_required_fixed_width_fields_are_parsed(spark, small_tables, plan_of):
    plan = plan_of(geocoding.postal_code_locations(spark, small_tables))
    assert set(re.findall(r"substring\(record_bytes#\d+, (\d+)", plan)) == {
        "1",
        "23",
        "138",
        "149",
    }


def test_lookup_join_spreads_hot_key_across_partitions(spark, many_partitions):
    df = spark.range(0, 30_000, 1, 24).selectExpr("if(id % 3 = 0, 0, id) AS k")
    assert (
        max_partition_fraction(
            lookup_join(df, spark.range(30_000).selectExpr("id AS k", "id"), ["k"])
        )
        < 0.05
    )


def test_with_records_spreads_hot_keys_across_partitions(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_ROWS", 1000)
    pairs = spark.range(0, 30_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS id1", "if(id % 3 = 1, 1, id) AS id2"
    )
    joined_df = with_records(
        pairs, spark.range(30_000).selectExpr("id", "-id AS value"), "id"
    )
    valid_df = joined_df.filter("record1.value = -id1 AND record2.value = -id2")
    sizes = [
        size for _, size in valid_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 30_000 and max(sizes) < 3000


def test_sampling_detects_only_hot_keys(spark):
    df = spark.range(900_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id % 10 END AS k"
    )
    assert_rows(
        find_hot_keys(df, ["k"], more_than=100_000).select("k"), [(-1,), (None,)]
    )


def test_oversized_hot_key_row_is_not_broadcast(
    spark, as_if_large, monkeypatch, plan_of
):
    monkeypatch.setattr(joins, "HOT_BYTES", 1000)
    wide_df = spark.range(2).selectExpr("id AS k", "repeat('x', 2000) AS text")
    joined_df = lookup_join(
        spark.range(50).selectExpr("0L AS k"), wide_df, ["k"], "inner"
    )
    assert "Broadcast" not in plan_of(joined_df) and joined_df.count() == 50


def test_all_levels_of_shopper_features_share_one_shuffle(
    spark, small_tables, as_if_large, plan_of
):
    features = shoppers.shopper_baseline_features(spark, small_tables)
    features.collect()
    final_plan = plan_of(features).split("== Initial Plan ==")[0]
    assert len(re.findall(r"\bExchange\b", final_plan)) == 1


def test_tiled_join_spreads_hot_key_across_partitions(spark, many_partitions):
    left, right = (
        spark.range(600).selectExpr("id DIV 600 AS k", f"id AS {name}") for name in "ab"
    )
    assert (
        max_partition_fraction(tiled_join(left, right, ["k"], ("a", "b"), tile_rows=30))
        < 0.1
    )


def test_high_degree_vertex_edges_are_sharded_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(messages, "NEIGHBORS_PER_SHARD", 50)
    monkeypatch.setattr(messages, "ARCS_PER_TASK", (100, 1000))
    with adjacency_of(
        Graph.simplify(spark.range(1, 10_000).selectExpr("0L AS src", "id AS dst"))
    ) as adjacency:
        assert max_partition_fraction(adjacency.lists, "size(receivers)") < 0.1


def test_common_tokens_do_not_cause_quadratic_candidate_count(spark, monkeypatch):
    # Each record has six tokens with 30 possible values each, so no token is rare and very few pairs are similar.
    tokens = ", ".join(
        f"'{name}' || pmod(xxhash64('{name}', id), 30)" for name in "abcdef"
    )
    records = spark.range(12_000).selectExpr("id", f"array({tokens}) AS tokens")
    verify = similarity._verified
    candidate_counts = []

    def count_and_verify(candidates, *args):
        candidate_counts.append(candidates.count())
        return verify(candidates, *args)

    monkeypatch.setattr(similarity, "_verified", count_and_verify)
    similarity.jaccard_self_join(records, 0.5)
    pairs_per_token_position = 12_000**2 / 2 / 30
    assert candidate_counts[0] < pairs_per_token_position / 4


def test_pagerank_leaves_no_persisted_rdds(spark, table):
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    ranks = pagerank(
        Graph.simplify(table([(1, 2), (2, 3), (3, 1)], "src INT, dst INT"))
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before
    assert_rows(ranks, [(vertex, 2, 1 / 3) for vertex in (1, 2, 3)])


def test_positions_and_joins_recover_from_shuffle_file_loss(spark, many_partitions):
    df = spark.range(3000).selectExpr("id", "id % 3 AS k")
    numbered_df = with_position(df, ["id"], by=["k"]).select("id", "position")
    expected = [(row_id, row_id // 3) for row_id in range(3000)]
    assert_rows(numbered_df, expected)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows(numbered_df, expected)
