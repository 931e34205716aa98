import numpy as np
import pytest

from datalathe.operators.anomalies import (
    AnomalyModel,
    Vectorizer,
    parameter_sweep,
    cluster_size_scores,
)
from datalathe.operators.encoding import OneHot, Standardizer, VectorLayout
from datalathe.plans import connections
from datalathe.sources.tables import load_table
from tests.awkward_tables import make_connection_features
from tests.helpers import assert_rows

LAYOUT = VectorLayout(width=3, categorical=(0, 1))
RAW_SCHEMA = "id INT, features STRING"


@pytest.fixture
def five_rows(table):
    vectors = [
        "[http,udt,4]",
        "[http,udf,5]",
        "[http,tcp,5]",
        "[ftp,icmp,1]",
        "[http,tcp,4]",
    ]
    return LAYOUT.parse(table(enumerate(vectors), RAW_SCHEMA), "features")


def test_encodes_scales_and_detects_anomalies(five_rows):
    vectorizer = Vectorizer.fit(five_rows, LAYOUT, "id", scaled=[6])
    scaled_4, scaled_5, scaled_1 = (np.array([4, 5, 1]) - 3.8) / np.std(
        [4, 5, 5, 1, 4], ddof=1
    )
    expected = [
        (0, [1, 0, 1, 0, 0, 0, scaled_4], 0.0, False),
        (1, [1, 0, 0, 1, 0, 0, scaled_5], 0.0, False),
        (2, [1, 0, 0, 0, 1, 0, scaled_5], 0.0, False),
        (3, [0, 1, 0, 0, 0, 1, scaled_1], 1.0, True),
        (4, [1, 0, 0, 0, 1, 0, scaled_4], 0.0, False),
    ]
    scored_df = AnomalyModel.fit(five_rows, vectorizer, k=2).score(
        five_rows, threshold=0.9
    )
    assert_rows(scored_df.select("id", "vector", "score", "is_anomaly"), expected)


def test_one_hot_encoding_preserves_position_and_ignores_unseen_categories(table):
    layout = VectorLayout(width=4, categorical=(3, 1))
    encoder = OneHot.fit(
        layout.parse(
            table([(2, "[1,a,2,x]"), (1, "[3,b,4,x]")], RAW_SCHEMA), "features"
        ),
        layout,
        "id",
    )
    unseen_df = layout.parse(table([(3, "[5, a, 6, new]")], RAW_SCHEMA), "features")
    assert unseen_df.select(encoder.encode()).first()[0] == [5, 0, 1, 6, 0]


def test_rejects_out_of_range_positions(five_rows):
    with pytest.raises(ValueError, match="categorical positions"):
        VectorLayout(width=2, categorical=[2])
    with pytest.raises(ValueError, match="positions must lie"):
        Standardizer.fit(five_rows, "numbers", width=1, positions=[1])


def test_scores_handle_empty_and_equal_sized_clusters():
    assert cluster_size_scores([10, 0, 2, 6]) == [0.0, 1.0, 1.0, 0.5]
    assert cluster_size_scores([3, 3]) == [0.0, 0.0]


def test_reloaded_model_produces_same_scores(spark, five_rows, tmp_path):
    model = AnomalyModel.fit(
        five_rows, Vectorizer.fit(five_rows, LAYOUT, "id", [6]), k=2
    )
    model.save(spark, str(tmp_path / "model"))
    restored = AnomalyModel.load(spark, str(tmp_path / "model"))
    assert_rows(restored.score(five_rows, 0.9), model.score(five_rows, 0.9).collect())


def test_sweep_reports_cost_and_silhouette_of_well_separated_clusters(table):
    layout = VectorLayout(width=1, categorical=())
    values = np.array([0.0, 1.0, 2.0, 100.0, 102.0])
    parsed_df = layout.parse(
        table(
            [(row_id, f"[{value}]") for row_id, value in enumerate(values)], RAW_SCHEMA
        ),
        "features",
    )
    squared_distances = (values[:, None] - values) ** 2
    same_cluster = (values[:, None] > 50) == (values > 50)
    intra_cluster = (squared_distances * same_cluster).sum(axis=1) / (
        same_cluster.sum(axis=1) - 1
    )
    inter_cluster = (squared_distances * ~same_cluster).sum(axis=1) / (
        ~same_cluster
    ).sum(axis=1)
    sweep_df = parameter_sweep(
        parsed_df, Vectorizer.fit(parsed_df, layout, "id", []), [2], [0.0, 0.9]
    )
    silhouette = np.mean(1 - intra_cluster / inter_cluster)
    assert_rows(
        sweep_df,
        [(2, 0.0, [3, 2], 5, 4.0, silhouette), (2, 0.9, [3, 2], 2, 4.0, silhouette)],
    )


def test_identical_vectors_form_one_cluster_with_no_anomalies(table):
    parsed_df = connections.LAYOUT.parse(
        table(enumerate([make_connection_features("a", "b", "1")] * 4), RAW_SCHEMA),
        "features",
    )
    vectorizer = Vectorizer.fit(parsed_df, connections.LAYOUT, "id", [2])
    scored_df = AnomalyModel.fit(parsed_df, vectorizer, k=8).score(parsed_df, 0.9)
    assert_rows(scored_df.select("cluster_size", "score"), [(4, 0.0)] * 4)
    assert_rows(
        parameter_sweep(parsed_df, vectorizer, [2], [0.9]),
        [(2, 0.9, [4], 0, 0.0, None)],
    )


def test_connections_are_assigned_to_nearest_centroid(spark, medium_tables):
    valid_df = connections.parse_valid_connections(
        load_table(spark, medium_tables, "connection_log")
    )
    vector_col = (
        Vectorizer.fit(valid_df, connections.LAYOUT, "conn_id", [6])
        .vector()
        .alias("vector")
    )
    scored_df = connections.connection_anomalies(spark, medium_tables)
    scored_pdf = scored_df.join(
        valid_df.select("conn_id", vector_col), "conn_id"
    ).toPandas()
    vectors = np.stack(scored_pdf.vector)
    cluster_ids = np.unique(scored_pdf.cluster_id)
    centroids = np.stack(
        [
            vectors[scored_pdf.cluster_id == cluster_id].mean(axis=0)
            for cluster_id in cluster_ids
        ]
    )
    nearest_ids = cluster_ids[
        np.square(vectors[:, None] - centroids).sum(axis=2).argmin(axis=1)
    ]
    assert (
        len(cluster_ids) == 8 and (nearest_ids == scored_pdf.cluster_id).mean() > 0.99
    )
    assert (
        scored_pdf.cluster_size
        == scored_pdf.groupby("cluster_id").conn_id.transform("size")
    ).all()


def test_partition_size_stays_bounded_for_large_log(spark, monkeypatch):
    monkeypatch.setattr(connections, "CONNECTIONS_PER_TASK", 200)
    log_df = spark.range(3000).selectExpr(
        "greatest(id, 1000) AS conn_id", "'[tcp,SF,1]' AS features"
    )
    valid_df = connections.parse_valid_connections(log_df, LAYOUT)
    partition_sizes = [
        size
        for _, size in valid_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) <= 200
