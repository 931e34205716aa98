"""Batch and streaming intrusion detection on the server connection log."""

import math
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_seconds

from datalathe.operators.anomalies import (
    AnomalyModel,
    Vectorizer,
    parameter_sweep,
    cluster_size_scores,
)
from datalathe.operators.encoding import OneHot, Standardizer, VectorLayout
from datalathe.operators.lookback import select_window_length, aggregate_by_minute
from datalathe.runtime import (
    checkpoint,
    create_literal_table,
    scratch_path,
    repartition_small_scan,
    partition_count_for_size,
)
from datalathe.sources.tables import SCHEMAS, load_table, table_path
from datalathe.streaming.ledger import SECONDS_PER_DAY, read_stream
from datalathe.streaming.scoring import ScoringStream
from datalathe.streaming.windows import SlidingWindows, WindowFeatureTable

# Protocol and status flag, followed by 38 numeric features. The second numeric feature is bytes sent.
LAYOUT = VectorLayout(width=40, categorical=(0, 1))
BYTES_SENT = 1
NORMAL_STATUS = "SF"
SCALED_POSITIONS = (6,)
CLUSTERS = 8
THRESHOLD = 0.97
SWEPT_CLUSTERS = (2, 4, 8, 16)
SWEPT_THRESHOLDS = (0.9, 0.97, 0.99)
SERVER_WINDOWS = SlidingWindows(
    "server_name", "ts", "sent", length_seconds=600, slide_seconds=300
)
WINDOW_MINUTES = (1, 5, 15, 60, 240)
VALIDATION_START = datetime(2023, 2, 3, tzinfo=UTC)
CONNECTIONS_PER_TASK = 50_000


def parse_valid_connections(log: DataFrame, layout: VectorLayout = LAYOUT) -> DataFrame:
    """Deduplicate connections, parse valid vectors into ``categories`` and ``numbers``, and checkpoint the result.

    Spark sizes partitions by the compressed text, but the parsed vectors are many times larger and are read on every
    training pass. Large logs are therefore repartitioned based on row count.
    """
    spark = log.sparkSession
    deduplicated = repartition_small_scan(log.select("conn_id", "features")).distinct()
    if (
        num_partitions := partition_count_for_size(
            spark, log.count(), CONNECTIONS_PER_TASK
        )
    ) > spark.sparkContext.defaultParallelism:
        deduplicated = deduplicated.repartition(num_partitions, "conn_id", "features")
    return checkpoint(layout.parse(deduplicated, "features"))


def fit_detector(
    connections: DataFrame,
    layout: VectorLayout = LAYOUT,
    scaled: Sequence[int] = SCALED_POSITIONS,
    k: int = CLUSTERS,
) -> AnomalyModel:
    """Fit the vectorizer and clustering model on the valid connections."""
    return AnomalyModel.fit(
        connections, Vectorizer.fit(connections, layout, "conn_id", scaled), k
    )


def read_log_stream(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet connection log as a stream."""
    return read_stream(spark, path, SCHEMAS["connection_log"])


def build_scoring_stream(
    log: DataFrame, model_path: str, folder: str, threshold: float = THRESHOLD
) -> ScoringStream:
    """Build the streaming job that scores the log with a saved model."""
    return ScoringStream(log, "conn_id", "ts", model_path, folder, threshold)


def build_server_window_table(log: DataFrame, folder: str) -> WindowFeatureTable:
    """Build the streaming job that maintains ten-minute window aggregates of bytes sent per server."""
    parsed = LAYOUT.parse(log.filter("server_name IS NOT NULL"), "features")
    bytes_sent = parsed.select(
        "conn_id", "ts", "server_name", col("numbers")[BYTES_SENT].alias("sent")
    )
    return WindowFeatureTable(bytes_sent, "conn_id", SERVER_WINDOWS, folder)


def server_counts_per_minute(log: DataFrame) -> DataFrame:
    """Count valid connections and failures (any status other than ``NORMAL_STATUS``) per server and minute."""
    parsed = LAYOUT.parse(
        repartition_small_scan(log).filter("server_name IS NOT NULL"), "features"
    )
    outcomes = parsed.select(
        "conn_id",
        "ts",
        "server_name",
        (col("categories")[1] != NORMAL_STATUS).alias("failed"),
    )
    return aggregate_by_minute(outcomes.distinct(), "server_name", "ts", "failed")


def model_drift(
    spark: SparkSession, before: AnomalyModel, after: AnomalyModel
) -> DataFrame:
    """Compare each cluster's size, score and centroid between two model versions."""
    columns = (
        range(len(before.sizes)),
        before.sizes,
        after.sizes,
        cluster_size_scores(before.sizes),
        cluster_size_scores(after.sizes),
        map(math.dist, before.centres, after.centres),
        after.centres,
    )
    schema = """cluster_id INT, size_before BIGINT, size_after BIGINT, score_before DOUBLE, score_after DOUBLE,
                centre_shift DOUBLE, centre ARRAY<DOUBLE>"""
    return create_literal_table(spark, zip(*columns), schema)


def connection_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode protocol and status flag in each valid vector, ordering categories by first appearance."""
    connections = _load_connections(spark, data_dir)
    return connections.select(
        "conn_id", OneHot.fit(connections, LAYOUT, "conn_id").encode().alias("encoded")
    )


def connection_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise all 38 numeric features of each valid connection so that none dominates distance calculations."""
    connections = _load_connections(spark, data_dir)
    scaled = Standardizer.fit(connections, "numbers", LAYOUT.number_count).apply(
        "numbers"
    )
    return connections.select(
        "conn_id",
        expr("categories[0] AS protocol"),
        expr("categories[1] AS status_flag"),
        scaled.alias("scaled"),
    )


def connection_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid connection's cluster and anomaly score, flagging members of the smallest of 8 clusters."""
    connections = _load_connections(spark, data_dir)
    scored = fit_detector(connections).score(connections, THRESHOLD)
    return scored.select("conn_id", "cluster_id", "cluster_size", "score", "is_anomaly")


def anomaly_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clustering quality and flagged connections for each combination of cluster count and threshold."""
    connections = _load_connections(spark, data_dir)
    vectorizer = Vectorizer.fit(connections, LAYOUT, "conn_id", SCALED_POSITIONS)
    return parameter_sweep(connections, vectorizer, SWEPT_CLUSTERS, SWEPT_THRESHOLDS)


def connection_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the detector, then score the log as a stream and return the output."""
    folder = scratch_path(spark, "scoring")
    fit_detector(_load_connections(spark, data_dir)).save(spark, f"{folder}/model")
    scoring = build_scoring_stream(
        _load_log_stream(spark, data_dir), f"{folder}/model", folder
    )
    scoring.serve().awaitTermination()
    return scoring.scored().drop("model_version")


def connection_stream_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full log and aggregate each server's connections and bytes sent over sliding ten-minute windows."""
    table = build_server_window_table(
        _load_log_stream(spark, data_dir), scratch_path(spark, "windows")
    )
    table.maintain().awaitTermination()
    return table.current().withColumnRenamed("row_count", "connections")


def connection_window_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate five window lengths for predicting a server's next-minute failures, validating on the log's last day."""
    minute_counts = server_counts_per_minute(
        load_table(spark, data_dir, "connection_log")
    )
    return select_window_length(
        minute_counts, "server_name", WINDOW_MINUTES, VALIDATION_START
    ).predictions


def anomaly_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the detector on the log's first 24 hours, update it by streaming the rest, and report the model drift."""
    log = load_table(spark, data_dir, "connection_log")
    folder = scratch_path(spark, "refresh")
    first_second = log.agg(F.min(unix_seconds("ts"))).first()[0] or 0
    is_history = unix_seconds("ts") < first_second + SECONDS_PER_DAY
    initial_model = fit_detector(parse_valid_connections(log.filter(is_history)))
    initial_model.save(spark, f"{folder}/model")
    scoring = build_scoring_stream(
        _load_log_stream(spark, data_dir).filter(~is_history), f"{folder}/model", folder
    )
    scoring.serve_and_refresh().awaitTermination()
    return model_drift(spark, initial_model, scoring.refreshed_model())


def _load_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_valid_connections(load_table(spark, data_dir, "connection_log"))


def _load_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log_stream(spark, table_path(data_dir, "connection_log"))
