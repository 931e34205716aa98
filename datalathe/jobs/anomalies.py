"""Jobs that process the connection log. CSV logs have a header row and the columns id and features."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from datalathe.jobs.output import Output, Report, collect_rows
from datalathe.operators.anomalies import Vectorizer, parameter_sweep
from datalathe.operators.encoding import VectorLayout
from datalathe.operators.lookback import WindowModel, select_window_length
from datalathe.plans import connections
from datalathe.plans.connections import CLUSTERS, LAYOUT, SCALED_POSITIONS, THRESHOLD
from datalathe.sources.json_files import read_json_value
from datalathe.sources.tables import read_records, read_table


def encode_connections(
    spark: SparkSession,
    out: Output,
    *,
    log: str,
    width: int = LAYOUT.width,
    categorical: Sequence[int] = LAYOUT.categorical,
    scaled: Sequence[int] = (),
) -> Report:
    """One-hot encode the ``categorical`` positions, then standardise the ``scaled`` positions of the result."""
    layout = VectorLayout(width, categorical)
    valid_df = connections.parse_valid_connections(
        _read_connection_log(spark, log), layout
    )
    vectorizer = Vectorizer.fit(valid_df, layout, "conn_id", scaled)
    vectors = out.table(
        "vectors", valid_df.select("conn_id", vectorizer.vector().alias("vector"))
    )
    return {"connections": vectors.count(), "categories": vectorizer.one_hot.categories}


def detect_anomalies(
    spark: SparkSession,
    out: Output,
    *,
    log: str,
    width: int = LAYOUT.width,
    categorical: Sequence[int] = LAYOUT.categorical,
    scaled: Sequence[int] = SCALED_POSITIONS,
    k: int = CLUSTERS,
    threshold: float = THRESHOLD,
) -> Report:
    """Cluster the connections, write the anomalies with their vectors and scores, and save the model."""
    raw_df = _read_connection_log(spark, log)
    layout = VectorLayout(width, categorical)
    valid_df = connections.parse_valid_connections(raw_df, layout)
    model = connections.fit_detector(valid_df, layout, scaled, k)
    flagged_df = model.score(valid_df, threshold).filter("is_anomaly")
    anomalies = out.table(
        "anomalies", flagged_df.select("conn_id", "vector", "cluster_id", "score")
    )
    model.save(spark, out.path("model"))
    return {
        "invalid_rows": raw_df.count() - layout.parse(raw_df, "features").count(),
        "cluster_sizes": model.sizes,
        "anomalies": anomalies.count(),
    }


def tune_detector(
    spark: SparkSession,
    out: Output,
    *,
    log: str,
    cluster_counts: Sequence[int] = connections.SWEPT_CLUSTERS,
    thresholds: Sequence[float] = connections.SWEPT_THRESHOLDS,
) -> Report:
    """Compare cluster counts and thresholds by cost, silhouette score and the number of connections flagged."""
    valid_df = connections.parse_valid_connections(_read_connection_log(spark, log))
    vectorizer = Vectorizer.fit(valid_df, LAYOUT, "conn_id", SCALED_POSITIONS)
    return {
        "settings": collect_rows(
            out.table(
                "sweep",
                parameter_sweep(valid_df, vectorizer, cluster_counts, thresholds),
            )
        )
    }


def serve_detector(
    spark: SparkSession,
    out: Output,
    *,
    log: str,
    model: str,
    threshold: float = THRESHOLD,
    refresh: bool = False,
    interval: str = "",
) -> Report:
    """Score connections streamed from a Parquet directory; rerun with the same output directory to resume.

    With ``refresh``, the model is updated on every micro-batch. With a trigger ``interval`` such as '1 minute', the job
    keeps running.
    """
    scoring_stream = connections.build_scoring_stream(
        connections.read_log_stream(spark, log), model, out.folder, threshold
    )
    (scoring_stream.serve_and_refresh if refresh else scoring_stream.serve)(
        interval
    ).awaitTermination()
    return {"scored": scoring_stream.scored().count()}


def track_server_windows(
    spark: SparkSession, out: Output, *, log: str, interval: str = ""
) -> Report:
    """Maintain per-server sliding-window features over connections streamed from a Parquet directory."""
    table = connections.build_server_window_table(
        connections.read_log_stream(spark, log), out.folder
    )
    table.maintain(interval).awaitTermination()
    return {"windows": table.current().count()}


def compare_windows(
    spark: SparkSession,
    out: Output,
    *,
    log: str,
    cutoff: date,
    minutes: Sequence[int] = connections.WINDOW_MINUTES,
) -> Report:
    """Select the window length that best predicts server failures on or after ``cutoff``, and save its model."""
    minute_counts = connections.server_counts_per_minute(
        read_table(spark, log, "connection_log")
    )
    predictions, aucs, best_model = select_window_length(
        minute_counts, "server_name", minutes, datetime.combine(cutoff, time(), UTC)
    )
    out.table("predictions", predictions)
    if best_model:
        out.json("model", asdict(best_model))
    return {"auc_by_minutes": aucs, "best_minutes": best_model and best_model.minutes}


def predict_failures(
    spark: SparkSession, out: Output, *, log: str, model: str
) -> Report:
    """Score every minute of every server of a log with the model that compare-windows saved."""
    minute_counts = connections.server_counts_per_minute(
        read_table(spark, log, "connection_log")
    )
    window_model = WindowModel.from_dict(read_json_value(spark, model))
    return {
        "minutes": out.table(
            "predictions", window_model.score(minute_counts, "server_name")
        ).count()
    }


def _read_connection_log(spark: SparkSession, path: str) -> DataFrame:
    return read_records(spark, path, "conn_id BIGINT, features STRING")
