from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pytest

from datalathe.operators.anomalies import AnomalyModel
from datalathe.plans import connections
from datalathe.runtime import session_settings
from datalathe.sources.tables import SCHEMAS
from datalathe.streaming.ledger import DeduplicatedTable
from tests.awkward_tables import make_connection_features
from tests.helpers import assert_rows


def make_connection_event(
    conn_id: int,
    day: int,
    hour: int,
    minute: int,
    bytes_sent: int,
    protocol: str = "tcp",
) -> tuple:
    return (
        conn_id,
        datetime(2023, 2, day, hour, minute, tzinfo=UTC),
        "s",
        make_connection_features(protocol, "SF", str(bytes_sent)),
    )


FIRST_BATCH = [
    make_connection_event(1, 1, 23, 58, 10),
    make_connection_event(1, 1, 23, 58, 10),
    make_connection_event(2, 9, 8, 0, 20),
    make_connection_event(3, 9, 8, 1, 9000),
]
# A duplicate, a week-late row that shares a window with the previous day, an unseen protocol and an invalid row.
SECOND_BATCH = [
    FIRST_BATCH[2],
    make_connection_event(4, 2, 0, 1, 30),
    make_connection_event(5, 9, 8, 7, 40, "new"),
    (*make_connection_event(6, 9, 8, 7, 0)[:3], "[]"),
]


@pytest.fixture
def log(table, tmp_path):
    """Return a function that appends rows to the connection log and returns its directory."""

    def append_rows(rows: list[tuple]) -> str:
        table(rows, SCHEMAS["connection_log"]).write.mode("append").parquet(
            str(tmp_path / "log")
        )
        return str(tmp_path / "log")

    return append_rows


@pytest.fixture
def model_path(spark, table, tmp_path):
    training_df = connections.parse_valid_connections(
        table(FIRST_BATCH, SCHEMAS["connection_log"])
    )
    connections.fit_detector(training_df, k=2).save(spark, str(tmp_path / "model"))
    return str(tmp_path / "model")


@pytest.fixture
def crash_once(monkeypatch):
    """Return a function that makes the next micro-batch fail after its write but before the checkpoint commit."""
    original_record = DeduplicatedTable.record

    def record_and_crash(self, *args):
        monkeypatch.setattr(DeduplicatedTable, "record", original_record)
        original_record(self, *args)
        raise RuntimeError("power cut")

    return lambda: monkeypatch.setattr(DeduplicatedTable, "record", record_and_crash)


def test_stream_scoring_recovers_from_crash_and_matches_batch(
    spark, log, model_path, out, crash_once
):
    scoring_stream = connections.build_scoring_stream(
        connections.read_log_stream(spark, log(FIRST_BATCH)), model_path, out.folder
    )
    scoring_stream.serve().awaitTermination()
    all_events_df = spark.read.parquet(log(SECOND_BATCH))
    crash_once()
    with pytest.raises(Exception, match="power cut"):
        scoring_stream.serve().awaitTermination()
    scoring_stream.serve().awaitTermination()

    columns = ["conn_id", "cluster_id", "score", "is_anomaly"]
    batch_scores_df = AnomalyModel.load(spark, model_path).score(
        connections.parse_valid_connections(all_events_df), connections.THRESHOLD
    )
    assert_rows(
        scoring_stream.scored().select(*columns),
        batch_scores_df.select(*columns).collect(),
    )
    assert_rows(
        scoring_stream.scored().select("conn_id", "is_anomaly"),
        [(conn_id, conn_id == 3) for conn_id in range(1, 6)],
    )


def test_windows_handle_late_rows_and_replays_in_non_utc_time_zone(
    spark, log, out, crash_once
):
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        window_table = connections.build_server_window_table(
            connections.read_log_stream(spark, log(FIRST_BATCH)), out.folder
        )
        window_table.maintain().awaitTermination()
        log(SECOND_BATCH)
        crash_once()
        with pytest.raises(Exception, match="power cut"):
            window_table.maintain().awaitTermination()
        window_table.maintain().awaitTermination()
    expected = [
        ("01 23:50", 1, 10.0),
        ("01 23:55", 2, 20.0),
        ("02 00:00", 1, 30.0),
        ("09 07:55", 2, 4510.0),
        ("09 08:00", 3, 3020.0),
        ("09 08:05", 1, 40.0),
    ]
    actual_df = window_table.current().selectExpr(
        "date_format(window_start, 'dd HH:mm')", "row_count", "mean_sent"
    )
    assert_rows(actual_df, expected)


def test_micro_batch_reads_only_affected_day_partitions(spark, log, out):
    window_table = connections.build_server_window_table(
        connections.read_log_stream(spark, log([])), out.folder
    )
    for day in range(1, 5):
        log(
            [
                make_connection_event(day, day, 12, 0, 10),
                make_connection_event(100 + day, 1, 12, 1, day * day),
            ]
        )
        window_table.maintain().awaitTermination()
    # Corrupt the partitions for days 2 and 3 so that the next micro-batch fails if it reads them.
    file_backups = {
        file: file.read_bytes()
        for file in Path(out.folder).glob("*/epoch_day=1939[01]/**/*.parquet")
    }
    for file in file_backups:
        file.write_bytes(b"damaged")
    log(
        [
            make_connection_event(5, 4, 12, 0, 30),
            make_connection_event(105, 1, 12, 1, 25),
            make_connection_event(1, 1, 12, 0, 10),
        ]
    )
    window_table.maintain().awaitTermination()
    for file, content in file_backups.items():
        file.write_bytes(content)

    bytes_sent_by_day = [[10, 1, 4, 9, 16, 25], [10], [10], [10, 30]]
    expected = [
        (
            len(bytes_sent),
            np.mean(bytes_sent),
            np.std(bytes_sent, ddof=1) if bytes_sent[1:] else None,
        )
        for bytes_sent in bytes_sent_by_day
    ]
    assert len(file_backups) >= 4
    assert_rows(
        window_table.current().select("row_count", "mean_sent", "std_sent"),
        expected * 2,
    )


def test_watermark_emits_each_closed_window_once(spark, log, out):
    stream_df = connections.build_server_window_table(
        connections.read_log_stream(spark, log(FIRST_BATCH)), out.folder
    ).stream
    writer = connections.SERVER_WINDOWS.closed_features(
        stream_df, "conn_id", lateness="6 hours"
    ).writeStream
    query = writer.trigger(availableNow=True).start(
        out.path("closed"), checkpointLocation=out.path("progress")
    )
    query.awaitTermination()
    assert_rows(
        spark.read.parquet(out.path("closed")).select("row_count", "mean_sent"),
        [(1, 10.0), (1, 10.0)],
    )


def test_refreshed_centroids_equal_means_of_all_deduplicated_events(
    spark, log, model_path, out, crash_once
):
    new_events = [
        make_connection_event(7, 10, 0, 0, 60),
        make_connection_event(8, 10, 0, 0, 7000),
    ]
    scoring_stream = connections.build_scoring_stream(
        connections.read_log_stream(spark, log(new_events)), model_path, out.folder
    )
    scoring_stream.serve_and_refresh().awaitTermination()
    log([new_events[0], make_connection_event(9, 11, 0, 0, 70)])
    crash_once()
    with pytest.raises(Exception, match="power cut"):
        scoring_stream.serve_and_refresh().awaitTermination()
    scoring_stream.serve_and_refresh().awaitTermination()

    model = scoring_stream.refreshed_model()
    assert model.version == 2
    assert_rows(
        list(zip(model.sizes, np.array(model.centres)[:, 3])),
        [(4, np.mean([10, 20, 60, 70])), (2, 8000.0)],
    )


def test_stream_queries_cover_every_valid_connection(spark, small_tables):
    valid_ids = sorted(
        row.conn_id
        for row in connections.connection_one_hot(spark, small_tables).collect()
    )
    assert (
        sorted(
            row.conn_id
            for row in connections.connection_stream_scoring(
                spark, small_tables
            ).collect()
        )
        == valid_ids
    )
    drift_rows = connections.anomaly_model_refresh(spark, small_tables).collect()
    assert (
        0
        < sum(row.size_before for row in drift_rows)
        < sum(row.size_after for row in drift_rows)
        == len(valid_ids)
    )
