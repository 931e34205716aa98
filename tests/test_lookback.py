"""Test that window counts match brute-force counts and out-of-time validation recovers a known window length."""

from datetime import UTC, datetime, timedelta

import numpy as np
import pytest

from datalathe.operators.lookback import select_window_length
from datalathe.plans import connections
from tests.helpers import assert_rows, pairwise_auc

PANE_SCHEMA = "server STRING, minute LONG, connections LONG, failures LONG"


def minute_to_timestamp(minute: int) -> datetime:
    return datetime.fromtimestamp(60 * minute, UTC)


def test_selects_window_length_used_to_generate_failures(table):
    rng, panes = np.random.default_rng(0), []
    for server in "abc":
        failures = np.zeros(2000, int)
        for minute in np.flatnonzero(rng.random(2000) < 0.9).tolist():
            failures[minute] = rng.random() < (
                0.9 if failures[max(minute - 15, 0) : minute].sum() < 7 else 0.1
            )
            panes.append((server, minute, 1 + minute % 3, int(failures[minute])))
    predictions, aucs, best_model = select_window_length(
        table(panes, PANE_SCHEMA), "server", [60, 1, 15, 5], minute_to_timestamp(1700)
    )
    assert (
        best_model.minutes == 15 and aucs[15] > max(aucs[1], aucs[5], aucs[60]) + 0.05
    )

    rows = predictions.collect()
    counts = {pane[:2]: np.array(pane[2:]) for pane in panes}
    assert len(rows) == 4 * sum(minute >= 1700 for _, minute in counts)
    for row in rows:
        minute = int(row.minute_start.timestamp()) // 60
        window_counts = sum(
            counts.get((row.server, minute - lag - 1), np.zeros(2))
            for lag in range(row.window_minutes)
        )
        assert [row.connections, row.failures, row.label] == [
            *window_counts,
            counts[row.server, minute][1],
        ]
        assert (row.auc, row.is_best) == (
            aucs[row.window_minutes],
            row.window_minutes == 15,
        )
    best_rows = [row for row in rows if row.is_best]
    assert aucs[15] == pytest.approx(
        pairwise_auc(
            [row.label for row in best_rows], [row.probability for row in best_rows]
        )
    )

    modified_panes = [pane if pane[1] < 1700 else (*pane[:3], 0) for pane in panes]
    refitted_model = select_window_length(
        table([*modified_panes, ("d", 1800, 1, 1)], PANE_SCHEMA),
        "server",
        [15],
        minute_to_timestamp(1700),
    ).best
    assert refitted_model.classifier.coefficients == pytest.approx(
        best_model.classifier.coefficients, abs=1e-3
    )


def test_single_class_training_returns_counts_without_selecting_a_window(
    spark, tables_folder
):
    def make_connection(
        conn_id: int,
        offset_seconds: int,
        status: str,
        server: str | None = "a",
        width: int = 38,
    ) -> dict:
        features = f"[tcp, {status} {', 0' * width}]"
        timestamp = datetime(2023, 2, 3) + timedelta(seconds=offset_seconds)
        return {
            "conn_id": conn_id,
            "ts": timestamp,
            "server_name": server,
            "features": features,
        }

    log = [
        make_connection(1, -61, "SF"),
        make_connection(2, -60, "SF"),
        *[make_connection(3, 0, "sf")] * 2,
        make_connection(4, 119, "SF"),
    ]
    log += [
        make_connection(5, 5, "S0", server=None),
        make_connection(6, 5, "S0", width=37),
    ]
    result_df = connections.connection_window_choice(
        spark, tables_folder(connection_log=log)
    )
    counts = {
        length: [(2, 0, 1), (3, 1, 0)] for length in connections.WINDOW_MINUTES
    } | {1: [(1, 0, 1), (1, 1, 0)]}
    expected = [
        (length, "a", *row_counts, None, None, False)
        for length in counts
        for row_counts in counts[length]
    ]
    assert_rows(result_df.drop("minute_start"), expected)


def test_recent_failures_predict_future_failures_in_sample_log(spark, large_tables):
    scores = (
        connections.connection_window_choice(spark, large_tables)
        .select("auc", "is_best")
        .distinct()
        .collect()
    )
    assert [is_best for _, is_best in sorted(scores)] == [False] * 4 + [True] and max(
        scores
    ).auc > 0.54
