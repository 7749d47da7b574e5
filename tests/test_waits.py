"""Tests for the deadline streams that match pending requests to signals: feed read counts and edge-case batches."""

from threading import get_ident

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery

from fleetledger.functions.times import EPOCH, MICROSECOND
from fleetledger.streaming.deadlines import (
    stream_message_delivery,
    stream_stale_assignments,
)
from tests.support import at, append_file, select_sorted, read_rows, rows_of


def make_message_send(seq: int, worker: str | None, second: int, **overrides) -> dict:
    return {
        "seq": seq,
        "worker": worker,
        "ts": at(second),
        "cmd": "start",
        "valid_msec": 10_000,
        **overrides,
    }


def make_heartbeat(
    worker: str | None, second: int, kind: str | None = "poll", **overrides
) -> dict:
    return {
        "seq": second,
        "worker": worker,
        "ts": at(second),
        "kind": kind,
        **overrides,
    }


@pytest.fixture
def outcomes_after(spark, tmp_path):
    """Return a function that appends a file to each feed, runs the delivery stream and returns its outcomes."""

    def append_and_run(sends: list[dict], heartbeats: list[dict]) -> list[tuple]:
        append_file(tmp_path / "source", "message_sends", sends)
        append_file(tmp_path / "source", "heartbeats", heartbeats)
        report_df = stream_message_delivery(
            spark, str(tmp_path / "source"), str(tmp_path / "target")
        )
        return select_sorted(rows_of(report_df), "seq", "outcome", "delivered_at")

    return append_and_run


@pytest.fixture
def feed_rows_read(monkeypatch) -> list[int]:
    """Record the input row count of each micro-batch in this thread's streams. A row read twice counts twice."""

    def await_and_record_counts(query: StreamingQuery) -> None:
        original_await(query)
        if get_ident() == thread_id:
            row_counts.extend(
                progress.numInputRows for progress in query.recentProgress
            )

    row_counts = []
    thread_id = get_ident()
    original_await = StreamingQuery.awaitTermination
    monkeypatch.setattr(StreamingQuery, "awaitTermination", await_and_record_counts)
    return row_counts


def test_sends_and_heartbeats_are_read_once(outcomes_after, feed_rows_read):
    outcomes_after(
        [make_message_send(1, "a", 0), make_message_send(2, "b", 0, cmd=None)],
        [make_heartbeat("b", 25), make_heartbeat("a", 40, "ping")],
    )
    outcomes = outcomes_after(
        [make_message_send(3, "b", 20)],
        [make_heartbeat("a", 5), make_heartbeat("b", 50, "ping")],
    )
    assert outcomes == [(1, "delivered", at(5)), (3, "delivered", at(25))]
    assert feed_rows_read == [4, 3]


def test_job_requests_are_read_once(spark, tmp_path, feed_rows_read):
    requests = [
        {"seq": 1, "ts": at(0), "op": "assign"},
        {"seq": 2, "ts": at(3600), "op": "enable"},
    ]
    append_file(
        tmp_path,
        "job_requests",
        [{**request, "uuid": "j", "worker": "w"} for request in requests],
    )
    assert select_sorted(
        rows_of(stream_stale_assignments(spark, str(tmp_path))), "seq"
    ) == [(1,)]
    assert feed_rows_read == [2]


def test_empty_batches_preserve_event_time_and_any_heartbeat_advances_it(
    outcomes_after,
):
    assert outcomes_after([], []) == []
    assert outcomes_after(
        [make_message_send(1, "a", 0), make_message_send(2, "a", 100)], []
    ) == [(1, "queued", None), (2, "queued", None)]
    assert outcomes_after([], [make_heartbeat("b", 11, kind=None)]) == [
        (1, "expired", None),
        (2, "queued", None),
    ]
    assert outcomes_after([make_message_send(3, "a", -5)], []) == [
        (1, "expired", None),
        (2, "queued", None),
        (3, "expired", None),
    ]


def test_handles_nulls_and_duplicate_rows(outcomes_after, tmp_path):
    sends = [
        make_message_send(1, "a", 0),
        make_message_send(2, None, 0),
        make_message_send(3, "a", 0, ts=None),
        make_message_send(4, None, 0, valid_msec=None),
    ]
    heartbeats = [
        make_heartbeat("a", 1, ts=None),
        make_heartbeat("a", 2, kind=None),
        make_heartbeat("a", 3),
        make_heartbeat(None, 4),
    ]
    assert outcomes_after(sends * 2, heartbeats * 2) == [
        (1, "delivered", at(3)),
        (2, "delivered", at(4)),
    ]
    assert select_sorted(
        read_rows(tmp_path / "target", "rejected"), "seq", "reason"
    ) == [(4, "no_validity")]


def test_polls_are_sorted_and_partitioned_by_latest_poll_timestamp(
    outcomes_after, tmp_path
):
    outcomes_after(
        [],
        [
            make_heartbeat("a", 600),
            make_heartbeat("a", 0),
            make_heartbeat("a", 900, "ping"),
            make_heartbeat("a", 300),
        ],
    )
    latest_poll_micros = (at(600) - EPOCH) // MICROSECOND
    files = sorted(
        (tmp_path / "target" / "signals.parquet").glob(
            f"until={latest_poll_micros}/batch=0/part-*"
        )
    )
    assert [
        ts for file in files for ts in pq.ParquetFile(file).read()["ts"].to_pylist()
    ] == [at(0), at(300), at(600)]
