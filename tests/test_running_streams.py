"""Streaming concurrency tests: snapshot isolation for readers, concurrent runs, and long-running queries."""

import time
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest

from fleetledger.sources.store import Store
from fleetledger.streaming import deadlines, liveness, registries
from fleetledger.streaming.batches import INTERVAL_SETTING, MicroBatchRunner
from tests.support import (
    at,
    append_file,
    select_sorted,
    read_rows,
    rows_of,
    write_store,
)


class StatusReportStream:
    """Test harness that streams status reports into a registry containing a single job."""

    def __init__(self, spark, base_dir):
        initial_store = write_store(
            base_dir / "stored",
            {"jobs": [{"id": 1, "uuid": "j", "status": "waiting", "worker": "w"}]},
        )
        self.spark = spark
        self.feeds = base_dir / "feeds"
        self.target = str(base_dir / "target")
        self.source = [str(self.feeds), initial_store]

    def deliver(self, *reports: tuple) -> None:
        base_request = {"uuid": "j", "ts": at(0), "op": "set_status"}
        rows = [
            {**base_request, "seq": seq, "status": status, "worker": worker}
            for seq, status, worker in reports
        ]
        append_file(self.feeds, "job_requests", rows)

    def stream(self, *reports: tuple) -> None:
        if reports:
            self.deliver(*reports)
        registries.stream_registry_changes(self.spark, self.source, self.target)

    def store(self) -> Store:
        return Store(self.spark, [self.target, *self.source])


@pytest.fixture
def reports(spark, tmp_path) -> StatusReportStream:
    return StatusReportStream(spark, tmp_path)


@pytest.fixture
def resident_spark(spark):
    session = spark.newSession()
    session.conf.set(INTERVAL_SETTING, "100 milliseconds")
    return session


def read_statuses(store: Store, table: str) -> list[tuple]:
    return select_sorted(rows_of(store.read(table)), "id", "status")


def make_polls(*seconds: int) -> list[dict]:
    return [
        {"seq": second, "worker": "w", "ts": at(second), "kind": "poll"}
        for second in seconds
    ]


def test_reader_keeps_consistent_snapshot_across_later_batches(reports, tmp_path):
    reports.stream((1, "running", "w"), (9, "waiting", "stranger"))
    store = reports.store()
    assert read_statuses(store, "jobs") == [(1, "running")]
    # Each late report also updates the history entry of the rejected report (seq 9), so both batches replace a file.
    reports.stream((3, "error", "w"))
    reports.stream((5, "unassigned", "w"))
    for reader in (store, store.after(Store(reports.spark, str(tmp_path / "results")))):
        assert read_statuses(reader, "job_history") == [(1, "running"), (2, "running")]
        assert read_statuses(reader, "jobs") == [(1, "running")]
    latest_history = read_statuses(reports.store(), "job_history")
    assert latest_history == [
        (1, "running"),
        (2, "unassigned"),
        (3, "error"),
        (4, "unassigned"),
    ]


def test_snapshot_taken_before_first_batch_excludes_stream_output(reports):
    store = reports.store()
    assert read_statuses(store, "workers") == []
    reports.stream((1, "running", "w"))
    assert (read_statuses(store, "jobs"), read_statuses(store, "job_history")) == (
        [(1, "waiting")],
        [],
    )


def test_superseded_run_aborts_without_commit_or_data_loss(reports):
    def catch_up_after_concurrent_run(runner: MicroBatchRunner, *args) -> None:
        with patch.object(MicroBatchRunner, "catch_up", original_catch_up):
            reports.stream()
        reports.deliver((2, "error", "w"))
        original_catch_up(runner, *args)

    original_catch_up = MicroBatchRunner.catch_up
    with patch.object(
        MicroBatchRunner, "catch_up", catch_up_after_concurrent_run
    ), pytest.raises(Exception, match="another run"):
        reports.stream((1, "running", "w"))
    assert read_statuses(reports.store(), "job_history") == [(1, "running")]
    reports.stream()
    store = reports.store()
    assert (read_statuses(store, "jobs"), read_statuses(store, "job_history")) == (
        [(1, "error")],
        [(1, "running"), (2, "error")],
    )


@pytest.mark.parametrize(
    ("job", "table", "column", "before", "after"),
    [
        (
            liveness.stream_worker_timeouts,
            "timeouts",
            "last_seen",
            [(at(0),), (at(60),)],
            [(at(60),)],
        ),
        (
            deadlines.stream_message_delivery,
            "outcomes",
            "state",
            [("missed",)],
            [("matched",)],
        ),
    ],
    ids=["timeouts", "delivery"],
)
def test_long_running_stream_processes_late_poll(
    resident_spark, tmp_path, job, table, column, before, after
):
    source = tmp_path / "source"
    target = tmp_path / "target"
    append_file(source, "heartbeats", make_polls(0, 60, 200))
    append_file(
        source,
        "message_sends",
        [{"seq": 1, "worker": "w", "ts": at(20), "cmd": "x", "valid_msec": 20_000}],
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, resident_spark, str(source), str(target))
        while not (resident_spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = resident_spark.streams.active
        try:
            query.processAllAvailable()
            assert select_sorted(read_rows(target, table), column) == before
            append_file(tmp_path / "arriving", "heartbeats", make_polls(30)).rename(
                source / "heartbeats.parquet" / "late"
            )
            while query.isActive and not (target / "_commits" / "1").exists():
                time.sleep(0.05)
            query.processAllAvailable()
            assert select_sorted(read_rows(target, table), column) == after
        finally:
            query.stop()
        assert future.result().count() == len(after)


def test_long_running_stream_rejects_single_file_feed(resident_spark, tmp_path):
    with pytest.raises(ValueError, match="folders"):
        liveness.stream_worker_timeouts(resident_spark, write_store(tmp_path, {}))
