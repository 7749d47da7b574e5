"""Tests for tables written by streams: atomic commits, per-batch I/O and data skipping in lookups."""

from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.times import time_bucket_start
from fleetledger.model import HOST, SNAPSHOT_AT
from fleetledger.plans.datasets import table_sink
from fleetledger.sources.changes import BATCHES_PER_COMPACTION
from fleetledger.sources.commits import read_published
from fleetledger.sources.folders import Folder
from fleetledger.sources.store import Store
from fleetledger.streaming import counters, deadlines, liveness, registries, tables
from fleetledger.streaming.batches import MicroBatchRunner
from tests.support import (
    at,
    append_file,
    select_sorted,
    read_rows,
    rows_of,
    write_store,
)

DAY = 86_400


def make_heartbeats(*seconds: float, worker: str = "w") -> list[dict]:
    return [
        {"seq": int(second), "worker": worker, "ts": at(second), "kind": "poll"}
        for second in seconds
    ]


@contextmanager
def next_batch(batches: MicroBatchRunner):
    """Commit the writes staged inside the block as one micro-batch."""
    yield
    append_file(Path(batches.source.folder.path), "heartbeats", make_heartbeats(0))
    batches.catch_up(batches.source.stream("heartbeats"), lambda batch_df: None)


@pytest.fixture
def batches(spark, tmp_path) -> MicroBatchRunner:
    return MicroBatchRunner(
        Store(spark, str(tmp_path / "source")), str(tmp_path / "target"), "example"
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a plan consisting of a single Parquet scan and return the scan's output row count."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_keyed_table_merges_and_compacts_changes(spark, batches, tmp_path):
    def make_df(*rows: tuple):
        return spark.createDataFrame(rows, table.schema)

    def read_table() -> list[tuple]:
        return select_sorted(rows_of(table.read()), "id", "status", "config")

    table = tables.KeyedTable(
        batches, "table", "id int, status string, config string", ["id"]
    )
    with next_batch(batches):
        table.merge(make_df((1, "a", "first"), (2, "b", "second")))
    with next_batch(batches):
        table.merge(
            make_df((2, None, None), (3, "c", "third")), make_df((1, "a", None))
        )
    assert read_table() == [(2, None, "second"), (3, "c", "third")]
    batches.number = BATCHES_PER_COMPACTION
    with next_batch(batches):
        table.merge(make_df((3, "C", "new")))
    assert read_table() == [(2, None, "second"), (3, "C", "new")]
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {
        f"batch={BATCHES_PER_COMPACTION}"
    }


def test_lookup_uses_statistics_to_skip_data_by_time_and_cluster(spark, batches):
    def make_polls(ids_df: DataFrame) -> DataFrame:
        ts = time_bucket_start(SNAPSHOT_AT, "id", timedelta(microseconds=300)).alias(
            "ts"
        )
        return ids_df.select(
            (F.col("id") % 1000).alias("cluster_id"), F.lit("w").alias("worker"), ts
        )

    table = tables.SortedTable(
        batches,
        "polls",
        "cluster_id bigint, worker string, ts timestamp_ntz",
        "ts",
        HOST,
    )
    with next_batch(batches):
        table.append(make_polls(spark.range(1_000_000)))
    lookup_df = make_polls(spark.range(100_123, 1_000_000, 800_500))
    # Parquet skips data in pages of 20,000 rows, and each of the two queried minutes spans ten pages.
    assert count_scanned_rows(table._around(lookup_df, "ts", "ts")[0]) <= 2 * 3 * 20_000
    assert select_sorted(
        rows_of(table.near(lookup_df, "ts", "ts")), "ts"
    ) == select_sorted(rows_of(lookup_df), "ts")
    assert (
        table.near(
            make_polls(spark.range(1_000_000, 1_000_009)), "ts", "ts"
        ).inputFiles()
        == []
    )


def test_lookup_finds_all_rows_when_slot_count_exceeds_range_limit(spark, batches):
    def make_seq_df(step: int) -> DataFrame:
        return spark.range(-300, 300, step).selectExpr(f"id * {2**40} AS seq")

    table = tables.SortedTable(batches, "seen", "seq bigint")
    with next_batch(batches):
        table.append(make_seq_df(2))
    assert select_sorted(rows_of(table.unseen(make_seq_df(1))), "seq") == [
        (n * 2**40,) for n in range(-299, 300, 2)
    ]


@pytest.mark.parametrize(
    "stop_at", ["_commits/1", "timeouts.parquet/until", "_replaced"]
)
def test_batch_interrupted_before_or_after_commit_is_applied_exactly_once(
    spark, tmp_path, stop_at
):
    source = tmp_path / "source"
    target = tmp_path / "target"
    original_move = Folder.move_unless_present

    def failing_move(folder: Folder, destination: Folder) -> None:
        if destination.path.startswith(f"{target}/{stop_at}"):
            raise InterruptedError("made-up failure")
        original_move(folder, destination)

    append_file(source, "heartbeats", make_heartbeats(0, 60, 200, 500))
    liveness.stream_worker_timeouts(spark, str(source), str(target))
    append_file(source, "heartbeats", make_heartbeats(30, 600))
    with patch.object(Folder, "move_unless_present", failing_move), pytest.raises(
        Exception, match="made-up failure"
    ):
        liveness.stream_worker_timeouts(spark, str(source), str(target))
    liveness.stream_worker_timeouts(spark, str(source), str(target))
    assert select_sorted(read_rows(target, "timeouts"), "last_seen") == [
        (at(60),),
        (at(200),),
        (at(500),),
    ]


def test_batch_is_atomic_for_readers_when_file_moves_are_interrupted(spark, tmp_path):
    def append_status_reports(*reports: tuple) -> None:
        base_request = {"uuid": "j", "ts": at(0), "op": "set_status"}
        rows = [
            {**base_request, "seq": seq, "status": status, "worker": worker}
            for seq, status, worker in reports
        ]
        append_file(tmp_path / "feeds", "job_requests", rows)

    def run_stream(max_moves: int) -> None:
        def limited_move(folder: Folder, destination: Folder) -> None:
            is_pending_move = (
                destination.path.startswith(target)
                and "/batch=" in destination.path
                and not destination.exists()
            )
            if is_pending_move and next(remaining_moves, None) is None:
                raise InterruptedError("made-up failure")
            original_move(folder, destination)

        remaining_moves = iter(range(max_moves))
        original_move = Folder.move_unless_present
        with patch.object(Folder, "move_unless_present", limited_move):
            registries.stream_registry_changes(spark, source, target)

    def read_snapshot() -> list[list[tuple]]:
        store = Store(spark, [target, *source])
        sink_df = table_sink(spark, [target, *source], table="job_history")
        return [
            select_sorted(rows_of(df), "id", "status")
            for df in (store.read("jobs"), store.read("job_history"), sink_df)
        ]

    base = write_store(
        tmp_path / "stored",
        {"jobs": [{"id": 1, "uuid": "j", "status": "waiting", "worker": "w"}]},
    )
    source = [str(tmp_path / "feeds"), base]
    target = str(tmp_path / "target")
    append_status_reports((1, "running", "w"), (5, "waiting", "stranger"))
    run_stream(max_moves=2)
    # The late report also changes the entry of the rejected report that follows it, so a history file is replaced.
    append_status_reports((3, "error", "w"))
    before = [[(1, "running")], *[[(1, "running"), (2, "running")]] * 2]
    after = [[(1, "error")], *[[(1, "running"), (2, "error"), (3, "error")]] * 2]
    for max_moves, expected in ((0, before), (1, before), (1, after)):
        with pytest.raises(Exception, match="made-up failure"):
            run_stream(max_moves)
        assert read_snapshot() == expected
    run_stream(max_moves=1)
    assert read_snapshot() == after


def test_reader_loses_no_rows_when_batch_commits_during_file_listing(spark, batches):
    def make_df(*rows: tuple) -> DataFrame:
        return spark.createDataFrame(rows, table.schema)

    def scan_with_concurrent_commit(folder: Folder, *args) -> DataFrame:
        if folder is table.folder and pending_updates:
            old_row, new_row = pending_updates.pop()
            with next_batch(batches):
                table.revise(make_df(old_row), make_df(new_row))
        return original_scan(folder, *args)

    table = tables.SortedTable(batches, "log", "seq bigint, status string")
    original_scan = Folder.scan
    with next_batch(batches):
        table.append(make_df((1, "a"), (2, "b")))
    pending_updates = [((2, "b"), (2, "B"))]
    with patch.object(Folder, "scan", scan_with_concurrent_commit):
        assert select_sorted(
            rows_of(read_published(table.folder, table.schema)), "seq", "status"
        ) == [(1, "a"), (2, "b")]
    assert select_sorted(
        rows_of(read_published(table.folder, table.schema)), "seq", "status"
    ) == [(1, "a"), (2, "B")]


@pytest.mark.parametrize(
    "job",
    [
        counters.stream_heartbeat_rates,
        liveness.stream_worker_timeouts,
        deadlines.stream_message_delivery,
    ],
)
def test_file_and_rename_counts_do_not_grow_with_backlog_time_span(
    spark, tmp_path, job
):
    def count_files_and_renames(step: int) -> tuple[int, int]:
        source = tmp_path / f"source-{step}"
        target = tmp_path / f"target-{step}"
        polls = [
            poll
            for n in range(1440)
            for poll in make_heartbeats(n * step, worker=f"w{n % 50}")
        ]
        append_file(source, "heartbeats", polls)
        append_file(
            source,
            "message_sends",
            [{**poll, "cmd": "start", "valid_msec": 1} for poll in polls],
        )
        with patch.object(
            Folder,
            "move_unless_present",
            autospec=True,
            side_effect=Folder.move_unless_present,
        ) as mock_move:
            assert job(spark, str(source), str(target)).count() >= 24
        n_renames = sum(
            call.args[0].path.startswith(str(target))
            for call in mock_move.call_args_list
        )
        return len(list(target.rglob("part-*.parquet"))), n_renames

    assert (
        count_files_and_renames(step=DAY // 1440)
        == count_files_and_renames(step=1)
        <= (8, 8)
    )
