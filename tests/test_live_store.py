"""Compare the live store, as read by batch jobs, with a reference store that applies requests sequentially."""

import os

import pyarrow.parquet as pq
import pytest

from fleetledger.catalog import get_reference_sql
from fleetledger.plans import datasets, history, jobs, queue, workers
from fleetledger.sources.schemas import DATA_TABLES
from fleetledger.sources.store import Store, TargetInUse
from fleetledger.streaming.live import stream_live_store
from tests.one_by_one import ReferenceStore, get_ordered_calls
from tests.runs import Run, parametrize_runs
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    assert_same_table,
    at,
    select_sorted,
    rows_of,
    run_sql,
    drop_columns,
    write_store,
)

DATASETS = ("awkward", "in_turn", "sf0.001")


def build_reference_stores(run: Run) -> tuple[ReferenceStore, ReferenceStore]:
    worker_store = ReferenceStore(workers=run.input("workers"))
    job_store = ReferenceStore(jobs=run.input("jobs"))
    for request in get_ordered_calls(
        run.input("worker_requests"),
        "register",
        "set_status",
        "set_lstatus",
        "delete",
        "shutdown",
    ):
        worker_store.worker_call(request)
    for request in get_ordered_calls(run.input("job_requests")):
        job_store.job_call(request)
    return worker_store, job_store


def read_live_table(spark, run: Run, table: str) -> list[dict]:
    return rows_of(Store(spark, run.chain).read(table))


@parametrize_runs("stream_live_store", on=("in_turn", "empty"))
def test_report_is_independent_of_batching_and_restarts(run: Run):
    assert_same_table(
        run.table, run_sql(run.source, get_reference_sql(stream_live_store))
    )


@parametrize_runs("stream_live_store", on=DATASETS)
def test_registries_hold_latest_state_and_config(run: Run, spark):
    worker_store, job_store = build_reference_stores(run)
    for table, expected in (
        ("workers", worker_store.workers.values()),
        ("jobs", job_store.jobs.values()),
    ):
        rows, max_existing_id = read_live_table(spark, run, table), max(
            row["id"] for row in run.input(table)
        )
        assert_same_rows(
            [
                {**row, "id": None if row["id"] > max_existing_id else row["id"]}
                for row in rows
            ],
            [*expected],
        )
        n_unique_keys = len(getattr(ReferenceStore(**{table: run.input(table)}), table))
        assert (
            len(run.output(f"dropped_{table}")) == len(run.input(table)) - n_unique_keys
        )


@parametrize_runs("stream_live_store", on=DATASETS)
def test_history_entries_are_appended_with_consecutive_ids_in_seq_order(
    run: Run, spark
):
    worker_store, job_store = build_reference_stores(run)
    for table, entries in (
        ("worker_history", worker_store.worker_log),
        ("job_history", job_store.job_log),
    ):
        first_id = max(row["id"] for row in run.input(table)) + 1
        expected = [
            {"id": entry_id, **entry}
            for entry_id, entry in enumerate(entries, first_id)
        ]
        assert_same_rows(run.output(f"{table}_added"), expected)
        assert_same_rows(
            read_live_table(spark, run, table),
            run.input(table) + drop_columns(expected, "seq"),
        )


@parametrize_runs("stream_live_store", on=DATASETS)
def test_rejected_requests_are_quarantined_with_all_columns_and_reason(run: Run):
    for feed, reference in zip(
        ("worker_requests", "job_requests"), build_reference_stores(run)
    ):
        requests_by_seq = {request["seq"]: request for request in run.input(feed)}
        assert_same_rows(
            run.output(f"rejected_{feed}"),
            [{**requests_by_seq[row["seq"]], **row} for row in reference.rejected],
        )
    incomplete = [
        send
        for send in get_ordered_calls(run.input("message_sends"))
        if None in (send["cmd"], send["valid_msec"])
    ]
    assert select_sorted(run.output("rejected_message_sends"), "seq") == select_sorted(
        incomplete, "seq"
    )


@parametrize_runs("stream_live_store", on=("awkward", "in_turn"))
def test_sends_and_commands_are_enqueued(run: Run, spark):
    commands = [
        message
        for reference in build_reference_stores(run)
        for message in drop_columns(reference.outbox, "seq")
    ]
    enqueued = drop_columns(rows_of(queue.enqueue_messages(spark, run.source)), "id")
    assert_same_rows(read_live_table(spark, run, "messages"), enqueued + commands)
    for table in DATA_TABLES:
        ids = select_sorted(read_live_table(spark, run, table), "id")
        assert len(set(ids)) == len(ids)


@parametrize_runs("stream_live_store", on="in_turn")
def test_new_job_ids_match_batch_replay(run: Run, spark, tmp_path):
    jobs.replay_job_requests(spark, run.source, str(tmp_path))
    assert_same_rows(
        read_live_table(spark, run, "jobs"),
        rows_of(Store(spark, str(tmp_path)).read("jobs")),
    )


def test_batch_jobs_see_rows_appended_to_existing_feed_files(spark, tmp_path):
    def append_requests(feed: str, *requests: dict) -> None:
        feeds[feed] += [
            {"seq": (seq := len(feeds[feed]) + n), "ts": at(seq), **request}
            for n, request in enumerate(requests)
        ]
        pq.write_table(make_arrow_table(feed, feeds[feed]), f"{source}/{feed}.parquet")
        os.utime(f"{source}/{feed}.parquet", (len(feeds[feed]),) * 2)

    def collect_job_output(job, *columns: str) -> list[tuple]:
        return select_sorted(rows_of(job(spark, [target, source])), *columns)

    initial_tables = {
        "jobs": [{"id": 7, "uuid": "old", "config": "{}", "status": "error"}],
        "messages": [{"id": 40}],
    }
    source = write_store(tmp_path / "source", initial_tables)
    target = str(tmp_path / "target")
    feeds = {"worker_requests": [], "job_requests": []}
    registration = {"op": "register", "config": '{"general": {}}'}
    append_requests("worker_requests", {"name": "w", "op": "register"})
    append_requests(
        "job_requests",
        {"uuid": "brief", **registration},
        {"uuid": "old", "op": "assign", "worker": "w"},
    )
    stream_live_store(spark, source, target)
    assert collect_job_output(workers.list_workers, "id", "name", "status") == [
        (1, "w", "alive")
    ]
    assert collect_job_output(jobs.list_jobs, "id", "status") == [
        (7, "waiting"),
        (8, "unassigned"),
    ]
    original_files = {
        path: path.read_bytes()
        for path in (tmp_path / "target").rglob("part-*.parquet")
    }

    append_requests(
        "job_requests", {"uuid": "brief", "op": "delete"}, {"uuid": "old", "op": "kill"}
    )
    stream_live_store(spark, source, target)
    assert collect_job_output(datasets.table_sink, "id", "cmd") == [
        (40, None),
        (41, "kill_topology"),
    ]
    assert collect_job_output(history.recent_worker_history, "id", "name") == [(1, "w")]
    assert collect_job_output(history.recent_job_history, "id", "uuid") == [
        (1, "brief"),
        (2, "old"),
        (3, "old"),
    ]
    assert collect_job_output(jobs.register_jobs, "id", "config") == [
        (7, "{}"),
        (9, registration["config"]),
    ]
    assert original_files == {path: path.read_bytes() for path in original_files}

    pq.write_table(
        make_arrow_table("messages", [{"id": 40}, {"id": 41}]),
        f"{source}/messages.parquet",
    )
    with pytest.raises(TargetInUse):
        stream_live_store(spark, source, target)
