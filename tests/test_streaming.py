"""Tests for the data that streaming jobs persist. ``test_sql_definitions`` checks their results against SQL."""

from collections import Counter
from datetime import timedelta

from pyspark.sql.streaming import StreamingQuery

from fleetledger.catalog import JOBS
from fleetledger.plans import history, jobs, workers
from fleetledger.sources.store import Store
from fleetledger.streaming import liveness
from tests.one_by_one import ReferenceStore, get_ordered_calls
from tests.runs import Run, parametrize_runs
from tests.steady import LATENESS, MINUTES
from tests.support import (
    assert_same_rows,
    at,
    append_file,
    select_sorted,
    rows_of,
    drop_columns,
    write_store,
)


def make_incremental_runner(spark, base_dir, job, **job_kwargs):
    """Return a function that appends a file of one worker's heartbeats, runs the job and returns ``dead_at`` times."""

    def append_and_run(*seconds: int) -> list:
        heartbeats = [
            {"seq": second, "worker": "w", "ts": at(second), "kind": "ping"}
            for second in seconds
        ]
        append_file(base_dir / "source", "heartbeats", heartbeats)
        alerts_df = job(
            spark, str(base_dir / "source"), str(base_dir / "target"), **job_kwargs
        )
        return sorted(row.dead_at for row in alerts_df.collect())

    return append_and_run


def test_late_heartbeat_retracts_alert(spark, tmp_path):
    append_and_run = make_incremental_runner(
        spark, tmp_path, liveness.stream_worker_timeouts
    )
    assert append_and_run(0, 60, 500) == [at(30), at(90)]
    assert append_and_run(30) == [at(90)]


def test_last_ping_does_not_regress_when_feed_file_is_overwritten(spark, tmp_path):
    for seq, (second, kind) in enumerate([(5, "poll"), (9, "ping"), (7, "ping")]):
        heartbeats = [{"seq": seq, "worker": "w", "ts": at(second), "kind": kind}]
        pings_df = liveness.stream_last_ping(
            spark,
            write_store(tmp_path / "in", {"heartbeats": heartbeats}),
            f"{tmp_path}/out",
        )
    assert select_sorted(rows_of(pings_df), "last_ping", "last_poll") == [
        (at(9), at(5))
    ]


def test_final_alert_waits_for_watermark_and_is_not_retracted(spark, tmp_path):
    append_and_run = make_incremental_runner(
        spark,
        tmp_path,
        liveness.stream_final_timeouts,
        max_lateness=timedelta(seconds=100),
    )
    assert append_and_run(0, 60) == []
    assert append_and_run(30, 500) == [at(90)]
    assert append_and_run(70) == [at(90)]


def test_final_alert_parallelism_scales_with_feed_size(spark, tmp_path, monkeypatch):
    source = tmp_path / "source"
    session = spark.newSession()
    settings = {
        "files.minPartitionNum": "1",
        "files.openCostInBytes": "1",
        "shuffle.partitions": "1",
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)
    # Every heartbeat session spans all files, so no single task reads a complete session.
    for file_index in range(6):
        heartbeats = [
            {"seq": n, "worker": "w", "ts": at(n * 30 + n // 6), "kind": "ping"}
            for n in range(file_index, 60, 6)
        ]
        file_bytes = append_file(source, "heartbeats", heartbeats).stat().st_size
    monkeypatch.setattr(liveness, "FEED_BYTES_PER_SORT", file_bytes, raising=False)
    monkeypatch.setattr(
        liveness, "FEED_BYTES_PER_STATE", file_bytes * 7 // 4, raising=False
    )
    queries = []
    original_await = StreamingQuery.awaitTermination
    monkeypatch.setattr(
        StreamingQuery,
        "awaitTermination",
        lambda *args: queries.extend(session.streams.active) or original_await(*args),
    )

    alerts_df = liveness.stream_final_timeouts(
        session, str(source), str(tmp_path / "target")
    )
    assert select_sorted(rows_of(alerts_df), "dead_at") == [
        (at(180),),
        (at(361),),
        (at(542),),
    ]
    tracker = spark.sparkContext.statusTracker()
    first_job = tracker.getJobInfo(
        min(tracker.getJobIdsForGroup(str(queries[0].runId)))
    )
    n_sort_tasks, n_merge_tasks = (
        tracker.getStageInfo(stage_id).numTasks
        for stage_id in sorted(first_job.stageIds)
    )
    assert n_sort_tasks >= 5 and n_merge_tasks == 3
    assert {
        name: session.conf.get(f"spark.sql.{name}") for name in settings
    } == settings


@parametrize_runs("stream_registry_changes", on="trickled")
def test_every_report_is_logged_once_per_job_row(run: Run):
    history_rows = run.output("job_history_added")
    assert len(set(select_sorted(history_rows, "seq", "job_id"))) == len(history_rows)
    assert Counter(entry["job_id"] for entry in history_rows) == Counter(
        {row["id"]: row["n_logged"] for row in run.report}
    )


@parametrize_runs("stream_worker_registry", on="trickled")
def test_every_applied_call_is_logged_once(run: Run):
    history_rows = run.output("worker_history_added")
    assert len(set(select_sorted(history_rows, "seq"))) == len(history_rows)
    reported_counts = Counter(
        {(row["cluster_id"], row["name"]): row["n_logged"] for row in run.report}
    )
    assert Counter(select_sorted(history_rows, "cluster_id", "name")) == reported_counts


@parametrize_runs("stream_registry_changes", on=("trickled", "awkward"))
def test_job_history_records_state_after_each_report_in_seq_order(run: Run):
    expected = []
    for job in run.input("jobs"):
        for report in get_ordered_calls(run.input("job_requests"), "set_status"):
            if (
                report["cluster_id"],
                report["uuid"],
            ) == (
                job["cluster_id"],
                job["uuid"],
            ) and report["status"] is not None:
                if report["worker"] in (None, "", job["worker"]):
                    job |= {"status": report["status"], "error": report["error"]}
                expected.append(
                    {
                        "seq": report["seq"],
                        "job_id": job["id"],
                        "status": job["status"],
                        "error": job["error"],
                    }
                )
    assert_same_rows(run.output("job_history_added"), expected)


@parametrize_runs("stream_worker_registry", on=("trickled", "awkward"))
def test_worker_history_records_state_after_each_call_in_seq_order(run: Run):
    reference_store = ReferenceStore(run.input("workers"), [])
    for call in get_ordered_calls(
        run.input("worker_requests"), "register", "set_status", "set_lstatus"
    ):
        reference_store.worker_call(call)
    assert_same_rows(run.output("worker_history_added"), reference_store.worker_log)


@parametrize_runs("stream_registry_changes", on=("trickled", "steady", "sf0.001"))
def test_batch_jobs_read_streamed_statuses_merged_with_stored_configs(run: Run, spark):
    assert_same_rows(
        rows_of(jobs.list_jobs(spark, run.chain)),
        drop_columns(run.report, "error", "n_logged"),
    )
    updates_by_id = {row["id"]: row for row in drop_columns(run.report, "n_logged")}
    expected = [row | updates_by_id[row["id"]] for row in run.input("jobs")]
    assert_same_rows(rows_of(Store(spark, run.chain).read("jobs")), expected)


@parametrize_runs("stream_worker_registry", on=("trickled", "sf0.001"))
def test_batch_jobs_read_streamed_workers(run: Run, spark):
    workers_df = (
        workers.list_workers(spark, run.chain)
        .drop("last_ping")
        .withColumnRenamed("last_ping_d", "last_ping")
    )
    assert_same_rows(rows := rows_of(workers_df), drop_columns(run.report, "n_logged"))
    assert len(set(select_sorted(rows, "id"))) == len(rows)


@parametrize_runs(
    "stream_registry_changes", "stream_worker_registry", on=("trickled", "sf0.001")
)
def test_streamed_entries_continue_id_sequence_and_appear_in_history(run: Run, spark):
    table = "job_history" if run.job == "stream_registry_changes" else "worker_history"
    existing_rows = run.input(table)
    added_rows = run.output(f"{table}_added")
    max_id = max(row["id"] for row in existing_rows)
    assert added_rows and select_sorted(added_rows, "id") == [
        (max_id + n,) for n in range(1, len(added_rows) + 1)
    ]
    recent_rows = rows_of(
        getattr(history, f"recent_{table}")(spark, run.chain, rows=1000)
    )
    assert select_sorted(recent_rows, "id", "ts", "status") == select_sorted(
        existing_rows + added_rows, "id", "ts", "status"
    )


@parametrize_runs("stream_message_delivery", on=("trickled", "steady"))
def test_outcome_files_contain_one_row_per_resolved_message(run: Run):
    resolved_messages = [row for row in run.report if row["outcome"] != "queued"]
    outcome_rows = run.output("outcomes")
    assert select_sorted(outcome_rows, "seq", "matched_at") == select_sorted(
        resolved_messages, "seq", "delivered_at"
    )


@parametrize_runs("stream_message_delivery", on="steady")
def test_only_late_polls_rewrite_outcome_files(run: Run):
    n_late_polls = MINUTES - LATENESS + 1
    assert (
        len(list(run.target.glob("_replaced/outcomes.parquet/*/*/part-*")))
        == n_late_polls
    )


@parametrize_runs("stream_message_delivery", on="by_hand")
def test_sends_that_cannot_be_queued_are_quarantined(run: Run):
    rejected = run.output("rejected")
    assert select_sorted(rejected, "seq", "reason") == [
        (8, "no_validity"),
        (9, "validity_out_of_range"),
    ]
