"""Compare the registry jobs' output tables with a reference store that applies requests sequentially."""

from collections import Counter

from fleetledger.model import FEED_END, WORKER
from fleetledger.operators import elections, jobs, journals, workers
from tests.one_by_one import ReferenceStore, get_ordered_calls
from tests.runs import Run, parametrize_runs
from tests.support import (
    assert_same_rows,
    at,
    frame,
    select_sorted,
    rows_of,
    drop_columns,
)

WORKER_OPS = {
    "register_workers": ["register"],
    "set_worker_status": ["set_status"],
    "set_worker_lstatus": ["set_lstatus"],
    "replay_worker_requests": journals.WORKER_OPS,
}
JOB_OPS = {
    "register_jobs": ["register"],
    "assign_jobs": ["assign"],
    "set_job_status": ["set_status"],
    "set_job_pid": ["set_pid"],
    "set_job_enabled": ["enable", "disable"],
    "clear_job_errors": ["clear_error"],
    "stop_jobs": ["stop", "kill"],
    "replay_job_requests": [],
}


def build_reference_store(run: Run) -> ReferenceStore:
    store = ReferenceStore(run.input("workers"), run.input("jobs"))
    if run.job in WORKER_OPS:
        for request in get_ordered_calls(
            run.input("worker_requests"), *WORKER_OPS[run.job]
        ):
            store.worker_call(request)
    else:
        for request in get_ordered_calls(run.input("job_requests"), *JOB_OPS[run.job]):
            store.job_call(request)
    if run.job == "replay_worker_requests":
        for heartbeat in run.input("heartbeats"):
            store.heartbeat(heartbeat)
    return store


@parametrize_runs(*WORKER_OPS)
def test_worker_log_records_state_after_each_request(run: Run):
    assert_same_rows(run.output("worker_log"), build_reference_store(run).worker_log)


@parametrize_runs(*JOB_OPS)
def test_job_log_records_state_after_each_request(run: Run):
    assert_same_rows(run.output("job_log"), build_reference_store(run).job_log)


@parametrize_runs(
    "replay_worker_requests", "replay_job_requests", "register_jobs", "clear_job_errors"
)
def test_rejected_requests_include_reason(run: Run):
    assert_same_rows(run.output("rejected"), build_reference_store(run).rejected)


@parametrize_runs("stop_jobs", "replay_job_requests")
def test_every_effective_stop_sends_a_command(run: Run):
    assert_same_rows(run.output("outbox"), build_reference_store(run).outbox)


@parametrize_runs("replay_worker_requests", "replay_job_requests")
def test_replay_preserves_existing_ids_and_assigns_higher_ids_to_new_rows(run: Run):
    table = "workers" if run.job in WORKER_OPS else "jobs"
    expected = list(getattr(build_reference_store(run), table).values())
    actual = run.output(table)
    max_existing_id = max(row["id"] for row in run.input(table))
    assert len({row["id"] for row in actual}) == len(actual)
    assert_same_rows(
        [
            {**row, "id": row["id"] if row["id"] <= max_existing_id else None}
            for row in actual
        ],
        expected,
    )


@parametrize_runs("assign_jobs")
def test_assignments_with_worker_send_start_command(run: Run):
    assigned = [
        entry for entry in build_reference_store(run).job_log if entry["worker"]
    ]
    assert select_sorted(
        run.output("outbox"), "seq", "worker", "created"
    ) == select_sorted(assigned, "seq", "worker", "ts")
    assert {
        (row["cmd"], (row["valid_until"] - row["created"]).seconds)
        for row in run.output("outbox")
    } == {("start", 30)}


@parametrize_runs("stop_jobs")
def test_stop_disables_only_assigned_jobs_and_rejects_only_unknown_jobs(run: Run):
    stopped_keys = set(
        select_sorted(
            (row for row in run.report if row["outcome"] == "sent"),
            "cluster_id",
            "uuid",
        )
    )
    expected = [
        (
            {**job, "enabled": 0}
            if (job["cluster_id"], job["uuid"]) in stopped_keys
            else job
        )
        for job in run.input("jobs")
    ]
    assert_same_rows(run.output("jobs"), expected)
    assert_same_rows(
        run.output("rejected"),
        [
            row
            for row in build_reference_store(run).rejected
            if row["reason"] == "not_found"
        ],
    )


@parametrize_runs("clear_job_errors")
def test_clear_error_preserves_worker_assignment(run: Run):
    cleared = {
        (row["cluster_id"], row["uuid"]): row["last_ping"]
        for row in run.report
        if row["outcome"] == "cleared"
    }
    expected = [
        (
            {**job, "status": "unassigned", "error": None, "last_ping": cleared[key]}
            if key in cleared
            else job
        )
        for job in run.input("jobs")
        for key in [(job["cluster_id"], job["uuid"])]
    ]
    assert cleared
    assert_same_rows(run.output("jobs"), expected)


@parametrize_runs("delete_workers", on=("awkward", "sf0.001"))
def test_delete_removes_only_unloaded_workers(run: Run):
    deleted = {
        (row["cluster_id"], row["name"], "unloaded")
        for row in run.report
        if row["outcome"] == "deleted"
    }
    remaining = [
        row
        for row in run.input("workers")
        if (row["cluster_id"], row["name"], row["status"]) not in deleted
    ]
    assert_same_rows(run.output("workers"), remaining)
    rejected = (row for row in run.report if row["outcome"] != "deleted")
    assert select_sorted(run.output("rejected"), "seq", "reason") == select_sorted(
        rejected, "seq", "outcome"
    )


@parametrize_runs("log_worker_history", "log_job_history")
def test_logging_appends_to_existing_history(run: Run):
    table = run.job.removeprefix("log_")
    added = [
        {**row, "enabled": bool(row.get("enabled"))}
        for row in run.output(f"{table}_added")
    ]
    assert_same_rows(added, drop_columns(run.report, "seq"))
    assert not (run.target / f"{table}.parquet").exists()


@parametrize_runs("elect_leaders", on=("awkward", "sf0.001"))
def test_election_logs_every_resolved_candidate(run: Run):
    results = [
        entry for entry in run.output("worker_log") if entry["lstatus"] != "candidate"
    ]
    resolved = [row for row in run.report if row["outcome"] in ("elected", "lost")]
    assert select_sorted(results, *WORKER, "lstatus", "ts") == select_sorted(
        resolved, *WORKER, "lstatus", "last_ping"
    )


def test_election_compares_names_lexicographically(spark):
    worker_rows = [
        {
            "id": n,
            "name": f"node{n}",
            "status": "alive",
            "lstatus": "",
            "last_ping": at(0),
        }
        for n in (9, 10)
    ]
    announcements = [
        {"seq": n, "name": f"node{n}", "op": "announce", "ts": at(n)}
        for n in (9, 10, 99)
    ]
    result = elections.elect(
        frame(spark, "workers", *worker_rows),
        frame(spark, "worker_requests", *announcements),
        FEED_END,
    )
    assert select_sorted(rows_of(result.table), "name", "lstatus") == [
        ("node10", ""),
        ("node9", "leader"),
    ]
    assert Counter(entry["lstatus"] for entry in rows_of(result.history)) == {
        "candidate": 2,
        "leader": 1,
        "": 1,
    }


def test_operators_chain_from_empty_tables_to_a_running_job(spark):
    def make_worker_request(op: str, arg: str | None = None):
        return frame(
            spark,
            "worker_requests",
            {"seq": 1, "ts": at(1), "name": "w", "op": op, "arg": arg},
        )

    def make_job_request(op: str, **fields):
        return frame(
            spark,
            "job_requests",
            {"seq": 1, "ts": at(2), "uuid": "j", "op": op, **fields},
        )

    workers_df = workers.register(
        frame(spark, "workers"), make_worker_request("register")
    ).table
    workers_df = elections.elect(
        workers_df, make_worker_request("announce"), at(3)
    ).table
    workers_df = workers.set_status(
        workers_df, make_worker_request("set_status", "dead")
    ).table
    assert select_sorted(rows_of(workers_df), "id", "status", "lstatus") == [
        (1, "dead", "leader")
    ]

    jobs_df = jobs.register(
        frame(spark, "jobs"),
        make_job_request("register", config='{"general": {"weight": 0}}'),
    ).table
    jobs_df = jobs.assign(jobs_df, make_job_request("assign", worker="w")).table
    jobs_df = jobs.set_status(
        jobs_df, make_job_request("set_status", worker="w", status="running")
    ).table
    actual = rows_of(jobs.describe(jobs_df))
    expected = {
        "id": 1,
        "status": "running",
        "worker": "w",
        "weight": 1.0,
        "enabled": False,
        "affinity": [],
    }
    assert_same_rows(actual, [expected])


def test_null_last_ping_defaults_to_as_of_time(spark):
    result_df = workers.describe(
        frame(spark, "workers", {"id": 1}, {"id": 2, "last_ping": at(-0.0005)}),
        as_of=at(1),
    )
    assert select_sorted(rows_of(result_df), "id", "last_ping") == [
        (1, 1_740_787_201_000),
        (2, 1_740_787_199_999),
    ]


def test_job_info_returns_full_parsed_config(spark):
    jobs_df = frame(
        spark,
        "jobs",
        {"id": 1, "uuid": "j", "config": '{"variables": {"a": [1, "//"]}} // note'},
    )
    result = jobs.info(
        jobs_df, frame(spark, "job_requests", {"seq": 1, "uuid": "j", "op": "info"})
    ).first()
    assert result.config.toPython() == {"variables": {"a": [1, "//"]}}
