"""Tests for status refresh, failover and the combined replay of all feeds."""

import shutil
from collections import Counter, defaultdict
from datetime import timedelta

from fleetledger.model import FEED_END, SNAPSHOT_AT
from fleetledger.plans import coordination, rebuild
from tests.one_by_one import ReferenceStore, get_ordered_calls
from tests.runs import Run, parametrize_runs
from tests.support import (
    assert_same_rows,
    at,
    select_sorted,
    read_rows,
    rows_of,
    drop_columns,
)


@parametrize_runs("refresh_statuses")
def test_refresh_writes_reported_changes_and_is_idempotent(run: Run, spark):
    tables = {
        table: {row["id"]: row for row in run.input(table)}
        for table in ("workers", "jobs")
    }
    for change in run.report:
        row = tables["workers" if change["rule_no"] <= 2 else "jobs"][change["id"]]
        row["lstatus" if change["rule_no"] == 2 else "status"] = change["new_value"]
    for table, rows in tables.items():
        assert_same_rows(run.output(table), list(rows.values()))
    assert rows_of(coordination.refresh_statuses(spark, str(run.target))) == []


@parametrize_runs("fail_over_jobs", on=("awkward", "sf0.01"))
def test_failover_balances_reassigned_jobs_across_eligible_workers(run: Run):
    dead, alive = set(), set()
    for row in run.input("workers"):
        if (
            row["status"] == "dead"
            or row["status"] in ("alive", "closing")
            and row["last_ping"] < at(-30)
        ):
            dead.add((row["cluster_id"], row["name"]))
        elif row["status"] == "alive":
            alive.add((row["cluster_id"], row["name"]))
    reassignments, output_jobs = (
        {row["id"]: row for row in rows} for rows in (run.report, run.output("jobs"))
    )
    assignment_counts = Counter()

    for job in run.input("jobs"):
        reasons = {
            "running": (job["cluster_id"], job["worker"]) in dead and "orphaned",
            "waiting": job["last_ping"] < at(-30) and "stale",
            "unassigned": "unassigned",
        }
        if not (job["enabled"] and reasons.get(job["status"])):
            assert job["id"] not in reassignments and output_jobs[job["id"]] == job
            continue
        reassignment, affinity = reassignments[job["id"]], set(
            filter(None, (job["worker_affinity"] or "").split(","))
        )
        live_workers = {
            name for cluster, name in alive - dead if cluster == job["cluster_id"]
        }
        eligible = live_workers & affinity if affinity else live_workers
        assert (reassignment["reason"], reassignment["old_worker"]) == (
            reasons[job["status"]],
            job["worker"],
        )
        assert reassignment["n_eligible"] == len(eligible)
        assert reassignment["new_worker"] in (eligible or {None})
        assert (
            reassignment["status"]
            == output_jobs[job["id"]]["status"]
            == ("waiting" if eligible else "unassigned")
        )
        assert output_jobs[job["id"]]["worker"] == (
            reassignment["new_worker"] if eligible else job["worker"]
        )
        assignment_counts[job["cluster_id"], reassignment["new_worker"]] += not affinity

    counts_by_cluster = defaultdict(list)
    for worker in alive - dead:
        counts_by_cluster[worker[0]].append(assignment_counts[worker])
    assert all(max(counts) - min(counts) <= 1 for counts in counts_by_cluster.values())
    assigned = [
        {**reassignment, "ts": SNAPSHOT_AT}
        for reassignment in run.report
        if reassignment["new_worker"] is not None
    ]
    assert select_sorted(
        run.output("job_log"), "uuid", "worker", "ts"
    ) == select_sorted(assigned, "uuid", "new_worker", "ts")


@parametrize_runs("fail_over_jobs", on="sf0.01")
def test_failover_is_deterministic_regardless_of_partitioning(run: Run, slicing_spark):
    assert_same_rows(
        rows_of(coordination.fail_over_jobs(slicing_spark, run.source)), run.report
    )


@parametrize_runs("replay_coordinator", on=("awkward", "sf0.001"))
def test_full_replay_matches_sequential_reference(run: Run):
    store = ReferenceStore(run.input("workers"), run.input("jobs"))

    def enqueue_message(call: dict) -> None:
        if call["cmd"] is not None and call["valid_msec"] is not None:
            valid_until = call["ts"] + timedelta(milliseconds=call["valid_msec"])
            store.outbox.append(
                {**call, "created": call["ts"], "valid_until": valid_until}
            )

    handlers = {
        "worker_requests": store.worker_call,
        "job_requests": store.job_call,
        "message_sends": enqueue_message,
    }
    calls = [
        (call, handler)
        for feed, handler in handlers.items()
        for call in get_ordered_calls(run.input(feed))
    ]
    for call, handler in sorted(calls, key=lambda pair: pair[0]["ts"]):
        handler(call)
    polls = defaultdict(list)
    for heartbeat in run.input("heartbeats"):
        store.heartbeat(heartbeat)
        if heartbeat["kind"] == "poll":
            polls[heartbeat["cluster_id"], heartbeat["worker"]].append(heartbeat["ts"])

    assert_same_rows(run.output("workers"), drop_columns(store.workers.values(), "id"))
    assert_same_rows(run.output("jobs"), drop_columns(store.jobs.values(), "id"))
    for table, log in (
        ("worker_history", store.worker_log),
        ("job_history", store.job_log),
    ):
        added, last_id = run.output(f"{table}_added"), max(
            row["id"] for row in run.input(table)
        )
        assert_same_rows(
            added,
            [
                {"id": n, **entry}
                for n, entry in enumerate(drop_columns(log, "seq"), last_id + 1)
            ],
        )
    for table, key_column in (("workers", "name"), ("jobs", "uuid")):
        n_distinct_keys = len(
            set(select_sorted(run.input(table), "cluster_id", key_column))
        )
        assert (
            len(run.output(f"dropped_{table}"))
            == len(run.input(table)) - n_distinct_keys
        )

    delivered, pending = [], []
    for message in (
        sorted(run.input("messages"), key=lambda row: row["id"]) + store.outbox
    ):
        message_fields = {
            name: message[name]
            for name in ("cluster_id", "worker", "cmd", "created", "valid_until")
        }
        valid_poll_times = [
            ts
            for ts in polls[message["cluster_id"], message["worker"]]
            if message["created"] <= ts <= message["valid_until"]
        ]
        if valid_poll_times:
            delivered.append({**message_fields, "delivered_at": min(valid_poll_times)})
        elif message["valid_until"] >= FEED_END:
            pending.append(message_fields)
    assert_same_rows(run.output("deliveries"), delivered)
    assert (
        drop_columns(
            sorted(run.output("messages"), key=lambda row: row["id"]), "id", "content"
        )
        == pending
    )
    assert sum(row["n_delivered"] for row in run.report) == len(delivered)
    assert sum(row["n_queued"] for row in run.report) == len(pending)


@parametrize_runs("replay_coordinator", on="sf0.001")
def test_resumed_replay_writes_only_missing_outputs(run: Run, spark, tmp_path):
    partial_target = shutil.copytree(
        run.target,
        tmp_path / "target",
        ignore=shutil.ignore_patterns("deliveries.parquet"),
    )
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in partial_target.rglob("*.parquet")
    }
    assert_same_rows(
        rows_of(rebuild.replay_coordinator(spark, run.source, str(partial_target))),
        run.report,
    )
    assert_same_rows(read_rows(partial_target, "deliveries"), run.output("deliveries"))
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in original_mtimes.items()
    )


@parametrize_runs(
    "apply_heartbeats", "revive_on_ping", "mark_candidates", "resolve_leaders"
)
def test_heartbeat_and_election_jobs_write_reported_workers(run: Run):
    assert_same_rows(run.output("workers"), run.report)


@parametrize_runs("mark_candidates", "resolve_leaders", on="sf0.01")
def test_election_steps_log_every_updated_worker(run: Run):
    updated = [
        row
        for row in run.report
        if row.get("announced") or row.get("outcome") in ("elected", "lost")
    ]
    logged = select_sorted(
        run.output("worker_log"), "cluster_id", "name", "lstatus", "ts"
    )
    assert updated and logged == select_sorted(
        updated, "cluster_id", "name", "lstatus", "last_ping"
    )
