"""Assign orphaned, stale and unassigned jobs to live workers."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.fields import affinity_names
from fleetledger.functions.times import timestamp_lit
from fleetledger.model import CLUSTER, HOST, JOB, WORKER_TIMEOUT
from fleetledger.operators import history, liveness
from fleetledger.operators.results import ChangeResult
from fleetledger.scale.keyed import lookup, union_by_name, aggregate_by_key
from fleetledger.scale.timeline import Timeline, running_count
from fleetledger.session import run_in_parallel
from fleetledger.sources.folders import materialize


def fail_over(
    workers: DataFrame,
    jobs: DataFrame,
    as_of: datetime,
    timeout: timedelta = WORKER_TIMEOUT,
) -> ChangeResult:
    """Assign the enabled jobs that a liveness sweep would leave unassigned to live workers in their cluster.

    Jobs without affinity are assigned round-robin, starting with the heaviest job and the least loaded worker. Jobs
    with affinity use rendezvous hashing over their allowed workers (lowest hash wins), which is deterministic and
    spreads out jobs with identical affinity lists.
    """
    swept_workers = liveness.mark_dead_workers(workers, as_of, timeout)
    swept_jobs = liveness.unassign_stale_jobs(
        jobs.selectExpr("*", "status AS old_status"), as_of, timeout
    )
    swept_jobs = liveness.unassign_orphaned_jobs(swept_jobs, swept_workers)
    unassigned, live_workers = run_in_parallel(
        jobs.sparkSession,
        lambda: _find_unassigned_jobs(swept_jobs),
        lambda: _find_live_workers(swept_workers, swept_jobs),
    )
    assignments = unassigned.join(
        union_by_name(
            _assign_round_robin(unassigned, live_workers),
            _assign_by_affinity(unassigned, live_workers),
        ),
        "id",
        "left",
    )
    outcome_columns = {
        "n_eligible": F.zeroifnull("n_eligible"),
        "status": F.expr("nvl2(new_worker, 'waiting', 'unassigned')"),
    }
    outcomes = materialize(
        assignments.withColumns(outcome_columns).drop("weight", "allowed")
    )

    updates = {
        "status": F.coalesce("new_status", "status"),
        "worker": F.coalesce("new_worker", "worker"),
        "last_ping": F.nvl2("new_worker", timestamp_lit(as_of), "last_ping"),
    }
    job_changes = outcomes.selectExpr("id", "new_worker", "status AS new_status")
    updated_jobs = jobs.join(job_changes, "id", "left").withColumns(updates)
    assigned = updated_jobs.where("new_worker IS NOT NULL").selectExpr(
        "*", "id AS seq", "last_ping AS ts"
    )
    return ChangeResult(
        updated_jobs.drop("new_worker", "new_status"),
        history.entries(assigned, "job_history"),
        outcomes=outcomes,
    )


def _find_unassigned_jobs(swept_jobs: DataFrame) -> DataFrame:
    """Return enabled, unassigned jobs with the ``reason`` and the worker names in their affinity list (``allowed``)."""
    reason = "CASE old_status WHEN 'running' THEN 'orphaned' WHEN 'waiting' THEN 'stale' ELSE 'unassigned' END"
    unassigned = swept_jobs.where("enabled <> 0 AND status = 'unassigned'").withColumns(
        {
            "reason": F.expr(reason),
            "allowed": F.array_distinct(affinity_names("worker_affinity")),
        }
    )
    return materialize(
        unassigned.selectExpr(
            "id", *JOB, "reason", "worker AS old_worker", "weight", "allowed"
        )
    )


def _find_live_workers(workers: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return workers that have at least one ``alive`` row and no ``dead`` row, with their current ``load``."""
    states = workers.selectExpr("cluster_id", "name AS worker", "status")
    # Decimal sums do not depend on summation order, which keeps the ranking deterministic.
    weight = "try_cast(weight AS decimal(24, 6)) AS weight"
    combined = union_by_name(
        states, jobs.where("status IN ('waiting', 'running')").selectExpr(*HOST, weight)
    )
    health = aggregate_by_key(
        combined,
        HOST,
        live="bool_or(status = 'alive') AND bool_and(status <> 'dead')",
        load="sum(weight)",
    )
    return materialize(health.where("live").drop("live"))


def _assign_round_robin(jobs: DataFrame, live_workers: DataFrame) -> DataFrame:
    jobs_without_affinity = jobs.where("size(allowed) = 0").selectExpr(
        "id", "cluster_id", "-weight AS lightness"
    )
    ranked_jobs = (
        Timeline.of(jobs_without_affinity, CLUSTER, ["lightness", "id"])
        .scan(turn=running_count())
        .rows
    )
    ranked_workers = (
        Timeline.of(live_workers, CLUSTER, ["load", "worker"])
        .scan(seat=running_count())
        .rows
    )
    with_counts = lookup(
        ranked_jobs,
        aggregate_by_key(live_workers, CLUSTER, n_eligible="count(*)"),
        CLUSTER,
        "inner",
    )
    assignments = lookup(
        with_counts.selectExpr("*", "(turn - 1) % n_eligible + 1 AS seat"),
        ranked_workers,
        [*CLUSTER, "seat"],
        "inner",
    )
    return assignments.selectExpr("id", "n_eligible", "worker AS new_worker")


def _assign_by_affinity(jobs: DataFrame, live_workers: DataFrame) -> DataFrame:
    eligible = lookup(
        jobs.selectExpr("id", "cluster_id", "explode(allowed) AS worker"),
        live_workers,
        HOST,
        "left_semi",
    )
    return aggregate_by_key(
        eligible,
        ["id"],
        n_eligible="count(*)",
        new_worker="min_by(worker, xxhash64(id, worker))",
    )
