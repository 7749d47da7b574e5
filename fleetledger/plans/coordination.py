"""Cluster coordination jobs: leader election, the liveness sweep and failover."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetledger.model import (
    FEED_END,
    JOB,
    LEADER_LEASE,
    SNAPSHOT_AT,
    WAITING_TIMEOUT,
    WORKER,
    WORKER_TIMEOUT,
)
from fleetledger.operators import election_replay, elections, failover, liveness
from fleetledger.sources.store import Source, Store

STATUS_CHANGE_COLUMNS = ("status AS old_status", "status")


def mark_candidates(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = FEED_END,
) -> DataFrame:
    """Run the first election phase: persist and log the candidates in clusters without a leader."""
    store = Store(spark, source)
    change = elections.mark_candidates(
        store.read("workers"), store.read("worker_requests"), as_of
    )
    output = store.output(target, "mark_candidates", as_of=as_of)
    output.write(workers=change.table, worker_log=change.history)
    return output.read("workers").selectExpr(
        "id", *WORKER, "lstatus", "last_ping", "announced"
    )


def resolve_leaders(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = FEED_END,
) -> DataFrame:
    """Run the second election phase: evaluate the stored candidates, then persist and log each outcome."""
    store = Store(spark, source)
    change = elections.resolve_leaders(store.read("workers"), as_of)
    output = store.output(target, "resolve_leaders", as_of=as_of)
    output.write(workers=change.table, worker_log=change.history)
    return output.read("workers").selectExpr(
        "id", *WORKER, "lstatus", "last_ping", "outcome"
    )


def elect_leaders(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = FEED_END,
) -> DataFrame:
    """Run a full election in every cluster: mark the candidates, then elect the one whose name sorts last."""
    store = Store(spark, source)
    change = elections.elect(
        store.read("workers"), store.read("worker_requests"), as_of
    )
    output = store.output(target, "elect_leaders", as_of=as_of)
    output.write(workers=change.table, worker_log=change.history)
    return output.read("workers").selectExpr(
        "id", *WORKER, "lstatus", "last_ping", "outcome"
    )


def replay_elections(spark: SparkSession, source: Source) -> DataFrame:
    """Audit elections by replaying each cluster's calls in order and returning the expected result of each check."""
    store = Store(spark, source)
    replayed = election_replay.replay_election_calls(
        store.read("workers"), store.read("worker_requests")
    ).rows
    return replayed.where("op = 'check'").selectExpr("seq", *WORKER, "won", "n_leaders")


def mark_dead_workers(
    spark: SparkSession,
    source: Source,
    as_of: datetime = SNAPSHOT_AT,
    timeout: timedelta = WORKER_TIMEOUT,
) -> DataFrame:
    """Mark workers dead if their last ping is older than ``timeout``, and return each worker's old and new status."""
    workers = (
        Store(spark, source)
        .read("workers")
        .selectExpr("id", *WORKER, "last_ping", *STATUS_CHANGE_COLUMNS)
    )
    return liveness.mark_dead_workers(workers, as_of, timeout)


def demote_stale_leaders(
    spark: SparkSession,
    source: Source,
    as_of: datetime = SNAPSHOT_AT,
    lease: timedelta = LEADER_LEASE,
) -> DataFrame:
    """Clear expired leases, and return each worker's old and new leadership status."""
    workers = (
        Store(spark, source)
        .read("workers")
        .selectExpr("* EXCEPT (lstatus)", "lstatus AS old_lstatus", "lstatus")
    )
    return liveness.demote_stale_leaders(workers, as_of, lease)


def unassign_stale_jobs(
    spark: SparkSession,
    source: Source,
    as_of: datetime = SNAPSHOT_AT,
    timeout: timedelta = WAITING_TIMEOUT,
) -> DataFrame:
    """Unassign jobs waiting for longer than ``timeout``, and return each job's old and new status."""
    jobs = (
        Store(spark, source)
        .read("jobs")
        .selectExpr("id", *JOB, "worker", "last_ping", *STATUS_CHANGE_COLUMNS)
    )
    return liveness.unassign_stale_jobs(jobs, as_of, timeout)


def unassign_orphaned_jobs(spark: SparkSession, source: Source) -> DataFrame:
    """Unassign jobs running on workers already marked dead, and return each job's old and new status."""
    store = Store(spark, source)
    jobs = store.read("jobs").selectExpr("id", *JOB, "worker", *STATUS_CHANGE_COLUMNS)
    return liveness.unassign_orphaned_jobs(jobs, store.read("workers")).selectExpr(
        *jobs.columns
    )


def refresh_statuses(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = SNAPSHOT_AT,
    worker_timeout: timedelta = WORKER_TIMEOUT,
    lease: timedelta = LEADER_LEASE,
    waiting_timeout: timedelta = WAITING_TIMEOUT,
) -> DataFrame:
    """Run the full liveness sweep at ``as_of``, and return each changed value with the rule that changed it."""
    store = Store(spark, source)
    timeouts = (worker_timeout, lease, waiting_timeout)
    result = liveness.sweep(store.read("workers"), store.read("jobs"), as_of, *timeouts)
    store.output(target, "refresh_statuses", as_of=as_of, limits=timeouts).write(
        workers=result.workers, jobs=result.jobs
    )
    return result.changes


def fail_over_jobs(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = SNAPSHOT_AT,
    timeout: timedelta = WORKER_TIMEOUT,
) -> DataFrame:
    """Distribute enabled jobs that are orphaned or unassigned evenly across live workers, respecting affinity."""
    store = Store(spark, source)
    change = failover.fail_over(
        store.read("workers"), store.read("jobs"), as_of, timeout
    )
    output = store.output(target, "fail_over_jobs", as_of=as_of, timeout=timeout)
    output.write(jobs=change.table, job_log=change.history)
    return change.outcomes
