"""Liveness sweep: apply heartbeat timeouts to workers and jobs. A timeout triggers only when strictly exceeded."""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.times import timestamp_lit
from fleetledger.model import HOST, LEADER_LEASE, WAITING_TIMEOUT, WORKER_TIMEOUT
from fleetledger.scale.keyed import flag_members, union_by_name


class SweepResult(NamedTuple):
    """The worker and job registries after a sweep, plus one row per changed value."""

    workers: DataFrame
    jobs: DataFrame
    changes: DataFrame


def mark_dead_workers(
    workers: DataFrame, as_of: datetime, timeout: timedelta = WORKER_TIMEOUT
) -> DataFrame:
    """Rule 1: mark alive or closing workers as dead if their last ping is older than ``timeout``."""
    is_timed_out = F.expr("status IN ('alive', 'closing')") & _is_older_than(
        "last_ping", as_of, timeout
    )
    return _set_where(workers, "status", "dead", is_timed_out)


def demote_stale_leaders(
    workers: DataFrame,
    as_of: datetime,
    lease: timedelta = LEADER_LEASE,
    renewed_at_column: str = "last_ping",
) -> DataFrame:
    """Rule 2: clear the leader or candidate status of workers that are not alive or whose lease has expired."""
    return _set_where(
        workers,
        "lstatus",
        "",
        F.expr("status <> 'alive'") | _is_older_than(renewed_at_column, as_of, lease),
    )


def unassign_stale_jobs(
    jobs: DataFrame, as_of: datetime, timeout: timedelta = WAITING_TIMEOUT
) -> DataFrame:
    """Rule 3: unassign jobs that have been waiting for their worker for longer than ``timeout``."""
    return _set_where(
        jobs,
        "status",
        "unassigned",
        F.expr("status = 'waiting'") & _is_older_than("last_ping", as_of, timeout),
    )


def unassign_orphaned_jobs(jobs: DataFrame, workers: DataFrame) -> DataFrame:
    """Rule 4: unassign jobs running on a dead worker. Workers missing from the registry do not count as dead."""
    dead_workers = workers.where("status = 'dead'").selectExpr(
        "cluster_id", "name AS worker"
    )
    flagged = flag_members(jobs, dead_workers, HOST, "_orphaned")
    return _set_where(
        flagged, "status", "unassigned", F.expr("status = 'running' AND _orphaned")
    ).drop("_orphaned")


def _is_older_than(column: str, as_of: datetime, max_age: timedelta) -> Column:
    return F.expr(column) < timestamp_lit(as_of - max_age)


def _set_where(
    table: DataFrame, column: str, value: str, condition: Column
) -> DataFrame:
    return table.withColumn(column, F.when(condition, value).otherwise(F.expr(column)))


def sweep(
    workers: DataFrame,
    jobs: DataFrame,
    as_of: datetime,
    worker_timeout: timedelta = WORKER_TIMEOUT,
    lease: timedelta = LEADER_LEASE,
    waiting_timeout: timedelta = WAITING_TIMEOUT,
) -> SweepResult:
    """Apply the four rules in order, each to the output of the previous ones. No audit entries are written."""
    workers = workers.selectExpr("*", "struct(status, lstatus) AS old")
    workers = demote_stale_leaders(
        mark_dead_workers(workers, as_of, worker_timeout), as_of, lease
    )
    jobs = jobs.selectExpr("*", "struct(status) AS old")
    jobs = unassign_orphaned_jobs(
        unassign_stale_jobs(jobs, as_of, waiting_timeout), workers
    )

    def select_changes(
        table: DataFrame, rule_sql: str, subject_column: str, column: str
    ) -> DataFrame:
        value_columns = (f"old.{column} AS old_value", f"{column} AS new_value")
        comparison = table.selectExpr(
            f"{rule_sql} AS rule_no",
            "id",
            "cluster_id",
            f"{subject_column} AS subject",
            *value_columns,
        )
        return comparison.where("old_value <> new_value")

    changes = union_by_name(
        select_changes(workers, "1", "name", "status"),
        select_changes(workers, "2", "name", "lstatus"),
        select_changes(jobs, "IF(old.status = 'waiting', 3, 4)", "uuid", "status"),
    )
    return SweepResult(workers.drop("old"), jobs.drop("old"), changes)
