"""Worker registry operations, one per request type.

Worker names are not unique within a cluster. Updates apply to all rows with the same name. When a single row is
needed for a decision or an audit entry, the row with the lowest id is used.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.times import epoch_millis, timestamp_lit
from fleetledger.model import WORKER
from fleetledger.operators import history, mutations
from fleetledger.operators.feeds import select_distinct_calls
from fleetledger.operators.results import ChangeResult
from fleetledger.scale.keyed import first_per_key, lookup, aggregate_by_key
from fleetledger.sources.folders import materialize


def register(
    workers: DataFrame, requests: DataFrame, last_id: int | None = None
) -> ChangeResult:
    """Upsert each registering worker as alive with an empty leadership status."""
    states = select_distinct_calls(
        requests, ["register"], "name", "'alive' AS status", "'' AS lstatus"
    )
    updated = mutations.upsert(
        workers, states.withColumnRenamed("ts", "last_ping"), WORKER, last_id=last_id
    )
    return ChangeResult(updated, history=history.entries(states, "worker_history"))


def set_status(workers: DataFrame, requests: DataFrame) -> ChangeResult:
    """Apply status updates without validating the status value."""
    return _update_status_column(workers, requests, "status")


def set_lstatus(workers: DataFrame, requests: DataFrame) -> ChangeResult:
    """Apply leadership status updates without checking for an existing leader."""
    return _update_status_column(workers, requests, "lstatus")


def _update_status_column(
    workers: DataFrame, requests: DataFrame, column: str
) -> ChangeResult:
    updates = select_distinct_calls(
        requests.where("arg IS NOT NULL"), [f"set_{column}"], "name", f"arg AS {column}"
    )
    updated = mutations.patch(
        workers, updates.withColumnRenamed("ts", "last_ping"), WORKER
    )
    states = lookup(
        updates, first_per_key(workers.drop(column), WORKER), WORKER, "inner"
    )
    return ChangeResult(updated, history=history.entries(states, "worker_history"))


def apply_heartbeats(workers: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """Advance ``last_ping`` to each worker's latest heartbeat, without inserts, status changes or audit entries.

    ``pinged`` indicates whether the worker sent any heartbeat, and ``moved`` whether ``last_ping`` changed.
    """
    latest_heartbeats = aggregate_by_key(
        heartbeats.selectExpr("cluster_id", "worker AS name", "ts"),
        WORKER,
        _beat="max(ts)",
    )
    updates = {
        "last_ping": F.expr("greatest(last_ping, _beat)"),
        "pinged": F.expr("_beat IS NOT NULL"),
        "moved": F.expr("coalesce(_beat > last_ping, false)"),
    }
    return lookup(workers, latest_heartbeats, WORKER).withColumns(updates).drop("_beat")


def revive(workers: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """Apply heartbeats, marking senders alive (``revived`` if they were not) and renewing ``lease_ts`` for leaders."""
    updates = {
        "status": F.expr("IF(pinged, 'alive', status)"),
        "lease_ts": F.expr("IF(pinged AND lstatus = 'leader', last_ping, NULL)"),
        "revived": F.expr("pinged AND status <> 'alive'"),
    }
    return apply_heartbeats(workers, heartbeats).withColumns(updates)


def describe(workers: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """List worker statuses, with ``last_ping`` in epoch milliseconds and ``last_ping_d`` as a timestamp.

    Both default to ``as_of`` for workers that have never pinged.
    """
    last_ping = F.coalesce("last_ping", timestamp_lit(as_of))
    formatted = workers.withColumns(
        {"last_ping": epoch_millis(last_ping), "last_ping_d": last_ping}
    )
    return formatted.selectExpr(
        "id", *WORKER, "status", "lstatus", "last_ping", "last_ping_d"
    )


def delete(workers: DataFrame, requests: DataFrame) -> ChangeResult:
    """Delete the unloaded rows of each requested worker, provided its lowest-id row is unloaded.

    Only the first request per worker can succeed. Others are rejected as ``missing`` or ``not_unloaded``. No audit
    entries are written, and the delete does not cascade to the worker's jobs or messages.
    """
    deletes = select_distinct_calls(requests, ["delete"], "name")
    worker_stats = aggregate_by_key(
        workers,
        WORKER,
        removable="min_by(status = 'unloaded', id)",
        n_unloaded="count_if(status = 'unloaded')",
        n_rows="count(*)",
    )
    targets = aggregate_by_key(deletes, WORKER, first_seq="min(seq)").join(
        worker_stats, list(WORKER)
    )
    outcome = """
        CASE WHEN removable AND seq = first_seq THEN 'deleted'
             WHEN n_rows IS NULL OR n_rows = n_unloaded THEN 'missing'
             ELSE 'not_unloaded' END AS outcome"""
    rows_removed = "IF(outcome = 'deleted', n_unloaded, 0) AS rows_removed"
    outcomes = materialize(
        lookup(deletes, targets, WORKER).selectExpr(
            "seq", *WORKER, outcome, rows_removed
        )
    )
    deleted_keys = outcomes.where("outcome = 'deleted'").selectExpr(
        *WORKER, "'unloaded' AS status"
    )
    return ChangeResult(
        lookup(workers, deleted_keys, [*WORKER, "status"], "left_anti"),
        outcomes=outcomes,
        rejected=outcomes.where("outcome <> 'deleted'").selectExpr(
            "seq", *WORKER, "outcome AS reason"
        ),
    )
