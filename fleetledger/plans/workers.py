"""Spark jobs that query and update the worker registry."""

from pyspark.sql import DataFrame, SparkSession

from fleetledger.model import WORKER
from fleetledger.operators import journals, workers
from fleetledger.scale.keyed import aggregate_by_key
from fleetledger.sources.store import Source, Store

WORKER_ROW_COLUMNS = ("id", *WORKER, "status", "lstatus", "last_ping")


def list_workers(spark: SparkSession, source: Source) -> DataFrame:
    """List every worker's status, with its last ping both in epoch milliseconds and as a timestamp."""
    return workers.describe(Store(spark, source).read("workers"))


def count_by_lstatus(spark: SparkSession, source: Source) -> DataFrame:
    """Count workers by cluster and leadership status."""
    return aggregate_by_key(
        Store(spark, source).read("workers"), ["cluster_id", "lstatus"], cnt="count(*)"
    )


def register_workers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert a batch of registrations into the registry, assigning IDs to new workers in arrival order."""
    store = Store(spark, source)
    change = workers.register(
        store.read("workers"), store.read("worker_requests"), store.last_id("workers")
    )
    output = store.output(target, "register_workers")
    output.write(workers=change.table, worker_log=change.history)
    return output.read("workers").selectExpr(*WORKER_ROW_COLUMNS, "effect")


def set_worker_status(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Update the registry with workers' self-reported statuses."""
    store = Store(spark, source)
    change = workers.set_status(store.read("workers"), store.read("worker_requests"))
    output = store.output(target, "set_worker_status")
    output.write(workers=change.table, worker_log=change.history)
    return output.read("workers").selectExpr(*WORKER_ROW_COLUMNS, "n_requests")


def set_worker_lstatus(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Update leadership statuses directly, bypassing leader election."""
    store = Store(spark, source)
    change = workers.set_lstatus(store.read("workers"), store.read("worker_requests"))
    output = store.output(target, "set_worker_lstatus")
    output.write(workers=change.table, worker_log=change.history)
    return output.read("workers").selectExpr(*WORKER_ROW_COLUMNS, "n_requests")


def apply_heartbeats(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Update each worker's last ping from the heartbeat log. Dead workers are not revived."""
    store = Store(spark, source)
    updated_workers = workers.apply_heartbeats(
        store.read("workers"), store.read("heartbeats")
    )
    output = store.output(target, "apply_heartbeats")
    output.write(workers=updated_workers)
    return output.read("workers").selectExpr(*WORKER_ROW_COLUMNS, "moved")


def revive_on_ping(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply heartbeats, marking each sender as alive and renewing its lease if it is a leader."""
    store = Store(spark, source)
    updated_workers = workers.revive(store.read("workers"), store.read("heartbeats"))
    output = store.output(target, "revive_on_ping")
    output.write(workers=updated_workers)
    return output.read("workers").selectExpr(*WORKER_ROW_COLUMNS, "lease_ts", "revived")


def delete_workers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Delete unloaded workers and return each request's outcome, including any rejection reason."""
    store = Store(spark, source)
    change = workers.delete(store.read("workers"), store.read("worker_requests"))
    store.output(target, "delete_workers").write_thinned(
        workers=change.table, rejected=change.rejected
    )
    return change.outcomes


def replay_worker_requests(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Replay registrations, status updates and deletions in order, then apply heartbeats and return the registry."""
    store = Store(spark, source)
    last_id = store.last_id("workers")
    change = journals.replay_workers(
        store.read("workers"), store.read("worker_requests"), last_id=last_id
    )
    updated_workers = workers.apply_heartbeats(change.table, store.read("heartbeats"))
    output = store.output(target, "replay_worker_requests")
    output.write_thinned(
        workers=updated_workers, worker_log=change.history, rejected=change.rejected
    )
    return output.read("workers").selectExpr(
        *WORKER, "status", "lstatus", "last_ping", "is_new"
    )
