"""Reports on the current state of the fleet."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetledger.model import SNAPSHOT_AT
from fleetledger.operators import audits, placement
from fleetledger.sources.store import Source, Store


def fleet_overview(
    spark: SparkSession, source: Source, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Summarize each cluster's workers, leader, jobs, queue and schema version for the dashboard."""
    store = Store(spark, source)
    clusters = audits.summarize_clusters(
        store.read("workers"), store.read("jobs"), store.read("messages"), as_of
    )
    return audits.with_stored_version(clusters, store.read("cluster_settings"))


def audit_registries(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate names, unknown statuses, references to missing workers and clusters with multiple leaders."""
    store = Store(spark, source)
    return audits.find_registry_violations(
        store.read("workers"), store.read("jobs"), store.read("messages")
    )


def reconcile_jobs_with_history(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the job registry with the latest history rows to find unlogged changes and deleted or unlogged jobs."""
    store = Store(spark, source)
    return audits.reconcile_jobs(store.read("jobs"), store.read("job_history"))


def worker_load(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each live worker's job load with its cluster's average."""
    store = Store(spark, source)
    return placement.compute_worker_load(store.read("workers"), store.read("jobs"))


def affinity_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find jobs that are placed outside their affinity or whose affinity includes no live worker."""
    store = Store(spark, source)
    return placement.find_affinity_violations(store.read("jobs"), store.read("workers"))


def affinity_pools(spark: SparkSession, source: Source) -> DataFrame:
    """Group workers into pools connected by job affinities, for maintenance and capacity planning."""
    return placement.find_affinity_pools(Store(spark, source).read("jobs"))
