"""Job and worker reliability reports, derived from the audit logs and heartbeats."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetledger.functions.times import DAY
from fleetledger.model import (
    HISTORY_START,
    SNAPSHOT_AT,
    WAITING_TIMEOUT,
    WORKER_TIMEOUT,
)
from fleetledger.operators import (
    errors,
    heartbeats,
    incidents,
    job_activity,
    worker_activity,
)
from fleetledger.sources.store import Source, Store

FIRST_LOGGED_DAY = HISTORY_START.date()
LAST_LOGGED_DAY = (SNAPSHOT_AT - DAY).date()


def job_transition_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count each cluster's job status transitions, with the mean time spent in the previous status."""
    return job_activity.count_transitions(Store(spark, source).read("job_history"))


def job_start_latency(
    spark: SparkSession, source: Source, slow: timedelta = WAITING_TIMEOUT
) -> DataFrame:
    """Count the assignments that result in a running job and measure their start latency, per cluster."""
    return job_activity.compute_start_latency(
        Store(spark, source).read("job_history"), slow
    )


def job_recovery_times(spark: SparkSession, source: Source) -> DataFrame:
    """List every job outage, from the first error until the job is running again."""
    return job_activity.find_outages(Store(spark, source).read("job_history"))


def crash_loops(
    spark: SparkSession,
    source: Source,
    gap: timedelta = timedelta(minutes=5),
    min_failures: int = 3,
) -> DataFrame:
    """Detect periods in which a job fails repeatedly."""
    return job_activity.crash_loops(
        Store(spark, source).read("job_history"), gap, min_failures
    )


def error_signatures(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the fleet's errors after masking numeric values, to identify widespread faults."""
    return errors.rank_error_signatures(Store(spark, source).read("job_history"))


def approx_frequent_errors(
    spark: SparkSession, source: Source, share: float = 0.002
) -> DataFrame:
    """Find error messages that account for at least ``share`` of all logged errors, with approximate counts."""
    return errors.find_frequent_errors(Store(spark, source).read("job_history"), share)


def worker_availability(
    spark: SparkSession,
    source: Source,
    first_day: date = FIRST_LOGGED_DAY,
    last_day: date = LAST_LOGGED_DAY,
) -> DataFrame:
    """Report every worker's daily uptime and deaths."""
    return worker_activity.compute_daily_availability(
        Store(spark, source).read("worker_history"), first_day, last_day
    )


def worker_peak_load(
    spark: SparkSession, source: Source, until: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Compute each worker's peak number of concurrent jobs and its total workload."""
    return job_activity.compute_peak_load(
        Store(spark, source).read("job_history"), until
    )


def leader_terms(spark: SparkSession, source: Source) -> DataFrame:
    """List each cluster's leader terms, with the end reason and previous leader."""
    return worker_activity.leader_terms(Store(spark, source).read("worker_history"))


def leadership_faults(spark: SparkSession, source: Source) -> DataFrame:
    """Detect periods in which a cluster had no live leader, or more than one (split-brain)."""
    return worker_activity.leadership_faults(
        Store(spark, source).read("worker_history")
    )


def failover_times(spark: SparkSession, source: Source) -> DataFrame:
    """Report the jobs affected by each worker death and their time to recovery."""
    store = Store(spark, source)
    return incidents.failover_times(
        store.read("worker_history"), store.read("job_history")
    )


def mass_outages(
    spark: SparkSession,
    source: Source,
    gap: timedelta = timedelta(minutes=2),
    min_workers: int = 3,
) -> DataFrame:
    """Detect incidents in which multiple workers in the same cluster died in quick succession."""
    return incidents.mass_outages(
        Store(spark, source).read("worker_history"), gap, min_workers
    )


def failure_cascades(
    spark: SparkSession, source: Source, within: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Detect cascading failures, in which a dead worker's jobs fail over to another worker that then also dies."""
    store = Store(spark, source)
    return incidents.failure_cascades(
        store.read("worker_history"), store.read("job_history"), within
    )


def heartbeat_sessions(
    spark: SparkSession, source: Source, timeout: timedelta = WORKER_TIMEOUT
) -> DataFrame:
    """Sessionize each worker's heartbeats into periods of continuous liveness."""
    return heartbeats.sessionize_heartbeats(
        Store(spark, source).read("heartbeats"), timeout
    )


def zombie_heartbeats(spark: SparkSession, source: Source) -> DataFrame:
    """Find workers that keep sending heartbeats while marked dead or unloaded, or missing from the registry."""
    store = Store(spark, source)
    return heartbeats.count_zombie_heartbeats(
        store.read("heartbeats"), store.read("workers"), store.read("worker_requests")
    )


def approx_active_workers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate how many workers were active across the fleet, per minute and over the trailing ten minutes."""
    return heartbeats.estimate_active_workers(Store(spark, source).read("heartbeats"))


def approx_ping_gap_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate heartbeat interval percentiles per cluster, for tuning the worker timeout."""
    return heartbeats.compute_gap_quantiles(Store(spark, source).read("heartbeats"))
