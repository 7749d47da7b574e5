"""Jobs that query and update the job registry."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.functions.fields import serialize_affinity, is_set
from fleetledger.functions.times import epoch_millis
from fleetledger.model import HOST, JOB, START_VALIDITY, STOP_VALIDITY
from fleetledger.operators import config_graphs, configs, delivery, jobs, journals
from fleetledger.sources.store import Source, Store

JOB_ROW_COLUMNS = ("id", *JOB, "status", "worker")


def list_jobs(spark: SparkSession, source: Source) -> DataFrame:
    """List each job's status, its non-empty affinity entries and their count."""
    job_details = jobs.describe(Store(spark, source).read("jobs"))
    return job_details.withColumns(
        {"affinity": serialize_affinity("affinity"), "n_affinity": F.size("affinity")}
    )


def jobs_for_workers(spark: SparkSession, source: Source) -> DataFrame:
    """List the jobs assigned to each worker that requested its assignments."""
    store = Store(spark, source)
    assigned_jobs = jobs.list_for_workers(
        store.read("jobs"), store.read("worker_requests")
    )
    by_worker = assigned_jobs.selectExpr(
        "id", *HOST, "* EXCEPT (id, cluster_id, worker)"
    )
    return by_worker.withColumn("affinity", serialize_affinity("affinity"))


def job_info(spark: SparkSession, source: Source) -> DataFrame:
    """Return the job's state and a config summary for each lookup by uuid."""
    store = Store(spark, source)
    responses = jobs.info(store.read("jobs"), store.read("job_requests"))
    state_columns = (
        "status",
        "worker",
        "weight",
        "error",
        "pid",
        "enabled",
        "last_ping",
    )
    job_details = responses.selectExpr(
        "seq",
        *JOB,
        "outcome",
        *state_columns,
        "heartbeat",
        "n_spouts",
        "n_bolts",
        "source_url"
    )
    return job_details.withColumn("last_ping", epoch_millis("last_ping"))


def register_jobs(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Register a batch of job configs, quarantining malformed ones."""
    store = Store(spark, source)
    change = jobs.register(
        store.read("jobs"), store.read("job_requests"), store.last_id("jobs")
    )
    results = store.output(target, "register_jobs")
    results.write(jobs=change.table, job_log=change.history, rejected=change.rejected)
    return (
        results.read("jobs")
        .drop("error", "pid")
        .withColumn("enabled", is_set("enabled"))
    )


def assign_jobs(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    validity: timedelta = START_VALIDITY,
) -> DataFrame:
    """Assign jobs to workers, and send each worker a start message that expires after ``validity``."""
    store = Store(spark, source)
    change = jobs.assign(store.read("jobs"), store.read("job_requests"), validity)
    results = store.output(target, "assign_jobs", validity=validity)
    results.write(jobs=change.table, job_log=change.history, outbox=change.messages)
    return results.read("jobs").selectExpr(
        *JOB_ROW_COLUMNS, "last_ping", "error", "n_requests", "n_starts"
    )


def set_job_status(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply status updates, rejecting those from a worker that does not own the job."""
    store = Store(spark, source)
    change = jobs.set_status(store.read("jobs"), store.read("job_requests"))
    results = store.output(target, "set_job_status")
    results.write(jobs=change.table, job_log=change.history)
    return results.read("jobs").selectExpr(
        *JOB_ROW_COLUMNS, "error", "last_ping", "n_accepted", "n_refused"
    )


def set_job_pid(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Record each job's process id."""
    store = Store(spark, source)
    change = jobs.set_pid(store.read("jobs"), store.read("job_requests"))
    results = store.output(target, "set_job_pid")
    results.write(jobs=change.table, job_log=change.history)
    return results.read("jobs").selectExpr("id", *JOB, "pid", "last_ping", "n_requests")


def set_job_enabled(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Enable and disable jobs without changing their status."""
    store = Store(spark, source)
    registry = store.read("jobs").withColumn("was_enabled", is_set("enabled"))
    change = jobs.set_enabled(registry, store.read("job_requests"))
    results = store.output(target, "set_job_enabled")
    results.write(jobs=change.table, job_log=change.history)
    flags = ("enabled <> 0 AS enabled", "(enabled <> 0) <> was_enabled AS changed")
    return results.read("jobs").selectExpr(
        "id", *JOB, *flags, "n_requests", "status", "last_ping"
    )


def delete_jobs(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Delete the requested jobs regardless of status, and return the remaining jobs."""
    store = Store(spark, source)
    remaining = jobs.delete(store.read("jobs"), store.read("job_requests"))
    results = store.output(target, "delete_jobs")
    results.write_thinned(jobs=remaining)
    return results.read("jobs").drop("config")


def clear_job_errors(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Clear errors on failed jobs so they can be reassigned, and return the outcome of each request."""
    store = Store(spark, source)
    change = jobs.clear_errors(store.read("jobs"), store.read("job_requests"))
    store.output(target, "clear_job_errors").write(
        jobs=change.table, job_log=change.history, rejected=change.rejected
    )
    return change.outcomes


def stop_jobs(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Disable jobs, send stop or kill commands to their workers, and report whether each was delivered before expiry."""
    store = Store(spark, source)
    change = jobs.stop(store.read("jobs"), store.read("job_requests"))
    deliveries = delivery.with_bucketed_delivery(
        change.messages, store.read("heartbeats"), STOP_VALIDITY
    )
    results = store.output(target, "stop_jobs")
    results.write(
        jobs=change.table,
        job_log=change.history,
        outbox=change.messages,
        rejected=change.rejected,
    )
    return change.outcomes.selectExpr("seq", *JOB, "outcome").join(
        deliveries.drop("cluster_id", "created"), "seq", "left"
    )


def replay_job_requests(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Replay job requests of all types in order, and return the updated registry."""
    store = Store(spark, source)
    change = journals.replay_jobs(
        store.read("jobs"), store.read("job_requests"), store.last_id("jobs")
    )
    results = store.output(target, "replay_job_requests")
    results.write_thinned(
        jobs=change.table,
        job_log=change.history,
        outbox=change.messages,
        rejected=change.rejected,
    )
    return (
        results.read("jobs")
        .drop("id", "config", "is_new")
        .withColumn("enabled", is_set("enabled"))
    )


def config_components(spark: SparkSession, source: Source) -> DataFrame:
    """Count the usage of each source and stage implementation across registered jobs."""
    return configs.count_component_usage(Store(spark, source).read("jobs"))


def config_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Show which sources and stages each re-registration adds, removes or replaces."""
    store = Store(spark, source)
    return configs.diff_components(store.read("jobs"), store.read("job_requests"))


def config_graph_depths(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each stage's distance from a source, and detect unreachable stages and cycles."""
    return config_graphs.compute_component_depths(Store(spark, source).read("jobs"))
