"""Cross-registry integrity checks and summaries that the store itself does not enforce or compute."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.predicates import differing_fields
from fleetledger.functions.times import timestamp_lit
from fleetledger.model import (
    CLUSTER,
    HOST,
    JOB,
    JOB_STATUSES,
    LEADERSHIP_STATUSES,
    VERSION_SETTING,
    WORKER,
    WORKER_STATUSES,
)
from fleetledger.operators.history import TRACKED_JOB_COLUMNS
from fleetledger.operators.validation import flag_duplicates, explode_failed_checks
from fleetledger.scale.keyed import (
    flag_members,
    lookup,
    union_by_name,
    aggregate_by_key,
)


def find_registry_violations(
    workers: DataFrame, jobs: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return one row per record and violation: duplicate key, invalid status, missing worker or multiple leaders."""
    worker_keys = workers.selectExpr("cluster_id", "name AS worker")
    leader_conflicts = aggregate_by_key(
        workers.where("lstatus = 'leader'"), CLUSTER, contested="min(name) <> max(name)"
    )
    worker_violations = explode_failed_checks(
        lookup(
            flag_duplicates(workers, WORKER, "repeated"),
            leader_conflicts.where("contested"),
            CLUSTER,
        ),
        duplicate_key="repeated",
        bad_status=f"status NOT IN {WORKER_STATUSES}",
        bad_lstatus=f"lstatus NOT IN {LEADERSHIP_STATUSES}",
        many_leaders="lstatus = 'leader' AND contested",
    )
    job_violations = explode_failed_checks(
        flag_members(
            flag_duplicates(jobs, JOB, "repeated"), worker_keys, HOST, "registered"
        ),
        duplicate_key="repeated",
        bad_status=f"status NOT IN {JOB_STATUSES}",
        no_worker="status IN ('waiting', 'running') AND coalesce(worker, '') = ''",
        unknown_worker="worker <> '' AND NOT registered",
    )
    message_violations = explode_failed_checks(
        flag_members(messages, worker_keys, HOST, "registered"),
        unknown_worker="NOT registered",
    )
    violations = (
        ("workers", worker_violations, "name"),
        ("jobs", job_violations, "uuid"),
        ("messages", message_violations, "worker"),
    )
    return union_by_name(
        *(
            df.selectExpr(
                f"'{table}' AS table_name",
                "id",
                "problem",
                "cluster_id",
                f"{subject_col} AS subject",
            )
            for table, df, subject_col in violations
        )
    )


def reconcile_jobs(jobs: DataFrame, job_history: DataFrame) -> DataFrame:
    """Return jobs whose registry row differs from their latest history row (``drift``), or that lack either row."""
    compared_cols = (*TRACKED_JOB_COLUMNS, "pid")
    state_expr = f"struct(id, {', '.join('enabled <> 0 AS enabled' if name == 'enabled' else name for name in compared_cols)})"
    registered = aggregate_by_key(jobs, JOB, stored=f"min_by({state_expr}, id)")
    joined = registered.join(
        aggregate_by_key(job_history, JOB, logged=f"max_by({state_expr}, id)"),
        list(JOB),
        "full",
    )
    findings = joined.withColumn(
        "fields", differing_fields("stored", "logged", compared_cols)
    ).selectExpr(
        *JOB,
        """CASE WHEN logged IS NULL THEN 'no_history'
                WHEN stored IS NULL THEN 'deleted'
                WHEN fields <> '' THEN 'drift' END AS finding""",
        "stored.id AS job_id",
        "logged.id AS history_id",
        "IF(finding = 'drift', fields, NULL) AS differs",
    )
    return findings.where("finding IS NOT NULL")


def summarize_clusters(
    workers: DataFrame, jobs: DataFrame, messages: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the worker, job and message counts and the leader of each cluster."""
    worker_stats = aggregate_by_key(
        workers,
        CLUSTER,
        n_workers="count(*)",
        n_alive="count_if(status = 'alive')",
        n_leaders="count_if(lstatus = 'leader')",
        leader="max(IF(lstatus = 'leader', name, NULL))",
    )
    job_stats = aggregate_by_key(
        jobs,
        CLUSTER,
        n_jobs="count(*)",
        n_enabled="count_if(enabled <> 0)",
        n_running="count_if(status = 'running')",
        n_failed="count_if(status = 'error')",
        running_weight="sum(IF(status = 'running', weight, 0))",
    )
    is_unexpired = F.col("valid_until") >= timestamp_lit(as_of)
    message_stats = aggregate_by_key(
        messages,
        CLUSTER,
        n_queued=F.count_if(is_unexpired),
        n_expired=F.count_if(~is_unexpired),
    )
    return (
        worker_stats.join(job_stats, "cluster_id", "full")
        .join(message_stats, "cluster_id", "full")
        .fillna(0)
    )


def with_stored_version(clusters: DataFrame, settings: DataFrame) -> DataFrame:
    """Add ``db_version``, the raw string value of each cluster's version setting."""
    versions = settings.where(F.col("name") == VERSION_SETTING).selectExpr(
        "cluster_id", "value AS db_version"
    )
    return clusters.join(versions, "cluster_id", "left")
