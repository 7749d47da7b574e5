"""Job placement analysis: load per worker and worker affinity constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.fields import affinity_names
from fleetledger.model import CLUSTER, JOB, WORKER
from fleetledger.scale.graphs import connected_components
from fleetledger.scale.keyed import (
    flag_members,
    lookup,
    union_by_name,
    aggregate_by_key,
)
from fleetledger.sources.folders import materialize


def compute_worker_load(workers: DataFrame, jobs: DataFrame) -> DataFrame:
    """Aggregate waiting and running jobs per live worker and compute its load relative to the cluster mean."""
    live_workers = workers.where("status = 'alive'").selectExpr(
        *WORKER, "true AS alive"
    )
    active_jobs = jobs.where("status IN ('waiting', 'running')").selectExpr(
        "cluster_id", "worker AS name", "weight"
    )
    aggs = {"n_jobs": "count(weight)", "total_weight": "zeroifnull(sum(weight))"}
    loads = (
        aggregate_by_key(
            union_by_name(live_workers, active_jobs),
            WORKER,
            alive="bool_or(alive)",
            **aggs,
        )
        .where("alive")
        .drop("alive")
    )
    cluster_means = aggregate_by_key(loads, CLUSTER, cluster_mean="avg(total_weight)")
    return lookup(loads, cluster_means, CLUSTER).selectExpr(
        "*", "try_divide(total_weight, cluster_mean) AS load_ratio"
    )


def _filter_jobs_with_affinity(jobs: DataFrame) -> DataFrame:
    """Return jobs with a non-empty affinity list, adding its distinct worker names as ``allowed``."""
    with_affinity = jobs.where("worker_affinity <> ''")
    return with_affinity.withColumn(
        "allowed", F.array_distinct(affinity_names("worker_affinity"))
    ).where("size(allowed) > 0")


def find_affinity_violations(jobs: DataFrame, workers: DataFrame) -> DataFrame:
    """Find jobs on a disallowed worker (``misplaced``) and enabled jobs with no live allowed worker (``stranded``)."""
    is_misplaced = "status IN ('waiting', 'running') AND worker <> '' AND NOT array_contains(allowed, worker)"
    job_columns = ("id", *JOB, "worker")
    affinities = _filter_jobs_with_affinity(jobs).selectExpr(
        "*", f"({is_misplaced}) IS TRUE AS misplaced"
    )
    affinities = affinities.selectExpr(
        *job_columns, "enabled", "misplaced", "explode(allowed) AS name"
    )
    with_liveness = flag_members(
        affinities, workers.where("status = 'alive'"), WORKER, "alive"
    )
    aggs = {
        "n_allowed": "CAST(count(*) AS int)",
        "n_alive": "CAST(count_if(alive) AS int)",
    }
    worker_counts = aggregate_by_key(
        with_liveness, [*job_columns, "enabled", "misplaced"], **aggs
    )
    flagged = worker_counts.selectExpr(
        *job_columns, *aggs, "misplaced", "enabled <> 0 AND n_alive = 0 AS stranded"
    )
    return flagged.where("misplaced OR stranded")


def find_affinity_pools(jobs: DataFrame) -> DataFrame:
    """Group workers into pools: connected components of the affinity graph, each labeled by its minimum name."""
    # An edge from each name to the minimum name in its list yields the same components as all pairwise edges.
    affinities = _filter_jobs_with_affinity(jobs).selectExpr(
        "cluster_id", "allowed", "array_min(allowed) AS node"
    )
    edges = materialize(
        affinities.selectExpr(
            "cluster_id", "node AS a", "explode(allowed) AS b"
        ).distinct()
    )
    list_counts = aggregate_by_key(affinities, [*CLUSTER, "node"], n_lists="count(*)")
    members = connected_components(edges, CLUSTER).join(
        list_counts, [*CLUSTER, "node"], "left"
    )
    members = materialize(
        members.selectExpr("cluster_id", "node AS name", "root AS pool", "n_lists")
    )
    pool_key = [*CLUSTER, "pool"]
    pool_sizes = aggregate_by_key(
        members, pool_key, pool_size="count(*)", pool_jobs="sum(n_lists)"
    )
    return lookup(members, pool_sizes, pool_key).selectExpr(
        *WORKER, "pool", "pool_size", "pool_jobs"
    )
