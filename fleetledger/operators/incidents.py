"""Analyze worker deaths and their impact using the worker and job audit logs.

Deaths are matched to jobs and to each other by unioning them into shared timelines. This avoids a Cartesian product of
each worker's deaths and all the jobs it ever ran.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.times import interval_lit, seconds_between
from fleetledger.model import CLUSTER, HOST, WORKER
from fleetledger.operators import periods
from fleetledger.operators.job_activity import build_job_timeline
from fleetledger.operators.worker_activity import find_deaths, build_worker_timeline
from fleetledger.scale.graphs import find_roots
from fleetledger.scale.keyed import lookup, union_by_name, aggregate_by_key
from fleetledger.scale.numbering import expand_range
from fleetledger.scale.timeline import (
    Timeline,
    lead_value,
    forward_fill,
    lag_value,
    running_count,
    running_max,
    backward_fill,
)
from fleetledger.session import run_in_parallel
from fleetledger.sources.folders import materialize

# Block size for the range join between a worker's deaths and its job intervals.
DEATHS_PER_BLOCK = 256


def mass_outages(
    worker_history: DataFrame, max_gap: timedelta, min_workers: int
) -> DataFrame:
    """Find sequences of deaths at most ``max_gap`` apart that affect at least ``min_workers`` workers in a cluster."""
    timeline = build_worker_timeline(worker_history, "status").scan(
        before=lag_value("status")
    )
    timeline = timeline.derive(
        joins="before IS NULL", dies="status = 'dead' AND NOT (before <=> 'dead')"
    )
    events = materialize(
        timeline.where("joins OR dies").rows.selectExpr(
            *WORKER, "ts", "id", "joins", "dies"
        )
    )
    # Deaths sort last on timestamp ties, so the count at an incident's last death includes every worker known by then.
    deaths = (
        Timeline.of(events, CLUSTER, ["ts", "dies", "id"])
        .scan(known=running_count("joins"))
        .where("dies")
    )
    incidents = periods.sessionize(
        deaths,
        max_gap,
        ended_at="max(ts)",
        n_deaths="count(*)",
        n_workers="count(DISTINCT name)",
        n_known="max(known)",
    )
    return incidents.where(F.col("n_workers") >= min_workers).selectExpr(
        "*", "n_workers / n_known AS share"
    )


def _materialize_deaths(worker_history: DataFrame) -> DataFrame:
    return materialize(
        find_deaths(worker_history).selectExpr(
            "cluster_id", "name AS worker", "ts", "id"
        )
    )


def failover_times(worker_history: DataFrame, job_history: DataFrame) -> DataFrame:
    """Return the jobs that were running on a worker just before each death, with when and where they resumed."""
    deaths, intervals = run_in_parallel(
        job_history.sparkSession,
        lambda: _materialize_deaths(worker_history),
        lambda: _build_running_intervals(job_history),
    )
    # Number each worker's deaths in time order. The running counts at an interval's endpoints bound the deaths it covers.
    endpoints = intervals.selectExpr(
        *HOST,
        "id",
        "uuid",
        "resumed",
        "false AS is_death",
        "explode(array(ts, ends)) AS ts",
    )
    events = union_by_name(deaths.selectExpr("*", "true AS is_death"), endpoints)
    events = events.selectExpr(
        "*", "ts IS NULL AS open_ended", "NOT is_death AS after_deaths"
    )
    timeline = Timeline.of(events, HOST, ["open_ended", "ts", "after_deaths", "id"])
    with_counts = materialize(timeline.scan(death_no=running_count("is_death")).rows)
    death_ranges = aggregate_by_key(
        with_counts.where("NOT is_death"),
        [*HOST, "id", "uuid", "resumed"],
        first="min(death_no) + 1",
        last="max(death_no)",
    )
    numbered_deaths = with_counts.where("is_death").selectExpr(
        *HOST, "death_no", "id AS death_id", "ts AS died_at"
    )
    resume_columns = ("resumed.ts AS resumed_at", "resumed.worker AS resumed_on")
    affected_jobs = _join_intervals_to_deaths(death_ranges, numbered_deaths).selectExpr(
        "death_id", "uuid", *HOST, "died_at", *resume_columns
    )
    return affected_jobs.withColumn(
        "failover_s", seconds_between("died_at", "resumed_at")
    )


def _join_intervals_to_deaths(
    intervals: DataFrame, numbered_deaths: DataFrame
) -> DataFrame:
    """Range join each interval to its worker's deaths with ``death_no`` between ``first`` and ``last``, inclusive.

    A busy worker that dies repeatedly produces far more pairs than both logs have rows, so intervals are joined to
    whole blocks of deaths and the pairs are exploded only after the last shuffle.
    """
    bucketed_deaths = numbered_deaths.withColumn(
        "block", F.expr(f"death_no DIV {DEATHS_PER_BLOCK}")
    )
    blocks = aggregate_by_key(
        bucketed_deaths,
        [*HOST, "block"],
        deaths="sort_array(collect_list(struct(death_no, death_id, died_at)))",
    )
    block_bounds = (f"{bound} DIV {DEATHS_PER_BLOCK}" for bound in ("first", "last"))
    bucketed_intervals = expand_range(
        intervals.where("first <= last"), *block_bounds, "block"
    )
    # A sort-merge join keeps each block's pairs adjacent, so the repeated death values compress well when written.
    joined = lookup(bucketed_intervals, blocks.hint("merge"), [*HOST, "block"], "inner")
    start = "greatest(first, deaths[0].death_no)"
    deaths_in_range = (
        f"slice(deaths, {start} - deaths[0].death_no + 1, last - {start} + 1)"
    )
    return joined.selectExpr(*intervals.columns, f"inline({deaths_in_range})")


def _build_running_intervals(job_history: DataFrame) -> DataFrame:
    """Return each running row with the time of the job's next row (``ends``) and its next running row (``resumed``)."""
    next_run = backward_fill(
        "IF(status = 'running', struct(ts, worker), NULL)", include_current=False
    )
    timeline = build_job_timeline(job_history, "status", "worker").scan(
        ends=lead_value("ts"), resumed=next_run
    )
    intervals = timeline.where(
        "status = 'running' AND worker IS NOT NULL AND NOT (ends <=> ts)"
    ).rows
    return materialize(intervals.drop("status"))


def failure_cascades(
    worker_history: DataFrame, job_history: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Link each worker death to the latest death, at most ``max_gap`` earlier, after which a job failed over to it.

    The links form trees. Each death is returned with its ``parent_id``, ``root_id``, ``depth`` and the size of its tree.
    """
    deaths, reassignments = run_in_parallel(
        job_history.sparkSession,
        lambda: _materialize_deaths(worker_history),
        lambda: _moves(job_history),
    )

    # As-of join each reassignment to the latest death of its source worker, including one at the same timestamp.
    source_events = union_by_name(
        deaths.selectExpr("*", "false AS is_move"),
        reassignments.selectExpr("*", "true AS is_move"),
    )
    timeline = Timeline.of(source_events, HOST, ["ts", "is_move", "id"]).scan(
        cause=forward_fill("IF(is_move, NULL, struct(ts, id))")
    )
    failovers = timeline.where(
        F.col("is_move") & (F.expr("ts - cause.ts") < interval_lit(max_gap))
    ).rows
    failovers = failovers.selectExpr(
        "cluster_id", "receiver AS worker", "ts", "id", "is_move", "cause"
    )

    # For each death, take the latest cause among the earlier failovers to that worker.
    receiver_events = materialize(
        union_by_name(deaths.selectExpr("*", "false AS is_move"), failovers)
    )
    timeline = (
        Timeline.of(receiver_events, HOST, ["ts", "is_move", "id"])
        .scan(cause=running_max("cause"))
        .where("NOT is_move")
    )
    timeline = timeline.derive(
        parent=F.when(
            F.expr("ts - cause.ts") <= interval_lit(max_gap), F.expr("cause.id")
        )
    )
    nodes = materialize(
        timeline.rows.selectExpr(
            "id AS node", "cluster_id", "worker AS name", "ts AS died_at", "parent"
        )
    )

    with_roots = nodes.join(
        find_roots(nodes.where("parent IS NOT NULL")), "node", "left"
    ).selectExpr(
        "node AS death_id",
        *WORKER,
        "died_at",
        "parent AS parent_id",
        "coalesce(root, node) AS root_id",
        "zeroifnull(depth) AS depth",
    )
    cascade_sizes = aggregate_by_key(with_roots, ["root_id"], cascade_size="count(*)")
    return lookup(with_roots, cascade_sizes, ["root_id"]).selectExpr(
        *with_roots.columns, "cascade_size"
    )


def _moves(job_history: DataFrame) -> DataFrame:
    """Return the rows in which a job is reassigned from ``worker`` to ``receiver``."""
    timeline = build_job_timeline(job_history, "worker AS receiver").scan(
        worker=lag_value("receiver")
    )
    return materialize(timeline.where("worker <> receiver").rows.drop("uuid"))
