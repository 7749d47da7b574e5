"""Job activity metrics derived from the job audit log. Rows are ordered by ``ts``, then ``id``."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.times import (
    DAY,
    micros_between,
    timestamp_lit,
    seconds_between,
)
from fleetledger.model import CLUSTER, HOST, JOB, LOG_ORDER, WAITING_TIMEOUT
from fleetledger.operators import periods
from fleetledger.scale.keyed import lookup, aggregate_by_key
from fleetledger.scale.timeline import Timeline, lead_value, forward_fill, running_sum
from fleetledger.sources.folders import materialize


def build_job_timeline(history: DataFrame, *columns: str) -> Timeline:
    """Build a timeline of the given audit log columns, keyed by job."""
    return Timeline.of(history.selectExpr(*JOB, *LOG_ORDER, *columns), JOB, LOG_ORDER)


def get_states_as_of(
    history: DataFrame, start: datetime, end: datetime, step: timedelta = DAY
) -> DataFrame:
    """Return each job's latest logged state at every ``step`` from ``start`` to ``end``, inclusive."""
    timeline = build_job_timeline(
        history.where(F.col("ts") <= timestamp_lit(end)),
        "status",
        "worker",
        "weight",
        "error",
        "enabled",
    )
    states = periods.expand_to_time_grid(
        timeline.scan(next_ts=lead_value("ts")).rows, "ts", "next_ts", start, end, step
    )
    return states.selectExpr(
        "as_of",
        *JOB,
        "id AS history_id",
        "status",
        "worker",
        "weight",
        "error",
        "enabled <> 0 AS enabled",
    )


def build_status_intervals(history: DataFrame) -> DataFrame:
    """Return the intervals in which a job's status and worker were unchanged. Each job's last one is open-ended."""
    runs = periods.group_consecutive_runs(
        build_job_timeline(history, "status", "worker"),
        "status",
        "worker",
        n_rows="count(*)",
    )
    return runs.selectExpr(
        "start.id AS first_id",
        *JOB,
        "status",
        "worker",
        "start.ts AS valid_from",
        "ended_at AS valid_to",
        "n_rows",
    )


def count_transitions(history: DataFrame) -> DataFrame:
    """Count job status transitions per cluster, with the mean time spent in the source status."""
    timeline = (
        build_job_timeline(history, "status")
        .run_starts("status")
        .scan(next=lead_value("struct(status, ts)"))
    )
    timeline = timeline.where("next IS NOT NULL").derive(
        stay=micros_between("ts", "next.ts")
    )
    transitions = timeline.rows.selectExpr(
        *JOB, "status AS from_status", "next.status AS to_status", "stay"
    )
    transition_key = ["cluster_id", "from_status", "to_status"]
    by_job = aggregate_by_key(
        transitions, [*transition_key, "uuid"], n="count(*)", stay_s="sum(stay) / 1e6"
    )
    counts = aggregate_by_key(
        by_job,
        transition_key,
        n_transitions="sum(n)",
        n_jobs="count(*)",
        stay_s="sum(stay_s)",
    )
    # Each window partition is small: one row per target status.
    share_sql = "n_transitions / sum(n_transitions) OVER (PARTITION BY cluster_id, from_status) AS share"
    return counts.selectExpr(
        "* EXCEPT (stay_s)", share_sql, "stay_s / n_transitions AS mean_stay_s"
    )


def compute_start_latency(
    history: DataFrame, slow_threshold: timedelta = WAITING_TIMEOUT
) -> DataFrame:
    """Per cluster, count the assignments followed by the job running on that worker and summarize their latency.

    Percentiles are exact. They use cumulative counts per latency, which avoids collecting the individual values.
    """
    timeline = build_job_timeline(history, "status", "worker").run_starts(
        "status", "worker"
    )
    timeline = timeline.scan(next=lead_value("struct(status, worker, ts)")).where(
        "status = 'waiting'"
    )
    has_started = F.expr("next.status = 'running' AND next.worker <=> worker")
    assignments = timeline.derive(
        latency=F.when(has_started, seconds_between("ts", "next.ts"))
    ).rows
    counts = materialize(
        aggregate_by_key(
            assignments,
            [*CLUSTER, "latency"],
            assigned="count(*)",
            started="count(latency)",
        )
    )
    cumulative_counts = (
        Timeline.of(counts, CLUSTER, ["latency"])
        .scan(reached=running_sum("started"))
        .rows
    )
    with_total = lookup(
        cumulative_counts,
        aggregate_by_key(counts, CLUSTER, total="sum(started)"),
        CLUSTER,
    )
    return aggregate_by_key(
        with_total,
        CLUSTER,
        n_assigned="sum(assigned)",
        n_started="sum(started)",
        n_slow=f"sum(IF(latency > {slow_threshold.total_seconds()}D, started, 0))",
        p50_s="min(IF(reached * 100 >= total * 50, latency, NULL))",
        p95_s="min(IF(reached * 100 >= total * 95, latency, NULL))",
        max_s="max(latency)",
    )


def find_outages(history: DataFrame) -> DataFrame:
    """Return one row per outage, from a job's first error until it next runs. No other status ends an outage."""
    is_down_sql = "CASE status WHEN 'error' THEN true WHEN 'running' THEN false END"
    timeline = build_job_timeline(history, "status", "worker", "error").scan(
        was_down=forward_fill(is_down_sql, include_current=False)
    )
    timeline = timeline.where("was_down OR status = 'error'")
    timeline = timeline.scan(
        onset=forward_fill("IF(was_down, NULL, struct(id, ts, worker, error))")
    )
    outages = aggregate_by_key(
        timeline.rows,
        [*JOB, "onset"],
        n_error_rows="count_if(status = 'error')",
        cleared_at="min(IF(status <> 'error', ts, NULL))",
        recovered_at="max(IF(status = 'running', ts, NULL))",
        recovered_on="max(IF(status = 'running', worker, NULL))",
    )
    onset_columns = (
        "onset.ts AS failed_at",
        "onset.worker AS failed_on",
        "onset.error",
    )
    flattened = outages.selectExpr(
        "onset.id AS first_id",
        *JOB,
        *onset_columns,
        "* EXCEPT (cluster_id, uuid, onset)",
    )
    return flattened.withColumn(
        "downtime_s", seconds_between("failed_at", "recovered_at")
    )


def crash_loops(history: DataFrame, max_gap: timedelta, min_failures: int) -> DataFrame:
    """Find sessions of at least ``min_failures`` failures at most ``max_gap`` apart. Consecutive errors count once."""
    failures = (
        build_job_timeline(history, "status", "worker", "error")
        .run_starts("status")
        .where("status = 'error'")
    )
    sessions = periods.sessionize(
        failures,
        max_gap,
        first_id="min_by(id, struct(ts, id))",
        ended_at="max(ts)",
        n_failures="count(*)",
        n_workers="count(DISTINCT worker)",
        last_error="max_by(error, struct(ts, id))",
    )
    return sessions.where(F.col("n_failures") >= min_failures).selectExpr(
        "first_id", "* EXCEPT (first_id)"
    )


def compute_peak_load(history: DataFrame, until: datetime) -> DataFrame:
    """Compute each worker's peak job concurrency before ``until``, when it first peaked, and its total workload."""
    timeline = build_job_timeline(
        history.where(F.col("ts") < timestamp_lit(until)), "status", "worker", "weight"
    )
    timeline = timeline.scan(ends=lead_value("ts")).derive(
        ends=F.coalesce("ends", timestamp_lit(until))
    )
    timeline = timeline.where(
        "status = 'running' AND worker <> '' AND ends > ts"
    ).derive(seconds=seconds_between("ts", "ends"))
    intervals = materialize(timeline.rows.drop("status"))
    load_deltas = intervals.selectExpr(
        "* EXCEPT (ts, ends)", "stack(2, ts, 1, ends, -1) AS (instant, step)"
    )
    # On timestamp ties, ends sort before starts so that adjacent intervals do not count as overlapping.
    loads = (
        Timeline.of(load_deltas, HOST, ["instant", "step", "id"])
        .scan(load=running_sum("step"))
        .rows
    )
    return aggregate_by_key(
        loads.where("step = 1"),
        HOST,
        peak_jobs="max(load)",
        peak_at="min_by(instant, struct(-load, instant))",
        n_jobs="count(DISTINCT uuid)",
        job_seconds="sum(seconds)",
        weight_seconds="sum(seconds * weight)",
    )
