"""Analyses of the heartbeat feed, the largest table. All use event time (``ts``) to handle late-arriving data."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.times import (
    EPOCH,
    MINUTE,
    floor_timestamp,
    interval_lit,
    seconds_between,
    time_bucket_start,
    time_bucket_index,
)
from fleetledger.model import CLUSTER, HOST, WORKER_TIMEOUT
from fleetledger.operators import periods
from fleetledger.scale.keyed import union_by_name, aggregate_by_key
from fleetledger.scale.numbering import expand_range
from fleetledger.scale.timeline import Timeline, forward_fill, lag_value, running_max

# 2^14 buckets give a standard error of about 0.8% in 8 KB per sketch.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def sessionize_heartbeats(
    heartbeats: DataFrame, timeout: timedelta = WORKER_TIMEOUT
) -> DataFrame:
    """Return each worker's sessions, split at gaps longer than ``timeout``, with their counts and longest gap."""
    events = heartbeats.selectExpr(*HOST, "ts", "seq", "kind = 'poll' AS is_poll")
    return periods.sessionize(
        Timeline.of(events, HOST, ["ts", "seq"], distinct=True),
        timeout,
        last_seen="max(ts)",
        n_beats="count(*)",
        n_polls="count_if(is_poll)",
        max_gap_s=F.zeroifnull(F.max(seconds_between("previous_ts", "ts"))),
    )


def bucket_into_spans(
    heartbeats: DataFrame, timeout: timedelta = WORKER_TIMEOUT
) -> DataFrame:
    """Return each worker's first and last heartbeat (``started_at``, ``last_seen``) per ``timeout``-sized time bucket.

    No gap within a bucket can exceed the timeout, so this pre-aggregates even the busiest worker before the shuffle
    without missing any timeouts.
    """
    bucketed = heartbeats.withColumn("slot", floor_timestamp("ts", timeout))
    return aggregate_by_key(
        bucketed, [*HOST, "slot"], started_at="min(ts)", last_seen="max(ts)"
    ).drop("slot")


def merge_spans(spans: DataFrame, timeout: timedelta = WORKER_TIMEOUT) -> DataFrame:
    """Merge each worker's liveness spans that overlap or are at most ``timeout`` apart."""
    timeline = Timeline.of(spans, HOST, ["started_at", "last_seen"])
    timeline = timeline.scan(reach=running_max("last_seen", include_current=False))
    timeline = timeline.derive(
        continues=F.expr("started_at - reach") <= interval_lit(timeout)
    )
    timeline = timeline.scan(started_at=forward_fill("IF(continues, NULL, started_at)"))
    return aggregate_by_key(
        timeline.rows, [*HOST, "started_at"], last_seen="max(last_seen)"
    )


def compute_gaps(heartbeats: DataFrame) -> DataFrame:
    """Return each worker's distinct heartbeat timestamps, with the seconds since the previous one as ``gap_s``."""
    timeline = Timeline.of(
        heartbeats.selectExpr(*HOST, "ts"), HOST, ["ts"], distinct=True
    ).scan(before=lag_value("ts"))
    return timeline.derive(gap_s=seconds_between("before", "ts")).rows.drop("before")


def compute_gap_quantiles(heartbeats: DataFrame) -> DataFrame:
    """Compute the exact count, exact maximum and approximate percentiles of heartbeat gaps per cluster."""
    quantiles = f"percentile_approx(gap_s, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    gaps = compute_gaps(heartbeats).where("gap_s IS NOT NULL")
    stats = aggregate_by_key(
        gaps, CLUSTER, n_gaps="count(*)", max_s="max(gap_s)", q=quantiles
    )
    return stats.selectExpr(
        "* EXCEPT (q)", "q[0] AS p50_s", "q[1] AS p90_s", "q[2] AS p99_s"
    )


def estimate_active_workers(heartbeats: DataFrame) -> DataFrame:
    """Estimate the fleet's distinct workers per minute and over a trailing ten-minute window.

    The feed is scanned once to build one HyperLogLog sketch per minute. The ten-minute window merges those sketches.
    """
    by_minute = heartbeats.withColumn("minute", time_bucket_index(EPOCH, "ts", MINUTE))
    sketches = aggregate_by_key(
        by_minute,
        ["minute"],
        sketch=f"hll_sketch_agg(xxhash64(cluster_id, worker), {SKETCH_BITS})",
    )
    estimates = aggregate_by_key(
        expand_range(sketches, "minute", "minute + 9", "window"),
        ["window"],
        workers_1m="max(IF(minute = window, hll_sketch_estimate(sketch), NULL))",
        workers_10m="hll_sketch_estimate(hll_union_agg(sketch))",
    )
    active_windows = estimates.where("workers_1m IS NOT NULL").withColumn(
        "window", time_bucket_start(EPOCH, "window", MINUTE)
    )
    return active_windows.withColumnRenamed("window", "window_start")


def count_zombie_heartbeats(
    heartbeats: DataFrame, workers: DataFrame, requests: DataFrame
) -> DataFrame:
    """Count the heartbeats sent while the worker's registry status was ``dead``, ``unloaded`` or ``unknown``."""
    status_updates = requests.where(
        "op = 'register' OR op = 'set_status' AND arg IS NOT NULL"
    )
    events = union_by_name(
        # Stored rows have a null ts and sort first. Among them, the lowest id sorts last and takes precedence.
        workers.selectExpr(
            "cluster_id",
            "name AS worker",
            "~id AS seq",
            "status",
            "true AS known",
            "false AS is_beat",
        ),
        status_updates.selectExpr(
            "cluster_id",
            "name AS worker",
            "seq",
            "ts",
            "IF(op = 'register', 'alive', arg) AS status",
            "IF(op = 'register', true, NULL) AS known",
            "false AS is_beat",
        ),
        heartbeats.selectExpr(*HOST, "seq", "ts", "true AS is_beat"),
    )
    timeline = Timeline.of(events, HOST, ["ts", "is_beat", "seq"], distinct=True)
    timeline = timeline.scan(status=forward_fill("status"), known=forward_fill("known"))
    timeline = timeline.where(
        "is_beat AND (known IS NULL OR status IN ('dead', 'unloaded'))"
    )
    zombie_heartbeats = timeline.derive(held_as="IF(known, status, 'unknown')").rows
    return aggregate_by_key(
        zombie_heartbeats,
        [*HOST, "held_as"],
        n_beats="count(*)",
        first_ts="min(ts)",
        last_ts="max(ts)",
    )
