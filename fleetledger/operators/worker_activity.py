"""Uptime and leadership metrics from the worker audit log. Rows are ordered by ``ts``, then ``id``."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.times import (
    DAY,
    micros_between,
    time_bucket_start,
    time_bucket_index,
)
from fleetledger.model import CLUSTER, LOG_ORDER, WORKER
from fleetledger.operators import periods
from fleetledger.scale.keyed import aggregate_by_key
from fleetledger.scale.numbering import expand_range
from fleetledger.scale.timeline import (
    Timeline,
    lead_value,
    lag_value,
    running_count,
    running_sum,
)
from fleetledger.sources.folders import materialize


def build_worker_timeline(history: DataFrame, *columns: str) -> Timeline:
    """Build a per-worker timeline of the given audit log columns."""
    return Timeline.of(
        history.selectExpr(*WORKER, *LOG_ORDER, *columns), WORKER, LOG_ORDER
    )


def find_deaths(history: DataFrame) -> DataFrame:
    """Return the rows where a worker transitions to ``dead``, ignoring consecutive repeats of that status."""
    return (
        build_worker_timeline(history, "status")
        .run_starts("status")
        .where("status = 'dead'")
        .rows.drop("status")
    )


def compute_daily_availability(
    history: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute each worker's observed seconds, uptime and death count per day since it first appeared."""
    origin = datetime.combine(first_day, time())
    intervals = (
        build_worker_timeline(history, "status")
        .run_starts("status")
        .scan(ends=lead_value("ts"))
        .rows
    )
    first_bucket = F.greatest(time_bucket_index(origin, "ts", DAY), F.lit(0))
    last_bucket = F.least(
        time_bucket_index(origin, "ends", DAY), F.lit((last_day - first_day).days)
    )
    day_bounds = {
        "dawn": time_bucket_start(origin, "day", DAY),
        "dusk": time_bucket_start(origin, "day + 1", DAY),
    }
    daily_intervals = expand_range(
        intervals, first_bucket, last_bucket, "day"
    ).withColumns(day_bounds)
    daily_intervals = daily_intervals.withColumns(
        {
            "log_day": F.expr("CAST(dawn AS date)"),
            "micros": micros_between("greatest(ts, dawn)", "least(ends, dusk)"),
        }
    )
    return aggregate_by_key(
        daily_intervals,
        [*WORKER, "log_day"],
        known_s="sum(micros) / 1e6",
        alive_s="sum(IF(status = 'alive', micros, 0)) / 1e6",
        availability="alive_s / known_s",
        n_deaths="count_if(status = 'dead' AND ts >= dawn)",
    )


def leader_terms(history: DataFrame) -> DataFrame:
    """Return each continuous leadership term, numbered within its cluster, with its end status and previous leader."""
    timeline = build_worker_timeline(
        history, "status", "lstatus = 'leader' AS leads"
    ).run_starts("leads")
    terms = materialize(
        timeline.scan(after=lead_value("struct(ts, status)"))
        .where("leads")
        .rows.drop("status", "leads")
    )
    numbered = Timeline.of(terms, CLUSTER, LOG_ORDER).scan(
        term_no=running_count(), previous_leader=lag_value("name")
    )
    end_columns = ("after.ts AS ended_at", "after.status AS end_status")
    return numbered.rows.selectExpr(
        "id AS first_id",
        *WORKER,
        "term_no",
        "ts AS started_at",
        *end_columns,
        "previous_leader"
    )


def leadership_faults(history: DataFrame) -> DataFrame:
    """Find periods when a cluster had no live leader (``leaderless``) or more than one (``split``)."""
    timeline = build_worker_timeline(
        history, "IF(status = 'alive' AND lstatus = 'leader', 1, 0) AS leads"
    )
    transitions = (
        timeline.scan(led=lag_value("leads")).where("NOT (led <=> leads)").rows
    )
    deltas = materialize(
        aggregate_by_key(
            transitions, [*CLUSTER, "ts"], shift="sum(leads - zeroifnull(led))"
        )
    )
    leader_counts = Timeline.of(deltas, CLUSTER, ["ts"]).scan(
        leaders=running_sum("shift")
    )
    classified = leader_counts.derive(
        fault="CASE WHEN leaders = 0 THEN 'leaderless' WHEN leaders > 1 THEN 'split' END"
    )
    faults = periods.group_consecutive_runs(
        classified, "fault", max_leaders="max(leaders)"
    ).where("fault IS NOT NULL")
    return faults.selectExpr(
        "cluster_id", "start.ts AS started_at", "fault", "ended_at", "max_leaders"
    )
