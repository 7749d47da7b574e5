"""Group ordered rows into time intervals and expand intervals onto a time grid. Timelines must have a ``ts`` column."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions import Expression, as_column
from fleetledger.functions.times import (
    MICROSECOND,
    interval_lit,
    time_bucket_start,
    time_bucket_index,
)
from fleetledger.scale.keyed import aggregate_by_key
from fleetledger.scale.numbering import expand_range
from fleetledger.scale.timeline import Timeline, lead_value, forward_fill, lag_value


def sessionize(
    timeline: Timeline, max_gap: timedelta, **aggregates: Expression
) -> DataFrame:
    """Group rows at most ``max_gap`` apart into sessions, returning each one's key, ``started_at`` and aggregates.

    The aggregates can use ``previous_ts``, which is null in a session's first row.
    """
    timeline = timeline.scan(previous_ts=lag_value("ts"))
    timeline = timeline.derive(
        previous_ts=F.when(
            F.expr("ts - previous_ts") <= interval_lit(max_gap), F.col("previous_ts")
        )
    )
    timeline = timeline.scan(started_at=forward_fill("nvl2(previous_ts, NULL, ts)"))
    return aggregate_by_key(timeline.rows, [*timeline.key, "started_at"], **aggregates)


def group_consecutive_runs(
    timeline: Timeline, *columns: str, **aggregates: Expression
) -> DataFrame:
    """Return one row per run of consecutive rows with equal ``columns``, with the key, those columns and aggregates.

    ``start`` holds the order columns of the run's first row, and ``ended_at`` is when the next run starts, if any.
    """
    state_sql = f"struct({', '.join(columns)})"
    timeline = timeline.scan(_before=lag_value(state_sql), _next_ts=lead_value("ts"))
    timeline = timeline.scan(
        start=forward_fill(
            f"IF(_before <=> {state_sql}, NULL, struct({', '.join(timeline.order)}))"
        )
    )
    ended_at_sql = "IF(count(_next_ts) = count(*), max(_next_ts), NULL)"
    return aggregate_by_key(
        timeline.rows,
        [*timeline.key, "start", *columns],
        ended_at=ended_at_sql,
        **aggregates,
    )


def expand_to_time_grid(
    df: DataFrame,
    start: Expression,
    end: Expression,
    grid_start: datetime,
    grid_end: datetime,
    step: timedelta,
) -> DataFrame:
    """Repeat each row for every ``as_of`` on the grid from ``grid_start`` to ``grid_end`` with ``start <= as_of < end``.

    A null ``end`` means the interval is open-ended.
    """

    def get_last_index_before(boundary: Expression) -> Column:
        return time_bucket_index(
            grid_start, as_column(boundary) - interval_lit(MICROSECOND), step
        )

    min_index = F.greatest(get_last_index_before(start) + 1, F.lit(0))
    max_index = F.least(
        get_last_index_before(end), F.lit((grid_end - grid_start) // step)
    )
    return expand_range(df, min_index, max_index, "as_of").withColumn(
        "as_of", time_bucket_start(grid_start, "as_of", step)
    )
