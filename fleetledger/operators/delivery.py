"""Command queue delivery over time, where each poll consumes all of a worker's pending messages."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.times import (
    MICROSECOND,
    floor_timestamp,
    interval_lit,
    timestamp_lit,
    seconds_between,
)
from fleetledger.model import HOST, SHUTDOWN_VALIDITY
from fleetledger.operators import periods
from fleetledger.operators.feeds import filter_polls
from fleetledger.scale.keyed import (
    forward_asof_join,
    flag_members,
    lookup,
    union_by_name,
    aggregate_by_key,
)
from fleetledger.scale.numbering import assign_next_ids
from fleetledger.scale.timeline import Timeline, running_count
from fleetledger.sources.folders import materialize

MESSAGE_KEY = ("origin", "ref_id")


class DeliveryResult(NamedTuple):
    """Delivered messages with their content, undelivered messages with their outcome, and the remaining queue."""

    deliveries: DataFrame
    undelivered: DataFrame
    remaining: DataFrame


def with_delivery(
    messages: DataFrame, heartbeats: DataFrame, key_cols: Sequence[str] = MESSAGE_KEY
) -> DataFrame:
    """Add ``delivered_at``: the time of the recipient's first poll between ``created`` and ``valid_until``, if any."""
    return forward_asof_join(
        messages,
        filter_polls(heartbeats),
        HOST,
        "created",
        "valid_until",
        "delivered_at",
        key_cols,
    )


def with_bucketed_delivery(
    messages: DataFrame, heartbeats: DataFrame, max_ttl: timedelta
) -> DataFrame:
    """Apply :func:`with_delivery` to a small set of messages that are valid for at most ``max_ttl``.

    Each message spans at most two time buckets of that length, so only the polls in those buckets need to be sorted.
    """
    endpoints = messages.selectExpr(*HOST, "explode(array(created, valid_until)) AS ts")
    bucket = floor_timestamp("ts", max_ttl).alias("slot")
    message_buckets = endpoints.select(*HOST, bucket).distinct()
    candidate_polls = lookup(
        filter_polls(heartbeats).select("*", bucket),
        message_buckets,
        [*HOST, "slot"],
        "left_semi",
    )
    return with_delivery(
        messages, materialize(candidate_polls.selectExpr(*HOST, "ts", "kind")), ["seq"]
    )


def union_in_flight_messages(queue: DataFrame, outgoing: DataFrame) -> DataFrame:
    """Union stored and newly sent messages, keyed by ``origin`` and ``ref_id``."""
    return union_by_name(
        queue.selectExpr("'stored' AS origin", "id AS ref_id", "* EXCEPT (id)"),
        outgoing.selectExpr("'sent' AS origin", "seq AS ref_id", "* EXCEPT (seq)"),
    )


def deliver(
    queue: DataFrame,
    outgoing: DataFrame,
    heartbeats: DataFrame,
    as_of: datetime,
    last_id: int | None = None,
) -> DeliveryResult:
    """Deliver each message at its worker's first poll while it is valid. Messages pending at ``as_of`` stay queued.

    ``outcome`` is ``delivered``, ``expired`` or ``queued``. ``queue_pos`` orders the messages within a poll: stored
    messages first, then by ``ref_id``. Message content is excluded from both sorts and joined back at the end.
    """
    messages = union_in_flight_messages(queue, outgoing).drop("content")
    is_expired = F.col("valid_until") < timestamp_lit(as_of)
    outcome = (
        F.when(F.isnotnull("delivered_at"), "delivered")
        .when(is_expired, "expired")
        .otherwise("queued")
    )
    classified = materialize(
        with_delivery(messages, heartbeats).withColumn("outcome", outcome)
    )

    def with_contents(df: DataFrame) -> DataFrame:
        """Join content back separately per origin, so sent messages need no shuffle beyond their deduplication."""
        sources = (
            ("stored", queue.select("id", "content")),
            ("sent", outgoing.select("seq", "content")),
        )
        join_inputs = (
            (df.where(F.col("origin") == origin), contents.toDF("ref_id", "content"))
            for origin, contents in sources
        )
        # Force a sort-merge join: content compresses so well in Parquet that Spark would broadcast millions of rows.
        return union_by_name(
            *(
                origin_df.join(contents.hint("merge"), "ref_id")
                for origin_df, contents in join_inputs
            )
        )

    delivered = classified.where("outcome = 'delivered'").selectExpr(
        "*", "origin = 'sent' AS sent"
    )
    timeline = Timeline.of(delivered, [*HOST, "delivered_at"], ["sent", "ref_id"]).scan(
        queue_pos=running_count()
    )

    queued = classified.where("outcome = 'queued'")
    remaining = union_by_name(
        queued.where("origin = 'stored'").selectExpr("*", "ref_id AS id"),
        assign_next_ids(queued.where("origin = 'sent'"), "ref_id", queue, last_id),
    )
    undelivered = classified.where("outcome <> 'delivered'")
    return DeliveryResult(
        with_contents(timeline.rows.drop("sent")),
        undelivered,
        with_contents(remaining).select(queue.columns),
    )


def trace_shutdowns(
    commands: DataFrame, workers: DataFrame, requests: DataFrame, heartbeats: DataFrame
) -> DataFrame:
    """Match each shutdown command to its delivery and to the worker's subsequent ``unloaded`` status report."""
    reports = requests.where(
        "op = 'set_status' AND arg = 'unloaded'"
    ).withColumnRenamed("name", "worker")
    delivered = materialize(
        with_bucketed_delivery(commands, heartbeats, SHUTDOWN_VALIDITY)
    )
    traced = forward_asof_join(
        delivered, reports, HOST, "delivered_at", None, "unloaded_at"
    )
    outcome = """
        CASE WHEN delivered_at IS NULL THEN 'undelivered'
             WHEN unloaded_at IS NULL THEN 'delivered'
             ELSE 'unloaded' END AS outcome"""
    registered_workers = workers.withColumnRenamed("name", "worker")
    return flag_members(traced, registered_workers, HOST, "registered").selectExpr(
        "*", outcome
    )


def compute_backlog(
    messages: DataFrame,
    heartbeats: DataFrame,
    start: datetime,
    end: datetime,
    step: timedelta,
) -> DataFrame:
    """Compute each cluster's queue depth, recipient count and oldest message age at each step from ``start`` to ``end``."""
    deliveries = with_delivery(messages.drop("cmd", "content"), heartbeats)
    dequeued_at = F.least(
        "delivered_at", F.col("valid_until") + interval_lit(MICROSECOND)
    )
    pending = periods.expand_to_time_grid(
        deliveries, "created", dequeued_at, start, end, step
    )
    worker_backlog = aggregate_by_key(
        pending, [*HOST, "as_of"], n="count(*)", oldest="min(created)"
    )
    oldest_s = seconds_between("min(oldest)", "as_of")
    return aggregate_by_key(
        worker_backlog,
        ["cluster_id", "as_of"],
        n_pending="sum(n)",
        n_workers="count(*)",
        oldest_s=oldest_s,
    )
