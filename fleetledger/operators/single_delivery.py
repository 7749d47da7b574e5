"""Message delivery to workers that fetch one message per poll.

Each poll's result depends on what earlier polls consumed, so the final step is a sequential replay. Scans first split
the events into short, independent busy periods and prune the polls and messages that cannot affect the result.
"""

import heapq
from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame

from fleetledger.functions.times import epoch_micros, from_epoch_micros
from fleetledger.model import HOST
from fleetledger.operators.feeds import filter_polls
from fleetledger.scale.folds import replay
from fleetledger.scale.hot_keys import find_hot_keys
from fleetledger.scale.keyed import union_by_name, aggregate_by_key
from fleetledger.scale.timeline import (
    Timeline,
    forward_fill,
    running_count,
    running_max,
    running_min,
    running_sum,
)
from fleetledger.sources.folders import materialize


def deliver_one_per_poll(messages: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """Match each poll to the available message with the lowest ``seq``. Adds ``poll_seq`` and ``delivered_at``."""
    sends = messages.where("valid_until >= created")
    events = union_by_name(
        sends.selectExpr(
            *HOST, "seq", "created AS ts", "valid_until", "false AS is_poll"
        ),
        filter_polls(heartbeats).selectExpr(*HOST, "seq", "ts", "true AS is_poll"),
    )
    period_events = _split_busy_periods(
        Timeline.of(events, HOST, ["ts", "is_poll", "seq"], distinct=True)
    )
    if hot_keys := find_hot_keys(period_events, ["spell"]):
        cold_events, hot_events = hot_keys.separate(period_events)
        period_events = union_by_name(
            cold_events, _prune_undeliverable_messages(hot_events)
        )
    matches = replay(
        period_events, ["spell"], ["at", "is_poll", "seq"], _match_polls_to_messages
    )
    deliveries = matches.withColumn("delivered_at", from_epoch_micros("at"))
    return messages.join(
        deliveries.selectExpr("answer AS seq", "seq AS poll_seq", "delivered_at"),
        "seq",
        "left",
    )


def _split_busy_periods(timeline: Timeline) -> DataFrame:
    """Split each worker's sends and polls into independent busy periods (``spell``), dropping polls between them.

    Ignoring expiry, the queue length is the running balance of sends and polls minus its running minimum.
    Expiry only shortens a queue, so wherever that length is zero the actual queue is empty too. Timestamps are
    converted to epoch microseconds in ``at`` and ``until``.
    """
    timeline = timeline.derive(step="IF(is_poll, -1, 1)").scan(
        balance=running_sum("step"), horizon=running_max("valid_until")
    )
    timeline = timeline.scan(lowest=running_min("balance", include_current=False))
    timeline = timeline.derive(was_empty="balance - step = least(lowest, 0)")
    timeline = timeline.where("NOT is_poll OR NOT was_empty AND ts <= horizon").scan(
        spell=forward_fill("IF(was_empty, seq, NULL)")
    )
    timeline = timeline.derive(at=epoch_micros("ts"), until=epoch_micros("valid_until"))
    return materialize(
        timeline.rows.selectExpr("spell", "is_poll", "seq", "at", "until")
    )


def _prune_undeliverable_messages(events: DataFrame) -> DataFrame:
    """Keep only the first ``n`` messages available to the same ``n`` polls, since the rest can never be delivered."""
    messages = events.where("NOT is_poll")
    polls = events.where("is_poll")
    sweep_events = union_by_name(
        messages.selectExpr(
            "spell", "seq", "stack(2, at, 0, until, 2) AS (instant, phase)"
        ),
        polls.selectExpr("spell", "seq", "at AS instant", "1 AS phase"),
    )
    poll_counts = Timeline.of(
        sweep_events, ["spell"], ["instant", "phase", "seq"]
    ).scan(polls=running_count("phase = 1"))
    validity_windows = aggregate_by_key(
        poll_counts.rows.where("phase <> 1"),
        ["spell", "seq"],
        at="min(instant)",
        until="max(instant)",
        missed="min(polls)",
        chances="max(polls) - min(polls)",
    )
    by_poll_range = Timeline.of(
        materialize(validity_windows.where("chances > 0")),
        ["spell", "missed", "chances"],
        ["seq"],
    )
    candidates = (
        by_poll_range.scan(place=running_count())
        .where("place <= chances")
        .derive(is_poll="false")
        .rows
    )
    return materialize(union_by_name(polls, candidates.select(events.columns)))


def _match_polls_to_messages(events: Iterator[Any]) -> Iterator[tuple[Any, int | None]]:
    """Yield ``(poll, message seq)`` for each delivery, then ``(message, None)`` for each unexpired pending message."""
    pending: list[tuple[int, Any]] = []
    for event in events:
        if not event.is_poll:
            heapq.heappush(pending, (event.seq, event))
            continue
        while pending:
            seq, message = heapq.heappop(pending)
            if message.until >= event.at:
                yield event, seq
                break
    yield from ((message, None) for _, message in pending if message.until >= event.at)
