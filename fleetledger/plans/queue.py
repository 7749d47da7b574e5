"""Jobs that query and update the command queue."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetledger.functions.times import MINUTE, timestamp_lit
from fleetledger.model import FEED_END, HOST, SNAPSHOT_AT, START_VALIDITY
from fleetledger.operators import (
    delivery,
    feeds,
    jobs,
    messages,
    single_delivery,
    workers,
)
from fleetledger.scale.keyed import union_by_name
from fleetledger.scale.numbering import assign_next_ids
from fleetledger.scale.sizing import spread
from fleetledger.sources.folders import materialize
from fleetledger.sources.store import Source, Store


def list_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Return all queued messages with decoded content, including expired ones, without consuming them."""
    queue = messages.decode(spread(Store(spark, source).read("messages")))
    return queue.withColumnsRenamed({"worker": "name", "content": "data"})


def enqueue_messages(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    last_id: int | None = None,
) -> DataFrame:
    """Enqueue sent commands in arrival order, and return the whole queue. Only the new messages are written.

    Ids of messages drained by earlier jobs are not reused. Pass ``last_id`` to account for messages drained externally.
    """
    store = Store(spark, source)
    outgoing, rejected = messages.build_outgoing_messages(
        store.read("message_sends"), calendar_years=True
    )
    new_messages = _numbered(store, outgoing, last_id)
    results = store.output(target, "enqueue_messages", last_id=last_id)
    results.write(messages_added=new_messages, rejected=rejected)
    return store.after(results).read("messages")


def enqueue_shutdowns(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    last_id: int | None = None,
) -> DataFrame:
    """Enqueue a shutdown command for each worker shutdown request."""
    store = Store(spark, source)
    new_messages = _numbered(
        store, messages.build_shutdown_commands(store.read("worker_requests")), last_id
    )
    results = store.output(target, "enqueue_shutdowns", last_id=last_id)
    results.write(messages_added=new_messages)
    return store.after(results).read("messages")


def enqueue_starts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    last_id: int | None = None,
    validity: timedelta = START_VALIDITY,
) -> DataFrame:
    """Enqueue a start command for each assignment of a known job."""
    store = Store(spark, source)
    start_commands = jobs.assign(
        store.read("jobs"), store.read("job_requests"), validity
    ).messages
    new_messages = _numbered(store, start_commands, last_id)
    results = store.output(target, "enqueue_starts", last_id=last_id, validity=validity)
    results.write(messages_added=new_messages)
    return store.after(results).read("messages")


def _numbered(store: Store, outgoing: DataFrame, last_id: int | None) -> DataFrame:
    max_used_id = max(
        (
            used_id
            for used_id in (last_id, store.last_id("messages"))
            if used_id is not None
        ),
        default=None,
    )
    return assign_next_ids(outgoing, "seq", store.read("messages"), max_used_id).drop(
        "seq"
    )


def expire_messages(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = SNAPSHOT_AT,
) -> DataFrame:
    """Purge messages that have expired at ``as_of``, across all workers."""
    store = Store(spark, source)
    queue = messages.drop_expired(store.read("messages"), as_of)
    results = store.output(target, "expire_messages", as_of=as_of)
    results.write_thinned(messages=queue)
    return results.read("messages")


def next_message(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = SNAPSHOT_AT,
) -> DataFrame:
    """Dequeue each worker's next unexpired command."""
    store = Store(spark, source)
    change = messages.dequeue_next(store.read("messages"), as_of)
    store.output(target, "next_message", as_of=as_of).write_thinned(
        messages=change.table
    )
    return messages.decode(change.outcomes).selectExpr(
        *HOST, "id", "cmd", "content", "created", "job_uuid", "n_behind"
    )


def drain_messages(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = SNAPSHOT_AT,
) -> DataFrame:
    """Purge expired messages and dequeue all messages for each polling worker, in order. A poll counts as a heartbeat."""
    store = Store(spark, source)
    polling_workers = materialize(
        feeds.filter_polls(store.read("heartbeats")).selectExpr(*HOST).distinct()
    )
    change = messages.drain(store.read("messages"), polling_workers, as_of)
    updated_workers = workers.apply_heartbeats(
        store.read("workers"), polling_workers.withColumn("ts", timestamp_lit(as_of))
    )
    store.output(target, "drain_messages", as_of=as_of).write_thinned(
        messages=change.table, workers=updated_workers
    )
    return change.outcomes.drop("valid_until")


def deliver_messages(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = FEED_END,
) -> DataFrame:
    """Replay the queue up to ``as_of``. Each stored or sent message is delivered on the first eligible poll, or expires."""
    store = Store(spark, source)
    outgoing, rejected = messages.build_outgoing_messages(store.read("message_sends"))
    last_id = store.last_id("messages")
    delivery_result = delivery.deliver(
        store.read("messages"), outgoing, store.read("heartbeats"), as_of, last_id
    )
    results = store.output(target, "deliver_messages", as_of=as_of)
    results.write_thinned(
        messages=delivery_result.remaining,
        deliveries=delivery_result.deliveries,
        rejected=rejected,
    )
    outcomes = union_by_name(results.read("deliveries"), delivery_result.undelivered)
    return outcomes.select(
        "origin",
        "ref_id",
        *HOST,
        "cmd",
        "valid_until",
        "outcome",
        "delivered_at",
        "queue_pos"
    )


def deliver_one_per_poll(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the queue for workers that fetch one message per poll, so messages may expire while waiting."""
    store = Store(spark, source)
    outgoing = messages.build_outgoing_messages(
        store.read("message_sends")
    ).accepted.drop("content")
    deliveries = single_delivery.deliver_one_per_poll(
        materialize(outgoing), store.read("heartbeats")
    )
    return deliveries.drop("created", "valid_until")


def shut_down_workers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Send shutdown commands, and track when each is delivered and when the worker reports that it has unloaded."""
    store = Store(spark, source)
    requests = store.read("worker_requests")
    commands = messages.build_shutdown_commands(requests)
    shutdown_traces = delivery.trace_shutdowns(
        commands, store.read("workers"), requests, store.read("heartbeats")
    )
    store.output(target, "shut_down_workers").write(outbox=commands)
    progress_columns = ("registered", "delivered_at", "unloaded_at", "outcome")
    return shutdown_traces.selectExpr(
        "seq",
        "cluster_id",
        "worker AS name",
        "cmd",
        "content",
        "valid_until",
        *progress_columns
    )


def queue_backlog(
    spark: SparkSession,
    source: Source,
    first: datetime = SNAPSHOT_AT,
    last: datetime = FEED_END,
    step: timedelta = MINUTE,
) -> DataFrame:
    """Track the depth and age of every cluster's queue from ``first`` to ``last``."""
    store = Store(spark, source)
    queue = delivery.union_in_flight_messages(
        store.read("messages"),
        messages.build_outgoing_messages(store.read("message_sends")).accepted,
    )
    return delivery.compute_backlog(queue, store.read("heartbeats"), first, last, step)
