"""Track worker liveness from the heartbeat stream."""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.functions.times import MICROSECOND, epoch_micros, interval_lit
from fleetledger.model import HOST, JOB, WORKER_TIMEOUT
from fleetledger.operators.heartbeats import merge_spans, bucket_into_spans
from fleetledger.scale.keyed import lookup, union_by_name, aggregate_by_key
from fleetledger.scale.sizing import estimate_source_bytes
from fleetledger.session import (
    ensure_min_parallelism,
    run_in_parallel,
    temporary_setting,
)
from fleetledger.sources.folders import materialize
from fleetledger.sources.store import Source, Store
from fleetledger.streaming.batches import MicroBatchRunner
from fleetledger.streaming.spells import IntervalTable
from fleetledger.streaming.tables import KeyedTable, SortedTable

PING_COLUMNS = (
    "cluster_id bigint, worker string, last_ping timestamp_ntz, last_poll timestamp_ntz"
)
ALERT_COLUMNS = (
    "cluster_id bigint, worker string, last_seen timestamp_ntz, dead_at timestamp_ntz"
)
ORPHAN_COLUMNS = "id bigint, cluster_id bigint, uuid string, worker string, orphaned_at timestamp_ntz"

# On-disk feed bytes per task, for sorting heartbeats into sessions and for merging those sessions with the state.
# A heartbeat expands to about 40x its on-disk size during the sort, so Spark's default splits are far too large.
FEED_BYTES_PER_SORT = 8 * 2**20
FEED_BYTES_PER_STATE = 32 * 2**20


class _SpanUpdate(NamedTuple):
    """The spans a batch may affect and the latest heartbeat time, both before and after the batch."""

    old: DataFrame
    new: DataFrame
    old_clock: Column
    new_clock: Column


def stream_last_ping(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each worker's latest heartbeat and poll timestamps. Late rows never move either backwards."""
    store = Store(spark, source)
    runner = MicroBatchRunner(store, target, "stream_last_ping")
    table = KeyedTable(runner, "last_pings", PING_COLUMNS, HOST)
    heartbeats = store.stream("heartbeats", files_per_batch)
    # The state is one row per worker, so it stays bounded without a watermark.
    latest_pings = aggregate_by_key(
        heartbeats,
        HOST,
        last_ping="max(ts)",
        last_poll="max(IF(kind = 'poll', ts, NULL))",
    )

    def process_batch(batch: DataFrame) -> None:
        # A rewritten feed file resets Spark's state and may be missing rows it previously contained.
        if runner.number and store.file_feeds_mark():
            batch = aggregate_by_key(
                union_by_name(batch, table.read()),
                HOST,
                last_ping="max(last_ping)",
                last_poll="max(last_poll)",
            )
        table.merge(batch)

    runner.catch_up(latest_pings, process_batch, mode="update")
    return table.read()


def stream_worker_timeouts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int | None = None,
    timeout: timedelta = WORKER_TIMEOUT,
) -> DataFrame:
    """Maintain one alert per heartbeat gap longer than ``timeout``, retracting any that a late heartbeat invalidates.

    The ``timeouts`` table also records ``started_at``, the start of the liveness span that preceded the gap.
    """
    store = Store(spark, source)
    runner = MicroBatchRunner(store, target, "stream_worker_timeouts", timeout=timeout)
    spans = _liveness_spans(runner)
    heartbeats = store.stream("heartbeats", files_per_batch).selectExpr(*HOST, "ts")
    runner.catch_up(heartbeats, lambda batch: _merge_heartbeats(spans, batch, timeout))
    return spans.settled.read().drop("started_at")


def stream_orphaned_jobs(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int | None = None,
    timeout: timedelta = WORKER_TIMEOUT,
) -> DataFrame:
    """Track running jobs whose worker has timed out since its stored last ping, with the time of the first timeout."""
    store = Store(spark, source)
    workers = store.read("workers").withColumnRenamed("name", "worker")
    stored_pings = aggregate_by_key(workers, HOST, last_ping="min_by(last_ping, id)")
    running_jobs = (
        store.read("jobs").where("status = 'running'").selectExpr("id", *JOB, "worker")
    )
    runner = MicroBatchRunner(store, target, "stream_orphaned_jobs", timeout=timeout)
    spans = _liveness_spans(runner)
    orphans = SortedTable(runner, "orphaned_jobs", ORPHAN_COLUMNS, "orphaned_at", HOST)
    runner.results.write(watched_jobs=lookup(running_jobs, stored_pings, HOST, "inner"))
    watched_jobs = runner.results.read("watched_jobs")
    max_gap = interval_lit(timeout)

    def find_contiguous_span_ends(spans_df: DataFrame) -> DataFrame:
        """Return the worker and end time of each span that continues from its stored ping without a timeout."""
        pings = watched_jobs.select(*HOST, "last_ping").distinct()
        joined = lookup(spans_df, pings, HOST, "inner").where("last_seen >= last_ping")
        return joined.where(F.expr("started_at - last_ping") <= max_gap).select(
            *HOST, "last_seen"
        )

    def process_batch(batch: DataFrame) -> None:
        old_spans, new_spans, old_clock, new_clock = _merge_heartbeats(
            spans, batch, timeout
        )
        span_ends = union_by_name(
            find_contiguous_span_ends(old_spans).withColumnRenamed(
                "last_seen", "was_seen"
            ),
            find_contiguous_span_ends(new_spans),
        )
        ends_by_worker = aggregate_by_key(
            span_ends, HOST, was_seen="max(was_seen)", last_seen="max(last_seen)"
        )
        # Without an updated span, a job can only become orphaned if its worker's stored ping expires in this batch.
        expires_at = F.col("last_ping") + max_gap
        expires_in_batch = (expires_at < new_clock) & F.coalesce(
            expires_at >= old_clock, F.lit(True)
        )
        affected_jobs = materialize(
            lookup(watched_jobs, ends_by_worker, HOST).where(
                F.isnotnull("last_seen") | expires_in_batch
            )
        )

        def find_orphans(last_seen_col: str, clock: Column) -> DataFrame:
            with_deadline = affected_jobs.withColumn(
                "orphaned_at", F.coalesce(last_seen_col, "last_ping") + max_gap
            )
            return with_deadline.where(F.col("orphaned_at") < clock)

        orphans.revise(
            find_orphans("was_seen", old_clock), find_orphans("last_seen", new_clock)
        )

    runner.catch_up(
        store.stream("heartbeats", files_per_batch).selectExpr(*HOST, "ts"),
        process_batch,
    )
    return orphans.read()


def _liveness_spans(runner: MicroBatchRunner) -> IntervalTable:
    """Return the table of continuous liveness spans. A timed-out span also serves as the alert row."""
    schema = f"{ALERT_COLUMNS}, started_at timestamp_ntz"
    return IntervalTable(
        runner,
        "timeouts",
        schema,
        HOST,
        "started_at",
        "last_seen",
        is_settled="dead_at IS NOT NULL",
    )


def _merge_heartbeats(
    spans: IntervalTable, heartbeats: DataFrame, timeout: timedelta
) -> _SpanUpdate:
    """Merge heartbeats into the spans. A late heartbeat can close a gap and retract a timeout."""
    batch_spans = materialize(bucket_into_spans(heartbeats, timeout))
    max_gap = interval_lit(timeout)
    old_clock = spans.clock
    old_spans, _ = run_in_parallel(
        batch_spans.sparkSession,
        lambda: spans.recall(
            batch_spans, F.col("started_at") - max_gap, F.col("last_seen") + max_gap
        ),
        lambda: spans.advance_clock(batch_spans, "last_seen"),
    )
    merged = merge_spans(batch_spans.unionByName(old_spans.drop("dead_at")), timeout)
    expires_at = F.col("last_seen") + max_gap
    new_spans = materialize(
        merged.withColumn("dead_at", F.when(expires_at < spans.clock, expires_at))
    )
    spans.store(old_spans, new_spans)
    return _SpanUpdate(old_spans, new_spans, old_clock, spans.clock)


def stream_final_timeouts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int | None = None,
    timeout: timedelta = WORKER_TIMEOUT,
    max_lateness: timedelta = timedelta(minutes=20),
) -> DataFrame:
    """Append a timeout alert once the watermark makes it final, for consumers that cannot handle retractions.

    Unlike :func:`stream_worker_timeouts`, this waits ``max_lateness`` before alerting and drops rows later than that.
    """
    store = Store(spark, source)
    results = store.output(
        target, "stream_final_timeouts", timeout=timeout, max_lateness=max_lateness
    )
    heartbeats = store.stream("heartbeats", files_per_batch).withColumn(
        "event_time", F.timestamp_micros(epoch_micros("ts"))
    )
    watermarked = heartbeats.withWatermark(
        "event_time", f"{max_lateness // MICROSECOND} microseconds"
    )
    sessions = watermarked.groupBy(
        *HOST, F.session_window("event_time", f"{timeout // MICROSECOND} microseconds")
    )
    alerts = sessions.agg(
        F.max("ts").alias("last_seen"),
        (F.max("ts") + interval_lit(timeout)).alias("dead_at"),
    )
    writer = alerts.drop("session_window").writeStream.option(
        "checkpointLocation", (results.folder / "_progress").path
    )
    feed_bytes = estimate_source_bytes(store.read("heartbeats"))
    # The first run permanently fixes the state partition count, so scale it to the feed only if the feed is one batch.
    state_partitions = 0 if files_per_batch else feed_bytes // FEED_BYTES_PER_STATE
    # A streaming query copies the config at startup, but splits each batch's files using the caller's session config.
    with ensure_min_parallelism(
        spark, "spark.sql.files.minPartitionNum", feed_bytes // FEED_BYTES_PER_SORT
    ):
        # Merge sessions within each partition before the shuffle to avoid skew from the busiest worker.
        with (
            temporary_setting(
                spark,
                "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition",
                "true",
            ),
            ensure_min_parallelism(
                spark, "spark.sql.shuffle.partitions", state_partitions
            ),
        ):
            query = writer.trigger(availableNow=True).start(
                results.locate("timeouts").path, "parquet"
            )
        query.awaitTermination()
    return spark.read.schema(ALERT_COLUMNS).parquet(results.locate("timeouts").path)
