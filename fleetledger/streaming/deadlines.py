"""Deadline tracking: messages must be delivered by a poll, and assignments confirmed by a running status, in time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.functions.times import interval_lit, add_millis
from fleetledger.model import HOST, JOB, WAITING_TIMEOUT
from fleetledger.operators.messages import VALID_SEND_SQL, REJECTION_REASON_SQL
from fleetledger.scale.keyed import union_by_name
from fleetledger.session import run_in_parallel
from fleetledger.sources.folders import materialize
from fleetledger.sources.schemas import ddl
from fleetledger.sources.store import Source, Store
from fleetledger.streaming.batches import MicroBatchRunner
from fleetledger.streaming.tables import SortedTable
from fleetledger.streaming.waits import WaitState, stage_batch

STALE_ASSIGNMENT_COLUMNS = """
    seq bigint, cluster_id bigint, uuid string, worker string, assigned_at timestamp_ntz, deadline timestamp_ntz"""


def stream_message_delivery(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Match the stream of sent commands to the stream of polls, maintaining one row per message with its outcome.

    A message stays in ``open_outcomes`` until it is delivered or expires, then moves to ``outcomes``, where its row is
    replaced only if a late poll changes it. Sends that cannot be queued are written to ``rejected``.
    """
    store = Store(spark, source)
    runner = MicroBatchRunner(store, target, "stream_message_delivery")
    is_valid = F.expr(VALID_SEND_SQL)
    sends = store.stream("message_sends", files_per_batch)
    derived_cols = {
        "opens": F.when(is_valid, F.col("ts")),
        "closes": F.when(is_valid, add_millis("ts", "valid_msec")),
        "refused": F.when(
            ~is_valid, F.expr(f"struct(*, {REJECTION_REASON_SQL} AS reason)")
        ),
    }
    events = union_by_name(
        sends.select(
            "seq",
            *HOST,
            "cmd",
            *(column.alias(name) for name, column in derived_cols.items()),
        ),
        store.stream("heartbeats", files_per_batch).selectExpr(
            *HOST, "ts", "kind = 'poll' AS is_signal"
        ),
    )
    wait_state = WaitState(runner, "outcomes", events.drop("refused"), HOST)
    rejected = SortedTable(runner, "rejected", f"{ddl('message_sends')}, reason string")

    def process_batch(batch: DataFrame) -> None:
        # Filter on a nested field: Parquet statistics can skip files by a field, but not by a whole struct.
        is_rejected = "refused.reason IS NOT NULL"
        staged = stage_batch(batch, also=is_rejected)
        invalid_sends = staged.rows.where(is_rejected).select("refused.*").distinct()
        run_in_parallel(
            spark,
            lambda: wait_state.advance(staged),
            lambda: rejected.append(rejected.unseen(materialize(invalid_sends))),
        )

    runner.catch_up(events, process_batch)
    outcome = "CASE state WHEN 'matched' THEN 'delivered' WHEN 'missed' THEN 'expired' ELSE 'queued' END AS outcome"
    messages = wait_state.spells.read()
    return messages.selectExpr(
        "seq",
        *HOST,
        "cmd",
        "closes AS valid_until",
        outcome,
        "matched_at AS delivered_at",
    )


def stream_stale_assignments(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int | None = None,
    timeout: timedelta = WAITING_TIMEOUT,
) -> DataFrame:
    """Maintain a table of the assignments whose worker did not report the job running within ``timeout``."""
    store = Store(spark, source)
    runner = MicroBatchRunner(
        store, target, "stream_stale_assignments", timeout=timeout
    )
    start_expr = "IF(op = 'assign' AND worker <> '', ts, NULL) AS opens"
    signal_expr = "op = 'set_status' AND status = 'running' AS is_signal"
    events = store.stream("job_requests", files_per_batch).selectExpr(
        "seq", *JOB, "worker", "ts", start_expr, signal_expr
    )
    events = events.withColumn("closes", F.col("opens") + interval_lit(timeout))
    wait_state = WaitState(runner, "assignments", events, [*JOB, "worker"])
    alerts = SortedTable(
        runner, "stale_assignments", STALE_ASSIGNMENT_COLUMNS, "deadline", JOB
    )

    def build_alerts(df: DataFrame) -> DataFrame:
        return df.where("state = 'missed'").withColumnsRenamed(
            {"opens": "assigned_at", "closes": "deadline"}
        )

    def process_batch(batch: DataFrame) -> None:
        alerts.revise(*map(build_alerts, wait_state.advance(stage_batch(batch))))

    runner.catch_up(events, process_batch)
    return alerts.read()
