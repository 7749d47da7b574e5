"""Match each wait to the first signal in its time window, regardless of arrival order."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fleetledger.functions.times import epoch_micros, from_epoch_micros
from fleetledger.scale.keyed import forward_asof_join, union_by_name
from fleetledger.session import run_in_parallel
from fleetledger.sources.folders import materialize
from fleetledger.streaming.batches import MicroBatchRunner
from fleetledger.streaming.spells import IntervalTable
from fleetledger.streaming.tables import SortedTable

# decided_at is the latest event time at which a signal could still change a wait's result.
RESULT_COLUMNS = "matched_at timestamp_ntz, decided_at timestamp_ntz, state string"


class StagedBatch(NamedTuple):
    """A micro-batch's materialized rows, with its latest event and signal times in epoch microseconds."""

    rows: DataFrame
    last_event: int | None
    last_signal: int | None


def stage_batch(batch_df: DataFrame, also: str = "false") -> StagedBatch:
    """Scan a micro-batch once and materialize its waits, signals and rows matching the SQL predicate ``also``.

    Spark does not push filters down into a micro-batch, so each direct use of it would rescan all its sources.
    """
    metrics = {"last_event": "max(ts)", "last_signal": "max(IF(is_signal, ts, NULL))"}
    observation = Observation()
    observed_df = batch_df.observe(
        observation,
        *(epoch_micros(F.expr(expr)).alias(name) for name, expr in metrics.items()),
    )
    # Parquet statistics allow file skipping on a boolean column, but not on a timestamp_ntz column.
    staged_df = materialize(
        observed_df.withColumn("is_wait", F.isnotnull("opens")).where(
            f"is_wait OR is_signal OR ({also})"
        )
    )
    return StagedBatch(staged_df, **observation.get)


class WaitState:
    """State for matching waits to signals in the stream ``events_df``.

    A wait is an event with ``opens`` and ``closes`` timestamps, identified by ``seq``. A signal is an event with
    ``is_signal`` set, occurring at ``ts``. Every ``ts`` advances the event-time clock.

    Each wait has a ``matched_at`` and a ``state``: ``matched``, ``open``, or ``missed`` once the clock passes ``closes``.
    It is written to the table ``name`` when it is no longer open, and is updated only if a late signal changes it.
    """

    def __init__(
        self,
        runner: MicroBatchRunner,
        name: str,
        events_df: DataFrame,
        key: Sequence[str],
    ):
        self.key = key
        self.columns = events_df.drop("ts", "is_signal").columns
        schema = f"{_get_columns_ddl(events_df, *self.columns)}, {RESULT_COLUMNS}"
        self.spells = IntervalTable(
            runner,
            name,
            schema,
            key,
            "opens",
            "decided_at",
            is_settled="state <> 'open'",
        )
        self.signals = SortedTable(
            runner, "signals", _get_columns_ddl(events_df, *key, "ts"), "ts", key
        )

    def advance(self, batch: StagedBatch) -> tuple[DataFrame, DataFrame]:
        """Apply a micro-batch and return the potentially affected waits, before and after the update."""
        signals_df = batch.rows.where("is_signal").select(*self.key, "ts")
        tasks = (
            lambda: self._match(batch, signals_df),
            lambda: self.signals.append(signals_df, until=batch.last_signal),
        )
        return run_in_parallel(signals_df.sparkSession, *tasks)[0]

    def _match(
        self, batch: StagedBatch, signals_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        spark = signals_df.sparkSession
        time_expr = "coalesce(opens, ts)"
        new_waits_df = batch.rows.where("is_wait").select(self.columns)
        max_ts_df = spark.range(0, 1, 1, 1).withColumn(
            "ts", from_epoch_micros(F.lit(batch.last_event).cast("bigint"))
        )
        # Stored waits were already checked against past signals, so only new waits need a lookback. A redelivered wait
        # loads its stored row and produces the same result, and the two rows are then deduplicated.
        stored_waits_df, past_signals_df, _ = run_in_parallel(
            spark,
            lambda: self.spells.recall(
                batch.rows.where("is_signal OR is_wait"), time_expr, time_expr
            ),
            lambda: self.signals.near(new_waits_df, "opens", "closes"),
            lambda: self.spells.advance_clock(max_ts_df, "ts"),
        )
        joined_df = forward_asof_join(
            union_by_name(new_waits_df, stored_waits_df),
            union_by_name(signals_df, past_signals_df),
            self.key,
            "opens",
            "closes",
            "found",
        )
        is_overdue = F.col("closes") < self.spells.clock
        result_cols = {
            "state": F.when(F.isnotnull("matched_at"), "matched")
            .when(is_overdue, "missed")
            .otherwise("open"),
            "decided_at": F.expr("greatest(opens, least(matched_at, closes))"),
        }
        updated_waits_df = materialize(
            joined_df.withColumn(
                "matched_at", F.least("matched_at", "found")
            ).withColumns(result_cols)
        )
        self.spells.store(stored_waits_df, updated_waits_df)
        return stored_waits_df, updated_waits_df


def _get_columns_ddl(df: DataFrame, *columns: str) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.select(*columns).dtypes)
