"""Streaming state for time intervals that start open and later settle. Late data can reopen a settled interval."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions import Expression
from fleetledger.functions.times import epoch_micros, from_epoch_micros
from fleetledger.scale.keyed import union_by_name
from fleetledger.session import run_in_parallel
from fleetledger.sources.folders import materialize
from fleetledger.streaming.batches import MicroBatchRunner
from fleetledger.streaming.tables import SortedTable, StateTable


class IntervalTable:
    """Intervals from ``start`` to ``end``. Open ones are kept as state; settled ones are written to table ``name``."""

    def __init__(
        self,
        runner: MicroBatchRunner,
        name: str,
        schema: str,
        key: Sequence[str],
        start: str,
        end: str,
        is_settled: str,
    ):
        self.batches = runner
        self.is_settled = F.expr(is_settled)
        self.open = StateTable(runner, f"open_{name}", schema)
        self.settled = SortedTable(runner, name, schema, end, key, start)

    @property
    def clock(self) -> Column:
        """The maximum event time seen so far."""
        return from_epoch_micros(F.lit(self.batches.notes.get("clock")).cast("bigint"))

    def advance_clock(self, df: DataFrame, ts_col: str) -> None:
        self.batches.notes["clock"] = df.select(
            epoch_micros(F.greatest(F.max(ts_col), self.clock))
        ).first()[0]

    def read(self) -> DataFrame:
        """Return all open and settled intervals."""
        return union_by_name(self.open.read(), self.settled.read())

    def recall(
        self, events: DataFrame, event_start: Expression, event_end: Expression
    ) -> DataFrame:
        """Return all open intervals, plus the settled ones that may overlap an event with the same key."""
        if not self.batches.number:
            return self.open.empty
        return materialize(
            union_by_name(
                self.open.read(), self.settled.near(events, event_start, event_end)
            )
        )

    def store(self, old_rows: DataFrame, new_rows: DataFrame) -> None:
        """Replace ``old_rows``, as returned by :meth:`recall`, with ``new_rows``."""
        run_in_parallel(
            new_rows.sparkSession,
            lambda: self.open.write(new_rows.where(~self.is_settled)),
            lambda: self.settled.revise(
                old_rows.where(self.is_settled), new_rows.where(self.is_settled)
            ),
        )
