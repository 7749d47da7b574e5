"""Skew-aware window functions over each key's ordered rows that avoid processing a hot key in a single task.

Regular keys use a plain window. A hot key is split into consecutive slices, each with its own window partition. Each
slice is also aggregated into one summary row, and these summaries provide the carry-in from preceding slices: the last
value, the running total and so on. Both paths produce the same result.

For example, to compute each job's previous status and running failure count::

    timeline = Timeline.of(job_history, ["cluster_id", "uuid"], ["ts", "id"])
    timeline.scan(before=lag_value("status"), failures=running_count("status = 'error'")).rows
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions import Expression, as_column
from fleetledger.scale.hot_keys import SLICE_COLUMN, UNSLICED, find_hot_keys
from fleetledger.sources.folders import materialize


@dataclass(frozen=True)
class Scan:
    """A window function that can carry state across slices.

    ``formula`` is the SQL template evaluated within a slice, given the ``carry`` from other slices. ``summary`` is the
    per-slice aggregate used to compute that carry.
    """

    value: str
    formula: str
    summary: str
    include_current: bool = True
    backwards: bool = False

    def over(
        self, key: Sequence[str], order: Sequence[str], carry: str = "NULL"
    ) -> str:
        """Build the SQL window expression for this scan."""
        direction = "DESC" if self.backwards else "ASC"
        window = f"PARTITION BY {', '.join(key)} ORDER BY {', '.join(f'{column} {direction}' for column in order)}"
        frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {'CURRENT ROW' if self.include_current else '1 PRECEDING'}"
        return self.formula.format(
            value=self.value, window=window, frame=frame, carry=carry
        )


_LAST_NON_NULL_SQL = "coalesce(last({value}, true) OVER ({window} {frame}), {carry})"


def lag_value(value: str) -> Scan:
    """Return the previous row's value, or null for a key's first row."""
    return Scan(
        value, "lag({value}, 1, {carry}) OVER ({window})", "max_by({value}, {position})"
    )


def lead_value(value: str) -> Scan:
    """Return the next row's value, or null for a key's last row."""
    return Scan(
        value,
        "lead({value}, 1, {carry}) OVER ({window})",
        "min_by({value}, {position})",
    )


def forward_fill(value: str, include_current: bool = True) -> Scan:
    """Return the most recent non-null value."""
    return Scan(
        value,
        _LAST_NON_NULL_SQL,
        "max_by({value}, nvl2({value}, {position}, NULL))",
        include_current,
    )


def backward_fill(value: str, include_current: bool = True) -> Scan:
    """Return the next non-null value. Scans in reverse because Spark recomputes UNBOUNDED FOLLOWING frames per row."""
    return Scan(
        value,
        _LAST_NON_NULL_SQL,
        "min_by({value}, nvl2({value}, {position}, NULL))",
        include_current,
        backwards=True,
    )


def running_sum(value: str) -> Scan:
    """Return the cumulative sum."""
    return Scan(
        value,
        "coalesce(sum({value}) OVER ({window} {frame}), 0) + coalesce({carry}, 0)",
        "sum({value})",
    )


def running_count(condition: str = "true") -> Scan:
    """Return the cumulative count of rows matching ``condition``, or the row number if it is omitted."""
    return running_sum(f"IF({condition}, 1, 0)")


def reverse_row_number() -> Scan:
    """Return the row number counted from the key's last row."""
    return replace(running_count(), backwards=True)


def running_max(value: str, include_current: bool = True) -> Scan:
    """Return the cumulative maximum."""
    return Scan(
        value,
        "greatest(max({value}) OVER ({window} {frame}), {carry})",
        "max({value})",
        include_current,
    )


def running_min(value: str, include_current: bool = True) -> Scan:
    """Return the cumulative minimum."""
    return Scan(
        value,
        "least(min({value}) OVER ({window} {frame}), {carry})",
        "min({value})",
        include_current,
    )


@dataclass(frozen=True)
class Timeline:
    """Rows in ascending order within each key, nulls first. All scans on a timeline share one shuffle."""

    frame: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    sliced: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        distinct: bool = False,
    ) -> "Timeline":
        """Build a timeline. With ``distinct``, rows with equal key and order must be identical and are deduplicated.

        Hot key detection runs eagerly, so materialize ``df`` first if it is expensive to compute.
        """
        if hot_keys := find_hot_keys(df, key, order):
            unsliced, sliced = hot_keys.cut(df, distinct)
            df = unsliced.unionByName(sliced)
        timeline = cls(df, key, order, sliced=hot_keys is not None)
        # The sort required by the scans makes duplicates adjacent, and they never span slices.
        return timeline._without_copies() if distinct else timeline

    @property
    def rows(self) -> DataFrame:
        """The rows as a plain DataFrame, in no particular order."""
        return self.frame.drop(SLICE_COLUMN) if self.sliced else self.frame

    def where(self, condition: Expression) -> "Timeline":
        """Filter rows by ``condition``. Subsequent scans only see the matching rows."""
        return replace(self, frame=self.frame.where(condition))

    def derive(self, **columns: Expression) -> "Timeline":
        """Add or replace columns using row-level expressions."""
        return replace(
            self,
            frame=self.frame.withColumns(
                {name: as_column(value) for name, value in columns.items()}
            ),
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Timeline":
        """Apply a function that adds columns without otherwise changing the rows."""
        return replace(self, frame=func(self.frame))

    def scan(self, **scans: Scan) -> "Timeline":
        """Add or replace columns using per-key window functions. All scans see the rows as they were before the call."""
        if not self.sliced:
            return self.derive(
                **{
                    name: scan.over(self.key, self.order)
                    for name, scan in scans.items()
                }
            )
        partition_key = [*self.key, SLICE_COLUMN]
        columns = {
            name: F.expr(scan.over(partition_key, self.order, f"_carry.{name}"))
            for name, scan in scans.items()
        }
        with_carry = self.frame.join(
            self._carries(scans), partition_key, "left"
        ).select(*self.frame.columns, "_carry")
        return replace(self, frame=with_carry.withColumns(columns).drop("_carry"))

    def run_starts(self, *values: str) -> "Timeline":
        """Keep the first row of each run of consecutive equal values, using null-safe equality."""
        state = f"struct({', '.join(values)})"
        starts = self.scan(_before=lag_value(state)).where(f"NOT (_before <=> {state})")
        return replace(starts, frame=starts.frame.drop("_before"))

    def _without_copies(self) -> "Timeline":
        partition_key = [*self.key, SLICE_COLUMN] if self.sliced else self.key
        is_duplicate = " AND ".join(
            f"{lag_value(value).over(partition_key, self.order)} <=> {value}"
            for value in ("true", *self.order)
        )
        flagged = self.frame.selectExpr("*", f"{is_duplicate} AS _is_copy")
        return replace(self, frame=flagged.where("NOT _is_copy").drop("_is_copy"))

    def _carries(self, scans: dict[str, Scan]) -> DataFrame:
        """Compute one row of carry-in values per hot key slice.

        The result is materialized so that Spark knows its actual size and broadcasts it only if it is small.
        """
        position = f"struct({', '.join(self.order)})"
        summary_exprs = [
            F.expr(
                f"{scan.summary.format(value=scan.value, position=position)} AS {name}"
            )
            for name, scan in scans.items()
        ]
        carry_sql = ", ".join(
            f"{replace(scan, value=name, include_current=False).over(self.key, [SLICE_COLUMN])} AS {name}"
            for name, scan in scans.items()
        )
        slice_summaries = (
            self.frame.where(f"{SLICE_COLUMN} <> {UNSLICED}")
            .groupBy(*self.key, SLICE_COLUMN)
            .agg(*summary_exprs)
        )
        return materialize(
            slice_summaries.selectExpr(
                *self.key, SLICE_COLUMN, f"struct({carry_sql}) AS _carry"
            )
        )
