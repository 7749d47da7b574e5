"""Parquet tables written by a stream, with one new directory per micro-batch regardless of the time range it covers."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions import Expression, as_column
from fleetledger.functions.times import epoch_micros
from fleetledger.scale.keyed import (
    lookup,
    null_safe_anti_join,
    union_by_name,
    aggregate_by_key,
)
from fleetledger.sources.changes import (
    BATCHES_PER_COMPACTION,
    get_latest_changes,
    read_changes,
)
from fleetledger.sources.commits import REPLACED_DIR
from fleetledger.streaming.batches import MicroBatchRunner

# Files are sorted by time slots of 2**26 microseconds (about a minute), then by key within each slot.
SLOT_BITS = 26

# Maximum range predicates a lookup pushes down to Parquet. If it spans more slots, adjacent slots share a range.
MAX_RANGES = 32


class StreamTable:
    def __init__(self, runner: MicroBatchRunner, name: str, schema: str):
        self.batches = runner
        self.name = name
        self.schema = schema
        self.folder = runner.folder / name
        self.empty = self.folder.scan(schema, [])

    def _shaped(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self.empty.dtypes)
        )

    def _add_folder(self, rows: DataFrame) -> None:
        self.batches.move(
            self.batches.stage(rows.write), self.folder / f"batch={self.batches.number}"
        )


class StateTable(StreamTable):
    """State carried between micro-batches. Every batch rewrites it in full, so its size must stay bounded."""

    def read(self) -> DataFrame:
        partitions = [f"batch={self.batches.number - 1}"] if self.batches.number else []
        return self.folder.scan(self.schema, partitions).drop("batch")

    def write(self, rows: DataFrame) -> None:
        self._add_folder(self._shaped(rows))


class KeyedTable(StreamTable):
    """A table with one current row per ``key``. Between compactions, a batch writes only its upserts and deletes."""

    def __init__(
        self, runner: MicroBatchRunner, name: str, schema: str, key: Sequence[str]
    ):
        super().__init__(runner, name, schema)
        self.key = key

    def read(self) -> DataFrame:
        changes = read_changes(self.folder, self.schema)
        latest = (
            get_latest_changes(changes, self.key)
            if (self.batches.number - 1) % BATCHES_PER_COMPACTION
            else changes
        )
        return latest.where("removed IS NULL").select(self.empty.columns)

    def merge(self, rows: DataFrame, *deletes: DataFrame) -> None:
        """Upsert ``rows`` and write tombstones for ``deletes``. Must be called exactly once per batch."""
        tombstones = (
            self._shaped(df).selectExpr("*", "true AS removed") for df in deletes
        )
        changes = union_by_name(self._shaped(rows), *tombstones)
        if (batch_id := self.batches.number) and batch_id % BATCHES_PER_COMPACTION == 0:
            previous_changes = read_changes(self.folder, self.schema)
            changes = get_latest_changes(
                union_by_name(
                    previous_changes, changes.withColumn("batch", F.lit(batch_id))
                ),
                self.key,
            )
        self._add_folder(changes)


class SortedTable(StreamTable):
    """A plain table that stores each row once, in files sorted by ``end``, which is ``seq`` or a timestamp column.

    A row may cover an interval from ``start``, and any ``key`` begins with the cluster. Lookups skip data using Parquet
    statistics. Spark does not push down ``timestamp_ntz`` predicates, so timestamps are also stored as epoch
    microseconds. Each batch is partitioned under its maximum ``end``, so lookups can prune older partitions entirely.
    """

    def __init__(
        self,
        runner: MicroBatchRunner,
        name: str,
        schema: str,
        end: str = "seq",
        key: Sequence[str] = (),
        start: str = "",
    ):
        super().__init__(runner, f"{name}.parquet", schema)
        self.end, self.key = end, key
        self._number, suffix = (
            (as_column, "") if end == "seq" else (epoch_micros, "_us")
        )
        self._from = (start or end) + suffix
        self._to = end + suffix
        self._numbers = {
            column + suffix: self._number(column)
            for column in (start or end, end)
            if suffix
        }

    def read(self) -> DataFrame:
        return self.folder.scan(self.schema).select(self.empty.columns)

    def near(
        self, events: DataFrame, event_start: Expression, event_end: Expression
    ) -> DataFrame:
        """Return the rows that overlap an event with the same key. May also include rows that lie between events."""
        rows, events_in_range = self._around(events, event_start, event_end)
        if self.key:
            key_bounds = aggregate_by_key(
                events_in_range, self.key, _first="min(_first)", _last="max(_last)"
            )
            rows = lookup(rows, key_bounds, self.key, "inner").where(
                f"{self._to} >= _first AND {self._from} <= _last"
            )
        return rows.select(self.empty.columns)

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key and ``end`` were not stored by an earlier batch."""
        join_key = [*self.key, self.end]
        return rows.join(
            self._around(rows, self.end, self.end)[0].select(join_key),
            join_key,
            "left_anti",
        )

    def append(
        self, rows: DataFrame, *retained_rows: DataFrame, until: int | None = None
    ) -> None:
        """Append ``rows``. Pass their maximum ``end`` as the integer ``until``, if known, to avoid a scan."""
        with_bounds = self._shaped(rows).withColumns(self._numbers)
        max_end = (
            with_bounds.selectExpr(f"zeroifnull(max({self._to}))").scalar()
            if until is None
            else F.lit(until)
        )
        combined = union_by_name(
            with_bounds.withColumn("until", max_end), *retained_rows
        )
        sorted_rows = combined.orderBy(
            "until", F.shiftright(self._to, SLOT_BITS), *self.key, self._to
        )
        staging_dir = self.batches.stage(sorted_rows.write.partitionBy("until"))
        for partition in staging_dir.names("until="):
            self.batches.move(
                staging_dir / partition,
                self.folder / f"{partition}/batch={self.batches.number}",
            )

    def revise(self, old_rows: DataFrame, new_rows: DataFrame) -> None:
        """Replace ``old_rows`` with ``new_rows``. Files that lose a row are rewritten; originals go to ``_replaced``."""
        old_rows = self._shaped(old_rows)
        new_rows = self._shaped(new_rows)
        stale_rows = null_safe_anti_join(old_rows, new_rows)
        row_struct = f"struct({', '.join(old_rows.columns)}) AS row"
        candidates = self._around(stale_rows, self.end, self.end)[0].selectExpr(
            row_struct, "file"
        )
        affected_files = (
            candidates.join(stale_rows.selectExpr(row_struct), "row", "left_semi")
            .select("file")
            .distinct()
        )
        files = [file for (file,) in affected_files.collect()]
        self.append(
            null_safe_anti_join(new_rows, old_rows),
            null_safe_anti_join(self._rows_in(files).drop("batch", "file"), stale_rows),
        )
        for file in files:
            self.batches.move(
                self.folder / file,
                self.batches.folder / REPLACED_DIR / self.name / file,
            )

    def _around(
        self, events: DataFrame, event_start: Expression, event_end: Expression
    ) -> tuple[DataFrame, DataFrame]:
        """Return the stored rows in a few ranges covering the events, and the events early enough to overlap a row."""
        partition_ends = [
            int(name.removeprefix("until=")) for name in self.folder.names("until=")
        ]
        event_bounds = events.select(
            *self.key,
            self._number(event_start).alias("_first"),
            self._number(event_end).alias("_last"),
        )
        if not partition_ends:
            return self._rows_in([]), event_bounds
        events_in_range = event_bounds.where(F.col("_first") <= max(partition_ends))
        cluster_expr = "cluster_id" if self.key else "0"
        bound_exprs = [
            *map(
                F.expr,
                (
                    "min(_first)",
                    "max(_last)",
                    f"min({cluster_expr})",
                    f"max({cluster_expr})",
                ),
            )
        ]
        bucketed_dfs = (
            events_in_range.groupBy(F.shiftright("_first", bits)).agg(*bound_exprs)
            for bits in count(SLOT_BITS, 6)
        )
        ranges = next(
            buckets
            for df in bucketed_dfs
            if len(buckets := df.take(MAX_RANGES + 1)) <= MAX_RANGES
        )
        predicates = (
            f"{self._to} >= {range_start} AND {self._from} <= {range_end} AND {cluster_expr} BETWEEN {min_cluster} AND {max_cluster}"
            for _, range_start, range_end, min_cluster, max_cluster in ranges
        )
        rows = self._rows_in(
            [
                f"until={end}"
                for end in partition_ends
                if any(end >= range_start for _, range_start, *_ in ranges)
            ]
        )
        return rows.where(" OR ".join(predicates) or "false"), events_in_range

    def _rows_in(self, paths: Sequence[str]) -> DataFrame:
        schema = ", ".join(
            (
                self.schema,
                *(f"{name} bigint" for name in (*self._numbers, "until", "batch")),
            )
        )
        file_expr = (
            "concat('until=', until, '/batch=', batch, '/', _metadata.file_name)"
            if paths
            else "''"
        )
        return self.folder.scan(schema, paths).selectExpr("*", f"{file_expr} AS file")
