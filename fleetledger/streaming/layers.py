"""Overlays that a stream writes on top of its source tables: changed registry rows, and new history and queue rows.

A batch job that lists the stream's target before that source reads the tables as of the latest micro-batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetledger.model import JOB, WORKER
from fleetledger.operators.journals import find_shadowed_rows
from fleetledger.scale.keyed import first_per_key, lookup, union_by_name
from fleetledger.scale.numbering import number_and_count
from fleetledger.sources.changes import apply_changes, read_changes
from fleetledger.sources.schemas import ddl
from fleetledger.sources.store import ADDED_DIR, CHANGED_DIR
from fleetledger.streaming.batches import MicroBatchRunner
from fleetledger.streaming.tables import KeyedTable, SortedTable

ENTITIES_BY_TABLE = {"workers": WORKER, "jobs": JOB}


class IdAllocator:
    """Allocates a table's ids. The first batch starts after the source's max id; later ones after the last id used."""

    def __init__(self, runner: MicroBatchRunner, table: str):
        self.batches = runner
        self.table = table
        self._note = f"last_id_{table}"

    @property
    def last(self) -> int:
        if self._note not in self.batches.notes:
            self.batches.notes[self._note] = self.batches.source.greatest_id(self.table)
        return self.batches.notes[self._note]

    def use(self, count: int) -> None:
        self.batches.notes[self._note] = self.last + count

    def give(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Assign the next consecutive ids to the rows of ``df``."""
        with_ids, count = number_and_count(df, order_by, after=self.last)
        self.use(count)
        return with_ids


class Registry:
    """The source's ``workers`` or ``jobs`` with a stream's changes applied. Stored configs are neither read nor copied.

    ``notes`` are DDL definitions of extra columns that the stream maintains, initially null. With ``one_per_name``, the
    first batch deduplicates by name: the lowest id stays and the rest move to ``dropped_workers`` or ``dropped_jobs``.
    """

    def __init__(
        self,
        runner: MicroBatchRunner,
        table: str,
        *notes: str,
        one_per_name: bool = False,
    ):
        self.batches = runner
        self.table = table
        self.subject = ENTITIES_BY_TABLE[table]
        self.one_per_name = one_per_name
        self.ids = IdAllocator(runner, table)
        self._changes = KeyedTable(
            runner,
            f"{table}{CHANGED_DIR}.parquet",
            ", ".join((ddl(table), *notes)),
            ["id"],
        )
        self._stored = runner.source.read(table)

    def read(self, named_in: DataFrame | None = None) -> DataFrame:
        """Return the current rows without configs, optionally limited to the entity keys in ``named_in``."""
        inputs = self._filled(self._stored.drop("config")), read_changes(
            self._changes.folder, self._changes.schema
        )
        if named_in is not None:
            entity_keys = named_in.select(*self.subject).distinct()
            inputs = (
                lookup(df, entity_keys, self.subject, "left_semi") for df in inputs
            )
        current = apply_changes(*(df.drop("config") for df in inputs))
        return (
            first_per_key(current, self.subject) if self._has_shadowed_rows else current
        )

    def merge(self, upserts: DataFrame, *deletes: DataFrame) -> None:
        """Apply ``upserts`` and ``deletes`` to the registry. Must be called exactly once per batch."""
        if self._has_shadowed_rows:
            results = self.batches.results
            dropped_table = f"dropped_{self.table}"
            results.write(
                **{dropped_table: find_shadowed_rows(self._stored, self.subject)}
            )
            deletes = (*deletes, results.read(dropped_table).drop("config"))
        self._changes.merge(*map(self._filled, (upserts, *deletes)))

    @property
    def _has_shadowed_rows(self) -> bool:
        return self.one_per_name and not self.batches.number

    def _filled(self, df: DataFrame) -> DataFrame:
        return union_by_name(self._changes.empty, df)


class AppendedRows(SortedTable):
    """Rows a stream appends to a history table or the queue, with their call's ``seq`` and any ``notes`` columns."""

    def __init__(self, runner: MicroBatchRunner, table: str, *notes: str):
        super().__init__(
            runner, table + ADDED_DIR, ", ".join((ddl(table), "seq bigint", *notes))
        )
        self.ids = IdAllocator(runner, table)

    def add(self, entries: DataFrame, order_by: Sequence[str] = ("seq",)) -> None:
        """Assign the next ids to ``entries`` and append them."""
        self.append(self.ids.give(entries, order_by))

    def correct(
        self,
        old_rows: DataFrame,
        new_rows: DataFrame,
        join_key: Sequence[str] = ("seq",),
    ) -> None:
        """Replace the stored ``old_rows`` with ``new_rows``. Matched rows keep their ids; the rest get new ones."""
        joined = new_rows.join(old_rows.select(*join_key, "id"), list(join_key), "left")
        self.revise(
            old_rows,
            union_by_name(
                joined.where("id IS NOT NULL"),
                self.ids.give(joined.where("id IS NULL"), join_key),
            ),
        )
