"""Folders of Parquet tables, used as the input and output of every job."""

import hashlib
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import takewhile
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetledger.session import run_in_parallel
from fleetledger.sources.changes import apply_changes, read_changes
from fleetledger.sources.commits import (
    COMMITS_DIR,
    PublishedSnapshot,
    get_published_snapshot,
    read_published,
)
from fleetledger.sources.folders import Folder, scratch_folder
from fleetledger.sources.schemas import SCHEMAS, ddl

log = logging.getLogger(__name__)

# One folder, or a search path in which each table is read from the first folder that has it. Listing a job's target
# before its source gives the next job the changed tables without copying the unchanged ones.
Source = str | Sequence[str]

# An append-only job writes just its new rows, under the table name plus this suffix. On read they are unioned with
# the base table, which stays unchanged in a folder later in the search path.
ADDED_DIR = "_added"

# A stream writes updated and deleted registry rows under this suffix. These are also merged on read.
CHANGED_DIR = "_changed"


class TargetInUse(RuntimeError):
    """The target folder contains data that is not from an earlier attempt of the same run."""


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast the declared columns of ``table`` to their declared types and put them first, in schema order.

    Extra columns follow. They hold a job's per-row metadata, such as ``effect``, and the next job does not read them.
    A value that cannot be cast fails the write.
    """
    casts = {
        column: f"CAST({column} AS {data_type})"
        for column, data_type in SCHEMAS[table].items()
    }
    extra_columns = [column for column in df.columns if column not in casts]
    return df.selectExpr(
        *(f"{expr} AS {column}" for column, expr in casts.items()), *extra_columns
    )


class Store:
    """A collection of tables named ``<table>.parquet``, each a single file or a folder of files."""

    def __init__(self, spark: SparkSession, source: Source):
        paths = [source] if isinstance(source, str | PathLike) else source
        self.spark = spark
        self.folders = [Folder(spark, str(path)) for path in paths]
        self._inputs: set[str] = set()
        self._file_feeds: list[tuple[str, tuple[int, int]]] = []
        self._written: dict[str, StructType] = {}
        self._published: dict[str, PublishedSnapshot] = {}
        self._origin: Store | None = None

    @property
    def folder(self) -> Folder:
        """The output folder."""
        return self.folders[0]

    def locate(self, table: str) -> Folder:
        """Return the location that a table is read from."""
        *preferred, fallback = (folder / f"{table}.parquet" for folder in self.folders)
        return next((location for location in preferred if location.exists()), fallback)

    def has(self, *tables: str) -> bool:
        """Return whether all of the given tables exist."""
        return all(self.locate(table).exists() for table in tables)

    def read(self, table: str) -> DataFrame:
        """Read a table. The schema is inferred only for side outputs of other runs, such as rejected rows.

        Only fully published batches of a stream are visible, even if it was interrupted while moving files. The first
        read pins the snapshot, so all tables in a store stay consistent while the stream keeps running.
        """
        self._inputs.add(table)
        self._fix_batches()
        schema = self._written.get(table) or (ddl(table) if table in SCHEMAS else None)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        df = reader.parquet(self.locate(table).path)
        for layer in self.layers(table):
            snapshot = self.batches_in(layer)
            if layer.path.endswith(f"{CHANGED_DIR}.parquet"):
                df = apply_changes(
                    df,
                    read_changes(
                        layer, ddl(table), snapshot.batches if snapshot else None
                    ),
                )
            else:
                added_df = (
                    read_published(layer, ddl(table), snapshot)
                    if snapshot
                    else reader.parquet(layer.path)
                )
                df = df.union(added_df.select(df.columns))
        return df

    def layers(self, table: str) -> list[Folder]:
        """Return the append and change layers in the folders listed before the base table's, oldest first."""
        newer = takewhile(
            lambda folder: not (folder / f"{table}.parquet").exists(), self.folders[:-1]
        )
        locations = [
            folder / f"{table}{suffix}.parquet"
            for folder in newer
            for suffix in (CHANGED_DIR, ADDED_DIR)
        ]
        return [location for location in reversed(locations) if location.exists()]

    def batches_in(self, location: Folder) -> PublishedSnapshot | None:
        """Return this store's pinned snapshot of a table or layer, or None if no stream writes to its folder."""
        self._fix_batches()
        return (
            self._published.get(location.parent.path)
            if (location.parent / COMMITS_DIR).exists()
            else None
        )

    def rely_on(self, *tables: str) -> None:
        """Register the given tables as inputs if they exist, even if they are read later or only in some runs."""
        self._inputs.update(filter(self.has, tables))

    def last_id(self, table: str) -> int | None:
        """Return the id high-water mark that earlier jobs recorded for a table, even if that row has been deleted."""
        prefix = _last_id_marker_prefix(table)
        return max(
            (
                int(name[len(prefix) :])
                for folder in self.folders
                for name in folder.names(prefix)
            ),
            default=None,
        )

    def greatest_id(self, table: str) -> int:
        """Return the greater of a table's maximum id and its high-water mark, or 0 without either. Scans the ids."""
        df = self.read(table) if self.has(table) else self.spark.range(0)
        return df.select(
            F.zeroifnull(F.greatest(F.max("id"), F.lit(self.last_id(table))))
        ).first()[0]

    def after(self, results: "Store") -> "Store":
        """Return a store that overlays a job's ``results`` on this one."""
        overlay = Store(
            self.spark, [folder.path for folder in (results.folder, *self.folders)]
        )
        overlay._published = dict(self._published)
        return overlay

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming file source."""
        reader = self.spark.readStream.schema(ddl(table))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        location = self.locate(table)
        if not location.is_file():
            return reader.parquet(location.path)
        self._file_feeds.append((table, location.stamp()))
        parent, _, name = location.path.rpartition("/")
        # The file source accepts a directory or a glob pattern, but not a plain file path.
        return reader.parquet(f"{parent}/{{{name}}}")

    def file_feeds_mark(self) -> str:
        """Return a name suffix that changes whenever a streamed single-file feed is rewritten."""
        return f"-{_digest(sorted(self._file_feeds))}" if self._file_feeds else ""

    def output(self, target: str | None, job: str, **settings: object) -> "Store":
        """Return the output store for ``job``, at ``target`` or else at a new path in the shared folder.

        A marker in the target identifies the job, its settings and the tables read from this store so far. The same
        run can resume there. Any other run raises ``TargetInUse``, since it would mistake those outputs for its own.
        """
        results = Store(self.spark, target or scratch_folder(self.spark, job).path)
        results._origin = self
        if target:
            marker = self.run_mark(
                job,
                source=[folder.path.rstrip("/") for folder in self.folders],
                **settings,
            )
            existing_names = results.folder.names()
            if existing_names and marker not in existing_names:
                raise TargetInUse(
                    f"{target} is not empty and was not started by this run of {job}"
                )
            (results.folder / marker).create()
        log.info("%s writes to %s", job, results.folder.path)
        return results

    def run_mark(self, job: str, **settings: object) -> str:
        """Return a marker name that fingerprints the job, its settings and the tables read from this store so far."""
        locations = (
            loc
            for table in sorted(self._inputs)
            for loc in (self.locate(table), *self.layers(table))
        )
        return f"_{job}-{_digest(([(loc.path, loc.stamp()) for loc in locations], sorted(settings.items())))}"

    def write(self, **tables: DataFrame) -> None:
        """Write tables in parallel, skipping any that exist. Declared tables are conformed to their schema."""
        self._write_all(tables, Store.last_id)

    def write_thinned(self, **tables: DataFrame) -> None:
        """Like :meth:`write`, for a job that may delete rows: also record each table's maximum id before the job."""
        self._write_all(tables, Store.greatest_id)

    def note_last_id(self, table: str, last_id: int) -> None:
        """Record ``last_id`` as the high-water mark so later jobs do not reuse ids. A folder has one per table."""
        prefix = _last_id_marker_prefix(table)
        recorded_id = Store(self.spark, self.folder.path).last_id(table)
        if recorded_id is None:
            (self.folder / f"{prefix}{last_id}").create()
        elif recorded_id < last_id:
            (self.folder / f"{prefix}{recorded_id}").move_unless_present(
                self.folder / f"{prefix}{last_id}"
            )

    def _fix_batches(self) -> None:
        for folder in self.folders[:-1]:
            if (path := folder.path.rstrip("/")) not in self._published:
                self._published.setdefault(path, get_published_snapshot(folder))

    def _write_all(
        self,
        tables: Mapping[str, DataFrame],
        get_last_id: Callable[["Store", str], int | None],
    ) -> None:
        def propagate_last_id(table: str) -> None:
            if (last_id := get_last_id(self._origin, table)) is not None:
                self.note_last_id(table, last_id)

        input_tables = self._origin._inputs if self._origin else ()
        replaced_tables = (
            table
            for table in tables
            if table in input_tables and "id" in SCHEMAS.get(table, ())
        )
        writes = (partial(self._write, table, df) for table, df in tables.items())
        run_in_parallel(
            self.spark,
            *writes,
            *(partial(propagate_last_id, table) for table in replaced_tables),
        )

    def _write(self, name: str, df: DataFrame) -> None:
        table = name.removesuffix(ADDED_DIR)
        if table in SCHEMAS:
            df = conform_to_schema(df, table)
        self._written[name] = df.schema
        if name != table and "ts" in df.columns:
            writer = df.selectExpr(
                "*", "CAST(ts AS date) AS log_day"
            ).write.partitionBy("log_day")
        else:
            writer = df.write
        self.folder.publish(f"{name}.parquet", writer.parquet)


def _digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()[:16]


def _last_id_marker_prefix(table: str) -> str:
    return f"_last_id-{table}-"
