"""Folder operations on any Hadoop-compatible file system, and shared storage for intermediate results."""

import secrets
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_temp_folder: ContextVar["Folder | None"] = ContextVar("short_lived", default=None)


@dataclass(frozen=True)
class Folder:
    """A path on Spark's file system. None of these methods deletes or overwrites data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def parent(self) -> "Folder":
        return Folder(self.spark, self.path.rstrip("/").rpartition("/")[0])

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._location)

    def create(self) -> None:
        self._file_system.mkdirs(self._location)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of direct children starting with ``prefix``, or ``[]`` if the folder is missing."""
        if not self.exists():
            return []
        # Fetch the whole listing in one call, since a JVM round trip costs more than listing an entry.
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._file_system.listStatus(self._location)
        )
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("/\n")
        names = (path.rpartition("/")[2] for path in listing.split("/\n") if path)
        return sorted(name for name in names if name.startswith(prefix))

    def stamp(self) -> tuple[int, int]:
        """Return the size and modification time, used to detect overwrites and appends."""
        size = self._file_system.getContentSummary(self._location).getLength()
        return (
            size,
            self._file_system.getFileStatus(self._location).getModificationTime(),
        )

    def scan(self, schema: str, names: Sequence[str] | None = None) -> DataFrame:
        """Read the named Parquet files or partitions. By default, read all of them, or none if the folder is absent."""
        if names is None:
            names = [""] if self.exists() else []
        if not names:
            return self.spark.sql(
                f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0"
            )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*((self / name).path for name in names))

    def append(self, writer: DataFrameWriter) -> None:
        """Append Parquet files to this folder."""
        # With the default attempt id, the commit would also pick up task files left by an interrupted write.
        writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
        ).parquet(self.path, "append")

    def read_text(self) -> str:
        with closing(self._file_system.open(self._location)) as file:
            return file.readAllBytes().decode()

    def publish_text(self, name: str, text: str) -> None:
        """Like :meth:`publish`, but for a small text file."""
        staged = self.staging_place()
        with closing(self._file_system.create(staged._location)) as file:
            file.write(text.encode())
        staged.move_unless_present(self / name)

    def publish(self, name: str, write_fn: Callable[[str], None]) -> "Folder":
        """Create the entry ``name`` by calling ``write_fn`` with a path, unless an earlier attempt already did.

        The entry is written to a hidden staging path and renamed when complete. Readers never see partial output, and
        rerunning an interrupted job only writes what is still missing.
        """
        entry = self / name
        if not entry.exists():
            staged = self.staging_place()
            write_fn(staged.path)
            staged.move_unless_present(entry)
        return entry

    def staging_place(self) -> "Folder":
        """Return a unique staging path inside this folder that is hidden from its readers."""
        return self / "_staging" / uuid4().hex

    def move_unless_present(self, dst: "Folder") -> None:
        """Rename this staged path to ``dst``, unless an earlier attempt already created it."""
        if not dst.exists():
            self._file_system.mkdirs(dst._location.getParent())
            if not self._file_system.rename(self._location, dst._location):
                raise OSError(f"could not move {self.path} to {dst.path}")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in a single local JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> Folder:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``. Local mode can do without."""
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path is None and not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Folder(spark, path or tempfile.mkdtemp(prefix="fleetledger-"))


def scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Return a unique path in the shared folder."""
    return shared_folder(spark) / f"{label}-{uuid4().hex}"


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Redirect :func:`materialize` to a temporary folder that is deleted on exit."""
    folder = _checkpoint_folder(spark) / f"tables-{uuid4().hex}"
    folder.create()
    token = _temp_folder.set(folder)
    try:
        yield
    finally:
        _temp_folder.reset(token)
        folder._file_system.delete(folder._location, True)


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so it is computed once and survives executor loss.

    This writes a table instead of a checkpoint so that Spark knows its actual size. A checkpoint keeps the original
    size estimate, and in iterative self-joins those estimates square at every step until planning stalls.
    """
    path = (
        (_temp_folder.get() or _checkpoint_folder(df.sparkSession))
        / f"table-{uuid4().hex}"
    ).path
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but preserve partitioning and row order."""
    _checkpoint_folder(df.sparkSession)
    # A checkpoint retains the optimizer's column constraints, which breaks Spark 4.1 when the bare checkpoint
    # appears twice under a union. Dropping a dummy column keeps a projection in between.
    return df.selectExpr("*", "NULL AS _spare").checkpoint().drop("_spare")


def _checkpoint_folder(spark: SparkSession) -> Folder:
    """Return this application's checkpoint directory in the shared folder, setting it if needed."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark).path)
    return Folder(spark, spark.sparkContext.getCheckpointDir())
