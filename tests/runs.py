"""Helpers for running jobs end to end on the test datasets.

Available datasets:

``sf0.001``, ``sf0.01``
    the supplied sample data.
``awkward``
    the edge-case tables from :mod:`tests.awkward`, with hot-key splitting enabled.
``trickled``
    the same rows, but the feeds arrive out of order across several files, and the stream is stopped mid-batch and restarted.
``in_turn``
    like ``trickled``, but the files are in ``seq`` order, and each redelivers some rows from earlier files.
``steady``
    the fleet from :mod:`tests.steady`, streamed with one minute of data per micro-batch.
``by_hand``
    the job's hand-written test case in :mod:`tests.by_hand`.
``empty``
    tables with no rows.
"""

import inspect
import random
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from fleetledger.catalog import JOBS
from fleetledger.scale.hot_keys import GROUP_ROWS_SETTING
from fleetledger.sources.folders import Folder
from fleetledger.sources.schemas import SCHEMAS
from tests.awkward import EdgeCaseTableBuilder
from tests.by_hand import CASES
from tests.steady import write_steady_fleet
from tests.support import (
    make_arrow_table,
    append_file,
    get_physical_plan,
    read_rows,
    write_store,
)

STREAMED_FEEDS = ("heartbeats", "worker_requests", "job_requests", "message_sends")
FILES_PER_FEED = 3
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def parametrize_runs(
    *jobs: str, on: str | tuple[str, ...] = "awkward"
) -> pytest.MarkDecorator:
    """Parametrize the ``run`` fixture with every combination of job and dataset."""
    cases = [
        (job, dataset)
        for job in jobs
        for dataset in ((on,) if isinstance(on, str) else on)
    ]
    return pytest.mark.parametrize("run", cases, indirect=True, ids="-".join)


def assert_scalable(plan: str) -> None:
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []


def count_parquet_rows(path: Path) -> int:
    files = [path] if path.is_file() else path.rglob("part-*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)


@dataclass(frozen=True)
class Run:
    """A completed job's source and target paths, report, physical plan and counts of rows re-read by micro-batches."""

    job: str
    source: str
    target: Path
    table: pa.Table
    plan: str
    rows_read_back: list[tuple[int, int]]

    @property
    def report(self) -> list[dict]:
        return self.table.to_pylist()

    @property
    def chain(self) -> list[str]:
        """Source paths for a downstream job."""
        return [str(self.target), self.source]

    def input(self, table: str) -> list[dict]:
        return read_rows(self.source, table)

    def output(self, table: str) -> list[dict]:
        return read_rows(self.target, table)


class Runner:
    def __init__(
        self,
        spark: SparkSession,
        slicing_spark: SparkSession,
        data_folder: Path,
        scratch: Path,
    ):
        self.spark = spark
        self.slicing_spark = slicing_spark
        self.data_folder = data_folder
        self.scratch = scratch
        self.awkward = EdgeCaseTableBuilder(seed=1).build()
        self.rows_read_back: dict[Path, list[tuple[int, int]]] = defaultdict(list)
        self.made = {
            "awkward": write_store(scratch / "awkward", self.awkward),
            "empty": write_store(scratch / "empty", {}),
        }

    @contextmanager
    def watching(self) -> Iterator[None]:
        """Validate the plan of each write with hot-key splitting enabled, and count the rows that streams re-read.

        Keyed tables are not counted because they hold one row per worker or job regardless of stream duration.
        """
        original_write = DataFrameWriter.parquet
        original_scan = Folder.scan

        def write_with_plan_check(writer: DataFrameWriter, *args, **kwargs) -> None:
            if writer._spark.conf.get(GROUP_ROWS_SETTING, None):
                assert_scalable(writer._df._jdf.queryExecution().sparkPlan().toString())
            original_write(writer, *args, **kwargs)

        def scan_with_row_count(
            folder: Folder, schema: str, names: list[str] | None = None
        ):
            path = Path(folder.path)
            if (
                names
                and path.parent.name.endswith("steady")
                and "removed boolean" not in schema
            ):
                batch_id = len(list((path.parent / "_commits").glob("[0-9]*")))
                self.rows_read_back[path.parent].append(
                    (batch_id, sum(count_parquet_rows(path / name) for name in names))
                )
            return original_scan(folder, schema, names)

        with patch.object(
            DataFrameWriter, "parquet", write_with_plan_check
        ), patch.object(Folder, "scan", scan_with_row_count):
            yield

    def run(self, job: str, dataset: str) -> Run:
        target = self.scratch / f"{job}-{dataset}"
        job_kwargs = (
            {"target": str(target)}
            if "target" in inspect.signature(JOBS[job]).parameters
            else {}
        )
        if dataset in ("trickled", "in_turn"):
            source = self._interrupted_start(
                job, target, shuffled=dataset == "trickled"
            )
        elif dataset == "steady":
            source, job_kwargs["files_per_batch"] = (
                write_steady_fleet(self.scratch / f"{job}-minutes"),
                1,
            )
        elif dataset == "by_hand":
            source = write_store(self.scratch / f"{job}-case", CASES[job].tables)
        else:
            source = self.made.get(dataset, str(self.data_folder / dataset))
        report_df = JOBS[job](
            self.slicing_spark if dataset == "awkward" else self.spark,
            source,
            **job_kwargs,
        )
        return Run(
            job,
            source,
            target,
            report_df.toArrow(),
            get_physical_plan(report_df),
            self.rows_read_back[target],
        )

    def _interrupted_start(self, job: str, target: Path, shuffled: bool) -> str:
        """Stream all but each feed's last file, simulate a crash just before the last commit, then add the rest."""
        source = self.scratch / f"{target.name}-arrivals"
        source.mkdir()
        for table in SCHEMAS.keys() - STREAMED_FEEDS:
            pq.write_table(
                make_arrow_table(table, self.awkward[table]),
                source / f"{table}.parquet",
            )
        for file_index in range(FILES_PER_FEED - 1):
            self._deliver_files(source, file_index, shuffled)
        JOBS[job](self.spark, str(source), str(target), files_per_batch=1)
        for commit_file in (target / "_progress" / "commits").glob(
            f"*{FILES_PER_FEED - 2}*"
        ):
            commit_file.unlink()
        self._deliver_files(source, FILES_PER_FEED - 1, shuffled)
        return str(source)

    def _deliver_files(self, source: Path, file_index: int, shuffled: bool) -> None:
        for feed in STREAMED_FEEDS:
            rows = random.Random(0).sample(self.awkward[feed], len(self.awkward[feed]))
            if shuffled:
                append_file(source, feed, rows[file_index::FILES_PER_FEED])
            else:
                rows.sort(key=lambda row: row["seq"])
                start, stop = (
                    len(rows) * boundary // FILES_PER_FEED
                    for boundary in (file_index, file_index + 1)
                )
                append_file(source, feed, rows[start:stop] + rows[:start:9])
