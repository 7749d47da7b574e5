"""Tests for table appends: unique keys, incremental writes, and deterministic ids that are never reused."""

import inspect
import os
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from fleetledger.catalog import JOBS, get_reference_sql
from fleetledger.functions.times import MILLISECOND
from fleetledger.plans import coordination, history, queue
from fleetledger.plans.datasets import table_sink
from fleetledger.sources.folders import Folder
from fleetledger.sources.schemas import DATA_TABLES
from fleetledger.sources.store import Store
from tests.runs import Run, parametrize_runs
from tests.support import (
    assert_same_rows,
    at,
    append_file,
    select_sorted,
    read_rows,
    rows_of,
    write_store,
)

WRITE_JOBS = [
    name
    for name, job in JOBS.items()
    if get_reference_sql(job) and "target" in inspect.signature(job).parameters
]

# These jobs build new tables from dumps rather than replacing source tables.
DUMP_JOBS = ("load_dumps", "upgrade_dataset")


def messages(*ids: int, cmd: str = "start") -> list[dict]:
    return [{"id": n, "cmd": cmd} for n in ids]


@pytest.fixture
def sink(spark, tmp_path):
    def run_sink(source, **kwargs) -> list[dict]:
        return rows_of(table_sink(spark, source, str(tmp_path / "sink"), **kwargs))

    return run_sink


def test_sink_appends_each_source_once(sink, tmp_path):
    sources = [
        write_store(tmp_path / str(n), {"messages": messages(n)}) for n in (1, 2)
    ]
    assert [select_sorted(sink(source), "id") for source in sources * 2] == [
        [(1,)],
        *[[(1,), (2,)]] * 3,
    ]


def test_sink_appends_only_new_rows_from_modified_file(sink, tmp_path):
    sink(write_store(tmp_path / "source", {"messages": messages(*range(100))}))
    original_files = {
        path: path.read_bytes()
        for path in (tmp_path / "sink" / "messages.parquet").glob("part-*")
    }
    sink_rows = sink(
        write_store(tmp_path / "source", {"messages": messages(*range(110))})
    )
    assert_same_rows(sink_rows, messages(*range(110)))
    assert original_files == {path: path.read_bytes() for path in original_files}
    assert read_rows(tmp_path / "sink", "rejected_messages") == []


def test_sink_skips_already_loaded_files(sink, tmp_path):
    loaded_file = append_file(tmp_path / "a source", "messages", messages(1, 2))
    sink(str(tmp_path / "a source"))
    # Deliberately corrupt the file while preserving its size and modification time.
    original_stat = loaded_file.stat()
    loaded_file.write_bytes(bytes(original_stat.st_size))
    os.utime(loaded_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    append_file(tmp_path / "a source", "messages", messages(2, 3))
    assert_same_rows(sink(str(tmp_path / "a source")), messages(1, 2, 3))


@pytest.mark.parametrize("stop_at", ["messages.parquet", "_loaded_files"])
def test_key_violations_are_rejected_once_across_retries(sink, tmp_path, stop_at):
    def failing_append(folder: Folder, writer) -> None:
        if folder.path.startswith(str(tmp_path / "sink" / stop_at)):
            raise InterruptedError
        original_append(folder, writer)

    original_append = Folder.append
    sink(write_store(tmp_path / "first", {"messages": messages(1, cmd="stored")}))
    rows = [*messages(1, 2, 2, 3, None, cmd="a"), *messages(3, cmd="b")]
    second_source = write_store(tmp_path / "second", {"messages": rows})
    with patch.object(Folder, "append", failing_append), pytest.raises(
        InterruptedError
    ):
        sink(second_source)
    assert select_sorted(sink(second_source), "id", "cmd") == [
        (1, "stored"),
        (2, "a"),
        (3, "a"),
    ]
    rejected = select_sorted(
        read_rows(tmp_path / "sink", "rejected_messages"), "id", "cmd", "reason"
    )
    assert rejected == [
        (None, "a", "null_key"),
        (1, "a", "duplicate_key"),
        (3, "b", "duplicate_key"),
    ]


def test_sink_supports_composite_key_for_per_cluster_ids(sink, tmp_path):
    source = write_store(
        tmp_path / "source", {"jobs": [{"id": 1, "cluster_id": n} for n in (1, 2, 2)]}
    )
    assert select_sorted(
        sink(source, table="jobs", key=["cluster_id", "id"]), "cluster_id"
    ) == [(1,), (2,)]


def test_appending_table_to_itself_raises(spark, tmp_path):
    append_file(tmp_path, "messages", messages(1))
    with pytest.raises(ValueError, match="itself"):
        table_sink(spark, str(tmp_path), str(tmp_path))


@parametrize_runs("enqueue_messages", "enqueue_shutdowns", "enqueue_starts")
def test_enqueue_writes_only_new_messages(run: Run):
    assert not (run.target / "messages.parquet").exists()
    assert_same_rows(run.input("messages") + run.output("messages_added"), run.report)


def test_enqueue_rejects_out_of_range_expiry(spark, tmp_path):
    min_millis, max_millis = (
        (bound - at(0)) // MILLISECOND for bound in (datetime.min, datetime.max)
    )
    validities = (
        min_millis - 1,
        min_millis,
        max_millis,
        max_millis + 1,
        -(2**63),
        2**63 - 1,
    )
    sends = [
        {"seq": n, "ts": at(0), "cmd": "x", "valid_msec": millis}
        for n, millis in enumerate(validities)
    ]
    source = write_store(tmp_path / "source", {"message_sends": sends})
    target = str(tmp_path / "target")
    queued_df = queue.enqueue_messages(spark, source, target).selectExpr(
        "id", "year(valid_until) AS year"
    )
    assert select_sorted(rows_of(queued_df), "id", "year") == [(1, 1), (2, 9999)]
    assert select_sorted(read_rows(target, "rejected"), "seq", "reason") == [
        (n, "validity_out_of_range") for n in (0, 3, 4, 5)
    ]


def test_election_history_ids_are_ordered_by_step_cluster_and_name(spark, tmp_path):
    worker_keys = [(cluster, f"w{n}") for cluster in (1, 2, 3) for n in range(5)]
    rows = [
        {"id": -n, "seq": n, "cluster_id": cluster, "name": name}
        for n, (cluster, name) in enumerate(worker_keys)
    ]
    tables = {
        "workers": rows[::-1],
        "worker_requests": [{**row, "op": "announce"} for row in rows],
    }
    base_dir = write_store(tmp_path / "base", tables)
    election_dir = str(tmp_path / "one")
    history_dir = str(tmp_path / "two")
    coordination.elect_leaders(spark, base_dir, election_dir)
    history.append_by_products(spark, [election_dir, base_dir], history_dir)
    entries = select_sorted(
        read_rows(history_dir, "worker_history_added"), "id", "cluster_id", "name"
    )
    assert entries == [
        (n, *worker_key) for n, worker_key in enumerate(worker_keys * 2, 1)
    ]


@parametrize_runs(*(name for name in WRITE_JOBS if name not in DUMP_JOBS))
def test_jobs_preserve_id_high_water_mark(run: Run, spark):
    for table in (
        table for table in DATA_TABLES if Path(run.target, f"{table}.parquet").exists()
    ):
        known_ids = [row["id"] for row in run.output(table)] + [
            Store(spark, run.chain).last_id(table) or 0
        ]
        assert max(known_ids) >= max(row["id"] for row in run.input(table))
