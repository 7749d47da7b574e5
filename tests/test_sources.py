"""Tests for stores, the archive and databases: idempotent reruns, failure recovery and scan pushdown."""

from datetime import datetime
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from fleetledger.functions.documents import ALLOW_DUPLICATE_KEYS_CONF
from fleetledger.plans import datasets, history, jobs, queue, search
from fleetledger.sources.archive import HistoryArchive
from fleetledger.sources.folders import (
    Folder,
    materialize,
    shared_folder,
    short_lived_tables,
)
from fleetledger.sources.store import Store, TargetInUse
from tests.support import (
    make_arrow_table,
    at,
    frame,
    get_physical_plan,
    select_sorted,
    read_rows,
    rows_of,
    write_store,
)


def test_interrupted_run_leaves_no_partial_table_and_resumes(spark, sample, tmp_path):
    def write_tables(**tables):
        Store(spark, sample).output(str(tmp_path), "job").write(**tables)

    with pytest.raises(Exception, match="made-up failure"):
        write_tables(
            done=spark.range(2),
            interrupted=spark.range(9).where(
                "id < 8 OR raise_error('made-up failure') IS NULL"
            ),
        )
    assert not (tmp_path / "interrupted.parquet").exists()
    write_tables(done=spark.range(100), interrupted=spark.range(3))
    assert [len(read_rows(tmp_path, table)) for table in ("done", "interrupted")] == [
        2,
        3,
    ]


def test_target_cannot_be_reused_by_different_run(spark, tmp_path):
    message = {"id": 1, "valid_until": at(5)}
    source = write_store(tmp_path / "source", {"messages": [message]})
    target = str(tmp_path / "target")
    for _ in range(2):
        assert queue.expire_messages(spark, source, target).count() == 1
    with pytest.raises(TargetInUse):
        queue.expire_messages(spark, source, target, as_of=at(10))
    with pytest.raises(TargetInUse):
        queue.expire_messages(spark, source, source)
    write_store(tmp_path / "source", {"messages": [message, {**message, "id": 2}]})
    with pytest.raises(TargetInUse):
        queue.expire_messages(spark, source, target)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_archive_stores_each_id_once_after_interrupted_load(spark, tmp_path):
    rows = [
        {"id": n, "ts": datetime(2025, 3, 8 + n // 2, 23, 59), "name": "w"}
        for n in range(4)
    ]
    archive = HistoryArchive(Folder(spark, str(tmp_path)), "worker_history")
    archive.load(frame(spark, "worker_history", *rows[:3]))
    # Simulate the files left by a load interrupted after a task finishes but before the job commits.
    uncommitted_dir = (
        tmp_path / "_temporary" / "0" / "task_1_0001_m_000000" / "log_day=2025-03-09"
    )
    uncommitted_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table("worker_history", rows[3:]), uncommitted_dir / "part-0.parquet"
    )
    for _ in range(2):
        archive.load(frame(spark, "worker_history", *rows[1:]))
    assert select_sorted(rows_of(archive.read()), "id", "log_day") == [
        (row["id"], row["ts"].date()) for row in rows
    ]
    assert sorted(path.name for path in tmp_path.glob("log_day=*")) == [
        "log_day=2025-03-08",
        "log_day=2025-03-09",
    ]


def test_jobs_chain_by_listing_target_before_source(spark, tmp_path):
    tables = {
        "jobs": [{"id": 1, "uuid": "j", "status": "unassigned"}],
        "job_history": [{"id": 40, "uuid": "j", "status": "unassigned"}],
        "job_requests": [
            {"seq": 9, "ts": at(1), "uuid": "j", "op": "assign", "worker": "w"}
        ],
    }
    base = write_store(tmp_path / "base", tables)
    assign_target = str(tmp_path / "one")
    append_target = str(tmp_path / "two")
    jobs.assign_jobs(spark, base, assign_target)
    added_counts_df = history.append_by_products(
        spark, [assign_target, base], append_target
    )
    assert select_sorted(rows_of(added_counts_df), "table_name", "n_added") == [
        ("job_history", 1),
        ("messages", 1),
    ]
    store = Store(spark, [append_target, assign_target, base])
    assert select_sorted(rows_of(store.read("jobs")), "id", "status") == [
        (1, "waiting")
    ]
    assert select_sorted(rows_of(store.read("job_history")), "id", "status") == [
        (40, "unassigned"),
        (41, "waiting"),
    ]
    assert select_sorted(
        rows_of(store.read("messages")), "id", "worker", "content"
    ) == [(1, "w", '{"uuid":"j"}')]


def test_filters_and_projections_are_pushed_down_to_parquet_scan(spark, sample):
    assert "EqualTo(lstatus,leader)" in get_physical_plan(
        search.filter_eq(spark, sample)
    )
    assert "ReadSchema: struct<id:bigint,uuid:string>" in get_physical_plan(
        search.project(spark, sample, fields=["id", "uuid"])
    )
    assert "TakeOrderedAndProject" in get_physical_plan(search.top_k(spark, sample))


def test_appends_write_only_new_rows_and_accumulate_across_chained_stores(
    spark, tmp_path
):
    tables = {
        "workers": [{"id": 1, "name": "w"}],
        "worker_history": [{"id": 40, "name": "w", "ts": at(-1)}],
        "worker_requests": [{"seq": 9, "ts": at(1), "name": "w", "op": "register"}],
    }
    base = write_store(tmp_path / "base", tables)
    first_target = str(tmp_path / "one")
    second_target = str(tmp_path / "two")
    original_files = {path: path.read_bytes() for path in (tmp_path / "base").iterdir()}
    for source, target in (
        ([base], first_target),
        ([base], first_target),
        ([first_target, base], second_target),
    ):
        history.log_worker_history(spark, source, target)
    added_rows = [
        select_sorted(read_rows(target, "worker_history_added"), "id", "log_day")
        for target in (first_target, second_target)
    ]
    assert added_rows == [[(41, "2025-03-01")], [(42, "2025-03-01")]]
    assert select_sorted(
        rows_of(
            Store(spark, [second_target, first_target, base]).read("worker_history")
        ),
        "id",
    ) == [(40,), (41,), (42,)]
    assert original_files == {
        path: path.read_bytes() for path in (tmp_path / "base").iterdir()
    }


def test_dequeued_message_id_is_not_reused(spark, tmp_path):
    tables = {
        "messages": [{"id": 1, "worker": "w", "valid_until": at(5)}],
        "jobs": [{"id": 1, "uuid": "j"}],
        "job_requests": [
            {"seq": 9, "ts": at(1), "uuid": "j", "op": "assign", "worker": "w"}
        ],
        "message_sends": [
            {"seq": n, "ts": at(1), "worker": "w", "cmd": "x", "valid_msec": 2**n}
            for n in (30, 62)
        ],
    }
    base = write_store(tmp_path / "base", tables)
    dequeue_target, assign_target, append_target, enqueue_target, deliver_target = (
        str(tmp_path / step) for step in "abcde"
    )
    queue.next_message(spark, base, dequeue_target)
    jobs.assign_jobs(spark, [dequeue_target, base], assign_target)
    history.append_by_products(
        spark, [assign_target, dequeue_target, base], append_target
    )
    queue.enqueue_messages(spark, [dequeue_target, base], enqueue_target)
    queue.deliver_messages(spark, [dequeue_target, base], deliver_target)
    for target in (append_target, enqueue_target, deliver_target):
        assert select_sorted(
            rows_of(Store(spark, [target, dequeue_target, base]).read("messages")), "id"
        ) == [(2,)]
    assert select_sorted(read_rows(enqueue_target, "rejected"), "seq", "reason") == [
        (62, "validity_out_of_range")
    ]


def test_subject_lookup_reads_single_bucket_after_overlapping_loads(spark, tmp_path):
    history_rows = [
        {"id": n, "uuid": f"job {n % 8}", "ts": at(n // 16)} for n in range(40)
    ]
    index_path = str(tmp_path / "index")
    for n_buckets, batch_rows in enumerate((history_rows[15:], history_rows[:25]), 4):
        source = write_store(tmp_path / str(n_buckets), {"job_history": batch_rows})
        index_summary = rows_of(
            history.index_histories(spark, source, index_path, n_buckets)
        )
    assert select_sorted(index_summary, "subject", "n_rows", "last_id") == [
        (f"job {n}", 5, 32 + n) for n in range(8)
    ]
    result_df = history.look_up_history(spark, index_path, "job", 1, "job 3", rows=3)
    assert [row.id for row in result_df.collect()] == [35, 27, 19]
    assert len(
        {file.split("/")[-2] for file in result_df.inputFiles()}
    ) == 1 and "EqualTo(cluster_id,1)" in get_physical_plan(result_df)
    assert history.look_up_history(spark, index_path, "worker", 1, "nobody").isEmpty()


def test_recent_history_can_be_filtered_by_subject(spark, sample):
    for job, table, column in (
        (history.recent_job_history, "job_history", "uuid"),
        (history.recent_worker_history, "worker_history", "name"),
    ):
        filters = {
            name: read_rows(sample, table)[0][name] for name in ("cluster_id", column)
        }
        result_df = job(spark, sample, **filters)
        assert set(select_sorted(rows_of(result_df), *filters)) == {
            tuple(filters.values())
        } and "EqualTo(" in get_physical_plan(result_df)


def test_duplicate_json_keys_resolve_to_last_value_in_any_session(spark, tmp_path):
    config = '{"general": {"weight": 2, "weight": 3}}'
    worker_json = (
        '{"id": 1, "id": 2, "name": "", "status": "", "lstatus": "", "last_ping": 0}'
    )
    tables = {
        "jobs": [{"id": 1, "uuid": "j", "config": config}],
        "job_requests": [
            {"seq": n, "uuid": "j", "op": op, "config": config}
            for n, op in enumerate(("info", "register"))
        ],
        "messages": [{"id": 1, "content": '{"uuid": "a", "uuid": "b"}'}],
        "dump_lines": [{"line_id": 1, "table_name": "workers", "body": worker_json}],
    }
    source = write_store(tmp_path, tables)
    for job, column, expected in (
        (jobs.job_info, "outcome", "ok"),
        (jobs.register_jobs, "weight", 3),
        (queue.list_messages, "job_uuid", "b"),
        (datasets.load_dumps, "row_id", 2),
    ):
        new_session = spark.newSession()
        assert new_session.conf.get(ALLOW_DUPLICATE_KEYS_CONF) == "false"
        assert select_sorted(rows_of(job(new_session, source)), column) == [(expected,)]


def test_cleanup_removes_only_temporary_tables(spark):
    retained_df = materialize(spark.range(3))
    with short_lived_tables(spark):
        temp_files = materialize(retained_df).inputFiles()
    assert temp_files and not any(Folder(spark, file).exists() for file in temp_files)
    assert retained_df.count() == materialize(retained_df).count() == 3
