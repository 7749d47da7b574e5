"""Tests for dump loading, upgrades, exports and other jobs that write full tables."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetledger.operators import dumps, upgrades
from fleetledger.plans import datasets, search
from fleetledger.sources.schemas import DATA_TABLES, SCHEMAS
from tests.one_by_one import get_ordered_calls
from tests.runs import Run, parametrize_runs
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    frame,
    select_sorted,
    read_rows,
    rows_of,
    write_store,
)


@parametrize_runs("load_dumps")
def test_every_dump_line_is_loaded_or_quarantined(run: Run):
    bodies = {line["line_id"]: line["body"] for line in run.input("dump_lines")}
    outcomes = [
        {
            "line_id": row["line_id"],
            "body": bodies[row["line_id"]],
            "reason": row["outcome"],
        }
        for row in run.report
    ]
    assert_same_rows(
        run.output("rejected"), [row for row in outcomes if row["reason"] != "loaded"]
    )
    for table in DATA_TABLES:
        fields = [
            name
            for name in dumps.REQUIRED_FIELDS[table]
            if SCHEMAS[table][name] in ("bigint", "string")
        ]
        loaded = [
            json.loads(bodies[row["line_id"]])
            for row in run.report
            if (row["table_name"], row["outcome"]) == (table, "loaded")
        ]
        assert loaded and select_sorted(run.output(table), *fields) == select_sorted(
            loaded, *fields
        )


@parametrize_runs("upgrade_dataset")
def test_upgrade_sets_version_only_for_upgraded_clusters(run: Run):
    skipped = {row["cluster_id"] for row in run.output("skipped_clusters")}
    upgraded = {line["cluster_id"] for line in run.input("dump_lines")} - skipped
    settings = {
        (row["cluster_id"], row["name"]): row["value"]
        for row in run.input("cluster_settings")
    }
    assert {settings[cluster, "db_version"] for cluster in skipped} == {
        " 17",
        "17\n",
        "",
        "18",
        "1234567890",
        "+4",
        "١٧",
    }
    settings.update({(cluster, "db_version"): "17" for cluster in upgraded})
    assert {
        (row["cluster_id"], row["name"]): row["value"]
        for row in run.output("cluster_settings")
    } == settings
    assert {table: len(run.output(table)) for table in DATA_TABLES} == Counter(
        row["table_name"] for row in run.report
    )
    assert {row["reason"] for row in run.output("rejected")} == {
        "bad_json",
        "unknown_table",
    }


@parametrize_runs("upgrade_dataset")
def test_upgrade_is_idempotent(run: Run, spark, tmp_path):
    rerun_df = datasets.upgrade_dataset(spark, str(run.target), str(tmp_path))
    assert_same_rows(
        rows_of(rerun_df), [{**row, "from_version": 17} for row in run.report]
    )
    for table in (*DATA_TABLES, "cluster_settings", "dump_lines"):
        assert_same_rows(read_rows(tmp_path, table), run.output(table))


def test_upgrade_applies_only_pending_steps_in_version_order(spark):
    def make_tagging_step(version: int):
        return lambda df, condition: df.withColumn(
            "name", F.expr(f"IF({condition}, name || ' {version}', name)")
        )

    lines = [
        {
            "line_id": n,
            "cluster_id": n,
            "table_name": "workers",
            "body": '{"name": "w"}',
        }
        for n in (0, 2, 10, 11)
    ]
    settings = [
        {"cluster_id": n, "name": "db_version", "value": str(n)} for n in (2, 10, 11)
    ]
    steps = {version: make_tagging_step(version) for version in (10, 1, 11, 2)}
    upgraded = upgrades.upgrade(
        frame(spark, "dump_lines", *lines),
        frame(spark, "cluster_settings", *settings),
        steps,
        10,
    )
    assert select_sorted(rows_of(upgraded.lines), "cluster_id", "name") == [
        (0, "w 1 2 10"),
        (2, "w 10"),
        (10, "w"),
    ]
    assert select_sorted(rows_of(upgraded.settings), "cluster_id", "value") == [
        (0, "10"),
        (2, "10"),
        (10, "10"),
        (11, "11"),
    ]


def test_audit_compares_stored_and_expected_versions(spark):
    settings = [
        {"cluster_id": n, "name": "db_version", "value": str(n)} for n in (1, 2, 3)
    ]
    audit_df = upgrades.audit_versions(
        frame(spark, "cluster_settings", *settings),
        frame(spark, "workers", {"cluster_id": 0}),
        expected=2,
    )
    expected = [
        (-1, "missing", 2),
        (1, "behind", 1),
        (2, "current", 0),
        (3, "ahead", 0),
    ]
    assert (
        select_sorted(rows_of(audit_df), "db_version", "verdict", "pending_steps")
        == expected
    )


def test_strict_audit_raises_with_version_mismatches(spark, sample):
    with pytest.raises(datasets.VersionMismatch) as exc_info:
        datasets.audit_versions(spark, sample, strict=True)
    assert "current" not in {
        row["verdict"] for row in rows_of(exc_info.value.mismatches)
    }


@parametrize_runs("clear_clusters", on=("awkward", "empty"))
def test_clear_preserves_other_clusters_settings_and_schemas(run: Run):
    for table in DATA_TABLES:
        assert_same_rows(
            run.output(table),
            [row for row in run.input(table) if row["cluster_id"] != 2],
        )
        assert (
            pq.read_table(run.target / f"{table}.parquet").schema.types
            == make_arrow_table(table, []).schema.types
        )
    assert_same_rows(run.output("cluster_settings"), run.input("cluster_settings"))


@parametrize_runs("export_sorted_history")
def test_export_is_globally_sorted_in_filename_order(run: Run):
    files = sorted((run.target / "job_history.parquet").glob("part-*"))
    positions = [
        position
        for file in files
        for position in pq.read_table(file)["sort_pos"].to_pylist()
    ]
    assert positions == list(range(1, len(run.input("job_history")) + 1))


@parametrize_runs("job_history_changes", "delete_where")
def test_filtered_history_preserves_all_columns_of_retained_rows(run: Run):
    retained_ids = {row["id"] for row in run.report}
    assert_same_rows(
        run.output("job_history"),
        [row for row in run.input("job_history") if row["id"] in retained_ids],
    )


@parametrize_runs("insert_rows")
def test_inserted_records_are_written_or_quarantined(run: Run):
    assert_same_rows(
        run.input("job_history") + run.output("job_history_added"), run.report
    )
    n_inserted = len(run.report) - len(run.input("job_history"))
    assert n_inserted + len(run.output("rejected")) == len(
        get_ordered_calls(run.input("row_edits"), "insert")
    )


@parametrize_runs("update_by_id")
def test_updates_are_applied_or_quarantined(run: Run):
    assert_same_rows(run.output("jobs"), run.report)
    n_applied = sum(row["n_applied"] for row in run.report)
    assert n_applied + len(run.output("rejected")) == len(
        get_ordered_calls(run.input("row_edits"), "update")
    )
    assert {"bad_json", "bad_enabled", "unknown_row"} <= {
        row["reason"] for row in run.output("rejected")
    }


@pytest.mark.parametrize("job", [datasets.load_dumps, datasets.upgrade_dataset])
def test_dump_values_incompatible_with_column_type_are_recorded_with_reason(
    spark, tmp_path, job
):
    base_row = {
        "uuid": "j",
        "config": "{}",
        "status": "running",
        "weight": 1,
        "last_ping": 0,
    }
    edge_cases = [
        {"enabled": True, "pid": None, "name": 7},
        {"last_ping": 17 * 10**17},
        {"enabled": 300, "pid": "7"},
    ]
    lines = [
        {
            "line_id": n,
            "table_name": "jobs",
            "body": json.dumps({"id": n, **base_row, **overrides}),
        }
        for n, overrides in enumerate(edge_cases)
    ]
    job(
        spark,
        write_store(tmp_path / "source", {"dump_lines": lines}),
        str(target := tmp_path / "target"),
    )
    reasons = [
        (lines[1]["body"], "unfit:last_ping"),
        (lines[2]["body"], "unfit:enabled,pid"),
    ]
    # load_dumps validates required fields; upgrade_dataset does not.
    rejected = [(lines[1]["body"], "bad_type")] if job is datasets.load_dumps else []
    assert len(read_rows(target, "jobs")) == 3 - len(rejected)
    assert select_sorted(read_rows(target, "rejected"), "body", "reason") == rejected
    assert (
        select_sorted(read_rows(target, "altered"), "body", "reason")
        == reasons[len(rejected) :]
    )


def test_dump_validation_rejects_out_of_range_timestamps(spark):
    timestamps = (
        -62_135_596_800_001,
        -62_135_596_800_000,
        253_402_300_799_999,
        253_402_300_800_000,
    )
    bodies = (
        json.dumps({"id": ts, "name": "", "status": "", "lstatus": "", "ts": ts})
        for ts in timestamps
    )
    lines = (
        {"line_id": n, "table_name": "worker_history", "body": body}
        for n, body in enumerate(bodies)
    )
    validated_df = dumps.validate_lines(frame(spark, "dump_lines", *lines)).orderBy(
        "line_id"
    )
    assert [row["outcome"] for row in rows_of(validated_df)] == [
        "bad_type",
        "loaded",
        "loaded",
        "bad_type",
    ]


def test_export_raises_when_filenames_would_sort_incorrectly():
    search._check_filename_order(
        ["part-00009-x-c000.snappy.parquet", "part-99999-x-c000.snappy.parquet"]
    )
    with pytest.raises(RuntimeError, match="too many files"):
        search._check_filename_order(
            ["part-99999-x-c000.snappy.parquet", "part-100000-x-c000.snappy.parquet"]
        )
