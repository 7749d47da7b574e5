"""Tests for row-level edits on any table and the output they provide to downstream jobs."""

import json

import pytest

from fleetledger.plans import edits
from fleetledger.sources.store import Store
from tests.support import at, select_sorted, read_rows, rows_of, write_store

WORKER = {"name": "w", "status": "alive", "lstatus": "", "last_ping": 0}
MESSAGE = {
    "worker": "w",
    "cmd": "start",
    "content": "{}",
    "created": 0,
    "valid_until": 0,
}
MAX_EPOCH_MILLIS = 253_402_300_799_999


def make_edit_feed(*rows: tuple) -> list[dict]:
    """Build row_edits records from (table, op, row_id, body) tuples given in arrival order."""
    return [
        {
            "seq": seq,
            "table_name": table,
            "op": op,
            "row_id": row_id,
            "body": json.dumps(body),
        }
        for seq, (table, op, row_id, body) in enumerate(rows, 1)
    ]


def test_mixed_edits_are_applied_in_order(spark, tmp_path):
    cases = [
        (("workers", "update", 8, {"status": "early"}), "unknown_row"),
        (("workers", "insert", None, WORKER | {"id": 1, "name": "new"}), None),
        (("workers", "update", 8, {"status": "closing"}), None),
        (("workers", "insert", None, WORKER | {"name": "brief"}), None),
        (("workers", "delete", 9, {}), None),
        (("workers", "delete", 9, {}), "unknown_row"),
        (("workers", "update", 9, {"status": "late"}), "unknown_row"),
        (("workers", "update", 7, {"status": "other cluster"}), "unknown_row"),
        (("workers", "update", 8, {"lstatus": None}), "bad_lstatus"),
        (("workers", "upsert", None, WORKER), "unknown_op"),
        (("jobs", "update", 1, {"worker": None, "enabled": -128}), None),
        (("jobs", "update", 1, {"pid": "7", "status": "never set"}), "bad_pid"),
        (("jobs", "delete", 1, []), "bad_json"),
        (
            ("messages", "insert", None, MESSAGE | {"valid_until": MAX_EPOCH_MILLIS}),
            None,
        ),
        (
            (
                "messages",
                "insert",
                None,
                MESSAGE | {"valid_until": MAX_EPOCH_MILLIS + 1},
            ),
            "bad_valid_until",
        ),
        (("messages", "insert", None, MESSAGE | {"worker": None}), "bad_worker"),
        (
            (
                "cluster_settings",
                "insert_ignore",
                None,
                {"name": "a", "value": "first"},
            ),
            None,
        ),
        (
            (
                "cluster_settings",
                "insert_ignore",
                None,
                {"name": "a", "value": "ignored"},
            ),
            None,
        ),
        (("cluster_settings", "upsert", None, {"name": "b", "value": "set"}), None),
        (
            (
                "cluster_settings",
                "insert_ignore",
                None,
                {"name": "b", "value": "ignored"},
            ),
            None,
        ),
        (("heartbeats", "insert", None, {}), "unknown_table"),
    ]
    tables = {
        "workers": [{"id": 7, "cluster_id": 2, "name": "far", "status": "alive"}],
        "jobs": [{"id": 1, "status": "running", "worker": "w", "enabled": 1}],
        "messages": [{"id": 3, "worker": "v"}],
        "row_edits": make_edit_feed(*(edit for edit, _ in cases)) * 2,
    }
    source = write_store(tmp_path / "source", tables)
    target = tmp_path / "target"
    for _ in range(2):
        final_rows = rows_of(edits.apply_row_edits(spark, source, str(target)))
        assert select_sorted(
            final_rows, "table_name", "row_key", "status", "worker", "enabled", "value"
        ) == [
            ("cluster_settings", "a", None, None, None, "first"),
            ("cluster_settings", "b", None, None, None, "set"),
            ("jobs", "1", "running", None, -128, None),
            ("messages", "3", None, "v", None, None),
            ("messages", "4", None, "w", None, None),
            ("workers", "7", "alive", None, None, None),
            ("workers", "8", "closing", None, None, None),
        ]
    expected_rejections = [
        (seq, reason) for seq, (_, reason) in enumerate(cases, 1) if reason
    ]
    assert (
        select_sorted(read_rows(target, "rejected"), "seq", "reason")
        == expected_rejections
    )
    output_tables = {path.stem for path in target.glob("*.parquet")}
    assert output_tables == {
        "workers",
        "jobs",
        "messages_added",
        "cluster_settings",
        "rejected",
    }
    assert Store(spark, [str(target), source]).last_id("workers") == 9


def test_chained_edits_apply_to_given_table_without_reusing_ids(spark, tmp_path):
    tables = {
        "workers": [
            {"id": n, "name": str(n), "status": "alive", "last_ping": at(0)}
            for n in (1, 2, 3)
        ],
        "row_edits": make_edit_feed(
            ("workers", "insert", None, WORKER),
            ("workers", "update", 4, {"status": "closing"}),
        ),
    }
    steps = [
        (edits.delete_where, {"where": "id = 3"}),
        (edits.update_where, {"where": "id = 2", "values": {"status": "dead"}}),
        (edits.insert_rows, {}),
        (edits.update_by_id, {"fields": ["status"]}),
    ]
    sources = [write_store(tmp_path / "source", tables)]
    for job, kwargs in steps:
        job(
            spark,
            sources,
            target := str(tmp_path / job.__name__),
            table="workers",
            **kwargs,
        )
        sources = [target, *sources]
    assert select_sorted(read_rows(sources[0], "workers"), "id", "status") == [
        (1, "alive"),
        (2, "dead"),
        (4, "closing"),
    ]


def test_update_raises_on_cast_overflow(spark, sample):
    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        edits.update_where(spark, sample, where="true", values={"enabled": 300})
