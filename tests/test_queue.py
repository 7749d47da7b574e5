"""Tests for the output tables of the message queue jobs."""

from fleetledger.model import FEED_END, SNAPSHOT_AT
from fleetledger.operators import delivery, messages, mutations
from fleetledger.sources.store import Store
from tests.one_by_one import get_ordered_calls
from tests.runs import Run, parametrize_runs
from tests.support import (
    assert_same_rows,
    at,
    frame,
    get_physical_plan,
    select_sorted,
    rows_of,
    write_store,
)


@parametrize_runs("enqueue_messages", "deliver_messages")
def test_incomplete_sends_are_quarantined_once(run: Run):
    incomplete = [
        send
        for send in get_ordered_calls(run.input("message_sends"))
        if None in (send["cmd"], send["valid_msec"])
    ]
    expected = [
        (send["seq"], "no_cmd" if send["cmd"] is None else "no_validity")
        for send in incomplete
    ]
    assert select_sorted(run.output("rejected"), "seq", "reason") == expected


@parametrize_runs("next_message")
def test_dequeue_retains_other_unexpired_messages(run: Run):
    dequeued_ids = {row["id"] for row in run.report}
    remaining = [
        row
        for row in run.input("messages")
        if row["valid_until"] >= SNAPSHOT_AT and row["id"] not in dequeued_ids
    ]
    assert_same_rows(run.output("messages"), remaining)


@parametrize_runs("drain_messages")
def test_drain_retains_unpolled_messages_and_updates_last_ping(run: Run):
    remaining = [row for row in run.report if row["outcome"] == "remaining"]
    assert select_sorted(run.output("messages"), "id") == select_sorted(remaining, "id")
    pollers = set(
        select_sorted(
            (
                heartbeat
                for heartbeat in run.input("heartbeats")
                if heartbeat["kind"] == "poll"
            ),
            "cluster_id",
            "worker",
        )
    )
    expected = [
        (
            {**row, "last_ping": max(row["last_ping"], SNAPSHOT_AT)}
            if (row["cluster_id"], row["name"]) in pollers
            else row
        )
        for row in run.input("workers")
    ]
    assert_same_rows(run.output("workers"), expected)


@parametrize_runs("deliver_messages")
def test_delivery_writes_each_message_to_at_most_one_table(run: Run):
    delivered, queued = (
        [row for row in run.report if row["outcome"] == outcome]
        for outcome in ("delivered", "queued")
    )
    assert_same_rows(run.output("deliveries"), delivered)
    assert all(row["content"] is not None for row in run.output("deliveries"))
    columns = ("cluster_id", "worker", "cmd", "valid_until")
    assert select_sorted(run.output("messages"), *columns) == select_sorted(
        queued, *columns
    )
    assert len(set(select_sorted(run.output("messages"), "id"))) == len(queued)


def test_message_content_is_joined_without_broadcast(spark, tmp_path):
    base_message = {"cmd": "stop", "created": at(0), "valid_until": at(9000)}
    base_send = {"cmd": "start", "ts": at(0), "valid_msec": 9_000_000}
    tables = {
        "messages": [
            {**base_message, "id": n, "worker": name, "content": f'"{name}"'}
            for n, name in enumerate("ab", 1)
        ],
        "message_sends": [
            {**base_send, "seq": n, "worker": name} for n, name in enumerate("ab", 1)
        ],
        "heartbeats": [{"seq": 1, "worker": "a", "ts": at(1), "kind": "poll"}],
    }
    store = Store(spark, write_store(tmp_path, tables))
    outgoing_df = messages.build_outgoing_messages(store.read("message_sends")).accepted
    deliveries_df, _, remaining_df = delivery.deliver(
        store.read("messages"), outgoing_df, store.read("heartbeats"), FEED_END
    )
    assert select_sorted(rows_of(deliveries_df), "queue_pos", "content") == [
        (1, '"a"'),
        (2, "null"),
    ]
    assert select_sorted(rows_of(remaining_df), "id", "content") == [
        (2, '"b"'),
        (3, "null"),
    ]
    assert "Broadcast" not in get_physical_plan(deliveries_df) + get_physical_plan(
        remaining_df
    )


def test_drained_ids_are_not_reused(spark):
    sends_df = frame(
        spark,
        "message_sends",
        *(
            {"seq": n, "ts": at(0), "worker": "w", "cmd": f"c{n}", "valid_msec": 1}
            for n in (9, 4)
        ),
    )
    queue_df = mutations.insert_rows(
        frame(spark, "messages"),
        messages.build_outgoing_messages(sends_df).accepted,
        last_id=41,
    )
    assert select_sorted(rows_of(queue_df), "id", "cmd", "content") == [
        (42, "c4", "null"),
        (43, "c9", "null"),
    ]
