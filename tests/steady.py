"""Synthetic fleet data that repeats the same events every minute, with one file per feed and minute."""

import os
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table, at

MINUTES = 17
LATENESS = 2

# Events emitted every minute; ts is the offset in seconds within the minute.
ON_TIME_EVENTS = {
    "heartbeats": [
        *({"worker": "w", "ts": second, "kind": "poll"} for second in (0, 20, 40)),
        *({"worker": worker, "ts": 5, "kind": "ping"} for worker in ("flaky", "tardy")),
    ],
    "message_sends": [
        {"worker": worker, "ts": 30, "cmd": "start", "valid_msec": 15_000}
        for worker in ("w", "flaky", "tardy")
    ],
    "job_requests": [
        *(
            {"uuid": uuid, "ts": 1, "op": "assign", "worker": worker}
            for uuid, worker in zip("ab", ("flaky", "tardy"))
        ),
        *(
            {"uuid": uuid, "ts": 10, "op": "set_status", "status": "error"}
            for uuid in "abc"
        ),
    ],
    "worker_requests": [
        {"name": name, "ts": 2, "op": "set_status", "arg": "alive"}
        for name in ("w", "stranger")
    ],
}

# Events that also occur every minute, but arrive LATENESS minutes late and invalidate results already stored.
LATE_EVENTS = {
    "heartbeats": [{"worker": "tardy", "ts": 33, "kind": "poll"}],
    "message_sends": [{"worker": "w", "ts": 2, "cmd": "stop", "valid_msec": 30_000}],
    "job_requests": [
        {
            "uuid": "b",
            "ts": 2,
            "op": "set_status",
            "status": "running",
            "worker": "tardy",
        },
        {"uuid": "e", "ts": 3, "op": "set_status", "status": "error"},
    ],
    "worker_requests": [
        {"name": "flaky", "ts": 3, "op": "set_status", "arg": "closing"}
    ],
}

# Events that arrive in the final batch with an event time in the first minute.
VERY_LATE_EVENTS = {
    "heartbeats": [{"worker": "flaky", "ts": 35, "kind": "poll"}],
    "message_sends": [{"worker": "w", "ts": 1, "cmd": "stop", "valid_msec": 30_000}],
    "job_requests": [
        {
            "uuid": "a",
            "ts": 2,
            "op": "set_status",
            "status": "running",
            "worker": "flaky",
        },
        {"uuid": "d", "ts": 3, "op": "set_status", "status": "error"},
    ],
    "worker_requests": [{"name": "w", "ts": 3, "op": "set_status", "arg": "closing"}],
}


def write_steady_fleet(folder: Path) -> str:
    folder.mkdir()
    workers = [
        {"id": n, "name": name, "status": "alive", "last_ping": at(0)}
        for n, name in enumerate(("w", "flaky"))
    ]
    jobs = [
        {"id": n, "uuid": uuid, "status": "running", "worker": "flaky"}
        for n, uuid in enumerate("abc")
    ]
    snapshot = {
        "workers": workers,
        "jobs": jobs,
        "messages": [],
        "worker_history": [],
        "job_history": [],
    }
    for table, rows in snapshot.items():
        pq.write_table(make_arrow_table(table, rows), folder / f"{table}.parquet")
    for feed in ON_TIME_EVENTS:
        (folder / f"{feed}.parquet").mkdir()
        for batch_id in range(MINUTES + 1):
            redelivered = _make_batch_rows(feed, batch_id - 1)[-1:] if batch_id else []
            path = folder / f"{feed}.parquet" / f"{batch_id}.parquet"
            pq.write_table(
                make_arrow_table(feed, _make_batch_rows(feed, batch_id) + redelivered),
                path,
            )
            os.utime(path, (batch_id + 1, batch_id + 1))
    return str(folder)


def _make_batch_rows(feed: str, batch_id: int) -> list[dict]:
    by_minute = (
        {batch_id - LATENESS: LATE_EVENTS, batch_id: ON_TIME_EVENTS}
        if batch_id < MINUTES
        else {0: VERY_LATE_EVENTS}
    )
    events = [
        (minute, event)
        for minute, by_feed in by_minute.items()
        if minute >= 0
        for event in by_feed[feed]
    ]
    return [
        {**row, "seq": 10 * batch_id + n, "ts": at(60 * minute + row["ts"])}
        for n, (minute, row) in enumerate(events)
    ]
