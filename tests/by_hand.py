"""Small inputs with hand-computed results. Each threshold is tested once at the boundary and once a microsecond off."""

import json
from datetime import date
from typing import NamedTuple

from fleetledger.sources.schemas import SCHEMAS
from tests.support import at

TICK = 1e-6
DAY = 86_400


class Case(NamedTuple):
    """Input tables and the expected output rows for the given columns."""

    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]


def table(
    name: str, columns: str, /, *rows: tuple, **defaults
) -> dict[str, list[dict]]:
    """Build a table with rows numbered from 1 in its first column. Timestamps are given as seconds after the snapshot."""

    def convert_value(column: str, value):
        return at(value) if SCHEMAS[name][column] == "timestamp_ntz" else value

    id_column = next(iter(SCHEMAS[name]))
    records = ({**defaults, **dict(zip(columns.split(), row))} for row in rows)
    return {
        name: [
            {
                id_column: n,
                **{key: convert_value(key, value) for key, value in row.items()},
            }
            for n, row in enumerate(records, 1)
        ]
    }


def make_heartbeats(*rows: tuple) -> dict:
    return table("heartbeats", "worker ts kind", *rows, kind="ping")


def job_log(*rows: tuple) -> dict:
    return table(
        "job_history", "uuid ts status worker error", *rows, weight=2.0, enabled=1
    )


def worker_log(*rows: tuple) -> dict:
    return table("worker_history", "name ts status lstatus", *rows, lstatus="")


def make_settings_edits(op: str) -> dict:
    bodies = [
        {"name": name, "value": value}
        for name, value in (("tier", "b"), ("Tier", "c"), ("Tier", ""), ("zone", 7))
    ]
    edits = table(
        "row_edits",
        "body",
        *((json.dumps(body),) for body in bodies),
        table_name="cluster_settings",
        op=op,
    )
    return edits | table(
        "cluster_settings", "name value", ("tier", "a"), ("zone", "eu"), cluster_id=1
    )


def config(**bolts: str) -> str:
    return json.dumps(
        {
            "general": {},
            "bolts": [{"name": name, "cmd": cmd} for name, cmd in bolts.items()],
        }
    )


def make_failure_rows(uuid: str, *times: float) -> list[tuple]:
    return [
        row
        for ts in times
        for row in ((uuid, ts, "error", "w", f"at {ts}"), (uuid, ts, "waiting", "w"))
    ]


def make_job_move_rows(
    uuid: str, source: str, destination: str, ts: float
) -> list[tuple]:
    return [(uuid, -9999, "running", source), (uuid, ts, "running", destination)]


HEARTBEAT_GAPS = make_heartbeats(
    ("w", 0),
    ("w", 30, "poll"),
    ("w", 30),
    ("w", 60 + TICK),
    ("edge", 70),
    ("over", 70 - TICK),
    ("clock", 100),
)

DEADLINE_MESSAGES = table(
    "messages",
    "valid_until",
    (-TICK,),
    (0,),
    worker="w",
    cmd="start",
    content="{}",
    created=-60,
)

CASES = {
    "mark_dead_workers": Case(
        table(
            "workers",
            "status last_ping",
            ("alive", -30),
            ("closing", -30 - TICK),
            ("unloaded", -99),
        ),
        "id status",
        [(1, "alive"), (2, "dead"), (3, "unloaded")],
    ),
    "demote_stale_leaders": Case(
        table(
            "workers",
            "status last_ping",
            ("alive", -10),
            ("alive", -10 - TICK),
            ("closing", 0),
            lstatus="leader",
        ),
        "id lstatus",
        [(1, "leader"), (2, ""), (3, "")],
    ),
    "unassign_stale_jobs": Case(
        table(
            "jobs",
            "status last_ping",
            ("waiting", -30),
            ("waiting", -30 - TICK),
            ("running", -99),
        ),
        "id status",
        [(1, "waiting"), (2, "unassigned"), (3, "running")],
    ),
    "apply_heartbeats": Case(
        table("workers", "name", ("same",), ("newer",), last_ping=10)
        | make_heartbeats(("same", 10), ("newer", 10 + TICK)),
        "name last_ping moved",
        [("same", at(10), False), ("newer", at(10 + TICK), True)],
    ),
    "expire_messages": Case(DEADLINE_MESSAGES, "id", [(2,)]),
    "drain_messages": Case(
        DEADLINE_MESSAGES | make_heartbeats(("w", 5, "poll")),
        "id outcome queue_pos",
        [(1, "expired", None), (2, "delivered", 1)],
    ),
    "deliver_messages": Case(
        table(
            "messages",
            "worker valid_until",
            ("w", 5),
            ("w", 5 - TICK),
            ("v", 1800),
            ("v", 1800 - TICK),
            created=0,
        )
        | make_heartbeats(("w", 5, "poll")),
        "ref_id outcome delivered_at",
        [
            (1, "delivered", at(5)),
            (2, "expired", None),
            (3, "queued", None),
            (4, "expired", None),
        ],
    ),
    "update_where": Case(
        table(
            "jobs",
            "last_ping pid",
            (-DAY - TICK, 1),
            (-DAY, 1),
            (-2 * DAY, 0),
            (-2 * DAY, None),
            status="error",
        ),
        "id status",
        [(1, "unassigned"), (2, "error"), (3, "error"), (4, "error")],
    ),
    "delete_where": Case(
        job_log(
            ("j", -14 * DAY - TICK, "running", "w"),
            ("j", -14 * DAY, "running", "w"),
            ("j", -20 * DAY, "running"),
        ),
        "id",
        [(2,), (3,)],
    ),
    "shut_down_workers": Case(
        table(
            "worker_requests",
            "name ts op arg",
            *((name, 0, "shutdown") for name in ("in time", "too late", "at once")),
            ("in time", 60, "set_status", "unloaded"),
            ("at once", -TICK, "set_status", "unloaded"),
        )
        | make_heartbeats(
            ("in time", 60, "poll"),
            ("too late", 60 + TICK, "poll"),
            ("too late", 5),
            ("at once", 0, "poll"),
        )
        | table("workers", "name", ("at once",)),
        "name registered delivered_at unloaded_at outcome",
        [
            ("in time", False, at(60), at(60), "unloaded"),
            ("too late", False, None, None, "undelivered"),
            ("at once", True, at(0), None, "delivered"),
        ],
    ),
    "queue_backlog": Case(
        table(
            "messages",
            "worker created valid_until",
            ("a", -5, 60),
            ("b", 0, 60 - TICK),
            ("c", 0, 500),
            ("d", TICK, 500),
        )
        | table(
            "message_sends",
            "worker ts cmd valid_msec",
            ("a", 60, "start", 0),
            ("a", 0, None, 9000),
        )
        | make_heartbeats(
            ("c", 60, "poll"), ("d", 0, "poll"), ("d", 120 + TICK, "poll")
        ),
        "as_of n_pending n_workers oldest_s",
        [(at(0), 3, 3, 5.0), (at(60), 3, 2, 65.0), (at(120), 1, 1, 120 - TICK)],
    ),
    "revive_on_ping": Case(
        table(
            "workers",
            "name status lstatus last_ping",
            ("old ping", "dead", "leader", 10),
            ("new ping", "alive", "", 10),
            ("silent", "dead", "leader", 10),
        )
        | make_heartbeats(("old ping", 5), ("new ping", 20), ("stranger", 20)),
        "name status last_ping lease_ts revived",
        [
            ("old ping", "alive", at(10), at(10), True),
            ("new ping", "alive", at(20), None, False),
            ("silent", "dead", at(10), None, False),
        ],
    ),
    "validate_rows": Case(
        table(
            "dump_lines",
            "body",
            *(
                (
                    json.dumps(
                        {
                            "uuid": "j",
                            "config": "",
                            "status": "x" * 10,
                            "weight": 1,
                            "last_ping": 0,
                            **fields,
                        }
                    ),
                )
                for fields in (
                    {"id": 1},
                    {"id": 2, "status": "x" * 11, "uuid": None},
                    {"id": 2},
                )
            ),
            table_name="jobs",
        ),
        "line_id problem",
        [
            (2, "status_too_long"),
            (2, "uuid_missing"),
            (2, "duplicate_key"),
            (3, "duplicate_key"),
        ],
    ),
    "upsert_settings": Case(
        make_settings_edits("upsert"),
        "name value effect",
        [("tier", "b", "updated"), ("Tier", "", "inserted"), ("zone", "eu", "kept")],
    ),
    "insert_settings_if_absent": Case(
        make_settings_edits("insert_ignore"),
        "name value inserted n_ignored",
        [("tier", "a", False, 1), ("Tier", "c", True, 1), ("zone", "eu", False, 0)],
    ),
    "update_by_id": Case(
        table("jobs", "enabled", (0,), (0,), (0,), (0,))
        | table(
            "row_edits",
            "row_id body",
            *(
                (n, json.dumps({"enabled": flag}))
                for n, flag in enumerate((127, 128, -128, -129), 1)
            ),
            table_name="jobs",
            op="update",
        ),
        "id enabled n_applied",
        [(1, 127, 1), (2, 0, 0), (3, -128, 1), (4, 0, 0)],
    ),
    "config_changes": Case(
        table(
            "jobs",
            "uuid config",
            ("j", config(a="1", b="1")),
            ("j", config(ignored="1")),
        )
        | table(
            "job_requests",
            "config",
            (config(a="2", c="1"),),
            ("{cut",),
            (config(c="1"),),
            uuid="j",
            op="register",
        ),
        "seq component effect old_cmd new_cmd",
        [
            (1, "a", "replaced", "1", "2"),
            (1, "b", "removed", "1", None),
            (1, "c", "added", None, "1"),
            (3, "a", "removed", "2", None),
        ],
    ),
    "jobs_as_of": Case(
        job_log(
            ("j", -DAY, "running", "w"),
            ("j", -DAY, "error", None),
            ("j", -DAY + TICK, "waiting", "v"),
            ("k", TICK, "error"),
            ("edge", 0, "running", "w"),
        ),
        "as_of uuid history_id status worker",
        [
            (at(-DAY), "j", 2, "error", None),
            (at(0), "j", 3, "waiting", "v"),
            (at(0), "edge", 5, "running", "w"),
        ],
    ),
    "job_start_latency": Case(
        job_log(
            *((uuid, 0, "waiting", "w") for uuid in ("edge", "slow", "elsewhere")),
            ("edge", 10, "waiting", "w"),
            ("edge", 30, "running", "w"),
            ("slow", 30 + TICK, "running", "w"),
            ("elsewhere", 1, "running", "v"),
            ("nobody", 0, "waiting", None),
            ("nobody", 0, "running", None),
            *(
                (f"in {n}", ts, status, "w")
                for n in range(2, 19)
                for ts, status in ((0, "waiting"), (n, "running"))
            ),
        ),
        "n_assigned n_started n_slow p50_s p95_s max_s",
        [(21, 20, 1, 10.0, 30.0, 30 + TICK)],
    ),
    "job_recovery_times": Case(
        job_log(
            ("j", 0, "error", None),
            ("j", 2, "waiting", "w"),
            ("j", 3, "error", "w", "again"),
            ("j", 7, "running", "v"),
            ("j", 7, "error", "v", "open"),
        ),
        "first_id failed_on error n_error_rows cleared_at recovered_on downtime_s",
        [(1, None, None, 2, at(2), "v", 7.0), (5, "v", "open", 1, None, None, None)],
    ),
    "crash_loops": Case(
        job_log(
            *make_failure_rows("loop", 0, 300, 600),
            *make_failure_rows("broken", 0, 300, 600 + TICK),
            *[("twice", 0, "error")] * 3,
        ),
        "uuid started_at ended_at n_failures n_workers last_error",
        [("loop", at(0), at(600), 3, 1, "at 600")],
    ),
    "worker_availability": Case(
        worker_log(
            ("w", -1.5 * DAY, "alive"),
            ("w", -DAY, "dead"),
            ("w", -DAY, "dead"),
            ("w", -DAY / 4, "alive"),
            ("new", 0, "alive"),
        ),
        "name log_day known_s alive_s availability n_deaths",
        [
            ("w", date(2025, 2, 27), DAY / 2, DAY / 2, 1.0, 0),
            ("w", date(2025, 2, 28), float(DAY), DAY / 4, 0.25, 1),
        ],
    ),
    "worker_peak_load": Case(
        job_log(
            ("a", -30, "running", "w"),
            ("a", -20, "error", "w"),
            ("b", -20, "running", "w"),
            ("c", -5, "running", "w"),
            ("d", 0, "running", "w"),
            ("e", -9, "running", ""),
            ("no time at all", -7, "running", "w"),
            ("no time at all", -7, "error", "w"),
        ),
        "worker peak_jobs peak_at n_jobs job_seconds weight_seconds",
        [("w", 2, at(-5), 3, 35.0, 70.0)],
    ),
    "leader_terms": Case(
        worker_log(
            ("b", 0, "alive", "leader"),
            ("a", 0, "alive", "leader"),
            ("b", 0, "closing"),
            ("a", 5, "dead", "leader"),
        ),
        "name term_no started_at ended_at end_status previous_leader",
        [("b", 1, at(0), at(0), "closing", None), ("a", 2, at(0), None, None, "b")],
    ),
    "leadership_faults": Case(
        worker_log(
            ("a", 0, "alive"),
            ("a", 1, "alive", "leader"),
            ("b", 2, "alive", "leader"),
            ("a", 2, "alive"),
            ("c", 3, "alive", "leader"),
            ("b", 4, "dead", "leader"),
            ("c", 4, "alive"),
        ),
        "fault started_at ended_at max_leaders",
        [
            ("leaderless", at(0), at(1), 0),
            ("split", at(3), at(4), 2),
            ("leaderless", at(4), None, 0),
        ],
    ),
    "failover_times": Case(
        worker_log(("w", 10, "dead"), ("w", 11, "dead"))
        | job_log(
            ("at once", 10 - TICK, "running", "w"),
            ("at once", 10, "running", "v"),
            ("never", 0, "running", "w"),
            ("not yet", 10, "running", "w"),
        ),
        "uuid died_at resumed_at resumed_on failover_s",
        [("at once", at(10), at(10), "v", 0.0), ("never", at(10), None, None, None)],
    ),
    "mass_outages": Case(
        worker_log(
            ("a", 0, "dead"),
            ("b", 120, "dead"),
            ("c", 240, "dead"),
            ("known", 240, "alive"),
            ("d", 360 + TICK, "dead"),
            ("e", 361, "dead"),
        ),
        "started_at ended_at n_deaths n_workers n_known share",
        [(at(0), at(240), 3, 3, 4, 0.75)],
    ),
    "failure_cascades": Case(
        worker_log(
            ("a", 0, "dead"),
            ("b", 600, "dead"),
            ("late", 1200 + TICK, "dead"),
            ("moved at death", 700, "dead"),
            ("c", 800, "dead"),
        )
        | job_log(
            *make_job_move_rows("1", "a", "b", 0),
            *make_job_move_rows("2", "b", "late", 601),
            *make_job_move_rows("3", "b", "moved at death", 700),
            *make_job_move_rows("4", "b", "c", 800 - TICK),
        ),
        "name parent_id root_id depth cascade_size",
        [
            ("a", None, 1, 0, 3),
            ("b", 1, 1, 1, 3),
            ("c", 2, 1, 2, 3),
            ("late", None, 3, 0, 1),
            ("moved at death", None, 4, 0, 1),
        ],
    ),
    "heartbeat_sessions": Case(
        make_heartbeats(("w", 30, "poll"), ("w", 0), ("w", 30), ("w", 60 + TICK)),
        "started_at last_seen n_beats n_polls max_gap_s",
        [(at(0), at(30), 3, 1, 30.0), (at(60 + TICK), at(60 + TICK), 1, 0, 0.0)],
    ),
    "zombie_heartbeats": Case(
        table("workers", "name status", ("w", "dead"), ("w", "alive"))
        | table(
            "worker_requests",
            "name ts op arg",
            ("w", 10, "register"),
            ("w", 20, "set_status", "unloaded"),
            ("new", 10, "register"),
        )
        | make_heartbeats(
            ("w", 10 - TICK),
            ("w", 10),
            ("w", 20),
            ("w", 25),
            ("new", 10 - TICK),
            ("new", 10),
        ),
        "worker held_as n_beats last_ts",
        [
            ("w", "dead", 1, at(10 - TICK)),
            ("w", "unloaded", 2, at(25)),
            ("new", "unknown", 1, at(10 - TICK)),
        ],
    ),
    "stream_last_ping": Case(
        make_heartbeats(("w", 9), ("w", 5, "poll"), ("w", 1, "poll"), ("W", 2)),
        "worker last_ping last_poll",
        [("w", at(9), at(5)), ("W", at(2), None)],
    ),
    "stream_worker_timeouts": Case(
        HEARTBEAT_GAPS,
        "worker dead_at",
        [("w", at(60)), ("w", at(90 + TICK)), ("over", at(100 - TICK))],
    ),
    "stream_orphaned_jobs": Case(
        HEARTBEAT_GAPS
        | table(
            "workers",
            "name last_ping",
            ("w", -30),
            ("edge", 40),
            ("over", 40 - 2 * TICK),
            ("quiet", 70),
            ("gone", 70 - TICK),
        )
        | table(
            "jobs",
            "worker",
            *(
                (name,)
                for name in ("w", "edge", "over", "quiet", "gone", "clock", None)
            ),
            status="running",
        ),
        "worker orphaned_at",
        [("w", at(60)), ("over", at(70 - 2 * TICK)), ("gone", at(100 - TICK))],
    ),
    "stream_message_delivery": Case(
        table(
            "message_sends",
            "worker ts valid_msec",
            *(
                ("w", 30, 0),
                ("w", 0, 30_000),
                ("w", -TICK, 30_000),
                ("w", 30 + TICK, 70_000),
            ),
            *(
                ("v", 0, 100_000),
                ("v", -TICK, 100_000),
                ("w", 30, -1),
                ("w", 0, None),
                ("w", 0, 2**63 - 1),
            ),
            cmd="start",
        )
        | HEARTBEAT_GAPS,
        "seq outcome delivered_at",
        [
            (1, "delivered", at(30)),
            (2, "delivered", at(30)),
            (3, "expired", None),
            (4, "queued", None),
            (5, "queued", None),
            (6, "expired", None),
            (7, "expired", None),
        ],
    ),
    "stream_stale_assignments": Case(
        table(
            "job_requests",
            "uuid ts op worker status",
            *(
                (uuid, 0, "assign", "w")
                for uuid in ("at once", "in time", "too late", "wrong worker")
            ),
            ("at once", 0, "set_status", "w", "running"),
            ("in time", 30, "set_status", "w", "running"),
            ("too late", 30 + TICK, "set_status", "w", "running"),
            ("wrong worker", 1, "set_status", "v", "running"),
            *(
                ("nobody", 0, "assign", ""),
                ("not due", 70, "assign", "w"),
                ("due", 70 - TICK, "assign", "w"),
            ),
            ("clock", 100, "info"),
        ),
        "uuid deadline",
        [("too late", at(30)), ("wrong worker", at(30)), ("due", at(100 - TICK))],
    ),
    "stream_heartbeat_rates": Case(
        make_heartbeats(
            ("w", 0), ("w", 0, "poll"), ("v", 60 - TICK), ("w", 60), ("w", -TICK)
        ),
        "window_start n_beats n_polls n_workers",
        [(at(-60), 1, 0, 1), (at(0), 3, 1, 2), (at(60), 1, 0, 1)],
    ),
    "stream_error_bursts": Case(
        table(
            "job_requests",
            "uuid ts",
            ("a", 0),
            ("b", 100),
            ("b", 101),
            ("c", 300 - TICK),
            ("x", 1200),
            ("y", 1201),
            ("z", 1500),
            op="set_status",
            status="error",
        ),
        "window_start n_jobs n_reports",
        [(at(0), 3, 4)],
    ),
    "stream_ingest_requests": Case(
        table(
            "job_requests",
            "op status worker config",
            *(
                ("Assign",),
                ("assign", None, ""),
                ("set_status", "é" * 10),
                ("set_status", "é" * 11),
            ),
            *(
                ("register", None, None, text)
                for text in ('{"general": 1, "general": {}}', '{"general": 1}')
            ),
            uuid="j",
            ts=0,
        ),
        "seq outcome",
        list(
            enumerate(
                [
                    "unknown_op",
                    "missing_argument",
                    "accepted",
                    "too_long",
                    "accepted",
                    "bad_config",
                ],
                1,
            )
        ),
    ),
    "stream_registry_changes": Case(
        table(
            "jobs",
            "worker",
            ("w",),
            (None,),
            uuid="j",
            status="waiting",
            error="old",
            last_ping=0,
        )
        | table(
            "job_requests",
            "ts worker status error",
            (9, "", "error", "boom"),
            (5, "w", "running"),
            (7, "v", "odd"),
            (8, "w"),
            uuid="j",
            op="set_status",
        ),
        "id status error last_ping n_logged",
        [(1, "running", None, at(5), 3), (2, "error", "boom", at(9), 3)],
    ),
    "stream_worker_registry": Case(
        table(
            "worker_requests",
            "ts op arg",
            (1, "set_status", "dead"),
            (9, "register"),
            (5, "set_lstatus", "leader"),
            (7, "set_status"),
            name="w",
        ),
        "status lstatus last_ping n_logged",
        [("alive", "leader", at(5), 2)],
    ),
    "drop_retried_calls": Case(
        table(
            "worker_requests",
            "ts arg",
            (20, None),
            (0, None),
            (9, None),
            (31 + TICK, None),
            (40, None),
            (10, ""),
            name="w",
            op="check",
        )
        | table(
            "message_sends", "ts payload", (0, None), (10, {}), (20, {}), worker="w"
        ),
        "feed seq attempt first_seq",
        [
            *(
                ("worker_requests", *row)
                for row in (
                    (2, 1, 2),
                    (3, 2, 2),
                    (1, 3, 2),
                    (4, 1, 4),
                    (5, 1, 5),
                    (6, 1, 6),
                )
            ),
            *(("message_sends", *row) for row in ((1, 1, 1), (2, 1, 2), (3, 2, 2))),
        ],
    ),
    "resolve_name_variants": Case(
        table("workers", "name", ("café",), ("café",), ("node",), ("Node",))
        | table("jobs", "uuid worker", ("Job", ""))
        | table("job_requests", "uuid worker", ("job ", "CAFE"), ("Job", None))
        | make_heartbeats(
            ("CAFE", 0), ("café", 0), (" café", 0), ("NODE", 0), ("job", 0)
        ),
        "kind spelling n_references n_matches outcome resolved_to",
        [
            ("worker", "CAFE", 2, 1, "resolved", "café"),
            ("worker", " café", 1, 0, "unknown", None),
            ("worker", "NODE", 1, 2, "ambiguous", None),
            ("worker", "job", 1, 0, "unknown", None),
            ("job", "job ", 1, 1, "resolved", "Job"),
        ],
    ),
    "delete_jobs": Case(
        table(
            "jobs",
            "cluster_id uuid status",
            (1, "a", "running"),
            (1, "a", "error"),
            (2, "a"),
            (1, "A"),
            (1, "b"),
        )
        | table(
            "job_requests",
            "uuid op",
            ("a", "delete"),
            ("a", "delete"),
            ("b", "stop"),
            ("nobody", "delete"),
        ),
        "id",
        [(3,), (4,), (5,)],
    ),
    "jobs_for_workers": Case(
        table(
            "jobs",
            "cluster_id worker status enabled worker_affinity",
            (1, "w", "error", 0, "w,, v"),
            (1, "w", "running", -1, None),
            (2, "w"),
            (1, "W"),
            (1, "quiet"),
            (1, None),
        )
        | table(
            "worker_requests",
            "name op",
            ("w", "list_jobs"),
            ("w", "list_jobs"),
            ("quiet", "register"),
        ),
        "id status enabled affinity",
        [(1, "error", False, "w, v"), (2, "running", True, "")],
    ),
    "enqueue_shutdowns": Case(
        table(
            "messages",
            "id worker",
            (8, "w"),
            cmd="start",
            content="null",
            created=-9,
            valid_until=-1,
        )
        | table(
            "worker_requests",
            "seq name op ts",
            (5, "w", "shutdown", 1),
            *[(3, "new", "shutdown", 2)] * 2,
            (4,),
        ),
        "id worker cmd content created valid_until",
        [
            (8, "w", "start", "null", at(-9), at(-1)),
            (9, "new", "shutdown", "{}", at(2), at(62)),
            (10, "w", "shutdown", "{}", at(1), at(61)),
        ],
    ),
    "history_changes": Case(
        worker_log(("w", 9, "alive"), ("w", 2, "alive"), ("w", 3, "dead", "leader"))
        | job_log(
            ("w", 1, "error", "w", None),
            *[("w", 2, "error", "w", "")] * 2,
            ("w", 4, "error"),
        ),
        "table_name id changed",
        [
            ("worker_history", 1, "insert"),
            ("worker_history", 3, "status,lstatus"),
            ("job_history", 1, "insert"),
            ("job_history", 2, "error"),
            ("job_history", 4, "worker,error"),
        ],
    ),
    "count_by_lstatus": Case(
        table(
            "workers",
            "cluster_id lstatus",
            (1, ""),
            (1, ""),
            (1, "leader"),
            (1, "Leader"),
            (2, "leader"),
            name="w",
        ),
        "cluster_id lstatus cnt",
        [(1, "", 2), (1, "leader", 1), (1, "Leader", 1), (2, "leader", 1)],
    ),
    "time_offsets": Case(
        table("workers", "last_ping", (0,), (-30,), (-30 - TICK,)),
        "id dead_after lease_until left_s",
        [
            (1, at(30), at(10), 30.0),
            (2, at(0), at(-20), 0.0),
            (3, at(-TICK), at(-20 - TICK), -TICK),
        ],
    ),
    "json_encode": Case(
        table(
            "message_sends",
            "payload",
            (None,),
            ({},),
            ({"reason": 'é "x"\n', "grace_sec": 0, "targets": [None]},),
        ),
        "seq content with_nulls",
        [
            (1, "null", "null"),
            (2, "{}", '{"uuid":null,"reason":null,"grace_sec":null,"targets":null}'),
            (
                3,
                r'{"reason":"é \"x\"\n","grace_sec":0,"targets":[null]}',
                r'{"uuid":null,"reason":"é \"x\"\n","grace_sec":0,"targets":[null]}',
            ),
        ],
    ),
    "json_decode": Case(
        table(
            "messages",
            "content",
            ('{"uuid": "a", "targets": ["b", "a", 7, null]}',),
            (r'{"uuid": 7, "targets": ["\u00e9"]}',),
            ('{"uuid": "cut off"',),
            ('["a"]',),
        ),
        "id uuid",
        [(1, "a"), (1, "b"), (2, "é")],
    ),
}
