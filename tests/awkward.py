"""Small synthetic tables that concentrate edge cases on a few keys.

All data is generated for the tests, including the malformed JSON. Timestamps fall on a coarse grid so that ties and exact
boundaries are common. Keys repeat, ids and sequence numbers can be negative, and one worker and one job in cluster 1 are
hot keys, each accounting for about a third of the rows in their tables.
"""

import json
import random
from collections.abc import Callable
from datetime import datetime

from fleetledger.model import JOB_OPS
from fleetledger.sources.schemas import DATA_TABLES, SCHEMAS
from tests.support import at

DAY = 86_400
NAMES = [
    "hot",
    "node9",
    "node10",
    "Node9",
    "node9 ",
    "n～",
    "n\U0001f600",
    'it"s 5%',
    "node1",
    "node-default",
]
UUIDS = ["hot", "a.ingest.1", "A.INGEST.1", "billing.ingest.2", "t", 'q"\\é', "u" * 101]
WORKER_STATUSES = [
    "alive",
    "alive",
    "alive",
    "dead",
    "dead",
    "unloaded",
    "closing",
    "DEAD",
    "unknown",
]
LSTATUSES = ["", "", "", "candidate", "candidate", "leader", "standby"]
JOB_STATUSES = [
    "running",
    "running",
    "waiting",
    "waiting",
    "error",
    "error",
    "unassigned",
    "ERROR",
    "much too long",
]
AFFINITIES = [
    None,
    "",
    "",
    ",",
    "hot",
    "node9,,node10",
    "node10, node9,node10",
    "n～,n\U0001f600",
    "x,y",
    "y,z,node1",
]
ERRORS = [
    None,
    "",
    "Timeout after 30 ms",
    "timeout  after\t7 ms \n  at stage 2",
    "TİMEOUT",
    "status 50\n",
    "status 50\U0001f600",
    "timeout, WILL RETRY",
    "É 12 ٣",
    "e" * 1001,
]
INVALID_JSON_OBJECTS = [
    "",
    "null",
    "7",
    '"text"',
    '[{"uuid":"a"}]',
    '{"uuid":',
    '{"uuid":"a"} junk',
    '{"a":1}{"b":2}',
    "{'a':1}",
    "{}]",
]
JSON_VALUES = [None, 0, 7, -3, 2.5, 1.0, True, "7", "", "text", [], ["a", 1], {"k": 1}]


class EdgeCaseTableBuilder:
    """Builds one set of tables from a seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.choice = self.random.choice

    def build(self) -> dict[str, list[dict]]:
        return {
            "workers": self._table(24, self._worker),
            "jobs": self._table(40, self._job),
            "messages": self._table(80, self._message),
            "cluster_settings": self._settings(),
            "worker_history": self._table(500, self._worker_state),
            "job_history": self._table(900, self._job_state),
            "heartbeats": self._feed(700, self._heartbeat),
            "worker_requests": self._feed(600, self._worker_request),
            "job_requests": self._feed(800, self._job_request),
            "message_sends": self._feed(250, self._send),
            "row_edits": self._feed(300, self._edit),
            "dump_lines": self._feed(400, self._dump_line, "line_id"),
        }

    def _table(
        self, num_rows: int, make_row: Callable[[], dict], key: str = "id"
    ) -> list[dict]:
        return [
            {key: row_id, **make_row()}
            for row_id in self.random.sample(
                range(-num_rows // 4, 2 * num_rows), num_rows
            )
        ]

    def _feed(
        self, num_rows: int, make_row: Callable[[], dict], key: str = "seq"
    ) -> list[dict]:
        rows = self._table(num_rows, make_row, key)
        return rows + self.random.sample(rows, num_rows // 10) + rows[:1] * 30

    def _keyed(self, column: str, names: list[str]) -> dict:
        if self.random.random() < 0.33:
            return {"cluster_id": 1, column: "hot"}
        return {"cluster_id": self.choice([1, 1, 2, 3]), column: self.choice(names)}

    def _nudge(self) -> float:
        return self.choice([0] * 6 + [1e-6, -1e-6])

    def _feed_time(self) -> datetime:
        return at(
            self.choice([0, 0, 0, 1500])
            + 10 * self.random.randint(-4, 34)
            + self._nudge()
        )

    def _log_time(self) -> datetime:
        day = self.choice([-29, -28, -21, -14, -14, -14, -7, 0])
        return at(day * DAY + 60 * self.random.randint(-12, 12) + self._nudge())

    def _ping_time(self) -> datetime:
        return at(-self.choice([0, 0, 5, 10, 30, 31, DAY, 2 * DAY]) + self._nudge())

    def _document(self, fields: dict, corruption_rate: float = 0.1) -> str:
        """Serialize the fields as JSON, randomly dropping or mistyping some, or return text that is not a JSON object."""
        if self.random.random() < corruption_rate:
            return self.choice(INVALID_JSON_OBJECTS)
        sampled_fields = {
            name: value
            for name, value in fields.items()
            if self.random.random() > corruption_rate / 2
        }
        corrupted_fields = {
            name: (
                self.choice(JSON_VALUES)
                if self.random.random() < corruption_rate
                else value
            )
            for name, value in sampled_fields.items()
        }
        return json.dumps(corrupted_fields, ensure_ascii=self.choice([True, False]))

    def _config(self) -> str:
        def make_component() -> object:
            inputs = [
                self.choice([{"source": name}] * 6 + [name])
                for name in self.random.sample([*"abcdefz", 1], 2)
            ]
            fields = {
                "name": self.choice([*"abcdef", 1]),
                "type": self.choice(["x", 1]),
                "cmd": self.choice(["p", "P", None]),
            }
            return self.choice(
                [{**fields, "inputs": inputs, "init": {"url": "http://host/*x*/"}}] * 8
                + ["a", None]
            )

        affinity = self.choice([["hot", 3, None, "", " b"], [], "hot", None])
        general = {
            "heartbeat": self.choice(JSON_VALUES),
            "weight": self.choice(JSON_VALUES),
            "worker_affinity": affinity,
        }
        components = {
            "spouts": [make_component() for _ in range(self.choice([0, 1, 2]))],
            "bolts": [make_component() for _ in range(self.choice([0, 3, 7]))],
        }
        text = self._document(
            {"general": self.choice([general, general, {}]), **components}
        )
        return self.choice([text, f'// "note\n{text} /* "weight": 9 */ // end'])

    def _worker(self) -> dict:
        state = {
            "status": self.choice(WORKER_STATUSES),
            "lstatus": self.choice(LSTATUSES),
            "last_ping": self._ping_time(),
        }
        return {**self._keyed("name", NAMES), **state}

    def _job_fields(self) -> dict:
        return {
            **self._keyed("uuid", UUIDS),
            "status": self.choice(JOB_STATUSES),
            "worker": self.choice([None, "", *["hot"] * 6, *NAMES]),
            "weight": self.choice([0.0, 0.5, 1.0, 2.0, 2.5]),
            "worker_affinity": self.choice(AFFINITIES),
            "error": self.choice(ERRORS),
            "enabled": self.choice([0, 1, 1, 2, -1]),
            "pid": self.choice([None, 0, 1000, 1001, 30000, 30001]),
        }

    def _job(self) -> dict:
        return {
            **self._job_fields(),
            "config": self._config(),
            "last_ping": self._ping_time(),
        }

    def _job_state(self) -> dict:
        return {**self._job_fields(), "ts": self._log_time()}

    def _worker_state(self) -> dict:
        state = {
            "status": self.choice(WORKER_STATUSES),
            "lstatus": self.choice(["", "leader"]),
            "ts": self._log_time(),
        }
        return {**self._keyed("name", NAMES), **state}

    def _payload(self) -> dict:
        return {
            "uuid": self.choice([None, *UUIDS]),
            "reason": self.choice([None, "", 'line\n"two"\t\\ / é \U0001f600']),
            "grace_sec": self.choice([None, 0, -5]),
            "targets": self.choice([None, [], ["t", None]]),
        }

    def _message(self) -> dict:
        timestamps = {
            "created": at(-self.choice([0, 60, 7200, -90])),
            "valid_until": at(self.choice([-60, 0, 20, 120, 1800]) + self._nudge()),
        }
        command = {
            "cmd": self.choice(["start", "report", "shutdown"]),
            "content": self._document(self._payload(), 0.2),
        }
        return {**self._keyed("worker", NAMES), **timestamps, **command}

    def _settings(self) -> list[dict]:
        versions = [
            "17",
            "3",
            "017",
            " 17",
            "17\n",
            "",
            "18",
            "0",
            "4",
            "13",
            "14",
            "15",
            "1234567890",
            "+4",
            "١٧",
        ]
        version_rows = [
            {"cluster_id": 2 + n, "name": "db_version", "value": value}
            for n, value in enumerate(versions)
        ]
        other_settings = [
            (1, "DB_VERSION", "17"),
            (2, "retired", "1"),
            (3, "retired", "1 "),
            (1, "Retired", "1"),
            (1, "tier", ""),
        ]
        return version_rows + [
            dict(zip(("cluster_id", "name", "value"), row)) for row in other_settings
        ]

    def _heartbeat(self) -> dict:
        return {
            **self._keyed("worker", NAMES[:-1]),
            "ts": self._feed_time(),
            "kind": self.choice(["ping", "poll", "poll", "POLL"]),
        }

    def _worker_request(self) -> dict:
        other_ops = [
            "register",
            "set_status",
            "set_status",
            "set_lstatus",
            "delete",
            "shutdown",
            "list_jobs",
            "stored",
        ]
        op = self.choice(other_ops + ["announce", "check"] * 4)
        arg = self.choice(
            [None, "unloaded", *(LSTATUSES if op == "set_lstatus" else WORKER_STATUSES)]
        )
        return {
            **self._keyed("name", NAMES),
            "ts": self._feed_time(),
            "op": op,
            "arg": arg,
        }

    def _job_request(self) -> dict:
        op = self.choice(
            [
                *JOB_OPS,
                "register",
                "register",
                "assign",
                "set_status",
                "set_status",
                "set_status",
                "stored",
                "STOP",
            ]
        )
        arguments = {
            "status": self.choice([None, *JOB_STATUSES]),
            "config": self.choice([None, *[self._config()] * 5]),
        }
        return {**self._job_fields(), **arguments, "ts": self._feed_time(), "op": op}

    def _send(self) -> dict:
        return {
            **self._keyed("worker", NAMES),
            "ts": self._feed_time(),
            "cmd": self.choice([None, "", "start", "start", "flush", "flush"]),
            "payload": self.choice([None, self._payload(), self._payload()]),
            "valid_msec": self.choice(
                [None, -1000, 0, 10_000, 30_000, 60_000, 300_000, 86_400_000]
            ),
        }

    def _record(self, table: str) -> dict:
        epoch_millis = 1_700_000_000_000 + self.random.randint(0, 999)
        values = {
            **self._worker(),
            **self._job_fields(),
            "cmd": "start",
            "content": "{}",
            "config": "",
            "id": self.random.randint(1, 4),
        }
        schema = SCHEMAS[table]
        return {
            name: epoch_millis if dtype == "timestamp_ntz" else values[name]
            for name, dtype in schema.items()
            if name != "cluster_id"
        }

    def _edit(self) -> dict:
        table, op = self.choice(
            [
                ("jobs", "update"),
                ("job_history", "insert"),
                ("cluster_settings", "upsert"),
                ("cluster_settings", "insert_ignore"),
            ]
        )
        if table == "cluster_settings":
            fields = {
                "name": self.choice(["tier", "Tier", "", "db_version"]),
                "value": self.choice(["", "a", "b"]),
            }
        else:
            fields = {**self._record(table), "enabled": self.choice([0, 1, 300])}
        if op == "update":
            fields = dict(self.random.sample(sorted(fields.items()), 5))
        row = {
            "cluster_id": self.choice([1, 1, 2, 9]),
            "row_id": self.choice([None, *range(-10, 30)]),
        }
        return {**row, "table_name": table, "op": op, "body": self._document(fields)}

    def _dump_line(self) -> dict:
        table = self.choice(DATA_TABLES)
        body = self.choice([None, *[self._document(self._record(table), 0.06)] * 20])
        return {
            "cluster_id": self.random.randint(1, 17),
            "table_name": self.choice([table] * 15 + ["Jobs"]),
            "body": body,
        }
