"""Declared schemas of the stored tables and the feeds. Timestamps have no time zone and are interpreted as UTC."""

SCHEMAS: dict[str, dict[str, str]] = {
    "workers": {
        "id": "bigint",
        "cluster_id": "bigint",
        "name": "string",
        "status": "string",
        "last_ping": "timestamp_ntz",
        "lstatus": "string",
    },
    "jobs": {
        "id": "bigint",
        "cluster_id": "bigint",
        "uuid": "string",
        "config": "string",
        "status": "string",
        "worker": "string",
        "weight": "double",
        "worker_affinity": "string",
        "last_ping": "timestamp_ntz",
        "error": "string",
        "enabled": "tinyint",
        "pid": "int",
    },
    "messages": {
        "id": "bigint",
        "cluster_id": "bigint",
        "worker": "string",
        "cmd": "string",
        "content": "string",
        "created": "timestamp_ntz",
        "valid_until": "timestamp_ntz",
    },
    "cluster_settings": {"cluster_id": "bigint", "name": "string", "value": "string"},
    "worker_history": {
        "id": "bigint",
        "cluster_id": "bigint",
        "ts": "timestamp_ntz",
        "name": "string",
        "status": "string",
        "lstatus": "string",
    },
    "job_history": {
        "id": "bigint",
        "cluster_id": "bigint",
        "ts": "timestamp_ntz",
        "uuid": "string",
        "status": "string",
        "worker": "string",
        "weight": "double",
        "worker_affinity": "string",
        "error": "string",
        "enabled": "tinyint",
        "pid": "int",
    },
    "heartbeats": {
        "seq": "bigint",
        "cluster_id": "bigint",
        "ts": "timestamp_ntz",
        "worker": "string",
        "kind": "string",
    },
    "worker_requests": {
        "seq": "bigint",
        "cluster_id": "bigint",
        "ts": "timestamp_ntz",
        "name": "string",
        "op": "string",
        "arg": "string",
    },
    "job_requests": {
        "seq": "bigint",
        "cluster_id": "bigint",
        "ts": "timestamp_ntz",
        "uuid": "string",
        "op": "string",
        "worker": "string",
        "status": "string",
        "error": "string",
        "pid": "int",
        "config": "string",
    },
    "message_sends": {
        "seq": "bigint",
        "cluster_id": "bigint",
        "ts": "timestamp_ntz",
        "worker": "string",
        "cmd": "string",
        "payload": "struct<uuid:string,reason:string,grace_sec:int,targets:array<string>>",
        "valid_msec": "bigint",
    },
    "row_edits": {
        "seq": "bigint",
        "cluster_id": "bigint",
        "table_name": "string",
        "op": "string",
        "row_id": "bigint",
        "body": "string",
    },
    "dump_lines": {
        "line_id": "bigint",
        "cluster_id": "bigint",
        "table_name": "string",
        "body": "string",
    },
}

# The tables that hold a cluster's coordination data, as opposed to its settings and its feeds.
DATA_TABLES = ("workers", "jobs", "messages", "worker_history", "job_history")

# The only nullable columns in those tables.
NULLABLE = ("worker", "worker_affinity", "error", "pid")


def nullable_columns(table: str) -> tuple[str, ...]:
    """Return the nullable columns of a stored table. ``worker`` is nullable for jobs but required for messages."""
    return NULLABLE if table in ("jobs", "job_history") else ()


def editable_columns(table: str) -> tuple[str, ...]:
    """Return the columns of a stored table that an edit may set: all except ``id`` and ``cluster_id``."""
    return tuple(
        column for column in SCHEMAS[table] if column not in ("id", "cluster_id")
    )


def ddl(table: str) -> str:
    """Return a declared table's schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[table].items()
    )


def primary_key(table: str) -> tuple[str, ...]:
    """Return a table's primary key columns. In a feed, rows with the same key are duplicates."""
    return (
        ("cluster_id", "name")
        if table == "cluster_settings"
        else tuple(SCHEMAS[table])[:1]
    )
