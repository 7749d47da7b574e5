"""Jobs that apply an administrator's direct edits to the tables."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import partial
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from fleetledger.functions import Expression
from fleetledger.model import JOB, SETTING, SNAPSHOT_AT, VERSION_SETTING, WORKER
from fleetledger.operators import edit_replay, edits, mutations
from fleetledger.scale.keyed import union_by_name
from fleetledger.scale.numbering import assign_next_ids, number_rows
from fleetledger.session import run_in_parallel
from fleetledger.sources.schemas import DATA_TABLES, editable_columns, nullable_columns
from fleetledger.sources.store import ADDED_DIR, Source, Store

ONE_DAY_AGO = f"TIMESTAMP_NTZ '{SNAPSHOT_AT - timedelta(days=1)}'"
TWO_WEEKS_AGO = f"TIMESTAMP_NTZ '{SNAPSHOT_AT - timedelta(days=14)}'"
LONG_FAILING_FILTER = f"status = 'error' AND last_ping < {ONE_DAY_AGO} AND pid > 0"
OLD_ROUTINE_HISTORY_FILTER = (
    f"ts < {TWO_WEEKS_AGO} AND status <> 'error' AND worker <> 'node-default'"
)
DISABLED_JOB_VALUES = MappingProxyType(
    {"status": "unassigned", "enabled": 0, "worker": None, "pid": None}
)
SETTING_FIELDS = ("name", "value")

# Report columns for the two widest tables. Reports on other tables include all columns.
ENABLED_AS_INT = "CAST(enabled AS int) AS enabled"
UPDATE_REPORT_COLUMNS = {
    "jobs": (
        "id",
        *JOB,
        "status",
        "worker",
        ENABLED_AS_INT,
        "pid",
        "error",
        "last_ping",
        "matched",
    )
}
DELETE_REPORT_COLUMNS = {
    "job_history": ("id", "cluster_id", "ts", "uuid", "status", "worker", "error")
}
UNIFIED_ROW_COLUMNS = """
    table_name cluster_id row_key id name value uuid status lstatus worker weight worker_affinity error enabled pid
    config last_ping ts cmd content created valid_until""".split()


def insert_rows(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    table: str = "job_history",
) -> DataFrame:
    """Append records to a table by field name, assigning new ids in arrival order. Only the new rows are written."""
    store = Store(spark, source)
    optional_columns = nullable_columns(table)
    required_columns = [
        name for name in editable_columns(table) if name not in optional_columns
    ]
    records, rejected = edits.read_records(
        store.read("row_edits"), table, "insert", required_columns, optional_columns
    )
    new_rows = assign_next_ids(
        records, "seq", store.read(table), store.last_id(table)
    ).drop("seq")
    results = store.output(target, "insert_rows", table=table)
    results.write(**{table + ADDED_DIR: new_rows}, rejected=rejected)
    return _cast_enabled_to_int(store.after(results).read(table))


def update_where(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    where: Expression = LONG_FAILING_FILTER,
    values: Mapping[str, object] = DISABLED_JOB_VALUES,
    table: str = "jobs",
) -> DataFrame:
    """Update all rows matching a predicate. By default, disable and unassign jobs that have been failing for over a day."""
    store = Store(spark, source)
    updated = mutations.update_where(store.read(table), where, values)
    results = store.output(target, "update_where", where=where, values=dict(values))
    (results.write_thinned if "id" in values else results.write)(**{table: updated})
    return results.read(table).selectExpr(*UPDATE_REPORT_COLUMNS.get(table, "*"))


def update_by_id(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    table: str = "jobs",
    fields: Sequence[str] = ("weight", "enabled", "error", "pid"),
) -> DataFrame:
    """Apply partial updates to the given fields by row id, distinguishing explicit nulls from omitted fields."""
    store = Store(spark, source)
    df = store.read(table)
    patches, rejected = edits.read_patches(
        store.read("row_edits"), table, df, fields, nullable_columns(table)
    )
    results = store.output(target, "update_by_id", fields=tuple(fields))
    results.write(
        **{table: mutations.patch_fields(df, patches, edits.ROW_KEY)}, rejected=rejected
    )
    key_columns = [
        name
        for name in ("id", "cluster_id", "uuid", "name")
        if name in df.columns and name not in fields
    ]
    return _cast_enabled_to_int(
        results.read(table).select(*key_columns, *fields, "n_applied")
    )


def delete_where(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    where: Expression = OLD_ROUTINE_HISTORY_FILTER,
    table: str = "job_history",
) -> DataFrame:
    """Delete all rows matching a predicate. By default, delete routine job history rows older than two weeks."""
    store = Store(spark, source)
    remaining = mutations.delete_where(store.read(table), where)
    results = store.output(target, "delete_where", where=where)
    results.write_thinned(**{table: remaining})
    return results.read(table).selectExpr(*DELETE_REPORT_COLUMNS.get(table, "*"))


def apply_row_edits(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply a mixed feed of inserts, updates, deletes and upserts in order, and return the final rows of all tables.

    Tables without edits are not written. For tables that only gain rows, only the new rows are written.
    """
    store = Store(spark, source)
    tables = {
        table: store.read(table) for table in (*DATA_TABLES, edit_replay.SETTINGS_TABLE)
    }
    validated = edit_replay.validate_edits(store.read("row_edits"))
    results = store.output(target, "apply_row_edits")

    def apply_table_edits(table: str) -> DataFrame:
        table_edits = validated.accepted.where(f"table_name = '{table}'")
        if table == edit_replay.SETTINGS_TABLE:
            results.write(
                **{table: edit_replay.replay_settings(tables[table], table_edits)}
            )
            return validated.rejected.limit(0)
        replayed = edit_replay.replay_rows(
            tables[table], table, table_edits, store.last_id(table)
        )
        results.write(
            **(
                {table + ADDED_DIR: replayed.inserted}
                if replayed.only_grows
                else {table: replayed.table}
            )
        )
        results.note_last_id(table, replayed.last_id)
        return replayed.rejected

    edited_tables = [
        table
        for (table,) in validated.accepted.select("table_name").distinct().collect()
    ]
    results.write(
        rejected=union_by_name(
            validated.rejected,
            *run_in_parallel(
                spark, *(partial(apply_table_edits, table) for table in edited_tables)
            ),
        )
    )
    updated_store = store.after(results)
    all_rows = union_by_name(
        *(
            updated_store.read(table).selectExpr(f"'{table}' AS table_name", "*")
            for table in tables
        )
    )
    return _cast_enabled_to_int(
        all_rows.selectExpr("*", "coalesce(string(id), name) AS row_key").select(
            UNIFIED_ROW_COLUMNS
        )
    )


def _cast_enabled_to_int(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        *(ENABLED_AS_INT if name == "enabled" else name for name in rows.columns)
    )


def upsert_settings(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert cluster settings, inserting missing ones and overwriting existing values."""
    store = Store(spark, source)
    records, rejected = edits.read_records(
        store.read("row_edits"), "cluster_settings", "upsert", SETTING_FIELDS
    )
    merged = mutations.upsert(store.read("cluster_settings"), records, SETTING)
    results = store.output(target, "upsert_settings")
    results.write(cluster_settings=merged, rejected=rejected)
    return results.read("cluster_settings")


def insert_settings_if_absent(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Seed default settings without overwriting any that exist."""
    store = Store(spark, source)
    records, rejected = edits.read_records(
        store.read("row_edits"), "cluster_settings", "insert_ignore", SETTING_FIELDS
    )
    merged = mutations.insert_if_absent(
        store.read("cluster_settings"), records, SETTING
    )
    results = store.output(target, "insert_settings_if_absent")
    results.write(cluster_settings=merged, rejected=rejected)
    return results.read("cluster_settings")


def seed_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the settings after initial startup, seeding schema version 0 for clusters with workers but no version."""
    store = Store(spark, source)
    clusters = store.read("workers").selectExpr("cluster_id").distinct()
    defaults = clusters.selectExpr(
        "0 AS seq", "cluster_id", f"'{VERSION_SETTING}' AS name", "'0' AS value"
    )
    return mutations.insert_if_absent(store.read("cluster_settings"), defaults, SETTING)


def restore_workers(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert each worker's latest state from the worker history into the registry, restoring deleted workers."""
    store = Store(spark, source)
    worker_history = store.read("worker_history").selectExpr(
        "id AS seq", *WORKER, "status", "lstatus", "ts AS last_ping"
    )
    restored = mutations.upsert(
        store.read("workers"), worker_history, WORKER, insert_only=["last_ping"]
    )
    return restored.selectExpr(
        "id", *WORKER, "status", "lstatus", "last_ping", "effect"
    )


def assign_ids(
    spark: SparkSession, source: Source, feed: str = "job_requests", last_id: int = 0
) -> DataFrame:
    """Deduplicate a feed's calls and assign consecutive ids after ``last_id`` in arrival order."""
    calls = (
        Store(spark, source).read(feed).selectExpr("seq", "cluster_id", "ts").distinct()
    )
    return number_rows(calls, ["seq"], after=last_id)
