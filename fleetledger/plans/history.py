"""Jobs that write and read the audit logs."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetledger.functions.fields import is_set
from fleetledger.functions.predicates import equals
from fleetledger.functions.times import DAY
from fleetledger.model import (
    HISTORY_START,
    JOB,
    RECENT_HISTORY_ROWS,
    SNAPSHOT_AT,
    WORKER,
)
from fleetledger.operators import history, job_activity, journals
from fleetledger.scale.keyed import union_by_name, aggregate_by_key
from fleetledger.scale.numbering import assign_next_ids
from fleetledger.session import run_in_parallel
from fleetledger.sources.archive import SubjectIndex
from fleetledger.sources.folders import Folder, materialize, scratch_folder
from fleetledger.sources.store import ADDED_DIR, Source, Store

SIDE_OUTPUT_TABLES = {
    "worker_log": "worker_history",
    "job_log": "job_history",
    "outbox": "messages",
}
SUBJECT_KEYS = {"worker": WORKER, "job": JOB}
ROUTINE_JOB_OPS = ("assign", "set_status", "set_pid", "enable", "disable")


def log_worker_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append the state after each registration and status call to the worker history, and return the new rows."""
    store = Store(spark, source)
    journal = journals.build_worker_journal(
        store.read("workers"), store.read("worker_requests"), journals.LOGGED_WORKER_OPS
    )
    return _append(
        store, target, "worker_history", journals.build_worker_audit_entries(journal)
    )


def log_job_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append the state after each assign, status, pid and enable call to the job history, and return the new rows."""
    store = Store(spark, source)
    journal = journals.build_job_journal(
        store.read("jobs"), store.read("job_requests"), ROUTINE_JOB_OPS
    )
    return _append(
        store, target, "job_history", journals.build_job_audit_entries(journal)
    ).withColumn("enabled", is_set("enabled"))


def _append(
    store: Store, target: str | None, table: str, entries: DataFrame
) -> DataFrame:
    new_rows = _numbered(store, table, materialize(entries))
    store.output(target, f"log_{table}").write(
        **{table + ADDED_DIR: new_rows.drop("seq")}
    )
    return new_rows


def _numbered(store: Store, table: str, entries: DataFrame) -> DataFrame:
    """Assign ids in ``seq`` order. An election's entries share one ``seq``, so other columns break ties, cluster first."""
    existing = store.read(table)
    sort_columns = ["seq", *existing.drop("id", "content", "error").columns]
    return assign_next_ids(
        entries, sort_columns, existing, store.last_id(table)
    ).selectExpr("seq", *existing.columns)


def append_by_products(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append an upstream job's audit entries to the history tables and its outbox to the queue, and count the rows added.

    ``source`` lists the upstream job's target first, then its input store. Only the new rows are written.
    """
    store = Store(spark, source)
    new_rows_by_table = {
        table: store.read(side_output)
        for side_output, table in SIDE_OUTPUT_TABLES.items()
        if store.has(side_output)
    }
    if not new_rows_by_table:
        raise ValueError(f"the source has none of {', '.join(SIDE_OUTPUT_TABLES)}")
    outputs = {
        table + ADDED_DIR: _numbered(store, table, df).drop("seq")
        for table, df in new_rows_by_table.items()
    }
    store.output(target, "append_by_products").write(**outputs)
    return union_by_name(
        *(
            df.selectExpr(f"'{table}' AS table_name", "count(*) AS n_added")
            for table, df in new_rows_by_table.items()
        )
    )


def recent_worker_history(
    spark: SparkSession,
    source: Source,
    rows: int = RECENT_HISTORY_ROWS,
    cluster_id: int | None = None,
    name: str | None = None,
) -> DataFrame:
    """Return the latest ``rows`` history rows per worker, optionally filtered by cluster or name."""
    worker_history = _apply_optional_filters(
        Store(spark, source).read("worker_history"), cluster_id=cluster_id, name=name
    )
    recent_rows = history.get_recent_rows(worker_history, WORKER, rows)
    return recent_rows.selectExpr("id", *WORKER, "ts", "status", "lstatus", "recency")


def recent_job_history(
    spark: SparkSession,
    source: Source,
    rows: int = RECENT_HISTORY_ROWS,
    cluster_id: int | None = None,
    uuid: str | None = None,
) -> DataFrame:
    """Return the latest ``rows`` history rows per job, optionally filtered by cluster or uuid."""
    job_history = _apply_optional_filters(
        Store(spark, source).read("job_history"), cluster_id=cluster_id, uuid=uuid
    )
    recent_rows = history.get_recent_rows(job_history, JOB, rows)
    state_columns = (
        "status",
        "worker",
        "weight",
        "worker_affinity",
        "error",
        "CAST(enabled AS int) AS enabled",
        "pid",
    )
    return recent_rows.selectExpr("id", *JOB, "ts", *state_columns, "recency")


def _apply_optional_filters(df: DataFrame, **filters: object) -> DataFrame:
    return df.where(
        equals(**{name: value for name, value in filters.items() if value is not None})
    )


def index_histories(
    spark: SparkSession, source: Source, index: str | None = None, buckets: int = 16
) -> DataFrame:
    """Load both history tables into an index bucketed by worker or job, and summarize every subject in the index.

    ``buckets`` only applies when the index is created. Aim for tens of gigabytes per bucket.
    """
    store = Store(spark, source)
    folder = Folder(spark, index) if index else scratch_folder(spark, "history_index")
    indexes = {kind: _subject_index(folder, kind) for kind in SUBJECT_KEYS}
    run_in_parallel(
        spark,
        *(
            partial(subject_index.load, store.read(subject_index.table), buckets)
            for subject_index in indexes.values()
        ),
    )
    index_dfs = (
        subject_index.read().selectExpr(
            f"'{kind}' AS kind",
            "cluster_id",
            f"{subject_index.key[-1]} AS subject",
            "ts",
            "id",
            "status",
        )
        for kind, subject_index in indexes.items()
    )
    subject_key = ("kind", "cluster_id", "subject")
    latest_expr = "max(struct(ts, id, status))"
    summary = aggregate_by_key(
        union_by_name(*index_dfs),
        subject_key,
        n_rows="count(*)",
        first_ts="min(ts)",
        last=latest_expr,
    )
    return summary.selectExpr(
        "* EXCEPT (last)",
        *(f"last.{name} AS last_{name}" for name in ("id", "ts", "status")),
    )


def look_up_history(
    spark: SparkSession,
    index: str,
    kind: str,
    cluster_id: int,
    subject: str,
    rows: int = RECENT_HISTORY_ROWS,
) -> DataFrame:
    """Return the latest ``rows`` history rows for one ``worker`` or ``job`` from an index, newest first."""
    subject_history = _subject_index(Folder(spark, index), kind).rows_of(
        cluster_id, subject
    )
    return subject_history.orderBy("ts", "id", ascending=False).limit(rows)


def _subject_index(folder: Folder, kind: str) -> SubjectIndex:
    if kind not in SUBJECT_KEYS:
        raise ValueError(f"kind must be one of {', '.join(SUBJECT_KEYS)}")
    return SubjectIndex(
        folder / f"{kind}_history", f"{kind}_history", SUBJECT_KEYS[kind]
    )


def worker_history_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Filter the worker history to rows that change a tracked column, with the old and new values."""
    changes = history.changes(
        Store(spark, source).read("worker_history"),
        WORKER,
        history.TRACKED_WORKER_COLUMNS,
    )
    old_value_columns = ("old.status AS old_status", "old.lstatus AS old_lstatus")
    return changes.selectExpr(
        "id", *WORKER, "ts", "status", "lstatus", *old_value_columns
    )


def job_history_changes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Compact the job history to rows that change a tracked column, and list the changed columns for each."""
    store = Store(spark, source)
    changes = history.changes(
        store.read("job_history"), JOB, history.TRACKED_JOB_COLUMNS
    )
    results = store.output(target, "job_history_changes")
    results.write_thinned(job_history=changes.drop("old"))
    return results.read("job_history").selectExpr("id", *JOB, "ts", "status", "changed")


def history_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return a combined change feed for workers and jobs, with the subject, timestamp and changed columns."""
    store = Store(spark, source)

    def build_change_feed(
        table: str, key: Sequence[str], tracked_columns: Sequence[str]
    ) -> DataFrame:
        changes = history.changes(store.read(table), key, tracked_columns)
        return changes.selectExpr(
            f"'{table}' AS table_name",
            "id",
            "cluster_id",
            f"{key[-1]} AS subject",
            "ts",
            "changed",
        )

    worker_changes = build_change_feed(
        "worker_history", WORKER, history.TRACKED_WORKER_COLUMNS
    )
    return worker_changes.unionByName(
        build_change_feed("job_history", JOB, history.TRACKED_JOB_COLUMNS)
    )


def jobs_as_of(
    spark: SparkSession,
    source: Source,
    first: datetime = HISTORY_START + DAY,
    last: datetime = SNAPSHOT_AT,
    step: timedelta = DAY,
) -> DataFrame:
    """Rebuild point-in-time snapshots of the job registry at each step from ``first`` to ``last``, using only history."""
    return job_activity.get_states_as_of(
        Store(spark, source).read("job_history"), first, last, step
    )


def job_status_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Convert the job history into intervals of constant status and worker."""
    return job_activity.build_status_intervals(Store(spark, source).read("job_history"))
