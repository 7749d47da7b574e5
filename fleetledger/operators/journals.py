"""Replay feeds of mixed request types against the worker and job registries.

Whether a request takes effect depends on earlier requests, but only through a few state fields: whether the entity
(worker or job) exists, who owns it and whether it has failed. Each field can be forward-filled from those computed
before it, so a few scans over one sorted timeline give the state after every request, with no row-by-row iteration.

A journal has one row per stored row and per request, holding the entity's resulting state and these columns:

``reason``
    why the request was rejected, or null.
``present``
    whether the entity exists.
``created_by``
    the ``seq`` of the request that created the entity, or null if it was already stored.
``is_last``
    whether this is the entity's final state.

Stored rows have the op ``stored`` and no ``seq``. They sort first, by descending id, so the lowest id takes precedence.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from fleetledger.functions.predicates import is_in
from fleetledger.model import JOB, JOB_OPS, WORKER
from fleetledger.operators import configs, history, messages
from fleetledger.operators.results import ChangeResult
from fleetledger.scale.keyed import lookup, union_by_name, aggregate_by_key
from fleetledger.scale.numbering import assign_next_ids
from fleetledger.scale.sizing import spread
from fleetledger.scale.timeline import Timeline, lead_value, forward_fill
from fleetledger.sources.folders import materialize
from fleetledger.sources.schemas import SCHEMAS

LOGGED_WORKER_OPS = ("register", "set_status", "set_lstatus")
WORKER_OPS = (*LOGGED_WORKER_OPS, "delete")

# Synthetic op for a side effect of another worker's request: winning an election clears every other worker's lstatus,
# without updating last_ping or writing an audit entry.
OUTVOTED = "outvoted"

JOURNAL_ORDER = ("seq", "falling_id")
JOB_STATE = tuple(column for column in SCHEMAS["jobs"] if column != "config")


def build_worker_journal(
    workers: DataFrame, requests: DataFrame, ops: Collection[str] = WORKER_OPS
) -> DataFrame:
    """Build the worker registry's journal from the requests whose op is in ``ops``."""
    timeline = Timeline.of(
        _build_events(workers, SCHEMAS["workers"], requests, ops),
        WORKER,
        JOURNAL_ORDER,
        distinct=True,
    )
    # Values set on a nonexistent worker are never visible, because registering it overwrites all three columns.
    timeline = timeline.scan(
        status=forward_fill(
            "CASE op WHEN 'register' THEN 'alive' WHEN 'set_status' THEN arg ELSE status END"
        ),
        lstatus=forward_fill(f"""
            CASE WHEN op IN ('register', '{OUTVOTED}') THEN ''
                 WHEN op = 'set_lstatus' THEN arg
                 ELSE lstatus END"""),
        last_ping=forward_fill("""
            CASE WHEN op = 'register' OR op IN ('set_status', 'set_lstatus') AND arg IS NOT NULL THEN ts
                 ELSE last_ping END"""),
        id=forward_fill("id"),
        continues=lead_value("true"),
    )
    exists_sql = """
        CASE WHEN op IN ('stored', 'register') THEN true
             WHEN op = 'delete' AND status = 'unloaded' THEN false END"""
    timeline = timeline.scan(
        existed=forward_fill(exists_sql, include_current=False),
        present=forward_fill(exists_sql),
    )
    timeline = timeline.scan(
        created_by=forward_fill(
            "IF(op = 'register' AND existed IS NOT TRUE, seq, NULL)"
        )
    )
    reason_sql = """
        CASE WHEN op IN ('stored', 'register') THEN NULL
             WHEN existed IS NOT TRUE THEN 'missing'
             WHEN op = 'delete' AND present THEN 'not_unloaded'
             WHEN op IN ('set_status', 'set_lstatus') AND arg IS NULL THEN 'null_argument' END"""
    return timeline.derive(reason=reason_sql, is_last="continues IS NULL").rows.drop(
        "falling_id", "continues", "existed"
    )


def build_worker_audit_entries(journal: DataFrame) -> DataFrame:
    """Build an audit entry for every successful registration and status update in a worker journal."""
    return history.entries(
        journal.where("reason IS NULL").where(is_in("op", LOGGED_WORKER_OPS)),
        "worker_history",
    )


def replay_workers(
    workers: DataFrame,
    requests: DataFrame,
    ops: Collection[str] = WORKER_OPS,
    last_id: int | None = None,
) -> ChangeResult:
    """Apply registrations, status updates and deletions in order. The resulting table has one row per worker."""
    journal = materialize(build_worker_journal(workers, requests, ops))
    return ChangeResult(
        _build_final_table(journal, workers, SCHEMAS["workers"], last_id),
        history=build_worker_audit_entries(journal),
        outcomes=journal.where("seq IS NOT NULL"),
        rejected=journal.where("reason IS NOT NULL").selectExpr(
            *SCHEMAS["worker_requests"], "reason"
        ),
    )


def build_job_journal(
    jobs: DataFrame, requests: DataFrame, ops: Collection[str] = JOB_OPS
) -> DataFrame:
    """Build the job registry's journal from the requests whose op is in ``ops``.

    ``config`` is by far the widest column, so the journal holds only a reference to it, ``config_from``. Its ``ref``
    field is the ``seq`` of the request that supplied the config if ``sent`` is true, otherwise the stored row's id.
    """
    prepared_requests = requests.where("op <> 'register'").selectExpr(
        "* EXCEPT (config)", "NULL AS placement"
    )
    if "register" in ops:
        registrations = configs.with_placement(
            spread(requests.where("op = 'register'"))
        )
        prepared_requests = union_by_name(
            materialize(registrations.drop("config")), prepared_requests
        )
    timeline = Timeline.of(
        _build_events(jobs, JOB_STATE, prepared_requests, ops),
        JOB,
        JOURNAL_ORDER,
        distinct=True,
    )
    # Wrap nullable values in a single-element array to distinguish "set to null" from "not set".
    timeline = _resolve_job_requests(timeline).scan(
        status=forward_fill("""
            CASE WHEN done IN ('stored', 'set_status') THEN status
                 WHEN done = 'assign' THEN 'waiting'
                 WHEN done IN ('create', 'clear_error') THEN 'unassigned' END"""),
        error=forward_fill("""
            CASE WHEN done IN ('stored', 'set_status') THEN array(error)
                 WHEN done IN ('create', 'clear_error') THEN array(NULL) END"""),
        pid=forward_fill("""
            CASE WHEN done IN ('stored', 'set_pid') THEN array(pid)
                 WHEN done = 'create' THEN array(NULL) END"""),
        enabled=forward_fill("""
            CASE WHEN done = 'enable' THEN 1Y
                 WHEN done IN ('create', 'disable', 'stop', 'kill') THEN 0Y
                 ELSE enabled END"""),
        placement=forward_fill("""
            CASE WHEN done = 'stored' THEN struct(weight, worker_affinity)
                 ELSE placement END"""),
        last_ping=forward_fill(
            "IF(done IN ('create', 'assign', 'set_status', 'set_pid', 'clear_error'), ts, last_ping)"
        ),
        config_from=forward_fill(
            """
            CASE WHEN done = 'stored' THEN struct(false AS sent, id AS ref)
                 WHEN done IN ('create', 'register') THEN struct(true AS sent, seq AS ref) END"""
        ),
        id=forward_fill("id"),
        created_by=forward_fill("IF(done = 'create', seq, NULL)"),
        continues=lead_value("true"),
    )
    unwrapped_columns = {"worker": "owner[0]", "error": "error[0]", "pid": "pid[0]"}
    placement_columns = {
        "weight": "placement.weight",
        "worker_affinity": "placement.worker_affinity",
    }
    timeline = timeline.derive(
        **unwrapped_columns, **placement_columns, is_last="continues IS NULL"
    )
    return timeline.rows.selectExpr(
        "seq",
        "ts",
        "op",
        "reason",
        "present",
        "created_by",
        "is_last",
        "config_from",
        *JOB_STATE,
    )


def _resolve_job_requests(timeline: Timeline) -> Timeline:
    """Add ``present``, ``owner``, ``reason`` and ``done`` (the applied op, or ``create`` for a new job)."""
    exists_sql = "CASE WHEN op = 'stored' OR placement IS NOT NULL THEN true WHEN op = 'delete' THEN false END"
    timeline = timeline.scan(
        existed=forward_fill(exists_sql, include_current=False),
        present=forward_fill(exists_sql),
    )
    timeline = timeline.derive(creates="placement IS NOT NULL AND existed IS NOT TRUE")
    owner_sql = "CASE WHEN op IN ('stored', 'assign') THEN array(worker) WHEN creates THEN array(NULL) END"
    timeline = timeline.scan(owner=forward_fill(owner_sql)).derive(
        may_report="coalesce(worker, '') = '' OR worker <=> owner[0]"
    )
    has_failed_sql = """
        CASE WHEN op = 'stored' OR op = 'set_status' AND may_report THEN status = 'error'
             WHEN creates OR op IN ('assign', 'clear_error') THEN false END"""
    timeline = timeline.scan(
        had_failed=forward_fill(has_failed_sql, include_current=False)
    )
    reason_sql = """
        CASE WHEN op = 'stored' THEN NULL
             WHEN op = 'register' THEN nvl2(placement, NULL, 'bad_config')
             WHEN existed IS NOT TRUE THEN 'not_found'
             WHEN op = 'set_status' AND status IS NULL THEN 'null_argument'
             WHEN op = 'set_status' AND NOT may_report THEN 'wrong_owner'
             WHEN op = 'clear_error' AND NOT had_failed THEN 'not_error'
             WHEN op IN ('stop', 'kill') AND coalesce(owner[0], '') = '' THEN 'no_worker' END"""
    return timeline.derive(reason=reason_sql).derive(
        done="CASE WHEN creates THEN 'create' WHEN reason IS NULL THEN op END"
    )


def build_job_audit_entries(journal: DataFrame) -> DataFrame:
    """Build audit entries for every applied change except deletions, and for reports rejected as ``wrong_owner``."""
    is_logged_sql = "reason IS NULL AND op NOT IN ('stored', 'delete', 'info') OR reason = 'wrong_owner'"
    return history.entries(journal.where(is_logged_sql), "job_history")


def replay_jobs(
    jobs: DataFrame, requests: DataFrame, last_id: int | None = None
) -> ChangeResult:
    """Apply job requests of all types in order. The resulting table has one row per job."""
    journal = materialize(build_job_journal(jobs, requests))
    request_columns = ("seq", "cluster_id", "ts", "uuid", "op")
    unknown_requests = (
        requests.where(~is_in("op", JOB_OPS))
        .selectExpr(*request_columns, "'unknown_op' AS reason")
        .distinct()
    )
    request_configs = requests.where("op = 'register'").selectExpr(
        "struct(true AS sent, seq AS ref) AS config_from", "config"
    )
    all_configs = union_by_name(
        jobs.selectExpr("struct(false AS sent, id AS ref) AS config_from", "config"),
        request_configs.distinct(),
    )
    final_jobs = _build_final_table(
        journal, jobs, (*JOB_STATE, "config_from"), last_id
    ).join(all_configs, "config_from")
    return ChangeResult(
        final_jobs.select(*SCHEMAS["jobs"], "is_new"),
        history=build_job_audit_entries(journal),
        messages=messages.build_stop_commands(
            journal.where("op IN ('stop', 'kill') AND reason IS NULL")
        ),
        outcomes=journal.where("seq IS NOT NULL"),
        rejected=journal.where("reason IS NOT NULL")
        .selectExpr(*request_columns, "reason")
        .unionByName(unknown_requests),
    )


def find_shadowed_rows(table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate rows that a replay drops because a row with a lower id has the same key."""
    duplicate_keys = aggregate_by_key(
        table, key, _first="min(id)", _rows="count(*)"
    ).where("_rows > 1")
    return (
        lookup(table, duplicate_keys, key, "inner")
        .where("id > _first")
        .select(table.columns)
    )


def _build_events(
    table: DataFrame,
    columns: Collection[str],
    requests: DataFrame,
    ops: Collection[str],
) -> DataFrame:
    initial_states = table.selectExpr(*columns, "~id AS falling_id", "'stored' AS op")
    return union_by_name(initial_states, requests.where(is_in("op", ops)))


def _build_final_table(
    journal: DataFrame, table: DataFrame, columns: Collection[str], last_id: int | None
) -> DataFrame:
    """Return the entities that exist after the replay. New ones (``is_new``) get ids above all existing ids.

    An entity that is created and then deleted still consumes an id, so ids do not depend on batch boundaries.
    """
    terminal_rows = journal.where(
        "is_last AND present OR op = 'delete' AND reason IS NULL"
    )
    final_states = terminal_rows.selectExpr(
        *columns, "created_by IS NOT NULL AS is_new", "created_by", "present"
    )
    created = assign_next_ids(
        final_states.where("is_new"), "created_by", table, last_id
    )
    return (
        final_states.where("NOT is_new")
        .unionByName(created)
        .where("present")
        .drop("created_by", "present")
    )
