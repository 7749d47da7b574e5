"""Ingest the request streams and incrementally update the registries and their audit logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.model import JOB, WORKER
from fleetledger.operators import jobs, validation
from fleetledger.scale.keyed import lookup, union_by_name, aggregate_by_key
from fleetledger.scale.timeline import (
    Timeline,
    lead_value,
    forward_fill,
    lag_value,
    running_min,
    running_sum,
)
from fleetledger.session import run_in_parallel
from fleetledger.sources.folders import materialize
from fleetledger.sources.schemas import ddl
from fleetledger.sources.store import Source, Store
from fleetledger.streaming.batches import MicroBatchRunner
from fleetledger.streaming.layers import AppendedRows, Registry
from fleetledger.streaming.tables import SortedTable

MAX_SEQ = 2**63 - 1

# Extra columns needed to replay a log entry's report. status_seq is the seq of the report that set the status.
JOB_LOG_EXTRA_COLUMNS = """
    job_id bigint, last_ping timestamp_ntz, status_seq bigint, claimed string,
    before struct<status_seq bigint, status string, error string, last_ping timestamp_ntz>"""

WORKER_STATE = "struct(status, lstatus, last_ping)"
WORKER_CALL_COLUMNS = f"""
    {ddl("worker_requests")}, applies boolean, status string, lstatus string,
    before struct<status string, lstatus string, last_ping timestamp_ntz>"""


def stream_ingest_requests(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest each job request exactly once, into ``accepted`` or, with its rejection reason, into ``quarantine``."""
    store = Store(spark, source)
    runner = MicroBatchRunner(store, target, "stream_ingest_requests")
    accepted = SortedTable(runner, "accepted", ddl("job_requests"))
    quarantine = SortedTable(
        runner, "quarantine", f"{ddl('job_requests')}, reason string"
    )

    def process_batch(batch: DataFrame) -> None:
        valid_requests, invalid_requests = validation.validate_job_requests(batch)
        run_in_parallel(
            spark,
            lambda: accepted.append(accepted.unseen(valid_requests)),
            lambda: quarantine.append(quarantine.unseen(invalid_requests)),
        )

    runner.catch_up(store.stream("job_requests", files_per_batch), process_batch)
    ingested = union_by_name(accepted.read(), quarantine.read())
    return ingested.selectExpr(
        "seq",
        "cluster_id",
        "ts",
        "uuid",
        "op",
        "coalesce(reason, 'accepted') AS outcome",
    )


def stream_registry_changes(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge status reports into the job registry, logging each report once per matching job row.

    Each log entry holds the job's state after its report in ``seq`` order, regardless of arrival order. Entry ids are
    assigned in arrival order. Batch jobs that list ``target`` before ``source`` see the current state of both tables.
    """
    store = Store(spark, source)
    store.rely_on("jobs", "job_history")
    runner = MicroBatchRunner(store, target, "stream_registry_changes")
    registry = Registry(runner, "jobs", "status_seq bigint", "n_logged bigint")
    log = AppendedRows(runner, "job_history", JOB_LOG_EXTRA_COLUMNS)
    report_cols = ", ".join(jobs.STATUS_REPORT_COLUMNS)

    def process_batch(batch: DataFrame) -> None:
        new_reports = materialize(jobs.extract_status_reports(log.unseen(batch)))
        stale_entries = _find_calls_to_replay(log, new_reports, JOB)
        # A report that was rejected for every job row needs no values, since it will be rejected again on replay.
        report_expr = f"max(IF(status_seq = seq, struct({report_cols}), NULL))"
        reports_to_replay = aggregate_by_key(
            stale_entries, new_reports.drop("report").columns, report=report_expr
        )
        rollbacks = aggregate_by_key(
            stale_entries, ["job_id"], back="min_by(before, seq)", n="count(*)"
        ).toDF("id", "back", "n")
        affected_jobs = registry.read(named_in=new_reports).join(
            rollbacks, "id", "left"
        )
        initial_states = affected_jobs.selectExpr(
            f"* EXCEPT ({report_cols}, n_logged, back, n)",
            f"inline(array(coalesce(back, struct({report_cols}))))",
            "zeroifnull(n_logged) - zeroifnull(n) AS n_logged",
        )
        states = materialize(
            jobs.replay_status_reports(
                initial_states, union_by_name(new_reports, reports_to_replay)
            )
        )
        latest_row_expr = f"max_by(struct({', '.join(initial_states.drop('id', 'n_logged').columns)}), seq)"
        final_states = aggregate_by_key(
            states, ["id"], row=latest_row_expr, n_logged="max(n_logged) + count(*)"
        )
        run_in_parallel(
            spark,
            lambda: log.correct(
                stale_entries,
                states.withColumnRenamed("id", "job_id"),
                ["seq", "job_id"],
            ),
            lambda: registry.merge(final_states.select("id", "row.*", "n_logged")),
        )

    runner.catch_up(
        store.stream("job_requests", files_per_batch)
        .where("op = 'set_status'")
        .drop("config"),
        process_batch,
    )
    state_cols = ("status", "worker", "error", "last_ping")
    return registry.read().selectExpr(
        "id", *JOB, *state_cols, "zeroifnull(n_logged) AS n_logged"
    )


def stream_worker_registry(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge registrations and status calls into the worker registry, logging each call that takes effect.

    Each log entry holds the worker's state after its call in ``seq`` order, regardless of arrival order, and gets the
    next id when the call first takes effect. Calls for unknown workers are retained in case a registration with a
    lower ``seq`` arrives later. Batch jobs that list ``target`` before ``source`` see the current state of both
    tables.
    """
    store = Store(spark, source)
    store.rely_on("workers", "worker_history")
    runner = MicroBatchRunner(store, target, "stream_worker_registry")
    registry = Registry(runner, "workers", "n_logged bigint", one_per_name=True)
    calls = SortedTable(runner, "calls", WORKER_CALL_COLUMNS)
    log = AppendedRows(runner, "worker_history")

    def process_batch(batch: DataFrame) -> None:
        new_calls = materialize(calls.unseen(batch).distinct())
        calls_to_replay = _find_calls_to_replay(calls, new_calls, WORKER)
        rollbacks = aggregate_by_key(
            calls_to_replay, WORKER, back="min_by(before, seq)", n="count_if(applies)"
        )
        initial_states = lookup(
            registry.read(named_in=new_calls), rollbacks, WORKER
        ).selectExpr(
            "id",
            *WORKER,
            f"nvl2(n, back, {WORKER_STATE}) AS start",
            "n_logged - zeroifnull(n) AS n_logged",
        )
        states = _compute_states_after_calls(
            union_by_name(
                materialize(initial_states),
                new_calls,
                calls_to_replay.select(new_calls.columns),
            )
        )
        final_states = states.where("is_last AND present")
        existing_workers = final_states.where("id IS NOT NULL")
        new_workers = final_states.where("id IS NULL")
        run_in_parallel(
            spark,
            lambda: registry.merge(
                existing_workers.unionByName(
                    registry.ids.give(new_workers, ["since_seq"])
                )
            ),
            lambda: calls.revise(calls_to_replay, states.where("seq IS NOT NULL")),
            lambda: log.correct(
                _find_calls_to_replay(log, new_calls, WORKER),
                states.where("applies").drop("id"),
            ),
        )

    is_valid = (
        "op = 'register' OR op IN ('set_status', 'set_lstatus') AND arg IS NOT NULL"
    )
    runner.catch_up(
        store.stream("worker_requests", files_per_batch).where(is_valid), process_batch
    )
    return registry.read().selectExpr(
        *WORKER, "status", "lstatus", "last_ping", "zeroifnull(n_logged) AS n_logged"
    )


def _find_calls_to_replay(
    log: SortedTable, new_calls: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the logged calls that must be replayed because a new call with the same key has a lower ``seq``."""
    if not log.batches.number:
        return log.empty
    candidates = log.near(new_calls, "seq", F.lit(MAX_SEQ))
    min_seqs = aggregate_by_key(new_calls, key, _turn="min(seq)")
    return materialize(
        lookup(candidates, min_seqs, key, "inner")
        .where("seq > _turn")
        .select(candidates.columns)
    )


def _compute_states_after_calls(events: DataFrame) -> DataFrame:
    """Compute worker state after each call. The row without ``seq`` holds ``start``, null if the worker was absent."""
    timeline = Timeline.of(events, WORKER, ["seq"]).scan(
        present=forward_fill("IF(op = 'register' OR start IS NOT NULL, true, NULL)"),
        status=forward_fill(
            "CASE op WHEN 'register' THEN 'alive' WHEN 'set_status' THEN arg ELSE start.status END"
        ),
        lstatus=forward_fill(
            "CASE op WHEN 'register' THEN '' WHEN 'set_lstatus' THEN arg ELSE start.lstatus END"
        ),
        last_ping=forward_fill("coalesce(ts, start.last_ping)"),
        since_seq=running_min("IF(op = 'register', seq, NULL)"),
        id=forward_fill("id"),
        continues=lead_value("true"),
    )
    timeline = timeline.derive(
        applies="present IS TRUE AND seq IS NOT NULL", is_last="continues IS NULL"
    )
    previous_state = lag_value(f"IF(present, {WORKER_STATE}, NULL)")
    n_logged = running_sum("IF(applies, 1, n_logged)")
    return materialize(timeline.scan(before=previous_state, n_logged=n_logged).rows)
