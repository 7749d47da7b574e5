"""Job registry operators, each handling one type of request.

A cluster can contain duplicate rows for a uuid. Updates apply to all of them; where a single row is needed for
validation or the audit log, the one with the lowest id is used.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.fields import affinity_names, is_set
from fleetledger.model import HOST, JOB, START_VALIDITY
from fleetledger.operators import configs, history, messages, mutations
from fleetledger.operators.feeds import select_distinct_calls
from fleetledger.operators.results import ChangeResult
from fleetledger.scale.keyed import first_per_key, lookup, aggregate_by_key
from fleetledger.scale.timeline import Timeline, forward_fill
from fleetledger.sources.folders import materialize

# Status report fields in struct comparison order: status_seq comes first, so the highest seq takes precedence.
STATUS_REPORT_COLUMNS = ("status_seq", "status", "error", "last_ping")


def register(
    jobs: DataFrame, requests: DataFrame, last_id: int | None = None
) -> ChangeResult:
    """Upsert each valid config with its weight and affinity. New jobs start unassigned and disabled."""
    parsed = materialize(
        configs.with_placement(
            select_distinct_calls(requests, ["register"], "uuid", "config")
        )
    )
    accepted = parsed.where("placement IS NOT NULL").selectExpr(
        "* EXCEPT (placement)", "placement.*"
    )
    changes = accepted.selectExpr(
        "* EXCEPT (ts)", "ts AS last_ping", "'unassigned' AS status", "0Y AS enabled"
    )
    existing_jobs = first_per_key(jobs.drop("config", "weight", "worker_affinity"), JOB)
    states = lookup(accepted, existing_jobs, JOB).fillna(
        {"status": "unassigned", "enabled": 0}
    )
    return ChangeResult(
        mutations.upsert(
            jobs,
            changes,
            JOB,
            insert_only=["last_ping", "status", "enabled"],
            last_id=last_id,
        ),
        history=history.entries(states, "job_history"),
        rejected=parsed.where("placement IS NULL").selectExpr(
            "* EXCEPT (placement)", "'bad_config' AS reason"
        ),
    )


def assign(
    jobs: DataFrame, requests: DataFrame, validity: timedelta = START_VALIDITY
) -> ChangeResult:
    """Assign each job to the requested worker and emit a start command; ``n_starts`` counts these commands.

    The worker, the job's affinity and its enabled flag are not validated.
    """
    assignments = select_distinct_calls(
        requests, ["assign"], "uuid", "worker", "'waiting' AS status", "ts AS last_ping"
    )
    result = _apply_updates(jobs, assignments, n_starts="worker <> ''")
    audit_entries = materialize(result.history)
    return ChangeResult(
        result.table,
        history=audit_entries,
        messages=messages.starts(audit_entries, validity),
    )


def set_pid(jobs: DataFrame, requests: DataFrame) -> ChangeResult:
    """Record each job's process id."""
    return _apply_updates(
        jobs,
        select_distinct_calls(requests, ["set_pid"], "uuid", "pid", "ts AS last_ping"),
    )


def set_enabled(jobs: DataFrame, requests: DataFrame) -> ChangeResult:
    """Enable or disable jobs without changing their status or last ping."""
    return _apply_updates(
        jobs,
        select_distinct_calls(
            requests,
            ["enable", "disable"],
            "uuid",
            "IF(op = 'enable', 1Y, 0Y) AS enabled",
        ),
    )


def _apply_updates(
    jobs: DataFrame, changes: DataFrame, **count_conditions: str
) -> ChangeResult:
    """Apply unconditional updates that all set the same columns, so no resulting state depends on an earlier update."""
    unchanged_fields = jobs.drop(
        "config", *(name for name in changes.columns if name not in JOB)
    )
    states = lookup(changes, first_per_key(unchanged_fields, JOB), JOB, "inner")
    table = mutations.patch(jobs, changes.drop("ts"), JOB, **count_conditions)
    return ChangeResult(table, history=history.entries(states, "job_history"))


def extract_status_reports(requests: DataFrame) -> DataFrame:
    """Extract the reports with a non-null status, packing the values each would set into a ``report`` struct.

    ``claimed`` is the worker that the sender expects to own the job, or empty to skip the ownership check.
    """
    claimed_owner_sql = "coalesce(worker, '') AS claimed"
    reports = select_distinct_calls(
        requests.where("status IS NOT NULL"),
        ["set_status"],
        "uuid",
        claimed_owner_sql,
        "status",
        "error",
    )
    report_sql = "struct(seq AS status_seq, status, error, ts AS last_ping) AS report"
    return reports.selectExpr("seq", "ts", *JOB, "claimed", report_sql)


def replay_status_reports(jobs: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the state of each matching job row after every report. Rejected reports leave the state unchanged.

    ``jobs`` needs ``status_seq``, the ``seq`` that set its status, if known. Older reports do not overwrite that status.
    ``before`` holds the values of the report fields immediately before each report.
    """
    timeline = Timeline.of(
        materialize(lookup(reports, jobs.drop("config"), JOB, "inner")), ["id"], ["seq"]
    )
    accepted_sql = "IF(claimed IN ('', worker), report, NULL)"
    stored_sql = f"struct({', '.join(STATUS_REPORT_COLUMNS)})"
    timeline = timeline.scan(
        report=forward_fill(accepted_sql),
        before=forward_fill(accepted_sql, include_current=False),
    )
    states = timeline.derive(
        report=f"greatest(report, {stored_sql})",
        before=f"greatest(before, {stored_sql})",
    ).rows
    return states.drop(*STATUS_REPORT_COLUMNS).selectExpr(
        "* EXCEPT (report)", "report.*"
    )


def set_status(jobs: DataFrame, requests: DataFrame) -> ChangeResult:
    """Apply the latest report that names the job's owner or no worker. Adds ``n_accepted`` and ``n_refused``.

    Rejected reports are also logged, with the job's unchanged state.
    """
    reports = materialize(extract_status_reports(requests))
    # Rows that share a uuid can have different owners. Pre-aggregate the reports per claimed owner to avoid a
    # many-to-many join between job rows and reports.
    report_stats = aggregate_by_key(
        reports, [*JOB, "claimed"], claim="struct(count(*) AS n, max(report) AS last)"
    )
    by_job = aggregate_by_key(
        report_stats,
        JOB,
        _total="sum(claim.n)",
        _open="max(IF(claimed = '', claim, NULL))",
    )
    by_owner = report_stats.where("claimed <> ''").selectExpr(
        *JOB, "claimed AS worker", "claim AS _own"
    )
    joined = lookup(lookup(jobs, by_job, JOB), by_owner, [*JOB, "worker"])
    updates = {
        **{
            name: F.expr(f"nvl2(_last, _last.{name}, {name})")
            for name in ("status", "error", "last_ping")
        },
        "n_accepted": F.expr("zeroifnull(_open.n) + zeroifnull(_own.n)"),
        "n_refused": F.expr(
            "zeroifnull(_total) - zeroifnull(_open.n) - zeroifnull(_own.n)"
        ),
    }
    table = joined.selectExpr(
        "*", "greatest(_open.last, _own.last) AS _last"
    ).withColumns(updates)
    deduplicated_jobs = first_per_key(jobs.drop("config"), JOB).selectExpr(
        "*", "CAST(NULL AS bigint) AS status_seq"
    )
    audit_entries = history.entries(
        replay_status_reports(deduplicated_jobs, reports), "job_history"
    )
    return ChangeResult(
        table.drop("_total", "_open", "_own", "_last"), history=audit_entries
    )


def delete(jobs: DataFrame, requests: DataFrame) -> DataFrame:
    """Delete the requested jobs regardless of status. Nothing is logged and existing history is retained."""
    return lookup(
        jobs,
        requests.where("op = 'delete'").selectExpr(*JOB).distinct(),
        JOB,
        "left_anti",
    )


def clear_errors(jobs: DataFrame, requests: DataFrame) -> ChangeResult:
    """Reset failed jobs to unassigned, keeping their last worker. Only a job's first request can succeed."""
    clear_requests = select_distinct_calls(requests, ["clear_error"], "uuid")
    existing_jobs = first_per_key(
        jobs.selectExpr("id", *JOB, "status", "worker", "error", "last_ping"), JOB
    )
    requested_jobs = aggregate_by_key(
        clear_requests, JOB, first_seq="min(seq)", first_ts="min_by(ts, seq)"
    ).join(existing_jobs, list(JOB))
    with_outcome = lookup(clear_requests, requested_jobs, JOB).selectExpr(
        "seq",
        *JOB,
        """CASE WHEN id IS NULL THEN 'not_found'
                WHEN status = 'error' AND seq = first_seq THEN 'cleared'
                ELSE 'not_error' END AS outcome""",
        "IF(status = 'error', 'unassigned', status) AS status",
        "worker",
        "IF(status = 'error', NULL, error) AS error",
        "IF(status = 'error', first_ts, last_ping) AS last_ping",
    )
    outcomes = materialize(with_outcome)
    cleared = outcomes.where("outcome = 'cleared'").selectExpr(
        "* EXCEPT (outcome, worker)", "last_ping AS ts"
    )
    result = _apply_updates(jobs, cleared)
    rejected = outcomes.where("outcome <> 'cleared'").selectExpr(
        "seq", *JOB, "outcome AS reason"
    )
    return ChangeResult(
        result.table, history=result.history, outcomes=outcomes, rejected=rejected
    )


def stop(jobs: DataFrame, requests: DataFrame) -> ChangeResult:
    """Disable each requested job and send its worker a stop or kill command. Jobs without a worker are unchanged."""
    owners = aggregate_by_key(jobs, JOB, owner="min_by(coalesce(worker, ''), id)")
    with_outcome = lookup(
        select_distinct_calls(requests, ["stop", "kill"], "uuid", "op"), owners, JOB
    ).selectExpr(
        "* EXCEPT (owner)",
        "CASE WHEN owner IS NULL THEN 'not_found' WHEN owner = '' THEN 'no_worker' ELSE 'sent' END AS outcome",
        "nullif(owner, '') AS worker",
    )
    outcomes = materialize(with_outcome)
    sent = outcomes.where("outcome = 'sent'")
    result = _apply_updates(jobs, sent.selectExpr("seq", "ts", *JOB, "0Y AS enabled"))
    return ChangeResult(
        result.table,
        history=result.history,
        messages=messages.build_stop_commands(sent),
        outcomes=outcomes,
        rejected=outcomes.where("outcome = 'not_found'").selectExpr(
            "seq", "ts", *JOB, "op", "outcome AS reason"
        ),
    )


def describe(jobs: DataFrame) -> DataFrame:
    """Return the job status listing, with ``enabled`` as a boolean and ``affinity`` as an array of worker names."""
    formatted = jobs.withColumns(
        {"enabled": is_set("enabled"), "affinity": affinity_names("worker_affinity")}
    )
    return formatted.selectExpr(
        "id",
        *JOB,
        "status",
        "worker",
        "weight",
        "last_ping",
        "pid",
        "enabled",
        "affinity",
    )


def list_for_workers(jobs: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the status listing for jobs whose worker sent a ``list_jobs`` request."""
    requesting_workers = (
        requests.where("op = 'list_jobs'")
        .selectExpr("cluster_id", "name AS worker")
        .distinct()
    )
    return describe(lookup(jobs, requesting_workers, HOST, "left_semi"))


def info(jobs: DataFrame, requests: DataFrame) -> DataFrame:
    """For each ``info`` request, return the job's row, its parsed ``config`` as a variant and its summary fields.

    ``outcome`` is ``ok``, ``bad_config`` or ``not_found``. Only the requested configs are parsed, once each.
    """
    info_requests = select_distinct_calls(requests, ["info"], "uuid")
    requested_jobs = first_per_key(
        lookup(jobs, info_requests.selectExpr(*JOB).distinct(), JOB, "left_semi"), JOB
    )
    parsed = configs.with_config(requested_jobs).withColumns(
        {"config": F.col("doc"), **configs.extract_summary_fields("doc")}
    )
    responses = lookup(info_requests, parsed.drop("doc"), JOB)
    outcome_sql = "CASE WHEN id IS NULL THEN 'not_found' WHEN config IS NULL THEN 'bad_config' ELSE 'ok' END"
    return responses.withColumns(
        {"outcome": F.expr(outcome_sql), "enabled": F.expr("enabled <> 0")}
    )
