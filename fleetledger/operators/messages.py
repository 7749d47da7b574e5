"""Command queue operators: build, expire and dequeue messages.

Outgoing messages carry the ``seq`` of the request that triggered them. Appending them with
:func:`~fleetledger.operators.mutations.insert_rows` assigns ids in ``seq`` order, which determines the queue order.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.documents import (
    json_array,
    json_integer,
    json_string,
    to_json_string,
    with_parsed_json,
)
from fleetledger.functions.times import (
    MAX_MILLIS,
    is_deadline_in_range,
    interval_lit,
    timestamp_lit,
    add_millis,
)
from fleetledger.model import HOST, SHUTDOWN_VALIDITY, START_VALIDITY, STOP_VALIDITY
from fleetledger.operators.feeds import select_distinct_calls
from fleetledger.operators.results import ChangeResult, ValidationResult
from fleetledger.scale.keyed import flag_members, aggregate_by_key
from fleetledger.scale.timeline import Timeline, running_count
from fleetledger.sources.folders import materialize

OUTGOING_COLUMNS = ("seq", *HOST, "cmd", "content", "created", "valid_until")
VALID_SEND_SQL = f"cmd IS NOT NULL AND valid_msec IS NOT NULL AND valid_msec BETWEEN {-MAX_MILLIS} AND {MAX_MILLIS}"
REJECTION_REASON_SQL = (
    "nvl2(cmd, nvl2(valid_msec, 'validity_out_of_range', 'no_validity'), 'no_cmd')"
)
JOB_PAYLOAD_SQL = "to_json(struct(uuid))"


def build_outgoing_messages(
    requests: DataFrame, calendar_years: bool = False
) -> ValidationResult:
    """Convert send requests to outgoing messages with JSON content and a deadline. The recipient is not validated.

    The deadline must fit in a timestamp and, if ``calendar_years`` is set, fall within the years 1 to 9999.
    """
    is_valid = F.expr(VALID_SEND_SQL) & (
        is_deadline_in_range("ts", "valid_msec") if calendar_years else F.lit(True)
    )
    valid_requests = requests.where(is_valid)
    invalid_requests = requests.where(~is_valid).distinct()
    fields = {
        "content": to_json_string("payload"),
        "created": F.col("ts"),
        "valid_until": add_millis("ts", "valid_msec"),
    }
    return ValidationResult(
        valid_requests.withColumns(fields)
        .selectExpr(*OUTGOING_COLUMNS)
        .dropDuplicates(["seq"]),
        invalid_requests.selectExpr("*", f"{REJECTION_REASON_SQL} AS reason"),
    )


def starts(assignments: DataFrame, validity: timedelta = START_VALIDITY) -> DataFrame:
    """Build a start command for each assignment with a non-empty worker."""
    return _build_commands(
        assignments.where("worker <> ''"), "'start'", JOB_PAYLOAD_SQL, validity
    )


def build_stop_commands(requests: DataFrame) -> DataFrame:
    """Build a stop or kill command for each request, addressed to the job's ``worker``."""
    return _build_commands(
        requests,
        "IF(op = 'kill', 'kill_topology', 'stop_topology')",
        JOB_PAYLOAD_SQL,
        STOP_VALIDITY,
    )


def build_shutdown_commands(requests: DataFrame) -> DataFrame:
    """Build a shutdown command for each ``shutdown`` request, even if the worker is unknown."""
    return _build_commands(
        select_distinct_calls(requests, ["shutdown"], "name AS worker"),
        "'shutdown'",
        "'{}'",
        SHUTDOWN_VALIDITY,
    )


def _build_commands(
    requests: DataFrame, cmd_sql: str, content_sql: str, validity: timedelta
) -> DataFrame:
    commands = requests.selectExpr(
        "seq", *HOST, f"{cmd_sql} AS cmd", f"{content_sql} AS content", "ts AS created"
    )
    return commands.withColumn("valid_until", F.col("created") + interval_lit(validity))


def drop_expired(queue: DataFrame, as_of: datetime) -> DataFrame:
    """Remove expired messages from the queue. Messages whose ``valid_until`` equals ``as_of`` are kept."""
    return queue.where(F.col("valid_until") >= timestamp_lit(as_of))


def drain(
    queue: DataFrame, polling_workers: DataFrame, as_of: datetime
) -> ChangeResult:
    """Purge expired messages and dequeue all messages for each polling worker, with ``queue_pos`` in id order."""
    timeline = Timeline.of(queue, HOST, ["id"]).derive(
        live=F.col("valid_until") >= timestamp_lit(as_of)
    )
    ranked = flag_members(
        timeline.scan(place=running_count("live")).rows, polling_workers, HOST, "polled"
    )
    with_outcome = ranked.selectExpr(
        *queue.columns,
        "CASE WHEN NOT live THEN 'expired' WHEN polled THEN 'delivered' ELSE 'remaining' END AS outcome",
        "IF(live AND polled, place, NULL) AS queue_pos",
    )
    outcomes = materialize(with_outcome)
    return ChangeResult(
        outcomes.where("outcome = 'remaining'").selectExpr(*queue.columns),
        outcomes=outcomes,
    )


def dequeue_next(queue: DataFrame, as_of: datetime) -> ChangeResult:
    """Purge expired messages and dequeue each worker's first message; ``n_behind`` counts its remaining messages."""
    unexpired = drop_expired(queue, as_of)
    queue_heads = aggregate_by_key(
        unexpired,
        HOST,
        head="min_by(struct(id, cmd, content, created), id)",
        n_behind="count(*) - 1",
    )
    dequeued = materialize(queue_heads.selectExpr(*HOST, "head.*", "n_behind"))
    return ChangeResult(
        unexpired.join(dequeued.selectExpr("id"), "id", "left_anti"), outcomes=dequeued
    )


def decode(queue: DataFrame) -> DataFrame:
    """Parse each message's JSON content into columns. Malformed content yields nulls, with ``readable`` false."""
    fields = {
        "readable": F.isnotnull("doc"),
        "job_uuid": json_string("doc", "uuid"),
        "reason": json_string("doc", "reason"),
        "grace_sec": json_integer("doc", "grace_sec"),
        "n_targets": F.array_size(json_array("doc", "targets")),
    }
    return with_parsed_json(queue, "content").withColumns(fields).drop("doc")
