"""Ad-hoc queries with caller-supplied columns, filters or sort order. The defaults cover common searches."""

import re
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.functions import Expression
from fleetledger.functions.predicates import (
    all_of,
    any_of,
    equals,
    literal,
    matches_ilike,
    not_all,
    is_in,
    is_between,
)
from fleetledger.model import HOST, JOB, SNAPSHOT_AT
from fleetledger.operators.selection import rank_rows, select_rows
from fleetledger.sources.store import Source, Store

JOB_SUMMARY_COLUMNS = ("id", *JOB, "status", "worker", "weight")
IN_TRANSITION_FILTERS = (
    ("status = 'closing'",),
    ("lstatus = 'candidate'",),
    ("status = 'dead'", "lstatus = 'leader'"),
)

# A message's total TTL and its remaining TTL at snapshot time, in seconds.
MESSAGE_AGES = MappingProxyType(
    {
        "lifetime_s": "((valid_until - created) DIV INTERVAL 1 MICROSECOND) / 1e6",
        "left_s": f"((valid_until - TIMESTAMP_NTZ '{SNAPSHOT_AT}') DIV INTERVAL 1 MICROSECOND) / 1e6",
    }
)


def scan_table(spark: SparkSession, source: Source, table: str = "jobs") -> DataFrame:
    """Read all rows and columns of a table."""
    return select_rows(Store(spark, source).read(table))


def project(
    spark: SparkSession,
    source: Source,
    table: str = "jobs",
    fields: Sequence[Expression] = (
        "id",
        "uuid AS job",
        "enabled <> 0 AS enabled",
        "length(config) AS config_length",
    ),
) -> DataFrame:
    """Select the given columns or expressions, with optional aliases."""
    return select_rows(Store(spark, source).read(table), fields)


def filter_eq(
    spark: SparkSession,
    source: Source,
    table: str = "worker_history",
    values: Mapping[str, object] = MappingProxyType(
        {"status": "alive", "lstatus": "leader"}
    ),
) -> DataFrame:
    """Return rows matching all the given column values. Defaults to history records of live leaders."""
    return select_rows(Store(spark, source).read(table), where=equals(**values))


def filter_compare(
    spark: SparkSession,
    source: Source,
    min_weight: float = 2,
    unchanged_since: datetime = SNAPSHOT_AT - timedelta(days=1),
) -> DataFrame:
    """Return non-running jobs with a weight of at least ``min_weight`` and a last ping before ``unchanged_since``."""
    is_idle = all_of(
        F.col("weight") >= min_weight,
        F.col("last_ping") < literal(unchanged_since),
        "status <> 'running'",
    )
    return select_rows(
        Store(spark, source).read("jobs"), [*JOB_SUMMARY_COLUMNS, "last_ping"], is_idle
    )


def filter_null(
    spark: SparkSession, source: Source, absent: str = "pid", present: str = "worker"
) -> DataFrame:
    """Return jobs where ``absent`` is null and ``present`` is not. Defaults to jobs with a worker but no PID."""
    return select_rows(
        Store(spark, source).read("jobs"),
        JOB_SUMMARY_COLUMNS,
        all_of(F.isnull(absent), F.isnotnull(present)),
    )


def filter_like(
    spark: SparkSession,
    source: Source,
    pattern: str = "%.ingest._%",
    but_not: str = "billing%",
) -> DataFrame:
    """Return jobs whose uuid matches the ILIKE ``pattern`` and does not match ``but_not``."""
    predicate = all_of(matches_ilike("uuid", pattern), ~matches_ilike("uuid", but_not))
    return select_rows(
        Store(spark, source).read("jobs"), JOB_SUMMARY_COLUMNS, predicate
    )


def filter_in(
    spark: SparkSession,
    source: Source,
    commands: Sequence[str] = ("stop_topology", "kill_topology", "shutdown"),
) -> DataFrame:
    """Return queued messages with one of the given commands. Defaults to the stop, kill and shutdown commands."""
    return select_rows(
        Store(spark, source).read("messages"), where=is_in("cmd", commands)
    )


def filter_between(
    spark: SparkSession,
    source: Source,
    first: datetime = SNAPSHOT_AT - timedelta(days=7),
    last: datetime = SNAPSHOT_AT,
) -> DataFrame:
    """Return worker history between two timestamps, inclusive."""
    return select_rows(
        Store(spark, source).read("worker_history"), where=is_between("ts", first, last)
    )


def filter_and_or(
    spark: SparkSession,
    source: Source,
    table: str = "workers",
    alternatives: Sequence[Sequence[Expression]] = IN_TRANSITION_FILTERS,
) -> DataFrame:
    """Return rows matching all conditions of at least one alternative. Defaults to workers in transition."""
    predicate = any_of(*(all_of(*conditions) for conditions in alternatives))
    return select_rows(Store(spark, source).read(table), where=predicate)


def filter_not(
    spark: SparkSession,
    source: Source,
    table: str = "jobs",
    conditions: Sequence[Expression] = ("enabled <> 0", "status = 'running'"),
    fields: Sequence[Expression] = JOB_SUMMARY_COLUMNS,
) -> DataFrame:
    """Return rows that fail at least one condition. Defaults to jobs that are not both enabled and running."""
    return select_rows(Store(spark, source).read(table), fields, not_all(*conditions))


def filter_expr(
    spark: SparkSession,
    source: Source,
    table: str = "messages",
    where: str = "valid_until > created + INTERVAL 1 HOUR",
) -> DataFrame:
    """Return rows matching a Spark SQL predicate. Defaults to messages with a TTL of more than an hour."""
    return select_rows(Store(spark, source).read(table), where=where)


def search_job_errors(
    spark: SparkSession,
    source: Source,
    fields: Sequence[Expression] = (
        "id",
        "cluster_id",
        "uuid AS job",
        "worker",
        "ts AS failed_at",
        "error AS message",
    ),
    values: Mapping[str, object] = MappingProxyType({"status": "error", "enabled": 1}),
    patterns: Sequence[str] = ("%timeout%", "%status 50_"),
    excluded: Sequence[str] = ("%will retry%",),
) -> DataFrame:
    """Return job history rows with the given values whose error matches any of ``patterns`` and none of ``excluded``.

    Empty filter arguments are ignored.
    """
    conditions = [
        equals(**values),
        *(~matches_ilike("error", pattern) for pattern in excluded),
    ]
    if patterns:
        conditions += [
            "error IS NOT NULL",
            any_of(*(matches_ilike("error", pattern) for pattern in patterns)),
        ]
    return select_rows(
        Store(spark, source).read("job_history"), fields, all_of(*conditions)
    )


def filter_history_ranges(
    spark: SparkSession,
    source: Source,
    first: datetime = datetime(2025, 2, 8),
    last: datetime = datetime(2025, 2, 22),
    usual_weights: Sequence[float] = (1, 2),
    statuses: Sequence[str] = ("running", "waiting", "error"),
    excluded_workers: Sequence[str] = ("node-default", "node1"),
    pids: Sequence[int] = (1001, 30000),
    uuid_before: str = "t",
) -> DataFrame:
    """Filter job history by inclusive ranges and IN lists, for enabled jobs with a weight outside ``usual_weights``."""
    predicate = all_of(
        is_between("ts", first, last),
        ~is_between("weight", *usual_weights),
        is_in("status", statuses),
        "worker IS NOT NULL",
        ~is_in("worker", excluded_workers),
        is_between("pid", *pids),
        "enabled <> 0",
        F.col("uuid") < uuid_before,
    )
    fields = ("id", *JOB, "ts", "status", "worker", "weight", "pid")
    return select_rows(Store(spark, source).read("job_history"), fields, predicate)


def filter_jobs_nested(
    spark: SparkSession, source: Source, where: Expression | None = None
) -> DataFrame:
    """Filter jobs by an arbitrarily nested predicate.

    Defaults to jobs that have failed, or are enabled but unassigned or not running. Jobs with both a weight below 2
    and no worker affinity are excluded from that default.
    """
    if where is None:
        is_unassigned_or_idle = any_of(
            equals(worker=None), equals(worker=""), "status <> 'running'"
        )
        needs_attention = any_of(
            equals(status="error"), all_of("enabled <> 0", is_unassigned_or_idle)
        )
        where = all_of(
            needs_attention, not_all("weight < 2", equals(worker_affinity=""))
        )
    fields = (
        *JOB_SUMMARY_COLUMNS,
        "worker_affinity",
        "CAST(enabled AS int) AS enabled",
    )
    return select_rows(Store(spark, source).read("jobs"), fields, where)


def filter_by_expression(
    spark: SparkSession,
    source: Source,
    computed: Mapping[str, str] = MESSAGE_AGES,
    where: str = "left_s >= 0 AND left_s * 4 < lifetime_s AND cmd <> 'report'",
) -> DataFrame:
    """Filter messages by a SQL predicate over computed columns.

    Defaults to non-report messages in the last quarter of their TTL.
    """
    messages = (
        Store(spark, source)
        .read("messages")
        .withColumns({name: F.expr(sql) for name, sql in computed.items()})
    )
    return select_rows(messages, ["id", *HOST, "cmd", *computed], where)


def order_by(
    spark: SparkSession,
    source: Source,
    table: str = "workers",
    keys: Sequence[Expression] = ("status", "last_ping desc", "id"),
) -> DataFrame:
    """Read a table sorted by several keys, each with its own direction."""
    return select_rows(Store(spark, source).read(table), order_by=keys)


def top_k(
    spark: SparkSession,
    source: Source,
    table: str = "worker_history",
    keys: Sequence[Expression] = ("ts desc", "id desc"),
    limit: int = 100,
) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``keys``. Defaults to the fleet's latest worker history records."""
    return select_rows(Store(spark, source).read(table), order_by=keys, limit=limit)


def top_heaviest_jobs(
    spark: SparkSession,
    source: Source,
    keys: Sequence[Expression] = ("weight desc", "last_ping desc", "id"),
    limit: int = 100,
) -> DataFrame:
    """Rank the fleet's enabled jobs, by descending weight by default. A ``limit`` of 0 means no limit."""
    ranked = rank_rows(
        Store(spark, source).read("jobs").drop("config").where("enabled <> 0"),
        keys,
        "place",
        limit,
    )
    return ranked.selectExpr(
        "id",
        "CAST(place AS int) AS place",
        *JOB,
        "status",
        "worker",
        "weight",
        "last_ping",
    )


def export_sorted_history(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    keys: Sequence[Expression] = ("cluster_id", "worker", "ts desc", "id desc"),
) -> DataFrame:
    """Export the full job history to files that are globally sorted by ``keys`` when read in filename order."""
    store = Store(spark, source)
    ranked = rank_rows(store.read("job_history"), keys, "sort_pos")
    output = store.output(target, "export_sorted_history", keys=tuple(keys))
    output.write(job_history=ranked)
    _check_filename_order(output.locate("job_history").names("part-"))
    return output.read("job_history").selectExpr(
        "id", "sort_pos", *HOST, "ts", "uuid", "status"
    )


def _check_filename_order(names: Sequence[str]) -> None:
    """Raise if the lexicographic order of the part files differs from their numeric order.

    Spark zero-pads task and file numbers to a fixed width, so the orders diverge once a number exceeds that width.
    """
    part_numbers = [
        tuple(map(int, re.match(r"part-(\d+)-.*[-.]c(\d+)\.", name).groups()))
        for name in sorted(names)
    ]
    if part_numbers != sorted(part_numbers):
        raise RuntimeError(
            "too many files to sort by name; lower spark.sql.shuffle.partitions or allow larger files"
        )
