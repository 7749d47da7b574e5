"""Reports that convert stored values to caller-facing formats: epoch times, lists, flags and decoded JSON."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.functions.documents import (
    json_array,
    json_string,
    to_json_string,
    with_parsed_json,
)
from fleetledger.functions.fields import (
    affinity_names,
    serialize_affinity,
    effective_weight,
    is_set,
)
from fleetledger.functions.times import (
    epoch_millis,
    from_epoch_millis,
    interval_lit,
    timestamp_lit,
    seconds_between,
)
from fleetledger.model import (
    HOST,
    JOB,
    LEADER_LEASE,
    SNAPSHOT_AT,
    WORKER,
    WORKER_TIMEOUT,
)
from fleetledger.operators import configs
from fleetledger.scale.sizing import spread
from fleetledger.sources.store import Source, Store


def convert_epoch_times(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each worker request's timestamp to epoch milliseconds and back, and extract the day of the month."""
    requests = (
        Store(spark, source)
        .read("worker_requests")
        .selectExpr("seq", "cluster_id", "ts")
        .distinct()
    )
    with_millis = requests.withColumn("millis", epoch_millis("ts"))
    return with_millis.withColumns(
        {"stored_as": from_epoch_millis("millis"), "day_of_month": F.dayofmonth("ts")}
    )


def time_offsets(
    spark: SparkSession,
    source: Source,
    as_of: datetime = SNAPSHOT_AT,
    timeout: timedelta = WORKER_TIMEOUT,
    lease: timedelta = LEADER_LEASE,
) -> DataFrame:
    """Compute each worker's timeout and lease deadlines from its last ping, and the seconds left until timeout."""
    workers = (
        Store(spark, source).read("workers").selectExpr("id", *WORKER, "last_ping")
    )
    last_ping = F.col("last_ping")
    deadlines = {
        "dead_after": last_ping + interval_lit(timeout),
        "lease_until": last_ping + interval_lit(lease),
    }
    return workers.withColumns(deadlines).withColumn(
        "left_s", seconds_between(timestamp_lit(as_of), "dead_after")
    )


def affinity_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each job's affinity list to one row per worker, with its 1-based position and the normalized list."""
    jobs = (
        Store(spark, source)
        .read("jobs")
        .withColumn("names", affinity_names("worker_affinity"))
    )
    normalized = jobs.withColumn("affinity", serialize_affinity("names"))
    exploded = normalized.selectExpr(
        "id", *JOB, "affinity", "posexplode(names) AS (place, name)"
    )
    return exploded.withColumn("place", F.expr("place + 1"))


def json_encode(spark: SparkSession, source: Source) -> DataFrame:
    """Serialize each sent payload to JSON, both in the queue's compact format and with null fields included."""
    sends = (
        Store(spark, source)
        .read("message_sends")
        .selectExpr("seq", *HOST, "payload")
        .distinct()
    )
    json_columns = {
        "content": to_json_string("payload"),
        "with_nulls": to_json_string("payload", keep_nulls=True),
    }
    return sends.withColumns(json_columns).drop("payload")


def json_decode(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per queued message and job referenced in its content's ``uuid`` or ``targets`` field."""
    messages = with_parsed_json(Store(spark, source).read("messages"), "content")
    targets = F.transform(
        json_array("doc", "targets"), lambda target: json_string(target)
    )
    job_uuids = F.concat(
        F.array(json_string("doc", "uuid")), F.coalesce(targets, F.array())
    )
    return messages.select(
        "id",
        *HOST,
        "cmd",
        F.explode(F.array_distinct(F.array_compact(job_uuids))).alias("uuid")
    )


def json_decode_commented(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each registered job's JSON config, which may contain comments, and extract its summary fields."""
    parsed = configs.with_config(spread(Store(spark, source).read("jobs")))
    summary_fields = configs.extract_summary_fields("doc")
    return parsed.withColumns(summary_fields).selectExpr(
        "id", *JOB, "doc IS NOT NULL AS readable", *summary_fields
    )


def defaults_and_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return each job's effective placement settings, with the default weight applied and flags as booleans."""
    settings = {
        "weight": effective_weight("weight"),
        "enabled": is_set("enabled"),
        "restricted": is_set(F.size(affinity_names("worker_affinity"))),
    }
    return (
        Store(spark, source)
        .read("jobs")
        .withColumns(settings)
        .selectExpr("id", *JOB, *settings)
    )
