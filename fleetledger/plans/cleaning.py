"""Jobs that detect and fix data quality issues in caller input."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetledger.model import CALL_FEEDS, RETRY_DELAY
from fleetledger.operators import cleaning
from fleetledger.scale.keyed import union_by_name
from fleetledger.session import run_in_parallel
from fleetledger.sources.folders import materialize
from fleetledger.sources.store import Source, Store

# Columns that identify a worker or job, as (entity kind, table, column).
REGISTRIES = (("worker", "workers", "name"), ("job", "jobs", "uuid"))
REFERENCES = (
    ("worker", "worker_requests", "name"),
    *(
        ("worker", table, "worker")
        for table in ("jobs", "messages", "heartbeats", "job_requests", "message_sends")
    ),
    ("job", "job_requests", "uuid"),
)


def drop_retried_calls(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    delay: timedelta = RETRY_DELAY,
    tolerance: timedelta = timedelta(seconds=1),
) -> DataFrame:
    """Write the call feeds with retries removed, and return the attempt number of every call."""
    store = Store(spark, source)
    feeds = {feed: store.read(feed) for feed in CALL_FEEDS}
    output = store.output(
        target, "drop_retried_calls", delay=delay, tolerance=tolerance
    )

    def deduplicate_feed(feed: str) -> DataFrame:
        attempts = materialize(cleaning.number_attempts(feeds[feed], delay, tolerance))
        retries = attempts.where("attempt > 1").select("seq")
        output.write(
            **{
                feed: feeds[feed]
                .dropDuplicates(["seq"])
                .join(retries, "seq", "left_anti")
            }
        )
        return attempts.selectExpr(f"'{feed}' AS feed", "*")

    return union_by_name(
        *run_in_parallel(spark, *(partial(deduplicate_feed, feed) for feed in feeds))
    )


def resolve_name_variants(spark: SparkSession, source: Source) -> DataFrame:
    """List references with no exact registry match, with the registered name if only case, accents or padding differ."""
    store = Store(spark, source)

    def read_spellings(kind: str, table: str, column: str) -> DataFrame:
        df = (
            store.read(table)
            .withColumnRenamed(column, "spelling")
            .where("spelling IS NOT NULL")
        )
        location_sql = f"struct('{table}' AS name, {'seq' if 'seq' in df.columns else 'id'} AS number) AS place"
        return df.selectExpr(
            f"'{kind}' AS kind", "cluster_id", "spelling", location_sql
        )

    registered = union_by_name(*(read_spellings(*spec) for spec in REGISTRIES))
    references = union_by_name(
        *(read_spellings(*spec).where("spelling <> ''") for spec in REFERENCES)
    )
    return cleaning.resolve_spellings(references, registered)
