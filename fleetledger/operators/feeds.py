"""Filters for selecting calls from the feeds."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from fleetledger.functions.predicates import is_in


def select_distinct_calls(
    feed: DataFrame, ops: Collection[str], *fields: str
) -> DataFrame:
    """Select ``seq``, ``cluster_id``, ``ts`` and ``fields`` from the requests matching ``ops``, and deduplicate."""
    return (
        feed.where(is_in("op", ops))
        .selectExpr("seq", "cluster_id", "ts", *fields)
        .distinct()
    )


def filter_polls(heartbeats: DataFrame) -> DataFrame:
    """Return the heartbeats that also poll for messages."""
    return heartbeats.where("kind = 'poll'")
