"""Coordinate registry updates, leader elections and the message queue in a single event-time order."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from fleetledger.functions.predicates import is_in
from fleetledger.model import WORKER
from fleetledger.operators import election_replay, journals
from fleetledger.operators.results import ChangeResult
from fleetledger.operators.workers import apply_heartbeats
from fleetledger.scale.keyed import union_by_name
from fleetledger.scale.numbering import number_rows
from fleetledger.sources.folders import materialize


def merge_feeds_by_time(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Deduplicate and merge the feeds, numbering calls as ``turn`` by ``ts``, then feed order, then ``seq``.

    Each call is a struct in the column named after its feed.
    """
    calls = (
        feed.distinct().selectExpr(
            "ts", f"{feed_index} AS feed", "seq", f"struct(*) AS {name}"
        )
        for feed_index, (name, feed) in enumerate(feeds.items())
    )
    return number_rows(union_by_name(*calls), ["ts", "feed", "seq"], "turn").selectExpr(
        "turn", *feeds
    )


def select_feed_calls(calls: DataFrame, feed: str) -> DataFrame:
    """Select one feed from the merged calls, replacing ``seq`` with ``turn`` so operators apply them in time order."""
    feed_calls = calls.where(f"{feed}.seq IS NOT NULL").selectExpr("turn", f"{feed}.*")
    return feed_calls.drop("seq").withColumnRenamed("turn", "seq")


def run_workers(
    workers: DataFrame,
    requests: DataFrame,
    heartbeats: DataFrame,
    last_id: int | None = None,
) -> ChangeResult:
    """Replay the worker registry together with its leader elections.

    Elections depend on which workers exist, but not vice versa. Deletions are therefore resolved first, then the
    elections, and finally the registry is replayed with the election results added to its requests.
    """
    journal = journals.build_worker_journal(workers, requests)
    deletions = journal.where("op = 'delete' AND reason IS NULL").selectExpr(
        "seq", *WORKER, "ts", "op"
    )
    calls = union_by_name(requests.where("op <> 'delete'"), materialize(deletions))
    election_results = election_replay.replay_election_calls(
        workers, calls, [*election_replay.ELECTION_OPS, "delete"]
    )
    direct_requests = requests.where(is_in("op", journals.WORKER_OPS))
    all_requests = union_by_name(
        direct_requests, election_replay.to_registry_requests(election_results)
    )
    result = journals.replay_workers(
        workers, all_requests, [*journals.WORKER_OPS, journals.OUTVOTED], last_id
    )
    table = apply_heartbeats(result.table, heartbeats).drop("pinged", "moved")
    return ChangeResult(table, history=result.history, rejected=result.rejected)
