"""Leader election for each cluster.

A worker announces itself, which makes it a candidate unless the cluster has a leader. It then checks the result: it
wins if there is still no leader and no candidate has a greater name. Otherwise its ``lstatus`` is cleared.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.times import timestamp_lit
from fleetledger.model import CLUSTER, WORKER
from fleetledger.operators import history
from fleetledger.operators.results import ChangeResult
from fleetledger.scale.keyed import flag_members, lookup, aggregate_by_key
from fleetledger.sources.folders import materialize


def mark_candidates(
    workers: DataFrame, requests: DataFrame, as_of: datetime
) -> ChangeResult:
    """Make every announcing worker of a leaderless cluster a candidate, and flag those rows as ``announced``."""
    clusters_with_leader = (
        workers.where("lstatus = 'leader'").selectExpr(*CLUSTER).distinct()
    )
    announcements = lookup(
        requests.where("op = 'announce'"), clusters_with_leader, CLUSTER, "left_anti"
    )
    updates = {
        "lstatus": F.expr("IF(announced, 'candidate', lstatus)"),
        "last_ping": F.when(F.col("announced"), timestamp_lit(as_of)).otherwise(
            F.col("last_ping")
        ),
    }
    updated_workers = flag_members(
        workers, announcements, WORKER, "announced"
    ).withColumns(updates)
    return ChangeResult(
        updated_workers, history=_build_candidacy_entries(updated_workers)
    )


def resolve_leaders(workers: DataFrame, as_of: datetime) -> ChangeResult:
    """Resolve all candidacies at once, setting ``outcome`` to ``elected``, ``lost``, ``incumbent`` or ``none``.

    An existing leader takes precedence over every candidate, even if it is dead.
    """
    contenders = workers.where("lstatus IN ('candidate', 'leader')")
    winners = aggregate_by_key(
        contenders, CLUSTER, _winner="IF(bool_or(lstatus = 'leader'), NULL, max(name))"
    )
    updates = {
        "outcome": F.expr("""
            CASE lstatus WHEN 'candidate' THEN IF(name = _winner, 'elected', 'lost')
                         WHEN 'leader' THEN 'incumbent'
                         ELSE 'none' END"""),
        "lstatus": F.expr(
            "IF(lstatus = 'candidate', IF(name = _winner, 'leader', ''), lstatus)"
        ),
        "last_ping": F.when(
            F.expr("lstatus = 'candidate'"), timestamp_lit(as_of)
        ).otherwise(F.col("last_ping")),
    }
    updated_workers = (
        lookup(workers, winners, CLUSTER).withColumns(updates).drop("_winner")
    )
    return ChangeResult(updated_workers, history=_build_result_entries(updated_workers))


def elect(workers: DataFrame, requests: DataFrame, as_of: datetime) -> ChangeResult:
    """Run a full election round in every cluster. Candidacies are logged with ``seq`` 1 and results with ``seq`` 2."""
    marked = materialize(mark_candidates(workers, requests, as_of).table)
    resolved = resolve_leaders(marked, as_of)
    return ChangeResult(
        resolved.table,
        history=_build_candidacy_entries(marked).unionByName(resolved.history),
    )


def _build_candidacy_entries(workers: DataFrame) -> DataFrame:
    return history.entries(
        workers.where("announced").selectExpr("*", "1L AS seq", "last_ping AS ts"),
        "worker_history",
    )


def _build_result_entries(workers: DataFrame) -> DataFrame:
    candidates = workers.where("outcome IN ('elected', 'lost')")
    return history.entries(
        candidates.selectExpr("*", "2L AS seq", "last_ping AS ts"), "worker_history"
    )
