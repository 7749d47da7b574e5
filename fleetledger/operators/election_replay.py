"""Replay leader election calls in the order in which they were recorded.

Worker registration and appointed leadership (stored, or set through ``set_lstatus``) do not depend on any election, so
they are computed with timeline scans. No worker can win while there is an appointed leader, which filters out most
calls. Only the rest go through a sequential fold, which finds the winning checks; all other state is derived from them.
"""

import math
from bisect import bisect_left
from collections.abc import Collection, Iterator
from operator import attrgetter
from typing import Any

from pyspark.sql import DataFrame

from fleetledger.functions.predicates import is_in
from fleetledger.model import CLUSTER, WORKER
from fleetledger.operators.journals import OUTVOTED
from fleetledger.scale import folds
from fleetledger.scale.keyed import lookup, union_by_name, aggregate_by_key
from fleetledger.scale.timeline import (
    Timeline,
    forward_fill,
    lag_value,
    running_sum,
    backward_fill,
)
from fleetledger.sources.folders import materialize

ELECTION_OPS = ("register", "set_lstatus", "announce", "check")

# Stored rows have a null seq and sort first.
CALL_ORDER = ("seq", "name")


def replay_election_calls(
    workers: DataFrame, requests: DataFrame, ops: Collection[str] = ELECTION_OPS
) -> Timeline:
    """Return each cluster's calls in order, with a ``won`` flag and the leader count after each call (``n_leaders``).

    If ``ops`` includes ``delete``, every delete request is assumed to succeed.
    """
    stored = aggregate_by_key(workers, WORKER, arg="min_by(lstatus, id)").selectExpr(
        "*", "'stored' AS op"
    )
    calls = Timeline.of(
        materialize(
            _derive_worker_states(
                union_by_name(stored, requests.where(is_in("op", ops)))
            )
        ),
        CLUSTER,
        CALL_ORDER,
    )
    # Stored rows all have a null seq, so joining on seq alone would cause skew by sending them to one task.
    join_key = [*WORKER, "seq"]
    wins = materialize(
        folds.replay(
            _select_contending_events(calls), CLUSTER, CALL_ORDER, _find_winners
        ).select(*join_key, "answer")
    )
    timeline = calls.transform(lambda df: lookup(df, wins, join_key)).derive(
        won="answer IS NOT NULL"
    )
    timeline = timeline.scan(
        appointed=running_sum("appointments"),
        term=forward_fill("IF(won, struct(until), NULL)"),
    )
    is_term_active = "term IS NOT NULL AND (term.until IS NULL OR seq < term.until)"
    return timeline.derive(n_leaders=f"appointed + IF({is_term_active}, 1, 0)")


def to_registry_requests(replayed: Timeline) -> DataFrame:
    """Convert the state changes from replayed announcements and checks into requests for the worker journal."""
    timeline = replayed.scan(
        next_win=backward_fill("IF(won, seq, NULL)", include_current=False)
    ).where("known")
    calls = materialize(
        timeline.derive(stands="op = 'announce' AND n_leaders = 0").rows
    )
    lstatus = (
        "CASE WHEN stands THEN 'candidate' WHEN won THEN 'leader' ELSE '' END AS arg"
    )
    caller_updates = calls.where("stands OR op = 'check'").selectExpr(
        "seq", *WORKER, "ts", "'set_lstatus' AS op", lstatus
    )
    outvoted = calls.where(
        "(stands OR sets <> '') AND next_win IS NOT NULL AND (until IS NULL OR next_win < until)"
    )
    return union_by_name(
        caller_updates,
        outvoted.selectExpr("next_win AS seq", *WORKER, f"'{OUTVOTED}' AS op"),
    )


def _derive_worker_states(events: DataFrame) -> DataFrame:
    """Derive each call's effect on its own worker, independently of other workers.

    ``sets`` is the lstatus that the call assigns unless it wins, and ``until`` is the ``seq`` of the next call that
    assigns one. ``appointments`` is the change in the number of appointed leaders, and ``was_standing`` is whether the
    worker could have been a candidate immediately before the call.
    """
    is_registered = "CASE WHEN op IN ('stored', 'register') THEN true WHEN op = 'delete' THEN false END"
    timeline = Timeline.of(events, WORKER, ["seq"], distinct=True).scan(
        known=forward_fill(is_registered)
    )
    new_lstatus = """
        CASE WHEN op IN ('register', 'check', 'delete') THEN ''
             WHEN op IN ('stored', 'set_lstatus') AND known THEN arg END"""
    timeline = timeline.derive(known="known IS TRUE", sets=new_lstatus).where(
        "sets IS NOT NULL OR op = 'announce'"
    )
    timeline = timeline.scan(
        held=forward_fill("sets", include_current=False),
        was_standing=lag_value("op = 'announce' OR sets = 'candidate'"),
        until=backward_fill("nvl2(sets, seq, NULL)", include_current=False),
    )
    leader_delta = (
        "nvl2(sets, IF(sets = 'leader', 1, 0) - IF(held = 'leader', 1, 0), 0)"
    )
    return timeline.derive(appointments=leader_delta).rows.drop("arg", "held")


def _select_contending_events(calls: Timeline) -> DataFrame:
    """Select the checks that could win, and the candidacies that are active during at least one of them."""
    event_type = """
        CASE WHEN sets = 'candidate' THEN 'nominate'
             WHEN appointed - appointments > 0 OR NOT known THEN NULL
             WHEN op = 'announce' OR op = 'check' AND was_standing THEN op END"""
    events = (
        calls.scan(appointed=running_sum("appointments"))
        .derive(move=event_type)
        .where("move IS NOT NULL")
    )
    events = events.scan(next_check=backward_fill("IF(move = 'check', seq, NULL)"))
    relevant = events.where("next_check <= coalesce(until, next_check)").rows
    return materialize(relevant.selectExpr(*WORKER, "seq", "until", "move"))


def _find_winners(moves: Iterator[Any]) -> Iterator[tuple[Any, int | None]]:
    """Yield ``(event, 1)`` for each winning check, then ``(state, None)`` for any leader and candidates still active."""
    leader, candidates = None, []
    for event in moves:
        if (
            event.move == "nominate"
            or event.move == "announce"
            and not _is_active_at(leader, event)
        ):
            _insert_candidate(event, candidates)
        elif event.move == "keep_office":
            leader = event
        elif event.move == "check" and not _is_active_at(leader, event):
            while candidates and not _is_active_at(candidates[-1], event):
                candidates.pop()
            if candidates and candidates[-1].name == event.name:
                leader, candidates = event._replace(move="keep_office"), []
                yield event, 1
    yield from (
        (state, None) for state in [leader, *candidates] if _is_active_at(state, event)
    )


def _insert_candidate(candidate: Any, candidates: list[Any]) -> None:
    """Insert a candidate in name order, pruning any that cannot win because a greater name stays active as long."""
    index = bisect_left(candidates, candidate.name, key=attrgetter("name"))
    if index < len(candidates) and _end_seq(candidates[index]) >= _end_seq(candidate):
        return
    prune_start = index
    while prune_start and _end_seq(candidates[prune_start - 1]) <= _end_seq(candidate):
        prune_start -= 1
    candidates[prune_start:index] = [candidate]


def _end_seq(state: Any) -> float:
    return math.inf if state.until is None else state.until


def _is_active_at(state: Any, event: Any) -> bool:
    """Return whether a candidacy or leader term is active at ``event``. The ``until`` bound is inclusive."""
    return state is not None and (event.seq is None or event.seq <= _end_seq(state))
