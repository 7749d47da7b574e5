"""The few rules that run as Python inside tasks, against brute force on many random inputs."""

import random
import subprocess
import sys
from collections import namedtuple
from collections.abc import Iterator

from pyspark import cloudpickle

from fleetledger.operators.config_graphs import _analyze_graph
from fleetledger.operators.election_replay import _find_winners
from fleetledger.operators.single_delivery import _match_polls_to_messages
from fleetledger.scale.folds import register_module_by_value

Move = namedtuple("Move", "seq name move until")
Step = namedtuple("Step", "at is_poll seq until")


def generate_seeded_rngs() -> Iterator[random.Random]:
    return map(random.Random, range(1000))


def apply_rule_in_slices(rule, events: list, cut: int) -> list[tuple]:
    """Apply a rule to two slices in turn, handing what is still in force from the first to the second."""
    found, inherited = [], []
    for part in filter(None, (events[:cut], events[cut:])):
        results = list(rule(iter(sorted(inherited) + part)))
        inherited = [event for event, answer in results if answer is None]
        found += [
            (event.seq, answer) for event, answer in results if answer is not None
        ]
    return found


def test_winners_equal_those_of_a_full_table_of_standings():
    for draw in generate_seeded_rngs():
        calls = [
            (
                draw.choice("abcde"),
                draw.choice(["announce", "check"] * 3 + ["nominate"]),
            )
            for _ in range(30)
        ]
        standings, expected, moves = {}, [], []
        for seq, (name, move) in enumerate(calls):
            later = (
                n
                for n in range(seq + 1, len(calls))
                if calls[n] in ((name, "check"), (name, "nominate"))
            )
            moves.append(Move(seq, name, move, next(later, None)))
            led = "leader" in standings.values()
            greatest = max(
                (other for other in standings if standings[other] == "candidate"),
                default=None,
            )
            if move == "check" and not led and greatest == name:
                standings = {name: "leader"}
                expected.append((seq, 1))
            elif move != "announce" or not led:
                standings[name] = "" if move == "check" else "candidate"
        assert (
            apply_rule_in_slices(_find_winners, moves, draw.randrange(30)) == expected
        ), calls


def test_each_poll_takes_the_lowest_available_message():
    for draw in generate_seeded_rngs():
        times = [draw.randrange(10) for _ in range(20)]
        steps = sorted(
            Step(at, draw.random() < 0.4, seq, at + draw.randrange(6))
            for seq, at in enumerate(times)
        )
        untaken, expected = {step.seq: step for step in steps if not step.is_poll}, []
        for poll in (step for step in steps if step.is_poll):
            if available := [
                seq
                for seq, message in untaken.items()
                if message.at <= poll.at <= message.until
            ]:
                expected.append((poll.seq, untaken.pop(min(available)).seq))
        assert (
            apply_rule_in_slices(_match_polls_to_messages, steps, draw.randrange(20))
            == expected
        ), steps


def get_direct_dependents(names: set[str], inputs: dict[str, list[str]]) -> set[str]:
    return {name for name, sources in inputs.items() if names & set(sources)}


def get_dependency_distance(
    name: str, start: set[str], inputs: dict[str, list[str]]
) -> int | None:
    for steps in range(len(inputs) + 1):
        if name in start:
            return steps
        start = get_direct_dependents(start, inputs)
    return None


def test_graph_walks_equal_repeated_expansion():
    for draw in generate_seeded_rngs():
        inputs = {
            name: draw.choices("sabcdefz", k=draw.randrange(3))
            for name in draw.sample("abcdef", 6)
        }
        nodes = [{"kind": "spout", "name": "s", "sources": ["a"]}]
        expected = [("s", "spout", 0, False)]
        for name, sources in inputs.items():
            nodes.append({"kind": "bolt", "name": name, "sources": sources})
            on_cycle = (
                get_dependency_distance(
                    name, get_direct_dependents({name}, inputs), inputs
                )
                is not None
            )
            expected.append(
                (name, "bolt", get_dependency_distance(name, {"s"}, inputs), on_cycle)
            )
        assert _analyze_graph(nodes) == expected, inputs


def test_a_very_long_loop_is_walked_to_its_end():
    ring = [
        {"kind": "bolt", "name": str(n), "sources": [str((n - 1) % 5000)]}
        for n in range(5000)
    ]
    assert _analyze_graph([{"kind": "spout", "name": "0", "sources": None}, *ring])[
        -1
    ] == ("4999", "bolt", 4999, True)


def test_shipped_rules_load_where_the_library_is_absent():
    rules = [_analyze_graph, _find_winners, _match_polls_to_messages]
    for rule in rules:
        register_module_by_value(rule)
    load = "import pickle, sys; sys.modules['fleetledger'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", load], input=cloudpickle.dumps(rules), check=True
    )
