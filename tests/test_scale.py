"""Check that the scaling primitives match plain Python results and distribute hot keys across multiple tasks."""

import random
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetledger.scale import timeline
from fleetledger.scale.folds import MIN_SLICES, PASSES_PER_MERGE, replay
from fleetledger.scale.graphs import connected_components, find_roots
from fleetledger.scale.hot_keys import (
    GROUP_ROWS_SETTING,
    SLICE_COLUMN,
    UNSLICED,
    find_hot_keys,
)
from fleetledger.scale.keyed import lookup, aggregate_by_key
from fleetledger.scale.numbering import RANGE_BLOCK, expand_range, number_rows
from fleetledger.scale.sizing import estimate_source_bytes
from fleetledger.scale.timeline import Timeline
from fleetledger.sources.folders import materialize
from tests.support import assert_same_rows, get_physical_plan, select_sorted, rows_of


def make_skewed_rows(size: int = 300) -> list[dict]:
    """Generate rows with two hot keys, many low-frequency keys, and long runs of null values."""
    rng = random.Random(0)
    values = [
        rng.choice([None, rng.randint(-9, 9)]) if n < 20 or n > size - 40 else None
        for n in range(size)
    ]
    return [
        {
            "key": rng.choice(["hot", "hot", "warm", str(n % 40)]),
            "n": n,
            "value": values[n],
        }
        for n in range(size)
    ]


def test_timeline_scans_match_sequential_reference(either_spark):
    rows = make_skewed_rows()
    input_timeline = Timeline.of(
        either_spark.createDataFrame(pa.Table.from_pylist(rows * 2)),
        ["key"],
        ["n"],
        distinct=True,
    )
    scanned = input_timeline.scan(
        previous=timeline.lag_value("value"),
        following=timeline.lead_value("value"),
        latest=timeline.forward_fill("value"),
        earlier=timeline.forward_fill("value", include_current=False),
        later=timeline.backward_fill("value", include_current=False),
        total=timeline.running_sum("value"),
        high=timeline.running_max("value"),
        low=timeline.running_min("value", include_current=False),
        place=timeline.running_count(),
        from_end=timeline.reverse_row_number(),
    )
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: row["key"]), lambda row: row["key"]
    ):
        group = list(group)
        values = [row["value"] for row in group]
        for index, row in enumerate(group):
            before, prefix, after = (
                [v for v in window if v is not None]
                for window in (values[:index], values[: index + 1], values[index + 1 :])
            )
            lag_lead = {
                "previous": [None, *values][index],
                "following": [*values, None][index + 1],
            }
            filled = {
                "latest": [None, *prefix][-1],
                "earlier": [None, *before][-1],
                "later": [*after, None][0],
            }
            aggregates = {
                "total": sum(prefix),
                "high": max(prefix, default=None),
                "low": min(before, default=None),
            }
            expected.append(
                {
                    **row,
                    **lag_lead,
                    **filled,
                    **aggregates,
                    "place": index + 1,
                    "from_end": len(group) - index,
                }
            )
    assert scanned.rows.columns == list(expected[0])
    assert_same_rows(rows_of(scanned.rows), expected)


def test_only_hot_keys_are_split_into_balanced_slices(slicing_spark):
    sliced_timeline = Timeline.of(
        slicing_spark.createDataFrame(pa.Table.from_pylist(make_skewed_rows())),
        ["key"],
        ["n"],
    )
    slice_sizes = Counter(
        select_sorted(rows_of(sliced_timeline.frame), "key", SLICE_COLUMN)
    )
    assert {key for key, slice_id in slice_sizes if slice_id != UNSLICED} == {
        "hot",
        "warm",
    }
    assert (
        max(slice_sizes.values())
        < sum(size for (key, _), size in slice_sizes.items() if key == "hot") / 2
    )


def test_small_sample_fraction_detects_hot_key(spark):
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_SETTING, "20000")
    df = session.range(300_000).selectExpr("IF(id % 3 = 0, -1, id % 50) AS key")
    assert rows_of(find_hot_keys(df, ["key"]).values) == [{"key": -1}]
    assert find_hot_keys(df.where("key >= 0"), ["key"]) is None


def test_lookup_allows_aqe_skew_join_optimization(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    df = session.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 10 = 0, id, -1) AS key", "id"
    )
    min_ids_df = aggregate_by_key(df, ["key"], first="min(id)")
    joined_df = aggregate_by_key(
        lookup(df, min_ids_df, ["key"]), ["key"], span="max(id - first)"
    )
    assert len(joined_df.collect()) == 6001
    assert "skew=true" in get_physical_plan(joined_df)


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = number_rows(
        session.range(0, 3000, 3), [F.desc("id")], "place", after=10
    )
    rows = rows_of(numbered_df.withColumn("part", F.spark_partition_id()))
    assert [(row["id"], row["place"]) for row in rows] == list(
        zip(range(2997, -1, -3), range(11, 1011))
    )
    assert len({row["part"] for row in rows}) > 1


def test_expand_range_spans_blocks_and_drops_empty_ranges(spark):
    ranges_df = spark.sql(
        f"SELECT * FROM VALUES (1, {2 * RANGE_BLOCK + 1}), (5, 4), (7, NULL) AS ranges(low, high)"
    )
    totals_df = aggregate_by_key(
        expand_range(ranges_df, "low", "high", "n"),
        ["low"],
        size="count(DISTINCT n)",
        last="max(n)",
    )
    assert rows_of(totals_df) == [
        {"low": 1, "size": 2 * RANGE_BLOCK + 1, "last": 2 * RANGE_BLOCK + 1}
    ]


@pytest.mark.parametrize("slices", [2, 2 * MIN_SLICES + PASSES_PER_MERGE + 1])
def test_replay_propagates_state_across_all_slices(spark, slices):
    def track_running_max(events):
        """Yield each new maximum with the previous maximum's `n`. The first maximum holds for most of the key's rows."""
        max_event = None
        for event in events:
            if max_event is None or event.value > max_event.value:
                if max_event:
                    yield event, max_event.n
                max_event = event
        yield max_event, None

    session = spark.newSession()
    session.conf.set(GROUP_ROWS_SETTING, "5")
    session.conf.set("spark.sql.shuffle.partitions", slices)
    values = [50, *range(49), 51, *range(29), 52]
    rows = [
        {"key": key, "n": n, "value": values[n]}
        for key, size in (("hot", 81), ("cold", 3))
        for n in range(size)
    ]
    result_df = replay(
        session.createDataFrame(pa.Table.from_pylist(rows)),
        ["key"],
        ["n"],
        track_running_max,
    )
    assert select_sorted(rows_of(result_df), "key", "n", "answer") == [
        ("hot", 50, 0),
        ("hot", 80, 50),
    ]


def test_replay_recomputes_slice_only_when_incoming_state_changes(slicing_spark):
    processed_count = slicing_spark.sparkContext.accumulator(0)

    def carry_first_event(events):
        """Emit the first event as carried state, but only from the slice that contains the second event."""
        events = list(events)
        processed_count.add(len(events))
        yield from ((event, events[0].n) for event in events if event.n)
        yield from ((events[0], None) for event in events if event.n == 1)

    events_df = slicing_spark.range(400).selectExpr("id DIV 400 AS key", "id AS n")
    results = rows_of(replay(events_df, ["key"], ["n"], carry_first_event))
    assert select_sorted(results, "n") == [(n,) for n in range(1, 400)]
    assert (
        150 < sum(row["answer"] == 0 for row in results) < 250
        and processed_count.value < 550
    )


def test_size_estimates_stay_bounded_across_repeated_self_joins(spark):
    df = spark.range(100)
    for _ in range(4):
        df = materialize(df.join(df, "id"))
    assert estimate_source_bytes(df) < 100_000


def test_find_roots_resolves_long_chain(spark):
    edges_df = spark.range(1, 40).selectExpr("id AS node", "id - 1 AS parent")
    assert select_sorted(rows_of(find_roots(edges_df)), "node", "root", "depth") == [
        (n, 0, n) for n in range(1, 40)
    ]


def test_connected_components_are_isolated_by_scope(either_spark):
    path = random.Random(0).sample(range(20), 20)
    edges = [(1, a, b) for a, b in zip(path, path[1:])] + [
        (1, 30, 30),
        (1, 41, 40),
        (2, 5, 6),
        (2, 7, 7),
    ]
    table = pa.table(list(zip(*edges)), names=["scope", "a", "b"])
    actual = rows_of(
        connected_components(either_spark.createDataFrame(table), ["scope"])
    )
    other_components = [
        (1, 30, 30),
        (1, 40, 40),
        (1, 41, 40),
        (2, 5, 5),
        (2, 6, 5),
        (2, 7, 7),
    ]
    assert (
        select_sorted(actual, "scope", "node", "root")
        == [(1, node, 0) for node in range(20)] + other_components
    )
