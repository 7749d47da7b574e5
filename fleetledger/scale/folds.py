"""Stateful per-key processing for sequential rules that window functions cannot express."""

import sys
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count, groupby, islice
from operator import attrgetter
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from fleetledger.scale.hot_keys import SLICE_COLUMN, find_hot_keys
from fleetledger.scale.keyed import lookup, union_by_name, aggregate_by_key
from fleetledger.sources.folders import materialize

ROWS_PER_BATCH = 10_000

# Every PASSES_PER_MERGE passes, a key's unconverged slices are merged pairwise, but never to fewer than MIN_SLICES.
PASSES_PER_MERGE = 3
MIN_SLICES = 8

Rule = Callable[[Iterator[Any]], Iterable[tuple[Any, int | None]]]


def register_module_by_value(function: Callable) -> None:
    """Register the function's module for pickling by value, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])


def fold_groups(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    fold: Callable[[Iterator[Any]], Iterable[tuple]],
    schema: StructType,
) -> DataFrame:
    """Pass each key's sorted rows to ``fold`` as named tuples, and return a DataFrame of the tuples it yields.

    Spark sorts the rows and streams them in Arrow batches, so a task retains only the state that ``fold`` keeps.
    Callers must filter out or slice hot keys first.
    """
    register_module_by_value(fold_groups)
    register_module_by_value(fold)
    columns = rows.columns
    arrow_schema = to_arrow_schema(schema)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_type = namedtuple("Event", columns)
        input_rows = (
            row
            for batch in batches
            for row in map(row_type, *batch.to_pydict().values())
        )
        results = (
            result
            for _, group in groupby(input_rows, attrgetter(*key))
            for result in fold(group)
        )
        while chunk := list(islice(results, ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return (
        rows.repartition(*key)
        .sortWithinPartitions(*key, *order)
        .mapInArrow(fold_partition, schema)
    )


def replay(
    events: DataFrame, key: Sequence[str], order: Sequence[str], rule: Rule
) -> DataFrame:
    """Apply a sequential ``rule`` to each key's events and return the events with a non-null ``answer``.

    The rule yields ``(event, answer)`` as it processes events. It then emits its final state as ``(event, None)`` for
    every event that is still active. Replaying those events first must restore that state.

    The slices of a hot key are replayed in parallel, each initially from an empty state. Later passes replay only the
    slices whose carry-in state from the previous slice changed, so the result is exact once nothing changes. If the
    state depends only on recent events, two passes suffice. Otherwise only one more slice converges per pass, so the
    key's unconverged slices are merged. This bounds the number of passes and takes about as long as one sequential
    scan of the key.
    """
    register_module_by_value(rule)
    hot_keys = find_hot_keys(events, key, order)
    if hot_keys is None:
        return _apply_rule(events, key, order, rule).where("answer IS NOT NULL")

    unsliced, sliced = hot_keys.cut(events)
    slice_key = [*key, SLICE_COLUMN]
    range_key = [*key, "first_slice", "stop_slice"]
    # Each slice belongs to a range [first_slice, stop_slice), which is replayed as a unit in pass number due_in.
    slices = sliced.select(slice_key).distinct()
    plan = materialize(
        slices.selectExpr(
            "*",
            f"{SLICE_COLUMN} AS first_slice",
            f"{SLICE_COLUMN} + 1 AS stop_slice",
            "1 AS due_in",
        )
    )
    carry, answers = sliced.limit(0), []
    for pass_number in count(1):
        scheduled = plan.where(F.col("due_in") == pass_number)
        range_starts = scheduled.where(f"{SLICE_COLUMN} = first_slice")
        pass_input = union_by_name(
            lookup(sliced, scheduled, slice_key, "inner"),
            lookup(carry, range_starts, slice_key, "inner"),
        )
        results = materialize(_apply_rule(pass_input, range_key, order, rule))
        answers.append(
            results.where("answer IS NOT NULL").withColumn(
                SLICE_COLUMN, F.col("first_slice")
            )
        )

        retained_carry = lookup(
            carry,
            range_starts.selectExpr(*key, f"stop_slice AS {SLICE_COLUMN}"),
            slice_key,
            "left_anti",
        )
        emitted_carry = results.where("answer IS NULL").withColumn(
            SLICE_COLUMN, F.col("stop_slice")
        )
        next_carry = materialize(
            lookup(
                union_by_name(retained_carry, emitted_carry),
                plan,
                slice_key,
                "left_semi",
            ).select(sliced.columns)
        )
        changed_slices = (
            union_by_name(next_carry, carry)
            .groupBy(sliced.columns)
            .count()
            .where("count = 1")
            .select(slice_key)
            .distinct()
        )
        plan = materialize(_plan_next_pass(plan, changed_slices, key, pass_number))
        carry = next_carry
        if plan.where(F.col("due_in") > pass_number).isEmpty():
            sliced_results = lookup(
                union_by_name(*answers), plan, [*slice_key, "due_in"], "left_semi"
            )
            unsliced_results = _apply_rule(unsliced, key, order, rule).where(
                "answer IS NOT NULL"
            )
            return union_by_name(unsliced_results, sliced_results).select(
                *events.columns, "answer"
            )


def _apply_rule(
    events: DataFrame, key: Sequence[str], order: Sequence[str], rule: Rule
) -> DataFrame:
    schema = StructType([*events.schema.fields, StructField("answer", LongType())])
    return fold_groups(
        events,
        key,
        order,
        lambda group: ((*event, answer) for event, answer in rule(group)),
        schema,
    )


def _plan_next_pass(
    plan: DataFrame, changed_slices: DataFrame, key: Sequence[str], pass_number: int
) -> DataFrame:
    """Schedule the slice ranges whose carry-in state changed, periodically merging a key's unconverged ranges."""
    flagged = lookup(
        plan,
        changed_slices.selectExpr(
            *key, f"{SLICE_COLUMN} AS first_slice", "true AS _changed"
        ),
        [*key, "first_slice"],
    )
    flagged = flagged.withColumn(
        "due_in", F.expr(f"IF(_changed, {pass_number + 1}, due_in)")
    )
    if pass_number % PASSES_PER_MERGE == 0:
        first_changed_sql = "min(IF(_changed, struct(first_slice AS first, 2 * (stop_slice - first_slice) AS width), NULL))"
        merge_bounds = aggregate_by_key(
            flagged, key, _tail=first_changed_sql, _end=f"max({SLICE_COLUMN}) + 1"
        )
        should_merge = f"{SLICE_COLUMN} >= _tail.first AND _end - _tail.first >= {MIN_SLICES} * _tail.width"
        range_start = f"{SLICE_COLUMN} - ({SLICE_COLUMN} - _tail.first) % _tail.width"
        merged_values = {
            "first_slice": range_start,
            "stop_slice": f"{range_start} + _tail.width",
            "due_in": pass_number + 1,
        }
        flagged = lookup(flagged, merge_bounds, key).withColumns(
            {
                name: F.expr(f"IF({should_merge}, {value}, {name})")
                for name, value in merged_values.items()
            }
        )
    return flagged.select(plan.columns)
