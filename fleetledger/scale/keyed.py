"""Per-key aggregations and helpers for joining their results back to the input rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions import Expression
from fleetledger.functions.times import epoch_micros, from_epoch_micros
from fleetledger.scale.sizing import BROADCAST_THRESHOLD_BYTES, estimate_source_bytes
from fleetledger.scale.timeline import Timeline, forward_fill


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_by_key(
    rows: DataFrame, key: Sequence[str], /, **aggregates: Expression
) -> DataFrame:
    """Group by ``key`` and compute the named aggregates."""
    agg_exprs = [
        F.expr(f"{value} AS {name}") if isinstance(value, str) else value.alias(name)
        for name, value in aggregates.items()
    ]
    return rows.groupBy(*key).agg(*agg_exprs)


def first_per_key(rows: DataFrame, key: Sequence[str], by: str = "id") -> DataFrame:
    """Return the row with the minimum ``by`` for each key, using partial aggregation before the shuffle."""
    value_columns = ", ".join(column for column in rows.columns if column not in key)
    return aggregate_by_key(
        rows, key, _row=f"min_by(struct({value_columns}), {by})"
    ).selectExpr(*key, "_row.*")


def lookup(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` that has one row per key.

    AQE splits a skewed join only if both sides come directly from the join's own shuffles, which is not the case when
    ``table`` was just aggregated by the same key. Adding the key's hash to the join key forces those shuffles and also
    provides a cheap sort key. Spark can still broadcast a side that is small enough.
    """
    key_hash = f"xxhash64({', '.join(_cast_key_to_common_types(rows, table, key))}) AS _key_hash"
    joined = rows.selectExpr("*", key_hash).join(
        table.selectExpr("*", key_hash), ["_key_hash", *key], how
    )
    return joined.drop("_key_hash")


def _cast_key_to_common_types(
    rows: DataFrame, table: DataFrame, key: Sequence[str]
) -> Sequence[str]:
    """Return the join key cast to both sides' common types, since equal values of different types hash differently."""
    left_types = dict(rows.dtypes)
    right_types = dict(table.dtypes)
    if all(
        name in left_types and left_types[name] == right_types.get(name) for name in key
    ):
        return key
    return [
        f"CAST({name} AS {dtype})"
        for name, dtype in rows.select(*key).union(table.select(*key)).dtypes
    ]


def null_safe_anti_join(rows: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``rows`` to ``excluded`` on all columns of ``excluded``, using null-safe equality."""
    key_struct = f"struct({', '.join(excluded.columns)}) AS _row"
    return (
        rows.selectExpr("*", key_struct)
        .join(excluded.selectExpr(key_struct), "_row", "left_anti")
        .drop("_row")
    )


def flag_members(
    rows: DataFrame, members: DataFrame, key: Sequence[str], output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` indicating whether the row's key exists in ``members``."""
    member_keys = members.selectExpr(*key, f"true AS {output_col}").distinct()
    return lookup(rows, member_keys, key).withColumn(
        output_col, F.expr(f"{output_col} IS NOT NULL")
    )


def forward_asof_join(
    rows: DataFrame,
    signals: DataFrame,
    key: Sequence[str],
    start: str,
    end: str | None,
    output_col: str,
    id_columns: Sequence[str] = ("seq",),
) -> DataFrame:
    """Add ``output_col`` with the earliest ``ts`` among the key's signals between ``start`` and ``end``, inclusive.

    Rows and signals are unioned into one timeline, so the cost scales with the sum of their sizes, not the product.
    Rows with equal ``id_columns`` are deduplicated. A null ``start`` matches nothing, and without ``end`` there is no
    upper bound. If ``rows`` is small enough to broadcast its keys, unmatched signals are dropped before the shuffle.
    """
    signals = signals.selectExpr(*key, "ts")
    if estimate_source_bytes(rows) <= min(
        BROADCAST_THRESHOLD_BYTES, estimate_source_bytes(signals) // 10
    ):
        signals = signals.join(
            F.broadcast(rows.selectExpr(*key)), list(key), "left_semi"
        )
    # Negate timestamps so that a forward fill finds each row's next signal. The ID columns break ties, so a hot key can
    # be sliced even within a single timestamp. Signals have a null tiebreaker and sort first.
    packed_rows = rows.selectExpr(
        *key,
        f"{start} AS ts",
        f"struct({', '.join(id_columns)}) AS tie",
        "struct(*) AS row",
    )
    reversed_time = union_by_name(packed_rows, signals).withColumn(
        "ts", -epoch_micros("ts")
    )
    timeline = Timeline.of(reversed_time, key, ["ts", "tie"], distinct=True).scan(
        signal=forward_fill("nvl2(tie, NULL, ts)")
    )
    joined = (
        timeline.where("tie IS NOT NULL")
        .derive(signal=from_epoch_micros("-signal"))
        .rows
    )
    in_range = f"signal <= row.{end}" if end else "true"
    return joined.selectExpr("row.*", f"IF({in_range}, signal, NULL) AS {output_col}")
