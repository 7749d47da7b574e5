"""Gapless global row numbering and integer range expansion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions import Expression, as_column
from fleetledger.scale.keyed import aggregate_by_key
from fleetledger.session import run_in_parallel
from fleetledger.sources.folders import checkpoint_rows

RANGE_BLOCK = 65_536


def number_rows(
    df: DataFrame, order: Sequence[Expression], output_col: str = "id", after: int = 0
) -> DataFrame:
    """Assign consecutive row numbers starting at ``after + 1``, sorted by ``order``, which should have no ties.

    The rows are sorted into range partitions and checkpointed. Each partition is offset by the row counts of the
    preceding ones, so only one summary row per partition is collected. The result preserves the sorted partitioning.
    """
    return number_and_count(df, order, output_col, after)[0]


def number_and_count(
    df: DataFrame, order: Sequence[Expression], output_col: str = "id", after: int = 0
) -> tuple[DataFrame, int]:
    """Return the result of :func:`number_rows` and its row count."""
    sorted_df = df.orderBy(*order).selectExpr(
        "*", "spark_partition_id() AS _part", "monotonically_increasing_id() AS _tick"
    )
    checkpointed = checkpoint_rows(sorted_df)
    offsets, row_count = {}, 0
    for partition_id, size, min_monotonic_id in sorted(
        aggregate_by_key(
            checkpointed, ["_part"], size="count(*)", tick="min(_tick)"
        ).collect()
    ):
        offsets[partition_id] = after + row_count + 1 - min_monotonic_id
        row_count += size
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return (
        checkpointed.withColumn(
            output_col, F.expr(f"_tick + array({offsets_sql})[_part]")
        ).drop("_part", "_tick"),
        row_count,
    )


def assign_next_ids(
    new_rows: DataFrame,
    order: str | Sequence[str],
    table: DataFrame,
    last_id: int | None = None,
) -> DataFrame:
    """Assign sequential IDs to ``new_rows`` in ``order``, after the maximum ID in ``table``, or from 1 if it is empty.

    Pass ``last_id`` if rows have been deleted from the table, so that their IDs are not reused.
    """
    sort_columns = [order] if isinstance(order, str) else order
    max_id_df = table.select(F.zeroifnull(F.greatest(F.max("id"), F.lit(last_id))))
    numbered, (max_id,) = run_in_parallel(
        new_rows.sparkSession,
        lambda: number_rows(new_rows, sort_columns),
        max_id_df.first,
    )
    return numbered.withColumn("id", F.expr(f"id + {max_id}L"))


def expand_range(
    df: DataFrame, first: Expression, last: Expression, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last`` inclusive, stored in ``output_col``.

    Rows with an empty range are dropped. Ranges are exploded in blocks to avoid building very large arrays.
    """
    ranges = df.withColumns({"_first": as_column(first), "_last": as_column(last)})
    block_starts = f"IF(_first <= _last, sequence(_first, _last, {RANGE_BLOCK}), NULL)"
    block_values = f"sequence(_block, least(_block + {RANGE_BLOCK - 1}, _last))"
    blocks = ranges.selectExpr("*", f"explode({block_starts}) AS _block")
    return blocks.selectExpr("*", f"explode({block_values}) AS {output_col}").drop(
        "_first", "_last", "_block"
    )
