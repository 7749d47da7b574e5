"""Detect hot keys that are too large for one task and range-partition them into ordered slices."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.scale.sizing import estimate_source_bytes
from fleetledger.sources.folders import materialize

log = logging.getLogger(__name__)

GROUP_ROWS_SETTING = "spark.fleetledger.maxGroupRows"
DEFAULT_GROUP_ROWS = 100_000

# Expected number of sampled rows for a key at the size limit, which estimates its size to within about 10%.
PROBE_HITS = 100

# Skip sampling when the input size is at most this many bytes times the row limit, as one task can process it all.
SMALL_INPUT_BYTES_PER_ROW = 10

# Maximum number of keys to collect and broadcast. Any further key holds less than 1 / MAX_HOT_KEYS of all rows and is
# processed as a regular key.
MAX_HOT_KEYS = 10_000

SLICE_COLUMN = "key_slice"
UNSLICED = -1


@dataclass(frozen=True)
class HotKeys:
    """Up to ``MAX_HOT_KEYS`` key values, each with the lower bounds (``_bounds``) of its second and later slices."""

    values: DataFrame
    order: Sequence[str]
    slices: int
    bounds: DataFrame | None

    def separate(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys and rows with hot keys."""
        hot_keys = F.broadcast(self.values)
        key = self.values.columns
        columns = df.columns
        return df.join(hot_keys, key, "left_anti").select(columns), df.join(
            hot_keys, key, "left_semi"
        ).select(columns)

    def cut(self, df: DataFrame, distinct: bool = False) -> tuple[DataFrame, DataFrame]:
        """Split like :meth:`separate` and add ``SLICE_COLUMN``: a zero-based index for hot keys, else ``UNSLICED``.

        Hot rows are assigned to slices by binary search over their key's bounds, without a shuffle. They are
        materialized so that aggregating the slices does not rescan the full input. Duplicate rows cannot be split
        across slices, so ``distinct`` deduplicates the hot rows first.
        """
        regular_rows, hot_rows = self.separate(df)
        sliced = (
            (hot_rows.distinct() if distinct else hot_rows)
            .join(self.bounds, self.values.columns)
            .withColumn(SLICE_COLUMN, F.lit(0))
        )
        for power in reversed(range((self.slices - 1).bit_length())):
            reaches_bound = f"get(_bounds, {SLICE_COLUMN} + {2**power - 1}) <= struct({', '.join(self.order)})"
            sliced = sliced.withColumn(
                SLICE_COLUMN,
                F.expr(f"{SLICE_COLUMN} + IF({reaches_bound}, {2**power}, 0)"),
            )
        return regular_rows.withColumn(SLICE_COLUMN, F.lit(UNSLICED)), materialize(
            sliced.select(*df.columns, SLICE_COLUMN)
        )


def find_hot_keys(
    df: DataFrame, key: Sequence[str], order: Sequence[str] = ()
) -> HotKeys | None:
    """Return the keys with more rows than ``spark.fleetledger.maxGroupRows``, or ``None`` if there are none.

    One small sample is used to estimate the row counts and, if ``order`` is given, the slice bounds. The result only
    affects how rows are distributed across tasks, never the computed output.
    """
    spark = df.sparkSession
    max_group_rows = int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))
    if estimate_source_bytes(df) <= max_group_rows * SMALL_INPUT_BYTES_PER_ROW:
        return None
    fraction = min(1.0, PROBE_HITS / max_group_rows)
    sample = df.selectExpr(*key, *order).sample(fraction, seed=0).persist()
    try:
        key_counts = (
            sample.groupBy(*key).count().where(f"count > {max_group_rows * fraction}")
        )
        top_keys = key_counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
        if not top_keys:
            return None
        if len(top_keys) == MAX_HOT_KEYS:
            log.warning(
                "keys of up to %d rows stay whole, as only the largest are sliced",
                top_keys[-1]["count"] / fraction,
            )
        key_schema = sample.select(*key).schema
        key_values = spark.createDataFrame(
            pa.table({name: [row[name] for row in top_keys] for name in key}),
            key_schema,
        )
        # Target half the row limit per slice, since multiple slices may hash to the same partition.
        target_slices = math.ceil(
            2 * sum(row["count"] for row in top_keys) / (fraction * max_group_rows)
        )
        num_slices = min(
            target_slices, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        hot_sample = sample.join(F.broadcast(key_values), list(key), "left_semi")
        return HotKeys(
            key_values,
            order,
            num_slices,
            (
                _compute_slice_bounds(hot_sample, key, order, num_slices)
                if order
                else None
            ),
        )
    finally:
        sample.unpersist()


def _compute_slice_bounds(
    sample: DataFrame, key: Sequence[str], order: Sequence[str], num_slices: int
) -> DataFrame:
    """Range-partition the sample and materialize the lower bounds, keeping them stable across reads and retries."""
    partitioned = sample.repartitionByRange(num_slices, *key, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    range_starts = partitioned.groupBy(*key, "_range").agg(
        F.min(F.struct(*order)).alias("_start")
    )
    split_points = F.slice(F.sort_array(F.collect_list("_start")), 2, num_slices)
    return materialize(range_starts.groupBy(*key).agg(split_points.alias("_bounds")))
