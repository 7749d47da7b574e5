"""Estimate input sizes from query plan statistics and repartition small inputs to use all cores."""

from pyspark.sql import DataFrame

# Spark's minimum file split size.
MIN_SPLIT_BYTES = 4 * 2**20

# Spark's default for spark.sql.autoBroadcastJoinThreshold.
BROADCAST_THRESHOLD_BYTES = 10 * 2**20


def estimate_source_bytes(df: DataFrame) -> int:
    """Return the total estimated size of the sources of ``df``. Spark reports a very large value for unknown sizes."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).computeStats().sizeInBytes()
        for index in range(leaves.size())
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work, if the input is too small for one split per core.

    A small split can take minutes to parse or explode into millions of rows. Larger inputs are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if estimate_source_bytes(df) < parallelism * MIN_SPLIT_BYTES
        else df
    )
