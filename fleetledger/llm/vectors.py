"""Integer vector utilities: embedding quantization, NumPy conversion and exact distributed sums."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LONG = 2**63 - 1

# Approximate number of components per chunk, chosen so a task's matrices fit in the CPU cache.
CHUNK_VALUES = 2**16

# Partial sums are split into digits of this many bits, so Spark can sum 2**27 tasks' results without long overflow.
DIGIT_BITS = 36


def quantize(vector: Column | str, scale: float) -> Column:
    """Multiply each component by ``scale`` and round down.

    Returns null if the vector is null or any component is null or non-finite.
    """
    all_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return F.when(
        all_finite,
        F.transform(
            vector, lambda component: F.floor(component.cast("double") * scale)
        ),
    )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Cast ``vector`` to ``array<long>`` and drop rows where it is null or contains a null."""
    typed_df = vectors.withColumn("vector", F.col("vector").cast("array<long>"))
    return typed_df.where("forall(vector, component -> component IS NOT NULL)")


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padded to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    if lengths.max(initial=0) > width:
        raise ValueError(
            f"a vector has {lengths.max()} components instead of at most {width}"
        )
    if len(values) == len(vectors) * width:
        return values.reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def as_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def iter_row_chunks(rows: pa.Array | pa.RecordBatch, width: int) -> Iterator:
    chunk_size = max(1, CHUNK_VALUES // max(1, width))
    return (
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    )


def map_vectors(
    column: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    width: int,
) -> Column:
    """Apply ``func`` to chunks of ``column`` using an Arrow UDF."""

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(chunk) for batch in batches for chunk in iter_row_chunks(batch, width)
        )

    return F.arrow_udf(map_chunks, result_type)(column)


def max_abs(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def choose_integer_dtype(max_value: int) -> type:
    """Return the narrower of int32 and int64 that can hold ``max_value``, falling back to Python integers."""
    return (
        np.int32 if max_value < 2**31 else np.int64 if max_value <= MAX_LONG else object
    )


def null_above(values: np.ndarray, max_value: int, data_type: pa.DataType) -> pa.Array:
    return pa.array(
        [value if value <= max_value else None for value in values.tolist()], data_type
    )


def sum_exactly(arrays: Iterable[np.ndarray], size: int) -> np.ndarray:
    """Sum integer arrays without overflow. Python integers are much slower, so int64 is used whenever it is safe."""
    bigint_sum = 0
    int64_sum = np.zeros(size, np.int64)
    headroom = MAX_LONG
    for values in arrays:
        if (headroom := headroom - max_abs(values)) >= 0:
            int64_sum += values.astype(np.int64, copy=False)
        else:
            bigint_sum = bigint_sum + int64_sum.astype(object) + values.astype(object)
            int64_sum = np.zeros(size, np.int64)
            headroom = MAX_LONG
    return bigint_sum + int64_sum


def aggregate_exact_sum(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    width: int,
) -> np.ndarray:
    """Apply ``func`` to each chunk of rows and sum the resulting integer arrays with arbitrary precision.

    Each task computes a partial sum and Spark combines them, so the amount collected depends only on ``shape``.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_results = (
            func(chunk).ravel()
            for batch in batches
            for chunk in iter_row_chunks(batch, width)
        )
        partial_sum = sum_exactly(chunk_results, math.prod(shape))
        cells = np.flatnonzero(partial_sum)
        signs = np.sign(partial_sum[cells])
        remaining = np.abs(partial_sum[cells])
        for shift in count(0, DIGIT_BITS):
            digits = (signs * (remaining % 2**DIGIT_BITS)).astype(np.int64)
            yield pa.record_batch(
                {"cell": cells, "shift": np.full(len(cells), shift), "digit": digits}
            )
            if not (remaining := remaining >> DIGIT_BITS).any():
                return

    digit_sums = (
        df.mapInArrow(sum_partition, "cell long, shift long, digit long")
        .groupBy("cell", "shift")
        .sum("digit")
    )
    cells, shifts, sums = (column.to_numpy() for column in digit_sums.toArrow().columns)
    total = np.zeros(math.prod(shape), object)
    np.add.at(total, cells, sums.astype(object) << shifts.astype(object))
    return total.reshape(shape)
