"""Helpers for running NumPy code over a partition in bounded-size Arrow batches."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 2**21
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Per-row overhead added to the text size, so that chunks of empty strings are also bounded.
ROW_BYTES = 64


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size to ``CHUNK_BYTES``, unless the user has already configured it.

    Spark's default is 64 MB. Each task holds several off-heap copies of a batch, and allocators retain that memory.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, CHUNK_BYTES)


def release_memory() -> None:
    """Release freed memory to the OS. Python workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def clean_text(text: Column | str) -> Column:
    """Prepare text for UDFs by converting null to an empty string and replacing invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of a text column using an Arrow UDF. Individual texts are never split."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_text_chunks(batch, chunk_bytes))
        release_memory()

    return F.arrow_udf(process_batches, return_type)(clean_text(text))


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes`` bytes. A text that exceeds the limit gets its own slice."""
    texts = texts.cast(pa.large_string())
    cumulative_bytes = utf8_bytes(texts)[1] + ROW_BYTES * np.arange(len(texts) + 1)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            np.searchsorted(
                cumulative_bytes, cumulative_bytes[start] + max_bytes, "right"
            )
            - 1,
        )
        yield texts[start:stop]
        start = stop


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a view of the concatenated UTF-8 bytes, and each text's start offset followed by the final end offset."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str, columns: Sequence[str]
) -> Iterator[list[np.ndarray]]:
    """Yield ``columns`` for each group of consecutive rows with the same ``key``. Each group must fit in memory."""
    pending_group: list[np.ndarray] = []
    for batch in filter(len, batches):
        batch_arrays = [
            batch[name].to_numpy(zero_copy_only=False) for name in (key, *columns)
        ]
        keys, *values = (
            map(np.concatenate, zip(pending_group, batch_arrays))
            if pending_group
            else batch_arrays
        )
        start = 0
        for stop in np.flatnonzero(keys[1:] != keys[:-1]) + 1:
            yield [column[start:stop] for column in values]
            start = stop
        pending_group = [column[start:] for column in (keys, *values)]
    if pending_group:
        yield pending_group[1:]
