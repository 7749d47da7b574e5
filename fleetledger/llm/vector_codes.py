"""Product quantization of integer vectors: each subvector is encoded as the one-byte index of its nearest centroid."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm.batches import build_struct_array
from fleetledger.llm.frames import unpack_row, pack_row, with_struct_fields
from fleetledger.llm.laesa import (
    MAX_ENTRIES,
    PivotSearch,
    choose_pivots,
    pivot_distances,
)
from fleetledger.llm.vectors import (
    MAX_LONG,
    as_list_array,
    as_matrix,
    aggregate_exact_sum,
    choose_integer_dtype,
    max_abs,
    map_vectors,
    null_above,
    filter_valid_vectors,
)
from fleetledger.sources.folders import materialize

QUANTIZER_DDL = (
    "part int, length int, pivots array<array<long>>, entries array<array<long>>"
)


@dataclass(frozen=True)
class Quantizer:
    """Product quantizer with fixed ``pivots`` and a codebook per subspace, both shaped (subspace, row, component)."""

    pivots: np.ndarray
    codebooks: np.ndarray

    @property
    def width(self) -> int:
        """The number of values a task holds per row: all components or one bound per centroid, whichever is larger."""
        return max(
            self.codebooks.shape[0] * self.codebooks.shape[2], self.codebooks.shape[1]
        )

    def locate(self, vectors: pa.Array) -> pa.Array:
        """Compute the distances from each subvector to the pivots of its subspace."""
        return as_list_array(
            np.hstack(list(map(pivot_distances, self._parts(vectors), self.pivots)))
        )

    def tally(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the component-wise sum of the subvectors assigned to each centroid, followed by their count."""
        subvectors = self._parts(batch["vector"])
        augmented = np.dstack((subvectors, np.ones(subvectors.shape[:2], np.int64)))
        augmented = augmented.astype(
            choose_integer_dtype(len(batch) * max_abs(augmented))
        )
        totals = np.zeros(
            (*self.codebooks.shape[:2], augmented.shape[2]), augmented.dtype
        )
        for total, values, (centroid_ids, _) in zip(
            totals, augmented, self._assign(subvectors, batch["to_pivots"])
        ):
            np.add.at(total, centroid_ids, values)
        return totals

    def refined(self, totals: np.ndarray) -> "Quantizer":
        """Return a copy with each centroid set to its cluster's floored mean. Empty clusters keep their centroid."""
        sums, counts = totals[..., :-1], totals[..., -1:]
        return replace(
            self,
            codebooks=np.where(
                counts > 0, sums // np.maximum(counts, 1), self.codebooks
            ).astype(int),
        )

    def encode(self, batch: pa.StructArray) -> pa.StructArray:
        centroid_ids, sq_distances = zip(
            *self._assign(self._parts(batch.field("vector")), batch.field("to_pivots"))
        )
        errors = np.sum(
            [distances.astype(object) for distances in sq_distances], axis=0
        )
        codes = pa.array(map(bytes, np.stack(centroid_ids, axis=1)), pa.binary())
        return build_struct_array(
            code=codes, error=null_above(errors, MAX_LONG, pa.int64())
        )

    def decode(self, codes: pa.Array) -> pa.Array:
        centroid_ids = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(
            len(codes), len(self.codebooks)
        )
        return as_list_array(
            np.hstack(
                [codebook[ids] for codebook, ids in zip(self.codebooks, centroid_ids.T)]
            )
        )

    @cached_property
    def _searches(self) -> list[PivotSearch]:
        return list(map(PivotSearch, self.codebooks, self.pivots))

    def _assign(
        self, parts: np.ndarray, flat_distances: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        distances = _split_subvectors(flat_distances, *self.pivots.shape[:2])
        return map(PivotSearch.nearest, self._searches, parts, distances)

    def _parts(self, vectors: pa.Array) -> np.ndarray:
        return _split_subvectors(
            vectors, self.codebooks.shape[0], self.codebooks.shape[2]
        )


class CompressionResult(NamedTuple):
    rows: DataFrame
    quantizer: Quantizer


def compress_vectors(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = MAX_ENTRIES,
    rounds: int = 4,
    pivots: int = 16,
) -> CompressionResult:
    """Train codebooks on all rows with a ``vec_id`` and an integer ``vector``, then :func:`encode` those rows.

    Vectors are split into ``parts`` contiguous, equal-length subvectors, with the minimum zero padding required. Each
    codebook is initialized from the ``entries`` rows with the smallest ids (nulls last, ties broken by the smaller
    vector). Each k-means iteration assigns subvectors to their nearest centroid and updates the centroids to the
    cluster means. All arithmetic uses integers, so the result is independent of partitioning and of ``pivots``.

    The rows are materialized once with their pivot distances. Each iteration scans that table without shuffling it and
    collects one sum per codebook component. Duplicate rows all count, and empty input produces empty codebooks.
    """
    if not 1 <= entries <= MAX_ENTRIES or min(parts, pivots) < 1:
        raise ValueError(
            f"a codebook has 1 to {MAX_ENTRIES} entries, and there must be a part and a pivot"
        )
    points = materialize(filter_valid_vectors(vectors).select(pack_row()))
    quantizer = _init_quantizer(
        points.select("row.vec_id", "row.vector"), parts, entries, pivots
    )
    dist_df = materialize(_with_pivot_distances(points, quantizer))
    shape = (*quantizer.codebooks.shape[:2], quantizer.codebooks.shape[2] + 1)
    for _ in range(rounds):
        totals = aggregate_exact_sum(
            dist_df.select("row.vector", "to_pivots"),
            quantizer.tally,
            shape,
            quantizer.width,
        )
        quantizer = quantizer.refined(totals)
    return CompressionResult(_with_codes(dist_df, quantizer), quantizer)


def encode(vectors: DataFrame, quantizer: Quantizer) -> DataFrame:
    """Add or replace each vector's ``code`` and squared reconstruction ``error``, without a shuffle.

    Rows whose vector is null or contains a null are dropped. Ties resolve to the lowest centroid index, and ``error``
    is null if it would overflow a long.
    """
    return _with_codes(
        _with_pivot_distances(
            filter_valid_vectors(vectors).select(pack_row()), quantizer
        ),
        quantizer,
    )


def decode(codes: DataFrame, quantizer: Quantizer) -> DataFrame:
    """Reconstruct ``vector`` from ``code``. Rows with a null code are dropped."""
    reconstructed = map_vectors(
        "code", quantizer.decode, "array<long>", quantizer.width
    )
    return codes.where("code IS NOT NULL").withColumn("vector", reconstructed)


def save_quantizer(spark: SparkSession, quantizer: Quantizer, path: str) -> None:
    """Write a quantizer to a new Parquet table, one row per subspace. Stored codes cannot be decoded without it."""
    length = quantizer.codebooks.shape[2]
    subspaces = zip(quantizer.pivots.tolist(), quantizer.codebooks.tolist())
    rows = [
        (index, length, pivots, centroids)
        for index, (pivots, centroids) in enumerate(subspaces)
    ]
    spark.createDataFrame(rows, QUANTIZER_DDL).coalesce(1).write.parquet(path)


def load_quantizer(spark: SparkSession, path: str) -> Quantizer:
    """Load a quantizer written by :func:`save_quantizer`."""
    _, lengths, *columns = zip(
        *spark.read.schema(QUANTIZER_DDL).parquet(path).orderBy("part").collect()
    )
    return Quantizer(
        *(
            np.array(column, np.int64).reshape(len(lengths), -1, lengths[0])
            for column in columns
        )
    )


def _init_quantizer(
    points: DataFrame, parts: int, entries: int, pivots: int
) -> Quantizer:
    """Seed the codebooks, collecting the smallest ids first so that not every partition has to send full vectors."""
    by_id = F.asc_nulls_last("vec_id")
    seed_ids = [
        vec_id for (vec_id,) in points.select("vec_id").orderBy(by_id).take(entries)
    ]
    candidates = (
        points.where(F.col("vec_id") <= seed_ids[-1])
        if seed_ids and seed_ids[-1] is not None
        else points
    )
    (max_dim,) = points.selectExpr("greatest(max(size(vector)), 1)").first()
    seeds = _split_subvectors(
        candidates.orderBy(by_id, "vector").limit(entries).toArrow()["vector"],
        parts,
        -(-max_dim // parts),
    )
    return Quantizer(
        (
            np.array([choose_pivots(codebook, pivots) for codebook in seeds])
            if seed_ids
            else seeds
        ),
        seeds,
    )


def _with_pivot_distances(points: DataFrame, quantizer: Quantizer) -> DataFrame:
    return points.withColumn(
        "to_pivots",
        map_vectors("row.vector", quantizer.locate, "array<int>", quantizer.width),
    )


def _with_codes(dist_df: DataFrame, quantizer: Quantizer) -> DataFrame:
    encoder_input = F.struct("row.vector", "to_pivots")
    encoded = map_vectors(
        encoder_input, quantizer.encode, "code binary, error long", quantizer.width
    )
    return unpack_row(with_struct_fields(dist_df, encoded), "code", "error")


def _split_subvectors(
    vectors: pa.Array | pa.ChunkedArray, parts: int, length: int
) -> np.ndarray:
    return np.ascontiguousarray(
        as_matrix(vectors, parts * length)
        .reshape(len(vectors), parts, length)
        .swapaxes(0, 1)
    )
