"""PCA whitening of integer vectors, using a covariance matrix that is exact up to the final division.

Fitting never multiplies two different vector elements. Each task sums the squared centred values of every dimension and
of every pairwise sum of dimensions, and the polarisation identity gives the covariances:
``2 cov(a, b) = var(a + b) - var(a) - var(b)``. These sums are integers, so the subtractions lose no precision and the
result is independent of partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm.batches import build_struct_array
from fleetledger.llm.frames import with_struct_fields
from fleetledger.llm.vectors import (
    as_list_array,
    as_matrix,
    aggregate_exact_sum,
    iter_row_chunks,
    choose_integer_dtype,
    max_abs,
    map_vectors,
    null_above,
    filter_valid_vectors,
)
from fleetledger.sources.folders import materialize

WHITENED_TYPE = "whitened array<double>, deviation decimal(38, 0)"
MODEL_DDL = "component int, variance double, axis array<double>, n long, sums array<decimal(38, 0)>"


@dataclass(frozen=True)
class WhiteningModel:
    """A model fitted on ``count`` vectors with per-dimension ``sums``. Columns of ``axes`` are unit eigenvectors."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return (self.variances / self.total_variance).tolist()

    def apply(self, vectors: pa.Array) -> pa.StructArray:
        centre, remainder = _integer_mean(self.sums, self.count)
        centred = _centre_vectors(
            vectors, centre, factor=len(centre) * (max_abs(remainder) + 1)
        )
        whitened = (centred.astype(float) - (remainder / self.count).astype(float)) @ (
            self.axes / np.sqrt(self.variances)
        )
        squared_norms = (centred**2).sum(axis=1).astype(object)
        dot_products = (centred @ remainder.astype(centred.dtype)).astype(object)
        deviations = (
            self.count**2 * squared_norms
            - 2 * self.count * dot_products
            + (remainder**2).sum()
        )
        return build_struct_array(
            whitened=as_list_array(whitened),
            deviation=null_above(deviations, 10**38 - 1, pa.decimal128(38)),
        )


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Materialize the distinct valid ``vector`` values, padded to equal length, so duplicates cannot bias a fit."""
    distinct_df = materialize(filter_valid_vectors(vectors).select("vector").distinct())
    min_length, max_length = distinct_df.selectExpr(
        "min(size(vector))", "max(size(vector))"
    ).first()
    if min_length == max_length:
        return distinct_df
    pad_expr = (
        f"concat(vector, array_repeat(0L, {max_length} - size(vector))) AS vector"
    )
    return materialize(distinct_df.selectExpr(pad_expr).distinct())


def fit_whitening(
    vectors: DataFrame, components: int | None = None, max_dimensions: int = 4096
) -> WhiteningModel:
    """Fit the top ``components`` principal components (default: all) on all valid rows of the integer column ``vector``.

    Vectors that are null or contain a null are skipped, short vectors are zero-padded, and duplicate rows are all
    counted. The input is scanned three times with no shuffle. The data collected to the driver is quadratic in the
    number of dimensions, which must not exceed ``max_dimensions``.

    Zero-variance directions cannot be scaled to unit variance and are dropped, so empty input or identical vectors yield
    no components. Components with equal variance get an arbitrary orthogonal basis, and each axis is signed so that its
    largest-magnitude entry is positive.
    """
    valid_df = filter_valid_vectors(vectors).select("vector")
    count, n_dims = valid_df.selectExpr(
        "count(*)", "zeroifnull(max(size(vector)))"
    ).first()
    if n_dims > max_dimensions:
        raise ValueError(
            f"the vectors have {n_dims} dimensions, and max_dimensions is {max_dimensions}"
        )

    def sum_columns(chunk: pa.RecordBatch) -> np.ndarray:
        values = as_matrix(chunk["vector"], n_dims)
        return values.sum(
            axis=0, dtype=choose_integer_dtype(len(values) * max_abs(values))
        )

    sums = aggregate_exact_sum(valid_df, sum_columns, (n_dims,), n_dims)
    covariance = polarised_covariance(valid_df, count, sums)
    variances, axes = _principal_components(covariance)
    return WhiteningModel(
        count,
        sums,
        axes[:, :components],
        variances[:components],
        float(np.trace(covariance)),
    )


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add or replace the ``whitened`` and ``deviation`` columns on the valid rows, without a shuffle.

    ``whitened`` is the centred vector's projection onto each component, in standard deviations. ``deviation`` is the
    squared distance from the mean multiplied by ``model.count`` squared: an integer, or null if it exceeds 38 digits.
    Duplicate rows are preserved. The result is empty if the input is empty or the model was fitted on no rows.
    """
    valid_df = filter_valid_vectors(vectors).where(F.lit(model.count > 0))
    return with_struct_fields(
        valid_df, map_vectors("vector", model.apply, WHITENED_TYPE, len(model.sums))
    )


def identity_error(vectors: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened vectors' empirical covariance and the identity.

    This measures rounding error on the training data and drift on new data. Returns 0 if there are no valid rows or no
    components. Each task emits one Gram matrix, so the query plan is the same for every model.
    """
    n_components = len(model.variances)
    if not n_components:
        return 0.0

    def compute_partition_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_components + 1, n_components + 1))
        for chunk in (
            chunk
            for batch in batches
            for chunk in iter_row_chunks(batch["vector"], len(model.sums))
        ):
            # Append a column of ones so the Gram matrix also holds the column sums and the row count.
            values = np.column_stack(
                (
                    as_matrix(model.apply(chunk).field("whitened"), n_components),
                    np.ones(len(chunk)),
                )
            )
            gram += values.T @ values
        yield pa.record_batch(
            {"cell": np.flatnonzero(gram), "product": gram[gram != 0]}
        )

    partial_sums = (
        filter_valid_vectors(vectors)
        .select("vector")
        .mapInArrow(compute_partition_gram, "cell long, product double")
    )
    cells, totals = (
        column.to_numpy()
        for column in partial_sums.groupBy("cell").sum("product").toArrow().columns
    )
    if not len(cells):
        return 0.0
    moments = np.bincount(cells, totals).reshape(n_components + 1, n_components + 1)
    moments /= moments[-1, -1]
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    return float(np.abs(covariance - np.eye(n_components)).max())


def save_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Write a model to a new Parquet table, so that future vectors can be projected onto the same axes.

    There is one row per component, numbered from 1. Row 0 holds the total variance, the vector count and the sums.
    """
    summary_row = (
        0,
        model.total_variance,
        None,
        model.count,
        list(map(Decimal, model.sums.tolist())),
    )
    components = enumerate(zip(model.variances.tolist(), model.axes.T.tolist()), 1)
    rows = [
        summary_row,
        *(
            (index, variance, axis, None, None)
            for index, (variance, axis) in components
        ),
    ]
    spark.createDataFrame(rows, MODEL_DDL).coalesce(1).write.parquet(path)


def load_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a model written by :func:`save_whitening`. The round trip is bit-exact."""
    summary_row, *components = (
        spark.read.schema(MODEL_DDL).parquet(path).orderBy("component").collect()
    )
    sums = np.array(list(map(int, summary_row.sums)), object)
    axes = (
        np.array([row.axis for row in components]).reshape(len(components), len(sums)).T
    )
    return WhiteningModel(
        summary_row.n,
        sums,
        axes.copy(),
        np.array([row.variance for row in components]),
        summary_row.variance,
    )


def polarised_covariance(
    vectors: DataFrame, count: int, sums: np.ndarray
) -> np.ndarray:
    """Compute the population covariance from the precomputed ``count`` and ``sums``. Each entry is correctly rounded."""
    n_dims, (centre, remainder) = len(sums), _integer_mean(sums, count)

    def compute_squared_pair_sums(chunk: pa.RecordBatch) -> np.ndarray:
        dimensions = np.ascontiguousarray(
            _centre_vectors(chunk["vector"], centre, factor=4 * len(chunk)).T
        )
        squares = np.zeros((n_dims, n_dims), dimensions.dtype)
        for dim in range(n_dims):
            pair_sums = dimensions[dim] + dimensions[dim:]
            squares[dim, dim:] = np.einsum("ij,ij->i", pair_sums, pair_sums)
        return squares

    upper = aggregate_exact_sum(
        vectors, compute_squared_pair_sums, (n_dims, n_dims), n_dims
    )
    # Variances are scaled by count squared. The second term corrects for centring on the floored mean.
    pair_variances = (
        count * (upper + np.triu(upper, 1).T) - (remainder[:, None] + remainder) ** 2
    )
    dim_variances = np.diag(pair_variances) // 4
    return (
        (pair_variances - dim_variances[:, None] - dim_variances) / (2 * count**2)
    ).astype(float)


def _integer_mean(sums: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the floored mean and the remainder of the division."""
    return sums // count, sums % count


def _centre_vectors(vectors: pa.Array, centre: np.ndarray, factor: int) -> np.ndarray:
    """Subtract ``centre`` from the vectors, in a dtype wide enough for ``factor`` times the square of any entry."""
    values = as_matrix(vectors, len(centre))
    dtype = choose_integer_dtype(max_abs(values) + max_abs(centre))
    centred = values.astype(dtype) - centre.astype(dtype)
    return centred.astype(
        choose_integer_dtype(factor * (max_abs(centred) + 1) ** 2), copy=False
    )


def _principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order, and their eigenvectors."""
    std_devs = np.sqrt(np.diag(covariance))
    # Sort by descending variance, which keeps small eigenvalues accurate when another dimension has outliers.
    varying_dims = np.argsort(-std_devs, kind="stable")[: np.count_nonzero(std_devs)]
    if not len(varying_dims):
        return np.zeros(0), np.zeros((len(std_devs), 0))
    submatrix = covariance[np.ix_(varying_dims, varying_dims)]
    eigenvalues, eigenvectors = np.linalg.eigh(submatrix)
    # The correlation matrix is scale-invariant, so its rank distinguishes small variances from rounding error.
    rank = np.linalg.matrix_rank(
        submatrix / np.outer(std_devs[varying_dims], std_devs[varying_dims]),
        hermitian=True,
    )
    rank = min(rank, np.count_nonzero(eigenvalues > 0))
    axes = np.zeros((len(std_devs), rank))
    axes[varying_dims] = eigenvectors[:, ::-1][:, :rank]
    return eigenvalues[::-1][:rank], axes * np.sign(
        axes[np.abs(axes).argmax(axis=0), np.arange(rank)]
    )
