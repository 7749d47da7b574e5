"""Tests comparing whitening with exact rational arithmetic and a reference singular value decomposition."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetledger.llm import jobs, whitening
from fleetledger.llm.vectors import choose_integer_dtype, sum_exactly
from fleetledger.llm.whitening import (
    deduplicate_vectors,
    fit_whitening,
    identity_error,
    polarised_covariance,
    whiten,
)
from tests.llm.corpora import EMBEDDING_SCHEMA, create_vector_df
from tests.support import select_sorted, read_rows, rows_of


def generate_correlated_vectors(n_vectors: int, n_dims: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.integers(-9, 10, (n_vectors, n_dims)) @ rng.integers(
        -9, 10, (n_dims, n_dims)
    )


@pytest.mark.parametrize(
    ("offset", "stretch"), [(0, 1), (2**62, 1), (-5, 2**20), (7, 2**54)]
)
def test_covariance_is_exact_for_large_offsets_and_scales(spark, offset, stretch):
    points = generate_correlated_vectors(41, 3).astype(object) * stretch + offset
    centred = points - points.sum(axis=0) * Fraction(1, 41)
    actual = polarised_covariance(
        create_vector_df(spark, enumerate(points.tolist())), 41, points.sum(axis=0)
    )
    assert actual.tolist() == (centred.T @ centred / 41).astype(float).tolist()


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [0, 1, -1, 2**31 - 1, 2**62, -(2**62), 2**63 - 1, -(2**63), 2**63, 2**99]
        )
    )
)
def test_sums_are_exact_within_and_beyond_int64_range(terms):
    arrays = (
        np.array([term, -term, 1], choose_integer_dtype(abs(term))) for term in terms
    )
    assert sum_exactly(arrays, 3).tolist() == [sum(terms), -sum(terms), len(terms)]


def test_identity_error_on_high_dimensional_training_and_drifted_data(spark):
    points = np.random.default_rng(0).integers(-99, 100, (900, 384))
    drifted_points = 2 * points[:500] + 7
    train_df, drifted_df = (
        create_vector_df(spark, enumerate(rows.tolist()))
        for rows in (points, drifted_points)
    )
    model = fit_whitening(train_df)
    covariance = np.cov(
        (drifted_points @ model.axes / np.sqrt(model.variances)).T, bias=True
    )
    assert len(model.variances) == 384 and identity_error(train_df, model) < 1e-10
    assert identity_error(drifted_df, model) == pytest.approx(
        np.abs(covariance - np.eye(384)).max()
    )
    assert identity_error(drifted_df.limit(0), model) == 0


def test_report_fits_on_deduplicated_vectors_and_excludes_non_finite_vectors(
    spark, sample, tmp_path
):
    valid_rows = read_rows(sample, "embeddings")
    valid_rows += [{**valid_rows[0], "vec_id": -n} for n in range(1, 250)]
    invalid_rows = [
        {"vec_id": 10**6, "embedding": vector}
        for vector in (None, [None] * 64, [math.nan] * 64, [math.inf] * 64)
    ]
    pq.write_table(
        pa.Table.from_pylist(valid_rows + invalid_rows, EMBEDDING_SCHEMA),
        tmp_path / "embeddings.parquet",
    )
    report_df = jobs.whiten_embeddings(spark, str(tmp_path))
    actual = {(row["vec_id"], row["component"]): row for row in rows_of(report_df)}

    points = np.floor(256 * np.array([row["embedding"] for row in valid_rows])).astype(
        int
    )
    unique_points = np.unique(points, axis=0)
    _, singular_values, axes = np.linalg.svd(
        unique_points - unique_points.mean(axis=0), full_matrices=False
    )
    whitened = (
        (points - unique_points.mean(axis=0))
        @ axes.T
        / singular_values
        * len(unique_points) ** 0.5
    )
    assert [dtype for _, dtype in report_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    assert len(actual) == 4 * len(valid_rows)
    for component in range(4):
        rows = [actual[row["vec_id"], component + 1] for row in valid_rows]
        sign = np.sign(rows[0]["whitened"] * whitened[0, component])
        assert [row["whitened"] for row in rows] == pytest.approx(
            sign * whitened[:, component], abs=1e-9
        )
        assert [row["deviation"] for row in rows] == (
            (len(unique_points) * points - unique_points.sum(axis=0)) ** 2
        ).sum(axis=1).tolist()
        ((count, explained, error),) = set(
            select_sorted(rows, "n", "explained", "identity_error")
        )
        assert (count, explained) == (
            len(unique_points),
            pytest.approx(singular_values[component] ** 2 / (singular_values**2).sum()),
        )
        assert 0 <= error < 1e-12


def test_whitening_is_numerically_stable_with_extreme_outlier(spark):
    points = generate_correlated_vectors(30, 6)
    points[17, 3] = 256 * 10**7
    vectors_df = create_vector_df(spark, enumerate(points.tolist()))
    model = fit_whitening(vectors_df, 4)
    assert len(model.variances) == 4 and identity_error(vectors_df, model) < 1e-6
    deviations = ((30 * points.astype(object) - points.sum(axis=0)) ** 2).sum(axis=1)
    assert select_sorted(
        rows_of(whiten(vectors_df, model)), "vec_id", "deviation"
    ) == list(enumerate(deviations))


def test_handles_edge_case_rows_with_equal_and_zero_variances(spark):
    rows = [
        (1, [2]),
        (1, [2]),
        (2, [2, 0, 0]),
        (3, [0, 2]),
        (None, [2, 2]),
        (4, []),
        (5, None),
        (6, [1, None]),
    ]
    vectors_df = create_vector_df(spark, rows).selectExpr(
        "*", "'x' AS Whitened", "'x' AS deviation", "'kept' AS cell"
    )
    model = fit_whitening(distinct_df := deduplicate_vectors(vectors_df))
    assert (model.count, model.explained) == (4, [0.5, 0.5])
    assert (
        identity_error(distinct_df, model) < 1e-12 < identity_error(vectors_df, model)
    )
    result_df = whiten(vectors_df, model)
    actual = rows_of(result_df)
    assert result_df.columns == ["vec_id", "vector", "cell", "whitened", "deviation"]
    assert select_sorted(actual, "vec_id", "cell", "deviation") == [
        (n, "kept", 32) for n in (None, 1, 1, 2, 3, 4)
    ]
    assert actual[0]["whitened"] == actual[1]["whitened"] == actual[2]["whitened"]
    with pytest.raises(ValueError, match="max_dimensions"):
        fit_whitening(vectors_df, max_dimensions=2)


@pytest.mark.parametrize(
    ("embeddings", "n_rows"),
    [([], 0), ([[0.5, 0.25]] * 3, 0), ([[0.0, 0.0], [0.5, 0.25]], 2)],
)
def test_component_count_is_limited_by_rank(spark, tmp_path, embeddings, n_rows):
    rows = [{"vec_id": n, "embedding": vector} for n, vector in enumerate(embeddings)]
    pq.write_table(
        pa.Table.from_pylist(rows, EMBEDDING_SCHEMA), tmp_path / "embeddings.parquet"
    )
    actual = rows_of(jobs.whiten_embeddings(spark, str(tmp_path)))
    assert [abs(row["whitened"]) for row in actual] == pytest.approx([1.0] * n_rows)


@pytest.mark.parametrize(
    "points",
    [(generate_correlated_vectors(9, 3) + 2**62).tolist(), [[1, 2]] * 2, []],
    ids=["far", "flat", "none"],
)
def test_model_save_load_round_trip(spark, tmp_path, points):
    vectors_df = create_vector_df(spark, enumerate(points))
    path = str(tmp_path / "model")
    whitening.save_whitening(spark, fitted := fit_whitening(vectors_df, 2), path)
    loaded = whitening.load_whitening(spark, path)
    assert all(
        np.array_equal(value, getattr(loaded, name))
        for name, value in vars(fitted).items()
    )
    assert sorted(whiten(vectors_df, loaded).collect()) == sorted(
        whiten(vectors_df, fitted).collect()
    )
