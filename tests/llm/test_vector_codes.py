"""Tests comparing product quantisation with a brute-force k-means reference."""

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetledger.llm import jobs
from fleetledger.llm.laesa import PivotSearch, choose_pivots, pivot_distances
from fleetledger.llm.vector_codes import (
    compress_vectors,
    decode,
    encode,
    load_quantizer,
    save_quantizer,
)
from tests.llm.corpora import EMBEDDING_SCHEMA, create_vector_df
from tests.support import assert_same_rows, select_sorted, read_rows, rows_of


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return squared_distances.argmin(axis=1), squared_distances.min(axis=1)


def run_reference_k_means(
    points: np.ndarray, n_centroids: int, n_iterations: int
) -> tuple[np.ndarray, ...]:
    codebook = points[:n_centroids].copy()
    for _ in range(n_iterations):
        assignments = find_nearest_centroids(points, codebook)[0]
        for centroid_id in set(assignments.tolist()):
            codebook[centroid_id] = points[assignments == centroid_id].sum(
                axis=0
            ) // int((assignments == centroid_id).sum())
    return codebook, *find_nearest_centroids(points, codebook)


@pytest.mark.parametrize("n_pivots", [1, 16])
@pytest.mark.parametrize(
    ("width", "spread"),
    [(1, 300), (2, 4), (3, 40), (16, 600), (4, 2**19), (4, 2**27), (2, 2**63)],
)
def test_pivot_search_matches_brute_force(width, spread, n_pivots):
    points, centroids, pivot_sample = np.random.default_rng(width).integers(
        -spread, spread, (3, 200, width)
    )
    pivots = choose_pivots(pivot_sample, n_pivots)
    actual = PivotSearch(centroids, pivots).nearest(
        points, pivot_distances(points, pivots)
    )
    expected = find_nearest_centroids(points.astype(object), centroids.astype(object))
    assert [values.tolist() for values in actual] == [
        values.tolist() for values in expected
    ]


def test_pivot_search_prunes_most_centroids_on_clustered_data():
    rng = np.random.default_rng(0)
    points = rng.integers(-1000, 1000, (64, 16))[np.arange(2000) % 64] + rng.integers(
        -30, 30, (2000, 16)
    )
    pivots = choose_pivots(points[:256], 16)
    search = PivotSearch(points[:256], pivots)
    search.nearest(points, pivot_distances(points, pivots))
    assert search.evaluations < 0.1 * 2000 * 256


def test_principal_axis_pivots_prune_more_than_largest_norm_pivots():
    def count_evaluations(pivots: np.ndarray) -> int:
        search = PivotSearch(codebook, pivots)
        search.nearest(points, pivot_distances(points, pivots))
        return search.evaluations

    points = np.random.default_rng(0).normal(0, 128, (2000, 16)).astype(int)
    seeds = points[:256]
    codebook = run_reference_k_means(points, 256, 2)[0]
    largest_norm_pivots = seeds[np.argsort(-(seeds**2).sum(axis=1))[:16]]
    assert count_evaluations(choose_pivots(seeds, 16)) < 0.9 * count_evaluations(
        largest_norm_pivots
    )


def test_report_handles_duplicates_null_labels_and_non_finite_vectors(
    spark, sample, tmp_path
):
    sample_rows = sorted(read_rows(sample, "embeddings"), key=lambda row: row["vec_id"])
    valid_rows = [
        {**sample_rows[0], "vec_id": n, "label": None} for n in range(-20, 0)
    ] + sample_rows
    invalid_rows = [
        {"vec_id": -99, "embedding": vector}
        for vector in (None, [None] * 64, [math.nan] * 64, [-math.inf] * 64)
    ]
    pq.write_table(
        pa.Table.from_pylist((valid_rows + invalid_rows)[::-1], EMBEDDING_SCHEMA),
        tmp_path / "embeddings.parquet",
    )

    points = np.floor(1024 * np.array([row["embedding"] for row in valid_rows])).astype(
        int
    )
    codebooks, assignments, squared_errors = map(
        np.array,
        zip(
            *(
                run_reference_k_means(subvectors, 256, 4)
                for subvectors in np.hsplit(points, 4)
            )
        ),
    )
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    error_by_label = Counter()
    for row, code, error in zip(
        valid_rows, assignments.T.tolist(), squared_errors.sum(axis=0).tolist()
    ):
        row |= {"code": bytes(code).hex(), "error": error, "codebooks_sha256": digest}
        error_by_label[row["label"]] += error
    expected = [
        row | {"label_error": error_by_label[row["label"]]} for row in valid_rows
    ]
    report = rows_of(jobs.compress_embeddings(spark, str(tmp_path)))
    assert list(report[0]) == [
        "vec_id",
        "code",
        "error",
        "label_error",
        "codebooks_sha256",
    ]
    assert_same_rows(expected, report)


def test_encodes_and_decodes_edge_case_rows(spark):
    rows = [
        (None, [-7, 1, 1]),
        (2, [9, 9, 9]),
        (1, [4]),
        (1, [4]),
        (3, []),
        (6, [0, 0, 2**34]),
    ]
    rows += [(4, None), (5, [1, None])]
    vectors_df = create_vector_df(spark, rows).selectExpr(
        "*", "'x' AS Code", "'kept' AS to_pivots", "'kept' AS row"
    )
    encoded_df, quantizer = compress_vectors(vectors_df, parts=2, entries=3, rounds=2)
    points = np.array(
        [
            [4, 0, 0, 0],
            [4, 0, 0, 0],
            [9, 9, 9, 0],
            [0] * 4,
            [0, 0, 2**34, 0],
            [-7, 1, 1, 0],
        ],
        object,
    )
    codebooks, assignments, squared_errors = map(
        np.array,
        zip(
            *(
                run_reference_k_means(subvectors, 3, 2)
                for subvectors in np.hsplit(points, 2)
            )
        ),
    )
    assert quantizer.codebooks.tolist() == codebooks.tolist()
    expected = [
        {
            "vec_id": vec_id,
            "code": bytes(code),
            "error": error,
            "to_pivots": "kept",
            "row": "kept",
        }
        for vec_id, code, error in zip(
            (1, 1, 2, 3, 6, None), assignments.T.tolist(), squared_errors.sum(axis=0)
        )
    ]
    assert_same_rows(rows_of(encode(vectors_df, quantizer)), expected)
    decoded = rows_of(decode(encoded_df, quantizer))
    assert_same_rows(decoded, expected)
    assert all(
        row["vector"] == codebooks[[0, 1], list(row["code"])].ravel().tolist()
        for row in decoded
    )
    outlier_df = create_vector_df(spark, [(0, [2**40])])
    assert select_sorted(rows_of(encode(outlier_df, quantizer)), "error") == [(None,)]


def test_empty_input_returns_empty_report(spark, tmp_path):
    pq.write_table(EMBEDDING_SCHEMA.empty_table(), tmp_path / "embeddings.parquet")
    report_df = jobs.compress_embeddings(spark, str(tmp_path), rounds=1)
    assert report_df.isEmpty() and "label_error" in report_df.columns


@pytest.mark.parametrize(
    "points", [[[n, -n, 2**40] for n in range(5)], []], ids=["some", "none"]
)
def test_quantizer_save_load_round_trip(spark, tmp_path, points):
    vectors_df = create_vector_df(spark, enumerate(points))
    path = str(tmp_path / "quantizer")
    encoded_df, fitted = compress_vectors(
        vectors_df, parts=2, entries=3, rounds=1, pivots=2
    )
    save_quantizer(spark, fitted, path)
    loaded = load_quantizer(spark, path)
    assert np.array_equal(loaded.pivots, fitted.pivots) and np.array_equal(
        loaded.codebooks, fitted.codebooks
    )
    assert sorted(decode(encode(vectors_df, loaded), loaded).collect()) == sorted(
        decode(encoded_df, fitted).collect()
    )
