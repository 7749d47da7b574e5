"""Test top-k nearest-neighbour search against brute force."""

import random

import numpy as np
import pytest

from fleetledger.llm import jobs, nearest
from fleetledger.llm.kd_tree import INFINITE_DISTANCE, METRICS, KdTree, Neighbours
from fleetledger.llm.nearest import top_k_search
from fleetledger.llm.vectors import quantize
from tests.llm.corpora import create_vector_df
from tests.support import select_sorted, read_rows, rows_of

VECTOR_SCHEMA = "vec_id long, vector array<long>"
RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def make_unbounded_neighbours(count: int) -> Neighbours:
    return Neighbours(
        np.full(count, INFINITE_DISTANCE), np.full(count, INFINITE_DISTANCE)
    )


def distance(a, b, metric: str) -> int:
    pairs = [(int(x), int(y)) for x, y in zip(a, b)]
    return (
        sum((x - y) ** 2 for x, y in pairs)
        if metric == "euclidean"
        else -sum(x * y for x, y in pairs)
    )


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize(("width", "spread"), [(1, 2), (3, 3), (16, 50), (4, 2**29)])
def test_kd_tree_matches_brute_force(metric, width, spread):
    rng = np.random.default_rng(width)
    points = rng.integers(-spread, spread, (300, width))
    ids = rng.permutation(300)
    neighbours = KdTree(ids, points, metric, leaf_size=8).search(
        points[:25], 7, make_unbounded_neighbours(25), own_ids=ids[:25]
    )
    for i in range(25):
        candidates = [
            (distance(points[i], point, metric), vec_id)
            for point, vec_id in zip(points, ids)
            if vec_id != ids[i]
        ]
        assert list(zip(*neighbours.at(i))) == sorted(candidates)[:7]


@pytest.mark.parametrize("metric", METRICS)
def test_bounding_boxes_prune_search_and_cross_shard_bound_prunes_more(metric):
    points = np.random.default_rng(0).integers(-1000, 1000, (44_000, 3))
    queries = points[:50]
    other_shard_tree = KdTree(np.arange(4000, 44_000), points[4000:], metric, 16)
    unbounded_tree, bounded_tree = (
        KdTree(np.arange(4000), points[:4000], metric, 16) for _ in range(2)
    )
    unbounded_tree.search(queries, 5, make_unbounded_neighbours(50))
    bounded_tree.search(
        queries,
        5,
        other_shard_tree.search(queries, 5, make_unbounded_neighbours(50)).at(
            slice(None), -1
        ),
    )
    assert bounded_tree.points_scored < unbounded_tree.points_scored < 0.05 * 50 * 4000


def test_tie_breaking_avoids_full_scan_of_duplicate_vectors():
    tree = KdTree(np.arange(4096), np.ones((4096, 2), np.int64), "inner_product", 16)
    assert tree.search(
        np.ones((1, 2), np.int64), 3, make_unbounded_neighbours(1)
    ).ids.tolist() == [[0, 1, 2]]
    assert tree.points_scored <= 3 * 16


def brute_force_knn(
    rows: list[tuple], queries: list[tuple], k: int, metric: str = "inner_product"
) -> list[tuple]:
    sign = 1 if metric == "euclidean" else -1
    results = []
    for query_id, query in sorted(queries):
        top_k = sorted(
            (distance(query, vector, metric), n) for n, vector in rows if n != query_id
        )[:k]
        results += [
            (query_id, rank, vec_id, sign * dist)
            for rank, (dist, vec_id) in enumerate(top_k, 1)
        ]
    return results


def test_raises_overflow_only_for_returned_scores(spark):
    rows = [
        (0, [2**40, 1]),
        (1, [-(2**40), 3]),
        (2, [5, 2**61]),
        (3, [7, -2]),
        (4, [0, 1] + [9] * 500_000),
    ]
    vectors_df = create_vector_df(spark, rows)
    result_df = top_k_search(
        vectors_df, vectors_df.where("vec_id < 2"), 3, skip_own_id=True
    )
    assert select_sorted(rows_of(result_df), *RESULT_COLUMNS) == brute_force_knn(
        rows, rows[:2], 3
    )
    with pytest.raises(OverflowError):
        top_k_search(vectors_df, vectors_df.where("vec_id < 2"), 4, skip_own_id=True)


@pytest.mark.parametrize("metric", METRICS)
def test_search_prunes_shards_on_clustered_data(spark, monkeypatch, metric):
    def lookup_spy(probes_df, *args):
        captured_probes.append(probes_df)
        return original_lookup(probes_df, *args)

    original_lookup = nearest.lookup
    captured_probes = []
    rng = np.random.default_rng(0)
    monkeypatch.setattr(nearest, "lookup", lookup_spy)
    centroids = 2000 * (np.arange(800)[:, None] >> np.arange(3) & 1) - 1000
    rows = list(enumerate((centroids + rng.integers(-50, 50, (800, 3))).tolist()))
    result_df = top_k_search(
        create_vector_df(spark, rows),
        create_vector_df(spark, rows[:40]),
        5,
        metric,
        True,
        shard_rows=100,
    )
    assert select_sorted(rows_of(result_df), *RESULT_COLUMNS) == brute_force_knn(
        rows, rows[:40], 5, metric
    )
    assert 40 <= sum(df.count() for df in captured_probes) < 0.5 * 40 * 8


def test_report_matches_brute_force_on_sample_embeddings(spark, sample):
    embeddings = read_rows(sample, "embeddings")
    rows = [
        (row["vec_id"], np.floor(64 * np.array(row["embedding"]))) for row in embeddings
    ]
    expected = brute_force_knn(rows, [row for row in rows if row[0] % 20 == 0], 20)
    assert (
        select_sorted(rows_of(jobs.search_embeddings(spark, sample)), *RESULT_COLUMNS)
        == expected
    )


@pytest.mark.parametrize("metric", METRICS)
def test_search_is_exact_across_multiple_shards_and_blocks(spark, metric):
    rng = random.Random(0)
    rows = [
        (n, [1, 2, 2] if n % 3 == 0 else [rng.randint(-3, 3) for _ in range(3)])
        for n in range(400)
    ]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    queries_df = spark.createDataFrame(rows[::20], VECTOR_SCHEMA)
    result_df = top_k_search(
        vectors_df,
        queries_df,
        6,
        metric,
        skip_own_id=True,
        shard_rows=40,
        block_rows=8,
        leaf_size=4,
    )
    assert select_sorted(rows_of(result_df), *RESULT_COLUMNS) == brute_force_knn(
        rows, rows[::20], 6, metric
    )


def test_handles_edge_case_vectors(spark):
    rows = [
        (1, [2, 1]),
        (1, [2, 1]),
        (2, [3]),
        (3, []),
        (4, None),
        (5, [9, None]),
        (None, [9, 9]),
    ]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA).selectExpr(
        "*", "'x' AS shard", "'x' AS rank", "'x' AS query_id"
    )
    actual = rows_of(
        top_k_search(vectors_df, vectors_df.where("vec_id <> 3"), 20, skip_own_id=True)
    )
    assert select_sorted(actual, *RESULT_COLUMNS) == [
        (1, 1, 2, 6),
        (1, 2, 3, 0),
        (2, 1, 1, 6),
        (2, 2, 1, 6),
        (2, 3, 3, 0),
    ]
    assert top_k_search(vectors_df.limit(0), vectors_df, 3).isEmpty()
    assert top_k_search(vectors_df, vectors_df.limit(0), 3).isEmpty()


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    embeddings = [
        [0.99, -0.001],
        [1.0, None],
        [float("nan")],
        [float("-inf")],
        None,
        [],
    ]
    vectors_df = spark.createDataFrame(
        [(vector,) for vector in embeddings], "embedding array<float>"
    )
    assert [
        row[0] for row in vectors_df.select(quantize("embedding", 64)).collect()
    ] == [
        [63, -1],
        None,
        None,
        None,
        None,
        [],
    ]
