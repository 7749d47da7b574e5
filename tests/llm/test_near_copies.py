"""Test near-duplicate detection against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pytest

from fleetledger.llm import chosen_path
from fleetledger.llm.chosen_path import Forest
from fleetledger.llm.jobs import find_near_copies as find_in_folder
from fleetledger.llm.near_copies import drop_near_duplicates, find_near_copies
from fleetledger.llm.shingles import (
    SIGNATURE_TOKENS,
    JaccardSimilarity,
    count_signature_matches,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    create_corpus,
    make_doc,
    words,
)
from tests.support import (
    assert_same_rows,
    select_sorted,
    read_rows,
    rows_of,
    drop_columns,
)

STRICT_SIMILARITY = JaccardSimilarity(3, 0.85)


def get_shingles(text: str | None, size: int) -> set[tuple]:
    tokens = re.findall(b"[^ \t-\r]+", (text or "").encode().lower())
    return set(zip(*(tokens[offset:] for offset in range(min(size, len(tokens))))))


def compute_expected_duplicates(
    rows: list[dict], similarity: JaccardSimilarity
) -> list[dict]:
    rows = sorted(rows, key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0))
    shingle_sets = [get_shingles(row["text"], similarity.words) for row in rows]
    components = np.arange(len(rows))
    numerator, denominator = Fraction(str(similarity.threshold)).as_integer_ratio()
    for a, b in combinations(range(len(rows)), 2):
        if components[a] != components[b] and (
            overlap := len(shingle_sets[a] & shingle_sets[b])
        ):
            if denominator * overlap >= numerator * (
                len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
            ):
                components[components == max(components[a], components[b])] = min(
                    components[a], components[b]
                )
    return [
        {
            "doc_id": row["doc_id"],
            "text": row["text"],
            "n_shingles": len(shingle_sets[i]),
            "component_id": rows[root]["doc_id"],
            "kept": i == root,
        }
        for i, (row, root) in enumerate(zip(rows, components.tolist()))
    ]


def apply_random_edits(
    original: list[str], n_edits: int, rng: random.Random
) -> list[str]:
    edited = list(original)
    for i in rng.sample(range(len(edited)), n_edits):
        edited[i] = f"edit{rng.getrandbits(40)}"
    return edited


def make_shuffled_docs(texts: list[list[str]]) -> list[dict]:
    return [
        make_doc(doc_id, " ".join(text))
        for doc_id, text in enumerate(random.Random(0).sample(texts, len(texts)))
    ]


def test_shingle_sets_match_reference_word_shingles():
    texts = [
        "",
        " ",
        "a",
        "A\tb",
        "a b",
        "b a",
        "a b c",
        "a b c a b c a",
        "É é",
        "é é",
        "ab c d",
        "a bc d",
    ]
    actual = list(STRICT_SIMILARITY.sets(pa.array(texts)))
    expected = [get_shingles(text, 3) for text in texts]
    assert [len(np.intersect1d(a, b)) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_similarity_threshold_is_inclusive():
    tokens = words(22, 0)
    texts = [" ".join(tokens[:count]) for count in (22, 19, 18)]
    assert STRICT_SIMILARITY.among(texts)[0, 1:].tolist() == [True, False]
    assert STRICT_SIMILARITY.holds(
        pa.array(texts[:1] * 2), pa.array(texts[1:])
    ).to_pylist() == [True, False]


def test_signature_matches_have_binomial_mean_and_variance():
    pairs = (
        [" ".join(text), " ".join(text[:172])]
        for text in (words(202, seed) for seed in range(600))
    )
    match_counts = [
        int(
            count_signature_matches(
                STRICT_SIMILARITY.sketch(pa.array(pair)).field("signature").to_pylist()
            )[0, 1]
        )
        for pair in pairs
    ]
    assert np.mean(match_counts) == pytest.approx(SIGNATURE_TOKENS * 0.85, abs=0.6)
    assert np.var(match_counts) == pytest.approx(
        SIGNATURE_TOKENS * 0.85 * 0.15, rel=0.2
    )


def test_higher_recall_and_lower_thresholds_require_more_trees():
    tree_counts = [
        Forest.for_recall(*params, leaf_size=8).trees
        for params in ((1, 0.9), (0.85, 0.9), (0.85, 0.999), (0.8, 0.999))
    ]
    assert tree_counts == sorted(set(tree_counts))


def test_finds_all_pairs_at_threshold_and_none_just_below(spark):
    texts = [
        words(102, seed)[:count]
        for seed in range(1000)
        for count in (102, 87 - seed % 2)
    ]
    actual = rows_of(
        find_near_copies(
            create_corpus(
                spark, (make_doc(n, " ".join(text)) for n, text in enumerate(texts))
            ),
            STRICT_SIMILARITY,
        )
    )
    assert select_sorted(
        [row for row in actual if not row["kept"]], "doc_id", "component_id"
    ) == [(n + 1, n) for n in range(0, 2000, 4)]


def test_handles_large_clusters_transitive_chains_and_shared_passages(
    either_spark, monkeypatch
):
    monkeypatch.setattr(chosen_path, "TILE_TEXTS", 20)
    rng = random.Random(0)
    original = words(100, 1)
    missing_original = words(100, 2)
    passage = words(70, 3)
    chain = [words(100, 4)]
    for _ in range(30):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    rows = make_shuffled_docs(
        [
            *[original] * 30,
            *(apply_random_edits(original, rng.randint(1, 4), rng) for _ in range(120)),
            *(
                apply_random_edits(missing_original, rng.randint(1, 2), rng)
                for _ in range(80)
            ),
            *(passage + words(rng.randint(3, 60), seed) for seed in range(100, 200)),
            *chain,
        ]
    )
    expected = compute_expected_duplicates(rows, STRICT_SIMILARITY)
    assert Counter(row["component_id"] for row in expected).most_common(1)[0][1] > 80
    result_df = find_near_copies(
        create_corpus(either_spark, rows), STRICT_SIMILARITY, leaf_size=8
    )
    assert_same_rows(rows_of(result_df), drop_columns(expected, "text"))


def make_templated_texts(count: int, suffix_lengths: range) -> list[list[str]]:
    template = words(100, 0)
    rng = random.Random(count)
    return [
        template + words(rng.choice(suffix_lengths), seed)
        for seed in range(1, count + 1)
    ]


@pytest.mark.parametrize(
    "own_words", [range(20, 21), range(2, 30)], ids=["none alike", "the shortest alike"]
)
def test_avoids_all_pairs_comparison_of_templated_pages(spark, monkeypatch, own_words):
    def cluster_spy(tiles, compare_col, match_fn):
        captured_tiles[compare_col] = tiles
        return original_cluster(tiles, compare_col, match_fn)

    original_cluster = chosen_path._cluster
    captured_tiles = {}
    monkeypatch.setattr(chosen_path, "_cluster", cluster_spy)
    monkeypatch.setattr(chosen_path, "TILE_TEXTS", 20)
    pages = make_templated_texts(600, own_words)
    rows = make_shuffled_docs(pages + [[*page, "again"] for page in pages[:50]])
    result_df = find_near_copies(
        create_corpus(spark, rows), STRICT_SIMILARITY, leaf_size=32
    )
    assert_same_rows(
        rows_of(result_df),
        drop_columns(compute_expected_duplicates(rows, STRICT_SIMILARITY), "text"),
    )
    # An all-pairs comparison would shuffle more than 30 copies of each text.
    assert captured_tiles["text"].count() < 3 * len(rows)


def test_candidates_colliding_in_multiple_trees_are_compared_once(spark, monkeypatch):
    def cluster_spy(tiles, compare_col, match_fn):
        captured_tiles[compare_col] = tiles
        return original_cluster(tiles, compare_col, match_fn)

    original_cluster = chosen_path._cluster
    captured_tiles = {}
    monkeypatch.setattr(chosen_path, "_cluster", cluster_spy)
    pairs = [
        make_doc([None, 1, n][n % 3], " ".join([*words(100, n), suffix]))
        for n in range(30)
        for suffix in "ab"
    ]
    rows = [*pairs, *pairs[:10], make_doc(None, None), make_doc(1, "")]
    result_df = find_near_copies(create_corpus(spark, rows), STRICT_SIMILARITY)
    assert_same_rows(
        rows_of(result_df),
        drop_columns(compute_expected_duplicates(rows, STRICT_SIMILARITY), "text"),
    )
    assert captured_tiles["signature"].count() == len(pairs)


def test_tile_deduplication_keeps_partially_overlapping_tiles(spark):
    tiles = {1: [7, 8], 2: [8, 7], 3: [7, 8, 9], 4: [7, 9]}
    rows = [
        (tile, member, -member) for tile, members in tiles.items() for member in members
    ]
    deduped_df = chosen_path._deduplicate_tiles(
        spark.createDataFrame(rows, "tile long, id long, label long")
    )
    assert sorted(map(tuple, deduped_df.collect())) == [
        row for row in rows if row[0] != 2
    ]


def test_tree_descent_receives_only_large_cluster_signatures(spark, monkeypatch):
    def descend_spy(entries, signatures, forest):
        signature_counts.append(signatures.count())
        return original_descend(entries, signatures, forest)

    original_descend = chosen_path._descend
    signature_counts = []
    monkeypatch.setattr(chosen_path, "_descend", descend_spy)
    large_cluster = make_templated_texts(60, range(5, 15))
    pairs = [[*words(100, seed), suffix] for seed in range(100, 130) for suffix in "ab"]
    rows = [
        make_doc([None, 1, n][n % 3], " ".join(text))
        for n, text in enumerate(large_cluster + pairs)
    ]
    rows += [*rows[::7], make_doc(None, None), make_doc(1, "")]
    result_df = find_near_copies(
        create_corpus(spark, rows), STRICT_SIMILARITY, leaf_size=8
    )
    assert_same_rows(
        rows_of(result_df),
        drop_columns(compute_expected_duplicates(rows, STRICT_SIMILARITY), "text"),
    )
    assert signature_counts == [len(large_cluster)]


def test_unskewed_node_sizes_are_computed_in_one_shuffle(spark):
    node_sizes_df = chosen_path._with_node_sizes(
        spark.range(100).selectExpr("id % 70 AS node", "id")
    )
    assert (
        node_sizes_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )


def test_skewed_node_size_is_correct_when_split_across_partitions(slicing_spark):
    nodes = [0 if n % 2 else n // 3 for n in range(200)]
    paths_df = slicing_spark.createDataFrame(
        list(zip(nodes, range(200))), "node long, id long"
    ).repartition(4)
    actual = rows_of(
        chosen_path._with_node_sizes(paths_df).selectExpr(
            "*", "spark_partition_id() AS task"
        )
    )
    assert select_sorted(actual, "id", "crowd") == [
        (n, nodes.count(node)) for n, node in enumerate(nodes)
    ]
    assert len({row["task"] for row in actual if row["node"] == 0}) > 1


def measure_shuffle_write_bytes(spark, action) -> int:
    """Run ``action`` and return the total shuffle bytes written by the Spark jobs it triggers."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Long-running sessions evict skipped stages first. Those wrote no shuffle data, so they can be ignored.
    return sum(
        store.lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def test_only_candidate_texts_are_shuffled_and_only_twice(spark):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Long random words make the texts dominate the shuffle size and keep compression from shrinking them.
    long_texts = [[rng.randbytes(500).hex() for _ in range(50)] for _ in range(40)]
    large_cluster = [[*words(100, 0), f"own{n}"] for n in range(30)]
    rows = make_shuffled_docs(
        [*long_texts, *([*text, "again"] for text in long_texts), *large_cluster]
    )
    docs, actual = create_corpus(session, rows), []
    shuffle_bytes = measure_shuffle_write_bytes(
        session,
        lambda: actual.extend(
            rows_of(find_near_copies(docs, STRICT_SIMILARITY, leaf_size=8))
        ),
    )
    assert_same_rows(
        actual,
        drop_columns(compute_expected_duplicates(rows, STRICT_SIMILARITY), "text"),
    )
    assert 1.5 < shuffle_bytes / sum(len(row["text"]) for row in rows) < 2.5


def test_report_matches_brute_force_on_sample_corpus(spark, sample):
    assert_same_rows(
        rows_of(find_in_folder(spark, sample)),
        drop_columns(
            compute_expected_duplicates(
                read_rows(sample, "documents"), STRICT_SIMILARITY
            ),
            "text",
        ),
    )


def test_handles_edge_case_rows(odd_docs):
    expected = compute_expected_duplicates(EDGE_CASE_ROWS, JaccardSimilarity())
    assert_same_rows(
        rows_of(find_near_copies(odd_docs)), drop_columns(expected, "text")
    )
    deduped_df = drop_near_duplicates(odd_docs)
    actual = rows_of(deduped_df)
    assert select_sorted(actual, "doc_id", "text") == select_sorted(
        [row for row in expected if row["kept"]], "doc_id", "text"
    )
    assert_columns_pass_through(deduped_df, actual)


def test_handles_large_cluster_and_pairs_with_null_and_duplicate_ids(spark):
    large_cluster = [
        make_doc([None, 1, 2, n][n % 4], " ".join([*words(100, 0), f"own{n}"]))
        for n in range(40)
    ]
    pairs = [
        make_doc([None, 1, n][n % 3], " ".join([*words(60, n), suffix]))
        for n in range(50, 56)
        for suffix in "ab"
    ]
    rows = [
        *large_cluster,
        *pairs,
        make_doc(None, None),
        make_doc(1, None),
        make_doc(2, ""),
    ] * 2
    result_df = find_near_copies(
        create_corpus(spark, rows), STRICT_SIMILARITY, leaf_size=8
    )
    assert_same_rows(
        rows_of(result_df),
        drop_columns(compute_expected_duplicates(rows, STRICT_SIMILARITY), "text"),
    )


def test_handles_empty_corpus(no_docs):
    assert find_near_copies(no_docs).isEmpty()
