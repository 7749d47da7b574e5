"""Test source mixing against hand-computed targets and the guarantees of systematic sampling."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetledger.llm import jobs
from fleetledger.llm.frames import deterministic_uniform
from fleetledger.llm.mixing import (
    NUM_BUCKETS,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    create_corpus,
    make_doc,
)
from tests.support import assert_same_rows, select_sorted, rows_of

WEIGHT_SCHEMA = "source string, weight double"


def assert_sampled_systematically(plan_rows: list[dict]) -> None:
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row["source"]].append(row)
    for rows in rows_by_source.values():
        target = rows[0]["target"]
        size = sum(row["size"] for row in rows)
        rate = target / size if size else 0
        assert {(row["target"], row["source_size"]) for row in rows} == {(target, size)}
        assert {row["copies"] for row in rows} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row["copies"] for row in rows) - rate * len(rows)) < 1
        assert abs(sum(row["copies"] * row["size"] for row in rows) - target) <= max(
            row["size"] for row in rows
        )


def test_weights_cycle_in_code_point_order_with_nulls_last(odd_docs):
    weights = {
        row.source: row.weight
        for row in assign_cyclic_weights(odd_docs, (5, 2, 1)).collect()
    }
    assert weights == {"Web": 5, "books": 2, "web": 1, "é": 5, None: 2}


@pytest.mark.parametrize(
    ("volume", "expected"),
    [
        (0.1, [20, 8, 4, 4, 0]),
        (1.5, [20, 220, 150, 150, 0]),
        (9, [20, 220, 200, 200, 0]),
    ],
    ids=["none full", "full in turn", "all full"],
)
def test_redistributes_excess_budget_from_capped_sources(spark, volume, expected):
    sizes = {"a": 10, "b": 110, "c": 100, None: 100, "unweighted": 40}
    docs = create_corpus(
        spark,
        (
            make_doc(n, "w " * size, source=source)
            for n, (source, size) in enumerate(sizes.items())
        ),
    )
    weights_df = spark.createDataFrame(
        [("a", 5.0), ("b", 1.0), ("b", 1.0), ("c", 1.0), (None, 1.0), ("absent", 9.0)],
        WEIGHT_SCHEMA,
    )
    plan_rows = rows_of(plan_mix(docs, weights_df, volume, max_repeats=2))
    assert [
        target for _, target in select_sorted(plan_rows, "doc_id", "target")
    ] == pytest.approx(expected)


def test_sample_is_close_to_targets_and_deterministic_per_seed(spark):
    rng = random.Random(0)
    rows = [
        make_doc(
            n,
            "w " * (9 if n % 3 else int(rng.lognormvariate(3, 1))),
            source=rng.choice("aaaabcd"),
        )
        for n in range(3000)
    ]
    docs = create_corpus(spark, rows)
    weights_df = assign_cyclic_weights(docs, (5, 2, 1))
    baseline, repartitioned, reseeded = (
        rows_of(plan_mix(df, weights_df, 1.2, 2, seed))
        for df, seed in (
            (docs, 0),
            (docs.repartition(7), 0),
            (docs, 1),
        )
    )
    assert_sampled_systematically(baseline)
    assert_sampled_systematically(reseeded)
    assert (
        select_sorted(baseline, "doc_id", "copies")
        == select_sorted(repartitioned, "doc_id", "copies")
        != select_sorted(reseeded, "doc_id", "copies")
    )


def test_report_matches_sequential_prefix_sum_per_source(spark, sample):
    # The reference uses Spark only for random values: the tie-breaker for equal sizes and each source's offset.
    random_cols = {
        "tag": F.xxhash64("doc_id", "text", F.lit(0)),
        "offset": deterministic_uniform(F.struct("source"), F.lit(0)),
    }
    rows_by_source, expected = defaultdict(list), []
    for row in rows_of(
        spark.read.parquet(f"{sample}/documents.parquet").withColumns(random_cols)
    ):
        rows_by_source[row["source"]].append(
            row | {"size": len(row["text"].encode().split())}
        )
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in sorted(rows_by_source.items())
    }
    weights, targets = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sizes)}, {}
    while weights:
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_targets = {
            source: 2.0 * sizes[source]
            for source in weights
            if weights[source] * budget_per_weight > 2 * sizes[source]
        }
        targets |= capped_targets or {
            source: weight * budget_per_weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    for source, rows in rows_by_source.items():
        prefix_sum = rows[0]["offset"]
        totals = {"source_size": sizes[source], "target": targets[source]}
        for row in sorted(
            rows, key=lambda row: (row["size"], row["tag"] % NUM_BUCKETS, row["tag"])
        ):
            copies = -math.floor(prefix_sum) + math.floor(
                prefix_sum := prefix_sum + targets[source] / sizes[source]
            )
            expected.append(
                {
                    "doc_id": row["doc_id"],
                    "size": row["size"],
                    "taken": copies * row["size"],
                    **totals,
                }
            )
    assert_same_rows(rows_of(jobs.mix_sources(spark, sample)), expected)


def test_handles_edge_case_rows(odd_docs):
    weights_df = assign_cyclic_weights(odd_docs, (5, 2, 1))
    plan_df = plan_mix(odd_docs, weights_df, 1.5, 2)
    mixed_df = mix_sources(odd_docs, weights_df, 1.5, 2)
    plan_rows = rows_of(plan_df)
    mixed_rows = rows_of(mixed_df)
    expected_sizes = [
        {**row, "size": len(re.findall("[^ \t-\r]+", row["text"] or ""))}
        for row in EDGE_CASE_ROWS
    ]
    assert select_sorted(plan_rows, "doc_id", "size") == select_sorted(
        expected_sizes, "doc_id", "size"
    )
    assert_sampled_systematically(plan_rows)
    expected_rows = [row for row in plan_rows for _ in range(row["copies"])]
    assert Counter(select_sorted(mixed_rows, "doc_id", "text")) == Counter(
        select_sorted(expected_rows, "doc_id", "text")
    )
    assert_columns_pass_through(
        plan_df, plan_rows, "size", "source_size", "target", "copies"
    )
    assert_columns_pass_through(mixed_df, mixed_rows)


def test_handles_empty_corpus_and_blank_texts(spark, no_docs):
    assert plan_mix(no_docs, assign_cyclic_weights(no_docs, [1])).isEmpty()
    blank_docs = create_corpus(spark, [make_doc(1, None), make_doc(2, " ")])
    assert select_sorted(
        rows_of(plan_mix(blank_docs, assign_cyclic_weights(blank_docs, [1]))),
        "target",
        "copies",
    ) == [(0, 0), (0, 0)]
