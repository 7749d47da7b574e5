"""Test exact deduplication and its underlying Bloom filters."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetledger.llm import bloom
from fleetledger.llm.exact_copies import drop_exact_duplicates, find_exact_duplicates
from fleetledger.llm.frames import row_key
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    create_corpus,
    make_doc,
    create_corpus_from_texts,
)
from tests.support import assert_same_rows, select_sorted, rows_of, drop_columns


def compute_expected_duplicates(rows: list[dict]) -> list[dict]:
    groups = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (
            -len(row["text"] or ""),
            row["doc_id"] is None,
            row["doc_id"] or 0,
        ),
    ):
        groups[
            hashlib.sha256(
                re.sub("[ \t-\r]", "", row["text"] or "").encode()
            ).hexdigest()
        ].append(row)
    return [
        {
            **row,
            "keep_id": group[0]["doc_id"],
            "group_size": len(group),
            "kept": rank == 0,
            "text_sha256": digest,
        }
        for digest, group in groups.items()
        for rank, row in enumerate(group)
    ]


def test_duplicate_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id >= 29700 THEN id - 29700 ELSE id END"
    )
    keys_df = session.range(30_000, numPartitions=5).selectExpr(f"{key_expr} AS key")
    is_candidate = (
        bloom.build_duplicate_key_filter(keys_df, "key")
        .might_hold("key")
        .alias("suspected")
    )
    confusion_matrix = {
        row[:2]: row[2]
        for row in keys_df.groupBy("key")
        .count()
        .groupBy(F.expr("count > 1"), is_candidate)
        .count()
        .collect()
    }
    assert (confusion_matrix[True, True], confusion_matrix.get((True, False))) == (
        201,
        None,
    )
    assert (
        confusion_matrix.get((False, True), 0) < 0.01 * confusion_matrix[False, False]
    )


@pytest.mark.parametrize("max_filter_bytes", [8, bloom.MAX_FILTER_BYTES])
def test_result_is_independent_of_bloom_filter_size(spark, max_filter_bytes):
    rows = [
        make_doc(n, "flood" + " " * (n % 7) if n % 3 == 0 else f"text {n % 800}")
        for n in range(900)
    ]
    result_df = find_exact_duplicates(
        create_corpus(spark, rows), max_filter_bytes=max_filter_bytes
    )
    assert_same_rows(
        rows_of(result_df),
        drop_columns(compute_expected_duplicates(rows), "text", "lang", "source"),
    )


def test_keeps_false_positives_from_saturated_bloom_filter(spark):
    docs = create_corpus(
        spark,
        [*(make_doc(n, "copy") for n in (0, *range(300))), *[make_doc(500, None)] * 3],
    )
    duplicates_df = docs.where("text = 'copy'").select(
        row_key(), F.expr("doc_id = 0 AS kept")
    )
    deduped_df = bloom.filter_kept_docs(docs, duplicates_df, max_bytes=8)
    assert select_sorted(rows_of(deduped_df), "doc_id") == [
        (0,),
        (500,),
        (500,),
        (500,),
    ]


def test_supports_custom_normalization(spark):
    deduped_df = drop_exact_duplicates(
        create_corpus_from_texts(spark, ["Same", "sAME", "sa me"]), F.lower("text")
    )
    assert select_sorted(rows_of(deduped_df), "doc_id") == [(0,), (2,)]


def test_handles_edge_case_rows(odd_docs):
    expected = compute_expected_duplicates(EDGE_CASE_ROWS)
    assert_same_rows(
        rows_of(find_exact_duplicates(odd_docs)),
        drop_columns(expected, "text", "lang", "source"),
    )
    deduped_df = drop_exact_duplicates(odd_docs)
    actual = rows_of(deduped_df)
    assert select_sorted(actual, "doc_id", "text") == select_sorted(
        [row for row in expected if row["kept"]], "doc_id", "text"
    )
    assert_columns_pass_through(deduped_df, actual)


def test_handles_empty_corpus(no_docs):
    assert find_exact_duplicates(no_docs).isEmpty()
