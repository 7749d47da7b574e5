"""Test benchmark decontamination against a brute-force sliding-window match. All benchmark items are synthetic."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetledger.llm import contamination, wu_manber
from fleetledger.llm.contamination import (
    BenchmarkIndex,
    mask_contamination,
    drop_contaminated,
    find_contamination,
)
from fleetledger.llm.wu_manber import PatternIndex
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    create_corpus_from_texts,
    generate_text,
)
from tests.support import get_physical_plan, select_sorted, rows_of

ITEM_SCHEMA = "item_id long, text string"
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FRAGMENTS = ["a ", "A,", "b_", "é ", "É ", "1", "\0", "😀", "\xa0", "\n"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)


def compute_expected_contamination(
    text: str | None, items: list[tuple], window_size: int
) -> dict:
    def tokenize(text: str | None) -> list[re.Match]:
        return list(WORD_PATTERN.finditer((text or "").encode().lower().decode()))

    ids_by_ngram: dict[tuple, set] = {}
    for item_id, item_text in items:
        item_words = [token[0] for token in tokenize(item_text)]
        for start in range(
            max(1, len(item_words) - window_size + 1) if item_words else 0
        ):
            ids_by_ngram.setdefault(
                tuple(item_words[start : start + window_size]), set()
            ).add(None if item_id is None else str(item_id))
    tokens = tokenize(text)
    hits = set()
    item_ids = set()
    doc_words = tuple(token[0] for token in tokens)
    for size in set(map(len, ids_by_ngram)):
        for start in range(len(doc_words) - size + 1):
            if matched_ids := ids_by_ngram.get(doc_words[start : start + size]):
                hits.update(range(start, start + size))
                item_ids |= matched_ids
    runs = zip(
        sorted(n for n in hits if n - 1 not in hits),
        sorted(n for n in hits if n + 1 not in hits),
    )
    spans = [
        {
            "first_word": a,
            "end_word": b + 1,
            "start": tokens[a].start(),
            "end": tokens[b].end(),
        }
        for a, b in runs
    ]
    return {
        "n_words": len(tokens),
        "spans": spans,
        "item_ids": sorted(item_ids, key=lambda x: (x is None, x)),
    }


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(TEXTS, min_size=1, max_size=5),
    st.lists(TEXTS.map("a {}".format), max_size=4),
    st.integers(1, 5),
)
def test_scan_matches_brute_force(texts, item_texts, window_size):
    items = list(enumerate(item_texts, 8))
    items_table = pa.table(
        [[str(n) for n, _ in items], item_texts],
        schema=pa.schema({"item_id": "str", "text": "str"}),
    )
    actual = BenchmarkIndex(items_table, window_size).scan(pa.array(texts))
    assert actual.to_pylist() == [
        compute_expected_contamination(text, items, window_size) for text in texts
    ]


def test_search_skips_most_positions_without_missing_matches_in_any_segment():
    rng = np.random.default_rng(0)
    symbols, text = (
        rng.integers(1, 500, size).astype(np.uint32) for size in (2000, 200_000)
    )
    injected_starts = np.arange(0, 199_000, 3 * wu_manber.SEGMENT_LENGTH + 1)
    for i, start in enumerate(injected_starts):
        text[start : start + 10] = symbols[i : i + 10]
    index = PatternIndex(symbols, np.arange(1991), 10)
    windows = {symbols[start : start + 10].tobytes() for start in range(1991)}
    expected = [
        start
        for start in range(len(text))
        if text[start : start + 10].tobytes() in windows
    ]
    assert sorted(index.search(text)[0]) == expected and set(injected_starts) <= set(
        expected
    )
    assert index.positions_visited < len(text) / 6


def test_search_is_exact_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(wu_manber, "HASH_FACTOR", np.uint32(0))
    symbols = np.array([1, 2, 3, 4, 5, 1, 2, 3, 4], np.uint32)
    text = np.array([9, 2, 3, 4, 1, 2, 3, 4], np.uint32)
    index = PatternIndex(symbols, np.arange(6), 4)
    starts, matches = index.search(text)
    assert (set(starts), sorted(index.sources_of(matches))) == ({4}, [0, 5])


@pytest.mark.parametrize("max_bytes", [2**20, 400], ids=["one shard", "several shards"])
def test_handles_edge_case_rows_and_items(spark, odd_docs, monkeypatch, max_bytes):
    monkeypatch.setattr(contamination, "PIECE_WINDOWS", 20)
    items = [
        (9, generate_text(50, 1).upper()),
        (10, generate_text(12, 1)),
        (10, generate_text(12, 1)),
        (10, "a DIFFERENT end!"),
        (2, None),
    ]
    items += [
        (3, ""),
        (4, "?!"),
        (None, "one; word"),
        (-5, LONG_TEXT[-99:]),
        (6, generate_text(40, 3, "üößžñ日本語")[20:120]),
    ]
    result_df = find_contamination(
        odd_docs, spark.createDataFrame(items, ITEM_SCHEMA), max_bytes=max_bytes
    )
    actual = rows_of(result_df)
    assert (
        len(actual) == len(EDGE_CASE_ROWS)
        and sum(bool(row["spans"]) for row in actual) == 7
    )
    assert all(
        row == row | compute_expected_contamination(row["text"], items, 10)
        for row in actual
    )
    assert_columns_pass_through(result_df, actual, "n_words", "spans", "item_ids")
    assert ("Exchange" in get_physical_plan(result_df)) == (max_bytes == 400)


def test_shard_size_includes_item_ids(spark):
    items = [(f"{n:099d}", "a") for n in range(30)]
    shards = contamination._shard_benchmark(
        spark.createDataFrame(items, "item_id string, text string"), 10, max_bytes=1000
    )
    assert [sorted(map(tuple, shard.collect())) for shard in shards] == [
        items[:10],
        items[10:20],
        items[20:],
    ]


def test_drops_and_masks_contamination(spark):
    docs = create_corpus_from_texts(
        spark,
        [
            None,
            "two three",
            "😀 One, two; THREE! And one two three one two three.",
            "one two three",
        ],
    )
    items_df = spark.createDataFrame([(1, "one two three")], ITEM_SCHEMA)
    assert rows_of(drop_contaminated(docs, items_df)) == rows_of(docs)[:2]
    masked_df = mask_contamination(docs, items_df, mark="…")
    assert [row["text"] for row in rows_of(masked_df)] == [
        None,
        "two three",
        "😀 …! And ….",
        "…",
    ]
    assert masked_df.columns == docs.columns


def test_leak_report_lists_each_item_once_with_document_count(spark, no_docs):
    def count_leaks(docs) -> list[tuple]:
        leaks_df = contamination.count_leaks_by_item(
            find_contamination(docs.selectExpr("*", "0 AS item_id"), items_df), items_df
        )
        return select_sorted(rows_of(leaks_df), "item_id", "n_documents", "doc_id")

    items_df = spark.createDataFrame(
        [(1, "a b"), (1, "c d"), (2, "never"), (3, None), (None, "d e")], ITEM_SCHEMA
    )
    rows = [
        (7, "a b c d a b"),
        (5, "A, B"),
        (5, "A, B"),
        (None, "c d e"),
        (1, None),
        (2, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert count_leaks(docs) == [
        (None, 1, None),
        ("1", 4, 5),
        ("2", 0, None),
        ("3", 0, None),
    ]
    assert count_leaks(no_docs) == [
        (item_id, 0, None) for item_id in (None, "1", "2", "3")
    ]


def test_handles_empty_corpus_and_empty_benchmark(spark, no_docs):
    items_df = spark.createDataFrame([(1, "a")], ITEM_SCHEMA)
    assert find_contamination(no_docs, items_df).isEmpty()
    (row,) = rows_of(
        find_contamination(create_corpus_from_texts(spark, ["a b"]), items_df.limit(0))
    )
    assert row == row | {"n_words": 2, "spans": [], "item_ids": []}
