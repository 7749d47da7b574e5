"""Test the corpus jobs and pipeline end to end, from input tables to reports."""

import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fleetledger.catalog import get_reference_sql
from fleetledger.llm import jobs
from fleetledger.sources.folders import materialize
from fleetledger.sources.store import TargetInUse
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    create_corpus,
    make_doc,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    assert_same_table,
    select_sorted,
    read_rows,
    rows_of,
)


@pytest.mark.parametrize(
    "job", [jobs.search_embeddings, jobs.find_exact_copies, jobs.find_contamination]
)
def test_report_matches_reference_sql(spark, data_folder, job):
    input_dir = data_folder / "sf0.01"
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings", "benchmark"):
            conn.read_parquet(f"{input_dir}/{table}.parquet").create_view(table)
        assert_same_table(
            job(spark, str(input_dir)).toArrow(),
            pa.table(conn.sql(get_reference_sql(job))),
        )


def test_token_counts_match_reference_tokenizer_on_sample_corpus(
    spark, sample, library_ids
):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": len(row["text"].encode()),
            "n_tokens": n_tokens,
            "over_limit": n_tokens > 1024,
        }
        for row in read_rows(sample, "documents")
        for n_tokens in [len(library_ids(row["text"]))]
    ]
    assert_same_rows(rows_of(jobs.count_tokens(spark, sample)), expected)


@pytest.mark.parametrize(
    ("job", "folds", "fold"),
    [
        (jobs.identify_languages, 4, 2),
        (jobs.score_toxicity, 3, 1),
        (jobs.score_quality, 5, 0),
    ],
)
def test_scores_are_independent_of_held_out_labels_and_source(
    spark, sample, tmp_path, job, folds, fold
):
    def is_held_out(row: dict) -> bool:
        return zlib.crc32(str(row["doc_id"]).encode()) % folds == fold

    for table, wrong_labels in {
        "documents": {"lang": "xx"},
        "labels": {"toxic": 1, "quality": 0},
    }.items():
        rows = [
            {**row, **(wrong_labels if is_held_out(row) else {}), "source": "other"}
            for row in read_rows(sample, table)
        ]
        pq.write_table(pa.Table.from_pylist(rows[::-1]), tmp_path / f"{table}.parquet")
    baseline_rows = rows_of(job(spark, sample))
    assert all(row["held_out"] == is_held_out(row) for row in baseline_rows)
    assert_same_rows(rows_of(job(spark, str(tmp_path))), baseline_rows)


def test_every_stage_takes_effect_with_edge_case_rows(spark, library_ids):
    clean_rows = [
        make_doc(n, generate_text(80, n), source=f"source {n % 3}")
        for n in range(100, 130)
    ]
    rows_to_drop = [
        make_doc(200, "1234 5678"),
        make_doc(201, generate_text(80, 100)),
        make_doc(202, generate_text(80, 101) + " postscript"),
    ]
    docs = with_conflicting_columns(
        create_corpus(spark, EDGE_CASE_ROWS + clean_rows + rows_to_drop)
    )
    stage_outputs = []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, "unused"))
        stage_outputs.append(rows_of(docs))
    language_filtered, exact_deduped, near_deduped, mixed, packed = stage_outputs
    for rows, remaining_ids in (
        (language_filtered, [201, 202]),
        (exact_deduped, [202]),
        (near_deduped, []),
    ):
        assert sorted(
            row["doc_id"] for row in rows if row["doc_id"] in range(100, 300)
        ) == [*range(100, 130), *remaining_ids]
    copy_counts = Counter(select_sorted(mixed, "doc_id", "text"))
    assert (
        copy_counts.keys() <= set(select_sorted(near_deduped, "doc_id", "text"))
        and max(copy_counts.values()) == 2
    )
    assert sum(row["length"] for row in packed) == sum(
        n * (len(library_ids(text)) + 1) for (_, text), n in copy_counts.items()
    )


@pytest.mark.parametrize(
    ("name", "n_kept", "n_without_text"),
    [("language_id", 11, 0), ("exact_dedup", 9, 0), ("near_dedup", 11, 3)],
)
def test_filter_stage_handles_edge_case_rows_in_isolation(
    spark, odd_docs, name, n_kept, n_without_text
):
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, odd_docs, "unused")
    filtered_rows = rows_of(filtered_df)
    assert Counter(select_sorted(filtered_rows, *DOCUMENT_SCHEMA.names)) <= Counter(
        select_sorted(EDGE_CASE_ROWS, *DOCUMENT_SCHEMA.names)
    )
    assert (len(filtered_rows), sum(not row["text"] for row in filtered_rows)) == (
        n_kept,
        n_without_text,
    )
    assert_columns_pass_through(filtered_df, filtered_rows)


def test_mixing_and_packing_handle_edge_case_rows_in_isolation(
    spark, odd_docs, library_ids
):
    mixed_df = corpus_pipeline.mix_sources(spark, odd_docs, "unused")
    mixed_rows = rows_of(mixed_df)
    assert (
        Counter()
        < Counter(select_sorted(mixed_rows, *DOCUMENT_SCHEMA.names))
        <= Counter(select_sorted(EDGE_CASE_ROWS * 2, *DOCUMENT_SCHEMA.names))
    )
    assert_columns_pass_through(mixed_df, mixed_rows)
    packed_rows = rows_of(corpus_pipeline.pack_sequences(spark, odd_docs, "unused"))
    assert sum(row["piece"] == 0 for row in packed_rows) == len(EDGE_CASE_ROWS)
    assert sum(row["length"] for row in packed_rows) == sum(
        len(library_ids(row["text"])) + 1 for row in EDGE_CASE_ROWS
    )


def test_interrupted_pipeline_resumes_from_last_completed_stage(
    spark, sample, data_folder, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    (first_name, identify), (second_name, deduplicate), *_ = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(first_name, identify), (second_name, interrupt)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, sample, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(first_name, interrupt), (second_name, deduplicate)]
    )
    resumed_rows = rows_of(corpus_pipeline.run(spark, sample, str(tmp_path)))
    assert len(resumed_rows) == len(
        {"".join(row["text"].split()) for row in read_rows(tmp_path, first_name)}
    )
    with pytest.raises(TargetInUse):
        corpus_pipeline.run(spark, str(data_folder / "sf0.01"), str(tmp_path))


def test_pipeline_handles_empty_corpus(spark, tmp_path: Path):
    pq.write_table(DOCUMENT_SCHEMA.empty_table(), tmp_path / "documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and {"doc_id", "sequence_id", "offset"} <= set(
        packed_df.columns
    )
