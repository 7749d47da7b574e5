"""Tests for the positive-unlabelled (PU) quality classifier."""

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetledger.llm import jobs, quality
from fleetledger.llm.frames import deterministic_uniform
from fleetledger.llm.lexicon import COUNTS_SHAPE, Lexicon, build_lexicon
from fleetledger.llm.text_features import FEATURES, extract_text_features
from fleetledger.llm.training import collect_sample
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    create_corpus_from_texts,
    generate_text,
)
from tests.support import read_rows, rows_of

# Synthetic corruptions used to generate low-quality test documents.
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: f"{text[:12]} " * 40 + text[: len(text) // 4],
)

EMPTY_LEXICON = Lexicon.of_counts(np.zeros(COUNTS_SHAPE), np.zeros(COUNTS_SHAPE))


def test_extracts_expected_features_from_short_text():
    features = dict(
        zip(
            FEATURES,
            extract_text_features(
                pa.array(["", "Go go | 42\nGo go | 42\n"]), EMPTY_LEXICON
            )[1],
        )
    )
    expected_ratios = {
        "capitals": 2 / 22,
        "digits": 4 / 22,
        "symbols": 2 / 22,
        "repeated_lines": 10 / 22,
    }
    expected_ratios |= {
        "short_words": 4 / 8,
        "letterless_words": 4 / 8,
        "stutters": 0,
        "top_word": 2 / 8,
        "repeated_pairs": 3 / 8,
    }
    assert {name: features[name] ** 2 for name in expected_ratios} == pytest.approx(
        expected_ratios, abs=1e-6
    )


@pytest.mark.parametrize("good_in_ten", [4, 8])
def test_learns_prior_and_classes_without_negative_labels(spark, good_in_ten):
    texts = [generate_text(30 + n % 90, n) for n in range(4000)]
    mixed_texts = [
        text if n % 10 < good_in_ten else TEXT_CORRUPTIONS[n % 3](text)
        for n, text in enumerate(texts[:2500])
    ]
    corpora = [
        create_corpus_from_texts(spark, subset)
        for subset in (texts[2500:], mixed_texts)
    ]
    lexicon = build_lexicon(*corpora)
    trusted_df, unlabelled_df = (
        quality.with_features(docs_df, lexicon) for docs_df in corpora
    )
    model = quality.train_quality_model(trusted_df, unlabelled_df, max_examples=1000)
    assert model.prior == pytest.approx(good_in_ten / 10, abs=0.03)
    scored = rows_of(quality.score_quality(unlabelled_df, model))
    assert (
        np.mean(
            [
                (row["score"] >= 0.5) == (row["doc_id"] % 10 < good_in_ten)
                for row in scored
            ]
        )
        > 0.98
    )


@pytest.mark.parametrize("max_rows", [1, 50, 9000])
def test_collect_sample_matches_full_sort(spark, max_rows):
    df = spark.range(5000, numPartitions=7)
    assert (
        collect_sample(df, "id", max_rows)
        == df.orderBy(deterministic_uniform("id")).limit(max_rows).toArrow()
    )


def test_negative_risk_reverses_gradient():
    gradient_fn = quality.non_negative_risk_gradients(0.5)
    assert np.sign(gradient_fn(np.zeros(1), np.zeros(1))).ravel().tolist() == [-1, 1]
    assert np.sign(gradient_fn(np.full(1, 5.0), np.full(1, -5.0))).ravel().tolist() == [
        1,
        -1,
    ]


@pytest.mark.parametrize("gap", [0, 6], ids=["positive risk", "negative risk"])
def test_risk_gradients_match_finite_differences(gap):
    def compute_risk(logits: np.ndarray) -> float:
        positive, unlabelled = logits[:3], logits[3:]
        negative_class_risk = (
            np.log1p(np.exp(unlabelled)).mean()
            - 0.6 * np.log1p(np.exp(positive)).mean()
        )
        assert (negative_class_risk < 0) == (gap > 0)
        return (
            -negative_class_risk
            if negative_class_risk < 0
            else 0.6 * np.log1p(np.exp(-positive)).mean() + negative_class_risk
        )

    logits = np.random.default_rng(0).normal(size=8) + gap * (np.arange(8) < 3)
    expected = [
        (compute_risk(logits + step) - compute_risk(logits - step)) / 2e-6
        for step in 1e-6 * np.eye(8)
    ]
    assert np.concatenate(
        quality.non_negative_risk_gradients(0.6)(logits[:3], logits[3:])
    ) == pytest.approx(expected)


def test_rejects_well_formatted_gibberish_and_spam(spark, data_folder, tmp_path):
    # Corrupt high-quality texts while preserving their capitalisation, punctuation and line breaks.
    rng = random.Random(0)
    corruptions = (
        lambda text: re.sub(
            "[a-z]", lambda _: rng.choice("bcdfghjklmnpqrstvwxz"), text
        ),
        lambda text: re.sub(
            "[a-z]{4,}",
            lambda match: rng.choice([match[0], rng.choice(spam_words)]),
            text,
        ),
    )
    spam_words = "casino bonus winner cheap pills loans click offer prize crypto jackpot discount dating forex".split()
    docs, labels = (
        read_rows(data_folder / "sf0.01", table) for table in ("documents", "labels")
    )
    positive_ids = {row["doc_id"] for row in labels if row["quality"]}
    originals = [
        row["text"]
        for row in docs
        if row["doc_id"] in positive_ids and len(row["text"]) > 200
    ][:100]
    corrupted = [
        {"doc_id": -1 - n, "text": corruptions[n % 2](text)}
        for n, text in enumerate(originals)
    ]
    for table, rows in (("documents", docs + corrupted), ("labels", labels)):
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{table}.parquet")
    accepted_ids = {
        row["doc_id"]
        for row in rows_of(jobs.score_quality(spark, str(tmp_path)))
        if row["predicted"]
    }
    assert not accepted_ids & {row["doc_id"] for row in corrupted[::2]}
    assert len(accepted_ids & {row["doc_id"] for row in corrupted}) <= 5 and len(
        accepted_ids & positive_ids
    ) > 0.97 * len(positive_ids)


def test_handles_edge_case_rows(odd_docs):
    features_df = quality.with_features(
        odd_docs, build_lexicon(odd_docs.where("doc_id = 7"), odd_docs)
    )
    result_df = quality.score_quality(
        features_df,
        quality.train_quality_model(features_df.where("doc_id = 7"), features_df),
    )
    scored = rows_of(result_df)
    scores = [row["score"] for row in scored]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1] and scores[6] == pytest.approx(scores[7])
    assert_columns_pass_through(result_df, scored, "features", "score")


def test_scores_default_to_half_without_trusted_examples(odd_docs, no_docs):
    lexicon = build_lexicon(no_docs, odd_docs.where("text IS NULL"))
    features_df, empty_df = (
        quality.with_features(docs_df, lexicon) for docs_df in (odd_docs, no_docs)
    )
    untrained_model = quality.train_quality_model(empty_df, features_df)
    assert {
        row["score"]
        for row in rows_of(quality.score_quality(features_df, untrained_model))
    } == {0.5}
    assert quality.score_quality(empty_df, untrained_model).isEmpty()


def test_classifies_held_out_documents_accurately(spark, data_folder):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_rows(data_folder / "sf0.01", "labels")
    }
    scored = rows_of(jobs.score_quality(spark, str(data_folder / "sf0.01")))
    held_out = [
        row for row in scored if row["held_out"] and row["doc_id"] in true_labels
    ]
    false_positive_rate, recall = (
        np.mean(
            [
                row["predicted"]
                for row in held_out
                if true_labels[row["doc_id"]] == label
            ]
        )
        for label in (0, 1)
    )
    assert false_positive_rate < 0.1 and recall > 0.97
