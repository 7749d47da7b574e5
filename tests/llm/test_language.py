"""Test language identification: feature extraction, training, calibration and held-out accuracy."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fleetledger.llm import jobs, language, words
from fleetledger.llm.training import sample_examples, fingerprint, softmax
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    create_corpus,
    make_doc,
    create_corpus_from_texts,
    generate_text,
)
from tests.support import select_sorted, read_rows, rows_of

ALPHABETS = {"aa": "abcdefghij", "bb": "fghijklmno", "cc": "üößžñ日本語"}


@pytest.fixture(scope="module")
def examples(spark):
    pairs = enumerate(list(ALPHABETS.items()) * 40)
    return create_corpus(
        spark,
        (
            make_doc(n, generate_text(5 + n, n, alphabet), lang)
            for n, (lang, alphabet) in pairs
        ),
    )


@pytest.fixture(scope="module")
def model(examples):
    return language.train_language_model(examples)


def test_ngrams_are_counted_across_windows_but_not_across_texts(monkeypatch):
    monkeypatch.setattr(words, "WINDOW", 7)
    texts = ["", "a", "abab😀ababé" * 3, "ba"]
    row_indices, _, counts = words.count_ngrams(pa.array(texts), range(1, 4), 24)
    for row_index, text in enumerate(texts):
        expected = Counter(
            text[i : i + size]
            for size in (1, 2, 3)
            for i in range(len(text) - size + 1)
        )
        assert sorted(counts[row_indices == row_index]) == sorted(expected.values())


def test_prediction_uses_full_text(model):
    text = (
        generate_text(2000, 0, ALPHABETS["aa"])
        + " "
        + generate_text(200_000, 1, ALPHABETS["bb"])
    )
    assert model.predict(pa.array([text[:10_000], text])).field(
        "lang_pred"
    ).to_pylist() == ["aa", "bb"]


def test_l1_penalty_makes_model_sparse(examples, model):
    dense_model = language.train_language_model(examples, learner=language.Ftrl(l1=0))
    assert np.count_nonzero(model.weights) < np.count_nonzero(dense_model.weights) / 2


def test_calibration_recovers_true_temperature():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 6, (5000, 4))
    labels = (softmax(logits / 3).cumsum(axis=1) < rng.random((5000, 1))).sum(axis=1)
    assert language.fit_temperature(logits, labels) == pytest.approx(3, rel=0.1)


def test_samples_are_balanced_bounded_and_independent_of_partitions(spark):
    text_expr = "IF(id % 3 = 1, 'a flood of copies', repeat(string(id), 10)) AS text"
    docs = spark.range(9000).selectExpr(
        text_expr, "IF(id % 30 = 0, 'rare', 'common') AS label"
    )
    labelled_df = docs.select("label", *fingerprint())
    texts, labels = sample_examples(labelled_df, docs, 200, 10**6)
    assert len(set(texts)) == len(texts) and Counter(labels) == {
        "rare": 100,
        "common": 100,
    }
    capped_texts, _ = sample_examples(
        labelled_df.repartition(5), docs.repartition(3), 200, 2000
    )
    assert (
        1900 < sum(map(len, capped_texts.to_pylist())) <= 2000
        and capped_texts[:20] == texts[:20]
    )


def test_learns_every_language_despite_heavy_duplication_and_long_texts(
    spark, examples
):
    duplicates_df = spark.range(400_000).selectExpr(
        "id", "IF(id % 2 = 0, '', 'ok no')", "'bb'", "'web'"
    )
    long_text = generate_text(200_000, 0, "pqrstuvw")
    docs = examples.union(duplicates_df).union(
        create_corpus(spark, [make_doc(0, long_text, "dd")])
    )
    model = language.train_language_model(docs, max_bytes=2**20)
    held_out_texts = [
        generate_text(30, seed, alphabet)
        for alphabet in ALPHABETS.values()
        for seed in range(1000, 1050)
    ]
    expected = [lang for lang in ALPHABETS for _ in range(50)]
    assert model.predict(pa.array([*held_out_texts, long_text])).field(
        "lang_pred"
    ).to_pylist() == [*expected, "dd"]


def test_max_languages_keeps_most_frequent_languages(spark, examples):
    rare_languages_df = spark.range(2000).selectExpr(
        "id", "'word'", "string(id)", "'web'"
    )
    assert language.train_language_model(
        examples.union(rare_languages_df), max_languages=4
    ).languages == ["0", *ALPHABETS]


def test_feature_vectors_match_reference_tf_idf(spark):
    texts = ["ab ba", "Abab é", "b", "b"]
    padded_texts = [f" {text.lower()} " for text in texts]
    ngram_counts = [
        Counter(text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1))
        for text in padded_texts
    ]
    idf = language._inverse_document_frequencies(create_corpus_from_texts(spark, texts))
    for counts, (_, values) in zip(
        ngram_counts, language._tf_idf(pa.array(texts), idf)
    ):
        idf_weights = (
            1 + math.log(5 / (1 + sum(ngram in other for other in ngram_counts)))
            for ngram in counts
        )
        expected = np.array(
            [
                (1 + math.log(count)) * weight
                for count, weight in zip(counts.values(), idf_weights)
            ]
        )
        assert sorted(values) == pytest.approx(
            sorted(expected / np.linalg.norm(expected)), rel=1e-5
        )


def test_sparse_ftrl_matches_dense_reference():
    rng = np.random.default_rng(1)
    learner = language.Ftrl(l1=0.2)
    features = rng.random((30, 12)) * (rng.random((30, 12)) < 0.3)
    labels = rng.integers(0, 3, 30)
    (weights, linear, grad_sq_sum), shuffle_rng = np.zeros(
        (3, 12, 3)
    ), np.random.default_rng(0)
    for i in np.concatenate(
        [shuffle_rng.permutation(30) for _ in range(learner.epochs)]
    ):
        gradient = np.outer(
            features[i], softmax(features[i] @ weights) - np.eye(3)[labels[i]]
        )
        linear += (
            gradient
            - (np.sqrt(grad_sq_sum + gradient**2) - np.sqrt(grad_sq_sum))
            / learner.alpha
            * weights
        )
        grad_sq_sum += gradient**2
        soft_thresholded = np.sign(linear) * np.maximum(np.abs(linear) - learner.l1, 0)
        weights = -soft_thresholded / (
            (learner.beta + np.sqrt(grad_sq_sum)) / learner.alpha + learner.l2
        )
    slots, fitted_weights = learner.fit(
        [(7 * np.flatnonzero(row), row[row > 0]) for row in features], labels, 3
    )
    assert fitted_weights[slots[7 * np.arange(12)]] == pytest.approx(weights, abs=1e-3)


def test_handles_edge_case_rows(odd_docs, model):
    result_df = language.identify_languages(
        odd_docs, language.train_language_model(odd_docs)
    )
    predictions = rows_of(result_df)
    has_letter = [any(map(str.isalpha, row["text"] or "")) for row in EDGE_CASE_ROWS]
    assert [
        (row["lang_pred"] in ("aa", "bb"), 0 < row["score"] <= 1) for row in predictions
    ] == list(zip(has_letter, has_letter))
    assert select_sorted(predictions[:4], "lang_pred", "score") == [("und", 0)] * 4
    assert_columns_pass_through(result_df, predictions, "lang_pred", "score")
    filtered_df = language.filter_by_language_score(odd_docs, model, min_score=0)
    assert_columns_pass_through(filtered_df, rows_of(filtered_df))
    assert filtered_df.count() == sum(has_letter)


def test_model_without_training_data_predicts_undetermined(odd_docs, no_docs):
    empty_model = language.train_language_model(no_docs)
    assert set(
        select_sorted(
            rows_of(language.identify_languages(odd_docs, empty_model)),
            "lang_pred",
            "score",
        )
    ) == {("und", 0)}
    assert language.identify_languages(no_docs, empty_model).isEmpty()


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_folder):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in read_rows(data_folder / "sf0.01", "documents")
    }
    predictions = rows_of(jobs.identify_languages(spark, str(data_folder / "sf0.01")))
    held_out_rows = [row for row in predictions if row["held_out"]]
    accuracy = np.mean(
        [row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out_rows]
    )
    assert len(predictions) == len(true_labels) and accuracy > 0.98
    assert np.mean([row["score"] for row in held_out_rows]) == pytest.approx(
        accuracy, abs=0.03
    )
