"""Tests for toxicity scoring. The small synthetic corpus uses made-up insults."""

import random
import string

import numpy as np
import pyarrow as pa
import pytest

from fleetledger.llm import jobs, toxicity
from fleetledger.llm.training import softmax
from fleetledger.llm.words import char_ngrams
from tests.llm.corpora import EDGE_CASE_ROWS, assert_columns_pass_through, generate_text
from tests.support import read_rows, rows_of

INSULTS = ("snorkwort", "plonkmuppy")
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model():
    texts = [
        generate_text(40, n) + (f" {INSULTS[n % 2]}" if n < 60 else "")
        for n in range(300)
    ]
    return toxicity.Trainer().fit(pa.array(texts), np.arange(300) < 60)


def test_detects_unseen_misspellings_of_known_insults(model):
    suffixes = ["", "harmless", "SNORKWORT!", "snorkwortt", "plonkmupy", "pl0nkmuppy"]
    scores = model.score(
        pa.array([f"{generate_text(20, 1000)} {suffix}" for suffix in suffixes])
    ).to_numpy()
    assert scores[:2].max() < 0.3 and scores[2:].min() > 0.7


def test_score_uses_full_text_and_ignores_word_order(model):
    clean_text = generate_text(50_000, 1000)
    toxic_text = " snorkwort" * 2000
    scores = model.score(
        pa.array([clean_text, clean_text + toxic_text, f"{toxic_text} {clean_text}"])
    ).to_pylist()
    assert scores[0] < 0.3 and scores[1] > 0.7 and scores[1] == pytest.approx(scores[2])


def plain_bag(text: str) -> list[int]:
    padded_words = (
        f" {word.lower().strip(string.punctuation)} " for word in text.split()
    )
    subwords = [
        word[i : i + n]
        for word in padded_words
        for n in range(3, 7)
        for i in range(len(word) - n + 1)
    ]
    hashed = (
        char_ngrams(
            pa.array([subword]),
            range(len(subword), len(subword) + 1),
            toxicity.HASH_BITS,
        )
        for subword in subwords
    )
    return [next(ngrams)[1][0] for ngrams in hashed]


def test_score_matches_softmax_of_mean_pooled_embeddings(model):
    texts = ["Snorkwort! abc abc", "a ... é", generate_text(9, 0)]
    mean_embeddings = np.array(
        [model.embeddings[plain_bag(text)].mean(axis=0) for text in texts]
    )
    expected = softmax((mean_embeddings @ model.output + model.bias).astype(float))[
        :, 1
    ]
    assert model.score(pa.array(texts)).to_pylist() == pytest.approx(expected, rel=1e-3)


def test_gradients_match_finite_differences():
    def compute_loss() -> float:
        mean_embeddings = np.array(
            [
                embeddings[np.searchsorted(batch.subwords, bag)].mean(axis=0)
                for bag in bags
            ]
        )
        return -(
            weights[labels]
            * np.log(softmax(mean_embeddings @ output + bias)[range(3), labels])
        ).sum()

    def estimate_gradient(params: np.ndarray, index: tuple) -> float:
        base_loss = compute_loss()
        params[index] += 1e-6
        perturbed_loss = compute_loss()
        params[index] -= 1e-6
        return (perturbed_loss - base_loss) / 1e-6

    texts = ["ab ab aaaa", "! abc", "b ab"]
    labels = np.array([1, 0, 0])
    weights = np.array([0.25, 0.5])
    batch = toxicity.Batch(pa.array(texts), labels)
    bags = list(map(plain_bag, texts))
    rng = np.random.default_rng(0)
    embeddings, output, bias = (
        rng.normal(size=shape) for shape in ((len(batch.subwords), 3), (3, 2), 2)
    )
    subword_grads, *output_grads = batch.gradients(embeddings, output, bias, weights)
    for params, gradient in zip(
        (embeddings, output, bias),
        (np.outer(subword_grads, output @ toxicity.CONTRAST), *output_grads),
    ):
        assert gradient.ravel() == pytest.approx(
            [estimate_gradient(params, index) for index in np.ndindex(params.shape)],
            abs=1e-5,
        )


@pytest.mark.parametrize("n_insults", [300, 1000])
def test_learns_large_insult_vocabulary(data_folder, n_insults):
    rng = random.Random(0)
    insults = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(6, 9)))
        for _ in range(n_insults)
    ]
    prefixes = [
        row["text"].split()[:60]
        for row in read_rows(data_folder / "sf0.1", "documents")[:7000]
    ]
    is_toxic = np.arange(7000) % 2 == 1
    texts = pa.array(
        " ".join(words + rng.choices(insults, k=2 * label))
        for words, label in zip(prefixes, is_toxic)
    )
    flagged = (
        toxicity.Trainer()
        .fit(texts[:6000], is_toxic[:6000])
        .score(texts[6000:])
        .to_numpy()
        >= 0.7
    )
    assert (
        flagged[is_toxic[6000:]].mean() >= 0.9
        and flagged[~is_toxic[6000:]].mean() < 0.02
    )


def test_handles_edge_case_rows_and_labels(spark, odd_docs):
    labels_df = spark.createDataFrame(
        [(1, 1), (2, 0), (5, 0), (7, 1), (7, 1), (7, 0), (8, None), (None, 1), (99, 1)],
        LABEL_SCHEMA,
    )
    result_df = toxicity.score_toxicity(
        odd_docs, toxicity.train_toxicity_model(odd_docs, labels_df)
    )
    scored = rows_of(result_df)
    scores = [row["score"] for row in scored]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1] == scores[2] and scores[6] == scores[7]
    assert_columns_pass_through(result_df, scored, "score")


def test_scores_default_to_half_without_training_examples(spark, odd_docs, no_docs):
    untrained_model = toxicity.train_toxicity_model(
        no_docs, spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert {
        row["score"]
        for row in rows_of(toxicity.score_toxicity(odd_docs, untrained_model))
    } == {0.5}
    assert toxicity.score_toxicity(no_docs, untrained_model).isEmpty()


def test_model_trained_on_single_class_predicts_that_class():
    model = toxicity.Trainer().fit(
        pa.array([generate_text(9, n) for n in range(5)]), np.zeros(5, bool)
    )
    assert model.score(pa.array(["", "anything"])).to_numpy().max() < 0.5


def test_classifies_held_out_documents_accurately(spark, data_folder):
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in read_rows(data_folder / "sf0.1", "labels")
    }
    scored = rows_of(jobs.score_toxicity(spark, str(data_folder / "sf0.1")))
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
    assert false_positive_rate < 0.01 and recall > 0.85
