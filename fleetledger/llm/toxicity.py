"""Toxicity classification with averaged subword embeddings and a jointly trained linear softmax layer.

Each text is represented as a bag of its words' character n-grams, so a misspelled insult unseen in training still
shares most of its embeddings with the correct spelling.
"""

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetledger.llm.batches import map_texts, concat_ranges
from fleetledger.llm.training import Adam, sample_examples, fingerprint, sigmoid
from fleetledger.llm.words import (
    Words,
    char_ngrams,
    count_ngrams,
    add_boundary_markers,
    split_words,
)

SUBWORD_SIZES = range(3, 7)
HASH_BITS = 22

# A two-class softmax depends only on the logit difference (toxic minus clean).
CONTRAST = np.array([-1, 1], np.float32)


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: one ``embeddings`` row per subword hash, plus two-class ``output`` weights and ``bias``."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @property
    def score(self) -> Callable[[pa.Array], pa.Array]:
        """The text scoring function. The output layer is linear, so it is applied to the embeddings up front."""
        return partial(
            _score, self.embeddings @ (self.output @ CONTRAST), self.bias @ CONTRAST
        )


@dataclass(frozen=True)
class Trainer:
    """Jointly trains the embeddings and softmax layer with a class-balanced cross-entropy loss.

    Each step applies a sparse Adagrad update to the subword embeddings of ``batch_size`` texts. Insults make up only a
    few percent of words, so noise from the rest would dominate a plain average. Each embedding therefore has its own
    nonzero learning rate: the posterior probability that its subword is associated with the label, given
    ``prior_odds``, scaled by the log-likelihood ratio capped at ``full_evidence``.
    """

    dimensions: int = 4
    batch_size: int = 128
    steps: int = 200
    embedding_rate: float = 400.0
    output_rate: float = 0.05
    prior_odds: float = 0.01
    full_evidence: float = 100.0
    weight_decay: float = 1e-4

    def fit(self, texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
        rng = np.random.default_rng(0)
        order = rng.permutation(len(texts))
        batch_indices = (
            order[start : start + self.batch_size]
            for start in range(0, len(order), self.batch_size)
        )
        batches = [
            Batch(texts.take(indices), toxic[indices]) for indices in batch_indices
        ]
        class_sizes = np.bincount(toxic, minlength=2)
        class_weights = len(toxic) / (2 * self.batch_size * np.maximum(class_sizes, 1))
        learning_rates = self._paces(
            _subword_log_likelihood_ratios(batches, class_sizes)
        )

        embeddings = np.zeros((2**HASH_BITS, self.dimensions), np.float32)
        sum_sq = np.zeros(2**HASH_BITS, np.float32)
        output = rng.normal(0, self.dimensions**-0.5, (self.dimensions, 2)).astype(
            np.float32
        )
        bias = np.zeros(2, np.float32)
        optimizer = Adam((output, bias), self.output_rate)
        for batch in islice(cycle(batches), max(self.steps, 4 * len(batches))):
            rows = batch.subwords.astype(np.intp)
            direction = output @ CONTRAST
            vectors = embeddings.take(rows, axis=0)
            subword_grads, output_grad, bias_grad = batch.gradients(
                vectors, output, bias, class_weights
            )
            optimizer.step((output_grad + self.weight_decay * output, bias_grad))
            sum_sq[rows] = updated_sum_sq = sum_sq.take(rows) + subword_grads**2
            updates = (
                learning_rates.take(rows)
                * subword_grads
                / (np.sqrt(updated_sum_sq) + 1e-12)
            )
            embeddings[rows] = vectors - np.outer(
                updates, direction / np.linalg.norm(direction)
            )
        return ToxicityModel(embeddings, output, bias)

    def _paces(self, llrs: np.ndarray) -> np.ndarray:
        rates = sigmoid(llrs + math.log(self.prior_odds)) * np.minimum(
            0.1 + llrs, self.full_evidence
        )
        return self.embedding_rate * rates / rates.max()


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6000,
    max_bytes: int = 24 * 2**20,
    trainer: Trainer = Trainer(),
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a non-null ``toxic`` value in ``labels``.

    Training uses a class-balanced sample of distinct, untruncated texts, limited to ``max_examples`` texts and
    ``max_bytes`` in total but with at least one per class. Labels are joined to text hashes, so the join does not
    shuffle the texts. A text with both labels counts toward both classes.
    """
    valid_labels = labels.where("toxic IS NOT NULL").selectExpr(
        "doc_id", "boolean(toxic) AS label"
    )
    labelled = docs.select("doc_id", *fingerprint()).join(
        valid_labels.distinct(), "doc_id"
    )
    texts, toxic = sample_examples(labelled, docs, max_examples, max_bytes)
    return trainer.fit(texts, np.array(toxic, bool))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column with each text's toxicity, from 0 to 1, without a shuffle.

    Null texts and texts with no words are scored from the bias alone. A model trained on no examples always returns
    0.5. Texts are never truncated, identical texts get identical scores, and empty input returns an empty DataFrame.
    """
    return docs.withColumn("score", map_texts("text", model.score, "double"))


def _split_normalized_words(texts: pa.Array) -> Words:
    words = split_words(texts)
    return words._replace(
        distinct=add_boundary_markers(
            pc.utf8_trim(pc.utf8_lower(words.distinct), string.punctuation)
        )
    )


def _score(leanings: np.ndarray, bias: float, texts: pa.Array) -> pa.Array:
    words = _split_normalized_words(texts)
    per_word = np.zeros((2, len(words.distinct)))
    for word_ids, hashes in char_ngrams(words.distinct, SUBWORD_SIZES, HASH_BITS):
        per_word += [
            np.bincount(word_ids, values, len(words.distinct))
            for values in (leanings.take(hashes), None)
        ]
    logit_sums, n_subwords = (
        np.bincount(words.rows, values[words.codes], len(texts)) for values in per_word
    )
    return pa.array(sigmoid(logit_sums / np.maximum(n_subwords, 1) + bias))


class Batch:
    """A mini-batch stored as two sparse matrices: texts by words, and words by the batch's ``subwords``."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray):
        vocab, self.codes, rows = _split_normalized_words(texts)
        word_ids, hashes, counts = count_ngrams(vocab, SUBWORD_SIZES, HASH_BITS)
        subwords, inverse = np.unique(
            np.repeat(hashes, counts).astype(np.int32), return_inverse=True
        )
        self.toxic = toxic.astype(int)
        self.subwords = subwords
        self.rows = rows
        self.slots = inverse.astype(np.int32)
        self.lengths = np.bincount(word_ids, counts, len(vocab)).astype(np.int32)
        self.sizes = np.maximum(
            np.bincount(rows, self.lengths[self.codes], len(texts)), 1
        )

    def gradients(
        self,
        vectors: np.ndarray,
        output: np.ndarray,
        bias: np.ndarray,
        class_weights: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the cross-entropy gradients for the subword logits, output weights and bias.

        A subword's embedding gradient is its logit gradient times ``output @ CONTRAST``.
        """
        probabilities = sigmoid(
            self._averages(vectors @ (output @ CONTRAST)) + bias @ CONTRAST
        )
        errors = (probabilities - self.toxic) * class_weights[self.toxic]
        subword_grads = self._shares(errors).astype(vectors.dtype)
        return (
            subword_grads,
            np.outer(subword_grads @ vectors, CONTRAST),
            errors.sum() * CONTRAST,
        )

    def _averages(self, values: np.ndarray) -> np.ndarray:
        """Mean-pool per-subword values into one value per text."""
        per_word = np.zeros(len(self.lengths))
        has_subwords = self.lengths > 0
        per_word[has_subwords] = np.add.reduceat(
            values.take(self.slots), self._starts()[has_subwords]
        )
        return (
            np.bincount(self.rows, per_word.take(self.codes), len(self.sizes))
            / self.sizes
        )

    def _shares(self, values: np.ndarray) -> np.ndarray:
        """Backpropagate per-text values to the subwords. This is the transpose of :meth:`_averages`."""
        per_word = np.bincount(
            self.codes, (values / self.sizes).take(self.rows), len(self.lengths)
        )
        return np.bincount(
            self.slots, np.repeat(per_word, self.lengths), len(self.subwords)
        )

    def bags(self) -> Iterator[np.ndarray]:
        """Yield each text's subword hashes, which may contain duplicates."""
        starts = self._starts()
        for codes in map(
            np.unique,
            np.split(
                self.codes, np.searchsorted(self.rows, np.arange(1, len(self.sizes)))
            ),
        ):
            yield self.subwords.take(
                self.slots.take(concat_ranges(starts[codes], self.lengths[codes]))
            )

    def _starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths


def _subword_log_likelihood_ratios(
    batches: list[Batch], class_sizes: np.ndarray
) -> np.ndarray:
    """Return each subword hash's log-likelihood ratio (LLR) for association between its presence and the label."""
    doc_freqs = np.zeros((2, 2**HASH_BITS), np.min_scalar_type(class_sizes.sum()))
    for batch in batches:
        for hashes, label in zip(batch.bags(), batch.toxic):
            doc_freqs[label][hashes] += 1
    seen = np.flatnonzero(doc_freqs.any(axis=0))
    sizes = class_sizes[:, None]
    llrs = np.zeros(2**HASH_BITS, np.float32)
    for observed in (doc_freqs[:, seen], sizes - doc_freqs[:, seen]):
        expected = observed.sum(axis=0) * sizes / max(1, sizes.sum())
        llrs[seen] += (
            observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
        ).sum(axis=0)
    return llrs
