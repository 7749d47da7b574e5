"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.batches import (
    iter_text_chunks,
    clean_text,
    map_texts,
    build_struct_array,
)
from fleetledger.llm.frames import with_struct_fields
from fleetledger.llm.training import sample_examples, fingerprint, softmax
from fleetledger.llm.words import WINDOW, count_ngrams, add_boundary_markers

UNDETERMINED = "und"
LETTER = r"\p{L}"

NGRAM_SIZES = range(1, 4)
HASH_BITS = 18

# Every nth example of each language is held out from training and used for calibration.
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(0.05, 20, 121)

# The hashed n-grams of one text and their TF-IDF values.
SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with per-coordinate learning rates and an elastic net (McMahan et al., 2013)."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self, vectors: Sequence[SparseVector], classes: np.ndarray, n_classes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit the model and return each n-gram's slot and each slot's class weights. Zero-weight n-grams share slot 0."""
        is_present = np.zeros(2**HASH_BITS, bool)
        for ngrams, _ in vectors:
            is_present[ngrams] = True
        ngram_to_row = np.cumsum(is_present) - 1
        z_sums, sq_grad_sums = np.zeros((2, is_present.sum(), n_classes), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for example in rng.permutation(len(vectors)):
                ngrams = ngram_to_row[vectors[example][0]]
                values = vectors[example][1]
                z = z_sums[ngrams]
                sq_grad_sum = sq_grad_sums[ngrams]
                weights = self._leader(z, sq_grad_sum)
                error = softmax(values @ weights)
                error[classes[example]] -= 1
                gradient = np.outer(values, error)
                new_sq_grad_sum = sq_grad_sum + gradient**2
                z_sums[ngrams] = (
                    z
                    + gradient
                    - (np.sqrt(new_sq_grad_sum) - np.sqrt(sq_grad_sum))
                    / self.alpha
                    * weights
                )
                sq_grad_sums[ngrams] = new_sq_grad_sum
        nonzero_rows = np.flatnonzero((np.abs(z_sums) > self.l1).any(axis=1))
        slots = np.zeros(2**HASH_BITS, np.int32)
        slots[np.flatnonzero(is_present)[nonzero_rows]] = np.arange(
            1, len(nonzero_rows) + 1
        )
        return slots, np.vstack(
            (
                np.zeros(n_classes),
                self._leader(z_sums[nonzero_rows], sq_grad_sums[nonzero_rows]),
            )
        )

    def _leader(self, z: np.ndarray, sq_grad_sum: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the past linearised losses plus both penalties; zero where ``|z| <= l1``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(sq_grad_sum)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. Its size is bounded by ``2 ** HASH_BITS`` n-grams times the number of languages."""

    languages: list[str]
    idf: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> pa.StructArray:
        predicted = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            probs = softmax(
                _logits(_tf_idf(texts, self.idf), self.slots, self.weights)
                / self.temperature
            )
            valid_rows = np.flatnonzero(pc.match_substring_regex(texts, LETTER))
            predicted[valid_rows], score[valid_rows] = probs[valid_rows].argmax(
                axis=1
            ), probs[valid_rows].max(axis=1)
        return build_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(predicted),
            score=score,
        )


def train_language_model(
    docs: DataFrame,
    max_examples: int = 4000,
    max_bytes: int = 16 * 2**20,
    max_languages: int = 1000,
    learner: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a language classifier on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all such rows. The regression and its temperature are fitted on a sample
    balanced across languages, with at most ``max_examples`` distinct, untruncated texts and ``max_bytes`` in total.
    Every language gets at least one text, regardless of length. If ``lang`` has more than ``max_languages`` values,
    only those with the most distinct texts are used, and a warning is issued.
    """
    is_valid = clean_text("text").rlike(LETTER) & F.col("lang").isNotNull()
    labelled_docs = docs.where(is_valid).select(
        "text", F.col("lang").alias("label"), *fingerprint()
    )
    idf = _inverse_document_frequencies(
        labelled_docs.select(clean_text("text").alias("text"))
    )
    texts, labels = sample_examples(
        labelled_docs, docs, max_examples, max_bytes, max_languages
    )
    languages = sorted(set(labels))
    classes = np.array([languages.index(label) for label in labels], int)
    vectors = [
        vector
        for chunk in iter_text_chunks(texts, WINDOW)
        for vector in _tf_idf(chunk, idf)
    ]

    held_out = np.zeros(len(classes), bool)
    for language in range(len(languages)):
        held_out[
            np.flatnonzero(classes == language)[
                CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE
            ]
        ] = True
    slots, weights = learner.fit(
        [vectors[row] for row in np.flatnonzero(~held_out)],
        classes[~held_out],
        len(languages),
    )
    logits = _logits([vectors[row] for row in np.flatnonzero(held_out)], slots, weights)
    return LanguageModel(
        languages, idf, slots, weights, fit_temperature(logits, classes[held_out])
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score``, based only on each row's full text.

    The result is ``und`` and 0 if the text is null or has no letters, or if the model had no training examples. Ties go
    to the language that sorts first. Long texts are processed in windows without truncation, duplicate rows get the
    same prediction, and empty input gives empty output. Existing columns with these names are replaced. No shuffle is
    required.
    """
    return with_struct_fields(
        docs, map_texts("text", model.predict, "lang_pred string, score double", WINDOW)
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose language is identified with a probability of at least ``min_score``. No columns are added."""
    prediction = map_texts(
        "text", model.predict, "lang_pred string, score double", WINDOW
    )
    return docs.where(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def fit_temperature(logits: np.ndarray, classes: np.ndarray) -> float:
    """Return the softmax temperature that minimises cross-entropy on held-out examples, or 1 if there are none.

    Applies label smoothing equivalent to one example. Otherwise an error-free sample would push confidence to 100%.
    """
    if not len(classes):
        return 1.0
    smoothing = 1 / (len(classes) + 2)
    targets = (
        np.eye(logits.shape[1])[classes] * (1 - smoothing) + smoothing / logits.shape[1]
    )
    losses = [
        -(targets * np.log(softmax(logits / temperature) + 1e-300)).sum()
        for temperature in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmin(losses)])


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return count_ngrams(
        add_boundary_markers(pc.utf8_lower(texts)), NGRAM_SIZES, HASH_BITS
    )


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> list[SparseVector]:
    """Return an L2-normalised TF-IDF vector for each text, using log-scaled term frequencies."""
    rows, ngrams, counts = _ngrams(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[ngrams]
    offsets = np.searchsorted(rows, np.arange(1, len(texts)))
    vectors = zip(np.split(ngrams.astype(np.int32), offsets), np.split(values, offsets))
    return [
        (indices, weights / np.linalg.norm(weights)) for indices, weights in vectors
    ]


def _logits(
    vectors: Sequence[SparseVector], slots: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return np.array(
        [
            values @ weights.take(slots.take(ngrams), axis=0)
            for ngrams, values in vectors
        ]
    )


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute smoothed IDF per n-gram hash. Pre-aggregates per partition and collects at most one row per hash."""
    doc_count_index = 2**HASH_BITS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(doc_count_index + 1, np.int64)
        for texts in (
            chunk
            for batch in batches
            for chunk in iter_text_chunks(batch["text"], WINDOW)
        ):
            np.add.at(counts, _ngrams(texts)[1], 1)
            counts[doc_count_index] += len(texts)
        yield pa.record_batch(
            {"ngram": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    totals = (
        docs.select("text")
        .mapInArrow(count_partition, "ngram long, texts long")
        .groupBy("ngram")
        .sum("texts")
        .toArrow()
    )
    frequencies = np.zeros(doc_count_index + 1)
    frequencies[totals[0].to_numpy()] = totals[1].to_numpy()
    return (
        1
        + np.log(
            (1 + frequencies[doc_count_index]) / (1 + frequencies[:doc_count_index])
        )
    ).astype(np.float32)
