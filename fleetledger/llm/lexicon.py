"""Lexical features based on word and character-trigram frequencies in trusted texts and in the whole corpus.

Words and trigrams are hashed and counted separately for two folds. Each text's features use the out-of-fold counts,
which prevents a trusted text from leaking into its own features.
"""

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetledger.llm.batches import iter_text_chunks, clean_text, utf8_bytes
from fleetledger.llm.words import Words, char_ngrams, add_boundary_markers, split_words

HASH_BITS = 16

# Axes: fold, term type (word or trigram), hash.
COUNTS_SHAPE = (2, 2, 2**HASH_BITS)

# Surprise measures how rare a term is in trusted texts; contrast measures its frequency there relative to the corpus.
LEXICAL_FEATURES = (
    "word_surprise",
    "word_contrast",
    "trigram_surprise",
    "trigram_contrast",
)


@dataclass(frozen=True)
class Lexicon:
    """Log-scale ``LEXICAL_FEATURES`` values by fold and hash, centred so the average trusted text scores 0."""

    values: np.ndarray

    @classmethod
    def of_counts(cls, trusted: np.ndarray, corpus: np.ndarray) -> "Lexicon":
        def safe_total(counts: np.ndarray) -> np.ndarray:
            return np.maximum(counts.sum(axis=-1, keepdims=True), 1)

        expected = corpus * (safe_total(trusted) / safe_total(corpus))
        values = np.stack(
            (-np.log(trusted + 0.5), np.log((trusted + 1) / (expected + 1)))
        )
        values -= (values * trusted).sum(axis=-1, keepdims=True) / safe_total(trusted)
        return cls(
            values.transpose(2, 0, 1, 3)
            .reshape(len(LEXICAL_FEATURES), 2, -1)
            .astype(np.float32)
        )

    def describe(self, texts: pa.Array, words: Words) -> np.ndarray:
        """Return the mean of each feature for each text. A text without words gets 0, the trusted average."""
        word_hashes, word_indices, trigram_hashes = _hash_words_and_trigrams(
            words.distinct
        )
        out_of_fold_indices = (1 - _assign_folds(texts))[words.rows] * len(
            word_hashes
        ) + words.codes

        def sum_by_text(word_values: np.ndarray) -> np.ndarray:
            return np.bincount(
                words.rows, np.ravel(word_values).take(out_of_fold_indices), len(texts)
            )

        def sum_trigrams_by_text(values: np.ndarray) -> np.ndarray:
            return sum_by_text(
                [
                    np.bincount(
                        word_indices, fold.take(trigram_hashes), len(word_hashes)
                    )
                    for fold in values
                ]
            )

        n_words = np.maximum(np.bincount(words.rows, minlength=len(texts)), 1)
        n_trigrams = np.maximum(
            sum_by_text([np.bincount(word_indices, minlength=len(word_hashes))] * 2), 1
        )
        word_features = [
            sum_by_text(values.take(word_hashes, axis=1)) / n_words
            for values in self.values[:2]
        ]
        return np.array(
            [
                *word_features,
                *(
                    sum_trigrams_by_text(values) / n_trigrams
                    for values in self.values[2:]
                ),
            ]
        )


def build_lexicon(trusted: DataFrame, corpus: DataFrame) -> Lexicon:
    """Build a lexicon from both inputs' full ``text``. Pre-aggregates per partition and collects one row per hash."""
    return Lexicon.of_counts(_count_hashes(trusted), _count_hashes(corpus))


def _count_hashes(docs: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(COUNTS_SHAPE)
        for texts in (
            chunk for batch in batches for chunk in iter_text_chunks(batch["text"])
        ):
            local_counts += count_chunk(texts)
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(local_counts),
                "uses": local_counts[local_counts > 0].astype(np.int64),
            }
        )

    partial_counts = docs.select(clean_text("text").alias("text")).mapInArrow(
        count_partition, "cell long, uses long"
    )
    flat_indices, totals = partial_counts.groupBy("cell").sum("uses").toArrow().columns
    counts = np.zeros(COUNTS_SHAPE)
    counts.flat[flat_indices.to_numpy()] = totals.to_numpy()
    return counts


def count_chunk(texts: pa.Array) -> np.ndarray:
    vocabulary, codes, rows = split_words(texts)
    word_hashes, word_indices, trigram_hashes = _hash_words_and_trigrams(vocabulary)
    fold_counts = np.bincount(
        _assign_folds(texts)[rows] * len(vocabulary) + codes,
        minlength=2 * len(vocabulary),
    ).reshape(2, -1)
    n_buckets = COUNTS_SHAPE[-1]
    return np.array(
        [
            (
                np.bincount(word_hashes, n, n_buckets),
                np.bincount(trigram_hashes, n[word_indices], n_buckets),
            )
            for n in fold_counts
        ]
    )


def _assign_folds(texts: pa.Array) -> np.ndarray:
    data, offsets = utf8_bytes(texts)
    return np.array([zlib.crc32(text) % 2 for text in np.split(data, offsets[1:-1])])


def _hash_words_and_trigrams(
    vocabulary: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes, each trigram's word index, and trigram hashes, ignoring case and surrounding punctuation."""
    normalized_words = add_boundary_markers(
        pc.utf8_trim(pc.utf8_lower(vocabulary), string.punctuation)
    )
    word_indices, trigram_hashes = np.hstack(
        [
            np.empty((2, 0), np.intp),
            *char_ngrams(normalized_words, range(3, 4), HASH_BITS),
        ]
    )
    return (
        np.bincount(word_indices, trigram_hashes, len(vocabulary)).astype(np.intp)
        % 2**HASH_BITS,
        word_indices,
        trigram_hashes,
    )
