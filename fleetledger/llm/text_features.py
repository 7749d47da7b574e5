"""Language-agnostic features that separate prose from menus, all-caps text, symbols, repetition, spam and gibberish."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetledger.llm.batches import utf8_bytes
from fleetledger.llm.lexicon import LEXICAL_FEATURES, Lexicon
from fleetledger.llm.words import split_words

PROSE_PUNCTUATION = ".,;:'\"()-?"
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "prose_marks": PROSE_PUNCTUATION,
    "symbols": "".join(
        char for char in string.punctuation if char not in PROSE_PUNCTUATION
    ),
    "line_ends": "\n",
}
WORD_RATIO_FEATURES = (
    "short_words",
    "long_words",
    "letterless_words",
    "stutters",
    "top_word",
    "repeated_pairs",
)
FEATURES = (
    *BYTE_CLASSES,
    *WORD_RATIO_FEATURES,
    "repeated_lines",
    "word_length",
    "length",
    "brevity",
    *LEXICAL_FEATURES,
)

SHORT_WORD, LONG_WORD = 3, 15


def extract_text_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Ratios are square-root transformed to spread out small values."""
    data, offsets = utf8_bytes(texts)
    histograms = np.array(
        [
            np.bincount(text_bytes, minlength=256)
            for text_bytes in np.split(data, offsets[1:-1])
        ]
    )
    n_bytes = np.maximum(np.diff(offsets), 1)
    byte_counts = [
        histograms[:, list(chars.encode())].sum(axis=1)
        for chars in BYTE_CLASSES.values()
    ]

    vocab, codes, rows = words = split_words(texts)
    lengths = pc.utf8_length(vocab).to_numpy()
    has_letter = pc.match_substring_regex(vocab, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    word_features = np.stack(
        (
            has_letter & (lengths <= SHORT_WORD),
            lengths >= LONG_WORD,
            ~has_letter,
            lengths,
        ),
        axis=1,
    )
    ids_by_text = np.split(
        codes.astype(np.int64), np.searchsorted(rows, np.arange(1, len(texts)))
    )
    *word_counts, n_chars, n_words = np.array(
        [_word_counts(word_ids, word_features) for word_ids in ids_by_text]
    ).T

    inv_n_words = 1 / np.maximum(n_words, 1)
    ratios = np.vstack(
        (
            byte_counts / n_bytes,
            word_counts * inv_n_words,
            _repeated_line_bytes(texts) / n_bytes,
        )
    )
    length_features = (
        np.log1p(n_chars * inv_n_words),
        np.log1p(n_words),
        (1 + n_words) ** -0.5,
    )
    return np.vstack(
        (np.sqrt(ratios), *length_features, lexicon.describe(texts, words))
    ).T.astype(np.float32)


def _word_counts(ids: np.ndarray, word_features: np.ndarray) -> tuple:
    """Return one text's ``WORD_RATIO_FEATURES`` counts, followed by its total word length and word count."""
    unique_ids, counts = np.unique(ids, return_counts=True)
    n_short, n_long, n_letterless, n_chars = counts @ word_features[unique_ids]
    bigrams = np.sort(ids[:-1] * len(word_features) + ids[1:])
    adjacent_dups = np.count_nonzero(ids[1:] == ids[:-1])
    bigram_dups = np.count_nonzero(bigrams[1:] == bigrams[:-1])
    return (
        n_short,
        n_long,
        n_letterless,
        adjacent_dups,
        counts.max(initial=0),
        bigram_dups,
        n_chars,
        len(ids),
    )


def _repeated_line_bytes(texts: pa.Array) -> np.ndarray:
    """Count the bytes in each text's duplicate lines, excluding first occurrences."""
    lines_by_text = (
        text.split(b"\n") for text in texts.cast(pa.large_binary()).to_pylist()
    )
    return np.array(
        [sum(map(len, lines)) - sum(map(len, set(lines))) for lines in lines_by_text]
    )
