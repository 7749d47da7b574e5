"""Word tokenization and character n-gram hashing for a batch of texts, using flat arrays."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetledger.llm.batches import utf8_bytes

# Words are separated by ASCII whitespace only.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Number of characters processed at a time when hashing n-grams.
WINDOW = 2**18

# 2**32 divided by the golden ratio, the standard constant for multiplicative hashing.
HASH_FACTOR = np.uint32(0x9E3779B1)


class Words(NamedTuple):
    """Dictionary-encoded words in text order: word i is ``distinct[codes[i]]`` and belongs to text ``rows[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def split_words(texts: pa.Array) -> Words:
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    rows = np.repeat(np.arange(len(texts)), token_lists.value_lengths().to_numpy())
    return Words(
        encoded.dictionary, encoded.indices.to_numpy()[non_empty], rows[non_empty]
    )


def add_boundary_markers(texts: pa.Array, mark: str = " ") -> pa.Array:
    """Wrap each text in ``mark`` so that its prefix and suffix produce distinct n-grams."""
    marker = pa.scalar(mark, texts.type)
    separator = pa.scalar("", texts.type)
    return pc.binary_join_element_wise(marker, texts, marker, separator)


def char_ngrams(
    texts: pa.Array, sizes: range, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and ``bits``-bit hash of every character n-gram, one window at a time."""
    code_points = np.frombuffer(
        utf8_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.uint32), pc.utf8_length(texts).to_numpy()
    )
    for start in range(0, len(code_points), WINDOW):
        rows = text_indices[start : start + WINDOW]
        hashes = np.full(len(rows), HASH_FACTOR)
        ngram_rows, ngram_hashes = [], []
        for size in range(1, sizes.stop):
            last_chars = slice(start + size - 1, start + size - 1 + WINDOW)
            count = len(code_points[last_chars])
            hashes = (
                hashes[:count] ^ (hashes[:count] >> 15) ^ code_points[last_chars]
            ) * HASH_FACTOR
            if size in sizes:
                within_text = rows[:count] == text_indices[last_chars]
                ngram_rows.append(rows[:count][within_text])
                ngram_hashes.append(hashes[within_text] >> (32 - bits))
        yield np.concatenate(ngram_rows), np.concatenate(ngram_hashes)


def count_ngrams(
    texts: pa.Array, sizes: range, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and count of each text's distinct n-grams, sorted by text index and hash."""
    key_type = np.uint32 if len(texts) <= 2 ** (32 - bits) else np.uint64
    keys = np.empty(0, key_type)
    counts = np.empty(0, np.int64)
    for rows, hashes in char_ngrams(texts, sizes, bits):
        new_keys, new_counts = np.unique(
            rows.astype(key_type, copy=False) << bits | hashes, return_counts=True
        )
        if len(keys):
            new_keys, inverse = np.unique(
                np.concatenate((keys, new_keys)), return_inverse=True
            )
            new_counts = np.bincount(
                inverse, np.concatenate((counts, new_counts))
            ).astype(np.int64)
        keys, counts = new_keys, new_counts
    return (
        (keys >> bits).astype(np.intp),
        (keys & (2**bits - 1)).astype(np.intp),
        counts,
    )
