"""Word shingling, MinHash signatures and exact Jaccard similarity for near-duplicate detection."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fleetledger.llm.batches import (
    iter_text_chunks,
    lengths_to_offsets,
    build_struct_array,
)
from fleetledger.llm.words import HASH_FACTOR, split_words

SIGNATURE_TOKENS = 128
TOKEN_DTYPE = np.dtype("<u2")
SKETCH_TYPE = "size long, digest binary, signature binary"

# One odd multiplier per MinHash value. Multiplying by an odd number permutes the 32-bit integers.
PERMUTATIONS = (
    np.random.default_rng(0).integers(
        2**32, size=(SIGNATURE_TOKENS, 1), dtype=np.uint32
    )
    | 1
)

# 2**64 divided by the golden ratio.
WIDE_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)

# Number of shingles processed per block when computing signatures and intersection sizes.
BLOCK_SIZE = 2048


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts are similar if the Jaccard index of their sets of ``words``-word shingles is at least ``threshold``."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as a ``(numerator, denominator)`` pair."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes.

        A text shorter than the shingle size produces one shingle, and a text with no words produces an empty set.
        """
        return (
            shingles
            for chunk in iter_text_chunks(texts)
            for shingles in self._sets_of_chunk(chunk)
        )

    def listed(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set as a list of longs."""
        sets = list(self.sets(texts))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, sets))),
            np.concatenate(sets).view(np.int64),
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return the size, content digest and MinHash signature of each text's shingle set."""
        sets = list(self.sets(texts))
        return build_struct_array(
            size=pa.array(map(len, sets), pa.int64()),
            digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            signature=pa.array(map(_minhash_signature, sets), pa.binary()),
        )

    def holds(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Compare two text arrays element-wise and return whether each pair meets the threshold."""
        pairs = zip(self.sets(left_texts), self.sets(right_texts))
        counts = [
            (len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b))
            for a, b in pairs
        ]
        intersection_sizes, size_sums = np.array(counts, np.int64).reshape(-1, 2).T
        return pa.array(intersection_sizes >= self._least_common(size_sums))

    def among(self, texts: Sequence[str]) -> np.ndarray:
        """Return a boolean matrix marking which texts are similar to which others. The input size must be bounded."""
        sets = list(self.sets(pa.array(texts, pa.large_string())))
        sizes = np.array([len(shingles) for shingles in sets])
        return _intersection_sizes(sets) >= self._least_common(sizes[:, None] + sizes)

    def _least_common(self, size_sums: np.ndarray) -> np.ndarray:
        """Return the minimum intersection size for a match, using integers so pairs exactly at the threshold pass."""
        numerator, denominator = self.ratio
        return -(size_sums * -numerator // (numerator + denominator))

    def _sets_of_chunk(self, texts: pa.Array) -> list[np.ndarray]:
        vocab, codes, rows = split_words(pc.ascii_lower(texts))
        word_bytes = vocab.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

        # Zero-pad each text so shingles never cross text boundaries and a short text still fills one shingle.
        padding = self.words - 1
        length = len(codes) + padding * len(texts)
        padded_hashes = np.zeros(length + padding, np.uint64)
        padded_hashes[np.arange(len(codes)) + padding * rows] = hashes[codes]
        shingles = np.zeros(length, np.uint64)
        for offset in range(self.words):
            shingles = (
                shingles ^ (shingles >> 32) ^ padded_hashes[offset : offset + length]
            ) * WIDE_HASH_FACTOR

        bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
        starts = bounds[:-1] + padding * np.arange(len(texts))
        n_words = np.diff(bounds)
        counts = np.maximum(n_words - padding, n_words > 0)
        return [
            _deduplicate_sorted(shingles[start : start + count])
            for start, count in zip(starts, counts)
        ]


def count_signature_matches(signatures: Sequence[bytes]) -> np.ndarray:
    """Return a matrix counting matching MinHash values for each pair of signatures. The input size must be bounded."""
    minhashes = (
        np.frombuffer(b"".join(signatures), TOKEN_DTYPE)
        .reshape(-1, SIGNATURE_TOKENS)
        .T.copy()
    )
    return (minhashes[:, :, None] == minhashes[:, None, :]).sum(axis=0, dtype=np.uint8)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))


def _minhash_signature(shingles: np.ndarray) -> bytes:
    """Return the MinHash signature: a 16-bit hash of the minimum shingle under each permutation."""
    hashes32 = (shingles >> 32).astype(np.uint32) | 1
    minhashes = np.full(SIGNATURE_TOKENS, 2**32 - 1, np.uint32)
    for start in range(0, len(hashes32), BLOCK_SIZE):
        np.minimum(
            minhashes,
            (PERMUTATIONS * hashes32[start : start + BLOCK_SIZE]).min(axis=1),
            out=minhashes,
        )
    return (minhashes * HASH_FACTOR >> 16).astype(TOKEN_DTYPE).tobytes()


def _intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose.

    Only shingles that occur in multiple sets are included, so the diagonal does not hold the set sizes.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    set_ids = np.repeat(
        np.arange(len(sets), dtype=np.int32), [len(shingle_set) for shingle_set in sets]
    )[order]
    is_duplicate = np.concatenate(([False], np.diff(shingles[order]) == 0, [False]))
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1
    intersection_sizes = np.zeros((len(sets), len(sets)), np.int32)
    for start in range(0, columns.max(initial=-1) + 1, BLOCK_SIZE):
        block = slice(*np.searchsorted(columns, (start, start + BLOCK_SIZE)))
        incidence = np.zeros((len(sets), columns[block][-1] + 1 - start), np.float32)
        incidence[set_ids[block], columns[block] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int32)
    return intersection_sizes
