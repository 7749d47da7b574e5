"""Wu-Manber (1994) multi-pattern matching over an integer alphabet."""

import numpy as np

from fleetledger.llm.batches import concat_ranges
from fleetledger.llm.words import HASH_FACTOR

# Number of symbols per block, capped at the pattern length.
BLOCK_SIZE = 3

# Bounds on log2 of the shift table size. Within them, the table has about eight slots per pattern block.
TABLE_BITS = (12, 24)

# The text is split into segments of this many positions, which are scanned in lockstep.
SEGMENT_LENGTH = 128


class PatternIndex:
    """An index of the ``length``-symbol patterns at ``starts``. Duplicates form one pattern with several source offsets.

    The shift table maps each block to the distance the search can skip before that block could align with a pattern.
    Patterns are bucketed by the hash of their last block, and sorted within a bucket by the hash of their prefix.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, length: int):
        self.symbols = symbols
        self.length = length
        self.block = min(length, BLOCK_SIZE)
        self.positions_visited = 0
        prefix_length = length - self.block
        bits = int(np.clip((8 * len(symbols)).bit_length(), *TABLE_BITS))
        self.unused_bits = 32 - bits
        self.shifts = np.full(
            2**bits, prefix_length + 1, np.min_scalar_type(prefix_length + 1)
        )
        for offset in range(prefix_length + 1):
            self.shifts[
                _hash_windows(symbols, starts + offset, self.block) >> self.unused_bits
            ] = (prefix_length - offset)

        keys = self._keys(symbols, starts)
        order = np.argsort(keys, kind="stable")
        self.sources = starts[order].astype(np.int32)
        is_duplicate = self._agree(symbols, self.sources[1:], self.sources[:-1])
        self.bounds = np.flatnonzero(
            np.concatenate(([True], ~is_duplicate, [True]))
        ).astype(np.int32)
        self.keys = keys[order][self.bounds[:-1]]

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping matches."""
        candidates = self._suspects(text)
        keys = self._keys(text, candidates)
        left, right = (
            np.searchsorted(self.keys, keys, side) for side in ("left", "right")
        )
        starts = np.repeat(candidates, right - left)
        patterns = concat_ranges(left, right - left)
        is_match = self._agree(text, starts, self.sources[self.bounds[patterns]])
        return starts[is_match], patterns[is_match]

    def sources_of(self, patterns: np.ndarray) -> np.ndarray:
        """Return all start offsets of the given patterns in the indexed symbols."""
        patterns = np.unique(patterns)
        return self.sources[
            concat_ranges(
                self.bounds[patterns], self.bounds[patterns + 1] - self.bounds[patterns]
            )
        ]

    def _suspects(self, text: np.ndarray) -> np.ndarray:
        """Return candidate match positions: those not skipped by a shift whose last block may end a pattern."""
        n_positions = len(text) - self.length + 1
        starts = np.arange(0, n_positions, SEGMENT_LENGTH)
        stops = np.minimum(starts + SEGMENT_LENGTH, n_positions)
        candidates = [starts[:0]]
        while len(starts):
            self.positions_visited += len(starts)
            shifts = self.shifts[
                _hash_windows(text, starts + self.length - self.block, self.block)
                >> self.unused_bits
            ]
            candidates.append(starts[shifts == 0])
            starts = starts + np.maximum(shifts, 1)
            starts, stops = starts[in_bounds := starts < stops], stops[in_bounds]
        return np.concatenate(candidates)

    def _keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        prefix_length = self.length - self.block
        return _hash_windows(symbols, starts + prefix_length, self.block).astype(
            np.uint64
        ) << 32 | _hash_windows(symbols, starts, prefix_length)

    def _agree(
        self, text: np.ndarray, starts: np.ndarray, sources: np.ndarray
    ) -> np.ndarray:
        is_equal = np.ones(len(starts), bool)
        for offset in range(self.length):
            is_equal &= text[starts + offset] == self.symbols[sources + offset]
        return is_equal


def _hash_windows(symbols: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.full(len(starts), HASH_FACTOR)
    for offset in range(length):
        hashes = (hashes ^ (hashes >> 15) ^ symbols[starts + offset]) * HASH_FACTOR
    return hashes
