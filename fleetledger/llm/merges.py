"""Vectorised BPE merges over batches of short pre-tokens."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from fleetledger.llm.batches import lengths_to_offsets, concat_ranges, utf8_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to code points starting at U+0100.
UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
BYTE_TO_CODE_POINT = {
    byte: 0x100 + index for index, byte in enumerate(UNPRINTABLE_BYTES)
}

# Ids are ordered by frequency, so most pair lookups have both ids below this. Their ranks are cached in a dense matrix.
COMMON_IDS = 1024


class MergeTable:
    """The merge rules of a byte-level vocabulary in rank order, with a sorted index for looking up pairs."""

    def __init__(self, vocabulary: Mapping[str, int], pairs: Sequence[Sequence[str]]):
        self.byte_ids = np.array(
            [vocabulary[chr(byte).translate(BYTE_TO_CODE_POINT)] for byte in range(256)]
        )
        merge_rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        left_ids, right_ids, self.results = (
            np.array(merge_rules, np.int64).reshape(-1, 3).T
        )
        self.never = len(pairs)
        keys = np.append(left_ids << 32 | right_ids, np.iinfo(np.int64).max)
        self.sorted_ranks = np.argsort(keys)
        self.sorted_keys = keys[self.sorted_ranks]
        self.common_ranks = (
            self._search(*np.indices((COMMON_IDS, COMMON_IDS))).astype(np.int32).ravel()
        )

    def apply(self, pretokens: pa.Array) -> pa.Array:
        """Encode each pre-token as packed token ids. Runtime is quadratic in the pre-token length.

        Pre-tokens with the same number of symbols are batched into a matrix. Each row merges its leftmost lowest-rank
        pair and moves to the next narrower matrix, or is finished if it has no mergeable pair.
        """
        data, offsets = utf8_bytes(pretokens)
        symbols = self.byte_ids[data]
        starts = offsets[:-1]
        n_bytes = np.diff(offsets)
        counts = n_bytes.copy()
        max_width = n_bytes.max(initial=0)
        active = np.empty(0, np.intp)
        matrix = np.empty((0, max_width), np.int64)
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero(n_bytes == width)
            columns = np.arange(width)
            active = np.concatenate((active, new_rows))
            matrix = np.concatenate((matrix, symbols[starts[new_rows, None] + columns]))
            ranks = np.full(matrix.shape, self.never, np.int32)
            ranks[:, :-1] = self._ranks(matrix[:, :-1], matrix[:, 1:])
            merge_positions = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(active)), merge_positions]

            done = min_ranks == self.never
            symbols[starts[active[done], None] + columns], counts[active[done]] = (
                matrix[done],
                width,
            )
            active = active[~done]
            matrix = matrix[~done]
            merge_positions = merge_positions[~done]
            matrix = np.where(
                columns[:-1] < merge_positions[:, None], matrix[:, :-1], matrix[:, 1:]
            )
            matrix[np.arange(len(active)), merge_positions] = self.results[
                min_ranks[~done]
            ]
        ids = symbols[concat_ranges(starts, counts)].astype(TOKEN_ID_DTYPE)
        output_offsets = lengths_to_offsets(counts * TOKEN_ID_DTYPE.itemsize).astype(
            np.int32
        )
        return pa.Array.from_buffers(
            pa.binary(),
            len(counts),
            [None, pa.py_buffer(output_offsets), pa.py_buffer(ids)],
        )

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        ranks = self.common_ranks.take(left_ids * COMMON_IDS + right_ids, mode="clip")
        is_rare = np.maximum(left_ids, right_ids) >= COMMON_IDS
        ranks[is_rare] = self._search(left_ids[is_rare], right_ids[is_rare])
        return ranks

    def _search(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        keys = left_ids << 32 | right_ids
        positions = np.searchsorted(self.sorted_keys, keys)
        return np.where(
            self.sorted_keys[positions] == keys,
            self.sorted_ranks[positions],
            self.never,
        )
