r"""Vectorized pre-tokenization for byte-level BPE, using array operations instead of a regular expression.

The splits match ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from fleetledger.llm.batches import utf8_bytes

UNKNOWN, LETTER, NUMBER, SYMBOL, SPACE = range(5)
NUM_CODE_POINTS = 0x110000

# English contraction suffixes, which are split off together with their apostrophe.
CONTRACTION_PATTERN = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


class PreTokenizer:
    """A pre-tokenizer matching the ``tokenizers`` library. Special tokens are never split and act as boundaries."""

    def __init__(self, special_tokens: Sequence[str]):
        self._specials = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._known_kinds = np.full(NUM_CODE_POINTS, UNKNOWN, np.uint8)
        self._ascii_kinds = self._kinds_of_points(np.arange(128)).tobytes() + bytes(128)

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of pre-tokens in text order, and each text's start offset in it plus a final end offset."""
        data, offsets = utf8_bytes(texts)
        raw_bytes = data.tobytes()
        special_spans = list(self._special_spans(texts, raw_bytes, offsets))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        is_boundary[[endpoint for span in special_spans for endpoint in span]] = True

        char_classes = self._kinds_of_bytes(data, raw_bytes)
        is_start = is_boundary.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split off the last whitespace character before other text, and attach it to that text if it is a plain space.
        is_space = char_classes == SPACE
        last_space_idx = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
        )
        is_start[last_space_idx + 1] = data[last_space_idx] != ord(" ")
        while (is_continuation := data[last_space_idx] & 0xC0 == 0x80).any():
            last_space_idx -= is_continuation
        is_start[last_space_idx] = True

        for start, end in map(re.Match.span, CONTRACTION_PATTERN.finditer(raw_bytes)):
            if (
                is_start[start]
                and not is_boundary[start + 1]
                and not is_boundary[end - 1]
            ):
                is_start[start + 1], is_start[end] = False, True
        for start, end in special_spans:
            is_start[start + 1 : end] = False

        split_offsets = np.flatnonzero(is_start).astype(np.int64, copy=False)
        pretokens = pa.LargeStringArray.from_buffers(
            len(split_offsets) - 1, pa.py_buffer(split_offsets), pa.py_buffer(raw_bytes)
        )
        return pretokens, np.searchsorted(split_offsets, offsets)

    def _special_spans(
        self, texts: pa.Array, raw_bytes: bytes, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        if self._specials:
            pattern = re.compile(self._specials.encode())
            for row in np.flatnonzero(pc.match_substring_regex(texts, self._specials)):
                yield from map(
                    re.Match.span,
                    pattern.finditer(raw_bytes, offsets[row], offsets[row + 1]),
                )

    def _kinds_of_bytes(self, data: np.ndarray, raw_bytes: bytes) -> np.ndarray:
        """Return the character class of the code point that each byte belongs to."""
        char_classes = np.frombuffer(
            bytearray(raw_bytes.translate(self._ascii_kinds)), np.uint8
        )
        non_ascii_idx = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii_idx].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_classes[non_ascii_idx] = self._kinds_of_points(code_points)[
            np.cumsum(data[non_ascii_idx] >= 0xC0) - 1
        ]
        return char_classes

    def _kinds_of_points(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points. Cache misses use ``tokenizers``, whose Unicode version may differ from Python's."""
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        samples = {LETTER: "a", NUMBER: "1", SYMBOL: "!"}
        for code_point in np.unique(
            code_points[self._known_kinds[code_points] == UNKNOWN]
        ):
            matching_classes = (
                char_class
                for char_class, sample in samples.items()
                if len(split(sample + chr(code_point))) == 1
            )
            self._known_kinds[code_point] = next(matching_classes, SPACE)
        return self._known_kinds[code_points]
