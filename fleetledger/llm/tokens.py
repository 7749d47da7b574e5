"""Token counts and token ids of byte-level BPE, with a shortcut for pre-tokens that are whole tokens.

Being in the vocabulary does not make a string one token, since its merges may be overtaken by others. So each
vocabulary string is encoded alone once, before any text is read. Pre-tokens that were proven to give one token are then
looked up, and only the others are merged.
"""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fleetledger.llm.batches import map_texts, lengths_to_offsets
from fleetledger.llm.merges import BYTE_TO_CODE_POINT, TOKEN_ID_DTYPE, MergeTable
from fleetledger.llm.pretokens import PreTokenizer

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
ID_BYTES = TOKEN_ID_DTYPE.itemsize

# The rare pre-tokens with more bytes than this go to the library, whose merge queue copes with any length.
LONG_PRETOKEN = 48


@dataclass
class WholeTokenEncoder:
    """Gives the ids that the tokenizers library gives with ``add_special_tokens=False``, uncut and unpadded."""

    pre_tokenizer: PreTokenizer
    whole_tokens: pa.RecordBatch
    merges: MergeTable
    definition: str
    _library: Tokenizer | None = None

    def count(self, texts: pa.Array) -> pa.Array:
        """The number of tokens of each text."""
        encodings, choices, offsets = self._resolve(texts)
        lengths = pc.binary_length(encodings).to_numpy() // ID_BYTES
        return pa.array(np.diff(lengths_to_offsets(lengths[choices])[offsets]))

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, packed as little-endian unsigned 32-bit integers."""
        encodings, choices, offsets = self._resolve(texts)
        by_text = pa.LargeListArray.from_arrays(offsets, encodings.take(choices))
        return pc.binary_join(by_text, b"")

    def _resolve(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """A table of packed ids, each pre-token's entry in it, and where each text's pre-tokens start."""
        pretokens, offsets = self.pre_tokenizer.cut(texts)
        encoded = pretokens.cast(pa.large_binary()).dictionary_encode()
        entries = (
            pc.index_in(encoded.dictionary, self.whole_tokens["pretoken"])
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        is_long = pc.binary_length(encoded.dictionary).to_numpy() > LONG_PRETOKEN
        short = np.flatnonzero((entries < 0) & ~is_long)
        long = np.flatnonzero((entries < 0) & is_long)
        entries[np.concatenate((short, long))] = len(self.whole_tokens) + np.arange(
            len(short) + len(long)
        )
        merged = self.merges.apply(encoded.dictionary.take(short)), self._merge_long(
            encoded.dictionary.take(long)
        )
        encodings = pa.concat_arrays([self.whole_tokens["ids"], *merged])
        return encodings, entries[encoded.indices.to_numpy()], offsets

    def _merge_long(self, pretokens: pa.Array) -> pa.Array:
        if len(pretokens) and self._library is None:
            self._library = Tokenizer.from_str(self.definition)
        spelt = (
            pretoken.decode("latin-1").translate(BYTE_TO_CODE_POINT)
            for pretoken in pretokens.to_pylist()
        )
        ids = (
            [token.id for token in self._library.model.tokenize(pretoken)]
            for pretoken in spelt
        )
        return pa.array(
            [np.array(own, TOKEN_ID_DTYPE).tobytes() for own in ids], pa.binary()
        )


def load_encoder(path: str | Path | None = None) -> WholeTokenEncoder:
    """Load a JSON file of the tokenizers library, by default ``STANDARD_FILE`` in the folder ``$TOKENIZER_DIR``.

    The tokenizer travels with the tasks, so executors need no copy of the file.
    """
    path = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    definition = path.read_text(encoding="utf-8")
    parts = json.loads(definition)
    cutter = parts["pre_tokenizer"] or {}
    model = parts["model"]
    added = parts["added_tokens"]
    plain_cuts = cutter.get("type") == "ByteLevel" and cutter.get("use_regex", True)
    alters_text = parts["normalizer"] or cutter.get("add_prefix_space")
    alters_specials = any(
        token[option]
        for token in added
        for option in ("lstrip", "rstrip", "single_word")
    )
    alters_merges = any(
        map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
    )
    if (
        "merges" not in model
        or not plain_cuts
        or alters_text
        or alters_specials
        or alters_merges
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    library = Tokenizer.from_str(definition)
    specials = {token["content"]: token["id"] for token in added}
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    whole_tokens = _find_whole_tokens(library, specials)
    return WholeTokenEncoder(
        PreTokenizer(list(specials)),
        whole_tokens,
        MergeTable(model["vocab"], pairs),
        definition,
    )


def count_tokens(docs: DataFrame, encoder: WholeTokenEncoder) -> DataFrame:
    """Add ``n_tokens``, replacing a column of that name. Nothing is shuffled, and repeated rows each get their count.

    A null or empty text has 0 tokens, no text is cut short, and a special token's string in a text counts as one. No
    rows give no rows.
    """
    return docs.withColumn("n_tokens", map_texts("text", encoder.count, "long"))


def _find_whole_tokens(
    tokenizer: Tokenizer, specials: dict[str, int]
) -> pa.RecordBatch:
    """The bytes and the packed id of every vocabulary string that the merges turn into exactly itself."""
    model = tokenizer.model
    unspell = {letter: byte for byte, letter in BYTE_TO_CODE_POINT.items()}
    proven = {
        string.translate(unspell).encode("latin-1"): token_id
        for string, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
        if string not in specials
        and [token.id for token in model.tokenize(string)] == [token_id]
    }
    proven |= {string.encode(): token_id for string, token_id in specials.items()}
    packed = [token_id.to_bytes(ID_BYTES, "little") for token_id in proven.values()]
    return pa.record_batch(
        {
            "pretoken": pa.array(proven, pa.large_binary()),
            "ids": pa.array(packed, pa.binary()),
        }
    )
