"""Tests comparing token counts and IDs with the tokenizers library."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fleetledger.llm import tokens
from tests.llm.corpora import EDGE_CASE_ROWS, assert_columns_pass_through
from tests.support import rows_of

EDGE_CASE_FRAGMENTS = [
    *"'st md1٣.é日😀\n\t\x00\x1c\x85  ​́",
    "re",
    "ll",
    "ve",
    "  ",
    " the",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map("".join),
    min_size=1,
    max_size=5,
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
def test_ids_and_counts_match_tokenizers_library(encoder, library_ids, texts):
    chunk = pa.array(["skipped", *texts], pa.large_string())[1:]
    expected = list(map(library_ids, texts))
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(chunk).to_pylist()
    ] == expected
    assert encoder.count(chunk).to_pylist() == list(map(len, expected))


def test_tokens_do_not_cross_document_boundaries(encoder, library_ids):
    texts = ["it'", "s we'l", "l ", "be<|endof", "text|> ", " ", "", "a"]
    assert encoder.count(pa.array(texts)).to_pylist() == [
        len(library_ids(text)) for text in texts
    ]


def test_whole_token_lookup_excludes_tokens_unreachable_by_merges(tmp_path):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], tokens.DEFAULT_TOKENIZER_FILE).read_text(
            encoding="utf-8"
        )
    )
    vocabulary = {
        token: n
        for n, token in enumerate([*sorted(ByteLevel.alphabet()), "bc", "ab", "abc"])
    }
    config["model"] |= {
        "vocab": vocabulary,
        "merges": [["b", "c"], ["a", "b"], ["ab", "c"]],
    }
    (path := tmp_path / "tiny.json").write_text(
        json.dumps(config | {"added_tokens": []})
    )
    encoder = tokens.load_encoder(path)
    assert {
        token
        for token in encoder.whole_tokens["pretoken"].to_pylist()
        if len(token) > 1
    } == {b"ab", b"bc"}
    assert (
        encoder.count(pa.array(["abc"])).to_pylist()
        == [len(Tokenizer.from_file(str(path)).encode("abc"))]
        == [2]
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        tokens.load_encoder(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_handles_edge_case_rows_and_empty_input(
    odd_docs, no_docs, encoder, library_ids
):
    result_df = tokens.count_tokens(odd_docs, encoder)
    actual = rows_of(result_df)
    assert [row["n_tokens"] for row in actual] == [
        len(library_ids(row["text"])) for row in EDGE_CASE_ROWS
    ]
    assert_columns_pass_through(result_df, actual, "n_tokens")
    assert tokens.count_tokens(no_docs, encoder).isEmpty()


def test_invalid_utf8_counts_as_replacement_characters(spark, encoder, library_ids):
    # The invalid 0xFF byte is intentional and simulates malformed crawl data.
    malformed_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert tokens.count_tokens(malformed_df, encoder).select("n_tokens").first()[
        0
    ] == len(library_ids("a�b"))
