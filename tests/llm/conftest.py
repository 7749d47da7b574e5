"""Tokenizer and edge-case corpus fixtures shared by the corpus tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from fleetledger.llm import tokens
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus, with_conflicting_columns


@pytest.fixture(scope="session")
def encoder() -> tokens.WholeTokenEncoder:
    return tokens.load_encoder()


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes text to token ids with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], tokens.DEFAULT_TOKENIZER_FILE))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(create_corpus(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return create_corpus(spark, [])
