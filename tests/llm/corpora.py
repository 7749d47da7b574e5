"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)

# Names that operators use for intermediate or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "row row_key row_id id size Score kept label lane copies digest n_tokens spans features a.b".split()
PASSTHROUGH_VALUE = "passed through"


def words(num_words: int, seed: int, alphabet: str = "abcdefghij") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int, alphabet: str = "abcdefghij") -> str:
    return " ".join(words(num_words, seed, alphabet))


def make_doc(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "aa",
    source: str | None = "web",
) -> dict:
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": source}


LONG_TEXT = generate_text(400_000, 0)

EDGE_CASE_ROWS = [
    make_doc(1, None),
    make_doc(2, ""),
    make_doc(3, " \t\n\x0b\x0c\r", source=None),
    make_doc(4, "12 345 !?", lang=None),
    make_doc(5, LONG_TEXT, source="books"),
    make_doc(6, LONG_TEXT + " and a different end", source="books"),
    make_doc(7, generate_text(60, 1)),
    make_doc(7, generate_text(60, 1)),
    make_doc(7, generate_text(60, 2)),
    make_doc(8, generate_text(60, 1)),
    make_doc(9, generate_text(60, 1).replace(" ", "  ", 3), source="Web"),
    make_doc(None, generate_text(60, 2), lang=None, source=None),
    make_doc(None, generate_text(40, 3, "üößžñ日本語"), lang="bb"),
    make_doc(None, None, None, None),
    make_doc(-(2**63), "x" * 50_000),
    make_doc(2**63 - 1, "one word\x00 😀", lang="bb", source="é"),
]


def create_corpus(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), DOCUMENT_SCHEMA))


def create_corpus_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return create_corpus(
        spark, (make_doc(doc_id, text) for doc_id, text in enumerate(texts))
    )


def create_vector_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    schema = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        "*", *(F.lit(PASSTHROUGH_VALUE).alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_columns_pass_through(
    result_df: DataFrame, rows: list[dict], *added_cols: str
) -> None:
    """Assert that every column of the edge-case corpus appears exactly once and only ``added_cols`` were overwritten."""
    passthrough_cols = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in added_cols
    ]
    assert sorted(result_df.columns) == sorted(
        [*DOCUMENT_SCHEMA.names, *passthrough_cols, *added_cols]
    )
    assert {row[name] for row in rows for name in passthrough_cols} == {
        PASSTHROUGH_VALUE
    }
