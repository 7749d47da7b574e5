"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the table directory. All stages except the last return
input rows unmodified. Each output is written to Parquet and read back, so losing an executor requires recomputing at
most part of one stage.

No stage truncates text, and empty input produces empty output. IDs may be null or duplicated. Extra columns may have
any name: they pass through the first four stages and are ignored by the last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm import exact_copies, language, mixing, near_copies, packing, tokens
from fleetledger.llm.batches import configure_arrow_batch_size
from fleetledger.llm.jobs import MIX_REPEATS, MIX_VOLUME, MIX_WEIGHTS
from fleetledger.scale.sizing import spread
from fleetledger.sources.folders import short_lived_tables
from fleetledger.sources.store import Store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on ``lang`` and drop texts with no letters or a top language probability below 0.5.

    Null and empty texts are dropped. If no row has a ``lang``, no language is known and all rows are dropped. Rows with
    a null ``lang`` are classified by their text like any other, and duplicate rows are kept or dropped together.
    """
    configure_arrow_batch_size(spark)
    return language.filter_by_language_score(docs, language.train_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the lowest ID. Null is treated as empty."""
    return exact_copies.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest ID in each connected component.

    Texts are connected if their five-word shingle sets have a similarity of at least 0.8. Texts without words are kept.
    """
    configure_arrow_batch_size(spark)
    return near_copies.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count.

    Upsampled rows keep their ID, and null is treated as its own source. Null and empty texts add no words but are
    sampled like any other. Duplicate rows are counted separately, and ties are broken by hash.
    """
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, MIX_WEIGHTS), MIX_VOLUME, MIX_REPEATS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token ``ids`` and its position in a sequence.

    Null or empty texts yield only the end token, long texts are chunked, and duplicate rows are packed separately.
    """
    configure_arrow_batch_size(spark)
    return packing.pack_shuffled(docs, tokens.load_encoder()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each output is written to a table named after its stage, under ``target`` or a new location in the shared folder.
    A stage's temporary tables are deleted once its output is complete. Rerunning with the same target runs only the
    missing stages, and is rejected if the input documents differ.
    """
    store = Store(spark, sf_dir)
    docs = store.read("documents")
    results = store.output(target, "corpus_pipeline")
    for name, stage in STAGES:
        if not results.has(name):
            with short_lived_tables(spark):
                results.write(**{name: stage(spark, spread(docs), sf_dir)})
        docs = results.read(name)
    return docs
