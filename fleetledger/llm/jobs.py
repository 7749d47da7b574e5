"""Jobs that run the corpus operators on a folder of ``documents``, ``labels``, ``benchmark`` and ``embeddings``.

Each job returns a report of ids, metrics and digests. Call the underlying operator to get texts, spans or token ids.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm import (
    contamination,
    exact_copies,
    language,
    lexicon,
    mixing,
    near_copies,
    nearest,
    packing,
    personal_data,
    quality,
    tokens,
    toxicity,
    vector_codes,
    whitening,
)
from fleetledger.llm.bloom import semi_join_docs
from fleetledger.llm.shingles import JaccardSimilarity
from fleetledger.llm.vectors import quantize
from fleetledger.scale.keyed import lookup, aggregate_by_key
from fleetledger.scale.sizing import spread
from fleetledger.sources.folders import materialize
from fleetledger.sources.store import Source, Store

# Mix defaults: source weights (assigned round-robin), output size relative to the corpus, and maximum repeats.
MIX_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MIX_REPEATS = 2


def search_embeddings(
    spark: SparkSession,
    source: Source,
    k: int = 20,
    query_stride: int = 20,
    scale: float = 64.0,
) -> DataFrame:
    """Find the top k other vectors by integer inner product for each vector whose id is a multiple of the stride."""
    embeddings = Store(spark, source).read("embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", scale).alias("vector"))
    return nearest.top_k_search(
        vectors, vectors.where(F.col("vec_id") % query_stride == 0), k, skip_own_id=True
    )


def identify_languages(
    spark: SparkSession, source: Source, folds: int = 4, test_fold: int = 2
) -> DataFrame:
    """Predict every document's language with a model trained without the test fold."""
    docs = _read_documents(spark, source)
    held_out = _in_fold(folds, test_fold)
    model = language.train_language_model(docs.where(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", _held_out_flag(held_out), "lang_pred", "score"
    )


def mix_sources(
    spark: SparkSession,
    source: Source,
    weights: Sequence[float] = MIX_WEIGHTS,
    volume: float = MIX_VOLUME,
    max_repeats: int = MIX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Report how many words each document contributes to a weighted mix of the sources."""
    docs = _read_documents(spark, source)
    mix_plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, weights), volume, max_repeats, seed
    )
    return mix_plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def count_tokens(
    spark: SparkSession, source: Source, tokenizer: str | None = None, limit: int = 1024
) -> DataFrame:
    """Count every document's bytes and tokens, and flag those with more tokens than the limit."""
    token_counts = tokens.count_tokens(
        _read_documents(spark, source), tokens.load_encoder(tokenizer)
    )
    n_bytes_expr = "bigint(zeroifnull(octet_length(text))) AS n_bytes"
    return token_counts.selectExpr(
        "doc_id", n_bytes_expr, "n_tokens", f"n_tokens > {limit:d} AS over_limit"
    )


def find_exact_copies(spark: SparkSession, source: Source) -> DataFrame:
    """Group exact duplicates, ignoring whitespace differences, and select the longest document in each group."""
    return exact_copies.find_exact_duplicates(_read_documents(spark, source)).drop(
        "row_key"
    )


def pack_sequences(
    spark: SparkSession,
    source: Source,
    tokenizer: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Compute the layout that packs all documents into training sequences with a fixed number of tokens."""
    return packing.build_sequence_layout(
        _read_documents(spark, source), tokens.load_encoder(tokenizer), capacity, end_id
    )


def find_near_copies(
    spark: SparkSession, source: Source, words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Cluster near-duplicates transitively by word-shingle similarity, and keep the lowest id in each cluster."""
    return near_copies.find_near_copies(
        _read_documents(spark, source), JaccardSimilarity(words, threshold)
    ).drop("row_key")


def score_toxicity(
    spark: SparkSession,
    source: Source,
    folds: int = 3,
    test_fold: int = 1,
    threshold: float = 0.7,
) -> DataFrame:
    """Score every document for toxicity with a model trained without the test fold's labels."""
    docs = _read_documents(spark, source)
    held_out = _in_fold(folds, test_fold)
    model = toxicity.train_toxicity_model(
        docs, Store(spark, source).read("labels").where(~held_out)
    )
    return _select_predictions(
        toxicity.score_toxicity(docs, model), held_out, threshold
    )


def find_personal_data(
    spark: SparkSession, source: Source, min_score: float = personal_data.MIN_SCORE
) -> DataFrame:
    """Count and list the PII in each document: email and IP addresses, and card, phone and account numbers."""

    def format_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    detections = personal_data.find_personal_data(
        _read_documents(spark, source), min_score
    )
    count_exprs = (
        f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
        for kind in personal_data.BASE_KINDS
    )
    digest_expr = f"sha2({format_spans_sql('base')}, 256) AS base_sha256"
    spans_expr = f"{format_spans_sql('spans')} AS spans"
    return detections.withColumn(
        "base", F.expr("filter(spans, s -> s.base)")
    ).selectExpr("doc_id", *count_exprs, digest_expr, spans_expr)


def score_quality(
    spark: SparkSession,
    source: Source,
    folds: int = 5,
    test_fold: int = 0,
    threshold: float = 0.3,
) -> DataFrame:
    """Score every document for quality, training on the positive and unlabelled examples outside the test fold."""
    docs = _read_documents(spark, source)
    held_out = _in_fold(folds, test_fold)
    positives = (
        Store(spark, source).read("labels").where(~held_out).where("quality = 1")
    )
    train_lexicon = lexicon.build_lexicon(
        semi_join_docs(docs, positives), docs.where(~held_out)
    )
    features = materialize(
        quality.with_features(docs, train_lexicon).select("doc_id", "features")
    )
    model = quality.train_quality_model(
        features.join(positives, "doc_id", "left_semi"), features.where(~held_out)
    )
    return _select_predictions(
        quality.score_quality(features, model), held_out, threshold
    )


def whiten_embeddings(
    spark: SparkSession, source: Source, components: int = 4, scale: float = 256.0
) -> DataFrame:
    """Fit PCA whitening on the distinct integer vectors and report each vector's coordinates on the top components.

    A ``deviation`` that overflows a long is null; the underlying operator returns it with 38-digit precision.
    """
    vectors = _read_embeddings(spark, source, scale).select("vec_id", "vector")
    distinct_vectors = whitening.deduplicate_vectors(vectors)
    model = whitening.fit_whitening(distinct_vectors, components)
    coordinates = whitening.whiten(vectors, model).selectExpr(
        "vec_id", "deviation", "posexplode(whitened)"
    )
    return coordinates.select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        F.col("deviation").try_cast("long"),
        F.col("col").alias("whitened"),
        F.lit(model.explained).cast("array<double>")[F.col("pos")].alias("explained"),
        F.lit(whitening.identity_error(distinct_vectors, model)).alias(
            "identity_error"
        ),
    )


def find_contamination(
    spark: SparkSession, source: Source, window: int = 10
) -> DataFrame:
    """Count each document's words that overlap a benchmark n-gram, and the benchmark items it matches."""
    matches = contamination.find_contamination(
        _read_documents(spark, source), Store(spark, source).read("benchmark"), window
    )
    return matches.selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (so_far, span) -> so_far + span.end_word - span.first_word) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(spans) > 0 AS contaminated",
    )


def compress_embeddings(
    spark: SparkSession,
    source: Source,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: float = 1024.0,
) -> DataFrame:
    """Report each vector's product-quantisation code, its squared error, and the total error for its label.

    An error that overflows a long is null, as is any total that includes it or itself overflows.
    """
    encoded, quantizer = vector_codes.compress_vectors(
        _read_embeddings(spark, source, scale), parts, entries, rounds
    )
    codes = materialize(
        encoded.selectExpr(
            "vec_id", "lower(hex(code)) AS code", "error", "struct(label) AS class"
        )
    )
    label_errors = materialize(
        aggregate_by_key(
            codes,
            ["class"],
            label_error="IF(every(error IS NOT NULL), try_sum(error), NULL)",
        )
    )
    digest = hashlib.sha256(
        ",".join(map(str, quantizer.codebooks.ravel().tolist())).encode()
    ).hexdigest()
    return (
        lookup(codes, label_errors, ["class"])
        .drop("class")
        .withColumn("codebooks_sha256", F.lit(digest))
    )


def _read_embeddings(spark: SparkSession, source: Source, scale: float) -> DataFrame:
    embeddings = spread(Store(spark, source).read("embeddings"))
    return embeddings.select(
        "vec_id", "label", quantize("embedding", scale).alias("vector")
    )


def _read_documents(spark: SparkSession, source: Source) -> DataFrame:
    return spread(Store(spark, source).read("documents"))


def _in_fold(folds: int, fold: int) -> Column:
    """Check whether a row is in the given fold. A null id yields null, which excludes the row from training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def _held_out_flag(held_out: Column) -> Column:
    return F.coalesce(held_out, F.lit(False)).alias("held_out")


def _select_predictions(
    scored_docs: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_docs.select(
        "doc_id", _held_out_flag(held_out), "score", predicted.alias("predicted")
    )
