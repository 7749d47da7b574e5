"""Bloom filters for pre-filtering a scan so that only candidate rows are shuffled.

Each key sets ``NUM_HASHES`` bits in a single 64-bit word. A filter is built as a DataFrame of its non-zero words, then
folded to at most ``max_bytes`` and broadcast. An undersized filter passes more false positives to the exact check
downstream, but never produces false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.frames import row_key, unpack_row, pack_row
from fleetledger.scale.keyed import lookup, aggregate_by_key
from fleetledger.sources.folders import materialize

MAX_FILTER_BYTES = 32 * 2**20
NUM_HASHES = 4

# Filter bits per key. Few keys are duplicated, so the duplicate-key filter needs fewer bits.
BITS_PER_KEY = 32
DUPLICATE_BITS_PER_KEY = 8


@dataclass(frozen=True)
class BloomFilter:
    words: Broadcast
    n_words: int

    def might_hold(self, key: Column | str) -> Column:
        """Test whether ``key`` may be in the filter. False positives are possible, false negatives are not."""
        words = self.words

        def lookup_words(word_indices: pa.Array) -> pa.Array:
            return pa.array(words.value[word_indices.to_numpy()])

        word_index, mask = _word_index_and_mask(key, self.n_words)
        return F.arrow_udf(lookup_words, "long")(word_index).bitwiseAND(mask) == mask


def build_key_filter(
    df: DataFrame, key: str, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Build a Bloom filter of all values of ``key``. ``df`` is read twice, so it should be materialized."""
    n_words = _num_words_for_bits(df.count() * BITS_PER_KEY)
    return _fold_and_broadcast(
        df.select(*_word_index_and_mask(key, n_words)).toDF("place", "bits"),
        n_words,
        max_bytes,
    )


def build_duplicate_key_filter(
    df: DataFrame, key: str, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Build a Bloom filter of the values of ``key`` that occur more than once. ``df`` should be materialized.

    Tasks track which bits were set at least once and at least twice. Words are merged before and after the shuffle, so
    even a hot key covering a third of the table shuffles only one word per batch.
    """
    n_rows = df.count()
    word_index, mask = _word_index_and_mask(
        key, _num_words_for_bits(n_rows * BITS_PER_KEY)
    )
    schema = "place long, once long, twice long"
    words = df.select(
        word_index.alias("place"),
        mask.alias("once"),
        F.lit(0).cast("long").alias("twice"),
    )
    partial = words.mapInArrow(_merge_words, schema)
    merged = (
        partial.repartition("place")
        .sortWithinPartitions("place")
        .mapInArrow(_merge_words, schema)
    )
    duplicates = merged.where("twice <> 0").selectExpr("place", "twice AS bits")
    return _fold_and_broadcast(
        duplicates, _num_words_for_bits(n_rows * DUPLICATE_BITS_PER_KEY), max_bytes
    )


def prefilter_texts(keys_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` for each ``row_key`` in ``keys_df``, plus a few false positives.

    ``keys_df`` should be materialized. No text is shuffled.
    """
    return docs.select("doc_id", "text").where(
        build_key_filter(keys_df, "row_key").might_hold(row_key())
    )


def join_texts(keys_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` onto the materialized ``keys_df`` by ``row_key``, pre-filtering the texts before the shuffle."""
    # A materialized key has nullable fields. An implicit cast in the join would shuffle the texts a second time.
    join_key = row_key().cast(keys_df.schema["row_key"].dataType).alias("row_key")
    texts = prefilter_texts(keys_df, docs).select(join_key, "text")
    return texts.dropDuplicates(["row_key"]).join(keys_df, "row_key")


def semi_join_docs(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids_df``. Regardless of its size, few other texts are shuffled."""
    ids = materialize(ids_df.select(F.col("doc_id").cast("long")))
    candidates = docs.where(
        build_key_filter(ids, "doc_id").might_hold(F.col("doc_id").cast("long"))
    )
    return candidates.join(ids.hint("shuffle_hash"), "doc_id", "left_semi")


def filter_kept_docs(
    docs: DataFrame, duplicates: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the documents not in ``duplicates``, plus one row for each ``row_key`` that it marks as ``kept``.

    The Bloom filter contains only keys with a row to drop, so most kept rows skip the shuffle, as non-duplicates do.
    False positives are all retained, including repeated rows.
    """
    key_stats = aggregate_by_key(
        duplicates, ["row_key"], kept="bool_or(kept)", n_rows="count(*)"
    )
    affected_keys = materialize(key_stats.where("n_rows > int(kept)").drop("n_rows"))
    is_candidate = build_key_filter(affected_keys, "row_key", max_bytes).might_hold(
        "row_key"
    )
    rows = docs.select(pack_row(), row_key())
    retained = materialize(
        lookup(rows.where(is_candidate), affected_keys, ["row_key"]).where(
            "kept IS NOT FALSE"
        )
    )
    deduplicated = retained.where("kept").dropDuplicates(["row_key"])
    false_positives = retained.where("kept IS NULL")
    return (
        unpack_row(rows.where(~is_candidate))
        .union(unpack_row(deduplicated))
        .union(unpack_row(false_positives))
    )


def _num_words_for_bits(n_bits: int) -> int:
    """Return a word count for ``n_bits``. It is a power of two, so a filter can be folded to any smaller one."""
    return 2 ** (n_bits // 64).bit_length()


def _word_index_and_mask(key: Column | str, n_words: int) -> tuple[Column, Column]:
    """Return the key's word index (from the low bits of its hash) and bit mask (from the high bits)."""
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("long")
    mask = F.lit(0)
    for i in range(NUM_HASHES):
        mask = mask.bitwiseOR(
            F.call_function(
                "shiftleft", one, F.shiftright(key_hash, 58 - 6 * i).bitwiseAND(63)
            )
        )
    return key_hash.bitwiseAND(n_words - 1), mask


def _fold_and_broadcast(words: DataFrame, n_words: int, max_bytes: int) -> BloomFilter:
    n_words = min(n_words, 2 ** max(0, max_bytes.bit_length() - 4))
    folded = (
        words.groupBy(F.col("place").bitwiseAND(n_words - 1))
        .agg(F.bit_or("bits"))
        .toArrow()
    )
    dense = np.zeros(n_words, np.int64)
    dense[folded[0].to_numpy()] = folded[1].to_numpy()
    return BloomFilter(words.sparkSession.sparkContext.broadcast(dense), n_words)


def _merge_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge words with the same index within each batch.

    The last word is carried over to the next batch, so sorted input is fully merged.
    """
    names = ["place", "once", "twice"]
    carry = np.empty((3, 0), np.int64)
    for batch in filter(len, batches):
        words = np.hstack((carry, [column.to_numpy() for column in batch.columns]))
        words = words[:, np.argsort(words[0])]
        word_index, once, twice = words
        stride = 1
        while len(left := np.flatnonzero(word_index[stride:] == word_index[:-stride])):
            right = left + stride
            twice[right] |= twice[left] | (once[right] & once[left])
            once[right] |= once[left]
            stride *= 2
        yield pa.record_batch(
            list(words[:, np.flatnonzero(word_index[1:] != word_index[:-1])]), names
        )
        carry = words[:, -1:]
    yield pa.record_batch(list(carry), names)
