"""Two-pass exact deduplication: a Bloom filter finds candidate duplicate hashes, and only their rows are shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.bloom import (
    MAX_FILTER_BYTES,
    build_duplicate_key_filter,
    filter_kept_docs,
)
from fleetledger.llm.frames import row_key
from fleetledger.llm.words import WHITESPACE_PATTERN
from fleetledger.scale.keyed import lookup, aggregate_by_key
from fleetledger.sources.folders import materialize


def find_exact_duplicates(
    docs: DataFrame,
    normalized_text: Column | None = None,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key`` for each document.

    Documents are duplicates if their ``normalized_text`` is equal. It defaults to the text with ASCII whitespace
    removed, so null, empty and blank texts form one group. Exactly one row per group is kept, even among identical
    rows: the one with the most characters, with ties broken by lowest id (nulls last). Other columns are ignored.
    Texts are hashed in full regardless of length, and empty input gives empty output.

    ``max_filter_bytes`` limits the broadcast Bloom filter. It affects how many rows are shuffled, never the result.
    """
    dedup_key = (
        F.regexp_replace("text", WHITESPACE_PATTERN, "")
        if normalized_text is None
        else normalized_text
    )
    digests = materialize(
        docs.select(
            "doc_id",
            row_key(),
            F.unhex(F.sha2(F.coalesce(dedup_key, F.lit("")), 256)).alias("digest"),
            F.zeroifnull(F.length("text")).alias("n_chars"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    is_candidate = build_duplicate_key_filter(
        digests, "digest", max_filter_bytes
    ).might_hold("digest")
    candidates = digests.where(is_candidate)
    best_expr = "min(struct(-n_chars, doc_id IS NULL, doc_id, row_id))"
    with_group_stats = lookup(
        candidates,
        aggregate_by_key(candidates, ["digest"], size="count(*)", best=best_expr),
        ["digest"],
    )

    def select_output(
        df: DataFrame, keep_id: str, group_size: str, kept: str
    ) -> DataFrame:
        result_exprs = (
            f"{keep_id} AS keep_id",
            f"{group_size} AS group_size",
            f"{kept} AS kept",
        )
        return df.selectExpr(
            "doc_id", *result_exprs, "lower(hex(digest)) AS text_sha256", "row_key"
        )

    unique_docs = select_output(digests.where(~is_candidate), "doc_id", "1L", "true")
    return unique_docs.union(
        select_output(with_group_stats, "best.doc_id", "size", "row_id = best.row_id")
    )


def drop_exact_duplicates(
    docs: DataFrame, normalized_text: Column | None = None
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, with all their columns."""
    return filter_kept_docs(
        docs, find_exact_duplicates(docs, normalized_text).where("group_size > 1")
    )
