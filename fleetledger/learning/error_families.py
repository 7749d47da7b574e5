"""Clustering of error messages by word similarity, without hand-written patterns.

Uses greedy k-means++ seeding in rounds (Bahmani et al., 2012), with Jaccard similarity between word sets. Each round
samples candidates from the word sets not yet covered by a centre, weighted by distance to the nearest centre and by
message count. It then computes each candidate's similarity gain over all word sets and keeps the best as centres.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.texts import error_words
from fleetledger.scale.keyed import aggregate_by_key
from fleetledger.sources.folders import materialize

CANDIDATES_PER_ROUND = 48

# A word set at least this similar to a centre is treated as the same message template and cannot start a new family.
SIMILARITY_THRESHOLD = 0.5

# Candidates below this fraction of the round's best gain are deferred, since a later round may find better ones.
MIN_GAIN = 1 / 8

Words = Sequence[str]


def cluster_errors(job_history: DataFrame, max_families: int) -> DataFrame:
    """Assign each distinct error containing words a ``family``, with its ``exemplar`` and the ``similarity`` to it."""
    counts_df = aggregate_by_key(
        job_history.where("error IS NOT NULL"), ["error"], n_rows="count(*)"
    )
    errors_df = materialize(counts_df.withColumn("words", error_words("error"))).where(
        "size(words) > 0"
    )
    centres = _fit_cluster_centres(
        materialize(aggregate_by_key(errors_df, ["words"], n_texts="count(*)")),
        max_families,
    )
    family_expr = (
        "int(array_position(similarities, array_max(similarities))) - 1 AS family"
    )
    clustered_df = materialize(
        errors_df.withColumn("similarities", _centre_similarities(centres)).selectExpr(
            *errors_df.columns, family_expr
        )
    )
    exemplars_df = aggregate_by_key(
        clustered_df,
        ["family"],
        top="min_by(struct(error, words), struct(-n_rows, error))",
    )
    similarity_expr = "size(array_intersect(words, top.words)) / size(array_union(words, top.words)) AS similarity"
    # Safe to broadcast: there are at most max_families exemplars.
    joined_df = clustered_df.join(F.broadcast(exemplars_df), "family")
    return joined_df.selectExpr(
        "error", "n_rows", "family", "top.error AS exemplar", similarity_expr
    )


def _fit_cluster_centres(word_sets: DataFrame, max_families: int) -> list[Words]:
    """Add at least one centre per round until all word sets are covered or ``max_families`` is reached."""
    centres: list[Words] = []
    while len(centres) < max_families:
        scored_df = word_sets.withColumn(
            "served", F.zeroifnull(F.array_max(_centre_similarities(centres)))
        )
        # Weighted sampling without replacement. Random values are derived from hashes to keep it deterministic.
        uniform_expr = f"(shiftrightunsigned(xxhash64(words, {len(centres)}), 11) + 1) / pow(2, 53)"
        sampling_key = F.expr(f"-ln({uniform_expr}) / (n_texts * pow(1 - served, 2))")
        uncovered_df = scored_df.where(F.col("served") < SIMILARITY_THRESHOLD)
        candidates = [
            row.words
            for row in uncovered_df.orderBy(sampling_key, "words")
            .limit(CANDIDATES_PER_ROUND)
            .collect()
        ]
        if not candidates:
            break
        similarities_df = scored_df.select(
            "n_texts",
            "served",
            F.posexplode(_centre_similarities(candidates)).alias("draw", "offer"),
        )
        # Scale gains to integers so the result does not depend on summation order.
        gains_df = aggregate_by_key(
            similarities_df,
            ["draw"],
            gain="sum(n_texts * ceil(1e6 * greatest(offer - served, 0)))",
        )
        centres += _select_diverse_centres(candidates, dict(gains_df.collect()))
    return centres[:max_families]


def _select_diverse_centres(
    candidates: Sequence[Words], gains: dict[int, int]
) -> list[Words]:
    """Select the highest-gain candidates, skipping any similar enough to a better one to cover the same messages."""
    selected = []
    gain_threshold = MIN_GAIN * max(gains.values())
    for idx in sorted(gains, key=lambda idx: (-gains[idx], idx)):
        words = set(candidates[idx])
        is_dissimilar = all(
            len(words.intersection(centre))
            < SIMILARITY_THRESHOLD / 2 * len(words.union(centre))
            for centre in selected
        )
        if is_dissimilar and gains[idx] >= gain_threshold:
            selected.append(candidates[idx])
    return selected


def _centre_similarities(centres: Sequence[Words]) -> Column:
    """Return an array of Jaccard similarities between the ``words`` column and each centre."""

    def jaccard(centre: Column) -> Column:
        return (F.size("words") + F.size(centre)) / F.size(
            F.array_union("words", centre)
        ) - 1

    centres_array = F.from_json(F.lit(json.dumps(centres)), "array<array<string>>")
    return F.transform(centres_array, jaccard)
