"""Lossless blocking by prefix filtering for dense groups of sets that share most shingles, such as templated pages.

With shingles ordered rarest first, the overlap of two sets is bounded by the number of shingles from their first shared
one onwards. A set therefore only needs comparing with sets that share one of its rarest shingles and are small enough
(Xiao et al., 2008). Pages with enough unique words produce no candidate pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.llm.batches import map_texts
from fleetledger.llm.shingles import JaccardSimilarity
from fleetledger.scale.keyed import lookup, aggregate_by_key
from fleetledger.sources.folders import materialize


def build_candidate_blocks(sets: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Assign sets to blocks so that any two similar sets with different labels share a block.

    ``sets`` holds each set's ``id``, ``label``, ``size`` and ``text``. Returns rows of ``node`` (the blocking key),
    ``id``, ``label`` and ``size``. The cost is proportional to the total number of shingles.
    """
    shingle_col = F.explode(map_texts("text", similarity.listed, "array<long>")).alias(
        "node"
    )
    shingles = materialize(sets.select("id", "label", "size", shingle_col))
    shingle_stats = aggregate_by_key(
        shingles, ["node"], uses="count(*)", mixed="min(label) < max(label)"
    )
    shared_shingles = lookup(
        shingles,
        materialize(shingle_stats.where("mixed").drop("mixed")),
        ["node"],
        "inner",
    )

    # "room" is the maximum size of a matching set, assuming this is the rarest shingle the two sets share.
    numerator, denominator = similarity.ratio
    suffix_length = (
        F.row_number()
        .over(Window.partitionBy("id").orderBy(F.desc("uses"), F.desc("node")))
        .cast("long")
    )
    max_match_size = F.expr(f"rest * {numerator + denominator} DIV {numerator} - size")
    prefix_shingles = shared_shingles.withColumn("rest", suffix_length).where(
        f"rest * {denominator} >= size * {numerator}"
    )
    candidates = materialize(
        prefix_shingles.select(
            "node", "id", "label", "size", max_match_size.alias("room")
        )
    )

    # The smaller set of a similar pair always satisfies its own size bound.
    min_sizes = aggregate_by_key(
        candidates.where("room >= size"), ["node"], least="min(size)"
    )
    return (
        lookup(candidates, min_sizes, ["node"], "inner")
        .where("room >= least")
        .drop("room", "least")
    )
