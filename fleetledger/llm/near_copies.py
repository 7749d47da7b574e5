"""Near-duplicate detection: cluster documents by the connected components of their shingle similarity graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.batches import map_texts
from fleetledger.llm.bloom import filter_kept_docs
from fleetledger.llm.chosen_path import Forest, find_spanning_edges
from fleetledger.llm.frames import row_key, with_struct_fields
from fleetledger.llm.shingles import SKETCH_TYPE, JaccardSimilarity
from fleetledger.scale.graphs import connected_components
from fleetledger.scale.keyed import lookup, aggregate_by_key
from fleetledger.sources.folders import materialize


def find_near_copies(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    recall: float = 0.999,
    leaf_size: int = 256,
) -> DataFrame:
    """Cluster near-duplicate documents and mark one row per cluster to keep.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``, ``class_size`` and ``row_key``.

    ASCII letters are lowercased before comparison. Each cluster is identified by its minimum ``doc_id`` (nulls last),
    and exactly one row with that id is kept, even among duplicate rows. A text that is null or has no words has no
    shingles and forms a singleton cluster. Long texts are not truncated. Other columns are ignored, and empty input
    produces empty output.

    Identical shingle sets are deduplicated first, followed by a chosen-path similarity join. Every edge is verified on
    the full sets. A pair exactly at the threshold is found with probability at least ``recall``, and much higher if
    its texts are more similar or outside a dense group. Nodes of up to ``leaf_size`` sets are compared exhaustively.
    """
    forest = Forest.for_recall(similarity.threshold, recall, leaf_size)
    sketched = with_struct_fields(
        docs.select("doc_id", row_key(), "text"),
        map_texts("text", similarity.sketch, SKETCH_TYPE),
    )
    sketches = materialize(
        sketched.drop("text").withColumn("id", F.monotonically_increasing_id())
    )
    non_empty = sketches.where("size > 0")

    representative_expr = "min(struct(struct(doc_id IS NULL AS unnamed, doc_id, id) AS first, id, row_key, size, signature))"
    distinct_sets = materialize(
        aggregate_by_key(
            non_empty, ["digest"], n_docs="count(*)", row=representative_expr
        ).select("digest", "n_docs", "row.*")
    )
    edges = materialize(
        find_spanning_edges(distinct_sets, docs, similarity, forest).withColumn(
            "corpus", F.lit(0)
        )
    )
    roots = materialize(
        connected_components(edges, ["corpus"]).selectExpr("node AS id", "root")
    )

    sets_with_root = distinct_sets.join(roots, "id", "left").withColumn(
        "root", F.coalesce("root", "id")
    )
    clusters = aggregate_by_key(
        sets_with_root, ["root"], class_size="sum(n_docs)", first="min(first)"
    )
    clustered = lookup(
        non_empty,
        lookup(sets_with_root.select("digest", "root"), clusters, ["root"]),
        ["digest"],
    )

    def select_output(
        df: DataFrame, component_id: str, kept: str, class_size: str
    ) -> DataFrame:
        cluster_exprs = (
            f"{component_id} AS component_id",
            f"{kept} AS kept",
            f"{class_size} AS class_size",
        )
        return df.selectExpr("doc_id", "size AS n_shingles", *cluster_exprs, "row_key")

    empty_docs = select_output(sketches.where("size = 0"), "doc_id", "true", "1L")
    return select_output(
        clustered, "first.doc_id", "id = first.id", "class_size"
    ).union(empty_docs)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    recall: float = 0.999,
) -> DataFrame:
    """Return the rows that :func:`find_near_copies` marks as kept, with all their columns."""
    return filter_kept_docs(
        docs, find_near_copies(docs, similarity, recall).where("class_size > 1")
    )
