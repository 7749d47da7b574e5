"""Chosen Path set similarity join (Christiani, Pagh and Sivertsen, 2018), limited to the edges needed for clustering.

Each tree node derives MinHash positions from its path and routes each of its sets to a child based on the signature
tokens at those positions, so similar sets tend to reach the same nodes. Large nodes are split again and small ones are
compared pairwise. Enough independent trees are built for a pair at the threshold to collide with the target recall.

Candidate pairs are never materialized. Four optimizations avoid quadratic work on large groups of near-duplicates:

- Each member of an oversized node is first compared with one central leader. Verified matches share a ``label`` and
  are not compared with each other again.
- Signatures reduce each small node to clusters of candidates, and the clusters of all trees are pooled, so a text is
  shuffled about once instead of once per tree.
- A pool that is still large, such as pages from one template, is split losslessly by blocking on rare shingles.
- The remaining comparisons are split into tiles of bounded size, and each tile emits only a spanning forest.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.llm.batches import iter_sorted_groups
from fleetledger.llm.bloom import prefilter_texts, join_texts
from fleetledger.llm.rare_shingles import build_candidate_blocks
from fleetledger.llm.shingles import (
    SIGNATURE_TOKENS,
    TOKEN_DTYPE,
    JaccardSimilarity,
    count_signature_matches,
)
from fleetledger.scale.hot_keys import find_hot_keys
from fleetledger.scale.keyed import lookup, union_by_name, aggregate_by_key
from fleetledger.scale.numbering import expand_range
from fleetledger.sources.folders import materialize

# Tree levels descended per step (one shuffle each), and the maximum number of steps per tree.
TOKENS_PER_STEP = 4
MAX_STEPS = 7

# Target for the expected number of child nodes shared by a pair at the threshold.
SHARED_CHILDREN = 1.5

# Fraction of the false-negative budget allocated to signature screening. The rest is allocated to the trees.
SCREENING_SHARE = 0.001

# Texts per half tile in the exact comparison. A text counts as one extra for every SHINGLES_PER_TEXT shingles.
TILE_TEXTS = 768
SHINGLES_PER_TEXT = 512

# A pool is split if its minority-label entries would fill more than this many half tiles.
LARGE_POOL = 2

ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class Forest:
    """Tree parameters, and the minimum number of matching signature tokens for a pair to be compared exactly."""

    trees: int
    branches: int
    least_agreement: int
    leaf_size: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, leaf_size: int) -> "Forest":
        """Return the smallest forest that finds a pair at the threshold with probability ``recall``, even at max depth.

        The nodes shared by a pair form a branching process whose rate depends on the number of matching tokens.
        """
        if not 0 < recall < 1:
            raise ValueError("recall must lie between 0 and 1")
        n, miss_budget = SIGNATURE_TOKENS, 1 - recall
        pmf = np.array(
            [
                math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
                for k in range(n + 1)
            ]
        )
        min_matches = int(
            np.searchsorted(np.cumsum(pmf), miss_budget * SCREENING_SHARE)
        )
        n_branches = math.ceil(SHARED_CHILDREN / threshold**TOKENS_PER_STEP)
        p_collision = p_survival = (np.arange(n + 1) / n) ** TOKENS_PER_STEP
        for _ in range(MAX_STEPS - 1):
            p_survival = p_collision * (1 - (1 - p_survival) ** n_branches)
        n_trees = next(
            n_trees
            for n_trees in count(1)
            if pmf @ (1 - p_survival) ** n_trees <= miss_budget * (1 - SCREENING_SHARE)
        )
        return cls(n_trees, n_branches, min_matches, leaf_size)


@dataclass(frozen=True)
class _TextLookup:
    """Materialized lookup tables: ``keys`` maps ``id`` to ``row_key``, and ``docs`` includes the text of every key."""

    keys: DataFrame
    docs: DataFrame

    def added_to(self, entries: DataFrame) -> DataFrame:
        """Join ``text`` onto each entry by ``id``. A plain join would shuffle all texts, even for a few entries."""
        return join_texts(materialize(entries.join(self.keys, "id")), self.docs).drop(
            "row_key"
        )


def find_spanning_edges(
    sets: DataFrame, docs: DataFrame, similarity: JaccardSimilarity, forest: Forest
) -> DataFrame:
    """Return exactly verified edges (``a``, ``b``) that span the connected components of the similarity graph.

    ``sets`` is a materialized DataFrame of distinct, non-empty sets with ``id``, ``size``, ``signature``, and the
    ``row_key`` of a text in ``docs``.
    """
    paths = _expand_child_nodes(sets.withColumn("node", F.lit(0)), forest.trees).select(
        "node", "id"
    )
    entries = materialize(_with_node_sizes(paths).where("crowd > 1"))
    members = materialize(
        sets.join(aggregate_by_key(entries, ["id"], crowd="max(crowd)"), "id")
    )
    texts = _TextLookup(
        members.select("id", "row_key"), materialize(prefilter_texts(members, docs))
    )

    # Only sets in oversized nodes can be matched to a leader or branch again.
    is_oversized = F.col("crowd") > forest.leaf_size
    # The member with the largest total node size over all trees is central, e.g. the original of many edited copies.
    centrality = F.sum("crowd").over(Window.partitionBy("id"))
    leader_matches = _match_to_leaders(
        entries.where(is_oversized), centrality, texts, similarity
    )
    labels = materialize(
        members.join(leader_matches, "id", "left").selectExpr(
            "id", "coalesce(leader, id) AS label"
        )
    )
    oversized_signatures = members.where(is_oversized).select("id", "signature")
    leaves, dense = _descend(
        entries.drop("crowd").join(labels, "id"), oversized_signatures, forest
    )

    def screen_signatures(signatures: Sequence[bytes]) -> np.ndarray:
        return count_signature_matches(signatures) >= forest.least_agreement

    screened = _cluster(
        _deduplicate_tiles(_split_into_tiles(leaves, forest.leaf_size)).join(
            members, "id"
        ),
        "signature",
        screen_signatures,
    )
    weight_expr = (
        f"least(1 + size DIV {SHINGLES_PER_TEXT}, {TILE_TEXTS // 2}) AS weight"
    )
    weights = members.selectExpr("id", "size", weight_expr)
    pools = materialize(
        _filter_unresolved_nodes(
            materialize(
                _pool_clusters(union_by_name(screened, dense)).join(weights, "id")
            )
        )
    )
    nodes, pool_leader_matches = _split_large_pools(pools, texts, similarity)
    verified = _cluster(
        texts.added_to(_split_into_tiles(nodes, TILE_TEXTS)), "text", similarity.among
    )
    leader_edges = union_by_name(leader_matches, pool_leader_matches).select(
        "leader", "id"
    )
    return (
        verified.selectExpr("head AS a", "id AS b").where("a <> b").union(leader_edges)
    )


def _expand_child_nodes(entries: DataFrame, n_branches: int) -> DataFrame:
    """Explode each entry into one row per branch, replacing ``node`` with the child node on that branch."""
    positions = (
        f"pmod(xxhash64(node, branch, {level}), {SIGNATURE_TOKENS})"
        for level in range(TOKENS_PER_STEP)
    )
    tokens = (
        f"substring(signature, int({pos}) * {TOKEN_DTYPE.itemsize} + 1, {TOKEN_DTYPE.itemsize})"
        for pos in positions
    )
    exploded = entries.withColumn("branch", F.explode(F.lit(list(range(n_branches)))))
    return exploded.withColumn(
        "node", F.expr(f"xxhash64(node, branch, {', '.join(tokens)})")
    )


def _with_node_sizes(paths: DataFrame) -> DataFrame:
    """Add a ``crowd`` column with the number of entries in each ``node``.

    Most nodes contain a single set, so aggregating and joining the counts back would shuffle nearly every entry twice.
    That approach is used only for hot nodes that are too large for one task; the rest use a window count.
    """
    node_size = F.count("*").over(Window.partitionBy("node"))
    if (hot_keys := find_hot_keys(paths, ["node"])) is None:
        return paths.withColumn("crowd", node_size)
    regular_df, hot_df = hot_keys.separate(paths)
    hot_df = materialize(hot_df)
    counts = aggregate_by_key(hot_df, ["node"], crowd="count(*)")
    return union_by_name(
        regular_df.withColumn("crowd", node_size),
        lookup(hot_df, counts, ["node"], "inner"),
    )


def _match_to_leaders(
    entries: DataFrame, score: Column, texts: _TextLookup, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the ``id`` and ``leader`` of each set that is similar to its leader.

    A node's pivot is its highest-scoring member. A set's leader is the most frequent pivot across its nodes.
    """
    if entries.isEmpty():
        return entries.selectExpr("id", "id AS leader").limit(0)
    pivots = aggregate_by_key(
        entries.withColumn("merit", score), ["node"], pivot="max(struct(merit, id)).id"
    )
    assignments = aggregate_by_key(
        lookup(entries, pivots, ["node"]),
        ["id"],
        leader=F.mode("pivot", deterministic=True),
    )
    candidates = materialize(assignments.where("id <> leader"))
    leaders = texts.added_to(candidates.selectExpr("leader AS id").distinct())
    pairs = lookup(
        texts.added_to(candidates),
        leaders.selectExpr("id AS leader", "text AS leader_text"),
        ["leader"],
        "inner",
    )

    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        return similarity.holds(left, right)

    return materialize(
        pairs.where(F.arrow_udf(is_similar, "boolean")("text", "leader_text")).select(
            "id", "leader"
        )
    )


def _descend(
    entries: DataFrame, signatures: DataFrame, forest: Forest
) -> tuple[DataFrame, DataFrame]:
    """Split nodes until each is a leaf or dense, and return the leaf entries and the dense entries.

    A leaf has few minority-label entries. A node is dense if it retains more than an even share of its parent's
    minority-label entries. Its members are then so similar that splitting again would only multiply the entries.
    """
    leaves, dense = [], []
    entries = entries.withColumn("allowance", F.lit(math.inf))
    n_minority = F.col("outsiders")
    for step in range(1, MAX_STEPS + 1):
        nodes = materialize(
            _filter_unresolved_nodes(entries.withColumn("weight", F.lit(1)))
        )
        is_leaf = n_minority <= forest.leaf_size
        is_dense = (n_minority > F.col("allowance")) | F.lit(step == MAX_STEPS)
        leaves.append(nodes.where(is_leaf))
        dense.append(nodes.where(~is_leaf & is_dense).select("head", "id", "label"))
        parents = nodes.where(~is_leaf & ~is_dense).withColumn(
            "allowance", n_minority / forest.branches
        )
        if parents.isEmpty():
            break
        entries = _expand_child_nodes(
            parents.join(signatures, "id"), forest.branches
        ).select("node", "id", "label", "allowance")
    return union_by_name(*leaves), union_by_name(*dense)


def _filter_unresolved_nodes(entries: DataFrame) -> DataFrame:
    """Keep the entries of nodes with more than one label, and add per-node statistics.

    Adds ``head`` (minimum id), ``load`` (total weight), ``main`` (the label with the highest weight) and ``outsiders``
    (total weight of the remaining, minority labels).
    """
    label_stats = aggregate_by_key(
        entries, ["node", "label"], weight="sum(weight)", head="min(id)"
    )
    node_stats = aggregate_by_key(
        label_stats,
        ["node"],
        head="min(head)",
        load="sum(weight)",
        main="max(struct(weight, label)).label",
        outsiders="sum(weight) - max(weight)",
    )
    return lookup(entries, node_stats.where("outsiders > 0"), ["node"], "inner")


def _split_into_tiles(entries: DataFrame, chunk_size: int) -> DataFrame:
    """Hash each node into chunks of about ``chunk_size``, and pair each minority-label chunk with every other chunk."""
    minority_chunks = F.ceil(F.col("outsiders") / chunk_size)
    main_chunks = F.ceil(F.expr("load - outsiders") / chunk_size)
    is_main = F.expr("label = main")
    id_hash = F.xxhash64("id")
    chunked = entries.withColumn(
        "chunk",
        F.when(is_main, minority_chunks + F.pmod(id_hash, main_chunks)).otherwise(
            F.pmod(id_hash, minority_chunks)
        ),
    )
    paired = expand_range(
        chunked,
        "0L",
        F.when(is_main, minority_chunks).otherwise(minority_chunks + main_chunks) - 1,
        "other",
    )
    tile_expr = "xxhash64(node, least(chunk, other), greatest(chunk, other)) AS tile"
    return paired.where("chunk <> other").selectExpr(tile_expr, "id", "label")


def _deduplicate_tiles(tiles: DataFrame) -> DataFrame:
    """Deduplicate tiles with identical members. Very similar sets collide in most trees, always with the same result.

    Tile size is bounded regardless of node size, so it is safe to collect the members into an array.
    """
    tile_members = aggregate_by_key(
        tiles, ["tile"], members="sort_array(collect_list(struct(id, label)))"
    )
    return aggregate_by_key(tile_members, ["members"], tile="min(tile)").selectExpr(
        "tile", "inline(members)"
    )


def _pool_clusters(clusters: DataFrame) -> DataFrame:
    """Merge whole clusters into pools. A cluster's ``node`` is the minimum head of the clusters containing its head."""
    clusters = materialize(clusters.distinct())
    head_to_pool = aggregate_by_key(
        clusters, ["id"], node="min(head)"
    ).withColumnRenamed("id", "head")
    return (
        lookup(clusters, head_to_pool, ["head"])
        .select("node", "id", "label")
        .distinct()
    )


def _split_large_pools(
    pools: DataFrame, texts: _TextLookup, similarity: JaccardSimilarity
) -> tuple[DataFrame, DataFrame]:
    """Split large pools into blocks of sets that share a rare shingle, if that shuffles fewer texts.

    The members of a block that is still large tend to be similar to its smallest set, so that set is used as leader.
    Returns the nodes to compare and the sets matched to these leaders.
    """
    is_large = F.col("outsiders") > LARGE_POOL * TILE_TEXTS
    entry_columns = ["id", "label", "size", "weight"]
    if (large_pools := pools.where(is_large)).isEmpty():
        return pools, large_pools.selectExpr("id", "id AS leader").limit(0)
    members = materialize(large_pools.select(entry_columns).distinct())
    blocks = build_candidate_blocks(texts.added_to(members), similarity).join(
        members.select("id", "weight"), "id"
    )
    nodes = materialize(_filter_unresolved_nodes(materialize(blocks)))
    leader_matches = _match_to_leaders(
        nodes.where(is_large), -F.col("size"), texts, similarity
    )

    label_updates = leader_matches.join(members, "id").join(
        members.selectExpr("id AS leader", "label AS new_label"), "leader"
    )
    relabelled = lookup(
        nodes,
        aggregate_by_key(label_updates, ["label"], new_label="min(new_label)"),
        ["label"],
    )
    merged = relabelled.withColumns(
        {"node": F.col("head"), "label": F.coalesce("new_label", "label")}
    )
    split_pools = materialize(
        _filter_unresolved_nodes(
            materialize(merged.select("node", *entry_columns).distinct())
        )
    )
    cheapest = min(split_pools, large_pools, key=_count_shuffled_texts)
    return union_by_name(pools.where(~is_large), cheapest), leader_matches


def _count_shuffled_texts(entries: DataFrame) -> int:
    tiles_per_entry = f"ceil(IF(label = main, outsiders, load) / {TILE_TEXTS})"
    return entries.selectExpr(f"zeroifnull(sum({tiles_per_entry}))").first()[0]


def _cluster(
    tiles: DataFrame, evidence: str, linked: Callable[[Sequence], np.ndarray]
) -> DataFrame:
    """Compare all pairs with different labels in each tile, and return matched members with their cluster ``head``."""
    columns = ["id", "label", evidence]

    def cluster_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_rows = [np.empty((3, 0), np.int64)], 0
        for ids, labels, values in iter_sorted_groups(batches, "tile", columns):
            roots = _find_component_roots(linked(values) & (labels[:, None] != labels))
            buffer.append(np.stack((ids[roots], ids, labels))[:, roots >= 0])
            if (n_rows := n_rows + len(ids)) >= ROWS_PER_BATCH:
                yield pa.record_batch(list(np.hstack(buffer)), ["head", "id", "label"])
                buffer, n_rows = buffer[:1], 0
        yield pa.record_batch(list(np.hstack(buffer)), ["head", "id", "label"])

    sorted_tiles = (
        tiles.select("tile", *columns)
        .repartition("tile")
        .sortWithinPartitions("tile", "id")
    )
    return sorted_tiles.mapInArrow(cluster_tiles, "head long, id long, label long")


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each vertex's connected component, or -1 for an isolated vertex."""
    roots = np.full(len(adjacency), -1)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
