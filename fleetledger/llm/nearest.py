"""Exact top-k search over integer vectors, with one KD-tree per shard."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetledger.llm.batches import lengths_to_offsets, concat_ranges
from fleetledger.llm.kd_tree import (
    INFINITE_DISTANCE,
    METRICS,
    MAX_DISTANCE,
    KdTree,
    Neighbours,
    box_distances,
    choose_exact_dtype,
)
from fleetledger.llm.training import collect_sample
from fleetledger.llm.vectors import as_matrix, map_vectors, filter_valid_vectors
from fleetledger.scale.keyed import lookup, aggregate_by_key
from fleetledger.scale.numbering import expand_range
from fleetledger.session import run_in_parallel
from fleetledger.sources.folders import materialize

# Each search wave multiplies the total number of shards a query may have probed by this factor.
WAVE_GROWTH = 8

# Maximum number of spatial regions, and the rows sampled per region to compute the median splits.
MAX_REGIONS = 1024
SAMPLE_ROWS_PER_REGION = 64

# Approximate cap on vector components per shard, query block or sample, regardless of dimension.
MAX_VALUES = 2**23

# Serialized trees are split into chunks of this many bytes, one per row.
PIECE_BYTES = 2**13

# The first chunk of each tree also carries its region and root bounding box.
BOX_FIELDS = {
    "region": pa.int64(),
    "least_id": pa.int64(),
    "low": pa.list_(pa.int64()),
    "high": pa.list_(pa.int64()),
}
PIECE_SCHEMA = pa.schema(
    {"shard": pa.int64(), "piece": pa.int64(), "bytes": pa.binary(), **BOX_FIELDS}
)
HIT_DDL = "query_id long, distance long, vec_id long"


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    metric: str = "inner_product",
    skip_own_id: bool = False,
    shard_rows: int = 8192,
    block_rows: int = 16_384,
    leaf_size: int = 128,
) -> DataFrame:
    """Return the top ``k`` vectors for each query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``; other columns are ignored. The score is the inner product
    (descending) or the squared Euclidean distance (ascending), with ties broken by the smaller id. Rows with a null id,
    vector or component are dropped, and shorter vectors are zero-padded. Duplicate vectors are separate candidates,
    while queries are deduplicated by id, keeping the maximum vector. If either input is empty, so is the result.
    Components may have any magnitude; the search fails only if a returned score overflows a long.

    Vectors are partitioned by median splits into shards of about ``shard_rows``, and each shard's tree is built once
    and materialized. Each query probes shards in order of bounding-box distance, in waves of increasing size. Its k-th
    best distance carries over to the next wave and prunes shards whose bounding box cannot improve on it. A task holds
    one tree and about ``block_rows`` queries; shards and blocks both shrink for high-dimensional vectors.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"metric must be one of {METRICS}, and k at least 1")
    spark = vectors.sparkSession
    (points, n_points, max_point_dim), (unique_queries, _, max_query_dim) = (
        run_in_parallel(
            spark,
            lambda: _materialize_with_shape(
                _select_valid_vectors(vectors).withColumn(
                    "row_id", F.monotonically_increasing_id()
                )
            ),
            lambda: _materialize_with_shape(
                aggregate_by_key(
                    _select_valid_vectors(queries), ["vec_id"], vector="max(vector)"
                ).toDF("query_id", "vector")
            ),
        )
    )
    # Dimensions present on only one side contribute nothing to an inner product.
    dim = max(1, (max if metric == "euclidean" else min)(max_point_dim, max_query_dim))
    points, unique_queries = (
        df.withColumn("vector", F.slice("vector", 1, dim))
        for df in (points, unique_queries)
    )
    shard_rows, block_rows = (
        max(1, min(n_rows, MAX_VALUES // dim)) for n_rows in (shard_rows, block_rows)
    )

    def search_block(tree_chunks: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(tree_chunks, query_block, k, skip_own_id)

    top_k = spark.createDataFrame([], f"{HIT_DDL}, rank int").limit(0)
    n_probed = 0
    trees, regions = (
        _build_index(points, n_points, dim, metric, shard_rows, leaf_size)
        if n_points
        else (None, None)
    )
    rank_col = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    while regions and n_probed < regions.n_shards.sum():
        wave = range(n_probed, max(1, n_probed * WAVE_GROWTH))
        probes = regions.visits(
            unique_queries.join(
                top_k.where(F.col("rank") == k).drop("rank"), "query_id", "left"
            ),
            wave,
        )
        block_counts = materialize(
            aggregate_by_key(probes, ["shard"], blocks=f"ceil(count(*) / {block_rows})")
        )
        replicated_trees = expand_range(
            trees.join(block_counts, "shard"), "0L", "blocks - 1", "block"
        )
        salted_probes = lookup(probes, block_counts, ["shard"]).withColumn(
            "block", F.pmod(F.xxhash64("query_id"), "blocks")
        )
        tree_groups, query_groups = (
            df.drop("blocks").groupBy("shard", "block")
            for df in (replicated_trees, salted_probes)
        )
        candidates = (
            tree_groups.cogroup(query_groups)
            .applyInArrow(search_block, HIT_DDL)
            .union(top_k.drop("rank"))
        )
        top_k = materialize(
            candidates.withColumn("rank", rank_col).where(F.col("rank") <= k)
        )
        n_probed = wave.stop
    if not top_k.where(F.abs("distance") >= MAX_DISTANCE).isEmpty():
        raise OverflowError("one of the best scores does not fit a long")
    score = F.col("distance") if metric == "euclidean" else -F.col("distance")
    return top_k.select("query_id", "rank", "vec_id", score.alias("score"))


@dataclass(frozen=True)
class Regions:
    """The minimum bounding box, minimum id and shard count of each region. Shards are numbered in region order."""

    low: np.ndarray
    high: np.ndarray
    least_id: np.ndarray
    n_shards: np.ndarray
    euclidean: bool

    def visits(self, queries: DataFrame, wave: range) -> DataFrame:
        """Return one row per query and ``shard`` to probe.

        A shard qualifies if its position in the query's probe order is in ``wave`` and it may improve the k-th distance.
        """

        def select_shards(chunk: pa.StructArray) -> pa.Array:
            return self._choose(
                as_matrix(chunk.field("vector"), self.low.shape[1]),
                _get_search_bounds(chunk),
                wave,
            )

        query_struct = F.struct("vector", "distance", "vec_id")
        values_per_row = max(len(wave), *self.low.shape)
        routed = materialize(
            queries.withColumn(
                "shard",
                map_vectors(query_struct, select_shards, "array<long>", values_per_row),
            )
        )
        return routed.withColumn("shard", F.explode("shard"))

    def _choose(self, queries: np.ndarray, limits: Neighbours, wave: range) -> pa.Array:
        cast_queries = queries.astype(
            choose_exact_dtype(
                queries, np.vstack((self.low, self.high)), self.euclidean
            )
        )
        bounds = np.stack(
            [
                box_distances(cast_queries, *box, self.euclidean)
                for box in zip(self.low, self.high)
            ],
            axis=1,
        )
        order = np.lexsort((np.broadcast_to(self.least_id, bounds.shape), bounds))
        lower_bounds = Neighbours(
            np.take_along_axis(bounds, order, axis=1), self.least_id[order]
        )
        shard_counts = self.n_shards[order]
        shard_offsets = np.cumsum(shard_counts, axis=1) - shard_counts
        start, stop = (
            np.clip(endpoint - shard_offsets, 0, shard_counts)
            for endpoint in (wave.start, wave.stop)
        )
        probe_counts = (stop - start) * lower_bounds.precede(
            limits.at(slice(None), None)
        )
        shards = concat_ranges(
            (lengths_to_offsets(self.n_shards)[order] + start).ravel(),
            probe_counts.ravel(),
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(probe_counts.sum(axis=1)), shards
        )


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    return filter_valid_vectors(
        vectors.selectExpr("CAST(vec_id AS long) AS vec_id", "vector")
    ).where("vec_id IS NOT NULL")


def _materialize_with_shape(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    materialized = materialize(vectors)
    return (
        materialized,
        *materialized.selectExpr("count(*)", "zeroifnull(max(size(vector)))").first(),
    )


def _build_index(
    points: DataFrame,
    n_points: int,
    dim: int,
    metric: str,
    shard_rows: int,
    leaf_size: int,
) -> tuple[DataFrame, Regions]:
    """Build and materialize one KD-tree per shard. Oversized regions are hash-partitioned across several shards."""
    points_with_region = materialize(
        _with_regions(points, min(MAX_REGIONS, math.ceil(n_points / shard_rows)), dim)
    )
    region_ids, region_sizes = np.array(
        sorted(points_with_region.groupBy("region").count().collect())
    ).T
    n_shards = np.zeros(region_ids.max() + 1, int)
    n_shards[region_ids] = np.maximum(1, np.round(region_sizes / shard_rows))
    shard_to_region = np.repeat(np.arange(len(region_ids)), n_shards[region_ids])
    first_shard_expr, n_shards_expr = (
        f"array({', '.join(map(str, values))})[region]"
        for values in (lengths_to_offsets(n_shards), n_shards)
    )

    def build_tree(shard: pa.Table) -> pa.Table:
        tree = KdTree(
            shard["vec_id"].to_numpy(),
            as_matrix(shard["vector"], dim),
            metric,
            leaf_size,
        )
        serialized = tree.to_bytes()
        shard_id = shard["shard"][0].as_py()
        box = dict(
            zip(
                BOX_FIELDS,
                (
                    shard_to_region[shard_id],
                    tree.least_id[0],
                    tree.low[0],
                    tree.high[0],
                ),
            )
        )
        starts = range(0, len(serialized), PIECE_BYTES)
        rows = [
            {
                "shard": shard_id,
                "piece": start,
                "bytes": serialized[start : start + PIECE_BYTES],
            }
            for start in starts
        ]
        return pa.Table.from_pylist([rows[0] | box, *rows[1:]], PIECE_SCHEMA)

    sharded = points_with_region.selectExpr(
        "vec_id",
        "vector",
        f"{first_shard_expr} + pmod(xxhash64(row_id), {n_shards_expr}) AS shard",
    )
    trees = materialize(
        sharded.groupBy("shard").applyInArrow(
            build_tree, from_arrow_schema(PIECE_SCHEMA)
        )
    )
    dim_bounds = trees.selectExpr(
        "region", "least_id", "posexplode(arrays_zip(low, high))"
    )
    boxes = aggregate_by_key(
        dim_bounds,
        ["region", "pos"],
        low="min(col.low)",
        high="max(col.high)",
        least_id="min(least_id)",
    )
    box_table = boxes.toArrow().sort_by([("region", "ascending"), ("pos", "ascending")])
    low, high, min_ids = (
        box_table[name].to_numpy().reshape(-1, dim)
        for name in ("low", "high", "least_id")
    )
    return trees.drop(*BOX_FIELDS), Regions(
        low, high, min_ids[:, 0], n_shards[region_ids], metric == "euclidean"
    )


def _with_regions(points: DataFrame, n_regions: int, dim: int) -> DataFrame:
    """Add ``region``, each vector's leaf in a KD-tree built on a sample. The sample only affects region balance."""
    if n_regions == 1:
        return points.withColumn("region", F.lit(0))
    sample = collect_sample(
        points,
        "row_id",
        max(2, min(n_regions * SAMPLE_ROWS_PER_REGION, MAX_VALUES // dim)),
    )
    region_tree = KdTree(
        sample["vec_id"].to_numpy(),
        as_matrix(sample["vector"], dim),
        "euclidean",
        len(sample) // n_regions,
    )

    def assign_regions(chunk: pa.StructArray) -> pa.Array:
        return pa.array(
            region_tree.leaves_of(
                chunk.field("vec_id").to_numpy(), as_matrix(chunk.field("vector"), dim)
            )
        )

    return points.withColumn(
        "region", map_vectors(F.struct("vec_id", "vector"), assign_regions, "long", dim)
    )


def _get_search_bounds(queries: pa.StructArray) -> Neighbours:
    return Neighbours(
        *(
            queries.field(name).fill_null(INFINITE_DISTANCE).to_numpy()
            for name in ("distance", "vec_id")
        )
    )


def _search_shard(
    tree_chunks: pa.Table, query_block: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    names = ["query_id", "distance", "vec_id"]
    if not len(query_block):
        return pa.table([pa.array([], pa.int64())] * len(names), names)
    tree = KdTree.from_bytes(
        b"".join(tree_chunks.sort_by("piece")["bytes"].to_pylist())
    )
    query_ids = query_block["query_id"].to_numpy()
    limits = _get_search_bounds(query_block.to_struct_array().combine_chunks())
    top_k = tree.search(
        as_matrix(query_block["vector"], tree.low.shape[1]),
        k,
        limits,
        query_ids if skip_own_id else None,
    )
    query_idx, rank_idx = np.nonzero(top_k.precede(limits.at(slice(None), None)))
    return pa.table([query_ids[query_idx], *top_k.at(query_idx, rank_idx)], names)
