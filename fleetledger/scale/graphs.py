"""Find forest roots and connected components using a number of joins logarithmic in the graph size."""

from collections.abc import Iterator, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.scale.folds import fold_groups
from fleetledger.scale.hot_keys import find_hot_keys
from fleetledger.scale.keyed import lookup, aggregate_by_key
from fleetledger.sources.folders import materialize


def find_roots(parent_links: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Follow ``node`` to ``parent`` links and return the ``root`` and ``depth`` of each linked ``node``.

    The input must be acyclic, with at most one parent per node. Pointer jumping doubles the distance covered per pass.
    """
    paths = materialize(
        parent_links.selectExpr(
            *scope, "node", "parent AS root", "1 AS depth", "false AS settled"
        )
    )
    while not (unresolved := paths.where("NOT settled")).isEmpty():
        ancestor_paths = paths.selectExpr(
            *scope, "node AS root", "struct(root, depth, settled) AS above"
        )
        extended_paths = lookup(
            unresolved, ancestor_paths, [*scope, "root"]
        ).selectExpr(
            *scope,
            "node",
            "coalesce(above.root, root) AS root",
            "depth + coalesce(above.depth, 0) AS depth",
            "coalesce(above.settled, true) AS settled",
        )
        paths = materialize(paths.where("settled").unionByName(extended_paths))
    return paths.drop("settled")


def connected_components(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return each endpoint of the edges ``(a, b)`` as ``node``, with the minimum node in its component as ``root``.

    Each ``scope`` is an independent graph. Small scopes use union-find within a single task, while hot scopes use
    distributed joins. Use a self-loop to include an isolated node.
    """
    edges = edges.select(*scope, "a", "b")
    schema = edges.toDF(*scope, "node", "root").schema
    hot_keys = find_hot_keys(edges, scope)
    if hot_keys is None:
        return fold_groups(edges, scope, [], _union_find, schema)
    regular_edges, hot_edges = hot_keys.separate(edges)
    return fold_groups(regular_edges, scope, [], _union_find, schema).unionByName(
        _contract_edges(hot_edges, scope)
    )


def _union_find(edges: Iterator[Any]) -> Iterator[tuple]:
    """Run union-find over the edges of one scope."""
    parents: dict = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for *scope, a, b in edges:
        min_root, max_root = sorted((find_root(a), find_root(b)))
        parents[max_root] = min_root
    return ((*scope, node, find_root(node)) for node in parents)


def _contract_edges(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Merge each node into its minimum neighbour until no edges remain.

    Every two passes at least halve the number of nodes that still have edges.
    """
    edges = materialize(
        edges.selectExpr(*scope, "least(a, b) AS a", "greatest(a, b) AS b").distinct()
    )
    nodes = (
        edges.selectExpr(*scope, "explode(array(a, b)) AS node")
        .distinct()
        .selectExpr("*", "node AS root")
    )
    while not (edges := edges.where("a <> b")).isEmpty():
        parent_links = aggregate_by_key(
            edges, [*scope, "b"], parent="min(a)"
        ).withColumnRenamed("b", "node")
        root_mapping = find_roots(parent_links, scope)
        nodes = materialize(_relabel_nodes(nodes, "root", root_mapping, scope))
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, "a", root_mapping, scope), "b", root_mapping, scope
        )
        edges = materialize(
            relabelled.selectExpr(
                *scope, "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )
    return nodes


def _relabel_nodes(
    df: DataFrame, column: str, root_mapping: DataFrame, scope: Sequence[str]
) -> DataFrame:
    joined = lookup(
        df,
        root_mapping.selectExpr(*scope, f"node AS {column}", "root AS merged"),
        [*scope, column],
    )
    return joined.withColumn(column, F.coalesce("merged", column)).select(df.columns)
