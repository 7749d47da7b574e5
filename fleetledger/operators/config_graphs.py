"""Analysis of the component graph in each job config.

Each graph is contained in a single config. Spark parses it into an array of nodes, and each task traverses its graphs
locally, with no joins.
"""

from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.documents import json_array, json_string
from fleetledger.operators.configs import extract_components, with_config
from fleetledger.scale.folds import register_module_by_value
from fleetledger.scale.sizing import spread

AdjacencyList = dict[str, list[str]]


def compute_component_depths(jobs: DataFrame) -> DataFrame:
    """Return each component's distance from the nearest source (null if unreachable) and whether it is on a cycle."""
    register_module_by_value(_analyze_graphs)
    analyze_udf = F.arrow_udf(
        _analyze_graphs,
        "array<struct<component:string, kind:string, depth:int, on_cycle:boolean>>",
    )
    graphs = with_config(spread(jobs)).withColumn(
        "walked", analyze_udf(F.transform(extract_components("doc"), _build_node))
    )
    # A plain inline would make Spark check for an empty array first, evaluating the UDF twice per graph.
    components = graphs.selectExpr(
        "id AS job_id", "cluster_id", "inline_outer(walked)"
    ).where("component IS NOT NULL")
    return components.selectExpr(
        "job_id", "component", "cluster_id", "kind", "depth", "on_cycle"
    )


def _build_node(item: Column) -> Column:
    name = json_string(item["part"], "name")
    sources = F.transform(
        json_array(item["part"], "inputs"), lambda edge: json_string(edge, "source")
    )
    return F.struct(
        item["kind"].alias("kind"), name.alias("name"), sources.alias("sources")
    )


def _analyze_graphs(graphs: pa.Array) -> pa.Array:
    fields = {
        "component": pa.string(),
        "kind": pa.string(),
        "depth": pa.int32(),
        "on_cycle": pa.bool_(),
    }
    return pa.array(
        [_analyze_graph(nodes) for nodes in graphs.to_pylist()],
        pa.list_(pa.struct(fields)),
    )


def _analyze_graph(nodes: list[dict]) -> list[tuple]:
    nodes = [node for node in nodes if node["name"] is not None]
    successors: AdjacencyList = {node["name"]: [] for node in nodes}
    predecessors: AdjacencyList = {name: [] for name in successors}
    for node in nodes:
        for source in node["sources"] or ():
            if node["kind"] == "bolt" and source in successors:
                successors[source].append(node["name"])
                predecessors[node["name"]].append(source)
    spouts = {node["name"] for node in nodes if node["kind"] == "spout"}
    distances = _bfs_distances(spouts, successors, set())
    cycle_nodes = _find_cycle_nodes(successors, predecessors)
    return [
        (
            name,
            "spout" if name in spouts else "bolt",
            distances.get(name),
            name in cycle_nodes,
        )
        for name in successors
    ]


def _bfs_distances(
    start_nodes: Iterable[str], adjacency: AdjacencyList, visited: set[str]
) -> dict[str, int]:
    """Return breadth-first distances from ``start_nodes``, skipping nodes in ``visited`` and updating it in place."""
    distances = dict.fromkeys(start_nodes, 0)
    visited.update(distances)
    frontier = deque(distances)
    while frontier:
        name = frontier.popleft()
        for neighbour in adjacency[name]:
            if neighbour not in visited:
                visited.add(neighbour)
                distances[neighbour] = distances[name] + 1
                frontier.append(neighbour)
    return distances


def _find_cycle_nodes(
    successors: AdjacencyList, predecessors: AdjacencyList
) -> set[str]:
    """Return the nodes that are on a cycle, using Kosaraju's algorithm.

    In reverse postorder, each search of the transposed graph covers one strongly connected component.
    """
    cycle_nodes, visited = set(), set()
    for name in reversed(list(_dfs_postorder(successors))):
        if name not in visited:
            scc_nodes = _bfs_distances([name], predecessors, visited)
            if len(scc_nodes) > 1 or name in successors[name]:
                cycle_nodes.update(scc_nodes)
    return cycle_nodes


def _dfs_postorder(adjacency: AdjacencyList) -> Iterator[str]:
    """Yield node names in depth-first postorder. Iterative, so long chains cannot hit the recursion limit."""
    visited: set[str] = set()
    stack = [(None, iter(adjacency))]
    while stack:
        name, neighbours = stack[-1]
        next_node = next(
            (neighbour for neighbour in neighbours if neighbour not in visited), None
        )
        if next_node is not None:
            visited.add(next_node)
            stack.append((next_node, iter(adjacency[next_node])))
            continue
        stack.pop()
        if stack:
            yield name
