"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected components in MapReduce and beyond" (2014). The edge count never
increases, and the number of steps is logarithmic in a component's size, regardless of its topology.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welltally.llm.workspace import Workspace


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return (``node``, ``root``) for each non-root node; a root is its component's smallest node.

    ``edges`` has the columns ``node`` and ``other``. Edges are undirected and may be duplicated.
    """
    graph = workspace.store(_orient_edges(edges, "node", "other"))
    while not _is_star_forest(graph):
        with Workspace() as step_workspace:
            previous_graph, graph = graph, workspace.store(
                _small_star(_large_star(graph, step_workspace), step_workspace)
            )
        workspace.release(previous_graph)
    return graph.withColumnRenamed("other", "root")


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = F.greatest(src_col, dst_col).alias("node"), F.least(
        src_col, dst_col
    ).alias("other")
    return edges.filter(F.col(src_col) != F.col(dst_col)).select(*endpoints).distinct()


def _symmetrize_edges(graph: DataFrame) -> DataFrame:
    return graph.union(graph.select("other", "node"))


def _with_min_neighbour(edges: DataFrame, workspace: Workspace) -> DataFrame:
    min_neighbours = workspace.store(
        edges.groupBy("node").agg(F.min("other").alias("hub"))
    )
    return edges.join(min_neighbours, "node")


def _large_star(graph: DataFrame, workspace: Workspace) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(graph), workspace).filter(
        "other > node"
    )
    return workspace.store(
        larger_neighbours.selectExpr("other AS node", "least(node, hub) AS other")
    )


def _small_star(graph: DataFrame, workspace: Workspace) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    endpoints = F.explode(F.array("node", "other")).alias("end")
    return _orient_edges(
        _with_min_neighbour(graph, workspace).select(endpoints, "hub"), "end", "hub"
    )


def _is_star_forest(graph: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has degree one."""
    node_stats = (
        _symmetrize_edges(graph)
        .groupBy("node")
        .agg(F.min("other").alias("hub"), F.count("*").alias("degree"))
    )
    return node_stats.filter("hub < node AND degree > 1").count() == 0
