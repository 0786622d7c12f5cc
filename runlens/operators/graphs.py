"""Graph algorithms as iterative joins. Each iteration is materialized to keep query plans small."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, struct, xxhash64

from runlens.session import as_work_table

# Reusing a hash seed for a few iterations lets a star graph contract at once instead of halving.
_PASSES_PER_HASH = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` in an undirected edge list (`source`, `target`).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the smallest hash. Each new hash seed shrinks the graph by a constant factor
    regardless of topology, so even a long chain converges in a logarithmic number of iterations.
    """
    mappings = []
    for iteration in count():
        edges = as_work_table(edges.filter("source != target").distinct())
        if edges.isEmpty():
            break
        neighbours = edges.selectExpr(
            "stack(4, source, target, target, source, source, source, target, target)"
            " AS (node, neighbour)"
        )
        priority = struct(
            xxhash64("neighbour", lit(iteration // _PASSES_PER_HASH)), "neighbour"
        )
        mapping = as_work_table(
            neighbours.groupBy("node").agg(
                min_by("neighbour", priority).alias("component")
            )
        )
        mappings.append(mapping)
        edges = (
            edges.join(mapping.toDF("source", "one"), "source")
            .join(mapping.toDF("target", "other"), "target")
            .selectExpr("least(one, other) AS source", "greatest(one, other) AS target")
        )

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = mapping.join(
            components.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return components


def shortest_path_lengths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return every other `node` reachable from each `origin` along the edges (`source`, `target`).

    Runs a single breadth-first search for all origins. `hops` is the shortest path length. Nodes
    already visited from an origin are skipped, so the search terminates on cyclic graphs. Each
    (origin, node) pair is materialized once, in the frontier that first reached it.
    """
    adjacency = as_work_table(
        edges.selectExpr("source AS node", "target").dropna().distinct()
    )
    visited = frontier = origins.selectExpr("origin", "origin AS node", "0 AS hops")
    while not frontier.isEmpty():
        neighbours = frontier.join(adjacency, "node").selectExpr(
            "origin", "target node", "hops + 1 hops"
        )
        frontier = as_work_table(
            neighbours.distinct().join(visited, ["origin", "node"], "left_anti")
        )
        visited = visited.union(frontier)
    return visited.filter("hops > 0")
