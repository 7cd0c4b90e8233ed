"""Connected components of a graph stored as an edge list DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from musterkit.storage import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``(node, component)`` for every node connected to a node with a smaller id.

    ``edges`` has two columns of node ids. A component's id is its smallest node id, and omitted
    nodes are their own component id. Self-loops, duplicate edges and null endpoints are ignored.

    Each iteration makes a node's smallest neighbour its parent, moves its other edges to that
    parent, and halves the paths to the roots (Liu and Tarjan, 2019). The edge count never grows,
    and a chain converges in O(log n) iterations. Adjacency lists are never collected: minima use
    partial aggregation, and Spark splits the skewed join partitions of high-degree nodes.
    """
    edges = scratch.table(_orient_edges(edges, *map(col, edges.columns), lit(True)))
    while not edges.filter("moved").isEmpty():
        min_parents = scratch.table(
            edges.groupBy("node").agg(F.min("parent").alias("least"))
        )
        joined = edges.join(min_parents, "node").join(
            min_parents.toDF("parent", "above"), "parent", "left"
        )
        is_min_parent = col("parent") == col("least")
        src = when(is_min_parent, col("node")).otherwise(col("least"))
        changed = ~is_min_parent | col("above").isNotNull()
        edges = scratch.table(
            _orient_edges(joined, src, coalesce("above", "parent"), changed)
        )
    return edges.select("node", col("parent").alias("component"))


def _orient_edges(
    df: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    return df.filter(src != dst).groupBy(*endpoints).agg(F.max(changed).alias("moved"))
