"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so adjacency lists are never collected. Even a long chain
converges in a number of iterations that is logarithmic in its length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktally.operators.joins import HotKeys
from linktally.sinks.scratch import checkpoint_dataframe


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return (node, root) rows for a two-column edge list, where root is the component's smallest node.

    Nodes with no edge to another node are omitted.
    """
    oriented_edges = pairs.select(
        F.greatest(*pairs.columns).alias("child"),
        F.least(*pairs.columns).alias("parent"),
    )
    edges = checkpoint_dataframe(
        oriented_edges.filter(F.col("child") != F.col("parent"))
    )
    while not _has_converged(edges):
        hot_nodes = HotKeys.of(_edge_endpoints(edges), "node")
        edges = checkpoint_dataframe(
            _small_star(_large_star(edges, hot_nodes), hot_nodes)
        )
    return edges.select(
        F.explode(F.array("child", "parent")).alias("node"),
        F.col("parent").alias("root"),
    ).distinct()


def _edge_endpoints(edges: DataFrame) -> DataFrame:
    return edges.unpivot([], ["child", "parent"], "role", "node")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Attach each node's children to its minimum parent."""
    joined = hot_nodes.join(
        edges, _min_parents(edges).toDF("parent", "lowest"), ["parent"], "left"
    )
    return joined.select("child", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    new_child = F.when(F.col("parent") == F.col("lowest"), F.col("child")).otherwise(
        F.col("parent")
    )
    joined = hot_nodes.join(edges, _min_parents(edges), ["child"])
    return joined.select(
        new_child.alias("child"), F.col("lowest").alias("parent")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node with a parent has exactly one edge."""
    is_unconverged = F.bool_or(F.col("role") == "child") & (F.count("*") > 1)
    return (
        _edge_endpoints(edges)
        .groupBy("node")
        .agg(is_unconverged.alias("is_unsettled"))
        .filter("is_unsettled")
        .isEmpty()
    )
