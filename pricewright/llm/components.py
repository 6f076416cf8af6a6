"""Distributed connected components for graphs that are too large for one machine.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.tables import staged
from pricewright.operators.joins import lookup_join


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each ``node`` to ``root``, the smallest node in its component.

    Roots have no row of their own. Neighbours are only aggregated to a minimum and a count, and the
    joins split skewed keys, so nodes can have any degree.
    """
    edges = pairs.select(
        F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")
    )
    while True:
        edges = staged(edges.filter("child != parent").distinct(), "components")
        nodes = _aggregate_parents(edges)
        if nodes.filter("n_edges > 1").isEmpty():
            return edges.toDF("node", "root")
        edges = _small_star(_large_star(edges, nodes))


def _aggregate_parents(edges: DataFrame) -> DataFrame:
    """Return each child's minimum parent and degree. In a star forest, every child has degree 1."""
    endpoints = edges.select(
        F.stack(F.lit(2), "child", "parent", "parent").alias("node", "above")
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("above").alias("least"), F.count("*").alias("n_edges")
    )
    return nodes.filter(F.col("least").isNotNull())


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reconnect each node's children to that node's minimum parent."""
    min_parents = nodes.select(F.col("node").alias("parent"), "least")
    joined = lookup_join(edges, min_parents, "parent", "left")
    return joined.select("child", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined = lookup_join(
        edges, edges.groupBy("child").agg(F.min("parent").alias("least")), "child"
    )
    new_child = F.when(F.col("parent") == F.col("least"), F.col("child")).otherwise(
        F.col("parent")
    )
    return joined.select(new_child.alias("child"), F.col("least").alias("parent"))
