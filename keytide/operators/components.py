"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations grows logarithmically with component size, and the edge count never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from keytide.operators.joins import lookup_join
from keytide.scratch import ScratchSpace


def connected_components(input_edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``(node, root)`` rows for an undirected graph given as a two-column edge list.

    ``root`` is the minimum node in the component. Root nodes have no row of their own.
    """
    node_cols = input_edges.columns
    edges = input_edges.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = scratch.keep(edges.filter("high <> low").distinct())
    while not _is_star_forest(edges):
        edges = scratch.keep(_small_star(scratch.keep(_large_star(edges))))
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, ["low"], spread_by=["high"])
    return joined.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    joined = lookup_join(edges, _min_neighbours(edges), ["high"], spread_by=["low"])
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_flags = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").isEmpty()
