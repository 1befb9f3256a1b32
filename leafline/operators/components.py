"""Connected components of a graph stored as a DataFrame of edges.

Uses the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of iterations grows logarithmically with component size,
the number of edges never increases, and adjacency lists are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafline.operators.joins import null_safe_join
from leafline.sources.scratch import materialize, replace_materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges`` to its ``component``, the smallest node connected to it.

    ``edges`` has two columns of the same orderable type. Each component's smallest node is omitted.
    """
    edges = materialize(
        edges.select(
            F.greatest(*edges.columns).alias("high"),
            F.least(*edges.columns).alias("low"),
        )
        .filter("high != low")
        .distinct()
    )
    while not _are_stars(edges):
        edges = replace_materialized(edges, _small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest neighbour, if it is smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = null_safe_join(edges, min_neighbours, ["low"], "left")
    return joined.selectExpr("high", "coalesce(lowest, low) as low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        null_safe_join(edges, _find_min_neighbours(edges), ["high"])
        .selectExpr("if(low = lowest, high, low) as high", "lowest as low")
        .distinct()
    )


def _are_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    return (
        edges.selectExpr("stack(2, high, true, low, false) as (node, is_high)")
        .groupBy("node")
        .agg(F.expr("bool_or(is_high) and count(*) > 1").alias("is_unsettled"))
        .filter("is_unsettled")
        .isEmpty()
    )
