"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and chains shrink geometrically, so even very long ones converge in few iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from spokehouse.operators.lookups import NarrowLookup
from spokehouse.sources.scratch import advance_staged_state, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected ``(node, neighbour)`` edges with their component's smallest node.

    Returns ``node`` and ``component``, omitting each component's smallest node, which is its own
    label. Nodes may be of any orderable type.
    """
    canonical_edges = stage(
        edges.select(
            greatest("node", "neighbour").alias("high"),
            least("node", "neighbour").alias("low"),
        )
        .where(col("high") != col("low"))
        .distinct()
    )
    while not _is_forest_of_stars(canonical_edges):
        canonical_edges = advance_staged_state(
            canonical_edges, lambda current: _small_star(_large_star(current))
        )
    return canonical_edges.toDF("node", "component")


def _min_neighbour_lookup(edges: DataFrame) -> NarrowLookup:
    return NarrowLookup(
        stage(edges.groupBy("high").agg(F.min("low").alias("lowest"))), ["high"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _min_neighbour_lookup(edges)
        .attach(edges, ["low"])
        .select("high", coalesce("lowest", "low").alias("low"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        _min_neighbour_lookup(edges)
        .attach(edges)
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has exactly one edge."""
    return (
        edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
        .groupBy("node")
        .agg(F.max("is_high").alias("is_high"), count("*").alias("links"))
        .where((col("is_high") == 1) & (col("links") > 1))
        .isEmpty()
    )
