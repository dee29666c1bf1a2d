"""Connected components of a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epicast.sources.steps import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has the columns ``a`` and ``b`` (long). Returns ``node`` and
    ``component``, one row per node that has a link to another node; an empty
    table of links gives an empty result. Null ends and links of a node with
    itself are ignored, repeated links count once.

    Alternates two contractions until nothing changes: every node passes its
    smallest neighbour to its larger ones, then to its smaller ones. The
    number of rounds grows with the logarithm of the longest path. Smallest
    neighbours are partially aggregated, so a node with very many links sends
    one row per task.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = saved(edges, "links")
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _contract(both.where("a is not null"), "n.b > n.a")
        edges = saved(_contract(edges, "n.b < n.a"), "links")
        new_state = _state(edges)
        if new_state == state:
            break
        state = new_state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _state(edges: DataFrame) -> tuple:
    """Number of links and an order-free checksum of them."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def _contract(edges: DataFrame, side: str) -> DataFrame:
    """Links the neighbours on one side of each node, and the node, to the
    smallest node among them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    joined = edges.alias("n").join(smallest.alias("s"), "a").select("n.a", "n.b", F.least("s.low", "n.a").alias("low"))
    moved = joined.where(side.replace("n.", "")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = smallest.select("a", F.least("low", "a").alias("b"))
    return moved.unionByName(own).where("a != b").distinct()
