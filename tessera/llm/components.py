"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import stored


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _to_lowest(pairs: DataFrame) -> DataFrame:
    """Each ``(node, other)`` pair with the lowest number among the node and all its others."""
    lowest = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    return pairs.join(lowest, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root``: for each node of the edges ``(a, b)``, the lowest node reachable from it.

    Every round hangs each node's larger neighbours, then its smaller ones, on its lowest neighbour;
    the edge list never grows and becomes a star around each root after a number of rounds that is
    about logarithmic in the longest chain. Minima are combined before the shuffle and joined back,
    so a node with very many neighbours is never gathered in one place.
    """
    def tidy(df: DataFrame) -> DataFrame:
        return stored(df.where("a > b").distinct(), "component-edges")

    current = tidy(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while (now := _signature(current)) != before:
        before = now
        both = current.select(F.col("a").alias("node"), F.col("b").alias("other")).union(current.select("b", "a"))
        larger = tidy(_to_lowest(both).where("other > node").select(F.col("other").alias("a"), F.col("low").alias("b")))
        down = _to_lowest(larger.select(F.col("a").alias("node"), F.col("b").alias("other")))
        current = tidy(down.select(F.col("other").alias("a"), F.col("low").alias("b"))
                       .union(down.select("node", "low")))
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        current.select("b", "b").distinct())
