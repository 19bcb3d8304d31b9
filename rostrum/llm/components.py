"""Connected components of a table of links, computed in rounds of joins and group minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostrum.llm.common import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is its smallest node.

    Two steps alternate until the links stand still.  The first points a node's larger neighbours
    at its smallest neighbour, the second does so for its smaller ones.  What remains is one star
    around the smallest node of each component.  The rounds grow with the logarithm of the longest
    chain, and no step gathers the neighbours of a node in one place.
    """
    down = F.struct(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    links = checkpointed(links.filter("a <> b").select(down.alias("l")).select("l.u", "l.v").distinct())
    state = _fingerprint(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        links = both.join(nearest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        nearest = links.groupBy("u").agg(F.min("v").alias("m"))
        moved = links.join(nearest, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = checkpointed(nearest.select("u", F.col("m").alias("v")).unionByName(moved).distinct())
        before, state = state, _fingerprint(links)
        if before == state:
            break
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and an order-free hash: equal for equal link tables."""
    half = F.xxhash64("u", "v").bitwiseAND(F.lit((1 << 40) - 1))
    return tuple(links.agg(F.count("*"), F.sum(half)).first())
