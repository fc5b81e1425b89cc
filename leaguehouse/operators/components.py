"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguehouse.session import stored


def _checksum(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")), F.sum(F.xxhash64("node") % 1_000_003)).first()
    return tuple(row)


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each linked node with the smallest node of its component: columns ``node`` and ``component``.

    Alternates two steps until the links no longer change: every node hands its
    smallest neighbour to its larger neighbours, then to its smaller ones. Every
    pair of steps shortens paths by a constant factor, so a chain of n nodes takes
    about log n rounds. Links stay in tables; only a checksum reaches the driver.
    Null ends and links from a node to itself are ignored; an empty table of links
    gives an empty result.
    """
    edges = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                   .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "links")
    state = _checksum(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        outward = (both.join(lowest, "node").where(F.col("root") > F.col("node"))
                   .select(F.col("root").alias("node"), F.least("node", "low").alias("root")).distinct())
        lowest = outward.groupBy("node").agg(F.min("root").alias("low"))
        inward = (outward.join(lowest, "node")
                  .select(F.explode(F.array(F.struct(F.col("node"), F.col("low").alias("root")),
                                            F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("e"))
                  .select("e.node", "e.root").where("node != root").distinct())
        edges = stored(inward, "links")
        before, state = state, _checksum(edges)
        if state == before:
            break
    roots = edges.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct()
    return edges.select("node", F.col("root").alias("component")).unionByName(roots)
