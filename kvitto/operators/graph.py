"""Connected components of records.

Links are contracted with alternating stars: every node first hangs its larger
neighbours on its smallest one, then its smaller ones, until each component is
a single star around its smallest id. The number of rounds grows with the
logarithm of a component's diameter, so long chains need no round limit. A hub
only meets minima with map-side partial results and joins that adaptive
execution can split; no neighbour list is ever gathered. Each round is
checkpointed to the shared folder, so lost executors cost at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvitto.session import shared_folder


def _hang(edges: DataFrame, frame: DataFrame) -> DataFrame:
    """Hang the ends of ``frame`` (u, v) on the smallest v of each u in ``edges``."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return frame.join(least, "u")


def link_components(links: DataFrame) -> DataFrame:
    """``links`` has two id columns, in any order and direction, repeats
    allowed. Returns (node, component) for every linked node, where component
    is the smallest id reachable; a node linked only to itself is left out."""
    shared_folder(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where("u > v").distinct().checkpoint())
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hang(both, both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = _hang(large, large)
        edges = (small.select(F.explode(F.array(
                     F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                     F.struct(F.col("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.*").where("u > v").distinct().checkpoint())
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            hubs = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(hubs)
        before = state


def connected_components(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """``links`` has (node, key); ``nodes`` has (node). Returns (node, component)
    where component is the smallest node id in its component. Every record is
    linked to the smallest record of each of its keys, never to all of them."""
    links = links.select("node", "key")
    hubs = links.groupBy("key").agg(F.min("node").alias("hub"))
    found = link_components(links.join(hubs, "key").select("node", "hub"))
    return (nodes.select("node").distinct().join(found, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
