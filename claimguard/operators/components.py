"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimguard.session import ensure_checkpoint_dir


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b) between bigint nodes: (node, root), root the smallest node reachable.

    Only nodes with a link to another node appear. Alternates two steps until
    nothing changes: every node hands its larger neighbours to its smallest
    neighbour, then its smaller ones. The edges turn into stars around the roots
    in a number of rounds that grows with the logarithm of the longest path, and
    their number never grows.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(smallest, "u").select(
            F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = large.join(smallest, "u").where("v <> m").select(
            F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            smallest.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def smallest_reachable(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """For nodes (node, id): (node, component_id), the smallest id of the nodes reachable by links.

    Nodes are distinct bigints; each reaches itself. A null id gives way to others.
    """
    rooted = nodes.join(connected_components(links), "node", "left").select(
        "node", "id", F.coalesce("root", "node").alias("root"))
    return rooted.join(rooted.groupBy("root").agg(F.min("id").alias("component_id")), "root"
                       ).select("node", "component_id")
