"""Connected components of a graph that no machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retestlens.sources.lineage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``links`` (a, b) that has a smaller one.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest node it knows, then its smaller ones. Paths
    shorten by half each time, so the number of rounds grows with the logarithm
    of the longest path. Minima are combined before the shuffle and then
    joined, so a node with very many neighbours can be split over tasks. Each
    round is written to the checkpoint folder; an empty graph ends at once.
    """
    edges = cut_lineage(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(state) == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = tuple(state)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = cut_lineage(smaller.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct())
