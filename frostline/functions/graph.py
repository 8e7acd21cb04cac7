"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected graph given by ``links`` (a, b).

    Returns one row per linked node: node and component, the smallest node
    reachable from it. Links may repeat or point either way; links with a NULL
    end or from a node to itself are ignored.

    Every round reattaches each node's larger neighbours to the smallest node
    it knows of, then its smaller neighbours likewise, until all nodes hang
    directly under their component's smallest node. The number of rounds grows
    with the logarithm of the number of nodes. Each round's links are
    checkpointed, so a lost executor costs at most one round.
    """
    shared_dir(links.sparkSession)
    edges = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = _fingerprint(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.join(lowest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").where("b <> low")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")))
        edges = lowest.select("a", F.col("low").alias("b")).union(small).distinct().checkpoint()
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*").alias("n"),
                    F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]
