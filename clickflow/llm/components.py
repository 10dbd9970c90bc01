"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.scratch import saved


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Point each node's larger (``large``) or smaller neighbours at its smallest one."""
    both = edges.select("node", "other")
    if large:
        both = both.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    linked = both.join(least, "node")
    moved = linked.where(F.col("other") > F.col("node")) if large else linked
    hops = moved.select(F.col("other").alias("node"), F.col("least").alias("other"))
    if not large:
        hops = hops.unionByName(least.select("node", F.col("least").alias("other")))
    return hops.where("node > other").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(node, other)``.

    ``component`` is the smallest node reachable. Large-star and small-star
    rounds (each an aggregate and a join on the node) flatten every component
    into a star around its smallest node; the number of rounds grows with the
    logarithm of the component size. Each round is written to the shared folder,
    so a lost executor costs one round at most. Loops and repeated edges do not
    matter; an empty table gives an empty result.
    """
    edges = saved(
        edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        .where("node > other").distinct(),
        "edges",
    )
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            break
        mark = now
        edges = saved(_stars(_stars(edges, large=True), large=False), "stars")
    roots = edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return edges.select("node", F.col("other").alias("component")).unionByName(roots)
