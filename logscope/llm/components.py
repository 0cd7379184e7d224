"""Connected components of a link table, computed with joins and grouped minima.

The links never leave the executors. Each pass lets every node point to the
smallest node it can see (large-star, then small-star steps), which roughly
halves the remaining path lengths, so the number of passes grows with the
logarithm of the longest chain. Only grouped minima are taken, so a node with
any number of links needs no more memory than one with a single link. Every
pass is written to the shared checkpoint folder and read back, so a lost
executor costs only the current pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.session import stage


def _toward_minimum(edges: DataFrame, only_smaller: bool) -> DataFrame:
    """Relink neighbours of each node to the smallest node of its neighbourhood.

    ``edges`` holds (u, v) with u > v. With ``only_smaller`` the smaller
    neighbours (and the node itself) are relinked, else the larger ones.
    """
    both = edges if only_smaller else edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
    linked = both.join(low, "u")
    if only_smaller:
        moved = linked.select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(
            low.select("u", F.col("low").alias("v")))
    else:
        moved = linked.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.where("u > v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest node.

    Self-links, repeated links and nulls are ignored; an empty link table gives
    an empty result. Nodes without a link are not listed.
    """
    edges = stage(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .distinct(), "links")
    state = None
    while True:
        edges = stage(_toward_minimum(_toward_minimum(edges, only_smaller=False), only_smaller=True), "links")
        # The edges stop changing exactly when every component is a star around its minimum.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(now) == state:
            break
        state = tuple(now)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
