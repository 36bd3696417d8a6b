"""Connected components of a graph given as links, of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _nearest(edges: DataFrame) -> DataFrame:
    """Each edge ``(u, v)`` with the smallest neighbour of ``u``. The minimum is taken
    before the shuffle, and the join can split a node with very many edges."""
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("least")), "u")


def _round(edges: DataFrame) -> DataFrame:
    """Hang all larger neighbours of every node on its smallest neighbour, then all
    smaller ones."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = (_nearest(both).filter("v > u")
             .select(F.col("v").alias("u"), F.least("least", "u").alias("v")).filter("u > v").distinct())
    small = _nearest(large)
    return (small.select(F.col("v").alias("u"), F.col("least").alias("v"))
            .unionByName(small.select("u", F.col("least").alias("v"))).filter("u > v").distinct())


def connect(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (columns ``a, b``); a component
    is named after its smallest node. Links to oneself and repeated ones are harmless.

    Alternating star contraction: about log(n) rounds even for long chains. Each
    round's edges, never more than at first, are written to the checkpoint folder.
    """
    edges = (links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .filter("u > v").distinct().checkpoint())
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before = now
        edges = _round(edges).checkpoint()
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
