"""Connected components of a graph of links, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerflow.llm.text import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang the neighbours of every node on the smallest of them: the larger neighbours, or the smaller ones.

    Links run from a larger node ``a`` to a smaller node ``b``.
    """
    if large:
        near = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links
    least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = near.join(least, "a")
    if large:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least).where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node, component``.

    ``links`` has the nodes ``a`` and ``b`` (long) in any order. Alternating large-star and small-star steps shrink
    every component to a star in a number of rounds that grows with the logarithm of its size. Each round is a
    table of its own. Smallest nodes are aggregated before the shuffle; nodes without a link do not appear.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before = None
    while True:
        links = stored(_star(_star(links, large=True), large=False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
