"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm.texts import settled


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links(a, b)`` to the smallest node it can reach.

    Returns ``(node, root)`` for all nodes that have a link to another node. Each pass hangs the
    larger neighbours of every node onto its smallest one, then joins the smaller neighbours of
    every node, so paths at least halve and the link count never grows. Links stay distributed;
    the driver sees only counts. Links with a null end or from a node to itself are ignored.
    """
    links = settled(_downward(links))
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b"), F.col("b"))).distinct()
        before = state
        links = settled(_join_smaller(_hang_larger(links)))


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node ``a`` to its smaller node ``b``."""
    return (links.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    # only larger neighbours move: the links themselves, read from their smaller end
    moved = links.join(least.withColumnRenamed("a", "b"), "b")
    return _downward(moved.select("a", F.col("least").alias("b")))


def _join_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a")
    return _downward(moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
                     .union(least.select("a", F.col("least").alias("b"))))
