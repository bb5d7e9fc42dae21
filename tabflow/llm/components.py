"""Connected components of a link table, for link tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.storage import saved


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node it touches."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct()


def _digest(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: columns ``node`` and ``component``.

    ``links`` has two BIGINT columns, ``a`` and ``b``; direction, repeats and links of
    a node to itself do not matter.  ``component`` is the smallest node id that can be
    reached.  Nodes that occur in no link to another node are not returned, so an empty
    table gives an empty table.

    Alternating star contractions shorten every path to one step in a number of passes
    that grows with the logarithm of the longest path.  Each pass is a grouped minimum
    and a join, and only a count and a checksum reach the driver.
    """
    edges = saved(links.where("a <> b").select("a", "b").distinct(), "components")
    before = _digest(edges)
    while before[0]:
        edges = saved(_small_star(_large_star(edges)), "components")
        after = _digest(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
