"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.tables import stored


def connect(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of ``links``
    (columns ``a`` and ``b``).

    Each round links every node's larger neighbours to its smallest neighbour, then its smaller
    neighbours likewise, until every node hangs on its root.  The number of rounds grows with
    the logarithm of the longest chain, and links never grow in number."""
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                              F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")) \
            .select("e.u", "e.v").where("u != v").distinct()
        after = stored(small, "links")
        if _content(after) == _content(edges):
            return after.select(F.col("u").alias("node"), F.col("v").alias("root")) \
                .unionByName(after.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        edges = after


def _content(edges: DataFrame) -> tuple:
    """Number of links and a hash of all of them, to see whether a round changed any."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
