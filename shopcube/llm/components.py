"""Connected components of a graph whose links fill a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcube.llm.storage import saved


def component_ids(links: DataFrame, first: str, second: str) -> DataFrame:
    """``node`` and ``component``, the smallest node that can be reached, for each node with a link.

    Each round hangs every node's neighbours on the smallest neighbour, first the larger ones, then
    the smaller ones, until all nodes hang on the root of their component.  The number of
    rounds grows with the logarithm of the longest path.  A node's neighbours are only ever reduced
    to their minimum, so a node with very many links needs no large group.  Nulls and links of a
    node with itself are ignored.
    """
    a, b = F.col(first), F.col(second)
    edges = saved(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    state = _state(edges)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        roots = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(roots, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(smaller.union(roots.select("u", F.col("m").alias("v"))).distinct(), "links")
        if (now := _state(edges)) == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.hash("u", "v").cast("long")), F.bit_xor(F.xxhash64("u", "v"))).first())
