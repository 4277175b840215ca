"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.llm.support import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest node it reaches.

    Alternates two steps until nothing changes: every node hands its larger,
    then its smaller neighbours to the smallest node it knows (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014).  The table never
    grows beyond its first size, the number of passes grows with the logarithm
    of the number of nodes, and a node with very many links is a skewed join
    key, which adaptive execution splits, never one group in memory.
    """
    a, b = F.col("a"), F.col("b")
    links = stored(links.where(a != b).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.unionByName(links.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("_m")).select("a", F.least("a", "_m").alias("_m"))
        large = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("_m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("_m"))
        small = (large.join(least, "a").where(b != F.col("_m")).select(b.alias("a"), F.col("_m").alias("b"))
                 .unionByName(least.select("a", F.col("_m").alias("b"))))
        links = stored(small.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                       "links")
    roots = links.select(a.alias("node"), b.alias("root"))
    return roots.unionByName(links.select(b.alias("node"), b.alias("root")).distinct())
