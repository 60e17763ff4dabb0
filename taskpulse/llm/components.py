"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.llm.text import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every node of the links (a, b): root is the smallest node that
    can be reached. Null and self links count as none.

    Each round ties the neighbours of a node to the smallest of them (first the larger
    neighbours, then the smaller ones), which halves long chains and leaves one star for each
    component. Only minima are gathered by node, so a node with very many links is no burden.
    """
    links = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            "a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.union(links.join(least, "a").select("a", F.col("m").alias("b"))) \
            .where("a > b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a")
        tied = stored(small.select("a", F.col("m").alias("b")).union(
            small.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct(), "links")
        # A star forest: every node has one link, and no centre has a smaller neighbour.
        loose = tied.groupBy("a").count().where("count > 1").select("a").union(
            tied.select("a").join(tied.select(F.col("b").alias("a")), "a", "left_semi"))
        links = tied
        if loose.isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
