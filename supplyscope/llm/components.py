"""Connected components of a graph given as links, as Spark joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscope.llm.batches import release, stored


def _with_least(links: DataFrame) -> DataFrame:
    """Add m, the smallest neighbour of a. A join, so that a node with very many neighbours can be split."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("m")), "a")


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node, and the node, at its smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = _with_least(both).withColumn("m", F.least("a", "m"))
    return least.where("b > a and b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _chain_smaller(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return _with_least(down).select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a != b")


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of `links` (columns a and b).

    The component is the smallest node that can be reached. Each round replaces
    the links by ones that lead to smaller nodes and stores them; it ends when
    every component is a star around its smallest node. Links may repeat and
    may join a node with itself; nodes without a link to another are left out.
    """
    links = stored(links.where("a != b").select("a", "b").distinct(), "links")
    state = None
    while True:
        links = stored(_chain_smaller(_towards_smallest(links).distinct()).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            release(links.sparkSession)
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
