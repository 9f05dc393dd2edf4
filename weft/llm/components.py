"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.words import stored


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node it knows, itself included."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = _smallest(both).select("a", F.least("a", "least").alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them. Expects ``a > b``."""
    least = _smallest(links)
    moved = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every node is either linked to one smaller node alone or has only larger neighbours."""
    ends = links.select("a", F.lit(1).alias("smaller"), F.lit(0).alias("larger")).union(links.select("b", F.lit(0), F.lit(1)))
    counts = ends.groupBy("a").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return counts.where("smaller > 1 or smaller > 0 and larger > 0").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node that a link between two nodes touches.

    ``links`` has columns ``a`` and ``b`` of one orderable type. Links are
    rewired to smaller nodes, alternating between both star steps, until every
    component is a star around its smallest node. The number of steps grows
    with the logarithm of the component size; each is written to the shared
    work folder. Repeated links and links of a node to itself change nothing.
    """
    current = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while not _are_stars(current):
        current = stored(_small_star(_large_star(current)), "components")
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(current.select("b", "b").distinct())
