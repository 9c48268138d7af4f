"""Connected components of a graph whose links are rows of a DataFrame.

Alternating star contraction: every node first hands its larger neighbours to
its smallest neighbour, then its smaller ones. After a few rounds each component
is a star around its smallest node. A round is two aggregates and two joins on
the node, so no component is ever gathered in one task or on the driver, and
the links of a node with very many neighbours are split by the adaptive join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(lowest.select("a", F.col("m").alias("b"))).where("a <> b")


def _all_stars(links: DataFrame) -> bool:
    """Whether every node has one link to a smaller node, or only links to larger ones.

    One small aggregate, where another round that changes nothing would cost several shuffles.
    """
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("down"), F.lit(0).alias("up"))
    nodes = ends.union(links.select("b", F.lit(0), F.lit(1))).groupBy("id").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return nodes.agg(F.count_if(F.col("down") + F.col("up") > 1)).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every node in `links` (columns a and b), component being the smallest id reachable.

    Repeated links, links from a node to itself and links with a null end add
    nothing. An empty input gives an empty result.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.distinct())
    while not _all_stars(links):
        links = stored(_small_star(_large_star(links).distinct()).distinct())
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
