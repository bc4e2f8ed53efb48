"""Connected components of a graph given as a table of links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelprep.llm.tables import BROADCAST_ROWS, written


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for links ``a``, ``b``.

    Every node's neighbours are tied to the smallest of them, first those above
    it and then those below, until each node has one link, to a root; this
    takes about as many rounds as the logarithm of the longest chain.  Roots
    themselves and nodes without links are left out.
    """
    edges = written(oriented(links), "edges")
    while not all_stars(edges):
        # The smallest neighbours are at most twice as many as the links.
        few = 2 * edges.count() <= BROADCAST_ROWS
        both = edges.union(edges.select("b", "a"))
        above = with_least(both, F.least("a", F.min("b")), few).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        below = with_least(above, F.min("b"), few)
        tied = below.select("a", F.col("m").alias("b")).union(below.select("b", "m"))
        edges = written(oriented(tied), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def with_least(links: DataFrame, least: Column, few: bool) -> DataFrame:
    """``links`` with ``m``, the value of ``least`` over all links of ``a``."""
    found = links.groupBy("a").agg(least.alias("m"))
    return links.join(F.broadcast(found) if few else found, "a")


def all_stars(edges: DataFrame) -> bool:
    """Whether every node either has one link to a smaller node or only links to larger ones."""
    ends = edges.select("a", F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("a").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    return nodes.where("up > 1 or (up > 0 and down > 0)").count() == 0


def oriented(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
