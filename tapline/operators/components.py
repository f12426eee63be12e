"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.sources.staging import staged


def _stars(links: DataFrame) -> DataFrame:
    """One round: link every node's larger, then its smaller neighbours to its least one."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    larger = both.where("b > a").join(least, "a").select(
        F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = larger.groupBy("a").agg(F.min("b").alias("least"))
    smaller = larger.join(least, "a").where("b <> least").select(
        F.col("b").alias("a"), F.col("least").alias("b"))
    return smaller.unionByName(least.withColumnRenamed("least", "b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for the links (a, b): component is the smallest node reachable.

    Alternates star rounds, which need no list of neighbours and take a number
    of rounds that grows with the logarithm of the longest path.  Each round is
    written to the shared checkpoint folder in place of the one before.  Links
    to null are left out; the smallest node of a component has no row.
    """
    links = staged(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen, links = state, staged(_stars(links), "links", replaces=links)
