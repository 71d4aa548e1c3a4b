"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.store import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: ``node`` and ``component``, its smallest node.

    ``links`` has columns ``a`` and ``b``.  Every step hangs each node's larger
    neighbours, then its smaller ones, on the smallest neighbour.  That keeps
    components whole and ends with one star each, after a number of steps that
    grows with the logarithm of the nodes.
    """
    links = materialize(links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        now = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
        links = materialize(hang_smaller(hang_larger(links)), "links")


def hang_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node next to it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (both.filter("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.filter("least < a").select("a", F.col("least").alias("b"))).distinct())


def hang_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return (links.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b"))).distinct())
