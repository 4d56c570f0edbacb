"""Groups of things that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_groups(links: DataFrame) -> DataFrame:
    """For links (``a``, ``b``): each ``node`` and the ``first`` of its group, the smallest node in it.

    Links are turned towards ever smaller nodes, first those to larger neighbours
    and then those to smaller ones, until all nodes of a group point to its
    smallest. That takes a number of rounds in the order of the logarithm of the
    group's size. No node's neighbours are gathered; each round is checkpointed.
    """
    down = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        both = down.union(down.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        turned = smaller.union(least.toDF("a", "b")).distinct().checkpoint()
        if turned.count() == down.count() and turned.exceptAll(down).isEmpty():
            return down.toDF("node", "first") \
                .union(down.select("b", "b").distinct())
        down = turned
