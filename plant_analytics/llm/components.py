"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plant_analytics.llm.storage import kept


def connected_components(edges: DataFrame) -> DataFrame:
    """For edges (``a``, ``b``) of longs: each ``node`` with ``component``, the smallest node it is linked with.

    Every round takes the smallest label among a node's neighbours and then the
    label of that label, so the number of rounds grows with the logarithm of
    the longest chain. Labels are written to the shared folder in each round.
    No group of neighbours is gathered anywhere: only minima are.
    """
    both = kept(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct())
    labels = kept(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
                  .select("node", F.least("node", "m").alias("component")))
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("further"))
        after = kept(lower.join(jump, "via").select("node", "old", F.least("via", "further").alias("component")))
        labels = after.select("node", "component")
        if after.where("old <> component").isEmpty():
            return labels
