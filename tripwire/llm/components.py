"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); the component is its smallest node.

    Each round joins the larger neighbours of a node to the smallest one, then
    the smaller neighbours, so long chains shrink fast and every step is a
    grouping or a join whose hot nodes Spark can split.  Ends when every node
    hangs on one other that hangs on none itself.
    """
    edges = (links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
             .where("high > low").distinct())
    while True:
        edges = stored(edges, "links")
        ends = edges.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
            edges.select("low", F.lit(0), F.lit(1)))
        loose = (ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
                 .where("up > 1 or up = 1 and down = 1"))
        if not loose.agg(F.count("*")).first()[0]:
            break
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = (both.groupBy("node").agg(F.min("other").alias("least"))
                 .select("node", F.least("node", "least").alias("least")))
        large = edges.join(least, edges["low"] == least["node"]).select("high", F.col("least").alias("low"))
        root = large.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        edges = (large.join(root, large["high"] == root["node"]).where("low > least")
                 .select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .union(root).distinct())
    return edges.union(edges.select("low", "low").distinct()).toDF("node", "component")
