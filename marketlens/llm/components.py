"""Connected components of a graph held as a DataFrame of edges (distributed union-find)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (a, b) to the smallest node it can reach: node, root.

    Each pass links all larger neighbours of a node to its smallest one, then all smaller
    ones likewise, until only stars are left. Passes grow with the logarithm of the longest
    path. Nodes may have any type that can be compared; NULL ends and loops are ignored.
    """
    links = stored(edges.select("a", "b").filter("a <> b").distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
        smallest = smallest.withColumn("m", F.least("m", "node"))
        larger = (both.join(smallest, F.col("a") == F.col("node")).filter("b > a")
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").distinct())
        # Now every edge points from a larger node (a) to a smaller one (b).
        least = larger.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
        smaller = larger.join(least, F.col("a") == F.col("node"))
        links = stored(smaller.select("b", "m").union(least.select("node", "m"))
                       .toDF("a", "b").filter("a <> b").distinct())
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        before = state
