"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import materialize

#: A receipt with more products is cut into blocks of about this many.
BLOCK_SIZE = 256


def product_pairs(items: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """product_a < product_b for every receipt that holds both, from distinct (order_id, product_id).

    A receipt of n products has n(n-1)/2 pairs. To spread them over tasks, its products are cut
    into blocks by hash, and each pair of blocks is joined on its own; small receipts are one block.
    """
    # The count needs no window over a receipt, so no task has to hold one whole.
    sizes = items.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block_size).alias("blocks"))
    cut = items.join(sizes.where("blocks > 0"), "order_id").select(
        "order_id", "product_id", "blocks",
        F.pmod(F.xxhash64("product_id"), F.col("blocks")).alias("block"))
    left = cut.select("order_id", F.col("product_id").alias("a"), F.col("block").alias("row"),
                      F.explode(F.sequence("block", F.col("blocks") - 1)).alias("column"))
    right = cut.select("order_id", F.col("product_id").alias("b"), F.col("block").alias("column"),
                       F.explode(F.sequence(F.lit(0).cast("long"), "block")).alias("row"))
    met = left.join(right, ["order_id", "row", "column"]).where("row < column OR a < b")
    return met.select(F.least("a", "b").alias("product_a"), F.greatest("a", "b").alias("product_b"))


def products_bought_together(lines: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Per pair of products: receipts with both, support, confidence each way and lift."""
    items = materialize(lines.select("order_id", "product_id").distinct())
    receipts = F.lit(items.agg(F.count_distinct("order_id")).first()[0])
    alone = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("receipts"))
    pairs = product_pairs(items, block_size).groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("receipts"))
    for side in "ab":
        pairs = pairs.join(alone.toDF(f"product_{side}", f"receipts_{side}"), f"product_{side}")
    both, a, b = F.col("receipts"), F.col("receipts_a"), F.col("receipts_b")
    return pairs.select("product_a", "product_b", "receipts", "receipts_a", "receipts_b",
                        (both / receipts).alias("support"), (both / a).alias("confidence_ab"),
                        (both / b).alias("confidence_ba"),
                        (both.cast("double") * receipts / (a.cast("double") * b)).alias("lift"))
