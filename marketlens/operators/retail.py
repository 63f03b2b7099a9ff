"""Retail receipt reports: units, average check, promo share, margin, multi-metric ABC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numbers import percent
from marketlens.operators import classify


def catalogue_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Receipt lines with their product's category; unknown products are left out.

    The planner chooses the join strategy from runtime sizes (AQE); a catalogue is
    usually small enough to be broadcast, but its size is not assumed here.
    """
    return lines.join(products.select("product_id", "level1", "level2"), "product_id", "inner")


def is_promo(price: str = "price", regular: str = "regular_price") -> Column:
    """A line is on promo when sold below the regular price; a NULL price is not promo."""
    return F.coalesce(F.col(price) < F.col(regular), F.lit(False))


def line_value(price: str = "price", qty: str = "quantity") -> Column:
    """price x quantity, a NULL price adding 0."""
    return F.coalesce(F.col(price) * F.col(qty), F.lit(0.0))


def units_by_category(lines: DataFrame) -> DataFrame:
    return lines.groupBy("level1").agg(F.sum("quantity").cast("double").alias("units"))


def top_category(units: DataFrame) -> DataFrame:
    """The category with most units; the smallest name wins a tie."""
    return units.orderBy(F.col("units").desc(), F.col("level1").asc()).limit(1)


def units_by_subcategory(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("level2").isNotNull()).groupBy("level1", "level2").agg(
        F.sum("quantity").cast("double").alias("units"))


def average_check(lines: DataFrame, day: dt.date | str) -> DataFrame:
    """Mean receipt total on one calendar day, half up to 2 places, and the receipt count.

    The day is a half-open timestamp range, so the filter reaches the Parquet scan.
    """
    start = F.lit(str(day)).cast("date")
    ts = F.col("accepted_at")
    on_day = lines.where((ts >= start.cast("timestamp_ntz"))
                         & (ts < F.date_add(start, 1).cast("timestamp_ntz")))
    per_receipt = on_day.groupBy("order_id").agg(F.sum(line_value()).alias("_total"))
    stats = per_receipt.agg(F.count(F.lit(1)).alias("receipts"), F.avg("_total").alias("_avg"))
    return stats.select(start.alias("day"), "receipts",
                        F.round("_avg", 2).cast("decimal(18,2)").alias("average_check"))


def promo_share(lines: DataFrame, category: str) -> DataFrame:
    """Share of a category's units sold below the regular price, half up to 2 places."""
    inside = lines.where(F.col("level1") == category)
    stats = inside.agg(F.sum(F.when(is_promo(), F.col("quantity")).otherwise(0.0)).alias("_promo"),
                       F.sum("quantity").alias("_units"))
    share = F.when(F.col("_units") != 0, F.col("_promo") / F.col("_units"))
    return stats.select(F.lit(category).alias("category"),
                        F.round(share, 2).cast("decimal(3,2)").alias("promo_share"))


def promo_breakdown(lines: DataFrame, category: str) -> DataFrame:
    """Units and percent of units on promo and not on promo within a category."""
    inside = lines.where(F.col("level1") == category)
    per_flag = inside.groupBy(is_promo().alias("promo")).agg(
        F.sum("quantity").cast("double").alias("units"))
    total = F.sum("units").over(Window.partitionBy())
    pct = F.round(F.col("units") * 100 / total, 2).cast("decimal(5,2)")
    return per_flag.select("promo", "units", pct.alias("pct"))


def margin_by_category(lines: DataFrame) -> DataFrame:
    """Margin, revenue and margin percent of revenue per category."""
    both = F.col("price").isNotNull() & F.col("cost_price").isNotNull()
    per_cat = lines.groupBy("level1").agg(
        F.coalesce(F.sum(F.when(both, (F.col("price") - F.col("cost_price")) * F.col("quantity"))),
                   F.lit(0.0)).cast("double").alias("margin"),
        F.coalesce(F.sum(F.col("price") * F.col("quantity")), F.lit(0.0)).cast("double")
        .alias("revenue"))
    return per_cat.withColumn(
        "margin_pct", F.when(F.col("revenue") != 0, F.col("margin") * 100 / F.col("revenue")))


def multi_metric_abc(lines: DataFrame, key: str = "level2", a: float = 0.8,
                     b: float = 0.95) -> DataFrame:
    """ABC by units and by revenue separately (strict thresholds), with a combined label."""
    items = lines.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.sum("quantity").cast("double").alias("quantity"),
        F.sum(line_value()).cast("double").alias("revenue"))
    by_qty = classify.abc(items, key, "quantity", a, b, strict=True, bounded_items=True) \
        .select(key, "quantity", "revenue", F.col("abc_class").alias("_q"))
    by_rev = classify.abc(items.select(key, "revenue"), key, "revenue", a, b, strict=True,
                          bounded_items=True).select(key, F.col("abc_class").alias("_r"))
    return by_qty.join(by_rev, key).select(
        key, "quantity", "revenue", F.concat_ws(" ", "_q", "_r").alias("abc_combined"))


def abc_xyz_by_product(lines: DataFrame) -> DataFrame:
    """ABC-XYZ class of every product, ranked with the distributed running share."""
    # One pass over the lines: product x month-of-year sums feed both classifications.
    monthly = lines.groupBy("product_id", F.month("accepted_at").alias("month")).agg(
        F.sum(line_value()).alias("month_value"))
    items = monthly.groupBy("product_id").agg(F.sum("month_value").cast("double").alias("revenue"))
    abc_part = classify.abc(items, "product_id", "revenue", 0.8, 0.9).select(
        "product_id", "revenue", "cum_share", "abc_class")
    xyz_part = classify.xyz(monthly, "product_id").select("product_id", "cv", "xyz_class")
    return abc_part.join(xyz_part, "product_id", "left").select(
        "product_id", "revenue", "cum_share", "abc_class", "cv", "xyz_class",
        F.concat("abc_class", "xyz_class").alias("code"))
