"""Dashboard measures over cleaned marketplace users and stored purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numbers import percent
from marketlens.operators.profiling import month_spine_counts


def age_band(age: Column, width: int = 10) -> Column:
    return (F.floor(age / width) * width).cast("int")


def age_distribution(users: DataFrame, width: int = 10) -> DataFrame:
    """Users per age band (band_start = width * floor(age / width))."""
    return users.groupBy(age_band(F.col("age"), width).alias("band_start")).agg(
        F.count(F.lit(1)).alias("users"))


def profession_share(users: DataFrame) -> DataFrame:
    """Users and percent of users per profession."""
    counts = users.groupBy("profession").agg(F.count(F.lit(1)).alias("users"))
    total = F.sum("users").over(Window.partitionBy())
    return counts.select("profession", "users", percent(F.col("users"), total).alias("pct"))


def user_growth(users: DataFrame) -> DataFrame:
    """New users per calendar month (empty months 0) and the running total.

    Months are a bounded calendar spine, so the running total is a plain window.
    """
    monthly = month_spine_counts(users, "join_date", "new_users")
    w = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("total_users", F.sum("new_users").over(w).cast("long"))


def _in_period(ts: Column, start: str, end: str) -> Column:
    return (ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz"))


def engagement_kpis(users: DataFrame, purchases: DataFrame, start: str, end: str) -> DataFrame:
    """Total users, users who bought in [start, end), and percent who ever bought."""
    per_user = purchases.groupBy("user_id").agg(
        F.max(_in_period(F.col("purchase_date"), start, end).cast("int")).alias("_active"))
    joined = users.select(F.col("id").alias("user_id")).join(per_user, "user_id", "left")
    stats = joined.agg(F.count(F.lit(1)).alias("total_users"),
                       F.count_if(F.col("_active") == 1).cast("long").alias("active_users"),
                       F.count_if(F.col("_active").isNotNull()).alias("_buyers"))
    return stats.select("total_users", "active_users",
                        percent(F.col("_buyers"), F.col("total_users")).alias("buyer_pct"))


def spend_per_user(purchases: DataFrame) -> DataFrame:
    """Total amount, distinct buyers and amount per buyer."""
    per_user = purchases.groupBy("user_id").agg(F.sum("amount").alias("_s"))
    stats = per_user.agg(F.sum("_s").cast("double").alias("total_amount"),
                         F.count(F.lit(1)).alias("buyers"))
    return stats.select("total_amount", "buyers",
                        F.when(F.col("buyers") > 0, F.col("total_amount") / F.col("buyers"))
                        .alias("spend_per_buyer"))


def audience_segments(users: DataFrame, purchases: DataFrame, where: Column | None = None,
                      width: int = 10) -> DataFrame:
    """Users, buyers and their spend by age band and profession; ``where`` slices users."""
    per_user = purchases.groupBy("user_id").agg(F.sum("amount").alias("_spend"))
    audience = users.select(F.col("id").alias("user_id"),
                            age_band(F.col("age"), width).alias("band_start"), "profession")
    if where is not None:
        audience = audience.where(where)
    joined = audience.join(per_user, "user_id", "left")
    return joined.groupBy("band_start", "profession").agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.col("_spend")).alias("buyers"),
        F.coalesce(F.sum("_spend"), F.lit(0.0)).cast("double").alias("spend"))


def sales_in_period(purchases: DataFrame, start: str, end: str) -> DataFrame:
    """Purchases, total and mean amount with purchase_date in [start, end)."""
    inside = purchases.where(_in_period(F.col("purchase_date"), start, end))
    return inside.agg(F.count(F.lit(1)).alias("purchases"),
                      F.sum("amount").cast("double").alias("total_amount"),
                      F.avg("amount").cast("double").alias("mean_amount"))


def category_share(purchases: DataFrame) -> DataFrame:
    """Purchases, amount and amount share per category."""
    per_cat = purchases.groupBy("category").agg(F.count(F.lit(1)).alias("purchases"),
                                                F.sum("amount").cast("double").alias("amount"))
    total = F.sum("amount").over(Window.partitionBy())
    return per_cat.withColumn("share", F.col("amount") / total)


def top_buyers(users: DataFrame, purchases: DataFrame, k: int = 3) -> DataFrame:
    """The k users with the largest total amount, ties by smaller user id, with names.

    ``orderBy().limit(k)`` plans as a per-partition top-k and a k-row merge.
    """
    per_user = purchases.groupBy("user_id").agg(F.sum("amount").cast("double").alias("total_amount"))
    top = per_user.orderBy(F.col("total_amount").desc(), F.col("user_id").asc()).limit(k)
    names = users.select(F.col("id").alias("user_id"), "name")
    w = Window.orderBy(F.col("total_amount").desc(), F.col("user_id").asc())
    return top.join(names, "user_id", "left").select(
        F.row_number().over(w).cast("int").alias("rank"), "user_id", "name", "total_amount")


SLICES = ("month", "category", "band_start", "profession")


def sliced_sales(users: DataFrame, purchases: DataFrame, width: int = 10) -> DataFrame:
    """Sales per month, category, age band and profession, and per every subset of these four.

    ``sliced_by`` has a bit for each column that the row is grouped by, the month first; the other
    columns are NULL. So a NULL in the data is told from a NULL that means all. Purchases are first
    summed per buyer and slice: only these rows are repeated for the sixteen subsets.
    """
    audience = users.select(F.col("id").alias("user_id"), age_band(F.col("age"), width).alias("band_start"), "profession")
    per_buyer = purchases.groupBy("user_id", F.trunc(F.to_date("purchase_date"), "month").alias("month"), "category").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("amount"))
    cube = per_buyer.join(audience, "user_id").cube(*SLICES).agg(
        F.sum("purchases").alias("purchases"), F.count_distinct("user_id").alias("buyers"),
        F.sum("amount").cast("double").alias("total_amount"), F.grouping_id().alias("_all"))
    return cube.where("purchases > 0").select(
        *SLICES, "purchases", "buyers", "total_amount", (F.col("total_amount") / F.col("purchases")).alias("mean_amount"),
        (F.lit(2 ** len(SLICES) - 1) - F.col("_all")).cast("int").alias("sliced_by"))
