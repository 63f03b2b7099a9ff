"""What groups of buyers and members do over the months after they started."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import month_start
from marketlens.functions.numbers import ratio_round
from marketlens.operators.marketing import eligible


def buyer_value(purchases: DataFrame) -> DataFrame:
    """Revenue per buyer of each cohort, added up month by month since its first purchase.

    A cohort is all users whose first purchase falls in one month. Each has a row for every
    month up to the latest one with a purchase, also where it bought nothing.
    """
    monthly = purchases.where("purchase_date IS NOT NULL").groupBy(
        "user_id", month_start(F.col("purchase_date")).alias("month")).agg(F.sum("amount").alias("revenue"))
    # A user has at most one row per month here, so the window over users stays small.
    started = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    new_buyer = F.when(F.col("month") == F.col("cohort_month"), 1).otherwise(0)
    sums = started.groupBy("cohort_month", "month").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"), F.sum(new_buyer).alias("buyers"))

    latest = F.max("month").over(Window.partitionBy())  # over one row per cohort and month
    calendar = (sums.withColumn("latest", latest).where("month = cohort_month").select(
        "cohort_month", F.explode(F.expr("sequence(cohort_month, latest, INTERVAL 1 MONTH)")).alias("month")))
    filled = calendar.join(sums, ["cohort_month", "month"], "left")
    so_far = Window.partitionBy("cohort_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    totals = filled.select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_number"),
        F.sum("buyers").over(so_far).alias("buyers"),
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
        F.sum("revenue").over(so_far).cast("double").alias("total_revenue"))
    return totals.withColumn("value_per_buyer", F.col("total_revenue") / F.col("buyers"))


def retention_by_tier(members: DataFrame, entries: DataFrame) -> DataFrame:
    """Members of each tier and sign-up month who came back, per month of activity.

    Members who never came since they joined form a row without a month of activity.
    """
    joined = eligible(members).select(F.col("id").alias("user_id"), "tier",
                                      month_start(F.col("date_joined")).alias("cohort_month"))
    seen = entries.select(F.col("user_id").alias("visitor"),
                          month_start(F.col("entry_at")).alias("activity_month")).distinct()
    active = joined.join(seen, (F.col("visitor") == F.col("user_id"))
                         & (F.col("activity_month") >= F.col("cohort_month")), "left")
    counts = active.groupBy("tier", "cohort_month", "activity_month").agg(F.count("visitor").alias("active_users"))
    sizes = joined.groupBy("tier", "cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, ["tier", "cohort_month"]).select(
        "tier", "cohort_month", "activity_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("months_since_join"),
        "active_users", "cohort_size",
        ratio_round(F.col("active_users"), F.col("cohort_size"), 2, 5, factor=100).alias("retention_pct"))


def entry_pages(members: DataFrame, entries: DataFrame, metrics: DataFrame, within_days: int = 30) -> DataFrame:
    """Per page on which members first arrived: how many came back soon, and what they brought in."""
    day = F.to_date("entry_at")
    # The set holds one value per date at most, however often a member comes.
    visits = entries.where("entry_at IS NOT NULL").groupBy("user_id").agg(
        F.min(F.struct("entry_at", "id", "page_id")).alias("first"), F.collect_set(day).alias("days"))
    first_day = F.to_date("first.entry_at")
    came_back = F.exists("days", lambda other: (other > first_day) & (other <= F.date_add(first_day, within_days)))
    arrivals = visits.select("user_id", F.col("first.page_id").alias("page_id"), came_back.cast("int").alias("back"))
    arrivals = arrivals.join(eligible(members).select(F.col("id").alias("user_id")), "user_id", "left_semi")
    earned = metrics.groupBy("user_id").agg(F.sum("revenue").alias("revenue"))
    pages = arrivals.join(earned, "user_id", "left").groupBy("page_id").agg(
        F.count(F.lit(1)).alias("members"), F.sum("back").alias("returned"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"))
    return pages.select(
        "page_id", "members", "returned",
        ratio_round(F.col("returned"), F.col("members"), 2, 5, factor=100).alias("returned_pct"), "revenue",
        ratio_round(F.col("revenue"), F.col("members"), 2, 38, num_scale=2).alias("revenue_per_member"))


def calendar_stability(purchases: DataFrame, x: float = 0.3, y: float = 0.7) -> DataFrame:
    """XYZ class of each category from its revenue in every calendar month, empty months as zero."""
    monthly = purchases.where("purchase_date IS NOT NULL").groupBy(
        "category", month_start(F.col("purchase_date")).alias("month")).agg(
        F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)).alias("revenue"))
    everything = Window.partitionBy()  # over one row per category and month
    spans = monthly.select("category", F.min("month").over(everything).alias("first"),
                           F.max("month").over(everything).alias("last")).distinct()
    empty = spans.select("category", F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")).alias("month"),
                         F.lit(0.0).alias("revenue"))
    filled = monthly.union(empty).groupBy("category", "month").agg(F.sum("revenue").alias("revenue"))
    stats = filled.groupBy("category").agg(F.count(F.lit(1)).cast("int").alias("months"),
                                           F.stddev_samp("revenue").alias("deviation"), F.avg("revenue").alias("mean"))
    cv = F.when(F.col("mean") != 0, F.col("deviation") / F.col("mean"))
    return stats.select("category", "months", cv.alias("cv")).withColumn(
        "xyz_class", F.when(F.col("cv") <= x, "X").when(F.col("cv") <= y, "Y").otherwise("Z"))
