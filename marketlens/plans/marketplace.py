"""Marketplace analyses: cleaning, RFM segmentation and ABC-XYZ of categories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import classify, cleaning, cohorts, rfm
from marketlens.session import materialize
from marketlens.sources.tables import read_table

AS_OF = dt.datetime(2024, 7, 1)


def _raw(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "shop_users_raw"), read_table(spark, root, "shop_purchases_raw")


def stored_purchases(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    users, purchases = _raw(spark, root)
    return cleaning.stored_purchases(users, purchases, as_of)


def shop_users_clean(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Cleaned users, one row per raw row."""
    return cleaning.clean_users(read_table(spark, root, "shop_users_raw"), as_of)


def shop_purchases_clean(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Cleaned purchases, one row per raw row (repeats kept)."""
    return cleaning.clean_purchases(read_table(spark, root, "shop_purchases_raw"), as_of)


def rfm_metrics(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per known buyer."""
    return rfm.rfm_metrics(stored_purchases(spark, root, as_of))


def rfm_scores(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """R, F and M tercile scores and the RFM code per buyer."""
    # The per-buyer table feeds three passes (two sets of edges and the ranks).
    return rfm.rfm_scores(materialize(rfm_metrics(spark, root, as_of)))


def rfm_segment_counts(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Buyers and share of buyers per RFM code."""
    return rfm.rfm_segment_counts(rfm_scores(spark, root, as_of))


def rfm_actions(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Recommended marketing action per buyer."""
    return rfm.rfm_actions(rfm_scores(spark, root, as_of))


def rfm_segment_trends(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Buyers and share of buyers per RFM code at the end of each month of purchases."""
    return rfm.segment_trends(stored_purchases(spark, root, as_of))


def buyer_value_by_cohort(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """What buyers have spent by each month after their first purchase."""
    return cohorts.buyer_value(stored_purchases(spark, root, as_of))


def xyz_calendar_months(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Demand stability per category over calendar months, months without sales as zero."""
    return cohorts.calendar_stability(stored_purchases(spark, root, as_of))


def _category_revenue(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("category").agg(F.sum("amount").cast("double").alias("revenue"))


def abc_by_category(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """ABC class per purchase category by revenue share (A <= 0.8, B <= 0.9)."""
    revenue = _category_revenue(stored_purchases(spark, root, as_of))
    out = classify.abc(revenue, "category", "revenue", 0.8, 0.9, strict=False, bounded_items=True)
    return out.select("category", "revenue", "cum_share", "abc_class")


def xyz_by_category(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """XYZ class per category from revenue variation over months of the year."""
    monthly = classify.monthly_values(stored_purchases(spark, root, as_of),
                                      "category", "purchase_date", "amount")
    return classify.xyz(monthly, "category").select("category", "months", "cv", "xyz_class")


def abc_xyz_by_category(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Combined class code per category, e.g. 'AY'."""
    purchases = stored_purchases(spark, root, as_of)
    abc_part = classify.abc(_category_revenue(purchases), "category", "revenue",
                            0.8, 0.9, bounded_items=True)
    monthly = classify.monthly_values(purchases, "category", "purchase_date", "amount")
    xyz_part = classify.xyz(monthly, "category")
    joined = abc_part.join(xyz_part, "category", "left")
    return joined.select("category", "abc_class", "xyz_class",
                         F.concat("abc_class", "xyz_class").alias("code"))


def abc_xyz_class_shares(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Share of categories in each ABC, XYZ and combined class."""
    classes = abc_xyz_by_category(spark, root, as_of)
    return classify.class_shares(classes, {"abc": "abc_class", "xyz": "xyz_class",
                                           "combined": "code"})


def pareto_curve(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Item rank share against cumulative revenue share, per category."""
    revenue = _category_revenue(stored_purchases(spark, root, as_of))
    shared = classify.running_share(revenue, "category", "revenue", bounded_items=True)
    return shared.select("category", F.col("position").cast("int").alias("position"),
                         (F.col("position") / F.col("n_items")).alias("item_share"), "cum_share")


def category_month_matrix(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Revenue per category and month of year, wide, gaps as 0."""
    monthly = classify.monthly_values(stored_purchases(spark, root, as_of),
                                      "category", "purchase_date", "amount")
    return classify.month_matrix(monthly, "category")
