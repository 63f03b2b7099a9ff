"""Dashboard measures over cleaned users and stored purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from marketlens.operators import dashboard as db
from marketlens.plans.marketplace import AS_OF, shop_users_clean, stored_purchases

PERIOD = ("2024-01-01", "2024-07-01")


def age_distribution(spark: SparkSession, root: str) -> DataFrame:
    return db.age_distribution(shop_users_clean(spark, root, AS_OF))


def profession_share(spark: SparkSession, root: str) -> DataFrame:
    return db.profession_share(shop_users_clean(spark, root, AS_OF))


def user_growth(spark: SparkSession, root: str) -> DataFrame:
    return db.user_growth(shop_users_clean(spark, root, AS_OF))


def engagement_kpis(spark: SparkSession, root: str, start: str = PERIOD[0],
                    end: str = PERIOD[1]) -> DataFrame:
    return db.engagement_kpis(shop_users_clean(spark, root, AS_OF),
                              stored_purchases(spark, root, AS_OF), start, end)


def spend_per_user(spark: SparkSession, root: str) -> DataFrame:
    return db.spend_per_user(stored_purchases(spark, root, AS_OF))


def audience_segments(spark: SparkSession, root: str, where: Column | None = None) -> DataFrame:
    return db.audience_segments(shop_users_clean(spark, root, AS_OF),
                                stored_purchases(spark, root, AS_OF), where)


def sales_in_period(spark: SparkSession, root: str, start: str = PERIOD[0],
                    end: str = PERIOD[1]) -> DataFrame:
    return db.sales_in_period(stored_purchases(spark, root, AS_OF), start, end)


def category_share(spark: SparkSession, root: str) -> DataFrame:
    return db.category_share(stored_purchases(spark, root, AS_OF))


def top_buyers(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return db.top_buyers(shop_users_clean(spark, root, AS_OF),
                         stored_purchases(spark, root, AS_OF), k)
