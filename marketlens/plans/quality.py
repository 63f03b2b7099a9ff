"""Profiling and data-quality reports over the raw marketplace and platform tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import parse_date_multi
from marketlens.functions.numbers import clean_amount
from marketlens.operators import profiling as pf
from marketlens.sources.tables import read_table

AS_OF = dt.datetime(2024, 7, 1)
MARKETPLACE = ("shop_users_raw", "shop_purchases_raw")

# Declared keys of the tables that have one.
KEYS = {"shop_users_raw": "id", "shop_purchases_raw": "id", "products": "product_id",
        "members": "id", "member_entries": "id", "campaign_metrics": "id"}

# Foreign keys: (child table, column, parent table, column).
RELATIONS = (
    ("shop_purchases_raw", "user_id", "shop_users_raw", "id"),
    ("receipt_lines", "product_id", "products", "product_id"),
    ("member_entries", "user_id", "members", "id"),
    ("campaign_metrics", "user_id", "members", "id"),
)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    return _union([pf.table_shape(read_table(spark, root, t), t) for t in MARKETPLACE])


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    return _union([pf.null_counts(read_table(spark, root, t), t) for t in MARKETPLACE])


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    return _union([pf.distinct_counts(read_table(spark, root, t), t) for t in MARKETPLACE])


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    tables = (("shop_users_raw", "id"), ("shop_purchases_raw", "id"),
              ("receipt_lines", None), ("member_entries", "id"))
    return _union([pf.duplicate_rows(read_table(spark, root, t), t, k) for t, k in tables])


def key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    return _union([pf.key_uniqueness(read_table(spark, root, t), t, k) for t, k in KEYS.items()])


def orphan_key_summary(spark: SparkSession, root: str) -> DataFrame:
    return _union([pf.orphan_summary(read_table(spark, root, c).select(fk), fk,
                                     read_table(spark, root, p).select(pk), pk, f"{c}.{fk}")
                   for c, fk, p, pk in RELATIONS])


def orphan_key_values(spark: SparkSession, root: str) -> DataFrame:
    return _union([pf.orphan_keys(read_table(spark, root, c).select(fk), fk,
                                  read_table(spark, root, p).select(pk), pk)
                   .select(F.lit(f"{c}.{fk}").alias("relation"), "orphan_key", "child_rows")
                   for c, fk, p, pk in RELATIONS])


def future_dates(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    users = read_table(spark, root, "shop_users_raw")
    purchases = read_table(spark, root, "shop_purchases_raw")
    return pf.future_dates(parse_date_multi(F.col("join_date")), users, "shop_users_raw",
                           "join_date", as_of).unionByName(
        pf.future_dates(parse_date_multi(F.col("purchase_date")), purchases,
                        "shop_purchases_raw", "purchase_date", as_of))


def out_of_range(spark: SparkSession, root: str) -> DataFrame:
    purchases = read_table(spark, root, "shop_purchases_raw")
    users = read_table(spark, root, "shop_users_raw")
    amount = clean_amount(F.col("amount"))
    age = F.col("age")
    return pf.out_of_range(purchases, amount, amount < 0, "negative_amount").unionByName(
        pf.out_of_range(users, age, (age < 0) | (age > 100), "age_out_of_range"))


def monthly_counts(spark: SparkSession, root: str) -> DataFrame:
    purchases = read_table(spark, root, "shop_purchases_raw")
    dates = purchases.select(parse_date_multi(F.col("purchase_date")).alias("d"))
    return pf.month_spine_counts(dates, "d", "purchases")


def _numeric_columns(spark: SparkSession, root: str) -> list[tuple[str, DataFrame]]:
    users = read_table(spark, root, "shop_users_raw").select(F.col("age").alias("v"))
    purchases = read_table(spark, root, "shop_purchases_raw").select(
        clean_amount(F.col("amount")).alias("v"))
    return [("age", users), ("amount", purchases)]


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    return _union([pf.describe(df, "v", name) for name, df in _numeric_columns(spark, root)])


def describe_numeric_approx(spark: SparkSession, root: str) -> DataFrame:
    return _union([pf.describe(df, "v", name, approx=True)
                   for name, df in _numeric_columns(spark, root)])


def value_histogram(spark: SparkSession, root: str) -> DataFrame:
    bins = {"age": 30, "amount": 50}
    return _union([pf.histogram(df, "v", name, bins[name])
                   for name, df in _numeric_columns(spark, root)])


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    return _union([pf.box_stats(df, "v", name) for name, df in _numeric_columns(spark, root)])


def top_values(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    users = read_table(spark, root, "shop_users_raw")
    purchases = read_table(spark, root, "shop_purchases_raw")
    return _union([pf.top_values(users, "profession", "profession", k),
                   pf.top_values(users, "city", "city", k),
                   pf.top_values(purchases, "category", "category", k)])


def sample_rows(spark: SparkSession, root: str, n: int = 5, seed: int = 42) -> DataFrame:
    return pf.sample_rows(read_table(spark, root, "shop_users_raw"), ["id"], n, seed)


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    return pf.distinct_values(read_table(spark, root, "shop_purchases_raw"), "category")


# Reference SQL (DuckDB dialect, tables as views under their own names), used by the tests.
KEY_UNIQUENESS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, COUNT(*) AS row_count, "
    f"COUNT(DISTINCT {k}) AS distinct_keys, COUNT(*) - COUNT({k}) AS null_keys, "
    f"COUNT(*) = COUNT(DISTINCT {k}) AND COUNT(*) = COUNT({k}) AS is_unique FROM {t}"
    for t, k in KEYS.items())

ORPHAN_KEY_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}.{fk}' AS relation, {fk} AS orphan_key, COUNT(*) AS child_rows FROM {c} "
    f"WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL) GROUP BY {fk}"
    for c, fk, p, pk in RELATIONS)

DISTINCT_VALUES_SQL = "SELECT DISTINCT category FROM shop_purchases_raw"

MONTHLY_COUNTS_SQL = """
WITH d AS (SELECT try_strptime(purchase_date, ['%m-%d-%Y', '%d-%m-%Y', '%m/%d/%Y', '%d/%m/%Y',
                                               '%Y/%m/%d', '%Y-%m-%d']) AS t
           FROM shop_purchases_raw),
     m AS (SELECT CAST(date_trunc('month', t) AS DATE) AS m, COUNT(*) AS n FROM d WHERE t IS NOT NULL GROUP BY 1),
     s AS (SELECT CAST(generate_series AS DATE) AS m
           FROM generate_series((SELECT MIN(m) FROM m), (SELECT MAX(m) FROM m), INTERVAL 1 MONTH))
SELECT last_day(s.m) AS month_end, COALESCE(m.n, 0) AS purchases FROM s LEFT JOIN m USING (m)
"""
