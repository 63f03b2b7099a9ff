"""Retail receipt reports over the catalogue and receipt lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import baskets, retail as rt
from marketlens.sources.tables import read_table

DAY = "2022-01-13"
CATEGORY = "Dairy"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return rt.catalogue_lines(read_table(spark, root, "receipt_lines"),
                              read_table(spark, root, "products"))


def units_by_category(spark: SparkSession, root: str) -> DataFrame:
    return rt.units_by_category(_lines(spark, root))


def top_category(spark: SparkSession, root: str) -> DataFrame:
    return rt.top_category(rt.units_by_category(_lines(spark, root)))


def units_by_subcategory(spark: SparkSession, root: str) -> DataFrame:
    return rt.units_by_subcategory(_lines(spark, root))


def average_check(spark: SparkSession, root: str, day: str = DAY) -> DataFrame:
    return rt.average_check(read_table(spark, root, "receipt_lines"), day)


def promo_share(spark: SparkSession, root: str, category: str = CATEGORY) -> DataFrame:
    return rt.promo_share(_lines(spark, root), category)


def promo_breakdown(spark: SparkSession, root: str, category: str = CATEGORY) -> DataFrame:
    return rt.promo_breakdown(_lines(spark, root), category)


def margin_by_category(spark: SparkSession, root: str) -> DataFrame:
    return rt.margin_by_category(_lines(spark, root))


def multi_metric_abc(spark: SparkSession, root: str) -> DataFrame:
    return rt.multi_metric_abc(_lines(spark, root))


def abc_xyz_by_product(spark: SparkSession, root: str) -> DataFrame:
    return rt.abc_xyz_by_product(read_table(spark, root, "receipt_lines"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products found on the same receipts, and how much more often than chance."""
    return baskets.products_bought_together(read_table(spark, root, "receipt_lines"))


# Reference SQL (DuckDB dialect, tables as views under their own names), used by the tests.
UNITS_BY_CATEGORY_SQL = """
SELECT p.level1, SUM(l.quantity) AS units
FROM receipt_lines l JOIN products p USING (product_id) GROUP BY 1
"""

UNITS_BY_SUBCATEGORY_SQL = """
SELECT p.level1, p.level2, SUM(l.quantity) AS units
FROM receipt_lines l JOIN products p USING (product_id) WHERE p.level2 IS NOT NULL GROUP BY 1, 2
"""

MARGIN_BY_CATEGORY_SQL = """
WITH s AS (
  SELECT p.level1,
         COALESCE(SUM(CASE WHEN price IS NOT NULL AND cost_price IS NOT NULL
                           THEN (price - cost_price) * quantity END), 0) AS margin,
         COALESCE(SUM(price * quantity), 0) AS revenue
  FROM receipt_lines l JOIN products p USING (product_id) GROUP BY 1)
SELECT level1, margin, revenue, CASE WHEN revenue <> 0 THEN 100 * margin / revenue END AS margin_pct FROM s
"""

TOP_CATEGORY_SQL = """
SELECT p.level1, SUM(l.quantity) AS units
FROM receipt_lines l JOIN products p USING (product_id) GROUP BY 1 ORDER BY units DESC, level1 LIMIT 1
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (SELECT DISTINCT order_id, product_id FROM receipt_lines),
alone AS (SELECT product_id, COUNT(*) AS n FROM items GROUP BY 1),
pairs AS (SELECT a.product_id AS a, b.product_id AS b, COUNT(*) AS n
          FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2),
receipts AS (SELECT COUNT(DISTINCT order_id) AS n FROM items)
SELECT a AS product_a, b AS product_b, pairs.n AS receipts, x.n AS receipts_a, y.n AS receipts_b,
       pairs.n / receipts.n AS support, pairs.n / x.n AS confidence_ab, pairs.n / y.n AS confidence_ba,
       pairs.n * receipts.n / (x.n * y.n) AS lift
FROM pairs JOIN alone x ON x.product_id = a JOIN alone y ON y.product_id = b CROSS JOIN receipts
"""
