"""ABC (value concentration) and XYZ (demand stability) classification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numbers import percent
from marketlens.operators.ranking import global_rank


def _abc_label(share: Column, a: float, b: float, strict: bool) -> Column:
    if strict:
        return F.when(share < a, "A").when(share < b, "B").otherwise("C")
    return F.when(share <= a, "A").when(share <= b, "B").otherwise("C")


def running_share(items: DataFrame, key: str, value: str, bounded_items: bool = False) -> DataFrame:
    """Order items by ``value`` descending (ties by key) and add position and running share.

    ``position`` is 1-based, ``cum_share`` includes the current item and ``n_items`` is
    the item count. With ``bounded_items`` (a fixed label set such as categories) a
    plain window is used; otherwise the distributed ``global_rank``.
    """
    order = [F.col(value).desc(), F.col(key).asc()]
    if bounded_items:
        w = Window.orderBy(*order)
        whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        out = items.select(
            "*",
            F.row_number().over(w).cast("long").alias("position"),
            F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
            .alias("_running"),
            F.sum(value).over(whole).alias("_total"),
            F.count(F.lit(1)).over(whole).alias("n_items"),
        )
    else:
        out = (global_rank(items, order, value=value, rank_col="position", running_col="_running")
               .withColumnRenamed("total_value", "_total")
               .withColumnRenamed("total_rows", "n_items"))
    return out.withColumn("cum_share", F.col("_running") / F.col("_total")).drop("_running", "_total")


def abc(items: DataFrame, key: str, value: str, a: float = 0.8, b: float = 0.9,
        strict: bool = False, bounded_items: bool = False) -> DataFrame:
    """ABC class from the running share of ``value`` (one row per item in ``items``).

    The default (A if share <= 0.8, B if <= 0.9) is the marketplace rule; the retail rule
    is ``a=0.8, b=0.95, strict=True`` (A if share < 0.8, B if < 0.95).
    """
    shared = running_share(items, key, value, bounded_items)
    return shared.withColumn("abc_class", _abc_label(F.col("cum_share"), a, b, strict))


def monthly_values(df: DataFrame, key: str, ts: str, value: str) -> DataFrame:
    """Sum of ``value`` per key and month of year (1..12); years merge."""
    return df.groupBy(key, F.month(ts).alias("month")).agg(F.sum(value).alias("month_value"))


def xyz(monthly: DataFrame, key: str, x: float = 0.3, y: float = 0.7) -> DataFrame:
    """XYZ class from the coefficient of variation of non-zero monthly values.

    ``cv`` is the sample deviation over the mean of the months with a non-zero value;
    fewer than two such months give a NULL cv and class Z.
    """
    nonzero = F.when(F.col("month_value") != 0, F.col("month_value"))
    stats = monthly.groupBy(key).agg(
        F.count(nonzero).cast("int").alias("months"),
        F.stddev_samp(nonzero).alias("_sd"),
        F.avg(nonzero).alias("_mean"),
    )
    cv = F.when(F.col("months") >= 2, F.col("_sd") / F.col("_mean"))
    return stats.select(key, "months", cv.alias("cv")).withColumn(
        "xyz_class", F.when(F.col("cv") <= x, "X").when(F.col("cv") <= y, "Y").otherwise("Z"))


def class_shares(classes: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """Items and percent of items per class value, for each named class column."""
    total = F.sum("items").over(Window.partitionBy("kind"))
    parts = [classes.groupBy(F.lit(kind).alias("kind"), F.col(col).alias("class_value"))
             .agg(F.count(F.lit(1)).alias("items")) for kind, col in kinds.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("pct", percent(F.col("items"), total))


def month_matrix(monthly: DataFrame, key: str) -> DataFrame:
    """Wide table: one column per month of year (m01..m12), gaps as 0."""
    months = list(range(1, 13))
    wide = monthly.groupBy(key).pivot("month", months).agg(F.sum("month_value"))
    return wide.select(key, *[F.coalesce(F.col(str(m)).cast("double"), F.lit(0.0))
                              .alias(f"m{m:02d}") for m in months])
