"""Profiling and data-quality checks over raw tables.

Every check is one aggregate (partial aggregation before any shuffle) whose output size
is bounded by the number of columns, checks or bins - never by the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.functions.numbers import percent
from marketlens.functions.stats import exact_median


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """Row count and column count of a table."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"))


def _per_column(df: DataFrame, name: str, agg_for, value_name: str) -> DataFrame:
    """One aggregate pass over ``df`` producing one value per column, unpivoted."""
    cols = df.columns
    wide = df.agg(*[agg_for(c).cast("long").alias(c) for c in cols])
    long = wide.unpivot([], cols, "column_name", value_name)
    return long.select(F.lit(name).alias("table_name"), "column_name", value_name)


def null_counts(df: DataFrame, name: str) -> DataFrame:
    """NULLs per column (empty strings are values, not NULLs)."""
    return _per_column(df, name, lambda c: F.count_if(F.col(c).isNull()), "null_count")


def distinct_counts(df: DataFrame, name: str) -> DataFrame:
    """Exact distinct non-NULL values per column, as stored."""
    return _per_column(df, name, lambda c: F.count_distinct(F.col(c)), "distinct_count")


def duplicate_count(df: DataFrame, cols: list[str] | None = None) -> Column:
    """Rows beyond the first of each set equal on ``cols``; NULLs compare equal.

    Returned as a one-row DataFrame column ``duplicates``; grouping treats NULL keys as
    one group, unlike ``count(distinct a, b)`` which skips rows holding a NULL.
    """
    keys = cols or df.columns
    return df.groupBy(*keys).count().agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("duplicates"))


def duplicate_rows(df: DataFrame, name: str, key: str | None) -> DataFrame:
    """Repeats on all columns and, when the table has a key, on the key."""
    parts = [duplicate_count(df).select(F.lit(name).alias("table_name"),
                                        F.lit("all_columns").alias("scope"), "duplicates")]
    if key:
        parts.append(duplicate_count(df, [key]).select(
            F.lit(name).alias("table_name"), F.lit("key").alias("scope"), "duplicates"))
    return _union(parts)


def key_uniqueness(df: DataFrame, name: str, key: str) -> DataFrame:
    """Row count, distinct keys, NULL keys and whether the key is unique."""
    stats = df.agg(F.count(F.lit(1)).alias("row_count"),
                   F.count_distinct(F.col(key)).alias("distinct_keys"),
                   F.count_if(F.col(key).isNull()).alias("null_keys"))
    return stats.select(
        F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
        "row_count", "distinct_keys", F.col("null_keys").cast("long").alias("null_keys"),
        ((F.col("row_count") == F.col("distinct_keys")) & (F.col("null_keys") == 0))
        .alias("is_unique"))


def orphan_keys(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Distinct non-NULL child key values absent from the parent, with child row counts."""
    counts = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("orphan_key")).agg(
        F.count(F.lit(1)).alias("child_rows"))
    parents = parent.select(F.col(pk).alias("orphan_key")).where(F.col("orphan_key").isNotNull())
    return counts.join(parents, "orphan_key", "left_anti")


def orphan_summary(child: DataFrame, fk: str, parent: DataFrame, pk: str,
                   relation: str) -> DataFrame:
    """Distinct child keys, orphaned ones and their percent of the distinct child keys."""
    keys = child.where(F.col(fk).isNotNull()).select(F.col(fk).alias("k")).distinct()
    parents = parent.select(F.col(pk).alias("k")).where(F.col("k").isNotNull()).distinct()
    flagged = keys.join(parents.withColumn("_has_parent", F.lit(True)), "k", "left")
    stats = flagged.agg(F.count(F.lit(1)).alias("child_keys"),
                        F.count_if(F.col("_has_parent").isNull()).cast("long").alias("orphan_keys"))
    return stats.select(
        F.lit(relation).alias("relation"), "child_keys", "orphan_keys",
        F.coalesce(percent(F.col("orphan_keys"), F.col("child_keys")),
                   F.lit(0).cast("decimal(5,2)")).alias("orphan_pct"))


def future_dates(parsed: Column, df: DataFrame, table: str, column: str, as_of: str) -> DataFrame:
    """Latest parsed date and the rows later than ``as_of``."""
    later = parsed > F.lit(str(as_of)).cast("timestamp_ntz")
    stats = df.agg(F.max(parsed).alias("max_value"),
                   F.count_if(later).cast("long").alias("future_rows"))
    return stats.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                        "max_value", "future_rows", (F.col("future_rows") > 0).alias("has_future"))


def out_of_range(df: DataFrame, value: Column, bad: Column, check: str) -> DataFrame:
    """Rows where ``bad`` holds (NULL values never count), with the extreme offenders."""
    offending = F.when(value.isNotNull() & bad, value)
    return df.agg(F.count(offending).alias("rows"), F.min(offending).alias("min_value"),
                  F.max(offending).alias("max_value")).select(
        F.lit(check).alias("check"), "rows", F.col("min_value").cast("double"),
        F.col("max_value").cast("double"))


def month_spine_counts(dates: DataFrame, col: str, count_name: str) -> DataFrame:
    """Rows per calendar month labelled by its last day, with empty months as 0.

    The months are aggregated first; the spine from the first to the last month is
    generated from the (small) aggregate, so no month is missing.
    """
    monthly = dates.where(F.col(col).isNotNull()).groupBy(
        F.trunc(F.to_date(col), "month").alias("_m")).agg(F.count(F.lit(1)).alias("_n"))
    bounds = monthly.agg(F.min("_m").alias("lo"), F.max("_m").alias("hi"))
    spine = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("_m"))
    return spine.join(monthly, "_m", "left").select(
        F.last_day("_m").alias("month_end"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias(count_name))


def describe(values: DataFrame, col: str, name: str, approx: bool = False,
             accuracy: int = 10000) -> DataFrame:
    """n, mean, sample deviation, min, quartiles and max of a numeric column.

    Exact quartiles use Spark's exact ``percentile`` (memory grows with distinct values);
    ``approx`` uses ``percentile_approx`` with rank error about 1/accuracy.
    """
    v = F.col(col).cast("double")
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    qs = (F.percentile_approx(v, probs, accuracy) if approx else F.percentile(v, probs))
    stats = values.where(v.isNotNull()).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), qs.alias("_q"), F.max(v).alias("max"))
    return stats.select(F.lit(name).alias("column_name"), "n", "mean", "std", "min",
                        F.col("_q")[0].cast("double").alias("q1"),
                        F.col("_q")[1].cast("double").alias("median"),
                        F.col("_q")[2].cast("double").alias("q3"), "max")


def top_values(df: DataFrame, col: str, name: str, k: int = 10) -> DataFrame:
    """The k most frequent lower-cased values, NULL counted as one value.

    Counts are aggregated first; the ranking window runs over distinct values only.
    """
    counts = df.groupBy(F.lower(F.col(col)).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy(F.col("rows").desc(), F.col("value").asc_nulls_last())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(
        F.col("rank") <= k).select(F.lit(name).alias("column_name"), "rank",
                                   F.col("value").cast(StringType()), "rows")


def histogram(values: DataFrame, col: str, name: str, bins: int) -> DataFrame:
    """Equal-width bins from min to max; the last bin also holds the maximum.

    When min equals max the range is widened by 0.5 each way. All bins are reported.
    """
    v = F.col(col).cast("double")
    present = values.where(v.isNotNull()).select(v.alias("v"))
    rng = present.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0")).select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    lo, hi = rng.first()
    if lo is None:
        return values.sparkSession.createDataFrame(
            [], "column_name string, bin int, lower double, upper double, rows bigint")
    width = (hi - lo) / bins
    guess = F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int") + 1
    # Membership is lower <= v < upper with the bounds as reported; nudge the guess
    # where the division rounded across a bound.
    lower = F.lit(lo) + (guess - 1) * F.lit(width)
    upper = F.lit(lo) + guess * F.lit(width)
    nudged = F.when(F.col("v") < lower, guess - 1).when(F.col("v") >= upper, guess + 1).otherwise(guess)
    bucket = F.least(F.greatest(nudged, F.lit(1)), F.lit(bins))
    counts = present.groupBy(bucket.alias("bin")).agg(F.count(F.lit(1)).alias("_n"))
    spine = values.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return spine.join(counts, "bin", "left").select(
        F.lit(name).alias("column_name"), "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("rows"))


def box_stats(values: DataFrame, col: str, name: str) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and the outlier count."""
    v = F.col(col).cast("double")
    present = values.where(v.isNotNull()).select(v.alias("v"))
    q1, med, q3 = present.agg(F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))).first()[0] \
        or (None, None, None)
    if q1 is None:
        return values.sparkSession.createDataFrame(
            [], "column_name string, q1 double, median double, q3 double, iqr double, "
                "lower_whisker double, upper_whisker double, outliers bigint")
    iqr = q3 - q1
    lo_fence, hi_fence = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    x = F.col("v")
    return present.agg(
        F.min(F.when(x >= lo_fence, x)).alias("lower_whisker"),
        F.max(F.when(x <= hi_fence, x)).alias("upper_whisker"),
        F.count_if((x < lo_fence) | (x > hi_fence)).cast("long").alias("outliers"),
    ).select(F.lit(name).alias("column_name"), F.lit(q1).alias("q1"), F.lit(med).alias("median"),
             F.lit(q3).alias("q3"), F.lit(iqr).alias("iqr"), "lower_whisker", "upper_whisker",
             "outliers")


def sample_rows(df: DataFrame, key_cols: list[str], n: int, seed: int) -> DataFrame:
    """n distinct rows chosen by a hash of their content and the seed.

    The choice depends only on row contents and the seed, never on partitioning;
    ``orderBy(...).limit(n)`` plans as a per-partition top-n and a final merge.
    """
    distinct = df.dropDuplicates()
    score = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return distinct.orderBy(score, *[F.col(c) for c in key_cols]).limit(n)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values exactly as stored, NULL included."""
    return df.select(col).distinct()


__all__ = [
    "table_shape", "null_counts", "distinct_counts", "duplicate_rows", "key_uniqueness",
    "orphan_keys", "orphan_summary", "future_dates", "out_of_range", "month_spine_counts",
    "describe", "top_values", "histogram", "box_stats", "sample_rows", "distinct_values",
    "exact_median",
]
