"""Helpers shared by the corpus operators: stored tables, joins on hot keys, running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import new_run_folder

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Write a table that later steps read more than once into the shared work folder.

    Its lineage ends there, so a lost executor costs a read, not a recomputation, and its
    size is known, so Spark can choose how to join it.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, "corpus")
    # The shuffle files of this write serve no later step: free their disk at once.
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """Words between white space, in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def join_groups(rows: DataFrame, groups: DataFrame, key: str, spread: Column,
                how: str = "inner", salts: int = 16) -> DataFrame:
    """Attach one row per ``key`` of ``groups`` to all rows of that key (NULL meets NULL).

    One key may hold a large share of the rows: each key is repeated once per salt, and the
    rows of a key are dealt over the salts by the hash of ``spread``.
    """
    left = rows.withColumn("_salt", F.pmod(F.hash(spread), F.lit(salts)))
    right = (groups.withColumnRenamed(key, "_key")
             .withColumn("_salt_of", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))))
    matched = left[key].eqNullSafe(right["_key"]) & (left["_salt"] == right["_salt_of"])
    return left.join(right, matched, how).drop("_salt", "_salt_of", "_key")


def running_total(rows: DataFrame, group: str, value: str, order: list[str],
                  name: str, ranges: int = 4096) -> DataFrame:
    """Add the sum of ``value`` over the rows of the group that come before each row.

    Rows stand in random but repeatable order: by a hash of the ``order`` columns. The hash
    is uniform, so fixed ranges of it split even a group that holds most rows; each range is
    sorted alone and starts from the total of the ranges before it. ``rows`` is read twice,
    and shuffled whole once: sums and totals meet the rows where their range lies.
    """
    key = F.xxhash64(*order)
    keyed = (rows.withColumn("_key", key)
             .withColumn("_range", F.floor(F.shiftrightunsigned("_key", 32) * ranges / 2**32)))
    sums = keyed.groupBy(group, "_range").agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col(group).alias("_group"), F.col("_range").alias("_range_of"),
                         F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    # As parts of a struct, NULL groups are equal.
    starts = starts.select(F.struct(F.col("_group").alias("group"), F.col("_range_of").alias("range")).alias("_place_of"),
                           "_start")
    inside = Window.partitionBy("_place").orderBy("_key", *order).rowsBetween(Window.unboundedPreceding, -1)
    local = (keyed.withColumn("_place", F.struct(F.col(group).alias("group"), F.col("_range").alias("range")))
             .withColumn("_local", F.coalesce(F.sum(value).over(inside), F.lit(0))))
    joined = local.join(starts, F.col("_place") == F.col("_place_of"))
    return (joined.withColumn(name, F.col("_start") + F.col("_local"))
            .drop("_key", "_range", "_place", "_place_of", "_start", "_local"))
