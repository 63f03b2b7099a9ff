"""Global order at scale: ranks, running sums, equal-count buckets and exact quantiles.

A window with ``orderBy`` but no ``partitionBy`` runs in a single task. Here the rows
are range-partitioned on the full order (which always ends in a unique key, so ties
never pile up in one partition), each partition is ranked and summed locally, and the
per-partition counts and sums - one row per partition, so their size is bounded by
the partition count - are turned into offsets and broadcast back.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import materialize, shuffle_partitions

_PID = "_part"


def global_rank(df: DataFrame, order: list[Column], value: str | None = None,
                rank_col: str = "rank", running_col: str = "running",
                partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in ``order`` and, optionally, a running sum.

    Adds ``rank_col``, ``total_rows`` and, when ``value`` is given, ``running_col`` (sum of
    ``value`` over all rows up to and including this one) and ``total_value``. ``order``
    must be a total order: end it with a unique key.
    """
    n_parts = partitions or shuffle_partitions(df.sparkSession)
    # Written once: each range shuffle draws its own boundaries, and the offsets below must
    # fit the very partitions that are ranked.
    ranged = materialize(df.repartitionByRange(n_parts, *order)
                         .withColumn(_PID, F.spark_partition_id()))

    local_w = Window.partitionBy(_PID).orderBy(*order)
    local = ranged.withColumn("_local_rank", F.row_number().over(local_w))
    part_aggs = [F.count(F.lit(1)).alias("_part_rows")]
    if value is not None:
        running_w = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = local.withColumn("_local_sum", F.sum(value).over(running_w))
        part_aggs.append(F.sum(value).alias("_part_sum"))

    # One row per partition: cumulative offsets of everything before it, and grand totals.
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding,
                                                  Window.unboundedFollowing)
    offsets = ranged.groupBy(_PID).agg(*part_aggs)
    offset_cols = [
        F.coalesce(F.sum("_part_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_part_rows").over(everything).alias("total_rows"),
    ]
    if value is not None:
        offset_cols += [
            F.coalesce(F.sum("_part_sum").over(before), F.lit(0)).alias("_sum_before"),
            F.sum("_part_sum").over(everything).alias("total_value"),
        ]
    offsets = offsets.select(_PID, *offset_cols)

    out = local.join(F.broadcast(offsets), _PID)
    out = out.withColumn(rank_col, (F.col("_local_rank") + F.col("_rows_before")).cast("long"))
    drop = [_PID, "_local_rank", "_rows_before"]
    if value is not None:
        out = out.withColumn(running_col, F.col("_local_sum") + F.col("_sum_before"))
        drop += ["_local_sum", "_sum_before"]
    return out.drop(*drop)


def rank_in_groups(df: DataFrame, group: str, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add the 1-based position of each row within its group, and ``group_rows``, the group's size.

    One global order of all groups is ranked and each group's start is taken off, so a few huge
    groups are spread over as many tasks as many small ones. ``order`` must be total in a group.
    """
    ranked = global_rank(df, [F.col(group).asc(), *order], rank_col=rank_col).drop("total_rows")
    starts = ranked.groupBy(group).agg((F.min(rank_col) - 1).alias("_start"), F.count(F.lit(1)).alias("group_rows"))
    return ranked.join(starts, group).withColumn(rank_col, F.col(rank_col) - F.col("_start")).drop("_start")


def quantiles_in_groups(df: DataFrame, group: str, value: str, key: str, probs: list[Fraction],
                        names: list[str]) -> DataFrame:
    """Per group the exact quantiles of ``value``, interpolated as in ``exact_quantiles``.

    ``key`` is unique within a group. Only the rows at the wanted positions are aggregated.
    """
    rows = df.where(F.col(value).isNotNull()).select(group, key, F.col(value).cast("double").alias("_v"))
    ranked = rank_in_groups(rows, group, [F.col("_v").asc(), F.col(key).asc()], "_rank")
    at, wanted, outs = F.col("_rank") - 1, F.lit(False), []
    for prob, name in zip(probs, names):
        scaled = (F.col("group_rows") - 1) * prob.numerator
        rest = F.pmod(scaled, F.lit(prob.denominator))
        low = ((scaled - rest) / prob.denominator).cast("long")
        high = low + (rest > 0).cast("int")
        wanted = wanted | (at == low) | (at == high)
        low_value, high_value = (F.max(F.when(at == place, F.col("_v"))) for place in (low, high))
        share = F.max(rest) / prob.denominator
        outs.append(F.when(share == 0, low_value).otherwise(low_value + (high_value - low_value) * share).alias(name))
    return ranked.where(wanted).groupBy(group).agg(*outs)


def ntile_bucket(rank: Column, n: Column, buckets: int) -> Column:
    """The ``ntile(buckets)`` bucket of a 1-based rank among n rows.

    Bucket sizes differ by at most one and the first ``n mod buckets`` are the larger.
    """
    q = F.floor(n / buckets)
    rem = n - q * buckets
    big = rem * (q + 1)
    in_big = F.ceil(rank / (q + 1))
    in_small = rem + F.ceil((rank - big) / q)
    return F.when(rank <= big, in_big).otherwise(in_small).cast("int")


def _as_fraction(p: float | Fraction) -> Fraction:
    return p if isinstance(p, Fraction) else Fraction(str(p))


def exact_quantiles(df: DataFrame, col: str, probs: list[float | Fraction],
                    names: list[str] | None = None) -> DataFrame:
    """One-row DataFrame of exact quantiles of ``col`` by linear interpolation.

    The quantile at p sits at position p(n-1) of the sorted non-NULL values (0-based);
    between two positions it interpolates. Values are first counted per distinct value
    (a partial aggregate before the shuffle), so the work grows with the number of
    distinct values, and positions are found with ``global_rank`` - no single task ever
    holds the column. Fractions such as ``Fraction(1, 3)`` give exact positions.
    """
    names = names or [f"q{i}" for i in range(len(probs))]
    counts = (df.where(F.col(col).isNotNull())
              .groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_c")))
    ranked = global_rank(counts, [F.col("_v").asc()], value="_c",
                         rank_col="_distinct_rank", running_col="_end")
    start = F.col("_end") - F.col("_c")
    n1 = F.col("total_value") - 1
    aggs = []
    picks = []
    for p, name in zip(probs, names):
        frac = _as_fraction(p)
        scaled = n1 * frac.numerator
        rem = F.pmod(scaled, F.lit(frac.denominator))
        lo = ((scaled - rem) / frac.denominator).cast("long")
        hi = lo + F.when(rem > 0, 1).otherwise(0)
        t = rem / frac.denominator
        at_lo = F.max(F.when((start <= lo) & (lo < F.col("_end")), F.col("_v")))
        at_hi = F.max(F.when((start <= hi) & (hi < F.col("_end")), F.col("_v")))
        w = F.max(t)
        aggs += [at_lo.alias(f"_{name}_lo"), at_hi.alias(f"_{name}_hi"), w.alias(f"_{name}_t")]
        picks.append(name)
        # Only the rows holding one of the wanted positions are kept before aggregating.
    keep = None
    for p in probs:
        frac = _as_fraction(p)
        scaled = n1 * frac.numerator
        rem = F.pmod(scaled, F.lit(frac.denominator))
        lo = ((scaled - rem) / frac.denominator).cast("long")
        hi = lo + F.when(rem > 0, 1).otherwise(0)
        cond = ((start <= lo) & (lo < F.col("_end"))) | ((start <= hi) & (hi < F.col("_end")))
        keep = cond if keep is None else keep | cond
    one = ranked.where(keep).agg(*aggs)
    outs = []
    for name in picks:
        lo_v = F.col(f"_{name}_lo").cast("double")
        hi_v = F.col(f"_{name}_hi").cast("double")
        t = F.col(f"_{name}_t").cast("double")
        outs.append(F.when(t == 0, lo_v).otherwise(lo_v + (hi_v - lo_v) * t).alias(name))
    return one.select(*outs)
