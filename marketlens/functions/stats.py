"""Whole-table statistics computed once and attached to rows as literals.

A statistic such as a median is computed by one aggregate job before the main plan is
built; the result (a handful of numbers) is returned to the driver and inlined, so the
main plan stays a single projection instead of re-running the statistic per reference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_to_micros(col: Column) -> Column:
    """Microseconds since the epoch of a zone-less timestamp, independent of session zone."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), col)


def micros_to_ntz(col: Column) -> Column:
    return F.timestamp_add("MICROSECOND", col.cast("long"), _epoch_ntz())


def exact_median(col: Column) -> Column:
    """Exact median (mean of the two middle values when even) as an aggregate.

    Spark's exact ``percentile`` keeps one counter per distinct value and combines map-side,
    so it is meant for bounded domains: ages, calendar days, amounts in cents.
    """
    return F.percentile(col, F.lit(0.5))


def collect_stats(df: DataFrame, *aggs: Column) -> Row:
    """Run one aggregate over ``df`` and return its single row."""
    return df.agg(*aggs).first()
