"""How many members are active over sliding windows of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numbers import ratio_round
from marketlens.operators.marketing import eligible


def rolling_actives(visits: DataFrame, windows: dict[str, int]) -> DataFrame:
    """Distinct members per date and window length in days, from (user_id, date) rows.

    A visit keeps its member active until the window has passed or the member's next visit takes
    over. So each active day adds one member on its date and takes one away when its turn ends,
    and a running sum over the calendar gives distinct counts, without copying visits to the
    days on which they count.
    """
    days = visits.select("user_id", "date").distinct()
    following = F.lead("date").over(Window.partitionBy("user_id").orderBy("date"))
    turns = days.withColumn("following", following)
    changes = [F.struct("date", *[F.lit(1).alias(name) for name in windows])]
    for name, length in windows.items():
        end = F.least(F.date_add("date", length), "following")
        changes.append(F.struct(end.alias("date"), *[F.lit(-(other == name)).cast("int").alias(other) for other in windows]))
    daily = turns.select(F.inline(F.array(*changes))).groupBy("date").agg(
        *[F.sum(name).alias(name) for name in windows])
    bounds = days.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).where("lo IS NOT NULL")
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    # One row per calendar date: a plain window is small however many members there are.
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.join(daily, "date", "left").select(
        "date", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("long").alias(name) for name in windows])


def active_members_rolling(members: DataFrame, entries: DataFrame) -> DataFrame:
    """Eligible members with an entry on a date, in its last 7 and in its last 30 days."""
    known = eligible(members).select(F.col("id").alias("user_id"))
    visits = entries.select("user_id", F.to_date("entry_at").alias("date")).where("date IS NOT NULL")
    active = rolling_actives(visits.join(known, "user_id", "left_semi"), {"dau": 1, "wau": 7, "mau": 30})
    return active.withColumn("stickiness_pct", ratio_round(F.col("dau"), F.col("mau"), 2, 5, factor=100))
