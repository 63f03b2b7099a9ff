"""Forecast documents: explode nested point lists into a time-of-day series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import seconds_to_clock

POINT_COLUMNS = ("doc_id", "city_name", "point_ts", "temp", "speed_wind_s", "date", "time",
                 "time_since_midnight", "time_seconds")


def usable_documents(docs: DataFrame, ok_code: str = "200") -> DataFrame:
    """Documents answered successfully, each landed doc_id once (repeats are copies)."""
    return docs.where(F.col("cod") == ok_code).dropDuplicates(["doc_id"])


def explode_points(docs: DataFrame, zone: str = "UTC") -> DataFrame:
    """One row per forecast point, with wall-clock time in ``zone``.

    ``dt`` is epoch seconds; it is placed on the UTC wall clock without any session-zone
    dependence and then converted to ``zone``. Empty or NULL lists give no rows.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    points = docs.select("doc_id", F.col("city.name").alias("city_name"),
                         F.explode("list").alias("p"))
    utc_wall = F.timestamp_add("SECOND", F.col("p.dt"), epoch)
    local = utc_wall if zone.upper() == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)
    with_local = points.select(
        "doc_id", "city_name", local.alias("point_ts"),
        F.col("p.main.temp").alias("temp"), F.col("p.wind.speed").alias("speed_wind_s"))
    midnight = F.to_date("point_ts").cast("timestamp_ntz")
    return with_local.select(
        "doc_id", "city_name", "point_ts", "temp", "speed_wind_s",
        F.to_date("point_ts").alias("date"),
        F.date_format("point_ts", "HH:mm:ss").alias("time"),
        (F.col("point_ts") - midnight).alias("time_since_midnight"),
        F.timestamp_diff("SECOND", midnight, F.col("point_ts")).cast("double").alias("time_seconds"),
    )


def forecast_points(docs: DataFrame, zone: str = "UTC") -> DataFrame:
    return explode_points(usable_documents(docs), zone)


def intraday_profile(points: DataFrame) -> DataFrame:
    """Mean temperature and wind per place, date and time of day, labelled HH:MM."""
    per_slot = points.groupBy("city_name", "date", "time_seconds").agg(
        F.avg("temp").alias("avg_temp"), F.avg("speed_wind_s").alias("avg_wind"),
        F.count(F.lit(1)).alias("points"))
    return per_slot.select("city_name", "date", "time_seconds",
                           seconds_to_clock(F.col("time_seconds"), with_seconds=False).alias("label"),
                           "avg_temp", "avg_wind", "points")


def point_revisions(docs: DataFrame) -> DataFrame:
    """How each forecast for a place and time differs from the one before it.

    Forecasts are ordered by fetched_at, doc_id and place in the list. A change is NULL where
    either value is; no older value stands in.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    points = usable_documents(docs).select(
        F.col("city.name").alias("city_name"), "doc_id", "fetched_at", F.posexplode("list").alias("place", "p")).select(
        "city_name", F.timestamp_add("SECOND", F.col("p.dt"), epoch).alias("point_ts"), "doc_id", "fetched_at", "place",
        F.col("p.main.temp").alias("temp"), F.col("p.wind.speed").alias("speed_wind_s"))
    # A time is forecast by the documents of a few days only, so its window is small.
    order = Window.partitionBy("city_name", "point_ts").orderBy("fetched_at", "doc_id", "place")
    change = lambda name: F.col(name) - F.lag(name).over(order)
    return points.where("point_ts IS NOT NULL").select(
        "city_name", "point_ts", "doc_id", "fetched_at", F.row_number().over(order).cast("long").alias("revision"),
        "temp", change("temp").alias("temp_change"), "speed_wind_s", change("speed_wind_s").alias("wind_change"))


def daily_outlook(docs: DataFrame) -> DataFrame:
    """Lowest and highest temperature and strongest wind per place and local day.

    Of all forecasts for a place and time only the newest counts, its gaps included.
    """
    number = lambda value: F.when(~F.isnan(value), value)
    points = usable_documents(docs).select(
        F.col("city.name").alias("city_name"), F.coalesce("city.timezone", F.lit(0)).alias("offset"),
        "fetched_at", "doc_id", F.posexplode("list").alias("place", "p")).where("p.dt IS NOT NULL")
    newest = points.groupBy("city_name", F.col("p.dt").alias("dt")).agg(F.max_by(
        F.struct("offset", F.col("p.main.temp").alias("temp"), F.col("p.wind.speed").alias("wind")),
        F.struct("fetched_at", "doc_id", "place")).alias("now"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    local = F.timestamp_add("SECOND", F.col("dt") + F.col("now.offset"), epoch)
    return newest.groupBy("city_name", F.to_date(local).alias("date")).agg(
        F.count(F.lit(1)).alias("points"), F.min(number(F.col("now.temp"))).alias("min_temp"),
        F.max(number(F.col("now.temp"))).alias("max_temp"), F.max(number(F.col("now.wind"))).alias("max_wind"))
