"""The forecast job: landed documents -> point series -> intraday profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import forecast as fc
from marketlens.session import join_path, new_run_folder
from marketlens.sources.landed_json import read_json_responses
from marketlens.sources.store import publish
from marketlens.sources.tables import read_table, schema_of


def forecast_points(spark: SparkSession, root: str, zone: str = "UTC") -> DataFrame:
    return fc.forecast_points(read_table(spark, root, "forecast_responses"), zone)


def intraday_profile(spark: SparkSession, root: str) -> DataFrame:
    return fc.intraday_profile(forecast_points(spark, root, "UTC"))


def forecast_point_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How a place's forecast for one time changes from document to document."""
    return fc.point_revisions(read_table(spark, root, "forecast_responses"))


def daily_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Temperature range and strongest wind per place and local day, from the newest forecast."""
    return fc.daily_outlook(read_table(spark, root, "forecast_responses"))


def load_json(spark: SparkSession, folder: str, out_root: str, zone: str = "UTC") -> DataFrame:
    """Write the point series of landed JSON forecasts, each a nested document or an array of them."""
    docs = read_json_responses(spark, folder, schema_of("forecast_responses"))
    publish(fc.forecast_points(docs, zone), join_path(out_root, "points"))
    return spark.read.parquet(join_path(out_root, "points"))


def run(spark: SparkSession, docs_path: str, out_root: str, zone: str = "UTC") -> DataFrame:
    """Read documents with the explicit nested schema, write points, replace the profile."""
    docs = spark.read.schema(schema_of("forecast_responses")).parquet(docs_path)
    publish(fc.forecast_points(docs, zone), join_path(out_root, "points"))
    points = spark.read.parquet(join_path(out_root, "points"))
    publish(fc.intraday_profile(points), join_path(out_root, "intraday_profile"))
    return spark.read.parquet(join_path(out_root, "intraday_profile"))


def forecast_run(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, join_path(root, "forecast_responses.parquet"), new_run_folder(spark, "forecast"))
