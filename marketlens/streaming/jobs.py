"""The landing jobs as streams: attempts, member visits and forecast documents.

Each function processes everything that has landed under ``landing`` so far and stops;
calling it again later continues from the progress saved under ``state_root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import attempts as at
from marketlens.operators import forecast as fc
from marketlens.session import join_path
from marketlens.sources.tables import schema_of
from marketlens.streaming.incremental import PART, file_stream, run_stream


def _typed_attempts(batch: DataFrame) -> DataFrame:
    typed = at.typed_attempts(at.flatten_attempts(batch))
    return typed.withColumn(PART, F.to_date("created_at"))


def _attempt_rollup(stored: DataFrame) -> DataFrame:
    dated = stored.where(F.col("created_at").isNotNull())
    return dated.groupBy(PART).agg(
        F.count(F.lit(1)).alias("total_attempts"),
        F.count_if(F.col("is_correct") == 1).cast("long").alias("successful_attempts"),
        F.count_distinct("user_id").alias("unique_users"))


def attempts_stream(spark: SparkSession, landing: str, state_root: str) -> None:
    """Land attempts into the store, each once by its whole content, and keep daily metrics current.

    The id alone is a hash, which two attempts may share.
    """
    run_stream(spark, file_stream(spark, landing, schema_of("grader_attempts")),
               _typed_attempts, list(at.LAYOUT), state_root, _attempt_rollup)


def attempts_store(spark: SparkSession, state_root: str) -> DataFrame:
    """The attempts store as landed so far."""
    return spark.read.parquet(join_path(state_root, "table")).select(*at.LAYOUT)


def attempts_daily(spark: SparkSession, state_root: str) -> DataFrame:
    return spark.read.parquet(join_path(state_root, "rollup")).where(
        F.col(PART).isNotNull()).select(F.col(PART).alias("date"), "total_attempts",
                                        "successful_attempts", "unique_users")


def _visits(batch: DataFrame) -> DataFrame:
    return batch.withColumn(PART, F.to_date("entry_at"))


def _visit_rollup(stored: DataFrame) -> DataFrame:
    return stored.groupBy(PART).agg(F.count(F.lit(1)).alias("visits"),
                                    F.count_distinct("user_id").alias("members"))


def visits_stream(spark: SparkSession, landing: str, state_root: str) -> None:
    """Land member entries (each id once) and keep daily visits and members current."""
    run_stream(spark, file_stream(spark, landing, schema_of("member_entries")),
               _visits, ["id"], state_root, _visit_rollup)


def daily_visits(spark: SparkSession, state_root: str) -> DataFrame:
    return spark.read.parquet(join_path(state_root, "rollup")).select(
        F.col(PART).alias("date"), "visits", "members")


def _documents(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("cod") == "200").withColumn(PART, F.to_date("fetched_at"))


def _points(stored: DataFrame) -> DataFrame:
    docs = stored.dropDuplicates(["doc_id"])
    return fc.explode_points(docs).join(docs.select("doc_id", PART), "doc_id")


def forecast_stream(spark: SparkSession, landing: str, state_root: str) -> None:
    """Land each forecast document once and keep its exploded points current."""
    run_stream(spark, file_stream(spark, landing, schema_of("forecast_responses")),
               _documents, ["doc_id"], state_root, _points)


def forecast_points(spark: SparkSession, state_root: str) -> DataFrame:
    return spark.read.parquet(join_path(state_root, "rollup")).select(*fc.POINT_COLUMNS)
