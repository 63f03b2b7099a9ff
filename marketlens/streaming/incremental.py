"""Exactly-once landing of keyed rows into a date-partitioned table, and daily rollups.

Each micro-batch (``foreachBatch``) first drops rows whose key is already stored in the
same date partition - so input replayed after a restart, or repeats arriving far apart,
are written once - then appends the new rows and recomputes the rollup for the dates
the batch touched, replacing just those date partitions. Every write is a committed
Spark job, and a batch replayed after a failure finds its rows already present, so the
result never double counts and never drops late rows (there is no watermark).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import join_path
from marketlens.sources.store import path_exists

PART = "part_date"


def _stored(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The table so far, or None before the first batch; any other read error stops the batch."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else None


def _on_dates(dates: list):
    present = [d for d in dates if d is not None]
    cond = F.col(PART).isin(present) if present else F.lit(False)
    return cond | F.col(PART).isNull() if None in dates else cond


def land_new_rows(batch: DataFrame, table_path: str, key: list[str]) -> list:
    """Append rows whose key (NULL equals NULL) is not stored yet; return the dates the batch touched.

    Rows sharing a key share their date, so only the batch's date partitions are read
    (partition pruning) to find keys that are already stored.
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(key)
    dates = [r[0] for r in fresh.select(PART).distinct().collect()]
    existing = _stored(spark, table_path, fresh.schema)
    if existing is not None:
        old = existing.where(_on_dates(dates)).select(*[F.col(name).alias(f"_old_{name}") for name in key])
        fresh = fresh.join(old, [fresh[name].eqNullSafe(old[f"_old_{name}"]) for name in key], "left_anti")
    fresh.write.mode("append").partitionBy(PART).parquet(table_path)
    return dates


def refresh_rollup(spark: SparkSession, table_path: str, rollup_path: str, dates: list,
                   rollup: Callable[[DataFrame], DataFrame], schema) -> None:
    """Recompute the rollup of the given dates from the stored rows; replace those dates."""
    if not dates:
        return
    stored = spark.read.schema(schema).parquet(table_path)
    (rollup(stored.where(_on_dates(dates))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(rollup_path))


def run_stream(spark: SparkSession, source: DataFrame, prepare: Callable[[DataFrame], DataFrame],
               key: list[str], state_root: str, rollup: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Process everything landed so far (``availableNow``), resuming from saved progress.

    ``prepare`` turns raw input rows into keyed rows carrying ``part_date``.
    """
    table_path = join_path(state_root, "table")
    rollup_path = join_path(state_root, "rollup")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch)
        dates = land_new_rows(rows, table_path, key)
        if rollup is not None:
            refresh_rollup(spark, table_path, rollup_path, dates, rollup, rows.schema)

    query = (source.writeStream.foreachBatch(handle)
             .option("checkpointLocation", join_path(state_root, "progress"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def file_stream(spark: SparkSession, landing: str, schema, files_per_trigger: int = 1000) -> DataFrame:
    """Parquet files landing in a folder, taken in arrival order up to ``files_per_trigger`` at a time.

    A batch is read by many tasks, and each batch looks up stored keys once, so large batches are cheaper.
    """
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing))
