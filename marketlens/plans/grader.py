"""The grader job: landed attempts -> flatten -> type -> check -> upsert -> daily metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import parse_timestamp_micros
from marketlens.operators import attempts as at
from marketlens.session import join_path, keep_columns, new_run_folder
from marketlens.sources.landed_json import read_json_responses
from marketlens.sources.store import SnapshotStore, publish
from marketlens.sources.tables import read_table, schema_of

log = logging.getLogger(__name__)

CHECK_AS_OF = "2025-01-01 00:00:00"


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "grader_attempts")


def attempts_flatten(spark: SparkSession, root: str) -> DataFrame:
    return at.flatten_attempts(_raw(spark, root))


def attempts_typed(spark: SparkSession, root: str) -> DataFrame:
    return at.typed_attempts(at.flatten_attempts(_raw(spark, root)))


def attempts_check_report(spark: SparkSession, root: str, as_of: str = CHECK_AS_OF) -> DataFrame:
    raw = _raw(spark, root)
    flat = at.flatten_attempts(raw)
    return at.check_report(raw, flat, at.typed_attempts(flat), as_of)


def attempts_domain_violations(spark: SparkSession, root: str) -> DataFrame:
    return at.domain_violations(at.flatten_attempts(_raw(spark, root)))


def attempts_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    return at.daily_metrics(at.attempt_facts(at.flatten_attempts(_raw(spark, root))))


def attempts_daily_users_approx(spark: SparkSession, root: str) -> DataFrame:
    return at.daily_users_approx(at.attempt_facts(at.flatten_attempts(_raw(spark, root))))


def attempts_store(spark: SparkSession, path: str) -> SnapshotStore:
    return SnapshotStore(spark, path, schema_of("attempts"), "id")


def upsert_by_day(store: SnapshotStore, typed: DataFrame, days: DataFrame | None) -> str:
    """Apply the day batches of ``typed`` whose date is in ``days`` (NULL dates: one batch).

    Ids embed created_at, so batches of different days never share a key and applying
    several of them in one snapshot equals applying them one after another.
    """
    batch = typed if days is None else typed.join(days, F.to_date("created_at").eqNullSafe(
        F.col("_day")), "left_semi")
    return store.upsert(batch)


def attempts_upsert(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Upsert the typed attempts in day batches, later days first, then replay some."""
    typed = keep_columns(attempts_typed(spark, root))
    store = attempts_store(spark, store_path or new_run_folder(spark, "attempts_store")).ensure()
    days = typed.select(F.to_date("created_at").alias("_day")).distinct()
    cut = days.agg(F.percentile_approx(F.unix_date("_day"), F.lit(0.5))).first()[0] or 0
    later = days.where(F.unix_date("_day") >= cut)
    earlier = days.where((F.unix_date("_day") < cut) | F.col("_day").isNull())
    upsert_by_day(store, typed, later)
    upsert_by_day(store, typed, earlier)
    # Replaying batches already applied leaves the content unchanged.
    upsert_by_day(store, typed, days.where(F.pmod(F.unix_date("_day"), F.lit(3)) == 0))
    return store.read()


def daily_run(spark: SparkSession, raw: DataFrame, start: str, end: str, out_root: str,
              as_of: str | None = None) -> DataFrame:
    """Run the grader job for [start, end); each step raises on failure, earlier writes stay.

    Writes ``checks`` (warn-only report), upserts ``store`` and replaces ``daily_metrics``.
    """
    # The payload may hold another created_at, which counts, so it is read first.
    flat = at.flatten_attempts(raw)
    # Kept, as every check reads it and payloads are slow to parse.
    flat = keep_columns(flat.where(at.in_range(parse_timestamp_micros(F.col("created_at")), start, end)))
    typed = keep_columns(at.typed_attempts(flat))
    report = at.check_report(flat, flat, typed,
                             as_of or str(spark.sql("select localtimestamp()").first()[0]))
    publish(report, join_path(out_root, "checks"))
    for row in spark.read.parquet(join_path(out_root, "checks")).where(~F.col("ok")).collect():
        log.warning("attempts check %s failed: %s", row["check"], row["value"])
    attempts_store(spark, join_path(out_root, "store")).upsert(typed)
    publish(at.daily_metrics(typed), join_path(out_root, "daily_metrics"))
    return spark.read.parquet(join_path(out_root, "daily_metrics"))


def attempts_daily_run(spark: SparkSession, root: str, start: str = "2024-02-01",
                       end: str = "2024-08-01") -> DataFrame:
    """The grader job over the landed attempts for a date range."""
    raw = spark.read.schema(schema_of("grader_attempts")).parquet(
        join_path(root, "grader_attempts.parquet"))
    return daily_run(spark, raw, start, end, new_run_folder(spark, "grader"), CHECK_AS_OF)


def load_json(spark: SparkSession, folder: str, start: str, end: str, store: SnapshotStore) -> DataFrame:
    """Load landed API responses into the store: attempts with created_at in [start, end).

    Attempts are keyed by their content, so overlapping responses and reruns change nothing.
    """
    raw = read_json_responses(spark, folder, schema_of("grader_attempts"))
    typed = at.typed_attempts(at.flatten_attempts(raw))
    store.upsert(keep_columns(typed.where(at.in_range(F.col("created_at"), start, end))))
    return store.read()


def attempts_learner_progress(spark: SparkSession, root: str) -> DataFrame:
    """First successful submit per learner and exercise, and the attempts before it."""
    return at.learner_progress(attempts_typed(spark, root))


def exercise_report_run(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the progress of all learners and, from it, the report on exercises."""
    out = out_root or new_run_folder(spark, "exercises")
    publish(attempts_learner_progress(spark, root), join_path(out, "learner_progress"))
    progress = spark.read.parquet(join_path(out, "learner_progress"))
    publish(at.exercise_report(progress), join_path(out, "exercise_report"))
    return spark.read.parquet(join_path(out, "exercise_report"))


def study_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Sittings of each learner without a break longer than the gap."""
    return at.study_sessions(at.practice_facts(at.flatten_attempts(_raw(spark, root))), gap_minutes)
