"""Session helpers: sensible defaults for the library and a shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Payload dictionaries may repeat a key; like a Python dict, the last one wins.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "marketlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle parallelism; operators size range partitioning with it."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and streaming progress under it, so that they survive the
    loss of any executor. It must be set by the cluster (or by the caller in tests).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared work root."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def join_path(root: str, *parts: str) -> str:
    """Join path parts with '/', which works for local paths and cluster URIs alike."""
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


def materialize(df):
    """Cut lineage of an intermediate that several later steps reuse.

    Writes it to the checkpoint folder (reliable storage, unlike a local checkpoint),
    so that executors lost later re-read it instead of recomputing its whole lineage.
    """
    return df.checkpoint(eager=True)


def keep_columns(df):
    """Like ``materialize``, but in compressed columns, which take far less room for wide, repetitive rows."""
    spark = df.sparkSession
    path = new_run_folder(spark, "kept")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
