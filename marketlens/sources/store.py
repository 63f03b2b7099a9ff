"""A keyed table kept as immutable snapshots, plus whole-table publishing.

Parquet has no ``MERGE``, and a path cannot be overwritten while it is being read, so
every upsert writes a complete new snapshot folder (``v000001``, ``v000002``, ...) and
the newest snapshot that finished writing (it has Spark's ``_SUCCESS`` marker) is the
current one. A failed write leaves the previous snapshot current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.session import join_path


class DuplicateKeyError(ValueError):
    """A batch holds the same key twice, so the upsert would be ambiguous."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


class SnapshotStore:
    """A table keyed by ``key`` whose every change is a new snapshot."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str):
        self.spark, self.root, self.schema, self.key = spark, root.rstrip("/"), schema, key

    def versions(self) -> list[int]:
        done = []
        for name in _children(self.spark, self.root):
            if name.startswith("v") and name[1:].isdigit() and \
                    path_exists(self.spark, join_path(self.root, name, "_SUCCESS")):
                done.append(int(name[1:]))
        return sorted(done)

    def current_path(self) -> str | None:
        versions = self.versions()
        return join_path(self.root, f"v{versions[-1]:06d}") if versions else None

    def ensure(self) -> "SnapshotStore":
        """Create an empty first snapshot if the store does not exist yet."""
        if not self.versions():
            empty = self.spark.createDataFrame([], self.schema)
            empty.write.mode("errorifexists").parquet(join_path(self.root, "v000001"))
        return self

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(path)

    def _kept(self, updates: DataFrame) -> DataFrame:
        """The stored rows that ``updates`` does not replace.

        Keys are compared first: where all stored rows stay, or none, whole rows need not be moved.
        """
        stored, keys = self.read(), updates.select(self.key)
        replaced = stored.select(self.key).join(keys, self.key, "left_semi").count()
        if not replaced:
            return stored
        return stored.limit(0) if replaced == stored.count() else stored.join(keys, self.key, "left_anti")

    def upsert(self, updates: DataFrame) -> str:
        """Insert new keys and replace every column of existing ones, NULLs included."""
        updates = updates.select(*self.schema.fieldNames())
        repeated = updates.groupBy(self.key).count().where(F.col("count") > 1).limit(1).count()
        if repeated:
            raise DuplicateKeyError(f"batch repeats a value of {self.key}")
        self.ensure()
        merged = self._kept(updates).unionByName(updates)
        # A write that failed leaves its folder behind; its number is not used again.
        taken = [int(name[1:]) for name in _children(self.spark, self.root)
                 if name.startswith("v") and name[1:].isdigit()]
        version = max(taken, default=0) + 1
        target = join_path(self.root, f"v{version:06d}")
        merged.write.mode("errorifexists").parquet(target)
        return target


def publish(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a report table wholesale."""
    df.write.mode("overwrite").format(fmt).save(path)


def write_tables(tables: dict[str, DataFrame], root: str) -> dict[str, int]:
    """Write several named tables, one folder each, replacing earlier content.

    Returns the rows written per table, read back from what was written.
    """
    counts = {}
    for name, df in tables.items():
        path = join_path(root, name)
        df.write.mode("overwrite").parquet(path)
        counts[name] = df.sparkSession.read.parquet(path).count()
    return counts
