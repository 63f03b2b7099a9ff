from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.dates import parse_date_multi, parse_timestamp_micros
from marketlens.operators.ml import train_test_split
from marketlens.operators.ranking import global_rank
from marketlens.sources.store import SnapshotStore


def test_ranks_of_a_wide_table_are_complete(spark):
    rows = spark.range(60_000).select(
        F.col("id"), F.xxhash64("id").alias("place"), F.repeat(F.lit("x"), F.lit(50)).alias("other"))
    ranked = global_rank(rows, [F.col("place").asc(), F.col("id").asc()]).toPandas()
    assert sorted(ranked["rank"]) == list(range(1, 60_001))
    assert ranked.sort_values(["place", "id"])["rank"].is_monotonic_increasing


def test_split_has_exact_size_and_repeats(spark):
    rows = spark.range(20_001).select(F.col("id").alias("sample_id"), F.rand(1).alias("value"))
    first, again = (train_test_split(rows, test_size=Fraction(1, 5)).filter("split = 'test'").toPandas()
                    for _ in range(2))
    assert len(first) == 4_001 and set(first["sample_id"]) == set(again["sample_id"])


def test_upsert_after_a_failed_write(spark, tmp_path):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType())])
    store = SnapshotStore(spark, str(tmp_path), schema, "id")
    store.upsert(spark.createDataFrame([(1, "a")], schema))
    (tmp_path / "v000003").mkdir()  # what an interrupted write leaves: no _SUCCESS
    store.upsert(spark.createDataFrame([(1, "b"), (2, "c")], schema))
    assert sorted(tuple(r) for r in store.read().collect()) == [(1, "b"), (2, "c")]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_times_do_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.createDataFrame([("2024-03-31 02:30:00", "31-03-2024")], "t string, d string").select(
            parse_timestamp_micros(F.col("t")).cast("string"), parse_date_multi(F.col("d")).cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == ("2024-03-31 02:30:00", "2024-03-31 00:00:00")
