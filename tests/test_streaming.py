"""Landing of stream batches, on rows made up for these tests."""

from pyspark.sql import functions as F

from marketlens.streaming.incremental import land_new_rows


def test_rows_that_share_an_id_are_all_landed_once(spark, tmp_path):
    rows = [(1, "a", None), (1, "b", None), (2, None, "2024-01-01")]
    batch = spark.createDataFrame(rows, "id long, content string, day string").select(
        "id", "content", F.to_date("day").alias("part_date"))
    path = str(tmp_path / "table")
    land_new_rows(batch.filter("content IS NULL OR content = 'a'"), path, ["id", "content"])
    land_new_rows(batch.union(batch), path, ["id", "content"])
    landed = spark.read.parquet(path).select("id", "content").collect()
    assert sorted(map(tuple, landed), key=str) == [(1, "a"), (1, "b"), (2, None)]
