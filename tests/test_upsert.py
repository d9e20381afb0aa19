"""Keyed merges over input that grows between runs."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from geotide.plans import daily, upsert
from geotide.sources.keyed_table import KeyedTable


@pytest.fixture
def grown(spark, sf_tiny, tmp_path):
    """Writes a table's first rows, or all of them, to a folder of its own."""
    def write(name, key, share):
        rows = spark.read.parquet(f"{sf_tiny}/{name}.parquet")
        rows.filter(F.pmod(F.hash(key), F.lit(10)) < share).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def test_posts_that_came_since_the_last_run_are_merged(spark, sf_tiny, grown, tmp_path):
    out = f"{tmp_path}/out"
    upsert.posts_latest_upsert(spark, grown("posts", "post_id", 3), batches=3, out_dir=out)
    again = upsert.posts_latest_upsert(spark, grown("posts", "post_id", 10), batches=3, out_dir=out)
    whole = upsert.latest_posts(spark.read.parquet(f"{sf_tiny}/posts.parquet").filter("post_id IS NOT NULL"))
    assert again.count() == whole.count()
    assert rows_of_spark(again.select("post_id", "collected_at")) == rows_of_spark(whole.select("post_id", "collected_at"))
    written = sorted(Path(out).rglob("*.parquet"))
    upsert.posts_latest_upsert(spark, str(tmp_path), batches=3, out_dir=out)
    assert sorted(Path(out).rglob("*.parquet")) == written


def test_posts_without_a_collection_time_are_kept(spark, sf_tiny, tmp_path):
    posts = spark.read.parquet(f"{sf_tiny}/posts.parquet")
    undated = F.when(F.col("post_id") % 2 == 0, F.col("collected_at"))
    posts.withColumn("collected_at", undated).write.parquet(f"{tmp_path}/posts.parquet")
    got = upsert.posts_latest_upsert(spark, str(tmp_path), batches=3, out_dir=f"{tmp_path}/out")
    assert got.count() == posts.select("post_id").dropna().distinct().count()


def test_incidents_that_came_since_the_last_run_are_merged(spark, sf_tiny, grown, tmp_path):
    out = f"{tmp_path}/out"
    upsert.incidents_upsert(spark, grown("complaints", "cmplnt_num", 3), batches=2, out_dir=out)
    again = upsert.incidents_upsert(spark, grown("complaints", "cmplnt_num", 10), batches=2, out_dir=out)
    assert rows_of_spark(again) == rows_of_spark(daily.complaint_ingest(spark, sf_tiny, out_dir=f"{tmp_path}/ingest"))


def test_the_source_of_a_batch_is_read_once(spark, tmp_path):
    schema = spark.createDataFrame([], "post_id long, collected_at long, rtwts int, fvrts int").schema
    read = spark.sparkContext.accumulator(0)

    def noted(row):
        read.add(1)
        return row

    batches = [[(1, 5, 0, None), (1, 5, 0, 2), (2, None, None, None), (2, None, None, None), (None, 9, 1, 1)], [(1, 4, 7, 7), (3, 1, None, 0)], []]
    frames = [spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(noted), schema) for rows in batches]
    table = KeyedTable(spark, f"{tmp_path}/table", "post_id", schema, upsert.latest_posts, buckets=4)
    got = upsert.apply_batches(table, frames)
    assert sorted(map(tuple, got.collect())) == [(1, 5, 0, 2), (2, None, None, None), (3, 1, None, 0)]
    assert read.value == 7 and not any(f.is_cached for f in frames)
