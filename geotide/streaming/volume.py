"""Live message volume per grid cell and UTC hour from the message feed.

Rows arrive in collection order, often days after their event time, and re-collected copies of a message
arrive later still.  Each post_id is counted once, however late its first copy comes: streaming de-duplication
on (post_id, event time) keeps every id it has seen.  That state grows with the feed; it is spread over the
executors and, with the session's RocksDB state store, lies on their disks rather than in memory.  Where rows
are known to come within some delay, ``delay`` bounds the state by a watermark that drops what comes later.
The hourly counts are an update-mode aggregation whose changed rows are written per micro-batch;
the current table keeps, per (cell, hour), the row of the newest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.grid import CITY_GRID, Grid, cell_index


def live_counts(posts: DataFrame, grid: Grid = CITY_GRID, delay: str | None = None) -> DataFrame:
    """Streaming (or batch) distinct messages per (grid_square, hour)."""
    msgs = posts.filter(F.col("post_id").isNotNull()).select(
        "post_id", F.timestamp_seconds("epoch_s").alias("event_ts"), "lat", "lon")
    if delay:
        msgs = msgs.withWatermark("event_ts", delay)
    msgs = msgs.dropDuplicates(["post_id", "event_ts"])
    keyed = msgs.select(cell_index(F.col("lat"), F.col("lon"), grid).alias("grid_square"),
                        F.window("event_ts", "1 hour").alias("w"))
    return keyed.groupBy("grid_square", "w").agg(F.count(F.lit(1)).alias("n"))


def start_cell_hour_volume(spark: SparkSession, source_dir: str, schema, out_dir: str, checkpoint_dir: str,
                           files_per_batch: int = 1, grid: Grid = CITY_GRID, available_now: bool = True,
                           delay: str | None = None):
    """Start the volume stream over Parquet files landing in ``source_dir``."""
    posts = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    counts = live_counts(posts, grid, delay)

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select("grid_square", F.col("w.start").alias("hour"), F.col("n").cast("bigint"))
         .write.mode("overwrite").parquet(f"{out_dir}/updates/batch={batch_id}"))

    writer = (counts.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_volume(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest count per (grid_square, hour) over all written micro-batches."""
    updates = spark.read.parquet(f"{out_dir}/updates")
    latest = Window.partitionBy("grid_square", "hour").orderBy(F.desc("batch"))
    return (updates.withColumn("_r", F.row_number().over(latest)).filter(F.col("_r") == 1)
            .select("grid_square", "hour", "n"))
