"""Streaming ingest of message export files with exactly-once results.

Export files land in a folder in any order.  Each file is read whole (``wholetext``), cut into
physical lines with their 1-based numbers, judged by the batch parser and written per micro-batch
to ``messages/batch=<id>`` and ``quarantine/batch=<id>``.  A micro-batch is written with overwrite:
if the job stops after writing but before the checkpoint commits, the restarted query replays the
same batch id with the same files and replaces the folder, so every line lands exactly once, and a
file is applied whole because it is one row of one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import message_lines

#: Schema of the landing folder: one row per file; ``file_name`` may come from a partition folder.
LANDING_SCHEMA = "value string, file_name string"


def file_lines(files: DataFrame) -> DataFrame:
    """``file_name, line_no, line`` from whole-file rows ``file_name, value``."""
    # A final newline ends the last line.  It is cut off before the split, so that no column but the lines is worked
    # out for each of them; the whole text read again for every line would cost the square of a file's length.
    text = F.regexp_replace(F.col("value"), "\n\\z", "")
    lines = files.select("file_name", F.posexplode(F.split(text, "\n", -1)).alias("pos", "line"))
    return lines.select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = message_lines.parse_lines(file_lines(batch)).persist()
        message_lines.valid_messages(parsed).write.mode("overwrite").parquet(f"{out_dir}/messages/batch={batch_id}")
        message_lines.rejected_lines(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        parsed.unpersist()
    return write


def start_message_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                         bytes_per_batch: int = 256 << 20, available_now: bool = True):
    """Start the ingest stream; returns the ``StreamingQuery``.

    Micro-batches are bounded by the size of their files, not by their number, so many small files take few of them."""
    files = (spark.readStream.format("text").option("wholetext", "true").option("maxBytesPerTrigger", bytes_per_batch)
             .schema(LANDING_SCHEMA).load(landing_dir))
    writer = files.writeStream.foreachBatch(_write_batch(out_dir)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    """The messages table written by the stream (all committed batches)."""
    return spark.read.parquet(f"{out_dir}/messages").drop("batch")


def ingested_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/quarantine").drop("batch")
