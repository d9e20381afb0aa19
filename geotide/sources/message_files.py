"""Message export files whose records may span lines, read in parallel splits.

A line feed inside quotes belongs to the text, so where a record ends depends on all quotes before it in the
file.  Splits are nevertheless read at the same time: each line gets the number of lines before it in its
split that switch between outside and inside quotes.  Whether a split begins inside a quoted text is only known
once the switches of all splits before it are summed up, one number per split; with it, every line's place in
or out of a record follows by addition.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .message_lines import clean_line, quote_count, strip_bom
from .tables import hadoop_path

# The line counter runs in Python workers; ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``n`` and ``before``: lines, and lines that switch, before each line in its split."""
    split, lines, switches = None, 0, 0
    for batch in batches:
        starts = np.asarray(batch.column("split"))
        names = batch.column("file_name").dictionary_encode().indices.to_numpy()
        edges = np.flatnonzero((starts[1:] != starts[:-1]) | (names[1:] != names[:-1])) + 1
        n, before = np.empty(len(starts), np.int64), np.empty(len(starts), np.int64)
        odd = np.asarray(batch.column("switches")).astype(np.int64)
        for first, stop in zip([0, *edges.tolist()], [*edges.tolist(), len(starts)]):
            if stop == first:
                continue
            here = (batch.column("file_name")[first].as_py(), starts[first])
            if here != split:
                split, lines, switches = here, 0, 0
            n[first:stop] = lines + np.arange(stop - first)
            before[first:stop] = switches + np.cumsum(odd[first:stop]) - odd[first:stop]
            lines, switches = lines + stop - first, switches + int(odd[first:stop].sum())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(n), pa.array(before)], [*batch.schema.names, "n", "before"])


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, split, line, switches, n, before) of every line of every file below ``folder``.

    ``file_name`` is the path below the folder, ``split`` the place in the file where the split begins."""
    found, fs = hadoop_path(spark, folder)
    root = fs.getFileStatus(found).getPath().toUri().getPath().rstrip("/")
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return text.select(F.substring_index(path, f"{root}/", -1).alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
                       F.col("value").alias("line"), (quote_count(F.col("value")) % 2 == 1).alias("switches")).mapInArrow(
        _number, "file_name string, split long, line string, switches boolean, n long, before long")


def records(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line, _body) of every record of ``numbered_lines``; ``line_no`` is that of its first line.

    Carriage returns before line feeds and a byte-order mark at a file's start are dropped.  Quotes left open at
    the end of a file make the rest of it one record.  Only records over several lines are gathered by a shuffle."""
    splits = lines.groupBy("file_name", "split").agg(F.count(F.lit(1)).alias("n_lines"), F.count_if("switches").alias("n_switches"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_name", "split", *(F.coalesce(F.sum(f"n_{c}").over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("lines", "switches")))
    placed = lines.join(offsets, ["file_name", "split"]).select(
        "file_name", (F.col("lines_before") + F.col("n") + 1).alias("line_no"), clean_line(F.col("line")).alias("line"), "switches",
        (F.col("switches_before") + F.col("before")).alias("passed"))
    alone = (F.col("passed") % 2 == 0) & ~F.col("switches")
    # The n-th switch, counted from 0, opens a record if n is even and closes it if n is odd.
    pieces = placed.filter(~alone).groupBy("file_name", F.floor(F.col("passed") / 2).alias("record")).agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"))
    joined = pieces.select("file_name", F.col("parts")[0]["line_no"].alias("line_no"), F.array_join("parts.line", "\n").alias("line"))
    whole = placed.filter(alone).select("file_name", "line_no", "line").unionByName(joined)
    return whole.withColumn("_body", F.when(F.col("line_no") == 1, strip_bom(F.col("line"))).otherwise(F.col("line")))
