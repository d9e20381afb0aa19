"""Dense integer ids for distinct keys, computed without a single-task sort.

Matrix factorisation and similar estimators want keys numbered 0 .. n-1.  A global
``row_number()`` gathers every key into one task; here the keys are spread over ``buckets`` hash
buckets, bucket sizes become offsets over a table of at most ``buckets`` rows (broadcast), and
only each bucket is sorted.  The numbering is deterministic: it depends on the key values only,
not on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024


def dense_ids(keys: DataFrame, key_cols: list[str], name: str = "id", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Distinct ``key_cols`` rows of ``keys`` with ``name``: an int in 0 .. n-1, one per key."""
    distinct = keys.select(*key_cols).distinct()
    keyed = distinct.withColumn("_b", F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.lit(buckets)))
    sizes = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_size"))
    # One row per bucket: the ordering window and the broadcast are bounded by ``buckets``.
    offsets = sizes.select("_b", F.coalesce(F.sum("_size").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    within = F.row_number().over(Window.partitionBy("_b").orderBy(*[F.col(c).asc_nulls_first() for c in key_cols])) - 1
    return (keyed.join(F.broadcast(offsets), "_b", "inner")
            .select(*key_cols, (F.col("_off") + within).cast("int").alias(name)))
