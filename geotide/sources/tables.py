"""Readers for the Parquet tables the jobs consume, and the writer used for job outputs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

#: Tables of the message feed and incident records, by name.
TABLES = ("posts", "complaints", "post_lines", "precincts", "zip_areas", "lexicon")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...] = (),
                mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet.  With ``partition_by`` and overwrite, only the partitions present
    in ``df`` are replaced (dynamic partition overwrite), so reruns replace rather than add."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(df: DataFrame, path: str, partition_by=()) -> DataFrame:
    """Write ``df`` and return a DataFrame over the written files, cutting the lineage there."""
    write_table(df, path, partition_by)
    return df.sparkSession.read.parquet(path)


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop path and its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def files_tag(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> str:
    """Hash of the names, sizes and times of the files of some tables, to tell whether the input has changed."""
    found = []
    for name in names:
        table, fs = hadoop_path(spark, f"{data_dir.rstrip('/')}/{name}.parquet")
        files = fs.listFiles(table, True)
        while files.hasNext():
            file = files.next()
            found.append(f"{file.getPath().toString()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:12]


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt round-robin over the cluster's cores when it has fewer partitions than cores.

    For CPU-heavy per-row work (tokenizing, regular expressions, point-in-polygon tests) right
    after a scan: a table stored as a few large row groups is otherwise processed by a few tasks
    while the other cores wait.  A scan with at least one split per core, the normal case for a
    large table, is returned as it is, so no shuffle is added there.  Round-robin keeps the split
    even when many rows share a key.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)
