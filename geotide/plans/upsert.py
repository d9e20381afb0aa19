"""Batch merges into keyed tables: the current row per message, and incidents by complaint number.

A merge unions the stored table with a batch and keeps one row per key by an order that does not
depend on arrival (the newest collection for messages; for complaints every copy is identical).
The pick is a ``max`` over a struct of the ordering fields and the row, an aggregate that combines
map-side, so a key delivered very many times is reduced before the shuffle.  Because the pick is
associative and commutative, any split of the input into batches, in any order, gives the same
final table.  The tables are split by key (:mod:`geotide.sources.keyed_table`), and a merge rewrites only the
buckets that its batch touches.  Merged batches are recorded by a fingerprint of their rows, so a rerun merges
whatever is new or changed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_root
from ..sources import complaints as complaint_src
from ..sources.keyed_table import KeyedTable
from ..sources.tables import hadoop_path, read_table

POST_COLUMNS = ("post_id", "epoch_s", "postal_code", "lon", "lat", "tweet", "user_id", "application", "source",
                "rtwts", "fvrts", "collected_at")


def _pick_latest(rows: DataFrame, key: str, order: list[Column], columns) -> DataFrame:
    """One row per ``key``: the greatest ``order`` (nulls lowest, as in struct ordering)."""
    ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      F.struct(*[F.col(c) for c in columns]).alias("row"))
    return rows.groupBy(key).agg(F.max(ranked).alias("_m")).select("_m.row.*")


def latest_posts(rows: DataFrame) -> DataFrame:
    """Per post_id the row of the newest ``collected_at``, then most reshares, then most likes."""
    return _pick_latest(rows, "post_id", [F.col("collected_at"), F.col("rtwts"), F.col("fvrts")], rows.columns)


def one_per_complaint(rows: DataFrame) -> DataFrame:
    """One of the equal copies of each complaint."""
    return _pick_latest(rows, "cmplnt_num", [F.col("cmplnt_num")], rows.columns)


def _fingerprint(batch: DataFrame) -> str:
    """Row count and sums of two row hashes: equal for the same rows in any order."""
    values = [*[F.col(c) for c in batch.columns], *[F.col(c).isNull() for c in batch.columns]]
    sums = [F.sum(F.xxhash64(F.lit(salt), *values).cast("decimal(20,0)")) for salt in (0, 1)]
    return "_".join(str(v or 0) for v in batch.agg(F.count(F.lit(1)), *sums).first())


def apply_batches(table: KeyedTable, batches: list[DataFrame]) -> DataFrame:
    """The table's rows after merging each batch that was not merged before.

    The fingerprint, the search for touched buckets and the merge each read the whole batch, so its rows stay on the
    executors' disks until it is merged, and its source is read once."""
    for batch in batches:
        batch.persist(StorageLevel.DISK_ONLY)
        try:
            table.merge(batch, _fingerprint(batch))
        finally:
            batch.unpersist()
    return table.rows()


def _batch_edges(df: DataFrame, col: str, batches: int, root: str) -> list:
    """Boundaries splitting ``df`` into ``batches`` ranges of ``col`` (approximate quantiles).

    They are stored under ``root`` and used again, so that rows merged earlier stay in the same batches."""
    spark = df.sparkSession
    written, fs = hadoop_path(spark, f"{root}/edges/_SUCCESS")
    if fs.exists(written):
        return [r.edge for r in spark.read.parquet(f"{root}/edges").orderBy("edge").collect()]
    probs = [i / batches for i in range(1, batches)]
    edges = df.select(F.col(col).cast("double").alias("_v")).approxQuantile("_v", probs, 0.001)
    if edges:
        spark.createDataFrame([(e,) for e in edges], "edge double").write.mode("overwrite").parquet(f"{root}/edges")
    return edges


def _range_batches(df: DataFrame, col: str, batches: int, root: str) -> list[DataFrame]:
    """``df`` in ranges of ``col``; rows without a value are in the first."""
    edges = _batch_edges(df, col, batches, root)
    v = F.coalesce(F.col(col).cast("double"), F.lit(float("-inf")))
    out, lo = [], None
    for hi in edges + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (v >= F.lit(lo))
        if hi is not None:
            cond = cond & (v < F.lit(hi))
        out.append(df.filter(cond))
        lo = hi
    return out


def posts_latest_upsert(spark: SparkSession, data_dir: str, batches: int = 6, out_dir: str | None = None, buckets: int = 16) -> DataFrame:
    """Current row per message after merging posts in ``batches`` collection-time batches.

    ``buckets`` is how many parts a new table gets; take more for a large one."""
    root = f"{out_dir or table_root(spark, 'posts_latest_upsert', data_dir)}/posts_{batches}"
    posts = read_table(spark, data_dir, "posts")
    parts = _range_batches(posts.withColumn("_t", F.unix_micros("collected_at")), "_t", batches, root)
    table = KeyedTable(spark, root, "post_id", posts.select(*POST_COLUMNS).schema, latest_posts, buckets)
    return apply_batches(table, [p.drop("_t") for p in parts])


def incidents_upsert(spark: SparkSession, data_dir: str, batches: int = 4, out_dir: str | None = None, buckets: int = 16) -> DataFrame:
    """Incidents table after merging complaint batches by complaint number, with quarantine."""
    root = out_dir or table_root(spark, "incidents_upsert", data_dir)
    complaints = read_table(spark, data_dir, "complaints")
    typed = complaint_src.type_complaints(complaints.select(
        "cmplnt_num", "cmplnt_fr_dt", "cmplnt_fr_tm", "cmplnt_to_dt", "cmplnt_to_tm", "rpt_dt", "ofns_desc",
        "law_cat_cd", "addr_pct_cd", "latitude", "longitude"))
    folder = f"{root}/incidents_{batches}"
    parts = _range_batches(typed, "cmplnt_num", batches, folder)
    result = apply_batches(KeyedTable(spark, folder, "cmplnt_num", typed.schema, one_per_complaint, buckets), parts)
    complaint_src.quarantined(result).write.mode("overwrite").parquet(f"{root}/quarantine_{batches}")
    return result.select(*complaint_src.INCIDENT_COLUMNS)


POSTS_LATEST_UPSERT_SQL = f"""
SELECT {", ".join(POST_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id
            ORDER BY collected_at DESC, rtwts DESC NULLS LAST, fvrts DESC NULLS LAST) AS r
  FROM posts WHERE post_id IS NOT NULL) WHERE r = 1
"""


def _ingest_sql() -> str:
    from .daily import COMPLAINT_INGEST_SQL
    return COMPLAINT_INGEST_SQL


INCIDENTS_UPSERT_SQL = _ingest_sql()
