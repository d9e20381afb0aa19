"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that the one before kept and returns documents again; the last returns
where each piece of text goes in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotide.llm import fertility, jaccard_join, line_windows, mixing, packing
from geotide.llm.storage import discard, stored


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return fertility.judge_quality(docs, keep_text=True).filter("kept").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those left without any text go."""
    shortened = line_windows.drop_repeated_passages(docs).filter(F.btrim("text") != "")
    return shortened.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.drop_similar_documents(docs).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources begins them: not at all, once or twice."""
    taken = mixing.words_taken(docs).filter("copies > 0").groupBy(
        F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash")).agg(F.max("copies").cast("int").alias("_copies"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("doc_id", "text") == F.col("_text_hash"))
    return docs.join(taken, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of the documents goes in sequences of 4,096 tokens."""
    pieces = packing.token_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces, ["doc_id", "start", "ids_crc32"])


STAGES = [
    ("quality rules", keep_readable),
    ("repeated passages", cut_repeated_passages),
    ("near duplicates", keep_one_of_similar),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next begins.

    Documents with null or empty texts fail the quality rules.  Repeated rows leave as one document; a null source is a
    source of its own.  An empty table gives no pieces."""
    before, docs = None, spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        made = stored(stage(spark, docs, sf_dir), "stage")
        if before:
            discard(before)
        before = docs = made
    return docs
