"""Jobs ``name(spark, data_dir)`` that apply the operators of this package to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotide.llm import byte_pairs, decontamination, fertility, fill_middle, jaccard_join, line_windows, mixing, packing, quality_model, url_rules
from geotide.sources.tables import read_table

#: Site rules of the page filter: verdict, host, path.
SITE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
TOKEN_LIMIT = 1024
GOOD_SCORE = 0.3


def text_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, its token measures, and whether it is kept."""
    judged = fertility.judge_quality(read_table(spark, data_dir, "documents").select("doc_id", "text", "lang"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "n_tokens", "chars_per_token", "byte_share", "token_entropy", "script")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of three or more sentences that stand in an earlier place."""
    return line_windows.drop_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every tokenized document goes in training sequences of 4,096 tokens."""
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"))
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces, ["doc_id", "start", "ids_crc32"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding site rule and verdict of every page's URL."""
    return url_rules.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), SITE_RULES)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learned quality score of every document; one in five labelled ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality_model.score_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mixing.words_taken(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 or more over three-word shingles."""
    return jaccard_join.similar_documents(read_table(spark, data_dir, "documents"), width=3, percent=90)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the token limit."""
    counted = byte_pairs.count_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of ten words of a benchmark item, and which items these are."""
    found = decontamination.find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def middle_filling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged for filling in its middle, with digests of the output and of the text rebuilt from it."""
    made = fill_middle.fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                       F.sha2(fill_middle.restored_text("text", "form"), 256).alias("restored_sha256"))
