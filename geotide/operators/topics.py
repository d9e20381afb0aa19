"""Topic models: hashed term-count vectors and LDA topic mixtures.

Cell documents are built from the long ``(doc, term, n)`` form: terms are hashed into buckets
and summed per (doc, bucket) with a partially aggregated group-by, so a busy cell never becomes
one giant token array; each document then holds at most ``num_features`` (bucket, count) pairs.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.ml.clustering import LDA, LDAModel, LocalLDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import write_and_read
from .inference import topic_mixture

NUM_FEATURES = 1 << 18

# The vector builder runs in Python workers; ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _sparse(size: int):
    def build(pairs):
        ordered = sorted((int(p["bucket"]), float(p["n"])) for p in pairs)
        return SparseVector(size, [i for i, _ in ordered], [v for _, v in ordered])
    return F.udf(build, VectorUDT())


def _numbered(buckets: DataFrame) -> DataFrame:
    """``bucket, dense``: the distinct buckets numbered in order.  Window and result hold at most one row per bucket."""
    return buckets.select("bucket").distinct().select("bucket", (F.row_number().over(Window.orderBy("bucket")) - 1).alias("dense"))


def term_bucket(term: str | Column = "term", num_features: int = NUM_FEATURES) -> Column:
    """The hash bucket that a term is counted in."""
    return F.pmod(F.hash(term), F.lit(num_features))


def bucket_index(terms: DataFrame) -> DataFrame:
    """The buckets of the terms in column ``term``, numbered as ``hashed_count_vectors`` numbers them."""
    return _numbered(terms.select(term_bucket().alias("bucket")))


def hashed_count_vectors(term_counts: DataFrame, doc_key: str, num_features: int = NUM_FEATURES,
                         all_docs: DataFrame | None = None, compact: bool = True,
                         cached: list | None = None, index: DataFrame | None = None) -> DataFrame:
    """``doc_key, features`` sparse term-count vectors from ``doc_key, term, n`` rows.

    With ``all_docs`` (one row per document key) documents without any term get an empty vector.
    With ``compact`` the occupied buckets are renumbered 0 .. m-1 in bucket order: the grouping of
    terms into buckets is unchanged, only never-used columns are left out, which keeps a topic
    model's word matrix as wide as the real vocabulary instead of ``num_features``.

    The bucket of a term is Spark's Murmur3 ``hash`` modulo ``num_features`` (the hashing-TF rule);
    the per-document list that becomes the vector is bounded by ``num_features`` entries.  DataFrames
    persisted on the way are appended to ``cached`` so the caller can release them.  With ``index``
    (from ``bucket_index``) the columns are those of an earlier call; buckets it lacks are left out.
    """
    buckets = (term_counts
               .select(doc_key, term_bucket("term", num_features).alias("bucket"), "n")
               .groupBy(doc_key, "bucket").agg(F.sum("n").cast("double").alias("n")))
    size = num_features
    if index is not None:
        size = max(1, index.count())
        buckets = buckets.join(F.broadcast(index), "bucket").select(doc_key, F.col("dense").alias("bucket"), "n")
    elif compact:
        # Counted for the index and read again for the vectors: keep the (doc, bucket) sums, at
        # most one row per document and occupied bucket, instead of tokenizing twice.
        buckets = buckets.persist()
        index = _numbered(buckets).persist()
        if cached is not None:
            cached.extend([buckets, index])
        size = max(1, index.count())
        buckets = (buckets.join(F.broadcast(index), "bucket", "inner")
                   .select(doc_key, F.col("dense").alias("bucket"), "n"))
    if all_docs is not None:
        buckets = all_docs.join(buckets, doc_key, "left")
    pair = F.when(F.col("bucket").isNotNull(), F.struct("bucket", "n"))
    docs = buckets.groupBy(doc_key).agg(F.collect_list(pair).alias("pairs"))
    return docs.select(doc_key, _sparse(size)(F.col("pairs")).alias("features"))


#: Documents per task of an LDA iteration.
DOCS_PER_TASK = 1000


def fit_lda(docs: DataFrame, k: int, seed: int, max_iter: int = 20, optimizer: str = "online",
            learning_offset: float = 1024.0, key: str = "grid_square",
            docs_per_task: int = DOCS_PER_TASK, cached: list | None = None):
    """Fit LDA on a ``features`` column; the documents are cached (the optimiser makes one pass
    per iteration) and stay cached for the transform that usually follows.

    Every task of an iteration fills and returns a dense topics x vocabulary matrix, so tasks
    holding a handful of documents cost more than they save: the documents are spread over one
    task per ``docs_per_task`` documents.  Every iteration takes all documents.  How they are dealt and
    ordered depends on ``key`` and their number only, so the model is the same on any cluster size.
    """
    docs = docs.persist()
    if cached is not None:
        cached.append(docs)
    tasks = max(1, -(-docs.count() // docs_per_task))
    lda = (LDA(k=k, seed=seed, maxIter=max_iter, optimizer=optimizer, featuresCol="features",
               topicDistributionCol="topic_vector")
           .setLearningOffset(learning_offset).setSubsamplingRate(1.0))
    return lda.fit(docs.repartition(tasks, key).sortWithinPartitions(key))


def topic_arrays(model, docs: DataFrame, k: int) -> DataFrame:
    """Apply a fitted LDA and return ``topic_distribution`` as array<double>; documents with no
    terms (an all-zero mixture from the model) get the uniform mixture."""
    scored = model.transform(docs)
    arr = vector_to_array(F.col("topic_vector"))
    uniform = F.array_repeat(F.lit(1.0 / k), k)
    return scored.withColumn("topic_distribution", arr).drop("topic_vector").withColumn(
        "topic_distribution",
        F.when(F.aggregate("topic_distribution", F.lit(0.0), lambda a, x: a + x) > 0, F.col("topic_distribution"))
        .otherwise(uniform))


@dataclass
class TopicModel:
    """A fitted topic model and the buckets it was fitted on, to be stored, read, and applied to other documents."""

    lda: LDAModel
    index: DataFrame

    @classmethod
    def fit(cls, term_counts: DataFrame, all_docs: DataFrame, key: str, k: int, seed: int, path: str) -> TopicModel:
        """Fitted on the documents of ``key, term, n``, stored under ``path`` and loaded from there."""
        steps: list[DataFrame] = []
        index = write_and_read(bucket_index(term_counts), f"{path}/buckets")
        docs = hashed_count_vectors(term_counts, key, all_docs=all_docs, index=index)
        fit_lda(docs, k, seed, key=key, cached=steps).write().overwrite().save(f"{path}/lda")
        for df in steps:
            df.unpersist()
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicModel:
        return cls(LocalLDAModel.load(f"{path}/lda"), spark.read.parquet(f"{path}/buckets"))

    def mixtures(self, term_counts: DataFrame, key: str) -> DataFrame:
        """``key, topic_distribution`` of every document of ``key, term, n``, also of those without a known term."""
        counts = term_counts.groupBy(key, term_bucket().alias("bucket")).agg(F.sum("n").cast("double").alias("n"))
        known = counts.join(F.broadcast(self.index), "bucket", "left")
        pair = F.when(F.col("dense").isNotNull(), F.struct("dense", "n"))
        docs = known.groupBy(key).agg(F.array_sort(F.collect_list(pair)).alias("pairs"))
        mixture = topic_mixture(F.col("pairs.dense"), F.col("pairs.n"), self.lda.topicsMatrix().toArray(),
                                self.lda.estimatedDocConcentration().toArray())
        return docs.select(key, mixture.alias("topic_distribution"))

    def bucket_weights(self) -> DataFrame:
        """``bucket, topic, weight``: the probability of each bucket in each topic."""
        topics = self.lda.describeTopics(self.lda.vocabSize())
        pairs = topics.select("topic", F.inline(F.arrays_zip("termIndices", "termWeights")).alias("dense", "weight"))
        return pairs.join(self.index, "dense").select("bucket", "topic", "weight")

    def heaviest_terms(self, terms: DataFrame, count: int = 10) -> DataFrame:
        """``topic, rank, term, weight``: the first ``count`` distinct terms of each topic, equal weights by the term's bytes.

        Every task passes on at most ``count`` terms a topic, so no task sorts the whole vocabulary."""
        known = terms.select("term").distinct().withColumn("bucket", term_bucket())
        order = Window.partitionBy("topic").orderBy(F.desc("weight"), "term")
        ranked = known.join(self.bucket_weights(), "bucket").withColumn("rank", F.row_number().over(order))
        return ranked.filter(F.col("rank") <= count).select("topic", "rank", "term", "weight")
