"""Hourly precinct model: feature frame, encoders, folds, topic features, random forest,
cross-validation report, ROC baselines and the November forecast.

Train rows are the precinct-hours with messages in August and September 2016, test rows those of
November 2016.  Every fitted quantity (codes, means, forest) is learned on the train split only.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import epoch_bounds
from ..operators import evaluate, regions as region_ops
from ..operators.factors import nonnegative_factorization
from ..operators.inference import fit_topics, topic_mixture
from ..operators.topics import NUM_FEATURES, term_bucket
from ..session import shared_dir, table_root
from ..sources.tables import files_tag, hadoop_path, read_table, spread, write_and_read, write_table
from .regions import next_hour_labels_of, precinct_hour_stats_of, precinct_points
from .text import terms

INPUTS = ("posts", "precincts", "lexicon", "complaints")
TRAIN_MONTHS = ((2016, 8), (2016, 9))
TEST_MONTHS = ((2016, 11),)
CATEGORICAL = ("precinct", "dayofweek", "month", "hour_of_day")
CODE_NAMES = ("precinct_code", "dayofweek_code", "month_code", "hour_code")
NUMERIC = ("polarity", "rtwts", "fvrts", "counts")
REGION_TOPICS = 5
SEED = 111
FOLDS = 6
#: Rows per task while forests of unlimited depth grow.
ROWS_PER_TASK = 50_000


def positive_probability() -> F.Column:
    """Probability of label 1; 0 when the model saw only label 0 (a one-class probability vector)."""
    return F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0))


def _month_of(year_months) -> F.Column:
    ym = F.year("hour") * 100 + F.month("hour")
    return ym.isin([y * 100 + m for y, m in year_months])


def feature_frame_of(stats: DataFrame, labels: DataFrame) -> DataFrame:
    """Hourly frame from precinct-hour statistics and next-hour incident labels."""
    split = F.when(_month_of(TRAIN_MONTHS), "train").when(_month_of(TEST_MONTHS), "test")
    rows = stats.withColumn("split", split).filter(F.col("split").isNotNull())
    joined = rows.join(labels, ["precinct", "hour"], "left")
    crime = F.coalesce(F.col("incidents"), F.lit(0)).cast("bigint")
    return joined.select(
        "precinct", "hour", "split", "counts", "polarity", "rtwts", "fvrts",
        F.weekday("hour").alias("dayofweek"), F.month("hour").alias("month"), F.hour("hour").alias("hour_of_day"),
        crime.alias("next_hour_crime"), F.when(crime > 0, 1).otherwise(0).alias("label"))


def _in_frame_months(epoch_s: str) -> F.Column:
    """Times in the months of the frame, as ranges that reach the scan."""
    spans = [epoch_bounds(dt.date(y, m, 1), dt.date(y + m // 12, m % 12 + 1, 1)) for y, m in TRAIN_MONTHS + TEST_MONTHS]
    return reduce(or_, ((F.col(epoch_s) >= start) & (F.col(epoch_s) < end) for start, end in spans))


def _hourly_inputs(spark, data_dir, written: bool = False):
    """(messages in precincts, statistics, labels) of the frame's months; ``written`` for inputs that are read again and again."""
    rows = precinct_points(spark, data_dir, columns=("post_id", "epoch_s", "tweet", "rtwts", "fvrts"), where=_in_frame_months("epoch_s"))
    if written:
        shared_dir(spark)
        rows = rows.checkpoint()
    stats = precinct_hour_stats_of(rows, read_table(spark, data_dir, "lexicon"))
    tiles = region_ops.regions_from_rings(read_table(spark, data_dir, "precincts"), "precinct")
    labels = next_hour_labels_of(read_table(spark, data_dir, "complaints"), tiles)
    return rows, stats, labels


#: Read with its types, as a split's name comes from a folder and a frame can be empty.
FRAME_SCHEMA = ("precinct int, hour timestamp, counts long, polarity double, rtwts double, fvrts double, dayofweek int, month int, "
                "hour_of_day int, next_hour_crime long, label int, split string")


def hourly_feature_frame(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train (Aug-Sep 2016) and test (Nov 2016) precinct-hour rows, written partitioned by split."""
    root = out_dir or table_root(spark, "hourly_feature_frame", data_dir)
    _, stats, labels = _hourly_inputs(spark, data_dir)
    _replace_splits(feature_frame_of(stats, labels), f"{root}/frame")
    return spark.read.schema(FRAME_SCHEMA).parquet(f"{root}/frame").select(
        "precinct", "hour", "split", "counts", "polarity", "rtwts", "fvrts", "dayofweek", "month", "hour_of_day",
        "next_hour_crime", "label")


def _frame(spark, data_dir) -> DataFrame:
    return hourly_feature_frame(spark, data_dir)


# --------------------------------------------------------------------------- encoders

def fit_codes(frame: DataFrame) -> dict[str, DataFrame]:
    """Per categorical field, its train-split strings (null as 'NAN') with 0-based codes in
    code-point order.  Each table has one row per distinct value, so it is small and broadcast."""
    train = frame.filter(F.col("split") == "train")
    out = {}
    for field in CATEGORICAL:
        values = train.select(F.coalesce(F.col(field).cast("string"), F.lit("NAN")).alias("v")).distinct()
        out[field] = values.select("v", (F.row_number().over(Window.orderBy("v")) - 1).alias("code"))
    return out


def apply_codes(frame: DataFrame, codes: dict[str, DataFrame]) -> DataFrame:
    """Add the four ``*_code`` columns; values unseen in train get code = number of train values."""
    out = frame
    for field, name in zip(CATEGORICAL, CODE_NAMES):
        table = codes[field]
        unseen = table.agg(F.count(F.lit(1))).scalar()
        key = F.coalesce(F.col(field).cast("string"), F.lit("NAN"))
        out = (out.withColumn("_v", key)
               .join(F.broadcast(table.withColumnRenamed("v", "_v").withColumnRenamed("code", name)), "_v", "left")
               .withColumn(name, F.coalesce(F.col(name), unseen).cast("int")).drop("_v"))
    return out


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of precinct, weekday, month and hour of day, learned on the train split."""
    frame = _frame(spark, data_dir)
    return apply_codes(frame, fit_codes(frame)).select("precinct", "hour", "split", *CODE_NAMES)


def apply_means(frame: DataFrame) -> DataFrame:
    """Replace nulls in the numeric features by their train-split means (null if no train value)."""
    train = frame.filter(F.col("split") == "train")
    out = frame
    for field in NUMERIC:
        mean = train.agg(F.avg(F.col(field).cast("double"))).scalar()
        out = out.withColumn(field, F.coalesce(F.col(field).cast("double"), mean))
    return out


def mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features of the hourly frame with nulls filled by train-split means."""
    return apply_means(_frame(spark, data_dir)).select("precinct", "hour", "split", *NUMERIC)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six label-balanced folds of the train split, a seeded shuffle independent of row order."""
    train = _frame(spark, data_dir).filter(F.col("split") == "train")
    return evaluate.stratified_folds(train, "label", ["precinct", "hour"], FOLDS, SEED).select(
        "precinct", "hour", "label", "fold")


# --------------------------------------------------------------------------- topics

def message_topics(rows: DataFrame, messages: DataFrame, k: int = REGION_TOPICS, seed: int = 0) -> DataFrame:
    """``rows(tweet, ...)`` with ``topic_distribution`` (uniform for messages without terms).

    One topic model is fitted on all ``messages(tweet)``: online, 5 passes over all of them, learning offset 50."""
    buckets = F.transform(terms(F.coalesce("tweet", F.lit(""))), lambda term: term_bucket(term)).alias("buckets")
    # Kept for all passes as whole short arrays; a filter on them would split every message twice.
    fitted_on = spread(messages.select("tweet")).select(buckets).persist()
    weights = fit_topics(fitted_on, k, NUM_FEATURES, seed, passes=5, offset=50.0)
    fitted_on.unpersist()
    mixture = topic_mixture(F.col("buckets"), F.array_repeat(F.lit(1.0), F.size("buckets")), weights, np.full(k, 1.0 / k))
    return rows.select("*", buckets).withColumn("topic_distribution", mixture).drop("buckets")


def region_topics_of(rows: DataFrame, messages: DataFrame) -> DataFrame:
    """Mean topic mixture of each (precinct, hour), repeats included, under a model of all ``messages``."""
    scored = message_topics(rows, messages)
    keyed = scored.select(F.col("precinct").cast("int").alias("precinct"),
                          F.timestamp_seconds(F.floor(F.col("epoch_s") / 3600) * 3600).alias("hour"),
                          *[F.col("topic_distribution")[i].alias(f"t{i}") for i in range(REGION_TOPICS)])
    return keyed.groupBy("precinct", "hour").agg(*[F.avg(f"t{i}").alias(f"topic_{i}") for i in range(REGION_TOPICS)])


def region_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-topic mixture per precinct and hour from one LDA over all messages."""
    rows = precinct_points(spark, data_dir, columns=("post_id", "epoch_s", "tweet"))
    return region_topics_of(rows, read_table(spark, data_dir, "posts"))


# --------------------------------------------------------------------------- forest

FEATURES = CODE_NAMES + NUMERIC + tuple(f"topic_{i}" for i in range(REGION_TOPICS))


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frame rows with codes, imputed values, topics and (train only) folds.

    The result is checkpointed to the shared checkpoint folder: the six fold fits and the final fit
    all read it, and cutting the lineage there keeps each of their plans small."""
    rows, stats, labels = _hourly_inputs(spark, data_dir, written=True)
    frame = feature_frame_of(stats, labels).checkpoint()
    frame = apply_means(apply_codes(frame, fit_codes(frame)))
    topics_df = region_topics_of(rows.select("post_id", "epoch_s", "tweet", "precinct"), read_table(spark, data_dir, "posts"))
    topics_df = topics_df.checkpoint()  # dealing the folds reads the frame several times
    frame = frame.join(topics_df, ["precinct", "hour"], "left")
    train = evaluate.stratified_folds(frame.filter(F.col("split") == "train"), "label", ["precinct", "hour"], FOLDS,
                                      SEED)
    test = frame.filter(F.col("split") == "test").withColumn("fold", F.lit(None).cast("int"))
    both = train.unionByName(test)
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep").transform(both)
    return assembled.checkpoint()


def forest(max_depth: int | None = 3, min_leaf: int = 100) -> RandomForestClassifier:
    """Random forest of 10 Gini trees, seed 111; ``max_depth=None`` grows trees as deep as Spark allows.

    Deep trees have many nodes, so each row's node is kept between levels: no task gets the trees or walks down them."""
    return RandomForestClassifier(numTrees=10, impurity="gini", maxDepth=30 if max_depth is None else max_depth,
                                  minInstancesPerNode=min_leaf, seed=SEED, featuresCol="features", labelCol="label",
                                  cacheNodeIds=max_depth is None)


def held_out_predictions(data: DataFrame, estimator: RandomForestClassifier,
                         parallelism: int = FOLDS) -> tuple[DataFrame, list]:
    """For each fold, fit on the other folds and score the fold: label, prediction, probability.

    The fold models are fitted concurrently from ``parallelism`` driver threads (as Spark's own
    cross-validator does), so the small jobs of one tree level of each model share the cluster
    instead of queueing behind each other.  Each fit is deterministic, so the order is irrelevant.
    """
    train = data.filter(F.col("split") == "train").withColumn("label", F.col("label").cast("double"))
    fit = inheritable_thread_target(data.sparkSession)(
        lambda k: estimator.copy().fit(train.filter(F.col("fold") != k)))
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        models = list(pool.map(fit, range(FOLDS)))
    parts = []
    for k, model in enumerate(models):
        scored = model.transform(train.filter(F.col("fold") == k))
        parts.append(scored.select("precinct", "hour", "fold", F.col("label").cast("int").alias("label"),
                                   F.col("prediction").cast("int").alias("prediction"),
                                   positive_probability().alias("score")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out, models


def deep_forests(data: DataFrame) -> list:
    """For each fold, the forest of unlimited depth fitted on the other folds.

    On every level each task counts for all nodes, tens of thousands in deep trees, and passes all counts on, so many short
    tasks cost more than they save: rows are dealt to one task per ``ROWS_PER_TASK``.  How they are dealt and ordered depends
    on their key and number only, so the forests are the same on any cluster size."""
    tasks = max(1, -(-data.count() // ROWS_PER_TASK))
    rows = data.repartition(tasks, "precinct", "hour").sortWithinPartitions("precinct", "hour").persist()
    _, models = held_out_predictions(rows, forest(max_depth=None, min_leaf=1))
    rows.unpersist()
    return models


def hourly_forest_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the depth-3 forest on each held-out fold, and their mean (fold null)."""
    preds, _ = held_out_predictions(model_rows(spark, data_dir), forest())
    return cv_accuracy(preds)


def cv_accuracy(preds: DataFrame) -> DataFrame:
    per = preds.groupBy("fold").agg(F.count(F.lit(1)).alias("rows"),
                                    F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))
    mean = per.agg(F.sum("rows").alias("rows"), F.avg("accuracy").alias("accuracy"))
    return per.select(F.col("fold").cast("int"), "rows", "accuracy").unionByName(
        mean.select(F.lit(None).cast("int").alias("fold"), F.col("rows").cast("bigint"), "accuracy"))


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten largest mean impurity importances of the unlimited-depth forest over the six folds."""
    return largest_importances(spark, deep_forests(model_rows(spark, data_dir)))


def largest_importances(spark: SparkSession, models: list) -> DataFrame:
    values = [[float(v) for v in m.featureImportances.toArray()] for m in models]
    rows = [(name, sum(v[i] for v in values) / len(values)) for i, name in enumerate(FEATURES)]
    table = spark.createDataFrame(rows, "feature string, importance double")
    ranked = table.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("importance"), "feature")))
    return ranked.filter(F.col("rank") <= 10).select(F.col("rank").cast("int"), "feature", "importance")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold and mean row-normalised confusion matrices of the depth-3 forest."""
    preds, _ = held_out_predictions(model_rows(spark, data_dir), forest())
    return evaluate.confusion_matrix(preds)


def forest_cv_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of held-out forest probabilities per fold, and the area of their mean curve."""
    preds, _ = held_out_predictions(model_rows(spark, data_dir), forest())
    return cv_auc(preds)


def cv_auc(preds: DataFrame) -> DataFrame:
    points = evaluate.roc_points(preds, "fold", "score", "label")
    sizes = preds.groupBy("fold").agg(F.sum(F.col("label")).cast("bigint").alias("positives"),
                                      F.sum(1 - F.col("label")).cast("bigint").alias("negatives"))
    per = sizes.join(evaluate.roc_auc(points).select("fold", "auc"), "fold", "left")
    mean_auc = evaluate.mean_roc(points).agg(F.first("mean_auc")).scalar()
    return per.select(F.col("fold").cast("int"), "positives", "negatives", "auc").unionByName(
        sizes.agg(F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives"))
        .select(F.lit(None).cast("int").alias("fold"), "positives", "negatives", mean_auc.alias("auc")))


def _volume_scores(spark, data_dir) -> DataFrame:
    frame = _frame(spark, data_dir)
    return frame.select(F.col("month").alias("fold"), F.col("counts").cast("double").alias("score"), "label")


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve per month with the message count of a precinct-hour as the incident score."""
    return evaluate.roc_points(_volume_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid ROC area per month for the message-count score."""
    return evaluate.roc_auc(roc_points(spark, data_dir)).select(
        F.col("fold").cast("int"), "positives", "negatives", "auc")


def mean_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ROC curve over the months on 100 fixed false-positive rates, with its area."""
    return evaluate.mean_roc(roc_points(spark, data_dir))


def hourly_test_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-hour incident probability for each November 2016 precinct-hour from a forest trained
    on the whole train split."""
    data = model_rows(spark, data_dir)
    train = data.filter(F.col("split") == "train").withColumn("label", F.col("label").cast("double"))
    model = forest().fit(train)
    scored = model.transform(data.filter(F.col("split") == "test"))
    p1 = positive_probability()
    return scored.select("precinct", "hour", F.col("label").cast("int"), p1.alias("probability"),
                         F.when(p1 > 0.5, 1).otherwise(0).alias("prediction"))


def hourly_incident_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole hourly job.  Writes the frame, the cross-validation report (accuracy, importances,
    confusion matrices, ROC areas) and the test forecasts; a rerun replaces them.  A run that was
    stopped part way reuses its model input table when started again over the same input files."""
    root = out_dir or table_root(spark, "hourly_incident_job", data_dir)
    runs, finished = f"{root}/model_rows/{files_tag(spark, data_dir, INPUTS)}", 0
    while _exists(spark, f"{runs}/finished-{finished}"):
        finished += 1
    inputs = f"{runs}/run-{finished}"
    if not _exists(spark, f"{inputs}/_SUCCESS"):
        rows = model_rows(spark, data_dir).drop("features")
        _replace_splits(rows, inputs)
    data = spark.read.parquet(inputs)
    data = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep").transform(data)
    data = data.persist()
    _replace_splits(data.drop("features"), f"{root}/frame")
    preds, _ = held_out_predictions(data, forest())
    preds = write_and_read(preds, f"{root}/held_out")
    write_table(cv_accuracy(preds), f"{root}/cv_accuracy")
    write_table(evaluate.confusion_matrix(preds), f"{root}/confusion_matrix")
    write_table(cv_auc(preds), f"{root}/roc_auc")
    write_table(largest_importances(spark, deep_forests(data)), f"{root}/importances")
    train = data.filter(F.col("split") == "train").withColumn("label", F.col("label").cast("double"))
    model = forest().fit(train)
    p1 = positive_probability()
    forecast = model.transform(data.filter(F.col("split") == "test")).select(
        "precinct", "hour", F.col("label").cast("int"), p1.alias("probability"),
        F.when(p1 > 0.5, 1).otherwise(0).alias("prediction"))
    result = write_and_read(forecast, f"{root}/test_forecast")
    marker, fs = hadoop_path(spark, f"{runs}/finished-{finished}")
    fs.mkdirs(marker)
    return result


def _replace_splits(df: DataFrame, path: str) -> None:
    """Write ``df`` by split in place of the whole table, also of a split that it has no rows of.

    Unlike an overwrite of single partitions this leaves a ``_SUCCESS`` marker, which tells a restarted
    run that the table is complete."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("split").parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    found, fs = hadoop_path(spark, path)
    return fs.exists(found)


def nonnegative_factors(spark: SparkSession, data_dir: str, rank: int = 5) -> DataFrame:
    """Five non-negative factors of the precinct-hour tf-idf weights: ``precinct, hour, factors``.

    Terms that a precinct-hour lacks weigh zero and are fitted as well."""
    from .text import grouped_tfidf
    root = f"{table_root(spark, 'nonnegative_factors', data_dir)}/{uuid.uuid4().hex[:12]}"
    weights = write_and_read(grouped_tfidf(spark, data_dir).select("precinct", "hour", "term", "weight"), f"{root}/weights")
    groups, _ = nonnegative_factorization(weights, ["precinct", "hour"], ["term"], "weight", root, rank)
    return groups.select("precinct", "hour", F.array(*(f"f{k}" for k in range(rank))).alias("factors"))


# --------------------------------------------------------------------------- SQL statements

def _frame_sql() -> str:
    from .regions import NEXT_HOUR_LABELS_SQL, PRECINCT_HOUR_STATS_SQL
    train = ", ".join(str(y * 100 + m) for y, m in TRAIN_MONTHS)
    test = ", ".join(str(y * 100 + m) for y, m in TEST_MONTHS)
    return f"""
WITH st AS ({PRECINCT_HOUR_STATS_SQL}),
lb AS ({NEXT_HOUR_LABELS_SQL}),
f AS (SELECT st.*, CASE WHEN year(st.hour) * 100 + month(st.hour) IN ({train}) THEN 'train'
                        WHEN year(st.hour) * 100 + month(st.hour) IN ({test}) THEN 'test' END AS split FROM st)
SELECT f.precinct, f.hour, f.split, f.counts, f.polarity, f.rtwts, f.fvrts,
       CAST(isodow(f.hour) - 1 AS INTEGER) AS dayofweek, CAST(month(f.hour) AS INTEGER) AS month,
       CAST(hour(f.hour) AS INTEGER) AS hour_of_day, coalesce(lb.incidents, 0) AS next_hour_crime,
       CASE WHEN coalesce(lb.incidents, 0) > 0 THEN 1 ELSE 0 END AS label
FROM f LEFT JOIN lb ON lb.precinct = f.precinct AND lb.hour = f.hour
WHERE f.split IS NOT NULL
"""


HOURLY_FEATURE_FRAME_SQL = _frame_sql()


def _codes_sql() -> str:
    parts, joins = [], []
    for field, name in zip(CATEGORICAL, CODE_NAMES):
        key = f"coalesce(CAST(fr.{field} AS VARCHAR), 'NAN')"
        parts.append(f"""c_{field} AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT coalesce(CAST({field} AS VARCHAR), 'NAN') AS v FROM fr WHERE split = 'train'))""")
        joins.append((f"coalesce(c_{field}.code, (SELECT count(*) FROM c_{field}))::INTEGER AS {name}",
                      f"LEFT JOIN c_{field} ON c_{field}.v = {key}"))
    return (f"WITH fr AS ({HOURLY_FEATURE_FRAME_SQL}),\n" + ",\n".join(parts)
            + "\nSELECT fr.precinct, fr.hour, fr.split, " + ", ".join(j[0] for j in joins)
            + "\nFROM fr " + " ".join(j[1] for j in joins))


LABEL_ENCODE_SQL = _codes_sql()

MEAN_IMPUTE_SQL = (f"WITH fr AS ({HOURLY_FEATURE_FRAME_SQL})\nSELECT precinct, hour, split, "
                   + ", ".join(f"coalesce(CAST({f} AS DOUBLE), (SELECT avg(CAST({f} AS DOUBLE)) FROM fr "
                               f"WHERE split = 'train')) AS {f}" for f in NUMERIC)
                   + " FROM fr")

ROC_POINTS_SQL = f"""
WITH fr AS ({HOURLY_FEATURE_FRAME_SQL}),
g AS (SELECT month AS fold, CAST(counts AS DOUBLE) AS score, sum(label) AS pos, sum(1 - label) AS neg
      FROM fr GROUP BY ALL),
c AS (SELECT fold, score,
             sum(pos) OVER (PARTITION BY fold ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
             sum(neg) OVER (PARTITION BY fold ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
             sum(pos) OVER (PARTITION BY fold) AS p, sum(neg) OVER (PARTITION BY fold) AS n,
             row_number() OVER (PARTITION BY fold ORDER BY score DESC) AS point
      FROM g),
pts AS (SELECT fold, point, score AS threshold, tp, fp, p, n FROM c
        UNION ALL SELECT DISTINCT fold, 0, NULL, 0, 0, p, n FROM c)
SELECT CAST(fold AS INTEGER) AS fold, CAST(point AS INTEGER) AS point, threshold,
       CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, tp / p AS tpr, fp / n AS fpr
FROM pts WHERE p > 0 AND n > 0
"""

ROC_AUC_SQL = f"""
WITH pts AS ({ROC_POINTS_SQL}),
s AS (SELECT *, lag(tpr) OVER (PARTITION BY fold ORDER BY point) AS t0,
             lag(fpr) OVER (PARTITION BY fold ORDER BY point) AS f0 FROM pts)
SELECT fold, max(tp) AS positives, max(fp) AS negatives,
       sum(CASE WHEN f0 IS NULL THEN 0 ELSE (fpr - f0) * (tpr + t0) / 2 END) AS auc
FROM s GROUP BY fold
"""

MEAN_ROC_SQL = f"""
WITH pts AS ({ROC_POINTS_SQL}),
grid AS (SELECT f.fold, CAST(g.range AS INTEGER) AS i, g.range / 99.0 AS x
         FROM (SELECT DISTINCT fold FROM pts) f, range(0, 100) g),
k AS (SELECT grid.fold, grid.i, grid.x, (SELECT max(point) FROM pts WHERE pts.fold = grid.fold AND pts.fpr <= grid.x) AS k0
      FROM grid),
t AS (SELECT k.i, k.x,
             CASE WHEN k.i = 0 THEN 0.0
                  WHEN b.fpr IS NULL OR b.fpr = a.fpr THEN a.tpr
                  ELSE a.tpr + (k.x - a.fpr) * (b.tpr - a.tpr) / (b.fpr - a.fpr) END AS tpr
      FROM k JOIN pts a ON a.fold = k.fold AND a.point = k.k0
      LEFT JOIN pts b ON b.fold = k.fold AND b.point = k.k0 + 1),
m AS (SELECT i, any_value(x) AS fpr, CASE WHEN i = 99 THEN 1.0 ELSE avg(tpr) END AS mean_tpr FROM t GROUP BY i),
s AS (SELECT *, lag(fpr) OVER (ORDER BY i) AS f0, lag(mean_tpr) OVER (ORDER BY i) AS t0 FROM m)
SELECT i, fpr, mean_tpr,
       sum(CASE WHEN f0 IS NULL THEN 0 ELSE (fpr - f0) * (mean_tpr + t0) / 2 END) OVER () AS mean_auc
FROM s
"""
