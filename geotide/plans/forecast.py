"""Daily incident forecast: cell topics, training matrix, logistic model, whole job and backtest.

For a prediction date the messages of the 31 days before it give one topic mixture per grid
cell; every (cell with topics, history day) becomes a training row of weekday indicators and the
cell's topics against "had an incident"; the fitted model scores the prediction date.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import as_date, day_index, day_to_date, epoch_to_date
from ..functions.grid import CITY_GRID, Grid, cell_bounds, cell_index
from ..functions.text import tokenize
from ..operators import counts, evaluate, topics
from ..session import table_root
from ..sources import complaints as complaint_src
from ..sources import message_lines
from ..sources.tables import files_tag, read_table, spread, write_and_read, write_table
from .daily import CELL_DAY_COUNTS_SQL, DEFAULT_PREDICTION_DATE, cell_sql
from .text import cell_token_rows
from .volume import TRAILING_MINIMUM, TRAILING_VOLUME_SQL, valid_prediction_days

TOPICS = 10
LDA_SEED = 7
WEEKDAY_SLOTS = 6
#: Prediction dates of a backtest fitted at the same time.
BACKTEST_PARALLELISM = 4


def cell_topics_of(posts: DataFrame, prediction_date, grid: Grid = CITY_GRID, k: int = TOPICS,
                   seed: int = LDA_SEED, cached: list | None = None) -> DataFrame:
    """``grid_square, topic_distribution`` for every cell with messages in the history window.

    The result (at most one row per grid cell) is cached and counted, then the caches used to build
    it are released, so a run over many prediction dates does not pile up cached data.  With
    ``cached`` the result is appended to it for the caller to release.
    """
    rows = cell_token_rows(posts, prediction_date, grid)
    term_counts = (rows.select("grid_square", F.explode("tokens").alias("term"))
                   .groupBy("grid_square", "term").agg(F.count(F.lit(1)).alias("n")))
    cells = rows.select("grid_square").distinct()
    steps: list[DataFrame] = []
    docs = topics.hashed_count_vectors(term_counts, "grid_square", all_docs=cells, cached=steps)
    model = topics.fit_lda(docs, k, seed, cached=steps)
    result = topics.topic_arrays(model, docs, k).select("grid_square", "topic_distribution").persist()
    result.count()
    for df in steps:
        df.unpersist()
    if cached is not None:
        cached.append(result)
    return result


def cell_topics(spark: SparkSession, data_dir: str, prediction_date=DEFAULT_PREDICTION_DATE) -> DataFrame:
    """Ten-topic mixture per grid cell from the messages of the 31 days before ``prediction_date``."""
    return cell_topics_of(read_table(spark, data_dir, "posts"), prediction_date)


def fitted_topic_model(spark: SparkSession, data_dir: str, prediction_date=DEFAULT_PREDICTION_DATE,
                       out_dir: str | None = None) -> tuple[topics.TopicModel, DataFrame]:
    """The topic model behind ``cell_topics``, stored for other uses, and the ``term`` counts of its cells."""
    root = out_dir or table_root(spark, "daily_topic_model", data_dir)
    path = f"{root}/{as_date(prediction_date).isoformat()}"
    rows = cell_token_rows(read_table(spark, data_dir, "posts"), prediction_date)
    terms = write_and_read(rows.select("grid_square", F.explode("tokens").alias("term"))
                           .groupBy("grid_square", "term").agg(F.count(F.lit(1)).alias("n")), f"{path}/terms")
    cells = rows.select("grid_square").distinct()
    return topics.TopicModel.fit(terms, cells, "grid_square", TOPICS, LDA_SEED, path), terms


def topic_terms(spark: SparkSession, data_dir: str, prediction_date=DEFAULT_PREDICTION_DATE) -> DataFrame:
    """The ten heaviest terms of each topic of the daily model, to read what its topics are about."""
    model, terms = fitted_topic_model(spark, data_dir, prediction_date)
    return model.heaviest_terms(terms)


def cell_day_topics(spark: SparkSession, data_dir: str, prediction_date=DEFAULT_PREDICTION_DATE) -> DataFrame:
    """Topic mixture of the messages of every grid cell and day, all from the model of one prediction date."""
    model, _ = fitted_topic_model(spark, data_dir, prediction_date)
    posts = spread(read_table(spark, data_dir, "posts").select("epoch_s", "lat", "lon", "tweet"))
    # One number per cell and day; cells start at -1.
    doc = (day_index(F.col("epoch_s")) * (CITY_GRID.grid_size + 1) + cell_index(F.col("lat"), F.col("lon")) + 1).alias("doc")
    # The document is worked out once a message, below the split into terms.
    terms = posts.select(doc, tokenize(F.col("tweet")).alias("tokens")).select("doc", F.explode("tokens").alias("term"), F.lit(1).alias("n"))
    messages = posts.groupBy(doc).agg(F.count(F.lit(1)).alias("messages"))
    cell, day = F.pmod("doc", F.lit(CITY_GRID.grid_size + 1)) - 1, F.floor(F.col("doc") / (CITY_GRID.grid_size + 1))
    return messages.join(model.mixtures(terms, "doc"), "doc", "left").select(
        cell.cast("int").alias("grid_square"), day_to_date(day).alias("date"), "messages", "topic_distribution")


def weekday_vector(d) -> F.Column:
    """Six weekday indicators, Monday .. Saturday; Sunday is all zeros."""
    wd = F.weekday(d)
    return F.array(*[F.when(wd == i, 1.0).otherwise(0.0) for i in range(WEEKDAY_SLOTS)])


def training_matrix(cell_topics_df: DataFrame, dense_counts: DataFrame) -> DataFrame:
    """Join topics (one row per cell; small, bounded by the grid) to the dense counts."""
    joined = dense_counts.join(F.broadcast(cell_topics_df), "grid_square", "inner")
    return joined.select("date", "grid_square",
                         F.concat(weekday_vector(F.col("date")), F.col("topic_distribution")).alias("features"),
                         "complaint_count", "label")


def daily_training_matrix(spark: SparkSession, data_dir: str, prediction_date=DEFAULT_PREDICTION_DATE,
                          out_dir: str | None = None) -> DataFrame:
    """Training rows per (cell with topics, history day): features, incident count, label.

    The matrix is written as a table (partitioned by prediction date) and read back."""
    root = out_dir or table_root(spark, "daily_training_matrix", data_dir)
    incidents = complaint_src.single_day_incidents(read_table(spark, data_dir, "complaints"))
    matrix = training_matrix(cell_topics(spark, data_dir, prediction_date),
                             counts.cell_day_counts_dense(incidents, prediction_date))
    return _write_for_date(matrix, f"{root}/training_matrix", prediction_date)


def _write_for_date(df: DataFrame, path: str, prediction_date) -> DataFrame:
    """Replace the ``prediction_date`` partition of a table and return that partition."""
    pred = as_date(prediction_date)
    write_table(df.withColumn("prediction_date", F.lit(pred)), path, partition_by=["prediction_date"])
    return (df.sparkSession.read.parquet(path).filter(F.col("prediction_date") == F.lit(pred))
            .drop("prediction_date"))


LOGIT_PARAMS = dict(maxIter=10, regParam=0.3, elasticNetParam=0.8, fitIntercept=True)


def fit_daily_model(matrix: DataFrame):
    """Logistic regression of label on the 16 features."""
    data = matrix.select(array_to_vector("features").alias("features"), "label")
    return LogisticRegression(featuresCol="features", labelCol="label", **LOGIT_PARAMS).fit(data)


def score_day(model, cell_topics_df: DataFrame, target: DataFrame, prediction_date) -> DataFrame:
    """Probability of at least one incident per cell with topics on ``prediction_date``."""
    pred = as_date(prediction_date)
    rows = (target.join(F.broadcast(cell_topics_df), "grid_square", "inner")
            .select("grid_square", "date", "complaint_count", "label",
                    array_to_vector(F.concat(weekday_vector(F.lit(pred)), F.col("topic_distribution")))
                    .alias("features")))
    scored = model.transform(rows)
    p1 = vector_to_array(F.col("probability"))[1]
    return scored.select("grid_square", "date", p1.alias("probability"),
                         F.when(p1 > 0.5, 1.0).otherwise(0.0).alias("prediction"), "complaint_count", "label")


def forecast_from(posts: DataFrame, incidents: DataFrame, prediction_date, grid: Grid = CITY_GRID,
                  cached: list | None = None):
    """(training matrix, forecast, model) for one prediction date; the cached cell topics are
    appended to ``cached`` when given."""
    cell_top = cell_topics_of(posts, prediction_date, grid, cached=cached)
    matrix = training_matrix(cell_top, counts.cell_day_counts_dense(incidents, prediction_date, grid))
    model = fit_daily_model(matrix)
    target = counts.prediction_day_counts(incidents, prediction_date, grid)
    return matrix, score_day(model, cell_top, target, prediction_date), model


def daily_incident_forecast(spark: SparkSession, data_dir: str, prediction_date=DEFAULT_PREDICTION_DATE) -> DataFrame:
    """Per cell with topics: probability of an incident on ``prediction_date`` and the actual count."""
    incidents = complaint_src.single_day_incidents(read_table(spark, data_dir, "complaints"))
    _, forecast, _ = forecast_from(read_table(spark, data_dir, "posts"), incidents, prediction_date)
    return forecast


def forecast_map(spark: SparkSession, data_dir: str, prediction_date=DEFAULT_PREDICTION_DATE, out_dir: str | None = None) -> DataFrame:
    """Bounds of every grid cell with its forecast, null without one, and the incidents that followed.

    The bounds are also written as a table of their own, ``cell_bounds``."""
    root = out_dir or table_root(spark, "forecast_map", data_dir)
    bounds = write_and_read(cell_bounds(spark), f"{root}/cell_bounds")
    incidents = complaint_src.single_day_incidents(read_table(spark, data_dir, "complaints"))
    forecast = daily_incident_forecast(spark, data_dir, prediction_date).select("grid_square", "probability")
    return (bounds.join(counts.prediction_day_counts(incidents, prediction_date), "grid_square").join(forecast, "grid_square", "left")
            .select(*bounds.columns, "date", "probability", "complaint_count", "label"))


def feature_names() -> list[str]:
    return [f"weekday_{i}" for i in range(WEEKDAY_SLOTS)] + [f"topic_{i}" for i in range(TOPICS)]


def daily_model_coefficients(spark: SparkSession, data_dir: str, prediction_date=DEFAULT_PREDICTION_DATE) -> DataFrame:
    """The 16 fitted weights of the daily model by feature name, plus the intercept."""
    incidents = complaint_src.single_day_incidents(read_table(spark, data_dir, "complaints"))
    _, _, model = forecast_from(read_table(spark, data_dir, "posts"), incidents, prediction_date)
    weights = list(zip(feature_names(), [float(w) for w in model.coefficients.toArray()]))
    weights.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(weights, "feature string, weight double")


def daily_incident_job(spark: SparkSession, data_dir: str, prediction_date=DEFAULT_PREDICTION_DATE,
                       out_dir: str | None = None) -> DataFrame:
    """Whole daily job from raw message export lines and complaints to cell forecasts.

    Writes the parsed messages and their quarantine, the incidents and their quarantine, and the
    training matrix and forecasts of the date (replacing an earlier run for the same date).
    """
    root = out_dir or table_root(spark, "daily_incident_job", data_dir)
    parsed = write_and_read(message_lines.parse_lines(read_table(spark, data_dir, "post_lines")), f"{root}/_parsed")
    write_table(message_lines.rejected_lines(parsed), f"{root}/message_quarantine")
    posts = message_lines.messages_as_posts(message_lines.valid_messages(parsed))
    complaints = read_table(spark, data_dir, "complaints")
    typed = write_and_read(complaint_src.ingest_complaints(complaints), f"{root}/incidents")
    write_table(complaint_src.quarantined(typed), f"{root}/incident_quarantine")
    incidents = complaint_src.single_day_incidents(complaints)
    matrix, forecast, _ = forecast_from(posts, incidents, prediction_date)
    _write_for_date(matrix, f"{root}/training_matrix", prediction_date)
    return _write_for_date(forecast, f"{root}/forecasts", prediction_date)


def daily_backtest(spark: SparkSession, data_dir: str, first=dt.date(2016, 1, 1), last=dt.date(2016, 12, 31),
                   min_total: int = TRAILING_MINIMUM, out_dir: str | None = None,
                   parallelism: int = BACKTEST_PARALLELISM) -> DataFrame:
    """Forecast every admitted day in ``[first, last]`` and keep it with what happened.

    Admitted days come from the volume gate.  Each day's forecast is written to its own
    ``prediction_date`` partition; a restarted run over the same files skips days whose partition exists.
    One day's pipeline (a 31-day window, a topic model over at most one document per grid cell
    and a small logistic fit) uses few tasks, so ``parallelism`` days run at once from driver
    threads and their jobs share the cluster.
    """
    root = out_dir or table_root(spark, "daily_backtest", data_dir)
    path = f"{root}/forecasts-{files_tag(spark, data_dir, ('posts', 'complaints'))}"
    days = (valid_prediction_days(spark, data_dir, min_total)
            .filter((F.col("date") >= F.lit(as_date(first))) & (F.col("date") <= F.lit(as_date(last))))
            .select("date").orderBy("date"))
    dates = [r["date"] for r in days.collect()]
    posts = read_table(spark, data_dir, "posts")
    incidents = complaint_src.single_day_incidents(read_table(spark, data_dir, "complaints")).persist()
    todo = [d for d in dates if not _partition_written(spark, path, d)]

    def forecast_day(d) -> None:
        cached: list[DataFrame] = []
        _, forecast, _ = forecast_from(posts, incidents, d, cached=cached)
        out = forecast.select(F.lit(d).alias("prediction_date"), "grid_square", "probability", "complaint_count",
                              "label")
        out.write.mode("overwrite").parquet(f"{path}/prediction_date={d.isoformat()}")
        for df in cached:
            df.unpersist()

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(inheritable_thread_target(spark)(forecast_day), todo))
    schema = "prediction_date date, grid_square int, probability double, complaint_count double, label double"
    if not dates:
        return spark.createDataFrame([], schema)
    wanted = [F.lit(d) for d in dates]
    result = spark.read.option("basePath", path).parquet(*[f"{path}/prediction_date={d.isoformat()}" for d in dates])
    return result.filter(F.col("prediction_date").isin(wanted)).select(
        "prediction_date", "grid_square", "probability", "complaint_count", "label")


def daily_backtest_scores(spark: SparkSession, data_dir: str, first=dt.date(2016, 8, 1), last=dt.date(2016, 8, 7), min_total: int = 0,
                          out_dir: str | None = None) -> DataFrame:
    """How well each day's forecast in ``[first, last]`` ranked the cells, and its log loss."""
    forecasts = daily_backtest(spark, data_dir, first, last, min_total, out_dir)
    p = F.greatest(F.least("probability", F.lit(1 - 1e-15)), F.lit(1e-15))
    losses = forecasts.groupBy("prediction_date").agg(F.avg(-F.log(F.when(F.col("label") == 1, p).otherwise(1 - p))).alias("log_loss"))
    return evaluate.ranking_quality(forecasts, "prediction_date", "probability").join(losses, "prediction_date")


def trailing_cell_scores(active: DataFrame, incidents: DataFrame, first, last, days: int = counts.HISTORY_DAYS) -> DataFrame:
    """``grid_square, date, score`` for each date in ``[first, last]`` and each cell active in the ``days`` days before it.

    ``active`` has ``grid_square, date``; the score is the sum of ``complaint_count`` of ``incidents(grid_square, date, ...)``
    over these days.  Each event counts up on the day after it and down ``days`` days later, so running sums over a
    cell's days give all windows from one pass, whatever their number."""
    events = active.distinct().select("grid_square", "date", F.lit(1).alias("active"), F.lit(0.0).alias("score")).unionByName(
        incidents.select("grid_square", "date", F.lit(0).alias("active"), F.col("complaint_count").alias("score")))
    turns = events.select("grid_square", "active", "score", F.inline(F.array(
        F.struct(F.date_add("date", 1).alias("day"), F.lit(1).alias("sign")),
        F.struct(F.date_add("date", days + 1).alias("day"), F.lit(-1).alias("sign")))))
    first, last = F.lit(as_date(first)), F.lit(as_date(last))
    changes = turns.filter(F.col("day") <= last).groupBy("grid_square", F.greatest("day", first).alias("date")).agg(
        *(F.sum(F.col(c) * F.col("sign")).alias(c) for c in ("active", "score")))
    spine = changes.select("grid_square").distinct().select("grid_square", F.explode(F.sequence(first, last)).alias("date"))
    so_far = Window.partitionBy("grid_square").orderBy("date")
    sums = spine.join(changes, ["grid_square", "date"], "left").select("grid_square", "date", *(F.sum(c).over(so_far).alias(c) for c in ("active", "score")))
    return sums.filter("active > 0").drop("active")


def history_baseline_scores(spark: SparkSession, data_dir: str, first=dt.date(2016, 1, 1), last=dt.date(2016, 12, 31)) -> DataFrame:
    """How well the incidents of the 31 days before each date rank its cells: the bar for the daily forecast."""
    posts = read_table(spark, data_dir, "posts").select("epoch_s", "lat", "lon")
    active = posts.select(cell_index(F.col("lat"), F.col("lon")).alias("grid_square"), epoch_to_date(F.col("epoch_s")).alias("date"))
    incidents = counts.cell_day_counts(complaint_src.single_day_incidents(read_table(spark, data_dir, "complaints")))
    days = valid_prediction_days(spark, data_dir, 0).select("date")
    scored = trailing_cell_scores(active, incidents, first, last).join(days, "date")
    labelled = scored.join(incidents.select("grid_square", "date", "label"), ["grid_square", "date"], "left").fillna({"label": 0.0})
    return evaluate.ranking_quality(labelled, "date").withColumnRenamed("date", "prediction_date")


HISTORY_BASELINE_SCORES_SQL = f"""
WITH t AS ({TRAILING_VOLUME_SQL}),
d AS (SELECT date AS prediction_date FROM t WHERE t."trailing" > 0 AND day < (SELECT max(day) FROM t)
      AND date BETWEEN DATE '2016-01-01' AND DATE '2016-12-31'),
p AS (SELECT DISTINCT {cell_sql('lat', 'lon')} AS grid_square, CAST(to_timestamp(epoch_s) AS DATE) AS date FROM posts),
c AS ({CELL_DAY_COUNTS_SQL}),
cells AS (SELECT DISTINCT prediction_date, grid_square FROM d JOIN p ON p.date >= prediction_date - 31 AND p.date < prediction_date),
scored AS (SELECT prediction_date, cells.grid_square,
                  coalesce(sum(complaint_count) FILTER (WHERE c.date < prediction_date), 0) AS score,
                  count(*) FILTER (WHERE c.date = prediction_date) AS label
           FROM cells LEFT JOIN c ON c.grid_square = cells.grid_square AND c.date BETWEEN prediction_date - 31 AND prediction_date
           GROUP BY ALL),
pairs AS (SELECT prediction_date, avg(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS auc
          FROM (SELECT * FROM scored WHERE label = 1) a JOIN (SELECT * FROM scored WHERE label = 0) b USING (prediction_date)
          GROUP BY prediction_date)
SELECT prediction_date, CAST(sum(label) AS BIGINT) AS positives, CAST(sum(1 - label) AS BIGINT) AS negatives, any_value(auc) AS auc
FROM scored LEFT JOIN pairs USING (prediction_date) GROUP BY prediction_date
"""


def _partition_written(spark: SparkSession, path: str, d) -> bool:
    """True when the partition folder of ``d`` holds a committed write (works on any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/prediction_date={d.isoformat()}/_SUCCESS")
    return marker.getFileSystem(conf).exists(marker)
