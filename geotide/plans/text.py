"""Text jobs: tokens, cell documents and term counts, entity report, text normalisation, and
per-precinct-hour term frequency and tf-idf."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import text as txt
from ..functions.calendar import as_date, hour_floor
from ..functions.grid import CITY_GRID, Grid, cell_index
from ..sources.tables import read_table, spread
from .daily import DEFAULT_PREDICTION_DATE, filter_by_dates
from .regions import precinct_points

HISTORY_DAYS = 31
#: Term pattern of the precinct-hour vectorisers: runs of two or more word characters.  The common ones are named first, as
#: they are found faster than by their Unicode class.
TERM_PATTERN = r"(?U)[a-z0-9_\w]{2,}+"


def message_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every message text, links, mentions, hashtags, emoticons, times and numbers whole."""
    posts = spread(read_table(spark, data_dir, "posts").select("post_id", "epoch_s", "tweet"))
    return posts.select("post_id", "epoch_s", "tweet", txt.tokenize(F.col("tweet")).alias("tokens"))


def history_messages(posts: DataFrame, prediction_date, days: int = HISTORY_DAYS) -> DataFrame:
    """Messages of the ``days`` UTC dates before ``prediction_date``."""
    pred = as_date(prediction_date)
    return filter_by_dates(posts, pred - dt.timedelta(days=days), pred)


def cell_token_rows(posts: DataFrame, prediction_date, grid: Grid = CITY_GRID) -> DataFrame:
    """Tokens of each history-window message with its grid cell (-1 included)."""
    window = spread(history_messages(posts.select("post_id", "epoch_s", "lat", "lon", "tweet"), prediction_date))
    return window.select(cell_index(F.col("lat"), F.col("lon"), grid).alias("grid_square"), "epoch_s", "post_id",
                         txt.tokenize(F.col("tweet")).alias("tokens"))


def cell_tokens(spark: SparkSession, data_dir: str, prediction_date=DEFAULT_PREDICTION_DATE) -> DataFrame:
    """The document of each grid cell: its history-window messages' tokens in time order.

    The document is kept in long form, one row per message, globally sorted by
    (grid_square, epoch_s, post_id); reading a cell's rows in order gives its token sequence.  A
    range-partitioned sort splits even the busiest cell over many tasks, where gathering a cell
    into one array would put all of it in one task.
    """
    rows = cell_token_rows(read_table(spark, data_dir, "posts"), prediction_date)
    return rows.orderBy("grid_square", "epoch_s", F.col("post_id").asc_nulls_last())


def cell_term_counts(spark: SparkSession, data_dir: str, prediction_date=DEFAULT_PREDICTION_DATE) -> DataFrame:
    """Token counts per (grid_square, term) over the history window, combined map-side."""
    rows = cell_token_rows(read_table(spark, data_dir, "posts"), prediction_date)
    return (rows.select("grid_square", F.explode("tokens").alias("term"))
            .groupBy("grid_square", "term").agg(F.count(F.lit(1)).alias("n")))


# --------------------------------------------------------------------------- entities

def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences (n) and containing rows (rows) of every hashtag, mention and link."""
    posts = spread(read_table(spark, data_dir, "posts").select("tweet"))
    classes = [("hashtag", txt.HASHTAG_ENTITY), ("mention", txt.MENTION_ENTITY), ("link", txt.LINK_ENTITY)]
    def tagged(cls: str, pattern: str, distinct: bool) -> Column:
        found = txt.extract_all(F.col("tweet"), pattern)
        found = F.array_distinct(found) if distinct else found
        return F.transform(found, lambda e: F.struct(F.lit(cls).alias("class"), e.alias("entity")))

    def counted(distinct: bool, name: str) -> DataFrame:
        per_row = F.flatten(F.array(*[tagged(cls, pat, distinct) for cls, pat in classes]))
        return (posts.select(F.explode(per_row).alias("h")).select("h.*")
                .groupBy("class", "entity").agg(F.count(F.lit(1)).alias(name)))

    # n counts every occurrence; rows counts each row once per entity (its distinct matches).
    return counted(False, "n").join(counted(True, "rows"), ["class", "entity"], "inner").select(
        "class", "entity", "n", "rows")


def _entity_sql(cls: str, pattern: str) -> str:
    return (f"SELECT '{cls}' AS class, e AS entity, count(*) AS n, count(DISTINCT rid) AS \"rows\" FROM "
            f"(SELECT rid, unnest(regexp_extract_all(tweet, '({pattern})', 1)) AS e FROM p) GROUP BY e")


ENTITY_COUNTS_SQL = ("WITH p AS (SELECT row_number() OVER () AS rid, tweet FROM posts)\n"
                     + "\nUNION ALL\n".join([
                         _entity_sql("hashtag", "#[A-Za-z0-9_]+"),
                         _entity_sql("mention", "[@＠][A-Za-z0-9_]+"),
                         _entity_sql("link", "https?://[^" + txt.SPACE_LIST + '<>"]+')]))


def text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct message text with HTML entities decoded and white space collapsed.

    Entity decoding needs the HTML5 reference table, so it runs as an Arrow-batched pandas UDF
    over distinct texts only.
    """
    texts = read_table(spark, data_dir, "posts").select("tweet").filter(F.col("tweet").isNotNull()).distinct()
    return texts.select("tweet", txt.normalize_text(F.col("tweet")).alias("normalized"))


# --------------------------------------------------------------------------- grouped vectorisers

def english_stop_words() -> list[str]:
    """Spark's built-in English stop-word list."""
    return StopWordsRemover.loadDefaultStopWords("english")


def terms(text: Column) -> Column:
    """Lower-cased runs of two or more word characters, English stop words removed."""
    found = F.regexp_extract_all(F.lower(text), F.lit("(" + TERM_PATTERN + ")"), 1)
    stop = english_stop_words()
    return F.filter(found, lambda w: ~w.isin(stop))


def group_term_stats(docs: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    """Per group and term: ``tf`` (occurrences in the group's documents) and ``df`` (documents of the
    group containing the term), plus ``docs`` = documents in the group.

    One pass: each document emits an entry per term occurrence (tf), one per distinct term (df) and
    one null-term entry (a document, even one without terms); a partially aggregated group-by on
    (group, term) sums them, and the document count is spread over the group's terms by a window.
    No row id is needed, so the result does not depend on how the documents are partitioned.
    """
    t = F.coalesce(terms(F.col(text_col)), F.array().cast("array<string>"))
    entry = "struct<term:string,tf:int,df:int>"
    entries = F.concat(
        F.transform(t, lambda w: F.struct(w.alias("term"), F.lit(1).alias("tf"), F.lit(0).alias("df"))),
        F.transform(F.array_distinct(t), lambda w: F.struct(w.alias("term"), F.lit(0).alias("tf"), F.lit(1).alias("df"))),
        F.array(F.struct(F.lit(None).cast("string").alias("term"), F.lit(0).alias("tf"), F.lit(1).alias("df"))).cast(
            f"array<{entry}>"))
    sums = (docs.select(*keys, F.explode(entries).alias("e"))
            .groupBy(*keys, F.col("e.term").alias("term"))
            .agg(F.sum("e.tf").cast("bigint").alias("tf"), F.sum("e.df").cast("bigint").alias("df")))
    n_docs = F.max(F.when(F.col("term").isNull(), F.col("df"))).over(Window.partitionBy(*keys))
    return (sums.withColumn("docs", n_docs).filter(F.col("term").isNotNull())
            .select(*keys, "term", "tf", "df", "docs"))


def top_terms(stats: DataFrame, keys: list[str], max_df: int | None, max_features: int) -> DataFrame:
    """Keep terms with document frequency at most ``max_df``, then the ``max_features`` most
    frequent per group (ties by term).  Each group is one precinct-hour, so windows stay small."""
    kept = stats if max_df is None else stats.filter(F.col("df") <= max_df)
    w = Window.partitionBy(*keys).orderBy(F.desc("tf"), F.asc("term"))
    return kept.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= max_features)


def _precinct_hour_docs(spark, data_dir) -> DataFrame:
    rows = precinct_points(spark, data_dir, columns=("post_id", "epoch_s", "tweet"))
    return rows.select(F.col("precinct").cast("int").alias("precinct"),
                       hour_floor(F.col("epoch_s")).alias("hour"), "tweet")


def grouped_tf(spark: SparkSession, data_dir: str, max_df: int | None = None, max_features: int = 100) -> DataFrame:
    """Per precinct and hour, counts of its most frequent non-stop-word terms.

    Documents are the messages of the precinct-hour.  With ``max_df``, terms in more than so many of them are
    dropped first; the ``max_features`` most frequent remain.  Output: ``precinct, hour, term, tf, rank``.
    """
    stats = group_term_stats(_precinct_hour_docs(spark, data_dir), ["precinct", "hour"], "tweet")
    return top_terms(stats, ["precinct", "hour"], max_df, max_features).select("precinct", "hour", "term", "tf", "rank")


def grouped_tfidf(spark: SparkSession, data_dir: str, max_df: int | None = None, max_features: int = 100) -> DataFrame:
    """Per precinct and hour, smoothed tf-idf weights of its top terms, L2-normalised per group.

    ``idf = ln((1 + docs) / (1 + df)) + 1`` with docs the messages of the precinct-hour.
    """
    keys = ["precinct", "hour"]
    stats = group_term_stats(_precinct_hour_docs(spark, data_dir), keys, "tweet")
    top = top_terms(stats, keys, max_df, max_features)
    raw = top.withColumn("w", F.col("tf") * (F.log((1.0 + F.col("docs")) / (1.0 + F.col("df"))) + 1.0))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(*keys)))
    return raw.select("precinct", "hour", "term", "tf", "df", "docs", (F.col("w") / norm).alias("weight"))


def raw_text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every distinct message text as exported, its HTML references decoded first."""
    texts = read_table(spark, data_dir, "posts").select("tweet").filter(F.col("tweet").isNotNull()).distinct()
    return texts.select("tweet", txt.tokenize_raw(F.col("tweet")).alias("tokens"))


# --------------------------------------------------------------------------- SQL statements

def _bundled_stop_words() -> list[str] | None:
    """Spark's English stop-word list read from the ML jar of the installed PySpark or of
    ``$SPARK_HOME`` (no JVM needed); None where neither has the jar."""
    import glob
    import os
    import zipfile

    import pyspark
    homes = [os.path.dirname(pyspark.__file__), os.environ.get("SPARK_HOME", "")]
    jars = [j for h in homes if h for j in sorted(glob.glob(os.path.join(h, "jars", "spark-mllib_*.jar")))]
    if not jars:
        return None
    with zipfile.ZipFile(jars[0]) as jar:
        return jar.read("org/apache/spark/ml/feature/stopwords/english.txt").decode("utf-8").split()


def _grouped_terms_sql(max_features: int = 100) -> str | None:
    from .regions import _ring_sql
    stop = _bundled_stop_words()
    if stop is None:
        return None
    stop_list = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in stop) + "]"
    # Word characters of the Unicode-aware term pattern: letters, marks, decimal digits, connector
    # punctuation, letter numbers, the two joiners and the circled letters.
    word = r"[\p{L}\p{M}\p{Nd}\p{Pc}\p{Nl}\x{200c}\x{200d}\x{24b6}-\x{24e9}]"
    return f"""
WITH d AS (
  SELECT CAST(r.precinct AS INTEGER) AS precinct, to_timestamp(floor(p.epoch_s / 3600) * 3600)::TIMESTAMP AS hour,
         list_filter(coalesce(regexp_extract_all(lower(p.tweet), '{word}{{2,}}'), []),
                     lambda w: NOT list_contains({stop_list}, w)) AS t
  FROM posts p, precincts r WHERE {_ring_sql('p.lon', 'p.lat', 'r.ring', True)}),
s AS (SELECT precinct, hour, term, count(*) AS tf FROM (SELECT precinct, hour, unnest(t) AS term FROM d) GROUP BY ALL),
f AS (SELECT precinct, hour, term, count(*) AS df
      FROM (SELECT precinct, hour, unnest(list_distinct(t)) AS term FROM d) GROUP BY ALL),
n AS (SELECT precinct, hour, count(*) AS docs FROM d GROUP BY ALL),
k AS (SELECT s.precinct, s.hour, s.term, s.tf, f.df, n.docs,
             row_number() OVER (PARTITION BY s.precinct, s.hour ORDER BY s.tf DESC, s.term) AS rank
      FROM s JOIN f USING (precinct, hour, term) JOIN n USING (precinct, hour))
SELECT * FROM k WHERE rank <= {max_features}
"""


_TERMS_SQL = _grouped_terms_sql()
if _TERMS_SQL is not None:
    GROUPED_TF_SQL = f"SELECT precinct, hour, term, tf, rank FROM ({_TERMS_SQL})"
    GROUPED_TFIDF_SQL = f"""
WITH k AS ({_TERMS_SQL}),
w AS (SELECT *, tf * (ln((1.0 + docs) / (1.0 + df)) + 1.0) AS w FROM k)
SELECT precinct, hour, term, tf, df, docs, w / sqrt(sum(w * w) OVER (PARTITION BY precinct, hour)) AS weight FROM w
"""
