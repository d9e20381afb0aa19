"""Message volume and data-quality jobs over the message table.

Audits (duplicates, nulls, usable values per month), dense daily and weekly counts, the trailing
31-day volume and the volume gate that decides on which days a forecast may be made, the
weekly-count histogram used to pick that gate, and hour-of-day matrices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import epoch_to_date
from ..operators import audit, pivots, volume
from ..sources.tables import read_table

#: Weekly minimum chosen from the weekly-count histogram, and the 31-day gate (four weeks of it).
WEEKLY_MINIMUM = 150_000
TRAILING_MINIMUM = 4 * WEEKLY_MINIMUM
HISTORY_DAYS = 31


def _posts(spark, data_dir):
    return read_table(spark, data_dir, "posts")


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, rows without id, distinct ids, duplicate-id rows and exact repeated rows of posts."""
    return audit.duplicate_audit(_posts(spark, data_dir), "post_id")


DUPLICATE_AUDIT_SQL = """
WITH g AS (SELECT post_id, count(*) AS c FROM posts GROUP BY ALL),
     d AS (SELECT count(*) AS dr FROM (SELECT DISTINCT * FROM posts))
SELECT (SELECT count(*) FROM posts) AS total_rows,
       (SELECT count(*) FROM posts WHERE post_id IS NULL) AS null_ids,
       (SELECT count(DISTINCT post_id) FROM posts) AS distinct_ids,
       (SELECT count(*) FROM posts) - (SELECT count(*) FROM posts WHERE post_id IS NULL)
         - (SELECT count(DISTINCT post_id) FROM posts) AS duplicate_rows,
       (SELECT count(*) FROM posts) - (SELECT dr FROM d) AS exact_repeats
"""


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and NaN counts for every message column."""
    return audit.null_audit(_posts(spark, data_dir))


_POST_COLUMNS = ("post_id", "epoch_s", "postal_code", "lon", "lat", "tweet", "user_id", "application",
                 "source", "rtwts", "fvrts", "collected_at")
_FLOAT_COLUMNS = ("lon", "lat")

NULL_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"{f'count(*) FILTER (WHERE isnan({c}))' if c in _FLOAT_COLUMNS else '0::BIGINT'} AS nans, "
    f"count(*) AS rows FROM posts" for c in _POST_COLUMNS)


def nonnull_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable (non-null, non-NaN) values per message column for each calendar month (UTC)."""
    posts = _posts(spark, data_dir)
    return audit.non_null_by(posts, F.month(epoch_to_date(F.col("epoch_s"))), "month")


NONNULL_BY_MONTH_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST(month(to_timestamp(epoch_s)) AS INTEGER) AS month, '{c}' AS \"column\", "
    f"count(*) FILTER (WHERE {c} IS NOT NULL{f' AND NOT isnan({c})' if c in _FLOAT_COLUMNS else ''}) AS non_null "
    f"FROM posts GROUP BY 1" for c in _POST_COLUMNS)


def day_counts_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per UTC day, zero for empty days between the first and last day."""
    return volume.day_counts_dense(_posts(spark, data_dir).select("epoch_s"))


_DAILY_SQL = """
WITH c AS (SELECT CAST(floor(epoch_s / 86400) AS BIGINT) AS day, count(*) AS n FROM posts GROUP BY 1),
s AS (SELECT range AS day FROM range((SELECT min(day) FROM c), (SELECT max(day) FROM c) + 1))
SELECT s.day, CAST(DATE '1970-01-01' + CAST(s.day AS INTEGER) AS DATE) AS date, coalesce(c.n, 0) AS n
FROM s LEFT JOIN c USING (day)
"""
DAY_COUNTS_DENSE_SQL = _DAILY_SQL


def week_counts_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per Monday-based week, zero for empty weeks between the first and last week."""
    return volume.week_counts_dense(_posts(spark, data_dir).select("epoch_s"))


_WEEKLY_SQL = """
WITH c AS (SELECT CAST(floor((floor(epoch_s / 86400) + 3) / 7) AS BIGINT) AS week, count(*) AS n
           FROM posts GROUP BY 1),
s AS (SELECT range AS week FROM range((SELECT min(week) FROM c), (SELECT max(week) FROM c) + 1))
SELECT s.week, CAST(DATE '1969-12-29' + CAST(7 * s.week AS INTEGER) AS DATE) AS week_start,
       coalesce(c.n, 0) AS n
FROM s LEFT JOIN c USING (week)
"""
WEEK_COUNTS_DENSE_SQL = _WEEKLY_SQL


def trailing_volume(spark: SparkSession, data_dir: str, days: int = HISTORY_DAYS) -> DataFrame:
    """For each day, the messages of the ``days`` days before it (the day itself excluded)."""
    return volume.trailing_sum(volume.day_counts_dense(_posts(spark, data_dir).select("epoch_s")), days)


TRAILING_VOLUME_SQL = f"""
WITH d AS ({_DAILY_SQL})
SELECT a.day, a.date, a.n,
       CAST(coalesce((SELECT sum(b.n) FROM d b WHERE b.day BETWEEN a.day - 31 AND a.day - 1), 0) AS BIGINT)
         AS trailing
FROM d a
"""


def valid_prediction_days(spark: SparkSession, data_dir: str, min_total: int = TRAILING_MINIMUM,
                          days: int = HISTORY_DAYS) -> DataFrame:
    """Days whose previous ``days`` days hold strictly more than ``min_total`` messages."""
    return volume.valid_days(trailing_volume(spark, data_dir, days), min_total)


VALID_PREDICTION_DAYS_SQL = f"""
WITH t AS ({TRAILING_VOLUME_SQL})
SELECT day, date, t."trailing" FROM t
WHERE t."trailing" > {TRAILING_MINIMUM} AND day < (SELECT max(day) FROM t)
"""


def weekly_count_histogram(spark: SparkSession, data_dir: str, bins: int = 40) -> DataFrame:
    """Histogram of weekly message counts (zero weeks included) in ``bins`` equal-width bins."""
    weekly = volume.week_counts_dense(_posts(spark, data_dir).select("epoch_s"))
    return volume.histogram(weekly, "n", bins, "weeks")


def _histogram_sql(values_sql: str, col: str, bins: int, name: str) -> str:
    return f"""
WITH v AS ({values_sql}),
st AS (SELECT CASE WHEN min({col}) = max({col}) THEN min({col}) - 0.5 ELSE min({col}) END::DOUBLE AS lo,
              CASE WHEN min({col}) = max({col}) THEN min({col}) + 0.5 ELSE max({col}) END::DOUBLE AS hi FROM v),
b AS (SELECT CAST(range AS INTEGER) AS bin, lo, (hi - lo) / {bins} AS w, hi FROM st, range(1, {bins + 1})),
e AS (SELECT bin, lo + (bin - 1) * w AS "left", lo + bin * w AS "right", hi FROM b)
SELECT e.bin, e."left", e."right",
       (SELECT count(*) FROM v WHERE v.{col} >= e."left" AND (v.{col} < e."right"
            OR (e.bin = {bins} AND v.{col} <= e.hi))) AS {name}
FROM e
"""


WEEKLY_COUNT_HISTOGRAM_SQL = _histogram_sql(_WEEKLY_SQL, "n", 40, "weeks")


# --------------------------------------------------------------------------- hour matrices

def _distinct_ids_by(posts: DataFrame, **keys) -> DataFrame:
    """Distinct non-null post_id per combination of ``keys`` (columns of the UTC timestamp ``ts``).

    Rows are reduced to distinct (post_id, keys) first, an aggregation combined map-side, so each
    id counts once per cell even if its copies disagree."""
    ts = posts.select("post_id", F.timestamp_seconds("epoch_s").alias("ts")).filter(F.col("post_id").isNotNull())
    cells = ts.select("post_id", *[c.alias(k) for k, c in keys.items()]).distinct()
    return cells.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def hour_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages per UTC hour of day and calendar month (years pooled), each at its earliest time."""
    first = _posts(spark, data_dir).filter("post_id is not null").groupBy("post_id").agg(F.timestamp_seconds(F.min("epoch_s")).alias("ts"))
    return first.groupBy(F.hour("ts").alias("hour"), F.month("ts").alias("month")).agg(F.count(F.lit(1)).alias("n"))


HOUR_MONTH_COUNTS_SQL = """
SELECT CAST(hour(t) AS INTEGER) AS hour, CAST(month(t) AS INTEGER) AS month, count(*) AS n
FROM (SELECT to_timestamp(min(epoch_s)) AS t FROM posts WHERE post_id IS NOT NULL GROUP BY post_id)
GROUP BY ALL
"""

#: Month axis of the hour x month matrix: every month but July, as in the original report.
PIVOT_MONTHS = (1, 2, 3, 4, 5, 6, 8, 9, 10, 11, 12)


def hour_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """24 x 11 matrix of distinct messages, hour by month (July not shown), null where empty."""
    counts = hour_month_counts(spark, data_dir)
    return pivots.fixed_pivot(counts, "hour", "month", list(PIVOT_MONTHS), [f"m{m}" for m in PIVOT_MONTHS])


HOUR_MONTH_PIVOT_SQL = f"""
WITH c AS ({HOUR_MONTH_COUNTS_SQL})
SELECT CAST(h.range AS INTEGER) AS hour,
       {", ".join(f"max(n) FILTER (WHERE month = {m}) AS m{m}" for m in PIVOT_MONTHS)}
FROM range(0, 24) h LEFT JOIN c ON c.hour = h.range GROUP BY h.range
"""


def hour_week_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """24 x 4 matrix of distinct messages, hour by ISO week number modulo 4."""
    counts = _distinct_ids_by(_posts(spark, data_dir), hour=F.hour("ts"), week4=F.weekofyear("ts") % 4)
    return pivots.fixed_pivot(counts, "hour", "week4", [0, 1, 2, 3], ["w0", "w1", "w2", "w3"])


HOUR_WEEK_PIVOT_SQL = """
WITH m AS (SELECT post_id, to_timestamp(epoch_s) AS t FROM posts WHERE post_id IS NOT NULL),
c AS (SELECT hour(t) AS hour, weekofyear(t) % 4 AS week4, count(DISTINCT post_id) AS n FROM m GROUP BY ALL)
SELECT CAST(h.range AS INTEGER) AS hour,
       max(n) FILTER (WHERE week4 = 0) AS w0, max(n) FILTER (WHERE week4 = 1) AS w1,
       max(n) FILTER (WHERE week4 = 2) AS w2, max(n) FILTER (WHERE week4 = 3) AS w3
FROM range(0, 24) h LEFT JOIN c ON c.hour = h.range GROUP BY h.range
"""

#: Weekday columns, Monday first (Spark ``weekday``: Monday = 0).
WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def hour_weekday_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """24 x 7 matrix of message rows (repeats included), hour by weekday."""
    ts = _posts(spark, data_dir).select(F.timestamp_seconds("epoch_s").alias("ts"))
    counts = (ts.select(F.hour("ts").alias("hour"), F.weekday("ts").alias("wd"))
              .groupBy("hour", "wd").agg(F.count(F.lit(1)).alias("n")))
    return pivots.fixed_pivot(counts, "hour", "wd", list(range(7)), list(WEEKDAYS))


HOUR_WEEKDAY_PIVOT_SQL = f"""
WITH c AS (SELECT hour(to_timestamp(epoch_s)) AS hour, isodow(to_timestamp(epoch_s)) - 1 AS wd, count(*) AS n
           FROM posts GROUP BY ALL)
SELECT CAST(h.range AS INTEGER) AS hour,
       {", ".join(f"max(n) FILTER (WHERE wd = {i}) AS {d}" for i, d in enumerate(WEEKDAYS))}
FROM range(0, 24) h LEFT JOIN c ON c.hour = h.range GROUP BY h.range
"""
