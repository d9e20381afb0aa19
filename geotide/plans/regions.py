"""Region jobs: messages and complaints assigned to precinct and postal-area polygons, message
sentiment, and per-precinct-hour text, statistics and next-hour incident labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import date_time_to_timestamp, hour_floor, parse_mdy
from ..operators import regions, sentiment, volume
from ..session import shared_dir
from ..sources.tables import read_table, spread


def _precinct_tiles(spark, data_dir):
    return regions.regions_from_rings(read_table(spark, data_dir, "precincts"), "precinct")


def precinct_points(spark: SparkSession, data_dir: str, columns=("post_id", "epoch_s"), where: Column | None = None) -> DataFrame:
    """(posts row, precinct) pairs with the message point strictly inside the precinct, of rows that meet ``where``."""
    posts = read_table(spark, data_dir, "posts")
    posts = spread((posts if where is None else posts.filter(where)).select(*columns, "lon", "lat"))
    joined = regions.region_join(posts, _precinct_tiles(spark, data_dir), predicate="within")
    return joined.withColumnRenamed("region_id", "precinct")


def precinct_points_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message paired with the precinct polygon that strictly contains its point."""
    return precinct_points(spark, data_dir).select("post_id", "epoch_s", F.col("precinct").cast("int"))


def _ring_sql(point_x: str, point_y: str, ring: str, strict: bool) -> str:
    """SQL for the same predicates, brute force over every point and polygon pair."""
    edges = f"list_transform(range(1, len({ring})), lambda i: [{ring}[i], {ring}[i + 1]])"
    on_edge = (f"list_bool_or(list_transform({edges}, lambda e: "
               f"(e[2].lon - e[1].lon) * ({point_y} - e[1].lat) - (e[2].lat - e[1].lat) * ({point_x} - e[1].lon) = 0 "
               f"AND {point_x} BETWEEN least(e[1].lon, e[2].lon) AND greatest(e[1].lon, e[2].lon) "
               f"AND {point_y} BETWEEN least(e[1].lat, e[2].lat) AND greatest(e[1].lat, e[2].lat)))")
    odd = (f"list_sum(list_transform({edges}, lambda e: CASE WHEN (e[1].lat > {point_y}) <> (e[2].lat > {point_y}) "
           f"AND {point_x} < (e[2].lon - e[1].lon) * ({point_y} - e[1].lat) / (e[2].lat - e[1].lat) + e[1].lon "
           f"THEN 1 ELSE 0 END)) % 2 = 1")
    valid = f"{point_x} IS NOT NULL AND {point_y} IS NOT NULL AND NOT isnan({point_x}) AND NOT isnan({point_y})"
    if strict:
        return f"({valid} AND NOT {on_edge} AND {odd})"
    return f"({valid} AND ({on_edge} OR {odd}))"


PRECINCT_POINTS_WITHIN_SQL = f"""
SELECT p.post_id, p.epoch_s, r.precinct FROM posts p, precincts r
WHERE {_ring_sql('p.lon', 'p.lat', 'r.ring', True)}
"""


def _located_complaints(spark, data_dir) -> DataFrame:
    c = read_table(spark, data_dir, "complaints").select("cmplnt_num", "latitude", "longitude")
    c = c.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).dropDuplicates(["cmplnt_num"])
    return c.select("cmplnt_num", F.col("longitude").cast("double").alias("lon"),
                    F.col("latitude").cast("double").alias("lat"))


def precinct_complaints_intersects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each located complaint paired with every precinct containing or touching its point."""
    joined = regions.region_join(_located_complaints(spark, data_dir), _precinct_tiles(spark, data_dir),
                                 predicate="intersects")
    return joined.select("cmplnt_num", F.col("region_id").cast("int").alias("precinct"))


PRECINCT_COMPLAINTS_INTERSECTS_SQL = f"""
WITH c AS (SELECT DISTINCT cmplnt_num, CAST(longitude AS DOUBLE) AS lon, CAST(latitude AS DOUBLE) AS lat
           FROM complaints WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT c.cmplnt_num, r.precinct FROM c, precincts r WHERE {_ring_sql('c.lon', 'c.lat', 'r.ring', False)}
"""


def unmatched_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of posts, rows strictly inside at least one precinct, and the rest."""
    posts = read_table(spark, data_dir, "posts").select("lon", "lat")
    matched = regions.region_join(spread(posts), _precinct_tiles(spark, data_dir), predicate="within", how="left_semi")
    total = posts.agg(F.count(F.lit(1))).scalar()
    return (matched.agg(F.count(F.lit(1)).alias("matched_rows"))
            .select(total.alias("total_rows"), "matched_rows",
                    (total - F.col("matched_rows")).alias("unmatched_rows")))


UNMATCHED_POINTS_SQL = f"""
WITH m AS (SELECT count(*) AS matched FROM posts p
           WHERE EXISTS (SELECT 1 FROM precincts r WHERE {_ring_sql('p.lon', 'p.lat', 'r.ring', True)}))
SELECT (SELECT count(*) FROM posts) AS total_rows, matched AS matched_rows,
       (SELECT count(*) FROM posts) - matched AS unmatched_rows FROM m
"""


def zip_area_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages per postal area (all areas, overlaps counted in each) and per 1000 residents.

    Repeated rows are not removed before the polygon join: the per-area distinct count removes them
    after it, partially aggregated, so the message table is never shuffled whole.
    """
    posts = read_table(spark, data_dir, "posts").select("post_id", "lon", "lat")
    msgs = spread(posts.filter(F.col("post_id").isNotNull()))
    areas = read_table(spark, data_dir, "zip_areas")
    hits = (regions.region_join(msgs, regions.regions_from_rings(areas, "zipcode"), predicate="within")
            .groupBy(F.col("region_id").alias("zipcode")).agg(F.count_distinct("post_id").alias("n")))
    out = areas.select("zipcode", "population").join(hits, "zipcode", "left").fillna({"n": 0})
    per = F.when(F.col("population") > 0, F.lit(1000.0) * F.col("n") / F.col("population"))
    return out.select("zipcode", "population", F.col("n").cast("bigint"), per.alias("per_1000"))


ZIP_AREA_MESSAGE_COUNTS_SQL = f"""
WITH m AS (SELECT DISTINCT post_id, lon, lat FROM posts WHERE post_id IS NOT NULL),
h AS (SELECT z.zipcode, count(DISTINCT m.post_id) AS n FROM m, zip_areas z WHERE {_ring_sql('m.lon', 'm.lat', 'z.ring', True)}
      GROUP BY z.zipcode)
SELECT z.zipcode, z.population, coalesce(h.n, 0) AS n,
       CASE WHEN z.population > 0 THEN 1000.0 * coalesce(h.n, 0) / z.population END AS per_1000
FROM zip_areas z LEFT JOIN h USING (zipcode)
"""


# --------------------------------------------------------------------------- sentiment

def message_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon polarity of each distinct message text."""
    texts = read_table(spark, data_dir, "posts").select("tweet").filter(F.col("tweet").isNotNull()).distinct()
    return sentiment.text_sentiment(texts, "tweet", read_table(spark, data_dir, "lexicon"))


MESSAGE_SENTIMENT_SQL = r"""
WITH t AS (SELECT DISTINCT tweet FROM posts WHERE tweet IS NOT NULL),
w AS (SELECT tweet, unnest(regexp_extract_all(lower(tweet), '(\p{L}+)', 1)) AS word FROM t)
SELECT t.tweet, count(l.polarity) AS matches, avg(l.polarity) AS polarity
FROM t LEFT JOIN w ON w.tweet = t.tweet LEFT JOIN lexicon l ON l.term = w.word
GROUP BY t.tweet
"""


def polarity_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Histogram of per-row message polarity (null polarity left out) in ``bins`` bins."""
    posts = spread(read_table(spark, data_dir, "posts").select("tweet"))
    scored = sentiment.text_sentiment(posts, "tweet", read_table(spark, data_dir, "lexicon"))
    # Messages are scored once; range and bins then come from the short table of polarities.
    shared_dir(spark)
    counted = scored.filter(F.col("polarity").isNotNull()).groupBy("polarity").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    return volume.histogram(counted, "polarity", bins, "messages", times="n")


def _polarity_rows_sql() -> str:
    return f"SELECT p.tweet, s.polarity FROM posts p JOIN ({MESSAGE_SENTIMENT_SQL}) s ON s.tweet = p.tweet " \
           f"WHERE s.polarity IS NOT NULL"


# --------------------------------------------------------------------------- precinct hours

def precinct_hour_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """All message texts per (precinct, UTC hour), ordered by event time, post id (nulls last), text.

    The ordered list is built from a sort of small structs inside each group; one precinct-hour
    holds at most the messages of one hour in one precinct.
    """
    rows = precinct_points(spark, data_dir, columns=("post_id", "epoch_s", "tweet"))
    keyed = rows.select("precinct", hour_floor(F.col("epoch_s")).alias("hour"),
                        F.struct(F.col("epoch_s"), F.col("post_id").isNull().alias("_null_id"),
                                 F.col("post_id"), F.col("tweet")).alias("m"))
    grouped = keyed.groupBy("precinct", "hour").agg(F.array_sort(F.collect_list("m")).alias("ms"))
    return grouped.select(F.col("precinct").cast("int"), "hour",
                          F.transform("ms", lambda m: m["tweet"]).alias("texts"),
                          F.size("ms").cast("bigint").alias("n"))


def precinct_hour_stats_of(rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count, mean polarity and mean reshare/like counts per (precinct, hour) of precinct rows."""
    scored = sentiment.text_sentiment(rows, "tweet", lexicon)
    return (scored.select("precinct", hour_floor(F.col("epoch_s")).alias("hour"), "polarity", "rtwts", "fvrts")
            .groupBy("precinct", "hour")
            .agg(F.count(F.lit(1)).alias("counts"), F.avg("polarity").alias("polarity"),
                 F.avg("rtwts").alias("rtwts"), F.avg("fvrts").alias("fvrts"))
            .select(F.col("precinct").cast("int"), "hour", "counts", "polarity", "rtwts", "fvrts"))


def precinct_hour_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message count, mean polarity, mean reshares and likes per precinct and UTC hour."""
    rows = precinct_points(spark, data_dir, columns=("post_id", "epoch_s", "tweet", "rtwts", "fvrts"))
    return precinct_hour_stats_of(rows, read_table(spark, data_dir, "lexicon"))


PRECINCT_HOUR_STATS_SQL = f"""
WITH s AS ({MESSAGE_SENTIMENT_SQL}),
r AS (SELECT r.precinct, to_timestamp(floor(p.epoch_s / 3600) * 3600)::TIMESTAMP AS hour, p.tweet, p.rtwts, p.fvrts
      FROM posts p, precincts r WHERE {_ring_sql('p.lon', 'p.lat', 'r.ring', True)})
SELECT r.precinct, r.hour, count(*) AS counts, avg(s.polarity) AS polarity,
       avg(r.rtwts) AS rtwts, avg(r.fvrts) AS fvrts
FROM r LEFT JOIN s ON s.tweet = r.tweet GROUP BY ALL
"""


def next_hour_labels_of(complaints: DataFrame, precinct_tiles: DataFrame) -> DataFrame:
    """Incidents per (precinct, hour before the hour their end time falls in)."""
    c = complaints.select("cmplnt_num", "cmplnt_to_dt", "cmplnt_to_tm", "latitude", "longitude")
    end = date_time_to_timestamp(parse_mdy(F.col("cmplnt_to_dt")), F.col("cmplnt_to_tm"))
    c = (c.select("cmplnt_num", end.alias("end_ts"), F.col("longitude").cast("double").alias("lon"),
                  F.col("latitude").cast("double").alias("lat"))
         .filter(F.col("end_ts").isNotNull() & F.col("lon").isNotNull() & F.col("lat").isNotNull())
         .dropDuplicates(["cmplnt_num"]))
    joined = regions.region_join(c, precinct_tiles, predicate="intersects")
    hour = F.date_trunc("hour", F.col("end_ts")) - F.expr("INTERVAL 1 HOUR")
    return (joined.select(F.col("region_id").cast("int").alias("precinct"), hour.alias("hour"))
            .groupBy("precinct", "hour").agg(F.count(F.lit(1)).alias("incidents")))


def next_hour_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per precinct in the hour after each hour: the target of the hourly model."""
    return next_hour_labels_of(read_table(spark, data_dir, "complaints"), _precinct_tiles(spark, data_dir))


def _histogram_of(values_sql: str, col: str, bins: int, name: str) -> str:
    from .volume import _histogram_sql
    return _histogram_sql(values_sql, col, bins, name)


POLARITY_HISTOGRAM_SQL = _histogram_of(_polarity_rows_sql(), "polarity", 50, "messages")

PRECINCT_HOUR_TEXT_SQL = f"""
SELECT r.precinct, to_timestamp(floor(p.epoch_s / 3600) * 3600)::TIMESTAMP AS hour,
       list(p.tweet ORDER BY p.epoch_s, p.post_id NULLS LAST, p.tweet) AS texts, count(*) AS n
FROM posts p, precincts r WHERE {_ring_sql('p.lon', 'p.lat', 'r.ring', True)}
GROUP BY ALL
"""


def _end_ts_sql() -> str:
    from .daily import _mdy, _ts_sql
    return _ts_sql(_mdy("cmplnt_to_dt"), "cmplnt_to_tm")


NEXT_HOUR_LABELS_SQL = f"""
WITH c AS (SELECT DISTINCT cmplnt_num, {_end_ts_sql()} AS end_ts,
                  CAST(longitude AS DOUBLE) AS lon, CAST(latitude AS DOUBLE) AS lat
           FROM complaints WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT r.precinct, date_trunc('hour', c.end_ts) - INTERVAL 1 HOUR AS hour, count(*) AS incidents
FROM c, precincts r WHERE c.end_ts IS NOT NULL AND {_ring_sql('c.lon', 'c.lat', 'r.ring', False)}
GROUP BY ALL
"""
