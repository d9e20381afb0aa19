"""Daily grid jobs: message cells, date filters, incident counts per cell and day.

Each public function of the form ``name(spark, data_dir, ...)`` reads the tables it needs from
``data_dir`` and returns the job's result as a DataFrame.  The ``*_SQL`` constants state the
same results in plain SQL over the raw tables; the tests run them in DuckDB as an independent
check of the Spark plans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import as_date, epoch_bounds, epoch_to_date, hour_floor
from ..functions.grid import CITY_GRID, Grid, cell_index
from ..operators import counts
from ..sources import complaints as complaint_src
from ..sources.tables import read_table, write_and_read
from ..session import table_root

DEFAULT_PREDICTION_DATE = dt.date(2015, 3, 3)


# --------------------------------------------------------------------------- grid cells

def message_cells(spark: SparkSession, data_dir: str, grid: Grid = CITY_GRID, stride: str = "unique") -> DataFrame:
    """Grid cell of every message point (-1 outside the grid, for null or NaN coordinates)."""
    posts = read_table(spark, data_dir, "posts")
    return posts.select("post_id", "lat", "lon",
                        cell_index(F.col("lat"), F.col("lon"), grid, stride).alias("cell"))


def message_cells_reference_stride(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell ids with the original job's row stride (latitude dimension), for old outputs."""
    return message_cells(spark, data_dir, CITY_GRID, stride="reference")


def _bounds_sql(values) -> str:
    return "[" + ", ".join(repr(float(v)) for v in values) + "]"


def cell_sql(lat: str, lon: str, grid: Grid = CITY_GRID, stride: str = "unique") -> str:
    """SQL expression for the cell id by counting the grid bounds strictly below each coordinate."""
    lat_b = _bounds_sql(grid.lat_axis.bounds)
    lon_b = _bounds_sql(grid.lon_axis.bounds)
    i = f"len(list_filter({lat_b}::DOUBLE[], lambda b: b < {lat}))"
    j = f"len(list_filter({lon_b}::DOUBLE[], lambda b: b < {lon}))"
    return (f"CASE WHEN {lat} IS NULL OR {lon} IS NULL OR isnan({lat}) OR isnan({lon}) THEN -1 "
            f"WHEN {i} BETWEEN 1 AND {grid.lat_grid_dimension} AND {j} BETWEEN 1 AND {grid.lon_grid_dimension} "
            f"THEN CAST({grid.stride(stride)} * ({i} - 1) + ({j} - 1) AS INTEGER) ELSE -1 END")


MESSAGE_CELLS_SQL = f"SELECT post_id, lat, lon, {cell_sql('lat', 'lon')} AS cell FROM posts"

MESSAGE_CELLS_REFERENCE_STRIDE_SQL = (
    f"SELECT post_id, lat, lon, {cell_sql('lat', 'lon', stride='reference')} AS cell FROM posts")


# --------------------------------------------------------------------------- incidents

def incident_single_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents with no end date or ending on their start date: cmplnt_num, date, lat, lon."""
    return complaint_src.single_day_incidents(read_table(spark, data_dir, "complaints"))


_MDY_SQL = ("CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            "THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END")


def _mdy(col: str) -> str:
    return _MDY_SQL.format(c=col)


INCIDENT_SINGLE_DAY_SQL = f"""
SELECT DISTINCT cmplnt_num, {_mdy('cmplnt_fr_dt')} AS date,
       CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon
FROM complaints
WHERE {_mdy('cmplnt_fr_dt')} IS NOT NULL
  AND (cmplnt_to_dt IS NULL OR {_mdy('cmplnt_to_dt')} = {_mdy('cmplnt_fr_dt')})
"""


def complaint_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed incidents table (one row per complaint number); rows without a usable start date are
    also written to a quarantine table.  Returns the incidents table as written."""
    root = out_dir or table_root(spark, "complaint_ingest", data_dir)
    incidents = complaint_src.ingest_complaints(read_table(spark, data_dir, "complaints"))
    written = write_and_read(incidents, f"{root}/incidents")
    complaint_src.quarantined(written).write.mode("overwrite").parquet(f"{root}/quarantine")
    return written


def _hms_secs_sql(c: str) -> str:
    pat = "'^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$'"
    h = f"CAST(regexp_extract({c}, {pat}, 1) AS INTEGER)"
    m = f"CAST(regexp_extract({c}, {pat}, 2) AS INTEGER)"
    s = f"CAST(regexp_extract({c}, {pat}, 3) AS INTEGER)"
    return (f"CASE WHEN regexp_matches({c}, {pat}) AND {h} <= 23 AND {m} <= 59 AND {s} <= 59 "
            f"THEN {h} * 3600 + {m} * 60 + {s} END")


def _ts_sql(date_expr: str, time_col: str) -> str:
    return f"CAST({date_expr} AS TIMESTAMP) + to_seconds({_hms_secs_sql(time_col)})"


COMPLAINT_INGEST_SQL = f"""
SELECT DISTINCT cmplnt_num,
       {_mdy('cmplnt_fr_dt')} AS from_date,
       {_ts_sql(_mdy('cmplnt_fr_dt'), 'cmplnt_fr_tm')} AS from_ts,
       {_mdy('cmplnt_to_dt')} AS to_date,
       {_ts_sql(_mdy('cmplnt_to_dt'), 'cmplnt_to_tm')} AS to_ts,
       {_mdy('rpt_dt')} AS report_date,
       upper(trim(ofns_desc)) AS offense,
       law_cat_cd AS law_category,
       TRY_CAST(addr_pct_cd AS INTEGER) AS precinct,
       CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon
FROM complaints
"""


def _single_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return complaint_src.single_day_incidents(read_table(spark, data_dir, "complaints"))


def cell_day_counts(spark: SparkSession, data_dir: str, grid: Grid = CITY_GRID) -> DataFrame:
    """Single-day incidents per (grid_square, date), nonzero cells only."""
    return counts.cell_day_counts(_single_day(spark, data_dir), grid)


def cell_day_counts_dense(spark: SparkSession, data_dir: str, prediction_date=DEFAULT_PREDICTION_DATE,
                          grid: Grid = CITY_GRID) -> DataFrame:
    """Zero-filled incidents per cell for each of the 31 days before ``prediction_date``."""
    return counts.cell_day_counts_dense(_single_day(spark, data_dir), prediction_date, grid)


def prediction_day_counts(spark: SparkSession, data_dir: str, prediction_date=DEFAULT_PREDICTION_DATE,
                          grid: Grid = CITY_GRID) -> DataFrame:
    """Zero-filled incidents per cell on ``prediction_date``: the target a forecast is scored on."""
    return counts.prediction_day_counts(_single_day(spark, data_dir), prediction_date, grid)


CELL_DAY_COUNTS_SQL = f"""
WITH inc AS ({INCIDENT_SINGLE_DAY_SQL})
SELECT {cell_sql('lat', 'lon')} AS grid_square, date,
       CAST(count(*) AS DOUBLE) AS complaint_count, 1.0::DOUBLE AS label
FROM inc GROUP BY ALL
"""


def _dense_sql(first: dt.date, days: int) -> str:
    return f"""
WITH c AS ({CELL_DAY_COUNTS_SQL}),
spine AS (
  SELECT CAST(g.grid_square AS INTEGER) AS grid_square,
         CAST(DATE '{first.isoformat()}' + CAST(d.k AS INTEGER) AS DATE) AS date
  FROM range(-1, {CITY_GRID.grid_size}) g(grid_square), range(0, {days}) d(k))
SELECT s.grid_square, s.date, coalesce(c.complaint_count, 0.0) AS complaint_count,
       CASE WHEN coalesce(c.complaint_count, 0.0) > 0 THEN 1.0 ELSE 0.0 END AS label
FROM spine s LEFT JOIN c ON s.grid_square = c.grid_square AND s.date = c.date
"""


CELL_DAY_COUNTS_DENSE_SQL = _dense_sql(DEFAULT_PREDICTION_DATE - dt.timedelta(days=31), 31)
PREDICTION_DAY_COUNTS_SQL = _dense_sql(DEFAULT_PREDICTION_DATE, 1)


# --------------------------------------------------------------------------- message dates

def filter_by_dates(posts: DataFrame, start, end) -> DataFrame:
    """Messages whose UTC event date d satisfies ``start <= d < end``.

    The range is applied to the raw ``epoch_s`` column so it reaches the Parquet scan as a pushed
    filter; the date column is derived after filtering.
    """
    lo, hi = epoch_bounds(start, end)
    return (posts.filter((F.col("epoch_s") >= F.lit(lo)) & (F.col("epoch_s") < F.lit(hi)))
            .withColumn("date", epoch_to_date(F.col("epoch_s"))))


def message_date_filter(spark: SparkSession, data_dir: str, start=dt.date(2016, 3, 3),
                        end=dt.date(2016, 3, 5)) -> DataFrame:
    """Messages of the half-open UTC date range ``[start, end)``, repeats kept."""
    posts = read_table(spark, data_dir, "posts").select("post_id", "epoch_s", "lat", "lon", "tweet")
    return filter_by_dates(posts, start, end).select("post_id", "epoch_s", "date", "lat", "lon", "tweet")


MESSAGE_DATE_FILTER_SQL = """
SELECT post_id, epoch_s, CAST(DATE '1970-01-01' + CAST(floor(epoch_s / 86400) AS INTEGER) AS DATE) AS date,
       lat, lon, tweet
FROM posts
WHERE epoch_s >= epoch(TIMESTAMP '2016-03-03') AND epoch_s < epoch(TIMESTAMP '2016-03-05')
"""


# --------------------------------------------------------------------------- cell-hour volume

def cell_hour_counts(posts: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Distinct messages per (grid_square, UTC hour)."""
    msgs = posts.select("post_id", "epoch_s", "lat", "lon").filter(F.col("post_id").isNotNull())
    cells = msgs.select("post_id", cell_index(F.col("lat"), F.col("lon"), grid).alias("grid_square"),
                        hour_floor(F.col("epoch_s")).alias("hour")).distinct()
    return cells.groupBy("grid_square", "hour").agg(F.count(F.lit(1)).alias("n"))


def cell_hour_message_counts(spark: SparkSession, data_dir: str, grid: Grid = CITY_GRID) -> DataFrame:
    """Distinct messages per grid cell and UTC hour over the whole span (cell -1 included)."""
    return cell_hour_counts(read_table(spark, data_dir, "posts"), grid)


CELL_HOUR_MESSAGE_COUNTS_SQL = f"""
SELECT {cell_sql('lat', 'lon')} AS grid_square,
       to_timestamp(floor(epoch_s / 3600) * 3600)::TIMESTAMP AS hour, count(DISTINCT post_id) AS n
FROM posts WHERE post_id IS NOT NULL GROUP BY ALL
"""
