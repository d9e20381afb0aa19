"""Incident counts per grid cell and day, sparse and zero-filled over a history window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import as_date
from ..functions.grid import CITY_GRID, Grid, cell_index

HISTORY_DAYS = 31


def cell_day_counts(incidents: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Incidents per (grid_square, date) with at least one incident.

    ``incidents`` has ``date, lat, lon``; missing coordinates fall in cell -1.  The count is a
    double and ``label`` is 1.0, ready for a classifier.  The group-by is partially aggregated
    before the shuffle, so a hot cell costs one row per map task.
    """
    return (incidents
            .select(cell_index(F.col("lat"), F.col("lon"), grid).alias("grid_square"), "date")
            .groupBy("grid_square", "date")
            .agg(F.count(F.lit(1)).cast("double").alias("complaint_count"))
            .withColumn("label", F.lit(1.0)))


def cell_date_spine(spark: SparkSession, grid: Grid, first_date, days: int) -> DataFrame:
    """Every (grid_square, date) for cells -1 .. grid_size-1 and ``days`` dates from ``first_date``.

    Generated from one ``range`` (no join), split into enough partitions for the cell count.
    """
    first = as_date(first_date)
    n_cells = grid.grid_size + 1
    total = n_cells * days
    parts = max(1, min(2000, total // 200_000 + 1))
    return (spark.range(0, total, 1, parts)
            .select((F.floor(F.col("id") / days) - 1).cast("int").alias("grid_square"),
                    F.date_add(F.lit(first), (F.col("id") % days).cast("int")).alias("date")))


def dense_fill(spine: DataFrame, counts: DataFrame, keys: list[str], fill: dict) -> DataFrame:
    """Left-join sparse counts onto a spine and replace missing values with ``fill``."""
    return spine.join(counts, keys, "left").fillna(fill)


def cell_day_counts_dense(incidents: DataFrame, prediction_date, grid: Grid = CITY_GRID,
                          history_days: int = HISTORY_DAYS) -> DataFrame:
    """Zero-filled incident counts for every cell and each of the ``history_days`` dates before
    ``prediction_date`` (``prediction_date - history_days`` .. ``prediction_date - 1``)."""
    pred = as_date(prediction_date)
    first = pred - dt.timedelta(days=history_days)
    window = incidents.filter((F.col("date") >= F.lit(first)) & (F.col("date") < F.lit(pred)))
    counts = cell_day_counts(window, grid).drop("label")
    spine = cell_date_spine(incidents.sparkSession, grid, first, history_days)
    dense = dense_fill(spine, counts, ["grid_square", "date"], {"complaint_count": 0.0})
    return dense.withColumn("label", F.when(F.col("complaint_count") > 0, 1.0).otherwise(0.0))


def prediction_day_counts(incidents: DataFrame, prediction_date, grid: Grid = CITY_GRID) -> DataFrame:
    """Zero-filled incident counts for every cell on the prediction date: the scoring target."""
    dense = cell_day_counts_dense(incidents, as_date(prediction_date) + dt.timedelta(days=1), grid,
                                  history_days=1)
    return dense.select("grid_square", "date", "complaint_count", "label")
