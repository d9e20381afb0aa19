import math
import random

from pyspark.sql import functions as F

from geotide.functions.grid import (CITY_GRID, Grid, cell_index, cell_index_by_count, lat_step_degrees,
                                    lon_step_degrees)

SMALL = Grid(lat_min=0, lat_max=10, lon_min=0, lon_max=11, lat_step=0.9, lon_step=0.9)


def test_dimensions():
    assert SMALL.lat_grid_dimension == 12
    assert SMALL.lon_grid_dimension == 13
    assert CITY_GRID.lat_grid_dimension == 53
    assert CITY_GRID.lon_grid_dimension == 73
    # An exact step appends the maximum twice: one extra, empty cell per axis.
    assert Grid(0, 10, 0, 10, 1, 1).lat_grid_dimension == 11


def test_metre_steps():
    assert round(lon_step_degrees(1000, 45), 4) == round(0.0126829387, 4)
    assert round(lat_step_degrees(1000), 4) == round(0.00899832896, 4)


def _cells(spark, grid, points, stride="unique"):
    df = spark.createDataFrame(points, "lat double, lon double")
    rows = df.select(cell_index(F.col("lat"), F.col("lon"), grid, stride).alias("c"),
                     cell_index_by_count(F.col("lat"), F.col("lon"), grid, stride).alias("b")).collect()
    assert all(r.c == r.b for r in rows)
    return [r.c for r in rows]


def test_small_grid_cases(spark):
    pts = [(3.5, 3.5), (-0.5, 3.5), (9.0, 11.5), (0.0, 3.5), (10.0, 11.0), (None, 1.0), (float("nan"), 1.0)]
    assert _cells(spark, SMALL, pts, "reference") == [39, -1, -1, -1, 12 * 11 + 12, -1, -1]
    assert _cells(spark, SMALL, pts, "unique") == [42, -1, -1, -1, 13 * 11 + 12, -1, -1]


def test_inner_bound_goes_to_lower_cell(spark):
    b = SMALL.lat_axis.bounds[3]
    [c] = _cells(spark, SMALL, [(b, 3.5)])
    assert c == SMALL.cell_of(b, 3.5) == 2 * 13 + 3


def test_token_grid_cases(spark):
    grid = Grid(0, 10, 0, 10, 1, 1)
    assert _cells(spark, grid, [(3.5, 3.5), (3.3, 3.7), (2.4, 5.3)]) == [36, 36, 27]


def test_arithmetic_matches_counting_on_random_and_edge_points(spark):
    rnd = random.Random(5)
    ax, ay = CITY_GRID.lat_axis, CITY_GRID.lon_axis
    pts = []
    for _ in range(3000):
        pts.append((rnd.uniform(40.4, 41.0), rnd.uniform(-74.4, -73.5)))
    for b in ax.bounds:
        pts.append((b, -74.0))
        pts.append((math.nextafter(b, 0), -74.0))
        pts.append((math.nextafter(b, 100), -74.0))
    for b in ay.bounds:
        pts.append((40.7, b))
        pts.append((40.7, math.nextafter(b, -100)))
    got = _cells(spark, CITY_GRID, pts)
    assert got == [CITY_GRID.cell_of(a, b) for a, b in pts]


def test_cell_is_worked_out_few_times_a_point(spark, capsys):
    spark.createDataFrame([(40.7, -74.0)], "lat double, lon double").select(cell_index(F.col("lat"), F.col("lon")).alias("cell")).explain()
    assert 2 <= capsys.readouterr().out.lower().count("ceil") <= 6
