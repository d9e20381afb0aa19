"""Rectangular lat/lon grid: cell ids as native Column arithmetic.

A grid is a small driver-side parameter object.  Bounds on each axis are placed at equal
fractions of the extent and the axis maximum is appended, so the last cell may be narrower
(or, when the step divides the extent exactly, empty).  A point's axis index is the number of
bounds strictly below the coordinate, so cells are half-open intervals ``(lo, hi]``: a point on
the minimum is outside, a point on the maximum inside, a point on an inner bound falls in the
lower cell.  Out-of-grid, null and NaN points get cell ``-1``; they are kept, not dropped.

``cell_index`` never builds an array per row: it guesses the index from the step and corrects it
by one against constant tables of the bounds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Mean Earth radius in metres used to turn metre steps into degrees.
EARTH_RADIUS_M = 6371008.0


def lon_step_degrees(metres: float, lat: float) -> float:
    """Degrees of longitude spanning ``metres`` at latitude ``lat`` (degrees)."""
    return (float(metres) / (EARTH_RADIUS_M * math.cos(float(lat) / 180.0 * math.pi))) * 180.0 / math.pi


def lat_step_degrees(metres: float) -> float:
    """Degrees of latitude spanning ``metres``."""
    return float(metres) / EARTH_RADIUS_M * 180 / math.pi


def lon_degrees(metres, lat) -> Column:
    """Column form of :func:`lon_step_degrees`; ``lat`` may be a column."""
    lat_c = lat if isinstance(lat, Column) else F.lit(float(lat))
    m = metres if isinstance(metres, Column) else F.lit(float(metres))
    return F.degrees(m / (F.lit(EARTH_RADIUS_M) * F.cos(F.radians(lat_c))))


def lat_degrees(metres) -> Column:
    """Column form of :func:`lat_step_degrees`."""
    m = metres if isinstance(metres, Column) else F.lit(float(metres))
    return m / F.lit(EARTH_RADIUS_M) * F.lit(180.0) / F.lit(math.pi)


@dataclass(frozen=True)
class Axis:
    lo: float
    hi: float
    step: float

    @property
    def n(self) -> float:
        return (self.hi - self.lo) / self.step

    @property
    def inner(self) -> int:
        """Index of the last bound given by the formula; the maximum follows it."""
        return int(self.n)

    def bound(self, k: int) -> float:
        if k > self.inner:
            return self.hi
        return (self.hi - self.lo) * (k / self.n) + self.lo

    @property
    def bounds(self) -> tuple[float, ...]:
        return tuple(self.bound(k) for k in range(self.inner + 2))

    @property
    def dimension(self) -> int:
        return len(self.bounds) - 1

    def index_col(self, x: Column) -> Column:
        """Number of bounds strictly below ``x`` (0 .. dimension + 1); null for null.

        ``x`` must not be NaN.  The index guessed from the step is corrected by one against the bounds on both sides."""
        last = self.inner + 1
        guess = F.ceil((x - F.lit(self.lo)) / F.lit(self.hi - self.lo) * F.lit(self.n))
        guess = F.least(F.greatest(guess, F.lit(0)), F.lit(last + 1)).cast("int")
        below = F.array(*map(F.lit, (-math.inf, *self.bounds)))
        above = F.array(*map(F.lit, (*self.bounds, math.inf)))
        return guess - (F.get(below, guess) >= x).cast("int") + (F.get(above, guess) < x).cast("int")


@dataclass(frozen=True)
class Grid:
    """Lat/lon grid with per-axis steps in degrees."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float
    lat_step: float
    lon_step: float

    @property
    def lat_axis(self) -> Axis:
        return Axis(float(self.lat_min), float(self.lat_max), float(self.lat_step))

    @property
    def lon_axis(self) -> Axis:
        return Axis(float(self.lon_min), float(self.lon_max), float(self.lon_step))

    @property
    def lat_grid_dimension(self) -> int:
        return self.lat_axis.dimension

    @property
    def lon_grid_dimension(self) -> int:
        return self.lon_axis.dimension

    @property
    def grid_size(self) -> int:
        return self.lat_grid_dimension * self.lon_grid_dimension

    def stride(self, stride: str = "unique") -> int:
        """Row stride of the cell id: ``'unique'`` uses the longitude dimension (ids are unique);
        ``'reference'`` uses the latitude dimension, reproducing ids of the original job."""
        if stride == "unique":
            return self.lon_grid_dimension
        if stride == "reference":
            return self.lat_grid_dimension
        raise ValueError(f"unknown stride {stride!r}")

    def cell_of(self, lat: float, lon: float, stride: str = "unique") -> int:
        """Plain-Python cell id, for small checks and documentation examples."""
        if lat is None or lon is None or lat != lat or lon != lon:
            return -1
        i = sum(1 for b in self.lat_axis.bounds if b < lat)
        j = sum(1 for b in self.lon_axis.bounds if b < lon)
        if 1 <= i <= self.lat_grid_dimension and 1 <= j <= self.lon_grid_dimension:
            return self.stride(stride) * (i - 1) + (j - 1)
        return -1


def grid_for_area(lat_min: float, lat_max: float, lon_min: float, lon_max: float, metres: float) -> Grid:
    """Grid whose cells are ``metres`` tall and wide, longitude step taken at the mid latitude."""
    mid = (lat_min + lat_max) / 2.0
    return Grid(lat_min, lat_max, lon_min, lon_max, lat_step_degrees(metres), lon_step_degrees(metres, mid))


#: The city grid of the daily job: the area box of the message feed with "1000 m" steps as the
#: original job computed them (longitude helper at half the latitude extent for the latitude step,
#: latitude helper for the longitude step), giving 53 x 73 cells of about 0.008993 degrees.
CITY_LAT_MIN, CITY_LAT_MAX = 40.488320, 40.957189
CITY_LON_MIN, CITY_LON_MAX = -74.290739, -73.635679
CITY_GRID = Grid(
    lat_min=CITY_LAT_MIN,
    lat_max=CITY_LAT_MAX,
    lon_min=CITY_LON_MIN,
    lon_max=CITY_LON_MAX,
    lat_step=lon_step_degrees(1000, (CITY_LAT_MAX - CITY_LAT_MIN) / 2.0),
    lon_step=lat_step_degrees(1000),
)


def cell_index(lat: Column, lon: Column, grid: Grid = CITY_GRID, stride: str = "unique") -> Column:
    """Grid cell id of (lat, lon) as an int column; -1 outside the grid, for null or NaN."""
    def part(x: Column, axis: Axis, stride: int) -> Column:
        """The share of an axis in the cell id, looked up by the index, so that the index is worked out only once."""
        ids = F.array(F.lit(None).cast("int"), *(F.lit(stride * i) for i in range(axis.dimension)), F.lit(None).cast("int"))
        return F.get(ids, axis.index_col(F.nanvl(x.cast("double"), F.lit(None).cast("double"))))

    cell = part(lat, grid.lat_axis, grid.stride(stride)) + part(lon, grid.lon_axis, 1)
    return F.coalesce(cell, F.lit(-1))


def cell_index_by_count(lat: Column, lon: Column, grid: Grid = CITY_GRID, stride: str = "unique") -> Column:
    """Same ids as :func:`cell_index`, computed by counting bounds; a slower cross-check form."""
    def count_below(x: Column, bounds) -> Column:
        total = F.lit(0)
        for b in bounds:
            total = total + (F.lit(b) < x).cast("int")
        return total

    lat = lat.cast("double")
    lon = lon.cast("double")
    i = count_below(lat, grid.lat_axis.bounds)
    j = count_below(lon, grid.lon_axis.bounds)
    bad = lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
    inside = (i >= 1) & (i <= grid.lat_grid_dimension) & (j >= 1) & (j <= grid.lon_grid_dimension)
    cell = F.lit(grid.stride(stride)) * (i - 1) + (j - 1)
    return F.when(bad | ~inside, F.lit(-1)).otherwise(cell).cast("int")


def cells_df(spark: SparkSession, grid: Grid = CITY_GRID, include_outside: bool = True) -> DataFrame:
    """Every cell id of the grid (``-1`` first when ``include_outside``), generated with ``range``."""
    start = -1 if include_outside else 0
    return spark.range(start, grid.grid_size).select(F.col("id").cast("int").alias("grid_square"))


def cell_bounds(spark: SparkSession, grid: Grid = CITY_GRID) -> DataFrame:
    """``grid_square, lat_min, lat_max, lon_min, lon_max`` of every cell; a cell holds its upper bounds, not its lower ones."""
    lats, lons = (F.array(*map(F.lit, axis.bounds)) for axis in (grid.lat_axis, grid.lon_axis))
    row, column = F.floor(F.col("grid_square") / grid.stride()).cast("int"), F.col("grid_square") % grid.stride()
    return cells_df(spark, grid, include_outside=False).select(
        "grid_square", F.get(lats, row).alias("lat_min"), F.get(lats, row + 1).alias("lat_max"),
        F.get(lons, column).alias("lon_min"), F.get(lons, column + 1).alias("lon_max"))
