"""Point-in-polygon predicates as native Column expressions.

A ring is ``array<struct<lon double, lat double>>`` with the first point repeated at the end; :func:`ring_edges`
turns it into the edges that the predicates loop over with Spark's higher-order functions, in the JVM.
Points are plane coordinates ``(x = lon, y = lat)``.

* on the boundary: the point is collinear with an edge (exact double cross product of zero) and
  inside the edge's bounding box;
* interior: even-odd ray casting to the east, and not on the boundary.

Edges that lie wholly east of every point asked for need only the heights of their ends (``beyond``): a ray meets
such an edge if one end is above it and the other is not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ring_edges(ring: Column) -> Column:
    """``array<struct<x1, y1, x2, y2>>`` of a closed ring."""
    def edge(i):
        a, b = ring[i], ring[i + 1]
        return F.struct(a["lon"].alias("x1"), a["lat"].alias("y1"), b["lon"].alias("x2"), b["lat"].alias("y2"))
    return F.transform(F.sequence(F.lit(0), F.size(ring) - 2), edge)


def on_boundary(x: Column, y: Column, edges: Column) -> Column:
    """True when (x, y) lies on an edge or one of its ends."""
    def hit(e):
        x1, y1, x2, y2 = e["x1"], e["y1"], e["x2"], e["y2"]
        cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        return ((cross == 0) & (x >= F.least(x1, x2)) & (x <= F.greatest(x1, x2))
                & (y >= F.least(y1, y2)) & (y <= F.greatest(y1, y2)))
    return F.exists(edges, hit)


def crossings_odd(x: Column, y: Column, edges: Column, beyond: Column) -> Column:
    """Even-odd rule: does a ray from (x, y) towards +x cross the polygon's edges an odd number of times?"""
    def step(odd, e):
        x1, y1, x2, y2 = e["x1"], e["y1"], e["x2"], e["y2"]
        straddles = (y1 > y) != (y2 > y)
        cross_x = (x2 - x1) * (y - y1) / (y2 - y1) + x1
        return F.when(straddles & (x < cross_x), ~odd).otherwise(odd)
    return F.aggregate(edges, F.size(F.filter(beyond, lambda height: height > y)) % 2 == 1, step)


def _valid(x: Column, y: Column) -> Column:
    return x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)


def point_within(x: Column, y: Column, edges: Column, beyond: Column) -> Column:
    """Strict interior: inside the polygon and not on any edge or vertex.  Null/NaN points -> false."""
    return _valid(x, y) & ~on_boundary(x, y, edges) & crossings_odd(x, y, edges, beyond)


def point_intersects(x: Column, y: Column, edges: Column, beyond: Column) -> Column:
    """Interior or boundary.  Null/NaN points -> false."""
    return _valid(x, y) & (on_boundary(x, y, edges) | crossings_odd(x, y, edges, beyond))
