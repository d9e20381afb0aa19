"""Spatial joins of points to polygon layers (precincts, postal areas).

Polygons are cut into square tiles; a point looks up the one tile it falls in with an equi-join, and only
the polygons of that tile are tested exactly (:mod:`geotide.functions.geometry`).  A tile holds the edges
near it and, for the edges east of it, the heights where their chains end, so its size does not grow with
the polygon.  The tiled layer is broadcast after its size in bytes is checked; the point side is then
streamed without a shuffle, and dense spots of points cost no more than anywhere else.  Past the size
limit the same join runs as an ordinary shuffled equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import point_intersects, point_within, ring_edges

#: Tile edge in degrees (about 1 km): small enough to keep few candidates per point.
TILE_DEGREES = 0.01
#: Share of a tile by which it is widened when its edges are chosen, against rounding of points at its border.
TILE_MARGIN = 1e-3
#: Largest tiled polygon table, in bytes, that is broadcast.
MAX_BROADCAST_BYTES = 256 << 20


def tiles_bytes(tiles: DataFrame) -> int:
    """About the memory of a tiled layer: 80 bytes a row, 64 an edge, 8 a height."""
    return tiles.agg(F.sum(80 + 64 * F.size("edges").cast("long") + 8 * F.size("beyond"))).first()[0] or 0


def bounded_broadcast(tiles: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark a tiled layer for broadcast only if it takes at most ``max_bytes`` (measured)."""
    return F.broadcast(tiles) if tiles_bytes(tiles) <= max_bytes else tiles


def _odd_ones(heights: Column) -> Column:
    """The values that occur an odd number of times; equal values cancel in pairs."""
    def toggle(kept, height):
        return F.when(F.get(kept, F.size(kept) - 1) == height, F.slice(kept, F.lit(1), F.size(kept) - 1)).otherwise(
            F.concat(kept, F.array(height)))
    return F.aggregate(F.array_sort(heights), F.array().cast("array<double>"), toggle)


def regions_from_rings(layer: DataFrame, id_col: str, ring_col: str = "ring", tile: float = TILE_DEGREES) -> DataFrame:
    """Tile a polygon layer: ``region_id, tx, ty, edges, beyond`` for each tile that the polygon may touch.

    The edges are first cut down to each row of tiles, then to each tile of the row."""
    def low(e, axis):
        return F.least(e[f"{axis}1"], e[f"{axis}2"])

    def high(e, axis):
        return F.greatest(e[f"{axis}1"], e[f"{axis}2"])

    def span(edges, axis):
        first, last = F.array_min(F.transform(edges, lambda e: low(e, axis))), F.array_max(F.transform(edges, lambda e: high(e, axis)))
        return F.sequence(F.floor(first / tile), F.floor(last / tile))

    south, north = ((F.col("ty") - TILE_MARGIN) * tile, (F.col("ty") + 1 + TILE_MARGIN) * tile)
    west, east = ((F.col("tx") - TILE_MARGIN) * tile, (F.col("tx") + 1 + TILE_MARGIN) * tile)
    rings = layer.select(F.col(id_col).alias("region_id"), F.explode(F.array(ring_edges(F.col(ring_col)))).alias("all"))
    rows = rings.select("region_id", "all", span("all", "x").alias("columns"), F.explode(span("all", "y")).alias("ty"))
    in_row = F.filter("all", lambda e: (low(e, "y") <= north) & (high(e, "y") >= south))
    tiles = rows.select("region_id", "columns", "ty", F.explode(F.array(in_row)).alias("row")).select(
        "region_id", "ty", "row", F.explode("columns").alias("tx"))
    # Ends above the tile row are above every point in it, so they are all the same height here.
    ends = F.flatten(F.transform(F.filter("row", lambda e: low(e, "x") > east), lambda e: F.array(e["y1"], e["y2"])))
    ends = F.transform(F.filter(ends, lambda h: h >= south), lambda h: F.when(h > north, float("inf")).otherwise(h))
    near = F.filter("row", lambda e: (low(e, "x") <= east) & (high(e, "x") >= west))
    return tiles.select("region_id", "tx", "ty", F.inline(F.array(F.struct(near.alias("edges"), _odd_ones(ends).alias("beyond"))))
                        ).filter((F.size("edges") > 0) | (F.size("beyond") > 0))


def _point_tiles(points: DataFrame, x: str, y: str, tile: float) -> DataFrame:
    px, py = F.col(x).cast("double"), F.col(y).cast("double")
    ok = px.isNotNull() & py.isNotNull() & ~F.isnan(px) & ~F.isnan(py)
    return (points.filter(ok)
            .withColumn("_tx", F.floor(px / tile)).withColumn("_ty", F.floor(py / tile)))


def _predicate(kind: str, x: Column, y: Column, edges: Column, beyond: Column) -> Column:
    if kind == "within":
        return point_within(x, y, edges, beyond)
    if kind == "intersects":
        return point_intersects(x, y, edges, beyond)
    raise ValueError(f"unknown predicate {kind!r}")


def region_join(points: DataFrame, tiles: DataFrame, x: str = "lon", y: str = "lat", predicate: str = "within",
                how: str = "inner", tile: float = TILE_DEGREES) -> DataFrame:
    """Points paired with every region satisfying ``predicate`` ('within' or 'intersects').

    ``how='inner'`` gives one row per (point row, region); ``how='left_semi'`` keeps each point
    row once if it matches any region.  ``tiles`` comes from :func:`regions_from_rings`.
    """
    pts = _point_tiles(points, x, y, tile)
    cand = bounded_broadcast(tiles)
    cond = ((pts["_tx"] == cand["tx"]) & (pts["_ty"] == cand["ty"])
            & _predicate(predicate, pts[x].cast("double"), pts[y].cast("double"), cand["edges"], cand["beyond"]))
    joined = pts.join(cand, cond, how)
    if how == "left_semi":
        return joined.drop("_tx", "_ty")
    return joined.drop("_tx", "_ty", "tx", "ty", "edges", "beyond")
