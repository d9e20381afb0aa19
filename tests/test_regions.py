import math
import random

from pyspark.sql import functions as F

from geotide.operators.regions import region_join, regions_from_rings


def _ring(points):
    return [{"lon": float(x), "lat": float(y)} for x, y in points + [points[0]]]


def test_within_and_intersects_on_concave_and_shared_edges(spark):
    # Two unit squares sharing the edge x = 1, and an L-shaped (concave) polygon.
    layer = spark.createDataFrame([
        (1, _ring([(0, 0), (1, 0), (1, 1), (0, 1)])),
        (2, _ring([(1, 0), (2, 0), (2, 1), (1, 1)])),
        (3, _ring([(3, 0), (5, 0), (5, 1), (4, 1), (4, 2), (3, 2)])),
    ], "id int, ring array<struct<lon:double,lat:double>>")
    pts = spark.createDataFrame([
        ("in1", 0.5, 0.5), ("edge", 1.0, 0.5), ("vertex", 1.0, 1.0), ("out", 9.0, 9.0),
        ("notch", 4.5, 1.5), ("arm", 3.5, 1.5), ("nan", float("nan"), 0.5), ("null", None, 0.5)],
        "name string, lon double, lat double")
    tiles = regions_from_rings(layer, "id", tile=0.5)
    within = sorted((r.name, r.region_id) for r in region_join(pts, tiles, predicate="within", tile=0.5).collect())
    assert within == [("arm", 3), ("in1", 1)]
    inter = sorted((r.name, r.region_id) for r in region_join(pts, tiles, predicate="intersects", tile=0.5).collect())
    assert inter == [("arm", 3), ("edge", 1), ("edge", 2), ("in1", 1), ("vertex", 1), ("vertex", 2)]
    semi = sorted(r.name for r in region_join(pts, tiles, predicate="intersects", how="left_semi", tile=0.5).collect())
    assert semi == ["arm", "edge", "in1", "vertex"]


def _inside(x, y, ring):
    """(in the interior, on the boundary), looking at every edge."""
    odd = edge = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        edge |= cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2)
        odd ^= (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1
    return odd and not edge, edge


def _star(rnd, x, y, size, corners):
    """A jagged ring around a point, its corners on a grid that many tile borders lie on."""
    turns = sorted(rnd.random() * 2 * math.pi for _ in range(corners))
    return [(round(x + size * rnd.uniform(0.2, 1) * math.cos(t), 1), round(y + size * rnd.uniform(0.2, 1) * math.sin(t), 1))
            for t in turns]


def test_tiles_give_what_whole_polygons_give(spark):
    rnd = random.Random(11)
    rings = {i: _star(rnd, rnd.uniform(-3, 3), rnd.uniform(-3, 3), rnd.uniform(1, 4), rnd.randint(3, 60)) for i in range(12)}
    points = [(rnd.uniform(-6, 6), rnd.uniform(-6, 6)) for _ in range(1500)]
    points += [(round(x, 1), round(y, 1)) for x, y in points[:1000]] + [corner for ring in rings.values() for corner in ring]
    layer = spark.createDataFrame([(i, _ring(r)) for i, r in rings.items()], "id int, ring array<struct<lon:double,lat:double>>")
    tiles = regions_from_rings(layer, "id", tile=0.5)
    df = spark.createDataFrame([(n, x, y) for n, (x, y) in enumerate(points)], "n int, lon double, lat double")
    found = {kind: {(r.n, r.region_id) for r in region_join(df, tiles, predicate=kind, tile=0.5).collect()}
             for kind in ("within", "intersects")}
    whole = {(n, i): _inside(x, y, ring) for n, (x, y) in enumerate(points) for i, ring in rings.items()}
    assert found["within"] == {pair for pair, (inner, _) in whole.items() if inner}
    assert found["intersects"] == {pair for pair, either in whole.items() if any(either)}


def test_tiles_do_not_grow_with_the_polygon(spark):
    def largest(corners):
        ring = [(3 * math.cos(2 * math.pi * i / corners), 3 * math.sin(2 * math.pi * i / corners)) for i in range(corners)]
        layer = spark.createDataFrame([(1, _ring(ring))], "id int, ring array<struct<lon:double,lat:double>>")
        tiles = regions_from_rings(layer, "id", tile=6 * 8 / corners)
        return tiles.agg(F.max(F.size("edges") + F.size("beyond"))).first()[0]
    assert largest(800) <= largest(80) + 4 < 30
