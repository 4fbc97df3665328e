"""Polygon geometry held as nested arrays: polygons → rings → vertices ``struct<x, y>``.

Projection and bounding boxes are per-vertex column expressions (``transform`` over the
nesting), so a boundary table is reprojected as one narrow map stage.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# GRS80 ellipsoid: semi-major axis in metres and flattening.
GRS80_A = 6378137.0
GRS80_F = 1 / 298.257222101


def _albers_constants(lat1: float, lat2: float, lat0: float, a: float, f: float):
    e2 = 2 * f - f * f
    e = math.sqrt(e2)

    def q(phi):
        s = math.sin(phi)
        return (1 - e2) * (s / (1 - e2 * s * s) - (1 / (2 * e)) * math.log((1 - e * s) / (1 + e * s)))

    def m(phi):
        s = math.sin(phi)
        return math.cos(phi) / math.sqrt(1 - e2 * s * s)

    p1, p2, p0 = (math.radians(v) for v in (lat1, lat2, lat0))
    m1, m2 = m(p1), m(p2)
    q1, q2, q0 = q(p1), q(p2), q(p0)
    n = (m1 * m1 - m2 * m2) / (q2 - q1)
    c = m1 * m1 + n * q1
    rho0 = a * math.sqrt(c - n * q0) / n
    return e, e2, n, c, rho0


def albers_point(lon: Column, lat: Column, lat1: float = 29.5, lat2: float = 45.5, lon0: float = -96.0,
                 lat0: float = 0.0, a: float = GRS80_A, f: float = GRS80_F,
                 false_easting: float = 0.0, false_northing: float = 0.0) -> Column:
    """Ellipsoidal Albers equal-area conic projection of one vertex (degrees in, metres out)."""
    e, e2, n, c, rho0 = _albers_constants(lat1, lat2, lat0, a, f)
    s = F.sin(F.radians(lat))
    q = (1 - e2) * (s / (1 - e2 * s * s) - (1 / (2 * e)) * F.log((1 - e * s) / (1 + e * s)))
    rho = a * F.sqrt(F.lit(c) - n * q) / n
    theta = n * F.radians(lon - F.lit(lon0))
    return F.struct((rho * F.sin(theta) + false_easting).alias("x"),
                    (F.lit(rho0) - rho * F.cos(theta) + false_northing).alias("y"))


def map_vertices(geometry: Column, fn) -> Column:
    """Apply ``fn(x, y) -> struct<x, y>`` to every vertex, keeping nesting, order and counts."""
    return F.transform(geometry, lambda poly: F.transform(
        poly, lambda ring: F.transform(ring, lambda v: fn(v["x"], v["y"]))))


def reproject_albers(geometry: Column, **kw) -> Column:
    return map_vertices(geometry, lambda x, y: albers_point(x, y, **kw))


def _vertices(geometry: Column) -> Column:
    return F.flatten(F.flatten(geometry))


def bounding_box(geometry: Column) -> dict[str, Column]:
    pts = _vertices(geometry)
    xs = F.transform(pts, lambda v: v["x"])
    ys = F.transform(pts, lambda v: v["y"])
    return {"min_x": F.array_min(xs), "max_x": F.array_max(xs),
            "min_y": F.array_min(ys), "max_y": F.array_max(ys)}


def bbox_overlaps(geometry: Column, min_x: float, max_x: float, min_y: float, max_y: float) -> Column:
    """True when the geometry's bounding box overlaps the box (edges inclusive)."""
    b = bounding_box(geometry)
    return ((b["min_x"] <= max_x) & (b["max_x"] >= min_x) & (b["min_y"] <= max_y) & (b["max_y"] >= min_y))


# Map tiles ------------------------------------------------------------------------------------

#: Tiles this many levels up name the folder that holds a tile.
_FOLDER_LEVEL = 4
_POLE = 85.05  # latitudes beyond it count as this one


def tile_x(longitude: Column, zoom: Column) -> Column:
    """Column of the web-map tile at a longitude."""
    side = F.pow(F.lit(2), zoom)
    return F.greatest(F.least(F.floor(side * (longitude + 180) / 360), side - 1), F.lit(0)).cast("int")


def tile_y(latitude: Column, zoom: Column) -> Column:
    """Row of the web-map tile at a latitude, counted from the north."""
    side, angle = F.pow(F.lit(2), zoom), F.radians(F.greatest(F.least(latitude, F.lit(_POLE)), F.lit(-_POLE)))
    height = (1 - F.ln(F.tan(angle) + 1 / F.cos(angle)) / math.pi) / 2
    return F.greatest(F.least(F.floor(side * height), side - 1), F.lit(0)).cast("int")


def curve_place(x: Column, y: Column) -> Column:
    """Place of a tile on a curve that visits neighbours close together: the bits of x and y in turn."""
    def gaps(n: Column) -> Column:
        n = n.cast("long")
        for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
            n = n.bitwiseOR(F.shiftleft(n, shift)).bitwiseAND(F.lit(mask))
        return n
    return gaps(x).bitwiseOR(F.shiftleft(gaps(y), 1))


def cut_tiles(shapes: DataFrame, max_zoom: int) -> DataFrame:
    """``shapes`` (with ``geometry`` in degrees) once for every tile that their bounding box overlaps, as
    ``zoom``, ``tile_x`` and ``tile_y``. Shapes without vertices are in no tile."""
    box = bounding_box(F.col("geometry"))
    boxed = shapes.select("*", F.struct(*[c.alias(n) for n, c in box.items()]).alias("_box")).where(F.col("_box.min_x").isNotNull())
    zoomed = boxed.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
    across = F.sequence(tile_x(F.col("_box.min_x"), F.col("zoom")), tile_x(F.col("_box.max_x"), F.col("zoom")))
    down = F.sequence(tile_y(F.col("_box.max_y"), F.col("zoom")), tile_y(F.col("_box.min_y"), F.col("zoom")))
    return (zoomed.withColumn("tile_x", F.explode(across)).withColumn("tile_y", F.explode(down))
            .select("zoom", "tile_x", "tile_y", *shapes.columns))


def _folder(x: Column, y: Column, zoom: Column) -> Column:
    up = F.greatest(zoom - _FOLDER_LEVEL, F.lit(0))
    return curve_place(F.floor(x / F.pow(F.lit(2), up)), F.floor(y / F.pow(F.lit(2), up)))


def write_tiles(tiles: DataFrame, path: str) -> None:
    """Write tiles so that neighbours share files: a folder per zoom and part of the map, in curve order.

    Up to zoom 4 every tile has a folder of its own, and deeper ones lie in their ancestor's at that zoom.
    """
    at = tiles.withColumn("area", _folder(F.col("tile_x"), F.col("tile_y"), F.col("zoom"))).withColumn("_place", curve_place(F.col("tile_x"), F.col("tile_y")))
    rest = [c for c, kind in tiles.dtypes if kind in ("int", "bigint", "string") and c not in ("zoom", "tile_x", "tile_y")]
    (at.repartitionByRange("zoom", "area", "_place", *rest).sortWithinPartitions("zoom", "area", "_place").drop("_place")
     .write.mode("errorifexists").partitionBy("zoom", "area").parquet(path))


def read_view(spark: SparkSession, path: str, zoom: int, west: float, south: float, east: float, north: float, schema=None) -> DataFrame:
    """Tiles of one zoom that a view shows; only the folders of its part of the map are read.

    With the ``schema`` of the tiles, no file is opened to find it out.
    """
    z = F.lit(zoom)
    x0, x1, y0, y1 = spark.range(1).select(tile_x(F.lit(west), z), tile_x(F.lit(east), z), tile_y(F.lit(north), z), tile_y(F.lit(south), z)).first()
    up = max(zoom - _FOLDER_LEVEL, 0)
    areas = [r[0] for r in spark.range(x0 >> up, (x1 >> up) + 1).select(F.col("id").alias("x"), F.explode(F.sequence(F.lit(y0 >> up), F.lit(y1 >> up))).alias("y"))
             .select(curve_place(F.col("x"), F.col("y"))).collect()]
    reader = spark.read if schema is None else spark.read.schema(schema)
    tiles = reader.parquet(path).where((F.col("zoom") == zoom) & F.col("area").isin(areas))
    return tiles.where(F.col("tile_x").between(x0, x1) & F.col("tile_y").between(y0, y1))
