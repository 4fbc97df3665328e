"""Map tiles against the plain formula, and views that read only their part of the map."""

import glob
import math
import random

from pyspark.sql import functions as F

from tessera.operators import geo
from tessera.plans import elections
from tessera.session import fresh_path

SHAPES = "id int, geometry array<array<array<struct<x: double, y: double>>>>"


def tile(lon, lat, z):
    lat = math.radians(max(min(lat, 85.05), -85.05))
    x, y = 2 ** z * (lon + 180) / 360, 2 ** z * (1 - math.log(math.tan(lat) + 1 / math.cos(lat)) / math.pi) / 2
    return tuple(max(0, min(2 ** z - 1, math.floor(v))) for v in (x, y))


def made_up_shapes(n=60):
    r = random.Random(9)
    boxes = [(r.uniform(-180, 170), r.uniform(-89, 80), r.choice([0.01, 1, 9]), r.choice([0.01, 1, 9])) for _ in range(n)]
    rows = [(k, [[[(x, y), (x + w, y), (x + w, y + h), (x, y)]]]) for k, (x, y, w, h) in enumerate(boxes)]
    return rows, [(n, None), (n + 1, []), (n + 2, [[]])]


def plain_tiles(rows, max_zoom):
    out = set()
    for k, ((ring,),) in rows:
        xs, ys = zip(*ring, strict=True)
        for z in range(max_zoom + 1):
            (x0, y0), (x1, y1) = tile(min(xs), max(ys), z), tile(max(xs), min(ys), z)
            out |= {(z, x, y, k) for x in range(x0, x1 + 1) for y in range(y0, y1 + 1)}
    return out


def test_tiles_equal_the_formula(spark):
    rows, empty = made_up_shapes()
    got = [(r.zoom, r.tile_x, r.tile_y, r.id) for r in geo.cut_tiles(spark.createDataFrame(rows + empty, SHAPES), 7).collect()]
    assert sorted(got) == sorted(plain_tiles(rows, 7)) and tile(-96, 39, 4) == (3, 6)


def test_a_view_reads_its_part_of_the_map(spark):
    rows, _ = made_up_shapes()
    path = fresh_path(spark, "tiles_test")
    geo.write_tiles(geo.cut_tiles(spark.createDataFrame(rows, SHAPES), 7), path)
    (x0, y0), (x1, y1) = tile(-30, 50, 7), tile(20, 10, 7)
    want = {t for t in plain_tiles(rows, 7) if t[0] == 7 and x0 <= t[1] <= x1 and y0 <= t[2] <= y1}
    view = geo.read_view(spark, path, 7, -30, 10, 20, 50)
    assert {(r.zoom, r.tile_x, r.tile_y, r.id) for r in view.collect()} == want and want
    interleaved = lambda x, y: sum((x >> b & 1) << 2 * b | (y >> b & 1) << 2 * b + 1 for b in range(4))
    shown = [f"/zoom=7/area={interleaved(x, y)}/" for x in range(x0 >> 3, (x1 >> 3) + 1) for y in range(y0 >> 3, (y1 >> 3) + 1)]
    written = glob.glob(f"{path.removeprefix('file:')}/zoom=*/area=*/*.parquet")
    others = [f for f in written if not any(area in f for area in shown)]
    for other in others:  # a view that opens one of these fails
        with open(other, "wb") as broken:
            broken.write(b"made-up junk for the test")
    assert geo.read_view(spark, path, 7, -30, 10, 20, 50, view.schema).count() == len(want) and len(others) > len(written) / 2


def test_places_on_the_curve_are_unique(spark):
    grid = spark.range(64).select(F.col("id").alias("x")).join(spark.range(64).select(F.col("id").alias("y")), F.lit(True))
    places = {r[0] for r in grid.select(geo.curve_place(F.col("x"), F.col("y"))).collect()}
    assert places == set(range(4096))


def test_election_map_tiles(spark, small_dir):
    whole = elections.run_export_election_map(spark, small_dir)
    tiles = elections.run_election_map_tiles(spark, small_dir).cache()
    assert tiles.columns == ["zoom", "tile_x", "tile_y", "county_id", "county", "state", "swing", "geometry"]
    assert tiles.select("zoom").distinct().count() == 9
    top = tiles.where("zoom = 0 and tile_x = 0 and tile_y = 0").select("county_id", "county", "state", "swing", "geometry")
    assert top.exceptAll(whole.select(top.columns)).isEmpty() and top.count() == whole.count()
