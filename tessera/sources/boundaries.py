"""Zipped boundary archives (shapefile layers) read as one row per feature.

Archives are scanned as binary files and decoded inside the scan's tasks with the standard
library: the ``.shp`` polygons (``struct``), the ``.dbf`` attribute table, the ``.prj`` coordinate
system and the ``.cpg`` text encoding. Each feature becomes
``(path, layer, feature, attributes map<string,string>, geometry, crs)`` where geometry is
polygons → rings → vertices ``struct<x, y>``. Rings are grouped into polygons by the shapefile
rule: a clockwise ring starts a polygon and the counter-clockwise rings after it are its holes.
Typing the attributes is a DataFrame step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera._shipping import ship_by_value
from tessera.functions import safe_long, trim_unicode

ship_by_value(__name__)

FEATURE_SCHEMA = ("path string, layer string, feature int, attributes map<string,string>, "
                  "geometry array<array<array<struct<x:double,y:double>>>>, crs string")
# Coordinate systems recognised by the datum name in a layer's .prj text.
KNOWN_CRS = {"North_American_1983": "EPSG:4269", "NAD83": "EPSG:4269",
             "WGS_1984": "EPSG:4326", "WGS84": "EPSG:4326"}
POLYGON_TYPES = (5, 15, 25)
# Features handed back to Spark per Arrow batch (boundary polygons can be large).
OUTPUT_FEATURES = 1024


def signed_area(ring) -> float:
    """Twice the signed area of a ring of (x, y) pairs; negative when clockwise."""
    return sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]))


def group_rings(rings):
    """Polygons from rings in file order: clockwise rings open polygons, others are their holes."""
    polygons = []
    for ring in rings:
        if signed_area(ring) <= 0 or not polygons:
            polygons.append([ring])
        else:
            polygons[-1].append(ring)
    return polygons


def read_shapes(data: bytes):
    """Yield the polygons of every record of a ``.shp`` file (None for a null shape)."""
    import struct
    pos = 100
    while pos + 8 <= len(data):
        _, words = struct.unpack(">ii", data[pos:pos + 8])
        content = data[pos + 8:pos + 8 + 2 * words]
        pos += 8 + 2 * words
        shape_type = struct.unpack("<i", content[:4])[0]
        if shape_type not in POLYGON_TYPES:
            yield None
            continue
        n_parts, n_points = struct.unpack("<ii", content[36:44])
        parts = list(struct.unpack(f"<{n_parts}i", content[44:44 + 4 * n_parts]))
        start = 44 + 4 * n_parts
        flat = struct.unpack(f"<{2 * n_points}d", content[start:start + 16 * n_points])
        points = list(zip(flat[0::2], flat[1::2]))
        bounds = parts[1:] + [n_points]
        yield group_rings([points[a:b] for a, b in zip(parts, bounds)])


def read_dbf(data: bytes, encoding: str):
    """Yield one dict of text values per record of a ``.dbf`` file (None for a deleted record).

    Character fields lose their right padding, numeric fields all padding; blank is None."""
    import struct
    n_records, header_len, record_len = struct.unpack("<IHH", data[4:12])
    fields = []
    pos = 32
    while data[pos] != 0x0D:
        name = data[pos:pos + 11].split(b"\x00")[0].decode("ascii")
        fields.append((name, chr(data[pos + 11]), data[pos + 16]))
        pos += 32
    for i in range(n_records):
        rec = data[header_len + i * record_len: header_len + (i + 1) * record_len]
        if rec[:1] == b"*":
            yield None
            continue
        values, at = {}, 1
        for name, kind, length in fields:
            raw = rec[at:at + length].decode(encoding, errors="replace")
            text = raw.rstrip(" ") if kind == "C" else raw.strip()
            values[name] = text if text else None
            at += length
        yield values


def crs_of(prj: str | None) -> str | None:
    if not prj:
        return None
    for name, code in KNOWN_CRS.items():
        if name in prj:
            return code
    return prj.strip()


def archive_features(content: bytes):
    """Yield (layer, feature, attributes, geometry, crs) for every layer of a zip archive."""
    import io
    import posixpath
    import zipfile
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        names = {n.lower(): n for n in zf.namelist()}
        for lower, name in sorted(names.items()):
            if not lower.endswith(".shp"):
                continue
            stem = lower[:-4]

            def member(ext):
                found = names.get(stem + ext)
                return zf.read(found) if found else None
            cpg = member(".cpg")
            encoding = cpg.decode("ascii").strip() if cpg else "latin-1"
            prj = member(".prj")
            crs = crs_of(prj.decode("latin-1") if prj else None)
            dbf = member(".dbf")
            attrs = list(read_dbf(dbf, encoding)) if dbf else []
            layer = posixpath.basename(name)[:-4]
            for i, polygons in enumerate(read_shapes(zf.read(name))):
                values = attrs[i] if i < len(attrs) else {}
                if values is None:
                    continue
                geometry = None if polygons is None else [
                    [[{"x": x, "y": y} for x, y in ring] for ring in poly] for poly in polygons]
                yield layer, i, values, geometry, crs


def _decode(batches):
    import pyarrow as pa
    point = pa.struct([("x", pa.float64()), ("y", pa.float64())])
    schema = pa.schema([("path", pa.string()), ("layer", pa.string()), ("feature", pa.int32()),
                        ("attributes", pa.map_(pa.string(), pa.string())),
                        ("geometry", pa.list_(pa.list_(pa.list_(point)))), ("crs", pa.string())])
    out = {name: [] for name in schema.names}
    for batch in batches:
        cols = batch.to_pydict()
        for path, content in zip(cols["path"], cols["content"]):
            for layer, i, values, geometry, crs in archive_features(content):
                out["path"].append(path)
                out["layer"].append(layer)
                out["feature"].append(i)
                out["attributes"].append(list(values.items()))
                out["geometry"].append(geometry)
                out["crs"].append(crs)
                if len(out["path"]) >= OUTPUT_FEATURES:
                    yield pa.RecordBatch.from_pydict(out, schema=schema)
                    out = {name: [] for name in schema.names}
    yield pa.RecordBatch.from_pydict(out, schema=schema)


def scan_boundaries(spark: SparkSession, folder: str, glob: str = "*.zip") -> DataFrame:
    """One row per feature of every shapefile layer in the zip archives of ``folder``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    return files.select("path", "content").mapInArrow(_decode, FEATURE_SCHEMA)


def county_boundaries(features: DataFrame) -> DataFrame:
    """County rows typed from feature attributes: id, names, land and water area, polygons, crs."""
    a = F.col("attributes")
    return features.select(
        safe_long(a["COUNTY_ID"]).alias("county_id"), a["NAME"].alias("name"), a["LSAD"].alias("lsad"),
        a["STATE_NAME"].alias("state_name"), safe_long(trim_unicode(a["ALAND"])).alias("aland"),
        safe_long(trim_unicode(a["AWATER"])).alias("awater"), "geometry", "crs")


def ingest_county_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    return county_boundaries(scan_boundaries(spark, folder))
