"""County election results: raw results tables from state-year pages, cleaned two-party votes,
votes attached to county boundaries, and comparisons between the two election years.

Every total and share uses the two-party vote (republican + democratic).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import clean_text, parse_grouped_integer, title_case, trim_unicode
from tessera.operators.geo import bbox_overlaps, cut_tiles, reproject_albers, write_tiles
from tessera.operators.ranking import top_k_ties
from tessera.plans import pages as pagedata
from tessera.session import fresh_path
from tessera.sources.landing import land_copy
from tessera.tables import read_table

PARTIES = ("republican", "democratic")
YEARS = (2020, 2024)
# Mainland viewing box: longitude and latitude bounds, inclusive.
MAINLAND_BOX = (-125.0, -66.0, 24.0, 50.0)
ALBERS_CRS = "ALBERS(29.5,45.5,-96)"


def normalise_county(col) -> Column:
    """Drop bracketed footnotes, trim, drop a final ' County', ' Parish' or ' Borough', title-case."""
    c = F.regexp_replace(col, r"\[[^\]]*\]", "")
    c = trim_unicode(c)
    c = F.regexp_replace(c, r"(?i) (county|parish|borough)$", "")
    return title_case(c)


def clean_votes(results: DataFrame) -> DataFrame:
    """Header and total rows dropped; votes parsed and summed per (state, year, county)."""
    cell = trim_unicode("county_cell")
    keep = ~(F.coalesce(cell == F.col("header_label"), F.lit(False))
             | F.coalesce(F.lower(cell).startswith("total"), F.lit(False)))
    rows = results.where(keep).select(
        "state", "year", normalise_county(F.col("county_cell")).alias("county"),
        parse_grouped_integer("republican_cell").alias("republican"),
        parse_grouped_integer("democratic_cell").alias("democratic"))
    return rows.groupBy("state", "year", "county").agg(F.sum("republican").alias("republican"),
                                                     F.sum("democratic").alias("democratic"))


def county_votes(counties: DataFrame, votes: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """One row per boundary and election year with votes joined on normalised names; ``ambiguous``
    flags a normalised (county, state) shared by several boundaries."""
    shapes = counties.select("county_id", clean_text("name").alias("county"),
                             clean_text("state_name").alias("state"))
    shapes = shapes.withColumn("ambiguous", F.count(F.lit(1)).over(Window.partitionBy("county", "state")) > 1)
    shapes = shapes.withColumn("year", F.explode(F.array(*[F.lit(y) for y in years])))
    v = votes.select(F.col("county").alias("_c"), clean_text("state").alias("_s"), F.col("year").alias("_y"),
                     "republican", "democratic")
    joined = shapes.join(v, (F.col("county") == F.col("_c")) & (F.col("state") == F.col("_s"))
                         & (F.col("year") == F.col("_y")), "left")
    return joined.select("county_id", "county", "state", "year", "republican", "democratic", "ambiguous")


def _party(party: str) -> Column:
    if party not in PARTIES:
        raise ValueError(f"party must be one of {PARTIES}")
    return F.col(party)


def share(party: str) -> Column:
    return F.try_divide(_party(party).cast("double"), (F.col("republican") + F.col("democratic")).cast("double"))


def top_county_votes(cv: DataFrame, party: str = "republican", year: int = 2024, k: int = 1) -> DataFrame:
    rows = cv.where(F.col("year") == year).select("county_id", "county", "state", _party(party).alias("votes"))
    return top_k_ties(rows, k, "votes")


def top_county_share(cv: DataFrame, party: str = "democratic", year: int = 2020, k: int = 1) -> DataFrame:
    rows = cv.where(F.col("year") == year).select("county_id", "county", "state", share(party).alias("share"))
    return top_k_ties(rows, k, "share")


def _by_year(cv: DataFrame, value: Column, name: str) -> DataFrame:
    """Per boundary, ``value`` in the first and second election year side by side."""
    first, second = YEARS
    return cv.groupBy("county_id", "county", "state").agg(
        F.max(F.when(F.col("year") == first, value)).alias(f"{name}_a"),
        F.max(F.when(F.col("year") == second, value)).alias(f"{name}_b"))


def county_vote_shift(cv: DataFrame, party: str = "republican", k: int = 1,
                      missing_as_zero: bool = False) -> DataFrame:
    wide = _by_year(cv, _party(party), "v")
    a, b = F.col("v_a"), F.col("v_b")
    if missing_as_zero:
        a, b = F.coalesce(a, F.lit(0)), F.coalesce(b, F.lit(0))
    rows = wide.select("county_id", "county", "state", (b - a).cast("long").alias("shift"))
    return top_k_ties(rows, k, "shift")


def state_vote_shift(cv: DataFrame, party: str = "republican", missing_as_zero: bool = False) -> DataFrame:
    wide = _by_year(cv, _party(party), "v")
    if missing_as_zero:
        wide = wide.select("state", F.coalesce("v_a", F.lit(0)).alias("v_a"), F.coalesce("v_b", F.lit(0)).alias("v_b"))
    else:
        wide = wide.where(F.col("v_a").isNotNull() & F.col("v_b").isNotNull())
    per_state = wide.groupBy("state").agg((F.sum("v_b") - F.sum("v_a")).cast("long").alias("shift"))
    return top_k_ties(per_state, 1, "shift", ascending=True)


def largest_county(counties: DataFrame) -> DataFrame:
    return top_k_ties(counties.select("county_id", "name", "state_name", "aland"), 1, "aland")


def voter_density(cv: DataFrame, counties: DataFrame, year: int = 2020, k: int = 1) -> DataFrame:
    land = counties.select("county_id", "aland")
    rows = cv.where(F.col("year") == year).join(land, "county_id", "left")
    density = F.when(F.col("aland") > 0, (F.col("republican") + F.col("democratic")) / F.col("aland"))
    return top_k_ties(rows.select("county_id", "county", "state", density.alias("density")), k, "density")


def turnout_change(cv: DataFrame, k: int = 1) -> DataFrame:
    wide = _by_year(cv, F.col("republican") + F.col("democratic"), "t")
    rows = wide.select("county_id", "county", "state", (F.col("t_b") - F.col("t_a")).cast("long").alias("change"))
    return top_k_ties(rows, k, "change")


def share_swing(cv: DataFrame, counties: DataFrame, party: str = "republican",
                box: tuple[float, float, float, float] = MAINLAND_BOX) -> DataFrame:
    """Change in the party's two-party share, in points, for boundaries inside the box.

    Geometry is dropped before the aggregation and joined back once per boundary.
    """
    wide = _by_year(cv, share(party), "s")
    swing = wide.select("county_id", "county", "state",
                        (100 * (F.col("s_b") - F.col("s_a"))).alias("swing")).where(F.col("swing").isNotNull())
    shapes = counties.where(bbox_overlaps(F.col("geometry"), *box)).select("county_id", "geometry", "crs")
    return swing.join(shapes, "county_id").select("county_id", "county", "state", "swing", "geometry", "crs")


def reproject_boundaries(counties: DataFrame) -> DataFrame:
    return counties.select("county_id", reproject_albers(F.col("geometry")).alias("geometry"),
                           F.lit(ALBERS_CRS).alias("crs"))


def election_map(cv: DataFrame, counties: DataFrame) -> DataFrame:
    """Every boundary with both years' votes and the republican swing, labelled EPSG:4326.

    For web maps the two datums count as equal, so coordinates stay as they are.
    """
    first, last = YEARS
    of = lambda party, year: F.max(F.when(F.col("year") == year, F.col(party))).alias(f"{party}_{year}")
    wide = cv.groupBy("county_id", "county", "state").agg(
        *[of(party, year) for year in YEARS for party in ("republican", "democratic")])
    part = lambda y: F.try_divide(F.col(f"republican_{y}"), F.col(f"republican_{y}") + F.col(f"democratic_{y}"))
    return wide.withColumns({"swing": 100 * (part(last) - part(first)), "crs": F.lit("EPSG:4326")}).join(
        counties.select("county_id", "geometry"), "county_id")


def write_geojson(rows: DataFrame, path: str) -> None:
    """Write one GeoJSON Feature per line; all columns but geometry and crs become properties."""
    position = lambda p: F.array(p["x"], p["y"])
    coordinates = F.transform("geometry", lambda polygon: F.transform(polygon, lambda ring: F.transform(ring, position)))
    shape = F.when(F.col("geometry").isNotNull(), F.struct(F.lit("MultiPolygon").alias("type"), coordinates.alias("coordinates")))
    feature = F.struct(F.lit("Feature").alias("type"), shape.alias("geometry"),
                       F.struct(*[c for c in rows.columns if c not in ("geometry", "crs")]).alias("properties"))
    rows.select(F.to_json(feature, {"ignoreNullFields": "false"}).alias("value")).write.mode("errorifexists").text(path)


def read_geojson(spark: SparkSession, path: str, properties: str, crs: str = "EPSG:4326") -> DataFrame:
    """Features written by ``write_geojson`` as rows again."""
    found = (spark.read.schema(f"geometry struct<coordinates: array<array<array<array<double>>>>>, properties struct<{properties}>")
             .option("mode", "FAILFAST").json(path))
    point = lambda p: F.struct(p[0].alias("x"), p[1].alias("y"))
    return found.select("properties.*", F.lit(crs).alias("crs"), F.transform(
        "geometry.coordinates", lambda polygon: F.transform(polygon, lambda ring: F.transform(ring, point))).alias("geometry"))


def election_map_tiles(swings: DataFrame, max_zoom: int = 8) -> DataFrame:
    """The election map once for every web-map tile that a county's bounding box overlaps."""
    return cut_tiles(swings.select("county_id", "county", "state", "swing", "geometry"), max_zoom)


# Jobs -----------------------------------------------------------------------------------------

def run_export_election_map(spark, data_dir):
    """Write the election map as GeoJSON and return the rows read back from it."""
    path = fresh_path(spark, "election_map")
    rows = election_map(_cv(spark, data_dir), read_table(spark, data_dir, "county_shapes"))
    write_geojson(rows, path)
    properties = ", ".join(f"{n}: {t}" for n, t in rows.dtypes if n not in ("geometry", "crs"))
    return read_geojson(spark, path, properties)


def run_election_map_tiles(spark, data_dir):
    """Write the map's tiles for quick views, and return all of them."""
    path = fresh_path(spark, "election_map_tiles")
    tiles = election_map_tiles(election_map(_cv(spark, data_dir), read_table(spark, data_dir, "county_shapes")))
    write_tiles(tiles, path)
    return spark.read.parquet(path).select(*tiles.columns)


def _results(spark, data_dir):
    return pagedata.county_results(read_table(spark, data_dir, "scraped_pages"))


def _cv(spark, data_dir):
    return county_votes(read_table(spark, data_dir, "county_shapes"), clean_votes(_results(spark, data_dir)))


def run_county_results(spark, data_dir):
    """Write the raw county rows and the list of state-years without a county table."""
    pages = read_table(spark, data_dir, "scraped_pages")
    decoded = pagedata.decode_pages(pages, "election")
    land_copy(pagedata.county_table_missing(pages, decoded), "county_tables_missing")
    return land_copy(pagedata.county_results(pages, decoded), "county_results")


def run_clean_votes(spark, data_dir):
    return clean_votes(_results(spark, data_dir))


def run_county_votes(spark, data_dir):
    return _cv(spark, data_dir)


def run_top_county_votes(spark, data_dir):
    return top_county_votes(_cv(spark, data_dir))


def run_top_county_share(spark, data_dir):
    return top_county_share(_cv(spark, data_dir))


def run_county_vote_shift(spark, data_dir):
    return county_vote_shift(_cv(spark, data_dir))


def run_state_vote_shift(spark, data_dir):
    return state_vote_shift(_cv(spark, data_dir))


def run_largest_county(spark, data_dir):
    return largest_county(read_table(spark, data_dir, "county_shapes"))


def run_voter_density(spark, data_dir):
    return voter_density(_cv(spark, data_dir), read_table(spark, data_dir, "county_shapes"))


def run_turnout_change(spark, data_dir):
    return turnout_change(_cv(spark, data_dir))


def run_share_swing(spark, data_dir):
    return share_swing(_cv(spark, data_dir), read_table(spark, data_dir, "county_shapes"))


def run_reproject_boundaries(spark, data_dir):
    return reproject_boundaries(read_table(spark, data_dir, "county_shapes"))


# The same answers in plain SQL (DuckDB dialect) over the raw tables, for independent checks ----

def _albers_sql() -> str:
    """Vertex projection as SQL arithmetic, with the constants of the default Albers parameters."""
    import math
    from tessera.operators.geo import GRS80_A, GRS80_F, _albers_constants
    e, e2, n, c, rho0 = _albers_constants(29.5, 45.5, 0.0, GRS80_A, GRS80_F)
    s = "sin(radians(v.y))"
    q = f"((1 - {e2!r}) * ({s} / (1 - {e2!r} * {s} * {s}) - (1 / (2 * {e!r})) * ln((1 - {e!r} * {s}) / (1 + {e!r} * {s}))))"
    rho = f"({GRS80_A!r} * sqrt({c!r} - {n!r} * {q}) / {n!r})"
    theta = f"({n!r} * radians(v.x - (-96.0)))"
    assert math.isfinite(rho0)
    return f"{{'x': {rho} * sin({theta}), 'y': {rho0!r} - {rho} * cos({theta})}}"


LARGEST_COUNTY_SQL = """SELECT county_id, name, state_name, aland FROM county_shapes
WHERE aland = (SELECT max(aland) FROM county_shapes)"""

REPROJECT_BOUNDARIES_SQL = f"""SELECT county_id,
       list_transform(geometry, lambda poly: list_transform(poly, lambda ring:
           list_transform(ring, lambda v: {_albers_sql()}))) AS geometry,
       '{ALBERS_CRS}' AS crs
FROM county_shapes"""
