"""Edge cases on tiny tables built here: null rules, ties, parsing, tiers and the analysis rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.functions import (clean_list_string, clean_text, numeric_or_zero, parse_date_multi, parse_digits,
                               parse_first_number, parse_grouped_integer, strip_uri_prefix)
from tessera.operators.aggregates import count_distinct_with_null, strict_sum, sum_or_zero, weighted_mean
from tessera.operators.ranking import top_k, top_k_ties
from tessera.operators.reshape import unique_names
from tessera.operators.joins import join_on_keys
from tessera.operators.stats import correlation, gini
from tessera.plans import boxoffice, payroll, playlists, transit
from tessera.plans.pages import choose_tables
from tessera.sources.html_tables import html_rows


def test_sums_of_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 1.0), (2, None)], "g int, v double")
    got = {r["g"]: (r["s"], r["t"]) for r in df.groupBy("g").agg(
        sum_or_zero("v").alias("s"), strict_sum("v").alias("t")).collect()}
    assert got == {1: (0.0, None), 2: (1.0, None)}


def test_not_in_keeps_nulls_and_null_keys_join(spark):
    df = spark.createDataFrame([("Queens",), ("Albany",), (None,)], "b string")
    inside = F.coalesce(F.col("b").isin("Queens"), F.lit(False))
    assert sorted(df.where(~inside).collect(), key=repr) == sorted([(None,), ("Albany",)], key=repr)
    left = spark.createDataFrame([(None, 1)], "k string, a int")
    right = spark.createDataFrame([(None, 2)], "k string, b int")
    assert join_on_keys(left, right, ["k"]).count() == 1


def test_distinct_mean_and_ties(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    assert df.agg(count_distinct_with_null("k")).first()[0] == 2
    w = spark.createDataFrame([(10.0, 1.0), (None, 1.0)], "v double, w double")
    assert w.agg(weighted_mean("v", "w")).first()[0] == 5.0
    t = spark.createDataFrame([(5,), (5,), (3,), (None,)], "x int")
    assert top_k(t, 1, [F.col("x").desc_nulls_last()]).count() == 1
    assert top_k_ties(t, 1, "x").count() == 2


def test_text_and_number_parsing(spark):
    df = spark.createDataFrame([("a:b:c", "['A', 'B']", "$1,234.50", "142 min", "-")],
                               "u string, l string, m string, r string, d string")
    row = df.select(strip_uri_prefix("u"), clean_list_string("l"), parse_grouped_integer("m"), parse_digits("m"),
                    parse_first_number("m"), parse_first_number("r"), numeric_or_zero("d")).first()
    assert tuple(row) == ("c", "A,B", None, 123450, 1234.5, 142.0, 0.0)
    na = spark.createDataFrame([("N/A",)], "r string").select(parse_first_number("r")).first()[0]
    assert na is None
    dates = spark.createDataFrame([("Nov 17, 2000",), ("13/01/2020",), ("Feb 30, 2000",)], "d string")
    assert [r[0] for r in dates.select(parse_date_multi("d")).collect()] == \
        [dt.date(2000, 11, 17), dt.date(2020, 1, 13), None]
    names = spark.createDataFrame([("MIAMI-DADE",), ("ST. LOUIS",)], "n string")
    assert [r[0] for r in names.select(clean_text("n")).collect()] == ["Miami-Dade", "St. Louis"]


def test_constant_column_and_single_value_gini(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "x double, y double")
    assert df.agg(correlation("y", "x")).first()[0] is None
    one = spark.createDataFrame([(1, 7.0)], "g int, v double")
    assert gini(one, "v", ["g"]).first()["gini"] == 0.0


def test_cap_rows(spark):
    # Made-up payroll: the official earns 100 in 2020; others earn 150, 100 and nothing that year,
    # and 900 in a year without a benchmark.
    cols = "fiscal_year int, agency_name string, title_description string, first_name string, last_name string, " \
           "regular_gross_paid double, total_ot_paid double"
    rows = [(2020, "A", "T", "Odalys", "Quintrell", 100.0, 0.0), (2020, "A", "T", "X", "Y", 150.0, 0.0),
            (2020, "A", "T", "X", "Z", 100.0, 0.0), (2020, "A", "T", "X", "W", None, 0.0),
            (2021, "A", "T", "X", "Y", 900.0, 0.0)]
    clean = spark.createDataFrame(rows, cols)
    above = payroll.rows_above_cap(clean, payroll.benchmark_by_year(clean))
    assert [(r["savings"],) for r in above.collect()] == [(50.0,)]


def test_size_tiers(spark):
    em = spark.createDataFrame([(f"a{u}", "NY", float(u), float(u), 0.0) for u in (10_000, 10_001, 50_000, 500_000)],
                               "agency string, state string, upt double, miles double, total_emissions double")
    got = {r["agency"]: r["agency_size"] for r in transit.agency_efficiency(em).collect()}
    assert got == {"a10001": "Small", "a50000": "Medium", "a500000": "Large"}


def _slices(spark, rows):
    schema = ("pid long, slice_name string, name string, num_followers long, num_tracks int, "
              "tracks array<struct<pos:int, track_name:string, track_uri:string, album_name:string, "
              "album_uri:string, duration_ms:long, artist_name:string, artist_uri:string>>")
    return spark.createDataFrame(rows, schema)


def test_playlist_rules(spark):
    def t(pos, name, tid):
        return (pos, name, f"media:track:{tid}", "al", "media:album:x", 1000, "ar", "media:artist:y")
    slices = _slices(spark, [(1, "s", "empty", 0, 0, []),
                             (2, "s", "two anchors", 5, 3, [t(0, "Anchor", "a1"), t(1, "Anchor", "a2"), t(2, "X", "x")])])
    tracks = playlists.flatten_playlists(slices)
    assert [(r["playlist_id"], r["playlist_position"]) for r in tracks.orderBy("playlist_position").collect()] == \
        [(2, 1), (2, 2), (2, 3)]
    songs = spark.createDataFrame([("a1", "Anchor", 5, 100.0), ("a2", "Anchor", 5, 100.0), ("x", "X", 5, 110.0),
                                   ("z", "Z", 5, 110.5)], "id string, name string, key int, tempo double")
    by_id = {r["track_id"]: r["count"] for r in playlists.cooccurring_by_id(tracks, songs, ["Anchor"]).collect()}
    assert by_id == {"x": 2}
    by_name = {r["track_name"]: r["count"] for r in playlists.cooccurring_by_name(tracks, ["Anchor"]).collect()}
    assert by_name == {"X": 1}
    near = {(r["anchor_id"], r["id"]) for r in playlists.same_key_tempo(songs, ["Anchor"]).collect()}
    assert ("a1", "x") in near and ("a1", "z") not in near and ("a1", "a2") in near


def test_loudness_gap_is_strict(spark):
    songs = spark.createDataFrame([("a", "Anchor", -5.0, 0.5), ("b", "B", -7.0, 0.5), ("c", "C", -6.5, 0.55)],
                                  "id string, name string, loudness double, energy double")
    assert [r["id"] for r in playlists.similar_loudness(songs, "Anchor").collect()] == ["c"]


def test_genre_share_example(spark):
    enriched = spark.createDataFrame([(2020, 100, "Action, Drama"), (2020, 100, "Action")],
                                     "year int, gross long, genres string")
    got = {r["genre"]: r["share"] for r in boxoffice.genre_share(enriched).collect()}
    assert abs(got["Action"] - 2 / 3) < 1e-12 and abs(got["Drama"] - 1 / 3) < 1e-12


def test_decoy_table_then_county_table(spark):
    # Made-up page: an infobox decoy, then the results table with a two-column party header.
    html = ("<table><tr><th>Summary</th></tr><tr><td>x</td></tr></table>"
            "<table><tr><th>County</th><th colspan='2'>Party A</th></tr><tr><td>Adams</td><td>1</td><td>2</td></tr></table>")
    pages = spark.createDataFrame([(1, html)], "page_id long, html string")
    chosen = choose_tables(html_rows(pages), lambda t: t.rlike("County"), {}, label=True).first()
    assert chosen["_table"] == 1 and chosen["header_label"] == "County"
    assert unique_names(["County", "Party A", "Party A"]) == ["county", "party_a", "party_a_2"]


def test_report_forms_and_alternatives(spark):
    songs = spark.createDataFrame(
        [("a1", "Anchor", "['P']", 5, 100.0), ("a0", "Anchor", "['P']", 5, 150.0), ("b", "Anchor", "['Q']", 5, 101.0),
         ("x", "X", "['P']", 5, 105.0), ("y", "Y", "['Q']", 5, 149.0)],
        "id string, name string, artists string, key int, tempo double")
    every = {(r["anchor_id"], r["id"]) for r in playlists.same_key_tempo(songs, ["Anchor"]).collect()}
    assert ("a1", "x") in every and ("a0", "y") in every and ("a1", "b") in every
    first = {(r["anchor_id"], r["id"]) for r in playlists.same_key_tempo(songs, ["Anchor"], first_only=True).collect()}
    assert first == {("a0", "y")}
    assert {r["id"] for r in playlists.same_artist(songs, ["Anchor"]).collect()} == {"x", "y"}
    assert {r["id"] for r in playlists.same_artist(songs, ["Anchor"], exclude_by="name").collect()} == {"x", "y"}
    agencies = spark.createDataFrame([("A", "NY", 1.0, "Small"), ("A", "NJ", 2.0, "Small"), ("B", "NY", 3.0, "Small")],
                                     "agency string, state string, emissions_per_upt double, agency_size string")
    per_agency = transit.efficiency_awards(agencies, by=["agency"]).where("award = 'lowest_overall'")
    assert sorted((r["agency"], r["state"]) for r in per_agency.collect()) == [("A", "NY"), ("B", "NY")]
    eff = spark.createDataFrame([("A", "NY", 24.2, 0.0)], "agency string, state string, total_miles double, total_emissions double")
    assert abs(transit.emissions_avoided(eff, unit_scale=1).first()["car_emissions"] - 8.89) < 1e-9


def test_enrich_on_request(spark):
    movies = spark.createDataFrame([(2020, "Ash", 10)], "year int, movie string, gross long")
    # Made-up reply whose returned title differs from the requested one.
    lookups = spark.createDataFrame(
        [(1, "Ash", 2020, dt.datetime(2024, 1, 1), 200, '{"Response": "True", "Title": "ASH!", "Year": "2020", "Genre": "Drama"}')],
        "lookup_id long, query_title string, query_year int, requested_at timestamp, http_status int, body string")
    assert boxoffice.enrich_movies(movies, lookups).first()["genres"] is None
    assert boxoffice.enrich_movies(movies, lookups, join_on="request").first()["genres"] == "Drama"


def test_trips_counted_once_per_service_row_on_request(spark):
    service = spark.createDataFrame([(1, "A", "C", "NY", 20_000.0, 100.0)],
                                    "ntd_id long, agency string, city string, state string, upt double, miles double")
    energy = spark.createDataFrame([(1, "A", "MB", "Motor Bus", *([0.0] * 4), 5.0, *([0.0] * 7)),
                                    (1, "A", "LR", "Light Rail", *([0.0] * 5), 3.0, *([0.0] * 6))],
                                   "ntd_id long, agency_name string, mode_code string, mode string, "
                                   + ", ".join(f"{c} double" for c in transit.FUEL_COLUMNS))
    profiles = spark.createDataFrame([], "abbreviation string")
    em = transit.mode_emissions(service, energy, profiles)
    assert em.count() == 2
    assert transit.agency_efficiency(em).first()["total_upt"] == 40_000.0
    assert transit.agency_efficiency(em, service).first()["total_upt"] == 20_000.0


def test_overtime_staffing_rate(spark):
    cols = ("fiscal_year int, agency_name string, title_description string, base_salary double, "
            "ot_hours double, total_ot_paid double, regular_gross_paid double, regular_hours double")
    clean = spark.createDataFrame([(2020, "A", "T", 50000.0, 80.0, 2000.0, 1000.0, 40.0)], cols)
    default = payroll.overtime_staffing(clean).first()
    assert (default["total_employees_needed"], default["total_savings"]) == (2.0, 2000.0 - 2 * 40 * 50000.0)
    hourly = payroll.overtime_staffing(clean, rate=F.col("regular_gross_paid") / F.col("regular_hours")).first()
    assert hourly["total_savings"] == 2000.0 - 2 * 40 * 25.0
