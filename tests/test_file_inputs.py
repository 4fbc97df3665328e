"""File inputs and exports: catalogue CSV, playlist slices, film lookups and the election map."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tessera.plans import boxoffice, elections, playlists
from tessera.session import fresh_path
from tessera.sources.files import scan_csv_by_header
from tessera.sources.html_tables import TableCells
from tessera.tables import read_table


def test_csv_columns_are_found_by_each_files_header(spark, tmp_path):
    # Made-up files with their columns in different order.
    (tmp_path / "a.csv").write_text('id,name,year\n1," a ""q"" \\ ",2000\n2,"line\nbreak",NA\n')
    (tmp_path / "b.csv").write_text('year,id,name\n1999,3,""\n1998,4,NA\n')
    got = {tuple(r) for r in scan_csv_by_header(spark, str(tmp_path), "id long, name string, year int").collect()}
    assert got == {(1, ' a "q" \\ ', 2000), (2, "line\nbreak", None), (3, "", 1999), (4, None, 1998)}


def test_playlist_slices(spark, tmp_path):
    whole = {"info": 1, "playlists": [{"pid": 1, "name": " A ", "tracks": [{"pos": 0}, {"pos": 0}]}, {"pid": 2, "tracks": []}]}
    (tmp_path / "mpd.slice.0-999.json").write_text(json.dumps(whole))
    (tmp_path / "other.json").write_text("{")
    rows = {r.pid: r for r in playlists.read_playlist_files(spark, str(tmp_path)).collect()}
    assert rows[1].name == " A " and len(rows[1].tracks) == 2 and rows[2].tracks == [] and rows[2].name is None
    (tmp_path / "mpd.slice.1000-1999.json").write_text('{"playlists": [{"pid": 3')
    with pytest.raises(Exception, match="(?i)malformed|parse"):
        playlists.read_playlist_files(spark, str(tmp_path)).collect()


def test_lookups_ask_only_for_pairs_without_an_answer(spark):
    films = spark.createDataFrame([("A & B", 2001), ("A & B", 2001), ("down", 2002)], "movie string, year int")
    landing = fresh_path(spark, "lookup_test")

    def service(url):  # made-up replies: one film's request fails
        return (503, None) if "down" in url else (200, url)

    def recovered(url):
        return 200, "later"

    first = {r.query_title: r for r in boxoffice.answer_requests(films, service, landing, "https://films.invalid/").collect()}
    assert first["A & B"].body.endswith("t=A+%26+B&y=2001") and first["down"].http_status == 503
    again = {r.query_title: r.body for r in boxoffice.answer_requests(films, recovered, landing, "https://films.invalid/").collect()}
    assert again == {"A & B": first["A & B"].body, "down": "later"}


def test_election_map_round_trip(spark, odd_dir):
    shapes = read_table(spark, odd_dir, "county_shapes")
    got = elections.run_export_election_map(spark, odd_dir)
    assert got.select("county_id", "geometry").exceptAll(shapes.select("county_id", "geometry")).isEmpty()
    assert got.count() == shapes.count() and got.where(F.col("crs") != "EPSG:4326").isEmpty()
    want = elections.share_swing(elections._cv(spark, odd_dir), shapes, box=(-1e9, 1e9, -1e9, 1e9)).select("county_id", "swing")
    assert dict(map(tuple, want.collect())) == {r.county_id: r.swing for r in got.where("swing is not null").collect()}


def test_long_row_spans_cost_one_record_each():
    parser = TableCells()
    parser.feed("<table><tr><td rowspan=99999999 colspan=3>a</td><td>b</td></tr><tr><td>c</td></tr><tr><td rowspan=2>d</td></tr></table>")
    assert sorted(c[1:3] + c[4:] for c in parser.finish()) == [
        (0, 0, "a"), (0, 1, "a"), (0, 2, "a"), (0, 3, "b"), (1, 0, "a"), (1, 1, "a"), (1, 2, "a"), (1, 3, "c"),
        (2, 0, "a"), (2, 1, "a"), (2, 2, "a"), (2, 3, "d")]
