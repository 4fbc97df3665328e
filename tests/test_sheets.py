"""Jobs that bring sheets into one form, and page totals against a plain reading of the same pages."""

from __future__ import annotations

import re

import pytest

from sqlcheck import assert_same_as_sql
from tessera.plans import pages, playlists, transit
from test_page_parsers import _cell, _digits, _first_header, _latest, _tables

WITH_SQL = {
    "fuel_use_by_mode": (transit.run_fuel_use_by_mode, transit.FUEL_USE_BY_MODE_SQL),
    "agency_directory": (transit.run_agency_directory, transit.AGENCY_DIRECTORY_SQL),
    "playlist_entries": (playlists.run_playlist_entries, playlists.PLAYLIST_ENTRIES_SQL),
    "song_credits": (playlists.run_song_credits, playlists.SONG_CREDITS_SQL),
}


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
@pytest.mark.parametrize("name", sorted(WITH_SQL))
def test_matches_sql(spark, request, folder, name):
    run, sql = WITH_SQL[name]
    data = request.getfixturevalue(folder)
    assert_same_as_sql(run(spark, data), data, sql)


def grouped(text):
    text = re.sub(r"\[[^\]]*\]", "", text or "").replace(",", "").strip()
    return int(text) if re.fullmatch(r"[+-]?\d+", text) else None


def plain_totals(spark, folder):
    out = {}
    for key, page in _latest(spark, folder, "election").items():
        for _, rows in sorted(_tables(page["html"]).items()):
            label = _first_header(rows, lambda t: re.search("County|Parish|Borough|District", t))
            if label is None:
                continue
            is_total = lambda cells: (_cell(cells, 0) or "").lower().startswith("total")
            for measure, party in (("republican", "Republican"), ("democratic", "Democratic")):
                at = (_first_header(rows, lambda t, party=party: party in t) or (None, None))[1]
                data = [grouped(_cell(c, at)) for header, c in rows if not header and not is_total(c) and _cell(c, 0) != label[0]]
                stated = [grouped(_cell(c, at)) for _, c in rows if is_total(c)]
                out["election", key, measure] = data, stated[-1] if stated else None
            break
    for key, page in _latest(spark, folder, "box_office").items():
        rows = next((rows for _, rows in sorted(_tables(page["html"]).items()) if _first_header(rows, lambda t: "movie" in t.lower())), [])
        at = {word: (_first_header(rows, lambda t, word=word: word in t.lower()) or (None, None))[1] for word in ("gross", "ticket", "genre")}
        if at["gross"] is None:
            continue
        for measure, word, footer in (("gross", "gross", "Total Gross of All Movies"), ("tickets_sold", "ticket", "Total Tickets Sold")):
            data = [_digits(_cell(c, at[word])) for header, c in rows if not header and _cell(c, at["genre"]) not in pages.CHART_FOOTERS]
            stated = [_digits(_cell(c, at[word])) for _, c in rows if _cell(c, at["genre"]) == footer]
            out["box_office", key, measure] = data, stated[-1] if stated else None
    return {k: (sum(n or 0 for n in data), data.count(None), stated, None if stated is None else stated - sum(n or 0 for n in data))
            for k, (data, stated) in out.items()}


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
def test_page_totals(spark, request, folder):
    data = request.getfixturevalue(folder)
    got = {(r.topic, r.page_key, r.measure): (r.extracted, r.unread, r.stated, r.difference) for r in pages.run_reconcile_page_totals(spark, data).collect()}
    assert got == plain_totals(spark, data) and any(stated for _, _, stated, _ in got.values())
