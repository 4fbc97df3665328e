"""Page parsers against a brute-force reading of the same pages in plain Python.

The pages are decoded with the cell decoder (tested on its own in test_pages.py); table choice,
column lookup and value parsing are then redone here row by row, following the rules the jobs
document, and compared with the Spark results.
"""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest

from tessera.plans import boxoffice, elections, pages
from tessera.sources.html_tables import page_rows
from tessera.tables import read_table


def _latest(spark, folder, topic):
    rows = read_table(spark, folder, "scraped_pages").where(f"topic = '{topic}'").collect()
    best = {}
    for r in rows:
        if r["http_status"] != 200 or r["html"] is None:
            continue
        k = r["page_key"]
        if k not in best or (r["fetched_at"], r["page_id"]) > (best[k]["fetched_at"], best[k]["page_id"]):
            best[k] = r
    return best


def _tables(html):
    """table index -> list of (header_row, cells) in row order."""
    out = {}
    for t, _, header_row, cells in page_rows(html):
        out.setdefault(t, []).append((header_row, cells))
    return out


def _first_header(rows, test):
    """(label, position) of the first header cell, in row then column order, passing ``test``."""
    for header_row, cells in rows:
        if not header_row:
            continue
        for i, c in enumerate(cells):
            if c is not None and test(c[1]):
                return c[1], i
    return None


def _cell(cells, pos):
    if pos is None or pos >= len(cells) or cells[pos] is None:
        return None
    return cells[pos][1]


def brute_county_results(spark, folder):
    out = []
    for key, page in _latest(spark, folder, "election").items():
        state, year = key.split("/")[0].replace("_", " "), int(key.split("/")[1])
        for _, rows in sorted(_tables(page["html"]).items()):
            hit = _first_header(rows, lambda t: re.search("County|Parish|Borough|District", t))
            if hit is None:
                continue
            rep = _first_header(rows, lambda t: "Republican" in t)
            dem = _first_header(rows, lambda t: "Democratic" in t)
            body = [cells for header_row, cells in rows if not header_row]
            for n, cells in enumerate(body, start=1):
                out.append((page["page_id"], state, year, hit[0], n, _cell(cells, 0),
                            _cell(cells, rep and rep[1]), _cell(cells, dem and dem[1])))
            break
    return out


def _digits(text):
    d = re.sub(r"[^0-9]", "", text or "")
    return int(d) if d else None


def _date(text):
    text = (text or "").strip()
    for fmt in ("%b %d, %Y", "%m/%d/%Y", "%d/%m/%Y"):
        try:
            return datetime.strptime(text, fmt).date()
        except ValueError:
            pass
    return None


def brute_yearly_charts(spark, folder):
    out = []
    for key, page in _latest(spark, folder, "box_office").items():
        year = int(key.split("/")[0])
        tables = _tables(page["html"])
        chosen = next((rows for _, rows in sorted(tables.items())
                       if _first_header(rows, lambda t: "movie" in t.lower())), None)
        if chosen is None:
            continue
        pos = {name: (_first_header(chosen, test) or (None, None))[1] for name, test in {
            "movie": lambda t: "movie" in t.lower(), "gross": lambda t: "gross" in t.lower(),
            "genre": lambda t: "genre" in t.lower(), "mpaa": lambda t: "mpaa" in t.lower(),
            "tickets": lambda t: "ticket" in t.lower(),
            "release": lambda t: "release" in t.lower() or "date" in t.lower()}.items()}
        if pos["gross"] is None:
            continue
        for header_row, cells in chosen:
            if header_row:
                continue
            genre = _cell(cells, pos["genre"])
            if genre in boxoffice.pagedata.CHART_FOOTERS:
                continue
            out.append((year, _cell(cells, pos["movie"]), genre, _cell(cells, pos["mpaa"]),
                        _digits(_cell(cells, pos["gross"])), _digits(_cell(cells, pos["tickets"])),
                        _date(_cell(cells, pos["release"]))))
    return out


def brute_energy_profiles(spark, folder):
    states = {r["state"].replace(" ", "").lower(): (r["state"], r["abbreviation"])
              for r in read_table(spark, folder, "state_codes").collect()}
    out = []
    for key, page in _latest(spark, folder, "energy").items():
        if key not in states:
            continue
        tables = _tables(page["html"])
        rows = tables.get(0, [])
        item = _first_header(rows, lambda t: t.lower() == "item")
        if item is None:
            continue
        value = _first_header(rows, lambda t: t.lower() == "value")
        rank = _first_header(rows, lambda t: t.lower() in ("rank", "u.s. rank"))
        found = {}
        for header_row, cells in rows:
            if header_row:
                continue
            name = (_cell(cells, item[1]) or "").strip().lower()
            found.setdefault(name, (_cell(cells, value and value[1]), _cell(cells, rank and rank[1])))

        def num(text):
            t = (text or "").strip().replace(",", "")
            return float(t) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) else None
        co2 = num(found.get("carbon dioxide (lbs/mwh)", (None, None))[0])
        price = num(found.get("average retail price (cents/kwh)", (None, None))[0])
        gen = num(found.get("net generation (megawatthours)", (None, None))[0])
        source = found.get("primary energy source", (None, None))[1]
        out.append((*states[key], co2, source, None if price is None else price * 10, gen))
    return out


def _norm(rows):
    def fix(v):
        if isinstance(v, float):
            return round(v, 6)
        if isinstance(v, datetime):
            return v.date()
        return v
    return sorted((tuple(fix(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_county_results(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = elections.run_county_results(spark, d).collect()
    assert _norm(got) == _norm(brute_county_results(spark, d))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_yearly_charts(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = boxoffice.run_yearly_charts(spark, d).collect()
    assert _norm(got) == _norm(brute_yearly_charts(spark, d))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_energy_profiles(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    from tessera.plans import transit
    got = transit.run_state_energy_profiles(spark, d).collect()
    assert _norm(got) == _norm(brute_energy_profiles(spark, d))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_missing_tables_and_profiles(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    def state_year(k):
        return k.split("/")[0].replace("_", " "), int(k.split("/")[1])
    latest = _latest(spark, d, "election")
    with_table = {state_year(k) for k, p in latest.items()
                  if any(_first_header(rows, lambda t: re.search("County|Parish|Borough|District", t))
                         for rows in _tables(p["html"]).values())}
    got = {tuple(r) for r in pages.run_county_tables_missing(spark, d).collect()}
    assert got == {state_year(k) for k in latest} - with_table
    years = {int(k.split("/")[0]) for k in _latest(spark, d, "box_office")}
    with_chart = {r[0] for r in brute_yearly_charts(spark, d)}
    got_years = {r[0] for r in pages.run_chart_years_missing(spark, d).collect()}
    assert not (got_years & with_chart) and got_years <= years
    profiled = {r[0] for r in brute_energy_profiles(spark, d)}
    states = {r["state"] for r in read_table(spark, d, "state_codes").collect()}
    assert {r["state"] for r in pages.run_states_without_profile(spark, d).collect()} == states - profiled
