"""Box-office queries against a brute-force computation in plain Python over the same rows."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict

import pytest

from tessera.plans import boxoffice
from tessera.tables import read_table
from test_page_parsers import _norm, brute_yearly_charts


def brute_replies(spark, folder):
    latest = {}
    for r in read_table(spark, folder, "movie_lookups").collect():
        if r["http_status"] != 200 or r["body"] is None:
            continue
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        if body.get("Response") != "True":
            continue
        k = (r["query_title"], r["query_year"])
        if k not in latest or (r["requested_at"], r["lookup_id"]) > latest[k][0]:
            latest[k] = ((r["requested_at"], r["lookup_id"]), body)

    def na(v):
        return None if v is None or str(v).strip() == "N/A" else str(v)

    out = []
    for _, body in latest.values():
        year = re.search(r"[0-9]{4}", na(body.get("Year")) or "")
        score = (na(body.get("imdbRating")) or "").strip()
        runtime = re.search(r"-?[0-9][0-9,]*(\.[0-9]+)?", na(body.get("Runtime")) or "")
        box = re.sub(r"[^0-9]", "", na(body.get("BoxOffice")) or "")
        out.append({"title": na(body.get("Title")), "year": int(year.group(0)) if year else None,
                    "genres": na(body.get("Genre")), "rated": na(body.get("Rated")),
                    "score": float(score) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", score) else None,
                    "runtime": int(float(runtime.group(0).replace(",", ""))) if runtime else None,
                    "box_office": int(box) if box else None})
    return out


_ENRICHED: dict = {}


def brute_enriched(spark, folder):
    if folder not in _ENRICHED:
        _ENRICHED[folder] = _brute_enriched(spark, folder)
    return _ENRICHED[folder]


def _brute_enriched(spark, folder):
    by_key = defaultdict(list)
    for r in brute_replies(spark, folder):
        by_key[(r["title"], r["year"])].append(r)
    out = []
    for year, movie, _, _, gross, _, _ in brute_yearly_charts(spark, folder):
        matches = by_key.get((movie, year)) or [None]
        for m in matches:
            out.append((year, movie, gross, *(None if m is None else m[k] for k in
                                              ("genres", "rated", "score", "runtime", "box_office"))))
    return out


def brute_genre_share(enriched):
    per = defaultdict(int)
    for year, _, gross, genres, *_ in enriched:
        if genres is None or gross is None:
            continue
        for g in (piece.strip() for piece in genres.split(",")):
            if g:
                per[(year, g)] += gross
    totals = defaultdict(int)
    for (year, _), v in per.items():
        totals[year] += v
    return [(y, g, v, v / totals[y] if totals[y] else None) for (y, g), v in per.items()]


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_enrich_movies(spark, folder):
    got = boxoffice.run_enrich_movies(spark, folder).collect()
    assert _norm(got) == _norm(brute_enriched(spark, folder))


def test_genre_share_and_concentration(spark, folder):
    shares = brute_genre_share(brute_enriched(spark, folder))
    assert _norm(boxoffice.run_genre_share(spark, folder).collect()) == _norm(shares)
    by_year = defaultdict(list)
    for y, _, _, s in shares:
        if s is not None:
            by_year[y].append(s)
    want = []
    for y, xs in by_year.items():
        xs.sort()
        n, total = len(xs), sum(xs)
        want.append((y, n, sum((2 * i - n - 1) * x for i, x in enumerate(xs, start=1)) / (n * total) if total else 0.0))
    assert _norm(boxoffice.run_genre_concentration(spark, folder).collect()) == _norm(want)


def test_rating_mix_and_runtime(spark, folder):
    enriched = brute_enriched(spark, folder)
    films = defaultdict(int)
    for year, _, _, _, rated, *_ in enriched:
        if rated is not None:
            films[(year, rated)] += 1
    per_year = defaultdict(int)
    for (y, _), n in films.items():
        per_year[y] += n
    want = [(y, r, n, n / per_year[y]) for (y, r), n in films.items()]
    assert _norm(boxoffice.run_rating_mix(spark, folder).collect()) == _norm(want)
    runs = defaultdict(list)
    for year, *_, runtime, _ in enriched:
        if runtime is not None:
            runs[year].append(runtime)
    want = [(y, len(v), sum(v) / len(v)) for y, v in runs.items()]
    assert _norm(boxoffice.run_runtime_trend(spark, folder).collect()) == _norm(want)


def test_score_vs_gross(spark, folder):
    pts = [(s, b) for *_, s, _, b in brute_enriched(spark, folder) if s is not None and b is not None]
    n = len(pts)
    row = boxoffice.run_score_vs_gross(spark, folder).first()
    assert row["n"] == n
    if n >= 2:
        mx, my = sum(p[0] for p in pts) / n, sum(p[1] for p in pts) / n
        sxx = sum((p[0] - mx) ** 2 for p in pts)
        sxy = sum((p[0] - mx) * (p[1] - my) for p in pts)
        if sxx > 0:
            assert math.isclose(row["slope"], sxy / sxx, rel_tol=1e-9)
            assert math.isclose(row["intercept"], my - sxy / sxx * mx, rel_tol=1e-9, abs_tol=1e-6)


def test_chart_shares_sum_to_one(spark, folder):
    sums = defaultdict(float)
    for r in boxoffice.run_chart_genre_share(spark, folder).collect():
        if r["share"] is not None:
            sums[r["year"]] += r["share"]
    assert all(math.isclose(v, 1.0) for v in sums.values())


def test_lookups_fetched_once_per_pair_and_joinable(spark, data_root):
    import json as _json
    import urllib.parse

    from tessera.session import fresh_path

    folder = f"{data_root}/odd"

    def fetch(url):
        # Made-up metadata service (the apikey below is a placeholder): every title gets one genre,
        # titles starting with "The" are not found.
        q = urllib.parse.parse_qs(urllib.parse.urlparse(url).query)
        title, year = q["t"][0], q["y"][0]
        if title.startswith("The"):
            return 404, None
        return 200, _json.dumps({"Response": "True", "Title": title, "Year": year, "Genre": "Drama",
                                 "Rated": "PG", "Runtime": "100 min", "imdbRating": "7.0", "BoxOffice": "N/A"})

    charts = boxoffice.run_yearly_charts(spark, folder)
    requests = charts.select("movie", "year")
    landing = fresh_path(spark, "lookups_test")
    replies = boxoffice.fetch_lookups(requests, fetch, landing, "https://example.org/", {"apikey": "KEY"})
    pairs = requests.where("movie IS NOT NULL AND year IS NOT NULL").distinct().count()
    assert replies.count() == pairs
    again = boxoffice.fetch_lookups(requests, fetch, landing, "https://example.org/")
    failed = replies.where("http_status <> 200").count()
    assert again.count() == pairs + failed
    enriched = boxoffice.enrich_movies(charts, again)
    matched = enriched.where("genres = 'Drama'").select("movie").distinct().count()
    assert matched == charts.where("movie IS NOT NULL AND NOT movie LIKE 'The%'").select("movie").distinct().count()
