"""Small downstream queries against plain-Python computations over their inputs."""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from tessera.plans import boxoffice, playlists, transit
from tessera.tables import read_table
from test_boxoffice import brute_enriched, brute_genre_share
from test_page_parsers import _norm, brute_energy_profiles, brute_yearly_charts


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _fmt(v, digits, prefix=""):
    if v is None:
        return None
    q = Decimal(v).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_EVEN)
    sign = "-" if q < 0 else ""
    return f"{sign}{prefix}{abs(q):,.{digits}f}"


def test_profile_queries(spark, folder):
    prof = brute_energy_profiles(spark, folder)
    ranked = sorted(prof, key=lambda r: (r[2] is None, -(r[2] or 0), r[0]))
    want = [(i, r[0], _fmt(r[2], 2), r[3], _fmt(r[4], 2, "$"), _fmt(r[5], 0)) for i, r in enumerate(ranked, start=1)]
    assert _norm(transit.run_state_profile_report(spark, folder).collect()) == _norm(want)

    num = sum(r[2] * r[5] for r in prof if r[2] is not None and r[5] is not None)
    den = sum(r[5] for r in prof if r[5] is not None)
    row = transit.run_national_intensity(spark, folder).first()
    assert row["states"] == len(prof)
    assert (row["co2_mwh_weighted"] is None and not den) or math.isclose(row["co2_mwh_weighted"], num / den)

    counts = defaultdict(int)
    for r in prof:
        if r[3] is not None:
            counts[r[3]] += 1
    if counts:
        rare = min(counts.items(), key=lambda kv: (kv[1], kv[0]))
        want = [(r[0], r[3], r[4], rare[1]) for r in prof if r[3] == rare[0]]
        assert _norm(transit.run_rarest_source(spark, folder).collect()) == _norm(want)

    def leader(i):
        cands = [r for r in prof if r[i] is not None]
        return min(cands, key=lambda r: (-r[i], r[0])) if cands else None
    want = [(m, leader(i)[0], leader(i)[i]) for m, i in (("most_expensive", 4), ("dirtiest", 2)) if leader(i)]
    assert _norm(transit.run_state_extremes(spark, folder).collect()) == _norm(want)


def test_lookup_requests_and_months(spark, folder):
    charts = brute_yearly_charts(spark, folder)
    done = {(r["query_title"], r["query_year"]) for r in read_table(spark, folder, "movie_lookups").collect()
            if r["http_status"] == 200}
    want = {(m, y) for y, m, *_ in charts if m is not None and y is not None} - done
    assert _norm(boxoffice.run_lookup_requests(spark, folder).collect()) == _norm(want)

    months = defaultdict(list)
    for _, _, _, _, gross, _, rel in charts:
        if rel is not None and gross is not None:
            months[rel.month].append(gross)
    labels = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
    want = [(m, labels[m - 1], len(v), sum(v) / len(v)) for m, v in months.items()]
    assert _norm(boxoffice.run_monthly_gross(spark, folder).collect()) == _norm(want)


def test_top_genres(spark, folder):
    shares = brute_genre_share(brute_enriched(spark, folder))
    per = defaultdict(list)
    for _, g, _, s in shares:
        if s is not None:
            per[g].append(s)
    means = {g: sum(v) / len(v) for g, v in per.items()}
    ranks = {g: 1 + sum(1 for x in means.values() if x > m) for g, m in means.items()}
    keep = {g for g, r in ranks.items() if r <= 6}
    want = [(y, g, s, means[g]) for y, g, _, s in shares if g in keep]
    assert _norm(boxoffice.run_top_genres(spark, folder).collect()) == _norm(want)


def test_chosen_song_profiles(spark, folder):
    songs = read_table(spark, folder, "song_catalog")
    ids = spark.createDataFrame([(r["id"],) for r in songs.limit(7).collect()] + [("missing-id",)], "id string")
    chosen = {r["id"] for r in ids.collect()}
    rows = [r for r in songs.collect() if r["id"] in chosen]
    feats = ["danceability", "energy", "valence", "tempo", "acousticness"]

    def label(p):
        return None if p is None else ("Popular" if p >= 50 else "Less popular")
    want = [(r["id"], r["name"], label(r["popularity"]), f, None if r[f] is None else float(r[f]))
            for r in rows for f in feats]
    assert _norm(playlists.playlist_profile(songs, ids).collect()) == _norm(want)

    best = {}
    for r in rows:
        k = (-(r["popularity"] if r["popularity"] is not None else -1), r["name"] is None, r["name"] or "")
        if r["id"] not in best or k < best[r["id"]][0]:
            best[r["id"]] = (k, r)
    one = sorted((v[1] for v in best.values()), key=lambda r: (r["energy"] is None, -(r["energy"] or 0), r["id"]))
    want = [(i, r["id"], r["name"], f, float(r[f])) for i, r in enumerate(one, start=1) for f in feats
            if r[f] is not None]
    assert _norm(playlists.sequence_playlist(songs, ids).collect()) == _norm(want)


def test_ingest_audit(spark, folder):
    from test_page_parsers import brute_county_results
    from tessera.plans import pages
    raw = read_table(spark, folder, "scraped_pages").collect()
    attempts, failures = defaultdict(int), defaultdict(int)
    for r in raw:
        attempts[(r["topic"], r["page_key"])] += 1
        failures[(r["topic"], r["page_key"])] += int(r["http_status"] != 200 or r["html"] is None)
    per_page = defaultdict(int)
    for row in brute_county_results(spark, folder):
        per_page[row[0]] += 1
    latest = {}
    for r in raw:
        if r["http_status"] == 200 and r["html"] is not None:
            k = (r["topic"], r["page_key"])
            if k not in latest or (r["fetched_at"], r["page_id"]) > (latest[k]["fetched_at"], latest[k]["page_id"]):
                latest[k] = r
    charts = defaultdict(int)
    for y, *_ in brute_yearly_charts(spark, folder):
        charts[y] += 1
    profiled = {r[0].replace(" ", "").lower() for r in brute_energy_profiles(spark, folder)}
    want = []
    for k in attempts:
        n = 0
        if k in latest:
            topic, key = k
            if topic == "election":
                n = per_page[latest[k]["page_id"]]
            elif topic == "box_office":
                n = charts[int(key.split("/")[0])]
            elif topic == "energy":
                n = int(key in profiled)
        want.append((k[0], k[1], attempts[k], failures[k], n > 0, n))
    assert _norm(pages.run_page_ingest_audit(spark, folder).collect()) == _norm(want)


def test_ticket_trend_matches_direct_fit(spark, folder):
    import numpy as np
    tickets = defaultdict(int)
    for y, _, _, _, _, t, _ in brute_yearly_charts(spark, folder):
        if t is not None:
            tickets[y] += t
    xs = np.array(sorted(tickets), dtype=float)
    ys = np.array([tickets[int(x)] for x in xs], dtype=float)
    rows = boxoffice.run_ticket_trend(spark, folder).collect()
    points = sorted((r["x"], r["y"]) for r in rows if r["kind"] == "point")
    assert points == [(float(x), float(y)) for x, y in zip(xs, ys)]
    trend = sorted((r["x"], r["y"]) for r in rows if r["kind"] == "trend")
    assert len(trend) == 80
    q = max(int(np.floor(0.75 * len(xs))), 1)
    for gx, gy in trend:
        d = np.abs(xs - gx)
        big_d = np.sort(d)[q - 1]
        w = np.where(d < big_d, (1 - (d / big_d) ** 3) ** 3, 0.0) if big_d > 0 else (d == 0).astype(float)
        basis = np.vstack([np.ones_like(xs), xs - gx, (xs - gx) ** 2]).T
        lhs = basis.T @ (basis * w[:, None])
        if abs(np.linalg.det(lhs)) < 1e-9 * max(1.0, np.abs(lhs).max()) ** 3:
            continue
        coef = np.linalg.solve(lhs, basis.T @ (w * ys))
        assert math.isclose(gy, coef[0], rel_tol=1e-6, abs_tol=1e-3), (gx, gy, coef[0])
