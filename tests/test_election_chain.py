"""Election queries against a brute-force computation in plain Python over the same rows."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict

import pytest

from tessera.plans import elections
from tessera.tables import read_table
from test_page_parsers import _norm, brute_county_results

_WORD = re.compile(r"[\w']", re.UNICODE)


def title(text):
    if text is None:
        return None
    text = text.strip()
    out, prev_word = [], False
    for ch in text.lower():
        is_word = ch == "'" or ch.isalnum() or unicodedata.category(ch).startswith("M")
        out.append(ch.upper() if is_word and not prev_word else ch)
        prev_word = is_word
    return "".join(out)


def votes(text):
    t = re.sub(r"[,\s]", "", text or "")
    return int(t) if re.fullmatch(r"[0-9]+", t) else None


def brute_clean_votes(results):
    sums = {}
    for _, state, year, label, _, county, rep, dem in results:
        cell = (county or "").strip()
        if county is not None and (cell == label or cell.lower().startswith("total")):
            continue
        name = re.sub(r"\[[^\]]*\]", "", county) if county is not None else None
        if name is not None:
            name = re.sub(r"(?i) (county|parish|borough)$", "", name.strip())
        key = (state, year, title(name))
        r, d = votes(rep), votes(dem)
        cur = sums.setdefault(key, [None, None])
        if r is not None:
            cur[0] = (cur[0] or 0) + r
        if d is not None:
            cur[1] = (cur[1] or 0) + d
    return [(*k, v[0], v[1]) for k, v in sums.items()]


_CACHE: dict = {}


def brute_county_votes(spark, folder):
    if folder in _CACHE:
        return _CACHE[folder]
    cleaned = {(title(s), y, c): (r, d) for s, y, c, r, d in brute_clean_votes(brute_county_results(spark, folder))}
    shapes = read_table(spark, folder, "county_shapes").collect()
    seen = defaultdict(int)
    for s in shapes:
        seen[(title(s["name"]), title(s["state_name"]))] += 1
    out = []
    for s in shapes:
        county, state = title(s["name"]), title(s["state_name"])
        for year in (2020, 2024):
            r, d = cleaned.get((state, year, county), (None, None))
            out.append((s["county_id"], county, state, year, r, d, seen[(county, state)] > 1))
    _CACHE[folder] = (out, {s["county_id"]: s for s in shapes})
    return _CACHE[folder]


def top_ties(rows, key, largest=True):
    vals = [key(r) for r in rows if key(r) is not None]
    if not vals:
        return []
    best = max(vals) if largest else min(vals)
    return [r for r in rows if key(r) == best]


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_clean_votes(spark, folder):
    want = brute_clean_votes(brute_county_results(spark, folder))
    assert _norm(elections.run_clean_votes(spark, folder).collect()) == _norm(want)


def test_county_votes(spark, folder):
    cv, _ = brute_county_votes(spark, folder)
    assert _norm(elections.run_county_votes(spark, folder).collect()) == _norm(cv)


def test_tops_and_shifts(spark, folder):
    cv, shapes = brute_county_votes(spark, folder)
    y24 = [r for r in cv if r[3] == 2024]
    want = [(r[0], r[1], r[2], r[4]) for r in top_ties(y24, lambda r: r[4])]
    assert _norm(elections.run_top_county_votes(spark, folder).collect()) == _norm(want)

    def share(r, party):
        v = r[4] if party == "republican" else r[5]
        if v is None or r[4] is None or r[5] is None or r[4] + r[5] == 0:
            return None
        return v / (r[4] + r[5])
    y20 = [r for r in cv if r[3] == 2020]
    want = [(r[0], r[1], r[2], share(r, "democratic")) for r in top_ties(y20, lambda r: share(r, "democratic"))]
    assert _norm(elections.run_top_county_share(spark, folder).collect()) == _norm(want)

    by_id = defaultdict(dict)
    for r in cv:
        by_id[r[0]][r[3]] = r
    shifts = []
    for cid, years in by_id.items():
        a, b = years[2020][4], years[2024][4]
        shifts.append((cid, years[2020][1], years[2020][2], None if a is None or b is None else b - a))
    assert _norm(elections.run_county_vote_shift(spark, folder).collect()) == _norm(top_ties(shifts, lambda r: r[3]))

    states = defaultdict(int)
    for cid, years in by_id.items():
        a, b = years[2020][4], years[2024][4]
        if a is not None and b is not None:
            states[years[2020][2]] += b - a
    want = top_ties(list(states.items()), lambda r: r[1], largest=False)
    assert _norm(elections.run_state_vote_shift(spark, folder).collect()) == _norm(want)

    def total(r):
        return None if r[4] is None or r[5] is None else r[4] + r[5]
    changes = []
    for cid, years in by_id.items():
        a, b = total(years[2020]), total(years[2024])
        changes.append((cid, years[2020][1], years[2020][2], None if a is None or b is None else b - a))
    assert _norm(elections.run_turnout_change(spark, folder).collect()) == _norm(top_ties(changes, lambda r: r[3]))

    dens = []
    for r in y20:
        land = shapes[r[0]]["aland"]
        t = total(r)
        dens.append((r[0], r[1], r[2], None if t is None or land is None or land <= 0 else t / land))
    assert _norm(elections.run_voter_density(spark, folder).collect()) == _norm(top_ties(dens, lambda r: r[3]))


def test_share_swing(spark, folder):
    cv, shapes = brute_county_votes(spark, folder)
    by_id = defaultdict(dict)
    for r in cv:
        by_id[r[0]][r[3]] = r

    def share(r):
        if r[4] is None or r[5] is None or r[4] + r[5] == 0:
            return None
        return r[4] / (r[4] + r[5])
    want = []
    for cid, years in by_id.items():
        a, b = share(years[2020]), share(years[2024])
        if a is None or b is None:
            continue
        pts = [p for poly in shapes[cid]["geometry"] for ring in poly for p in ring]
        xs, ys = [p["x"] for p in pts], [p["y"] for p in pts]
        if min(xs) <= -66 and max(xs) >= -125 and min(ys) <= 50 and max(ys) >= 24:
            want.append((cid, years[2020][1], years[2020][2], 100 * (b - a)))
    got = [tuple(r)[:4] for r in elections.run_share_swing(spark, folder).collect()]
    assert _norm(got) == _norm(want)
