"""Histograms, trends over long series, pay sketches and the grid join, against plain versions."""

import math
import os
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_same_as_sql
from tessera.functions import clean_text
from tessera.operators.joins import grid_join
from tessera.operators.stats import histogram, loess_grid, loess_trend
from tessera.plans import payroll_reports, playlists
from tessera.tables import read_table


def test_histogram_edges_are_decimal(spark):
    values = [0.25, 0.251, 0.15, 0.05, -0.05, -0.051, 0.0, -0.25, 1e-7, 0.30000000000000004, 7.35, None, float("nan")]
    df = spark.createDataFrame([(v, "a") for v in values] + [(0.35, "b")], "x double, g string")
    got = {(r.g, r.bin_number): (r.bin_center, r.row_count, r.share) for r in histogram(df, "x", 0.1, ["g"]).collect()}
    half_down = lambda v: math.ceil((Decimal(repr(v)) - Decimal("0.05")) / Decimal("0.1"))
    want = Counter(half_down(v) for v in values[:-2])
    assert got == {**{("a", b): (float(Decimal(b) / 10), n, n / 11) for b, n in want.items()}, ("b", 3): (0.3, 1, 1.0)}
    assert half_down(0.25) == 2 and half_down(0.251) == 3


@pytest.mark.parametrize("widths", [None, {"energy": 0.25, "seconds": 7.5, "release_year": 10}])
def test_feature_histograms(spark, odd_dir, widths):
    songs, tracks = read_table(spark, odd_dir, "song_catalog"), playlists.flatten_playlists(read_table(spark, odd_dir, "playlist_slices"))
    rows = {"popular": playlists.popular_appearances(tracks, songs).collect(),
            "catalog": songs.withColumn("release_year", F.expr("try_cast(regexp_extract(release_date, '^([0-9]{4})', 1) as int)")).collect()}
    want = Counter()
    for population, found in rows.items():
        for r in found:
            for f, width in {**playlists.BIN_WIDTHS, **(widths or {})}.items():
                value = r.duration_ms / 1000 if f == "seconds" else r[f]
                if value is not None and not math.isnan(value):
                    step = Decimal(str(width))
                    want[population, f, math.ceil((Decimal(repr(float(value))) - step / 2) / step)] += 1
    got = playlists.feature_histograms(tracks, songs, widths).collect()
    assert {(r.population, r.feature, r.bin_number): r.row_count for r in got} == want
    shares = defaultdict(float)
    for r in got:
        shares[r.population, r.feature] += r.share
    assert all(s == pytest.approx(1) for s in shares.values())


@pytest.mark.parametrize("n, span, grid", [(25, 0.75, 80), (200, 0.3, 11), (6, 1.5, 5), (40, 0.1, 7), (1, 0.75, 3)])
def test_trend_over_ranks_equals_the_fit_over_one_array(spark, n, span, grid):
    r = random.Random(n)
    points = spark.createDataFrame([(round(r.gauss(0, 9), 1), r.random() * 50) for _ in range(n)] + [(None, 1.0), (2.0, None)], "x double, y double")
    want, got = (fit(points, "x", "y", span, grid).orderBy("x").collect() for fit in (loess_grid, loess_trend))
    assert len(got) == len(want) == grid
    for a, b in zip(got, want, strict=True):
        assert a.x == pytest.approx(b.x)
        if n > 20 and span > 0.2:  # with fewer points in reach the quadratic may be undetermined
            assert a.y == pytest.approx(b.y, rel=1e-5, abs=1e-5)


def test_trend_without_points(spark):
    assert loess_trend(spark.createDataFrame([], "x double, y double"), "x", "y").count() == 0


def test_energy_trend_spans_the_catalogue(spark, small_dir):
    trend = playlists.run_energy_trend(spark, small_dir).orderBy("loudness").collect()
    low, high = read_table(spark, small_dir, "song_catalog").agg(F.min("loudness"), F.max("loudness")).first()
    assert len(trend) == 80 and trend[0].loudness == pytest.approx(low) and trend[-1].loudness == pytest.approx(high)


def test_quartiles_of_any_span_come_from_summaries(spark, data_root):
    rows = read_table(spark, os.path.join(data_root, "sf0.1"), "payroll_rows")
    summaries = payroll_reports.pay_summaries(rows).cache()
    paid = defaultdict(list)
    for r in rows.select(clean_text("agency_name").alias("a"), "fiscal_year",
                         F.round(F.col("regular_gross_paid") + F.col("total_ot_paid"), 2).alias("pay")).collect():
        if r.pay is not None and not math.isnan(r.pay):
            paid[r.a].append((r.fiscal_year, r.pay))
    for first, last in ((None, None), (2016, 2019), (2020, 2020), (1990, 1991)):
        inside = {a: sorted(p for y, p in found if (first or 0) <= y <= (last or 9999)) for a, found in paid.items()}
        got = {r.agency_name: r for r in payroll_reports.agency_pay_quantiles(summaries, first, last).collect()}
        assert set(got) == {a for a, found in inside.items() if found}
        for a, r in got.items():
            found = inside[a]
            assert (r.n, r.lowest, r.highest) == (len(found), found[0], found[-1]) and r.lowest <= r.q1 <= r.median <= r.q3 <= r.highest
            for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
                assert v in found
                assert sum(x < v for x in found) <= (p + 0.01) * len(found) and sum(x <= v for x in found) >= (p - 0.01) * len(found)


@pytest.mark.parametrize("crowded", [5000, 7])
def test_grid_join_equals_the_plain_filter(spark, crowded):
    r = random.Random(3)
    rows = [(n, r.randrange(3), round(r.gauss(0, 0.4), 2), r.choice([0.5, 0.5, round(r.random(), 1)])) for n in range(260)]
    rows += [(900, 1, None, 0.5), (901, 1, float("nan"), 0.5), (902, None, 0.1, 0.5), (903, 1, 1e9, 0.1), (904, 1, 1e9 + 0.1, 0.1)]
    left, right = (spark.createDataFrame(rows, f"i{s} int, k{s} int, x{s} double, y{s} double") for s in "ab")
    got = sorted((p.ia, p.ib) for p in grid_join(left, right, [("ka", "kb")], [("xa", "xb", 0.1, False), ("ya", "yb", 0.2, True)], crowded).collect())
    known = [p for p in rows if None not in p and not math.isnan(p[2])]
    assert got == sorted((a[0], b[0]) for a in known for b in known if a[1] == b[1] and abs(a[2] - b[2]) <= 0.1 and abs(a[3] - b[3]) < 0.2)


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
def test_mixable_songs_match_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same_as_sql(playlists.run_mixable_songs(spark, data), data, playlists.MIXABLE_SONGS_SQL)


def test_mixable_pairs_are_told_apart_where_they_meet(spark):
    """Songs with several rows give one row per pair, and no pair is moved after the join."""
    r = random.Random(4)
    rows = [(f"s{r.randrange(60):02}", r.randrange(2), r.choice([90.0, 95.5, 101.0]), r.choice([-5.0, -6.5, 0.0, -0.0]), 0.5) for _ in range(200)]
    found = playlists.mixable_songs(spark.createDataFrame(rows, "id string, key int, tempo double, loudness double, energy double"))
    want = defaultdict(lambda: math.inf)
    for a in rows:
        for b in rows:
            if a[0] < b[0] and a[1] == b[1] and abs(a[2] - b[2]) <= 10 and abs(a[3] - b[3]) < 2:
                want[a[0], b[0]] = min(want[a[0], b[0]], abs(a[2] - b[2]))
    assert sorted((p.song_a, p.song_b, p.tempo_gap) for p in found.collect()) == sorted((*pair, gap) for pair, gap in want.items())
    assert "Aggregate" not in found._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]
