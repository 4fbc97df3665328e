"""The nearest-neighbour join against comparing every two rows."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tessera.operators import neighbours
from tessera.plans import playlists
from tessera.tables import read_table

ROWS = "id string, group int, at array<double>"


def plain_nearest(queries, points, k):
    gaps = defaultdict(dict)
    for a, g, x in queries:
        gaps[a]
        for b, h, y in points:
            if a != b and g == h:
                gap = round(math.sqrt(sum((p - q) ** 2 for p, q in zip(x, y, strict=True))), 9)
                gaps[a][b] = min(gap, gaps[a].get(b, gap))
    return {a: sorted((gap, b) for b, gap in found.items())[:k] for a, found in gaps.items() if found}


def found_nearest(spark, queries, points, k):
    got = defaultdict(list)
    result = neighbours.nearest_join(spark.createDataFrame(queries, ROWS).repartition(3), spark.createDataFrame(points, ROWS).repartition(3), k)
    for r in result.orderBy("id", "place").collect():
        got[r.id].append((r.distance, r.other))
        assert r.place == len(got[r.id])
    return got


@pytest.mark.parametrize("k, parts", [(5, 10_000), (1, 10_000), (20, 40)])
def test_join_equals_the_plain_version(spark, monkeypatch, k, parts):
    monkeypatch.setattr(neighbours, "POINTS", parts)
    monkeypatch.setattr(neighbours, "QUERIES", parts)
    r = np.random.default_rng(k)
    rows = [(f"s{r.integers(700)}", int(g), (r.normal(g, 0.2, 3).round(2)).tolist()) for g in r.choice(4, 900, p=[0.8, 0.1, 0.09, 0.01])]
    rows += [("same", 0, [0.5, 0.5, 0.5])] + [(f"crowd{n}", 0, [0.5, 0.5, 0.5]) for n in range(150)] + [("alone", 77, [0.0, 0.0, 0.0])]
    queries = [(a, g, [x + 0.01 for x in at]) for a, g, at in rows]
    assert found_nearest(spark, queries, rows, k) == plain_nearest(queries, rows, k)


def test_groups_without_pivots_are_searched_whole(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "GROUPS", 1)
    r = np.random.default_rng(1)
    rows = [(f"s{n}", n % 5, r.random(2).tolist()) for n in range(200)]
    assert found_nearest(spark, rows, rows, 3) == plain_nearest(rows, rows, 3)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_nearest_songs(spark, request, folder):
    songs = read_table(spark, request.getfixturevalue(folder), "song_catalog").limit(1500).cache()
    features = playlists.SIMILARITY_FEATURES
    rows = [(r.id, r.year, [r[f] for f in features]) for r in songs.collect()]
    known = lambda x: x is not None and not math.isnan(x)
    low, high = ([pick(at[f] for *_, at in rows if known(at[f])) for f in range(4)] for pick in (min, max))
    rows = [r for r in rows if r[1] is not None and all(map(known, r[2]))]
    points = [(a, g, [(x - lo) / (hi - lo) for x, lo, hi in zip(at, low, high, strict=True)]) for a, g, at in rows]
    got = defaultdict(list)
    for r in playlists.nearest_songs(songs).orderBy("song_id", "rank_position").collect():
        got[r.song_id].append((r.distance, r.neighbour_id))
    assert got == plain_nearest(rows, points, 20)
    assert playlists.nearest_songs(songs.limit(0)).count() == 0


def test_only_points_within_reach_are_passed_on(spark, monkeypatch):
    """Cells must not each answer with k points of their own, however far these are."""
    passed = spark.sparkContext.accumulator(0)
    search = neighbours._search

    def counted(k):
        def run(table):
            found = search(k)(table)
            passed.add(found.num_rows)
            return found
        return run

    monkeypatch.setattr(neighbours, "_search", counted)
    r = np.random.default_rng(3)
    rows = [(f"s{n}", 0, r.random(2).tolist()) for n in range(3000)]
    assert neighbours.nearest_join(spark.createDataFrame(rows, ROWS), spark.createDataFrame(rows, ROWS), 10).count() == 30_000
    assert passed.value < 2.5 * 30_000
