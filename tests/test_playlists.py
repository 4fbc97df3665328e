"""Playlist analyses compared with their plain-SQL statements, plus rule-level checks."""

from __future__ import annotations

import pytest

from tessera.operators.joins import band_join, partners_within
from tessera.plans import playlists
from sqlcheck import assert_same_as_sql

WITH_SQL = {
    "flatten_playlists": (playlists.run_flatten_playlists, playlists.FLATTEN_PLAYLISTS_SQL),
    "catalog_counts": (playlists.run_catalog_counts, playlists.CATALOG_COUNTS_SQL),
    "top_tracks": (playlists.run_top_tracks, playlists.TOP_TRACKS_SQL),
    "top_uncatalogued": (playlists.run_top_uncatalogued, playlists.TOP_UNCATALOGUED_SQL),
    "most_danceable": (playlists.run_most_danceable, playlists.MOST_DANCEABLE_SQL),
    "longest_playlist": (playlists.run_longest_playlist, playlists.LONGEST_PLAYLIST_SQL),
    "most_followed": (playlists.run_most_followed, playlists.MOST_FOLLOWED_SQL),
    "popularity_vs_plays": (playlists.run_popularity_vs_plays, playlists.POPULARITY_VS_PLAYS_SQL),
    "popular_appearances": (playlists.run_popular_appearances, playlists.POPULAR_APPEARANCES_SQL),
    "popular_distributions": (playlists.run_popular_distributions, playlists.POPULAR_DISTRIBUTIONS_SQL),
    "popular_danceability_by_year": (playlists.run_popular_danceability_by_year,
                                     playlists.POPULAR_DANCEABILITY_BY_YEAR_SQL),
    "feature_trends": (playlists.run_feature_trends, playlists.FEATURE_TRENDS_SQL),
    "cooccurring_by_id": (playlists.run_cooccurring_by_id, playlists.COOCCURRING_BY_ID_SQL),
    "cooccurring_by_name": (playlists.run_cooccurring_by_name, playlists.COOCCURRING_BY_NAME_SQL),
    "same_key_tempo": (playlists.run_same_key_tempo, playlists.SAME_KEY_TEMPO_SQL),
    "same_artist": (playlists.run_same_artist, playlists.SAME_ARTIST_SQL),
    "similar_features": (playlists.run_similar_features, playlists.SIMILAR_FEATURES_SQL),
    "similar_loudness": (playlists.run_similar_loudness, playlists.SIMILAR_LOUDNESS_SQL),
    "similar_mood": (playlists.run_similar_mood, playlists.SIMILAR_MOOD_SQL),
}


@pytest.mark.parametrize("name", sorted(WITH_SQL))
def test_matches_sql_on_odd_tables(spark, odd_dir, name):
    run, sql = WITH_SQL[name]
    assert_same_as_sql(run(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name", ["cooccurring_by_id", "popular_danceability_by_year", "similar_mood"])
def test_matches_sql_at_scale(spark, mid_dir, name):
    run, sql = WITH_SQL[name]
    assert_same_as_sql(run(spark, mid_dir), mid_dir, sql)


def test_band_join_equals_plain_filter(spark):
    rows = [(i, float(v)) for i, v in enumerate([0.0, 0.05, 0.1, 0.15, 0.2, 0.7, 0.8, 0.80000001, -0.1, 1.0])]
    left = spark.createDataFrame(rows, "id int, x double")
    right = spark.createDataFrame([(100, 0.7), (101, 0.1), (102, -0.05)], "aid int, ax double")
    for strict in (True, False):
        got = sorted(tuple(r) for r in band_join(left, right, bands=[("x", "ax", 0.1, strict)])
                     .select("id", "aid").collect())
        want = sorted((i, a) for i, x in rows for a, ax in [(100, 0.7), (101, 0.1), (102, -0.05)]
                      if (abs(x - ax) < 0.1 if strict else abs(x - ax) <= 0.1))
        assert got == want


def test_candidate_pool_keeps_first_source_per_track(spark, odd_dir):
    pool = playlists.run_candidate_pool(spark, odd_dir).collect()
    ids = [r["track_id"] for r in pool]
    assert len(ids) == len(set(ids)) and len(ids) <= 30
    assert [r["pool_position"] for r in pool] == sorted(r["pool_position"] for r in pool)
    sources = [r["source"] for r in sorted(pool, key=lambda r: r["pool_position"])]
    assert sources == sorted(sources)
    assert all(r["candidates"] >= len(pool) for r in pool)


@pytest.mark.parametrize("listed", [500, 3])
def test_every_two_tracks_of_a_playlist_stand_together_once(spark, listed):
    rows = [(p, t) for p in range(6) for t in range(3 * p)]
    met = partners_within(spark.createDataFrame(rows, "p int, t int"), "p", "t", "others", listed).collect()
    assert sorted((r.t, o) for r in met for o in r.others) == sorted((a, b) for p, a in rows for q, b in rows if p == q and a < b)


def test_sizes_are_known_before_tracks_are_paired(spark):
    """Pairs are far more than tracks, so they must not be joined with anything once they are counted."""
    rows = [(p, f"t{t}") for p in range(5) for t in range(p, 2 * p + 2)]
    found = playlists.playlist_similarity(spark.createDataFrame(rows, "playlist_id int, track_id string"))
    assert {(r.track_a, r.track_b): (r.playlists_a, r.playlists_b, r.shared) for r in found.collect()}["t2", "t3"] == (2, 3, 2)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString().split("Aggregate")[0]
