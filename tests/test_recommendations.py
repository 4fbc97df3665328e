"""Track suggestions: hidden tracks, neighbour lists against a plain version, and the hit rate."""

import os
import random
from collections import Counter, defaultdict

import pytest

from tessera.plans import playlists, recommendations
from tessera.tables import read_table

TRACKS = "playlist_id long, track_id string, playlist_position int"


def made_up_tracks(lists=60, songs=40, seed=5):
    r = random.Random(seed)
    rows = []
    for p in range(lists):
        taste = r.randrange(4)
        picks = [f"t{(4 * r.randrange(songs // 4) + taste) if r.random() < 0.8 else 0:02}" for _ in range(r.randrange(1, 14))]
        rows += [(p, t if r.random() < 0.97 else None, k + 1) for k, t in enumerate(picks)]
    return [*rows, (900, "t01", None), (900, "t05", None), (901, None, 1), (902, "t03", 1)]


def plain_kept(rows):
    by_list = defaultdict(list)
    for p, t, k in rows:
        if t is not None:
            by_list[p].append((k is not None, k or 0, t))
    hidden = {p: max(ts)[2] for p, ts in by_list.items()}
    return {p: {t for *_, t in ts} - {hidden[p]} for p, ts in by_list.items()}, hidden


def test_hidden_tracks_leave_no_row(spark):
    rows = made_up_tracks()
    kept, hidden = plain_kept(rows)
    got = defaultdict(set)
    for r in recommendations.hide_last_track(spark.createDataFrame(rows, TRACKS)).collect():
        got[r.playlist_id].add(r.track_id)
        assert r.hidden_track_id == hidden[r.playlist_id]
    assert got == {p: ts for p, ts in kept.items() if ts}


@pytest.mark.parametrize("paired", [500, 3])
def test_shared_playlists_equal_the_plain_count(spark, paired):
    rows = made_up_tracks()
    want = Counter((a, b) for ts in plain_kept(rows)[0].values() for a in ts for b in ts if a != b)
    kept = recommendations.hide_last_track(spark.createDataFrame(rows, TRACKS))
    assert {(r.track_id, r.other_id): r.shared for r in recommendations.shared_playlists(kept, paired).collect()} == want


@pytest.mark.parametrize("k", [10, 3])
def test_suggestions_keep_their_promises(spark, k):
    rows = made_up_tracks()
    kept, hidden = plain_kept(rows)
    everywhere = set().union(*kept.values())
    got = defaultdict(list)
    for r in recommendations.recommend_tracks(spark.createDataFrame(rows, TRACKS), k).orderBy("playlist_id", "rank_position").collect():
        got[r.playlist_id].append((r.rank_position, r.track_id))
        assert r.hidden_track_id == hidden[r.playlist_id]
    assert set(got) == {p for p, ts in kept.items() if ts}
    for p, found in got.items():
        others = everywhere - kept[p]
        assert [place for place, _ in found] == list(range(1, min(k, len(others)) + 1))
        assert len({t for _, t in found}) == len(found) and {t for _, t in found} <= others


def test_lists_learn_taste(spark):
    """Playlists of one made-up taste get tracks of that taste, not only the most common ones."""
    r = random.Random(1)
    rows = []
    for p in range(300):
        taste = p % 5
        rows += [(p, f"{taste}-{n}", k) for k, n in enumerate(r.sample(range(12), 7))] + [(p, "hit", -1)]
    found = recommendations.recommend_tracks(spark.createDataFrame(rows, TRACKS), 5)
    assert recommendations.hit_rate(found) > 0.7
    assert all(r.track_id.startswith(f"{r.playlist_id % 5}-") for r in found.collect())


def test_hit_rate_reaches_a_third_of_popularity(spark, data_root):
    tracks = playlists.flatten_playlists(read_table(spark, os.path.join(data_root, "sf0.1"), "playlist_slices"))
    suggestions = recommendations.recommend_tracks(tracks).cache()
    kept = defaultdict(set)
    for r in recommendations.hide_last_track(tracks).collect():
        kept[r.playlist_id].add(r.track_id)
    hidden = {r.playlist_id: r.hidden_track_id for r in suggestions.select("playlist_id", "hidden_track_id").distinct().collect()}
    popular = [t for t, _ in Counter(t for ts in kept.values() for t in ts).most_common()]
    hits = 0
    for p, track in hidden.items():
        best = (t for t in popular if t not in kept[p])
        hits += track in [next(best) for _ in range(10)]
    assert len(hidden) > 1000
    assert recommendations.hit_rate(suggestions) >= hits / len(hidden) / 3


def test_no_playlists(spark):
    assert recommendations.recommend_tracks(spark.createDataFrame([], TRACKS)).count() == 0


def test_partners_of_frequent_tracks_are_counted_in_slices(spark):
    rows = made_up_tracks()
    kept = plain_kept(rows)[0]
    want = Counter((a, b) for ts in kept.values() for a in ts for b in ts if a != b)
    size = Counter(t for ts in kept.values() for t in ts)
    got = recommendations.shared_playlists(recommendations.hide_last_track(spark.createDataFrame(rows, TRACKS)), counted=4).collect()
    assert {(r.track_id, r.other_id): (r.shared, r.playlists, r.other_playlists) for r in got} == {(a, b): (n, size[a], size[b]) for (a, b), n in want.items()}
    assert len(got) == len(want)
