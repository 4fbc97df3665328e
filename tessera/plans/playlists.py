"""Playlist analyses and song recommendations.

Nested playlist documents are flattened once into a track table (one row per playlist entry);
the catalogue supplies audio features. Recommendations combine five sources: tracks sharing
playlists with the anchors, same key and close tempo, same artist text, nearest neighbours on
scaled features, and close loudness and energy.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import clean_list_string, strip_uri_prefix, trim_unicode, year_prefix
from tessera.operators.aggregates import count_distinct_with_null
from tessera.operators.joins import attach_row, band_join, grid_join, partners_within
from tessera.operators.neighbours import nearest_join
from tessera.operators.ranking import first_per_group, ordinal, ordinal_small, top_k
from tessera.operators.reshape import unnest_prefixed
from tessera.operators.stats import box_stats, correlation, histogram, linear_fit, loess_trend
from tessera.session import workspace
from tessera.sources.files import scan_csv_by_header
from tessera.sources.landing import land_copy
from tessera.tables import read_table

TRACK_COLUMNS = ("playlist_name", "playlist_id", "playlist_position", "playlist_followers", "track_name",
                 "track_id", "album_name", "album_id", "artist_name", "artist_id", "duration")
# Declared types of the catalogue's CSV files and of the documents in playlist slice files.
SONG_SCHEMA = (
    "id string, name string, artists string, release_date string, year int, popularity int, duration_ms long, "
    "explicit int, key int, mode int, danceability double, energy double, acousticness double, "
    "instrumentalness double, liveness double, speechiness double, valence double, tempo double, loudness double")
PLAYLIST_FIELDS = (
    "pid: bigint, name: string, collaborative: string, modified_at: bigint, num_followers: bigint, num_tracks: int, "
    "tracks: array<struct<pos: int, track_name: string, track_uri: string, album_name: string, album_uri: string, "
    "duration_ms: bigint, artist_name: string, artist_uri: string>>")
# Popularity at or above which a song counts as popular, and the earliest release year kept.
POPULAR = 80
EARLIEST_YEAR = 1900
# Features used by the nearest-neighbour source and by the long-form profiles.
SIMILARITY_FEATURES = ("danceability", "energy", "acousticness", "valence")
PROFILE_FEATURES = ("danceability", "energy", "valence", "tempo", "acousticness")


def read_song_files(spark: SparkSession, path: str) -> DataFrame:
    """The song catalogue from CSV files with a header."""
    return scan_csv_by_header(spark, path, SONG_SCHEMA)


def read_playlist_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per playlist document in the slice files of ``folder``; other files are ignored.

    Each file is one JSON object with a list ``playlists``. A file that isn't valid JSON fails the run.
    """
    files = (spark.read.schema(f"playlists array<struct<{PLAYLIST_FIELDS}>>").option("multiLine", True)
             .option("mode", "FAILFAST").option("pathGlobFilter", "*mpd.slice*.json").json(folder))
    return files.select(F.inline("playlists"))


def flatten_playlists(slices: DataFrame) -> DataFrame:
    """One row per playlist entry; empty playlists give no rows; ids stripped of URI prefixes."""
    entries = slices.select("pid", "name", "num_followers", F.explode("tracks").alias("t"))
    return entries.select(
        F.col("name").alias("playlist_name"), F.col("pid").alias("playlist_id"),
        (F.col("t.pos") + 1).cast("int").alias("playlist_position"),
        F.col("num_followers").alias("playlist_followers"), F.col("t.track_name").alias("track_name"),
        strip_uri_prefix("t.track_uri").alias("track_id"), F.col("t.album_name").alias("album_name"),
        strip_uri_prefix("t.album_uri").alias("album_id"), F.col("t.artist_name").alias("artist_name"),
        strip_uri_prefix("t.artist_uri").alias("artist_id"), F.col("t.duration_ms").alias("duration"))


def playlist_entries(slices: DataFrame) -> DataFrame:
    """One row per playlist entry with every field as delivered, the entry's own named ``entry_...``."""
    return unnest_prefixed(slices.select("pid", "slice_name", "name", "tracks"), "tracks", "entry")


def song_credits(songs: DataFrame) -> DataFrame:
    """Songs with their artists as plain text for display, such as ``Ana,Bo``, without list marks and quotes."""
    return songs.select("id", "name", clean_list_string("artists").alias("artists")).distinct()


def catalog_counts(tracks: DataFrame) -> DataFrame:
    return tracks.agg(count_distinct_with_null("track_id").alias("distinct_tracks"),
                      count_distinct_with_null("artist_id").alias("distinct_artists"))


def top_tracks(tracks: DataFrame, k: int = 50) -> DataFrame:
    counts = tracks.groupBy("track_name", "artist_name").agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col("track_name").asc_nulls_last(), F.col("artist_name").asc_nulls_last()]
    return top_k(counts, k, order, "rank_position").select("rank_position", "track_name", "artist_name", "count")


def top_uncatalogued(tracks: DataFrame, songs: DataFrame) -> DataFrame:
    """The most frequent (track, artist) whose id is not in the catalogue (a null id counts as absent).

    Rows are counted per (id, track, artist) before the anti join, so a very frequent track meets
    the catalogue as one row instead of one row per playlist entry.
    """
    ids = songs.select(F.col("id").alias("track_id")).where(F.col("track_id").isNotNull())
    per_id = tracks.groupBy("track_id", "track_name", "artist_name").agg(F.count(F.lit(1)).alias("_n"))
    missing = per_id.join(ids, "track_id", "left_anti")
    counts = missing.groupBy("track_name", "artist_name").agg(F.sum("_n").cast("long").alias("count"))
    return top_k(counts, 1, [F.col("count").desc(), F.col("track_name").asc_nulls_last(),
                             F.col("artist_name").asc_nulls_last()])


def most_danceable(songs: DataFrame, tracks: DataFrame) -> DataFrame:
    best = top_k(songs.where(F.col("danceability").isNotNull()), 1,
                 [F.col("danceability").desc(), F.col("id").asc_nulls_last(), F.col("name").asc_nulls_last()]) \
        .select("id", "name", "danceability")
    plays = tracks.join(F.broadcast(best.select(F.col("id").alias("track_id"))), "track_id") \
        .agg(F.count(F.lit(1)).alias("appearances"))
    return attach_row(best, plays)


def longest_playlist(tracks: DataFrame) -> DataFrame:
    means = tracks.groupBy("playlist_id", "playlist_name").agg(F.avg("duration").alias("mean_duration"))
    return top_k(means.where(F.col("mean_duration").isNotNull()), 1,
                 [F.col("mean_duration").desc(), F.col("playlist_id").asc()])


def most_followed(tracks: DataFrame) -> DataFrame:
    lists = tracks.select("playlist_id", "playlist_name", "playlist_followers").distinct()
    return top_k(lists, 1, [F.col("playlist_followers").desc_nulls_last(), F.col("playlist_id").asc()])


def _joined(tracks: DataFrame, songs: DataFrame) -> DataFrame:
    return tracks.join(songs.withColumnRenamed("id", "track_id"), "track_id", "inner")


def popularity_vs_plays(tracks: DataFrame, songs: DataFrame) -> DataFrame:
    """Appearances and mean popularity per catalogued track, with their correlation and line.

    Playlist rows are counted per track first; each catalogue row of the track then stands for
    that many joined rows, so the join never sees a hot track as millions of rows.
    """
    plays = tracks.groupBy("track_id").agg(F.count(F.lit(1)).alias("_plays"))
    joined = plays.join(songs.select(F.col("id").alias("track_id"), "popularity"), "track_id")
    known = F.col("popularity").isNotNull()
    per = joined.groupBy("track_id").agg(
        F.sum("_plays").cast("long").alias("appearances"),
        F.try_divide(F.sum(F.when(known, F.col("_plays") * F.col("popularity"))).cast("double"),
                     F.sum(F.when(known, F.col("_plays"))).cast("double")).alias("mean_popularity"))
    fit = linear_fit("mean_popularity", "appearances")
    stats = per.where(F.col("mean_popularity").isNotNull()).agg(
        correlation("mean_popularity", "appearances").alias("correlation"),
        fit["slope"].alias("slope"), fit["intercept"].alias("intercept"))
    return attach_row(per, stats)


def popular_appearances(tracks: DataFrame, songs: DataFrame, as_of: date | None = None) -> DataFrame:
    """Playlist appearances of popular songs released after 1900 and no later than ``as_of``."""
    year_now = F.year(F.lit(as_of)) if as_of else F.year(F.current_date())
    s = songs.select(F.col("id").alias("track_id"), "name", "popularity",
                     year_prefix("release_date").alias("release_year"), "key", "danceability", "energy",
                     "loudness", "duration_ms")
    s = s.where((F.col("popularity") >= POPULAR) & (F.col("release_year") > EARLIEST_YEAR)
                & (F.col("release_year") <= year_now))
    return tracks.select("playlist_id", "playlist_position", "track_id").join(s, "track_id").select(
        "playlist_id", "playlist_position", "track_id", "name", "popularity", "release_year", "key",
        "danceability", "energy", "loudness", "duration_ms")


def popular_distributions(popular: DataFrame) -> DataFrame:
    dims = F.array(
        F.struct(F.lit("year").alias("dimension"), F.col("release_year").alias("bucket")),
        F.struct(F.lit("decade").alias("dimension"),
                 (F.floor(F.col("release_year") / 10) * 10).cast("int").alias("bucket")),
        F.struct(F.lit("key").alias("dimension"), F.col("key").cast("int").alias("bucket")))
    return (popular.select(F.explode(dims).alias("d")).select("d.*")
            .groupBy("dimension", "bucket").agg(F.count(F.lit(1)).alias("appearances")))


def popular_danceability_by_year(popular: DataFrame) -> DataFrame:
    return box_stats(popular.select("release_year", "danceability"), "danceability", ["release_year"])


def feature_trends(popular: DataFrame) -> DataFrame:
    """Least-squares line of each feature on popularity, all fitted in one pass."""
    features = {"seconds": F.col("duration_ms") / 1000, "energy": F.col("energy"), "loudness": F.col("loudness")}
    lines = [F.struct(F.lit(name).alias("feature"), fit["n"].cast("long").alias("n"), fit["slope"].alias("slope"),
                      fit["intercept"].alias("intercept"), fit["r2"].alias("r2"))
             for name, expr in features.items() for fit in [linear_fit(F.col("popularity").cast("double"), expr)]]
    return popular.agg(F.array(*lines).alias("lines")).select(F.inline("lines"))


# One quoted name, and list text made of such names.
_QUOTED = r"""(?:'[^']*'|"[^"]*")"""
_NAME_LIST = rf"^\[\s*(?:{_QUOTED}(?:\s*,\s*{_QUOTED})*+)?+\s*\]$"


def listed_names(text: str) -> Column:
    """Distinct names in list text such as ``['Ana', "D'Lo"]``; text of another form is one name."""
    quoted = F.transform(F.regexp_extract_all(F.col(text), F.lit(_QUOTED), F.lit(0)),
                         lambda n: F.substring(n, F.lit(2), F.length(n) - 2))
    names = F.when(F.col(text).rlike(_NAME_LIST), quoted).otherwise(F.array(text))
    return F.array_distinct(F.filter(F.transform(names, trim_unicode), lambda n: n != ""))


def artist_reach(tracks: DataFrame, songs: DataFrame, salts: int = 16) -> DataFrame:
    """Songs, playlist appearances and playlists of every artist that the catalogue names.

    Plays are counted per track and playlist first. A track in most playlists is spread over
    ``salts`` join keys, for which the much smaller catalogue is repeated.
    """
    credits = (songs.where(F.col("id").isNotNull()).select("id", F.explode(listed_names("artists")).alias("artist"))
               .distinct())
    plays = tracks.groupBy("track_id", "playlist_id").agg(F.count(F.lit(1)).alias("plays")).withColumn(
        "salt", F.pmod(F.xxhash64("playlist_id"), F.lit(salts)).cast("int"))
    salted = credits.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    reach = (plays.join(salted.withColumnRenamed("id", "track_id"), ["track_id", "salt"])
             .groupBy("artist", "playlist_id").agg(F.sum("plays").alias("plays"))
             .groupBy("artist").agg(F.sum("plays").alias("appearances"), F.count(F.lit(1)).alias("playlists")))
    return (credits.groupBy("artist").agg(F.count(F.lit(1)).alias("songs")).join(reach, "artist", "left")
            .select("artist", "songs", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("appearances", "playlists")]))


def playlist_similarity(tracks: DataFrame, anchor_ids: Sequence[str] | None = None) -> DataFrame:
    """Pairs of tracks that share playlists, with the Jaccard index of their playlist sets.

    Without ``anchor_ids`` all tracks are compared. Pairs are formed inside each playlist, so the work
    follows the lengths of the playlists and never the number of tracks squared. Long ones are paired part by part.
    """
    held = tracks.where(F.col("track_id").isNotNull())
    if anchor_ids is not None:
        held = held.where(F.col("track_id").isin(*anchor_ids))
    held = held.select("playlist_id", "track_id").distinct()
    sizes = held.groupBy("track_id").agg(F.count(F.lit(1)).alias("size"))
    sized = held.join(sizes, "track_id").select("playlist_id", F.struct("size", "track_id").alias("track"))
    # A pair is counted with its rarer track, so a track that is everywhere gathers no more than others. The
    # partners travel as lists of ids and of sizes, and sizes needn't be looked up for every pair.
    met = partners_within(sized, "playlist_id", "track", "others").select(
        "track", F.col("others.track_id").alias("ids"), F.col("others.size").alias("sizes")).repartition("track")
    pairs = (met.select("track", F.inline(F.arrays_zip("ids", "sizes")).alias("id", "size"))
             .groupBy("track", "id", "size").agg(F.count(F.lit(1)).alias("shared")))
    first = F.col("track.track_id") < F.col("id")
    either = F.col("track.size") + F.col("size") - F.col("shared")
    return pairs.select(
        F.when(first, F.col("track.track_id")).otherwise(F.col("id")).alias("track_a"),
        F.when(first, F.col("id")).otherwise(F.col("track.track_id")).alias("track_b"),
        F.when(first, F.col("track.size")).otherwise(F.col("size")).alias("playlists_a"),
        F.when(first, F.col("size")).otherwise(F.col("track.size")).alias("playlists_b"),
        "shared", (F.col("shared") / either).alias("jaccard"))


# Recommendation sources -----------------------------------------------------------------------

def anchor_rows(songs: DataFrame, anchor_names: Sequence[str]) -> DataFrame:
    return songs.where(F.col("name").isin(*anchor_names))


def cooccurrence_counts(tracks: DataFrame, songs: DataFrame, anchor_names: Sequence[str]) -> DataFrame:
    """Non-anchor tracks counted once per anchor occurrence in their playlist.

    Instead of pairing every anchor row with every row of its playlist, anchor rows are counted
    per playlist and each other row adds that count, so no pairs are materialised and a
    playlist full of anchors costs no more than any other.
    """
    anchor_ids = anchor_rows(songs, anchor_names).select(F.col("id").alias("track_id")).distinct()
    is_anchor = tracks.join(anchor_ids, "track_id", "left_semi")
    per_list = is_anchor.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("_anchors"))
    others = tracks.join(anchor_ids, "track_id", "left_anti")
    pairs = others.join(per_list, "playlist_id")
    return pairs.groupBy("track_id", "track_name", "artist_name").agg(F.sum("_anchors").alias("count"))


def cooccurring_by_id(tracks: DataFrame, songs: DataFrame, anchor_names: Sequence[str]) -> DataFrame:
    """Co-occurrence counts numbered by count descending, then track id."""
    order = [F.col("count").desc(), F.col("track_id").asc_nulls_last(), F.col("track_name").asc_nulls_last(),
             F.col("artist_name").asc_nulls_last()]
    return ordinal(cooccurrence_counts(tracks, songs, anchor_names), order).select(
        "track_id", "track_name", "artist_name", "count", "rank_position")


def cooccurring_by_name(tracks: DataFrame, anchor_names: Sequence[str]) -> DataFrame:
    is_anchor = F.coalesce(F.col("track_name").isin(*anchor_names), F.lit(False))
    lists = tracks.where(is_anchor).select("playlist_id").distinct()
    rows = tracks.join(lists, "playlist_id", "left_semi").where(~is_anchor)
    return rows.groupBy("track_name").agg(F.count(F.lit(1)).alias("count"))


def same_key_tempo(songs: DataFrame, anchor_names: Sequence[str], tolerance: float = 10.0,
                   first_only: bool = False) -> DataFrame:
    """Songs in an anchor's key with tempo within ``tolerance`` (inclusive), other than that anchor.

    By default every anchor row is used and only the anchor itself is excluded. With
    ``first_only`` (the shorter report form), only the first name's anchor row with the smallest id
    is used, and every song carrying an anchor name is excluded.
    """
    rows = first_anchor(songs, anchor_names[0]) if first_only else anchor_rows(songs, anchor_names)
    anchors = rows.select(F.col("id").alias("anchor_id"), F.col("key").alias("_akey"),
                          F.col("tempo").alias("_atempo"))
    cand = songs.where(F.col("key").isNotNull() & F.col("tempo").isNotNull()) \
        .select("id", "name", "key", "tempo")
    hits = band_join(cand, anchors, equal=[("key", "_akey")], bands=[("tempo", "_atempo", tolerance, False)])
    hits = hits.where(F.col("id") != F.col("anchor_id"))
    if first_only:
        hits = hits.where(~F.coalesce(F.col("name").isin(*anchor_names), F.lit(False)))
    return hits.select("anchor_id", "id", "name", "key", "tempo")


def same_artist(songs: DataFrame, anchor_names: Sequence[str], exclude_by: str = "id") -> DataFrame:
    """Catalogue rows with exactly an anchor's artist text, anchors excluded by id (default) or,
    with ``exclude_by="name"``, every row carrying an anchor name."""
    if exclude_by not in ("id", "name"):
        raise ValueError("exclude_by must be 'id' or 'name'")
    anchors = anchor_rows(songs, anchor_names)
    texts = anchors.select("artists").where(F.col("artists").isNotNull()).distinct()
    same = songs.join(texts, "artists", "left_semi")
    if exclude_by == "name":
        same = same.where(~F.coalesce(F.col("name").isin(*anchor_names), F.lit(False)))
    else:
        same = same.join(anchors.select("id").distinct(), "id", "left_anti")
    return same.select("id", "name", "artists")


def first_anchor(songs: DataFrame, anchor_name: str) -> DataFrame:
    """The catalogue row with that name and the smallest id (one row at most).

    Rows that repeat the id are told apart by their other columns, so every run picks the same one.
    """
    rest = [F.col(c).asc_nulls_last() for c in songs.columns if c != "id"]
    return top_k(songs.where(F.col("name") == anchor_name), 1, [F.col("id").asc(), *rest])


def similar_features(songs: DataFrame, anchor_name: str, k: int = 20, scale_anchor: bool = False) -> DataFrame:
    """The ``k`` same-year songs nearest the anchor on min-max scaled features.

    Candidates are scaled over the whole catalogue; by default the anchor's features stay
    unscaled, as the recommendation rule defines it, and ``scale_anchor=True`` scales both sides.
    """
    bounds = songs.agg(*[F.min(f).alias(f"_lo_{f}") for f in SIMILARITY_FEATURES],
                       *[F.max(f).alias(f"_hi_{f}") for f in SIMILARITY_FEATURES])
    anchor = first_anchor(songs, anchor_name).select(
        F.col("id").alias("_aid"), F.col("year").alias("_ayear"),
        *[F.col(f).alias(f"_a_{f}") for f in SIMILARITY_FEATURES])
    cand = songs.where(F.col("year").isNotNull())
    for f in SIMILARITY_FEATURES:
        cand = cand.where(F.col(f).isNotNull())
    joined = attach_row(cand.join(F.broadcast(anchor), F.col("year") == F.col("_ayear"))
                        .where(F.col("id") != F.col("_aid")), bounds)
    sq = None
    for f in SIMILARITY_FEATURES:
        span = F.col(f"_hi_{f}") - F.col(f"_lo_{f}")
        scaled = F.try_divide(F.col(f) - F.col(f"_lo_{f}"), span)
        target = F.try_divide(F.col(f"_a_{f}") - F.col(f"_lo_{f}"), span) if scale_anchor else F.col(f"_a_{f}")
        term = F.pow(scaled - target, 2)
        sq = term if sq is None else sq + term
    scored = joined.select("id", "name", F.sqrt(sq).alias("distance")).where(F.col("distance").isNotNull())
    return top_k(scored, k, [F.col("distance").asc(), F.col("id").asc(), F.col("name").asc_nulls_last()],
                 "rank_position").select("rank_position", "id", "name", "distance")


def nearest_songs(songs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` same-year songs nearest to every song, measured as in ``similar_features``.

    A neighbour's features are min-max scaled over the whole catalogue, and the song's own are not. Rows
    lacking a feature take no part. A song is an id; of several rows the closest two count.
    """
    known = songs.select("id", "year", *[F.nanvl(f, F.lit(None)).alias(f) for f in SIMILARITY_FEATURES])
    bounds = known.agg(*[F.struct(F.min(f), F.max(f)).alias(f) for f in SIMILARITY_FEATURES]).first()
    rows = known.where(F.col("year").isNotNull()).dropna(subset=list(SIMILARITY_FEATURES))
    scaled = [F.try_divide(F.col(f) - F.lit(bounds[f][0]), F.lit(bounds[f][1]) - F.lit(bounds[f][0])) for f in SIMILARITY_FEATURES]
    own = rows.select("id", F.col("year").alias("group"), F.array(*SIMILARITY_FEATURES).alias("at"))
    others = rows.select("id", F.col("year").alias("group"), F.array(*scaled).alias("at")).where(~F.exists("at", F.isnull))
    return nearest_join(own, others, k).select(
        F.col("id").alias("song_id"), F.col("place").alias("rank_position"), F.col("other").alias("neighbour_id"), "distance")


def similar_loudness(songs: DataFrame, anchor_name: str) -> DataFrame:
    anchor = first_anchor(songs, anchor_name).select(
        F.col("id").alias("_aid"), F.col("loudness").alias("_aloud"), F.col("energy").alias("_aenergy"))
    hits = band_join(songs.select("id", "name", "loudness", "energy"), anchor,
                     bands=[("loudness", "_aloud", 2.0, True), ("energy", "_aenergy", 0.1, True)])
    return hits.where(F.col("id") != F.col("_aid")).select("id", "name", "loudness", "energy")


def similar_mood(songs: DataFrame, anchor_name: str, same_year: bool = False) -> DataFrame:
    anchor = first_anchor(songs, anchor_name).select(
        F.col("name").alias("_aname"), F.col("acousticness").alias("_aac"),
        F.col("danceability").alias("_adance"), F.col("year").alias("_ayear"))
    hits = band_join(songs.select("id", "name", "acousticness", "danceability", "year"), anchor,
                     equal=[("year", "_ayear")] if same_year else (),
                     bands=[("acousticness", "_aac", 0.1, False), ("danceability", "_adance", 0.1, False)])
    return hits.where(~F.col("name").eqNullSafe(F.col("_aname"))).select(
        "id", "name", "acousticness", "danceability", "year")


def mixable_songs(songs: DataFrame, tempo: float = 10.0, loudness: float = 2.0, energy: float = 0.1) -> DataFrame:
    """All pairs of songs in one key whose tempo, loudness and energy are close, with the tempo gap.

    The tempo may differ by ``tempo``, loudness and energy by less than their limits. If an id has several
    rows, any of them may fit, and the smallest tempo gap counts.
    """
    bands = {"tempo": (tempo, False), "loudness": (loudness, True), "energy": (energy, True)}
    row = F.struct("key", *bands)
    known = songs.select("id", "key", *[F.nanvl(b, F.lit(None)).alias(b) for b in bands]).dropna().distinct()
    alike = known.groupBy("id").agg(F.collect_list(row).alias("rows"))
    # Each row knows its id's other rows. So a pair of songs is kept only where its closest two rows meet,
    # and pairs, which are far more than songs, needn't be gathered to be told apart.
    rows = alike.select("id", F.when(F.size("rows") > 1, F.col("rows")).alias("rows"), F.inline("rows"))
    side = lambda s: rows.select(*[F.col(c).alias(f"{c}_{s}") for c in ("id", "key", *bands, "rows")])
    pairs = grid_join(side("a"), side("b"), [("key_a", "key_b")], [(f"{b}_a", f"{b}_b", *limit) for b, limit in bands.items()])

    def fits(x: Column, y: Column) -> Column:
        gaps = [(F.abs(x[b] - y[b]), limit, strict) for b, (limit, strict) in bands.items()]
        return reduce(Column.__and__, [gap < limit if strict else gap <= limit for gap, limit, strict in gaps], x["key"] == y["key"])

    of = lambda s: F.struct(*[F.col(f"{c}_{s}").alias(c) for c in ("key", *bands)])
    gap = lambda x, y: F.struct(F.abs(x["tempo"] - y["tempo"]).alias("gap"), x.alias("x"), y.alias("y"))
    every = lambda s: F.coalesce(f"rows_{s}", F.array(of(s)))
    closer = F.exists(every("a"), lambda x: F.exists(every("b"), lambda y: fits(x, y) & (gap(x, y) < gap(of("a"), of("b")))))
    single = F.col("rows_a").isNull() & F.col("rows_b").isNull()
    return pairs.where("id_a < id_b").where(F.when(single, True).otherwise(~closer)).select(
        F.col("id_a").alias("song_a"), F.col("id_b").alias("song_b"), F.abs(F.col("tempo_a") - F.col("tempo_b")).alias("tempo_gap"))


#: Bin widths of the features that histograms show.
BIN_WIDTHS = {"release_year": 1, "danceability": 0.1, "energy": 0.1, "loudness": 1, "seconds": 10}


def feature_histograms(tracks: DataFrame, songs: DataFrame, widths: dict[str, float] | None = None, as_of: date | None = None) -> DataFrame:
    """Histograms of song features, of popular playlist songs beside the whole catalogue.

    A popular song counts once for every playlist appearance. ``widths`` replaces some of ``BIN_WIDTHS``.
    """
    popular = popular_appearances(tracks, songs, as_of).withColumn("population", F.lit("popular"))
    catalog = songs.withColumn("release_year", year_prefix("release_date")).withColumn("population", F.lit("catalog"))
    rows = reduce(DataFrame.union, [side.withColumn("seconds", F.col("duration_ms") / 1000).select("population", *BIN_WIDTHS)
                                    for side in (popular, catalog)])
    found = [histogram(rows, feature, width, ["population"]).withColumn("feature", F.lit(feature))
             for feature, width in {**BIN_WIDTHS, **(widths or {})}.items()]
    return reduce(DataFrame.union, found).select("population", "feature", "bin_number", "bin_center", "row_count", "share")


def energy_trend(songs: DataFrame) -> DataFrame:
    """How energetic songs of each loudness are: a smooth trend over all songs of the catalogue."""
    return loess_trend(songs.where(~F.isnan("loudness") & ~F.isnan("energy")), "loudness", "energy").toDF("loudness", "energy")


def candidate_pool(tracks: DataFrame, songs: DataFrame, anchor_names: Sequence[str], k: int = 30) -> DataFrame:
    """Five sources concatenated in priority order, first row per track kept, top ``k`` returned.

    A null track id counts as one track."""
    first = anchor_names[0]
    # Source 1 is ordered by descending count: its negated count sorts like its rank.
    sources = [
        cooccurrence_counts(tracks, songs, anchor_names).select(
            F.col("track_id"), F.lit(1).alias("source"), (-F.col("count")).cast("double").alias("_pos")),
        same_key_tempo(songs, anchor_names).select(F.col("id").alias("track_id"), F.lit(2).alias("source")),
        same_artist(songs, anchor_names).select(F.col("id").alias("track_id"), F.lit(3).alias("source")),
        similar_features(songs, first).select(F.col("id").alias("track_id"), F.lit(4).alias("source"),
                                              F.col("rank_position").cast("double").alias("_pos")),
        similar_loudness(songs, first).select(F.col("id").alias("track_id"), F.lit(5).alias("source")),
    ]
    rows = None
    for s in sources:
        if "_pos" not in s.columns:
            s = s.withColumn("_pos", F.lit(None).cast("double"))
        rows = s if rows is None else rows.unionByName(s)
    # Within sources 2, 3 and 5 the order is by id; ranked sources keep their rank.
    order = [F.col("source").asc(), F.col("_pos").asc_nulls_last(), F.col("track_id").asc_nulls_last()]
    firsts = first_per_group(rows, ["track_id"], order)
    pop = songs.groupBy(F.col("id").alias("track_id")).agg(F.max("popularity").alias("popularity"))
    pool = firsts.join(pop, "track_id", "left").withColumn("is_popular", F.col("popularity") >= POPULAR)
    workspace(songs.sparkSession)
    pool = pool.checkpoint()  # read twice: for its size and for its first rows
    sizes = pool.agg(F.count(F.lit(1)).alias("candidates"),
                     F.count(F.when(F.col("is_popular") == F.lit(False), 1)).alias("non_popular"))
    best = top_k(pool, k, order, "pool_position").select(
        F.col("pool_position").cast("int"), "track_id", F.col("source").cast("int"),
        F.col("popularity").cast("int"), "is_popular")
    return attach_row(best, sizes)


def sequence_playlist(songs: DataFrame, ids: DataFrame) -> DataFrame:
    """Chosen songs (one row each: largest popularity, then smallest name), ordered by descending
    energy, with five features in long form; null values are left out."""
    chosen = songs.join(ids.select("id").distinct(), "id", "left_semi")
    one = first_per_group(chosen, ["id"], [F.col("popularity").desc_nulls_last(), F.col("name").asc_nulls_last()])
    ordered = ordinal_small(one, [F.col("energy").desc_nulls_last(), F.col("id").asc()], "order")
    long = ordered.select("order", "id", "name", F.explode(F.array(*[
        F.struct(F.lit(f).alias("metric"), F.col(f).cast("double").alias("value")) for f in PROFILE_FEATURES]))
        .alias("m")).select("order", "id", "name", "m.metric", "m.value")
    return long.where(F.col("value").isNotNull()).withColumn("order", F.col("order").cast("int"))


def playlist_profile(songs: DataFrame, ids: DataFrame) -> DataFrame:
    chosen = songs.join(ids.select("id").distinct(), "id", "left_semi")
    label = F.when(F.col("popularity") >= 50, "Popular").when(F.col("popularity") < 50, "Less popular")
    return chosen.select("id", "name", label.alias("label"), F.explode(F.array(*[
        F.struct(F.lit(f).alias("metric"), F.col(f).cast("double").alias("value")) for f in PROFILE_FEATURES]))
        .alias("m")).select("id", "name", "label", "m.metric", "m.value")


# Jobs -----------------------------------------------------------------------------------------

def _tracks(spark, data_dir):
    return flatten_playlists(read_table(spark, data_dir, "playlist_slices"))


def _songs(spark, data_dir):
    return read_table(spark, data_dir, "song_catalog")


def default_anchors(spark: SparkSession, data_dir: str, n: int = 2) -> list[str]:
    """Anchor names for the ready-made recommendation jobs: the names of the ``n`` catalogued
    songs with the most playlist appearances (ties by name)."""
    plays = (_tracks(spark, data_dir).groupBy("track_id").agg(F.count(F.lit(1)).alias("plays"))
             .join(_songs(spark, data_dir).select(F.col("id").alias("track_id"), "name"), "track_id")
             .where(F.col("name").isNotNull())
             .groupBy("name").agg(F.sum("plays").alias("n")))
    return [r["name"] for r in plays.orderBy(F.col("n").desc(), F.col("name")).limit(n).collect()]


def run_flatten_playlists(spark, data_dir):
    return land_copy(_tracks(spark, data_dir), "playlist_tracks")


def run_playlist_entries(spark, data_dir):
    return playlist_entries(read_table(spark, data_dir, "playlist_slices"))


def run_song_credits(spark, data_dir):
    return song_credits(_songs(spark, data_dir))


def run_catalog_counts(spark, data_dir):
    return catalog_counts(_tracks(spark, data_dir))


def run_top_tracks(spark, data_dir):
    return top_tracks(_tracks(spark, data_dir))


def run_top_uncatalogued(spark, data_dir):
    return top_uncatalogued(_tracks(spark, data_dir), _songs(spark, data_dir))


def run_most_danceable(spark, data_dir):
    return most_danceable(_songs(spark, data_dir), _tracks(spark, data_dir))


def run_longest_playlist(spark, data_dir):
    return longest_playlist(_tracks(spark, data_dir))


def run_most_followed(spark, data_dir):
    return most_followed(_tracks(spark, data_dir))


def run_popularity_vs_plays(spark, data_dir):
    return popularity_vs_plays(_tracks(spark, data_dir), _songs(spark, data_dir))


def _popular(spark, data_dir):
    return popular_appearances(_tracks(spark, data_dir), _songs(spark, data_dir))


def run_popular_appearances(spark, data_dir):
    return _popular(spark, data_dir)


def run_popular_distributions(spark, data_dir):
    return popular_distributions(_popular(spark, data_dir))


def run_popular_danceability_by_year(spark, data_dir):
    return popular_danceability_by_year(_popular(spark, data_dir))


def run_feature_trends(spark, data_dir):
    return feature_trends(_popular(spark, data_dir))


def run_artist_reach(spark, data_dir):
    return artist_reach(_tracks(spark, data_dir), _songs(spark, data_dir))


def run_playlist_similarity(spark, data_dir):
    return playlist_similarity(_tracks(spark, data_dir))


def run_cooccurring_by_id(spark, data_dir):
    return cooccurring_by_id(_tracks(spark, data_dir), _songs(spark, data_dir), default_anchors(spark, data_dir))


def run_cooccurring_by_name(spark, data_dir):
    return cooccurring_by_name(_tracks(spark, data_dir), default_anchors(spark, data_dir))


def run_same_key_tempo(spark, data_dir):
    return same_key_tempo(_songs(spark, data_dir), default_anchors(spark, data_dir))


def run_same_artist(spark, data_dir):
    return same_artist(_songs(spark, data_dir), default_anchors(spark, data_dir))


def run_similar_features(spark, data_dir):
    return similar_features(_songs(spark, data_dir), default_anchors(spark, data_dir)[0])


def run_mixable_songs(spark, data_dir):
    return mixable_songs(_songs(spark, data_dir))


def run_feature_histograms(spark, data_dir):
    return feature_histograms(_tracks(spark, data_dir), _songs(spark, data_dir))


def run_energy_trend(spark, data_dir):
    return energy_trend(_songs(spark, data_dir))


def run_nearest_songs(spark, data_dir):
    return nearest_songs(_songs(spark, data_dir))


def run_similar_loudness(spark, data_dir):
    return similar_loudness(_songs(spark, data_dir), default_anchors(spark, data_dir)[0])


def run_similar_mood(spark, data_dir):
    return similar_mood(_songs(spark, data_dir), default_anchors(spark, data_dir)[0])


def run_candidate_pool(spark, data_dir):
    return candidate_pool(_tracks(spark, data_dir), _songs(spark, data_dir), default_anchors(spark, data_dir))


def _chosen_ids(spark, data_dir) -> DataFrame:
    """Default chosen songs: the tracks of the recommendation pool."""
    pool = candidate_pool(_tracks(spark, data_dir), _songs(spark, data_dir), default_anchors(spark, data_dir))
    return pool.select(F.col("track_id").alias("id"))


def run_sequence_playlist(spark, data_dir):
    return sequence_playlist(_songs(spark, data_dir), _chosen_ids(spark, data_dir))


def run_playlist_profile(spark, data_dir):
    return playlist_profile(_songs(spark, data_dir), _chosen_ids(spark, data_dir))


# The same answers in plain SQL (DuckDB dialect) over the raw tables, for independent checks ----
# Statements for the recommendation sources use the default anchors of the ready-made jobs: the
# names of the two catalogued songs with the most playlist appearances.

def _strip_sql(c: str) -> str:
    return f"regexp_extract({c}, '([^:]*)$', 1)"


_TRACKS_CTE = (
    "tracks AS (SELECT name AS playlist_name, pid AS playlist_id, (t.pos + 1)::INTEGER AS playlist_position, "
    "num_followers AS playlist_followers, t.track_name AS track_name, "
    f"{_strip_sql('t.track_uri')} AS track_id, t.album_name AS album_name, {_strip_sql('t.album_uri')} AS album_id, "
    f"t.artist_name AS artist_name, {_strip_sql('t.artist_uri')} AS artist_id, t.duration_ms AS duration "
    "FROM (SELECT pid, name, num_followers, unnest(tracks) AS t FROM playlist_slices))")
_POPULAR_CTE = (
    "popular AS (SELECT t.playlist_id, t.playlist_position, t.track_id, s.name, s.popularity, "
    "CASE WHEN regexp_matches(substr(s.release_date, 1, 4), '^[0-9]{4}$') "
    "THEN CAST(substr(s.release_date, 1, 4) AS INTEGER) END AS release_year, "
    "s.key, s.danceability, s.energy, s.loudness, s.duration_ms "
    "FROM tracks t JOIN song_catalog s ON t.track_id = s.id "
    "WHERE s.popularity >= 80 AND release_year > 1900 AND release_year <= year(current_date))")
_ANCHORS_CTE = (
    "ranked_names AS (SELECT name, row_number() OVER (ORDER BY n DESC, name) AS r FROM "
    "(SELECT s.name, count(*) AS n FROM tracks t JOIN song_catalog s ON t.track_id = s.id "
    "WHERE s.name IS NOT NULL GROUP BY s.name)), "
    "anchor_names AS (SELECT name FROM ranked_names WHERE r <= 2), "
    "first_anchor AS (SELECT * FROM song_catalog WHERE name = (SELECT name FROM ranked_names WHERE r = 1) "
    "ORDER BY id LIMIT 1), "
    "anchors AS (SELECT * FROM song_catalog WHERE name IN (SELECT name FROM anchor_names))")

FLATTEN_PLAYLISTS_SQL = f"WITH {_TRACKS_CTE} SELECT * FROM tracks"

CATALOG_COUNTS_SQL = f"""WITH {_TRACKS_CTE}
SELECT count(DISTINCT track_id) + max(CASE WHEN track_id IS NULL THEN 1 ELSE 0 END) AS distinct_tracks,
       count(DISTINCT artist_id) + max(CASE WHEN artist_id IS NULL THEN 1 ELSE 0 END) AS distinct_artists
FROM tracks"""

TOP_TRACKS_SQL = f"""WITH {_TRACKS_CTE}
SELECT row_number() OVER (ORDER BY count DESC, track_name ASC NULLS LAST, artist_name ASC NULLS LAST)::INTEGER
           AS rank_position, track_name, artist_name, count
FROM (SELECT track_name, artist_name, count(*) AS count FROM tracks GROUP BY track_name, artist_name)
QUALIFY rank_position <= 50"""

TOP_UNCATALOGUED_SQL = f"""WITH {_TRACKS_CTE}
SELECT track_name, artist_name, count(*) AS count FROM tracks
WHERE track_id IS NULL OR track_id NOT IN (SELECT id FROM song_catalog WHERE id IS NOT NULL)
GROUP BY track_name, artist_name ORDER BY count DESC, track_name ASC NULLS LAST, artist_name ASC NULLS LAST
LIMIT 1"""

MOST_DANCEABLE_SQL = f"""WITH {_TRACKS_CTE},
best AS (SELECT id, name, danceability FROM song_catalog WHERE danceability IS NOT NULL
         ORDER BY danceability DESC, id ASC NULLS LAST, name ASC NULLS LAST LIMIT 1)
SELECT id, name, danceability, (SELECT count(*) FROM tracks WHERE track_id = best.id) AS appearances
FROM best"""

LONGEST_PLAYLIST_SQL = f"""WITH {_TRACKS_CTE}
SELECT playlist_id, playlist_name, avg(duration) AS mean_duration FROM tracks
GROUP BY playlist_id, playlist_name HAVING avg(duration) IS NOT NULL
ORDER BY mean_duration DESC, playlist_id LIMIT 1"""

MOST_FOLLOWED_SQL = f"""WITH {_TRACKS_CTE}
SELECT DISTINCT playlist_id, playlist_name, playlist_followers FROM tracks
ORDER BY playlist_followers DESC NULLS LAST, playlist_id LIMIT 1"""

POPULARITY_VS_PLAYS_SQL = f"""WITH {_TRACKS_CTE},
per AS (SELECT t.track_id, count(*) AS appearances, avg(s.popularity) AS mean_popularity
        FROM tracks t JOIN song_catalog s ON t.track_id = s.id GROUP BY t.track_id),
fit AS (SELECT regr_sxy(mean_popularity, appearances)
                   / nullif(sqrt(regr_sxx(mean_popularity, appearances) * regr_syy(mean_popularity, appearances)), 0)
                   AS correlation,
               CASE WHEN regr_count(mean_popularity, appearances) >= 2
                    THEN regr_sxy(mean_popularity, appearances) / nullif(regr_sxx(mean_popularity, appearances), 0)
               END AS slope,
               regr_avgy(mean_popularity, appearances) AS my, regr_avgx(mean_popularity, appearances) AS mx
        FROM per WHERE mean_popularity IS NOT NULL)
SELECT track_id, appearances, mean_popularity, correlation, slope, my - slope * mx AS intercept FROM per, fit"""

POPULAR_APPEARANCES_SQL = f"WITH {_TRACKS_CTE}, {_POPULAR_CTE} SELECT * FROM popular"

POPULAR_DISTRIBUTIONS_SQL = f"""WITH {_TRACKS_CTE}, {_POPULAR_CTE}
SELECT 'year' AS dimension, release_year AS bucket, count(*) AS appearances FROM popular GROUP BY release_year
UNION ALL
SELECT 'decade', (floor(release_year / 10) * 10)::INTEGER, count(*) FROM popular
GROUP BY (floor(release_year / 10) * 10)::INTEGER
UNION ALL
SELECT 'key', key, count(*) FROM popular GROUP BY key"""

POPULAR_DANCEABILITY_BY_YEAR_SQL = f"""WITH {_TRACKS_CTE}, {_POPULAR_CTE},
vals AS (SELECT release_year, danceability AS v FROM popular WHERE danceability IS NOT NULL),
q AS (SELECT release_year, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM vals GROUP BY release_year)
SELECT q.release_year, n, q1, median, q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN vals ON q.release_year IS NOT DISTINCT FROM vals.release_year
GROUP BY q.release_year, n, q1, median, q3"""


def _trend_sql(feature: str, expr: str) -> str:
    y = "popularity::DOUBLE"
    slope = (f"CASE WHEN regr_count({y}, {expr}) >= 2 "
             f"THEN regr_sxy({y}, {expr}) / nullif(regr_sxx({y}, {expr}), 0) END")
    return (f"SELECT '{feature}' AS feature, regr_count({y}, {expr})::BIGINT AS n, {slope} AS slope, "
            f"regr_avgy({y}, {expr}) - ({slope}) * regr_avgx({y}, {expr}) AS intercept, "
            f"CASE WHEN ({slope}) IS NOT NULL THEN regr_sxy({y}, {expr}) * regr_sxy({y}, {expr}) "
            f"/ nullif(regr_sxx({y}, {expr}) * regr_syy({y}, {expr}), 0) END AS r2 FROM popular")


FEATURE_TRENDS_SQL = (f"WITH {_TRACKS_CTE}, {_POPULAR_CTE} " + _trend_sql("seconds", "duration_ms / 1000")
                      + " UNION ALL " + _trend_sql("energy", "energy") + " UNION ALL "
                      + _trend_sql("loudness", "loudness"))

COOCCURRING_BY_ID_SQL = f"""WITH {_TRACKS_CTE}, {_ANCHORS_CTE},
anchor_ids AS (SELECT DISTINCT id FROM anchors),
per_list AS (SELECT playlist_id, count(*) AS a FROM tracks WHERE track_id IN (SELECT id FROM anchor_ids)
             GROUP BY playlist_id),
counts AS (SELECT t.track_id, t.track_name, t.artist_name, sum(p.a) AS count FROM tracks t
           JOIN per_list p ON t.playlist_id = p.playlist_id
           WHERE t.track_id IS NULL OR t.track_id NOT IN (SELECT id FROM anchor_ids)
           GROUP BY t.track_id, t.track_name, t.artist_name)
SELECT track_id, track_name, artist_name, count::BIGINT AS count,
       row_number() OVER (ORDER BY count DESC, track_id ASC NULLS LAST, track_name ASC NULLS LAST,
                          artist_name ASC NULLS LAST)::INTEGER AS rank_position
FROM counts"""

COOCCURRING_BY_NAME_SQL = f"""WITH {_TRACKS_CTE}, {_ANCHORS_CTE},
lists AS (SELECT DISTINCT playlist_id FROM tracks WHERE track_name IN (SELECT name FROM anchor_names))
SELECT track_name, count(*) AS count FROM tracks
WHERE playlist_id IN (SELECT playlist_id FROM lists)
  AND (track_name IS NULL OR track_name NOT IN (SELECT name FROM anchor_names))
GROUP BY track_name"""

SAME_KEY_TEMPO_SQL = f"""WITH {_TRACKS_CTE}, {_ANCHORS_CTE}
SELECT a.id AS anchor_id, s.id, s.name, s.key, s.tempo FROM anchors a JOIN song_catalog s
  ON s.key = a.key AND abs(s.tempo - a.tempo) <= 10 AND s.id <> a.id"""

SAME_ARTIST_SQL = f"""WITH {_TRACKS_CTE}, {_ANCHORS_CTE}
SELECT id, name, artists FROM song_catalog
WHERE artists IN (SELECT artists FROM anchors WHERE artists IS NOT NULL)
  AND id NOT IN (SELECT id FROM anchors)"""

_SCALED = " + ".join(
    f"power((s.{f} - b.lo_{f}) / nullif(b.hi_{f} - b.lo_{f}, 0) - a.{f}, 2)" for f in SIMILARITY_FEATURES)

SIMILAR_FEATURES_SQL = f"""WITH {_TRACKS_CTE}, {_ANCHORS_CTE},
b AS (SELECT {", ".join(f"min({f}) AS lo_{f}, max({f}) AS hi_{f}" for f in SIMILARITY_FEATURES)} FROM song_catalog),
scored AS (SELECT s.id, s.name, sqrt({_SCALED}) AS distance FROM song_catalog s, b, first_anchor a
           WHERE s.year = a.year AND s.id <> a.id
             AND {" AND ".join(f"s.{f} IS NOT NULL" for f in SIMILARITY_FEATURES)})
SELECT row_number() OVER (ORDER BY distance, id, name NULLS LAST)::INTEGER AS rank_position, id, name, distance
FROM scored WHERE distance IS NOT NULL QUALIFY rank_position <= 20"""

SIMILAR_LOUDNESS_SQL = f"""WITH {_TRACKS_CTE}, {_ANCHORS_CTE}
SELECT s.id, s.name, s.loudness, s.energy FROM song_catalog s, first_anchor a
WHERE abs(s.loudness - a.loudness) < 2 AND abs(s.energy - a.energy) < 0.1 AND s.id <> a.id"""

SIMILAR_MOOD_SQL = f"""WITH {_TRACKS_CTE}, {_ANCHORS_CTE}
SELECT s.id, s.name, s.acousticness, s.danceability, s.year FROM song_catalog s, first_anchor a
WHERE abs(s.acousticness - a.acousticness) <= 0.1 AND abs(s.danceability - a.danceability) <= 0.1
  AND s.name IS DISTINCT FROM a.name"""

PLAYLIST_SIMILARITY_SQL = f"""WITH {_TRACKS_CTE},
held AS (SELECT DISTINCT playlist_id, track_id FROM tracks WHERE track_id IS NOT NULL),
sizes AS (SELECT track_id, count(*) AS n FROM held GROUP BY track_id),
pairs AS (SELECT a.track_id AS track_a, b.track_id AS track_b, count(*) AS shared
          FROM held a JOIN held b ON a.playlist_id = b.playlist_id AND a.track_id < b.track_id GROUP BY ALL)
SELECT track_a, track_b, a.n AS playlists_a, b.n AS playlists_b, shared, shared / (a.n + b.n - shared) AS jaccard
FROM pairs JOIN sizes a ON a.track_id = track_a JOIN sizes b ON b.track_id = track_b"""

MIXABLE_SONGS_SQL = """SELECT a.id AS song_a, b.id AS song_b, min(abs(a.tempo - b.tempo)) AS tempo_gap
FROM song_catalog a JOIN song_catalog b ON a.key = b.key AND a.id < b.id
WHERE abs(a.tempo - b.tempo) <= 10 AND abs(a.loudness - b.loudness) < 2 AND abs(a.energy - b.energy) < 0.1
GROUP BY ALL"""

PLAYLIST_ENTRIES_SQL = """SELECT pid, slice_name, name, t.pos AS entry_pos, t.track_name AS entry_track_name, t.track_uri AS entry_track_uri,
  t.album_name AS entry_album_name, t.album_uri AS entry_album_uri, t.duration_ms AS entry_duration_ms,
  t.artist_name AS entry_artist_name, t.artist_uri AS entry_artist_uri
FROM (SELECT pid, slice_name, name, unnest(tracks) AS t FROM playlist_slices)"""

SONG_CREDITS_SQL = r"""SELECT DISTINCT id, name, trim(regexp_replace(regexp_replace(regexp_replace(
  artists, '^\s*\[|\]\s*$', '', 'g'), '[''"]', '', 'g'), '\s*,\s*', ',', 'g')) AS artists FROM song_catalog"""
