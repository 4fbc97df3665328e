"""Track suggestions for every playlist, learned from all playlists.

Two tracks are neighbours if playlists hold both. A track's neighbour list names the tracks that
follow from it most strongly, and a playlist's suggestions are the best sums over its own tracks'
lists. One track per playlist is hidden from learning, so that suggestions can be judged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import partners_within
from tessera.operators.ranking import ordinal
from tessera.plans.playlists import flatten_playlists
from tessera.session import workspace
from tessera.tables import read_table

#: Neighbours kept per track.
NEIGHBOURS = 100
#: How far a neighbour's own popularity is discounted: 0 not at all, 1 fully.
DISCOUNT = 0.1
#: Playlists that a track must be in before its neighbours count half of what they would for a common one.
TRUSTED = 10
#: Tracks of one playlist that are listed together at most.
PAIRED = 500
#: Playlists of a track whose partners are counted in one task; those of a more frequent track are split.
COUNTED = 50_000
_SCALE = 1e9  # scores are whole numbers, so that sums don't depend on the order of rows


def hide_last_track(tracks: DataFrame) -> DataFrame:
    """(playlist_id, track_id, hidden_track_id): the distinct tracks that each playlist keeps.

    Hidden is the track at the largest position, of several the one with the largest id. All its rows
    in that playlist go. Rows without a track id don't count.
    """
    held = tracks.where(F.col("track_id").isNotNull()).select("playlist_id", "track_id", "playlist_position")
    last = held.groupBy("playlist_id").agg(F.max(F.struct("playlist_position", "track_id"))["track_id"].alias("hidden_track_id"))
    return (held.select("playlist_id", "track_id").distinct().join(last, "playlist_id")
            .where(F.col("track_id") != F.col("hidden_track_id")))


def shared_playlists(kept: DataFrame, paired: int = PAIRED, counted: int = COUNTED) -> DataFrame:
    """(track_id, other_id, shared): in how many playlists two different tracks stand together, both ways.

    ``playlists`` and ``other_playlists`` say in how many each of them is.
    """
    sizes = kept.groupBy("track_id").agg(F.count(F.lit(1)).cast("int").alias("playlists"))
    sized = kept.join(sizes, "track_id").select("playlist_id", F.struct("track_id", "playlists").alias("track"))
    met = partners_within(sized, "playlist_id", "track", "others", paired, both=True)
    slices = F.ceil(F.col("track.playlists") / counted)
    met = met.select("track", "others", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)).alias("slice"))
    mine = F.when(slices == 1, F.col("others")).otherwise(F.filter("others", lambda o: F.pmod(F.xxhash64(o["track_id"]), slices) == F.col("slice")))
    lists = met.select("track.*", "slice", mine.alias("others")).select(
        "track_id", "playlists", "slice", F.col("others.track_id").alias("ids"), F.col("others.playlists").alias("sizes")).repartition("track_id", "slice")
    return (lists.select("track_id", "playlists", "slice", F.inline(F.arrays_zip("ids", "sizes")).alias("other_id", "other_playlists"))
            .groupBy("track_id", "playlists", "slice", "other_id", "other_playlists").agg(F.count(F.lit(1)).alias("shared")).drop("slice"))


def _best(by: str, score: Column, tie: str, most: int, df: DataFrame) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(by).orderBy(score.desc(), F.col(tie)))
    return df.withColumn("place", place).where(F.col("place") <= most)


def neighbour_lists(kept: DataFrame, most: int = NEIGHBOURS, discount: float = DISCOUNT) -> DataFrame:
    """(track_id, other_id, score): the ``most`` tracks that follow most strongly from each track.

    The score is the share of the track's playlists that hold the other one, divided by the other
    one's number of playlists to the power of ``discount``. Tracks in few playlists say little, so
    ``TRUSTED`` is added to their number.
    """
    scored = shared_playlists(kept).select("track_id", "other_id", F.round(
        _SCALE * F.col("shared") / (F.col("playlists") + TRUSTED) / F.pow("other_playlists", F.lit(discount))).cast("int").alias("score"))
    return _best("track_id", F.col("score"), "other_id", most, scored).drop("place")


def recommend_tracks(tracks: DataFrame, k: int = 10) -> DataFrame:
    """``k`` further tracks for every playlist that keeps one, best first, beside its hidden track.

    Where neighbour lists give fewer than ``k``, the tracks that most playlists keep follow. There are
    fewer than ``k`` rows only if other playlists keep no more tracks.
    """
    workspace(tracks.sparkSession)
    named = hide_last_track(tracks).checkpoint()
    # Tracks go by number, in the order of their ids, since each playlist gathers the lists of all its tracks.
    numbers = ordinal(named.select("track_id").distinct(), ["track_id"], "number")
    kept = named.join(numbers, "track_id").select("playlist_id", F.col("number").alias("track_id"), "hidden_track_id").checkpoint()
    held = kept.select("playlist_id", "track_id")
    lists = neighbour_lists(held).groupBy("track_id").agg(F.collect_list("other_id").alias("others"), F.collect_list("score").alias("scores"))
    # A playlist's own tracks join the lists with a score below all others, by which they are left out.
    gathered = held.join(lists, "track_id").select(
        "playlist_id", F.concat(F.array("track_id"), "others").alias("others"), F.concat(F.array(F.lit(-1)), "scores").alias("scores")).repartition("playlist_id")
    found = (gathered.select("playlist_id", F.inline(F.arrays_zip("others", "scores")).alias("track_id", "score"))
             .groupBy("playlist_id", "track_id").agg(F.sum("score").alias("score"), F.min("score").alias("least")).where("least >= 0"))
    found = _best("playlist_id", F.col("score"), "track_id", k, found).select("playlist_id", "track_id", "place").checkpoint()

    # A playlist with n tracks finds k others among the n + k most popular ones.
    popular = ordinal(held.groupBy("track_id").agg(F.count(F.lit(1)).alias("playlists")), [F.desc("playlists"), "track_id"], "rank", "long")
    sizes = kept.groupBy("playlist_id", "hidden_track_id").agg(F.count(F.lit(1)).alias("size"))
    short = (sizes.join(found.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("found")), "playlist_id", "left")
             .where(F.coalesce("found", F.lit(0)) < k)
             .select("playlist_id", F.explode(F.sequence(F.lit(1).cast("long"), F.col("size") + 2 * k)).alias("rank")))
    more = (short.join(popular, "rank").select("playlist_id", "track_id", (F.col("rank") + k).alias("place"))
            .join(held.union(found.select("playlist_id", "track_id")), ["playlist_id", "track_id"], "left_anti"))
    place = F.row_number().over(Window.partitionBy("playlist_id").orderBy("place"))
    return (found.union(more).withColumn("rank_position", place).where(F.col("rank_position") <= k)
            .withColumnRenamed("track_id", "number").join(numbers, "number")
            .join(sizes.drop("size"), "playlist_id").select("playlist_id", "rank_position", "track_id", "hidden_track_id"))


def hit_rate(suggestions: DataFrame) -> float:
    """Share of playlists whose hidden track is among their suggestions; null without any."""
    hit = suggestions.groupBy("playlist_id").agg(F.max((F.col("track_id") == F.col("hidden_track_id")).cast("int")).alias("hit"))
    return hit.agg(F.avg("hit")).first()[0]


def run_recommend_tracks(spark, data_dir):
    return recommend_tracks(flatten_playlists(read_table(spark, data_dir, "playlist_slices")))
