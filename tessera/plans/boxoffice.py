"""Box-office analyses: yearly chart pages parsed into films, genre and month summaries, a
ticket trend, and metadata lookups attached to films for genre, rating, score and runtime.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera._shipping import ship_by_value
from tessera.functions import month_label, parse_digits, parse_first_number, safe_double, trim_unicode
from tessera.operators.aggregates import exact_mean
from tessera.operators.keyed import table_function
from tessera.operators.linkage import edit_join, one_to_one, plain_title
from tessera.operators.ranking import latest_per_key, top_k_ties
from tessera.operators.stats import gini, linear_fit, loess_grid
from tessera.plans import pages as pagedata
from tessera.sources.landing import land_copy
from tessera.tables import read_table

ship_by_value(__name__)

CHART_COLUMNS = ("year", "movie", "genre", "mpaa", "gross", "tickets_sold", "release_date")
# Fields of a metadata reply; every value arrives as text and "N/A" marks a missing value.
REPLY_SCHEMA = ("Response string, Error string, Title string, Year string, Rated string, Released string, "
                "Runtime string, Genre string, imdbRating string, imdbVotes string, BoxOffice string, "
                "Plot string")
MISSING = "N/A"


def charts(pages: DataFrame, decoded=None) -> DataFrame:
    return pagedata.yearly_charts(pages, decoded).select(*CHART_COLUMNS)


def chart_genre_share(movies: DataFrame) -> DataFrame:
    rows = movies.where(F.length(trim_unicode("genre")) > 0)
    per = rows.groupBy("year", "genre").agg(F.sum("gross").alias("gross"))
    year_total = F.sum("gross").over(Window.partitionBy("year"))
    return per.withColumn("share", F.try_divide(F.col("gross").cast("double"), year_total.cast("double")))


def monthly_gross(movies: DataFrame) -> DataFrame:
    rows = movies.where(F.col("release_date").isNotNull() & F.col("gross").isNotNull())
    per = rows.groupBy(F.month("release_date").alias("month")).agg(
        F.count(F.lit(1)).alias("films"), F.avg("gross").alias("mean_gross"))
    return per.select("month", month_label(F.col("month")).alias("month_label"), "films", "mean_gross")


def ticket_trend(movies: DataFrame) -> DataFrame:
    """Tickets per year as points, and a locally weighted quadratic trend on 80 grid values."""
    points = movies.groupBy("year").agg(F.sum("tickets_sold").alias("tickets")).where(F.col("year").isNotNull())
    pts = points.select(F.lit("point").alias("kind"), F.col("year").cast("double").alias("x"),
                        F.col("tickets").cast("double").alias("y"))
    trend = loess_grid(points, "year", "tickets").select(F.lit("trend").alias("kind"), "x", "y")
    return pts.unionByName(trend)


def _na(c):
    return F.when(trim_unicode(c) != MISSING, c)


def _reply_fields(year: str) -> list[Column]:
    """Typed fields of a reply held in column ``r``; the year is named ``year``."""
    year_text = F.regexp_extract(_na(F.col("r.Year")), r"([0-9]{4})", 1)
    return [_na(F.col("r.Title")).alias("title"),
            F.when(year_text != "", year_text.cast("int")).alias(year),
            _na(F.col("r.Genre")).alias("genres"), _na(F.col("r.Rated")).alias("rated"),
            safe_double(trim_unicode(_na(F.col("r.imdbRating")))).alias("score"),
            parse_first_number(_na(F.col("r.Runtime")), "int").alias("runtime"),
            parse_digits(_na(F.col("r.BoxOffice"))).alias("box_office")]


def lookup_replies(lookups: DataFrame) -> DataFrame:
    """Successful replies, the latest per requested (title, year), with typed fields."""
    ok = lookups.where((F.col("http_status") == 200) & F.col("body").isNotNull())
    parsed = ok.withColumn("r", F.from_json("body", REPLY_SCHEMA)).where(F.col("r.Response") == "True")
    latest = latest_per_key(parsed.select("query_title", "query_year", "requested_at", "lookup_id", "r"),
                            ["query_title", "query_year"], ["requested_at", "lookup_id"])
    return latest.select("query_title", "query_year", *_reply_fields("reply_year"), "requested_at", "lookup_id")


def enrich_movies(movies: DataFrame, lookups: DataFrame, join_on: str = "returned") -> DataFrame:
    """Chart rows left-joined to replies on the returned title and year (default), so films the
    service respells stay unmatched; ``join_on="request"`` joins on the requested title and year."""
    if join_on not in ("returned", "request"):
        raise ValueError("join_on must be 'returned' or 'request'")
    replies = lookup_replies(lookups)
    if join_on == "returned":
        cond = (movies["movie"] == replies["title"]) & (movies["year"] == replies["reply_year"])
    else:
        cond = (movies["movie"] == replies["query_title"]) & (movies["year"] == replies["query_year"])
    joined = movies.join(replies, cond, "left")
    return joined.select("year", "movie", "gross", "genres", "rated", "score", "runtime", "box_office")


def read_reply(body: str | None) -> list[tuple]:
    """The fields of ``REPLY_SCHEMA`` in a reply's JSON text; anything but an object raises."""
    reply = json.loads(body)
    text = lambda v: v if v is None or isinstance(v, str) else json.dumps(v)
    return [tuple(text(reply.get(field.split()[0])) for field in REPLY_SCHEMA.split(", "))]


def film_metadata(lookups: DataFrame) -> DataFrame:
    """One record per requested film: its latest metadata if any reply found it, or how the latest one failed.

    ``status`` is ``found``, ``not found`` or ``failed``, and ``attempts`` counts the film's replies. No
    reply ends the run, however broken.
    """
    replies = lookups.lateralJoin(table_function(read_reply, REPLY_SCHEMA)(F.col("body").outer()))
    answered = lambda response: (F.col("http_status") == 200) & F.col("ok") & (F.col("Response") == response)
    status = F.when(answered("True"), "found").when(answered("False"), "not found").otherwise("failed")
    fields = [field.split()[0] for field in REPLY_SCHEMA.split(", ")]
    last = F.max(F.struct((status == "found").alias("found"), "requested_at", "lookup_id", status.alias("status"), F.struct(*fields).alias("r")))
    films = replies.groupBy("query_title", "query_year").agg(last.alias("last"), F.count(F.lit(1)).alias("attempts"))
    return (films.select("query_title", "query_year", "last.status", "attempts", F.when(F.col("last.found"), F.col("last.r")).alias("r"))
            .select("query_title", "query_year", "status", "attempts", *_reply_fields("year")))


def match_respelled_films(movies: DataFrame, lookups: DataFrame) -> DataFrame:
    """Chart films without metadata, linked to replies that name the same film in another spelling.

    Only films that no reply matches exactly take part, and replies that match no film. Both sides
    belong to the same year. A film and a returned title are linked once at most, the closest first.
    """
    films = movies.select("movie", "year").where("movie is not null and year is not null").distinct()
    replies = lookup_replies(lookups).where("title is not null and reply_year is not null")
    replies = latest_per_key(replies.drop("query_title", "query_year"), ["title", "reply_year"], ["requested_at", "lookup_id"])
    exact = (F.col("movie") == F.col("title")) & (F.col("year") == F.col("reply_year"))
    open_films = films.join(replies.select("title", "reply_year"), exact, "left_anti").withColumn("film_text", plain_title(F.col("movie")))
    spare = replies.join(films, exact, "left_anti").withColumn("reply_text", plain_title(F.col("title")))
    pairs = edit_join(open_films, spare, ("film_text", "reply_text"), [("year", "reply_year")])
    pairs = pairs.withColumn("spelling", F.levenshtein(F.lower("movie"), F.lower("title")))
    linked = one_to_one(pairs, ["movie", "year"], ["title", "reply_year"], ["edits", "spelling"])
    return linked.select("movie", "year", "title", "genres", "rated", "score", "runtime", "box_office")


def genre_share(enriched: DataFrame) -> DataFrame:
    """Each film credits its full gross to each of its genres; shares divide by the exploded total."""
    rows = enriched.where(F.col("genres").isNotNull() & F.col("gross").isNotNull())
    exploded = rows.select("year", "gross", F.explode(F.split("genres", ",")).alias("genre")) \
        .withColumn("genre", trim_unicode("genre")).where(F.length("genre") > 0)
    per = exploded.groupBy("year", "genre").agg(F.sum("gross").alias("gross"))
    total = F.sum("gross").over(Window.partitionBy("year"))
    return per.withColumn("share", F.try_divide(F.col("gross").cast("double"), total.cast("double")))


def top_genres(shares: DataFrame, k: int = 6) -> DataFrame:
    means = shares.groupBy("genre").agg(exact_mean("share", 15).alias("mean_share"))
    best = top_k_ties(means, k, "mean_share")
    return shares.join(best, "genre").select("year", "genre", "share", "mean_share")


def score_vs_gross(enriched: DataFrame) -> DataFrame:
    fit = linear_fit(F.col("box_office").cast("double"), F.col("score"))
    return enriched.agg(fit["n"].cast("long").alias("n"), fit["slope"].alias("slope"),
                        fit["intercept"].alias("intercept"), fit["r2"].alias("r2"))


def runtime_trend(enriched: DataFrame) -> DataFrame:
    return (enriched.where(F.col("runtime").isNotNull()).groupBy("year")
            .agg(F.count(F.lit(1)).alias("films"), F.avg("runtime").alias("mean_runtime")))


def rating_mix(enriched: DataFrame) -> DataFrame:
    per = enriched.where(F.col("rated").isNotNull()).groupBy("year", "rated").agg(F.count(F.lit(1)).alias("films"))
    return per.withColumn("share", F.col("films") / F.sum("films").over(Window.partitionBy("year")))


def genre_concentration(shares: DataFrame) -> DataFrame:
    g = gini(shares, "share", ["year"])
    return g.select("year", F.col("n").alias("genres"), F.coalesce("gini", F.lit(0.0)).alias("gini"))


def lookup_keys(requests: DataFrame, base_url: str, params: dict | None = None) -> DataFrame:
    """Fetch keys ``(topic, page_key, url)`` for (movie, year) requests: one URL per distinct pair,
    the title and year URL-encoded as ``t`` and ``y`` after any fixed ``params``."""
    fixed = "".join(f"{k}={v}&" for k, v in (params or {}).items())
    pairs = requests.select("movie", "year").where(F.col("movie").isNotNull() & F.col("year").isNotNull()).distinct()
    url = F.concat(F.lit(f"{base_url}?{fixed}t="), F.url_encode("movie"), F.lit("&y="), F.col("year").cast("string"))
    return pairs.select(F.lit("lookup").alias("topic"),
                        F.to_json(F.struct("movie", "year")).alias("page_key"), url.alias("url"))


def fetch_lookups(requests: DataFrame, fetch, landing: str, base_url: str, params: dict | None = None,
                  tasks: int = 64) -> DataFrame:
    """Look up each distinct requested (movie, year) once, skipping pairs already answered, and
    return every landed reply in the lookup-reply shape (query title and year, time, status, body).

    Requests run on the executors through ``fetch(url) -> (status, body)``; see ``sources.keyed_pages``.
    """
    from tessera.sources.keyed_pages import fetch_keyed_pages
    landed = fetch_keyed_pages(lookup_keys(requests, base_url, params), fetch, landing, tasks)
    key = F.from_json("page_key", "movie string, year int")
    return landed.select(
        F.xxhash64("url", "fetched_at").alias("lookup_id"), key["movie"].alias("query_title"),
        key["year"].alias("query_year"), F.col("fetched_at").alias("requested_at"), "http_status",
        F.col("html").alias("body"))


def answer_requests(requests: DataFrame, fetch, landing: str, base_url: str) -> DataFrame:
    """Look up every requested (movie, year) without an answer in ``landing``, and return each pair's
    newest reply. Failed requests are kept too and asked again on the next run."""
    landed = fetch_lookups(requests, fetch, landing, base_url)
    newest = latest_per_key(landed, ["query_title", "query_year"], ["requested_at", "lookup_id"])
    asked = requests.select(F.col("movie").alias("query_title"), F.col("year").alias("query_year")).distinct()
    return newest.join(asked, ["query_title", "query_year"], "left_semi").select(
        "query_title", "query_year", "http_status", F.when(F.col("http_status") == 200, F.col("body")).alias("body"))


def lookup_requests(movies: DataFrame, lookups: DataFrame) -> DataFrame:
    pairs = movies.select("movie", "year").where(F.col("movie").isNotNull() & F.col("year").isNotNull()).distinct()
    done = lookups.where(F.col("http_status") == 200).select(
        F.col("query_title").alias("movie"), F.col("query_year").alias("year"))
    return pairs.join(done, ["movie", "year"], "left_anti")


# Jobs -----------------------------------------------------------------------------------------

def _charts(spark, data_dir):
    return charts(read_table(spark, data_dir, "scraped_pages"))


def _enriched(spark, data_dir):
    return enrich_movies(_charts(spark, data_dir), read_table(spark, data_dir, "movie_lookups"))


def run_yearly_charts(spark, data_dir):
    """Write the chart table and the list of years without a usable chart."""
    pages = read_table(spark, data_dir, "scraped_pages")
    decoded = pagedata.decode_pages(pages, "box_office")
    land_copy(pagedata.chart_years_missing(pages, decoded), "chart_years_missing")
    return land_copy(charts(pages, decoded), "yearly_charts")


def run_chart_genre_share(spark, data_dir):
    return chart_genre_share(_charts(spark, data_dir))


def run_monthly_gross(spark, data_dir):
    return monthly_gross(_charts(spark, data_dir))


def run_ticket_trend(spark, data_dir):
    return ticket_trend(_charts(spark, data_dir))


def run_enrich_movies(spark, data_dir):
    return _enriched(spark, data_dir)


def run_film_metadata(spark, data_dir):
    return film_metadata(read_table(spark, data_dir, "movie_lookups"))


def run_match_respelled_films(spark, data_dir):
    return match_respelled_films(_charts(spark, data_dir), read_table(spark, data_dir, "movie_lookups"))


def run_genre_share(spark, data_dir):
    return genre_share(_enriched(spark, data_dir))


def run_top_genres(spark, data_dir):
    return top_genres(genre_share(_enriched(spark, data_dir)))


def run_score_vs_gross(spark, data_dir):
    return score_vs_gross(_enriched(spark, data_dir))


def run_runtime_trend(spark, data_dir):
    return runtime_trend(_enriched(spark, data_dir))


def run_rating_mix(spark, data_dir):
    return rating_mix(_enriched(spark, data_dir))


def run_genre_concentration(spark, data_dir):
    return genre_concentration(genre_share(_enriched(spark, data_dir)))


def run_lookup_requests(spark, data_dir):
    return lookup_requests(_charts(spark, data_dir), read_table(spark, data_dir, "movie_lookups"))
