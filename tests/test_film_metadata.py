"""Metadata records and the table function behind them; all replies here are made up."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from tessera.operators.keyed import table_function
from tessera.plans import boxoffice
from tessera.tables import read_table

LOOKUPS = "lookup_id long, query_title string, query_year int, requested_at timestamp, http_status int, body string"


def test_table_function_keeps_failures(spark):
    split = table_function(lambda text, sep: [(part, len(part)) for part in text.split(sep)], "part string, size int")
    df = spark.createDataFrame([(1, "a,bc"), (2, None), (3, "")], "id int, text string")
    rows = df.lateralJoin(split(F.col("text").outer(), F.lit(","))).orderBy("id", "part").collect()
    assert [(r.id, r.ok, r.part, r.size) for r in rows] == [(1, True, "a", 1), (1, True, "bc", 2), (2, False, None, None), (3, True, "", 0)]
    assert rows[2].failure.startswith("AttributeError")


def test_every_film_has_one_record(spark):
    good = {"Response": "True", "Title": "Up", "Year": "2009–2011", "Genre": "N/A", "Runtime": "96 min", "imdbRating": "8.3", "BoxOffice": "$1,234"}
    replies = [
        ("found, then failing", 3, 200, json.dumps(good)), ("found, then failing", 4, 500, None),
        ("tie", 5, 200, json.dumps({**good, "Title": "First"})), ("tie", 5, 200, json.dumps({**good, "Title": "Second"})),
        ("missing", 1, 500, None), ("missing", 2, 200, '{"Response": "False", "Error": "Movie not found!"}'),
        ("broken", 1, 200, '{"Response": "Tr'), ("a list", 1, 200, "[1]"), ("nothing", 1, 200, None), ("error page", 1, 404, json.dumps(good)),
        ("odd fields", 1, 200, json.dumps({"Response": "True", "Title": ["x"], "Year": 1999, "Runtime": "soon", "imdbRating": {}, "BoxOffice": "-"})),
    ]
    rows = [(k, title, 2009, datetime(2024, 1, day), status, body) for k, (title, day, status, body) in enumerate(replies)]
    got = {r.query_title: tuple(r)[2:] for r in boxoffice.film_metadata(spark.createDataFrame(rows, LOOKUPS)).collect()}
    up = (2009, None, None, 8.3, 96, 1234)
    none = (None,) * 7
    assert got == {
        "found, then failing": ("found", 2, "Up", *up), "tie": ("found", 2, "Second", *up), "missing": ("not found", 2, *none),
        "broken": ("failed", 1, *none), "a list": ("failed", 1, *none), "nothing": ("failed", 1, *none), "error page": ("failed", 1, *none),
        "odd fields": ("found", 1, '["x"]', 1999, None, None, None, None, None)}


def test_records_agree_with_the_replies_that_films_are_enriched_with(spark, odd_dir):
    lookups = read_table(spark, odd_dir, "movie_lookups")
    records = boxoffice.run_film_metadata(spark, odd_dir).cache()
    films = lookups.select("query_title", "query_year").distinct().count()
    assert records.count() == films and records.agg(F.sum("attempts")).first()[0] == lookups.count()
    columns = ["query_title", "query_year", "title", "year", "genres", "rated", "score", "runtime", "box_office"]
    found = records.where("status = 'found'").select(columns)
    replies = boxoffice.lookup_replies(lookups).withColumnRenamed("reply_year", "year").select(columns)
    assert found.exceptAll(replies).isEmpty() and replies.exceptAll(found).isEmpty()
