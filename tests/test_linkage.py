"""Linking texts across spellings: all close pairs are found, each is linked once, and films get the right replies."""

import os
import random

from pyspark.sql import functions as F

from tessera.operators import linkage
from tessera.plans import boxoffice
from tessera.tables import read_table


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def respelled(r, text):
    letters = list(text)
    for _ in range(r.randrange(4)):
        at = r.randrange(len(letters) + 1)
        letters[at:at + r.randrange(2)] = r.choice(["", "x", "a", "ñ"])
    return "".join(letters)


def test_edit_join_finds_every_close_pair(spark):
    r = random.Random(4)
    left = ["".join(r.choices("abc ", k=r.randrange(0, 34))) for _ in range(70)]
    right = [respelled(r, r.choice(left)) for _ in range(120)]
    a = spark.createDataFrame([*enumerate(left), (999, None)], "i int, a string")
    b = spark.createDataFrame([*enumerate(right), (999, None)], "j int, b string")
    got = {(x.i, x.j): x.edits for x in linkage.edit_join(a, b, ("a", "b")).collect()}
    want = {(i, j): edits(x, y) for i, x in enumerate(left) for j, y in enumerate(right) if edits(x, y) <= max(len(x), len(y)) // 8}
    assert got == want and sum(n > 0 for n in want.values()) > 20


def test_edit_join_keeps_other_keys_apart(spark):
    a = spark.createDataFrame([(1, 2000, "same title"), (2, 2001, "same title"), (3, None, "same title")], "i int, y int, a string")
    b = spark.createDataFrame([(5, 2000, "same titles")], "j int, z int, b string")
    assert [(r.i, r.j, r.edits) for r in linkage.edit_join(a, b, ("a", "b"), [("y", "z")]).collect()] == [(1, 5, 1)]


def test_one_to_one_takes_the_best_first(spark):
    r = random.Random(6)
    pairs = sorted({(r.randrange(20), r.randrange(20)): r.randrange(5) for _ in range(150)}.items(), key=lambda x: (x[1], x[0]))
    want, lefts, rights = set(), set(), set()
    for (a, b), _ in pairs:
        if a not in lefts and b not in rights:
            want.add((a, b))
            lefts.add(a)
            rights.add(b)
    df = spark.createDataFrame([(a, b, n) for (a, b), n in pairs], "a int, b int, n int")
    assert {(x.a, x.b) for x in linkage.one_to_one(df, ["a"], ["b"], ["n"]).collect()} == want
    assert linkage.one_to_one(df.limit(0), ["a"], ["b"], ["n"]).count() == 0


def test_plain_titles(spark):
    same = [("The Café & Bar", "CAFE AND BAR, The"), ("Director's Cut", "director’s cut"), ("Dune (Re-release)", "Dune: Re-release"),
            ("An", "AN"), ("Up 3D", "Up"), ("O'Neil", "oneil")]
    df = spark.createDataFrame([*same, ("!!!", "?")], "a string, b string")
    rows = df.select("a", linkage.plain_title(F.col("a")).alias("x"), linkage.plain_title(F.col("b")).alias("y")).collect()
    assert [r.a for r in rows if r.x != r.y] == ["!!!"] and all(r.x for r in rows)


def test_respelled_films_get_their_own_metadata(spark, data_root):
    """The requested title tells which film a reply was meant for; matching itself never sees it."""
    folder = os.path.join(data_root, "sf0.1")
    movies, lookups = boxoffice.charts(read_table(spark, folder, "scraped_pages")), read_table(spark, folder, "movie_lookups")
    links = boxoffice.match_respelled_films(movies, lookups).cache()
    meant = {}
    for r in boxoffice.lookup_replies(lookups).collect():
        meant.setdefault((r.title, r.reply_year), set()).add((r.query_title, r.query_year))
    rows = links.collect()
    right = [r for r in rows if (r.movie, r.year) in meant[r.title, r.year]]
    films = {(r.movie, r.year) for r in movies.select("movie", "year").distinct().collect()}
    wanted = {film for reply, asked in meant.items() if reply not in films for film in asked if film in films and film not in meant}
    assert len(wanted) >= 20 and len(right) >= 0.95 * len(rows) and len({(r.movie, r.year) for r in right} & wanted) >= 0.9 * len(wanted)
    assert links.select("movie", "year").distinct().count() == links.select("title", "year").distinct().count() == len(rows)
