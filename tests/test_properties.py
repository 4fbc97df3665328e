"""Properties checked on generated inputs: the bucketed band join equals the plain filter, text
cleaning is idempotent and insensitive to case and padding, and Gini ignores scale."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.functions import clean_text
from tessera.operators.joins import band_join
from tessera.operators.stats import gini

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

values = st.floats(min_value=-50, max_value=50, allow_nan=False, allow_infinity=False)


@SLOW
@given(st.lists(values, min_size=1, max_size=30), st.lists(values, min_size=1, max_size=4),
       st.sampled_from([0.1, 1.0, 2.5, 10.0]), st.booleans())
def test_band_join_equals_filter(spark, xs, anchors, tol, strict):
    left = spark.createDataFrame(list(enumerate(xs)), "id int, x double")
    right = spark.createDataFrame(list(enumerate(anchors)), "aid int, ax double")
    got = sorted(tuple(r) for r in band_join(left, right, bands=[("x", "ax", tol, strict)]).select("id", "aid").collect())
    want = sorted((i, j) for i, x in enumerate(xs) for j, a in enumerate(anchors)
                  if (abs(x - a) < tol if strict else abs(x - a) <= tol))
    assert got == want


words = st.text(alphabet=st.sampled_from(list("abcXYZéÉñ'- .\t")), max_size=20)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(words, min_size=1, max_size=40))
def test_cleaning_is_idempotent_and_ignores_case_and_padding(spark, texts):
    df = spark.createDataFrame([(t, f"  {t.upper()}\t", t.lower()) for t in texts], "a string, b string, c string")
    rows = df.select(clean_text("a").alias("a"), clean_text("b").alias("b"), clean_text("c").alias("c"),
                     clean_text(clean_text("a")).alias("aa")).collect()
    for r in rows:
        assert r["a"] == r["aa"]
        assert r["a"] == r["b"] == r["c"]


@SLOW
@given(st.lists(st.floats(min_value=0.01, max_value=1000, allow_nan=False), min_size=1, max_size=15),
       st.floats(min_value=0.5, max_value=100))
def test_gini_ignores_scale(spark, xs, factor):
    df = spark.createDataFrame([(1, x) for x in xs] + [(2, x * factor) for x in xs], "g int, v double")
    got = {r["g"]: r["gini"] for r in gini(df, "v", ["g"]).collect()}
    assert math.isclose(got[1], got[2], rel_tol=1e-9, abs_tol=1e-12)
    assert 0.0 <= got[1] < 1.0


@SLOW
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=5), st.integers(min_value=-100, max_value=100)),
                min_size=1, max_size=60), st.integers(min_value=1, max_value=7))
def test_ordinal_numbers_rows_in_sort_order(spark, rows, parts):
    from pyspark.sql import functions as F

    from tessera.operators.ranking import ordinal
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id int, g int, v int")
    out = ordinal(df.repartition(parts), [F.col("g").asc(), F.col("v").desc(), F.col("id").asc()]).collect()
    got = [r["id"] for r in sorted(out, key=lambda r: r["rank_position"])]
    want = [i for i, _ in sorted(enumerate(rows), key=lambda t: (t[1][0], -t[1][1], t[0]))]
    assert got == want and sorted(r["rank_position"] for r in out) == list(range(1, len(rows) + 1))
