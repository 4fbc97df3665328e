"""Reports over time, ridership by mode, artist reach and the fetch queue; and rules that once failed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_same_as_sql
from tessera.functions import title_case
from tessera.operators.ranking import ordinal, top_k_ties
from tessera.plans import pages, payroll, payroll_reports, playlists, transit

WITH_SQL = {
    "agency_year_report": (payroll_reports.run_agency_year_report, payroll_reports.AGENCY_YEAR_REPORT_SQL),
    "career_spells": (payroll_reports.run_career_spells, payroll_reports.CAREER_SPELLS_SQL),
    "pay_distribution": (payroll_reports.run_pay_distribution, payroll_reports.PAY_DISTRIBUTION_SQL),
    "payroll_growth": (payroll_reports.run_payroll_growth, payroll_reports.PAYROLL_GROWTH_SQL),
    "mode_ridership": (transit.run_mode_ridership, transit.MODE_RIDERSHIP_SQL),
    "playlist_similarity": (playlists.run_playlist_similarity, playlists.PLAYLIST_SIMILARITY_SQL),
    "page_fetch_queue": (pages.run_page_fetch_queue, pages.PAGE_FETCH_QUEUE_SQL),
}


@pytest.mark.parametrize("name", sorted(WITH_SQL))
def test_matches_sql_on_odd_tables(spark, odd_dir, name):
    run, sql = WITH_SQL[name]
    assert_same_as_sql(run(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name", ["career_spells", "pay_distribution", "mode_ridership"])
def test_matches_sql_at_scale(spark, mid_dir, name):
    run, sql = WITH_SQL[name]
    assert_same_as_sql(run(spark, mid_dir), mid_dir, sql)


def test_growth_leaves_gaps_open(spark):
    totals = spark.createDataFrame([(2020, 100.0), (2021, 105.0), (2023, 210.0)], "fiscal_year int, aggregate_payroll double")
    got = {r.fiscal_year: (r.growth, r.window_growth) for r in payroll_reports.payroll_growth(totals).collect()}
    assert got[2020][0] is None and got[2023][0] is None
    assert got[2021][0] == pytest.approx(0.05) and got[2021][1] == pytest.approx(1.1)


def test_listed_names(spark):
    # Made-up artist texts: both quotes, a comma inside quotes, no names, and text of another form.
    rows = [("""['Ana', "D'Lo"]""",), ("['A, B','C']",), ("[]",), ("['  ', 'A', 'A ']",), ("Solo, Duo",), ("['open",), (None,)]
    df = spark.createDataFrame(rows, "artists string")
    got = [r[0] for r in df.select(playlists.listed_names("artists")).collect()]
    assert got == [["Ana", "D'Lo"], ["A, B", "C"], [], ["A"], ["Solo, Duo"], ["['open"], []]


def test_artist_reach_counts_every_named_artist(spark):
    songs = spark.createDataFrame([("a", "['X', 'Y']"), ("a", "['X']"), ("b", "['Y']"), ("c", "['Z']"), (None, "['X']")],
                                  "id string, artists string")
    tracks = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "b"), (2, None), (3, "q")], "playlist_id long, track_id string")
    got = {tuple(r) for r in playlists.artist_reach(tracks, songs).collect()}
    assert got == {("X", 1, 2, 1), ("Y", 2, 4, 2), ("Z", 1, 0, 0)}


def test_ties_at_the_limit_are_kept_per_group(spark):
    rows = [("a", 3), ("a", 2), ("a", 2), ("a", 1), ("b", None), (None, 5), (None, 5), (None, 4)]
    df = spark.createDataFrame(rows, "g string, v int")
    top = lambda **kw: sorted(map(tuple, top_k_ties(df, col="v", **kw).collect()), key=repr)
    assert top(k=2, by=["g"]) == sorted([("a", 3), ("a", 2), ("a", 2), (None, 5), (None, 5)], key=repr)
    assert top(k=3) == sorted([(None, 5), (None, 5), (None, 4)], key=repr)
    assert top(k=1, ascending=True) == [("a", 1)]
    assert len(top(k=100)) == 7


def test_ordinals_need_no_second_shuffle(spark):
    numbered = ordinal(spark.range(1000).repartition(7), ["id"], "place", "long")
    assert numbered.where(F.col("place") != F.col("id") + 1).isEmpty()
    assert dict(numbered.dtypes)["place"] == "bigint"
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_pid" not in plan.split("BroadcastExchange")[0]


def test_title_case_raises_the_first_letter(spark):
    df = spark.createDataFrame([("'TWAS O'NEIL",), ("ßETA",), ("''x",)], "v string")
    once = df.select(title_case("v").alias("v"))
    assert [r[0] for r in once.collect()] == ["'Twas O'neil", "ßeta", "''X"]
    assert once.select(title_case("v")).exceptAll(once).isEmpty()


def test_official_is_never_above_the_own_cap(spark):
    # Made-up pay whose sum in doubles is a hair above the rounded benchmark.
    rows = [(2020, " ODALYS", "quintrell ", "A B", "T", 100.01, 0.12), (2020, "x", "y", "A B", "T", 100.02, 0.12)]
    df = spark.createDataFrame(rows, "fiscal_year int, first_name string, last_name string, agency_name string, "
                                     "title_description string, regular_gross_paid double, total_ot_paid double")
    above = payroll.rows_above_cap(df, payroll.benchmark_by_year(df)).collect()
    assert [round(r.savings, 6) for r in above] == [0.01]
