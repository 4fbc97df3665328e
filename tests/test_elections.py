"""Election queries: boundary-only answers against SQL, vote rules on small made-up tables."""

from __future__ import annotations

import pytest

from tessera.plans import elections
from tessera.streaming import latest_pages
from sqlcheck import assert_same_as_sql


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_boundary_queries_match_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same_as_sql(elections.run_largest_county(spark, d), d, elections.LARGEST_COUNTY_SQL)
    assert_same_as_sql(elections.run_reproject_boundaries(spark, d), d, elections.REPROJECT_BOUNDARIES_SQL)


def test_latest_pages_stream_matches_sql(spark, odd_dir):
    assert_same_as_sql(latest_pages.run_latest_pages(spark, odd_dir), odd_dir, latest_pages.LATEST_PAGES_SQL)


def test_vote_cleaning_rules(spark):
    # Made-up result rows: footnotes, suffixes, padding, a header repeat and a totals row.
    rows = [("Ohio", 2020, "County", "ADAMS COUNTY[a] ", "1,234", "5"),
            ("Ohio", 2020, "County", "Adams", "6", None),
            ("Ohio", 2020, "County", "County", "County", "County"),
            ("Ohio", 2020, "County", "Totals", "99", "99"),
            ("Ohio", 2020, "County", "st. mary's parish", "12a", "7")]
    df = spark.createDataFrame(rows, "state string, year int, header_label string, county_cell string, "
                                     "republican_cell string, democratic_cell string")
    got = sorted(tuple(r) for r in elections.clean_votes(df).collect())
    assert got == [("Ohio", 2020, "Adams", 1240, 5), ("Ohio", 2020, "St. Mary's", None, 7)]


def test_shift_keeps_missing_years_null_unless_asked(spark):
    cv = spark.createDataFrame(
        [(1, "A", "S", 2020, 100, 50, False), (1, "A", "S", 2024, 160, 40, False),
         (2, "B", "S", 2020, None, None, False), (2, "B", "S", 2024, 500, 10, False)],
        "county_id long, county string, state string, year int, republican long, democratic long, ambiguous boolean")
    assert [r["county_id"] for r in elections.county_vote_shift(cv).collect()] == [1]
    assert [r["county_id"] for r in elections.county_vote_shift(cv, missing_as_zero=True).collect()] == [2]
    assert [tuple(r) for r in elections.state_vote_shift(cv).collect()] == [("S", 60)]
