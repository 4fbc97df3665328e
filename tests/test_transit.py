"""Transit analyses compared with their plain-SQL statements, plus rule-level checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.functions import numeric_or_zero, safe_long
from tessera.plans import transit
from sqlcheck import assert_same_as_sql

WITH_SQL = {
    "clean_energy": (transit.run_clean_energy, transit.CLEAN_ENERGY_SQL),
    "clean_service": (transit.run_clean_service, transit.CLEAN_SERVICE_SQL),
    "top_ridership": (transit.run_top_ridership, transit.TOP_RIDERSHIP_SQL),
    "mean_trip_length": (transit.run_mean_trip_length, transit.MEAN_TRIP_LENGTH_SQL),
    "longest_trips": (transit.run_longest_trips, transit.LONGEST_TRIPS_SQL),
    "fewest_miles": (transit.run_fewest_miles, transit.FEWEST_MILES_SQL),
    "state_coverage": (transit.run_state_coverage, transit.STATE_COVERAGE_SQL),
    "mode_emissions": (transit.run_mode_emissions, transit.MODE_EMISSIONS_SQL),
    "agency_efficiency": (transit.run_agency_efficiency, transit.AGENCY_EFFICIENCY_SQL),
    "efficiency_awards": (transit.run_efficiency_awards, transit.EFFICIENCY_AWARDS_SQL),
    "emissions_avoided": (transit.run_emissions_avoided, transit.EMISSIONS_AVOIDED_SQL),
    "electrification": (transit.run_electrification, transit.ELECTRIFICATION_SQL),
}


@pytest.mark.parametrize("name", sorted(WITH_SQL))
def test_matches_sql_on_odd_tables(spark, odd_dir, name):
    run, sql = WITH_SQL[name]
    assert_same_as_sql(run(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name", ["mode_emissions", "efficiency_awards", "electrification"])
def test_matches_sql_at_scale(spark, mid_dir, name):
    run, sql = WITH_SQL[name]
    assert_same_as_sql(run(spark, mid_dir), mid_dir, sql)


def test_fuel_text_to_number(spark):
    df = spark.createDataFrame([("1234.5",), ("-",), ("0",), ("n/a",), (None,), ("",), ("-2",), ("1d",)], "v string")
    got = [r[0] for r in df.select(numeric_or_zero("v")).collect()]
    assert got == [1234.5, 0.0, 0.0, 0.0, 0.0, 0.0, -2.0, 0.0]


def test_service_id_text(spark):
    df = spark.createDataFrame([("0042 ",), ("17",), ("4.5",), (None,), ("x1",)], "v string")
    assert [r[0] for r in df.select(safe_long("v")).collect()] == [42, 17, None, None, None]


def test_awards_keep_ties_and_rank_across_agencies(spark):
    agencies = spark.createDataFrame(
        [("A", "NY", 1.0, "Small"), ("B", "NJ", 1.0, "Small"), ("C", "CA", 3.0, "Large"), ("D", "CA", None, "Large")],
        "agency string, state string, emissions_per_upt double, agency_size string")
    got = sorted(tuple(r) for r in transit.efficiency_awards(agencies).collect())
    assert got == [("highest_overall", "C", "CA", 3.0), ("lowest_large", "C", "CA", 3.0),
                   ("lowest_overall", "A", "NY", 1.0), ("lowest_overall", "B", "NJ", 1.0),
                   ("lowest_small", "A", "NY", 1.0), ("lowest_small", "B", "NJ", 1.0)]
