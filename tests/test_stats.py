"""Statistics operators against their defining formulas."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tessera.operators.geo import albers_point
from tessera.operators.stats import correlation, gini, linear_fit, loess_grid


def test_gini_example_and_scale_invariance(spark):
    df = spark.createDataFrame([(1, float(v)) for v in (1, 2, 3, 4)] + [(2, 10.0 * v) for v in (1, 2, 3, 4)]
                               + [(3, 5.0)], "year int, share double")
    got = {r["year"]: (r["n"], r["gini"]) for r in gini(df, "share", ["year"]).collect()}
    assert got[1] == (4, 0.25) and math.isclose(got[2][1], 0.25) and got[3] == (1, 0.0)


def test_constant_column_gives_null_fit(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "x double, y double")
    fit = linear_fit("y", "x")
    row = df.agg(correlation("y", "x").alias("r"), fit["slope"].alias("s"), fit["n"].alias("n")).first()
    assert row["r"] is None and row["s"] is None and row["n"] == 3


def test_linear_fit_recovers_line(spark):
    df = spark.createDataFrame([(float(x), 3.0 + 2.0 * x) for x in range(10)], "x double, y double")
    fit = linear_fit("y", "x")
    row = df.agg(*[fit[k].alias(k) for k in ("slope", "intercept", "r2")]).first()
    assert math.isclose(row["slope"], 2.0) and math.isclose(row["intercept"], 3.0) and math.isclose(row["r2"], 1.0)


def test_loess_reproduces_a_quadratic(spark):
    pts = spark.createDataFrame([(2000 + i, 5.0 + 0.5 * i - 0.25 * i * i) for i in range(25)], "year int, t double")
    grid = loess_grid(pts, "year", "t").collect()
    assert len(grid) == 80
    assert math.isclose(grid[0]["x"], 2000.0) and math.isclose(grid[-1]["x"], 2024.0)
    for r in grid:
        i = r["x"] - 2000
        assert math.isclose(r["y"], 5.0 + 0.5 * i - 0.25 * i * i, rel_tol=1e-6, abs_tol=1e-6)


def test_albers_matches_published_example(spark):
    # Worked example for the ellipsoidal Albers projection (Clarke 1866 ellipsoid,
    # parallels 29.5 and 45.5, origin 23N 96W): 35N 75W maps to x = 1,885,472.7 m, y = 1,535,925.0 m.
    e2 = 0.00676866
    f = 1 - math.sqrt(1 - e2)
    df = spark.createDataFrame([(-75.0, 35.0)], "lon double, lat double")
    p = df.select(albers_point(F.col("lon"), F.col("lat"), lat0=23.0, a=6378206.4, f=f).alias("p")).first()["p"]
    assert abs(p["x"] - 1885472.7) < 1.0 and abs(p["y"] - 1535925.0) < 1.0
