"""Descriptive statistics as aggregates: least-squares lines, correlation, box-plot numbers,
histograms, Gini coefficients and a locally weighted quadratic trend.

Correlation and regression are built from the ``regr_*`` sums with ``try_divide`` so that a
constant column gives null rather than an error.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import join_on_keys
from tessera.operators.ranking import ordinal, running_total
from tessera.session import workspace


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def correlation(y, x) -> Column:
    """Pearson correlation over complete pairs; null when either side is constant."""
    return F.try_divide(F.regr_sxy(_c(y), _c(x)),
                        F.sqrt(F.regr_sxx(_c(y), _c(x)) * F.regr_syy(_c(y), _c(x))))


def linear_fit(y, x) -> dict[str, Column]:
    """Aggregates of the least-squares line y = intercept + slope·x over complete pairs.

    Slope, intercept and r2 are null when x is constant or fewer than two pairs exist.
    """
    y, x = _c(y), _c(x)
    n = F.regr_count(y, x)
    sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
    slope = F.when(n >= 2, F.try_divide(sxy, sxx))
    intercept = F.when(slope.isNotNull(), F.regr_avgy(y, x) - slope * F.regr_avgx(y, x))
    r2 = F.when(slope.isNotNull(), F.try_divide(sxy * sxy, sxx * syy))
    return {"n": n, "slope": slope, "intercept": intercept, "r2": r2}


def histogram(df: DataFrame, value: str, width: float, by: Sequence[str] = ()) -> DataFrame:
    """(by, bin_number, bin_center, row_count, share) for bins of any ``width`` around its multiples.

    A bin reaches from half a width below its center, exclusive, to half a width above, inclusive.
    Values and the width count as the decimals they print as, so 0.25 lies on the edge of two bins of
    0.1. Up to 20 decimals and ten digits before the point count. Nulls and NaN are left out; shares are of
    the group's other rows.
    """
    step = Decimal(str(width))
    number = F.col(value).cast("double")
    above = number.cast("string").cast("decimal(30,20)") - F.lit(step / 2)
    # Whole division cuts off towards zero, which already rounds up what is negative.
    bin_number = F.call_function("div", above, F.lit(step)) + F.when(above % F.lit(step) > 0, 1).otherwise(0)
    counts = (df.where(number.isNotNull() & ~F.isnan(number)).groupBy(*by, bin_number.cast("long").alias("bin_number"))
              .agg(F.count(F.lit(1)).alias("row_count")))
    share = F.col("row_count") / F.sum("row_count").over(Window.partitionBy(*by))
    return counts.select(*by, "bin_number", (F.col("bin_number").cast("decimal(18,0)") * F.lit(step)).cast("double").alias("bin_center"),
                         "row_count", share.alias("share"))


def box_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Per group: n, interpolated quartiles, whiskers at the last values within 1.5 IQR, outliers.

    The p-quantile sits at position 1 + p(n−1) of the sorted values, interpolated linearly.
    Values are first counted per (group, value) with map-side combining; cumulative counts then
    come from a range-partitioned running total, so even a group holding most of the rows is
    spread over many tasks rather than gathered into one.
    """
    keys = list(by) or ["_all"]
    v = F.col(value)
    base = df if by else df.withColumn("_all", F.lit(0))
    counts = (base.where(v.isNotNull() & ~F.isnan(v.cast("double")))
              .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c")))
    order = [F.col(k).asc_nulls_last() for k in keys] + [v.asc()]
    cum = running_total(counts, order, F.col("_c"), "_cum")
    bounds = cum.groupBy(*keys).agg(F.min(F.col("_cum") - F.col("_c")).alias("_start"),
                                    F.max("_cum").alias("_end"))
    ranked = join_on_keys(cum, bounds, keys).select(
        *keys, value, "_c", (F.col("_cum") - F.col("_start")).alias("_rank"),
        (F.col("_end") - F.col("_start")).alias("_n"))
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    aggs = [F.max("_n").alias("n")]
    for name, p in probs.items():
        pos = F.lit(1.0) + F.lit(p) * (F.col("_n") - 1)
        aggs += [F.min(F.when(F.col("_rank") >= F.floor(pos), v)).alias(f"_{name}_lo"),
                 F.min(F.when(F.col("_rank") >= F.ceil(pos), v)).alias(f"_{name}_hi"),
                 F.max(pos - F.floor(pos)).alias(f"_{name}_f")]
    q = ranked.groupBy(*keys).agg(*aggs)
    q = q.select(*keys, F.col("n").cast("long").alias("n"), *[
        (F.col(f"_{m}_lo") + F.col(f"_{m}_f") * (F.col(f"_{m}_hi") - F.col(f"_{m}_lo"))).alias(m)
        for m in probs])
    iqr = F.col("q3") - F.col("q1")
    fences = q.withColumns({"_lf": F.col("q1") - 1.5 * iqr, "_uf": F.col("q3") + 1.5 * iqr})
    # A value lies outside the whiskers exactly when it lies outside the fences (the whiskers
    # are the extreme values inside them), so one pass gives whiskers and outliers together.
    fenced = join_on_keys(counts, fences, keys)
    outside = (v < F.col("_lf")) | (v > F.col("_uf"))
    result = fenced.groupBy(*keys).agg(
        F.first("n").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(v >= F.col("_lf"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_uf"), v)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when(outside, F.col("_c"))), F.lit(0)).cast("long").alias("outliers"))
    cols = ["n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"]
    return result.select(*list(by), *cols)


def gini(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Uncorrected Gini per group: Σ(2i − n − 1)·xᵢ / (n·Σx) with x ascending; 0 for one value.

    Groups are expected to be small (one value per category present), so each is ordered in a
    single window partition.
    """
    w = Window.partitionBy(*by).orderBy(F.col(value).asc())
    whole = Window.partitionBy(*by)
    ranked = (df.where(F.col(value).isNotNull())
              .withColumn("_i", F.row_number().over(w))
              .withColumn("_n", F.count(F.lit(1)).over(whole)))
    return ranked.groupBy(*by).agg(
        F.max("_n").cast("long").alias("n"),
        F.try_divide(F.sum((2 * F.col("_i") - F.col("_n") - 1) * F.col(value)),
                     F.max("_n") * F.sum(F.col(value))).alias("gini"))


def loess_grid(points: DataFrame, x: str, y: str, span: float = 0.75, grid: int = 80) -> DataFrame:
    """Locally weighted quadratic fit evaluated on ``grid`` evenly spaced x values.

    At each grid value the q = floor(span·n) nearest points get tricube weights
    (1 − (d/D)³)³, D being the largest of those q distances (scaled by span when span > 1), and a
    weighted least-squares quadratic in (x − grid value) is solved in closed form; its intercept
    is the fitted value. Direct fit: no interpolation, no robustness iterations.

    ``points`` is one series of aggregated points (for example one row per year); it is gathered
    into a single array, so it must stay small.
    """
    series = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).agg(
        F.collect_list(F.struct(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))).alias("pts"),
        F.min(F.col(x).cast("double")).alias("lo"), F.max(F.col(x).cast("double")).alias("hi"),
        F.count(F.lit(1)).alias("n"))
    steps = max(grid - 1, 1)
    g = series.select("pts", "n", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("j"),
                      "lo", "hi")
    g = g.withColumn("gx", F.col("lo") + F.col("j") * (F.col("hi") - F.col("lo")) / F.lit(steps))
    q = F.least(F.greatest(F.floor(F.col("n") * span), F.lit(1)), F.col("n")).cast("int")
    dists = F.array_sort(F.transform("pts", lambda p: F.abs(p["x"] - F.col("gx"))))
    g = g.withColumn("D", F.element_at(dists, q) * (F.lit(span) if span > 1 else F.lit(1.0)))

    def weight(p):
        r = F.least(F.try_divide(F.abs(p["x"] - F.col("gx")), F.col("D")), F.lit(1.0))
        return F.pow(1 - F.pow(r, 3), 3)

    def moment(k: int, with_y: bool):
        return F.aggregate("pts", F.lit(0.0), lambda acc, p: acc + weight(p) * F.pow(p["x"] - F.col("gx"), k)
                           * (p["y"] if with_y else F.lit(1.0)))

    g = g.select("gx", *[moment(k, False).alias(f"s{k}") for k in range(5)],
                 *[moment(k, True).alias(f"t{k}") for k in range(3)])
    s0, s1, s2, s3, s4 = (F.col(f"s{k}") for k in range(5))
    t0, t1, t2 = (F.col(f"t{k}") for k in range(3))

    def det3(a, b, c, d, e, f, gg, h, i):
        return a * (e * i - f * h) - b * (d * i - f * gg) + c * (d * h - e * gg)

    det = det3(s0, s1, s2, s1, s2, s3, s2, s3, s4)
    det_a = det3(t0, s1, s2, t1, s2, s3, t2, s3, s4)
    return g.select(F.col("gx").alias("x"), F.try_divide(det_a, det).alias("y"))


def loess_trend(points: DataFrame, x: str, y: str, span: float = 0.75, grid: int = 80) -> DataFrame:
    """``loess_grid`` for series of any length, spread over tasks.

    In order of x, the q points nearest a grid value stand side by side. So the distance of the q-th
    nearest is the least reach of any q neighbours in that order, which one join of ranks finds for
    all grid values. The fit needs only weighted sums after that.
    """
    workspace(points.sparkSession)
    held = points.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).dropna()
    ranked = ordinal(held, ["x", "y"], "rank", "long").checkpoint()
    n, low, high = ranked.agg(F.count(F.lit(1)), F.min("x"), F.max("x")).first()
    at = [low + j * (high - low) / max(grid - 1, 1) for j in range(grid)] if n else []
    if not at:
        return held.limit(0)
    q = max(int(n * span), 1)
    ends = ranked.select("rank", F.col("x").alias("first")).join(
        ranked.select((F.col("rank") - (min(q, n) - 1)).alias("rank"), F.col("x").alias("last")), "rank")
    reach = ends.agg(*[F.min(F.greatest(F.lit(g) - F.col("first"), F.col("last") - F.lit(g))).alias(f"d{j}") for j, g in enumerate(at)]).first()
    scale = span if span > 1 else 1.0

    places = F.array(*[F.struct(F.lit(g).alias("g"), F.lit(d * scale).alias("d")) for g, d in zip(at, reach, strict=True)])
    near = ranked.select("x", "y", F.explode(places).alias("at")).select("y", "at.g", F.try_divide(F.col("x") - F.col("at.g"), F.col("at.d")).alias("u"))
    near = near.where(F.abs("u") < 1).withColumn("w", F.pow(1 - F.pow(F.abs("u"), 3), 3))
    sums = near.groupBy("g").agg(*[F.sum(F.col("w") * F.pow("u", F.lit(k))).alias(f"s{k}") for k in range(5)],
                                 *[F.sum(F.col("w") * F.pow("u", F.lit(k)) * F.col("y")).alias(f"t{k}") for k in range(3)])
    grid_rows = points.sparkSession.createDataFrame([(g,) for g in at], "x double")
    return grid_rows.join(sums.select("g", _quadratic_at_zero(sums).alias("y")), F.col("x") == F.col("g"), "left").select("x", "y")


def _quadratic_at_zero(sums: DataFrame) -> Column:
    """Intercept of the weighted quadratic with moments s0 to s4 and t0 to t2; null if it isn't determined."""
    s0, s1, s2, s3, s4, t0, t1, t2 = (sums[c] for c in ("s0", "s1", "s2", "s3", "s4", "t0", "t1", "t2"))
    a, b, c = s2 * s4 - s3 * s3, s2 * s3 - s1 * s4, s1 * s3 - s2 * s2
    return F.try_divide(t0 * a + t1 * b + t2 * c, s0 * a + s1 * b + s2 * c)
