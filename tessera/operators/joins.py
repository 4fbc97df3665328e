"""Joins the analyses need beyond a plain equi-join."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Neighbouring buckets searched on each side; two absorb rounding at bucket edges.
_REACH = 2


def band_join(left: DataFrame, right: DataFrame, equal: Sequence[tuple[str, str]] = (),
              bands: Sequence[tuple[str, str, float, bool]] = ()) -> DataFrame:
    """Pairs of rows equal on ``equal`` columns and within tolerance on every band.

    A band ``(left_col, right_col, tol, strict)`` keeps ``|left - right| < tol`` when strict,
    else ``<= tol``, evaluated in double arithmetic; nulls never match. The first band is turned
    into an equi-join on ``floor(value / tol)`` (the right side is repeated into neighbouring
    buckets), so the join is a hash join instead of a nested loop, whatever the side sizes.
    """
    cond = [left[a] == right[b] for a, b in equal]
    lk, rk = left, right
    if bands:
        a, b, tol, _ = bands[0]
        lk = left.withColumn("_band", F.floor(F.col(a) / F.lit(tol)))
        rk = right.withColumn("_band", F.explode(F.sequence(
            F.floor(F.col(b) / F.lit(tol)) - _REACH, F.floor(F.col(b) / F.lit(tol)) + _REACH)))
        cond = [lk[x] == rk[y] for x, y in equal] + [lk["_band"] == rk["_band"]]
    joined = lk.join(rk, cond, "inner")
    for a, b, tol, strict in bands:
        gap = F.abs(lk[a] - rk[b])
        joined = joined.where(gap < tol if strict else gap <= tol)
    if bands:
        joined = joined.drop(lk["_band"]).drop(rk["_band"])
    return joined


def grid_join(left: DataFrame, right: DataFrame, equal: Sequence[tuple[str, str]],
              bands: Sequence[tuple[str, str, float, bool]], crowded: int = 5000) -> DataFrame:
    """What ``band_join`` gives, for two large sides: every band narrows the search, not only the first.

    The tolerances span a grid. A left row lies in one cell, and a right row is repeated in each cell that
    it could match, three per band as a rule. A cell with more than ``crowded`` rows of a side is split:
    that side's rows are dealt into parts, and the other side's are repeated for each part. So no join key
    has more than about ``crowded`` rows a side. NaN never matches. The sides may not share column names.
    """
    keys = [F.col(f"_k{i}") for i in range(len(equal) + len(bands))]

    def usable(side: DataFrame, place: int) -> DataFrame:
        names = [e[place] for e in (*equal, *bands)]
        ready = side.dropna(subset=names) if names else side
        return ready.where(reduce(Column.__and__, [~F.isnan(F.col(b[place]).cast("double")) for b in bands], F.lit(True)))

    def reach(b: str, tol: float) -> Column:
        # The slack covers rounding of the difference that the exact filter looks at.
        far = F.lit(tol) + (F.lit(tol) + F.abs(F.col(b))) * F.lit(1e-12)
        return F.explode(F.sequence(F.floor((F.col(b) - far) / F.lit(tol)), F.floor((F.col(b) + far) / F.lit(tol))))

    lk, rk = usable(left, 0), usable(right, 1)
    for i, (a, b) in enumerate(equal):
        lk, rk = lk.withColumn(f"_k{i}", F.col(a)), rk.withColumn(f"_k{i}", F.col(b))
    for i, (a, b, tol, _) in enumerate(bands, len(equal)):
        lk, rk = lk.withColumn(f"_k{i}", F.floor(F.col(a) / F.lit(tol))), rk.withColumn(f"_k{i}", reach(b, tol))
    lk, rk = (side.withColumn("_cell", F.xxhash64(*keys)) for side in (lk, rk))

    parts = lambda side, name: (side.groupBy("_cell").agg(F.ceil(F.count(F.lit(1)) / crowded).alias(name)).where(F.col(name) > 1))
    split = parts(lk, "_lp").join(parts(rk, "_rp"), "_cell", "full").fillna(1)
    lk, rk = (side.join(split, "_cell", "left").fillna(1, ["_lp", "_rp"]) for side in (lk, rk))
    own = lambda side, n: F.pmod(F.xxhash64(*side.columns), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    lk = lk.withColumn("_p", own(left, "_lp")).withColumn("_q", every("_rp"))
    rk = rk.withColumn("_q", own(right, "_rp")).withColumn("_p", every("_lp"))
    joined = lk.drop("_lp", "_rp").join(rk.drop("_lp", "_rp"), ["_cell", "_p", "_q", *[f"_k{i}" for i in range(len(keys))]])
    for a, b, tol, strict in bands:
        gap = F.abs(F.col(a) - F.col(b))
        joined = joined.where(gap < tol if strict else gap <= tol)
    return joined.select(*left.columns, *right.columns)


def partners_within(df: DataFrame, group: str, item: str, others: str, listed: int = 500, both: bool = False) -> DataFrame:
    """(item, others): per item of a group, the larger items there, so that every two stand together once.
    With ``both``, all other items, so that they stand together both ways round.

    ``df`` has an item once per group. The others come as arrays of about ``listed`` items at most, several
    for a large group, which take much less room than pairs.
    """
    parts = F.ceil(F.count(F.lit(1)).over(Window.partitionBy(group)) / listed)
    dealt = df.select(group, item, parts.alias("_parts")).withColumn("_part", F.pmod(F.xxhash64(item), F.col("_parts")))
    lists = dealt.groupBy(group, "_part").agg(F.collect_list(item).alias("_list"))
    asked = dealt.select(group, item, F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)).alias("_part"))
    wanted = F.filter("_list", lambda other: other != F.col(item) if both else other > F.col(item))
    return asked.join(lists, [group, "_part"]).select(item, wanted.alias(others)).where(F.size(others) > 0)


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row result (typically a global aggregate) to every row of ``df``.

    The row is computed first and added as typed constants, so the plan holds no cross join and
    nothing beyond that single row reaches the driver. An empty result adds nulls.
    """
    rows = one_row.limit(2).collect()
    if len(rows) > 1:
        raise ValueError("attach_row expects a result of at most one row")
    values = rows[0].asDict() if rows else {}
    return df.select("*", *[F.lit(values.get(f.name)).cast(f.dataType).alias(f.name)
                            for f in one_row.schema.fields])


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null keys match each other; keys are kept once, from the left."""
    keys = list(keys)
    tmp = {k: f"__key{i}" for i, k in enumerate(keys)}
    r = right.select(*[F.col(k).alias(tmp[k]) for k in keys],
                     *[F.col(c) for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(tmp[k])) for k in keys]
    return left.join(r, cond, how).drop(*tmp.values())
