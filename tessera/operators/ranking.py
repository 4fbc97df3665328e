"""Ordering, ordinals and top-k selection.

Row order is never implicit: every ordinal takes an explicit, total ordering. Whole-table
ordinals are computed without funnelling the table through one task: rows are range-partitioned
and sorted, partition sizes are summed into offsets (one small row per partition), and each row's
ordinal is its partition's offset plus its place inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import join_on_keys
from tessera.session import workspace

_PID_SHIFT = 33  # monotonically_increasing_id keeps the partition index in the upper bits


def _cols(order) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def running_total(df: DataFrame, order: Sequence, weight: Column | None = None,
                  name: str = "running_total") -> DataFrame:
    """Add the cumulative sum of ``weight`` (default 1, giving a 1-based ordinal) over a total order.

    The sorted rows are checkpointed into the shared checkpoint folder so that partition
    boundaries stay fixed between the size pass and the numbering pass, even after a lost executor.
    """
    workspace(df.sparkSession)
    w = F.lit(1).cast("long") if weight is None else weight
    ranged = df.withColumn("_w", w).orderBy(*_cols(order)).checkpoint(eager=True)
    tagged = (ranged.withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_pid", F.shiftright("_mid", _PID_SHIFT)))
    sizes = tagged.groupBy("_pid").agg(F.sum("_w").alias("_pw"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_pw").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    if weight is None:  # the id's low bits already count the rows of a partition from zero
        place = F.col("_mid").bitwiseAND((1 << _PID_SHIFT) - 1) + 1
    else:
        place = F.sum("_w").over(
            Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0))
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_off") + place)
    return out.drop("_w", "_mid", "_pid", "_off")


def ordinal(df: DataFrame, order: Sequence, name: str = "rank_position", dtype: str = "int") -> DataFrame:
    """Number rows 1, 2, … in a total order, distributed over the whole table.

    Tables that may pass two billion rows need ``dtype="long"``.
    """
    return running_total(df, order, None, name).withColumn(name, F.col(name).cast(dtype))


def ordinal_small(df: DataFrame, order: Sequence, name: str = "rank_position") -> DataFrame:
    """Number rows of a table known to be small (a top-k result, a fixed list)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*_cols(order))))


def top_k(df: DataFrame, k: int, order: Sequence, name: str | None = None) -> DataFrame:
    """At most ``k`` rows in a total order, ties cut; optionally numbered 1..k."""
    best = df.orderBy(*_cols(order)).limit(k)
    return ordinal_small(best, order, name) if name else best


def top_k_ties(df: DataFrame, k: int, col: str, by: Sequence[str] | None = None,
               ascending: bool = False) -> DataFrame:
    """Rows whose rank by ``col`` is at most ``k`` (ties all kept); nulls never rank.

    The k-th value is found first, from at most ``k`` rows per task and group. Rows at or beyond it
    are then filtered where they are, so any number of ties stays spread out. The input is
    checkpointed in between: recomputed sums could differ in their last bits and miss their own limit.
    """
    workspace(df.sparkSession)
    c = F.col(col)
    held = df.where(c.isNotNull()).checkpoint()
    order, worst = (c.asc(), F.max(c)) if ascending else (c.desc(), F.min(c))
    if not by:
        last = held.select(c).orderBy(order).limit(k).agg(worst).scalar()
        return held.where(c <= last if ascending else c >= last)
    best = held.select(*by, c).withColumn("_n", F.row_number().over(Window.partitionBy(*by).orderBy(order)))
    limits = best.where(F.col("_n") <= k).groupBy(*by).agg(worst.alias("_last"))
    rows = join_on_keys(held, limits, by)
    return rows.where(c <= F.col("_last") if ascending else c >= F.col("_last")).select(*df.columns)


def first_per_group(df: DataFrame, by: Sequence[str], order: Sequence) -> DataFrame:
    """The first row of each group in the given order (one row per group)."""
    w = Window.partitionBy(*by).orderBy(*_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_per_key(df: DataFrame, by: Sequence[str], newest_first: Sequence[str]) -> DataFrame:
    """Per key, the row that is largest on ``newest_first`` (compared in that order).

    Computed as a ``max`` over a struct, so map-side combining keeps a hot key from landing
    whole in one task.
    """
    rest = [c for c in df.columns if c not in by and c not in newest_first]
    packed = F.struct(*[F.col(c) for c in newest_first], *[F.col(c) for c in rest])
    best = df.groupBy(*by).agg(F.max(packed).alias("_best"))
    return best.select(*by, *[F.col(f"_best.{c}").alias(c) for c in list(newest_first) + rest]) \
        .select(*df.columns)


def order_categories(df: DataFrame, label: str, metric: str | None = None, how: str = "mean",
                     descending: bool = False, name: str = "label_order") -> DataFrame:
    """One row per label with its place ``1..n`` for ordering a categorical axis.

    With ``metric``, labels are ordered by the ``how`` (mean, sum, max, min or count) of the metric
    over their rows, ties by label; without it, by label text. The aggregate has one row per
    label (a category axis, small by nature), so it is numbered in one window.
    """
    aggs = {"mean": F.avg, "sum": F.sum, "max": F.max, "min": F.min, "count": F.count}
    if metric is None:
        per = df.select(label).distinct().withColumn("_m", F.lit(0))
    else:
        per = df.groupBy(label).agg(aggs[how](metric).alias("_m"))
    key = F.col("_m").desc_nulls_last() if descending else F.col("_m").asc_nulls_last()
    ranked = ordinal_small(per, [key, F.col(label).asc_nulls_last()], name)
    return ranked.withColumnRenamed("_m", f"{how}_{metric}") if metric else ranked.drop("_m")
