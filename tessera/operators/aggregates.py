"""Aggregate expressions with explicit null rules, and a one-pass table profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions._util import as_col


def sum_or_zero(col) -> Column:
    """Sum skipping nulls; 0 when there is nothing to add."""
    return F.coalesce(F.sum(as_col(col)), F.lit(0))


def strict_sum(col) -> Column:
    """Sum that is null when any input is null (0 over no rows)."""
    c = as_col(col)
    return F.when(F.count(c) == F.count(F.lit(1)), F.coalesce(F.sum(c), F.lit(0)))


def count_if(test: Column) -> Column:
    """Rows where ``test`` is true (null counts as false)."""
    return F.count(F.when(test, F.lit(1)))


def ratio_of_sums(num, den) -> Column:
    """Σ num / Σ den skipping nulls; null when the denominator is 0 or empty."""
    return F.try_divide(F.sum(as_col(num)), F.sum(as_col(den)))


def weighted_mean(value, weight) -> Column:
    """Σ(value × weight) / Σ weight, where a null value adds nothing to the numerator but its weight
    stays in the denominator; null when the denominator is 0 or empty."""
    v, w = as_col(value), as_col(weight)
    return F.try_divide(F.coalesce(F.sum(v * w), F.lit(0.0)), F.sum(w))


def count_distinct_with_null(*cols) -> Column:
    """Distinct values where null counts as one value of its own."""
    return F.count_distinct(F.struct(*[as_col(c) for c in cols]))


def mean_non_null(col) -> Column:
    return F.avg(as_col(col))


def rarest_value(df: DataFrame, col: str, count_name: str = "value_count") -> DataFrame:
    """The least frequent non-null value of ``col`` (ties go to the smallest value), with its count."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    best = counts.agg(F.min(F.struct(F.col(count_name), F.col(col))).alias("m"))
    return best.select(F.col(f"m.{col}").alias(col), F.col(f"m.{count_name}").alias(count_name))


def _numeric(dtype) -> bool:
    return dtype.typeName() in {"byte", "short", "integer", "long", "float", "double", "decimal"}


def profile_table(df: DataFrame, exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """One row per column: Spark type name, row count, null count (NaN counts as null), distinct
    non-null values (text compared exactly) and, for numeric columns, the range as double.

    Exact: values are stacked into (column, value) pairs and counted with map-side combining, so
    one pass over the table serves every column and no column's values meet in a single task.
    With ``exact=False`` the distinct counts are HyperLogLog estimates (relative error ``rsd``)
    and the whole profile is one global aggregate, so no values are shuffled at all.
    """
    if not exact:
        return _approx_profile(df, rsd)
    fields = df.schema.fields
    pieces = []
    for f in fields:
        c = F.col(f"`{f.name}`")
        if _numeric(f.dataType):
            missing = c.isNull() | F.isnan(c.cast("double"))
            # Adding 0.0 turns -0.0 into 0.0, so the two zeros count as one value.
            exact = c + F.lit(0.0) if f.dataType.typeName() in ("float", "double") else c
            text = F.when(~missing, exact.cast("string"))
            num = F.when(~missing, c.cast("double"))
        else:
            text = c.cast("string")
            num = F.lit(None).cast("double")
        pieces.append(F.struct(F.lit(f.name).alias("column_name"), text.alias("v"), num.alias("d")))
    stacked = df.select(F.explode(F.array(*pieces)).alias("p")).select("p.*")
    per_value = stacked.groupBy("column_name", "v").agg(
        F.count(F.lit(1)).alias("n"), F.min("d").alias("lo"), F.max("d").alias("hi"))
    summary = per_value.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("v").alias("distinct_count"),
        F.min("lo").alias("min_value"), F.max("hi").alias("max_value"))
    types = F.create_map(*[x for f in fields for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))])
    return summary.select(
        "column_name", types[F.col("column_name")].alias("data_type"),
        F.col("row_count").cast("long"), F.col("null_count").cast("long"),
        F.col("distinct_count").cast("long"), "min_value", "max_value")


def exact_sum(col, scale: int = 6) -> Column:
    """Sum of a double column carried out in decimal (values rounded to ``scale`` places first),
    returned as double; 0 when there is nothing to add.

    Summing doubles gives results that depend on the order rows meet, so two totals that are equal
    in value can differ in their last bits and swap places in a ranking. Money compared or ranked
    by its totals is summed exactly instead.
    """
    return F.coalesce(F.sum(as_col(col).cast(f"decimal(28,{scale})")).cast("double"), F.lit(0.0))


def exact_mean(col, scale: int = 6) -> Column:
    """Mean of a double column over non-null values, summed exactly in decimal (see ``exact_sum``),
    returned as double; null when there are no values. Equal groups of values give equal means
    whatever order their rows meet in."""
    c = as_col(col)
    total = F.sum(c.cast(f"decimal(28,{scale})"))
    return F.try_divide(total.cast("double"), F.count(c).cast("double"))


def _approx_profile(df: DataFrame, rsd: float) -> DataFrame:
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        if _numeric(f.dataType):
            missing = c.isNull() | F.isnan(c.cast("double"))
            value = F.when(~missing, c.cast("double") + F.lit(0.0))
            aggs += [F.count(value).alias(f"_n{i}"), F.approx_count_distinct(value, rsd).alias(f"_d{i}"),
                     F.min(value).alias(f"_lo{i}"), F.max(value).alias(f"_hi{i}")]
        else:
            aggs += [F.count(c).alias(f"_n{i}"), F.approx_count_distinct(c.cast("string"), rsd).alias(f"_d{i}"),
                     F.lit(None).cast("double").alias(f"_lo{i}"), F.lit(None).cast("double").alias(f"_hi{i}")]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col("_rows").cast("long").alias("row_count"),
                              (F.col("_rows") - F.col(f"_n{i}")).cast("long").alias("null_count"),
                              F.col(f"_d{i}").cast("long").alias("distinct_count"),
                              F.col(f"_lo{i}").alias("min_value"), F.col(f"_hi{i}").alias("max_value"))
                     for i, f in enumerate(fields)])
    return one.select(F.explode(rows).alias("p")).select("p.*")
