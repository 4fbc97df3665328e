"""Payroll reports over time: agency totals with subtotals, careers as unbroken spells, the spread of
pay in bands, and yearly growth.

*pay* means ``regular_gross_paid + total_ot_paid``, null when either is null or NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import clean_text
from tessera.plans import payroll
from tessera.plans.payroll import _CLEAN_CTE, _PAY, _exact, _num, pay
from tessera.plans.sqltext import num_sql
from tessera.sources.landing import land_copy
from tessera.tables import read_table

#: Size of pay sketches. At 1,600, a quantile's rank is off by about 0.002.
SKETCH_SIZE = 1600
SUMMED_COLUMNS = ("regular_hours", "regular_gross_paid", "ot_hours", "total_ot_paid", "total_other_pay")


def agency_year_report(rows: DataFrame) -> DataFrame:
    """Hours and pay summed per agency and year, with subtotals of both and a grand total.

    Rows are summed by the agency's text as it stands, so only its distinct spellings are cleaned and
    rolled up. ``level`` tells a subtotal from a group whose agency or year is unknown.
    """
    spelled = rows.groupBy("agency_name", "fiscal_year").agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.sum(_num(c).cast("decimal(28,6)")).alias(c) for c in SUMMED_COLUMNS])
    rolled = spelled.withColumn("agency_name", clean_text("agency_name")).cube("agency_name", "fiscal_year").agg(
        F.grouping_id().alias("over"), F.sum("row_count").alias("row_count"),
        *[F.coalesce(F.sum(c).cast("double"), F.lit(0.0)).alias(c) for c in SUMMED_COLUMNS])
    level = F.element_at(F.array(*map(F.lit, ("agency_year", "agency", "year", "total"))), F.col("over").cast("int") + 1)
    return rolled.select(level.alias("level"), "agency_name", "fiscal_year", "row_count", *SUMMED_COLUMNS)


def career_spells(clean: DataFrame) -> DataFrame:
    """Each person's unbroken runs of fiscal years in one agency and title, with rows and pay.

    Consecutive years keep the same distance to their place in the sequence of years, so that distance
    names the run. Rows without a fiscal year form a run of their own.
    """
    job = ["first_name", "last_name", "agency_name", "title_description"]
    years = clean.where((F.col("first_name") != "") & (F.col("last_name") != "")).groupBy(*job, "fiscal_year").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(pay().cast("decimal(28,6)")).alias("total_pay"))
    place = F.row_number().over(Window.partitionBy(*job).orderBy("fiscal_year"))
    return (years.withColumn("run", F.col("fiscal_year") - place).groupBy(*job, "run").agg(
        F.min("fiscal_year").alias("first_year"), F.max("fiscal_year").alias("last_year"),
        F.sum("row_count").alias("row_count"),
        F.coalesce(F.sum("total_pay").cast("double"), F.lit(0.0)).alias("total_pay")).drop("run"))


def pay_distribution(rows: DataFrame, width: int = 10_000) -> DataFrame:
    """Rows per year and pay band of ``width`` dollars, with their share and running share of the year."""
    # Rounding to the cent first keeps noise in the last bits from moving pay across a band's edge.
    band = F.floor(F.round(pay(), 2).cast("decimal(28,2)") / F.lit(width)).cast("long") * width
    bands = (rows.select("fiscal_year", band.alias("band_start")).where(F.col("band_start").isNotNull())
             .groupBy("fiscal_year", "band_start").agg(F.count(F.lit(1)).alias("row_count")))
    year = Window.partitionBy("fiscal_year")
    whole = F.sum("row_count").over(year)
    return bands.select("fiscal_year", "band_start", "row_count", (F.col("row_count") / whole).alias("share"),
                        (F.sum("row_count").over(year.orderBy("band_start")) / whole).alias("cumulative_share"))


def pay_summaries(rows: DataFrame) -> DataFrame:
    """Per agency and fiscal year: the rows with pay, its extremes, and a sketch of its quantiles.

    Sketches merge, so any span of years is answered from this table alone. Only distinct spellings of
    agency names are cleaned.
    """
    paid = rows.select("agency_name", "fiscal_year", F.round(pay(), 2).alias("pay")).where("pay is not null")
    spelled = paid.groupBy("agency_name", "fiscal_year").agg(
        F.count(F.lit(1)).alias("n"), F.min("pay").alias("lowest"), F.max("pay").alias("highest"),
        F.kll_sketch_agg_double("pay", F.lit(SKETCH_SIZE)).alias("sketch"))
    return spelled.withColumn("agency_name", clean_text("agency_name"))


def agency_pay_quantiles(summaries: DataFrame, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """Quartiles of pay per agency from ``first_year`` to ``last_year``, both included; by default all years.

    Lowest and highest pay are exact. Quartiles are pay that occurs, off by less than 0.01 in rank.
    """
    if first_year is not None:
        summaries = summaries.where(F.col("fiscal_year") >= first_year)
    if last_year is not None:
        summaries = summaries.where(F.col("fiscal_year") <= last_year)
    merged = summaries.groupBy("agency_name").agg(
        F.sum("n").alias("n"), F.min("lowest").alias("lowest"), F.max("highest").alias("highest"),
        F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    quartile = lambda p: F.kll_sketch_get_quantile_double("sketch", F.lit(p))
    return merged.select("agency_name", "n", "lowest", quartile(0.25).alias("q1"), quartile(0.5).alias("median"),
                         quartile(0.75).alias("q3"), "highest")


def payroll_growth(by_year: DataFrame) -> DataFrame:
    """Yearly totals (fiscal_year, aggregate_payroll) with growth on the year before and over all years.

    A missing year is not bridged, and there is no rate on a total that isn't above zero.
    """
    total = F.col("aggregate_payroll")
    before = by_year.select((F.col("fiscal_year") + 1).alias("fiscal_year"), total.alias("_before"))
    ends = by_year.agg(F.min_by(total, "fiscal_year").alias("first"), F.max_by(total, "fiscal_year").alias("last"))
    whole = ends.select(F.when(F.col("first") > 0, F.col("last") / F.col("first") - 1)).scalar()
    return by_year.join(before, "fiscal_year", "left").select(
        "fiscal_year", "aggregate_payroll", F.when(F.col("_before") > 0, total / F.col("_before") - 1).alias("growth"),
        whole.alias("window_growth"))


# Jobs over a folder of raw tables -------------------------------------------------------------

def run_agency_year_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return agency_year_report(read_table(spark, data_dir, "payroll_rows"))


def run_career_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return career_spells(payroll._clean(spark, data_dir))


def run_pay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay_distribution(read_table(spark, data_dir, "payroll_rows"))


def run_agency_pay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the yearly summaries and answer the whole span from them."""
    return agency_pay_quantiles(land_copy(pay_summaries(read_table(spark, data_dir, "payroll_rows")), "pay_summaries"))


def run_payroll_growth(spark: SparkSession, data_dir: str, years: int = 10) -> DataFrame:
    return payroll_growth(payroll.payroll_by_year(read_table(spark, data_dir, "payroll_rows"), years))


# The same answers in plain SQL (DuckDB dialect) over the raw tables ------------------------------

AGENCY_YEAR_REPORT_SQL = f"""WITH {_CLEAN_CTE}
SELECT CASE grouping(agency_name, fiscal_year) WHEN 0 THEN 'agency_year' WHEN 1 THEN 'agency' WHEN 2 THEN 'year'
       ELSE 'total' END AS level, agency_name, fiscal_year, count(*) AS row_count,
       {", ".join(f"{_exact(num_sql(c))} AS {c}" for c in SUMMED_COLUMNS)}
FROM clean GROUP BY CUBE (agency_name, fiscal_year)"""

CAREER_SPELLS_SQL = f"""WITH {_CLEAN_CTE},
kept AS (SELECT *, {_PAY} AS pay, fiscal_year - dense_rank() OVER (
             PARTITION BY first_name, last_name, agency_name, title_description ORDER BY fiscal_year NULLS FIRST) AS run
         FROM clean WHERE first_name <> '' AND last_name <> '')
SELECT first_name, last_name, agency_name, title_description, min(fiscal_year) AS first_year,
       max(fiscal_year) AS last_year, count(*) AS row_count, {_exact("pay")} AS total_pay
FROM kept GROUP BY first_name, last_name, agency_name, title_description, run"""

PAY_DISTRIBUTION_SQL = f"""WITH paid AS (
  SELECT fiscal_year, floor(CAST({_PAY} AS DECIMAL(28,2)) / 10000)::BIGINT * 10000 AS band_start FROM payroll_rows
  WHERE {_PAY} IS NOT NULL),
bands AS (SELECT fiscal_year, band_start, count(*) AS row_count FROM paid GROUP BY ALL)
SELECT b.fiscal_year, b.band_start, b.row_count,
       b.row_count / (SELECT count(*) FROM paid p WHERE p.fiscal_year IS NOT DISTINCT FROM b.fiscal_year) AS share,
       (SELECT count(*) FROM paid p WHERE p.fiscal_year IS NOT DISTINCT FROM b.fiscal_year AND p.band_start <= b.band_start)
       / (SELECT count(*) FROM paid p WHERE p.fiscal_year IS NOT DISTINCT FROM b.fiscal_year) AS cumulative_share
FROM bands b"""

PAYROLL_GROWTH_SQL = f"""WITH totals AS (
  SELECT fiscal_year, {_exact(_PAY)} AS total FROM payroll_rows
  WHERE fiscal_year >= (SELECT max(fiscal_year) FROM payroll_rows) - 10 GROUP BY fiscal_year)
SELECT t.fiscal_year, t.total AS aggregate_payroll,
       (SELECT CASE WHEN p.total > 0 THEN t.total / p.total - 1 END FROM totals p WHERE p.fiscal_year = t.fiscal_year - 1) AS growth,
       (SELECT CASE WHEN arg_min(total, fiscal_year) > 0
                    THEN arg_max(total, fiscal_year) / arg_min(total, fiscal_year) - 1 END FROM totals) AS window_growth
FROM totals t"""
