"""Payroll analyses: cleaning, compensation rules, leaders, and three pay policies
(capping pay at a benchmark official's, hiring to replace overtime, performance pay).

*pay* below means ``regular_gross_paid + total_ot_paid``, null when either is null.
NaN money values count as null. People are identified by cleaned first and last name only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import clean_text, format_currency, lower_trim, parse_iso_timestamp
from tessera.operators.aggregates import exact_mean, exact_sum, strict_sum, sum_or_zero
from tessera.operators.joins import attach_row
from tessera.operators.ranking import ordinal, top_k
from tessera.operators.stats import box_stats
from tessera.plans.sqltext import clean_sql, num_sql
from tessera.sources.landing import land_copy, land_once, landing_folder
from tessera.tables import read_table, spread

# Text columns normalised by the cleaning step.
TEXT_COLUMNS = ("agency_name", "first_name", "last_name", "work_location_borough",
                "title_description", "leave_status_as_of_june_30")
CLEAN_COLUMNS = ("fiscal_year", "agency_name", "last_name", "first_name", "work_location_borough",
                 "title_description", "leave_status_as_of_june_30", "base_salary", "pay_basis",
                 "regular_hours", "regular_gross_paid", "ot_hours", "total_ot_paid", "total_other_pay")
MONEY_COLUMNS = ("base_salary", "regular_hours", "regular_gross_paid", "ot_hours", "total_ot_paid",
                 "total_other_pay")
# Declared types of the exported payroll, in export order.
EXPORT_SCHEMA = (
    "fiscal_year int, payroll_number int, agency_name string, last_name string, first_name string, "
    "mid_init string, agency_start_date string, work_location_borough string, "
    "title_description string, leave_status_as_of_june_30 string, base_salary double, "
    "pay_basis string, regular_hours double, regular_gross_paid double, ot_hours double, "
    "total_ot_paid double, total_other_pay double")
CLEAN_SCHEMA = (
    "fiscal_year int, agency_name string, last_name string, first_name string, "
    "work_location_borough string, title_description string, leave_status_as_of_june_30 string, "
    "base_salary double, pay_basis string, regular_hours double, regular_gross_paid double, "
    "ot_hours double, total_ot_paid double, total_other_pay double")
# Default benchmark official and the places treated as "inside" for the salary comparison.
BENCHMARK_PERSON = ("Odalys", "Quintrell")
DEFAULT_PLACES = ("Northgate", "Riverbend", "Eastwick", "Harbor Isle", "Westfield")
# Hours in a regular day, used when only regular gross pay and hours are known.
HOURS_PER_DAY = 7.5


def _num(name: str) -> Column:
    c = F.col(name)
    return F.nanvl(c, F.lit(None).cast("double"))


def pay() -> Column:
    return _num("regular_gross_paid") + _num("total_ot_paid")


def total_compensation_expr() -> Column:
    """Base salary if known (even zero or negative); else pay; else regular gross × hours / 7.5."""
    base, reg, ot, hours = (_num("base_salary"), _num("regular_gross_paid"), _num("total_ot_paid"),
                            _num("regular_hours"))
    return (F.when(base.isNotNull(), base)
            .when(reg.isNotNull() & ot.isNotNull(), reg + ot)
            .when(reg.isNotNull(), reg * hours / F.lit(HOURS_PER_DAY)))


def clean_payroll(raw: DataFrame) -> DataFrame:
    """Trim and title-case the six text columns; keep every row, repeats included."""
    return raw.withColumns({c: clean_text(c) for c in TEXT_COLUMNS}).select(*CLEAN_COLUMNS)


def _is_person(first: str, last: str) -> Column:
    """True for a person's rows, cleaned or not: case and outer white space don't matter."""
    return ((lower_trim("first_name") == lower_trim(F.lit(first)))
            & (lower_trim("last_name") == lower_trim(F.lit(last))))


def career_history(clean: DataFrame, first: str = BENCHMARK_PERSON[0],
                   last: str = BENCHMARK_PERSON[1]) -> DataFrame:
    """One person's rows with their pay parts, total pay, total compensation and display text."""
    total = _num("regular_gross_paid") + _num("total_ot_paid") + _num("total_other_pay")
    return (clean.where(_is_person(first, last))
            .select("fiscal_year", "agency_name", "title_description", "regular_gross_paid",
                    "total_ot_paid", "total_other_pay", total.alias("total_pay"),
                    total_compensation_expr().alias("total_compensation"))
            .withColumn("total_pay_text", format_currency(F.col("total_pay"))))


def total_compensation(clean: DataFrame) -> DataFrame:
    return clean.select("fiscal_year", "first_name", "last_name", "agency_name", "title_description",
                        total_compensation_expr().alias("total_compensation"))


def compensation_by_person(clean: DataFrame) -> DataFrame:
    """Summed total compensation per (first, last) name, numbered largest first."""
    sums = clean.groupBy("first_name", "last_name").agg(
        exact_sum(total_compensation_expr()).alias("total_compensation"))
    order = [F.col("total_compensation").desc_nulls_last(), F.col("last_name").asc_nulls_last(),
             F.col("first_name").asc_nulls_last()]
    return ordinal(sums, order).select("first_name", "last_name", "total_compensation", "rank_position")


def _named(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull())


def top_title_by_base(clean: DataFrame) -> DataFrame:
    means = clean.groupBy("title_description").agg(exact_mean(_num("base_salary")).alias("avg_base_salary"))
    return top_k(means.where(F.col("avg_base_salary").isNotNull()), 1,
                 [F.col("avg_base_salary").desc(), F.col("title_description").asc_nulls_last()])


def top_person_year(clean: DataFrame) -> DataFrame:
    sums = _named(clean).groupBy("first_name", "last_name", "fiscal_year").agg(
        exact_sum(pay()).alias("total_payroll"))
    return top_k(sums, 1, [F.col("total_payroll").desc(), F.col("last_name").asc(),
                           F.col("first_name").asc(), F.col("fiscal_year").asc_nulls_last()])


def top_overtime_person(clean: DataFrame) -> DataFrame:
    sums = _named(clean).groupBy("first_name", "last_name").agg(
        exact_sum(_num("ot_hours")).alias("total_overtime_hours"))
    return top_k(sums, 1, [F.col("total_overtime_hours").desc(), F.col("last_name").asc(),
                           F.col("first_name").asc()])


def top_agency_mean_pay(clean: DataFrame) -> DataFrame:
    means = clean.groupBy("agency_name").agg(exact_mean(pay()).alias("avg_total_payroll"))
    return top_k(means.where(F.col("avg_total_payroll").isNotNull()), 1,
                 [F.col("avg_total_payroll").desc(), F.col("agency_name").asc_nulls_last()])


def agency_headcount(clean: DataFrame) -> DataFrame:
    """Named payroll rows per agency and year (rows, not distinct people), one global order."""
    counts = _named(clean).groupBy("agency_name", "fiscal_year").agg(
        F.count(F.lit(1)).alias("employee_count"))
    order = [F.col("employee_count").desc(), F.col("fiscal_year").asc_nulls_last(),
             F.col("agency_name").asc_nulls_last()]
    return ordinal(counts, order).select("agency_name", "fiscal_year", "employee_count", "rank_position")


def overtime_intensity(clean: DataFrame, denominator: str = "regular_gross_paid") -> DataFrame:
    """Agency with the largest Σ overtime hours / Σ ``denominator`` (hours per dollar by default)."""
    # Summed in decimal, so that equal ratios tie whatever order the rows meet in.
    total = lambda c: F.sum(_num(c).cast("decimal(28,6)")).cast("double")
    ratios = clean.groupBy("agency_name").agg(F.try_divide(total("ot_hours"), total(denominator)).alias("overtime_ratio"))
    return top_k(ratios.where(F.col("overtime_ratio").isNotNull()), 1,
                 [F.col("overtime_ratio").desc(), F.col("agency_name").asc_nulls_last()])


def mean_salary_outside(clean: DataFrame, places=DEFAULT_PLACES) -> DataFrame:
    """Rows whose borough is not one of ``places`` (null counts as outside) and their mean base salary."""
    cleaned_places = [clean_text(F.lit(p)) for p in places]
    inside = F.coalesce(F.col("work_location_borough").isin(*cleaned_places), F.lit(False))
    return clean.where(~inside).agg(F.count(F.lit(1)).alias("row_count"),
                                    F.avg(_num("base_salary")).alias("avg_salary"))


def payroll_by_year(clean: DataFrame, years: int = 10) -> DataFrame:
    """Total pay per fiscal year for years at most ``years`` before the latest."""
    latest = clean.agg(F.max("fiscal_year")).scalar()
    return (clean.where(F.col("fiscal_year").isNotNull() & (F.col("fiscal_year") >= latest - years))
            .groupBy("fiscal_year").agg(exact_sum(pay()).alias("aggregate_payroll")))


def benchmark_by_year(clean: DataFrame, first: str = BENCHMARK_PERSON[0],
                      last: str = BENCHMARK_PERSON[1]) -> DataFrame:
    """The official's summed pay per fiscal year: at most one row per year."""
    return (clean.where(_is_person(first, last) & F.col("fiscal_year").isNotNull())
            .groupBy("fiscal_year").agg(exact_sum(pay()).alias("benchmark")))


def rows_above_cap(clean: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows whose pay strictly exceeds their year's benchmark, with the excess as savings.

    The benchmark has one row per fiscal year, so it is broadcast; years without one drop out.
    """
    # Rounded like the benchmark, so that floating-point noise never lifts pay above an equal cap.
    rows = clean.select("fiscal_year", "agency_name", "title_description", F.round(pay(), 6).alias("pay"))
    joined = rows.join(F.broadcast(benchmark), "fiscal_year", "inner")
    return (joined.where(F.col("pay") > F.col("benchmark"))
            .withColumn("savings", F.col("pay") - F.col("benchmark")))


def cap_savings_groups(above: DataFrame) -> DataFrame:
    return above.groupBy("agency_name", "title_description").agg(
        F.count(F.lit(1)).alias("rows_above"), exact_sum("savings").alias("total_savings"))


def _cap_order() -> list[Column]:
    return [F.col("total_savings").desc(), F.col("agency_name").asc_nulls_last(),
            F.col("title_description").asc_nulls_last()]


def payroll_cap_savings(above: DataFrame) -> DataFrame:
    return ordinal(cap_savings_groups(above), _cap_order()).select(
        "agency_name", "title_description", "rows_above", "total_savings", "rank_position")


def cap_summary(above: DataFrame, threshold: float = 1e7) -> DataFrame:
    """Top ten groups with the grand total, the number of affected groups and a verdict."""
    groups = cap_savings_groups(above)
    totals = groups.agg(exact_sum("total_savings").alias("total_savings_all"),
                        F.count(F.lit(1)).alias("affected_groups"))
    top = top_k(groups, 10, _cap_order(), "rank_position").select(
        "rank_position", "agency_name", "title_description", "total_savings")
    return attach_row(top, totals).withColumn("significant", F.col("total_savings_all") > F.lit(threshold))


def overtime_staffing(clean: DataFrame, hours: float = 40.0, rate: Column | None = None) -> DataFrame:
    """Per agency: staff needed to replace positive overtime at ``hours`` each, and the savings
    of overtime cost minus that staff priced per hour at the title's mean base salary.

    Base salary mixes annual, daily and hourly rates, so pricing an hour at it overstates the cost
    for salaried titles; ``rate`` gives another per-hour price (a column expression averaged per
    title), for example regular gross pay over regular hours.
    """
    ot = _num("ot_hours")
    price = _num("base_salary") if rate is None else rate
    per_title = clean.groupBy("agency_name", "title_description").agg(
        F.avg(price).alias("avg_regular_salary"),
        sum_or_zero(_num("total_ot_paid")).alias("overtime_cost"),
        F.sum(F.when(ot > 0, ot)).alias("positive_ot_hours"))
    per_title = per_title.withColumn("employees_needed", F.col("positive_ot_hours") / F.lit(hours))
    per_title = per_title.withColumn(
        "savings", F.col("overtime_cost") - F.col("employees_needed") * F.lit(hours) * F.col("avg_regular_salary"))
    per_agency = per_title.groupBy("agency_name").agg(
        sum_or_zero("savings").cast("double").alias("total_savings"),
        sum_or_zero("employees_needed").cast("double").alias("total_employees_needed"))
    return ordinal(per_agency, [F.col("total_savings").desc(), F.col("agency_name").asc_nulls_last()]) \
        .select("agency_name", "total_savings", "total_employees_needed", "rank_position")


def performance_compensation(staff: DataFrame, bonus_rate: float = 0.10, penalty_rate: float = 0.05,
                             task_goal: int = 100, complaint_limit: int = 3) -> DataFrame:
    """Add a bonus for meeting the task goal and take a penalty above the complaint limit."""
    base = _num("base_salary")
    tasks, complaints = F.col("tasks_completed"), F.col("complaints_received")
    bonus = F.when(tasks >= task_goal, base * bonus_rate).otherwise(F.lit(0.0))
    penalty = F.when(complaints > complaint_limit, base * penalty_rate).otherwise(F.lit(0.0))
    known = base.isNotNull() & tasks.isNotNull() & complaints.isNotNull()
    return staff.withColumn("total_compensation", F.when(known, base + bonus - penalty))


def performance_pay(staff: DataFrame) -> DataFrame:
    """Pay before and after the rule and the savings, per agency and in total."""
    scored = performance_compensation(staff)
    saving = F.col("base_salary") - F.col("total_compensation")
    per_agency = scored.groupBy("agency_name").agg(
        F.count(F.lit(1)).alias("employees"),
        sum_or_zero("base_salary").cast("double").alias("current_payroll"),
        sum_or_zero("total_compensation").cast("double").alias("projected_payroll"),
        sum_or_zero(saving).cast("double").alias("total_savings"))
    overall = scored.agg(
        F.count(F.lit(1)).alias("employees"),
        strict_sum("base_salary").cast("double").alias("current_payroll"),
        strict_sum("total_compensation").cast("double").alias("projected_payroll"),
        sum_or_zero(saving).cast("double").alias("total_savings"))
    cols = ["employees", "current_payroll", "projected_payroll", "total_savings"]
    return (per_agency.select(F.lit("agency").alias("scope"), "agency_name", *cols)
            .unionByName(overall.select(F.lit("total").alias("scope"),
                                        F.lit(None).cast("string").alias("agency_name"), *cols)))


def performance_pay_spread(staff: DataFrame) -> DataFrame:
    scored = performance_compensation(staff).select("agency_name", "total_compensation")
    return box_stats(scored, "total_compensation", ["agency_name"])


def typed_export(raw: DataFrame) -> DataFrame:
    """The export's 17 columns cast to their declared types, plus the parsed start date."""
    typed = raw.select(*[F.col(f.split()[0]).cast(f.split()[1]).alias(f.split()[0])
                         for f in EXPORT_SCHEMA.split(", ")])
    cols = typed.columns
    at = cols.index("agency_start_date") + 1
    return typed.select(*cols[:at], parse_iso_timestamp("agency_start_date").alias("start_date"), *cols[at:])


def landing_audit(landed: DataFrame) -> DataFrame:
    """Rows landed and rows with a null fiscal year."""
    return landed.agg(F.count(F.lit(1)).alias("rows_landed"),
                      F.count(F.when(F.col("fiscal_year").isNull(), 1)).alias("null_fiscal_years"))


def write_payroll_csv(clean: DataFrame, path: str) -> None:
    """Header CSV with nulls as ``NA`` and quotes doubled inside quoted fields."""
    (clean.write.mode("errorifexists").option("header", True).option("nullValue", "NA")
     .option("quote", '"').option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def read_payroll_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV back with the declared clean schema; ``NA`` and empty fields are null."""
    df = (spark.read.schema(CLEAN_SCHEMA).option("header", True).option("nullValue", "NA")
          .option("quote", '"').option("escape", '"').option("multiLine", True)
          .option("mode", "FAILFAST").csv(path))
    text = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in text})


# Jobs over a folder of raw tables -------------------------------------------------------------

def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_payroll(spread(read_table(spark, data_dir, "payroll_rows")))


def run_clean_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the payroll and write the cleaned table; returns the written table."""
    return land_copy(_clean(spark, data_dir), "clean_payroll")


def run_career_history(spark, data_dir):
    return career_history(_clean(spark, data_dir))


def run_total_compensation(spark, data_dir):
    return total_compensation(_clean(spark, data_dir))


def run_compensation_by_person(spark, data_dir):
    return compensation_by_person(_clean(spark, data_dir))


def run_top_title_by_base(spark, data_dir):
    return top_title_by_base(_clean(spark, data_dir))


def run_top_person_year(spark, data_dir):
    return top_person_year(_clean(spark, data_dir))


def run_top_overtime_person(spark, data_dir):
    return top_overtime_person(_clean(spark, data_dir))


def run_top_agency_mean_pay(spark, data_dir):
    return top_agency_mean_pay(_clean(spark, data_dir))


def run_agency_headcount(spark, data_dir):
    return agency_headcount(_clean(spark, data_dir))


def run_overtime_intensity(spark, data_dir):
    return overtime_intensity(_clean(spark, data_dir))


def run_mean_salary_outside(spark, data_dir):
    return mean_salary_outside(_clean(spark, data_dir))


def run_payroll_by_year(spark, data_dir):
    return payroll_by_year(read_table(spark, data_dir, "payroll_rows"))


def _landed_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filters on pay come first, so that only the few rows above the cap have their text cleaned."""
    raw = read_table(spark, data_dir, "payroll_rows")
    benchmark = land_copy(benchmark_by_year(raw), "cap_benchmark_by_year")
    above = rows_above_cap(raw, benchmark).withColumns(
        {c: clean_text(c) for c in ("agency_name", "title_description")})
    return land_copy(above, "cap_rows_above")


def run_above_benchmark(spark, data_dir):
    """Payroll rows whose pay exceeds their year's benchmark official's pay, with the excess."""
    return _landed_above(spark, data_dir)


def run_payroll_cap_savings(spark, data_dir):
    """Write the yearly benchmark and the rows above it, then total the savings per group."""
    return payroll_cap_savings(_landed_above(spark, data_dir))


def run_cap_summary(spark, data_dir):
    return cap_summary(_landed_above(spark, data_dir))


def run_overtime_staffing(spark, data_dir):
    return overtime_staffing(_clean(spark, data_dir))


def run_performance_pay(spark, data_dir):
    return performance_pay(read_table(spark, data_dir, "staff_metrics"))


def run_performance_pay_spread(spark, data_dir):
    return performance_pay_spread(read_table(spark, data_dir, "staff_metrics"))


def run_payroll_profile(spark, data_dir):
    from tessera.operators.aggregates import profile_table
    return profile_table(read_table(spark, data_dir, "payroll_rows"))


def run_export_clean_payroll_csv(spark, data_dir):
    """Write the cleaned payroll as CSV and return the rows read back from it."""
    from tessera.session import fresh_path
    path = fresh_path(spark, "clean_payroll_csv")
    write_payroll_csv(_clean(spark, data_dir), path)
    return read_payroll_csv(spark, path)


def run_land_payroll_export(spark, data_dir):
    """Land the export once (typed, start date parsed); reruns reuse the committed copy. The
    row-count audit (rows landed, rows without a fiscal year) is written beside the landing."""
    raw = spark.read.schema(EXPORT_SCHEMA).parquet(f"{data_dir.rstrip('/')}/payroll_rows.parquet")
    folder = landing_folder(spark, "payroll_export", f"{data_dir}/payroll_rows.parquet")
    landed, _ = land_once(typed_export(raw), folder)
    land_once(landing_audit(landed), f"{folder}-audit")
    return landed


# The same answers in plain SQL (DuckDB dialect) over the raw tables, for independent checks ----

def _exact(expr: str) -> str:
    """Exact decimal sum returned as double, as ``exact_sum`` computes it."""
    return f"coalesce(sum(CAST({expr} AS DECIMAL(28,6))), 0)::DOUBLE"


def _exact_mean(expr: str) -> str:
    """Mean with an exact decimal sum, as ``exact_mean`` computes it."""
    return f"(sum(CAST({expr} AS DECIMAL(28,6)))::DOUBLE / count({expr}))"


_CLEAN_CTE = (
    "clean AS (SELECT "
    + ", ".join(f"{clean_sql(c)} AS {c}" if c in TEXT_COLUMNS else c for c in CLEAN_COLUMNS)
    + " FROM payroll_rows)")
_PAY = f"({num_sql('regular_gross_paid')} + {num_sql('total_ot_paid')})"
_COMP = (f"CASE WHEN {num_sql('base_salary')} IS NOT NULL THEN {num_sql('base_salary')} "
         f"WHEN {num_sql('regular_gross_paid')} IS NOT NULL AND {num_sql('total_ot_paid')} IS NOT NULL "
         f"THEN {num_sql('regular_gross_paid')} + {num_sql('total_ot_paid')} "
         f"WHEN {num_sql('regular_gross_paid')} IS NOT NULL "
         f"THEN {num_sql('regular_gross_paid')} * {num_sql('regular_hours')} / 7.5 END")
_NAMED = "first_name IS NOT NULL AND last_name IS NOT NULL"
_OFFICIAL = "first_name = 'Odalys' AND last_name = 'Quintrell'"
_ABOVE_CTE = (
    f"bench AS (SELECT fiscal_year, {_exact(_PAY)} AS benchmark FROM clean "
    f"WHERE {_OFFICIAL} AND fiscal_year IS NOT NULL GROUP BY fiscal_year), "
    f"above AS (SELECT c.agency_name, c.title_description, {_PAY} - b.benchmark AS savings "
    f"FROM clean c JOIN bench b ON c.fiscal_year = b.fiscal_year WHERE {_PAY} > b.benchmark), "
    "groups AS (SELECT agency_name, title_description, count(*) AS rows_above, "
    f"{_exact('savings')} AS total_savings, row_number() OVER (ORDER BY {_exact('savings')} DESC, "
    "agency_name ASC NULLS LAST, title_description ASC NULLS LAST) AS rank_position "
    "FROM above GROUP BY agency_name, title_description)")

CLEAN_PAYROLL_SQL = f"WITH {_CLEAN_CTE} SELECT * FROM clean"

CAREER_HISTORY_SQL = f"""WITH {_CLEAN_CTE}
SELECT fiscal_year, agency_name, title_description, regular_gross_paid, total_ot_paid, total_other_pay,
       {num_sql('regular_gross_paid')} + {num_sql('total_ot_paid')} + {num_sql('total_other_pay')} AS total_pay,
       {_COMP} AS total_compensation,
       CASE WHEN total_pay IS NULL THEN NULL
            ELSE (CASE WHEN round_even(total_pay, 2) < 0 THEN '-' ELSE '' END) || '$' || format('{{:,.2f}}', abs(total_pay))
       END AS total_pay_text
FROM clean WHERE {_OFFICIAL}"""

TOTAL_COMPENSATION_SQL = f"""WITH {_CLEAN_CTE}
SELECT fiscal_year, first_name, last_name, agency_name, title_description, {_COMP} AS total_compensation
FROM clean"""

COMPENSATION_BY_PERSON_SQL = f"""WITH {_CLEAN_CTE},
sums AS (SELECT first_name, last_name, {_exact(_COMP)} AS total_compensation
         FROM clean GROUP BY first_name, last_name)
SELECT first_name, last_name, total_compensation,
       row_number() OVER (ORDER BY total_compensation DESC, last_name ASC NULLS LAST,
                          first_name ASC NULLS LAST)::INTEGER AS rank_position
FROM sums"""

TOP_TITLE_BY_BASE_SQL = f"""WITH {_CLEAN_CTE}
SELECT title_description, {_exact_mean(num_sql('base_salary'))} AS avg_base_salary FROM clean
GROUP BY title_description HAVING count({num_sql('base_salary')}) > 0
ORDER BY avg_base_salary DESC, title_description ASC NULLS LAST LIMIT 1"""

TOP_PERSON_YEAR_SQL = f"""WITH {_CLEAN_CTE}
SELECT first_name, last_name, fiscal_year, {_exact(_PAY)} AS total_payroll FROM clean
WHERE {_NAMED} GROUP BY first_name, last_name, fiscal_year
ORDER BY total_payroll DESC, last_name, first_name, fiscal_year ASC NULLS LAST LIMIT 1"""

TOP_OVERTIME_PERSON_SQL = f"""WITH {_CLEAN_CTE}
SELECT first_name, last_name, {_exact(num_sql('ot_hours'))} AS total_overtime_hours
FROM clean WHERE {_NAMED} GROUP BY first_name, last_name
ORDER BY total_overtime_hours DESC, last_name, first_name LIMIT 1"""

TOP_AGENCY_MEAN_PAY_SQL = f"""WITH {_CLEAN_CTE}
SELECT agency_name, {_exact_mean(_PAY)} AS avg_total_payroll FROM clean GROUP BY agency_name
HAVING count({_PAY}) > 0 ORDER BY avg_total_payroll DESC, agency_name ASC NULLS LAST LIMIT 1"""

AGENCY_HEADCOUNT_SQL = f"""WITH {_CLEAN_CTE},
counts AS (SELECT agency_name, fiscal_year, count(*) AS employee_count FROM clean WHERE {_NAMED}
           GROUP BY agency_name, fiscal_year)
SELECT agency_name, fiscal_year, employee_count,
       row_number() OVER (ORDER BY employee_count DESC, fiscal_year ASC NULLS LAST,
                          agency_name ASC NULLS LAST)::INTEGER AS rank_position
FROM counts"""

OVERTIME_INTENSITY_SQL = f"""WITH {_CLEAN_CTE},
ratios AS (SELECT agency_name, sum({num_sql('ot_hours')}) / nullif(sum({num_sql('regular_gross_paid')}), 0)
                  AS overtime_ratio FROM clean GROUP BY agency_name)
SELECT agency_name, overtime_ratio FROM ratios WHERE overtime_ratio IS NOT NULL
ORDER BY overtime_ratio DESC, agency_name ASC NULLS LAST LIMIT 1"""

MEAN_SALARY_OUTSIDE_SQL = f"""WITH {_CLEAN_CTE}
SELECT count(*) AS row_count, avg({num_sql('base_salary')}) AS avg_salary FROM clean
WHERE work_location_borough IS NULL
   OR work_location_borough NOT IN ('Northgate', 'Riverbend', 'Eastwick', 'Harbor Isle', 'Westfield')"""

PAYROLL_BY_YEAR_SQL = f"""WITH {_CLEAN_CTE}
SELECT fiscal_year, {_exact(_PAY)} AS aggregate_payroll FROM clean
WHERE fiscal_year >= (SELECT max(fiscal_year) FROM clean) - 10 GROUP BY fiscal_year"""

PAYROLL_CAP_SAVINGS_SQL = f"""WITH {_CLEAN_CTE}, {_ABOVE_CTE}
SELECT agency_name, title_description, rows_above, total_savings, rank_position::INTEGER AS rank_position
FROM groups"""

CAP_SUMMARY_SQL = f"""WITH {_CLEAN_CTE}, {_ABOVE_CTE},
totals AS (SELECT {_exact('savings')} AS total_savings_all FROM above),
n AS (SELECT count(*) AS affected_groups FROM groups)
SELECT rank_position::INTEGER AS rank_position, agency_name, title_description, total_savings,
       total_savings_all, affected_groups, total_savings_all > 10000000 AS significant
FROM groups, totals, n WHERE rank_position <= 10"""

OVERTIME_STAFFING_SQL = f"""WITH {_CLEAN_CTE},
titles AS (SELECT agency_name, title_description, avg({num_sql('base_salary')}) AS avg_regular_salary,
                  coalesce(sum({num_sql('total_ot_paid')}), 0) AS overtime_cost,
                  sum(CASE WHEN ot_hours > 0 THEN ot_hours END) / 40.0 AS employees_needed
           FROM clean GROUP BY agency_name, title_description),
agencies AS (SELECT agency_name,
                    coalesce(sum(overtime_cost - employees_needed * 40.0 * avg_regular_salary), 0)::DOUBLE
                        AS total_savings,
                    coalesce(sum(employees_needed), 0)::DOUBLE AS total_employees_needed
             FROM titles GROUP BY agency_name)
SELECT agency_name, total_savings, total_employees_needed,
       row_number() OVER (ORDER BY total_savings DESC, agency_name ASC NULLS LAST)::INTEGER AS rank_position
FROM agencies"""

_PERF_CTE = """scored AS (SELECT agency_name, base_salary,
       CASE WHEN base_salary IS NOT NULL AND tasks_completed IS NOT NULL AND complaints_received IS NOT NULL
            THEN base_salary + (CASE WHEN tasks_completed >= 100 THEN base_salary * 0.10 ELSE 0 END)
                             - (CASE WHEN complaints_received > 3 THEN base_salary * 0.05 ELSE 0 END)
       END AS total_compensation
FROM staff_metrics)"""

PERFORMANCE_PAY_SQL = f"""WITH {_PERF_CTE}
SELECT 'agency' AS scope, agency_name, count(*) AS employees,
       coalesce(sum(base_salary), 0)::DOUBLE AS current_payroll,
       coalesce(sum(total_compensation), 0)::DOUBLE AS projected_payroll,
       coalesce(sum(base_salary - total_compensation), 0)::DOUBLE AS total_savings
FROM scored GROUP BY agency_name
UNION ALL
SELECT 'total', NULL, count(*),
       CASE WHEN count(base_salary) = count(*) THEN coalesce(sum(base_salary), 0) END::DOUBLE,
       CASE WHEN count(total_compensation) = count(*) THEN coalesce(sum(total_compensation), 0) END::DOUBLE,
       coalesce(sum(base_salary - total_compensation), 0)::DOUBLE
FROM scored"""

PERFORMANCE_PAY_SPREAD_SQL = f"""WITH {_PERF_CTE},
vals AS (SELECT agency_name, total_compensation AS v FROM scored WHERE total_compensation IS NOT NULL),
q AS (SELECT agency_name, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM vals GROUP BY agency_name)
SELECT q.agency_name, n, q1, median, q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN vals ON q.agency_name IS NOT DISTINCT FROM vals.agency_name
GROUP BY q.agency_name, n, q1, median, q3"""

_PROFILE_TYPES = (("fiscal_year", "int"), ("payroll_number", "int"), ("agency_name", "string"),
                  ("last_name", "string"), ("first_name", "string"), ("mid_init", "string"),
                  ("agency_start_date", "string"), ("work_location_borough", "string"),
                  ("title_description", "string"), ("leave_status_as_of_june_30", "string"),
                  ("base_salary", "double"), ("pay_basis", "string"), ("regular_hours", "double"),
                  ("regular_gross_paid", "double"), ("ot_hours", "double"), ("total_ot_paid", "double"),
                  ("total_other_pay", "double"))


def _profile_sql(col: str, kind: str) -> str:
    value = num_sql(col) if kind == "double" else col
    rng = (f"min({value})::DOUBLE, max({value})::DOUBLE" if kind != "string"
           else "NULL::DOUBLE, NULL::DOUBLE")
    return (f"SELECT '{col}' AS column_name, '{kind}' AS data_type, count(*) AS row_count, "
            f"count(*) - count({value}) AS null_count, count(DISTINCT {value}) AS distinct_count, "
            f"{rng.split(', ')[0]} AS min_value, {rng.split(', ')[1]} AS max_value FROM payroll_rows")


PAYROLL_PROFILE_SQL = " UNION ALL ".join(_profile_sql(c, k) for c, k in _PROFILE_TYPES)

ABOVE_BENCHMARK_SQL = f"""WITH {_CLEAN_CTE}, {_ABOVE_CTE}
SELECT c.fiscal_year, c.agency_name, c.title_description, {_PAY} AS pay, b.benchmark, {_PAY} - b.benchmark AS savings
FROM clean c JOIN bench b ON c.fiscal_year = b.fiscal_year WHERE {_PAY} > b.benchmark"""

_EXPORT_COLUMNS = [c.split()[0] for c in EXPORT_SCHEMA.split(", ")]
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$"

LAND_PAYROLL_EXPORT_SQL = (
    "SELECT " + ", ".join(_EXPORT_COLUMNS[:_EXPORT_COLUMNS.index("agency_start_date") + 1])
    + f", CASE WHEN regexp_matches(agency_start_date, '{_ISO}') THEN TRY_CAST(agency_start_date AS TIMESTAMP) END"
    + " AS start_date, " + ", ".join(_EXPORT_COLUMNS[_EXPORT_COLUMNS.index("agency_start_date") + 1:])
    + " FROM payroll_rows")
