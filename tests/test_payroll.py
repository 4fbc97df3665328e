"""Payroll analyses compared with their plain-SQL statements, plus rule-level checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans import payroll
from sqlcheck import assert_same_as_sql

WITH_SQL = {
    "clean_payroll": (payroll.run_clean_payroll, payroll.CLEAN_PAYROLL_SQL),
    "career_history": (payroll.run_career_history, payroll.CAREER_HISTORY_SQL),
    "total_compensation": (payroll.run_total_compensation, payroll.TOTAL_COMPENSATION_SQL),
    "compensation_by_person": (payroll.run_compensation_by_person, payroll.COMPENSATION_BY_PERSON_SQL),
    "top_title_by_base": (payroll.run_top_title_by_base, payroll.TOP_TITLE_BY_BASE_SQL),
    "top_person_year": (payroll.run_top_person_year, payroll.TOP_PERSON_YEAR_SQL),
    "top_overtime_person": (payroll.run_top_overtime_person, payroll.TOP_OVERTIME_PERSON_SQL),
    "top_agency_mean_pay": (payroll.run_top_agency_mean_pay, payroll.TOP_AGENCY_MEAN_PAY_SQL),
    "agency_headcount": (payroll.run_agency_headcount, payroll.AGENCY_HEADCOUNT_SQL),
    "overtime_intensity": (payroll.run_overtime_intensity, payroll.OVERTIME_INTENSITY_SQL),
    "mean_salary_outside": (payroll.run_mean_salary_outside, payroll.MEAN_SALARY_OUTSIDE_SQL),
    "payroll_by_year": (payroll.run_payroll_by_year, payroll.PAYROLL_BY_YEAR_SQL),
    "above_benchmark": (payroll.run_above_benchmark, payroll.ABOVE_BENCHMARK_SQL),
    "payroll_cap_savings": (payroll.run_payroll_cap_savings, payroll.PAYROLL_CAP_SAVINGS_SQL),
    "cap_summary": (payroll.run_cap_summary, payroll.CAP_SUMMARY_SQL),
    "overtime_staffing": (payroll.run_overtime_staffing, payroll.OVERTIME_STAFFING_SQL),
    "performance_pay": (payroll.run_performance_pay, payroll.PERFORMANCE_PAY_SQL),
    "performance_pay_spread": (payroll.run_performance_pay_spread, payroll.PERFORMANCE_PAY_SPREAD_SQL),
    "payroll_profile": (payroll.run_payroll_profile, payroll.PAYROLL_PROFILE_SQL),
    "land_payroll_export": (payroll.run_land_payroll_export, payroll.LAND_PAYROLL_EXPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(WITH_SQL))
def test_matches_sql_on_odd_tables(spark, odd_dir, name):
    run, sql = WITH_SQL[name]
    assert_same_as_sql(run(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name", ["payroll_cap_savings", "compensation_by_person", "overtime_staffing",
                                  "payroll_profile"])
def test_matches_sql_at_scale(spark, mid_dir, name):
    run, sql = WITH_SQL[name]
    assert_same_as_sql(run(spark, mid_dir), mid_dir, sql)


def test_title_case_rules(spark):
    # Made-up names exercising word breaks, apostrophes, accents and padding.
    rows = [("\tMIAMI-DADE  ",), ("ST. LOUIS",), ("O'NEIL",), ("ÉLODIE",), ("   ",), (None,)]
    df = spark.createDataFrame(rows, "agency_name string")
    got = [r[0] for r in df.select(payroll.clean_text("agency_name")).collect()]
    assert got == ["Miami-Dade", "St. Louis", "O'neil", "Élodie", "", None]
    twice = df.select(payroll.clean_text(payroll.clean_text("agency_name"))).collect()
    assert [r[0] for r in twice] == got


def test_performance_rule_examples(spark):
    staff = spark.createDataFrame(
        [(1, "A", 1000.0, 100, 3, 40), (2, "A", 1000.0, 99, 4, 40), (3, "A", 1000.0, 100, 4, 40)],
        "employee_id long, agency_name string, base_salary double, tasks_completed int, "
        "complaints_received int, response_time int")
    got = sorted(r[0] for r in payroll.performance_compensation(staff).select("total_compensation").collect())
    assert got == [950.0, 1050.0, 1100.0]


def test_box_stats_example(spark):
    staff = spark.createDataFrame([("A", float(v)) for v in (1, 2, 3, 10)],
                                  "agency_name string, total_compensation double")
    row = payroll.box_stats(staff, "total_compensation", ["agency_name"]).collect()[0].asDict()
    assert (row["q1"], row["median"], row["q3"]) == (1.75, 2.5, 4.75)
    assert (row["lower_whisker"], row["upper_whisker"], row["outliers"]) == (1.0, 3.0, 1)


def test_csv_round_trip_keeps_rows(spark, odd_dir):
    back = payroll.run_export_clean_payroll_csv(spark, odd_dir)
    clean = payroll.run_clean_payroll(spark, odd_dir)
    text = [f.name for f in clean.schema.fields if f.dataType.typeName() == "string"]
    expected = clean.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in text})
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_landing_is_reused(spark, odd_dir):
    first = payroll.run_land_payroll_export(spark, odd_dir)
    again = payroll.run_land_payroll_export(spark, odd_dir)
    assert first.count() == again.count() == spark.read.parquet(f"{odd_dir}/payroll_rows.parquet").count()
    assert "start_date" in first.columns
    from tessera.sources.landing import committed_attempts, landing_folder
    folder = landing_folder(spark, "payroll_export", f"{odd_dir}/payroll_rows.parquet")
    audit = spark.read.parquet(committed_attempts(spark, f"{folder}-audit")[0]).first()
    assert audit["rows_landed"] == first.count()
    assert audit["null_fiscal_years"] == first.where("fiscal_year IS NULL").count()
