"""Inputs at the edge of what the readers and cleaners accept. All rows are made up for the tests."""

import os
import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tessera.functions import dates, numbers, text
from tessera.plans import payroll
from tessera.sources.files import scan_csv, sink_csv
from tessera.sources.landing import land_once
from tessera.sources.paged_json import fetch_wave, scan_paged_json
from tessera.streaming.latest_pages import run_latest_pages


def _one(spark, value, fn):
    return spark.createDataFrame([(value,)], "c string").select(fn(F.col("c"))).first()[0]


def test_cleaning_functions(spark):
    assert _one(spark, "ßeta WORD", text.title_case) == "ßeta Word"
    assert _one(spark, "90.5 min", lambda c: numbers.parse_first_number(c, "int")) == 90
    parsed = lambda value: _one(spark, value, lambda c: dates.parse_iso_timestamp(c).cast("string"))
    assert parsed("2009-03-02T00:00:00Z") == "2009-03-02 00:00:00"
    assert parsed("2009-03-02T00:00:00+02:00") == str(datetime(2009, 3, 1, 22))
    assert parsed("2009-03-02Z") is None


def test_csv_keeps_outer_spaces(spark, tmp_path):
    sink_csv(spark.createDataFrame([(" per Hour ",)], "a string"), f"{tmp_path}/out")
    assert scan_csv(spark, f"{tmp_path}/out", "a string").first().a == " per Hour "


def test_pay_equal_to_the_cap_is_not_above_it(spark):
    rows = [(2020, "A", "T", 100.01, 0.12), (2020, "A", "T", 100.01, 0.13)]
    clean = spark.createDataFrame(rows, "fiscal_year int, agency_name string, title_description string, "
                                        "regular_gross_paid double, total_ot_paid double")
    cap = spark.createDataFrame([(2020, 100.13)], "fiscal_year int, benchmark double")
    assert [round(r.savings, 6) for r in payroll.rows_above_cap(clean, cap).collect()] == [0.01]


@pytest.mark.parametrize("broken", ['{"error": "busy"}', '[{"a": 1}, {"a"', '', '[{"a": 1}, {"a"]'])
def test_unreadable_page_fails_the_export(spark, tmp_path, broken):
    good = lambda offset: '[{"a": 1}, {"a": 2}]' if offset < 4 else '[{"a": 3}]'
    read = lambda fetch, name: scan_paged_json(spark, fetch, "a int", f"{tmp_path}/{name}", page_size=2, wave=1)
    assert read(lambda limit, offset: good(offset), "good").count() == 5
    with pytest.raises(Exception):
        read(lambda limit, offset: broken if offset == 2 else good(offset), "bad").count()


def test_latest_pages_reads_folders_and_replaced_files(spark, small_dir, tmp_path):
    pages = spark.read.parquet(f"{small_dir}/scraped_pages.parquet")
    want = run_latest_pages(spark, small_dir).count()
    assert want > 0
    pages.repartition(3).write.parquet(f"{tmp_path}/parts/scraped_pages.parquet")
    assert run_latest_pages(spark, f"{tmp_path}/parts").count() == want
    single = f"{tmp_path}/one/scraped_pages.parquet"
    os.makedirs(os.path.dirname(single))
    pages.limit(5).coalesce(1).write.parquet(f"{tmp_path}/few")
    shutil.copyfile(next(e.path for e in os.scandir(f"{tmp_path}/few") if e.name.startswith("part-")), single)
    assert run_latest_pages(spark, f"{tmp_path}/one").count() <= 5
    shutil.copyfile(f"{small_dir}/scraped_pages.parquet", single)
    assert run_latest_pages(spark, f"{tmp_path}/one").count() == want


def test_long_exports_take_few_waves(spark, tmp_path):
    """A made-up service of 100 full pages; an earlier landing with a wave of another size is gone on with."""
    fetch = lambda limit, offset: '[{"a": 1}]' if offset < 100 else "[]"
    land_once(fetch_wave(spark, fetch, "a int", 0, 3, 1), f"{tmp_path}/pages/wave-000000")
    got = scan_paged_json(spark, fetch, "a int", f"{tmp_path}/pages", page_size=1, wave=2)
    assert sorted(r.page_no for r in got.collect()) == list(range(100))
    assert len(os.listdir(f"{tmp_path}/pages")) <= 7
