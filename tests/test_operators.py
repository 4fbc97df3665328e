"""Reshaping, file and column helpers on small tables built here, odd rows included."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.functions import parse_date_multi, parse_first_number, parse_grouped_integer
from tessera.functions.text import build_key_url, slug
from tessera.operators.aggregates import count_distinct_with_null, strict_sum, weighted_mean
from tessera.operators.ranking import ordinal, top_k_ties
from tessera.operators.reshape import (clean_names, conform_columns, items_to_record, select_by_pattern,
                                       split_rows, union_by_name, unnest_prefixed, unique_names, unpivot)
from tessera.session import fresh_path
from tessera.sources.files import materialize_once, scan_csv, scan_json_files, sink_csv


def test_names(spark):
    assert unique_names(["Fiscal Year", "fiscalYear", "2020 votes", "%", "HTTPStatus"]) == \
        ["fiscal_year", "fiscal_year_2", "x2020_votes", "x", "http_status"]
    df = spark.createDataFrame([(1, 2)], "`A b` int, `A.b` int")
    assert clean_names(df).columns == ["a_b", "a_b_2"]


def test_select_conform_union(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "n int, name string, gross double")
    assert select_by_pattern(df, numeric=True).columns == ["n", "gross"]
    assert select_by_pattern(df, "^g", keep=["name"]).columns == ["name", "gross"]
    out = conform_columns(df, {"gross": "box", "absent": "x"}, {"rated": "string"})
    assert out.columns == ["n", "name", "box", "rated"] and out.first()["rated"] is None
    u = union_by_name([df, None, spark.createDataFrame([(5,)], "n int")])
    assert u.count() == 2 and u.where(F.col("name").isNull()).count() == 1


def test_unnest_split_unpivot_items(spark):
    df = spark.createDataFrame([(1, [(1, "x")]), (2, [])], "id int, t array<struct<a:int,b:string>>")
    assert [tuple(r) for r in unnest_prefixed(df, "t").collect()] == [(1, 1, "x")]
    g = spark.createDataFrame([(1, "Action, Drama"), (2, None)], "id int, genres string")
    assert sorted((r.id, r.genres) for r in split_rows(g, "genres").collect()) == \
        [(1, "Action"), (1, "Drama"), (2, None)]
    w = spark.createDataFrame([(1, 0.5, None)], "id int, energy double, tempo double")
    assert unpivot(w, ["id"], ["energy", "tempo"], "metric", drop_nulls=True).count() == 1
    items = spark.createDataFrame([("ny", "co2", "5"), ("ny", "price", "7"), ("ny", "junk", "1")],
                                  "state string, item string, value string")
    rec = items_to_record(items, ["state"], "item", "value", {"co2": "co2_mwh", "price": "price"}).first()
    assert (rec["co2_mwh"], rec["price"]) == ("5", "7")


def test_null_rules(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0), ("a", None, 3.0), (None, 4.0, None)], "k string, v double, w double")
    row = df.agg(strict_sum("v").alias("s"), weighted_mean("v", "w").alias("m"),
                 count_distinct_with_null("k").alias("d")).first()
    assert row["s"] is None and row["m"] == 2.0 / 5.0 and row["d"] == 2


def test_ranking_keeps_ties_and_numbers_whole_table(spark):
    df = spark.createDataFrame([(i, float(i % 3)) for i in range(30)], "id int, v double")
    assert top_k_ties(df, 1, "v").count() == 10
    numbered = ordinal(df.repartition(5), ["v", "id"]).collect()
    assert sorted(r["rank_position"] for r in numbered) == list(range(1, 31))
    first = min(numbered, key=lambda r: r["rank_position"])
    assert (first["v"], first["id"]) == (0.0, 0)


def test_number_and_date_text(spark):
    df = spark.createDataFrame([("1,234", "142 min", "Nov 17, 2000"), ("12a", "N/A", "2/30/2001"),
                                (None, "1,02 min", "13/2/2001")], "n string, r string, d string")
    got = df.select(parse_grouped_integer("n").alias("n"), parse_first_number("r", "int").alias("r"),
                    parse_date_multi("d").alias("d")).collect()
    assert [r["n"] for r in got] == [1234, None, None]
    assert [r["r"] for r in got] == [142, None, 102]
    assert [str(r["d"]) if r["d"] else None for r in got] == ["2000-11-17", None, "2001-02-13"]


def test_key_urls(spark):
    df = spark.createDataFrame([("New York", 2020)], "s string, y int")
    row = df.select(slug("s").alias("k"), build_key_url("https://example.org/", slug("s"), "y").alias("u")).first()
    assert row["k"] == "New_York" and row["u"] == "https://example.org/New_York/2020"


def test_csv_json_and_materialize(spark):
    # Made-up rows with a comma, a quote, a line break and a null.
    df = spark.createDataFrame([(1, 'a, "b"\nc'), (2, None)], "id int, text string")
    path = fresh_path(spark, "csv_test")
    sink_csv(df, path)
    back = scan_csv(spark, path, "id int, text string")
    assert sorted(tuple(r) for r in back.collect()) == [(1, 'a, "b"\nc'), (2, None)]
    folder = fresh_path(spark, "json_test")
    df.write.json(folder)
    docs = scan_json_files(spark, folder, "id int, text string")
    assert docs.count() == 2 and "source_file" in docs.columns
    once = fresh_path(spark, "once_test")
    first = materialize_once(df, once)
    again = materialize_once(df.limit(0), once)
    assert first.count() == again.count() == 2


def test_file_urls_serve_as_documents(tmp_path):
    from tessera.sources.http import get_document
    page = tmp_path / "page.html"
    page.write_text("<table><tr><td>1</td></tr></table>", encoding="utf-8")
    assert get_document(page.as_uri()) == (200, "<table><tr><td>1</td></tr></table>")
    status, body = get_document((tmp_path / "missing.html").as_uri(), retries=0)
    assert body is None and status != 200


def test_order_categories(spark):
    from tessera.operators.ranking import order_categories
    df = spark.createDataFrame([("Mar", 5.0), ("Jan", 1.0), ("Jan", 3.0), ("Feb", 2.0), (None, 9.0)],
                               "m string, v double")
    got = [(r["m"], r["label_order"]) for r in order_categories(df, "m", "v").orderBy("label_order").collect()]
    assert got == [("Feb", 1), ("Jan", 2), ("Mar", 3), (None, 4)]
    plain = [r["m"] for r in order_categories(df, "m").orderBy("label_order").collect()]
    assert plain == ["Feb", "Jan", "Mar", None]


def test_flat_map_keys_keeps_failures_as_status_rows(spark):
    from tessera.operators.keyed import flat_map_keys

    def pages_of(year):
        if year == 2003:
            raise ValueError("no chart that year")
        return [(f"film {year} {i}", i) for i in range(year % 3)]
    keys = spark.createDataFrame([(y,) for y in range(2000, 2006)] + [(2001,)], "year int")
    out = flat_map_keys(keys, "year", pages_of, "title string, n int", tasks=3).collect()
    ok = sorted((r["year"], r["title"]) for r in out if r["ok"])
    assert ok == [(y, f"film {y} {i}") for y in range(2000, 2006) if y != 2003 for i in range(y % 3)]
    bad = [(r["year"], r["error"]) for r in out if not r["ok"]]
    assert bad == [(2003, "ValueError: no chart that year")]


def test_approximate_profile_close_to_exact(spark, odd_dir):
    from tessera.operators.aggregates import profile_table
    from tessera.tables import read_table
    raw = read_table(spark, odd_dir, "payroll_rows")
    exact = {r["column_name"]: r for r in profile_table(raw).collect()}
    approx = {r["column_name"]: r for r in profile_table(raw, exact=False).collect()}
    assert exact.keys() == approx.keys()
    for name, e in exact.items():
        a = approx[name]
        assert (a["data_type"], a["row_count"], a["null_count"], a["min_value"], a["max_value"]) == \
            (e["data_type"], e["row_count"], e["null_count"], e["min_value"], e["max_value"])
        assert abs(a["distinct_count"] - e["distinct_count"]) <= max(2, 0.05 * e["distinct_count"])
