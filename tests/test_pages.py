"""Decoding fetched pages: table cells, spans, latest copies and the per-topic parsers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tessera.plans import pages
from tessera.sources.html_tables import page_cells

# A made-up page: a decoy in a script, spans, an unclosed cell, entities and a nested table.
PAGE = """<html><body>
<script>var t = "<table><tr><td>not a table</td></tr></table>";</script>
<table>
 <tr><th rowspan="2">County</th><th colspan="2">Ann Example</th></tr>
 <tr><th>#</th><th>%</th></tr>
 <tr><td>  Alpha&amp;Co  <td>1,234</td><td>55.0</td></tr>
 <tr><td>Beta
   County</td><td colspan="2">n/a<table><tr><td>inner</td></tr></table></td></tr>
</table>
</body></html>"""


def test_cells_follow_spans_and_skip_scripts():
    cells = {(t, r, c): (h, text) for t, r, c, h, text, _ in page_cells(PAGE)}
    assert cells[(0, 0, 0)] == (True, "County") and cells[(0, 1, 0)] == (True, "County")
    assert cells[(0, 0, 1)] == cells[(0, 0, 2)] == (True, "Ann Example")
    assert cells[(0, 1, 1)] == (True, "#") and cells[(0, 1, 2)] == (True, "%")
    assert cells[(0, 2, 0)] == (False, "Alpha&Co")
    assert cells[(0, 2, 1)] == (False, "1,234")
    assert cells[(0, 3, 0)] == (False, "Beta County")
    assert cells[(1, 0, 0)] == (False, "inner")
    assert cells[(0, 3, 1)][1].startswith("n/a") and cells[(0, 3, 2)] == cells[(0, 3, 1)]
    assert not any(text == "not a table" for _, text in cells.values())


def test_empty_and_missing_pages_give_no_cells():
    assert page_cells(None) == [] and page_cells("") == [] and page_cells("<p>no tables</p>") == []


def test_latest_copy_wins_whatever_the_page_id(spark):
    t = datetime
    rows = [
        (1, "election", "A/2020/1", "u", t(2024, 1, 2), 200, "<table></table>"),
        (2, "election", "A/2020/1", "u", t(2024, 1, 1), 200, "<table>old</table>"),
        (3, "election", "A/2020/1", "u", t(2024, 1, 3), 500, None),
        (4, "election", "B/2020/1", "u", t(2024, 1, 3), 404, None),
        (5, "energy", "a", "u", t(2024, 1, 3), 200, "x"),
        (6, "energy", "a", "u", t(2024, 1, 3), 200, "y"),
    ]
    df = spark.createDataFrame(rows, "page_id long, topic string, page_key string, url string, "
                                     "fetched_at timestamp, http_status int, html string")
    got = {(r["topic"], r["page_key"]): r["page_id"] for r in pages.latest_pages(df).collect()}
    assert got == {("election", "A/2020/1"): 1, ("energy", "a"): 6}


def test_cells_come_from_latest_pages_only(spark, odd_dir):
    from tessera.tables import read_table
    raw = read_table(spark, odd_dir, "scraped_pages")
    cells = pages.run_html_table_cells(spark, odd_dir)
    latest = pages.latest_pages(raw).select("page_id")
    assert cells.join(latest, "page_id", "left_anti").count() == 0
    keys = ["page_id", "table_index", "row_index", "col_index"]
    assert cells.groupBy(*keys).count().where(F.col("count") > 1).count() == 0


def test_audit_covers_every_key(spark, odd_dir):
    from tessera.tables import read_table
    raw = read_table(spark, odd_dir, "scraped_pages")
    audit = pages.run_page_ingest_audit(spark, odd_dir)
    assert audit.count() == raw.select("topic", "page_key").distinct().count()
    assert audit.where(F.col("has_table") != (F.col("rows_extracted") > 0)).count() == 0
    assert audit.where(F.col("failures") > F.col("attempts")).count() == 0


def test_html_round_trip_of_a_table(spark, odd_dir):
    import html as _html
    import re as _re

    from tessera.sources.html_tables import html_cells
    from tessera.tables import read_table
    cols = ["ntd_id", "agency", "max_city", "max_state"]
    rows = [tuple(r) for r in read_table(spark, odd_dir, "transit_service").select(*cols).collect()]

    def cell(v):
        return "" if v is None else _html.escape(str(v))
    body = "".join("<tr>" + "".join(f"<td>{cell(v)}" for v in r) + "</tr>" for r in rows)
    page = ("<html><body><script>var x = '<table><tr><td>no</td></tr></table>';</script><table><tr>"
            + "".join(f"<th>{c}</th>" for c in cols) + "</tr>" + body + "</table></body></html>")
    pages = spark.createDataFrame([(7, page)], "page_id long, html string")
    cells = html_cells(pages).collect()
    grid = {}
    for c in cells:
        grid.setdefault(c["row_index"], {})[c["col_index"]] = c["text"]
    assert [grid[0][i] for i in range(len(cols))] == cols
    got = sorted(tuple(grid[r].get(i) for i in range(len(cols))) for r in grid if r > 0)

    def norm(v):
        return "" if v is None else _re.sub(r"\s+", " ", str(v)).strip()
    assert got == sorted(tuple(norm(v) for v in r) for r in rows)
