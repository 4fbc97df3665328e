"""HTML tables as a long cell table, decoded on the executors.

Each page becomes rows ``(page_id, table_index, row_index, col_index, is_header, text,
trimmed_text)``: every ``table`` element outside ``script`` and ``style`` (nested tables count
separately, numbered in document order), its rows in order and its ``th``/``td`` cells, with a cell
spanning c columns and r rows repeated into every covered position. A missing closing tag ends
a cell at the next cell or row. ``text`` has entities decoded and white-space runs squashed;
``trimmed_text`` is only trimmed.

Only this decoding runs in Python (``mapInArrow`` over a pruned page table); choosing tables,
locating header columns and typing values are ordinary DataFrame operations on the cells.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera._shipping import ship_by_value

ship_by_value(__name__)

CELL_SCHEMA = ("page_id long, table_index int, row_index int, col_index int, is_header boolean, "
               "text string, trimmed_text string")
# Widest span honoured, as the HTML standard sets it; row spans end with their table's last row.
MAX_COLSPAN = 1000
_SPACE = re.compile(r"\s+")


def _span(value) -> int:
    try:
        n = int(str(value).strip())
    except (TypeError, ValueError):
        return 1
    return max(n, 1)


class _Table:
    __slots__ = ("index", "row", "taken", "hanging", "next_col", "cell")

    def __init__(self, index: int):
        self.index = index
        self.row = -1
        self.taken: set[int] = set()
        # By column, the cell that reaches down from an earlier row: its last row, kind and text.
        self.hanging: dict[int, tuple[int, bool, str]] = {}
        self.next_col = 0
        self.cell = None  # [is_header, colspan, rowspan, parts]


class TableCells(HTMLParser):
    """Streaming table decoder; ``cells`` collects (table, row, col, is_header, raw text)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.cells: list[tuple[int, int, int, bool, str]] = []
        self.stack: list[_Table] = []
        self.tables = 0
        self.skip = 0

    # rows and cells ------------------------------------------------------------------------
    def _start_row(self, t: _Table) -> None:
        self._end_cell(t)
        t.row += 1
        t.next_col = 0
        t.taken = set()
        for col, (last, is_header, text) in sorted(t.hanging.items()):
            if last < t.row:
                del t.hanging[col]
                continue
            t.taken.add(col)
            self.cells.append((t.index, t.row, col, is_header, text))

    def _end_cell(self, t: _Table) -> None:
        if t.cell is None:
            return
        is_header, colspan, rowspan, parts = t.cell
        t.cell = None
        text = "".join(parts)
        col = t.next_col
        while col in t.taken:
            col += 1
        for dc in range(colspan):
            t.taken.add(col + dc)
            self.cells.append((t.index, t.row, col + dc, is_header, text))
            if rowspan > 1:
                t.hanging[col + dc] = (t.row + rowspan - 1, is_header, text)
        t.next_col = col + colspan

    # parser callbacks ----------------------------------------------------------------------
    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1
            return
        if self.skip:
            return
        if tag == "table":
            self.stack.append(_Table(self.tables))
            self.tables += 1
        elif not self.stack:
            return
        elif tag == "tr":
            self._start_row(self.stack[-1])
        elif tag in ("td", "th"):
            t = self.stack[-1]
            if t.row < 0:
                self._start_row(t)
            self._end_cell(t)
            a = dict(attrs)
            t.cell = [tag == "th", min(_span(a.get("colspan")), MAX_COLSPAN), _span(a.get("rowspan")), []]

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.skip = max(0, self.skip - 1)
            return
        if self.skip or not self.stack:
            return
        t = self.stack[-1]
        if tag == "table":
            self._end_cell(t)
            self.stack.pop()
        elif tag in ("td", "th"):
            self._end_cell(t)
        elif tag == "tr":
            self._end_cell(t)

    def handle_data(self, data):
        if self.skip:
            return
        for t in self.stack:
            if t.cell is not None:
                t.cell[3].append(data)

    def finish(self) -> list[tuple[int, int, int, bool, str]]:
        self.close()
        while self.stack:
            self._end_cell(self.stack[-1])
            self.stack.pop()
        return self.cells


def page_rows(html: str | None) -> list[tuple[int, int, bool, list]]:
    """Decode one page into table rows: (table, row, header_row, cells by column position).

    ``header_row`` is true when the row holds no ``td`` cell. Each cell is (text, trimmed_text,
    is_header); positions no cell covers are None.
    """
    if not html:
        return []
    parser = TableCells()
    parser.feed(html)
    grid: dict[tuple[int, int], dict[int, tuple[str, str, bool]]] = {}
    for table, row, col, is_header, raw in parser.finish():
        grid.setdefault((table, row), {})[col] = (_SPACE.sub(" ", raw).strip(), raw.strip(), is_header)
    out = []
    for (table, row), cells in sorted(grid.items()):
        width = max(cells) + 1
        ordered = [cells.get(c) for c in range(width)]
        header_row = all(c is None or c[2] for c in ordered)
        out.append((table, row, header_row, ordered))
    return out


def page_cells(html: str | None) -> list[tuple[int, int, int, bool, str, str]]:
    """Decode one page into cell tuples (table, row, col, is_header, text, trimmed_text)."""
    return [(t, r, c, cell[2], cell[0], cell[1])
            for t, r, _, cells in page_rows(html) for c, cell in enumerate(cells) if cell is not None]


# Decoded rows handed back to Spark per Arrow batch; input batches are already bounded in bytes
# by spark.sql.execution.arrow.maxBytesPerBatch, so a worker holds little more than one of each.
OUTPUT_ROWS = 8192

ROW_SCHEMA = ("page_id long, table_index int, row_index int, header_row boolean, "
              "cells array<struct<text:string, trimmed:string, is_header:boolean>>")


def _decode_rows(batches):
    import pyarrow as pa
    schema = pa.schema([("page_id", pa.int64()), ("table_index", pa.int32()), ("row_index", pa.int32()),
                        ("header_row", pa.bool_()),
                        ("cells", pa.list_(pa.struct([("text", pa.string()), ("trimmed", pa.string()),
                                                      ("is_header", pa.bool_())])))])
    out = {name: [] for name in schema.names}
    for batch in batches:
        cols = batch.to_pydict()
        for page_id, html in zip(cols["page_id"], cols["html"]):
            for table, row, header_row, cells in page_rows(html):
                out["page_id"].append(page_id)
                out["table_index"].append(table)
                out["row_index"].append(row)
                out["header_row"].append(header_row)
                out["cells"].append([None if c is None else {"text": c[0], "trimmed": c[1], "is_header": c[2]}
                                     for c in cells])
            if len(out["page_id"]) >= OUTPUT_ROWS:
                yield pa.RecordBatch.from_pydict(out, schema=schema)
                out = {name: [] for name in schema.names}
    yield pa.RecordBatch.from_pydict(out, schema=schema)


def html_rows(pages: DataFrame) -> DataFrame:
    """Table rows of every page in ``pages`` (columns ``page_id`` and ``html``), one per table row."""
    return pages.select("page_id", "html").mapInArrow(_decode_rows, ROW_SCHEMA)


def html_cells(pages: DataFrame) -> DataFrame:
    """Cells of every table of every page, one row per covered position."""
    rows = html_rows(pages)
    cells = rows.select("page_id", "table_index", "row_index", F.posexplode("cells").alias("col_index", "c"))
    return cells.where(F.col("c").isNotNull()).select(
        "page_id", "table_index", "row_index", F.col("col_index").cast("int"),
        F.col("c.is_header").alias("is_header"), F.col("c.text").alias("text"),
        F.col("c.trimmed").alias("trimmed_text"))
