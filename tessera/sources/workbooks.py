"""Spreadsheet workbooks (Office Open XML) read as cells, then as typed records.

Many workbooks are scanned as binary files; each is unzipped and its first sheet decoded on an
executor with the standard library (``zipfile``, ``xml.etree`` streaming), inside the scan's tasks,
giving rows ``(path, row, col, text)``. Header names, the null marker and types are then applied
with DataFrame operations: cells are joined to their file's first row and pivoted on a known list
of column names, so no pass over the data is spent discovering columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera._shipping import ship_by_value
from tessera.functions import safe_double, safe_long, trim_unicode

ship_by_value(__name__)

CELL_SCHEMA = "path string, row int, col int, text string"
# Cells handed back to Spark per Arrow batch, so a large sheet never sits whole in one batch.
OUTPUT_ROWS = 65536
_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def _col_number(ref: str) -> int:
    """0-based column of a cell reference such as ``AB12``."""
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _first_sheet_path(zf) -> str:
    import posixpath
    import xml.etree.ElementTree as ET
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    first = book.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rid = first.get(f"{_REL}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
    raise ValueError("first sheet has no relationship")


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def workbook_cells_of(content: bytes):
    """Yield (row, col, text) for every non-empty cell of the workbook's first sheet."""
    import io
    import xml.etree.ElementTree as ET
    import zipfile
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            with zf.open("xl/sharedStrings.xml") as f:
                for _, node in ET.iterparse(f):
                    if node.tag == f"{_MAIN}si":
                        shared.append(_text_of(node))
                        node.clear()
        with zf.open(_first_sheet_path(zf)) as f:
            row_no = 0
            for _, node in ET.iterparse(f):
                if node.tag == f"{_MAIN}row":
                    row_no = int(node.get("r", row_no + 1))
                    col_no = 0
                    for cell in node.iter(f"{_MAIN}c"):
                        ref = cell.get("r")
                        col = _col_number(ref) if ref else col_no
                        col_no = col + 1
                        kind = cell.get("t", "n")
                        v = cell.find(f"{_MAIN}v")
                        if kind == "s":
                            text = shared[int(v.text)] if v is not None and v.text else None
                        elif kind == "inlineStr":
                            is_node = cell.find(f"{_MAIN}is")
                            text = _text_of(is_node) if is_node is not None else None
                        elif kind == "b":
                            text = None if v is None else ("TRUE" if v.text == "1" else "FALSE")
                        else:
                            text = None if v is None else v.text
                        if text is not None:
                            yield row_no, col, text
                    node.clear()


def _decode(batches):
    import pyarrow as pa
    schema = pa.schema([("path", pa.string()), ("row", pa.int32()), ("col", pa.int32()), ("text", pa.string())])
    out = {name: [] for name in schema.names}
    for batch in batches:
        cols = batch.to_pydict()
        for path, content in zip(cols["path"], cols["content"]):
            for row, col, text in workbook_cells_of(content):
                out["path"].append(path)
                out["row"].append(row)
                out["col"].append(col)
                out["text"].append(text)
                if len(out["path"]) >= OUTPUT_ROWS:
                    yield pa.RecordBatch.from_pydict(out, schema=schema)
                    out = {name: [] for name in schema.names}
    yield pa.RecordBatch.from_pydict(out, schema=schema)


def scan_workbooks(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """Cells of the first sheet of every workbook in ``folder``.

    Files are decoded where the scan reads them (the scan packs files into splits by size), so
    workbook bytes are never shuffled; only the much smaller cell rows move afterwards.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    return files.select("path", "content").mapInArrow(_decode, CELL_SCHEMA)


def workbook_records(cells: DataFrame, columns: Sequence[str], na: Sequence[str] = ("-",)) -> DataFrame:
    """One row per body row: the first row of each workbook names the columns; ``columns`` lists
    the names to keep (others are dropped, missing ones are null); ``na`` values become null."""
    first = cells.groupBy("path").agg(F.min("row").alias("_header_row"))
    header = (cells.join(first, "path").where(F.col("row") == F.col("_header_row"))
              .select("path", "col", trim_unicode("text").alias("_name")))
    body = cells.join(first, "path").where(F.col("row") > F.col("_header_row")).drop("_header_row")
    named = body.join(header, ["path", "col"]).where(F.col("_name").isin(*columns))
    value = F.when(~trim_unicode("text").isin(*na), F.col("text"))
    wide = named.groupBy("path", "row").pivot("_name", list(columns)).agg(F.first(value, ignorenulls=True))
    return wide.select("path", "row", *[F.col(f"`{c}`").cast("string").alias(c) for c in columns])


# Energy sheets --------------------------------------------------------------------------------

ENERGY_TEXT = ("agency_name", "reporter_type", "reporting_module", "mode", "tos")
ENERGY_FUELS = ("bio_diesel", "bunker_fuel", "c_natural_gas", "diesel_fuel", "electric_battery",
                "electric_propulsion", "ethanol", "methonal", "gasoline", "hydrogen", "liquified_nat_gas",
                "liquified_petroleum_gas")
ENERGY_OTHER = ("other_fuel", "other_fuel_description")
ENERGY_COLUMNS = ("ntd_id",) + ENERGY_TEXT + ENERGY_FUELS + ENERGY_OTHER


def energy_rows(records: DataFrame) -> DataFrame:
    """Typed energy rows: whole-number id, text as read, fuel amounts as double (junk is null)."""
    return records.select(
        "path", "row", safe_long(F.regexp_replace("ntd_id", r"\.0+$", "")).alias("ntd_id"), *ENERGY_TEXT,
        *[safe_double(trim_unicode(c)).alias(c) for c in ENERGY_FUELS], *ENERGY_OTHER)


def ingest_energy_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every energy workbook in ``folder`` (first sheet, dash as null) into typed rows."""
    return energy_rows(workbook_records(scan_workbooks(spark, folder), ENERGY_COLUMNS))
