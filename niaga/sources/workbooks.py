"""Reading folders of ``.xlsx`` exports as one table.

A workbook is a zip of XML parts and cannot be split, so parallelism is across
files: Spark lists and loads the files (``binaryFile``), and each task decodes
its workbooks with the standard library (``zipfile`` and ``xml.etree``) inside
an Arrow-batched ``mapInPandas``. Each data row comes out as a map from header
to cell text; :func:`workbook_table` turns the maps into columns aligned by
header name.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga.operators.schema import unique_names

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

ROW_SCHEMA = "file_name string, sheet string, row_no bigint, cells map<string,string>, error string"


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{MAIN}t"))


def _sheet_part(z: zipfile.ZipFile, sheet: str | None) -> tuple[str, str]:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    sheets = book.find(f"{MAIN}sheets")
    chosen = None
    for s in sheets:
        if sheet is None or s.get("name") == sheet:
            chosen = s
            break
    if chosen is None:
        raise KeyError(f"no sheet named {sheet!r}")
    rid = chosen.get(f"{REL}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(f"{PKG_REL}Relationship") if r.get("Id") == rid)
    path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    return chosen.get("name"), path


def workbook_rows(data: bytes, sheet: str | None = None) -> tuple[str, list[tuple[int, dict[str, str | None]]]]:
    """Sheet name and data rows of one workbook: row 1 is the header, later rows map header → text.

    Shared and inline strings are resolved; missing cells are None; numbers
    and date serials stay as their stored text. Blank headers become
    ``UNNAMED_<i>`` and repeated ones get a suffix; rows with no value are skipped.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{MAIN}si")]
        name, part = _sheet_part(z, sheet)
        root = ET.fromstring(z.read(part))
    grid: list[tuple[int, dict[int, str]]] = []
    for row in root.iter(f"{MAIN}row"):
        values: dict[int, str] = {}
        for i, c in enumerate(row.iter(f"{MAIN}c")):
            col = _column_index(c.get("r", "")) if c.get("r") else i
            kind = c.get("t")
            v = c.find(f"{MAIN}v")
            if kind == "s" and v is not None:
                values[col] = shared[int(v.text)]
            elif kind == "inlineStr":
                values[col] = _text(c)
            elif v is not None and v.text is not None:
                values[col] = v.text
        grid.append((int(row.get("r", len(grid) + 1)), values))
    if not grid:
        return name, []
    header_row = grid[0][1]
    width = max([k + 1 for _, vals in grid for k in vals] or [0])
    header = unique_names([(header_row.get(i) or "").strip() or f"UNNAMED_{i}" for i in range(width)])
    rows = []
    for row_no, vals in grid[1:]:
        if not any((v or "").strip() for v in vals.values()):
            continue
        rows.append((row_no, {header[i]: vals.get(i) for i in range(width)}))
    return name, rows


def _decode(sheet: str | None):
    def run(batches):
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                file_name = posixpath.basename(path)
                try:
                    name, rows = workbook_rows(bytes(content), sheet)
                    out.extend((file_name, name, n, cells, None) for n, cells in rows)
                except Exception as err:  # a broken file is reported, not fatal
                    out.append((file_name, None, None, None, f"{type(err).__name__}: {err}"))
            yield pd.DataFrame(out, columns=["file_name", "sheet", "row_no", "cells", "error"])
    return run


def read_workbooks(spark: SparkSession, folder: str, sheet: str | None = None, pattern: str = "*.xlsx") -> DataFrame:
    """One row per data row of every workbook in ``folder`` (``~$`` lock files skipped).

    Columns: ``file_name, sheet, row_no, cells`` (header → text); a file that
    cannot be read gives one row with ``error`` set and no cells.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
        .filter(~F.regexp_extract("path", r"([^/]+)$", 1).startswith("~$"))
        .select("path", "content")
    )
    return files.mapInPandas(_decode(sheet), ROW_SCHEMA)


def workbook_table(rows: DataFrame) -> DataFrame:
    """The decoded rows as columns, one per header name seen in any file, in first-seen order.

    Only the distinct header names reach the driver (a short list), never the
    rows themselves.
    """
    names = (
        rows.filter(F.col("error").isNull())
        .select("file_name", "row_no", F.posexplode(F.map_keys("cells")).alias("pos", "name"))
        .groupBy("name").agg(F.min(F.struct("file_name", "row_no", "pos")).alias("first"))
        .orderBy("first").collect()
    )
    ok = rows.filter(F.col("error").isNull())
    return ok.select("file_name", "sheet", "row_no",
                     *[F.element_at("cells", F.lit(r.name)).alias(r.name) for r in names])


def excel_serial_date(c: Column | str) -> Column:
    """A date from an Excel day serial (days since 1899-12-30), as stored in date cells."""
    serial = (F.col(c) if isinstance(c, str) else c).try_cast("double")
    return F.date_add(F.lit("1899-12-30").cast("date"), F.floor(serial).cast("int"))
