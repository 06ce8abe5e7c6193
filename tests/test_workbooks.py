"""Workbook folders decoded on the executors, with workbooks written here by hand.

The sellers, products and amounts in the sheets are made up for the test.
"""

from __future__ import annotations

import zipfile

from pyspark.sql import functions as F

from niaga.functions.text import flatten_lines, normalize_tags
from niaga.sources.workbooks import excel_serial_date, read_workbooks, workbook_table

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def write_xlsx(path, sheet_name, rows, shared):
    """A minimal workbook: one sheet whose cells are given as (ref, kind, value) per row."""
    cells = []
    for r, row in enumerate(rows, start=1):
        parts = []
        for ref, kind, value in row:
            if kind == "s":
                parts.append(f'<c r="{ref}{r}" t="s"><v>{value}</v></c>')
            elif kind == "inline":
                parts.append(f'<c r="{ref}{r}" t="inlineStr"><is><t>{value}</t></is></c>')
            else:
                parts.append(f'<c r="{ref}{r}"><v>{value}</v></c>')
        cells.append(f'<row r="{r}">{"".join(parts)}</row>')
    sheet = f'<worksheet {NS}><sheetData>{"".join(cells)}</sheetData></worksheet>'
    sst = f'<sst {NS}>' + "".join(f"<si><r><t>{s[:2]}</t></r><r><t>{s[2:]}</t></r></si>" for s in shared) + "</sst>"
    book = f'<workbook {NS} {RNS}><sheets><sheet name="{sheet_name}" sheetId="1" r:id="rId1"/></sheets></workbook>'
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", sst)


def test_workbook_folder_becomes_one_table(spark, tmp_path):
    shared = ["Produk", "Harga", "Kaos Polos", "Tanggal"]
    write_xlsx(tmp_path / "toko_a.xlsx", "Penjualan",
               [[("A", "s", 0), ("B", "s", 1), ("C", "s", 3)],
                [("A", "s", 2), ("B", "n", "150000"), ("C", "n", "45466")],
                [("A", "inline", "Topi"), ("C", "n", "45467.5")],
                [],
                [("A", "inline", " ")]], shared)
    write_xlsx(tmp_path / "toko_b.xlsx", "Sheet1",
               [[("A", "s", 1), ("B", "s", 0), ("D", "inline", "Catatan")],
                [("A", "n", "20000"), ("B", "inline", "Sandal"), ("D", "inline", "promo")]], shared)
    (tmp_path / "~$toko_a.xlsx").write_bytes(b"lock")
    (tmp_path / "rusak.xlsx").write_bytes(b"not a zip")
    rows = read_workbooks(spark, str(tmp_path))
    errors = {r.file_name: r.error for r in rows.filter(F.col("error").isNotNull()).collect()}
    assert list(errors) == ["rusak.xlsx"] and errors["rusak.xlsx"].startswith("BadZipFile")
    table = workbook_table(rows)
    assert table.columns == ["file_name", "sheet", "row_no", "Produk", "Harga", "Tanggal", "UNNAMED_2", "Catatan"]
    got = sorted((r.file_name, r.sheet, r.row_no, r.Produk, r.Harga, r.Tanggal, r.Catatan) for r in table.collect())
    assert got == [("toko_a.xlsx", "Penjualan", 2, "Kaos Polos", "150000", "45466", None),
                   ("toko_a.xlsx", "Penjualan", 3, "Topi", None, "45467.5", None),
                   ("toko_b.xlsx", "Sheet1", 2, "Sandal", "20000", None, "promo")]
    days = [r.d.isoformat() for r in table.filter(F.col("Tanggal").isNotNull())
            .select(excel_serial_date("Tanggal").alias("d")).orderBy("d").collect()]
    assert days == ["2024-06-23", "2024-06-24"]


def test_tags_and_lines(spark):
    df = spark.createDataFrame([("a\n  b\r\nc", [" Love ", "life", "LOVE"]), (None, None)], "text string, tags array<string>")
    out = df.select(flatten_lines("text").alias("t"), normalize_tags("tags").alias("g")).collect()
    assert out[0].t == "a b c" and out[0].g == ["life", "love", "love"]
    assert out[1].t == "" and out[1].g == []


def test_repeated_headers_keep_both_columns(spark, tmp_path):
    write_xlsx(tmp_path / "toko.xlsx", "Sheet1",
               [[("A", "inline", "Harga"), ("B", "inline", "Harga")], [("A", "n", "1"), ("B", "n", "2")]], [])
    cells = read_workbooks(spark, str(tmp_path)).first().cells
    assert cells == {"Harga": "1", "Harga_2": "2"}
