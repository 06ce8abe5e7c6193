"""Export-file parsing and per-file checks on lines built here (made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from niaga.functions import exports as X
from niaga.functions.text import utc_time
from niaga.plans.exports import jobs as J
from niaga.sources.files import read_csv

SCHEMA = "row_id bigint, file_name string, line_no bigint, " + ", ".join(f"{c} string" for c in J.DATA_COLUMNS)


def rows(spark, items):
    return spark.createDataFrame(
        [(i, f, n, *[cells.get(c) for c in J.DATA_COLUMNS]) for i, f, n, cells in items], SCHEMA)


def test_cell_parsers(spark):
    df = spark.createDataFrame([("Rp 150.000",), ("1.5k",), ("2 pcs",), ("abc",), ("150,000",)], "a string")
    got = [r[0] for r in df.select(X.loose_amount("a")).collect()]
    assert [None if v is None else int(v) for v in got] == [150000, 15000, 2, None, 150000]
    dates = spark.createDataFrame([("23/06/2024",), ("23/6/99",), ("23-06-2024 14:05",), ("23 Jun 2024",),
                                   ("2024-06-23 14:05:11",), ("31/02/2024",), ("1718000000",), ("junk",)], "d string")
    got = [r[0] for r in dates.select(X.export_date("d")).collect()]
    assert got == [dt.date(2024, 6, 23), dt.date(1999, 6, 23), dt.date(2024, 6, 23), dt.date(2024, 6, 23),
                   dt.date(2024, 6, 23), None, dt.date(2024, 6, 10), None]


def test_canonical_lines_and_contract(spark):
    df = rows(spark, [
        (1, "shopee_a.csv", 1, {"order_id": "A1", "product_name": " Kaos ", "price": "Rp 50.000", "quantity": "2",
                                "order_date": "01/02/2024"}),
        (2, "shopee_a.csv", 2, {"order_id": "A2", "product_name": "Topi", "price": "-", "quantity": "x",
                                "order_date": "2024-02-02"}),
        (3, "tiktok_tokopedia_b.csv", 1, {"invoice": "B1", "product": "Tas", "total_price": "120k", "qty": "3",
                                          "date": "02/02/24"}),
    ])
    lines = {r.row_id: r for r in J.canonical_lines(df).collect()}
    assert set(lines) == {1, 3}
    assert (lines[1].product, int(lines[1].amount), lines[1].quantity, int(lines[1].revenue)) == ("Kaos", 50000, 2, 100000)
    assert int(lines[3].revenue) == 120000 and lines[3].order_date == dt.date(2024, 2, 2)
    verdict = {r.file_name: (r.passed, r.reason) for r in J.contract_report(df).collect()}
    assert verdict == {"shopee_a.csv": (False, "bad_quantity"), "tiktok_tokopedia_b.csv": (True, None)}
    labels = {r.file_name: r.source for r in df.groupBy("file_name").count()
              .select("file_name", X.source_of("file_name").alias("source")).collect()}
    assert labels == {"shopee_a.csv": "shopee", "tiktok_tokopedia_b.csv": "tiktok"}


def test_column_roles_manual_override(spark):
    df = rows(spark, [(1, "f.csv", 1, {"invoice": "B1", "product": "Tas", "total_price": "120000", "qty": "3",
                                       "date": "02/02/24"})])
    auto = {r.role: r.header for r in J.column_roles(df, J.DATA_COLUMNS).collect()}
    assert auto["date"] == "date" and auto["quantity"] == "qty" and auto["product"] == "product"
    forced = {r.role: (r.header, r.decided_by) for r in
              J.column_roles(df, J.DATA_COLUMNS, manual={"revenue": "qty"}).collect()}
    assert forced["revenue"] == ("qty", "manual")


def test_column_roles_of_every_export_format(spark):
    formats = {
        "a.csv": ["order_id", "product_name", "price", "quantity", "order_date"],
        "b.csv": ["invoice", "product", "total_price", "qty", "date"],
        "c.csv": ["id", "name", "price_per_item", "items_sold", "created_at"],
        "d.csv": ["invoice", "nama_produk", "harga", "jumlah", "tanggal"],
    }
    # The third file writes its dates as Unix seconds.
    values = {f: ["17", "Kaos", "Rp 50.000", "2 pcs", "1718000000" if f == "c.csv" else "23/06/2024"] for f in formats}
    lines = [(i, f, i, dict(zip(headers, values[f]))) for i, (f, headers) in enumerate(formats.items())]
    lines.append((9, "d.csv", 9, {"harga": "-", "jumlah": "x", "tanggal": "", "kategori": "Baju", "biaya_admin": "500"}))
    got = {(r.file_name, r.role): r.header for r in J.column_roles(rows(spark, lines), J.DATA_COLUMNS).collect()}
    want = {(f, role): header for f, headers in formats.items()
            for role, header in zip(["product", "price", "quantity", "date"], headers[1:])}
    assert got == {**want, ("b.csv", "revenue"): "total_price"}


def test_merge_writes_only_when_every_file_passes(spark, tmp_path):
    import pytest

    good = {"order_id": "A1", "product_name": "Kaos", "price": "50000", "quantity": "2", "order_date": "01/02/2024"}
    passing = rows(spark, [(1, "shopee_a.csv", 1, good), (2, "shopee_b.csv", 1, {**good, "order_id": "B1"})])
    passing.write.parquet(str(tmp_path / "ok" / "export_rows.parquet"))
    report = J.write_contract_merge(spark, str(tmp_path / "ok"), str(tmp_path / "out_ok"))
    assert report == {"files": 2, "rows": 2}
    assert spark.read.parquet(str(tmp_path / "out_ok" / "merged")).count() == 2
    failing = rows(spark, [(1, "shopee_a.csv", 1, good), (2, "shopee_c.csv", 1, {**good, "quantity": "x"})])
    failing.write.parquet(str(tmp_path / "bad" / "export_rows.parquet"))
    with pytest.raises(J.MergeContractError, match="shopee_c.csv: bad_quantity"):
        J.write_contract_merge(spark, str(tmp_path / "bad"), str(tmp_path / "out_bad"))
    assert not (tmp_path / "out_bad").exists()


def test_latin1_is_recognised_by_a_late_accent(spark, tmp_path):
    path = tmp_path / "late.csv"
    path.write_bytes(b"name,price\n" + b"Kopi,1\n" * 50 + "Café,2\n".encode("latin-1"))
    assert read_csv(spark, str(path)).where("price = '2'").first()["name"] == "Café"


def test_unix_times_do_not_follow_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Asia/Jakarta"):
            spark.conf.set("spark.sql.session.timeZone", name)
            row = spark.range(1).select(utc_time(F.lit(1_700_000_000)).cast("string").alias("t")).first()
            assert row["t"] == "2023-11-14 22:13:20"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_numbers_too_long_to_hold_become_null(spark):
    cells = spark.createDataFrame([("9" * 60,), ("9" * 34 + "k",), ("150k",)], "v string")
    assert [r.a for r in cells.select(X.loose_amount("v").alias("a")).collect()] == [None, None, 150_000]
