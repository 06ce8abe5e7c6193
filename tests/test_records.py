"""Loading text into declared tables, and runs that stop half-way; all rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from niaga.plans.exports.jobs import DATA_COLUMNS, export_schema_load, write_schema_load
from niaga.plans.forms import runs
from niaga.plans.forms.jobs import lead_record_load, write_lead_records
from niaga.sources.run_store import Run, committed
from test_forms import form_rows

EXPORT_SCHEMA = "row_id bigint, file_name string, line_no bigint, " + ", ".join(f"{c} string" for c in DATA_COLUMNS)


@pytest.fixture
def exports(spark, tmp_path):
    cells = [
        dict(order_id=" A1 ", product_name="Kaos", price="Rp 150.000", quantity="2 pcs", order_date="23/6/2024"),
        dict(invoice="B2", nama_produk="Topi", harga="1.5k", jumlah="-", tanggal="2024-06-23 14:05:11"),
        dict(id="n/a", name="x", price_per_item="abc", items_sold="x", created_at="31/02/2024"),
        dict(order_id="C", price="9" * 40, quantity="9" * 19, date="23/06/69"),
        dict(order_id="nan", kategori=" - "),
        dict(order_id="D", biaya_admin="5", created_at="1719151511"),
    ]
    rows = [(i, "a.csv", i, *[c.get(n) for n in DATA_COLUMNS]) for i, c in enumerate(cells)]
    spark.createDataFrame(rows, EXPORT_SCHEMA).write.parquet(str(tmp_path / "export_rows.parquet"))
    return str(tmp_path)


def test_export_lines_fit_the_declared_table_or_say_why(spark, exports, tmp_path):
    day = dt.date(2024, 6, 23)
    wanted = [
        (0, "a.csv", "A1", "Kaos", Decimal(150000), 2, day, True, ""),
        (1, "a.csv", "B2", "Topi", Decimal(15000), 1, day, True, ""),
        (2, "a.csv", None, "x", None, None, None, False, "missing_order_id;bad_amount;bad_quantity;bad_date"),
        (3, "a.csv", "C", None, None, None, dt.date(1969, 6, 23), False, "bad_amount;bad_quantity"),
        (5, "a.csv", "D", None, Decimal(0), 1, day, True, ""),
    ]
    assert [tuple(r) for r in export_schema_load(spark, exports).orderBy("row_id").collect()] == wanted
    store = str(tmp_path / "store")
    assert write_schema_load(spark, exports, store) == {"sales": 3, "quarantine": 2}
    assert committed(spark, store, "sales").drop("run_id").columns == ["row_id", "file_name", "order_id", "product", "amount", "quantity", "sale_date"]


def test_lead_records(spark, tmp_path):
    rows = [(1, "01/02/2024 10:00:00", " Ani ", "PERORANGAN", "", " Bogor", "16111", "Iya", "Rp 1.500,75"),
            (2, "2024-02-01", "x" * 501, "Other", None, None, " ", "maybe", "1,5,0"),
            (3, None, " ", None, "PT A", None, "1", None, "150,000")]
    names = ["response_id", "submitted_at", "full_name", "customer_type", "company", "city", "postal_code", "subscribe", "budget"]
    spark.createDataFrame(rows, ", ".join(f"{n} {'bigint' if n == 'response_id' else 'string'}" for n in names)) \
        .write.parquet(str(tmp_path / "form_responses.parquet"))
    assert [tuple(r) for r in lead_record_load(spark, str(tmp_path)).orderBy("response_id").collect()] == [
        (1, dt.datetime(2024, 2, 1, 10), "Ani", "Individu", "Bogor, 16111", True, Decimal("1500.75"), ""),
        (2, None, "x" * 501, "Other", None, None, None, "long_name;bad_time"),
        (3, None, None, None, "PT A, 1", None, Decimal(150), "missing_name;bad_time")]
    assert write_lead_records(spark, str(tmp_path), str(tmp_path / "store")) == {"leads": 1, "quarantine": 2}


def months(spark, store):
    return sorted((r["response_id"], r["month"].month, r["email"]) for r in runs.stored_leads(spark, store).collect())


def response(i, month, email):
    return {"response_id": i, "submitted_at": f"05/{month:02}/2024 10:00:00" if month else "soon", "email": email}


def test_leads_are_appended_once_by_month(spark, tmp_path):
    def rows(*responses):
        return spark.createDataFrame([tuple(r.values()) for r in responses], "response_id bigint, submitted_at string, email string")

    january = [response(1, 1, " A@x.id"), response(2, 1, "a@X.id "), response(3, 1, ""), response(4, None, "b@x.id")]
    february = [response(5, 2, "a@x.id"), response(6, 2, "c@x.id"), response(7, 2, None)]
    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    assert runs.append_leads(spark, rows(*january, *february), one) == 5
    assert [runs.append_leads(spark, rows(*r), two, buckets=3) for r in (january, january, february, february)] == [3, 0, 2, 0]
    assert months(spark, one) == months(spark, two) == [(1, 1, "a@x.id"), (2, 1, "a@x.id"), (3, 1, None), (6, 2, "c@x.id"), (7, 2, None)]


class Stopped(Exception):
    pass


@pytest.mark.parametrize("writes", range(5))
def test_a_run_that_stops_after_any_write_is_repeated_whole(spark, tmp_path, monkeypatch, writes):
    raw = form_rows(spark, [
        dict(response_id=1, submitted_at="01/03/2024 10:00:00", full_name="Ani", email="ani@x.id", phone="081234567890"),
        dict(response_id=2, submitted_at="02/03/2024 10:00:00", full_name="Budi", email="wrong", phone="081234567891")])
    store, left = str(tmp_path / "store"), [writes]
    write = Run.write

    def stopping(self, *args, **kwargs):
        if not left[0]:
            raise Stopped
        left[0] -= 1
        return write(self, *args, **kwargs)

    monkeypatch.setattr(Run, "write", stopping)
    with pytest.raises(Stopped):
        runs.run_lead_intake(spark, raw, store)
    assert runs.read_mark(spark, store) is None and committed(spark, store, "leads") is None
    monkeypatch.setattr(Run, "write", write)
    assert runs.run_lead_intake(spark, raw, store)["appended"] == 1
    assert committed(spark, store, "leads").count() == committed(spark, store, "quarantine").count() == 1
    assert runs.read_mark(spark, store) == dt.datetime(2024, 3, 2, 10)
