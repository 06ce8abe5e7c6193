"""Listings against their last collection, and reports put together from rows; all rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import random

from niaga.operators.ranking import with_previous
from niaga.plans.holdings.jobs import report_texts
from niaga.plans.marketplace.jobs import listing_changes


def test_previous_rows_over_many_ranges(spark):
    """One key holds most rows, so it covers several ranges."""
    rng = random.Random(4)
    rows = [("hot" if rng.random() < 0.8 else f"k{rng.randrange(9)}", i, rng.randrange(99)) for i in rng.sample(range(5000), 3000)]
    last, wanted = {}, []
    for key, at, value in sorted(rows, key=lambda r: (r[0], r[1])):
        if key in last:
            wanted.append((key, at, value, last[key]))
        last[key] = value
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = with_previous(spark.createDataFrame(rows, "key string, at int, value int").repartition(8), ["key"], ["at"], ["value"]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted((r["key"], r["at"], r["value"], r["previous"]["value"]) for r in found) == sorted(wanted)


def test_listing_changes(spark, tmp_path):
    def shopee(i, hour, price, **more):
        return i, "r", "Shopee", dt.datetime(2024, 1, 1, hour), json.dumps({"item": {"itemid": 7, "name": "x", "price": price, **more}})

    toko = {"product_id": 7, "name": "x", "price_number": 50, "stock": 1}
    rows = [shopee(1, 5, 1500000000, stock=9, historical_sold=3), shopee(3, 6, 20000), shopee(2, 6, 0), shopee(4, 6, 20000, stock=4, historical_sold=1),
            (5, "s", "tokopedia", dt.datetime(2024, 1, 1, 7), json.dumps({"data": {"data_product_by_id": toko}})), (6, "s", "shopee", dt.datetime(2024, 1, 1, 8), "{")]
    spark.createDataFrame(rows, "payload_id bigint, run_id string, platform string, fetched_at timestamp_ntz, body string") \
        .write.parquet(str(tmp_path / "listing_payloads.parquet"))
    assert sorted(tuple(r) for r in listing_changes(spark, str(tmp_path)).collect()) == [
        (3, "shopee", "7", 1, 20000.0, 15000.0, -9, -3), (4, "shopee", "7", 3, 20000.0, 20000.0, 4, 1)]


def test_report_texts(spark, tmp_path):
    rows = [("d", 2, 1, 11, [" a ", None, " ", "b  c"]), ("d", 2, 0, 12, ["é"]), ("d", 10, 0, 13, [None, ""]), ("d", 1, 5, 14, ["x"]), ("e", 1, 0, 15, None)]
    rows += [("long", 1 + i // 50, i % 50, 100 + i, [f"row {i}"]) for i in range(20_000)]
    spark.createDataFrame(rows, "doc_id string, page_no bigint, row_no bigint, cell_row_id bigint, cells array<string>") \
        .write.parquet(str(tmp_path / "holding_cells.parquet"))
    found = {r["doc_id"]: tuple(r)[1:] for r in report_texts(spark, str(tmp_path)).collect()}
    text = "===== Halaman 1 =====\nx\n\n===== Halaman 2 =====\né\na b  c\n\n===== Halaman 10 ====="
    assert found["d"] == (3, len(text), text) and found["e"][2] == "===== Halaman 1 ====="
    pages = ["\n".join([f"===== Halaman {p + 1} =====", *[f"row {i}" for i in range(p * 50, p * 50 + 50)]]) for p in range(400)]
    assert found["long"] == (400, len("\n\n".join(pages)), "\n\n".join(pages))
