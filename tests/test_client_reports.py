"""Reports of several clients on made-up lines, with all expected figures worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from niaga.operators.client_reports import client_insights, client_sections, write_client_reports

SCHEMA = ("client string, order_no string, order_time timestamp_ntz, platform string, category string, sku string, quantity bigint, "
          "unit_price decimal(18,4), total_price decimal(38,4)")


def line(client, order, month, platform, category, sku, quantity, total):
    return client, order, month and dt.datetime(2024, month, 5), platform, category, sku, quantity, Decimal(10), None if total is None else Decimal(total)


LINES = [
    line("a", "1", 1, "Shopee ", " Baju", "x1", 2, 80), line("a", " 1 ", 1, "SHOPEE", "baju", "X1 ", 1, None),  # one order, one product
    line("a", "2", 2, "tokped", None, None, None, 30), line("a", "3", None, "?", " ", "x2", 1, 0),
    line("a", None, 1, "x", "x", "x", 1, 99), line("a", " ", 1, "x", "x", "x", 1, 99), line(None, "9", 1, "x", "x", "x", 1, 99)]


def rows(df):
    return sorted(tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect())


def test_sections_of_one_client(spark):
    sections = client_sections(spark.createDataFrame(LINES, SCHEMA))
    assert rows(sections) == [
        ("a", "category", "baju", 90.0, 1, 3), ("a", "channel", "other", 0.0, 1, 1), ("a", "channel", "shopee", 90.0, 1, 3),
        ("a", "channel", "tokopedia", 30.0, 1, 0), ("a", "month", "2024-01", 90.0, 1, 3), ("a", "month", "2024-02", 30.0, 1, 0),
        ("a", "overall", "all", 120.0, 3, 4), ("a", "product", "X1", 90.0, 1, 3), ("a", "product", "X2", 0.0, 1, 1)]
    assert rows(client_insights(sections)) == [
        ("a", "channel_dependency", "shopee", 75.0), ("a", "growth", "2024-02", -66.67), ("a", "product_concentration", "X1", 75.0)]


def test_ties_for_the_last_place_go_to_the_smallest_product(spark):
    lines = [line("a", str(i), 1, "Shopee", "x", f"s{i}", 1, 5) for i in range(9, 0, -1)]
    found = client_sections(spark.createDataFrame(lines, SCHEMA), top=3).filter("section = 'product'")
    assert [r[2] for r in rows(found)] == ["S1", "S2", "S3"]


def test_an_order_counts_once_for_each_item_that_its_lines_have(spark):
    lines = [line("a", "1", 1, "Shopee", "x", "s1", 1, 5), line("a", "1", 1, "shopee", None, "s1", None, 5), line("a", " 1", 2, "tokped", "X ", "s2", 2, 5),
             line("a", "1", None, "Shopee", "y", None, 1, -9), line("a", "2", 2, "Shopee", "y", "s1", 1, None), line("b", "1", 1, "Shopee", "y", "s1", 1, 1)]
    sections = client_sections(spark.createDataFrame(lines * 2, SCHEMA))
    assert rows(sections.filter("client = 'a'")) == [
        ("a", "category", "x", 20.0, 1, 6), ("a", "category", "y", 2.0, 2, 4), ("a", "channel", "shopee", 22.0, 2, 6),
        ("a", "channel", "tokopedia", 10.0, 1, 4), ("a", "month", "2024-01", 20.0, 1, 2), ("a", "month", "2024-02", 30.0, 2, 6),
        ("a", "overall", "all", 32.0, 2, 10), ("a", "product", "S1", 40.0, 2, 4), ("a", "product", "S2", 10.0, 1, 4)]
    # All sections come from the same sums: products are not summed in a second pass over the lines.
    assert "Union" not in sections._jdf.queryExecution().optimizedPlan().toString()


def test_a_failing_client_leaves_all_tables_whole(spark, tmp_path):
    root, huge = str(tmp_path), "9" * 34
    first = [*LINES, line("b", "4", 1, "Shopee", "x", "x", 1, 7)]
    assert rows(write_client_reports(spark.createDataFrame(first, SCHEMA), root)) == [("a", "succeeded", None), ("b", "succeeded", None)]
    before = rows(spark.read.parquet(f"{root}/sections").filter("client = 'b'"))
    # Now client b's sums are too large, client c has no date, and client a has one line.
    second = [line("a", "1", 3, "Shopee", "x", "x", 1, 5), *[line("b", str(i), 1, "Shopee", "x", "x", 1, huge) for i in range(2)], line("c", "5", None, "x", "x", "x", 1, 1)]
    assert rows(write_client_reports(spark.createDataFrame(second, SCHEMA), root)) == [
        ("a", "succeeded", None), ("b", "failed", "sum_too_large"), ("c", "failed", "no_dated_line")]
    sections = spark.read.parquet(f"{root}/sections")
    assert rows(sections.filter("client = 'b'")) == before and sections.filter("client = 'a'").count() == 5
    assert sections.filter("client = 'c'").count() == 0
