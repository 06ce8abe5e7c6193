"""Cleaning and data-quality jobs over the raw order-line table.

Unlike the sales reports these work on every landed row, repeats included,
because their point is to show or fix what arrived.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga.operators import cleaning as C
from niaga.operators import quality as Q
from niaga.operators.versions import current_lines, dedup_exact
from niaga.sources.tables import read_table


def order_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_lines")


def normalize_product_names(spark: SparkSession, base: str) -> DataFrame:
    """Product names trimmed, whitespace collapsed and title-cased; SKUs without whitespace, upper-cased."""
    return C.clean_product_names(order_lines(spark, base)).select("line_id", "ingested_at", "name", "sku_clean")


def fill_line_defaults(spark: SparkSession, base: str) -> DataFrame:
    """Missing SKU, quantity, category, city, fee and cost filled with defaults."""
    return C.fill_defaults(order_lines(spark, base)).select(
        "line_id", "ingested_at", "sku", "quantity", "category", "city", "admin_fee", "cost")


def exact_duplicate_lines(spark: SparkSession, base: str) -> DataFrame:
    """Rows identical in every column kept once."""
    return dedup_exact(order_lines(spark, base)).select("line_id", "ingested_at", "status", "total_price")


def drop_incomplete_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines without order number, SKU or time, or with values in fewer than half the columns, dropped."""
    df = order_lines(spark, base)
    kept = C.drop_missing(df, ["order_no", "sku", "order_time"], "any", thresh=int(0.5 * len(df.columns)))
    return kept.select("line_id", "ingested_at", "order_no", "sku", "order_time")


def order_line_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Every row with is_valid and the failed rules joined by ';'."""
    return Q.quarantine(order_lines(spark, base), Q.order_line_rules()).select(
        "line_id", "ingested_at", "status", "is_valid", "reasons")


def order_lines_quality_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per column: nulls, negatives and distinct values; duplicate rows and a completeness score."""
    return Q.profile(order_lines(spark, base))


def repair_order_lines(spark: SparkSession, base: str, strict: bool = True,
                       as_of: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Current lines with negatives zeroed and off totals recomputed; strict mode drops future and SKU-less lines."""
    fixed = C.repair_lines(
        current_lines(order_lines(spark, base), ["order_time", "sku", "quantity", "unit_price", "total_price"]),
        strict=strict, as_of=as_of)
    return fixed.select("line_id", "quantity", "unit_price", "total_price", "repaired")


# Order-line columns that must be filled and amounts that must not be negative for a report run.
GATE_CRITICAL = ["line_id", "order_no", "order_time", "product_name", "platform"]
GATE_AMOUNTS = ["quantity", "unit_price", "total_price", "admin_fee", "cost"]


def order_lines_quality_gate(spark: SparkSession, base: str) -> DataFrame:
    """Pass or fail per gate check of the order lines: empty table, nulls in key fields, negative amounts."""
    from niaga.operators.audit import quality_gate

    return quality_gate(order_lines(spark, base), critical=GATE_CRITICAL, amounts=GATE_AMOUNTS)


# The configured cleaning run of order lines: the current version per line, missing
# quantities and fees filled, undated lines dropped, names and codes formatted.
ORDER_LINE_CLEANING = {
    "required": ["line_id", "order_no", "order_time", "sku", "quantity", "unit_price"],
    "dedup": {"keys": ["line_id"], "order": ["ingested_at", "status"], "keep": "last"},
    "missing": {"subset": ["order_time"], "fill": {"quantity": 1, "admin_fee": 0}},
    "format": {"product_name": "title", "sku": "upper", "city": "title", "status": "lower"},
}


def cleaned_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Order lines after the configured cleaning run (dedup, missing values, formatting)."""
    cleaned, _ = C.clean_table(order_lines(spark, base), ORDER_LINE_CLEANING)
    return cleaned.select("line_id", "order_no", "platform", "order_time", "sku", "product_name", "quantity",
                          "admin_fee", "status", "city", "ingested_at")
