"""Per-line jobs: derived features, routing, imputation and time handling on current lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga.functions.keys import MONEY_SUM
from niaga.operators import features as X
from niaga.operators import routing as R
from niaga.operators import sales as S
from niaga.operators.common import attach
from niaga.operators.ranking import exact_median
from niaga.plans.sales.jobs import sales_lines


def revenue_features(spark: SparkSession, base: str) -> DataFrame:
    """Per line: revenue, discount, net revenue and valid, bulk and high-value flags."""
    return X.revenue_features(sales_lines(spark, base, "quantity", "unit_price", "total_price")).select(
        "line_id", "revenue", "discount", "net", "valid", "bulk", "high_value")


def profit_features(spark: SparkSession, base: str) -> DataFrame:
    """Per line: profit after fee, PROFIT/LOSS, margin over cost, margin ratio, 11% tax and total with tax."""
    return X.profit_features(sales_lines(spark, base, "total_price", "admin_fee", "cost")).select(
        "line_id", "profit", "label", "margin", "margin_ratio", "tax", "total_with_tax")


def calendar_features(spark: SparkSession, base: str) -> DataFrame:
    """Year, month, day, hour, weekday name, weekend flag and year-month of each line's time."""
    lines = sales_lines(spark, base, "order_time").filter(F.col("order_time").isNotNull())
    return X.calendar_features(lines).select(
        "line_id", "year", "month", "day", "hour", "day_name", "is_weekend", "year_month")


def localize_order_times(spark: SparkSession, base: str, strict: bool = True) -> DataFrame:
    """Order times read as UTC and shown as Asia/Jakarta wall-clock time; strict mode drops null times."""
    lines = sales_lines(spark, base, "order_time")
    if strict:
        lines = lines.filter(F.col("order_time").isNotNull())
    return lines.select("line_id", "order_time", X.localize("order_time").alias("local_time"))


def region_segment(spark: SparkSession, base: str) -> DataFrame:
    """Jabodetabek, East Java, Other Regions or Unknown from the buyer's city."""
    return sales_lines(spark, base, "city").select("line_id", S.region_of_city("city").alias("region"))


def outlier_flags(spark: SparkSession, base: str) -> DataFrame:
    """Lines above 5 × their platform's mean revenue, and lines above the overall median revenue."""
    return X.outlier_flags(sales_lines(spark, base, "platform_key", "revenue")).select(
        "line_id", F.col("platform_key").alias("platform"), "revenue", "anomaly", "high_value")


def impute_unit_prices(spark: SparkSession, base: str) -> DataFrame:
    """Missing unit prices filled with the exact median unit price of the same platform."""
    lines = sales_lines(spark, base, "platform_key", "unit_price")
    medians = exact_median(lines, "unit_price", ["platform_key"], "_median")
    # One row per platform key (four at most), so the broadcast is bounded.
    out = lines.join(F.broadcast(medians), "platform_key", "left")
    return out.select(
        "line_id", F.col("platform_key").alias("platform"),
        F.coalesce(F.col("unit_price").cast(MONEY_SUM), F.col("_median").cast(MONEY_SUM)).alias("unit_price"),
        F.col("unit_price").isNull().alias("imputed"))


def recent_period_lines(spark: SparkSession, base: str, as_of: dt.datetime = dt.datetime(2024, 12, 31),
                        days: int = 7) -> DataFrame:
    """Lines from ``as_of`` − ``days`` on; every current line when none falls in that window."""
    lines = sales_lines(spark, base, "order_time").select("line_id", "order_time")
    start = F.lit(as_of - dt.timedelta(days=days)).cast("timestamp_ntz")
    in_window = F.col("order_time") >= start
    flag = lines.agg(F.max(in_window.cast("int")).alias("_any"))
    return attach(lines, flag).filter(in_window | F.coalesce(F.col("_any") == 0, F.lit(True))).select(
        "line_id", "order_time")


def buyer_tier_routing(spark: SparkSession, base: str) -> DataFrame:
    """Buyers routed to gold (≥ 2,000,000 spent), silver (≥ 1,000,000) or bronze."""
    totals = S.buyer_totals(sales_lines(spark, base, "buyer_id", "revenue"))
    routed = R.route_rows(totals, R.tier_rules("total"), default="bronze")
    return routed.select("buyer_id", "total", F.col("destination").alias("tier"))
