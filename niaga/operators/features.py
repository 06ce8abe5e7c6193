"""Per-line derived columns: revenue and profit features, calendar, region, time zone, outliers.

All are projections in native expressions except the outlier flags, which need
a per-platform mean and an overall exact median; both come from small
aggregates joined back to the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from niaga.functions.keys import MONEY_SUM
from niaga.functions.text import col_of
from niaga.operators.common import attach
from niaga.operators.ranking import exact_median

BULK_QUANTITY = 3
HIGH_VALUE_REVENUE = 100_000
TAX_RATE = "0.11"


def revenue_features(lines: DataFrame) -> DataFrame:
    """Revenue = unit price × quantity (null input → 0), discount, net and flags."""
    gross = (F.col("unit_price") * F.col("quantity")).cast(MONEY_SUM)
    revenue = F.coalesce(gross, F.lit(0).cast(MONEY_SUM))
    raw_discount = (F.col("quantity") * F.col("unit_price") - F.col("total_price")).cast(MONEY_SUM)
    discount = F.when(raw_discount > 0, raw_discount).otherwise(F.lit(0).cast(MONEY_SUM))
    return lines.withColumns({
        "revenue": revenue,
        "discount": discount.cast(MONEY_SUM),
    }).withColumns({
        "net": (F.col("revenue") - F.col("discount")).cast(MONEY_SUM),
        "valid": F.col("revenue") > 0,
        "bulk": F.coalesce(F.col("quantity") >= BULK_QUANTITY, F.lit(False)),
        "high_value": F.col("revenue") >= HIGH_VALUE_REVENUE,
    })


def profit_features(lines: DataFrame, tax_rate: str = TAX_RATE) -> DataFrame:
    """Profit after fee with its label, margin over cost and its ratio, tax and total with tax."""
    zero = F.lit(0).cast("decimal(18,4)")
    total = F.coalesce(F.col("total_price"), zero)
    fee = F.coalesce(F.col("admin_fee"), zero)
    cost = F.coalesce(F.col("cost"), zero)
    tax = (total * F.lit(tax_rate).cast("decimal(10,4)")).cast(MONEY_SUM)
    return lines.withColumns({
        "profit": (total - fee).cast(MONEY_SUM),
        "margin": (total - cost).cast(MONEY_SUM),
        "tax": tax,
        "_total": total,
    }).withColumns({
        "label": F.when(F.col("profit") > 0, "PROFIT").otherwise("LOSS"),
        "margin_ratio": F.when(F.col("_total") == 0, F.lit(0.0))
        .otherwise(F.col("margin").cast("double") / F.col("_total").cast("double")),
        "total_with_tax": (F.col("_total") + F.col("tax")).cast(MONEY_SUM),
    }).drop("_total")


def calendar_features(df: DataFrame, ts: str = "order_time") -> DataFrame:
    """Year, month, day, hour, English weekday name, weekend flag and 'yyyy-MM'."""
    t = col_of(ts)
    return df.withColumns({
        "year": F.year(t), "month": F.month(t), "day": F.dayofmonth(t), "hour": F.hour(t),
        "day_name": F.date_format(t, "EEEE"),
        "is_weekend": F.dayofweek(t).isin(1, 7),
        "year_month": F.date_format(t, "yyyy-MM"),
    })


def localize(ts: Column | str, zone: str = "Asia/Jakarta", source_zone: str = "UTC") -> Column:
    """Wall-clock time in ``zone`` of a zoneless time taken to be in ``source_zone``."""
    return F.convert_timezone(F.lit(source_zone), F.lit(zone), col_of(ts)).cast("timestamp_ntz")


def outlier_flags(lines: DataFrame, factor: int = 5) -> DataFrame:
    """``anomaly``: revenue above ``factor`` × its platform mean (when that mean > 0).

    ``high_value``: revenue above the exact median revenue of all lines.
    """
    means = lines.groupBy("platform_key").agg(F.avg(F.col("revenue").cast("double")).alias("_mean"))
    median = exact_median(lines, "revenue", (), "_median")
    out = attach(lines.join(F.broadcast(means), "platform_key", "left"), median)
    return out.withColumns({
        "anomaly": F.coalesce((F.col("_mean") > 0) & (F.col("revenue").cast("double") > factor * F.col("_mean")),
                              F.lit(False)),
        "high_value": F.coalesce(F.col("revenue").cast("double") > F.col("_median").cast("double"), F.lit(False)),
    }).drop("_mean", "_median")
