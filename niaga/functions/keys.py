"""Canonical keys and measures of a sales line.

Marketplace exports spell the same platform, status or SKU in many ways; these
expressions map them to one key so that grouping and joining agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from niaga.functions.text import col_of, collapse_ws, strip_ws

MONEY = DecimalType(18, 4)
MONEY_SUM = DecimalType(38, 4)

# Status words of the marketplaces and what they mean (Indonesian and English).
STATUS_WORDS = {
    "selesai": "completed",
    "completed": "completed",
    "dibatalkan": "cancelled",
    "cancelled": "cancelled",
    "canceled": "cancelled",
    "dikembalikan": "returned",
    "returned": "returned",
    "dikirim": "shipped",
    "shipped": "shipped",
}


def platform_key(c: Column | str = "platform") -> Column:
    """shopee, tokopedia, tiktok or other, from any spelling of the platform."""
    p = F.lower(strip_ws(c))
    return (
        F.when(p.startswith("shopee"), "shopee")
        .when(p.startswith("tokopedia") | p.startswith("tokped"), "tokopedia")
        .when(p.startswith("tiktok"), "tiktok")
        .otherwise("other")
    )


def sku_key(c: Column | str = "sku") -> Column:
    """Upper-cased trimmed SKU; null stays null."""
    return F.upper(strip_ws(c))


def status_key(c: Column | str = "status") -> Column:
    """Status meaning in English; unknown words are kept lower-cased."""
    s = F.lower(strip_ws(c))
    mapping = F.create_map(*[F.lit(x) for kv in STATUS_WORDS.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, s), s)


def campaign_key(c: Column | str = "campaign") -> Column:
    return F.lower(collapse_ws(c))


def line_revenue(total: str = "total_price", quantity: str = "quantity",
                 unit_price: str = "unit_price") -> Column:
    """The line's revenue: its total, else quantity × unit price, else 0."""
    return F.coalesce(
        col_of(total).cast(MONEY_SUM),
        (col_of(quantity) * col_of(unit_price)).cast(MONEY_SUM),
        F.lit(0).cast(MONEY_SUM),
    ).cast(MONEY_SUM)


def money_sum(c: Column | str) -> Column:
    """Σ of a money column as decimal(38,4); 0 when there is nothing to add."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0)).cast(MONEY_SUM)


def percent(part: Column, whole: Column, digits: int = 2) -> Column:
    """100 × part ÷ whole, rounded half-up once from the exact quotient, as a double.

    A decimal division alone cuts the quotient after a few digits, and rounding that again
    may round twice. ``whole`` must not be 0.
    """
    unit = 10 ** digits
    size, of = F.abs(part.cast(MONEY_SUM)), F.abs(whole.cast(MONEY_SUM))
    doubled = size * (200 * unit) + of
    steps = (doubled - doubled % (of * 2)) / (of * 2)
    return F.when((part < 0) != (whole < 0), -steps).otherwise(steps).cast("double") / unit


def round_half_up(c: Column, digits: int = 2) -> Column:
    """Round half-up once at the end, as a double."""
    return F.round(c, digits).cast("double")
