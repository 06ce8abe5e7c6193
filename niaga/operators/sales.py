"""Sales measures over canonical order lines.

``with_sales_keys`` adds the derived columns every report groups on; the other
functions are aggregates over its output. Aggregates of the line table are
plain ``groupBy`` plans (partial aggregation on the map side, one shuffle on
the group key); anything that compares periods works on the aggregated,
bounded per-period table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from niaga.functions.keys import MONEY_SUM, line_revenue, money_sum, percent, platform_key, sku_key, status_key
from niaga.functions.text import col_of, strip_ws, word_title
from niaga.operators.common import attach


# Derived sales keys and the order-line columns each is computed from.
KEY_INPUTS = {
    "revenue": ("total_price", "quantity", "unit_price"),
    "platform_key": ("platform",),
    "sku_key": ("sku",),
    "status_key": ("status",),
    "day": ("order_time",),
    "week": ("order_time",),
    "month": ("order_time",),
}


def with_sales_keys(lines: DataFrame, keys: Sequence[str] = tuple(KEY_INPUTS)) -> DataFrame:
    """Add revenue, platform, SKU and status keys, day, Monday week and month, or only those in ``keys``."""
    day = F.to_date(F.col("order_time"))
    derived = {
        "revenue": line_revenue(),
        "platform_key": platform_key("platform"),
        "sku_key": sku_key("sku"),
        "status_key": status_key("status"),
        "day": day,
        "week": F.date_trunc("week", F.col("order_time")).cast("date"),
        "month": F.trunc(day, "month"),
    }
    return lines.withColumns({k: derived[k] for k in keys})


def units(c: str = "quantity") -> Column:
    """Σ quantity with nulls as 0."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0)).cast("bigint")


def distinct_orders(c: str = "order_no") -> Column:
    return F.count_distinct(col_of(c))


def sales_kpis(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """GMV, distinct orders, items, customers and products, and AOV.

    Cancelled lines are left out; a line with no status counts.
    """
    kept = lines.filter(F.col("status_key").isNull() | (F.col("status_key") != "cancelled"))
    out = kept.groupBy(*by).agg(
        money_sum("revenue").alias("gmv"),
        distinct_orders().alias("orders"),
        units().alias("items"),
        F.count_distinct("buyer_id").alias("customers"),
        F.count_distinct("sku_key").alias("products"),
    )
    return out.withColumn("aov", safe_ratio(F.col("gmv"), F.col("orders")))


def safe_ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """num ÷ den as a double; ``default`` when den is 0 or null."""
    ratio = num.cast("double") / den.cast("double")
    return F.when(den.isNull() | (den == 0), F.lit(default).cast("double")).otherwise(ratio)


def daily_sales(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue, quantity and line count per day present, ascending."""
    return (
        lines.filter(F.col("day").isNotNull())
        .groupBy(*by, "day")
        .agg(money_sum("revenue").alias("revenue"), units().alias("quantity"),
             F.count(F.lit(1)).alias("lines"))
    )


def daily_category_sales(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue and quantity per day and title-cased category."""
    cat = word_title("category")
    return (
        lines.withColumn("category_key", cat)
        .filter(F.col("day").isNotNull() & F.col("category_key").isNotNull() & (F.col("category_key") != ""))
        .groupBy(*by, "day", F.col("category_key").alias("category"))
        .agg(money_sum("revenue").alias("revenue"), units().alias("quantity"))
    )


def dimension_breakdown(lines: DataFrame, dim: str, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Per value of ``dim``: distinct orders, items, revenue and % of total revenue.

    The grand total is a one-row aggregate joined back (a broadcast of one row).
    """
    per = lines.groupBy(*by, F.col(dim).alias(name)).agg(
        distinct_orders().alias("orders"), units().alias("items"), money_sum("revenue").alias("revenue"))
    totals = per.groupBy(*by).agg(F.sum("revenue").alias("_total"))
    joined = attach(per, totals, by)
    share = F.when(F.col("_total") <= 0, F.lit(0.0)).otherwise(
        percent(F.col("revenue"), F.col("_total")))
    return joined.withColumn("share_pct", share).drop("_total")


PERIOD_GRAINS = ("day", "week", "month")


def period_metrics(lines: DataFrame, grains: Sequence[str] = PERIOD_GRAINS,
                   by: Sequence[str] = ("platform_key",)) -> DataFrame:
    """Per grain, period and platform: GMV, orders, AOV, top SKU, SKUs and units.

    The top SKU is the one on most lines (ties: smallest). Lines are first summed
    per order and day, and per SKU and day, so that no order is held once for
    every grain. An order counts for a period on its first day there. Grains are
    columns that never fall while ``day`` rises.
    """
    dated = lines.filter(F.col("day").isNotNull())
    daily = list(dict.fromkeys([*by, "day", *grains]))
    keys = ["grain", "period", *by]

    def per_grain(table: DataFrame, *columns: str) -> DataFrame:
        """Each row once for every grain, with the order count of that grain if there is one."""
        periods = [F.struct(F.lit(g).alias("grain"), F.col(g).alias("period"),
                            (F.col(f"_new_{g}") if f"_new_{g}" in table.columns else F.lit(None)).alias("orders"))
                   for g in grains]
        return table.select(F.explode(F.array(*periods)).alias("_g"), *[col_of(c) for c in by], *columns).select(
            "_g.*", *[col_of(c) for c in by], *columns)

    orders = dated.groupBy(*[col_of(c) for c in daily], "order_no").agg(
        money_sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity"))
    days = Window.partitionBy(*[col_of(c) for c in by], "order_no").orderBy("day")
    for g in grains:
        is_new = F.col("order_no").isNotNull() & ~F.col(g).eqNullSafe(F.lag(g).over(days))
        orders = orders.withColumn(f"_new_{g}", is_new.cast("bigint"))
    totals = orders.groupBy(*[col_of(c) for c in daily]).agg(
        money_sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity"),
        *[F.sum(f"_new_{g}").alias(f"_new_{g}") for g in grains])
    base = per_grain(totals, "revenue", "quantity").groupBy(*[col_of(c) for c in keys]).agg(
        money_sum("revenue").alias("gmv"), F.sum("orders").alias("orders"), units().alias("units"))
    sku_days = dated.filter(F.col("sku_key").isNotNull()).groupBy(*[col_of(c) for c in daily], "sku_key").agg(
        F.count(F.lit(1)).alias("_n"))
    skus = (
        per_grain(sku_days, "sku_key", "_n").groupBy(*[col_of(c) for c in keys], "sku_key").agg(F.sum("_n").alias("_n"))
        .groupBy(*[col_of(c) for c in keys]).agg(
            F.count(F.lit(1)).alias("skus"),
            F.min_by("sku_key", F.struct((-F.col("_n")).alias("n"), F.col("sku_key"))).alias("top_sku"))
    )
    measures = ("gmv", "orders", "skus", "units", "top_sku")
    return (
        base.unionByName(skus, allowMissingColumns=True)
        .groupBy(*[col_of(c) for c in keys]).agg(*[F.max(m).alias(m) for m in measures])
        .withColumn("skus", F.coalesce("skus", F.lit(0)).cast("bigint"))
        .withColumn("aov", safe_ratio(F.col("gmv"), F.col("orders")))
        .withColumn("top_sku", F.coalesce("top_sku", F.lit("N/A")))
    )


def product_profit(lines: DataFrame, key: str = "sku_key") -> DataFrame:
    """Per product: revenue, cost, profit, quantity and margin (null on zero revenue)."""
    out = lines.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("sku")).agg(
        money_sum("revenue").alias("revenue"), money_sum("cost").alias("cost"), units().alias("quantity"))
    out = out.withColumn("profit", (F.col("revenue") - F.col("cost")).cast(MONEY_SUM))
    return out.withColumn("margin", safe_ratio(F.col("profit"), F.col("revenue"), None))


def loss_products(lines: DataFrame) -> DataFrame:
    """Per product, over its loss-making lines only: count, profit and revenue."""
    profit = (F.col("revenue") - F.col("cost")).cast(MONEY_SUM)
    return (
        lines.filter(F.col("sku_key").isNotNull() & F.col("cost").isNotNull() & (profit < 0))
        .withColumn("_profit", profit)
        .groupBy(F.col("sku_key").alias("sku"))
        .agg(F.count(F.lit(1)).alias("loss_lines"), money_sum("_profit").alias("profit"),
             money_sum("revenue").alias("revenue"))
    )


def stock_alerts(lines: DataFrame, threshold: int = 50) -> DataFrame:
    """Per product over its lines with stock below ``threshold``."""
    return (
        lines.filter(F.col("sku_key").isNotNull() & (F.col("stock") < threshold))
        .groupBy(F.col("sku_key").alias("sku"))
        .agg(F.min("stock").alias("min_stock"), units().alias("quantity"), F.count(F.lit(1)).alias("lines"))
    )


def stock_summary(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(F.col("sku_key").isNotNull())
        .groupBy(F.col("sku_key").alias("sku"))
        .agg(F.avg(F.col("stock").cast("double")).alias("mean_stock"), units().alias("quantity"))
    )


def latest_low_stock(lines: DataFrame, threshold: int = 10) -> DataFrame:
    """Products whose last known stock (by order time, ingest time, line id) is below ``threshold``."""
    order = F.struct(
        F.col("order_time").isNotNull().alias("_has_time"), F.col("order_time"),
        F.col("ingested_at"), F.col("line_id"))
    last = (
        lines.filter(F.col("sku_key").isNotNull() & F.col("stock").isNotNull())
        .groupBy(F.col("sku_key").alias("sku"))
        .agg(F.max_by(F.struct("stock", "order_time"), order).alias("_last"))
        .select("sku", F.col("_last.stock").alias("last_stock"), F.col("_last.order_time").alias("order_time"))
    )
    return last.filter(F.col("last_stock") < threshold)


def slow_products(lines: DataFrame, threshold: int = 1) -> DataFrame:
    return (
        lines.filter(F.col("sku_key").isNotNull())
        .groupBy(F.col("sku_key").alias("sku")).agg(units().alias("quantity"))
        .filter(F.col("quantity") <= threshold)
    )


def line_kpis(lines: DataFrame) -> DataFrame:
    """KPIs that count every line as an order."""
    agg = lines.agg(
        F.count(F.lit(1)).alias("lines"), money_sum("revenue").alias("revenue"),
        F.count_if(F.col("quantity") >= 3).alias("_bulk"),
        F.count_if(F.col("revenue") > 0).alias("valid_orders"))
    return agg.select(
        "lines", "revenue",
        safe_ratio(F.col("revenue"), F.col("lines"), None).alias("mean_revenue"),
        safe_ratio(F.col("_bulk"), F.col("lines"), None).alias("bulk_share"),
        "valid_orders",
        F.when(F.col("valid_orders") > 0, safe_ratio(F.col("revenue"), F.col("valid_orders"), None))
        .otherwise(safe_ratio(F.col("revenue"), F.col("lines"), None)).alias("aov"),
    )


def sales_velocity(lines: DataFrame) -> DataFrame:
    """Mean daily quantity per SKU over its selling days, attached to each line.

    Two aggregation levels (SKU × day, then SKU) give a table with one row per
    SKU, joined back on the SKU key; AQE broadcasts it when it is small.
    """
    rows = lines.filter(F.col("sku_key").isNotNull() & F.col("day").isNotNull())
    per_day = rows.groupBy("sku_key", "day").agg(units().alias("_q"))
    per_sku = per_day.groupBy("sku_key").agg(
        (F.sum("_q").cast("double") / F.count(F.lit(1))).alias("velocity"))
    return rows.select("line_id", "sku_key").join(per_sku, "sku_key").select(
        "line_id", F.col("sku_key").alias("sku"), "velocity")


def buyer_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("buyer_id").agg(money_sum("revenue").alias("total"))


def median_exact(c: Column | str) -> Column:
    """Exact median: mean of the two middle values for an even count."""
    return F.percentile(col_of(c).cast("double"), F.lit(0.5))


def region_of_city(c: Column | str = "city") -> Column:
    """Jabodetabek, East Java, Other Regions or Unknown from a city name."""
    city = F.lower(strip_ws(c))
    return (
        F.when(city.isNull() | (city == ""), "Unknown")
        .when(city.rlike("jakarta|bogor|depok|tangerang|bekasi"), "Jabodetabek")
        .when(city.rlike("surabaya|malang|sidoarjo"), "East Java")
        .otherwise("Other Regions")
    )


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per month present (bounded: one row per month)."""
    return lines.filter(F.col("month").isNotNull()).groupBy("month").agg(money_sum("revenue").alias("revenue"))


def monthly_orders(lines: DataFrame) -> DataFrame:
    """Revenue and distinct orders per month present."""
    return (
        lines.filter(F.col("month").isNotNull())
        .groupBy("month").agg(money_sum("revenue").alias("revenue"), distinct_orders().alias("orders"))
    )


def daily_revenue(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("day").isNotNull()).groupBy("day").agg(money_sum("revenue").alias("revenue"))


def previous_in_order(c: str, order: str) -> Column:
    """Value of ``c`` on the previous row by ``order``.

    Used only on per-day or per-month aggregates, whose size is bounded by the
    calendar, so a single ordered window is cheap.
    """
    return F.lag(c).over(Window.orderBy(order))
