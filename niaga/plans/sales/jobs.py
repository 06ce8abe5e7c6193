"""Sales report jobs over the order-line table.

Each job takes a session and the folder holding the landed tables and returns
a lazy DataFrame. They all start from the current version of every order line
(a re-export with a later ingest time replaces the earlier one) with canonical
platform, SKU and status keys and the line's revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga.functions.keys import MONEY_SUM, campaign_key
from niaga.functions.text import strip_ws
from niaga.operators import sales as S
from niaga.operators.common import attach
from niaga.operators.versions import current_lines
from niaga.sources.tables import read_table


def sales_lines(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Current order lines with the derived sales keys.

    ``columns`` names what the caller uses, order-line columns and derived
    keys alike, so that the scan and the versioning shuffle carry nothing
    else. Without names every column and key is kept.
    """
    table = read_table(spark, base, "order_lines")
    if not columns:
        return S.with_sales_keys(current_lines(table))
    read = [c for name in columns for c in S.KEY_INPUTS.get(name, (name,))]
    return S.with_sales_keys(current_lines(table, read), [c for c in columns if c in S.KEY_INPUTS])


def kpi_table(lines: DataFrame) -> DataFrame:
    return S.sales_kpis(lines).select("gmv", "orders", "items", "customers", "products", "aov")


def sales_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Overall GMV, distinct orders, items, customers, products and AOV (cancelled lines excluded)."""
    lines = sales_lines(spark, base, "revenue", "order_no", "quantity", "buyer_id", "sku_key", "status_key")
    return kpi_table(lines)


def daily_sales(spark: SparkSession, base: str) -> DataFrame:
    """Revenue, quantity and lines per calendar day present, ascending."""
    return S.daily_sales(sales_lines(spark, base, "day", "revenue", "quantity")).orderBy("day")


def daily_category_sales(spark: SparkSession, base: str) -> DataFrame:
    """Revenue and quantity per day and category, whatever the category's case or padding."""
    lines = sales_lines(spark, base, "day", "category", "revenue", "quantity")
    return S.daily_category_sales(lines).orderBy("day", "category")


def channel_table(lines: DataFrame) -> DataFrame:
    return S.dimension_breakdown(lines, "platform_key", "platform").select(
        "platform", "orders", "items", "revenue", "share_pct")


def channel_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Per marketplace: distinct orders, items, revenue and share of total revenue."""
    return channel_table(sales_lines(spark, base, "platform_key", "order_no", "quantity", "revenue"))


def period_table(lines: DataFrame) -> DataFrame:
    return S.period_metrics(lines).select(
        "grain", "period", F.col("platform_key").alias("platform"), "gmv", "orders", "aov", "top_sku", "skus", "units")


def period_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per day, Monday week and month, and platform: GMV, orders, AOV, top SKU, SKUs and units."""
    lines = sales_lines(spark, base, "day", "week", "month", "platform_key", "order_no", "sku_key", "revenue", "quantity")
    return period_table(lines)


def executive_summary(spark: SparkSession, base: str) -> DataFrame:
    """Headline totals from monthly metrics, top three SKUs by revenue and the busiest city."""
    lines = sales_lines(spark, base, "day", "month", "revenue", "order_no", "sku_key", "city")
    lines = lines.filter(F.col("day").isNotNull())
    monthly = lines.groupBy("month").agg(S.money_sum("revenue").alias("gmv"), S.distinct_orders().alias("orders"))
    monthly = monthly.withColumn("aov", S.safe_ratio(F.col("gmv"), F.col("orders")))
    head = monthly.agg(
        F.sum("gmv").cast(MONEY_SUM).alias("total_gmv"), F.sum("orders").cast("bigint").alias("total_orders"),
        F.avg(F.col("gmv").cast("double")).alias("mean_gmv"), F.avg("aov").alias("mean_aov"))
    top = (
        lines.filter(F.col("sku_key").isNotNull()).groupBy("sku_key").agg(S.money_sum("revenue").alias("r"))
        .orderBy(F.col("r").desc(), F.col("sku_key")).limit(3)
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct((-F.col("r")).alias("k"), "sku_key"))),
                                      lambda x: x["sku_key"]), ",").alias("top_skus"))
    )
    city = (
        lines.withColumn("c", F.lower(strip_ws("city")))
        .filter(F.col("c").isNotNull())
        .groupBy("c").agg(S.distinct_orders().alias("n"))
        .agg(F.min_by("c", F.struct((-F.col("n")).alias("n"), F.col("c"))).alias("top_city"))
    )
    return attach(attach(head, top), city).select(
        "total_gmv", "total_orders", "mean_gmv", "mean_aov", "top_skus", "top_city")


def product_profit(spark: SparkSession, base: str) -> DataFrame:
    """Per product: revenue, cost, profit, quantity and margin."""
    lines = sales_lines(spark, base, "sku_key", "revenue", "cost", "quantity")
    return S.product_profit(lines).select("sku", "revenue", "cost", "profit", "quantity", "margin")


def loss_products(spark: SparkSession, base: str) -> DataFrame:
    """Products summed over their loss-making lines only."""
    lines = sales_lines(spark, base, "sku_key", "revenue", "cost")
    return S.loss_products(lines).select("sku", "loss_lines", "profit", "revenue")


def stock_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Products with lines whose stock is below 50: minimum stock, quantity and line count."""
    return S.stock_alerts(sales_lines(spark, base, "sku_key", "stock", "quantity"), threshold=50)


def stock_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per product: mean known stock and total quantity."""
    return S.stock_summary(sales_lines(spark, base, "sku_key", "stock", "quantity"))


def latest_low_stock(spark: SparkSession, base: str) -> DataFrame:
    """Products whose most recent known stock is below 10."""
    return S.latest_low_stock(sales_lines(spark, base, "sku_key", "stock", "order_time"), threshold=10)


def slow_products(spark: SparkSession, base: str) -> DataFrame:
    """Products with total quantity at or below 1, ascending."""
    return S.slow_products(sales_lines(spark, base, "sku_key", "quantity"), threshold=1).orderBy("quantity", "sku")


def line_kpis(spark: SparkSession, base: str) -> DataFrame:
    """KPIs that count every current line as an order."""
    return S.line_kpis(sales_lines(spark, base, "revenue", "quantity"))


def sales_velocity(spark: SparkSession, base: str) -> DataFrame:
    """Mean daily quantity of each product over its selling days, attached to every line."""
    return S.sales_velocity(sales_lines(spark, base, "sku_key", "day", "quantity"))


def latest_line_versions(spark: SparkSession, base: str) -> DataFrame:
    """The newest version of every order line."""
    return current_lines(read_table(spark, base, "order_lines"), ["order_no", "total_price"]).select(
        "line_id", "order_no", "status", "ingested_at", "total_price")


def campaign_roas(spark: SparkSession, base: str) -> DataFrame:
    """Per ad campaign: spend, revenue and the mean of row-level ROAS."""
    ads = read_table(spark, base, "ad_daily")
    roas = F.when((F.col("spend").isNull()) | (F.col("spend") == 0) | F.col("revenue").isNull(), None) \
        .otherwise(F.col("revenue").cast("double") / F.col("spend").cast("double"))
    return (
        ads.groupBy(campaign_key("campaign").alias("campaign"))
        .agg(S.money_sum("spend").alias("spend"), S.money_sum("revenue").alias("revenue"), F.avg(roas).alias("mean_roas"))
    )


def losing_ads(spark: SparkSession, base: str) -> DataFrame:
    """Ad rows whose ROAS is below 1, worst first."""
    ads = read_table(spark, base, "ad_daily")
    roas = F.when((F.col("spend") == 0) | F.col("spend").isNull() | F.col("revenue").isNull(), None) \
        .otherwise(F.col("revenue").cast("double") / F.col("spend").cast("double"))
    return (
        ads.withColumn("roas", roas).filter(F.col("roas") < 1)
        .select("ad_row_id", "campaign", "ad_date", "spend", "revenue", "roas")
        .orderBy("roas", "ad_row_id")
    )


def write_sales_report(spark: SparkSession, base: str, out: str) -> list[str]:
    """One report run over the order lines: the current lines are written once, then every table reads them.

    Writing the current lines (partitioned by month) settles each line's
    version once for the whole run; the report tables then read only the
    columns they use from that copy instead of re-reading and re-versioning
    every column of the raw order lines. Returns the paths written, the
    current lines first.
    """
    from niaga.operators import trends as T
    from niaga.sources.sinks import write_report_tables

    current = f"{out.rstrip('/')}/current_lines"
    sales_lines(spark, base).write.mode("overwrite").partitionBy("month").parquet(current)
    lines = spark.read.parquet(current)
    daily = T.with_growth(S.daily_revenue(lines), "day").select("day", "revenue", "growth_pct")
    monthly = T.with_growth(S.monthly_orders(lines), "month", first_value=0.0).select(
        "month", "revenue", "orders", "growth_pct")
    tables = {
        "kpis": kpi_table(lines),
        "by_channel": channel_table(lines),
        "by_category": S.daily_category_sales(lines),
        "period_metrics": period_table(lines),
        "daily_trend": daily,
        "monthly_trend": monthly,
        "revenue_alerts": T.revenue_alerts(S.daily_revenue(lines)),
    }
    return [current, *write_report_tables(tables, out)]
