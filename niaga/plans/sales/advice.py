"""Advice jobs: rankings, recommendations, risks, health score and the combined feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga.functions.keys import MONEY_SUM
from niaga.functions.text import strip_ws
from niaga.operators import insights as I
from niaga.operators import sales as S
from niaga.operators import trends as T
from niaga.operators.common import attach
from niaga.plans.sales.jobs import sales_lines
from niaga.sources.tables import read_table


def sku_revenue(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("sku_key").isNotNull()).groupBy(F.col("sku_key").alias("sku")) \
        .agg(S.money_sum("revenue").alias("revenue"), S.units().alias("quantity"))


def platform_revenue(lines: DataFrame) -> DataFrame:
    return lines.groupBy(F.col("platform_key").alias("platform")).agg(S.money_sum("revenue").alias("revenue"))


def top_products(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Top ``n`` SKUs by revenue with quantity, average price and rank.

    A top-k (``orderBy`` + ``limit``) keeps only k rows per task; the rank is
    numbered over those k rows.
    """
    per = sku_revenue(sales_lines(spark, base, "sku_key", "revenue", "quantity"))
    top = per.orderBy(F.col("revenue").desc(), F.col("sku")).limit(n)
    avg_price = F.when(F.col("quantity") <= 0, F.lit(0.0)).otherwise(
        F.col("revenue").cast("double") / F.col("quantity").cast("double"))
    ranked = top.agg(F.array_sort(F.collect_list(F.struct((-F.col("revenue")).alias("k"), "sku", "revenue",
                                                          "quantity"))).alias("_rows"))
    return ranked.select(F.posexplode("_rows").alias("_i", "_r")).select(
        (F.col("_i") + 1).cast("int").alias("rank"), "_r.sku", "_r.revenue", "_r.quantity") \
        .withColumn("avg_price", avg_price).orderBy("rank")


def pareto_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of SKUs that make up 80% of revenue, and the top SKU."""
    lines = sales_lines(spark, base, "sku_key", "revenue", "quantity")
    return I.pareto_share(sku_revenue(lines).select("sku", "revenue"))


def product_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """SCALE_PRODUCT for the top 30% of SKUs by revenue, EVALUATE_PRODUCT for the bottom 30%."""
    lines = sales_lines(spark, base, "sku_key", "revenue", "quantity")
    return I.product_recommendations(sku_revenue(lines).select("sku", "revenue"))


def channel_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """FOCUS_SOURCE for the best marketplace, IMPROVE_SOURCE for the worst, INFO when alone."""
    return I.channel_recommendations(platform_revenue(sales_lines(spark, base, "platform_key", "revenue")))


def channel_dominance(spark: SparkSession, base: str) -> DataFrame:
    """The leading marketplace, its share of GMV and RISK_DEPENDENCY above 70%."""
    lead = I.leader_share(platform_revenue(sales_lines(spark, base, "platform_key", "revenue")), "platform")
    return lead.select("platform", "share",
                       F.when(F.col("share") > 0.7, "RISK_DEPENDENCY").alias("risk"))


def product_concentration(spark: SparkSession, base: str) -> DataFrame:
    """The top SKU's share of GMV and a risk flag above 40%."""
    lines = sales_lines(spark, base, "sku_key", "revenue", "quantity")
    lead = I.leader_share(sku_revenue(lines).select("sku", "revenue"), "sku")
    return lead.select("sku", "share", (F.col("share") > 0.4).alias("risk"))


def cancellation_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of lines with a status that are CANCELLED or CANCELED; HIGH above 5%."""
    return cancelled_share(sales_lines(spark, base, "status"))


def cancelled_share(lines: DataFrame) -> DataFrame:
    lines = lines.filter(F.col("status").isNotNull())
    status = F.upper(F.regexp_replace("status", r"^\s+|\s+$", ""))
    agg = lines.agg(F.count(F.lit(1)).alias("lines"),
                    F.count_if(status.isin("CANCELLED", "CANCELED")).alias("cancelled"))
    rate = F.when(F.col("lines") == 0, F.lit(0.0)).otherwise(F.col("cancelled") / F.col("lines"))
    return agg.withColumn("rate", rate).withColumn("alert", F.when(F.col("rate") > 0.05, "HIGH"))


def health_score(spark: SparkSession, base: str) -> DataFrame:
    """A 0–100 store health score from distinct orders, revenue and AOV."""
    lines = sales_lines(spark, base, "order_no", "revenue")
    kpis = lines.agg(S.distinct_orders().alias("orders"), S.money_sum("revenue").alias("revenue"))
    kpis = kpis.withColumn("aov", S.safe_ratio(F.col("revenue"), F.col("orders")))
    return I.health_score(kpis).select(F.col("orders").cast("bigint"), "revenue", "aov", "score")


def profit_decision_report(spark: SparkSession, base: str) -> DataFrame:
    """Per SKU over completed lines: revenue, fees, profit, then SCALE, EVALUATE or STOP by profit rank."""
    lines = sales_lines(spark, base, "status_key", "sku_key", "revenue", "admin_fee")
    lines = lines.filter((F.col("status_key") == "completed") & F.col("sku_key").isNotNull())
    per = lines.groupBy(F.col("sku_key").alias("sku")).agg(
        S.money_sum("revenue").alias("revenue"), S.money_sum("admin_fee").alias("admin_fee"))
    per = per.withColumn("profit", (F.col("revenue") - F.col("admin_fee")).cast(MONEY_SUM))
    return I.profit_decisions(per).select("sku", "revenue", "admin_fee", "profit", "profit_rank", "decision", "action")


def business_highlights(spark: SparkSession, base: str) -> DataFrame:
    """Best seller, most profitable SKU, best campaign, losing-campaign count, lowest-stock alerted SKU."""
    lines = sales_lines(spark, base, "sku_key", "revenue", "cost", "quantity", "stock")
    lines = lines.filter(F.col("sku_key").isNotNull())
    profit = (F.col("revenue") - F.col("cost")).cast(MONEY_SUM)
    per = lines.groupBy("sku_key").agg(
        S.units().alias("q"),
        F.sum(F.when(F.col("cost").isNotNull(), profit)).alias("p"),
        F.min(F.when(F.col("stock") < 50, F.col("stock"))).alias("s"))
    picks = per.agg(
        F.min_by("sku_key", F.struct((-F.col("q")).alias("q"), "sku_key")).alias("best_seller"),
        F.min_by(F.when(F.col("p").isNotNull(), F.col("sku_key")),
                 F.struct(F.col("p").isNull().alias("n"), (-F.col("p")).alias("p"), "sku_key")).alias("most_profitable"),
        F.min_by(F.when(F.col("s").isNotNull(), F.col("sku_key")),
                 F.struct(F.col("s").isNull().alias("n"), F.col("s").alias("s"), "sku_key")).alias("low_stock_sku"),
    )
    ads = read_table(spark, base, "ad_daily").groupBy(F.lower(strip_ws("campaign")).alias("c")).agg(
        F.sum("revenue").alias("r"), F.sum("spend").alias("sp"))
    ads = ads.withColumn("roas", F.when((F.col("sp") == 0) | F.col("sp").isNull(), None)
                         .otherwise(F.col("r").cast("double") / F.col("sp").cast("double")))
    camp = ads.agg(
        F.min_by(F.when(F.col("roas").isNotNull(), F.col("c")),
                 F.struct(F.col("roas").isNull().alias("n"), (-F.col("roas")).alias("r"), "c")).alias("best_campaign"),
        F.count_if(F.col("roas") < 1).alias("losing_campaigns"))
    return attach(picks, camp).select("best_seller", "most_profitable", "best_campaign",
                                      F.col("losing_campaigns").cast("bigint"), "low_stock_sku")


DECISION_PRIORITY = {
    "WARNING": "high", "OPPORTUNITY": "medium", "SCALE_PRODUCT": "medium", "UNSTABLE": "medium",
}
DECISION_ACTIONS = {
    "SCALE_PRODUCT": "Raise stock and ad budget for the best sellers",
    "EVALUATE_PRODUCT": "Review price, photos and description of the weakest products",
    "FOCUS_SOURCE": "Put more promotion into the strongest marketplace",
    "IMPROVE_SOURCE": "Improve listings and offers on the weakest marketplace",
    "INFO": "Only one marketplace sells; consider opening another",
    "WARNING": "Revenue is falling; check prices, stock and competitors",
    "UNSTABLE": "Revenue swings strongly; smooth promotions and stock",
    "OPPORTUNITY": "Revenue is rising; scale what works",
    "STABLE": "Revenue is steady; keep the current plan",
}


def decision_report(spark: SparkSession, base: str) -> DataFrame:
    """Product and channel advice plus one growth verdict, each with a priority and an action."""
    lines = sales_lines(spark, base, "sku_key", "revenue", "quantity", "platform_key", "day")
    products = I.product_recommendations(sku_revenue(lines).select("sku", "revenue")).select(
        F.col("recommendation").alias("type"), F.col("sku").alias("subject"), F.col("revenue").cast("double").alias("value"))
    channels = I.channel_recommendations(platform_revenue(lines)).select(
        F.col("recommendation").alias("type"), F.col("platform").alias("subject"),
        F.col("revenue").cast("double").alias("value"))
    growth = I.growth_verdict(T.trend_summary(S.daily_revenue(lines))).select(
        "type", F.col("trend").alias("subject"), F.col("mean_pct").alias("value"))
    feed = products.unionByName(channels).unionByName(growth)
    prio = F.create_map(*[F.lit(x) for kv in DECISION_PRIORITY.items() for x in kv])
    acts = F.create_map(*[F.lit(x) for kv in DECISION_ACTIONS.items() for x in kv])
    return feed.select("type", "subject", "value",
                       F.coalesce(F.element_at(prio, F.col("type")), F.lit("low")).alias("priority"),
                       F.element_at(acts, F.col("type")).alias("action"))


def insight_feed(spark: SparkSession, base: str, minimum: str = "MEDIUM") -> DataFrame:
    """Growth, channel, product, stock and cancellation insights at or above ``minimum`` priority.

    Growth of the latest month over the previous one: above 10% LOW, below 0
    HIGH. Channel share above 70% and top-SKU share above 40% are MEDIUM
    risks. Each SKU whose last known stock is below 10 and a cancellation rate
    above 5% are HIGH.
    """
    lines = sales_lines(spark, base, "month", "revenue", "platform_key", "sku_key", "quantity", "stock", "order_time")
    monthly = S.monthly_revenue(lines).select("month", F.col("revenue").alias("gmv"))
    last = T.latest_two(monthly, "month", "gmv").filter(F.col("_prev").isNotNull())
    change = F.when(F.col("_prev") == 0, F.lit(0.0)).otherwise(
        (F.col("gmv").cast("double") - F.col("_prev").cast("double")) / F.col("_prev").cast("double") * 100)
    growth = last.withColumn("value", change).select(
        F.when(F.col("value") > 10, "GROWTH").when(F.col("value") < 0, "DECLINE").alias("type"),
        F.date_format("month", "yyyy-MM").alias("subject"), "value",
        F.when(F.col("value") > 10, "LOW").when(F.col("value") < 0, "HIGH").alias("priority"),
    ).filter(F.col("type").isNotNull())
    chan = I.leader_share(platform_revenue(lines), "platform").filter(F.col("share") > 0.7).select(
        F.lit("CHANNEL_RISK").alias("type"), F.col("platform").alias("subject"), F.col("share").alias("value"),
        F.lit("MEDIUM").alias("priority"))
    prod = I.leader_share(sku_revenue(lines).select("sku", "revenue"), "sku").filter(F.col("share") > 0.4).select(
        F.lit("PRODUCT_RISK").alias("type"), F.col("sku").alias("subject"), F.col("share").alias("value"),
        F.lit("MEDIUM").alias("priority"))
    stock = S.latest_low_stock(lines, 10).select(
        F.lit("LOW_STOCK").alias("type"), F.col("sku").alias("subject"), F.col("last_stock").cast("double").alias("value"),
        F.lit("HIGH").alias("priority"))
    canc = cancelled_share(lines).filter(F.col("alert").isNotNull()).select(
        F.lit("HIGH_CANCELLATION").alias("type"), F.lit("all").alias("subject"), F.col("rate").alias("value"),
        F.lit("HIGH").alias("priority"))
    feed = growth.unionByName(chan).unionByName(prod).unionByName(stock).unionByName(canc)
    return I.filter_priority(feed, minimum)
