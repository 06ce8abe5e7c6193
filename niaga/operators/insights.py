"""Advice rules over aggregates: recommendations, risks, scores and one combined feed.

Each rule returns coded rows with the numbers behind them. Inputs are small
aggregates (per platform, per SKU, one-row totals); the per-SKU rank uses the
range-partitioned ranking so it never runs as a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from niaga.operators.common import attach
from niaga.operators.ranking import global_rank, running_totals

PRIORITY_ORDER = {"LOW": 1, "MEDIUM": 2, "HIGH": 3, "CRITICAL": 4}


def channel_recommendations(per_platform: DataFrame) -> DataFrame:
    """FOCUS_SOURCE for the best platform and IMPROVE_SOURCE for the worst; INFO if alone.

    ``per_platform`` has one row per platform (``platform``, ``revenue``).
    """
    picks = per_platform.agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("platform", F.struct((-F.col("revenue")).alias("r"), F.col("platform"))).alias("_best"),
        F.min_by("platform", F.struct(F.col("revenue").alias("r"), F.col("platform"))).alias("_worst"),
    )
    joined = attach(per_platform, picks)
    rec = (
        F.when(F.col("_n") == 1, "INFO")
        .when(F.col("platform") == F.col("_best"), "FOCUS_SOURCE")
        .when(F.col("platform") == F.col("_worst"), "IMPROVE_SOURCE")
    )
    return joined.withColumn("recommendation", rec).filter(F.col("recommendation").isNotNull()) \
        .select("platform", "revenue", "recommendation")


def product_recommendations(per_sku: DataFrame, share: float = 0.3) -> DataFrame:
    """Top k SKUs by revenue → SCALE_PRODUCT; the bottom k, unless already scaled → EVALUATE_PRODUCT.

    k = max(1, ⌊share × n⌋). Ranks are global, by revenue descending then SKU.
    """
    ranked = global_rank(per_sku, [F.col("revenue").desc(), F.col("sku")], "revenue_rank")
    n = per_sku.agg(F.count(F.lit(1)).alias("_n"))
    out = attach(ranked, n).withColumn("_k", F.greatest(F.lit(1), F.floor(F.col("_n") * share)).cast("int"))
    rec = (
        F.when(F.col("revenue_rank") <= F.col("_k"), "SCALE_PRODUCT")
        .when(F.col("revenue_rank") > F.col("_n") - F.col("_k"), "EVALUATE_PRODUCT")
    )
    return out.withColumn("recommendation", rec).filter(F.col("recommendation").isNotNull()) \
        .select("sku", "revenue", "revenue_rank", "recommendation")


PROFIT_ACTIONS = {
    "SCALE": "Increase stock and promotion budget for this product",
    "EVALUATE": "Review pricing, fees and listing quality",
    "STOP": "Stop or replace this product; it earns the least",
}


def profit_decisions(per_sku: DataFrame, share: float = 0.3) -> DataFrame:
    """Ranks 1…k+1 by profit → SCALE, the last k → STOP, the rest EVALUATE; k = ⌊share × n⌋."""
    ranked = global_rank(per_sku, [F.col("profit").desc(), F.col("sku")], "profit_rank")
    n = per_sku.agg(F.count(F.lit(1)).alias("_n"))
    out = attach(ranked, n).withColumn("_k", F.floor(F.col("_n") * share).cast("int"))
    decision = (
        F.when(F.col("profit_rank") <= F.col("_k") + 1, "SCALE")
        .when(F.col("profit_rank") > F.col("_n") - F.col("_k"), "STOP")
        .otherwise("EVALUATE")
    )
    actions = F.create_map(*[F.lit(x) for kv in PROFIT_ACTIONS.items() for x in kv])
    return out.withColumn("decision", decision).withColumn("action", F.element_at(actions, F.col("decision")))


def pareto_share(per_sku: DataFrame, cutoff: float = 0.8) -> DataFrame:
    """k = SKUs whose cumulative revenue share is ≤ ``cutoff``, plus one; the % of SKUs and the top SKU."""
    ranked = running_totals(per_sku, [F.col("revenue").desc(), F.col("sku")], ["revenue"], "_pos")
    total = per_sku.agg(F.sum("revenue").alias("_total"), F.count(F.lit(1)).alias("skus"))
    joined = attach(ranked, total)
    agg = joined.agg(
        F.first("skus").alias("skus"), F.first("_total").alias("_total"),
        F.count_if(F.col("cum_revenue").cast("double") / F.col("_total").cast("double") <= cutoff).alias("_under"),
        F.min_by("sku", F.col("_pos")).alias("top_sku"),
    )
    return agg.filter(F.col("_total") != 0).select(
        F.col("skus").cast("bigint").alias("skus"), (F.col("_under") + 1).cast("bigint").alias("k"),
        (F.lit(100.0) * (F.col("_under") + 1) / F.col("skus")).alias("pct_skus"), "top_sku")


def leader_share(per_key: DataFrame, key: str, value: str = "revenue") -> DataFrame:
    """The key with the highest value (ties smallest), its value and its share of the total."""
    return per_key.agg(
        F.min_by(F.col(key), F.struct((-F.col(value)).alias("v"), F.col(key))).alias(key),
        F.max(value).alias("_top"), F.sum(value).alias("_total"),
    ).filter(F.col("_total") > 0).withColumn(
        "share", F.col("_top").cast("double") / F.col("_total").cast("double"))


def health_score(kpis: DataFrame) -> DataFrame:
    """0–100: +30 any orders, +30 any revenue, +20 AOV above 100,000, +20 over 50 orders."""
    score = (
        F.when(F.col("orders") > 0, 30).otherwise(0)
        + F.when(F.col("revenue") > 0, 30).otherwise(0)
        + F.when(F.col("aov") > 100000, 20).otherwise(0)
        + F.when(F.col("orders") > 50, 20).otherwise(0)
    )
    return kpis.withColumn("score", score.cast("int"))


def growth_verdict(trend: DataFrame) -> DataFrame:
    """One growth verdict, tested in order: WARNING, UNSTABLE, OPPORTUNITY, else STABLE."""
    kind = (
        F.when(F.col("trend") == "DOWNTREND", "WARNING")
        .when(F.col("volatile"), "UNSTABLE")
        .when(F.col("trend") == "UPTREND", "OPPORTUNITY")
        .otherwise("STABLE")
    )
    return trend.withColumn("type", kind)


def with_priority_rank(feed: DataFrame) -> DataFrame:
    order = F.create_map(*[F.lit(x) for kv in PRIORITY_ORDER.items() for x in kv])
    return feed.withColumn("_prio", F.element_at(order, F.col("priority")))


def filter_priority(feed: DataFrame, minimum: str = "MEDIUM") -> DataFrame:
    """Keep insights at or above ``minimum`` (LOW < MEDIUM < HIGH < CRITICAL)."""
    return with_priority_rank(feed).filter(F.col("_prio") >= PRIORITY_ORDER[minimum]).drop("_prio")


def order_feed(feed: DataFrame) -> DataFrame:
    return with_priority_rank(feed).orderBy(F.col("_prio").desc(), "type").drop("_prio")

