"""Marketplace jobs over listing payloads and order webhooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga.operators import payloads as P
from niaga.operators.ranking import with_previous
from niaga.sources.tables import read_table

LISTING_COLUMNS = ["payload_id", "run_id", "platform", "product_id", "product_name", "price", "stock",
                   "total_sold", "grade"]


def listing_collector_run(spark: SparkSession, base: str) -> DataFrame:
    """Accepted listings of every collection run in one schema with a sales grade."""
    return P.listings(read_table(spark, base, "listing_payloads")).filter(F.col("reject_reason").isNull()) \
        .select(*LISTING_COLUMNS)


def listing_changes(spark: SparkSession, base: str) -> DataFrame:
    """Price, stock and units sold of each accepted listing against the last time the same product was collected."""
    accepted = P.listings(read_table(spark, base, "listing_payloads")).filter(F.col("reject_reason").isNull()) \
        .select("payload_id", "platform", F.col("product_id").cast("string").alias("product_id"), "fetched_at", "price", "stock", "total_sold")
    found = with_previous(accepted, ["platform", "product_id"], ["fetched_at", "payload_id"], ["payload_id", "price", "stock", "total_sold"])
    return found.select(
        "payload_id", "platform", "product_id", F.col("previous.payload_id").alias("previous_payload_id"), "price",
        F.col("previous.price").alias("previous_price"), (F.col("stock") - F.col("previous.stock")).alias("stock_change"),
        (F.col("total_sold") - F.col("previous.total_sold")).alias("sold_change"))


def market_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per collection run: listings, estimated turnover and listings per grade."""
    accepted = P.listings(read_table(spark, base, "listing_payloads")).filter(F.col("reject_reason").isNull())
    return P.market_summary(accepted).select(
        "run_id", "listings", "turnover", "grade_a", "grade_b", "grade_c", "grade_special")


def write_listing_run(spark: SparkSession, base: str, out: str) -> None:
    """Write raw and processed listings per run and platform, rejects with reasons, and the market summary."""
    parsed = P.listings(read_table(spark, base, "listing_payloads"))
    parsed.select("payload_id", "run_id", "platform", "fetched_at", "body").write.mode("overwrite") \
        .partitionBy("run_id", "platform").parquet(f"{out}/raw")
    parsed.filter(F.col("reject_reason").isNotNull()).select(
        "payload_id", "run_id", "platform", "body", "reject_reason").write.mode("overwrite").parquet(f"{out}/rejected")
    accepted = parsed.filter(F.col("reject_reason").isNull())
    accepted.select(*LISTING_COLUMNS).write.mode("overwrite").partitionBy("run_id", "platform") \
        .parquet(f"{out}/processed")
    P.market_summary(spark.read.parquet(f"{out}/processed").withColumn("turnover", F.col("price") * F.col("total_sold"))
                     .withColumn("grade_short", F.regexp_extract("grade", r"^Grade (A|B|C)", 1))
                     .withColumn("grade_short", F.when(F.col("grade_short") == "", "SPECIAL")
                                 .otherwise(F.col("grade_short")))) \
        .write.mode("overwrite").parquet(f"{out}/market_summary")


def order_webhook_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Item lines of the latest delivery of every webhook order."""
    return P.order_items(read_table(spark, base, "order_payloads"))


def write_order_items(spark: SparkSession, base: str, out: str) -> None:
    """Write the flattened item lines, partitioned by platform; a redelivery replaces the earlier one."""
    order_webhook_ingest(spark, base).write.mode("overwrite").partitionBy("platform").parquet(f"{out}/order_items")


def order_items_with_listings(spark: SparkSession, base: str) -> DataFrame:
    """Webhook order items with the latest accepted listing of the same product, and whether one exists.

    Items whose webhook carries no product id, or whose product was never
    collected, keep null listing fields and ``has_listing`` false.
    """
    from niaga.operators.merges import enrich_with_products
    from niaga.operators.versions import latest_per_key

    items = P.order_items(read_table(spark, base, "order_payloads"), with_product_id=True)
    accepted = P.listings(read_table(spark, base, "listing_payloads")).filter(F.col("reject_reason").isNull())
    latest = latest_per_key(
        accepted.select("platform", "product_id", "fetched_at", "payload_id", "product_name", "price", "stock", "grade"),
        ["platform", "product_id"], ["fetched_at", "payload_id"])
    products = latest.select("platform", "product_id", F.col("product_name").alias("listing_name"),
                             F.col("price").alias("listing_price"), F.col("stock").alias("listing_stock"),
                             F.col("grade").alias("listing_grade"))
    out = enrich_with_products(items, products, ["platform", "product_id"])
    return out.select("platform", "order_key", "item_no", "product_id", "product_name", "quantity", "unit_price",
                      "listing_name", "listing_price", "listing_stock", "listing_grade",
                      F.col("has_product").alias("has_listing"))


def unified_sales_lines(spark: SparkSession, base: str) -> DataFrame:
    """Current export order lines and webhook item lines in one canonical table, tagged by source."""
    from niaga.plans.sales.jobs import sales_lines

    exports = sales_lines(spark, base, "platform_key", "order_no", "order_time", "sku_key", "quantity", "unit_price",
                          "revenue").select(
        F.lit("export").alias("source"), F.col("line_id").cast("string").alias("line_key"),
        F.col("platform_key").alias("platform"), F.col("order_no").alias("order_key"), "order_time",
        F.col("sku_key").alias("sku"), "quantity", "unit_price", F.col("revenue").cast("decimal(38,4)").alias("revenue"))
    hooks = order_webhook_ingest(spark, base)
    platform = F.lower(F.regexp_replace("platform", r"^\s+|\s+$", ""))
    platform_key = (
        F.when(platform.startswith("shopee"), "shopee")
        .when(platform.startswith("tokopedia") | platform.startswith("tokped"), "tokopedia")
        .when(platform.startswith("tiktok"), "tiktok").otherwise("other")
    )
    webhook = hooks.select(
        F.lit("webhook").alias("source"), F.concat("order_key", F.lit("#"), F.col("item_no").cast("string")).alias("line_key"),
        platform_key.alias("platform"), "order_key", "order_time", F.upper("sku").alias("sku"), "quantity", "unit_price",
        "revenue")
    return exports.unionByName(webhook)
