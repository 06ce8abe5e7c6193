"""Marketplace API payloads: product listings and order webhooks, parsed JVM-side.

Bodies are JSON text. They are parsed with ``from_json`` against one schema
that covers every marketplace's shape, so parsing stays inside Spark's
generated code. Amounts that arrive as text or numbers are read as text and
cast, which accepts both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from niaga.functions.text import utc_time
from niaga.operators.versions import latest_per_key

ORDER_BODY = (
    "order_sn string, order_status string, total_amount string, payment_method string, "
    "item_list array<struct<item_id string, item_sku string, item_name string, model_quantity_purchased string, "
    "model_discounted_price string>>, "
    "order_id string, status string, payment struct<total_amount string, method string>, "
    "products array<struct<sku_id string, product_name string, quantity string, sale_price string>>, "
    "create_time string"
)

LISTING_BODY = (
    "item struct<itemid string, name string, price string, stock string, historical_sold string>, "
    "data struct<data_product_by_id struct<product_id string, name string, price_number string, stock string, "
    "tx_stats struct<sold string>>>"
)

# Listing grades by estimated turnover (price × units sold): (floor, grade, short name).
GRADES = [
    (100_000_000, "Grade A (High-Velocity / Main Hero)", "A"),
    (50_000_000, "Grade B (Stable Performer)", "B"),
]
GRADE_C = ("Grade C (Low Demand / Tail Product)", "C")
GRADE_SPECIAL = ("Special Category (Unverified / New Product)", "SPECIAL")
SHOPEE_PRICE_SCALE = 100_000


def _num(c: Column, to: str) -> Column:
    return c.try_cast(to)


def order_items(payloads: DataFrame, with_product_id: bool = False) -> DataFrame:
    """Item lines of the latest delivery of every order (ties: greatest payload id).

    ``with_product_id`` adds the marketplace product id of each item where the
    webhook carries one (Shopee ``item_id``), to match items with listings.

    The latest delivery per (platform, order key) is an aggregate, so a
    redelivered order never needs its deliveries sorted together.
    """
    body = F.from_json("body", ORDER_BODY)
    orders = payloads.select(
        "payload_id", "received_at", F.lower("platform").alias("platform"), body.alias("b"),
    ).select(
        "payload_id", "received_at", "platform",
        F.coalesce("b.order_sn", "b.order_id").alias("order_key"),
        F.coalesce("b.order_status", "b.status").alias("order_status"),
        F.col("b.create_time").alias("create_time"),
        _num(F.coalesce("b.total_amount", "b.payment.total_amount"), "decimal(18,4)").alias("order_total"),
        F.coalesce("b.payment_method", "b.payment.method").alias("payment_method"),
        F.coalesce(
            F.transform("b.item_list", lambda i: F.struct(
                i["item_id"].alias("product_id"), i["item_sku"].alias("sku"), i["item_name"].alias("product_name"),
                i["model_quantity_purchased"].alias("quantity"), i["model_discounted_price"].alias("unit_price"))),
            F.transform("b.products", lambda i: F.struct(
                F.lit(None).cast("string").alias("product_id"), i["sku_id"].alias("sku"), i["product_name"].alias("product_name"),
                i["quantity"].alias("quantity"), i["sale_price"].alias("unit_price"))),
        ).alias("items"),
    ).filter(F.col("order_key").isNotNull())
    latest = latest_per_key(orders, ["platform", "order_key"], ["received_at", "payload_id"])
    lines = latest.select("*", F.posexplode("items").alias("pos", "item")).drop("items")
    qty = _num(lines["item.quantity"], "bigint")
    price = _num(lines["item.unit_price"], "decimal(18,4)")
    product = [F.col("item.product_id").alias("product_id")] if with_product_id else []
    return lines.select(
        "platform", "order_key", (F.col("pos") + 1).cast("int").alias("item_no"), *product, "payload_id",
        utc_time(_num(F.col("create_time"), "bigint")).alias("order_time"),
        "order_status", F.col("item.sku").alias("sku"), F.col("item.product_name").alias("product_name"),
        qty.alias("quantity"), price.alias("unit_price"), (qty * price).cast("decimal(38,4)").alias("revenue"),
        "order_total", "payment_method",
    )


def listings(payloads: DataFrame) -> DataFrame:
    """Every listing payload in one schema, with ``reject_reason`` null for accepted ones."""
    body = F.from_json("body", LISTING_BODY)
    p = payloads.select("payload_id", "run_id", F.lower("platform").alias("platform"), "fetched_at", "body",
                        body.alias("b"))
    shopee = F.col("platform") == "shopee"
    tokped = F.col("platform") == "tokopedia"
    obj_missing = F.when(shopee, F.col("b.item").isNull()).when(tokped, F.col("b.data.data_product_by_id").isNull())
    pid = F.when(shopee, F.col("b.item.itemid")).when(tokped, F.col("b.data.data_product_by_id.product_id"))
    raw_price = F.when(shopee, _num(F.col("b.item.price"), "double")) \
        .when(tokped, _num(F.col("b.data.data_product_by_id.price_number"), "double"))
    price = F.when(shopee & (raw_price > SHOPEE_PRICE_SCALE), raw_price / SHOPEE_PRICE_SCALE).otherwise(raw_price)
    stock = F.coalesce(F.when(shopee, _num(F.col("b.item.stock"), "bigint"))
                       .when(tokped, _num(F.col("b.data.data_product_by_id.stock"), "bigint")), F.lit(0).cast("bigint"))
    sold = F.coalesce(F.when(shopee, _num(F.col("b.item.historical_sold"), "bigint"))
                      .when(tokped, _num(F.col("b.data.data_product_by_id.tx_stats.sold"), "bigint")),
                      F.lit(0).cast("bigint"))
    name = F.when(shopee, F.col("b.item.name")).when(tokped, F.col("b.data.data_product_by_id.name"))
    out = p.select("payload_id", "run_id", "platform", "fetched_at", "body",
                   obj_missing.alias("_missing"), pid.alias("product_id"),
                   F.regexp_replace(name, r"^\s+|\s+$", "").alias("product_name"),
                   price.alias("price"), stock.alias("stock"), sold.alias("total_sold"))
    reason = (
        F.when(~F.col("platform").isin("shopee", "tokopedia") | F.col("platform").isNull(), "unsupported_platform")
        .when(F.col("_missing"), "missing_object")
        .when(F.col("product_id").isNull(), "missing_id")
        .when(F.col("price").isNull() | (F.col("price") <= 0), "bad_price")
        .when(F.col("stock") < 0, "negative_stock")
        .when(F.col("total_sold") < 0, "negative_sold")
    )
    turnover = F.col("price") * F.col("total_sold")
    grade = F.lit(GRADE_SPECIAL[0])
    short = F.lit(GRADE_SPECIAL[1])
    grade = F.when(turnover > 0, GRADE_C[0]).otherwise(grade)
    short = F.when(turnover > 0, GRADE_C[1]).otherwise(short)
    for floor, label, s in reversed(GRADES):
        grade = F.when(turnover >= floor, label).otherwise(grade)
        short = F.when(turnover >= floor, s).otherwise(short)
    return out.withColumns({
        "reject_reason": reason, "turnover": turnover, "grade": grade, "grade_short": short}).drop("_missing")


def market_summary(accepted: DataFrame) -> DataFrame:
    """Per run: listings, estimated turnover and listings per grade."""
    return accepted.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("listings"), F.sum("turnover").cast("double").alias("turnover"),
        *[F.count_if(F.col("grade_short") == g).alias(f"grade_{g.lower()}") for g in ["A", "B", "C", "SPECIAL"]],
    )
