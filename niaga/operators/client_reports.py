"""Sales reports of many clients from one pass over all their order lines.

Every line counts in each section of its client's report: overall, by channel, category,
month and product. An order has few channels, categories and months, so these are gathered once per
order and counted from there. Products are summed per order, as one order number may have very many
of them. No client's report depends on another client's lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from niaga.functions.keys import MONEY_SUM, percent
from niaga.functions.text import blank_to_null
from niaga.operators import sales as S
from niaga.session import staged

#: Order-line columns that a report is made of, besides the client.
REPORT_COLUMNS = ("order_no", "order_time", "platform", "category", "sku", "quantity", "unit_price", "total_price")


def client_sections(lines: DataFrame, top: int = 10) -> DataFrame:
    """(client, section, item, gmv, orders, items) from current order lines with a ``client``.

    Lines without a client or an order number count nowhere; a line whose item is blank misses
    only that section. Of products the ``top`` ones by GMV stay, at least one. GMV is null if the sum is too large to hold.
    """
    keyed = S.with_sales_keys(lines, ["revenue", "platform_key", "sku_key"])
    items = {"overall": F.lit("all"), "channel": F.col("platform_key"), "category": F.lower(blank_to_null("category")),
             "month": F.date_format("order_time", "yyyy-MM"), "product": F.when(F.col("sku_key") != "", F.col("sku_key"))}
    lines = keyed.select("client", blank_to_null("order_no").alias("order"), "revenue", F.coalesce("quantity", F.lit(0)).alias("quantity"),
                         *[i.alias(s) for s, i in items.items()]).filter(F.col("client").isNotNull() & F.col("order").isNotNull())
    key = ["client", "section", "item"]
    each = lines.select("client", "revenue", "quantity", F.inline(F.array(*[
        F.struct(F.lit(s).alias("section"), F.col(s).alias("item"), F.when(F.lit(s == "product"), F.col("order")).alias("order")) for s in items])))
    parts = each.filter(F.col("item").isNotNull()).groupBy(*key, "order").agg(F.try_sum("revenue").alias("gmv"), F.sum("quantity").alias("items"))
    # A sum that failed for one part must not vanish in that of all.
    sums = parts.groupBy(*key).agg(
        F.when(F.count_if(F.col("gmv").isNull()) == 0, F.try_sum("gmv")).cast(MONEY_SUM).alias("gmv"),
        F.count("order").alias("product_orders"), F.sum("items").alias("items"))
    # Only products share their places; any other item has a window of its own and is first there.
    place = F.row_number().over(Window.partitionBy("client", "section", F.when(F.col("section") != "product", F.col("item")))
                                .orderBy(F.desc_nulls_first("gmv"), "item"))
    best = sums.withColumn("place", place).filter(F.col("place") <= top)
    few = [s for s in items if s != "product"]
    orders = lines.groupBy("client", "order").agg(*[F.collect_set(s).alias(s) for s in few]) \
        .select("client", F.inline(F.array(*[F.struct(F.lit(s).alias("section"), F.col(s).alias("found")) for s in few]))) \
        .select("client", "section", F.explode("found").alias("item")).groupBy(*key).agg(F.count("*").alias("orders"))
    return best.join(orders, key, "left").select(*key, "gmv", F.coalesce("orders", "product_orders").alias("orders"), "items")


def client_insights(sections: DataFrame, channel_share: float = 70.0, product_share: float = 40.0) -> DataFrame:
    """(client, insight, item, value): what a client should know from its report.

    ``channel_dependency`` and ``product_concentration`` name the leading channel or
    product if its share of GMV is above the limit, in per cent; ``growth`` the last month with its
    change against the month before it in the report, in per cent.
    """
    total = sections.filter("section = 'overall' AND gmv > 0").select("client", F.col("gmv").alias("total"))
    lead = sections.filter("section IN ('channel', 'product')").groupBy("client", "section").agg(
        F.min_by(F.struct("item", "gmv"), F.struct((-F.col("gmv")).alias("r"), "item")).alias("lead"))
    shares = lead.join(total, "client").select(
        "client", "section", "lead.item", percent(F.col("lead.gmv"), F.col("total")).alias("value"))
    channel = F.col("section") == "channel"
    shares = shares.filter(F.col("value") > F.when(channel, channel_share).otherwise(product_share)).select(
        "client", F.when(channel, "channel_dependency").otherwise("product_concentration").alias("insight"), "item", "value")
    before = F.lag("gmv").over(Window.partitionBy("client").orderBy("item"))
    last = F.row_number().over(Window.partitionBy("client").orderBy(F.desc("item")))
    months = sections.filter("section = 'month'").withColumns({"before": before, "last": last}).filter("last = 1 AND before > 0")
    growth = months.select("client", F.lit("growth").alias("insight"), "item", percent(F.col("gmv") - F.col("before"), F.col("before")).alias("value"))
    return shares.unionByName(growth)


def write_client_reports(lines: DataFrame, root: str) -> DataFrame:
    """Write every client's report under ``root`` and return (client, status, reason), which says how each one went.

    ``sections`` and ``insights`` hold a folder for each client. Only the folders of clients whose report
    succeeded are replaced: a client fails with ``sum_too_large`` or ``no_dated_line``, keeps the tables of
    its last good run, and doesn't touch those of the others.
    """
    sections = staged(client_sections(lines), "client_reports")
    status = staged(sections.groupBy("client").agg(
        F.when(F.count_if(F.col("gmv").isNull()) > 0, "sum_too_large").when(F.count_if(F.col("section") == "month") == 0, "no_dated_line").alias("reason"))
        .select("client", F.when(F.col("reason").isNull(), "succeeded").otherwise("failed").alias("status"), "reason"), "client_reports")
    good = sections.join(status.filter("status = 'succeeded'"), "client", "left_semi")
    for name, table in (("sections", good), ("insights", client_insights(good))):
        table.repartition("client").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("client").parquet(f"{root}/{name}")
    return status
