"""Shareholder reports extracted as table rows: stitching, cleaning and holder changes.

Each report date has one holdings table. Changes compare every date with the
previous date present: the short list of dates is numbered once, each
holding is keyed by the date it is compared *into* (its own date as "after",
the next date as "before"), and one full outer join on (date, ticker,
holder) pairs them. No step gathers a whole date or ticker into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NEW_ENTRY = "NEW_ENTRY"
EXIT = "EXIT"
ACCUMULATE = "AKUMULASI"
DISTRIBUTE = "DISTRIBUSI"


def header_rows(cells: DataFrame) -> DataFrame:
    """Per document the first row by (page, row), with cleaned header names."""
    first = cells.groupBy("doc_id").agg(F.min(F.struct("page_no", "row_no", "cells")).alias("h"))
    clean = lambda c: F.regexp_replace(F.regexp_replace(c, r"\r?\n", " "), r"^\s+|\s+$", "")
    names = F.transform("h.cells", lambda c, i: F.when(clean(c) != "", clean(c))
                        .otherwise(F.concat(F.lit("UNNAMED_"), i.cast("string"))))
    return first.select("doc_id", F.col("h.page_no").alias("h_page"), F.col("h.row_no").alias("h_row"),
                        F.coalesce(names, F.array()).alias("headers"))


def stitch(cells: DataFrame) -> DataFrame:
    """Every non-header row as ``values`` aligned to its document's ``headers``.

    Cells beyond the header width are dropped; missing and blank cells are
    null; rows with no value left are dropped.
    """
    heads = header_rows(cells)
    rows = cells.join(heads, "doc_id").filter(
        F.struct("page_no", "row_no") != F.struct(F.col("h_page").alias("page_no"), F.col("h_row").alias("row_no")))
    width = F.size("headers")
    values = F.transform(
        F.sequence(F.lit(0), width - 1),
        lambda i: F.when(F.regexp_replace(F.try_element_at("cells", i + 1), r"^\s+|\s+$", "") != "",
                         F.try_element_at("cells", i + 1)))
    values = F.when(width > 0, values).otherwise(F.array().cast("array<string>"))
    out = rows.select("doc_id", "report_date", "page_no", "row_no", "headers", values.alias("values"))
    return out.filter(F.exists("values", lambda v: v.isNotNull()))


def clean_holdings(cells: DataFrame) -> DataFrame:
    """Holdings rows (four-letter ticker first) per report date, repeats of (date, ticker, holder) summed."""
    c = lambda i: F.try_element_at("cells", F.lit(i))
    shares_digits = F.regexp_replace(c(4), r"[^0-9]", "")
    shares = F.when(shares_digits != "", shares_digits.try_cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    pct_text = F.regexp_replace(F.regexp_replace(F.coalesce(c(5), F.lit("")), r"\s|\.", ""), ",", ".")
    percent = F.when(pct_text == "", F.lit(0.0)).otherwise(F.coalesce(pct_text.try_cast("double"), F.lit(0.0)))
    rows = cells.filter((F.size("cells") >= 4) & F.coalesce(c(1).rlike(r"^[A-Z]{4}$"), F.lit(False))).select(
        "report_date", c(1).alias("ticker"), c(2).alias("issuer"),
        F.regexp_replace(c(3), r"^\s+|\s+$", "").alias("holder"), shares.alias("shares"), percent.alias("percent"))
    return rows.groupBy("report_date", "ticker", "holder").agg(
        F.min("issuer").alias("issuer"), F.sum("shares").cast("bigint").alias("shares"),
        F.sum("percent").alias("percent"))


def holder_changes(holdings: DataFrame) -> DataFrame:
    """Per report date after the first: holders that entered, left, bought or sold since the previous date."""
    dates = holdings.select("report_date").distinct()
    # One row per report date: a calendar-sized table, so one ordered window is cheap.
    steps = dates.withColumn("next_date", F.lead("report_date").over(Window.orderBy("report_date"))) \
        .withColumn("prev_date", F.lag("report_date").over(Window.orderBy("report_date")))
    after = holdings.join(F.broadcast(steps.filter(F.col("prev_date").isNotNull()).select("report_date")),
                          "report_date").select(
        "report_date", "ticker", "holder", F.col("issuer").alias("issuer_after"),
        F.col("shares").alias("shares_after"), F.col("percent").alias("percent_after"))
    before = holdings.join(F.broadcast(steps.filter(F.col("next_date").isNotNull())), "report_date").select(
        F.col("next_date").alias("report_date"), "ticker", "holder", F.col("issuer").alias("issuer_before"),
        F.col("shares").alias("shares_before"), F.col("percent").alias("percent_before"))
    j = after.join(before, ["report_date", "ticker", "holder"], "full_outer")
    sb = F.coalesce("shares_before", F.lit(0).cast("bigint"))
    sa = F.coalesce("shares_after", F.lit(0).cast("bigint"))
    pb = F.coalesce("percent_before", F.lit(0.0))
    pa = F.coalesce("percent_after", F.lit(0.0))
    action = (F.when(sb == 0, NEW_ENTRY).when(sa == 0, EXIT).when(sa > sb, ACCUMULATE).when(sa < sb, DISTRIBUTE))
    return j.select(
        "report_date", "ticker", "holder", F.coalesce("issuer_after", "issuer_before").alias("issuer"),
        sb.alias("shares_before"), sa.alias("shares_after"), (sa - sb).alias("change_shares"),
        pb.alias("percent_before"), pa.alias("percent_after"), (pa - pb).alias("change_percent"),
        action.alias("action"),
    ).filter(F.col("action").isNotNull())
