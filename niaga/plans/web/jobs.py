"""Jobs over stored web pages: structured records and link lists.

Pages are parsed one at a time inside pandas functions (see
:mod:`niaga.functions.html`); Spark distributes the pages and explodes each
page's list into rows, so the work grows with the page table and no page
passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga.functions import html as H
from niaga.sources.tables import read_table

# What a record of an article page holds: scalar fields by selector, and one list field.
ARTICLE_BLOCK = "article"
ARTICLE_FIELDS = {"title": "h1", "lead": "p"}
ARTICLE_LIST = ("paragraphs", "p")


def page_records(pages: DataFrame, block: str, fields: dict[str, str], list_field: tuple[str, str]) -> DataFrame:
    """One row per matching block of every page that has all scalar fields, numbered within its page."""
    recs = pages.select("page_id", "url", H.records_udf(block, fields, list_field)("html").alias("recs"))
    return recs.select("page_id", "url", F.posexplode("recs").alias("pos", "r")).select(
        "page_id", "url", (F.col("pos") + 1).alias("block_no"), "r.*")


def page_links(pages: DataFrame, within: str) -> DataFrame:
    """One row per anchor inside a ``within`` element of every page, numbered within its page."""
    links = pages.select("page_id", "url", H.links_udf(within)("html", "url").alias("links"))
    return links.select("page_id", F.posexplode("links").alias("pos", "l")).select(
        "page_id", (F.col("pos") + 1).alias("link_no"), "l.title", "l.href", "l.link")


def html_records(spark: SparkSession, base: str) -> DataFrame:
    """Per article of every stored page: its heading, lead paragraph and all paragraph texts."""
    return page_records(read_table(spark, base, "pages"), ARTICLE_BLOCK, ARTICLE_FIELDS, ARTICLE_LIST)


def html_links(spark: SparkSession, base: str, within: str = "nav") -> DataFrame:
    """(title, link) of every navigation anchor of every stored page, links made absolute."""
    return page_links(read_table(spark, base, "pages"), within)
