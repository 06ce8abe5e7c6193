"""Documents from page texts: pages joined in order with page markers, with page and character counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from niaga.functions.text import col_of


def assemble_documents(pages: DataFrame, doc: str = "doc_id", page: str = "page_no", text: str = "text",
                       marker: str = "--- Page {n} ---") -> DataFrame:
    """One row per document: its pages in page order, each after a marker line, and the counts.

    A document's pages are gathered in one group; a document is bounded by
    its own size, and the sort happens inside the group, not across the table.
    Null page texts count as empty pages.
    """
    head, tail = marker.split("{n}") if "{n}" in marker else (marker, "")
    part = F.concat(F.lit(head), col_of(page).cast("string"), F.lit(tail), F.lit("\n"), F.coalesce(col_of(text), F.lit("")))
    grouped = pages.groupBy(col_of(doc)).agg(
        F.array_sort(F.collect_list(F.struct(col_of(page).alias("p"), part.alias("t")))).alias("_parts"),
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.length(F.coalesce(col_of(text), F.lit("")))).alias("chars"))
    return grouped.select(col_of(doc), F.array_join(F.transform("_parts", lambda x: x["t"]), "\n\n").alias("text"),
                          "pages", F.col("chars").cast("bigint").alias("chars"))
