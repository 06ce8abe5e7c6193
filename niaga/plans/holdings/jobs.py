"""Jobs over table rows extracted from daily shareholder reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga.functions.text import strip_ws
from niaga.operators import holdings as H
from niaga.operators.documents import assemble_documents
from niaga.sources.tables import read_table

# Header names of the shareholder tables and the output columns they fill.
HOLDING_HEADERS = [
    ("Kode Efek", "kode_efek"),
    ("Nama Emiten", "nama_emiten"),
    ("Nama Pemegang Saham", "nama_pemegang_saham"),
    ("Jumlah Saham", "jumlah_saham"),
    ("Persentase", "persentase"),
]


def holdings_table_stitch(spark: SparkSession, base: str) -> DataFrame:
    """Every record row of each report under its document's header row."""
    stitched = H.stitch(read_table(spark, base, "holding_cells"))
    # By position: a report may repeat a header, and then its first column counts.
    value = lambda header: F.get("values", F.array_position("headers", F.lit(header)).cast("int") - 1)
    return stitched.select("doc_id", "page_no", "row_no",
                           *[value(h).alias(c) for h, c in HOLDING_HEADERS])


def report_texts(spark: SparkSession, base: str) -> DataFrame:
    """The extracted rows of each report as one text: rows make pages, and pages, each after its marker, the report."""
    words = F.filter(F.transform("cells", strip_ws), lambda c: c != "")
    line = F.when(F.size(words) > 0, F.struct("row_no", "cell_row_id", F.array_join(words, " ").alias("line")))
    pages = read_table(spark, base, "holding_cells").groupBy("doc_id", "page_no").agg(F.array_sort(F.collect_list(line)).alias("lines")) \
        .select("doc_id", "page_no", F.array_join(F.transform("lines", lambda r: r["line"]), "\n").alias("text"))
    text = strip_ws("text")
    return assemble_documents(pages, marker="===== Halaman {n} =====").select(
        "doc_id", "pages", F.length(text).cast("bigint").alias("characters"), text.alias("text"))


def holdings_monitor(spark: SparkSession, base: str) -> DataFrame:
    """Holder entries, exits, purchases and sales between consecutive report dates."""
    return H.holder_changes(H.clean_holdings(read_table(spark, base, "holding_cells")))


def write_holdings_snapshots(spark: SparkSession, base: str, out: str) -> None:
    """Keep each report date's cleaned holdings as a snapshot partition, and the change list."""
    H.clean_holdings(read_table(spark, base, "holding_cells")).write.mode("overwrite") \
        .partitionBy("report_date").parquet(f"{out}/snapshots")
    H.holder_changes(spark.read.parquet(f"{out}/snapshots")).write.mode("overwrite").parquet(f"{out}/changes")
