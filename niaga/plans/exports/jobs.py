"""Seller export-file jobs over the raw export lines (all text, unioned by header name).

Each export file uses one of several header sets; a canonical line takes the
first non-null of the headers that can hold each field. Per-file checks are
single aggregates grouped by file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga.functions import exports as X
from niaga.operators.records import Field, load_records, store_records
from niaga.sources.tables import read_table

DATA_COLUMNS = ["order_id", "invoice", "id", "product_name", "product", "name", "nama_produk", "kategori", "price",
                "total_price", "price_per_item", "harga", "quantity", "qty", "items_sold", "jumlah", "order_date",
                "date", "created_at", "tanggal", "biaya_admin"]


class MergeContractError(ValueError):
    """At least one export file breaks the merge contract."""


def export_rows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "export_rows")


#: The sales table that export lines are loaded into.
SALES_FIELDS = [
    Field("order_id", sources=X.ORDER_KEY_COLUMNS, missing="missing_order_id"),
    Field("product", sources=X.PRODUCT_COLUMNS),
    Field("amount", "decimal(38,4)", X.AMOUNT_COLUMNS, read=X.strict_amount, default=0, bad="bad_amount"),
    Field("quantity", "bigint", X.QUANTITY_COLUMNS, read=X.strict_amount, default=1, bad="bad_quantity"),
    Field("sale_date", "date", X.DATE_COLUMNS, read=X.export_date, missing="missing_date", bad="bad_date"),
]


def _loaded_lines(rows: DataFrame) -> DataFrame:
    return load_records(rows, SALES_FIELDS, ["row_id", "file_name"], X.cell, skip_without=DATA_COLUMNS)


def export_schema_load(spark: SparkSession, base: str) -> DataFrame:
    """Every export line in the declared sales schema, with all reasons why a line does not fit."""
    records = _loaded_lines(export_rows(spark, base))
    return records.select(*[c for c in records.columns if c != "reasons"], (F.col("reasons") == "").alias("is_valid"), "reasons")


def write_schema_load(spark: SparkSession, base: str, store: str) -> dict[str, int]:
    """Load the export lines into ``store``: valid ones as table sales, the others as quarantine; returns both counts."""
    return store_records(_loaded_lines(export_rows(spark, base)), store, "sales")


def canonical_lines(rows: DataFrame) -> DataFrame:
    """Canonical sales lines with parsed amount, quantity, fee and date; only valid lines are kept.

    Cells are cleaned once in a first projection; parsing reads the cleaned
    columns, so each regex runs once per cell.
    """
    used = [*X.ORDER_KEY_COLUMNS, *X.PRODUCT_COLUMNS, *X.AMOUNT_COLUMNS, *X.QUANTITY_COLUMNS, *X.DATE_COLUMNS,
            "kategori", "biaya_admin"]
    cells = rows.select("row_id", "file_name", *[X.cell(c).alias(c) for c in used])
    first = lambda cols: F.coalesce(*[F.col(c) for c in cols])
    picked = cells.select(
        "row_id", "file_name", first(X.ORDER_KEY_COLUMNS).alias("order_id"),
        first(X.PRODUCT_COLUMNS).alias("product"), F.col("kategori").alias("category"),
        first(X.AMOUNT_COLUMNS).alias("_amount"), first(X.QUANTITY_COLUMNS).alias("_qty"),
        F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(c)) for c in X.AMOUNT_COLUMNS]).alias("_amount_from"),
        F.col("biaya_admin").alias("_fee"), first(X.DATE_COLUMNS).alias("_date"),
    )
    lines = picked.select(
        "row_id", "file_name", "order_id", "product", "category",
        F.coalesce(X.loose_amount("_amount"), F.lit(0).cast("decimal(38,4)")).alias("amount"),
        F.coalesce(X.loose_amount("_qty").try_cast("bigint"), F.lit(1).cast("bigint")).alias("quantity"),
        "_amount_from", X.loose_amount("_fee").alias("fee"), X.export_date("_date").alias("order_date"),
    )
    # A one-element inline keeps the validity filter above the parse: pushed
    # below it, the filter would carry its own copy of every parser, run each
    # of them twice and overflow the generated code of the stage.
    lines = lines.select(F.inline(F.array(F.struct(*lines.columns))))
    revenue = F.when(F.col("_amount_from") == "total_price", F.col("amount")) \
        .otherwise(F.col("amount") * F.col("quantity")).cast("decimal(38,4)")
    return (
        lines.withColumn("revenue", revenue)
        .filter(F.col("order_date").isNotNull() & (F.col("quantity") > 0) & (F.col("amount") > 0))
        .select("row_id", "file_name", "order_id", "product", "category", "amount", "quantity", "revenue", "fee",
                "order_date")
    )


def export_canonical_lines(spark: SparkSession, base: str) -> DataFrame:
    """Valid canonical sales lines of every export file (no deduplication)."""
    return canonical_lines(export_rows(spark, base))


def export_source_labels(spark: SparkSession, base: str) -> DataFrame:
    """Each export file with its stem, marketplace source and line count."""
    return export_rows(spark, base).groupBy("file_name").agg(F.count(F.lit(1)).alias("lines")).select(
        "file_name", X.file_stem("file_name").alias("stem"), X.source_of("file_name").alias("source"), "lines")


CONTRACT_CHECKS = [
    ("missing_order_key", X.ORDER_KEY_COLUMNS),
    ("missing_product", X.PRODUCT_COLUMNS),
    ("missing_amount", X.AMOUNT_COLUMNS),
    ("missing_quantity", X.QUANTITY_COLUMNS),
    ("missing_date", X.DATE_COLUMNS),
]


def contract_report(rows: DataFrame) -> DataFrame:
    """Per file: lines, whether it passes the merge contract and the first failing check."""
    present = [F.count_if(X.first_cell(cols).isNotNull()).alias(name) for name, cols in CONTRACT_CHECKS]
    def bad(cols):
        failing = F.lit(False)
        for c in cols:
            failing = failing | (X.cell(c).isNotNull() & ~X.strict_amount_ok(X.cell(c)))
        return F.count_if(failing)

    agg = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), *present,
        bad(X.AMOUNT_COLUMNS).alias("bad_amount"), bad(X.QUANTITY_COLUMNS).alias("bad_quantity"))
    reason = F.lit(None).cast("string")
    for name in ["bad_quantity", "bad_amount"]:
        reason = F.when(F.col(name) > 0, F.lit(name)).otherwise(reason)
    for name, _ in reversed(CONTRACT_CHECKS):
        reason = F.when(F.col(name) == 0, F.lit(name)).otherwise(reason)
    return agg.select("file_name", "lines", reason.isNull().alias("passed"), reason.alias("reason"))


def export_contract_merge(spark: SparkSession, base: str) -> DataFrame:
    """The merge-contract verdict of every export file."""
    return contract_report(export_rows(spark, base))


def write_contract_merge(spark: SparkSession, base: str, out: str) -> dict:
    """Merge all export files into one table by column name, only if every file passes.

    Raises :class:`MergeContractError` and writes nothing when a file fails;
    otherwise writes ``merged`` and a one-row ``merge_report`` with the input
    files and rows.
    """
    rows = export_rows(spark, base)
    report_rows = contract_report(rows)
    verdict = report_rows.agg(
        F.count(F.lit(1)).alias("files"), F.sum("lines").alias("rows"), F.count_if(~F.col("passed")).alias("failed"),
    ).first()
    if verdict["failed"]:
        # Name at most twenty failing files; the full list is the contract report itself.
        named = report_rows.filter(~F.col("passed")).orderBy("file_name").limit(20) \
            .select(F.concat_ws(": ", "file_name", "reason").alias("f")).collect()
        raise MergeContractError(f"{verdict['failed']} file(s) fail the merge contract: {[r.f for r in named]}")
    rows.select("row_id", "file_name", "line_no", *DATA_COLUMNS).write.mode("overwrite").parquet(f"{out}/merged")
    report = {"files": verdict["files"], "rows": verdict["rows"]}
    spark.createDataFrame([report]).write.mode("overwrite").parquet(f"{out}/merge_report")
    return report


def plausibility(rows: DataFrame) -> DataFrame:
    """Per source: date share, revenue and product variety with a pass/warn/fail verdict."""
    nb = lambda cols: F.coalesce(*[F.when(F.regexp_replace(F.col(c), r"^\s+|\s+$", "") != "",
                                          F.regexp_replace(F.col(c), r"^\s+|\s+$", "")) for c in cols])
    date_text = nb(X.DATE_COLUMNS)
    digits = F.regexp_replace(nb(X.AMOUNT_COLUMNS), r"[^0-9]", "")
    amount = F.when(digits != "", digits.try_cast("decimal(38,4)"))
    product = F.lower(nb(X.PRODUCT_COLUMNS))
    agg = rows.groupBy(X.source_of("file_name").alias("source")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(X.plausible_date(date_text), F.lit(False))).alias("_dated"),
        F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,4)").alias("revenue"),
        F.count_distinct(product).alias("_products"))
    share = (F.col("_dated") / F.col("rows")).cast("double")
    variety = (F.col("_products") / F.col("rows")).cast("double")
    verdict = F.when((share < 0.3) | (F.col("revenue") <= 0), "fail").when((share < 0.6) | (variety < 0.01), "warn") \
        .otherwise("pass")
    return agg.select("source", "rows", share.alias("date_share"), "revenue", variety.alias("variety"),
                      verdict.alias("verdict"))


def export_plausibility(spark: SparkSession, base: str) -> DataFrame:
    """Plausibility verdict of each export source."""
    return plausibility(export_rows(spark, base))


# Words in the headers of the known export formats that tell a column's role.
ROLE_WORDS = {
    "date": ["date", "created", "tanggal"],
    "product": ["product", "produk", "name", "nama"],
    "price": ["price", "harga"],
    "quantity": ["quantity", "qty", "sold", "jumlah"],
    "revenue": ["total", "revenue"],
}
DATE_CELL = r"^(\d{4}-\d{1,2}-\d{1,2}.*|\d{1,2}[/-]\d{1,2}[/-]\d{2,4}.*|\d{1,2} [a-z]{3} \d{4}|\d{9,10})$"
AMOUNT_CELL = r"^(rp|idr)?\s*\d[\d.,]*\s*(k|pcs)?$"


def column_roles(rows: DataFrame, columns: list[str], manual: dict[str, str] | None = None) -> DataFrame:
    """Per file and role, the header that most likely holds it, from header words and cell values.

    A file's headers are the columns with a value in at least one of its lines.
    A header scores twice the length of the longest word of the role in its
    name; the best score wins, ties going to the earlier header. The cells must
    fit as well: at least half of the filled ones look like dates for a date
    and like amounts for a price, quantity or revenue, while a product is
    mostly neither. ``manual`` maps a role to a header and wins whenever the
    file has that header.
    """
    manual = manual or {}
    cells = rows.select("file_name", F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(c).alias("header"), F.col(c).alias("cell"))
        for i, c in enumerate(columns)])).alias("c")).select("file_name", "c.*").filter(F.col("cell").isNotNull())
    cells = cells.withColumn("cell", F.lower(X.cell("cell")))
    half = F.count("cell") / 2
    headers = cells.groupBy("file_name", "pos", "header").agg(
        (F.count("cell") > 0).alias("filled"),
        (F.count_if(F.col("cell").rlike(DATE_CELL)) >= half).alias("dates"),
        (F.count_if(F.col("cell").rlike(AMOUNT_CELL)) >= half).alias("amounts"))

    def candidate(role: str, words: list[str]):
        fits = {"date": F.col("dates"), "product": ~F.col("dates") & ~F.col("amounts")}.get(role, F.col("amounts"))
        found = F.array_intersect(F.split(F.lower("header"), r"[\s_]+"), F.array(*[F.lit(w) for w in words]))
        score = 2 * F.array_max(F.transform(found, F.length))
        return F.struct(
            F.lit(role).alias("role"), (F.col("header") == F.lit(manual.get(role, ""))).alias("manual"),
            F.when(F.col("filled") & fits, F.coalesce(score, F.lit(0))).otherwise(0).alias("score"))

    scored = headers.select("file_name", "pos", "header", F.inline(F.array(
        *[candidate(role, words) for role, words in ROLE_WORDS.items()])))
    best = scored.filter((F.col("score") > 0) | F.col("manual")).groupBy("file_name", "role").agg(
        F.max(F.struct("manual", "score", (-F.col("pos")).alias("p"), "header")).alias("b"))
    return best.select("file_name", "role", F.col("b.header").alias("header"), F.col("b.score").alias("score"),
                       F.when(F.col("b.manual"), "manual").otherwise("keywords").alias("decided_by"))


def infer_column_roles(spark: SparkSession, base: str, manual: dict[str, str] | None = None) -> DataFrame:
    """Which header of each export file holds the date, product, price, quantity and revenue.

    ``manual`` fixes the header of a role for the files that have it.
    """
    return column_roles(export_rows(spark, base), DATA_COLUMNS, manual)


def seller_report_tables(rows: DataFrame, client: str = "client") -> dict[str, DataFrame]:
    """The report tables of one client's export files: lines, period metrics, products and insights."""
    from niaga.operators import sales as S
    from niaga.operators import trends as T

    lines = canonical_lines(rows).dropDuplicates(["file_name", "order_id", "product", "amount", "quantity",
                                                  "order_date"])
    lines = lines.withColumns({
        "client": F.lit(client), "source": X.source_of("file_name"), "day": F.col("order_date"),
        "month": F.trunc("order_date", "month"), "sku_key": F.upper(F.col("product")),
    })
    # Every line counts in its day, week and month, so that the lines are parsed and de-duplicated once.
    periods = {"day": F.col("day"), "week": F.date_trunc("week", "day").cast("date"), "month": F.col("month")}
    stacked = lines.select("source", "order_id", "revenue", "quantity", F.inline(F.array(*[
        F.struct(F.lit(grain).alias("grain"), period.alias("period")) for grain, period in periods.items()])))
    metrics = stacked.groupBy("grain", "period", "source").agg(
        F.sum("revenue").cast("decimal(38,4)").alias("gmv"), F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").alias("units"),
    ).withColumn("aov", (F.col("gmv") / F.when(F.col("orders") > 0, F.col("orders"))).cast("decimal(38,4)"))
    products = lines.groupBy("product").agg(F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
                                            F.sum("quantity").alias("quantity"))
    daily = lines.groupBy("day").agg(F.sum("revenue").cast("decimal(38,4)").alias("revenue"))
    insights = T.revenue_alerts(daily).select("alert_type", "day", "metric", "value")
    return {"lines": lines, "period_metrics": metrics.withColumn("client", F.lit(client)),
            "products": products.withColumn("client", F.lit(client)),
            "insights": insights.withColumn("client", F.lit(client))}


def seller_sales_report(spark: SparkSession, base: str, client: str = "client") -> DataFrame:
    """Period metrics (day, Monday week, month) per export source of a client's valid, de-duplicated lines."""
    return seller_report_tables(export_rows(spark, base), client)["period_metrics"]


def write_seller_report(spark: SparkSession, rows: DataFrame, client: str, out: str) -> None:
    """Write every report table of one client under ``out/<table>/client=<client>``."""
    for name, table in seller_report_tables(rows, client).items():
        table.drop("client").write.mode("overwrite").parquet(f"{out}/{name}/client={client}")


# Columns that identify a repeated canonical line within a file in a seller report run.
LINE_IDENTITY = ["file_name", "order_id", "product", "amount", "quantity", "order_date"]


def export_run_audit(spark: SparkSession, base: str) -> DataFrame:
    """Counts of one export cleaning run: files, lines in, valid and invalid lines, repeats dropped, lines kept."""
    from niaga.operators.common import attach

    rows = export_rows(spark, base)
    valid = canonical_lines(rows)
    counts = rows.agg(F.count_distinct("file_name").alias("files"), F.count(F.lit(1)).alias("rows_in"))
    kept = valid.select(*LINE_IDENTITY).distinct().agg(F.count(F.lit(1)).alias("lines_kept"))
    out = attach(attach(counts, valid.agg(F.count(F.lit(1)).alias("valid_lines"))), kept)
    return out.select("files", "rows_in", "valid_lines", (F.col("rows_in") - F.col("valid_lines")).alias("invalid_lines"),
                      (F.col("valid_lines") - F.col("lines_kept")).alias("repeated_lines"), "lines_kept")
