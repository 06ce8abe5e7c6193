"""Data-quality checks: rule-based quarantine, table profiles and schema contracts.

Rules are ``(name, failing condition)`` pairs evaluated per row into an array
of failed rule names, so one pass yields both the valid and the rejected rows.
Profiles are one wide aggregate over the table, unpivoted to one row per
column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from niaga.functions.text import col_of, strip_ws
from niaga.operators.common import attach

Rule = tuple[str, Column]


def order_line_rules() -> list[Rule]:
    """Order-line rules in report order; a null price fails both price rules."""
    return [
        ("missing_order", F.col("order_no").isNull()),
        ("missing_sku", F.col("sku").isNull() | (strip_ws("sku") == "")),
        ("missing_quantity", F.col("quantity").isNull()),
        ("invalid_quantity", F.col("quantity") <= 0),
        ("missing_price", F.col("unit_price").isNull()),
        ("invalid_price", F.col("unit_price").isNull() | (F.col("unit_price") <= 0)),
        ("missing_date", F.col("order_time").isNull()),
    ]


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Array of the names of failed rules, in rule order (a null test counts as passed)."""
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]))


def quarantine(df: DataFrame, rules: Sequence[Rule], first_only: bool = False, sep: str = ";") -> DataFrame:
    """Add ``is_valid`` and ``reasons`` (failed rule names joined by ``sep``, '' when none)."""
    failed = failed_rules(rules)
    if first_only:
        failed = F.slice(failed, 1, 1)
    return df.withColumn("_failed", failed).withColumns({
        "is_valid": F.size("_failed") == 0,
        "reasons": F.array_join("_failed", sep),
    }).drop("_failed")


def write_quarantine(checked: DataFrame, path: str) -> dict[str, str]:
    """Write valid rows to ``<path>/valid`` and rejected rows with reasons to ``<path>/rejected``."""
    out = {"valid": f"{path}/valid", "rejected": f"{path}/rejected"}
    checked.filter("is_valid").drop("is_valid", "reasons").write.mode("overwrite").parquet(out["valid"])
    checked.filter("NOT is_valid").drop("is_valid").write.mode("overwrite").parquet(out["rejected"])
    return out


def profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, negatives, distinct non-null values; table-wide duplicate rows and score.

    score = 100 − 100 × null cells ÷ (rows × columns), rounded to 2 dp; 0 when empty.

    Every row is unpivoted into one narrow (column, value as text, null?,
    negative?) row per column, so all per-column counts come from one
    grouped aggregate: distinct values are counted after a first aggregation
    on (column, value), which combines map-side, instead of one expanded copy
    of every row per distinct count.
    """
    cols = df.columns
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)}
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("idx"), col_of(c).cast("string").alias("value"),
                 (col_of(c) < 0 if c in numeric else F.lit(False)).alias("neg"))
        for i, c in enumerate(cols)
    ])).alias("_c")).select("_c.*")
    per_value = cells.groupBy("idx", "value").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.coalesce(F.col("neg"), F.lit(False))).alias("_neg"))
    per_column = per_value.groupBy("idx").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).alias("nulls"),
        F.sum("_neg").alias("negatives"),
        F.count("value").alias("distinct_values"))
    names = df.sparkSession.createDataFrame(list(enumerate(cols)), "idx int, column_name string")
    totals = df.agg(F.count(F.lit(1)).alias("rows"))
    distinct_rows = df.groupBy(*[col_of(c) for c in cols]).agg(F.lit(1).alias("_x")).agg(
        F.count(F.lit(1)).alias("_distinct"))
    table = attach(totals, distinct_rows)
    stats = names.join(per_column, "idx", "left").select(
        "idx", "column_name", F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"))
    null_cells = stats.agg(F.coalesce(F.sum("nulls"), F.lit(0)).alias("_null_cells"))
    table = attach(table, null_cells)
    score = F.when(F.col("rows") == 0, F.lit(0.0)).otherwise(
        F.round(F.lit(100) - F.lit(100) * F.col("_null_cells").cast("decimal(38,10)") / (F.col("rows") * len(cols)), 2)
        .cast("double"))
    return attach(stats, table.select("rows", (F.col("rows") - F.col("_distinct")).alias("duplicate_rows"),
                                      score.alias("score"))).select(
        "column_name", "rows", "nulls", "negatives", "distinct_values", "duplicate_rows", "score")


def schema_findings(df: DataFrame, required: Sequence[str], types: dict[str, str] | None = None) -> list[str]:
    """Names of missing required columns and columns whose type differs (schema only, no data read)."""
    findings = [f"missing:{c}" for c in required if c not in df.columns]
    for c, t in (types or {}).items():
        if c in df.columns and df.schema[c].dataType.simpleString() != t:
            findings.append(f"type:{c}")
    return findings
