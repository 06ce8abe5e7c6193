"""Row cleaning: defaults for missing values, incomplete-row filters, repairs and text normalising.

All are per-row projections and filters, so they add no shuffle and fuse into
the scan's whole-stage code.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from niaga.functions.keys import MONEY_SUM
from niaga.functions.text import col_of, collapse_ws, letter_run_title, strip_ws

# Defaults the sales cleaners use for missing order-line values.
LINE_DEFAULTS = {"sku": "UNKNOWN_SKU", "quantity": 0, "category": "Unknown", "city": "Unknown",
                 "admin_fee": 0, "cost": 0}


def fill_defaults(df: DataFrame, defaults: Mapping[str, object] = LINE_DEFAULTS) -> DataFrame:
    """Replace nulls per column; columns absent from ``df`` are skipped."""
    out = df
    for name, value in defaults.items():
        if name in df.columns:
            dtype = df.schema[name].dataType
            out = out.withColumn(name, F.coalesce(col_of(name), F.lit(value).cast(dtype)))
    return out


def fill_by_type(df: DataFrame, number: object = 0, text: str = "Unknown") -> DataFrame:
    """Fill numbers with ``number`` and text with ``text``; dates and times stay untouched."""
    fills = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, NumericType):
            fills[f.name] = F.coalesce(col_of(f.name), F.lit(number).cast(f.dataType))
        elif isinstance(f.dataType, StringType):
            fills[f.name] = F.coalesce(col_of(f.name), F.lit(text))
    return df.withColumns(fills)


def non_null_count(columns: Sequence[str]) -> Column:
    return sum((col_of(c).isNotNull().cast("int") for c in columns), F.lit(0))


def drop_missing(df: DataFrame, subset: Sequence[str] = (), how: str = "any",
                 thresh: int | None = None) -> DataFrame:
    """Drop rows with a null in ``subset`` (``how='any'``) or all null (``'all'``).

    ``thresh`` also drops rows with fewer non-null values than that among all columns.
    """
    out = df
    if subset:
        nulls = [col_of(c).isNull() for c in subset]
        if how == "any":
            cond = nulls[0]
            for n in nulls[1:]:
                cond = cond | n
        else:
            cond = nulls[0]
            for n in nulls[1:]:
                cond = cond & n
        out = out.filter(~cond)
    if thresh is not None:
        out = out.filter(non_null_count(df.columns) >= thresh)
    return out


def repair_lines(lines: DataFrame, strict: bool = False, as_of: dt.datetime | None = None,
                 tolerance: str = "0.01") -> DataFrame:
    """Negative quantity and prices → 0; total recomputed when off by more than ``tolerance``.

    Strict mode also drops lines dated after ``as_of`` and lines without a SKU.
    """
    zero_if_neg = lambda c: F.when(col_of(c) < 0, F.lit(0).cast(lines.schema[c].dataType)).otherwise(col_of(c))
    out = lines.withColumns({"quantity": zero_if_neg("quantity"), "unit_price": zero_if_neg("unit_price"),
                             "total_price": zero_if_neg("total_price")})
    expected = (F.col("quantity") * F.col("unit_price")).cast(MONEY_SUM)
    off = F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & (
        F.col("total_price").isNull() | (F.abs(F.col("total_price") - expected) > F.lit(tolerance).cast("decimal(10,4)")))
    out = out.withColumn("repaired", off).withColumn(
        "total_price", F.when(F.col("repaired"), expected).otherwise(F.col("total_price").cast(MONEY_SUM)))
    if strict:
        sku_ok = F.col("sku").isNotNull() & (strip_ws("sku") != "")
        time_ok = F.col("order_time").isNull() | (F.col("order_time") <= F.lit(as_of).cast("timestamp_ntz"))
        out = out.filter(sku_ok & time_ok)
    return out


def clean_product_names(df: DataFrame, name: str = "product_name", sku: str = "sku") -> DataFrame:
    """``name``: whitespace collapsed and title-cased by letter runs; ``sku_clean``: no whitespace, upper case."""
    return df.withColumns({
        "name": letter_run_title(collapse_ws(name)),
        "sku_clean": F.upper(F.regexp_replace(col_of(sku), r"\s+", "")),
    })


def normalize_text(c: Column | str, case: str = "title", replacements: Mapping[str, str] | None = None,
                   remove_special: bool = False) -> Column:
    """Trim, collapse whitespace, literal replacements, optional special-character removal, then case."""
    s = collapse_ws(c)
    for old, new in (replacements or {}).items():
        s = F.replace(s, F.lit(old), F.lit(new))
    if remove_special:
        s = F.regexp_replace(s, r"(?U)[^\w\s-]", "")
    if case == "upper":
        return F.upper(s)
    if case == "lower":
        return F.lower(s)
    if case == "title":
        return letter_run_title(s)
    return s


def impute(df: DataFrame, columns: Sequence[str], strategy: str = "median", by: Sequence[str] = ()) -> DataFrame:
    """Fill nulls with the column's mean, exact median or mode (smallest value on ties), per group of ``by``.

    The statistics come from one aggregate (grouped by ``by`` when given) and
    are joined back; with no groups the one-row result is broadcast.
    """
    from niaga.operators.common import attach

    present = [c for c in columns if c in df.columns]
    if not present:
        return df
    if strategy == "mean":
        stats = [F.avg(col_of(c)).alias(f"_fill_{c}") for c in present]
    elif strategy == "median":
        stats = [F.median(col_of(c)).alias(f"_fill_{c}") for c in present]
    elif strategy == "mode":
        stats = [F.mode(col_of(c), True).alias(f"_fill_{c}") for c in present]
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    table = df.groupBy(*[col_of(b) for b in by]).agg(*stats) if by else df.agg(*stats)
    out = attach(df, table, by)
    filled = {c: F.coalesce(col_of(c), F.col(f"_fill_{c}").cast(df.schema[c].dataType)) for c in present}
    return out.withColumns(filled).drop(*[f"_fill_{c}" for c in present])


class SchemaCheckError(ValueError):
    """A strict cleaning run found missing columns or columns of the wrong type."""


def clean_table(df: DataFrame, config: Mapping[str, object]) -> tuple[DataFrame, list[str]]:
    """A configured cleaning run: rename → check schema → deduplicate → handle missing values → format.

    ``config`` may hold ``rename`` (old → new), ``required`` and ``types``
    with ``strict`` (raise instead of report), ``dedup`` (``keys``, ``order``,
    ``keep``; no keys means whole-row repeats), ``missing`` (``drop_how``,
    ``subset``, ``thresh``, ``fill``, ``fill_by_type``) and ``format``
    (column → ``upper``, ``lower``, ``title`` or ``trim``). Every step is a
    DataFrame transformation, so the whole run is one plan; returns the
    cleaned rows and the schema findings.
    """
    from niaga.operators.quality import schema_findings
    from niaga.operators.schema import map_columns
    from niaga.operators.versions import dedup_by_key, dedup_exact

    out = map_columns(df, dict(config.get("rename", {})))
    findings = schema_findings(out, list(config.get("required", [])), dict(config.get("types", {})))
    if findings and config.get("strict", False):
        raise SchemaCheckError(", ".join(findings))
    dedup = config.get("dedup")
    if dedup is not None:
        keys = list(dedup.get("keys", []))
        out = dedup_by_key(out, keys, list(dedup.get("order", keys)), dedup.get("keep", "first")) if keys \
            else dedup_exact(out)
    missing = dict(config.get("missing", {}))
    if missing.get("subset") or missing.get("thresh") is not None:
        out = drop_missing(out, list(missing.get("subset", [])), missing.get("drop_how", "any"), missing.get("thresh"))
    if missing.get("fill"):
        out = fill_defaults(out, dict(missing["fill"]))
    if missing.get("fill_by_type"):
        out = fill_by_type(out)
    formats = {c: m for c, m in dict(config.get("format", {})).items() if c in out.columns}
    out = out.withColumns({c: normalize_text(c, case=m) for c, m in formats.items()})
    return out, findings


def valid_sales(df: DataFrame, date_col: str = "order_time", quantity: str = "quantity", price: str = "unit_price",
                loose: bool = False, revenue: str = "revenue") -> DataFrame:
    """Sales rows fit for reporting.

    Strict: a missing quantity counts as 1 and a missing price as 0, then
    only dated rows with both above 0 stay. Loose: rows whose ``revenue`` is
    at least 0 stay.
    """
    if loose:
        return df.filter(col_of(revenue) >= 0)
    q = F.coalesce(col_of(quantity), F.lit(1).cast(df.schema[quantity].dataType))
    p = F.coalesce(col_of(price), F.lit(0).cast(df.schema[price].dataType))
    out = df.withColumns({quantity: q, price: p})
    return out.filter(col_of(date_col).isNotNull() & (col_of(quantity) > 0) & (col_of(price) > 0))


def schema_clean(df: DataFrame, rules: Mapping[str, Mapping[str, object]]) -> tuple[DataFrame, DataFrame]:
    """Apply per-column rules and split the rows into clean and quarantined.

    Each rule may set ``strip`` (trim text), ``type`` (as in
    :func:`niaga.operators.schema.cast_column`), ``default`` (fills nulls) and
    ``required`` (a null after the other steps sends the row to quarantine
    with ``missing:<column>`` in ``reasons``). Clean rows hold exactly the
    declared columns, in rule order; a declared column absent from the input
    is null. Both outputs come from one projection.
    """
    from niaga.operators.schema import cast_column

    cols = {}
    for name, rule in rules.items():
        c = col_of(name) if name in df.columns else F.lit(None).cast("string")
        if rule.get("strip") and (name not in df.columns or isinstance(df.schema[name].dataType, StringType)):
            c = strip_ws(c)
        if rule.get("type"):
            c = cast_column(c, str(rule["type"]))
        if rule.get("default") is not None:
            c = F.coalesce(c, F.lit(rule["default"]))
        cols[name] = c.alias(name)
    shaped = df.select(*cols.values())
    missing = [F.when(col_of(n).isNull(), F.lit(f"missing:{n}")) for n, r in rules.items() if r.get("required")]
    reasons = F.array_compact(F.array(*missing)) if missing else F.array().cast("array<string>")
    tagged = shaped.withColumn("reasons", reasons)
    return tagged.filter(F.size("reasons") == 0).drop("reasons"), tagged.filter(F.size("reasons") > 0)
