"""Parsing of seller export cells: amounts, quantities and dates as they are typed by hand.

Every parser is a native column expression, so a whole export is parsed in
one projection inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from niaga.functions.text import EXPORT_NULL_MARKERS, col_of, null_if_marker, utc_time

# Canonical fields and the export headers that may hold them, in priority order.
ORDER_KEY_COLUMNS = ["order_id", "invoice", "id"]
PRODUCT_COLUMNS = ["product_name", "product", "name", "nama_produk"]
AMOUNT_COLUMNS = ["price", "total_price", "price_per_item", "harga"]
QUANTITY_COLUMNS = ["quantity", "qty", "items_sold", "jumlah"]
DATE_COLUMNS = ["order_date", "date", "created_at", "tanggal"]

# Marketplaces recognised in export file names.
SOURCES = ["shopee", "tokopedia", "tiktok"]

def cell(c: Column | str) -> Column:
    """Trimmed cell; blank, '-', 'nan' and 'N/A' (any case) are null."""
    return null_if_marker(c, EXPORT_NULL_MARKERS)


def first_cell(columns: list[str]) -> Column:
    return F.coalesce(*[cell(c) for c in columns])


def amount_text(c: Column | str) -> Column:
    """Lower-cased; 'rp', 'idr', 'pcs', whitespace, '.' and ',' removed."""
    return F.regexp_replace(F.lower(col_of(c)), r"rp|idr|pcs|\s|\.|,", "")


def loose_amount(c: Column | str) -> Column:
    """Digits ending in 'k' are thousands ('1.5k' → 15000); otherwise only the digits count; none, or too many for an amount → null."""
    t = amount_text(c)
    digits = F.regexp_replace(t, r"[^0-9]", "")
    value = F.when(t.rlike(r"^[0-9]+k$"), F.try_multiply(F.regexp_replace(t, "k$", "").try_cast("decimal(38,4)"), F.lit(1000))) \
        .when(digits != "", digits.try_cast("decimal(38,4)"))
    return value.try_cast("decimal(38,4)")


def strict_amount_ok(c: Column | str) -> Column:
    """After the amount clean-up only digits remain, optionally ending in 'k'."""
    return F.coalesce(amount_text(F.regexp_replace(col_of(c), r"^\s+|\s+$", "")).rlike(r"^[0-9]+k?$"), F.lit(False))


def strict_amount(c: Column | str) -> Column:
    """The amount of a cell that :func:`strict_amount_ok` accepts, as decimal(38,4); null for any other text or one too long."""
    t = amount_text(c)
    thousands = F.when(t.endswith("k"), 1000).otherwise(1)
    return F.when(t.rlike(r"^[0-9]+k?$"), F.try_multiply(F.rtrim(t, F.lit("k")).try_cast("decimal(38,4)"), thousands)).try_cast("decimal(38,4)")


def _ymd(y: Column, m: Column, d: Column) -> Column:
    return F.try_make_timestamp_ntz(y.cast("int"), m.cast("int"), d.cast("int"), F.lit(0), F.lit(0), F.lit(0)).cast("date")


def export_date(c: Column | str) -> Column:
    """A date from the formats found in exports; impossible dates are null.

    yyyy-MM-dd with an optional time, d/M/yyyy, d/M/yy (69–99 → 19yy, else
    20yy), d-M-yyyy H:mm, d MMM yyyy, or Unix seconds of 9–10 digits.

    Numeric forms are rewritten to y-M-d by a chain of anchored replacements,
    so the cell is read only a few times and the expression stays small when
    the optimizer copies it into a filter; the calendar check is a strict
    parse of the rewritten text.
    """
    s = col_of(c)
    ymd = s
    for pattern, target in [
        (r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T].*)?$", "$1-$2-$3"),
        (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", "$3-$2-$1"),
        (r"^(\d{1,2})/(\d{1,2})/(69|[7-9]\d)$", "19$3-$2-$1"),
        (r"^(\d{1,2})/(\d{1,2})/(\d{2})$", "20$3-$2-$1"),
        (r"^(\d{1,2})-(\d{1,2})-(\d{4}) \d{1,2}:\d{2}$", "$3-$2-$1"),
    ]:
        ymd = F.regexp_replace(ymd, pattern, target)
    numeric = F.when(ymd.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), F.try_to_timestamp(ymd, F.lit("y-M-d")))
    named = F.when(s.rlike(r"^\d{1,2} [A-Za-z]{3} \d{4}$"), F.try_to_timestamp(s, F.lit("d MMM y")))
    unix = F.when(s.rlike(r"^\d{9,10}$"), utc_time(s.cast("bigint")).cast("date"))
    return F.coalesce(unix, F.coalesce(numeric, named).cast("date"))


def plausible_date(c: Column | str) -> Column:
    """Parses as yyyy-MM-dd, d/M/yyyy or d/M/yy (nothing else, no time part)."""
    s = col_of(c)
    g = lambda pat, i: F.regexp_extract(s, pat, i)
    iso = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"
    dmy4 = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
    dmy2 = r"^(\d{1,2})/(\d{1,2})/(\d{2})$"
    yy = g(dmy2, 3).cast("int")
    d = (
        F.when(s.rlike(iso), _ymd(g(iso, 1), g(iso, 2), g(iso, 3)))
        .when(s.rlike(dmy4), _ymd(g(dmy4, 3), g(dmy4, 2), g(dmy4, 1)))
        .when(s.rlike(dmy2), _ymd(F.when(yy >= 69, yy + 1900).otherwise(yy + 2000), g(dmy2, 2), g(dmy2, 1)))
    )
    return d.isNotNull()


def source_of(file_name: Column | str) -> Column:
    """The marketplace named earliest in the lower-cased file name, else 'unknown'."""
    low = F.lower(col_of(file_name))
    found = F.array_compact(F.array(*[
        F.when(F.instr(low, s) > 0, F.struct(F.instr(low, s).alias("pos"), F.lit(s).alias("source"))) for s in SOURCES]))
    return F.coalesce(F.array_min(found)["source"], F.lit("unknown"))


def file_stem(file_name: Column | str) -> Column:
    """File name without its last extension."""
    name = col_of(file_name)
    return F.when(name.contains("."), F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)
