"""Text expressions shared by the cleaning jobs.

All helpers return ``Column`` expressions, so they stay inside whole-stage
codegen. Spark's ``trim`` removes only spaces, while exported text carries
tabs and newlines too, so whitespace is handled with ``\\s`` regexes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that the exports and forms use for "no value" (compared lower-cased).
EXPORT_NULL_MARKERS = ["", "-", "nan", "n/a"]
FORM_EMPTY_MARKERS = ["", "nan", "none", "null", "n/a", "na", "-", "."]


def col_of(c: Column | str) -> Column:
    return F.col(f"`{c}`") if isinstance(c, str) else c


def utc_time(seconds: Column) -> Column:
    """Unix seconds as UTC wall-clock time, whatever the session's time zone."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def collapse_ws(c: Column | str) -> Column:
    """Trim and turn every inner whitespace run into one space."""
    return F.regexp_replace(strip_ws(c), r"\s+", " ")


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, null when nothing is left."""
    s = strip_ws(c)
    return F.when(s == "", None).otherwise(s)


def null_if_marker(c: Column | str, markers: list[str] = EXPORT_NULL_MARKERS) -> Column:
    """Trimmed text, null when it is blank or one of the ``markers`` (any case)."""
    s = strip_ws(c)
    return F.when(F.lower(s).isin(markers), None).otherwise(s)


def is_empty_value(c: Column | str, markers: list[str] = FORM_EMPTY_MARKERS) -> Column:
    """True for null, blank and placeholder texts such as 'n/a' or '-'."""
    return F.coalesce(F.lower(strip_ws(c)).isin(markers), F.lit(True))


def word_title(c: Column | str) -> Column:
    """Collapse whitespace, then capitalise each space-separated word.

    'CV  arri  SIHSUTO' becomes 'Cv Arri Sihsuto': the first character of
    every word is upper-cased and the rest lower-cased.
    """
    return F.initcap(collapse_ws(c))


def letter_run_title(c: Column | str) -> Column:
    """Title case by runs of letters: "o'neil ab-cd 3x" becomes "O'Neil Ab-Cd 3X".

    Every maximal run of Unicode letters gets an upper-case first letter and a
    lower-case rest; every other character is kept as it is.
    """
    runs = F.regexp_extract_all(col_of(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(col_of(c).isNull(), None).otherwise(F.array_join(fixed, ""))


def header_name(c: Column | str) -> Column:
    """Normalise a header: trimmed, lower-cased, non-word runs to '_', outer '_' removed."""
    s = F.lower(strip_ws(c))
    s = F.regexp_replace(s, r"(?U)[^\w]+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def normalize_header_text(name: str) -> str:
    """Driver-side twin of :func:`header_name` for schema field names."""
    import re

    s = re.sub(r"[^\w]+", "_", name.strip().lower())
    return s.strip("_")


def flatten_lines(c: Column | str) -> Column:
    """Line breaks (and the spaces around them) become one space; null becomes empty text."""
    return F.coalesce(F.regexp_replace(col_of(c), r"\s*[\r\n]+\s*", " "), F.lit(""))


def normalize_tags(c: Column | str) -> Column:
    """Tags trimmed, lower-cased and sorted, repeats kept; a null list becomes an empty list."""
    tags = F.coalesce(col_of(c), F.array().cast("array<string>"))
    return F.array_sort(F.transform(tags, lambda t: F.lower(strip_ws(t))))
