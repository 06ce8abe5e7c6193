"""Schema mapping: header clean-up, renames, aliases, conforming, casting and recoding.

Every function takes a DataFrame and returns a DataFrame with a changed
projection only. Names are decided on the driver from the schema (no data is
read), and values are changed by column expressions, so each step is one
``select`` that Catalyst folds into the surrounding plan.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from niaga.functions.text import col_of, strip_ws


def unique_names(names: Sequence[str]) -> list[str]:
    """Names with later repeats suffixed '_2', '_3', ... (skipping names already taken)."""
    taken: set[str] = set()
    out = []
    for n in names:
        name, k = n, 1
        while name in taken:
            k += 1
            name = f"{n}_{k}"
        taken.add(name)
        out.append(name)
    return out


def header_text(name: str, mode: str = "snake") -> str:
    """One header in the chosen style.

    ``snake``: trimmed, lower-cased, every run of non-word characters becomes
    '_', outer '_' removed. ``underscore``: trimmed, lower-cased, whitespace
    runs become '_'. ``collapse``: trimmed, whitespace runs become one space,
    case kept.
    """
    s = name.strip()
    if mode == "snake":
        return re.sub(r"[^\w]+", "_", s.lower()).strip("_")
    if mode == "underscore":
        return re.sub(r"\s+", "_", s.lower())
    if mode == "collapse":
        return re.sub(r"\s+", " ", s)
    raise ValueError(f"unknown header mode {mode!r}")


def normalize_headers(df: DataFrame, mode: str = "snake") -> DataFrame:
    """All column names in one style (see :func:`header_text`); clashing names get suffixes."""
    return df.toDF(*unique_names([header_text(c, mode) or "column" for c in df.columns]))


def map_columns(df: DataFrame, mapping: Mapping[str, str],
                per_source: Mapping[str, Mapping[str, str]] | None = None, source: str | None = None) -> DataFrame:
    """Rename by a global map, then by the map of ``source``; absent names are ignored, others stay."""
    merged = dict(mapping)
    if per_source and source in per_source:
        merged.update(per_source[source])
    return df.withColumnsRenamed({k: v for k, v in merged.items() if k in df.columns and k != v})


def resolve_aliases(df: DataFrame, aliases: Mapping[str, Sequence[str]], substring_fallback: bool = False,
                    keep_sources: bool = False) -> DataFrame:
    """Fill each canonical column from the first of its aliases present (non-null first wins per row).

    Header matching ignores case and outer whitespace. With
    ``substring_fallback`` a canonical column with no exact alias takes every
    header that contains one of its aliases. The alias columns are dropped
    unless ``keep_sources``.
    """
    by_key = {c.strip().lower(): c for c in df.columns}
    picks: dict[str, Column] = {}
    used: set[str] = set()
    for canonical, names in aliases.items():
        found = [by_key[a.strip().lower()] for a in [canonical, *names] if a.strip().lower() in by_key]
        if not found and substring_fallback:
            found = [c for c in df.columns if any(a.strip().lower() in c.strip().lower() for a in names)]
        found = list(dict.fromkeys(found))
        if found:
            picks[canonical] = F.coalesce(*[col_of(c) for c in found]) if len(found) > 1 else col_of(found[0])
            used.update(found)
    rest = [c for c in df.columns if c not in picks and (keep_sources or c not in used)]
    return df.select(*[col_of(c) for c in rest], *[v.alias(k) for k, v in picks.items()])


def conform_schema(df: DataFrame, schema: StructType | Mapping[str, str], defaults: Mapping[str, object] | None = None,
                   keep_meta: bool = False) -> DataFrame:
    """Exactly the declared columns in the declared order and types, absent ones added.

    An added column holds its default from ``defaults`` (else null). With
    ``keep_meta`` columns whose name starts with '_' are kept after them.
    Present columns are cast with ``try_cast`` so text that does not fit
    becomes null instead of failing the job.
    """
    fields = [(f.name, f.dataType.simpleString()) for f in schema.fields] if isinstance(schema, StructType) \
        else list(schema.items())
    defaults = defaults or {}
    cols = []
    for name, dtype in fields:
        if name in df.columns:
            cols.append(col_of(name).try_cast(dtype).alias(name))
        else:
            cols.append(F.lit(defaults.get(name)).cast(dtype).alias(name))
    meta = [col_of(c) for c in df.columns if keep_meta and c.startswith("_") and c not in dict(fields)]
    return df.select(*cols, *meta)


BOOLEAN_WORDS = {
    # Words read as true and false when casting text to a boolean, compared lower-cased and trimmed.
    True: ["true", "1", "yes", "y", "ya", "t"],
    False: ["false", "0", "no", "n", "tidak", "f"],
}


def cast_column(c: Column | str, kind: str, default: object = None) -> Column:
    """Cast to int, float, str, bool, datetime, date or category; failures become ``default``.

    Text is trimmed first. ``category`` stays text (Spark has no categorical
    type; dictionary encoding in Parquet gives the same storage benefit).
    """
    s = strip_ws(col_of(c).cast("string"))
    if kind == "int":
        out = s.try_cast("bigint")
    elif kind == "float":
        out = s.try_cast("double")
    elif kind in ("str", "category"):
        out = s
    elif kind == "bool":
        low = F.lower(s)
        out = F.when(low.isin(BOOLEAN_WORDS[True]), True).when(low.isin(BOOLEAN_WORDS[False]), False)
    elif kind == "datetime":
        out = F.coalesce(s.try_cast("timestamp_ntz"), F.try_to_timestamp(s, F.lit("d/M/y H:m:s")).cast("timestamp_ntz"))
    elif kind == "date":
        out = F.coalesce(s.try_cast("date"), F.try_to_timestamp(s, F.lit("d/M/y")).cast("date"))
    else:
        raise ValueError(f"unknown type {kind!r}")
    return out if default is None else F.coalesce(out, F.lit(default))


# Header keywords that choose a type when no explicit type is given, tried in this order.
TYPE_KEYWORDS = [
    ("datetime", ["tanggal", "date", "time", "waktu"]),
    ("float", ["price", "harga", "amount", "total", "revenue", "cost", "fee", "biaya"]),
    ("int", ["qty", "quantity", "jumlah", "stock", "stok"]),
]


def cast_types(df: DataFrame, types: Mapping[str, str] | None = None, defaults: Mapping[str, object] | None = None,
               by_keyword: bool = False) -> DataFrame:
    """Cast the named columns (absent names are skipped); optionally pick types from header keywords.

    A keyword must be a whole word of the header ('order_date' is a date,
    'updated' is not).
    """
    chosen = dict(types or {})
    if by_keyword:
        for c in df.columns:
            if c in chosen:
                continue
            words_in_name = set(re.split(r"[^0-9a-z]+", c.lower()))
            for kind, words in TYPE_KEYWORDS:
                if words_in_name & set(words):
                    chosen[c] = kind
                    break
    defaults = defaults or {}
    return df.withColumns({c: cast_column(c, k, defaults.get(c)) for c, k in chosen.items() if c in df.columns})


def recode_values(df: DataFrame, column_maps: Mapping[str, Mapping[str, str]],
                  case_insensitive: bool = True) -> DataFrame:
    """Whole-value lookup on trimmed text per column; values not in the map pass through unchanged.

    The map is a literal map expression, evaluated inside generated code; a
    map that no longer fits in a plan (many thousands of entries) belongs in
    a table joined with ``broadcast`` after checking its size.
    """
    out = {}
    for name, mapping in column_maps.items():
        if name not in df.columns:
            continue
        keys = {(k.strip().lower() if case_insensitive else k.strip()): v for k, v in mapping.items()}
        lookup = F.create_map(*[x for k, v in keys.items() for x in (F.lit(k), F.lit(v))])
        key = strip_ws(name)
        key = F.lower(key) if case_insensitive else key
        out[name] = F.coalesce(F.try_element_at(lookup, key), col_of(name))
    return df.withColumns(out)


def split_column(df: DataFrame, source: str, names: Sequence[str], sep: str = " ", max_split: int | None = None,
                 keep_source: bool = True) -> DataFrame:
    """Split ``source`` at literal ``sep`` into the named parts; the last part keeps the remainder.

    ``max_split`` defaults to one fewer than the number of names, so two names
    split at the first separator. Missing parts are null.
    """
    limit = (len(names) - 1 if max_split is None else max_split) + 1
    parts = F.split(col_of(source), re.escape(sep), limit)
    out = df.withColumns({n: F.get(parts, i) for i, n in enumerate(names)})
    return out if keep_source or source in names else out.drop(source)


def merge_columns(df: DataFrame, sources: Sequence[str], name: str, sep: str = " ") -> DataFrame:
    """Concatenate ``sources`` with ``sep``, skipping null and blank parts; nothing left gives null."""
    parts = F.filter(F.array(*[strip_ws(col_of(c).cast("string")) for c in sources]),
                     lambda p: p.isNotNull() & (p != ""))
    return df.withColumn(name, F.when(F.size(parts) > 0, F.array_join(parts, sep)))


def derive_column(df: DataFrame, name: str, expr: Column | str | Callable[[DataFrame], Column]) -> DataFrame:
    """Add ``name`` from a Column, a SQL expression text, or a function of the DataFrame returning a Column.

    A user's ``pandas_udf`` applied to columns is a Column too, so vectorised
    Python logic plugs in here without a row-at-a-time path.
    """
    if callable(expr) and not isinstance(expr, Column):
        expr = expr(df)
    return df.withColumn(name, F.expr(expr) if isinstance(expr, str) else expr)


def union_sources(frames: Sequence[DataFrame], distinct: bool = False) -> DataFrame:
    """Union by column name, filling columns a frame lacks with nulls; optionally drop repeated rows."""
    if not frames:
        raise ValueError("nothing to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.distinct() if distinct else out
