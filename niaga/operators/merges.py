"""Merging tables: lookups, appends of new keys, keyed upserts and date-range slices.

All are joins or filters that Spark plans itself: a lookup table is joined
with a plain equi-join and adaptive execution broadcasts it when its measured
size is small, so a product list of any size is handled without a guess.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from niaga.functions.text import col_of, strip_ws
from niaga.operators.versions import latest_per_key


def enrich_with_products(sales: DataFrame, products: DataFrame, key: str | Sequence[str] = "product_id") -> DataFrame:
    """Sales rows with the product columns joined on ``key`` (left join) and ``has_product``.

    ``key`` is one column or several. Count the rows without a product with
    ``count_if(~has_product)``; product rows repeating a key multiply the
    sales rows, as a left join does. Sales without a key match nothing; they are
    spread over all tasks by a hash of the row, as they may be many.
    """
    keys = [key] if isinstance(key, str) else list(key)
    extra = [c for c in products.columns if c not in keys and c not in sales.columns]
    right = products.select(*[col_of(k) for k in keys], *[col_of(c) for c in extra]) \
        .withColumns({"has_product": F.lit(True), "_spread": F.lit(0).cast("bigint")})
    plain = [c for c, kind in sales.dtypes if not kind.startswith(("map", "array", "struct"))]
    no_key = reduce(Column.__or__, [col_of(k).isNull() for k in keys])
    spread = F.when(no_key, F.xxhash64(*plain)).otherwise(F.lit(0).cast("bigint"))
    out = sales.withColumn("_spread", spread).join(right, [*keys, "_spread"], "left").drop("_spread")
    return out.withColumn("has_product", F.coalesce(F.col("has_product"), F.lit(False)))


def _lower_key(c: str) -> Column:
    return F.lower(strip_ws(col_of(c).cast("string")))


def new_key_rows(stored: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """Rows of ``batch`` whose trimmed, lower-cased key is not stored yet; repeats within the batch stay."""
    if stored is None:
        return batch
    known = stored.select(_lower_key(key).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    return batch.withColumn("_k", _lower_key(key)).join(known, "_k", "left_anti").drop("_k")


def upsert_rows(stored: DataFrame, incoming: DataFrame, keys: Sequence[str], order: Sequence[str],
                delete_when: Column | None = None) -> DataFrame:
    """The table after applying ``incoming``: matched keys take the incoming values, others are inserted.

    Within ``incoming`` the last row per key by ``order`` wins. Only the
    columns that ``incoming`` supplies replace stored values; the others keep
    what was stored. ``delete_when`` drops rows it is true for (null keeps
    the row). The result is a new table to write as a new version.
    """
    latest = latest_per_key(incoming, list(keys), list(order))
    supplied = [c for c in incoming.columns if c not in keys]
    s = stored.select(*[col_of(k) for k in keys], *[col_of(c).alias(f"_s_{c}") for c in stored.columns if c not in keys],
                      F.lit(True).alias("_stored"))
    i = latest.select(*[col_of(k) for k in keys], *[col_of(c).alias(f"_i_{c}") for c in supplied],
                      F.lit(True).alias("_incoming"))
    both = s.join(i, list(keys), "full")
    cols = [col_of(k) for k in keys]
    for c in stored.columns:
        if c in keys:
            continue
        if c in supplied:
            cols.append(F.when(F.col("_incoming"), F.col(f"_i_{c}")).otherwise(F.col(f"_s_{c}")).alias(c))
        else:
            cols.append(F.col(f"_s_{c}").alias(c))
    for c in supplied:
        if c not in stored.columns:
            cols.append(F.col(f"_i_{c}").alias(c))
    out = both.select(*cols)
    if delete_when is not None:
        out = out.filter(~F.coalesce(delete_when, F.lit(False)))
    return out


def date_range(df: DataFrame, column: str, start: dt.datetime | dt.date | str, end: dt.datetime | dt.date | str,
               sources: Sequence[str] | None = None, source_col: str = "source") -> DataFrame:
    """Rows with ``column`` between ``start`` and ``end``, both inclusive; optionally only some sources.

    A plain comparison on the column, so Parquet scans skip row groups
    outside the range.
    """
    out = df.filter(col_of(column).between(F.lit(start), F.lit(end)))
    if sources is not None:
        out = out.filter(col_of(source_col).isin(list(sources)))
    return out
