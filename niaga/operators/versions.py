"""Row versions and duplicates: latest version per key, exact repeats, flags.

Choosing the newest version of a key is written as an aggregate of ``max`` over
a struct whose leading fields are the ordering columns. Unlike a window, an
aggregate combines on the map side, so a key holding a third of all rows is
reduced in every task before the shuffle instead of landing in one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from niaga.functions.text import col_of, strip_ws


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest by ``order`` (nulls lowest).

    Remaining columns break exact ties, so the result does not depend on
    partitioning; rows equal in every column collapse into one.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[col_of(c) for c in [*order, *rest]])
    return (
        df.groupBy(*[col_of(k) for k in keys])
        .agg(F.max(packed).alias("_latest"))
        .select(*[col_of(k) for k in keys], *[F.col(f"_latest.`{c}`").alias(c) for c in [*order, *rest]])
        .select(*df.columns)
    )


VERSION_COLUMNS = ("line_id", "ingested_at", "status")


def current_lines(order_lines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current version of every order line.

    Re-exports repeat a ``line_id``; the latest ``ingested_at`` wins, then the
    greatest status (nulls lowest). ``columns`` names the further columns the
    caller reads (all by default); only they are scanned and shuffled, and
    they decide between versions equal in ingest time and status.
    """
    if columns is not None:
        read = {*VERSION_COLUMNS, *columns}
        order_lines = order_lines.select(*[c for c in order_lines.columns if c in read])
    return latest_per_key(order_lines, ["line_id"], ["ingested_at", "status"])


def dedup_exact(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows identical in ``columns`` (all by default); nulls compare equal."""
    return df.dropDuplicates(list(columns) if columns else None)


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                 keep: str = "first") -> DataFrame:
    """Per key keep the first row, the last row, or only rows whose key is unrepeated.

    ``order`` decides which row is first (nulls first, as in an ascending
    sort); the remaining columns break ties, so the choice does not depend on
    partitioning. Absent key columns are ignored; with none left the whole row
    is the key.
    """
    present = [k for k in keys if k in df.columns]
    if not present:
        return dedup_exact(df)
    if keep == "none":
        # Keys that occur once; a null key is a key like any other here.
        once = df.groupBy(*[col_of(k).alias(f"_k{i}") for i, k in enumerate(present)]) \
            .agg(F.count(F.lit(1)).alias("_n")).filter("_n = 1").drop("_n")
        cond = [col_of(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(present)]
        return df.join(once, cond, "left_semi")
    # Aggregate instead of a window so a hot key is reduced on the map side.
    ordering = [F.col(c) if isinstance(c, str) else c for c in order]
    rest = [c for c in df.columns if c not in present]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(ordering)], *[col_of(c) for c in rest])
    pick = F.max(packed) if keep == "last" else F.min(packed)
    return (
        df.groupBy(*[col_of(k) for k in present]).agg(pick.alias("_pick"))
        .select(*[col_of(k) for k in present], *[F.col(f"_pick.`{c}`").alias(c) for c in rest])
        .select(*df.columns)
    )


def flag_first_use(df: DataFrame, key: Column, order_col: str, key_name: str = "dup_key",
                   bucket_width: int = 1 << 20) -> DataFrame:
    """Add the key, its 1-based occurrence in ``order_col`` order and ``is_duplicate``.

    Null keys are never flagged and get no occurrence. ``order_col`` is an
    integer column that is unique per key. A plain window over the key would
    sort every row of a hot key in one task; instead rows are ranked within
    (key, ``order_col`` range) buckets and each bucket is offset by the row
    counts of the key's earlier buckets, taken from a small aggregate. A key
    holding a third of the table is thus spread over many tasks.
    """
    out = df.withColumn(key_name, key).withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_width)))
    keyed = out.filter(F.col(key_name).isNotNull())
    sizes = keyed.groupBy(key_name, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key_name).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    in_bucket = Window.partitionBy(key_name, "_bucket").orderBy(order_col)
    ranked = keyed.withColumn("_rank", F.row_number().over(in_bucket)).join(offsets, [key_name, "_bucket"])
    ranked = ranked.withColumn("occurrence", (F.col("_rank") + F.col("_offset")).cast("int")) \
        .drop("_rank", "_offset")
    unkeyed = out.filter(F.col(key_name).isNull()).withColumn("occurrence", F.lit(None).cast("int"))
    return (
        ranked.unionByName(unkeyed).drop("_bucket")
        .withColumn("is_duplicate", F.coalesce(F.col("occurrence") > 1, F.lit(False)))
    )


def lowered_key(*cols: str) -> Column:
    """Trimmed, lower-cased single or composite key; null when any part is blank."""
    parts = [F.lower(strip_ws(c)) for c in cols]
    blank = None
    for p in parts:
        cond = p.isNull() | (p == "")
        blank = cond if blank is None else (blank | cond)
    joined = parts[0] if len(parts) == 1 else F.concat_ws("\u0001", *parts)
    return F.when(blank, None).otherwise(joined)
