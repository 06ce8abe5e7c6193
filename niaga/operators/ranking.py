"""Global ranks, running totals and exact medians without a single-task window.

A window with no ``partitionBy`` sorts everything in one task. These helpers
instead range-partition by the full sort order (a total order, so even a hot
leading value is split across tasks), number rows inside each range, and add
per-range offsets computed from a table with one row per range. The ranged
table is checkpointed to the shared folder first, so the range boundaries are
fixed once and both uses of it see the same rows in the same ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from niaga.operators.common import attach
from niaga.session import shared_dir


def _sort_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def running_totals(df: DataFrame, order: Sequence[Column | str], sums: Sequence[str] = (),
                   rank_col: str = "global_rank", partitions: int | None = None) -> DataFrame:
    """Add a 1-based global position by ``order`` and inclusive running sums.

    ``order`` must be a total order (end it with a unique key). Each column in
    ``sums`` gets a ``cum_<name>`` running sum up to and including the row.
    """
    spark = df.sparkSession
    shared_dir(spark)
    cols = _sort_cols(order)
    # Without a number, adaptive execution merges the ranges of a small table.
    split = [partitions, *cols] if partitions else cols
    ranged = (
        df.repartitionByRange(*split)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local_w = Window.partitionBy("_pid").orderBy(*cols).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local_rank", F.row_number().over(Window.partitionBy("_pid").orderBy(*cols)))
    for s in sums:
        local = local.withColumn(f"_local_{s}", F.sum(s).over(local_w))
    per_range = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), *[F.sum(s).alias(f"_s_{s}") for s in sums])
    # One row per range: the offsets table is bounded by the partition count.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_s_{s}").over(before), F.lit(0)).alias(f"_off_{s}") for s in sums],
    )
    out = local.join(F.broadcast(offsets), "_pid")
    out = out.withColumn(rank_col, (F.col("_off_n") + F.col("_local_rank")).cast("int"))
    for s in sums:
        out = out.withColumn(f"cum_{s}", F.col(f"_off_{s}") + F.col(f"_local_{s}"))
    drop = ["_pid", "_local_rank", "_off_n", *[f"_local_{s}" for s in sums], *[f"_off_{s}" for s in sums]]
    return out.drop(*drop)


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], previous: str = "previous") -> DataFrame:
    """Rows that have a predecessor of the same ``keys`` in ``order``, with its ``values`` as the struct ``previous``.

    ``keys`` and ``order`` together must be a total order without null keys. The rows are dealt
    into ranges of it, so one key with very many rows spreads over tasks; each range
    hands its last row on to the next one.
    """
    spark = df.sparkSession
    shared_dir(spark)
    cols = _sort_cols([*keys, *order])
    ranged = df.repartitionByRange(*cols).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    row = F.struct(*keys, *values)
    in_order = Window.partitionBy("_pid").orderBy(*cols)
    # One row per range: its last row, seen by the next range that has rows.
    lasts = ranged.groupBy("_pid").agg(F.max_by(row, F.struct(*keys, *order)).alias("_last"))
    handed = lasts.select("_pid", F.lag("_last").over(Window.orderBy("_pid")).alias("_handed"))
    found = ranged.withColumn("_before", F.lag(row).over(in_order)).join(F.broadcast(handed), "_pid") \
        .withColumn("_before", F.coalesce("_before", "_handed"))
    same = F.lit(True)
    for k in keys:
        same = same & (F.col(f"_before.{k}") == F.col(k))
    return found.filter(same).withColumn(previous, F.struct(*[F.col(f"_before.{v}") for v in values])).drop("_pid", "_before", "_handed")


def global_rank(df: DataFrame, order: Sequence[Column | str], rank_col: str = "rank") -> DataFrame:
    """1-based position of every row in ``order`` (a total order)."""
    return running_totals(df, order, (), rank_col)


def exact_median(df: DataFrame, value: str, by: Sequence[str] = (), alias: str = "median") -> DataFrame:
    """Exact median of ``value`` per group: mean of the two middle values for an even count.

    Values are first counted per (group, value), then positioned with
    :func:`running_totals`; no group is ever gathered into one task.
    """
    freq = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*by, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    )
    ranked = running_totals(freq, [*by, "_v"], ["_c"])
    bounds = ranked.groupBy(*by).agg(
        F.min(F.col("cum__c") - F.col("_c")).alias("_start"), F.sum("_c").alias("_total"))
    pos = attach(ranked, bounds, by)
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.floor(F.col("_total") / 2) + 1
    first = F.col("cum__c") - F.col("_c") - F.col("_start") + 1
    last = F.col("cum__c") - F.col("_start")
    picked = pos.select(
        *by,
        F.when((first <= lo) & (lo <= last), F.col("_v")).alias("_lo"),
        F.when((first <= hi) & (hi <= last), F.col("_v")).alias("_hi"),
    )
    return picked.groupBy(*by).agg(
        ((F.max("_lo") + F.max("_hi")) / 2).alias(alias))
