"""Run accounting: rows per status, pass/fail gates and before/after counts of a cleaning run.

Each result is a small DataFrame computed by one aggregate over the data, so
an audit costs one pass and can be written next to the run's output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from niaga.functions.text import col_of
from niaga.operators.common import attach


def status_counts(df: DataFrame, column: str = "status", name: str = "rows") -> DataFrame:
    """Rows per value of ``column`` (null included), most frequent first."""
    return df.groupBy(col_of(column)).agg(F.count(F.lit(1)).alias(name)).orderBy(F.col(name).desc(), col_of(column))


def quality_gate(df: DataFrame, critical: Sequence[str] = (), amounts: Sequence[str] = (),
                 dates: Sequence[str] = (), numbers: Sequence[str] = ()) -> DataFrame:
    """One row per check with ``failed`` counts and ``passed``; every check is a count in one aggregate.

    Fails on an empty table, negative ``amounts``, nulls in ``critical``
    columns, and text in ``dates`` or ``numbers`` that does not parse. Other
    nulls and duplicates do not fail the gate.
    """
    checks = [("empty_table", F.when(F.count(F.lit(1)) == 0, 1).otherwise(0))]
    checks += [(f"negative:{c}", F.count_if(col_of(c) < 0)) for c in amounts if c in df.columns]
    checks += [(f"null:{c}", F.count_if(col_of(c).isNull())) for c in critical if c in df.columns]
    checks += [(f"bad_date:{c}", F.count_if(col_of(c).isNotNull() & col_of(c).cast("string").try_cast("date").isNull()))
               for c in dates if c in df.columns]
    checks += [(f"bad_number:{c}", F.count_if(col_of(c).isNotNull() & col_of(c).cast("string").try_cast("double").isNull()))
               for c in numbers if c in df.columns]
    counts = df.agg(*[expr.cast("bigint").alias(f"c{i}") for i, (_, expr) in enumerate(checks)])
    stack = ", ".join(f"'{name}', c{i}" for i, (name, _) in enumerate(checks))
    out = counts.selectExpr(f"stack({len(checks)}, {stack}) as (check, failed)")
    return out.withColumn("passed", F.col("failed") == 0)


def run_audit(before: DataFrame, after: DataFrame, key: str | None = None) -> DataFrame:
    """One row of counts for a cleaning run: rows and columns before and after, and what was dropped.

    With a row ``key`` present on both sides, ``cells_modified`` counts the
    cells of kept rows and shared columns whose value changed (nulls compare
    equal); it needs one join, so leave ``key`` unset when the count is not
    wanted.
    """
    counts = attach(before.agg(F.count(F.lit(1)).alias("rows_in")), after.agg(F.count(F.lit(1)).alias("rows_out")))
    out = counts.select(
        "rows_in", F.lit(len(before.columns)).alias("columns_in"), "rows_out",
        F.lit(len(after.columns)).alias("columns_out"), (F.col("rows_in") - F.col("rows_out")).alias("rows_dropped"),
        F.lit(len([c for c in before.columns if c not in after.columns])).alias("columns_dropped"))
    if key is None:
        return out
    shared = [c for c in before.columns if c in after.columns and c != key]
    b = before.select(col_of(key), *[col_of(c).alias(f"_b{i}") for i, c in enumerate(shared)])
    a = after.select(col_of(key), *[col_of(c).alias(f"_a{i}") for i, c in enumerate(shared)])
    changed = sum((F.when(~F.col(f"_b{i}").eqNullSafe(F.col(f"_a{i}")), 1).otherwise(0) for i in range(len(shared))),
                  F.lit(0))
    cells = b.join(a, key).agg(F.coalesce(F.sum(changed), F.lit(0)).cast("bigint").alias("cells_modified"))
    return attach(out, cells)


def observe_counts(df: DataFrame, name: str, **conditions) -> tuple[DataFrame, Observation]:
    """``df`` with row counts gathered while it is written or otherwise consumed, at no extra pass.

    Returns the observed DataFrame and an ``Observation``; after the action
    that consumes the DataFrame, ``observation.get`` maps ``rows`` and each
    keyword to its count (``valid=F.col("is_valid")`` counts rows where the
    condition holds). Use it to report a run's counts from the write itself.
    """
    observation = Observation(name)
    metrics = [F.count(F.lit(1)).alias("rows"), *[F.count_if(c).alias(k) for k, c in conditions.items()]]
    return df.observe(observation, *metrics), observation
