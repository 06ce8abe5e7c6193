"""Small plan helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach(df: DataFrame, small: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Join per-group (or, with no ``by``, one-row) results back onto ``df``.

    With no group columns both sides get a constant key and the one-row side is
    broadcast, so the plan is a hash join against a single row, not a product.
    """
    if by:
        return df.join(small, list(by), "left")
    return (
        df.withColumn("_one", F.lit(1))
        .join(F.broadcast(small.withColumn("_one", F.lit(1))), "_one", "left")
        .drop("_one")
    )
