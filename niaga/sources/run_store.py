"""Tables that runs append to, each run as a whole.

A run writes its rows to any number of tables and is then committed by one small row.
Readers see committed runs only, so a run that fails at any write leaves no trace in what
they read, and doing it again neither loses nor repeats a row. Rows carry their ``run_id``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga.sources.tables import read_if_exists


class Run:
    """One run's writes; nothing of it is visible before :meth:`commit`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.id = spark, root, f"run-{uuid.uuid4().hex}"

    def write(self, table: str, rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Write rows to a table, in folders by the columns ``by``, and return them as read back."""
        path = f"{self.root}/{table}/run_id={self.id}"
        rows.write.mode("errorifexists").partitionBy(*by).parquet(path)
        schema = rows.select(*[c for c in rows.columns if c not in by], *by).schema
        return self.spark.read.schema(schema).parquet(path)

    def commit(self) -> None:
        self.spark.createDataFrame([(self.id,)], "run_id string").coalesce(1).write.mode("append").parquet(f"{self.root}/commits")


def committed(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The rows of all committed runs, or None before the first."""
    rows, runs = read_if_exists(spark, f"{root}/{table}"), read_if_exists(spark, f"{root}/commits")
    if rows is None or runs is None:
        return None
    return rows.join(runs, "run_id", "left_semi")
