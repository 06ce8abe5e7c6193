"""Writing job results: CSV and JSON Lines exports, versioned datasets and named report tables.

Every writer is one distributed write; nothing is collected. One output per
source is one folder per source (``partitionBy``), and a row cap per file is
``maxRecordsPerFile``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga.sources.tables import read_if_exists


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", sep: str = ",", encoding: str = "UTF-8",
              by: Sequence[str] = (), max_rows_per_file: int | None = None) -> None:
    """CSV with a header; ``by`` writes one folder per value, ``max_rows_per_file`` caps each file."""
    writer = df.write.mode(mode).option("header", True).option("sep", sep).option("encoding", encoding)
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    if by:
        writer = writer.partitionBy(*by)
    writer.csv(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite", by: Sequence[str] = ()) -> None:
    """JSON Lines, one folder per value of ``by`` (for example run id and platform)."""
    writer = df.write.mode(mode)
    if by:
        writer = writer.partitionBy(*by)
    writer.json(path)


def write_versioned(df: DataFrame, root: str, run_date: dt.date | None = None) -> int:
    """Append ``df`` as the next version of the day under ``root``; returns the version number.

    Data lands in ``root/run_date=<day>/version=<n>``, n being one more than the
    versions of that day already there, so earlier outputs are never
    overwritten. An empty input raises instead of writing an empty version.
    The version is taken from the table itself, so two writers of one dataset
    on the same day must be run one after the other.
    """
    if df.isEmpty():
        raise ValueError("dataset is empty; nothing to save")
    day = run_date or dt.date.today()
    spark: SparkSession = df.sparkSession
    existing = read_if_exists(spark, root)
    version = 1
    if existing is not None:
        top = existing.filter(F.col("run_date") == F.lit(day)).agg(F.max("version")).first()[0]
        version = (top or 0) + 1
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/run_date={day.isoformat()}/version={version}")
    return version


def write_report_tables(tables: Mapping[str, DataFrame], root: str, mode: str = "overwrite") -> list[str]:
    """Each named table of a report as its own Parquet table under ``root``; returns the paths.

    Tables that share an input should be built from a persisted or written
    copy of it, so the input is read once for the whole report.
    """
    paths = []
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        df.write.mode(mode).parquet(path)
        paths.append(path)
    return paths
