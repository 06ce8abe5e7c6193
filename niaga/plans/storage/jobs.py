"""Storage jobs over the file catalog: each scan lists every stored file with its hash.

The jobs only plan: no file is moved or deleted. Plans are DataFrames that a
caller writes (see :func:`write_cleanup_plan` and :func:`write_organize_plan`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga.operators import files as FL
from niaga.sources.tables import read_table


def catalog(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "file_catalog")


def duplicate_file_cleanup(spark: SparkSession, base: str) -> DataFrame:
    """In the latest scan, per group of identical non-empty files: keep the oldest, remove the rest."""
    return FL.dedup_plan(FL.latest_scan(catalog(spark, base))).select(
        "group_key", "path", "size_bytes", "modified_at", "action", "wasted_bytes")


def duplicate_waste_summary(spark: SparkSession, base: str) -> DataFrame:
    """Copies, redundant copies and wasted bytes per duplicate group, and overall."""
    return FL.waste_summary(FL.dedup_plan(FL.latest_scan(catalog(spark, base))))


def duplicate_names_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Groups of files with the same lower-cased name and size, outside the removed hash copies."""
    files = FL.latest_scan(catalog(spark, base)).filter(F.col("size_bytes") != 0)
    removed = FL.dedup_plan(files).filter(F.col("action") == FL.REMOVE).select("path")
    rest = files.join(removed, "path", "left_anti").withColumn("name_key", F.lower(FL.file_name("path")))
    groups = FL.duplicate_groups(rest, ["name_key", "size_bytes"]).select("name_key", "size_bytes", "keeper")
    members = rest.join(groups, ["name_key", "size_bytes"])
    action = F.when(F.col("path") == F.col("keeper"), FL.KEEP).otherwise(FL.REMOVE)
    return members.select("path", "name_key", "size_bytes", action.alias("action"))


def catalog_extension_totals(spark: SparkSession, base: str, min_bytes: int = 1024) -> DataFrame:
    """Files and bytes per extension in the latest scan, skipping small, hidden and temporary files."""
    files = FL.latest_scan(catalog(spark, base))
    kept = files.filter((F.col("size_bytes") >= min_bytes) & ~FL.is_ignored_path("path", any_case=False))
    return kept.groupBy(FL.extension("path").alias("extension")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").cast("bigint").alias("bytes"))


def storage_organize_plan(spark: SparkSession, base: str) -> DataFrame:
    """Target folder of every file in the latest scan, flagging target-path collisions."""
    return FL.organize_plan(FL.latest_scan(catalog(spark, base)))


def catalog_changes(spark: SparkSession, base: str) -> DataFrame:
    """Paths created, modified or deleted between the earliest and the latest scan."""
    cat = catalog(spark, base)
    return FL.scan_changes(FL.earliest_scan(cat), FL.latest_scan(cat))


def write_cleanup_plan(spark: SparkSession, base: str, out: str) -> None:
    """Write the keep/remove plan and its waste summary; files themselves are left untouched."""
    duplicate_file_cleanup(spark, base).write.mode("overwrite").parquet(f"{out}/plan")
    FL.waste_summary(spark.read.parquet(f"{out}/plan")).write.mode("overwrite").parquet(f"{out}/waste_summary")


def write_organize_plan(spark: SparkSession, base: str, out: str) -> None:
    """Write the organising plan; nothing is moved."""
    storage_organize_plan(spark, base).write.mode("overwrite").parquet(f"{out}/organize_plan")
