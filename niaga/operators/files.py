"""File-catalog operators: duplicate groups, keeper choice, organising plans and scan diffs.

A catalog row describes one stored file at one scan. Duplicate groups are
found with aggregates keyed by content hash (or name and size): the keeper of
a group is the minimum of a (modified time, path length, path) struct, which
combines on the map side, so even a hash shared by a third of all files never
gathers its rows into one task. The per-group result is then joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from niaga.functions.text import col_of

KEEP = "KEEP"
REMOVE = "REMOVE"

# Target folders by extension: (folder, category, extensions).
FOLDER_RULES = [
    ("raw_transactions", "transactions", [".csv", ".xlsx", ".json"]),
    ("business_docs", "documents", [".pdf", ".txt", ".docx"]),
    ("marketing_assets", "media", [".png", ".jpg", ".jpeg", ".mp4"]),
]
UNCLASSIFIED = ("unclassified", "unclassified")


def file_name(path: Column | str) -> Column:
    """Text after the last '/'."""
    return F.substring_index(col_of(path), "/", -1)


def extension(path: Column | str) -> Column:
    """Lower-cased text from the last '.' of the file name; '' when the name has no dot."""
    name = file_name(path)
    return F.when(name.contains("."), F.lower(F.concat(F.lit("."), F.substring_index(name, ".", -1)))) \
        .otherwise(F.lit(""))


def latest_scan(catalog: DataFrame, scan_col: str = "scan_date") -> DataFrame:
    """Rows of the most recent scan, selected with a scalar subquery."""
    return catalog.filter(F.col(scan_col) == catalog.select(F.max(scan_col)).scalar())


def earliest_scan(catalog: DataFrame, scan_col: str = "scan_date") -> DataFrame:
    return catalog.filter(F.col(scan_col) == catalog.select(F.min(scan_col)).scalar())


def keeper_order() -> Column:
    """Oldest first, then the shortest path, then the smallest path."""
    return F.struct(F.col("modified_at"), F.length("path").alias("plen"), F.col("path"))


def duplicate_groups(files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key shared by two or more files: member count and keeper path."""
    return (
        files.groupBy(*keys).agg(F.count(F.lit(1)).alias("files"), F.min(keeper_order()).alias("_keeper"))
        .filter(F.col("files") >= 2)
        .select(*keys, "files", F.col("_keeper.path").alias("keeper"))
    )


def dedup_plan(files: DataFrame) -> DataFrame:
    """One row per member of a content-hash group with KEEP or REMOVE and the bytes a removal frees."""
    sized = files.filter(F.col("size_bytes") != 0).withColumn("group_key", F.lower("sha256"))
    groups = duplicate_groups(sized, ["group_key"]).select("group_key", "keeper")
    members = sized.join(groups, "group_key")
    action = F.when(F.col("path") == F.col("keeper"), KEEP).otherwise(REMOVE)
    return members.select(
        "group_key", "path", "size_bytes", "modified_at", action.alias("action"),
        F.when(action == REMOVE, F.col("size_bytes")).otherwise(F.lit(0)).cast("bigint").alias("wasted_bytes"))


def waste_summary(plan: DataFrame) -> DataFrame:
    """Per group: files, redundant copies and wasted bytes; then one overall row with a null key.

    The overall row's ``files`` holds the number of groups.
    """
    per_group = plan.groupBy("group_key").agg(
        F.count(F.lit(1)).alias("files"), F.count_if(F.col("action") == REMOVE).alias("redundant"),
        F.sum("wasted_bytes").cast("bigint").alias("wasted_bytes"))
    overall = per_group.agg(
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("redundant"), F.lit(0)).cast("bigint").alias("redundant"),
        F.coalesce(F.sum("wasted_bytes"), F.lit(0)).cast("bigint").alias("wasted_bytes"),
    ).select(F.lit(None).cast("string").alias("group_key"), "files", "redundant", "wasted_bytes")
    return per_group.select("group_key", "files", "redundant", "wasted_bytes").unionByName(overall)


def organize_plan(files: DataFrame, root: str = "/organized") -> DataFrame:
    """Target folder per file from its extension, and whether two files get the same target path."""
    ext = extension("path")
    folder = F.lit(UNCLASSIFIED[0])
    category = F.lit(UNCLASSIFIED[1])
    for name, cat, exts in reversed(FOLDER_RULES):
        folder = F.when(ext.isin(exts), F.lit(name)).otherwise(folder)
        category = F.when(ext.isin(exts), F.lit(cat)).otherwise(category)
    planned = files.select("path", ext.alias("extension"), category.alias("category"),
                           F.concat(F.lit(root + "/"), folder, F.lit("/"), file_name("path")).alias("target_path"))
    clashes = planned.groupBy("target_path").agg(F.count(F.lit(1)).alias("_n")).filter("_n >= 2")
    return planned.join(clashes, "target_path", "left").withColumn("collides", F.col("_n").isNotNull()) \
        .select("path", "extension", "category", "target_path", "collides")


def scan_changes(older: DataFrame, newer: DataFrame) -> DataFrame:
    """CREATED, DELETED and MODIFIED paths between two scans (exact, case-sensitive paths)."""
    o = older.select("path", F.col("size_bytes").alias("old_size"), F.col("modified_at").alias("old_mtime"),
                     F.lit(True).alias("_in_old"))
    n = newer.select("path", F.col("size_bytes").alias("new_size"), F.col("modified_at").alias("new_mtime"),
                     F.lit(True).alias("_in_new"))
    j = o.join(n, "path", "full_outer").fillna(False, ["_in_old", "_in_new"])
    change = (
        F.when(~F.col("_in_old"), "CREATED").when(~F.col("_in_new"), "DELETED")
        .when(~F.col("old_size").eqNullSafe(F.col("new_size")) | ~F.col("old_mtime").eqNullSafe(F.col("new_mtime")),
              "MODIFIED")
    )
    return j.select("path", change.alias("change"), "old_size", "new_size").filter(F.col("change").isNotNull())


def is_ignored_path(path: Column | str, any_case: bool = True) -> Column:
    """Paths a catalog or watcher skips: inside '/.git/', Office lock files ('~$…') and '.tmp' files."""
    name = F.lower(file_name(path)) if any_case else file_name(path)
    return col_of(path).contains("/.git/") | name.startswith("~$") | name.endswith(".tmp")
