"""Scanning a storage tree into a file catalog, with content hashes when asked.

Spark lists the tree and reads file contents on the executors
(``binaryFile``); a catalog without hashes never loads contents, because the
``content`` column is pruned from the scan. The result has the columns of the
file-catalog table, so the catalog, duplicate and change jobs run on it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga.operators.files import extension, file_name, is_ignored_path


def scan_storage(spark: SparkSession, root: str, scan_date: dt.date | None = None, recursive: bool = True,
                 extensions: Sequence[str] | None = None, exclude_folders: Sequence[str] = (),
                 min_bytes: int = 0, skip_temp: bool = True, with_hash: bool = False) -> DataFrame:
    """One row per file under ``root``: ``scan_date, path, name, extension, size_bytes, modified_at``.

    ``extensions`` keeps only those lower-cased extensions ('.csv'); files in
    a folder named in ``exclude_folders`` are skipped, as are files smaller
    than ``min_bytes`` and, with ``skip_temp``, '.git' contents, Office lock
    files and '.tmp' files. ``with_hash`` adds the SHA-256 of the content,
    computed on the executors.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", recursive).load(root)
    path = F.col("path")
    out = files.select(
        F.lit(scan_date or dt.date.today()).alias("scan_date"), path.alias("path"), file_name(path).alias("name"),
        extension(path).alias("extension"), F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        *([F.sha2(F.col("content"), 256).alias("sha256")] if with_hash else []),
    )
    if extensions is not None:
        out = out.filter(F.col("extension").isin([e.lower() for e in extensions]))
    for folder in exclude_folders:
        out = out.filter(~path.contains(f"/{folder.strip('/')}/"))
    if min_bytes:
        out = out.filter(F.col("size_bytes") >= min_bytes)
    if skip_temp:
        out = out.filter(~is_ignored_path(path))
    return out
