"""Reading seller files: single CSV exports, folders of exports and configured source lists.

Files are read by Spark's CSV source on the executors. Only small, bounded
facts come to the driver: a few leading lines to sniff a delimiter, and one
header line per file so files with different header sets can be read each
with its own header and aligned by column name.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from niaga.functions.exports import source_of
from niaga.operators.schema import union_sources

# Delimiters considered when sniffing, in order of preference on ties.
DELIMITERS = [",", ";", "\t", "|"]
SNIFF_LINES = 20
BOM = "\ufeff"


def sniff_delimiter(lines: Sequence[str]) -> str:
    """The delimiter that splits the sample lines into the same, largest number of fields.

    Text inside double quotes is left out of the count, so a quoted '150,000'
    in a semicolon file does not vote for the comma.
    """
    import re

    bare = [re.sub(r'"[^"]*"', "", line) for line in lines if line.strip("\r\n")]
    best, best_score = ",", (-1, -1)
    for d in DELIMITERS:
        counts = [line.count(d) for line in bare]
        if not counts or max(counts) == 0:
            continue
        steady = sum(1 for c in counts if c == counts[0])
        score = (steady, counts[0])
        if score > best_score:
            best, best_score = d, score
    return best


def _prefix(spark: SparkSession, path: str, encoding: str) -> list[str]:
    rows = spark.read.option("encoding", encoding).text(path).limit(SNIFF_LINES).collect()
    return [r.value for r in rows]


def _strip_bom(df: DataFrame) -> DataFrame:
    first = df.columns[0] if df.columns else None
    if first and first.startswith(BOM):
        return df.withColumnRenamed(first, first.lstrip(BOM))
    return df


def read_csv(spark: SparkSession, path: str, sep: str | None = None, encoding: str = "UTF-8",
             header: bool = True, missing: str = "skip") -> DataFrame | None:
    """One CSV file (or a glob of files with the same header) as all-text columns.

    ``sep=None`` sniffs the delimiter from the first lines. A byte-order mark
    is dropped from the first header. When UTF-8 decoding meets invalid bytes
    anywhere in the file, the file is read as Latin-1. A
    missing or empty file gives None, or raises when ``missing='raise'``.
    """
    try:
        sample = _prefix(spark, path, encoding)
    except AnalysisException:
        if missing == "raise":
            raise
        return None
    if not sample:
        if missing == "raise":
            raise ValueError(f"{path} is empty")
        return None
    if encoding.upper().replace("-", "") == "UTF8" and not spark.read.text(path).where(~F.is_valid_utf8("value")).isEmpty():
        encoding = "ISO-8859-1"
        sample = _prefix(spark, path, encoding)
    delimiter = sep or sniff_delimiter(sample)
    df = (
        spark.read.option("header", header).option("sep", delimiter).option("encoding", encoding)
        .option("multiLine", False).option("inferSchema", False).csv(path)
    )
    return _strip_bom(df)


def _file_headers(spark: SparkSession, folder: str, pattern: str, encoding: str) -> dict[str, str]:
    """First line of every matching file, read from the split that starts each file."""
    lines = (
        spark.read.option("encoding", encoding).option("pathGlobFilter", pattern).text(folder)
        .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("pos"), "value")
        .filter(F.col("block") == 0)
    )
    firsts = lines.groupBy("path").agg(F.min_by("value", "pos").alias("header"))
    return {unquote(r.path): r.header.lstrip(BOM) for r in firsts.collect()}


def with_line_numbers(df: DataFrame, file_col: str = "file_path", name: str = "line_no") -> DataFrame:
    """Number the rows of each file 1, 2, ... in file order, without sorting a whole file in one task.

    Rows keep their order inside each input split, and
    ``monotonically_increasing_id`` is consecutive inside a task, so a row's
    place in its split is its id minus the split's smallest id. A small table
    of per-split counts (one row per split) gives each split its offset
    within the file. It is written to the session's shared folder, so Spark
    knows its size and broadcasts it while it is below
    ``spark.sql.autoBroadcastJoinThreshold``; then the rows are numbered
    without shuffling them.
    """
    from niaga.session import run_dir

    spark = df.sparkSession
    tagged = df.withColumn("_block", F.col("_metadata.file_block_start")).withColumn("_pos", F.monotonically_increasing_id())
    splits = tagged.groupBy(file_col, "_block").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(file_col).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    path = run_dir(spark, "line-offsets")
    offsets.select(file_col, "_block", "_first", "_offset").write.parquet(path)
    out = tagged.join(spark.read.parquet(path), [file_col, "_block"])
    out = out.withColumn(name, F.col("_offset") + F.col("_pos") - F.col("_first") + 1)
    return out.drop("_block", "_pos", "_first", "_offset")


def read_csv_folder(spark: SparkSession, folder: str, pattern: str = "*.csv", sep: str = ",",
                    encoding: str = "UTF-8", line_numbers: bool = True, same_header: bool = False) -> DataFrame:
    """Every CSV in ``folder`` as all-text columns aligned by header name.

    Files are grouped by their header line and each group is read with its own
    header, then the groups are unioned by column name (columns a file lacks
    are null). Finding the headers reads the folder once more as text; when
    every file is known to share one header, ``same_header`` skips that pass
    and reads the folder in one scan. Adds ``file_name``, its marketplace
    ``source`` (the first of shopee, tokopedia or tiktok in the name, else
    'unknown') and optionally ``line_no`` (1 for the first data line of each
    file).
    """
    if same_header:
        groups = {"": [folder]}
    else:
        headers = _file_headers(spark, folder, pattern, encoding)
        if not headers:
            raise ValueError(f"no files match {pattern} in {folder}")
        groups: dict[str, list[str]] = {}
        for path, head in headers.items():
            groups.setdefault(head, []).append(path)
    frames = []
    for paths in groups.values():
        df = (
            spark.read.option("header", True).option("sep", sep).option("encoding", encoding)
            .option("inferSchema", False).option("pathGlobFilter", pattern).csv(sorted(paths))
        )
        df = _strip_bom(df).withColumn("file_path", F.col("_metadata.file_path"))
        if line_numbers:
            df = with_line_numbers(df)
        frames.append(df)
    out = union_sources(frames)
    # File paths come percent-encoded; a literal '+' in them is a plus sign, not a space.
    encoded = F.regexp_extract("file_path", r"([^/]+)$", 1)
    out = out.withColumn("file_name", F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))))
    return out.withColumn("source", source_of("file_name")).drop("file_path")


def ingest_sources(spark: SparkSession, sources: Mapping[str, Mapping[str, object]],
                   ingested_at: dt.datetime | None = None) -> tuple[DataFrame, list[str]]:
    """Read every active configured source, tag it with its name and the ingest time, and union them.

    Each source maps to ``{"path": ..., "active": bool, "sep": ..., "encoding": ...}``.
    Sources that are inactive, missing or empty are skipped and named in the
    second return value, so one bad source does not stop the others.
    """
    stamp = ingested_at or dt.datetime.now()
    frames, skipped = [], []
    for name, conf in sources.items():
        if not conf.get("active", True):
            skipped.append(name)
            continue
        df = read_csv(spark, str(conf["path"]), sep=conf.get("sep"), encoding=str(conf.get("encoding", "UTF-8")))
        if df is None:
            skipped.append(name)
            continue
        frames.append(df.withColumn("source", F.lit(name)).withColumn("ingested_at", F.lit(stamp).cast("timestamp_ntz")))
    if not frames:
        raise ValueError("no source could be read")
    return union_sources(frames), skipped
