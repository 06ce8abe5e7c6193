"""Spark session and shared-folder helpers.

Every job in the package is a lazy DataFrame plan; the session decides how it
runs. The defaults here pin what results depend on (UTC session time zone, ANSI
arithmetic) and turn on adaptive execution so joins and shuffles re-plan from
runtime sizes.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "niaga",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults.

    On a cluster leave ``master`` unset so spark-submit decides; pass
    ``shuffle_partitions`` sized so one shuffle partition is a few hundred MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def partitions_for(input_bytes: int, target_bytes: int = 256 << 20, minimum: int = 8) -> int:
    """Shuffle partitions that keep one partition near ``target_bytes`` of input.

    A starting point for ``spark.sql.shuffle.partitions``: adaptive execution
    coalesces small partitions at run time, and splits skewed join partitions,
    but cannot split an aggregation partition that was planned too large.
    """
    return max(minimum, -(-int(input_bytes) // int(target_bytes)))


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and job state.

    It comes from ``spark.checkpoint.dir``. Only a local session with no such
    setting gets a fresh scratch folder of its own, which is then recorded in
    the session so every later job of the run uses the same place.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getCheckpointDir()
    if conf_dir:
        return conf_dir.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local_dir = tempfile.mkdtemp(prefix="niaga-")
    spark.conf.set("spark.checkpoint.dir", local_dir)
    spark.sparkContext.setCheckpointDir(os.path.join(local_dir, "rdd"))
    return local_dir


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def staged(df: DataFrame, job: str, codec: str = "zstd") -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return it as read back.

    The written table cuts the lineage: a lost executor costs a re-read, not a
    recomputation of everything before. The folder is deleted when the session
    ends, so results that read it must be written before that.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.option("compression", codec).parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
