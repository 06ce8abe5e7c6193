"""Stateful form runs: lead intake, contact sync and mark-based incremental reads.

Each run keeps its state as Parquet tables under a ``store`` folder that every
executor can reach (a shared file system or object store). What a run writes, the mark
that tells the next run where to start included, becomes visible at once when the run is
committed. A run that fails before leaves the store as it was, and is simply repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga.functions.text import blank_to_null
from niaga.operators import forms as FM
from niaga.sources.run_store import Run, committed
from niaga.sources.tables import read_if_exists


def run_lead_intake(spark: SparkSession, raw: DataFrame, store: str) -> dict:
    """Screen raw lead rows and store the outcome; returns the run report as a dict.

    Rejected rows go to ``quarantine`` with their reasons; accepted rows whose
    email (or response id, when they have none) is not stored yet are appended
    to ``leads``; one report row with the counts is appended to ``reports``;
    finally the latest submission time seen is added to ``mark``, which a
    scheduler can use to read only newer rows next time.
    """
    run = Run(spark, store)
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    screened = run.write("screened", FM.screen_leads(FM.shape_rows(raw)))
    run.write("quarantine", screened.filter(~F.col("accepted")).drop("accepted"))

    fresh = screened.filter("accepted").drop("accepted", "reasons")
    stored = committed(spark, store, "leads")
    if stored is not None:
        # A lead without an email is known by its response id.
        key = F.coalesce(F.lower("email"), F.concat(F.lit("response "), F.col("response_id").cast("string")))
        known = stored.select(key.alias("_k")).distinct()
        fresh = fresh.withColumn("_k", key).join(known, "_k", "left_anti").drop("_k")
    appended = run.write("leads", fresh).count()

    counts = screened.agg(
        F.count(F.lit(1)).alias("screened"), F.count_if("accepted").alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"), F.max("submitted_at").alias("latest"),
    ).first()
    report = {"started_at": started, "rows_in": raw.count(), "screened": counts["screened"],
              "accepted": counts["accepted"], "rejected": counts["rejected"], "appended": appended}
    run.write("reports", spark.createDataFrame([report]))
    if counts["latest"] is not None:
        run.write("mark", spark.createDataFrame([(counts["latest"],)], "mark timestamp_ntz"))
    run.commit()
    return {"run_id": run.id, **report}


def latest_contacts(spark: SparkSession, store: str) -> tuple[DataFrame, int]:
    """The newest stored contact table and its version (0 and an empty table before the first sync)."""
    table = read_if_exists(spark, f"{store}/contacts")
    if table is None:
        return FM.empty_contacts(spark), 0
    version = table.agg(F.max("version")).first()[0] or 0
    return table.filter(F.col("version") == version).drop("version"), version


def sync_contacts(spark: SparkSession, raw: DataFrame, store: str) -> int:
    """Upsert cleaned form contacts into the stored contact table; returns the new version.

    Every sync writes a whole new version under ``contacts/version=N``; older
    versions stay readable, so a failed sync never leaves a half-written table.
    """
    current, version = latest_contacts(spark, store)
    merged = FM.upsert_contacts(current, FM.contact_rows(raw))
    new_version = version + 1
    merged.withColumn("version", F.lit(new_version)).write.mode("append").partitionBy("version") \
        .parquet(f"{store}/contacts")
    return new_version


def read_mark(spark: SparkSession, store: str) -> dt.datetime | None:
    """The latest stored mark, or None before the first successful run."""
    table = committed(spark, store, "mark")
    return None if table is None else table.agg(F.max("mark")).first()[0]


def run_since_mark(spark: SparkSession, raw: DataFrame, store: str, now: dt.datetime) -> int:
    """Append rows submitted after the stored mark to ``batches`` and advance the mark, both at once.

    With no mark the last 24 hours before ``now`` are taken. The mark moves only when rows were found.
    """
    run = Run(spark, store)
    rows = run.write("batches", FM.since_mark(raw, read_mark(spark, store), now))
    found = rows.agg(F.count(F.lit(1)).alias("n"), F.max("new_mark").alias("m")).first()
    if found["n"]:
        run.write("mark", spark.createDataFrame([(found["m"],)], "mark timestamp_ntz"))
        run.commit()
    return found["n"]


# Leads by month -----------------------------------------------------------------

def stored_leads(spark: SparkSession, store: str) -> DataFrame | None:
    """All leads appended by :func:`append_leads`, or None before the first run."""
    return committed(spark, store, "monthly_leads")


def append_leads(spark: SparkSession, raw: DataFrame, store: str, buckets: int = 32) -> int:
    """Append responses to the leads of their month, unless an earlier month holds their email; returns how many.

    Emails compare trimmed and lower-cased. Repeats within a month are all appended, as are
    responses without an email. Responses whose time can't be read are never stored. ``raw``
    may hold any number of months, and a month may be run again: a response is stored once.

    The emails of the store are kept apart, in ``buckets`` folders by their hash, each with its first month. A run
    reads only the buckets that its own emails fall into, and the response ids of its own months.
    """
    run = Run(spark, store)
    email = F.lower(blank_to_null("email"))
    rows = run.write("incoming", raw.select("response_id", F.trunc(FM.form_time("submitted_at"), "month").alias("month"), email.alias("email"))
                     .filter(F.col("month").isNotNull()))
    bucket = F.pmod(F.xxhash64("email"), F.lit(buckets)).cast("int")
    firsts = rows.filter(F.col("email").isNotNull()).groupBy("email").agg(F.min("month").alias("first")).withColumn("bucket", bucket)

    index = committed(spark, store, "lead_emails")
    new_emails = firsts
    if index is not None:
        touched = [r[0] for r in firsts.select("bucket").distinct().collect()]  # at most ``buckets`` numbers
        known = index.filter(F.col("bucket").isin(touched)).select("email", "first", "bucket")
        new_emails = firsts.join(known, "email", "left_anti")
        firsts = firsts.unionByName(known).groupBy("email").agg(F.min("first").alias("first"))
    named = rows.filter(F.col("email").isNotNull()).join(firsts.select("email", "first"), "email").filter("month = first")
    fresh = named.select(*rows.columns).unionByName(rows.filter(F.col("email").isNull()))
    stored = stored_leads(spark, store)
    if stored is not None:
        months = [r[0] for r in rows.select("month").distinct().collect()]  # months of the calendar
        fresh = fresh.join(stored.filter(F.col("month").isin(months)).select("response_id"), "response_id", "left_anti")
    appended = run.write("monthly_leads", fresh, by=["month"]).count()
    run.write("lead_emails", new_emails, by=["bucket"])
    run.commit()
    return appended
