"""Lead-form operators: shaping raw sheet rows, completeness, fill rates, format reports and intake.

Form rows arrive as text with empty strings for blanks. Shaping trims, nulls
blanks, parses the day-first timestamp and collapses exact repeats with an
aggregate (keep the smallest response id), which combines on the map side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from niaga.functions import contacts as K
from niaga.functions.keys import percent
from niaga.functions.text import FORM_EMPTY_MARKERS, blank_to_null, col_of, is_empty_value, strip_ws
from niaga.operators.common import attach
from niaga.operators.versions import latest_per_key

FORM_TIME_FORMAT = "dd/MM/yyyy HH:mm:ss"
REQUIRED_FIELDS = ["full_name", "email", "phone"]
RECOMMENDED_FIELDS = ["city", "gender", "postal_code"]


def form_time(c: Column | str) -> Column:
    """Day-first submission time; null when it does not parse."""
    return F.try_to_timestamp(strip_ws(c), F.lit(FORM_TIME_FORMAT)).cast("timestamp_ntz")


def shape_rows(raw: DataFrame, key: str = "response_id", time_col: str = "submitted_at") -> DataFrame:
    """Trim text, blanks → null, drop all-null rows, parse the time, drop exact repeats (smallest key kept)."""
    fields = [c for c in raw.columns if c != key]
    shaped = raw.select(col_of(key), *[blank_to_null(c).alias(c) for c in fields])
    any_value = F.lit(False)
    for c in fields:
        any_value = any_value | col_of(c).isNotNull()
    shaped = shaped.filter(any_value).withColumn(time_col, form_time(time_col))
    return shaped.groupBy(*[col_of(c) for c in fields]).agg(F.min(key).alias(key)).select(key, *fields)


def completeness(df: DataFrame, required: Sequence[str] = REQUIRED_FIELDS,
                 recommended: Sequence[str] = RECOMMENDED_FIELDS,
                 conditional: Sequence[tuple[str, Column]] = ()) -> DataFrame:
    """Missing required and recommended field names, completeness % (1 dp) and a status per row.

    ``conditional`` adds required fields that apply only where their condition
    holds; absent columns are skipped.
    """
    req = [(f, F.lit(True)) for f in required if f in df.columns]
    req += [(f, cond) for f, cond in conditional if f in df.columns]
    rec = [f for f in recommended if f in df.columns]
    missing_req = F.array_compact(F.array(*[F.when(cond & is_empty_value(f), F.lit(f)) for f, cond in req]))
    missing_rec = F.array_compact(F.array(*[F.when(is_empty_value(f), F.lit(f)) for f in rec]))
    checked = sum((F.when(cond, 1).otherwise(0) for _, cond in req), F.lit(0)) + len(rec)
    filled = checked - F.size(missing_req) - F.size(missing_rec)
    pct = F.when(checked == 0, F.lit(100.0)).otherwise(
        percent(filled, checked, 1))
    status = F.when(F.size(missing_req) > 0, "error").when(F.size(missing_rec) > 0, "warning").otherwise("valid")
    return df.withColumns({
        "missing_required": F.array_join(missing_req, ","),
        "missing_recommended": F.array_join(missing_rec, ","),
        "completeness": pct,
        "status": status,
    })


def fill_rates(df: DataFrame, fields: Sequence[str], markers: Sequence[str] = FORM_EMPTY_MARKERS) -> DataFrame:
    """Per field: total, filled, missing and fill rate % (2 dp); one aggregate, then unpivoted."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count_if(~is_empty_value(f, list(markers))).alias(f"_f{i}") for i, f in enumerate(fields)]
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"_f{i}").alias("filled"))
                               for i, f in enumerate(fields)]))
    out = wide.select(rows.alias("_r"), F.col("_total").alias("total")).select("_r.field", "total", "_r.filled")
    return out.withColumns({
        "missing": F.col("total") - F.col("filled"),
        "fill_rate": F.when(F.col("total") == 0, F.lit(0.0)).otherwise(
            percent(F.col("filled"), F.col("total"))),
    }).select("field", "total", "filled", "missing", "fill_rate")


def format_checks() -> dict[str, Column]:
    """The columns checked by the format report and their validity tests (blank is invalid)."""
    return {
        "email": K.email_check("email")["is_valid"],
        "phone": K.phone_check("phone")["is_valid"],
        "postal_code": K.postal_code_ok("postal_code"),
        "gender": F.coalesce(F.lower(strip_ws("gender")).isin(K.GENDER_REPORT_WORDS), F.lit(False)),
    }


def format_report(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Per checked column: total, valid, invalid and valid % (2 dp)."""
    names = list(checks)
    wide = df.agg(F.count(F.lit(1)).alias("_total"),
                  *[F.count_if(checks[n]).alias(f"_v{i}") for i, n in enumerate(names)])
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("field"), F.col(f"_v{i}").alias("valid"))
                               for i, n in enumerate(names)]))
    out = wide.select(rows.alias("_r"), F.col("_total").alias("total")).select("_r.field", "total", "_r.valid")
    return out.withColumns({
        "invalid": F.col("total") - F.col("valid"),
        "valid_pct": F.when(F.col("total") == 0, F.lit(0.0)).otherwise(
            percent(F.col("valid"), F.col("total"))),
    }).select("field", "total", "valid", "invalid", "valid_pct")


def screen_leads(shaped: DataFrame, order: Sequence[str] = ("submitted_at", "response_id")) -> DataFrame:
    """Add ``reasons`` for an invalid email, an invalid phone or an email already used earlier.

    Valid emails and phones are returned in their normalised form, others as typed.

    The earliest row of an email (by ``order``, unparseable times last) is its
    first use even when that row is itself rejected. The first use per email is
    found with an aggregate (min over a struct of the order columns), so a
    repeated address never gathers all its rows into one sorted task.
    """
    email = K.email_check("email")
    phone = K.phone_check("phone")
    out = shaped.withColumns({"_email_key": email["normalized"], "_email_ok": email["is_valid"],
                              "_phone": phone["normalized"], "_phone_ok": phone["is_valid"]})
    rank = F.struct(F.col(order[0]).isNull().alias("_n"), *[F.col(c) for c in order])
    first = out.filter(F.col("_email_key").isNotNull()).groupBy("_email_key").agg(
        F.min(rank).alias("_first"))
    out = out.join(first, "_email_key", "left").withColumn("_rank", rank)
    reasons = F.array_compact(F.array(
        F.when(F.col("email").isNotNull() & ~F.col("_email_ok"), F.lit("invalid_email")),
        F.when(F.col("phone").isNotNull() & ~F.col("_phone_ok"), F.lit("invalid_phone")),
        F.when(F.col("_first").isNotNull() & (F.col("_rank") != F.col("_first")), F.lit("duplicate_email")),
    ))
    return out.withColumn("reasons", F.array_join(reasons, ";")).withColumn("accepted", F.size(reasons) == 0).withColumns({
        "email": F.when(F.col("_email_ok"), F.col("_email_key")).otherwise(F.col("email")),
        "phone": F.when(F.col("_phone_ok"), F.col("_phone")).otherwise(F.col("phone")),
    }).drop("_email_key", "_email_ok", "_phone", "_phone_ok", "_first", "_rank")


def contact_rows(raw: DataFrame) -> DataFrame:
    """Contacts cleaned for the contact table; rows without a name or a valid email are left out."""
    email = F.lower(strip_ws("email"))
    email_ok = email.rlike(r"^[^@\s]+@[^@\s]*\.[^@\s]*$")
    name = F.regexp_replace(strip_ws("full_name"), r"\s+", " ")
    company = blank_to_null("company")
    return raw.select(
        F.when(email_ok, email).alias("email"), name.alias("full_name"), K.crm_phone("phone").alias("phone"),
        strip_ws("city").alias("city"), company.alias("company"), F.lit("Prospect").alias("category"),
        F.col("response_id"), form_time("submitted_at").alias("_at"),
    ).filter(F.col("email").isNotNull() & F.col("full_name").isNotNull() & (F.col("full_name") != ""))


def upsert_contacts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Contact table after applying ``incoming`` in submission order: the last row per email wins."""
    cols = ["email", "full_name", "phone", "city", "company", "category", "last_response_id"]
    new = incoming.select("email", "full_name", "phone", "city", "company", "category",
                          F.col("response_id").alias("last_response_id"), F.lit(1).alias("_src"),
                          F.col("_at").isNull().alias("_late"), F.col("_at"))
    old = stored.select(*cols, F.lit(0).alias("_src"), F.lit(False).alias("_late"),
                        F.lit(None).cast("timestamp_ntz").alias("_at"))
    both = old.unionByName(new)
    # Rows apply in submission order with unreadable times last, so the greatest
    # (source, unreadable, time, response id) is the surviving row.
    latest = latest_per_key(both, ["email"], ["_src", "_late", "_at", "last_response_id"])
    return latest.select(*cols)


CONTACT_SCHEMA = ("email string, full_name string, phone string, city string, company string, "
                  "category string, last_response_id bigint")


def empty_contacts(spark) -> DataFrame:
    """An empty contact table, the starting point of a first sync."""
    return spark.createDataFrame([], CONTACT_SCHEMA)


def since_mark(raw: DataFrame, mark: dt.datetime | None, now: dt.datetime,
               key: str = "response_id", time_col: str = "submitted_at") -> DataFrame:
    """Rows submitted strictly after ``mark``, or within 24 hours before ``now`` when there is no mark.

    Unreadable times never qualify. ``new_mark`` is the greatest time returned,
    computed as one aggregate and attached to every row.
    """
    since = mark if mark is not None else now - dt.timedelta(hours=24)
    rows = raw.select(key, form_time(time_col).alias(time_col)).filter(
        F.col(time_col) > F.lit(since).cast("timestamp_ntz"))
    return attach(rows, rows.agg(F.max(time_col).alias("new_mark")))
