"""Lead-form jobs over the raw form-response sheet.

Each field check is one projection of native column expressions over the
sheet, so a whole sheet is validated in a single scan with no shuffle. Reports
are single aggregates; repeats are found with aggregates keyed by the
normalised value, which combine on the map side before they shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga.functions import contacts as K
from niaga.functions.text import col_of, strip_ws
from niaga.operators import forms as FM
from niaga.operators.records import Field, load_records, store_records
from niaga.operators.versions import flag_first_use
from niaga.plans.forms.runs import append_leads, stored_leads
from niaga.session import run_dir
from niaga.sources.tables import read_table

FORM_FIELDS = ["submitted_at", "full_name", "email", "phone", "city", "customer_type", "company", "nik",
               "npwp", "postal_code", "gender", "website", "budget", "subscribe"]


def form_responses(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "form_responses")


def form_rows_shaped(spark: SparkSession, base: str) -> DataFrame:
    """Trimmed rows, blanks as null, empty rows dropped, day-first times parsed, exact repeats dropped."""
    return FM.shape_rows(form_responses(spark, base))


def email_checks(spark: SparkSession, base: str) -> DataFrame:
    """Normalised email, its domain, validity and the reason for a failure."""
    chk = K.email_check("email")
    return form_responses(spark, base).select(
        "response_id", chk["normalized"].alias("normalized"), chk["domain"].alias("domain"),
        chk["is_valid"].alias("is_valid"), chk["reason"].alias("reason"))


def phone_checks(spark: SparkSession, base: str) -> DataFrame:
    """Indonesian mobile numbers in +62 form with their carrier."""
    chk = K.phone_check("phone")
    return form_responses(spark, base).select(
        "response_id", chk["normalized"].alias("normalized"), chk["carrier"].alias("carrier"),
        chk["is_valid"].alias("is_valid"), chk["reason"].alias("reason"))


def nik_checks(spark: SparkSession, base: str) -> DataFrame:
    """National ID validity with the decoded region, birth date and sex."""
    chk = K.nik_check("nik")
    return form_responses(spark, base).select(
        "response_id", *[chk[f].alias(f) for f in
                         ["is_valid", "province", "city", "district", "birth_day", "birth_month", "birth_year2", "sex"]])


def npwp_checks(spark: SparkSession, base: str) -> DataFrame:
    """Tax-number validity and format; required only for company customers."""
    chk = K.npwp_check("npwp", "customer_type")
    return form_responses(spark, base).select(
        "response_id", *[chk[f].alias(f) for f in ["is_valid", "formatted", "required", "ok"]])


def website_checks(spark: SparkSession, base: str) -> DataFrame:
    """Website URLs with https:// added when schemeless, and their validity; blank websites skipped."""
    chk = K.url_check("website")
    return (
        form_responses(spark, base).filter(strip_ws("website") != "")
        .select("response_id", chk["normalized"].alias("normalized"), chk["is_valid"].alias("is_valid"))
    )


def postal_code_checks(spark: SparkSession, base: str) -> DataFrame:
    """Five-digit Indonesian postal codes."""
    return form_responses(spark, base).select(
        "response_id", "postal_code", K.postal_code_ok("postal_code").alias("is_valid"))


def gender_codes(spark: SparkSession, base: str) -> DataFrame:
    """Gender words mapped to L or P."""
    code = K.gender_code("gender")
    return form_responses(spark, base).select("response_id", code.alias("code"), code.isNotNull().alias("is_valid"))


def budget_amounts(spark: SparkSession, base: str) -> DataFrame:
    """Budget text read as rupiah with an Indonesian decimal comma."""
    amount = K.indonesian_amount("budget")
    return form_responses(spark, base).select(
        "response_id", amount.alias("amount"), F.coalesce(amount >= 0, F.lit(False)).alias("is_valid"))


def subscribe_flags(spark: SparkSession, base: str) -> DataFrame:
    """Yes/no words as booleans."""
    return form_responses(spark, base).select("response_id", K.yes_no("subscribe").alias("subscribed"))


def sanitize_form_text(spark: SparkSession, base: str) -> DataFrame:
    """Name and company made safe for display and storage."""
    return form_responses(spark, base).select(
        "response_id", K.sanitize_text("full_name").alias("full_name"), K.sanitize_text("company").alias("company"))


def form_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Missing required and recommended fields, completeness % and status per row."""
    company = F.coalesce(F.lower(strip_ws("customer_type")).isin(K.COMPANY_TYPES), F.lit(False))
    return FM.completeness(form_responses(spark, base), conditional=[("npwp", company)]).select(
        "response_id", "missing_required", "missing_recommended", "completeness", "status")


def form_fill_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per field other than the response id: total, filled, missing and fill rate."""
    return FM.fill_rates(form_responses(spark, base), FORM_FIELDS)


def form_format_report(spark: SparkSession, base: str) -> DataFrame:
    """Per checked column (email, phone, postal code, gender): total, valid, invalid and valid %."""
    return FM.format_report(form_responses(spark, base), FM.format_checks())


def duplicate_emails_flagged(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose trimmed, lower-cased email already appeared at a smaller response id."""
    key = F.lower(strip_ws("email"))
    key = F.when(key == "", None).otherwise(key)
    return flag_first_use(form_responses(spark, base), key, "response_id", "email_key").select(
        "response_id", "email_key", "occurrence", "is_duplicate")


def contact_search(spark: SparkSession, base: str, keyword: str = "sejahtera") -> DataFrame:
    """Contacts whose name, email or company contains ``keyword`` (any case), newest first."""
    kw = F.lit(keyword.lower())
    hit = F.lit(False)
    for c in ["full_name", "email", "company"]:
        hit = hit | F.coalesce(F.contains(F.lower(col_of(c)), kw), F.lit(False))
    return (
        form_responses(spark, base).filter(hit)
        .select("response_id", "full_name", "email", "company").orderBy(F.col("response_id").desc())
    )


def contact_name_split(spark: SparkSession, base: str) -> DataFrame:
    """First name and the rest of each full name."""
    parts = K.split_name("full_name")
    return form_responses(spark, base).select(
        "response_id", parts["first_name"].alias("first_name"), parts["last_name"].alias("last_name"))


def forms_since_mark(spark: SparkSession, base: str, mark: dt.datetime | None = dt.datetime(2024, 12, 1),
                     now: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Rows submitted strictly after ``mark`` (or in the 24 hours before ``now``), with the new mark."""
    return FM.since_mark(form_responses(spark, base), mark, now)


def lead_form_intake(spark: SparkSession, base: str) -> DataFrame:
    """Accepted leads: shaped rows with a valid email and phone whose email was not used earlier."""
    screened = FM.screen_leads(FM.shape_rows(form_responses(spark, base)))
    return screened.filter("accepted").select(
        "response_id", "submitted_at", "full_name", "email", "phone", "city", "customer_type")


def crm_contact_sync(spark: SparkSession, base: str) -> DataFrame:
    """The contact table after upserting every form row into an empty table."""
    incoming = FM.contact_rows(form_responses(spark, base))
    return FM.upsert_contacts(FM.empty_contacts(spark), incoming)


def fuzzy_duplicate_names(spark: SparkSession, base: str, threshold: float = 0.9) -> DataFrame:
    """Names that nearly repeat an earlier kept name, in response-id order."""
    from niaga.operators.fuzzy import greedy_near_duplicates

    names = form_responses(spark, base).select("response_id", strip_ws("full_name").alias("name")) \
        .filter(F.col("name") != "")
    return greedy_near_duplicates(names, "response_id", "name", threshold).select(
        "response_id", "name", "is_duplicate")


def submission_time_checks(spark: SparkSession, base: str) -> DataFrame:
    """Every form submission time checked against the accepted date-time formats, as ISO text."""
    from niaga.functions.checks import datetime_check

    checked = form_responses(spark, base).select("response_id", "submitted_at",
                                                 datetime_check("submitted_at").alias("c"))
    return checked.select("response_id", "submitted_at", "c.is_valid", "c.normalized", "c.reason")


#: The lead table that form responses are loaded into.
LEAD_FIELDS = [
    Field("name", sources=["full_name"], missing="missing_name", longest=500, too_long="long_name"),
    Field("customer_type", recode={"individu": "Individu", "perorangan": "Individu", "perusahaan": "Perusahaan", "company": "Perusahaan"}),
    Field("address", sources=["company", "city", "postal_code"], joined_by=", "),
    Field("subscribed", "boolean", ["subscribe"], read=K.yes_no),
    Field("budget", "decimal(38,4)", read=K.indonesian_amount),
    Field("submitted_at", "timestamp_ntz", read=FM.form_time, missing="bad_time", bad="bad_time"),
]


def lead_record_load(spark: SparkSession, base: str) -> DataFrame:
    """Form responses as typed lead records, with the reasons why a response can't be used as a lead."""
    return load_records(form_responses(spark, base), LEAD_FIELDS, ["response_id"]).select(
        "response_id", "submitted_at", "name", "customer_type", "address", "subscribed", "budget", "reasons")


def write_lead_records(spark: SparkSession, base: str, store: str) -> dict[str, int]:
    """Load the form responses into ``store``: usable ones as table leads, the others as quarantine; returns both counts."""
    return store_records(lead_record_load(spark, base), store, "leads")


def lead_store_append(spark: SparkSession, base: str) -> DataFrame:
    """The lead store after appending all responses, month by month, to an empty one."""
    store = run_dir(spark, "lead_store_append")
    append_leads(spark, form_responses(spark, base), store)
    return stored_leads(spark, store).select("response_id", "month", "email")
