"""Field checks for contact and lead-form data, as native column expressions.

Each check returns a ``struct`` verdict (normalised value, validity, reason or
decoded parts) so a whole table is validated in one projection.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from niaga.functions.text import col_of, collapse_ws, strip_ws

# Throwaway mail domains that a lead form must refuse.
DISPOSABLE_DOMAINS = ["sekalipakai.mail", "buangsaja.email"]

EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@([A-Za-z0-9-]+\.)+[A-Za-z]{2,}$"

# Indonesian mobile operators and their number prefixes (after the country
# code 62), in the order they are looked up; the first operator listing a
# prefix names its carrier.
OPERATOR_PREFIXES = [
    ("Telkomsel", ["811", "812", "813", "821", "822", "823", "851", "852", "853"]),
    ("Indosat", ["814", "815", "816", "855", "856", "857", "858"]),
    ("XL", ["817", "818", "819", "859", "877", "878"]),
    ("Axis", ["831", "832", "833", "838"]),
    ("Tri (3)", ["895", "896", "897", "898", "899"]),
    ("Smartfren", ["881", "882", "883", "884", "885", "886", "887", "888", "889"]),
    ("Telkom", ["800", "801", "802", "803", "804", "805", "806", "807", "808", "809"]),
    ("By.U", ["851"]),
]

# Gender words (Indonesian and English) and their codes: L = male, P = female.
GENDER_WORDS = {
    "l": "L", "laki-laki": "L", "laki": "L", "pria": "L", "male": "L", "m": "L",
    "p": "P", "perempuan": "P", "wanita": "P", "female": "P", "f": "P",
}
# The stricter set accepted by the format report.
GENDER_REPORT_WORDS = ["l", "laki-laki", "pria", "male", "p", "perempuan", "wanita", "female"]

# Yes/no words (Indonesian and English).
YES_WORDS = ["ya", "y", "yes", "true", "1", "iya", "benar"]
NO_WORDS = ["tidak", "t", "no", "n", "false", "0", "bukan"]

COMPANY_TYPES = ["perusahaan", "company"]


def _map(d: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in d.items() for x in kv])


def carrier_map() -> Column:
    first: dict[str, str] = {}
    for name, prefixes in OPERATOR_PREFIXES:
        for p in prefixes:
            first.setdefault(p, name)
    return _map(first)


def email_check(c: Column | str) -> Column:
    """struct(normalized, domain, is_valid, reason); reasons empty_or_null, invalid_format, disposable_domain."""
    norm = F.lower(strip_ws(c))
    fmt_ok = norm.rlike(EMAIL_PATTERN)
    domain = F.substring_index(norm, "@", -1)
    reason = (
        F.when(norm.isNull() | (norm == ""), "empty_or_null")
        .when(~fmt_ok, "invalid_format")
        .when(domain.isin(DISPOSABLE_DOMAINS), "disposable_domain")
    )
    return F.struct(
        norm.alias("normalized"),
        F.when(fmt_ok, domain).alias("domain"),
        reason.isNull().alias("is_valid"),
        reason.alias("reason"),
    )


def phone_rest(c: Column | str) -> Column:
    """Digits after dropping one leading 0, else a leading 62."""
    digits = F.regexp_replace(col_of(c), r"[^0-9]", "")
    return (
        F.when(digits.startswith("0"), F.substring(digits, 2, 1 << 30))
        .when(digits.startswith("62"), F.substring(digits, 3, 1 << 30))
        .otherwise(digits)
    )


def phone_check(c: Column | str) -> Column:
    """struct(normalized '+62…', carrier, is_valid, reason); reasons empty, invalid_format."""
    rest = phone_rest(c)
    ok = F.coalesce(rest.rlike(r"^8[0-9]{8,12}$"), F.lit(False))
    blank = col_of(c).isNull() | (strip_ws(c) == "")
    reason = F.when(blank, "empty").when(~ok, "invalid_format")
    return F.struct(
        F.when(ok, F.concat(F.lit("+62"), rest)).alias("normalized"),
        F.when(ok, F.try_element_at(carrier_map(), F.substring(rest, 1, 3))).alias("carrier"),
        ok.alias("is_valid"),
        reason.alias("reason"),
    )


def nik_check(c: Column | str) -> Column:
    """National ID: 16 digits not starting with 0, valid day and month; decoded region, birth date and sex."""
    s = strip_ws(c)
    shape = F.coalesce(s.rlike(r"^[1-9][0-9]{15}$"), F.lit(False))
    raw_day = F.when(shape, F.substring(s, 7, 2).cast("int"))
    day = F.when(raw_day > 40, raw_day - 40).otherwise(raw_day)
    month = F.when(shape, F.substring(s, 9, 2).cast("int"))
    ok = shape & day.between(1, 31) & month.between(1, 12)
    ok = F.coalesce(ok, F.lit(False))
    part = lambda pos, n: F.when(ok, F.substring(s, pos, n))
    return F.struct(
        ok.alias("is_valid"),
        part(1, 2).alias("province"), part(3, 2).alias("city"), part(5, 2).alias("district"),
        F.when(ok, day).alias("birth_day"), F.when(ok, month).alias("birth_month"),
        F.when(ok, F.substring(s, 11, 2).cast("int")).alias("birth_year2"),
        F.when(ok, F.when(raw_day > 40, "P").otherwise("L")).alias("sex"),
    )


def npwp_check(c: Column | str, customer_type: Column | str) -> Column:
    """Tax number: exactly 15 digits, formatted XX.XXX.XXX.X-XXX.XXX; required for companies."""
    digits = F.regexp_replace(col_of(c), r"[^0-9]", "")
    ok = F.coalesce(digits.rlike(r"^[0-9]{15}$"), F.lit(False))
    formatted = F.regexp_replace(digits, r"^(\d{2})(\d{3})(\d{3})(\d)(\d{3})(\d{3})$", "$1.$2.$3.$4-$5.$6")
    required = F.coalesce(F.lower(strip_ws(customer_type)).isin(COMPANY_TYPES), F.lit(False))
    return F.struct(ok.alias("is_valid"), F.when(ok, formatted).alias("formatted"),
                    required.alias("required"), (ok | ~required).alias("ok"))


URL_PATTERN = r"^(?i)(https?|ftp)://([a-z0-9-]+\.)+[a-z]{2,}(:[0-9]+)?(/\S*)?$"


def url_check(c: Column | str) -> Column:
    """struct(normalized, is_valid); 'https://' is added when there is no scheme."""
    s = strip_ws(c)
    norm = F.when(s.contains("://"), s).otherwise(F.concat(F.lit("https://"), s))
    return F.struct(norm.alias("normalized"), F.coalesce(norm.rlike(URL_PATTERN), F.lit(False)).alias("is_valid"))


def postal_code_ok(c: Column | str) -> Column:
    """Indonesian postal code: five digits, the first 1–9."""
    return F.coalesce(strip_ws(c).rlike(r"^[1-9][0-9]{4}$"), F.lit(False))


def postal_code_ok_abroad(c: Column | str) -> Column:
    """Elsewhere: 3–10 letters or digits once spaces and hyphens are removed."""
    return F.coalesce(F.regexp_replace(col_of(c), r"[\s-]", "").rlike(r"^[A-Za-z0-9]{3,10}$"), F.lit(False))


def gender_code(c: Column | str) -> Column:
    """'L' or 'P' from a gender word; null for anything else."""
    return F.try_element_at(_map(GENDER_WORDS), F.lower(strip_ws(c)))


def yes_no(c: Column | str) -> Column:
    """True for yes words, false for no words, null otherwise."""
    s = F.lower(strip_ws(c))
    return F.when(s.isin(YES_WORDS), True).when(s.isin(NO_WORDS), False)


def indonesian_amount(c: Column | str) -> Column:
    """Amount text with an Indonesian decimal comma → decimal(38,4); null when unreadable.

    'Rp', 'IDR' and '$' (any case) and spaces are removed. A remaining ',' is
    the decimal mark and '.' groups thousands; with no ',' every '.' groups.
    """
    s = F.regexp_replace(col_of(c), r"(?i)rp|idr|\$|\s", "")
    with_comma = F.replace(F.regexp_replace(s, r"\.", ""), F.lit(","), F.lit("."))
    plain = F.regexp_replace(s, r"\.", "")
    norm = F.when(s.contains(","), with_comma).otherwise(plain)
    return F.when(norm.rlike(r"^[0-9]+(\.[0-9]+)?$"), norm.try_cast("decimal(38,4)"))


def split_name(c: Column | str) -> Column:
    """struct(first_name, last_name) split at the first space; blank names give nulls."""
    s = collapse_ws(c)
    s = F.when(s == "", None).otherwise(s)
    parts = F.split(s, " ", 2)
    return F.struct(F.get(parts, 0).alias("first_name"), F.get(parts, 1).alias("last_name"))


def crm_phone(c: Column | str) -> Column:
    """Digits; '08…' → '+628…'; '8…' with 9+ digits → '+628…'; else the digits, null when none."""
    d = F.regexp_replace(col_of(c), r"[^0-9]", "")
    return (
        F.when(d.startswith("08"), F.concat(F.lit("+62"), F.substring(d, 2, 1 << 30)))
        .when(d.startswith("8") & (F.length(d) >= 9), F.concat(F.lit("+62"), d))
        .when(d == "", None)
        .otherwise(d)
    )


@F.pandas_udf(StringType())
def _nfc(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t))


def sanitize_text(c: Column | str, max_len: int = 255) -> Column:
    """Free text made safe to show and store; null becomes ''.

    Unicode NFC (Spark has no built-in normalisation, so this one step is an
    Arrow-batched pandas function), trim, drop ``<script>`` blocks and then any
    other tags, collapse runs of two or more whitespace characters, trim again
    and keep the first ``max_len`` characters.
    """
    s = strip_ws(_nfc(col_of(c)))
    s = F.regexp_replace(s, r"(?is)<script[^>]*>.*?</script\s*>", "")
    s = F.regexp_replace(s, r"(?s)<[^>]*>", "")
    s = F.regexp_replace(s, r"\s{2,}", " ")
    s = F.substring(strip_ws(s), 1, max_len)
    return F.coalesce(s, F.lit(""))
