"""Form jobs on rows built here: field checks, near-duplicate names and stateful runs.

All names, emails, phone numbers and ID numbers below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from niaga.functions import contacts as K
from niaga.operators.fuzzy import _remainders, _vowels_last, candidate_pairs, greedy_near_duplicates, similarity
from niaga.operators.forms import screen_leads
from niaga.plans.forms import runs

FORM_COLUMNS = ["response_id", "submitted_at", "full_name", "email", "phone", "city", "customer_type", "company",
                "nik", "npwp", "postal_code", "gender", "website", "budget", "subscribe"]


def form_rows(spark, rows):
    full = [tuple(r.get(c) for c in FORM_COLUMNS) for r in rows]
    schema = "response_id bigint, " + ", ".join(f"{c} string" for c in FORM_COLUMNS[1:])
    return spark.createDataFrame(full, schema)


def test_field_checks(spark):
    df = spark.createDataFrame(
        [(" Budi.S+promo@Mail.CO.ID ", "0812-3456-7890", "3201014501990001", "Rp 1.500.000", " Ya "),
         ("a@sekalipakai.mail", "+62 877 1234 5678", "3201017201990001", "1.500,75", "bukan"),
         ("no-at-sign", "12345", "0201014501990001", "abc", "maybe"),
         (None, None, None, None, None)],
        "email string, phone string, nik string, budget string, subscribe string")
    out = df.select(K.email_check("email").alias("e"), K.phone_check("phone").alias("p"),
                    K.nik_check("nik").alias("n"), K.indonesian_amount("budget").alias("b"),
                    K.yes_no("subscribe").alias("s")).collect()
    assert out[0].e.normalized == "budi.s+promo@mail.co.id" and out[0].e.is_valid and out[0].e.domain == "mail.co.id"
    assert out[1].e.reason == "disposable_domain"
    assert out[2].e.reason == "invalid_format" and out[2].e.domain is None
    assert out[3].e.reason == "empty_or_null"
    assert out[0].p.normalized == "+6281234567890" and out[0].p.carrier == "Telkomsel"
    assert out[1].p.carrier == "XL"
    assert out[2].p.reason == "invalid_format" and out[3].p.reason == "empty"
    assert out[0].n.is_valid and out[0].n.birth_day == 5 and out[0].n.sex == "P" and out[0].n.province == "32"
    assert out[1].n.is_valid is False
    assert not out[2].n.is_valid and out[2].n.province is None
    assert float(out[0].b) == 1500000 and float(out[1].b) == 1500.75 and out[2].b is None
    assert [r.s for r in out] == [True, False, None, None]


def test_sanitize_text(spark):
    df = spark.createDataFrame([("  Café  <script>alert(1)</script><b>Joe</b>   Ltd  ",), (None,), ("x" * 300,)],
                               "t string")
    out = [r[0] for r in df.select(K.sanitize_text("t")).collect()]
    assert out == ["Café Joe Ltd", "", "x" * 255]


def brute_force_near_duplicates(rows, threshold):
    kept, result = [], {}
    for rid, name in sorted(rows):
        dup = any(similarity(name, k) >= threshold for k in kept)
        if not dup:
            kept.append(name)
        result[rid] = dup
    return result


def test_near_duplicates_match_sequential_scan(spark):
    names = ["Budi Santoso", "Budi Santos", "budi santoso", "Siti Aminah", "Siti Aminah", "Sity Aminah",
             "Andi", "Andy", "Budi Santosa", "Rina Wulandari", "Rina Wulandar", "Rina  Wulandari", "Ayu",
             "Dewi Lestari", "Dewi Lestary", "Budi Santoso"]
    rows = list(enumerate(names, start=10))
    df = spark.createDataFrame(rows, "rid bigint, name string")
    got = {r.rid: r.is_duplicate for r in greedy_near_duplicates(df, "rid", "name", 0.9).collect()}
    assert got == brute_force_near_duplicates(rows, 0.9)
    assert got[14] and got[25]


def test_lead_intake_run_appends_only_new_emails(spark, tmp_path):
    base = {"city": "Bandung", "customer_type": "Individu"}
    rows = [
        {**base, "response_id": 1, "submitted_at": "01/03/2024 10:00:00", "full_name": "Ani", "email": "ani@contoh.id",
         "phone": "081234567890"},
        {**base, "response_id": 2, "submitted_at": "02/03/2024 10:00:00", "full_name": "Ani B", "email": " ANI@contoh.id",
         "phone": "081234567891"},
        {**base, "response_id": 3, "submitted_at": "03/03/2024 10:00:00", "full_name": "Bad", "email": "bad@",
         "phone": "081234567892"},
        {**base, "response_id": 4, "submitted_at": "not a time", "full_name": "Tono", "email": "tono@contoh.id",
         "phone": "12"},
        {"response_id": 5, "full_name": "  ", "email": ""},
    ]
    store = str(tmp_path / "leads")
    first = runs.run_lead_intake(spark, form_rows(spark, rows), store)
    assert (first["screened"], first["accepted"], first["rejected"], first["appended"]) == (4, 1, 3, 1)
    reasons = {r.response_id: r.reasons for r in spark.read.parquet(f"{store}/quarantine").collect()}
    assert reasons == {2: "duplicate_email", 3: "invalid_email", 4: "invalid_phone"}
    again = runs.run_lead_intake(spark, form_rows(spark, rows), store)
    assert again["appended"] == 0
    assert spark.read.parquet(f"{store}/leads").count() == 1
    assert spark.read.parquet(f"{store}/reports").count() == 2
    assert runs.read_mark(spark, store) == dt.datetime(2024, 3, 3, 10, 0)


def test_leads_without_an_email_are_stored_once(spark, tmp_path):
    rows = [{"response_id": i, "submitted_at": "01/03/2024 10:00:00", "full_name": name, "phone": "081234567890"}
            for i, name in [(1, "Ani"), (2, "Budi")]]
    store = str(tmp_path / "leads")
    assert runs.run_lead_intake(spark, form_rows(spark, rows[:1]), store)["appended"] == 1
    assert runs.run_lead_intake(spark, form_rows(spark, rows), store)["appended"] == 1
    assert runs.run_lead_intake(spark, form_rows(spark, rows), store)["appended"] == 0


def test_contact_sync_versions(spark, tmp_path):
    store = str(tmp_path / "crm")
    rows = [{"response_id": 1, "submitted_at": "05/01/2024 08:00:00", "full_name": " Rudi   Hartono ",
             "email": "Rudi@Contoh.ID", "phone": "0812 1111 2222", "city": " Solo ", "company": " "},
            {"response_id": 2, "submitted_at": "04/01/2024 08:00:00", "full_name": "Rudi H",
             "email": "rudi@contoh.id", "phone": "812", "city": "Solo", "company": "CV Maju"}]
    assert runs.sync_contacts(spark, form_rows(spark, rows), store) == 1
    table, version = runs.latest_contacts(spark, store)
    got = table.collect()
    assert version == 1 and len(got) == 1
    assert (got[0].full_name, got[0].phone, got[0].company, got[0].last_response_id) == \
        ("Rudi Hartono", "+6281211112222", None, 1)
    later = [{"response_id": 3, "submitted_at": "06/01/2024 08:00:00", "full_name": "Rudi Baru",
              "email": "rudi@contoh.id", "phone": "", "city": "Solo"}]
    assert runs.sync_contacts(spark, form_rows(spark, later), store) == 2
    table, _ = runs.latest_contacts(spark, store)
    assert [(r.full_name, r.phone, r.last_response_id) for r in table.collect()] == [("Rudi Baru", None, 3)]


def test_since_mark_advances_only_with_rows(spark, tmp_path):
    store = str(tmp_path / "mark")
    rows = [{"response_id": i, "submitted_at": t} for i, t in
            enumerate(["31/12/2024 10:00:00", "30/12/2024 09:00:00", "31/12/2024 23:59:59", "bad"], start=1)]
    now = dt.datetime(2025, 1, 1)
    assert runs.run_since_mark(spark, form_rows(spark, rows), store, now) == 2
    assert runs.read_mark(spark, store) == dt.datetime(2024, 12, 31, 23, 59, 59)
    assert runs.run_since_mark(spark, form_rows(spark, rows), store, now) == 0
    assert runs.read_mark(spark, store) == dt.datetime(2024, 12, 31, 23, 59, 59)


def test_first_use_spreads_hot_keys(spark):
    from niaga.operators.versions import flag_first_use

    rows = [(i, "hot" if i % 3 else ("k%d" % (i % 7) if i % 2 else None)) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "id bigint, k string")
    got = {r.id: (r.occurrence, r.is_duplicate)
           for r in flag_first_use(df, F.col("k"), "id", "key", bucket_width=16).collect()}
    seen: dict[str, int] = {}
    for i, k in rows:
        if k is None:
            assert got[i] == (None, False)
            continue
        seen[k] = seen.get(k, 0) + 1
        assert got[i] == (seen[k], seen[k] > 1)


def test_candidate_pairs_hold_every_similar_pair(spark, data_dir):
    names = sorted({r.full_name.strip() for r in spark.read.parquet(
        os.path.join(data_dir, "sf0.001", "form_responses.parquet")).select("full_name").collect()} - {""})
    rng = random.Random(7)
    variants = []
    for name in names[:150]:
        chars = list(name)
        pos = rng.randrange(len(chars))
        edit = rng.choice(["drop", "swap", "insert"])
        if edit == "drop" and len(chars) > 1:
            del chars[pos]
        elif edit == "swap":
            chars[pos] = rng.choice("aeiouy")
        else:
            chars.insert(pos, rng.choice("aeiou "))
        variants.append("".join(chars))
    texts = sorted(set(names + variants + ["A", "Ab", "Abc", "Abd", "É", "Ée", "  x  "]))
    rows = list(enumerate(texts))
    df = spark.createDataFrame(rows, "id bigint, text string")
    for threshold, hot_group in ((0.9, 1_000), (0.8, 1_000), (0.9, 0), (0.85, 2)):
        got = {(r.a, r.b) for r in candidate_pairs(df, threshold, hot_group=hot_group).collect()}
        want = {(i, j) for i, a in rows for j, b in rows
                if i > j and (similarity(a, b) >= threshold or similarity(b, a) >= threshold)}
        assert want <= got
        assert len(got) < len(rows) * (len(rows) - 1) // 2


def test_near_duplicate_job_matches_sequential_scan_on_tables(spark, data_dir):
    from niaga.plans.forms.jobs import fuzzy_duplicate_names

    for table_set in ("sf0.001", "odd"):
        got = {r.response_id: r.is_duplicate
               for r in fuzzy_duplicate_names(spark, os.path.join(data_dir, table_set)).collect()}
        rows = [(r.response_id, r.full_name.strip()) for r in spark.read.parquet(
            os.path.join(data_dir, table_set, "form_responses.parquet")).select("response_id", "full_name").collect()
            if r.full_name.strip()]
        assert got == brute_force_near_duplicates(rows, 0.9)


def test_candidate_pairs_hold_similar_pairs_for_random_texts(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    words = st.text(alphabet="abcde ", min_size=1, max_size=14)

    @settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(words, min_size=2, max_size=30, unique=True), st.sampled_from([0.7, 0.8, 0.9, 0.95]),
           st.sampled_from([0, 1, 1_000]))
    def check(texts, threshold, hot_group):
        rows = list(enumerate(texts))
        df = spark.createDataFrame(rows, "id bigint, text string")
        got = {(r.a, r.b) for r in candidate_pairs(df, threshold, hot_group=hot_group).collect()}
        want = {(i, j) for i, a in rows for j, b in rows
                if i > j and (similarity(a, b) >= threshold or similarity(b, a) >= threshold)}
        assert want <= got

    check()


def test_accepted_leads_have_normalised_contacts(spark):
    # Names and numbers are made up for the test.
    rows = [(1, None, " Budi@Toko.ID ".strip(), "0812-3456-7890"), (2, None, "ani@toko.id", "62 812 0000 1111"), (3, None, "x", "812")]
    leads = spark.createDataFrame(rows, "response_id long, submitted_at timestamp_ntz, email string, phone string")
    found = {r.response_id: (r.email, r.phone, r.accepted) for r in screen_leads(leads).collect()}
    assert found == {1: ("budi@toko.id", "+6281234567890", True), 2: ("ani@toko.id", "+6281200001111", True), 3: ("x", "812", False)}


def test_candidates_by_segments_hold_every_similar_pair(spark):
    rng = random.Random(3)
    texts = sorted({"".join(rng.choice("abcde ") for _ in range(rng.randrange(1, 12))) for _ in range(60)})
    texts = sorted({*texts, *[t[:i] + t[i + 1:] for i, t in enumerate(texts) if len(t) > i + 1]})
    rows = list(enumerate(texts))
    df = spark.createDataFrame(rows, "id bigint, text string")
    want = {(i, j) for i, a in rows for j, b in rows
            if i > j and (similarity(a, b) >= 0.8 or similarity(b, a) >= 0.8)}
    for short in (0, 6, 24):
        got = {(r.a, r.b) for r in candidate_pairs(df, 0.8, hot_group=5, short=short).collect()}
        assert want <= got


def test_short_names_with_a_common_part_are_no_candidates(spark):
    rng = random.Random(11)
    texts = sorted({"Budi " + "".join(rng.choice("abcdefghijklmnop") for _ in range(8)) for _ in range(400)})
    df = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    assert candidate_pairs(df, 0.9).count() < 20


def test_sorted_vowels_leave_fewer_remainders(spark):
    df = spark.createDataFrame([("Siti Amalia",), ("Écru\n😀 oAa",), ("xyz",), ("aia",)], "text string")
    assert [r[0] for r in df.select(_vowels_last("text")).collect()] == ["St mlAaaiii", "Écr\n😀 Aaou", "xyz", "aai"]
    for cuts, most in ((1, 8), (2, 33)):
        plain, sorted_last = df.limit(1).select(F.size(_remainders(F.col("text"), F.lit(cuts))), F.size(_remainders(_vowels_last("text"), F.lit(cuts)))).first()
        assert sorted_last <= most < plain


def test_names_with_vowels_lost_or_added_are_found(spark):
    # Made-up names, some of them with the same letters in another order.
    names = ["Aulia Oei", "Aulia Oe", "Auliia Oei", "aulia oei", "Oei Aulia", "Eouai", "Eouaii", "Iuoae", "Zoë Aïda", "Zoë Aïd", "Siti Aminah 😀", "Siti Aminh 😀",
             "Siti Aminaah 😀", "Satu Iminah", "Sita Iminuh", "Muhammad Rizki", "Muhamad Rizki", "Mohammad Rizki", "Muhammad Rizky", "a", "e", ""]
    rows = list(enumerate(names * 2))
    df = spark.createDataFrame(rows, "rid bigint, name string")
    for threshold in (0.8, 0.9):
        assert {r.rid: r.is_duplicate for r in greedy_near_duplicates(df, "rid", "name", threshold).collect()} == brute_force_near_duplicates(rows, threshold)


def test_a_text_lists_its_remainders_once_for_all_shorter_partners(spark):
    names = ["bcdfghjklmnpq", "bcdfghjklmnpr", "bcdfghjklmnp", "bcdfghjklmn", "cdfghjklmnq", "bcdfghjklm", "bcdfghjklnmp"]
    found = candidate_pairs(spark.createDataFrame(list(enumerate(names)), "id bigint, text string"), 0.9)
    # Just the pairs that are at most two losses apart.
    assert {(r.a, r.b) for r in found.collect()} == {
        (1, 0), (2, 0), (3, 0), (4, 0), (2, 1), (3, 1), (3, 2), (5, 2), (6, 2), (4, 3), (5, 3), (6, 5)}
    # The longer text loses one letter against texts of its own length and of one less, but is listed for that once.
    assert "array_distinct(transform(filter(sequence(" in found._jdf.queryExecution().optimizedPlan().toString()
