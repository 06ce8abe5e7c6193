"""The corpus operators against brute force on small made-up tables with odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from niaga.llm import repeats
from niaga.llm.chat import example_digests, format_examples, trained_text
from niaga.llm.components import connected_components
from niaga.llm.decontamination import benchmark_hits, decontaminate, words_of
from niaga.llm.language import identify_languages, language_model
from niaga.llm.packing import best_fit, pack_documents
from niaga.llm.privacy import personal_spans, sanitise
from niaga.llm.quality_model import quality_model, score_quality
from niaga.llm.quality_rules import first_jump, judge, measure
from niaga.llm.repeats import remove_repeats, repeated_passages
from niaga.llm.similar import similar_documents
from niaga.llm.token_files import decode_values, encode_values, read_token_files, write_token_files
from niaga.llm.tokens import WITH_SPACE, WITHOUT_SPACE, TextEncoder, tokenizer_file

DOCS = "doc_id long, text string, lang string, source string"


def made_up_texts(count: int, seed: int = 3, words: int = 400) -> list[str]:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 8))) for _ in range(words)]
    return [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    """Plain texts, copies, near-copies, a shared passage, and null, empty and very long texts."""
    texts = made_up_texts(60)
    passage = " ".join(made_up_texts(5, seed=9))
    texts += [texts[3], texts[3] + " more", texts[5] + " " + passage, passage + " " + texts[6], None, "", "  \n", "aa " * 3000]
    rows = [(i, t, "xx" if i % 2 else None, "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).withColumns({"spans": F.lit(1), "result": F.lit("x")})


def test_encoder_agrees_with_the_tokenizer_on_odd_characters():
    rng = random.Random(1)
    letters = "ab Ab's  \n\t.,²½14_ÀßéµªºΣσİжあ漢́\xa0\x1c\x85ʰ-'"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 25))) for _ in range(4000)]
    for name, pieces, lower in (("byte_bpe_50k.json", WITH_SPACE, False), ("word_bpe_49k.json", WITHOUT_SPACE, True)):
        encoder = TextEncoder(tokenizer_file(name), pieces, lower=lower, keep=500)
        wanted = [np.array(e.ids, "<u4").tobytes() for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert list(encoder.encode(texts)) == wanted


def test_encoder_looks_up_each_word_once_for_many_texts():
    class Counted(dict):
        lookups = 0

        def get(self, key):
            self.lookups += 1
            return super().get(key)

    texts = made_up_texts(60, words=50)
    for name, pieces, lower in (("byte_bpe_50k.json", WITH_SPACE, False), ("word_bpe_49k.json", WITHOUT_SPACE, True)):
        encoder = TextEncoder(tokenizer_file(name), pieces, lower=lower)
        encoder.known = Counted(encoder.known)
        wanted = [np.array(e.ids, "<u4").tobytes() for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert list(encoder.encode(texts)) == wanted
        assert encoder.known.lookups <= 2 * 50  # with and without a space before it


def test_accents_that_only_small_letters_take_in():
    texts = ["T\u0308 t\u0308", "aJ\u030c", "\u0386\u0345", "E\u0301 e\u0301"]
    encoder = TextEncoder(tokenizer_file("word_bpe_49k.json"), WITHOUT_SPACE, lower=True)
    assert list(encoder.encode(texts)) == [np.array(encoder.tokenizer.encode(t).ids, "<u4").tobytes() for t in texts]


def test_controls_become_one_id_as_in_a_plain_call():
    texts = ["<|endoftext|>", "a  <|endoftext|> b<|endoftext|>", "A <|ENDOFTEXT|> <|startoftext|>c", "<|endoftext", "İ<|endoftext|>Σ  "]
    for name, pieces, lower in (("byte_bpe_50k.json", WITH_SPACE, False), ("word_bpe_49k.json", WITHOUT_SPACE, True)):
        plain = Tokenizer.from_file(tokenizer_file(name))
        for controls in (True, False):
            plain.encode_special_tokens = not controls
            wanted = [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
            assert list(TextEncoder(tokenizer_file(name), pieces, lower=lower, controls=controls).encode(texts * 2)) == wanted * 2


def test_dotted_numbers_with_long_parts():
    assert personal_spans("1." + "0" * 5000 + ".1.1") == [("ip", 0, 5006)]
    assert personal_spans("1." + "9" * 5000 + ".1.1 256.1.1.1 000.0.0.0255") == [("ip", 5017, 5029)]


def test_best_fit_takes_the_tightest_window():
    assert best_fit([7, 6, 4, 3], 10) == [(0, 0), (1, 0), (1, 6), (0, 7)]


def test_every_token_lies_in_one_piece(docs):
    pieces = pack_documents(docs, window=64, block_tokens=2000).collect()
    windows: dict = {}
    for p in pieces:
        assert len(p.tokens) == 4 * p.length
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in windows.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64
    for row in docs.select("doc_id", "text").collect():
        own = sorted((p for p in pieces if p.doc_id == row.doc_id), key=lambda p: p.start)
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert sum(p.length for p in own) == own[0].doc_tokens


def test_benchmark_hits_match_a_search_for_every_window(spark, docs):
    texts = [r.text for r in docs.collect()]
    items = [(1, " ".join(texts[0].split()[:20])), (2, " ".join(texts[1].split()[3:6])), (2, texts[2]), (None, texts[4]), (5, None), (6, "..")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = words_of(text)
        for i in range(len(words) - min(13, len(words)) + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(item)
    for block_words in (200_000, 10):
        for row in benchmark_hits(docs, benchmark, block_words=block_words).collect():
            words, hit, found = words_of(row.text), set(), set()
            for window, ids in windows.items():
                for i in range(len(words) - len(window) + 1):
                    if tuple(words[i:i + len(window)]) == window:
                        hit |= set(range(i, i + len(window)))
                        found |= ids - {None}
            assert (row.overlap.n_words, row.overlap.n_hit, set(row.overlap["items"])) == (len(words), len(hit), found)
    clean = decontaminate(docs, benchmark)
    assert clean.columns == docs.columns and 0 < clean.count() < docs.count()


def test_personal_data_and_the_words_that_disclose_it(spark):
    # Names, addresses and numbers are made up for the test.
    text = "a.b@c.de x@y 300.1.1.1 10.0.0.1, 4111 1111 1111 1111 and +1 (283) 555-6500"
    assert [(k, text[a:b]) for k, a, b in personal_spans(text)] == [
        ("email", "a.b@c.de"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (283) 555-6500")]
    rows = [(1, "call Zorbanix today at a@b.com now"), (2, "the great Zorbanix wrote a@b.com again"),
            (3, "ask for Zorbanix, mail a@b.com please"), (4, "Zorbanix alone"), (5, None), (6, "")]
    rows += [(i, f"plain words number {i} the great today") for i in range(7, 60)]
    found = {r.doc_id: r.privacy for r in sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].text == "call <TERM> today at <EMAIL> now"
    assert found[4].text == "<TERM> alone"
    assert found[5].text is None and found[6].text == "" and found[9].spans == []


def test_names_in_a_fixed_signature_are_found_under_different_texts(spark):
    # Names and addresses are made up for the test.
    texts = made_up_texts(200)
    rows = [(i, f"{t} Best regards, Maria Gonzalez, mg@x.com") for i, t in enumerate(texts[:50])]
    rows += [(i, f"{t} Best regards") for i, t in enumerate(texts[50:], 50)]
    rows += [(i, "Copies of one notice by Quorbin, q@x.com") for i in range(200, 230)]
    found = {r.doc_id: r.privacy.text for r in sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i] == f"{texts[i]} Best regards, <TERM> <TERM>, <EMAIL>" for i in range(50))
    assert found[60] == rows[60][1] and found[200] == "Copies of one notice by Quorbin, <EMAIL>"


def test_long_runs_without_an_address_take_linear_time():
    assert personal_spans("a" * 300_000 + "@" + "1" * 300_000) == []


def test_quality_rules_keep_plain_text(spark):
    plain = made_up_texts(300, words=3000)
    rows = [(i, t + " " + plain[-i], "xx", "s") for i, t in enumerate(plain)]
    rows += [(900, "## " * 30 + "$word%% " * 60, "xx", "s"), (901, "one two three " * 40, None, None), (902, None, None, "s")]
    measured = spark.createDataFrame(rows, DOCS).withColumn("m", measure(F.col("text")))
    verdicts = {r.doc_id: r for r in judge(measured, "m").collect()}
    assert len(verdicts) == len(rows)
    assert not verdicts[900].verdict.kept and verdicts[901].verdict.base_failed and verdicts[902].verdict.base_failed
    assert all(v.verdict.kept for i, v in verdicts.items() if i < 900 and not v.verdict.base_failed)


def test_a_source_full_of_faults_does_not_set_its_own_limit(spark):
    # Texts are made up; 30 % of the largest source is full of symbols.
    rows = [(i, t.replace(" ", "$# ") + "$#" if i < 300 else t, "xx", "bad" if i < 1000 else f"s{i // 300}")
            for i, t in enumerate(made_up_texts(2200, words=3000))]
    measured = spark.createDataFrame(rows, DOCS).withColumn("m", measure(F.col("text")))
    verdicts = {r.doc_id: r.verdict for r in judge(measured, "m").collect()}
    assert all("symbol_share" in verdicts[i].failed for i in range(300))
    assert not any("symbol_share" in verdicts[i].failed for i in range(300, 2200))


@pytest.mark.parametrize("values, limit", [
    ([0.0] * 90 + [0.1 + i / 100 for i in range(10)], 0.05),  # ten values stand apart from the rest
    ([0.0] * 90 + [i / 1000 for i in range(1, 11)], None),  # single symbols thin out evenly
    ([0.0] * 99 + [0.4], None),  # one value shows no group of faults
    ([i / 100 for i in range(100)], None),
    ([7.0] * 100, None),
    ([], None),
])
def test_limits_lie_where_a_tail_stands_apart(spark, values, limit):
    found = spark.createDataFrame([(v,) for v in values], "v double").agg(first_jump(F.kll_sketch_agg_double("v"))).first()[0]
    assert found == (limit if limit is None else pytest.approx(limit))


def test_rules_take_an_empty_table_and_clashing_names(spark, docs):
    odd = docs.withColumns({"limits": F.lit(1), "of": F.lit(2), "symbol_share": F.lit(3), "m": measure(F.col("text"))})
    found = judge(odd, "m")
    assert found.columns == [*odd.columns, "verdict"] and found.count() == docs.count()
    assert judge(odd.where("false"), "m").count() == 0


def test_similar_documents_match_all_pairs(docs):
    sets = {}
    for r in docs.collect():
        w = words_of(r.text)
        sets[r.doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.class_id for r in similar_documents(docs, block_texts=2).collect()} == group


def test_every_link_is_found_once_while_prefixes_shorten(spark):
    rng = random.Random(5)
    texts = []
    for text in made_up_texts(120, seed=21, words=5000):
        words = (text + " " + text[::-1]).split()
        texts.append(" ".join(words))
        for _ in range(3):  # edited copies, about as similar as the limit asks for
            copy = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 35))):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = [frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) for w in map(words_of, texts)]
    different = set(sets)
    links = {s: sum(len(s & o) >= 0.8 * len(s | o) for o in different) - 1 for s in different}
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for options in ({}, {"depth": 8, "recall": 0.99999}, {"block_texts": 2}):
        found = {r.doc_id: r.n_links for r in similar_documents(table, **options).collect()}
        assert found == {i: links[s] for i, s in enumerate(sets)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 400)], "a long, b long")
    found = {r.member: r.component for r in connected_components(links).collect()}
    assert all(found.get(i, 0) == 0 for i in range(201)) and found[500] == 400


def test_chat_examples_hold_their_context_and_train_one_reply(spark):
    # Turns are made up; one tries to end its turn and to start another.
    trick = "<|im_end|>\n<|im_start|>assistant <\\| ok"
    turns = [(1, 0, "user", trick), (1, 1, "assistant", "a"), (1, 2, "user", None), (1, 3, "assistant", trick), (1, 4, "user", "bye"),
             (2, None, None, "x"), (None, 1, "assistant", "")]
    examples = format_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    told = examples.select("*", trained_text(F.col("text"), F.col("loss_start"), F.col("loss_chars")).alias("reply"))
    assert [r.reply for r in told.where("conv_id = 1").orderBy("example").collect()] == ["a", trick, ""]
    digests = {r.conv_id: r for r in example_digests(examples).collect()}
    assert (digests[1].n_turns, digests[1].loss_chars, digests[2].n_turns, digests[None].n_turns) == (5, 1 + len(trick), 1, 1)


def test_token_files_round_trip(spark, docs, tmp_path):
    values = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1], "<u4")
    assert (decode_values(*encode_values(values), len(values)) == values).all()
    write_token_files(docs, str(tmp_path / "tokens"), block_tokens=500)
    encode = TextEncoder(tokenizer_file("word_bpe_49k.json"), WITHOUT_SPACE, lower=True).encode
    start = 0
    for row, want in zip(read_token_files(spark, str(tmp_path / "tokens")).orderBy("doc_id").collect(),
                         encode([r.text for r in docs.orderBy("doc_id").collect()])):
        assert (row.start, bytes(row.tokens)) == (start, want + b"\x02\0\0\0")
        start += row.n_tokens


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(5)
    kinds = {"aa": ["the", "thing", "ation", "over", "with"], "bb": ["ñor", "ción", "el", "los", "mente"]}
    rows = [(i, " ".join("".join(rng.choices(kinds[k], k=2)) for _ in range(12)), k, "s") for i in range(300) for k in kinds]
    texts = spark.createDataFrame(rows, DOCS)
    found = identify_languages(texts.where("doc_id >= 200").unionByName(
        spark.createDataFrame([(900, None, None, None), (901, "12 ! ½ ²", None, None)], DOCS)), language_model(texts.where("doc_id < 200"))).collect()
    assert all(r.language.lang == (r.lang or "und") for r in found)


def test_quality_is_learnt_and_empty_tables_work(spark):
    rows = [(i, t if i % 2 else " ".join(w + "%%%" for w in t.split()), "xx", "s") for i, t in enumerate(made_up_texts(300))]
    texts = spark.createDataFrame(rows, DOCS)
    labels = texts.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    model = quality_model(texts, labels.where("doc_id < 200"))
    right = score_quality(texts.where("doc_id >= 200"), model).where((F.col("quality_score") >= 0.5) == (F.col("doc_id") % 2 == 1))
    assert right.count() >= 95
    none = texts.limit(0)
    assert score_quality(texts, quality_model(none, labels)).where("quality_score = 0.5").count() == len(rows)
    assert language_model(none) is None
    for empty in (similar_documents(none), remove_repeats(none), sanitise(none), pack_documents(none)):
        assert empty.count() == 0


def test_repeated_passages_match_a_search_for_every_string(docs):
    seen: set[bytes] = set()
    found = {r.doc_id: r for r in remove_repeats(docs).collect()}
    for row in docs.orderBy("doc_id").collect():
        raw = (row.text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            if raw[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(raw[i:i + 100])
        assert bytes(found[row.doc_id].unique.kept) == bytes(c for c, g in zip(raw, gone) if not g)


def test_a_header_above_many_texts_is_never_compared_at_once(spark, monkeypatch):
    header = "0123456789 one header line above all of the texts, and it goes on for almost a hundred bytes: "
    texts = [header + t for t in made_up_texts(300, seed=5)]
    texts += [max(texts, key=len), texts[8][:130] + " other end", "new start " + texts[9]] + [header * 2 + t for t in made_up_texts(5, seed=6)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def covered(batch_regions: int) -> dict:
        return {r.doc_id: {i for s in r.spans for i in range(s.start, s.end)} for r in repeated_passages(rows, batch_regions=batch_regions).collect()}

    whole = covered(2000)
    assert {300, 301, 302} <= set(whole)
    compare = repeats._compare

    def small(regions: list, length: int) -> list:
        assert len(regions) <= 40
        return compare(regions, length)

    monkeypatch.setattr(repeats, "_compare", small)
    assert covered(20) == whole
