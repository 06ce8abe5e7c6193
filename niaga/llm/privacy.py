"""Removing personal data, and the words that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. Each
value found is a protected entity. Words that stand near an entity again and again,
and hardly anywhere else in the corpus, disclose it even when the value itself is
gone: their pointwise mutual information with the entity comes close to all the
information the entity carries. Such words are generalised wherever they occur.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from niaga.llm.texts import free_name, per_text
from niaga.session import staged

KINDS = ("email", "ip", "card", "phone", "term")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive, and only from the start of a run of digits, so long runs are read once.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]+")
NOT_DIGIT = re.compile(r"[^0-9]")


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Addresses, found from each @ outwards: the time grows with the text, whatever it holds."""
    found, last = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            found.append((start, last))
        at = text.find("@", at + 1)
    return found


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the values that the patterns find, by kind, then start."""
    found = [("email", a, b) for a, b in _emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0]) if m.end() - m.start() >= 13 else ""
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return found


def _around(text: str, start: int, end: int, reach: int) -> str:
    """The text up to ``reach`` characters either side of a span, cut at whole words."""
    left, right = text[max(0, start - reach):start], text[end:end + reach]
    if start > reach:
        left = left.partition(" ")[2]
    if end + reach < len(text):
        right = right.rpartition(" ")[0]
    return f"{left} \n {right}"


def _words(text: Column) -> Column:
    return F.split(F.lower(text), r"[^\p{L}]+")


def _entities(text: str, reach: int) -> list[dict[str, str]]:
    """Each different value that the patterns find, with the text around all its places."""
    around: dict[str, list[str]] = {}
    for kind, a, b in personal_spans(text):
        around.setdefault(f"{kind}:{text[a:b].lower()}", []).append(_around(text, a, b, reach))
    return [{"value": value, "around": " \n ".join(parts)} for value, parts in around.items()]


def disclosing_terms(docs: DataFrame, least_contexts: int = 3, threshold: float = 0.9, reach: int = 60,
                     broadcast_rows: int = 100_000) -> DataFrame | None:
    """(doc_id, terms): the disclosing words in each document that has any; None if the corpus has none.

    A word near an entity in at least ``least_contexts`` different texts (copies of a text
    count once) is a candidate, also when a fixed signature holds both. It discloses the
    entity when their mutual information reaches ``threshold`` of the entity's own
    information, counted over all documents.
    """
    seen = per_text("entity array<struct<value: string, around: string>>", lambda: lambda texts: [[
        _entities(text, reach) if text else [] for text in texts]])
    entities = docs.select(F.xxhash64("text").alias("whole"), F.explode(seen(F.col("text"))["entity"]).alias("e"))
    near = staged(entities.select("whole", "e.value", F.array_distinct(_words(F.col("e.around"))).alias("words")), "privacy")
    pairs = near.select("whole", "value", F.explode("words").alias("term")).where(F.length("term") > 2) \
        .groupBy("value", "term", "whole").agg(F.count("*").alias("docs")) \
        .groupBy("value", "term").agg(F.count("*").alias("contexts"), F.sum("docs").alias("together")) \
        .where(F.col("contexts") >= least_contexts)
    candidates = staged(pairs.join(near.groupBy("value").agg(F.count("*").alias("entity_docs")), "value"), "privacy")
    if candidates.isEmpty():
        return None

    # Words are counted before they meet the candidates, so that join grows with the vocabulary, not with the text.
    words = docs.select("doc_id", F.explode(F.array_distinct(_words(F.col("text")))).alias("term"))
    counts = words.groupBy("term").agg(F.count("*").alias("term_docs"))
    total = F.lit(float(docs.count()))
    shared = F.log(F.col("together") * total / (F.col("entity_docs") * F.col("term_docs")))
    disclosing = staged(candidates.join(counts, "term").where(shared >= threshold * F.log(total / F.col("entity_docs")))
                        .where(F.col("entity_docs") < total).select("term").distinct(), "privacy")
    if disclosing.isEmpty():
        return None

    def beside(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if df.count() <= broadcast_rows else df

    return beside(staged(words.join(beside(disclosing), "term").groupBy("doc_id").agg(F.collect_set("term").alias("terms")), "privacy"))


def _sanitised(texts: list, terms: list | None) -> list:
    spans, clean = [], []
    for n, text in enumerate(texts):
        found = personal_spans(text) if text else []
        hidden = set(terms[n] or ()) if terms else ()
        if hidden:
            found += [("term", *m.span()) for m in WORD.finditer(text) if m[0].lower() in hidden]
        spans.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
        out, last = [], 0
        for a, b, kind in sorted((a, b, k) for k, a, b in found):
            if a >= last:
                out += [text[last:a], f"<{kind.upper()}>"]
            last = max(last, b)  # overlapping values are hidden together
        clean.append("".join([*out, text[last:]]) if found else text)
    return [spans, clean]


def sanitise(docs: DataFrame, result: str = "privacy", **limits: float) -> DataFrame:
    """``docs`` with a struct column ``result``: spans (kind, start and end in code points) and text without them.

    Needs columns doc_id and text. Each value found is replaced by its kind, such as
    ``<EMAIL>``; disclosing words by ``<TERM>``. Null texts have no spans and stay null.
    ``limits`` go to ``disclosing_terms``.
    """
    fields = "spans array<struct<kind: string, start: int, end: int>>, text string"
    terms = disclosing_terms(docs.select("doc_id", "text"), **limits)
    plain = per_text(fields, lambda: lambda texts: _sanitised(texts, None))(F.col("text"))
    if terms is None:
        return docs.withColumn(result, plain)
    name = free_name(docs, "terms")
    joined = docs.join(terms.withColumnsRenamed({"terms": name, "doc_id": f"{name}_of"}), F.col("doc_id") == F.col(f"{name}_of"), "left")
    both = per_text(fields, lambda: lambda texts, words: _sanitised(texts, words), columns=2)
    return joined.withColumn(result, both(F.col("text"), F.col(name))).drop(name, f"{name}_of")
