"""SimHash components against comparing every pair, on texts that the tests make up."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from niaga.llm.fingerprints import fingerprint_components, fingerprint_links, simhash, spanning_links


def slow_simhash(text: str | None, width: int = 4) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in lowered).split(" ") if w]
    shingles = [" ".join(words[i:i + width]) for i in range(max(len(words) - width + 1, 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values: list[int], distance: int) -> dict[int, int]:
    """Fingerprint → least fingerprint reachable, by comparing every pair."""
    values = sorted(set(values))
    least = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= distance and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def unsigned(value: int) -> int:
    return value & (1 << 64) - 1


@pytest.mark.parametrize("text", [None, "", " \t\n", "one", "Ünï ÜB a b c", "a b c d", "A b c D e f g " * 40, "x " * 5000])
def test_fingerprint_equals_counting_bits_one_by_one(text):
    assert unsigned(simhash(None if text is None else text.encode())) == slow_simhash(text)


def test_long_texts_are_counted_in_parts(monkeypatch):
    text = " ".join(str(i * i % 97) for i in range(300))
    monkeypatch.setattr("niaga.llm.fingerprints.CHUNK", 64)
    assert unsigned(simhash(text.encode())) == slow_simhash(text)


def random_fingerprints(rng: random.Random, centres: int, around: int, flips: int) -> list[int]:
    out = set()
    for _ in range(centres):
        value = rng.getrandbits(64)
        for _ in range(around):
            out.add(value)
            for _ in range(rng.randint(1, flips)):
                value ^= 1 << rng.randrange(64)
    return sorted(out)


@pytest.mark.parametrize("seed", range(12))
def test_spanning_links_connect_like_all_pairs(seed):
    rng = random.Random(seed)
    values = random_fingerprints(rng, rng.randint(1, 30), rng.randint(1, 40), rng.randint(1, 9))
    links = spanning_links(np.array(values, np.uint64), 4)
    joined = {v: v for v in values}
    for side_a, side_b in links:
        for a, b in zip(side_a.tolist(), side_b.tolist()):
            assert (a ^ b).bit_count() <= 4
            old, new = sorted((joined[a], joined[b]), reverse=True)
            joined = {v: new if g == old else g for v, g in joined.items()}
    assert joined == components(values, 4)


@pytest.mark.parametrize("file_rows", [16_384, 7])  # the second splits files into parts
def test_links_over_a_table(spark, file_rows):
    from niaga.llm.components import connected_components
    values = random_fingerprints(random.Random(5), 40, 12, 6)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"), 4, file_rows)
    found = {unsigned(r["member"]): unsigned(r["component"]) for r in connected_components(links).collect()}
    found |= {c: c for c in found.values()}
    groups = {frozenset(v for v in found if found[v] == c) for c in found.values()}
    wanted = components(values, 4)
    assert groups == {frozenset(v for v in values if wanted[v] == c) for c in values if list(wanted.values()).count(c) > 1}


def test_components_of_documents(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    long_text = " ".join(rng.choice(words) for _ in range(3000))
    texts = [None, "", "  ", "one", "ONE", long_text, long_text + " end", "start " + long_text, "a b c d e", "a b c d e"]
    for _ in range(30):
        text = [rng.choice(words) for _ in range(300)]
        texts.append(" ".join(text))
        text[rng.randrange(300)] = "changed"
        texts.append(" ".join(text))
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "one", 1), (3, "one", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component int")  # the last column's name clashes with one inside
    found = [(r["doc_id"], unsigned(r["fingerprint"]), r["component_id"]) for r in fingerprint_components(docs).collect()]
    prints = {i: slow_simhash(t) for i, t, _ in rows}
    least = components(list(prints.values()), 4)
    wanted = [(i, slow_simhash(t), min(j for j, p in prints.items() if j is not None and least[p] == least[slow_simhash(t)])) for i, t, _ in rows]
    assert sorted(found, key=str) == sorted(wanted, key=str)
    assert fingerprint_components(docs.where(F.lit(False))).count() == 0
