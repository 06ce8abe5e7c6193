"""The prefix trie against building it turn by turn, on conversations that the tests make up."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from niaga.llm.prefix_trie import end_digests, prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, name string, depth int"  # the last two clash with names inside


def slow_trie(rows, everyone):
    talks = {c: [] for c in everyone}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv, turns in talks.items():
        path = tuple(t[2:] for t in sorted(turns))
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
        talks[conv] = path
    out = []
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        leaves = [p for p in below if not any(q != p and q[:len(p)] == p for q in below)]
        ends = ",".join(str(c) for c in sorted(convs) if talks[c] == path)
        out.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                    sum(len(p) == len(path) + 1 for p in below), len(leaves),
                    sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), sha256(ends.encode()).hexdigest() if ends else None))
    return sorted(out)


def told(nodes, ends):
    return sorted(tuple(r) for r in nodes.join(end_digests(ends), ["conv_id", "depth"], "left").select(*nodes.columns, "ends_sha256").collect())


@pytest.mark.parametrize("seed, longest", [(1, 1), (2, 3), (3, 9), (4, 34)])
def test_equals_building_turn_by_turn(spark, seed, longest):
    rng = random.Random(seed)
    rows = []
    for conv in range(40):
        same = True  # most conversations share an opening
        for turn in range(rng.randint(0, longest)):
            same = same and rng.random() < 0.9
            text = f"t{turn}" if same else rng.choice(["é", "yes", "", None, "a longer text"])
            rows.append((conv * 3, turn, ["user", "assistant", None][turn % 3], text, "x", 1))
    everyone = [c * 3 for c in range(41)] + [-5]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in everyone], "conv_id bigint"))
    assert told(*found) == slow_trie(rows, everyone)


def test_null_and_repeated_rows(spark):
    rows = [(1, 0, "user", "a", "x", 1), (1, 0, "user", "a", "x", 1), (1, None, "user", "first", "x", 1), (2, None, "user", "first", "x", 1),
            (2, 5, "user", "a", "x", 1), (None, 0, "user", "a", "x", 1), (3, 0, None, None, "x", 1), (4, 0, "", "", "x", 1)]
    assert told(*prefix_trie(spark.createDataFrame(rows, SCHEMA))) == slow_trie(rows, [])


def test_empty_table_has_no_node(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == 0 and ends.count() == 0
