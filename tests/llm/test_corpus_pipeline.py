"""Each stage of the corpus pipeline, and all of them in a row, on made-up documents."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from niaga.llm.tokens import tokenizer_file

KINDS = {"aa": ["the", "thing", "ation", "over", "with", "ly"], "bb": ["ñor", "ción", "el", "los", "mente", "ado"]}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """240 plain texts, then one document for each thing that a stage looks for."""
    rng = random.Random(8)

    def text(kind: str, words: int = 120) -> str:
        return " ".join("".join(rng.choices(KINDS[kind], k=3)) for _ in range(words))

    rows = [(i, text(k), k, "s") for i, k in enumerate(["aa", "bb"] * 120)]
    item = text("aa", 30)
    rows += [(500, rows[0][1], "aa", "s"), (501, rows[1][1] + " " + text("bb", 3), "bb", "s"),  # a copy and a near-copy
             (502, text("aa", 40) + " " + item + " " + text("aa", 40), "aa", "s"),  # a benchmark item
             (503, text("bb") + " write to someone@made-up.example or 10.0.0.7 now", "bb", "s"),
             (504, None, "aa", "s"), (505, "12 ½ !!", None, "s")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, {r[0]: r[1] for r in rows}


@pytest.mark.parametrize("stage, gone", [(0, {504, 505}), (1, {500, 501}), (2, {502}), (3, set())])
def test_a_stage_drops_only_what_it_looks_for(spark, corpus, stage, gone):
    folder, texts = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.STAGES[stage][1](spark, docs, folder)
    assert kept.columns == docs.columns
    found = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert set(found) == set(texts) - gone
    changed = {i for i in found if (found[i] or "") != (texts[i] or "")}
    assert changed == ({503} if stage == 3 else set())
    if changed:
        assert "someone" not in found[503] and "10.0.0.7" not in found[503]


def test_all_stages_end_in_packed_documents(spark, corpus):
    folder, texts = corpus
    pieces: dict = {}
    windows: dict = {}
    for r in corpus_pipeline.run(spark, folder).collect():
        pieces.setdefault(r["doc_id"], []).append((r["start"], bytes(r["tokens"])))
        windows.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert set(pieces) == set(texts) - {500, 501, 502, 504, 505}
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    for i in set(pieces) - {503}:
        ids = np.frombuffer(b"".join(t for _, t in sorted(pieces[i])), "<u4")
        assert ids.tolist() == [*tokenizer.encode(texts[i], add_special_tokens=False).ids, 1]
    for parts in windows.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 2048
