"""Hard negatives against scoring every row, on vectors that the tests make up."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from niaga.llm.negatives import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"  # the last column's name clashes with one of the result


def slow_negatives(rows, positives=5, negatives=10):
    usable = {}
    for vec_id, vector, label, _ in rows:
        if vec_id is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[vec_id] = label, [math.floor(256 * x) for x in vector]
    out = []
    for anchor, (label, vector) in usable.items():
        if anchor % 10 == 0:
            scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (other, v) in usable.items() if i != anchor)
            for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
                fit = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:negatives]
                out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fit, 1)]
    return sorted(out)


def rounded(rng: random.Random, width: int, step: int) -> list[float]:
    return [round(rng.gauss(0, 1) * step) / step for _ in range(width)]  # exact as a float, with many ties for small steps


@pytest.mark.parametrize("seed, rows, width, step, shard_rows", [(1, 300, 8, 64, 10_000), (2, 300, 5, 2, 50), (3, 12, 4, 1, 5), (4, 400, 2, 64, 64)])
def test_equals_scoring_every_row(spark, seed, rows, width, step, shard_rows):
    rng = random.Random(seed)
    common = rounded(rng, width, step)  # a third of the rows are copies
    data = [(i, common if rng.random() < 0.33 else rounded(rng, width, step), rng.randrange(3), "x") for i in range(rows)]
    data += [(rows, None, 1, "x"), (None, common, 1, "x"), (rows + 1, common, None, "x"), (rows + 2, [None] * width, 1, "x"),
             (rows + 3, [math.nan] * width, 1, "x"), (rows + 4, [math.inf] * width, 1, "x"), (rows + 5, common[:1], 1, "x"), (rows + 6, [], 1, "x"), data[0]]
    found = hard_negatives(spark.createDataFrame(data, SCHEMA), F.col("vec_id") % 10 == 0, centres=4, shard_rows=shard_rows)
    assert sorted(tuple(r) for r in found.collect()) == slow_negatives(data)


def test_tables_without_any_pair(spark):
    for data in ([], [(0, [1.0, 2.0], 1, "x")], [(0, [1.0], 1, "x"), (1, [1.0], 2, "x")]):
        assert hard_negatives(spark.createDataFrame(data, SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
