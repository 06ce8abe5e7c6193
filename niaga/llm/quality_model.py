"""A factorisation machine that scores the quality of documents.

Features are hashed words and figures on the structure and length of the text.
Every feature has a weight and a short vector; two features that occur together
add the product of their vectors. All pairs are summed in linear time, since
twice their sum is the square of the sum less the sum of the squares.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from niaga.llm.quality_rules import _measure_all
from niaga.llm.texts import per_text

BUCKETS = 4096
FIGURES = 9


def _figures(text: str, m: tuple, distinct: int) -> list[float]:
    """Structure and length of a text, each about 0 to 1."""
    words, chars, symbols, lines, same_lines, repeated, capitals = m
    n = max(words, 1)
    return [1.0, min(1.0, 5 * symbols / max(chars, 1)), same_lines / max(lines, 1), repeated / n, capitals / n,
            distinct / n, min(1.0, chars / n / 20), min(1.0, np.log1p(len(text)) / 12), min(1.0, lines / n)]


def features(texts: list) -> list[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers and values of each text; null counts as empty."""
    out = []
    for text, m in zip(texts, zip(*_measure_all(texts))):
        counts = Counter((text or "").lower().encode().split())
        bucket = np.fromiter((crc32(w) % BUCKETS for w in counts), np.int64, len(counts))
        times = np.fromiter(counts.values(), np.float64, len(counts))
        summed = np.bincount(bucket, times, BUCKETS) if len(counts) else np.zeros(BUCKETS)
        used = summed.nonzero()[0]
        values = np.sqrt(summed[used] / summed.sum()) if len(used) else np.zeros(0)
        out.append((np.concatenate([used, np.arange(BUCKETS, BUCKETS + FIGURES)]).astype(np.int32),
                    np.concatenate([values, _figures(text or "", m, len(counts))]).astype(np.float32)))
    return out


@dataclass
class FactorisationMachine:
    """``weights`` per feature and ``factors`` (features × vector length)."""

    weights: np.ndarray
    factors: np.ndarray

    def score(self, used: np.ndarray, values: np.ndarray) -> float:
        """Probability of good quality of a text with these features."""
        each = self.factors[used] * values[:, None]
        pairs = 0.5 * float((each.sum(axis=0) ** 2 - (each ** 2).sum(axis=0)).sum())
        return float(0.5 + 0.5 * np.tanh(0.5 * (float(self.weights[used] @ values) + pairs)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: list[int], length: int = 8, epochs: int = 12,
        batch: int = 128, rate: float = 0.02, decay: float = 1e-3, seed: int = 7) -> FactorisationMachine:
    """Fit by Adam on the log-loss, with weight decay on the word features."""
    rng = np.random.default_rng(seed)
    total = BUCKETS + FIGURES
    params = [np.zeros(total, np.float32), (0.05 * rng.standard_normal((total, length))).astype(np.float32)]
    mean, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    wanted = np.array(labels, np.float32)
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), batch):
            part = order[at:at + batch]
            x = np.zeros((len(part), total), np.float32)
            for k, i in enumerate(part):
                x[k, rows[i][0]] = rows[i][1]
            weights, factors = params
            summed = x @ factors
            raw = x @ weights + 0.5 * ((summed ** 2).sum(axis=1) - (x ** 2 @ factors ** 2).sum(axis=1))
            wrong = (0.5 + 0.5 * np.tanh(0.5 * raw) - wanted[part]) / len(part)
            grads = [x.T @ wrong, x.T @ (wrong[:, None] * summed) - factors * ((x ** 2).T @ wrong)[:, None]]
            step += 1
            for p, g, m, s in zip(params, grads, mean, square):
                g[:BUCKETS] += decay * p[:BUCKETS]
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return FactorisationMachine(*params)


def quality_model(docs: DataFrame, labels: DataFrame, most_rows: int = 5000) -> FactorisationMachine:
    """Train on a sample of about ``most_rows`` labelled documents (labels: doc_id, quality 0 or 1).

    With no labelled document the model gives every text a score of 0.5.
    """
    rated = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    share = min(1.0, most_rows / max(rated.count(), 1))
    chosen = rated.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    made = per_text("used array<int>, value array<float>",
                    lambda: lambda texts: [list(c) for c in zip(*features(texts))] or [[], []])
    # The sample is bounded by most_rows, so it can go to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "quality", made(F.col("text")).alias("f")).collect()
    if not rows:
        return FactorisationMachine(np.zeros(BUCKETS + FIGURES, np.float32), np.zeros((BUCKETS + FIGURES, 1), np.float32))
    rows.sort(key=lambda r: (r["doc_id"], r["quality"], r["f"]["used"]))
    return fit([(np.array(r["f"]["used"]), np.array(r["f"]["value"], np.float32)) for r in rows], [r["quality"] for r in rows])


def score_quality(docs: DataFrame, model: FactorisationMachine, result: str = "quality_score") -> DataFrame:
    """``docs`` with a double column ``result`` from 0 to 1, read from column text alone; null counts as empty."""
    made = per_text("score double", lambda: lambda texts: [[model.score(*f) for f in features(texts)]])
    return docs.withColumn(result, made(F.col("text"))["score"])
