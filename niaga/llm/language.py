"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of a word forwards and backwards and labels
every byte with language probabilities. A word's labels are pooled, and the
words' together give the probabilities of the document. Reading starts afresh at
each word, so a task labels every distinct word once, however often it occurs.

Training runs in numpy by backpropagation through time on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from niaga.llm.texts import per_text

UNKNOWN = "und"
LONGEST = 32  # bytes read in one go; longer words are read in parts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _read(inputs: np.ndarray, recur: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, list]:
    """States after every byte of equally long words ``x`` (words × bytes), and what the gradient needs."""
    size = recur.shape[0]
    state = np.zeros((len(x), size), np.float32)
    states, steps = np.empty((x.shape[1], len(x), size), np.float32), []
    for t in range(x.shape[1]):
        given, carried = inputs[x[:, t]], state @ recur
        gates = _sigmoid(given[:, :2 * size] + carried[:, :2 * size])
        keep, reset = gates[:, :size], gates[:, size:]
        fresh = np.tanh(given[:, 2 * size:] + reset * carried[:, 2 * size:])
        steps.append((state, keep, reset, fresh, carried[:, 2 * size:]))
        state = fresh + keep * (state - fresh)
        states[t] = state
    return states, steps


def _unread(recur: np.ndarray, x: np.ndarray, steps: list, of_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input table and the recurrent weights, going back through time."""
    of_inputs, of_recur = np.zeros((256, recur.shape[1]), np.float32), np.zeros_like(recur)
    back = np.zeros_like(of_states[0])
    for t in reversed(range(x.shape[1])):
        state, keep, reset, fresh, carried = steps[t]
        back = back + of_states[t]
        of_keep = back * (state - fresh) * keep * (1 - keep)
        of_fresh = back * (1 - keep) * (1 - fresh ** 2)
        of_reset = of_fresh * carried * reset * (1 - reset)
        given = np.hstack([of_keep, of_reset, of_fresh])
        carried_back = np.hstack([of_keep, of_reset, of_fresh * reset])
        of_inputs += (x[:, t] == np.arange(256)[:, None]).astype(np.float32) @ given
        of_recur += state.T @ carried_back
        back = back * keep + carried_back @ recur.T
    return of_inputs, of_recur


@dataclass
class ByteReader:
    """The trained network: tables of both directions, and output weights with a bias row."""

    languages: list[str]
    weights: list[np.ndarray]  # inputs and recurrent weights forwards, the same backwards, outputs

    def labels(self, x: np.ndarray) -> np.ndarray:
        """Log-probabilities of the languages at every byte (bytes × words × languages)."""
        return self._forward(x)[0]

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        ahead, steps = _read(self.weights[0], self.weights[1], x)
        behind, back_steps = _read(self.weights[2], self.weights[3], x[:, ::-1])
        both = np.concatenate([ahead, behind[::-1], np.ones((*ahead.shape[:2], 1), np.float32)], axis=2)
        scores = both @ self.weights[4]
        scores -= scores.max(axis=2, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=2, keepdims=True)), both, steps, back_steps

    def gradients(self, x: np.ndarray, language: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy over all bytes of words ``x`` in the given languages."""
        logs, both, steps, back_steps = self._forward(x)
        wrong = np.exp(logs)
        wrong[:, np.arange(len(x)), language] -= 1
        wrong /= x.size
        size = self.weights[1].shape[0]
        of_both = wrong @ self.weights[4].T
        ahead = _unread(self.weights[1], x, steps, of_both[:, :, :size])
        behind = _unread(self.weights[3], x[:, ::-1], back_steps, of_both[::-1, :, size:2 * size])
        return [*ahead, *behind, np.einsum("tbi,tbj->ij", both, wrong)]


def train(words: list[tuple[bytes, int]], languages: list[str], size: int = 16, epochs: int = 4,
          batch: int = 256, rate: float = 0.01, seed: int = 7) -> ByteReader:
    """Fit a network on (word, language number) pairs with Adam."""
    rng = np.random.default_rng(seed)
    shapes = [(256, 3 * size), (size, 3 * size)] * 2 + [(2 * size + 1, len(languages))]
    model = ByteReader(languages, [(rng.standard_normal(s) * 0.2).astype(np.float32) for s in shapes])
    mean, square = [np.zeros(s, np.float32) for s in shapes], [np.zeros(s, np.float32) for s in shapes]
    by_length: dict[int, list] = {}
    for word, language in words:
        by_length.setdefault(len(word), []).append((word, language))
    batches = []
    for length, group in sorted(by_length.items()):
        order = rng.permutation(len(group))
        for at in range(0, len(group), batch):
            part = [group[i] for i in order[at:at + batch]]
            x = np.frombuffer(b"".join(w for w, _ in part), np.uint8).reshape(-1, length)
            batches.append((x, np.array([k for _, k in part])))
    step = 0
    for _ in range(epochs):
        for i in rng.permutation(len(batches)):
            step += 1
            for w, g, m, s in zip(model.weights, model.gradients(*batches[i]), mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return model


def _parts(raw: bytes) -> list[bytes]:
    words = raw.split()
    if len(raw) <= LONGEST or max(map(len, words), default=0) <= LONGEST:
        return words
    return [w[i:i + LONGEST] for w in words for i in range(0, len(w), LONGEST)]


class DocumentReader:
    """Language and score of whole texts, with pooled labels of known words kept in a bounded store."""

    def __init__(self, model: ByteReader, keep: int = 300_000) -> None:
        self.model, self.keep = model, keep
        self.known: dict[bytes, int] = {}
        self.pooled = np.zeros((keep, len(model.languages)), np.float32)

    def _learn(self, words: set[bytes]) -> None:
        by_length: dict[int, list[bytes]] = {}
        for word in words:
            by_length.setdefault(len(word), []).append(word)
        for length, group in by_length.items():
            for at in range(0, len(group), 4096):
                part = group[at:at + 4096]
                x = np.frombuffer(b"".join(part), np.uint8).reshape(-1, length)
                first = len(self.known)
                self.pooled[first:first + len(part)] = self.model.labels(x).mean(axis=0)
                self.known.update(zip(part, range(first, first + len(part))))

    def _evidence(self, words: list[bytes]) -> np.ndarray:
        """Sum of the words' pooled log-probabilities."""
        total = np.zeros(self.pooled.shape[1])
        for at in range(0, len(words), self.keep):
            part = words[at:at + self.keep]
            new = {w for w in part if w not in self.known}
            if len(self.known) + len(new) > self.keep:
                self.known.clear()
                new = set(part)
            self._learn(new)
            total += self.pooled[np.fromiter(map(self.known.__getitem__, part), np.int64, len(part))].sum(axis=0)
        return total

    def read(self, texts: list, group_chars: int = 1_000_000) -> list:
        found: list[tuple[str, float]] = []
        for group in _groups(texts, group_chars):
            split = [_parts(t.lower().encode()) if t and any(map(str.isalpha, t)) else [] for t in group]
            new = {w for words in split for w in words if w not in self.known}
            if len(self.known) + len(new) <= self.keep:
                self._learn(new)  # many words at once are read much faster
            for words in split:
                if not words:
                    found.append((UNKNOWN, 0.0))
                    continue
                # Ten words settle the language; more must not push the score to 1.
                logs = self._evidence(words) * (min(len(words), 10) / len(words))
                chance = np.exp(logs - logs.max())
                best = int(chance.argmax())
                found.append((self.model.languages[best], float(chance[best] / chance.sum())))
        return [list(c) for c in zip(*found)] or [[], []]


def _groups(texts: list, chars: int) -> Iterator[list]:
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group


def language_model(docs: DataFrame, docs_per_language: int = 300, words_per_doc: int = 60,
                   most_languages: int = 200) -> ByteReader | None:
    """Train on a sample of the documents with a language: about ``docs_per_language`` for each of
    the ``most_languages`` commonest, and ``words_per_doc`` random words of each. None if no
    document has a language and a word."""
    known = docs.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("pick"))
    counts = {r["lang"]: r["count"] for r in
              known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages).collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, docs_per_language / n))])
    words = F.slice(F.shuffle(F.split(F.trim(F.lower("text")), r"\s+"), seed=7), 1, words_per_doc)
    sample = known.where(F.pmod("pick", F.lit(1_000_000)) < 1_000_000 * F.try_element_at(share, F.col("lang"))) \
        .select("lang", words.alias("words")).collect()
    languages = sorted({r["lang"] for r in sample})
    number = {lang: k for k, lang in enumerate(languages)}
    pairs = sorted((part, number[r["lang"]]) for r in sample for word in r["words"] for part in _parts(word.encode()))
    return train(pairs, languages) if pairs else None


def identify_languages(docs: DataFrame, model: ByteReader | None, result: str = "language") -> DataFrame:
    """``docs`` with a struct column ``result``: lang and score (0 to 1), read from column text alone.

    Null texts, texts without a letter and, without a model, all texts are ``und`` with score 0.
    """
    def make():
        if model is None:
            return lambda texts: [[UNKNOWN] * len(texts), [0.0] * len(texts)]
        return DocumentReader(model).read
    return docs.withColumn(result, per_text("lang string, score double", make)(F.col("text")))
