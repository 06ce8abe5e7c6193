"""Finding passages of benchmark items in training documents.

A generalised suffix automaton of the items' words reads each document once. At
every word it knows the longest run of words ending there that some item
contains; a run that reaches the window length, or a whole short item, is a hit.
Passages that cover enough of a document make it contaminated.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from niaga.llm.texts import free_name, per_text

# Words are runs of letters A-Z (lower-cased), digits and all characters beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_KEPT = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
_TO_WORDS = bytes(b if b in _KEPT else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The normalised words of a text as UTF-8; none for null."""
    return text.encode().translate(_TO_WORDS).split() if text else []


class SuffixAutomaton:
    """All runs of words in a set of items, with the hits that end in each state.

    ``step[s]`` maps a word to the next state, ``longest[s]`` is the length of the
    longest run in state s and ``link[s]`` the state of its longest suffix that
    occurs elsewhere too. ``hits[s]`` lists (length, items) of the windows that end
    wherever a run of state s ends.
    """

    def __init__(self, items: Iterable[tuple[object, list[bytes]]], window: int) -> None:
        self.step: list[dict[bytes, int]] = [{}]
        self.longest, self.link = [0], [-1]
        items = [(i, w) for i, w in items if w]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self._find_hits(items, window)

    def _state(self, step: dict[bytes, int], longest: int, link: int) -> int:
        self.step.append(step)
        self.longest.append(longest)
        self.link.append(link)
        return len(self.step) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of the run (longest of ``state``) + ``word``, split off if longer runs share it."""
        there = self.step[state][word]
        if self.longest[there] == self.longest[state] + 1:
            return there
        copy = self._state(dict(self.step[there]), self.longest[state] + 1, self.link[there])
        self.link[there] = copy
        while state >= 0 and self.step[state].get(word) == there:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.step[last]:
            return self._split(last, word)
        new = self._state({}, self.longest[last] + 1, 0)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _find_hits(self, items: list[tuple[object, list[bytes]]], window: int) -> None:
        own: dict[int, dict[int, set]] = {}
        for item, words in items:
            size, state = min(window, len(words)), 0
            for n, word in enumerate(words, 1):
                state = self.step[state][word]
                if n >= size:
                    at = state
                    while self.longest[self.link[at]] >= size:
                        at = self.link[at]
                    own.setdefault(at, {}).setdefault(size, set()).add(item)
        self.hits: list[tuple] = [()] * len(self.step)
        for state in sorted(range(1, len(self.step)), key=self.longest.__getitem__):
            above = self.hits[self.link[state]]
            here = tuple((size, tuple(found)) for size, found in sorted(own.get(state, {}).items()))
            self.hits[state] = above + here
        self.least = [h[0][0] if h else 1 << 60 for h in self.hits]

    def spans(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Word ranges (start, end) covered by hits, disjoint and ascending, and the items hit."""
        step, link, longest, least = self.step, self.link, self.longest, self.least
        covered: list[tuple[int, int]] = []
        items: set = set()
        state = length = 0
        here = step[0]
        for n, word in enumerate(words, 1):
            while word not in here:
                if not state:
                    break
                state = link[state]
                length = longest[state]
                here = step[state]
            else:
                state = here[word]
                length += 1
                here = step[state]
                if length >= least[state]:
                    reach = 0
                    for size, found in self.hits[state]:
                        if size <= length:
                            reach = max(reach, size)
                            items.update(found)
                    start = n - reach
                    while covered and covered[-1][1] >= start:
                        start = min(start, covered.pop()[0])
                    covered.append((start, n))
        return covered, items


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[object, list[bytes]]]]:
    """The benchmark's items in blocks of about ``block_words`` words."""
    block, size = [], 0
    for item, text in benchmark.select("item_id", "text").toLocalIterator():
        words = words_of(text)
        if size and size + len(words) > block_words:
            yield block
            block, size = [], 0
        block.append((item, words))
        size += len(words)
    yield block


def _matcher(automaton: SuffixAutomaton, item_type: str) -> Callable[[Column], Column]:
    def make() -> Callable[[list], list]:
        def match(texts: list) -> list:
            out: list[tuple] = []
            for text in texts:
                words = words_of(text)
                covered, items = automaton.spans(words)
                out.append((len(words), [{"start": a, "end": b} for a, b in covered], [i for i in items if i is not None]))
            return [list(c) for c in zip(*out)] or [[], [], []]
        return match
    return per_text(f"n_words long, spans array<struct<start: int, end: int>>, items array<{item_type}>", make)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13, coverage_percent: int = 5,
                   result: str = "overlap", block_words: int = 200_000) -> DataFrame:
    """``docs`` with a struct column ``result`` on the benchmark passages in each text.

    Fields: n_words, spans (word ranges hit), items (distinct item ids hit), n_hit
    (words hit) and contaminated (at least ``coverage_percent`` of the words hit). A
    hit is a run of ``window`` words that an item contains, or the whole of a
    shorter item. Null texts and items have no words and no hits; repeated items
    count once; an item with a null id hits words but is not listed.

    The benchmark is a query set: it is read in blocks of ``block_words`` words, each
    with an automaton of bounded size that is sent to all tasks.
    """
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    found = []
    out = docs
    for block in _blocks(benchmark, block_words):
        name = free_name(out, f"{result}_block")
        out = out.withColumn(name, _matcher(SuffixAutomaton(block, window), item_type)(F.col("text")))
        found.append(name)
    spans = F.flatten(F.array(*[F.col(n)["spans"] for n in found]))
    hit_words = F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["start"], s["end"] - 1))))
    n_words, n_hit = F.col(found[0])["n_words"], F.size(hit_words).cast("long")
    return out.withColumn(result, F.struct(
        n_words.alias("n_words"), spans.alias("spans"),
        F.array_distinct(F.flatten(F.array(*[F.col(n)["items"] for n in found]))).alias("items"),
        n_hit.alias("n_hit"),
        ((n_hit > 0) & (100 * n_hit >= coverage_percent * n_words)).alias("contaminated"))).drop(*found)


def without_spans(texts: Column, spans: Column) -> Column:
    """Each text with the given word ranges cut out."""
    def cut(text: str | None, ranges: list | None) -> str | None:
        if not text or not ranges:
            return text
        raw = text.encode()
        at = [m.span() for m in WORD.finditer(raw.lower())]
        out, last = [], 0
        for start, end in sorted((r["start"], r["end"]) for r in ranges):
            out.append(raw[last:max(last, at[start][0])])
            last = max(last, at[end - 1][1])
        return b"".join([*out, raw[last:]]).decode()
    return per_text("text string", lambda: lambda some, ranges: [list(map(cut, some, ranges))], columns=2)(texts, spans)["text"]


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 13, coverage_percent: int = 5) -> DataFrame:
    """``docs`` without contaminated documents; smaller benchmark passages are cut from the texts of the rest."""
    name = free_name(docs, "overlap")
    found = benchmark_hits(docs, benchmark, window, coverage_percent, name).where(~F.col(name)["contaminated"])
    text = F.when(F.size(F.col(name)["spans"]) > 0, without_spans(F.col("text"), F.col(name)["spans"])).otherwise(F.col("text"))
    return found.withColumn("text", text).select(*docs.columns)
