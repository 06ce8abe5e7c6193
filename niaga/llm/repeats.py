"""Removing passages that already occurred earlier in the corpus, byte for byte.

Texts that share a passage of ``length`` bytes must first meet in one task. Every
window of that length picks its least hashed group of ``GRAM`` bytes as its anchor;
equal windows pick equal anchors, so passages are compared only among the
surroundings of anchors that occur more than once.

There, an enhanced suffix array lists the suffixes of the surroundings in order, with
the common prefix of each two neighbours. One scan with a stack visits its tree of
common-prefix intervals. An interval whose suffixes are not all preceded by the
same byte is a maximal repeat; all its occurrences but the earliest are repeats.

An anchor with very many different surroundings, such as a header line above ever new
text, would fill the memory of its task. Its surroundings are taken apart into windows
instead, which are spread over all tasks by their digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from niaga.llm.similar import BASE, _powers
from niaga.llm.texts import free_name, per_text
from niaga.session import staged

GRAM = 20
PIECE = 1 << 22  # windows looked at together; positions in a piece fit the low 24 bits


class Anchors:
    """Finds the anchors of a text's windows."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.up, self.down = _powers(BASE, PIECE + length), _powers(pow(BASE, -1, 1 << 64), PIECE + length)

    def _piece(self, raw: np.ndarray) -> tuple[np.ndarray, ...]:
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((raw + np.uint64(1)) * self.up[:len(raw)], out=sums[1:])
        mixed = (sums[GRAM:] - sums[:-GRAM]) * self.down[:len(raw) - GRAM + 1]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        low = np.uint64(0xFFFFFF)
        least = (mixed & ~low) | np.arange(len(mixed), dtype=np.uint64)
        span, grams = 1, self.length - GRAM + 1
        while 2 * span <= grams:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if grams > span:
            least = np.minimum(least[:span - grams], least[grams - span:])
        at = (least & low).astype(np.int64)
        first = np.append(0, np.flatnonzero(at[1:] != at[:-1]) + 1)
        return mixed[at[first]].view(np.int64), first, np.append(first[1:], len(at)) - 1

    def find(self, raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash of each anchor, and the first and last start of the windows that pick it."""
        data = np.frombuffer(raw, np.uint8)
        found = []
        for at in range(0, len(data) - self.length + 1, PIECE):
            key, first, last = self._piece(data[at:at + PIECE + self.length - 1])
            found.append((key, first + at, last + at))
        return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 3


def _recurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows, sorted by key, whose key another row has as well."""
    held, again = None, False  # the last row seen, and whether the one before it has its key
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = pa.Table.from_batches([held, batch] if held else [batch]).combine_chunks().to_batches()[0]
        key = batch.column("key").to_numpy()
        same = key[1:] == key[:-1]
        keep = np.append(again, same) | np.append(same, False)
        yield batch.slice(0, len(key) - 1).filter(pa.array(keep[:-1]))
        held, again = batch.slice(len(key) - 1), bool(keep[-1])
    if held and again:
        yield held


def maximal_repeats(common: list[int], age: list[int], before: list[int], least: int) -> Iterator[tuple[int, int, list[int]]]:
    """(length, earliest, others) of the maximal repeats of at least ``least`` bytes.

    For the suffixes in order: ``common`` is the prefix shared with the next one, ``age``
    a distinct number that is smaller for earlier places, ``before`` the preceding byte
    (-1 for none). Places are given by age, each for its longest repeat only.
    """
    open_: list[list] = []  # intervals not ended yet: length, earliest, preceding byte, others

    def join(interval: list, place: int, byte: int) -> None:
        interval[3].append(max(interval[1], place))
        interval[1] = min(interval[1], place)
        if byte != interval[2]:
            interval[2] = -1

    for shared, place, byte in zip(common, age, before):
        while open_ and open_[-1][0] > shared:
            interval = open_.pop()
            join(interval, place, byte)
            length, place, byte, others = interval
            if byte < 0:
                yield length, place, others
        if shared >= least:
            if open_ and open_[-1][0] == shared:
                join(open_[-1], place, byte)
            else:
                open_.append([shared, place, byte, []])


def _compare(regions: list[tuple], length: int) -> list[tuple]:
    """Repeats among regions (doc_id, start, bytes), as (doc_id, start, end)."""
    sizes = np.array([len(r[2]) for r in regions])
    wide = int(sizes.max())
    padded = np.zeros((len(regions), 2 * wide), np.uint8)
    for row, (_, _, raw) in zip(padded, regions):
        row[:len(raw)] = np.frombuffer(raw, np.uint8)
    counts = sizes - length + 1
    region = np.repeat(np.arange(len(regions)), counts)
    offset = np.arange(len(region)) - np.repeat(counts.cumsum() - counts, counts)
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, wide, axis=1)[region, offset]
    order = np.argsort(suffixes.view(f"S{wide}").reshape(-1), kind="stable")
    region, offset, suffixes = region[order], offset[order], suffixes[order]
    left = sizes[region] - offset
    differs = suffixes[1:] != suffixes[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), wide)
    common = np.append(np.minimum(common, np.minimum(left[1:], left[:-1])), 0)
    near = common >= length
    some = near | np.append(False, near[:-1])
    region, offset, common = region[some], offset[some], common[some]
    start = np.array([r[1] for r in regions])[region] + offset
    ages = np.lexsort((start, np.array([r[0] for r in regions])[region]))
    age = np.empty(len(ages), np.int64)
    age[ages] = np.arange(len(ages))
    before = np.where(offset > 0, padded[region, offset - 1].astype(np.int64), -1)
    found = []
    for size, _, others in maximal_repeats(np.where(common >= length, common, 0).tolist(), age.tolist(), before.tolist(), length):
        for place in others:
            i = ages[place]
            found.append((regions[region[i]][0], int(start[i]), int(start[i]) + size))
    return found


def _repeated_windows(regions: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, end) of the windows in regions (doc_id, start, region) that occur earlier in another place."""
    at = F.explode(F.sequence(F.lit(0), F.octet_length("region") - length)).alias("at")
    windows = regions.repartition("doc_id", "start").select("doc_id", "start", "region", at).select(
        "doc_id", (F.col("start") + F.col("at")).alias("start"),
        F.unhex(F.md5(F.substring("region", F.col("at") + 1, F.lit(length)))).alias("window"))
    place = F.struct("doc_id", "start")
    earliest = windows.groupBy("window").agg(F.min(place).alias("earliest"), F.count("*").alias("times")).where("times > 1")
    return windows.join(earliest, "window").where(place != F.col("earliest")).select("doc_id", "start", (F.col("start") + length).alias("end"))


def repeated_passages(docs: DataFrame, length: int = 100, batch_regions: int = 2000) -> DataFrame:
    """(doc_id, spans): byte ranges of each text that are covered by earlier occurrences.

    A range counts when a string of ``length`` bytes in it also starts earlier: in a
    document with a smaller doc_id (an integer), or further up in the same one. Documents without
    such ranges have no row; null doc_ids are not compared; rows with equal doc_ids must be copies.
    """
    docs = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def anchored():
        find = Anchors(length).find
        return lambda texts: [[find(t.encode())[0] for t in texts]]

    def surroundings():
        find = Anchors(length).find

        def cut(texts: list, wanted: list) -> list:
            out = []
            for text, keys in zip(texts, wanted):
                raw = text.encode()
                key, first, last = find(raw)
                chosen = np.isin(key, np.array(keys, np.int64))
                out.append([{"key": k, "start": a, "region": raw[a:b + length]}
                            for k, a, b in zip(key[chosen].tolist(), first[chosen].tolist(), last[chosen].tolist())])
            return [out]
        return cut

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready: list[tuple] = []  # different regions of anchors that have several
        key, seen, crowded = None, {}, False
        found: list[tuple] = []
        apart: list[tuple] = []  # regions of anchors that have too many different ones to compare here

        def rows() -> pa.RecordBatch:
            columns = list(zip(*[(*f, None) for f in found], *[(doc_id, start, None, raw) for doc_id, start, raw in apart])) or [()] * 4
            found.clear()
            apart.clear()
            types = [pa.int64()] * 3 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "start", "end", "region"])

        def close() -> None:
            if len(seen) > 1:
                ready.extend((*place, raw) for raw, place in seen.items())
            seen.clear()

        for batch in batches:
            for k, doc_id, start, region in zip(*[batch.column(c).to_pylist() for c in ("key", "doc_id", "start", "region")]):
                if k != key:
                    close()
                    key, crowded = k, False
                    if len(ready) >= batch_regions:
                        found += _compare(ready, length)
                        ready = []
                if crowded:
                    apart.append((doc_id, start, region))
                    continue
                # Rows come in order of age, so a region seen before is a repeat as a whole.
                if seen.setdefault(region, (doc_id, start)) != (doc_id, start):
                    found.append((doc_id, start, start + len(region)))
                elif len(seen) > batch_regions:
                    apart.extend((*place, raw) for raw, place in seen.items())
                    seen.clear()
                    crowded = True
            yield rows()
        close()
        if ready:
            found += _compare(ready, length)
        yield rows()

    keys = docs.select("doc_id", F.explode(per_text("keys array<long>", anchored)(F.col("text"))["keys"]).alias("key"))
    recurring = keys.repartition("key").sortWithinPartitions("key").mapInArrow(_recurring, "doc_id long, key long")
    wanted = staged(recurring.groupBy("doc_id").agg(F.collect_set("key").alias("keys")), "repeats")
    regions = docs.join(wanted, "doc_id").select("doc_id", F.explode(per_text(
        "regions array<struct<key: long, start: long, region: binary>>", surroundings, columns=2)(F.col("text"), F.col("keys"))["regions"]).alias("r"))
    compared = staged(regions.select("doc_id", "r.*").repartition("key").sortWithinPartitions("key", "doc_id", "start")
                      .mapInArrow(compare, "doc_id long, start long, end long, region binary"), "repeats")
    spans, apart = compared.where("region is null").drop("region"), compared.where("region is not null").drop("end")
    if not apart.isEmpty():
        spans = spans.unionByName(_repeated_windows(apart, length))
    return staged(spans.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")), "repeats")


def _without(texts: list, spans: list) -> list:
    """UTF-8 bytes outside the spans, and the maximal runs that were removed."""
    kept, removed = [], []
    for text, ranges in zip(texts, spans):
        raw = (text or "").encode()
        runs: list[list[int]] = []
        for r in ranges or ():
            if runs and r["start"] <= runs[-1][1]:
                runs[-1][1] = max(runs[-1][1], r["end"])
            else:
                runs.append([r["start"], r["end"]])
        edges = [0, *[x for run in runs for x in run], len(raw)]
        kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
        removed.append([{"start": a, "end": b} for a, b in runs])
    return [kept, removed]


def remove_repeats(docs: DataFrame, length: int = 100, result: str = "unique") -> DataFrame:
    """``docs`` with a struct column ``result``: kept (bytes of the text not said before; a cut may fall
    inside a character) and removed (byte ranges taken out). Null texts count as empty."""
    name = free_name(docs, "spans")
    spans = repeated_passages(docs, length).select(F.col("doc_id").alias(f"{name}_of"), F.col("spans").alias(name))
    cut = per_text("kept binary, removed array<struct<start: long, end: long>>", lambda: _without, columns=2)
    return docs.join(spans, F.col("doc_id") == F.col(f"{name}_of"), "left") \
        .withColumn(result, cut(F.col("text"), F.col(name))).drop(name, f"{name}_of")
