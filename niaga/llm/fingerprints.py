"""Near-copies by SimHash fingerprints of 64 bits, compared through pivot distance tables.

Two fingerprints that differ in at most ``distance`` bits are linked, and linked
documents form components. Cut into ``distance + 2`` pieces, linked fingerprints agree
in at least two whole pieces, so each fingerprint is filed once under every pair of its
pieces and compared within these files only. In a file, some fingerprints serve as
pivots: the distance of every other one to each pivot is put in a table, and as
distances obey the triangle inequality, a pair whose distances to any pivot differ by
more than the limit needs no comparison. The rest are compared bit by bit.

Only components are wanted, so a file returns links that connect the same fingerprints
as all its links would, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from niaga.llm.components import connected_components
from niaga.session import staged

SEED = 42
#: Shingles whose bits are counted at a time, so that one very long text needs little memory.
CHUNK = 1 << 16
#: Most pivots of one file of fingerprints.
PIVOTS = 16


def simhash(text: bytes | None, width: int = 4) -> int:
    """Fingerprint of a UTF-8 text as a signed 64-bit number; zero for a text without words."""
    words = (text or b"").lower().split()  # of bytes: only A-Z and ASCII white space
    if len(words) < width:
        shingles, n = iter([b" ".join(words)]), min(len(words), 1)
    else:
        shingles, n = map(b" ".join, zip(*(words[i:] for i in range(width)))), len(words) - width + 1
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    ones = np.zeros(64, np.int64)
    for start in range(0, n, CHUNK):
        part = np.fromiter(hashes, "<u8", min(CHUNK, n - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, width: int = 4) -> Column:
    """SimHash of a text column over shingles of ``width`` words, as a bigint."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([simhash(t, width) for t in batch.to_pylist()], pa.int64())
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(run, "bigint").asNondeterministic()(text.cast("binary"))


def piece_masks(distance: int) -> list[int]:
    """Bit masks, as signed numbers: any two fingerprints within ``distance`` agree under at least one."""
    cuts = np.linspace(0, 64, distance + 3).round().astype(int)
    pieces = [(1 << int(b)) - (1 << int(a)) for a, b in zip(cuts, cuts[1:])]
    masks = [a | b for a, b in combinations(pieces, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning_links(values: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links between different fingerprints that connect them as all pairs within ``distance`` bits would."""
    found, table = [], []
    group = np.arange(len(values))
    is_pivot = np.zeros(len(values), bool)
    near_none = np.ones(len(values), bool)

    def link(near: np.ndarray, to: int) -> None:
        found.append((values[near], np.full(len(near), values[to])))
        group[np.isin(group, group[near])] = group[to]

    while len(table) < PIVOTS and near_none.any():
        pivot = int(near_none.argmax())
        gaps = np.bitwise_count(values ^ values[pivot]).astype(np.int8)
        is_pivot[pivot] = True
        near = np.flatnonzero((gaps <= distance) & ~is_pivot)
        near_none[near] = near_none[pivot] = False
        if len(near):
            link(near, pivot)
        table.append(gaps)

    # Pivots know all their links. Of the others, pairs in different groups are open; the largest group is only looked into.
    others = np.flatnonzero(~is_pivot)
    if len(others) and (group[others] != group[others[0]]).any():
        names, sizes = np.unique(group[others], return_counts=True)
        for i in others[group[others] != names[sizes.argmax()]]:
            left = others[group[others] != group[i]]
            for gaps in table:
                left = left[np.abs(gaps[left] - gaps[i]) <= distance]
            left = left[np.bitwise_count(values[left] ^ values[i]) <= distance]
            if len(left):
                link(left, i)
    return found


def _links_of_files(distance: int):
    """Batch function over rows (file columns, fingerprint), sorted by file: the links within each file."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            if batch is not None:
                now = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
                rest = now if rest is None else np.concatenate([rest, now], axis=1)
            if rest is None or not rest.shape[1]:
                continue
            cuts = np.flatnonzero(np.r_[True, (rest[:-1, 1:] != rest[:-1, :-1]).any(0), batch is None])
            links = [pair for a, b in zip(cuts, cuts[1:]) if b - a > 1 for pair in spanning_links(rest[-1, a:b].view(np.uint64), distance)]
            rest = rest[:, cuts[-1]:]  # the last file may go on in the next batch
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side).view(np.int64)) for side in zip(*links)], names=["a", "b"])
    return run


def fingerprint_links(prints: DataFrame, distance: int = 4, file_rows: int = 16_384) -> DataFrame:
    """Links (a, b) that connect the different values of column ``fingerprint`` within ``distance`` bits.

    A file of more than ``file_rows`` fingerprints is dealt into parts, and every two
    parts are compared in a task of their own.
    """
    masks = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in piece_masks(distance)])
    filed = prints.select("fingerprint", F.posexplode(masks).alias("pieces", "value"))
    counts = filed.groupBy("pieces", "value").count().where("count > 1")
    parts = F.ceil(F.col("count") / file_rows)
    own = F.pmod(F.xxhash64("fingerprint"), parts)
    filed = filed.join(counts, ["pieces", "value"]).select(
        "pieces", "value", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    file = ["pieces", "value", "low", "high"]
    return filed.select("pieces", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint") \
        .repartition(*file).sortWithinPartitions(*file).mapInArrow(_links_of_files(distance), "a bigint, b bigint")


def fingerprint_components(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs``, from its ``doc_id`` and ``text``.

    component_id is the least doc_id that can be reached over links, the row's own
    included. Null and empty texts and texts without words have fingerprint zero and are
    linked like any other; a text of fewer words than ``width`` is one shingle. Repeated
    rows come back as often as they were given. Rows with a null doc_id are linked too,
    but name no component. An empty table gives an empty one; other columns are ignored.
    """
    prints = staged(docs.select("doc_id", fingerprint(F.col("text"), width).alias("fingerprint")), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(fingerprint_links(firsts.select("fingerprint"), distance))
    grouped = firsts.join(groups, F.col("fingerprint") == F.col("member"), "left") \
        .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(grouped.join(least, "component").select("fingerprint", "component_id"), "fingerprint") \
        .select("doc_id", "fingerprint", "component_id")
