"""Hard negatives for contrastive training, found with an inverted multi-index.

Each vector is cut into two halves, and each half goes to the nearest centre of its own
codebook; the pair of centres is the vector's cell. Of an anchor, the score that a row
can reach is bounded for each half by the score of the centre plus the anchor's length
times the radius around that centre. A heap visits the cells by falling sum of both
bounds (the multi-sequence walk) and stops once every wanted list is certain: nothing
unvisited can reach the last score in it. Results are therefore exact; the codebooks,
fitted on a bounded sample, only decide how soon a walk may stop.

The rows are dealt into shards by vec_id, not by cell, so equal vectors spread over all
tasks. Every block of anchors walks through every shard, and the best of all shards count.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from niaga.session import staged

#: Components from this size on could take scores out of the range of exact arithmetic.
LARGEST = 2.0 ** 15

HIT = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"


def _whole_numbers(scale: int):
    """Batch function over (vec_id, label, embedding): the vector as little-endian int32 of scale * x, rounded down."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels, lists = batch.columns
            values = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(float) * scale).astype("<i4")
            ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)
            vectors = pa.array([values[a:b].tobytes() for a, b in zip(np.r_[0, ends], ends)], pa.binary())
            yield pa.RecordBatch.from_arrays([ids, labels, vectors], names=["vec_id", "label", "vector"])
    return run


def usable_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, vector) of the rows that can be scored, one for each vec_id."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = rows.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "embedding") \
        .mapInArrow(_whole_numbers(scale), "vec_id bigint, label bigint, vector binary")
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def _matrix(vectors: list[bytes], width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; shorter ones end in zeros."""
    return np.frombuffer(b"".join(v.ljust(4 * width, b"\0") for v in vectors), "<i4").reshape(len(vectors), width).astype(float)


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * points @ centres.T).argmin(1)


def codebook(points: np.ndarray, centres: int, rounds: int = 10) -> np.ndarray:
    """Centres of ``points`` by k-means, starting from points spread over the sample."""
    book = points[np.linspace(0, len(points) - 1, min(centres, len(points))).astype(int)].copy()
    for _ in range(rounds):
        code = _nearest(points, book)
        for c in np.unique(code):
            book[c] = points[code == c].mean(0)
    return book


class MultiIndex:
    """The rows of one shard, in lists by cell."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, books: list[np.ndarray]):
        cut = books[0].shape[1]
        self.halves, codes = [], []
        for half, part, book in zip((slice(0, cut), slice(cut, None)), (rows[:, :cut], rows[:, cut:]), books):
            code = _nearest(part, book)
            used, code = np.unique(code, return_inverse=True)
            radius = np.zeros(len(used))
            np.maximum.at(radius, code, np.linalg.norm(part - book[used][code], axis=1))
            self.halves.append((half, book[used], radius))
            codes.append(code)
        self.columns = len(self.halves[1][1])
        cell = codes[0] * self.columns + codes[1]
        order = np.argsort(cell, kind="stable")
        self.starts = np.searchsorted(cell[order], np.arange(len(self.halves[0][1]) * self.columns + 1))
        self.ids, self.labels, self.rows = ids[order], labels[order], rows[order]

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int]]:
        """(bound, cell) by falling bound on the scores in the cell."""
        reach = [book @ anchor[half] + np.linalg.norm(anchor[half]) * radius for half, book, radius in self.halves]
        order = [np.argsort(-r, kind="stable") for r in reach]
        first, second = (r[o].tolist() for r, o in zip(reach, order))
        heap = [(-first[0] - second[0], 0, 0)]
        while heap:
            fallen, i, j = heapq.heappop(heap)
            yield 1e-9 * abs(fallen) + 1 - fallen, int(order[0][i] * self.columns + order[1][j])  # with room for rounding
            if j + 1 < len(second):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))

    def best(self, anchor: np.ndarray, fits, ranges: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each score range (low, high) the k best (ids, scores) of the rows that ``fits`` accepts."""
        walk = self.cells(anchor)
        bound, cell = next(walk)
        ids, scores, batch = np.empty(0, np.int64), np.empty(0), 8
        done: list = [None] * len(ranges)
        while True:
            places = []
            for _ in range(batch):
                places.append(np.arange(self.starts[cell], self.starts[cell + 1]))
                bound, cell = next(walk, (-np.inf, -1))
                if cell < 0:
                    break
            at, batch = np.concatenate(places), batch * 2
            at = at[fits(self.ids[at], self.labels[at])]
            ids, scores = np.concatenate([ids, self.ids[at]]), np.concatenate([scores, self.rows[at] @ anchor])
            for n, (low, high) in enumerate(ranges):
                if done[n] is None:
                    fit = np.flatnonzero((scores >= low) & (scores <= high))
                    last = -np.partition(-scores[fit], k - 1)[k - 1] if len(fit) >= k else -np.inf
                    if last > bound or bound < low or low > high or cell < 0:
                        fit = fit[scores[fit] >= last]
                        fit = fit[np.lexsort((ids[fit], -scores[fit]))[:k]]
                        done[n] = ids[fit], scores[fit]
            if all(d is not None for d in done):
                return done


def _walk(books: list[np.ndarray], k: int, least: int, most: int):
    """Function over one shard and one block of anchors: the k best rows for each anchor, or for each positive of it."""
    width = sum(b.shape[1] for b in books)

    def run(shard: pa.Table, anchors: pa.Table) -> pa.Table:
        hits = []
        if len(shard) and len(anchors):
            index = MultiIndex(shard["vec_id"].to_numpy(), shard["label"].to_numpy(), _matrix(shard["vector"].to_pylist(), width), books)
            matrix = _matrix(anchors["vector"].to_pylist(), width)
            for me, label, anchor, positives in zip(*(anchors[c].to_pylist() for c in ("vec_id", "label")), matrix, anchors["positives"].to_pylist()):
                if positives is None:
                    found = index.best(anchor, lambda ids, labels: (labels == label) & (ids != me), [(-np.inf, np.inf)], k)
                    positives = [{"vec_id": None, "score": None}]
                else:
                    ranges = [(-(-least * p["score"] // 100), most * p["score"] // 100) for p in positives]
                    found = index.best(anchor, lambda ids, labels: labels != label, ranges, k)
                hits += [(me, p["vec_id"], p["score"], int(i), int(s)) for p, pair in zip(positives, found) for i, s in zip(*pair)]
        columns = list(zip(*hits)) or [()] * 5
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "positive_id", "positive_score", "vec_id", "score"])
    return run


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
                   scale: int = 256, centres: int = 16, sample: int = 20_000, shard_rows: int = 16_384) -> DataFrame:
    """Hard negatives of every anchor: for each of its best positives, rows of other labels that score somewhat lower.

    ``vectors`` has vec_id, embedding (array of numbers) and label; ``anchors`` is the
    condition on vec_id that picks the anchors. A component x counts as floor(scale * x), a score is
    the inner product, higher is better and ties go to the smaller vec_id. An anchor's
    positives are its ``positives`` best other rows with its label; the negatives of a
    positive are the ``negatives`` best rows of other labels with ``least`` to ``most`` per
    cent of its score (none if that is negative).

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. Anchors without a positive, and positives without a negative, give no
    row. Rows with a null vec_id, label, vector or component, or with a component that is not
    finite or not below 32768, take no part; of rows with equal vec_id one does. Shorter vectors count as ending in zeros.

    The codebooks, with ``centres`` for each half, are fitted on at most ``sample`` vectors.
    """
    rows = staged(usable_vectors(vectors, scale), "negatives")
    total, longest = rows.agg(F.count("*"), F.max(F.octet_length("vector"))).first()
    width = max((longest or 0) // 4, 2)
    fit = [r["vector"] for r in rows.select("vector").orderBy(F.xxhash64("vec_id")).limit(sample).collect()]
    points = _matrix(fit or [b""], width)
    books = [codebook(points[:, :width // 2], centres), codebook(points[:, width // 2:], centres)]

    def dealt(df: DataFrame, own: str, other: str, parts: int) -> DataFrame:
        return df.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    shards = -(-total // shard_rows) or 1
    chosen = rows.where(anchors)
    blocks = -(-chosen.count() // shard_rows) or 1
    part = F.xxhash64("vec_id")
    sharded = dealt(rows.withColumn("shard", F.pmod(part, F.lit(shards)).cast("int")), "shard", "block", blocks).groupBy("shard", "block")

    def search(wanted: DataFrame, k: int) -> DataFrame:
        wanted = wanted.select(*[F.col(c).alias(c) for c in wanted.columns])  # as columns of their own beside the shard's
        spread = dealt(wanted.withColumn("block", F.pmod(part, F.lit(blocks)).cast("int")), "block", "shard", shards)
        hits = sharded.cogroup(spread.groupBy("shard", "block")).applyInArrow(_walk(books, k, least, most), HIT)
        best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    nearest = "array<struct<vec_id:bigint,score:bigint>>"
    matches = search(chosen.withColumn("positives", F.lit(None).cast(nearest)), positives) \
        .groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    found = search(chosen.join(staged(matches, "negatives"), F.col("vec_id") == F.col("anchor_id")).select(
        "vec_id", "label", "vector", "positives"), negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
