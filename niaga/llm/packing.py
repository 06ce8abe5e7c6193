"""Packing documents into training sequences of a fixed length.

Best-fit decreasing: a document longer than a window is first cut into full
windows; what remains of each document, longest first, goes into the open window
with the least room that still holds it. A segment tree over room sizes finds
that window in logarithmic time.

Every task packs the documents of its own partition, so nothing is shuffled and
a lost executor costs one task. It packs them in blocks of ``block_tokens`` ids,
which bounds memory; each block leaves at most a few windows partly filled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from niaga.llm.tokens import WITH_SPACE, text_encoder, tokenizer_file


class RoomTree:
    """Segment tree over room sizes 0..capacity that counts the open windows of each size."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, window: int, room: int) -> None:
        self.open[room].append(window)
        self._add(room, 1)

    def tightest(self, need: int) -> int | None:
        """The least room of at least ``need`` that an open window has."""
        node, count = need + self.leaves, self.count
        if count[node]:
            return need
        while node > 1:
            if not node & 1 and count[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if count[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return None

    def take(self, room: int) -> int:
        self._add(room, -1)
        return self.open[room].pop()


def best_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Window number and offset for each length, which must come in descending order."""
    tree, places, windows = RoomTree(capacity), [], 0
    for length in lengths:
        room = tree.tightest(length)
        if room is None:
            window, room = windows, capacity
            windows += 1
        else:
            window = tree.take(room)
        places.append((window, capacity - room))
        if room > length:
            tree.put(window, room - length)
    return places


def pack_documents(docs: DataFrame, window: int = 2048, end_id: int = 1, tokenizer: str | None = None,
                   block_tokens: int = 1 << 21, keep_words: int = 1_000_000, controls: bool = True) -> DataFrame:
    """Pieces of all documents with their place in sequences of at most ``window`` ids.

    Needs columns doc_id and text; others are ignored. A null or empty text is the
    end id alone. Repeated rows are packed each for itself. Returns one row per
    piece: doc_id, start (ids of the document before it), length, tokens (its ids
    as little-endian unsigned 32-bit), doc_tokens, sequence_id and offset. Sequence
    ids are unique but not consecutive. A Python worker remembers the ids of ``keep_words``
    words, at about 150 bytes each. With ``controls``, a control string of the tokenizer in a text becomes
    its single id; turn it off for texts that must not hold controls.
    """
    path = tokenizer or tokenizer_file("byte_bpe_50k.json")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()
    names = ("doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(path, WITH_SPACE, keep=keep_words, controls=controls).encode
        next_id = TaskContext.get().partitionId() << 36
        rest: list[tuple] = []
        held = 0
        kinds: list[pa.DataType] = []

        def rows(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)], names=list(names))

        def close() -> pa.RecordBatch:
            nonlocal next_id, held
            rest.sort(key=lambda p: -p[2])
            places = best_fit([p[2] for p in rest], window)
            out = [(*p, next_id + w, at) for p, (w, at) in zip(rest, places)]
            next_id += 1 + max(w for w, _ in places)
            rest.clear()
            held = 0
            return rows(out)

        for batch in batches:
            kinds = [batch.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            full, size = [], 0
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text").to_pylist())):
                ids += end
                n = len(ids) // 4
                last = n - n % window
                for start in range(0, last, window):
                    full.append((doc_id, start, window, ids[4 * start:4 * (start + window)], n, next_id, 0))
                    next_id += 1
                size += last
                if size >= block_tokens:
                    yield rows(full)
                    full, size = [], 0
                if last < n:
                    rest.append((doc_id, last, n - last, ids[4 * last:], n))
                    held += n - last
                    if held >= block_tokens:
                        yield close()
            if full:
                yield rows(full)
        if rest:
            yield close()
        pa.default_memory_pool().release_unused()  # the worker lives on

    return docs.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {id_type}, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long")
