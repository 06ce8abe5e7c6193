"""Finding near-copies: a similarity join on the Jaccard similarity of 5-word shingles.

Candidates come from a MinHash LSH forest. Each tree of the forest is a prefix trie
of signatures; texts under one node share the node's prefix. Matching starts at
full depth, where only near-identical texts meet, and all pairs under a node are
compared on their full shingle sets. The similarities of the links found so far tell
how many more there must be that never met: a link of similarity s meets under a
prefix of length d with a known probability. While too many are missing, prefixes are
shortened by one, and only nodes that gained texts are compared again.

Texts with equal shingle sets are one text here, compared once however many copies
it has. Nodes with many texts are split into blocks that are compared pairwise in
separate tasks, so no task holds a whole node and no table of pairs is written:
a task returns one row per text, with its number of links and its group.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from niaga.llm.components import connected_components
from niaga.llm.decontamination import words_of
from niaga.llm.texts import per_text
from niaga.session import staged

BASE = 0x9E3779B97F4A7C15 | 1


def _powers(base: int, count: int) -> np.ndarray:
    table = np.full(count, base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


class Shingler:
    """Sets of hashed word shingles, computed from sums over the bytes of a text."""

    def __init__(self, words: int = 5) -> None:
        self.words = words
        self._grow(1 << 16)

    def _grow(self, size: int) -> None:
        self.up, self.down = _powers(BASE, size), _powers(pow(BASE, -1, 1 << 64), size)

    def shingles(self, text: str | None) -> np.ndarray:
        """Sorted distinct hashes of all runs of words; a shorter text is one run, a text without words has none."""
        words = words_of(text)
        if not words:
            return np.zeros(0, np.uint64)
        raw = np.frombuffer(b" ".join(words), np.uint8)
        if len(raw) > len(self.up):
            self._grow(2 * len(raw))
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((raw + np.uint64(1)) * self.up[:len(raw)], out=sums[1:])
        spaces = np.flatnonzero(raw == 32)
        starts, ends = np.append(0, spaces + 1), np.append(spaces, len(raw))
        n = min(self.words, len(words))
        starts, ends = starts[:len(words) - n + 1], ends[n - 1:]
        mixed = (sums[ends] - sums[starts]) * self.down[starts]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return np.unique(mixed ^ (mixed >> np.uint64(32)))


class Forest:
    """Signatures of texts: for each tree, ``depth`` MinHash values of their shingles."""

    def __init__(self, trees: int, depth: int, seed: int = 11) -> None:
        rng = np.random.default_rng(seed)
        self.trees, self.depth = trees, depth
        self.factor = rng.integers(0, 1 << 31, trees * depth, np.uint32) * np.uint32(2) + np.uint32(1)
        self.shift = rng.integers(0, 1 << 32, trees * depth, np.uint32)

    def signature(self, shingles: np.ndarray) -> bytes:
        """The values of one tree after the other, four bytes each."""
        values = np.full(self.trees * self.depth, 0xFFFFFFFF, np.uint32)
        for at in range(0, len(shingles), 4096):
            part = (shingles[at:at + 4096] >> np.uint64(32)).astype(np.uint32)
            np.minimum(values, (part[:, None] * self.factor + self.shift).min(axis=0), out=values)
        return values.tobytes()

    def chances(self, similarity: np.ndarray) -> np.ndarray:
        """Probability that two texts share a prefix of length 1, 2, ... in some tree; one row per similarity."""
        return 1 - (1 - similarity[:, None] ** np.arange(1, self.depth + 1)) ** self.trees

    def nodes(self, signature: Column, length: int) -> Column:
        """Number of the node that each tree has for the first ``length`` values; longer prefixes have smaller numbers."""
        def node(tree: Column) -> Column:
            prefix = F.substring(signature, tree * (4 * self.depth) + 1, F.lit(4 * length))
            return F.shiftrightunsigned(F.xxhash64(tree, prefix), 8) + F.lit((self.depth - length) << 56)
        return F.transform(F.sequence(F.lit(0), F.lit(self.trees - 1)), node)


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of the number of shingles that each two sets have in common."""
    sizes = [len(s) for s in sets]
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, number, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    both = times[number] > 1
    owner, number = owner[both], np.unique(number[both], return_inverse=True)[1]
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    common = np.diag(np.array(sizes, np.float32))
    total = int(number[-1]) + 1 if len(number) else 0
    for first in range(0, total, 4096):
        a, b = np.searchsorted(number, [first, first + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[a:b], number[a:b] - first] = 1
        common += part @ part.T
    return common


def _compare(similarity: float, forest: Forest):
    """Links among the texts of one node, or between two blocks of it."""
    shingler = Shingler()

    def compare(table: pa.Table) -> pa.Table:
        rep = table.column("rep").to_numpy()
        sets = [shingler.shingles(t) for t in table.column("text").to_pylist()]
        sizes = np.array([len(s) for s in sets], np.float32)
        common = _shared(sets)
        linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-3
        np.fill_diagonal(linked, False)
        own, left, right = (table.column(c).to_numpy() for c in ("block", "left", "right"))
        if left[0] != right[0]:
            linked &= own[:, None] != own
        # Texts may meet under several nodes; the first of these counts the link.
        node = table.column("node")[0].as_py()
        nodes = np.array(table.column("nodes").to_pylist(), dtype=object)
        earlier: dict[int, list[int]] = {}
        for i, met in enumerate(nodes):
            for n in met:
                if n < node:
                    earlier.setdefault(n, []).append(i)
        for members in earlier.values():
            if len(members) > 1:
                linked[np.ix_(members, members)] = False
        group = rep.copy()
        while True:
            least = np.minimum(group, np.where(linked, group, np.iinfo(np.int64).max).min(axis=1))
            if (least == group).all():
                break
            group = least
        links = linked.sum(axis=1)
        some = links > 0
        one, other = np.nonzero(linked)
        alike = common[one, other] / (sizes[one] + sizes[other] - common[one, other])
        expected = np.zeros((len(rep), forest.depth))
        np.add.at(expected, one, 1 / forest.chances(alike.astype(np.float64)))
        return pa.table({"rep": rep[some], "links": links[some].astype(np.int64), "near": group[some],
                         "expected": pa.array(list(expected[some]), pa.list_(pa.float64()))})
    return compare


def _new_places(texts: DataFrame, forest: Forest, length: int, places: DataFrame | None,
                block_shingles: int, block_texts: int) -> DataFrame:
    """Texts (rep) under each node of this prefix length where at least two meet, with the number of blocks to split it into.

    Of nodes where exactly the same texts meet, also under the longer prefixes of ``places``, one is enough.
    """
    under = texts.select("rep", "size", F.explode(forest.nodes(F.col("signature"), length)).alias("node"))
    members = F.sum(F.xxhash64("rep").cast("decimal(20,0)")).alias("members")
    met = under.groupBy("node").agg(F.count("*").alias("texts"), F.sum("size").alias("shingles"), members).where("texts > 1")
    met = met.groupBy("texts", "members").agg(F.min("node").alias("node"), F.first("shingles").alias("shingles"))
    if places is not None:
        before = places.groupBy("node").agg(F.count("*").alias("texts"), members).select("texts", "members")
        met = met.join(before, ["texts", "members"], "left_anti")
    blocks = F.greatest(F.ceil(F.col("shingles") / block_shingles), F.ceil(F.col("texts") / block_texts)).cast("int")
    return under.join(met.select("node", blocks.alias("blocks")), "node").select("rep", "node", "blocks")


def _links_under(new: DataFrame, places: DataFrame, docs: DataFrame, similarity: float, forest: Forest) -> DataFrame:
    """Links between texts that meet under the ``new`` nodes and under none of ``places`` with a smaller number."""
    here = new.groupBy("rep").agg(F.collect_list(F.struct("node", "blocks")).alias("here"))
    nodes = places.groupBy(F.col("rep").alias("of")).agg(F.collect_list("node").alias("nodes"))
    held = here.join(nodes, F.col("rep") == F.col("of")).join(docs, F.col("rep") == F.col("doc_id")).dropDuplicates(["rep"]) \
        .select("rep", "text", "nodes", F.explode("here").alias("p"))
    own = F.pmod(F.hash("rep"), F.col("p")["blocks"])
    split = held.select("rep", "text", "nodes", F.col("p")["node"].alias("node"), own.alias("block"),
                        F.explode(F.sequence(F.lit(0), F.col("p")["blocks"] - 1)).alias("other"))
    return split.select("rep", "text", "nodes", "node", "block", F.least("block", "other").alias("left"),
                        F.greatest("block", "other").alias("right")) \
        .groupBy("node", "left", "right").applyInArrow(
            _compare(similarity, forest), "rep long, links long, near long, expected array<double>")


def similar_documents(docs: DataFrame, similarity: float = 0.8, recall: float = 0.9999, trees: int = 16,
                      depth: int = 6, block_shingles: int = 1_000_000, block_texts: int = 2000) -> DataFrame:
    """Class and links of every document (doc_id: integer, text).

    Returns doc_id, class_id (least doc_id that it is connected to by links, directly or
    over others), n_links (other texts of at least this similarity, each counted once
    however often it occurs) and n_copies (documents with the same shingles, itself included).

    Prefixes of ``depth`` values are matched first, and shorter ones until the share ``recall``
    of all links is found by estimate. Words are lower-cased and compared without punctuation. Documents without a word
    form classes of their own; rows with a null doc_id are left out, as nothing can
    refer to them. Repeated doc_ids are expected to have equal texts. Other columns are ignored.
    """
    forest = Forest(trees, depth)

    def sign():
        shingler = Shingler()

        def run(texts: list) -> list:
            keys, sizes, signatures = [], [], []
            for text in texts:
                found = shingler.shingles(text)
                keys.append(blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                sizes.append(len(found))
                signatures.append(forest.signature(found) if len(found) else None)
            return [keys, sizes, signatures]
        return run

    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = staged(docs.select("doc_id", per_text("key binary, size long, signature binary", sign)(F.col("text")).alias("s"))
                    .select("doc_id", "s.*"), "similar")
    texts = signed.where("key is not null").groupBy("key").agg(
        F.min("doc_id").alias("rep"), F.countDistinct("doc_id").alias("n_copies"), F.first("size").alias("size"), F.first("signature").alias("signature"))
    texts = staged(texts, "similar")

    found = places = None
    for length in range(depth, 0, -1):
        new = staged(_new_places(texts, forest, length, places, block_shingles, block_texts), "similar")
        places = new if places is None else places.unionByName(new)
        met = staged(_links_under(new, places, docs, similarity, forest), "similar")
        found = met if found is None else found.unionByName(met)
        links, expected = found.agg(F.sum("links"), F.sum(F.col("expected")[length - 1])).first()
        if (links or 0) >= recall * (expected or 1) or forest.chances(np.array([similarity]))[0, length - 1] >= recall:
            break

    classes = connected_components(found.where("rep != near").select(F.col("rep").alias("a"), F.col("near").alias("b")))
    counts = found.groupBy("rep").agg(F.sum("links").alias("n_links"))
    known = texts.select("key", "rep", "n_copies").join(counts, "rep", "left").join(classes, F.col("rep") == F.col("member"), "left")
    known = known.select(F.col("key").alias("of"), "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                         F.coalesce("component", "rep").alias("class_id"))
    return signed.join(known, F.col("key") == F.col("of"), "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"))
