"""Token ids of a corpus in compact files, in ascending document order.

Ids are replaced by their rank in the corpus, the commonest token being 0, so most
take one byte. A block holds many documents: all values in 1 to 4 bytes each, and
apart from them control bytes, each with the lengths of four values. Readers look
the lengths up in a table and decode a whole block with a few numpy operations.

Files are Parquet, one row per block, so Spark reads them from any store, in
parallel, and skips columns it does not need:
shard (number of the file in document order), first_token (tokens of the shard
before the block), doc_ids, doc_tokens, control, data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from niaga.llm.texts import per_text
from niaga.llm.tokens import WITHOUT_SPACE, text_encoder, tokenizer_file
from niaga.session import staged

#: Control byte → bytes of its four values, two bits for each, lowest bits first.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def encode_values(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    codes = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    four = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    four[:len(values)] = codes
    control = (four.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    raw = np.ascontiguousarray(values, "<u4").view(np.uint8).reshape(-1, 4)
    return control.tobytes(), raw[np.arange(4) <= codes[:, None]].tobytes()


def decode_values(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` values that ``encode_values`` wrote."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    raw = np.zeros((count, 4), np.uint8)
    raw[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return raw.view("<u4").reshape(-1)


def _ranked(tokens: DataFrame, vocabulary: int, dtype: str) -> np.ndarray:
    """All ids of the vocabulary, the commonest in the corpus first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            ids = b"".join(batch.column("ids").to_pylist())
            total += np.bincount(np.frombuffer(ids, dtype), minlength=vocabulary)
        used = total.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    total = np.zeros(vocabulary, np.int64)  # one number per id of the vocabulary reaches the driver
    for row in tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        total[row["id"]] = row["n"]
    return np.argsort(-total, kind="stable").astype("<u4")


def write_token_files(docs: DataFrame, path: str, end_id: int = 2, tokenizer: str | None = None,
                      block_tokens: int = 1 << 20, controls: bool = True) -> None:
    """Tokenise all documents (doc_id, text) and write them to ``path``/blocks, and the id of each rank to ``path``/ranks.

    Every document ends with ``end_id``; null and empty texts are that id alone. Null
    doc_ids come first; repeated doc_ids are kept, ordered by their ids. Other columns are ignored.
    With ``controls``, a control string of the tokenizer in a text becomes its single id.
    """
    tokenizer = tokenizer or tokenizer_file("word_bpe_49k.json")
    vocabulary = Tokenizer.from_file(tokenizer).get_vocab_size()
    width = 2 if vocabulary <= 1 << 16 else 4
    dtype = f"<u{width}"
    end = np.array([end_id], dtype).tobytes()
    encoded = per_text("ids binary", lambda: lambda texts: [[
        ids + end for ids in text_encoder(tokenizer, WITHOUT_SPACE, width, lower=True, controls=controls).encode(texts)]])
    tokens = staged(docs.select("doc_id", encoded(F.col("text"))["ids"].alias("ids")), "token_files")
    ranked = _ranked(tokens, vocabulary, dtype)
    rank = np.empty(vocabulary, "<u4")
    rank[ranked] = np.arange(vocabulary)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before, held, ids, doc_ids = TaskContext.get().partitionId(), 0, 0, [], []
        kind = None

        def close() -> pa.RecordBatch:
            control, data = encode_values(rank[np.frombuffer(b"".join(ids), dtype)])
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([before], pa.int64()), pa.array([doc_ids], pa.list_(kind)),
                 pa.array([[len(i) // width for i in ids]], pa.list_(pa.int64())), pa.array([control]), pa.array([data])],
                names=["shard", "first_token", "doc_ids", "doc_tokens", "control", "data"])

        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for doc_id, text_ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                doc_ids.append(doc_id)
                ids.append(text_ids)
                held += len(text_ids) // width
                if held >= block_tokens:
                    yield close()
                    before, held, ids, doc_ids = before + held, 0, [], []
        if ids:
            yield close()

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(blocks, f"shard int, first_token long, doc_ids array<{id_type}>, doc_tokens array<long>, "
                               "control binary, data binary").write.option("compression", "zstd").parquet(f"{path}/blocks")
    docs.sparkSession.createDataFrame([(ranked.tobytes(),)], "ids binary").write.parquet(f"{path}/ranks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the files at ``path``: doc_id, start (tokens of all documents before it), n_tokens and
    tokens (ids as little-endian unsigned 32-bit)."""
    blocks = spark.read.parquet(f"{path}/blocks")
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    ids = np.frombuffer(spark.read.parquet(f"{path}/ranks").first()["ids"], "<u4")
    sizes = blocks.groupBy("shard").agg(F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one small row for each file
    starts = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shard_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = {name: batch.column(name)[i] for name in batch.schema.names}
                lengths = np.array(block["doc_tokens"].as_py(), np.int64)
                ends = lengths.cumsum()
                tokens = ids[decode_values(block["control"].as_buffer(), block["data"].as_buffer(), int(ends[-1]))].tobytes()
                first = block["shard_start"].as_py() + block["first_token"].as_py()
                yield pa.RecordBatch.from_arrays(
                    [block["doc_ids"].values, pa.array(first + ends - lengths), pa.array(lengths),
                     pa.array([tokens[4 * (b - n):4 * b] for b, n in zip(ends, lengths)], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "tokens"])

    return blocks.join(F.broadcast(starts), "shard").mapInArrow(
        documents, f"doc_id {id_type}, start long, n_tokens long, tokens binary")
