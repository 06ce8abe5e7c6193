"""Jobs over the corpus tables: each applies one operator to its whole table and returns digests of the result.

Every job takes (spark, folder) and reads ``<folder>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga.llm.decontamination import benchmark_hits
from niaga.llm.fingerprints import fingerprint_components
from niaga.llm.language import identify_languages, language_model
from niaga.llm.packing import pack_documents
from niaga.llm.privacy import KINDS, sanitise
from niaga.llm.quality_model import quality_model, score_quality
from niaga.llm.quality_rules import judge, measure
from niaga.llm.repeats import remove_repeats
from niaga.llm.similar import similar_documents
from niaga.llm.token_files import read_token_files, write_token_files
from niaga.session import run_dir, staged
from niaga.sources.tables import read_table


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place and checksum of every piece of every document in sequences of 2048 tokens."""
    pieces = pack_documents(read_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and the items they come from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    overlap = F.col("overlap")
    items = F.array_sort(F.transform(overlap["items"], lambda i: i.cast("string")))
    return benchmark_hits(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id", overlap["n_words"].alias("n_words"), overlap["n_hit"].alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        overlap["contaminated"].alias("contaminated"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules for each document, and whether it is kept."""
    docs = read_table(spark, folder, "documents")
    measured = staged(docs.select("doc_id", "lang", "source", measure(F.col("text")).alias("counts")), "quality_rules")
    counts, verdict = F.col("counts"), F.col("verdict")
    return judge(measured, "counts").select(
        "doc_id", *[counts[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        verdict["base_failed"].alias("base_failed"), verdict["kept"].alias("kept"))


def _share_of(parts: int) -> Column:
    """A stable number from 0 to ``parts`` - 1 for each document, to hold some out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a quarter of the documents is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(_share_of(4) == 2, F.lit(False))
    model = language_model(docs.where(~held_out))
    language = F.col("language")
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), language["lang"].alias("lang_pred"), language["score"].alias("score"))


def quality_scores(spark: SparkSession, folder: str, least: float = 0.3) -> DataFrame:
    """Quality score of each document; a fifth of the documents is held out of training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(_share_of(5) == 0, F.lit(False))
    model = quality_model(docs, read_table(spark, folder, "labels").where(~held_out))
    return score_quality(docs, model, "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and return place, size and checksum of each document as read back."""
    path = run_dir(spark, "corpus_tokens")
    write_token_files(read_table(spark, folder, "documents"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in each document: counts by kind, a digest of the pattern matches, and all spans."""
    spans = F.col("privacy")["spans"]  # by kind, then start

    def of_kind(kind: str) -> Column:
        return F.filter(spans, lambda s: s["kind"] == kind)

    def joined(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return sanitise(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", *[F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in KINDS[:4]],
        F.sha2(joined(F.filter(spans, lambda s: s["kind"] != "term")), 256).alias("base_sha256"), joined(spans).alias("spans"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-copies that each document belongs to, with its number of links and copies."""
    return similar_documents(read_table(spark, folder, "documents"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document left after removing passages of 100 bytes that occurred earlier."""
    unique = F.col("unique")
    runs = F.transform(unique["removed"], lambda r: r["end"] - r["start"])
    return remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate(runs, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        F.size(runs).cast("long").alias("n_spans"), F.sha2(unique["kept"], 256).alias("kept_sha256"))


def fingerprint_classes(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the component of near-copies it belongs to."""
    found = fingerprint_components(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
