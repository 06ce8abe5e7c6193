"""From raw documents to packed training sequences.

Each stage is a function (spark, docs, folder) that returns what it keeps; its result
is written as Parquet before the next stage reads it. Stages before the last return
the columns of the documents they were given. ``run`` applies all of them to
``<folder>/documents.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga.llm.decontamination import benchmark_hits
from niaga.llm.language import UNKNOWN, identify_languages, language_model
from niaga.llm.packing import pack_documents
from niaga.llm.privacy import sanitise
from niaga.llm.similar import similar_documents
from niaga.llm.texts import free_name
from niaga.session import staged
from niaga.sources.tables import read_table

#: Least language score of a document that stays. Running text in a known language scores far higher.
LEAST_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a recognisable language; empty ones and those without a letter go."""
    name = free_name(docs, "language")
    found = identify_languages(docs, language_model(docs), name)
    return found.where((F.col(name)["lang"] != UNKNOWN) & (F.col(name)["score"] >= LEAST_LANGUAGE_SCORE)).select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the least doc_id, of each class of near-copies; repeated rows go as well."""
    copies = similar_documents(docs).where("doc_id != class_id").select(F.col("doc_id").alias("copy")).distinct()
    return docs.join(copies, F.col("doc_id") == F.col("copy"), "left_anti").dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not contaminated by benchmark passages, as they are."""
    name = free_name(docs, "overlap")
    found = benchmark_hits(docs, read_table(spark, folder, "benchmark"), result=name)
    return found.where(~F.col(name)["contaminated"]).select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    name = free_name(docs, "privacy")
    clean = sanitise(docs, name).withColumn("text", F.col(name)["text"])
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of 2048, with little memory, as the workers of earlier stages live on."""
    return pack_documents(docs, keep_words=300_000)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_class),
    ("benchmark decontamination", drop_contaminated),
    ("personal-data removal", hide_personal_data),
    ("sequence packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Packed sequences of the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), "corpus_pipeline")
    return STAGES[-1][1](spark, docs, folder)
