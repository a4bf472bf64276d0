"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written
as Parquet and read again as the next stage's ``docs``.  All but the last keep the
columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import exact_dedup, language, ngram_join, packing, personal_data
from orderlake.llm.tables import corpus_table, vocabulary
from orderlake.plans.staging import shuffles_released
from orderlake.sources.storage import work_root


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters or far from all of them go."""
    return language.identify(docs, language.fit(docs)).where("not lang_rejected").select(docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, that with the largest id."""
    return exact_dedup.without_copies(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most five-word shingles, that with the smallest id."""
    groups = ngram_join.near_duplicates(docs, words=5, percent=80)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def masked_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    found = personal_data.find_personal_data(docs, personal_data.fit(docs))
    masked = personal_data.mask_personal_data(found)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences, with their token ids."""
    return packing.pack(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("exact copies", distinct_texts),
    ("near copies", distinct_contents),
    ("personal data", masked_texts),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; returns the last one's result."""
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = corpus_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        result = stage(spark, docs, sf_dir)
        with shuffles_released(spark):
            result.write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
