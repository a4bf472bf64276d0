"""Exact duplicate groups by merging runs of text digests in a tree.

Every input partition contributes to one of a fixed number of digest runs.  In
each round, groups of ``fan_in`` neighbouring runs are merged: rows of one digest
become one row that holds the identifier to keep and the number of texts.
Spark combines a digest's rows before they are shuffled, so a text with a
thousand million copies travels as one row per task.  The last round leaves a
single logical run, still spread over all tasks by digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tables import corpus_table
from orderlake.plans.staging import stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only.  For pure ASCII text that is what ``lower`` does, faster."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def merge_runs(entries: DataFrame, key: list[str], runs: int = 64, fan_in: int = 8) -> DataFrame:
    """One row per key of ``entries`` (key columns, ``id``): smallest and largest id and number of rows."""
    merged = (entries.withColumn("run", F.pmod(F.spark_partition_id(), F.lit(runs)))
              .select("run", *key, F.col("id").alias("first_id"), F.col("id").alias("last_id"), F.lit(1).cast("long").alias("size")))
    while runs > 1:
        runs = -(-runs // fan_in)
        merged = (merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int")).groupBy("run", *key)
                  .agg(F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id"), F.sum("size").alias("size")))
    return merged.drop("run")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "last") -> DataFrame:
    """Which document of each group of equal texts stays.

    Texts are equal when identical after lower-casing A-Z; null counts as empty
    text.  ``keep`` names the document that stays: the ``last`` (largest id) or the
    ``first``.  Two texts share a group only if SHA-256 digest and length agree.

    Returns ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every
    row.  Rows that repeat an id are copies of one document: they are counted, and
    stay or go together.  A null id never stays where its group has another.  Other
    columns of ``docs`` are ignored, whatever their names.  An empty table gives none.
    """
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    entries = stage(docs.sparkSession, docs.select(F.col(id_col).alias("id"), text.alias("text"))
                    .select("id", F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").alias("bytes")))
    groups = merge_runs(entries, ["digest", "bytes"]).where("size > 1")
    kept = F.coalesce(F.col("last_id" if keep == "last" else "first_id"), F.col("id"))
    return (entries.join(groups, ["digest", "bytes"], "left")
            .select(F.col("id").alias(id_col), kept.alias("keep_id"), F.coalesce("size", F.lit(1).cast("long")).alias("group_size"),
                    kept.eqNullSafe(F.col("id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays in the corpus."""
    return exact_duplicates(corpus_table(spark, base_dir, "documents"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "last") -> DataFrame:
    """``docs`` with one row for each distinct text, all columns as they were.

    Rows that repeat an id are reduced to one of them.  Rows without an id can't be
    named and all stay.
    """
    found = stage(docs.sparkSession, exact_duplicates(docs, id_col, text_col, keep).where(F.col(id_col).isNotNull()))
    dropped = found.where("not kept").select(id_col)
    repeated = found.where("kept").groupBy(id_col).count().where("count > 1").select(id_col)
    single = docs.join(dropped.union(repeated), id_col, "left_anti")
    return single.unionByName(docs.join(repeated, id_col, "left_semi").dropDuplicates([id_col])).select(docs.columns)
