"""Packing documents into fixed-length training sequences by concatenate and cut.

The corpus is one long row of tokens that is cut every ``length`` tokens.  The first
pass encodes each document and notes where it starts within its task's tokens.
The tasks' totals, one row each, are summed up to give every task its place in
the whole, and the second pass cuts all documents at the window bounds at once.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.shipping import ensure_on_executors
from orderlake.llm.bpe import Merger, WordMemory, encode_texts
from orderlake.llm.tables import corpus_table, vocabulary
from orderlake.plans.staging import stage

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
ROWS = 512


@functools.lru_cache(maxsize=2)
def _memory(vocabulary_file: str) -> WordMemory:
    return WordMemory(Merger(vocabulary_file))


def encode_documents(docs: DataFrame, id_col: str, text_col: str, vocabulary_file: str, end_id: int) -> DataFrame:
    """(id, ids, tokens, part, part_start): a document's ids as little-endian 32-bit integers, and its start in its task's tokens."""
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, part, at = _memory(vocabulary_file), TaskContext.get().partitionId(), 0
        for whole in batches:
            for k in range(0, whole.num_rows, ROWS):
                batch = whole.slice(k, ROWS)
                ids = [np.append(x, end_id).astype("<u4") for x in encode_texts(batch["text"].to_pylist(), memory.merger, memory.ids)]
                tokens = np.fromiter(map(len, ids), np.int64, len(ids))
                starts = at + np.cumsum(tokens) - tokens
                at += int(tokens.sum())
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array([x.tobytes() for x in ids], pa.binary()), pa.array(tokens),
                                                  pa.array(np.full(len(ids), part, np.int32)), pa.array(starts)],
                                                 ["id", "ids", "tokens", "part", "part_start"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(encode, f"id {kind}, ids binary, tokens long, part int, part_start long")


def pack(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text",
         length: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Cut the concatenated documents into sequences of ``length`` tokens.

    Returns one row per piece of a document: ``id_col``, ``start`` (tokens of the
    document before the piece), ``length``, ``ids`` (little-endian 32-bit integers),
    ``doc_tokens`` (with the end mark), ``sequence_id`` and ``offset`` in the sequence.
    All sequences but the last are full.  Null text is empty and gives the end
    mark alone; repeated rows are packed as often as they occur; an empty table
    gives no rows; columns besides id and text play no part.
    """
    spark = docs.sparkSession
    ensure_on_executors(spark)
    encoded = stage(spark, encode_documents(docs, id_col, text_col, vocabulary_file, end_id), compression="zstd")
    # One row per task of the first pass, however many documents there are.
    totals = encoded.groupBy("part").agg(F.sum("tokens").alias("part_tokens"))
    before = F.sum("part_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("part_tokens")
    placed = (encoded.join(F.broadcast(totals.select("part", before.alias("before"))), "part")
              .withColumn("at", F.col("before") + F.col("part_start")))
    first, end = F.col("at"), F.col("at") + F.col("tokens")

    def piece(sequence_id):
        start = F.greatest(first, sequence_id * length)
        size = F.least(end, (sequence_id + 1) * length) - start
        ids = F.substring("ids", ((start - first) * 4 + 1).cast("int"), (size * 4).cast("int"))
        return F.struct((start - first).alias("start"), size.alias("length"), ids.alias("ids"), F.col("tokens").alias("doc_tokens"),
                        sequence_id.alias("sequence_id"), (start - sequence_id * length).alias("offset"))

    windows = F.sequence(F.floor(first / length), F.floor((end - 1) / length))
    return placed.select(F.col("id").alias(id_col), F.inline(F.transform(windows, piece)))


def training_sequences(pieces: DataFrame, length: int = SEQUENCE_TOKENS, pad_id: int = 0) -> DataFrame:
    """(sequence_id, tokens, ids): the packed sequences, each padded to ``length`` ids."""
    joined = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    padding = F.lit(np.full(length, pad_id, "<u4").tobytes())
    return (pieces.groupBy("sequence_id").agg(F.sum("length").alias("tokens"), joined.alias("parts"))
            .select("sequence_id", "tokens", F.aggregate("parts", F.lit(b""), lambda whole, p: F.concat(whole, p["ids"])).alias("ids"))
            .withColumn("ids", F.substring(F.concat("ids", padding), F.lit(1), F.lit(4 * length))))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    pieces = pack(corpus_table(spark, base_dir, "documents"), vocabulary("byte_bpe_50k.json", tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
