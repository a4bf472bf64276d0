"""Phrases whose words occur together far more often than apart, for each language.

Every word opens a window of up to five words, held in as many columns and padded with
empty text where its piece of the text ends.  Only these longest windows are counted;
Spark's ROLLUP then sums them over ever shorter prefixes, which gives the counts of
all shorter phrases and of single words.

Most windows of a corpus are unique and belong to no frequent phrase.  So words, pairs and triples of
neighbours are counted first, in a table of fixed size in which several may share a cell.  Where a
cell stays below the least count, no frequent phrase can hold what it counts: windows end
there, and few different ones remain.  A cell counts at least what each of its entries does, so no phrase is lost.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.shipping import ensure_on_executors
from orderlake.llm.arrays import gather_ragged, mix
from orderlake.llm.bpe import word_keys
from orderlake.llm.tables import corpus_table
from orderlake.plans.staging import stage

LONGEST = 5
#: Bytes that end a piece, and those that part its words.
PIECE_ENDS, BLANKS = b".,;:!?\n\x0b\x0c\r", b"\t "
ENDS_PIECE, PARTS_WORDS = (np.isin(np.arange(256), list(b)) for b in (PIECE_ENDS, PIECE_ENDS + BLANKS))
PIECE_END = re.compile(b"[" + re.escape(PIECE_ENDS) + b"]")
#: Cells in which words, pairs and triples are counted; their flags take an eighth as many bytes.
CELLS = 1 << 24
#: Cells that share a row while they are counted, and a number afterwards.
FLAGS = 32
#: Bytes of text read at a time.
CHUNK_BYTES = 1_500_000
#: Counted windows that a task holds before it passes them on.
HELD_WINDOWS = 1 << 20
EXACT = "decimal(38,0)"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray]]:
    """(language, bytes) of lower-cased texts of one language, cut only where a piece ends."""
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
            data = "\n".join(texts).encode().lower()
            at = 0
            while at < len(data):
                end = PIECE_END.search(data, at + CHUNK_BYTES)
                end = end.end() if end else len(data)
                yield lang.as_py(), np.frombuffer(data[at:end], np.uint8)
                at = end


def _words(lang: str, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """(starts, ends, cells): the words of a chunk, and the cells of each alone, with the next and with the next two; -1 where its piece ends before."""
    parts = PARTS_WORDS[data]
    starts = np.flatnonzero(~parts & np.append(True, parts[:-1]))
    ends = np.flatnonzero(~parts & np.append(parts[1:], True)) + 1
    keys = mix(word_keys(data, starts, ends)) + np.uint64(hash_of(lang))
    piece = np.cumsum(ENDS_PIECE[data])[starts]
    cells, joined = [(mix(keys) % np.uint64(CELLS)).astype(np.int64)], keys
    for more in (1, 2):
        joined = mix(joined[:-1] * np.uint64(3) + keys[more:])
        found = np.where(piece[:-more] == piece[more:], (joined % np.uint64(CELLS)).astype(np.int64), -1)
        cells.append(np.append(found, np.full(min(more, len(starts)), -1)))
    return starts, ends, cells


def hash_of(lang: str) -> int:
    """A number for each language, the same in every task."""
    raw = np.frombuffer(b"_" + lang.encode(), np.uint8)
    return int(word_keys(raw, np.array([0]), np.array([len(raw)]))[0])


def frequent_cells(texts: DataFrame, least: int) -> np.ndarray:
    """A flag for each cell whose words, pairs and triples occur ``least`` times or more, ``FLAGS`` to a number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(CELLS, np.int32)
        for lang, data in _chunks(batches):
            cells = np.concatenate(_words(lang, data)[2])
            cells = cells[cells >= 0]
            np.add.at(totals, cells, np.int32(1))
            totals[cells] = np.minimum(totals[cells], least)  # more than enough needn't be counted
        rows = totals.reshape(-1, FLAGS)
        used = np.flatnonzero(rows.any(axis=1))
        for at in range(0, len(used), 1 << 16):
            part = used[at:at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), *(pa.array(c) for c in rows[part].T.copy())], ["at", *counts])

    counts = [f"n{k}" for k in range(FLAGS)]
    summed = texts.mapInArrow(count, "at int, " + ", ".join(f"{c} int" for c in counts)).groupBy("at").agg(*[F.sum(c).alias(c) for c in counts])
    flags = summed.select("at", reduce(Column.bitwiseOR, [F.when(F.col(c) >= least, F.lit(1 << k)).otherwise(0).cast("long") for k, c in enumerate(counts)]).alias("flags"))
    held = np.zeros(CELLS // FLAGS, np.uint32)
    found = flags.where("flags <> 0").toPandas()  # as many rows as the table has numbers at most, whatever the corpus holds
    held[found["at"]] = found["flags"]
    return held


def _combined(counts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same counts in fewer rows: a task adds up those of its chunks as long as it can hold them."""
    def total(tables: list[pa.Table]) -> pa.Table:
        summed = pa.concat_tables(tables).group_by(["lang", "window"], use_threads=False).aggregate([("n", "sum")])
        return summed.select(["lang", "window", "n_sum"]).rename_columns(["lang", "window", "n"])

    held, rows = [], 0
    for batch in counts:
        held.append(pa.Table.from_batches([batch]))
        rows += len(batch)
        if rows >= HELD_WINDOWS:
            held = [total(held)]
            rows = len(held[0])
            if rows > HELD_WINDOWS // 2:
                yield from held[0].to_batches(max_chunksize=1 << 16)
                held, rows = [], 0
    if held:
        yield from total(held).to_batches(max_chunksize=1 << 16)


def _windows(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(lang, window, n): the words from each word on that may belong to one frequent phrase, parted by spaces, and how often they occur in a part of the texts.

    Rare words open empty windows.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def flagged(cells: np.ndarray) -> np.ndarray:
        return (cells >= 0) & ((shared.value[cells // FLAGS] >> (cells % FLAGS).astype(np.uint32)) & 1 == 1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, data in _chunks(batches):
            starts, ends, cells = _words(lang, data)
            if not len(starts):
                continue
            word, pair, triple = (flagged(c) for c in cells)
            following = lambda flags, k=1: np.append(flags[k:], np.zeros(min(k, len(flags)), bool))
            pair &= word & following(word)
            triple &= pair & following(pair)
            length = word.astype(np.int64) + pair
            held = np.ones(len(word), bool)
            for k in range(LONGEST - 2):  # each word beyond the second takes one more triple
                held &= following(triple, k)
                length += held
            sizes = ends - starts + 1
            after = np.cumsum(sizes)  # each word is copied with the byte behind it, which becomes a space
            text = gather_ragged(np.append(data, np.uint8(0x20)), starts, sizes)
            text[after - 1] = 0x20
            first = after - sizes
            last = after[np.arange(len(starts)) + np.maximum(length, 1) - 1] - 1
            spans = np.where(length > 0, last - first, 0)
            bounds = np.append(0, np.cumsum(spans)).astype(np.int64)
            windows = pa.LargeStringArray.from_buffers(len(spans), pa.py_buffer(bounds), pa.py_buffer(gather_ragged(text, first, spans)))
            found = pc.value_counts(windows)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), found.field(0).cast(pa.string()), found.field(1)], ["lang", "window", "n"])

    return texts.mapInArrow(lambda batches: _combined(read(batches)), "lang string, window string, n long")


def _texts(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    """(lang, text) without nulls, in no more partitions than there are cores.

    A common window is counted once in every partition.  More texts come in more files and hold more common
    windows, so with a task for each piece of a file these counts would grow with the square of the texts.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.coalesce(docs.sparkSession.sparkContext.defaultParallelism)


def phrase_counts(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 100) -> DataFrame:
    """(lang, words, n) of every phrase of up to five words that occurs ``least`` times, and of each language's word total (no words).

    A-Z are lower-cased.  Phrases don't cross punctuation or line ends; overlapping places all count.
    """
    ensure_on_executors(docs.sparkSession)
    texts = _texts(docs, lang_col, text_col)
    columns = [f"w{k}" for k in range(1, LONGEST + 1)]
    words = F.split("window", " ")
    padded = [F.coalesce(F.get(words, F.lit(k)), F.lit("")).alias(c) for k, c in enumerate(columns)]
    windows = stage(docs.sparkSession, _windows(texts, frequent_cells(texts, least)).select("lang", "n", *padded)
                    .groupBy("lang", *columns).agg(F.sum("n").alias("n")))
    # The longest phrases are counted by now; the rollup sums them over shorter prefixes.
    longest = windows.where((F.col("n") >= least) & (F.col(columns[-1]) != "")).select("lang", F.array(*columns).alias("words"), "n")
    # Columns that the rollup sums over are null, those beyond the end of a window empty.
    shorter = windows.rollup("lang", *columns[:-1]).agg(F.sum("n").alias("n")).where("lang is not null")
    held = F.array_compact(F.array(*columns[:-1]))
    wanted = F.when(F.col("w1").isNull(), True).otherwise((F.col("n") >= least) & ~F.array_contains(held, ""))
    return shorter.where(wanted).select("lang", held.alias("words"), "n").unionByName(longest)


def collocations(counts: DataFrame, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts would by chance.

    ``counts`` is that of ``phrase_counts``.  A phrase of ``a`` places, cut in two parts of ``l``
    and ``r`` places, scores ``floor(1000 * a * n / (l * r))`` of ``n`` words, and its lowest cut counts.  Phrases that
    never occur outside a longer one are left out.
    """
    counts = stage(counts.sparkSession, counts)
    phrases = counts.where("size(words) >= 2")
    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(F.sequence(F.lit(1), size - k + 1), lambda at: F.slice("words", at, k))))
    covered = phrases.where("size(words) > 2").select("lang", F.explode(inner).alias("words"), "n").groupBy("lang", "words").agg(F.max("n").alias("longer"))
    open_ = phrases.join(covered, ["lang", "words"], "left").where("longer is null or longer < n").select("lang", "words", F.col("n").alias("a"))

    cuts = open_.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select("*", F.slice("words", 1, F.col("k")).alias("left"),
                                                                                      F.slice("words", F.col("k") + 1, size).alias("right"))
    part = lambda side, count: counts.select("lang", F.col("words").alias(side), F.col("n").alias(count))
    total = counts.where("size(words) = 0").select("lang", "n")
    whole = lambda c: F.col(c).cast(EXACT)
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(total, "lang")
    cuts = cuts.withColumns({"over": (whole("a") * whole("n") * F.lit(1000).cast(EXACT)).cast(EXACT), "under": (whole("l") * whole("r")).cast(EXACT)})
    scored = (cuts.groupBy("lang", "words", "a", "n").agg(F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, base_dir: str, least: int = 100, top: int = 2000) -> DataFrame:
    """The leading collocations of each language of the documents.

    Null languages are ``und``, null and empty texts have no words.  Repeated rows count as often as
    they occur; other columns play no part.  An empty table has no phrases.
    """
    return collocations(phrase_counts(corpus_table(spark, base_dir, "documents"), least=least), top)
