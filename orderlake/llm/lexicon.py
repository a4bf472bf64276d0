"""Encoding and decoding with a lexicon of frequent words in a minimal automaton.

Word frequencies are counted over the whole corpus.  The most frequent words are
compiled into an acyclic automaton whose equal suffixes are shared; each
transition carries the number of words that sort before it, so the sum along a
path is the word's index into the table of token ids.  The automaton is a few
flat arrays in one file that every worker maps into memory.  A batch of words is
walked through it together, one character a step.  Words that it lacks are
merged by the vocabulary's rules, so the ids are always exact.
"""

from __future__ import annotations

import functools
import hashlib
import math
import os
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.shipping import ensure_on_executors
from orderlake.llm.arrays import KeyTable, gather_ragged
from orderlake.llm.bpe import CHUNK_CHARS, Merger, Words, encode_texts, split_words
from orderlake.llm.tables import corpus_table, vocabulary
from orderlake.plans.staging import stage

#: Words compiled into the automaton; more of them cost memory in each worker's map.
LEXICON_WORDS = 50_000
#: The arrays of a lexicon file in order, after their sizes.
ARRAYS = {"keys": np.uint64, "next": np.int32, "skipped": np.int32, "finals": np.int32, "starts": np.int64, "counts": np.int64, "ids": np.int32}


def build_automaton(words: list[str]) -> dict[str, np.ndarray]:
    """The minimal acyclic automaton of distinct words in code point order.

    Returns its transitions as an open-addressing table: ``keys`` (state and
    character), ``next`` state and ``skipped`` words; ``finals`` flags the states that end
    a word.  State 0 is the start.
    """
    register: dict[tuple, int] = {}
    states: list[tuple[bool, tuple]] = []
    path: list[list] = [[False, []]]  # per open state: ends a word, its transitions

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, edges = path.pop()
            signature = (final, tuple(edges))
            if signature not in register:
                register[signature] = len(states) + 1
                states.append(signature)
            path[-1][1][-1] = (path[-1][1][-1][0], register[signature])

    before = ""
    for word in words:
        shared = len(os.path.commonprefix((before, word)))
        close(shared)
        for letter in word[shared:]:
            path[-1][1].append((ord(letter), None))
            path.append([False, []])
        path[-1][0] = True
        before = word
    close(0)
    states.insert(0, (path[0][0], tuple(path[0][1])))
    below = np.zeros(len(states), np.int64)  # words that can be completed from a state
    keys, following, skipped = [], [], []
    for state in [*range(1, len(states)), 0]:  # a state's targets were closed before it
        final, edges = states[state]
        total = int(final)
        for letter, target in edges:
            keys.append((state << 21 | letter) + 1)
            following.append(target)
            skipped.append(total)
            total += below[target]
        below[state] = total
    table = KeyTable.sized_for(len(keys))
    table.put(np.array(keys, np.uint64), np.arange(len(keys)))
    row = np.maximum(table.values, 0)
    following, skipped = (np.array([*x, 0], np.int32) for x in (following, skipped))
    return {"keys": table.keys, "next": following[row], "skipped": skipped[row], "finals": np.array([s[0] for s in states])}


class Lexicon:
    """A compiled automaton with the token ids of its words, mapped from a file."""

    def __init__(self, path: str):
        held = np.load(path, mmap_mode="r")
        at = len(ARRAYS)
        for (name, kind), size in zip(ARRAYS.items(), held[:at].tolist()):
            words = -(-size * np.dtype(kind).itemsize // 8)
            setattr(self, name, held[at:at + words].view(kind)[:size])
            at += words
        self.edges = KeyTable(self.keys, np.arange(len(self.keys)))

    @staticmethod
    def save(path: str, arrays: dict[str, np.ndarray]) -> None:
        parts, sizes = [], []
        for name, kind in ARRAYS.items():
            raw = np.ascontiguousarray(arrays[name], kind).tobytes()
            parts.append(np.frombuffer(raw + bytes(-len(raw) % 8), np.int64))
            sizes.append(len(arrays[name]))
        np.save(path, np.concatenate([np.array(sizes, np.int64), *parts]))

    def find(self, words: Words) -> np.ndarray:
        """Index of each word, -1 where the lexicon lacks it."""
        state, index = np.zeros(len(words.starts), np.int64), np.zeros(len(words.starts), np.int64)
        lengths, live, step = words.ends - words.starts, np.arange(len(words.starts)), 0
        while len(live):
            over = lengths[live] == step
            live = live[~over]
            letters = words.codes[words.starts[live] + step].astype(np.int64)
            edge = self.edges.get((state[live] << 21 | letters).astype(np.uint64) + np.uint64(1))
            lost = edge < 0
            state[live[lost]] = index[live[lost]] = -1
            live, edge = live[~lost], edge[~lost]
            state[live] = self.next[edge]
            index[live] += self.skipped[edge]
            step += 1
        return np.where((state >= 0) & (self.finals[state] != 0), index, -1)

    def encoder(self, merger: Merger):
        """A function from a batch of words to flat ids and the number of ids of each."""
        def ids(words: Words) -> tuple[np.ndarray, np.ndarray]:
            index = self.find(words)
            unseen = np.flatnonzero(index < 0)
            _, first, which = np.unique(words.keys[unseen], return_index=True, return_inverse=True)
            flat, counts = merger.merge([words.string(i) for i in unseen[first]])
            index[unseen] = len(self.counts) + which
            starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
            lengths = np.concatenate([self.counts, counts])
            return gather_ragged(np.concatenate([self.ids, flat]), starts[index], lengths[index]), lengths[index]
        return ids


@functools.lru_cache(maxsize=2)
def merger_of(vocabulary_file: str) -> Merger:
    return Merger(vocabulary_file)


@functools.lru_cache(maxsize=2)
def _lexicon(name: str) -> Lexicon:
    return Lexicon(SparkFiles.get(name))


def word_counts(docs: DataFrame, text_col: str, vocabulary_file: str) -> DataFrame:
    """(word, n): how often each pre-token occurs in all texts, counted per task before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = merger_of(vocabulary_file)
        strings: list[str] = []
        totals = np.zeros(1 << 16, np.int64)
        table = KeyTable.sized_for(1 << 20)

        def rows():
            return pa.RecordBatch.from_arrays([pa.array(strings, pa.string()), pa.array(totals[:len(strings)])], ["word", "n"])

        for texts in text_chunks(batches):
            words = split_words([merger.normalise(t) for t in texts], not merger.lower_case)
            keys, first, n = np.unique(words.keys, return_index=True, return_counts=True)
            if len(strings) + len(keys) > 1 << 20:  # hand on what is counted; the totals are summed later
                yield rows()
                strings, totals, table = [], np.zeros(1 << 16, np.int64), KeyTable.sized_for(max(1 << 20, len(keys)))
            index = table.get(keys)
            new = index < 0
            index[new] = len(strings) + np.arange(new.sum())
            table.put(keys[new], index[new])
            strings += [words.string(i) for i in first[new]]
            if len(strings) > len(totals):
                totals = np.concatenate([totals, np.zeros(len(strings), np.int64)])
            totals[index] += n
        yield rows()

    return (docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[str]]:
    """Lists of texts of about ``CHUNK_CHARS`` characters."""
    chunk, size = [], 0
    for batch in batches:
        for text in batch["text"]:
            chunk.append(text.as_py())
            size += len(chunk[-1])
            if size > CHUNK_CHARS:
                yield chunk
                chunk, size = [], 0
    if chunk:
        yield chunk


def compile_lexicon(docs: DataFrame, text_col: str, vocabulary_file: str, size: int = LEXICON_WORDS) -> str:
    """Compile the corpus's most frequent words, ``size`` at most, and give the file to all executors; returns its name there."""
    found = stage(docs.sparkSession, word_counts(docs, text_col, vocabulary_file).where("length(word) <= 64").withColumn("band", F.floor(8 * F.log2("n"))))
    # The driver gets a few hundred bands of frequency first, then only the words of the highest ones.
    least, left = math.inf, size
    for band, words in found.groupBy("band").count().orderBy(F.desc("band")).collect():
        left -= words
        if left < 0:
            break
        least = band
    words = sorted(r["word"] for r in found.where(F.col("band") >= F.lit(float(least))).select("word").collect())
    flat, counts = merger_of(vocabulary_file).merge(words)
    arrays = build_automaton(words) | {"starts": np.cumsum(counts) - counts, "counts": counts, "ids": flat}
    name = f"lexicon-{hashlib.sha1(repr((words, vocabulary_file)).encode()).hexdigest()[:16]}.npy"
    path = os.path.join(tempfile.mkdtemp(prefix="orderlake-lexicon-"), name)
    Lexicon.save(path, arrays)
    if name not in {os.path.basename(f) for f in docs.sparkSession.sparkContext.listFiles}:
        docs.sparkSession.sparkContext.addFile(path)  # Spark copies it to every executor, later ones too
    return name


def decode(ids: np.ndarray, merger: Merger) -> str:
    """The text of ``ids`` as the library decodes a vocabulary without a decoder: its pieces, parted by spaces."""
    return " ".join([merger.pieces[i] for i in ids.tolist()])


def encode_corpus(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text",
                  lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """(id_col, ids, decoded): token ids of every whole text as little-endian 32-bit integers, and their decoded text.

    Null text is empty and has no ids.  Every row gives one row, repeated ones
    too; columns besides id and text play no part.
    """
    ensure_on_executors(docs.sparkSession)
    name = compile_lexicon(docs, text_col, vocabulary_file, lexicon_words)
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = merger_of(vocabulary_file)
        words_to_ids = _lexicon(name).encoder(merger)
        for whole in batches:
            for k in range(0, whole.num_rows, 512):
                batch = whole.slice(k, 512)
                ids = encode_texts(batch["text"].to_pylist(), merger, words_to_ids)
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                                                  pa.array([decode(x, merger) for x in ids], pa.string())], ["id", "ids", "decoded"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(encode, f"id {kind}, ids binary, decoded string").withColumnRenamed("id", id_col)


def encoded_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    encoded = encode_corpus(corpus_table(spark, base_dir, "documents"), vocabulary("word_bpe_49k.json", tokenizer_dir))
    return encoded.select("doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
