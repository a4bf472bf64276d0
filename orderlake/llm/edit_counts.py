"""Token counts that follow edits without encoding whole texts again.

A text is cut into leaves where a single space stands between two words; such a cut
never changes a pre-token, so the leaves' token counts add up to the text's.  A
segment tree over the leaves holds sums of characters and tokens.  An edit finds
its leaves from the sums, encodes them anew, with a neighbour where the edit comes close
enough to a cut to undo it, and updates the sums on the way to the root.
"""

from __future__ import annotations

import functools
from collections.abc import Generator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.shipping import ensure_on_executors
from orderlake.llm.bpe import CHUNK_CHARS, SPACE, Merger, WordMemory, character_classes, encode_texts, split_words
from orderlake.llm.tables import spare_name

LEAF_CHARACTERS = 256
EDITS = "array<struct<at: int, deleted: int, inserted: string>>"


@functools.lru_cache(maxsize=2)
def _memory(vocabulary_file: str) -> WordMemory:
    return WordMemory(Merger(vocabulary_file))


def count_tokens(texts: list[str], memory: WordMemory) -> np.ndarray:
    """The number of tokens of each text."""
    merger, out = memory.merger, np.zeros(len(texts), np.int64)
    special = {i for i, t in enumerate(texts) if "<|" in t and merger.special_pattern and merger.special_pattern.search(t)}
    for i in special:
        out[i] = len(encode_texts([texts[i]], merger, memory.ids)[0])
    plain = [i for i in range(len(texts)) if i not in special]
    at = 0
    while at < len(plain):
        end, size = at, 0
        while end < len(plain) and size < CHUNK_CHARS:
            size += len(texts[plain[end]])
            end += 1
        words = split_words([merger.normalise(texts[i]) for i in plain[at:end]], not merger.lower_case)
        out[plain[at:end]] = np.bincount(words.text, memory.ids(words)[1], end - at)
        at = end
    return out


def cuts(text: str) -> list[int]:
    """Where the leaves of a text begin: single spaces between words, at least ``LEAF_CHARACTERS`` apart if there are any."""
    if len(text) <= LEAF_CHARACTERS:
        return [0]
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    space = character_classes()[codes] == SPACE
    safe = 1 + np.flatnonzero((codes[1:-1] == 0x20) & ~space[:-2] & ~space[2:])
    found = np.searchsorted(safe, np.arange(LEAF_CHARACTERS, len(text), LEAF_CHARACTERS))
    return [0, *safe[np.unique(found[found < len(safe)])].tolist()]


class SegmentTree:
    """Sums of (characters, tokens) over leaves in a binary heap; row 1 is the root."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums
        self.width = len(sums) // 2

    @classmethod
    def of(cls, leaves: np.ndarray) -> SegmentTree:
        width = 1 << (max(1, len(leaves)) - 1).bit_length()
        sums = np.zeros((2 * width, 2), np.int32)
        sums[width:width + len(leaves)] = leaves
        while width > 1:
            sums[width // 2:width] = sums[width:2 * width:2] + sums[width + 1:2 * width:2]
            width //= 2
        return cls(sums)

    @classmethod
    def from_bytes(cls, data: bytes) -> SegmentTree:
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    def to_bytes(self) -> bytes:
        return self.sums.astype("<i4").tobytes()

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character position (the last one for the end of the text), and its start."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            left = int(self.sums[node, 0])
            if position >= start + left and self.sums[node + 1, 0] > 0:
                start += left
                node += 1
        return node - self.width, start

    def put(self, leaf: int, characters: int, tokens: int) -> None:
        """Change one leaf and the sums above it."""
        node = leaf + self.width
        change = np.array([characters, tokens], np.int32) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2


def _is_cut(text: str, at: int) -> bool:
    return 0 < at < len(text) - 1 and text[at] == " " and not _blank(text[at - 1]) and not _blank(text[at + 1])


def _blank(letter: str) -> bool:
    return bool(character_classes()[ord(letter)] == SPACE)


def _follow(text: str, tree: SegmentTree, edits: list[tuple[int, int, str]]) -> Generator[list[str], np.ndarray, tuple[str, SegmentTree, int]]:
    """Apply edits in order.  Yields the parts to encode and is sent their token counts, so that many texts can share a batch."""
    encoded = 0
    for at, deleted, inserted in edits:
        at = min(max(at, 0), len(text))
        deleted = min(max(deleted, 0), len(text) - at)
        new = text[:at] + inserted + text[at + deleted:]
        grown = len(new) - len(text)
        first, start = tree.find(at)
        last, last_start = tree.find(at + deleted)
        end = last_start + int(tree.sums[tree.width + last, 0])
        while start > 0 and not _is_cut(new, start):  # the edit undid the cut before it
            first, start = tree.find(start - 1)
        while end < len(text) and not _is_cut(new, end + grown):
            last, last_start = tree.find(end)
            end = last_start + int(tree.sums[tree.width + last, 0])
        region = new[start:end + grown]
        encoded += len(region)
        # Where much was inserted, the region becomes several leaves.
        bounds = [*(cuts(region) if len(region) > 4 * LEAF_CHARACTERS * (last - first + 1) else [0]), len(region)]
        parts = [region[a:b] for a, b in zip(bounds, bounds[1:])]
        tokens = yield parts
        if first == last and len(parts) == 1:
            tree.put(first, len(region), int(tokens[0]))
        else:
            held = tree.sums[tree.width:]
            held = np.concatenate([held[:first], np.stack([list(map(len, parts)), tokens], axis=1), held[last + 1:]])
            tree = SegmentTree.of(held[held[:, 0] > 0])
        text = new
    return text, tree, encoded


def follow_edits(rows: list[tuple[str, SegmentTree, list[tuple[int, int, str]]]], memory: WordMemory) -> list[tuple[str, SegmentTree, int]]:
    """Each text after its edits (at, deleted, inserted), its tree, and how many characters were encoded for them."""
    out: list = [None] * len(rows)
    running = [(i, _follow(*row)) for i, row in enumerate(rows)]
    counts = [None] * len(rows)
    while running:
        waiting, asked = [], []
        for (i, edits), own in zip(running, counts):
            try:
                asked.append(edits.send(own))
                waiting.append((i, edits))
            except StopIteration as done:
                out[i] = done.value
        tokens = count_tokens([part for parts in asked for part in parts], memory)
        counts = np.split(tokens, np.cumsum([len(parts) for parts in asked])[:-1])
        running = waiting
    return out


def with_token_trees(docs: DataFrame, vocabulary_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_tree`` (binary) and ``n_tokens`` of every whole text, replacing columns of these names.

    Null text is empty and has no tokens.
    """
    ensure_on_executors(docs.sparkSession)

    @F.pandas_udf("binary")
    def trees(texts: pd.Series) -> pd.Series:
        memory, parts, counts = _memory(vocabulary_file), [], []
        for text in texts:
            bounds = [*cuts(text), len(text)]
            parts += [text[a:b] for a, b in zip(bounds, bounds[1:])]
            counts.append(len(bounds) - 1)
        leaves = np.stack([np.fromiter(map(len, parts), np.int64, len(parts)), count_tokens(parts, memory)], axis=1)
        return pd.Series([SegmentTree.of(x).to_bytes() for x in np.split(leaves, np.cumsum(counts)[:-1])], dtype=object)

    return (docs.withColumn("token_tree", trees(F.coalesce(F.col(text_col), F.lit(""))))
            .withColumn("n_tokens", _root_tokens("token_tree")))


def _root_tokens(column: str):
    """Tokens at the root of a stored tree: the fourth little-endian number."""
    digits = F.hex(F.substring(column, 13, 4))
    return F.conv(F.concat(*[F.substring(digits, k, 2) for k in (7, 5, 3, 1)]), 16, 10).cast("long")


def apply_edits(docs: DataFrame, vocabulary_file: str, text_col: str = "text", edits_col: str = "edits") -> DataFrame:
    """Apply each row's edits, in order, to its text, ``token_tree`` and ``n_tokens``.

    ``edits_col`` holds structs of ``at``, ``deleted`` (code points) and ``inserted``; positions
    outside the text are moved to its nearest end, null edits change nothing.
    ``encoded_characters`` says how much was encoded again.
    """
    ensure_on_executors(docs.sparkSession)

    @F.pandas_udf("text string, tree binary, encoded long")
    def edited(texts: pd.Series, trees: pd.Series, edits: pd.Series) -> pd.DataFrame:
        changes = [[(e["at"] or 0, e["deleted"] or 0, e["inserted"] or "") for e in own if e is not None] if own is not None else [] for own in edits]
        changed = [i for i, own in enumerate(changes) if own]
        rows = list(zip(texts, trees, [0] * len(texts)))
        for k in range(0, len(changed), 1000):
            some = changed[k:k + 1000]
            done = follow_edits([(texts[i] or "", SegmentTree.from_bytes(trees[i]), changes[i]) for i in some], _memory(vocabulary_file))
            for i, (text, tree, encoded) in zip(some, done):
                rows[i] = text, tree.to_bytes(), encoded
        return pd.DataFrame(rows, columns=["text", "tree", "encoded"])

    new = spare_name()
    return (docs.withColumn(new, edited(F.col(text_col), F.col("token_tree"), F.col(edits_col).cast(EDITS)))
            .withColumns({text_col: F.col(f"{new}.text"), "token_tree": F.col(f"{new}.tree"), "encoded_characters": F.col(f"{new}.encoded")})
            .withColumn("n_tokens", _root_tokens("token_tree")).drop(new))
