"""Exact byte-pair encoding over whole batches of texts.

Texts are split into pre-tokens with array operations on their code points,
each distinct pre-token is merged once, and ids are gathered per occurrence.
The result equals the ``tokenizers`` library's ``encode`` with
``add_special_tokens=False`` for the two vocabulary layouts handled here:
byte-level vocabularies that keep white space, and lower-case vocabularies with
an end-of-word mark.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from dataclasses import dataclass

import numpy as np

from orderlake.llm.arrays import KeyTable, gather_ragged, mix

OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3
#: Code points with the White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
APOSTROPHE = 0x27
#: Endings that stay together with an apostrophe before them.
CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")
NO_RANK = np.int64(1) << 40
#: Pre-tokens with more symbols than this are left to the tokenizers library.
LONG_WORD = 256
#: Merging packs a byte's position into this many bits beside a rank.
POSITION_BITS = 22
#: Characters handled at a time, which bounds the arrays' memory.
CHUNK_CHARS = 500_000
#: Distinct pre-tokens a worker remembers before it starts afresh.
REMEMBERED_WORDS = 250_000


@functools.cache
def character_classes() -> np.ndarray:
    table = np.array([{"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[WHITE_SPACE] = SPACE
    return table


@dataclass
class Words:
    """Pre-tokens of a batch: code points, start and end of each, the text it lies in, a 64-bit key of its content."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    keys: np.ndarray

    def string(self, i: int) -> str:
        return self.codes[self.starts[i]:self.ends[i]].tobytes().decode("utf-32-le")


def word_keys(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit keys of the slices ``codes[s:e]``, which follow one another; never zero.

    Each character is scrambled together with its offset in the slice before they are summed, so no
    two places of a word can make up for each other.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    first = int(starts[0])
    offset = np.arange(first, len(codes)) - np.repeat(starts, np.diff(starts, append=len(codes)))
    sums = np.zeros(len(offset) + 1, np.uint64)
    np.cumsum(mix((offset.astype(np.uint64) << np.uint64(24)) + codes[first:] + np.uint64(1)), out=sums[1:])
    keys = sums[ends - first] - sums[starts - first]
    return np.where(keys == 0, np.uint64(1), keys)


def split_words(texts: list[str], keep_space: bool) -> Words:
    """Pre-tokens of each text.

    With ``keep_space`` a single space belongs to the word after it and other
    white space forms words of its own; without it white space is dropped and
    every digit is a word.
    """
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    n = len(codes)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(codes, none, none, none, none.astype(np.uint64))
    kind = character_classes()[codes]
    offsets = np.cumsum(lengths) - lengths
    first = np.zeros(n + 1, bool)
    first[offsets] = True
    first[n] = True
    space = kind == SPACE
    start = np.empty(n, bool)
    start[0] = True
    start[1:] = kind[1:] != kind[:-1]
    if keep_space:
        after_blank = np.zeros(n, bool)
        after_blank[1:] = codes[:-1] == 0x20
        start &= space | ~after_blank
        last_of_run = np.zeros(n, bool)
        last_of_run[:-1] = space[:-1] & ~space[1:] & ~first[1:-1]
        start |= last_of_run
    else:
        start |= kind == NUMBER
    start |= first[:-1]
    marks = np.flatnonzero(start & (codes == APOSTROPHE))
    if len(marks):
        padded = np.concatenate([codes, np.zeros(3, np.uint32)])
        ends_at = np.searchsorted(offsets, marks, "right")
        limit = np.append(offsets, n)[ends_at]
        for ending in CONTRACTIONS:
            hit = marks + len(ending) < limit
            for k, letter in enumerate(ending, 1):
                hit &= padded[marks + k] == ord(letter)
            at = marks[hit]
            start[at + 1] = False
            after = at + len(ending) + 1
            start[after[after < n]] = True
    starts = np.flatnonzero(start)
    ends = np.append(starts[1:], n)
    if not keep_space:
        word = ~space[starts]
        starts, ends = starts[word], ends[word]
    text = np.searchsorted(offsets + lengths, starts, "right")
    return Words(codes, starts, ends, text, word_keys(codes, starts, ends))


def _byte_symbols() -> list[str]:
    """The printable stand-in of each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Merger:
    """The merge rules of one vocabulary file, applied to many words at once."""

    def __init__(self, vocabulary_file: str):
        self.vocabulary_file = vocabulary_file
        with open(vocabulary_file, encoding="utf-8") as f:
            layout = json.load(f)
        vocab, merges = layout["model"]["vocab"], layout["model"]["merges"]
        suffix = layout["model"].get("end_of_word_suffix") or ""
        self.lower_case = bool(suffix)
        self.specials = {t["content"]: t["id"] for t in layout["added_tokens"]}
        self.special_pattern = re.compile("|".join(re.escape(s) for s in self.specials)) if self.specials else None
        symbols = _byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.final = np.array([vocab[s + suffix] for s in symbols], np.int64)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else m for m in merges]
        self.made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.ranks = KeyTable.sized_for(len(pairs))
        left, right = (np.array([vocab[p[k]] for p in pairs], np.int64) for k in (0, 1))
        keys, first = np.unique(self._pair(left, right), return_index=True)
        self.ranks.put(keys, first)
        self.pieces = [""] * (max([*vocab.values(), *self.specials.values()]) + 1)
        for piece, i in [*vocab.items(), *self.specials.items()]:
            self.pieces[i] = piece

    @functools.cached_property
    def library(self):
        """The tokenizers library's own encoder, loaded only where a very long word needs it."""
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.vocabulary_file)

    @staticmethod
    def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return ((left << 24) | right).astype(np.uint64) + np.uint64(1)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rank = self.ranks.get(self._pair(left, right))
        return np.where(rank < 0, NO_RANK, rank)

    def normalise(self, text: str) -> str:
        """The text as the vocabulary's normaliser leaves it."""
        if not self.lower_case:
            return text
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower()

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every word, flat, and the number of ids of each word."""
        raw = [w.encode() for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        out: list[np.ndarray | None] = [None] * 0
        long = np.flatnonzero(sizes > LONG_WORD)
        if len(long):
            kept = np.flatnonzero(sizes <= LONG_WORD)
            flat, counts = self.merge([words[i] for i in kept])
            out = [np.zeros(0, np.int64)] * len(words)
            for i, ids in zip(kept, np.split(flat, np.cumsum(counts)[:-1])) if len(kept) else []:
                out[i] = ids
            for i in long:
                out[i] = np.array(self.library.encode(words[i], add_special_tokens=False).ids, np.int64)
            return np.concatenate(out), np.fromiter(map(len, out), np.int64, len(out))
        if sizes.sum() > 1 << POSITION_BITS:
            group = np.cumsum(sizes) // ((1 << POSITION_BITS) - LONG_WORD)
            bounds = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(words)]
            parts = [self.merge(words[a:b]) for a, b in zip(bounds, bounds[1:])]
            return np.concatenate([ids for ids, _ in parts]), np.concatenate([counts for _, counts in parts])
        data = np.frombuffer(b"".join(raw), np.uint8)
        if not len(data):
            return np.zeros(0, np.int64), sizes
        symbol = self.inner[data]
        last = np.cumsum(sizes) - 1
        symbol[last[sizes > 0]] = self.final[data[last[sizes > 0]]]
        word = np.repeat(np.arange(len(raw)), sizes)
        done_word, done_symbol = [], []
        rank = np.full(len(symbol), NO_RANK)
        inside = np.flatnonzero(word[:-1] == word[1:])
        rank[inside] = self._rank(symbol[inside], symbol[inside + 1])
        while len(symbol):
            heads = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            # The lowest rank wins, the leftmost of equal ones first.
            best = np.minimum.reduceat((rank << POSITION_BITS) + np.arange(len(symbol)), heads)
            merging = best < (NO_RANK << POSITION_BITS)
            at = best[merging] & ((1 << POSITION_BITS) - 1)
            if not merging.all():
                spans = np.diff(np.append(heads, len(symbol)))
                over = np.repeat(~merging, spans)
                done_word.append(word[over])
                done_symbol.append(symbol[over])
            else:
                over = np.zeros(len(symbol), bool)
            symbol[at] = self.made[rank[at]]
            over[at + 1] = True
            keep = ~over
            moved = np.cumsum(keep) - 1
            at = moved[at]
            symbol, word, rank = symbol[keep], word[keep], rank[keep]
            for left in (at, at[at > 0] - 1):
                paired = left + 1 < len(symbol)
                left = left[paired]
                same = word[left] == word[left + 1]
                rank[left[~same]] = NO_RANK
                left = left[same]
                rank[left] = self._rank(symbol[left], symbol[left + 1])
            if len(at) and at[-1] == len(symbol) - 1:
                rank[-1] = NO_RANK
        word, symbol = np.concatenate(done_word), np.concatenate(done_symbol)
        order = np.argsort(word, kind="stable")
        return symbol[order], np.bincount(word, minlength=len(raw))


class WordMemory:
    """Remembers each distinct pre-token's ids, so that it is merged once per worker."""

    def __init__(self, merger: Merger):
        self.merger = merger
        self._clear()

    def _clear(self) -> None:
        self.table = KeyTable.sized_for(REMEMBERED_WORDS * 3 // 4)
        self.flat, self.starts, self.counts = (np.zeros(1024, np.int64) for _ in range(3))
        self.flat = self.flat.astype(np.int32)
        self.used = 0

    @staticmethod
    def _append(array: np.ndarray, used: int, new: np.ndarray) -> np.ndarray:
        if used + len(new) > len(array):
            array = np.concatenate([array[:used], np.zeros(used + 2 * len(new), array.dtype)])
        array[used:used + len(new)] = new
        return array

    def ids(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all words in order, and the number of ids of each."""
        if self.table.size > REMEMBERED_WORDS:
            self._clear()
        index = self.table.get(words.keys)
        unseen = np.flatnonzero(index < 0)
        if len(unseen):
            keys, first = np.unique(words.keys[unseen], return_index=True)
            flat, counts = self.merger.merge([words.string(i) for i in unseen[first]])
            if self.table.size + len(keys) > len(self.table.keys) * 3 // 4:
                self._clear()
                return self.ids(words) if len(keys) < REMEMBERED_WORDS // 2 else self._direct(words)
            n = self.table.size
            self.starts = self._append(self.starts, n, self.used + np.cumsum(counts) - counts)
            self.counts = self._append(self.counts, n, counts)
            self.flat = self._append(self.flat, self.used, flat)
            self.used += len(flat)
            self.table.put(keys, n + np.arange(len(keys)))
            index[unseen] = self.table.get(words.keys[unseen])
        counts = self.counts[index]
        return gather_ragged(self.flat, self.starts[index], counts), counts

    def _direct(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        return self.merger.merge([words.string(i) for i in range(len(words.keys))])


def encode_texts(texts: list[str], merger: Merger, words_to_ids) -> list[np.ndarray]:
    """Ids of every text; ``words_to_ids`` gives the ids of a batch's pre-tokens.

    Strings of special tokens become their ids, as the library has it.
    """
    out: list[np.ndarray] = []
    pending: list[str] = []
    size = 0

    def flush() -> None:
        nonlocal size
        if pending:
            words = split_words([merger.normalise(t) for t in pending], not merger.lower_case)
            flat, counts = words_to_ids(words)
            per_text = np.bincount(words.text, counts, len(pending)).astype(np.int64)
            out.extend(np.split(flat, np.cumsum(per_text)[:-1]))
            pending.clear()
            size = 0

    for text in texts:
        if merger.special_pattern and "<|" in text and merger.special_pattern.search(text):
            flush()
            parts, at = [], 0
            for m in merger.special_pattern.finditer(text):
                parts += [*encode_texts([text[at:m.start()]], merger, words_to_ids), np.array([merger.specials[m[0]]])]
                at = m.end()
            out.append(np.concatenate([*parts, *encode_texts([text[at:]], merger, words_to_ids)]))
            continue
        pending.append(text)
        size += len(text)
        if size > CHUNK_CHARS:
            flush()
    flush()
    return out
