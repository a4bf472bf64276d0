"""Collocations against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from orderlake.llm import phrases
from orderlake.llm.phrases import document_phrases


def _expected(rows, least, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    longest = Counter()
    for (lang, *words), a in frequent.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                inner = (lang, *words[i:i + k])
                longest[inner] = max(longest[inner], a)
    out = []
    for (lang, *words), a in frequent.items():
        if longest[(lang, *words)] < a:
            cuts = []
            for k in range(1, len(words)):
                left, right = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
                cuts.append((1000 * a * totals[lang] // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            out.append((lang, " ".join(words), a, left, right, totals[lang], score))
    ranked = []
    for lang in sorted(totals):
        own = sorted((r for r in out if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))
        ranked += [(r[0], k, *r[1:]) for k, r in enumerate(own[:top], 1)]
    return ranked


def _rows():
    """Made-up texts with set phrases, odd spacing and punctuation."""
    choose = random.Random(2)
    words = "the The of état é naïve data Zürich x 北京 a-b  \x00 ' _ the\tof".split(" ")
    phrases_ = ["as a matter of fact", "new york city", "the the the", "Ça va bien", "end of line", "machine learning"]
    rows = []
    for _ in range(600):
        parts = [choose.choice(phrases_) if choose.random() < 0.4 else choose.choice(words) for _ in range(choose.choice([1, 5, 60]))]
        rows.append((choose.choice(["en", "de", None]), "".join(p + choose.choice([" ", " ", "  ", "\t", ", ", ".", "\n", "\r\n"]) for p in parts)))
    return rows + [("en", None), ("fr", ""), ("es", "uno"), (None, None)]


def test_phrases_equal_plain_counts(spark, scratch):
    rows = _rows()
    spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, words string").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    for least, top in ((20, 2000), (3, 7)):
        found = sorted(tuple(r) for r in document_phrases(spark, scratch, least, top).collect())
        assert found == sorted(_expected(rows, least, top)) and len(found) > 10


def test_chunks_end_where_pieces_do(spark, scratch, monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 10)
    batch = pa.RecordBatch.from_pydict({"lang": ["a", "b", "a"], "text": ["one two three four. five", "x", "six seven eight nine ten,"]})
    found = [(lang, data.tobytes()) for lang, data in phrases._chunks([batch])]
    assert found == [("a", b"one two three four."), ("a", b" five\nsix seven eight nine ten,"), ("b", b"x")]


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "lang string, text string").write.parquet(f"{scratch}/documents.parquet")
    assert document_phrases(spark, scratch).count() == 0


def test_counts_of_chunks_add_up_whatever_a_task_holds(monkeypatch):
    monkeypatch.setattr(phrases, "HELD_WINDOWS", 50)
    draw, wanted, found, chunks = random.Random(3), Counter(), Counter(), []
    for _ in range(40):
        rows = [(draw.choice("ab"), str(draw.randrange(draw.choice([5, 400]))), draw.randrange(1, 9)) for _ in range(17)]
        chunks.append(pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["lang", "window", "n"]))
        for lang, window, n in rows:
            wanted[lang, window] += n
    for batch in phrases._combined(iter(chunks)):
        for r in batch.to_pylist():
            found[r["lang"], r["window"]] += r["n"]
    assert found == wanted
    assert list(phrases._combined(iter([]))) == []


def test_common_windows_are_counted_once_a_core_however_many_files_hold_them(spark):
    docs = spark.range(0, 640, 1, 64).selectExpr("'en' as lang", "'one two three' as text")
    all_frequent = np.full(phrases.CELLS // phrases.FLAGS, 2**32 - 1, np.uint32)
    found = phrases._windows(phrases._texts(docs, "lang", "text"), all_frequent).collect()
    assert len(found) <= 3 * spark.sparkContext.defaultParallelism
    assert sum(r["n"] for r in found) == 3 * 640
