"""Text operators against plain Python on small rows, odd ones included.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlake.llm import bpe, edit_counts, exact_dedup, language, lexicon, ngram_join, packing, personal_data
from orderlake.llm.components import merge_components
from orderlake.llm.tables import vocabulary

ODD_LETTERS = "aàb'sStreveld  \n\t 　.,!1२½Σßİé́日本\x1f😀"


@pytest.fixture(scope="module")
def odd_texts():
    draw = random.Random(5)
    texts = ["".join(draw.choice(ODD_LETTERS) for _ in range(draw.randint(0, 60))) for _ in range(300)]
    return [*texts, "", " ", "a" * 3000, "it's <|endoftext|> y'all  ", "word " * 4000]


@pytest.fixture(scope="module")
def docs(spark, odd_texts):
    rows = [(i, t, i % 3) for i, t in enumerate(odd_texts)] + [(9000, None, None), (9001, "It's <|endoftext|> y'all  ", 1), (9002, None, 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, id int")  # a column named as an inner one


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoding_equals_library(odd_texts, name):
    merger = bpe.Merger(vocabulary(name))
    ids = bpe.encode_texts(odd_texts, merger, bpe.WordMemory(merger).ids)
    assert [x.tolist() for x in ids] == [merger.library.encode(t, add_special_tokens=False).ids for t in odd_texts]


def test_batch_encoding_of_a_book_without_repeated_words():
    letters = np.random.default_rng(6).integers(0x4E00, 0x9000, (190_000, 8)).astype(np.uint32)
    text = " ".join(row.tobytes().decode("utf-32-le") for row in letters)
    assert len(text.encode()) > 1 << 22
    merger = bpe.Merger(vocabulary("byte_bpe_50k.json"))
    (ids,) = bpe.encode_texts([text], merger, bpe.WordMemory(merger).ids)
    assert np.array_equal(ids, merger.library.encode(text, add_special_tokens=False).ids)


def test_automaton_indexes_words_in_order(tmp_path):
    words = sorted({"a", "ab", "abs", "tabs", "labs", "été", "b" * 40})
    arrays = lexicon.build_automaton(words) | {"starts": np.zeros(0), "counts": np.zeros(0), "ids": np.zeros(0)}
    lexicon.Lexicon.save(str(tmp_path / "words.npy"), arrays)
    probe = [*words, "abst", "l", "zzz"]
    found = lexicon.Lexicon(str(tmp_path / "words.npy")).find(bpe.split_words(probe, True))
    assert found.tolist() == [*range(len(words)), -1, -1, -1]


def test_lexicon_encoding_round_trip(docs):
    merger = bpe.Merger(vocabulary("word_bpe_49k.json"))
    got = {r["doc_id"]: r for r in lexicon.encode_corpus(docs, vocabulary("word_bpe_49k.json"), lexicon_words=50).collect()}
    for r in docs.collect():
        ids = merger.library.encode(r["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(got[r["doc_id"]]["ids"], "<u4").tolist() == ids
        assert got[r["doc_id"]]["decoded"] == merger.library.decode(ids, skip_special_tokens=False)


def test_exact_duplicates_keep_largest_id(docs):
    groups: dict = {}
    lowered = {r["doc_id"]: "".join(c.lower() if c.isascii() else c for c in r["text"] or "") for r in docs.collect()}
    for i, t in lowered.items():
        groups.setdefault(t, []).append(i)
    got = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(docs).collect()}
    assert {i: (r["keep_id"], r["group_size"], r["kept"]) for i, r in got.items()} == {
        i: (max(groups[t]), len(groups[t]), i == max(groups[t])) for i, t in lowered.items()}
    repeated = docs.union(docs)
    assert exact_dedup.without_copies(repeated).count() == len(groups)
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_packing_places_every_id_once(docs):
    pieces = packing.pack(docs, vocabulary("byte_bpe_50k.json"), length=64)
    library = bpe.Merger(vocabulary("byte_bpe_50k.json")).library
    rows = sorted(pieces.collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    ends: dict = {}
    for r in rows:
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert sorted(ends) == list(range(len(ends))) and set(list(ends.values())[:-1]) == {64}
    for d in docs.collect():
        own = b"".join(r["ids"] for r in sorted((r for r in rows if r["doc_id"] == d["doc_id"]), key=lambda r: r["start"]))
        assert np.frombuffer(own, "<u4").tolist() == [*library.encode(d["text"] or "", add_special_tokens=False).ids, 1]
    assert all(len(r["ids"]) == 4 * 64 for r in packing.training_sequences(pieces, length=64).collect())


def test_edited_counts_equal_full_encoding(odd_texts):
    memory, draw = edit_counts._memory(vocabulary("byte_bpe_50k.json")), random.Random(1)
    for text in odd_texts[-40:]:
        bounds = [*edit_counts.cuts(text), len(text)]
        parts = [text[a:b] for a, b in zip(bounds, bounds[1:])]
        tree = edit_counts.SegmentTree.of(np.stack([list(map(len, parts)), edit_counts.count_tokens(parts, memory)], axis=1))
        for _ in range(8):
            edit = draw.randint(-1, len(text) + 2), draw.choice([0, 1, 5, 400]), draw.choice(["", " ", "x", " y\n", "word " * 300])
            (text, tree, _), = edit_counts.follow_edits([(text, tree, [edit])], memory)
            assert tree.sums[1].tolist() == [len(text), len(memory.merger.library.encode(text, add_special_tokens=False).ids)]


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[k:k + n]) for k in range(len(words) - n + 1)) or frozenset([tuple(words)] if words else [])


@pytest.mark.parametrize("at_once", [3, 1_000_000])
def test_components_take_their_smallest_label(spark, at_once):
    draw = random.Random(5)
    links = [(draw.randrange(60), draw.randrange(60)) for _ in range(40)] + [(i, i + 1) for i in range(100, 130)] + [(7, 7), (3, 2), (2, 3)]
    expected = {i: i for i in range(140)}
    for _ in expected:
        for a, b in links:
            expected[a] = expected[b] = min(expected[a], expected[b])
    labels = spark.range(140).select("id", F.col("id").alias("comp"))
    found = merge_components(labels, spark.createDataFrame(links, "a long, b long").repartition(5), at_once)
    assert {r["id"]: r["comp"] for r in found.collect()} == expected
    assert merge_components(labels, spark.createDataFrame([], "a long, b long")).count() == 140


@pytest.mark.parametrize("block, cell", [(500, 100), (7, 10), (1, 1)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block, cell):
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(ngram_join, "CELL_DOCUMENTS", cell)
    draw = random.Random(3)
    bases = [[f"w{draw.randint(0, 3000)}" for _ in range(size)] for size in (5, 30, 60, 120) for _ in range(4)]
    texts = [None, "", " \n", "one", "One", "one two", *(" ".join(b) for b in bases)]
    for b in bases * 6:
        new = list(b)
        for _ in range(draw.randint(0, 4)):
            new[draw.randrange(len(new))] = f"e{draw.randint(0, 99999)}"
        texts.append(" ".join(new))
    rows = list(enumerate(texts))
    sets, parent = {i: shingles(t, 4) for i, t in rows}, {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=4, percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(s), root(i)) for i, s in sets.items()}


def test_texts_of_very_different_size_form_no_crowd(spark):
    # A chain of texts, each twice as long as the one before and with a key in common with it, and two of similar size.
    chain = [(k, 50 << k, gram, k) for k in range(6) for gram in (k, k + 1)]
    alike = [(10, 300, 99, 10), (11, 340, 99, 11)]
    held = spark.createDataFrame(chain + alike, "id long, n long, gram long, comp long")
    found = ngram_join._crowds(held, 85).collect()
    assert {r["id"] for r in found} == {10, 11}
    assert any({r["id"] for r in found if r["crowd"] == c} == {10, 11} for c in {r["crowd"] for r in found})
    # All sizes that can be similar at all share a span.
    sizes = [(a, n) for a in range(20, 400, 7) for n in (a, -(-a * 85 // 100))]
    pairs = [(2 * k + side, n, k, 2 * k + side) for k, pair in enumerate(zip(sizes[::2], sizes[1::2])) for side, (_, n) in enumerate(pair)]
    crowds = {r["id"] for r in ngram_join._crowds(spark.createDataFrame(pairs, held.schema), 85).collect()}
    assert crowds == {p[0] for p in pairs}


def test_repeated_rows_make_no_links(spark):
    words = [f"w{k}" for k in range(300)]
    other = [*words[:270], *(f"v{k}" for k in range(30))]  # 267 of 327 n-grams in common
    rows = [(1, " ".join(words)), (1, " ".join(words)), (2, " ".join(other)), (2, " ".join(other))]
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=4, percent=85).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == [(1, 1), (1, 1), (2, 2), (2, 2)]


@pytest.fixture
def mirrored_words():
    """Two long words with the letters a and b exchanged, whose sums of letters times powers of any odd number agree modulo 2**64."""
    word = "".join("ab"[k.bit_count() % 2] for k in range(1024))
    return word, word.translate({97: "b", 98: "a"})


def test_long_words_keep_their_own_keys(spark, mirrored_words):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        memory = edit_counts._memory(vocabulary(name))
        found = bpe.encode_texts([" ".join(mirrored_words), *mirrored_words], memory.merger, memory.ids)
        assert [x.tolist() for x in found] == [memory.merger.library.encode(t, add_special_tokens=False).ids for t in (" ".join(mirrored_words), *mirrored_words)]
    texts = [(k, f"{w} and some more words") for k, w in enumerate(mirrored_words)]
    found = ngram_join.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), words=5, percent=80)
    assert {r["component_id"] for r in found.collect()} == {0, 1}


def test_language_of_held_out_texts(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    model = language.fit(docs.where("doc_id % 4 <> 0"))
    found = language.identify(docs.where("doc_id % 4 = 0"), model)
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count()
    odd = language.identify(spark.createDataFrame([(1, None), (2, "12 %")], "doc_id long, text string"), model).collect()
    assert [(r["lang_pred"], r["lang_score"], r["lang_rejected"]) for r in odd] == [("und", 0.0, True)] * 2
    assert language.fit(docs.limit(0)).predict(["text"])[0] == ["und"]


def test_language_holds_few_texts_of_a_column_as_strings():
    class Model:
        def predict(self, texts):
            return ["en"] * len(texts), np.ones(len(texts)), np.zeros(len(texts), bool)

    column = pa.array(["word " * 1000] * 5000)
    tracemalloc.start()
    try:
        found = language.predict_column(column, Model())
        assert tracemalloc.get_traced_memory()[1] < column.nbytes / 5
    finally:
        tracemalloc.stop()
    assert found.to_pylist() == [{"lang": "en", "score": 1.0, "rejected": False}] * 5000
    assert len(language.predict_column(pa.array([], pa.string()), Model())) == 0


def test_texts_in_an_unlearned_language_are_rejected(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).where("n_chars >= 100")
    draw = random.Random(8)
    # Random letters, made up for the test.
    gibberish = [(i, "".join(draw.choice("abcdefghijklmnopqrstuvwxyz    ") for _ in range(600))) for i in range(20)]
    for unlearned in ("es", "de"):
        learned = docs.where(F.col("lang") != unlearned)
        model = language.fit(learned.where("doc_id % 4 <> 0"))
        kept = language.identify(learned.where("doc_id % 4 = 0"), model)
        assert kept.where("not lang_rejected").count() >= 0.97 * kept.count()
        assert language.identify(docs.where(F.col("lang") == unlearned), model).where("not lang_rejected").count() == 0
        assert language.identify(spark.createDataFrame(gibberish, "doc_id long, text string"), model).where("not lang_rejected").count() == 0


def test_base_spans():
    text = "mail bob.x@mail.example.com, +1 (415) 555-2671, 4111 1111 1111 1111 and 10.0.0.256 or 10.0.0.25 x@y"
    assert [(k, text[a:b]) for k, a, b in personal_data.base_spans(text)] == [
        ("email", "bob.x@mail.example.com"), ("phone", "+1 (415) 555-2671"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.25")]


def test_tagger_adds_spans_and_keeps_base(spark):
    draw = random.Random(2)
    number = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    texts = [f"some words before +1 ({number(3)}) {number(3)}-{number(4)} and after, or a.{number(2)}@mail.example.com there." for _ in range(400)]
    tagger = personal_data.train(texts)
    (spans,) = personal_data.find_spans(["call (415) 555-2671 or +1 (415) 555-2672 today"], tagger)
    assert ("phone", 23, 40, True) in spans
    docs = spark.createDataFrame([(1, texts[0]), (2, None), (3, "")], "doc_id long, text string")
    masked = personal_data.mask_personal_data(personal_data.find_personal_data(docs, tagger)).orderBy("doc_id").collect()
    assert "[PHONE]" in masked[0]["text"] and "[EMAIL]" in masked[0]["text"] and masked[1]["text"] is None and masked[2]["text"] == ""


def test_random_spans_have_the_fixed_formats():
    draw = np.random.default_rng(1)
    for kind in personal_data.KINDS:
        for _ in range(300):
            span = personal_data.random_span(kind, draw)
            assert personal_data.base_spans(span) == [(kind, 0, len(span))]


@pytest.fixture(scope="module")
def few_span_tagger(spark, sf0001):
    """A tagger from a table with less than ten spans of each kind."""
    return personal_data.fit(spark.read.parquet(os.path.join(sf0001, "documents.parquet")))


def test_tagger_learns_from_a_table_with_few_spans(spark, sf0001, few_span_tagger):
    rows = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).where("n_chars >= 400").orderBy("doc_id").limit(60).collect()
    texts = [r["text"][:400] for r in rows if not personal_data.base_spans(r["text"][:400])]
    assert sum(map(bool, personal_data.find_spans(texts, few_span_tagger))) <= 0.05 * len(texts)
    # The personal data below is made up for the test.
    loose = {"email": "bob.jones @ example.com", "ip": "10 . 0 . 0 . 25", "card": "4111.1111.1111.1111", "phone": "(415) 555-2671"}
    for kind, span in loose.items():
        found = personal_data.find_spans([t[:200].rpartition(" ")[0] + f" {span} " + t[200:].partition(" ")[2] for t in texts], few_span_tagger)
        assert sum([s[0] for s in own] == [kind] for own in found) >= 0.9 * len(texts), kind


def test_loose_address_around_a_window_edge(few_span_tagger):
    # The address is made up for the test.
    address, filler = "bartholomew.longfellow @ example.com", "We counted birds and nests, as planned. " * 40
    edge = personal_data.STRIDE
    texts = [f"{filler[-at:]}{address} and {filler[:300]}" for at in range(edge - len(address) - 2, edge + 3)]
    found = personal_data.find_spans(texts, few_span_tagger)
    assert [[t[s[1]:s[2]] for s in own] for t, own in zip(texts, found)] == [[address]] * len(texts)
