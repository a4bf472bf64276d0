"""Web archives, main text and vector search on small made-up rows."""

from __future__ import annotations

import hashlib
import io
import zipfile

import numpy as np

from orderlake.llm import main_text, vector_search, web_archive, zip_ranges


def test_archive_round_trip(spark, scratch):
    same = "<p>" + "the same page " * 10
    rows = [(3, "http://a/b c", same), (1, None, same), (2, "u", None), (5, "u", ""), (4, "u", "short"), (6, "u", "short"), (7, "u", "é" * 200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    packages = web_archive.write_archives(pages, scratch)
    got = {r["page_id"]: r for r in web_archive.read_archives(packages, scratch).collect()}
    for i, _, html in rows:
        payload = (html or "").encode()
        first = 1 if i == 3 else None
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (got[i]["record_type"], got[i]["refers_to"], got[i]["payload"]) == (("revisit", 1, None) if first else ("response", None, payload))


def test_zip64_directory(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        package.writestr("first", b"x" * 50)
        package.writestr("second", b"the second member")
        package.comment = b"PK\5\6 a comment that looks like an end record"
    size = file.tell()
    held = zip_ranges.members(file, size)["second"]
    file.seek(zip_ranges.data_start(file, held))
    assert file.read(held.size) == b"the second member"


def test_main_text_of_odd_pages(spark):
    article = "<article><h1>Title &amp; more</h1><p><b>One  sentence.<br>Two\n sentences.<p>Another paragraph, with words.</article>"
    labelled = [(i, f"<html><body><nav><a href=x>Home {i}</a></nav>{article}<div class=ad>Buy it.</div><footer>Imprint</footer>") for i in range(40)]
    pages = spark.createDataFrame([*labelled, (50, None), (51, ""), (52, f"<body><![weird[ x ]]>{article}")], "page_id long, html string")
    got = {r["page_id"]: r["main_text"] for r in main_text.extract_main_text(pages, main_text.fit(pages)).collect()}
    expected = "Title & more\n\nOne sentence. Two sentences.\n\nAnother paragraph, with words."
    assert got == {i: expected for i in range(40)} | {50: "", 51: "", 52: expected}


def test_comments_behind_many_class_words_are_no_main_text(spark):
    prose = "A reader's view of it, in whole sentences, as long as the article's own. " * 4
    page = '<body><article><p>{0}</p></article><div class="mt-4 px-2 flex-col text-sm w-full" id="comments"><p>{1}</p></div>'
    inside = '<body><article><p>{0}</p><div class="mt-4 px-2 flex-col text-sm w-full" id="comments"><p>{1}</p></div></article>'
    rows = [(i, (page, inside)[i % 2].format(f"Article {i}. " + prose, f"Comment {i}. " + prose)) for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    got = main_text.extract_main_text(pages, main_text.fit(pages)).collect()
    assert {r["page_id"]: r["main_text"] for r in got} == {i: (f"Article {i}. " + prose).strip() for i in range(40)}


def test_vector_search_recall_and_ties(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(600, 16))
    vectors[100:160] = vectors[100]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(table, table.where("vec_id % 50 = 0 or vec_id > 899"), k=5).collect()
    hits = 0
    for q in range(0, 600, 50):
        far = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        best = np.lexsort((np.arange(600), far))[:5]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        hits += len(set(best) & {i for _, i, _ in own})
        assert [r for r, _, _ in own] == [1, 2, 3, 4, 5] and all(abs(far[i] - s) < 1e-12 for _, i, s in own)
    assert hits >= 0.9 * 60 and {r["query_id"] for r in found} == set(range(0, 600, 50))
    assert sorted(r["vec_id"] for r in found if r["query_id"] == 100) == [101, 102, 103, 104, 105]
