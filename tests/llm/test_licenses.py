"""License scans against a plain reading of the same texts."""

from __future__ import annotations

import random
import re

from orderlake.llm.licenses import CONTAINMENT, PHRASES, TEMPLATES, matching_blocks, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text):
    return "".join(c.lower() if c < "\x80" else c for c in text or "")


def _texts():
    """Made-up texts: filler with whole, damaged and scattered license statements."""
    choose = random.Random(4)
    filler = "the of a software license this under to may mit apache Lizenz straße café 2 0 file terms copy".split()
    texts = [None, "", " . ", "MIT License", "mit-license mit\tLICENSE", "general public general public license", "ÀPACHE License", "the mit license " * 400]
    for k in range(150):
        words = [choose.choice(filler) for _ in range(choose.choice([3, 40, 300]))]
        statement = choose.choice(TEMPLATES)[1].split()
        for _ in range(k % 4):
            statement.pop(choose.randrange(len(statement)))
        at = choose.randrange(len(words))
        words[at:at] = statement
        texts.append(choose.choice([" ", "\n", ", "]).join(words))
    return texts


def test_scan_equals_a_plain_reading(spark):
    texts = _texts()
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, words string")
    blocks = {}
    for r in matching_blocks(docs).collect():
        assert (r["doc_id"], r["first_word"], r["label"], round(r["containment"], 9)) not in blocks
        blocks[r["doc_id"], r["first_word"], r["label"], round(r["containment"], 9)] = True
    half = max(len(t.split()) for _, t in TEMPLATES)
    expected = set()
    for k, text in enumerate(texts):
        words = WORD.findall(_lower(text))
        for at in range(0, max(len(words) - half, 1), half):
            for label, template in TEMPLATES:
                own = set(template.split())
                share = len(own & set(words[at:at + 2 * half])) / len(own)
                if share >= CONTAINMENT:
                    expected.add((k, at, label, round(share, 9)))
    assert set(blocks) == expected and len(expected) > 50

    for r in scan_licenses(docs).collect():
        words = WORD.findall(_lower(texts[r["doc_id"]]))
        places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words)) if words[at:at + len(phrase.split())] == phrase.split()]
        labels = {label for _, label in places}
        assert (r["n_words"], r["n_base"]) == (len(words), len(places))
        assert (r["first_word"], r["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r["base_labels"] == ",".join(sorted(labels))
        assert r["labels"] == ",".join(sorted(labels | {b[2] for b in expected if b[0] == r["doc_id"]}))
        assert 0 <= r["score"] <= 1


def test_statements_across_block_edges_are_found(spark):
    label, template = max(TEMPLATES, key=lambda t: len(t[1]))
    texts = [" ".join(["filler"] * k + template.split() + ["filler"] * 50) for k in range(0, 90, 3)]
    found = matching_blocks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"] for r in found.where(f"label = '{label}' and containment = 1").collect()} == set(range(len(texts)))


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert scan_licenses(empty).count() == 0
    repeated = spark.createDataFrame([(1, "Released under the MIT License."), (1, "Released under the MIT License."), (None, "mit license")], "doc_id long, text string")
    assert [r["labels"] for r in scan_licenses(repeated).collect()] == ["mit"] * 3
