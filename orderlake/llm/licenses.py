"""License statements in texts, by an exact set-similarity join with license templates.

A text is read in overlapping blocks, twice as long as the longest template and half
a block apart, so that a statement lies whole in one of them.  A block meets a template
if it holds at least a given share of the template's distinct words (containment).

Template words are ordered by how many documents have them, rare ones first.  Of a
template's m words a matching block lacks at most ``m - need``, so it has one of the
``m - need + 1`` rarest: these prefixes are the join's index.  A block also leaves if it
has fewer template words than ``need``, or too few after the word that the two share first.
Only then are whole sets compared.  Everything is a DataFrame expression; the templates are few.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.exact_dedup import ascii_lower
from orderlake.llm.tables import corpus_table

#: Everything but ASCII letters and digits and non-ASCII characters parts words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Names of licenses and the label that each stands for.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Statements by which works are put under a license.
TEMPLATES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software "
            "to deal in the software without restriction"),
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses"),
    ("gpl", "licensed under the gnu general public license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by "
            "the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
]
#: Least share of a template's distinct words in a block.
CONTAINMENT = 0.9


def words_of(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; null is empty."""
    parts = F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS)
    # Only the first and the last part can be empty.
    skipped = F.when(parts[0] == "", 1).otherwise(0)
    last = F.when((F.size(parts) > 1) & (F.element_at(parts, -1) == ""), 1).otherwise(0)
    return F.slice(parts, skipped + 1, F.size(parts) - skipped - last)


def _texts(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def _by_rarity(words: DataFrame, vocabulary: list[str]) -> list[str]:
    """The template words, those that the fewest texts have first."""
    own = words.select(F.explode(F.array_intersect("words", _texts(vocabulary))).alias("word"))
    counts = {r["word"]: r["count"] for r in own.groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def matching_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: list[tuple[str, str]] = TEMPLATES,
                    containment: float = CONTAINMENT) -> DataFrame:
    """(id_col, first_word, label, containment) of every block that holds the ``containment`` share of a template's words.

    ``first_word`` is the block's place in the text, words counted from 0.  Texts that
    are null or without words have no blocks.  Rows that repeat an id give their blocks each.
    """
    distinct = [(label, sorted(set(text.split()))) for label, text in templates]
    half = max(len(text.split()) for _, text in templates)
    words = docs.select(F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("words"))
    order = _by_rarity(words, sorted({w for _, own in distinct for w in own}))
    rank = {w: k for k, w in enumerate(order)}
    index = []
    for number, (label, own) in enumerate(distinct):
        ranks = sorted(rank[w] for w in own)
        need = -int(-len(ranks) * containment // 1)
        index += [(r, at, number, label, ranks, need) for at, r in enumerate(ranks[:len(ranks) - need + 1])]
    rare = _texts([order[r] for r in sorted({row[0] for row in index})])
    keys = docs.sparkSession.createDataFrame(index, "key int, key_at int, template int, label string, ranks array<int>, need int")

    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - half - 1, F.lit(0)), F.lit(half))
    blocks = (words.where(F.arrays_overlap("words", rare))
              .select("id", F.explode(F.transform(starts, lambda s: F.struct(s.alias("first_word"), F.slice("words", s + 1, 2 * half).alias("words")))).alias("block"))
              .where(F.arrays_overlap("block.words", rare))
              # A block's template words as ranks, in the global order.
              .select("id", "block.first_word", F.array_sort(F.transform(F.array_intersect("block.words", _texts(order)),
                                                                         lambda w: (F.array_position(_texts(order), w) - 1).cast("int"))).alias("own")))
    pairs = (blocks.select("*", F.posexplode("own").alias("own_at", "key")).join(keys, "key")
             .where((F.size("own") >= F.col("need")) & (F.least(F.size("own") - F.col("own_at"), F.size("ranks") - F.col("key_at")) >= F.col("need"))))
    shared = F.array_intersect("own", "ranks")
    return (pairs.where(F.col("key") == shared[0]).where(F.size(shared) >= F.col("need"))
            .select(F.col("id").alias(id_col), "first_word", "label", (F.size(shared) / F.size("ranks")).alias("containment")))


def _places(phrase: str) -> Column:
    """Where a phrase's words stand one after another in ``words``."""
    parts = phrase.split()
    here = lambda at: reduce(Column.__and__, [F.get("words", at + k) == w for k, w in enumerate(parts)])
    found = F.filter(F.sequence(F.lit(0), F.size("words") - len(parts)), here)
    return F.when(F.arrays_overlap("words", _texts(parts[-1:])) & (F.size("words") >= len(parts)), found).otherwise(F.array().cast("array<int>"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License names and statements of every whole text, one row per row of ``docs``.

    ``n_words`` counts words, ``n_base`` the places of license names, the first and last
    of which start at ``first_word`` and ``last_word`` (null without any).  ``base_labels``
    are those of the names, ``labels`` also those of matching blocks; ``score`` is 1 where a
    name stands, else the best containment, 0 without any.  Null and empty texts have no
    words.  Rows that repeat an id share what their blocks match.  Other columns play no part.
    """
    words = docs.select(F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("words"))
    places = {label: _places(phrase) for phrase, label in PHRASES.items()}
    named = words.select("id", F.size("words").cast("long").alias("n_words"), *[p.alias(label) for label, p in places.items()])
    every = F.concat(*places)
    found = (matching_blocks(docs, id_col, text_col).groupBy(F.col(id_col).alias("of"))
             .agg(F.collect_set("label").alias("more"), F.max("containment").alias("best")))
    base = F.array_compact(F.array(*[F.when(F.size(label) > 0, F.lit(label)) for label in places]))
    return (named.join(found, F.col("id").eqNullSafe(F.col("of")), "left")
            .select(F.col("id").alias(id_col), "n_words", F.size(every).cast("long").alias("n_base"),
                    F.array_min(every).cast("long").alias("first_word"), F.array_max(every).cast("long").alias("last_word"),
                    F.array_join(F.array_sort(base), ",").alias("base_labels"),
                    F.array_join(F.array_sort(F.array_union(base, F.coalesce("more", F.array().cast("array<string>")))), ",").alias("labels"),
                    F.when(F.size(every) > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score")))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License names and statements in every document."""
    return scan_licenses(corpus_table(spark, base_dir, "documents"))
