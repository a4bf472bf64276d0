"""Main text of web pages by a tree-structured graphical model.

Every block element and text run of a page is a node that is content or not.  A
node's own features and the state of its parent give potentials; messages summed
upward and then downward through the tree give each node's probability of being
content, and the text runs that are more likely content than not form the text.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.shipping import ensure_on_executors
from orderlake.llm.page_tree import Node, PageTree
from orderlake.llm.tables import corpus_table

FEATURES = 256
MEASURES = 6
#: Pages the model is fitted on.
SAMPLE_PAGES = 600
#: Elements and words in class, id or role that mark what isn't the article.
ASIDE_TAGS = {"nav", "header", "footer", "aside", "form", "button", "select", "textarea", "dialog", "menu", "head"}
ASIDE_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie", "cookies", "footer", "header",
               "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "replies", "share", "sidebar", "social", "sponsored", "subscribe"}
ARTICLE_TAGS = {"article", "main"}


def label_by_markup(nodes: list[Node]) -> list[int] | None:
    """1 for the nodes of the article and 0 for others, on pages whose markup names the article; None on others."""
    if not any(n.tag in ARTICLE_TAGS for n in nodes):
        return None
    inside, out = [0] * len(nodes), [0] * len(nodes)
    for i, n in enumerate(nodes):
        above = n.parent >= 0 and inside[n.parent]
        inside[i] = -1 if above == -1 or n.tag in ASIDE_TAGS or ASIDE_WORDS.intersection(n.marks) else 1 if above or n.tag in ARTICLE_TAGS else 0
        out[i] = int(inside[i] == 1)
    return out


def features(nodes: list[Node]) -> list[tuple[list[int], list[float]]]:
    """Hashed names and measured values of every node."""
    out = []
    for n in nodes:
        above = nodes[n.parent] if n.parent >= 0 else n
        marked = above if n.tag == "#text" else n
        names = [f"tag {n.tag}", f"under {above.tag} {n.tag}", *(f"mark {m}" for m in marked.marks)]
        if marked.tag in ASIDE_TAGS or ASIDE_WORDS.intersection(marked.marks):
            names.append("aside")
        text = "".join(n.text)
        size = max(1, len(text))
        out.append(([MEASURES + zlib.crc32(x.encode()) % (FEATURES - MEASURES) for x in names],
                    [1.0, math.log1p(len(text)) / 5, n.linked / size, min(1.0, 20 * sum(map(text.count, ".,;:!?")) / size), float(size > 200), n.depth / 10]))
    return out


@dataclass
class PageModel:
    """Weights of the features, and log potentials of (parent, node) both 0 or 1."""

    weights: np.ndarray
    pairs: np.ndarray

    def probabilities(self, nodes: list[Node]) -> list[float]:
        """Each node's marginal probability of being content, by sum-product over the tree."""
        weights, pair = self.weights.tolist(), np.exp(self.pairs).tolist()
        (p00, p01), (p10, p11) = pair
        own = []
        for names, values in features(nodes):
            s = sum(weights[i] for i in names) + sum(w * v for w, v in zip(weights, values))
            p = 1 / (1 + math.exp(-max(-30.0, min(30.0, s))))
            own.append((1 - p, p))
        up = list(own)  # a node's potential times the messages of all its children
        sent = [(1.0, 1.0)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            a, b = up[i]
            m0, m1 = p00 * a + p01 * b, p10 * a + p11 * b
            total = m0 + m1
            sent[i] = m0, m1 = m0 / total, m1 / total
            c, d = up[nodes[i].parent]
            c, d = c * m0, d * m1
            up[nodes[i].parent] = c / (c + d), d / (c + d)
        belief = [up[0]] * len(nodes)
        for i in range(1, len(nodes)):
            a, b = belief[nodes[i].parent]
            a, b = a / max(sent[i][0], 1e-300), b / max(sent[i][1], 1e-300)  # without what this node itself told
            c, d = (p00 * a + p10 * b) * up[i][0], (p01 * a + p11 * b) * up[i][1]
            belief[i] = c / (c + d), d / (c + d)
        return [b for _, b in belief]

    def main_text(self, html: str) -> str:
        nodes = PageTree(html).nodes
        runs = [" ".join("".join(n.text).split()) for n, p in zip(nodes, self.probabilities(nodes)) if n.tag == "#text" and p >= 0.5]
        return "\n\n".join(r for r in runs if r)


def train(pages: list[tuple[list[Node], list[int]]], rounds: int = 300) -> PageModel:
    """Fit the weights and the parent-child potentials to labelled pages, by each node's likelihood given its parent."""
    rows, parents, labels = [], [], []
    for nodes, own in pages:
        for (names, values), n, y in zip(features(nodes), nodes, own):
            row = np.zeros(FEATURES, np.float32)
            np.add.at(row, names, 1)
            row[:MEASURES] = values
            rows.append(row)
            parents.append(own[n.parent] if n.parent >= 0 else 0)
            labels.append(y)
    if not rows:
        raise ValueError("no labelled page to learn from")
    x, y, above = np.array(rows), np.array(labels, np.float32), np.array(parents)
    x = np.concatenate([x, np.stack([above == 0, above == 1], axis=1).astype(np.float32)], axis=1)
    w, first, second = (np.zeros(x.shape[1], np.float32) for _ in range(3))
    for step in range(1, rounds + 1):  # Adam
        slope = x.T @ (1 / (1 + np.exp(-(x @ w))) - y) / len(y) + 1e-4 * w
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        w = w - 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    zero, one = w[-2:] / 2
    return PageModel(w[:-2], np.array([[-zero, zero], [-one, one]], np.float64))


def fit(pages: DataFrame, html_col: str = "html", sample_pages: int = SAMPLE_PAGES) -> PageModel:
    """Learn from a sample of the pages whose markup names the article.

    Without any, the model learns from one plain page with an article, a menu and a
    footer, so that marked elements and short linked texts still count as no content.
    """
    html = pages.where(F.col(html_col).isNotNull()).select(F.col(html_col).alias("html"))
    named = html.where(F.col("html").rlike("(?i)<(article|main)[\\s>]")).withColumn("draw", F.xxhash64("html"))
    share = min(1.0, 2 * sample_pages / max(1, named.count()))
    drawn = named.where(F.pmod("draw", F.lit(1_000_003)) <= share * 1_000_003).orderBy("draw").limit(sample_pages).select("html").collect()
    known = [(n, y) for n in (PageTree(r["html"]).nodes for r in drawn) if (y := label_by_markup(n))]
    plain = PageTree("<body><nav><a>Home</a></nav><div><article><h1>A title</h1><p>" + "A sentence, as in any text. " * 12 + "</p></article></div><footer>Imprint</footer></body>").nodes
    return train(known or [(plain, label_by_markup(plain))])


def extract_main_text(pages: DataFrame, model: PageModel, html_col: str = "html") -> DataFrame:
    """``pages`` with the column ``main_text``, replacing one of this name.

    Character references are decoded, white space within a block becomes one space,
    and blocks are joined by an empty line.  Null or empty html and pages without
    content give an empty text; every row is kept, repeated ones too.
    """
    ensure_on_executors(pages.sparkSession)
    shared = pages.sparkSession.sparkContext.broadcast(model)  # a few hundred numbers

    @F.pandas_udf("string")
    def text_of(html: pd.Series) -> pd.Series:
        return html.map(shared.value.main_text)

    return pages.withColumn("main_text", text_of(F.coalesce(F.col(html_col), F.lit(""))))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    pages = corpus_table(spark, base_dir, "pages")
    return extract_main_text(pages, fit(pages)).select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))
