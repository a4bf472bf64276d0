"""Language identification by the nearest of several centroids per language.

A text becomes a unit vector of hashed character n-grams, weighted by
TF-IDF.  Document frequencies are counted over every labelled training document;
the centroids are clustered from a bounded sample of them.  The closest centroid
by cosine names the language, and a text further from it than the learned
radius allows is marked as rejected.  The radius comes from labelled texts that the
centroids have not seen, and from their beginnings, as short texts lie further away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.shipping import ensure_on_executors
from orderlake.llm.bpe import LETTER, character_classes
from orderlake.llm.tables import corpus_table, spare_name

BUCKETS = 4096
CLUSTERS = 4
#: Labelled documents the centroids are fitted on, shared out evenly to the languages.
SAMPLE_DOCUMENTS = 4000
#: One in so many sampled documents is kept from the clustering, to learn the radius from.
KEPT_OUT = 5
#: A text is rejected below this share of the low quantile of cosines that kept-out texts of its size have.
RADIUS_SHARE, LOW_QUANTILE = 0.65, 0.01
#: A language with fewer kept-out documents also allows what all languages together do.
FEW_DOCUMENTS = 20
#: Sizes for which a radius is held: binary logarithms of the number of buckets a text fills, so a repeated word stays a short text.
SIZES = np.arange(0, 12.25, 0.25)
UNKNOWN = "und"
ROWS = 256
CHARACTERS = 1_000_000
#: Characters whose n-grams are held at a time, but for a longer text.
COUNTED_AT_ONCE = 250_000


def ngram_counts(texts: list[str]) -> np.ndarray:
    """Counts of hashed 1- to 3-grams of letters and word bounds, a row for each whole text."""
    counts = np.zeros((len(texts), BUCKETS), np.int64)
    size = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + COUNTED_AT_ONCE, "right")))
        counts[at:end] = _counted_together(texts[at:end])
        at = end
    return counts


def _counted_together(texts: list[str]) -> np.ndarray:
    texts = [t.lower() for t in texts]
    codes = np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le"), np.uint32)
    row = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts)) + 2)
    letter = character_classes()[codes] == LETTER
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[:-1] |= letter[1:] & ~keep[:-1]
    codes, row = np.where(letter, codes, 0)[keep].astype(np.uint64), row[keep]
    cells = []
    for n, factor in ((1, 0x9E3779B1), (2, 0x85EBCA77), (3, 0xC2B2AE3D)):
        if len(codes) < n:
            break
        size = len(codes) - n + 1
        gram = np.zeros(size, np.uint64)
        for k in range(n):
            gram = gram * np.uint64(0x100000001B3) + codes[k:k + size]
        inside = row[:size] == row[n - 1:]
        bucket = (gram * np.uint64(factor * 0x9E3779B97F4A7C15 % (1 << 64) | 1)) >> np.uint64(52)
        cells.append(row[:size][inside] * BUCKETS + bucket[inside].astype(np.int64))
    flat = np.concatenate(cells) if cells else np.zeros(0, np.int64)
    return np.bincount(flat, minlength=len(texts) * BUCKETS).reshape(len(texts), BUCKETS)


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors; texts without letters stay zero."""
    x = np.log1p(counts.astype(np.float32)) * idf
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts are few and short enough to handle together."""
    size = np.cumsum(np.fromiter((len(t.as_py()) for t in batch["text"]), np.int64, batch.num_rows))
    at = 0
    while at < batch.num_rows:
        done = size[at - 1] if at else 0
        end = min(at + ROWS, max(at + 1, int(np.searchsorted(size, done + CHARACTERS, "right"))))
        yield batch.slice(at, end - at)
        at = end


@dataclass
class LanguageModel:
    """idf by bucket; languages, centroids and the least accepted cosines by ``SIZES``, a row for each centroid."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine and whether the text is rejected, for each text."""
        counts = ngram_counts(texts)
        vectors = weighted(counts, self.idf)
        size = np.minimum(np.rint(np.log2(np.maximum((counts > 0).sum(axis=1), 1)) / SIZES[1]).astype(np.int64), len(SIZES) - 1)
        empty = ~vectors.any(axis=1)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        scores = vectors @ self.centroids.T
        best = scores.argmax(axis=1)
        score = np.clip(scores[np.arange(len(texts)), best], 0, 1).astype(np.float64)
        names = [UNKNOWN if e else self.languages[b] for b, e in zip(best, empty)]
        return names, np.where(empty, 0.0, score), empty | (score < self.least[best, size])


def predict_column(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    """``lang``, ``score`` and ``rejected`` of each text.  Texts become strings a slice at a time, not all at once."""
    parts = [model.predict(part["text"].to_pylist()) for part in _slices(pa.RecordBatch.from_arrays([texts], ["text"]))]
    return pa.StructArray.from_arrays([pa.array([x for p in parts for x in p[0]], pa.string()), pa.array(np.concatenate([p[1] for p in parts] or [np.zeros(0)])),
                                       pa.array(np.concatenate([p[2] for p in parts] or [np.zeros(0, bool)]))], ["lang", "score", "rejected"])


def cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means, started from far-apart rows: unit centroids and each row's centroid."""
    centres = [vectors.mean(axis=0)]
    for _ in range(1, min(k, len(vectors))):
        centres.append(vectors[np.max(vectors @ np.array(centres).T, axis=1).argmin()])
    centres = np.array(centres)
    for _ in range(rounds):
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
        nearest = (vectors @ centres.T).argmax(axis=1)
        used = np.unique(nearest)
        centres = np.array([vectors[nearest == c].mean(axis=0) for c in used])
        nearest = np.searchsorted(used, nearest)
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9), nearest


def least_cosines(sizes: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """The least accepted cosine for each of ``SIZES``, from texts of a known language that fill so many buckets."""
    if not len(sizes):
        return np.zeros(len(SIZES))
    logs = np.log2(sizes)
    groups = [np.rint(logs) == k for k in np.unique(np.rint(logs))]
    return RADIUS_SHARE * np.interp(SIZES, [logs[g].mean() for g in groups], [np.quantile(cosines[g], LOW_QUANTILE) for g in groups])


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Learn from rows with a language and a text with letters; without any, the model rejects every text."""
    ensure_on_executors(labelled.sparkSession)
    train = (labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
             .select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col)).alias("draw")))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, sizes = np.zeros(BUCKETS, np.int64), {}
        for batch in batches:
            for part in _slices(batch):
                counts = ngram_counts(part["text"].to_pylist())
                total += (counts > 0).sum(axis=0)
                for lang, some in zip(part["lang"].to_pylist(), counts.any(axis=1)):
                    sizes[lang] = sizes.get(lang, 0) + int(some)
        yield pa.RecordBatch.from_arrays([pa.array([None] * BUCKETS + list(sizes), pa.string()), pa.array([*range(BUCKETS), *[-1] * len(sizes)], pa.int32()),
                                          pa.array([*total.tolist(), *sizes.values()], pa.int64())], ["lang", "bucket", "n"])

    # A row for each bucket and language, summed over all training documents.
    sums = train.select("lang", "text").mapInArrow(frequencies, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).collect()
    found, sizes = np.zeros(BUCKETS), {r["lang"]: r["n"] for r in sums if r["bucket"] < 0 and r["n"]}
    for r in sums:
        if r["bucket"] >= 0:
            found[r["bucket"]] = r["n"]
    idf = (np.log((1 + sum(sizes.values())) / (1 + found)) + 1).astype(np.float32)
    if not sizes:
        return LanguageModel(idf, [], np.zeros((0, BUCKETS), np.float32), np.zeros((0, len(SIZES))))
    quota = max(1, sample_documents // len(sizes))
    spread = F.pmod("draw", F.lit(1_000_003)) / 1_000_003
    wanted = F.create_map([F.lit(x) for lang, n in sizes.items() for x in (lang, quota / n)])

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                for lang, draw, text in zip(*(part[c].to_pylist() for c in ("lang", "draw", "text"))):
                    # Kept-out texts also give their first 2, 4, 8 ... characters.
                    starts = [text[:1 << k] for k in range(1, (len(text) - 1).bit_length())] if draw % KEPT_OUT == 0 else []
                    rows = [(np.flatnonzero(c), c) for c in ngram_counts([text, *starts])]
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(rows), pa.string()), pa.array([draw] * len(rows), pa.int64()),
                                                      pa.array([i.astype("<u2").tobytes() for i, _ in rows], pa.binary()),
                                                      pa.array([np.minimum(c[i], 65535).astype("<u2").tobytes() for i, c in rows], pa.binary())], ["lang", "draw", "buckets", "counts"])

    drawn = (train.where(spread < wanted[F.col("lang")]).mapInArrow(sparse, "lang string, draw long, buckets binary, counts binary")
             .orderBy("draw", "lang", "buckets").limit(6 * sample_documents).collect())

    def dense(rows: list) -> np.ndarray:
        counts = np.zeros((len(rows), BUCKETS), np.float32)
        for row, r in zip(counts, rows):
            row[np.frombuffer(r["buckets"], "<u2")] = np.frombuffer(r["counts"], "<u2")
        return counts

    languages, centroids, known = [], [], []
    for lang in sorted(sizes):
        own = [r for r in drawn if r["lang"] == lang and r["buckets"]]
        if not own:
            continue
        seen = [r for r in own if r["draw"] % KEPT_OUT]
        kept = [r for r in own if r["draw"] % KEPT_OUT == 0] if seen else []
        centres, _ = cluster(weighted(dense(seen or own), idf), CLUSTERS)
        languages += [lang] * len(centres)
        centroids.append(centres)
        sizes, cosines = [np.zeros(0)], [np.zeros(0)]
        for at in range(0, len(kept), ROWS):
            counts = dense(kept[at:at + ROWS])
            sizes.append((counts > 0).sum(axis=1))
            cosines.append((weighted(counts, idf) @ centres.T).max(axis=1))
        known.append((len(centres), len({r["draw"] for r in kept}), np.concatenate(sizes), np.concatenate(cosines)))
    if not centroids:
        return LanguageModel(idf, [], np.zeros((0, BUCKETS), np.float32), np.zeros((0, len(SIZES))))
    common = least_cosines(*(np.concatenate([k[i] for k in known]) for i in (2, 3)))
    least = []
    for n, documents, sizes, cosines in known:
        own = least_cosines(sizes, cosines) if documents else common
        # The fewer documents a language has, the more a stricter radius of its own gives way to the common one.
        least += [own - np.maximum(own - common, 0) * FEW_DOCUMENTS / (documents + FEW_DOCUMENTS)] * n
    return LanguageModel(idf, languages, np.concatenate(centroids).astype(np.float32), np.array(least))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (cosine, 0 to 1) and ``lang_rejected``, replacing columns of these names.

    Whole texts are read.  A text that is null or has no letter gets ``und``, score
    0, and is rejected.  Every row is kept, repeated ones too.
    """
    ensure_on_executors(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few vectors, whatever the corpus holds

    @F.arrow_udf("lang string, score double, rejected boolean")
    def predicted(texts: pa.Array) -> pa.Array:
        return predict_column(texts, shared.value)

    found = spare_name()
    return (docs.withColumn(found, predicted(F.coalesce(F.col(text_col), F.lit(""))))
            .withColumns({"lang_pred": F.col(f"{found}.lang"), "lang_score": F.col(f"{found}.score"), "lang_rejected": F.col(f"{found}.rejected")}).drop(found))


def held_out(id_column: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by a checksum of the id."""
    return F.crc32(id_column.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the documents that are not held out."""
    docs = corpus_table(spark, base_dir, "documents")
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
