"""Documents linked by the Jaccard similarity of their word n-grams.

The n-grams of the corpus have one global order, that of their hashes.  The lowest part of
it serves to find candidates.  A document with n
n-grams misses at most ``missing = n * (1 - threshold)`` of them in a partner, so
of its low n-grams all but ``missing`` must occur elsewhere.  Most documents fail
this and leave.  Of the rest, only the ``missing + 1`` rarest low n-grams are keys: two
similar documents share at least one.

Large groups of near copies are not expanded into pairs.  Each document is first compared
with one partner, the hub of the key it shares with most others, which connects most
groups.  Keys whose documents are all connected have nothing left to tell.  The other keys
tie documents of similar size into crowds, and tasks compare all documents of a crowd, block by
block, and give back links only.  So no link between components is lost.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.shipping import ensure_on_executors
from orderlake.llm.arrays import mix
from orderlake.llm.bpe import word_keys
from orderlake.llm.components import merge_components, stars
from orderlake.llm.tables import corpus_table
from orderlake.plans.staging import stage

#: The low part of the order, as a multiple of what a document may miss in a partner.
LOW_SHARE = 1.5
#: Bits of the filter that spares texts without candidates a second reading.
FILTER_BITS = 1 << 22
#: Most documents and, but for a longer text, n-grams of a block of a crowd.
BLOCK_DOCUMENTS, BLOCK_GRAMS = 1000, 500_000
#: Small crowds are compared together, about so many documents at a time.
CELL_DOCUMENTS = 100
CHUNK_BYTES = 500_000
WHITE = np.isin(np.arange(256), [*range(0x09, 0x0E), 0x20])


def ngram_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of the word n-grams of each text.

    A-Z are lower-cased; words are runs without ASCII white space.  A text with
    fewer words has one n-gram of all of them, a text without words none.
    """
    raw = [t.encode().lower() for t in texts]
    data = np.frombuffer(b" ".join([*raw, b""]), np.uint8)
    white = WHITE[data]
    word = ~white
    starts = np.flatnonzero(word & np.append(True, white[:-1])) if len(data) else np.zeros(0, np.int64)
    ends = np.flatnonzero(word & np.append(white[1:], True)) + 1 if len(data) else starts
    bounds = np.cumsum([len(r) + 1 for r in raw])
    keys = mix(word_keys(data, starts, ends)) if len(starts) else np.zeros(0, np.uint64)
    factors = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(words)], np.uint64)
    grams = np.zeros(max(0, len(keys) - words + 1), np.uint64)
    for k in range(words):
        grams += keys[k:k + len(grams)] * factors[k]
    grams = mix(grams)
    out, at = [], 0
    for end in np.searchsorted(starts, bounds):
        if end - at >= words:
            out.append(np.unique(grams[at:end - words + 1]))
        else:
            out.append(mix((keys[at:end] * factors[:end - at]).sum(keepdims=True) + np.uint64(end - at)) if end > at else np.zeros(0, np.uint64))
        at = end
    return out


def _set_batches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Rows with the n-gram sets of their texts, a bounded number of bytes at a time."""
    for batch in batches:
        size = np.cumsum(np.fromiter((t.as_buffer().size for t in batch["text"]), np.int64, batch.num_rows))
        at = 0
        while at < batch.num_rows:
            done = size[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(size, done + CHUNK_BYTES, "right")))
            part = batch.slice(at, end - at)
            yield part, ngram_sets(part["text"].to_pylist(), words)
            at = end


def _low_segments(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """(id, n, digest, spare, low) of each text: set size, digest of the set and the low n-grams.

    A document has ``spare`` plus the number of its shared low n-grams as keys, and
    leaves if that is less than one.  A short text may have so few low n-grams that
    they prove nothing; then all its n-grams count as low and all shared ones are keys.
    """
    bound = np.uint64(int(LOW_SHARE * (100 - percent) / 100 * 2**64))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _set_batches(batches, words):
            low, spare = [], []
            for grams in sets:
                missing, own = len(grams) * (100 - percent) // 100, int(np.searchsorted(grams, bound))
                low.append((grams[:own] if own > missing else grams).view(np.int64))
                spare.append(missing + 1 - own if own > missing else 0)
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array([len(s) for s in sets], pa.int64()), pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                 pa.array(spare, pa.int32()), pa.array(low, pa.list_(pa.int64()))], ["id", "n", "digest", "spare", "low"])

    return texts.mapInArrow(read, "id long, n long, digest binary, spare int, low array<long>")


def _sets(texts: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """(id, grams) of at least the texts in ``ids``; a small filter of hashed ids spares the others."""
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    found = ids.select(place.alias("p")).groupBy(F.expr("p div 32").alias("cell")).agg(F.bit_or(F.expr("shiftleft(1L, cast(p % 32 as int))")).alias("bits"))
    cells = np.zeros(FILTER_BITS // 32, np.int64)
    for r in found.collect():  # one row per 32 places of the filter at most, whatever the corpus holds
        cells[r["cell"]] = r["bits"]
    shared = texts.sparkSession.sparkContext.broadcast(cells.astype(np.uint32))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def wanted():
            for batch in batches:
                p = batch["place"].to_numpy()
                yield batch.filter(pa.array((shared.value[p // 32] >> (p % 32).astype(np.uint32)) & 1 == 1))

        for part, sets in _set_batches(wanted(), words):
            yield pa.RecordBatch.from_arrays([part["id"], pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["id", "grams"])

    return texts.withColumn("place", place).mapInArrow(read, "id long, grams array<long>")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b, n_a, n_b) that are similar."""
    placed = sets.repartition("id")  # both joins read the same shuffle
    one, two = (placed.select(F.col("id").alias(side), F.col("grams").alias(f"grams_{side}")) for side in "ab")
    counted = pairs.join(one, "a").join(two, "b").select(*pairs.columns, F.size(F.array_intersect("grams_a", "grams_b")).alias("overlap"))
    return counted.where(f"100 * overlap >= {percent} * (n_a + n_b - overlap)")


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each text of ``left`` has in common with each of ``right``."""
    out = np.zeros((len(left), len(right)), np.int64)
    one, two = np.concatenate(left), np.concatenate(right)
    shared = np.intersect1d(one, two)
    places = []
    for grams, texts in ((one, left), (two, right)):
        row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        found = np.isin(grams, shared)
        places.append((row[found], np.searchsorted(shared, grams[found])))
    for at in range(0, len(shared), 1024):
        marks = []
        for (row, column), texts in zip(places, (left, right)):
            here = (column >= at) & (column < at + 1024)
            mark = np.zeros((len(texts), 1024), np.float32)
            mark[row[here], column[here] - at] = 1
            marks.append(mark)
        out += (marks[0] @ marks[1].T).astype(np.int64)
    return out


def _crowd_links(crowds: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): components connected by similar texts of one crowd; ``crowds`` has (id, crowd, n, comp).

    A large crowd is cut into blocks, and a task compares two of them; small crowds share a block.
    A task returns no more links than it takes to connect what they join.
    """
    cells = F.lit(max(1, crowds.count() // CELL_DOCUMENTS))
    blocks = crowds.groupBy("crowd").agg(F.greatest(F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n") / BLOCK_GRAMS)).alias("blocks"))
    placed = (crowds.join(blocks, "crowd").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
              .withColumn("crowd", F.when(F.col("blocks") > 1, F.col("crowd").cast("string")).otherwise(F.concat(F.lit("cell "), F.pmod(F.xxhash64("crowd"), cells))))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("id", "n", "comp", "crowd", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))

    def compare(rows: pa.Table) -> pa.Table:
        low, high = (rows.filter(pc.equal(rows["block"], rows[side][0])) for side in ("low", "high"))
        overlap = _overlaps(*([g.values.to_numpy() for g in side["grams"]] for side in (low, high))) if len(low) and len(high) else np.zeros((len(low), len(high)), np.int64)
        comp_a, comp_b = low["comp"].to_numpy()[:, None], high["comp"].to_numpy()[None, :]
        union = low["n"].to_numpy()[:, None] + high["n"].to_numpy()[None, :] - overlap
        a, b = np.nonzero((comp_a != comp_b) & (100 * overlap >= percent * union))
        roots, nodes = stars(comp_a[a, 0], comp_b[0, b])
        return pa.table({"a": pa.array(roots, pa.int64()), "b": pa.array(nodes, pa.int64())})

    return placed.join(sets, "id").groupBy("crowd", "low", "high").applyInArrow(compare, "a long, b long")


def _crowds(held: DataFrame, percent: int) -> DataFrame:
    """(id, crowd, n, comp): documents to compare with all others of their crowd; ``held`` has (id, n, gram, comp), a row for each key.

    Sizes are cut into bands so wide that similar documents lie in one or in neighbouring ones.  Each
    document stands in two spans of two bands, and only keys that different components share in a
    span tie its documents together.  So crowds stay small where keys chain very different documents.
    """
    band = F.floor(F.log("n") / math.log(100 / percent) * (1 - 1e-9)) if percent < 100 else F.col("n")
    placed = held.withColumn("span", F.explode(F.array(band, band + 1))).withColumn("node", F.xxhash64("id", "span"))
    ties = placed.groupBy("gram", "span").agg(F.min("node").alias("hub"), F.min("comp").alias("least"), F.max("comp").alias("most")).where("least < most")
    tied = stage(held.sparkSession, placed.join(ties, ["gram", "span"]).groupBy("node", "hub").agg(*[F.first(c).alias(c) for c in ("id", "n", "comp")]))
    nodes = tied.groupBy("node").agg(*[F.first(c).alias(c) for c in ("id", "n")], F.first("comp").alias("own"))
    crowds = merge_components(nodes.select(F.col("node").alias("id"), F.col("id").alias("doc"), "n", "own", F.col("node").alias("comp")),
                              tied.select(F.col("node").alias("a"), F.col("hub").alias("b")))
    return crowds.select(F.col("doc").alias("id"), F.col("comp").alias("crowd"), "n", F.col("own").alias("comp"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """The group of every document under links of Jaccard similarity of at least ``percent`` / 100.

    Returns ``id_col`` (an integer), ``n_shingles`` (distinct n-grams of ``words`` words) and
    ``component_id``, the smallest id that links lead to, itself included.  Null or
    blank texts have no n-grams and no links.  Rows that repeat an id are taken for
    one document each and share its group if their texts are alike; other columns
    play no part.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    ensure_on_executors(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sets = stage(spark, _low_segments(texts, words, percent))

    # Equal sets are one class, which its smallest id stands for from here on.
    copies = sets.where("n > 0").groupBy("digest", "n").agg(F.min("id").alias("first"), F.count("*").alias("size")).where("size > 1").drop("size")
    members = stage(spark, sets.select("id", "n", "digest").join(copies, ["digest", "n"], "left").select("id", "n", F.coalesce("first", "id").alias("first")))
    single = sets.join(members.where("id <> first").select("id"), "id", "left_anti")
    # Nearly all n-grams are shuffled here, so their rows are short and cross the network once.
    shared = (single.select("id", F.explode("low").alias("gram")).withColumn("docs", F.count("*").over(Window.partitionBy("gram"))).where("docs > 1")
              .repartition("id")  # a task has few n-grams of one text before, so lists made there would save nothing
              .groupBy("id").agg(F.array_sort(F.collect_list(F.struct("docs", "gram"))).alias("shared")))
    keys = stage(spark, single.select("id", "n", "spare").join(shared, "id").where("size(shared) + spare > 0")
                 .select("id", "n", F.explode(F.expr("slice(shared, 1, size(shared) + spare).gram")).alias("gram")))
    whole = stage(spark, _sets(texts, keys.select("id"), words))

    hubs = keys.groupBy("gram").agg(F.min(F.struct(F.xxhash64("id"), "id", "n")).alias("hub"), F.count("*").alias("docs")).where("docs > 1")
    pairs = (keys.join(hubs, "gram").where("id <> hub.id").select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("hub.id").alias("b"), F.col("hub.n").alias("n_b"))
             .where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
             .groupBy("a", "n_a", "b", "n_b").agg(F.count("*").alias("common"))
             .groupBy("a", "n_a").agg(F.max(F.struct("common", "b", "n_b")).alias("best")).select("a", "n_a", "best.b", "best.n_b"))
    labels = merge_components(keys.select("id", F.col("id").alias("comp")).distinct(), _links(pairs, whole, percent))
    labels = merge_components(labels, _crowd_links(_crowds(keys.join(labels, "id"), percent), whole, percent))
    return (members.join(labels.withColumnRenamed("id", "first"), "first", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("comp", "first").alias("component_id")))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's group under links of 85 % of common four-word shingles."""
    return near_duplicates(corpus_table(spark, base_dir, "documents"), words=4, percent=85)
