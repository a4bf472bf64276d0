"""Nearest vectors by collision counting over single random projections.

Vectors are dealt into blocks.  A block's index is its vectors sorted along each of
some random projections.  A query opens a window around its own projection in each
order and widens all of them step by step; a vector that lies in enough windows is
compared exactly.  The search of a block ends when the last of the wanted
neighbours is nearer than the width reached, since nearer vectors would have
collided often enough by then with high probability.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.shipping import ensure_on_executors
from orderlake.llm.tables import corpus_table

PROJECTIONS = 40
#: Share of the projections that must collide; a vector at the width itself does in 68 %.
COLLISIONS = 0.5
WIDEN = 1.35
#: Vectors and queries handled together in one group.
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 2048


class BlockIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projections: int = PROJECTIONS, seed: int = 11):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.lines = np.random.default_rng(seed).normal(size=(vectors.shape[1], projections))
        places = (self.vectors @ self.lines).T
        self.order = np.argsort(places, axis=1)
        self.sorted = np.take_along_axis(places, self.order, axis=1)
        self.needed = math.ceil(COLLISIONS * projections)
        self.start = 0.05 * float(places.std(axis=1).mean()) or 1e-9

    def search(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[float, int]]:
        """The ``k`` nearest vectors found (distance, id), without the query's own id."""
        at = query @ self.lines
        low = high = np.array([np.searchsorted(line, x) for line, x in zip(self.sorted, at)])
        hits, seen = np.zeros(len(self.ids), np.int32), self.ids == query_id
        found_at, found, width = np.zeros(0, np.int64), np.zeros(0), self.start
        while True:
            new_low = np.array([np.searchsorted(line, x - width, "left") for line, x in zip(self.sorted, at)])
            new_high = np.array([np.searchsorted(line, x + width, "right") for line, x in zip(self.sorted, at)])
            gained = [part for order, a, b, c, d in zip(self.order, new_low, low, high, new_high) for part in (order[a:b], order[c:d])]
            hits += np.bincount(np.concatenate(gained), minlength=len(hits)).astype(np.int32)
            low, high = new_low, new_high
            new = np.flatnonzero((hits >= self.needed) & ~seen)
            if len(new):
                seen[new] = True
                found_at = np.append(found_at, new)
                found = np.append(found, np.sqrt(((self.vectors[new] - query) ** 2).sum(axis=1)))
                nearest = np.lexsort((self.ids[found_at], found))[:k]
                found_at, found = found_at[nearest], found[nearest]
            if len(found) == k and found[-1] <= width or (high - low == len(hits)).all():
                return list(zip(found.tolist(), self.ids[found_at].tolist()))
            width *= WIDEN


def usable(vector: Column) -> Column:
    """Whether a vector has only finite numbers and is not zero."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(numbers, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query (both tables: id, vector): query_id, rank, id_col, score.

    The score is the Euclidean distance in double precision; ties go to the smaller
    id.  A query's own id is no neighbour.  Null, zero and non-finite vectors take no
    part, and only vectors of equal length are compared.  Repeated rows count once.
    Every query meets every block of vectors, block by block; nothing is broadcast.
    """
    spark = vectors.sparkSession
    ensure_on_executors(spark)
    clean = lambda t: (t.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
                       .where(F.col("id").isNotNull() & usable(F.col("vector"))).withColumn("size", F.size("vector")))
    own, asked = clean(vectors), clean(queries)
    blocks, turns = (max(1, -(-t.count() // n)) for t, n in ((own, BLOCK_VECTORS), (asked, BLOCK_QUERIES)))
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = (own.withColumn("block", place(blocks)).withColumn("turn", every(turns)).withColumn("asked", F.lit(False))
            .unionByName(asked.withColumn("turn", place(turns)).withColumn("block", every(blocks)).withColumn("asked", F.lit(True))))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates(["id", "asked"])
        held, wanted = group[~group.asked], group[group.asked]
        out = []
        if len(held) and len(wanted):
            index = BlockIndex(held.id.to_numpy(), np.stack(held.vector.to_list()).astype(np.float64))
            out = [(q, i, d) for q, v in zip(wanted.id, wanted.vector) for d, i in index.search(q, np.asarray(v, np.float64), k)]
        return pd.DataFrame(out, columns=["query_id", id_col, "score"]).astype({"query_id": "int64", id_col: "int64", "score": "float64"})

    found = rows.groupBy("size", "block", "turn").applyInPandas(search, f"query_id long, `{id_col}` long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", id_col))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = corpus_table(spark, base_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
