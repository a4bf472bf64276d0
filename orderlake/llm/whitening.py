"""Whitening of embeddings: principal components of unit variance.

Tasks sum the vectors, then the products of their centred entries; Spark adds up these
partial sums, whose size depends on the vectors' length alone.  The driver finds the
leading eigenpairs of the covariance and gives them to all tasks, which project every vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.shipping import ensure_on_executors
from orderlake.llm.eigen import EPSILON, leading_eigenpairs
from orderlake.llm.tables import corpus_table

#: Rows centred and multiplied at a time.
BLOCK_ROWS = 4096


@dataclass
class Whitening:
    """``vectors`` holds a component in each column, ``variances`` their eigenvalues, ``total`` the trace."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    vectors: np.ndarray
    total: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """``n`` times the distance of each entry from its mean, exact for whole numbers."""
        return self.n * rows - self.sums


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for whole in batches:
        for at in range(0, whole.num_rows, BLOCK_ROWS):
            part = whole.slice(at, BLOCK_ROWS)
            yield part, part["vector"].flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and the sum of each of their entries."""
    kind = vectors.schema["vector"].dataType.elementType.simpleString()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for part, rows in _blocks(batches):
            n, total = n + len(rows), total + rows.sum(axis=0)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total), pa.array(np.full(len(total), n))], ["at", "total", "n"])

    found = vectors.select("vector").mapInArrow(add, f"at long, total {kind}, n long").groupBy("at").agg(F.sum("total"), F.sum("n")).orderBy("at").collect()
    return (found[0][2], np.array([r[1] for r in found])) if found else (0, np.zeros(0, np.int64))


def covariance(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, sums, covariance with divisor n) of the column ``vector``; entries are centred before they are multiplied."""
    n, sums = _sums(vectors)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((len(sums), len(sums)))
        for _, rows in _blocks(batches):
            centred = (n * rows - sums) / n
            products += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(sums)), len(sums))), pa.array(np.tile(np.arange(len(sums)), len(sums))),
                                          pa.array(products.ravel())], ["row", "column", "product"])

    matrix = np.zeros((len(sums), len(sums)))
    if n:
        found = vectors.select("vector").mapInArrow(multiply, "row long, column long, product double").groupBy("row", "column").agg(F.sum("product").alias("product"))
        cells = found.where("row <= column").toPandas()
        matrix[cells["row"], cells["column"]] = matrix[cells["column"], cells["row"]] = cells["product"] / n
    return n, sums, matrix


def usable(vectors: DataFrame) -> DataFrame:
    """``vectors`` without those that are null, hold null or non-finite entries, or are not as long as most of them."""
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    whole = vectors.where(F.col("vector").isNotNull() & ~odd)
    lengths = whole.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size("vector") == (lengths["length"] if lengths else 0))


def fit(vectors: DataFrame, components: int = 32) -> Whitening:
    """The leading ``components`` of the column ``vector``; directions without variance can't be whitened and are left out."""
    ensure_on_executors(vectors.sparkSession)
    n, sums, matrix = covariance(vectors)
    variances, directions = leading_eigenpairs(matrix, components)
    real = variances > len(matrix) * EPSILON * np.max(variances, initial=0)
    return Whitening(n, sums, variances[real], directions[:, real], float(np.trace(matrix)))


def _squares(centred: np.ndarray) -> list[int | None]:
    """Sum of squares of each row of whole numbers; null where it exceeds a long."""
    if centred.size and np.abs(centred).max() < np.sqrt((2**63 - 1) / centred.shape[1]):
        return np.einsum("ij,ij->i", centred, centred).tolist()
    exact = [sum(x * x for x in row) for row in centred.tolist()]
    return [x if x < 2**63 else None for x in exact]


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """(id, deviation, whitened) of every row of ``vectors`` (id, vector).

    ``whitened`` is the centred vector on each component, over the component's
    standard deviation.  ``deviation`` is the squared distance from the mean times
    n squared, exact for vectors of whole numbers.
    """
    ensure_on_executors(vectors.sparkSession)
    scaled = model.vectors / np.sqrt(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _blocks(batches):
            centred = model.centred(rows)
            flat = ((centred / model.n) @ scaled).ravel()
            ends = np.arange(len(rows) + 1, dtype=np.int32) * scaled.shape[1]
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(_squares(centred), pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                                             ["id", "deviation", "whitened"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "vector").mapInArrow(project, f"id {kind}, deviation long, whitened array<double>")


def on_grid(vector: Column | str) -> Column:
    """Each entry as a whole number of 64ths above -15,625, so that sums don't depend on their order."""
    return F.transform(vector, lambda c: F.floor(64 * c.cast("double")) + 1_000_000)


def whitened_embeddings(spark: SparkSession, base_dir: str, components: int = 32) -> DataFrame:
    """Every usable embedding on the leading components of all of them, one row per embedding and component.

    Embeddings that are null, hold null or non-finite entries or differ in length from
    most take no part.  Repeated rows count as often as they occur.  Where all
    embeddings are alike, or there are none, no component has variance and no row results.
    """
    table = corpus_table(spark, base_dir, "embeddings")
    vectors = usable(table.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))).withColumn("vector", on_grid("vector"))
    model = fit(vectors, components)
    projected = whiten(vectors, model)
    spread = covariance(projected.select(F.col("whitened").alias("vector")))[2] if len(model.variances) else np.zeros((0, 0))
    error = float(np.max(np.abs(spread - np.eye(len(spread))), initial=0))
    share = F.array(*[F.lit(float(v / model.total)) for v in model.variances]).cast("array<double>")
    return (projected.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select(F.col("id").alias("vec_id"), (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(share, "at").alias("explained"), F.lit(error).alias("identity_error")))
