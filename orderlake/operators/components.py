"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.shipping import ensure_on_executors
from orderlake.plans.staging import stage


def stars(a: np.ndarray, b: np.ndarray) -> tuple[list[int], list[int]]:
    """Links (root, node) that connect what the links (a, b) connect, each group under its smallest node."""
    parent = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = x = parent.get(up, up)
        return x

    for x, y in zip(a.tolist(), b.tolist()):
        one, two = root(x), root(y)
        if one != two:
            parent[max(one, two)] = min(one, two)
    return [root(x) for x in parent], list(parent)


def _shortened(links: DataFrame) -> DataFrame:
    """``links`` (a, b) with those of each partition replaced by their stars."""
    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            roots, nodes = stars(*(np.concatenate([h[c].to_numpy() for h in held]) for c in "ab"))
            yield pa.RecordBatch.from_arrays([pa.array(roots, pa.int64()), pa.array(nodes, pa.int64())], ["a", "b"])

    return links.mapInArrow(shorten, "a long, b long")


def _relabel(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """``rows`` with the values of ``column`` replaced by their parents, where they have one."""
    p = parents.select(F.col("node").alias("_node"), F.col("parent").alias("_parent"))
    return (rows.join(p, F.col(column) == F.col("_node"), "left")
            .withColumn(column, F.coalesce("_parent", column)).drop("_node", "_parent"))


def merge_components(labels: DataFrame, links: DataFrame, at_once: int = 500_000) -> DataFrame:
    """``labels`` (id, comp) after joining the components that ``links`` (a, b) connect.

    ``a`` and ``b`` are component labels.  Every component ends with the smallest label in
    it.  While there are more than ``at_once`` links, every component hooks on to its smallest
    neighbour, paths are shortened by pointer jumping, and the links are contracted.  One task
    then connects what the remaining links do.
    """
    spark = labels.sparkSession
    ensure_on_executors(spark)
    links = stage(spark, links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    while (left := links.count()) > at_once:
        # The smaller end of a link needs no parent from it, only the larger one does.
        parents = stage(spark, links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("parent")))
        while True:
            jumped = stage(spark, _relabel(parents.withColumn("before", F.col("parent")), "parent", parents))
            parents = jumped.drop("before")
            if jumped.where("parent <> before").isEmpty():
                break
        labels = stage(spark, _relabel(labels, "comp", parents))
        links = stage(spark, _relabel(_relabel(links, "a", parents), "b", parents).where("a <> b")
                      .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    if not left:
        return labels
    return stage(spark, _relabel(labels, "comp", _shortened(links.coalesce(1)).select(F.col("b").alias("node"), F.col("a").alias("parent"))))
