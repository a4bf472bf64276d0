"""Staging of intermediate results that several branches of a plan read."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.storage import small_broadcasts, work_root


#: Whether Spark removes the shuffle files of a query when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Queries that start inside leave no shuffle files behind.

    Otherwise these stay on the executors' disks until the driver happens to collect garbage, so a
    job of many steps would hold those of all its steps at once.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def stage(spark: SparkSession, df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Materialise ``df`` once for reuse, as Parquet in the shared checkpoint folder.

    The result is computed once and stored columnar, and the lineage back to
    upstream work such as page parsing is cut, so a lost executor re-reads files
    instead of re-parsing.  (``DataFrame.checkpoint`` would compute an uncached
    plan twice: once for the action and again to write the checkpoint.)  The
    session must name a shared folder in ``spark.checkpoint.dir``; executor disks
    are no place for results that later stages depend on.
    """
    path = f"{work_root(spark)}/orderlake-staged/{uuid.uuid4().hex}"
    with shuffles_released(spark), small_broadcasts(spark):
        df.write.option("compression", compression).parquet(path)
    return spark.read.parquet(path)
