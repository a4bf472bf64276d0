"""Reading captured pages saved as files, one HTML document per file.

Capture tools often save each rendered page as a file.  The ``binaryFile``
source reads every file as one row with its path and modification time, so the
page tables can be built from a folder of saved pages without any driver-side
listing.  Spark's file scan skips zero-length files, so an empty saved page has
no row and is reported as a missing page downstream.  The caller supplies how ids are
encoded in the path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def saved_pages(spark: SparkSession, path: str) -> DataFrame:
    """(file_path, html, modified_at) for every file under ``path`` (a folder or glob)."""
    return (spark.read.format("binaryFile").load(path)
            .select(F.col("path").alias("file_path"),
                    F.decode("content", "UTF-8").alias("html"),
                    F.col("modificationTime").alias("modified_at")))


def saved_detail_pages(spark: SparkSession, path: str, run_id: int,
                       uuid_pattern: str = "([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})") -> DataFrame:
    """Detail pages of one run from files named after their order UUID.

    ``capture_id`` is a stable hash of the file path; ``captured_at`` is the
    file's modification time.
    """
    files = saved_pages(spark, path)
    return files.select(
        F.xxhash64("file_path").alias("capture_id"),
        F.lit(run_id).cast("long").alias("run_id"),
        F.regexp_extract("file_path", uuid_pattern, 1).alias("order_uuid"),
        F.col("modified_at").alias("captured_at"),
        F.col("html"))
