"""Folding captured order pages into the stored tables as they arrive.

Detail pages are read as a file stream.  Each micro-batch is parsed once (the
expensive Python step) and its compact results are appended to two logs keyed
by batch id: the light page rows used for matching and the parsed captures.
The tables and per-run counters are then rebuilt from the logs with the same
set-based fold as the batch backfill, and written as version ``v=<batch id>``.

A restart replays at most the uncommitted batch, which rewrites its own log
and version directories; re-delivered pages collapse on ``capture_id``.  So
stops, restarts and repeats change neither the counters nor the tables, and the
final result equals the batch backfill over every page.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators import discovery, extraction
from orderlake.plans import ingest as ingest_plans
from orderlake.plans.capture import capture_views
from orderlake.sources import storage, tables
from orderlake.streaming.feed_stream import latest_version

OUTPUTS = ("orders", "customers", "items", "quarantine", "counters")


class PageBatchWriter:
    """``foreachBatch`` handler: log one batch of pages, then rebuild every run."""

    def __init__(self, base_dir: str, root: str):
        self.base_dir = base_dir
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        storage.write_parquet(discovery.light_pages(batch),
                              f"{self.root}/light_log/batch={batch_id}")
        storage.write_parquet(extraction.parsed_captures(batch),
                              f"{self.root}/parsed_log/batch={batch_id}")
        light = spark.read.parquet(f"{self.root}/light_log") \
            .filter(F.col("batch") <= batch_id).drop("batch").distinct()
        parsed = spark.read.parquet(f"{self.root}/parsed_log") \
            .filter(F.col("batch") <= batch_id).drop("batch").dropDuplicates(["capture_id"])
        views = capture_views(spark, self.base_dir, light=light, parsed=parsed)
        result = ingest_plans.apply(spark, self.base_dir, views=views)
        version = f"{self.root}/state/v={batch_id:012d}"
        for name in OUTPUTS:
            storage.write_parquet(result[name], f"{version}/{name}")
        storage.write_marker(spark, version)


def page_file_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.DETAIL_PAGES).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def run_pages_stream(spark: SparkSession, stream: DataFrame, base_dir: str, root: str) -> None:
    query = (stream.writeStream
             .foreachBatch(PageBatchWriter(base_dir, root))
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def current_state(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    path = latest_version(spark, root, "state")
    if path is None:
        return None
    return spark.read.parquet(f"{path}/{name}")


def ingest_pages_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Stream the detail pages under ``base_dir``; return each run's counters."""
    tag = hashlib.sha1(base_dir.encode()).hexdigest()[:12]
    out = root or f"{storage.work_root(spark)}/orderlake/pages_stream/{tag}"
    run_pages_stream(spark, page_file_stream(spark, *tables.stream_source(spark, base_dir, "detail_pages")),
                     base_dir, out)
    counters = current_state(spark, out, "counters")
    if counters is None:
        return ingest_plans.run_stats(spark, base_dir).limit(0)
    return spark.read.schema(schemas.RUN_COUNTERS).parquet(
        f"{latest_version(spark, out, 'state')}/counters")
