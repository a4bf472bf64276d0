"""Continuous loading of the order export with Structured Streaming.

Export files are read as a file stream.  Each micro-batch is validated like a
batch load (rejects go to a quarantine with their reasons) and merged into the
orders table; the daily revenue report is refreshed from the new table.  A file that lacks
a required column is set aside whole: read as NULL, it would erase stored values.

A batch costs what it touches, not what is stored.  Orders are split into a fixed
number of buckets by a hash of their id.  A batch reads and writes only the buckets
of its own orders, and the report changes by the difference between their old and new amounts.

Exactly-once by construction, with no streaming state store:

* every batch writes to directories named by its batch id, and last of all the list of
  the batches that wrote each bucket, marked committed; a batch replayed after
  a failure rewrites the same directories;
* per order, the job keeps the fold of every row seen so far (first row's
  frozen columns, last row's overwritten columns, last non-NULL UUID, each
  tagged with its arrival key).  Folds combine by min/max, so a batch only
  combines its own fold with the stored fold of the keys it touches and
  re-applies those keys to the initial table; rows arriving out of order,
  replayed rows and identical repeats give the same result as one batch load
  of every row.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake import schemas
from orderlake.operators import feed as feed_ops
from orderlake.operators import merges, reports
from orderlake.sources import exports, storage, tables


def _version_dir(root: str, table: str, batch_id: int) -> str:
    return f"{root}/{table}/v={batch_id:012d}"


def latest_version(spark: SparkSession, root: str, table: str,
                   before: int | None = None) -> str | None:
    """Path of the newest committed version of ``table`` (below ``before`` if given)."""
    names = sorted(n for n in storage.list_dirs(spark, f"{root}/{table}") if n.startswith("v="))
    for name in reversed(names):
        if before is not None and int(name[2:]) >= before:
            continue
        path = f"{root}/{table}/{name}"
        if storage.committed(spark, path):
            return path
    return None


def bucket_writers(spark: SparkSession, root: str, before: int | None = None) -> dict[int, int | None]:
    """The batch that last wrote each bucket of orders; None where it is as it was at the start."""
    path = latest_version(spark, root, "buckets", before)
    first = [int(d.removeprefix("bucket=")) for d in storage.list_dirs(spark, f"{root}/orders/initial") if d.startswith("bucket=")]
    return dict.fromkeys(first) | ({r["bucket"]: r["batch"] for r in spark.read.parquet(path).collect()} if path else {})


def _read_buckets(spark: SparkSession, root: str, table: str, writers: dict[int, int | None], schema: StructType) -> DataFrame:
    folders = [f"{root}/{table}/initial" if batch is None else _version_dir(root, table, batch) for batch in writers.values()]
    paths = [f"{folder}/bucket={bucket}" for folder, bucket in zip(folders, writers)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


class FeedBatchWriter:
    """``foreachBatch`` handler that folds one micro-batch into the orders table.

    ``buckets`` is how many parts the table is written in.  Choose it so that a part stays at a few
    hundred megabytes; an output folder keeps the number it was made with.
    """

    def __init__(self, initial_orders: DataFrame, root: str, clock=None, buckets: int = 32):
        self.initial = initial_orders
        self.root = root
        self.clock = clock or (lambda: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
        self.bucket = F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int")
        storage.claim(initial_orders.sparkSession, root, f"orders in {buckets} buckets")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = self._complete_files(batch, batch_id)
        valid, rejects = feed_ops.scan_order_feed(batch)
        storage.write_parquet(rejects, f"{self.root}/quarantine/batch={batch_id}")
        fold = spark.read.parquet(storage.write_parquet(merges.fold_orders(valid), f"{self.root}/folds/batch={batch_id}"))
        self._keep_initial(spark)
        writers = bucket_writers(spark, self.root, before=batch_id)
        touched = [r[0] for r in fold.select(self.bucket).distinct().collect()]
        parts = self._latest_parts(spark, batch_id)
        if touched:
            parts = self._merge(fold, {b: writers[b] for b in touched if b in writers}, parts, batch_id)
        self._publish(parts, batch_id)
        index = _version_dir(self.root, "buckets", batch_id)
        storage.write_parquet(spark.createDataFrame(list((writers | dict.fromkeys(touched, batch_id)).items()), "bucket int, batch long"), index)
        storage.write_marker(spark, index)

    def _merge(self, fold: DataFrame, writers: dict[int, int | None], parts: DataFrame, batch_id: int) -> DataFrame:
        """Write the touched buckets anew; returns the report's parts with this batch's changes."""
        spark, keys = fold.sparkSession, fold.select("order_id")
        states = {b: batch for b, batch in writers.items() if batch is not None}
        state = merges.combine_order_folds(_read_buckets(spark, self.root, "state", states, fold.schema), fold)
        state_dir = self._write(state, _version_dir(self.root, "state", batch_id))
        seen = spark.read.schema(fold.schema).parquet(state_dir).join(keys, "order_id", "left_semi")

        at_first = dict.fromkeys(b for b in bucket_writers(spark, self.root, before=0) if b in writers)
        base = _read_buckets(spark, self.root, "orders", at_first, schemas.ORDERS).join(keys, "order_id", "left_semi")
        changed = merges.apply_order_fold(base, seen, F.lit(self.clock()).cast("timestamp"))
        previous = _read_buckets(spark, self.root, "orders", writers, schemas.ORDERS)
        orders_dir = self._write(previous.join(keys, "order_id", "left_anti").unionByName(changed), _version_dir(self.root, "orders", batch_id))

        now = spark.read.schema(schemas.ORDERS).parquet(orders_dir).join(keys, "order_id", "left_semi")
        was = previous.join(keys, "order_id", "left_semi")
        return reports.combine_daily_parts(parts, reports.daily_parts(now), reports.daily_parts(was, sign=-1))

    def _write(self, rows: DataFrame, path: str) -> str:
        rows.withColumn("bucket", self.bucket).hint("rebalance", F.col("bucket")).write.mode("overwrite").partitionBy("bucket").parquet(path)
        return path

    def _keep_initial(self, spark: SparkSession) -> None:
        """Split the initial orders into buckets, once for an output folder."""
        out = f"{self.root}/orders/initial"
        if not storage.committed(spark, out):
            self._write(self.initial, out)
            storage.write_parquet(reports.daily_parts(self.initial), f"{self.root}/daily_parts/initial")
            storage.write_marker(spark, out)

    def _latest_parts(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.parquet(latest_version(spark, self.root, "daily_parts", before=batch_id) or f"{self.root}/daily_parts/initial")

    def _publish(self, parts: DataFrame, batch_id: int) -> None:
        """Write the report's parts and the report: a row per day and store, however many orders there are."""
        spark = parts.sparkSession
        parts_dir, report_dir = (_version_dir(self.root, name, batch_id) for name in ("daily_parts", "daily_summary"))
        storage.write_parquet(parts, parts_dir)
        storage.write_parquet(reports.daily_summary_of_parts(spark.read.parquet(parts_dir)), report_dir)
        for path in (parts_dir, report_dir):
            storage.write_marker(spark, path)

    def _complete_files(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The rows of files with all required columns; the other files are listed under ``refused``."""
        spark = batch.sparkSession
        files = [r["source_file"] for r in batch.select("source_file").distinct().collect()]  # bounded by the trigger
        missing = {f: exports.missing_columns(spark, unquote(f)) for f in files}
        refused = [(f, columns) for f, columns in missing.items() if columns]
        storage.write_parquet(spark.createDataFrame(refused, "source_file string, missing_columns array<string>"), f"{self.root}/refused/batch={batch_id}")
        return batch.filter(~F.col("source_file").isin([f for f, _ in refused])).drop("source_file")


def feed_file_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                     max_files_per_trigger: int = 100) -> DataFrame:
    """Export files under ``source_dir`` as a stream of all-text rows with their ``source_file``."""
    return (spark.readStream.schema(schemas.FEED_TEXT).option("pathGlobFilter", file_glob)
            .option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(source_dir)
            .select("*", F.col("_metadata.file_path").alias("source_file")))


def run_feed_stream(spark: SparkSession, stream: DataFrame, initial_orders: DataFrame,
                    root: str, clock=None, buckets: int = 32) -> None:
    """Process everything available now, then stop; the checkpoint makes it resumable."""
    query = (stream.writeStream
             .foreachBatch(FeedBatchWriter(initial_orders, root, clock, buckets))
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def current_orders(spark: SparkSession, root: str, initial: DataFrame) -> DataFrame:
    """The orders table after all batches so far; ``initial`` where there was none."""
    if latest_version(spark, root, "buckets") is None:
        return initial
    return _read_buckets(spark, root, "orders", bucket_writers(spark, root), schemas.ORDERS)


def _root(spark: SparkSession, base_dir: str, root: str | None) -> str:
    import hashlib
    tag = hashlib.sha1(base_dir.encode()).hexdigest()[:12]
    return root or f"{storage.work_root(spark)}/orderlake/feed_stream/{tag}"


def feed_stream_upsert(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Stream the export under ``base_dir`` into the orders table; return the final table."""
    out = _root(spark, base_dir, root)
    initial = tables.stored_orders(spark, base_dir)
    stream = feed_file_stream(spark, *tables.stream_source(spark, base_dir, "order_feed"))
    run_feed_stream(spark, stream, initial, out)
    return current_orders(spark, out, initial)


def daily_summary_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Stream the export and return the daily revenue report kept current by it."""
    out = _root(spark, base_dir, root)
    initial = tables.stored_orders(spark, base_dir)
    run_feed_stream(spark, feed_file_stream(spark, *tables.stream_source(spark, base_dir, "order_feed")), initial, out)
    path = latest_version(spark, out, "daily_summary")
    if path is None:
        return reports.daily_summary(initial)
    return spark.read.parquet(path).orderBy(F.col("order_date").desc_nulls_first(),
                                            F.col("store_name").asc_nulls_last())
