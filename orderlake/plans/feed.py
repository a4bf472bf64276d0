"""Jobs over the order summary export: scan, validate, load and profile."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators import feed as feed_ops
from orderlake.operators import merges
from orderlake.plans.staging import stage
from orderlake.sources import exports, storage, tables


def default_run_ts(feed: DataFrame):
    """The load time used when none is given: the latest arrival in the export.

    A load runs once the export has arrived, so this is the earliest moment it
    could run, and it keeps repeated loads of the same export reproducible.
    """
    return feed.agg(F.max("received_at")).first()[0]


def scan_order_feed(spark, base_dir):
    valid, _ = feed_ops.scan_order_feed(tables.order_feed(spark, base_dir))
    return valid


def feed_quarantine(spark, base_dir):
    _, rejects = feed_ops.scan_order_feed(tables.order_feed(spark, base_dir))
    return rejects


def validate_raw_json(spark, base_dir):
    return feed_ops.validate_raw_json(tables.order_feed(spark, base_dir))


def feed_duplicate_rows(spark, base_dir):
    return feed_ops.feed_duplicate_rows(tables.order_feed(spark, base_dir))


def late_feed_rows(spark, base_dir):
    return feed_ops.late_feed_rows(tables.order_feed(spark, base_dir))


def order_status_history(spark, base_dir):
    valid, _ = feed_ops.scan_order_feed(tables.order_feed(spark, base_dir))
    return feed_ops.order_status_history(valid)


def order_status_transitions(spark, base_dir):
    return feed_ops.order_status_transitions(scan_order_feed(spark, base_dir))


def current_orders(spark: SparkSession, base_dir: str, run_ts=None) -> DataFrame:
    """The orders table with every valid export row merged (not written)."""
    feed = tables.order_feed(spark, base_dir)
    valid, _ = feed_ops.scan_order_feed(feed)
    ts = run_ts if run_ts is not None else default_run_ts(feed)
    return merges.upsert_orders(tables.stored_orders(spark, base_dir), valid, ts)


def current_orders_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merged orders table, materialised once per set of input files.

    Reports over "current" orders read this derived table instead of each
    redoing the export scan and merge.
    """
    inputs = [tables.table_path(base_dir, n) for n in ("order_feed", "stored_orders")]
    return storage.derived_table(spark, "current_orders", inputs,
                                 lambda: current_orders(spark, base_dir))


def upsert_orders(spark, base_dir):
    return current_orders_table(spark, base_dir)


def load_order_feed(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                    run_ts=None) -> DataFrame:
    """Load the export into the orders table and write the result to a new location.

    Rejected rows are written to ``<out>/quarantine`` with file, line and
    reason and do not stop the load.  The merged table goes to ``<out>/orders``
    (never over the table being read) and is returned as read back.  A rerun
    over the same files reuses committed output; other inputs need another folder.
    """
    made_of = storage.fingerprint(spark, [tables.table_path(base_dir, n) for n in ("order_feed", "stored_orders")]) + f" {run_ts}"
    out = out_dir or _default_out(spark, "load_order_feed", f"{base_dir} {made_of}")
    storage.claim(spark, out, made_of)
    orders_path = f"{out}/orders"
    if not storage.committed(spark, orders_path):
        feed = tables.order_feed(spark, base_dir)
        valid, rejects = feed_ops.scan_order_feed(feed)
        ts = run_ts if run_ts is not None else default_run_ts(feed)
        storage.write_parquet(rejects, f"{out}/quarantine")
        merged = merges.upsert_orders(tables.stored_orders(spark, base_dir), valid, ts)
        storage.write_parquet(merged, orders_path)
        storage.write_marker(spark, orders_path)
    return spark.read.schema(schemas.ORDERS).parquet(orders_path)


def load_order_feed_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        run_ts=None) -> DataFrame:
    """Load exports delivered as CSV files into the orders table, written to a new location.

    A file that lacks a required column is refused whole and listed in
    ``<out>/refused`` with the missing columns; the other files still load.
    Records that have a wrong number of fields or do not parse go to
    ``<out>/quarantine`` with file name, line and reason.  The merged table goes to
    ``<out>/orders`` and is returned as read back.
    """
    made_of = storage.fingerprint(spark, [tables.table_path(base_dir, n) for n in ("export_files", "stored_orders")]) + f" {run_ts}"
    out = out_dir or _default_out(spark, "load_order_feed_csv", f"{base_dir} {made_of}")
    storage.claim(spark, out, made_of)
    orders_path = f"{out}/orders"
    if not storage.committed(spark, orders_path):
        files = tables.export_files(spark, base_dir)
        names = files.select(exports.file_key().alias("feed_file"), "file_id", "file_name")
        rows = stage(spark, exports.read_exports(files))
        faults = rows.filter("fault IS NOT NULL").select("feed_file", "line_no", "fault").join(names, "feed_file")
        valid, rejects = feed_ops.scan_order_feed(rows.filter("fault IS NULL").drop("fault"))
        storage.write_parquet(faults.filter("line_no IS NULL")
                              .select("file_id", "file_name", F.col("fault").alias("missing_columns")), f"{out}/refused")
        storage.write_parquet(rejects.join(names, "feed_file").select("file_name", "line_no", "reason")
                              .union(faults.filter("line_no IS NOT NULL").select("file_name", "line_no", "fault")),
                              f"{out}/quarantine")
        ts = run_ts if run_ts is not None else default_run_ts(files)
        storage.write_parquet(merges.upsert_orders(tables.stored_orders(spark, base_dir), valid, ts), orders_path)
        storage.write_marker(spark, orders_path)
    return spark.read.schema(schemas.ORDERS).parquet(orders_path)


def export_load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per CSV export file, what :func:`load_order_feed_csv` does with it: accepted or not, records, rejects and new orders.

    A new order counts for the first file that brought it, by arrival and file id.
    """
    files = tables.export_files(spark, base_dir)
    valid, _ = feed_ops.scan_order_feed(exports.read_exports(files).filter("fault IS NULL").drop("fault"))
    merged = stage(spark, valid.select("feed_file", "received_at", "order_id"))
    stored = tables.stored_orders(spark, base_dir).select("order_id")
    first = (merged.groupBy("order_id").agg(F.min(F.struct("received_at", "feed_file")).alias("first"))
             .join(stored, "order_id", "left_anti").groupBy(F.col("first.feed_file").alias("feed_file")).agg(F.count(F.lit(1)).alias("new_orders")))
    kept = merged.groupBy("feed_file").agg(F.count(F.lit(1)).alias("merged"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return (files.select("file_id", "file_name", exports.file_key().alias("feed_file")).join(exports.summarise_exports(files), "feed_file")
            .join(kept, "feed_file", "left").join(first, "feed_file", "left")
            .select("file_id", "file_name", (F.size("missing_columns") == 0).alias("accepted"), "missing_columns", "records",
                    (F.col("records") - number("merged")).alias("rejected"), number("new_orders").alias("new_orders")))


def _default_out(spark: SparkSession, job: str, base_dir: str) -> str:
    tag = hashlib.sha1(base_dir.encode()).hexdigest()[:12]
    return f"{storage.work_root(spark)}/orderlake/{job}/{tag}"


def stub_orders(spark, base_dir):
    from orderlake.operators import quality
    return quality.stub_orders(tables.stored_orders(spark, base_dir),
                               scan_order_feed(spark, base_dir))
