"""Streaming loads equal the batch loads, across restarts and re-delivered files."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators import feed as feed_ops
from orderlake.operators import merges, reports
from orderlake.plans import ingest
from orderlake.sources import tables
from orderlake.streaming import feed_stream, pages_stream
from tests.conftest import assert_same_rows

NO_SYNC = [c for c in schemas.ORDERS.fieldNames() if c != "synced_at"]


def _write_groups(df, column, values, folder, prefix):
    """One Parquet file per value, as an upstream system would deliver them."""
    for i, v in enumerate(values):
        table = df.filter(F.col(column) == v).toArrow()
        pq.write_table(table, os.path.join(folder, f"{prefix}{i:03d}.parquet"))


def test_feed_stream_equals_batch_load(spark, sf0001, scratch):
    feed = tables.order_feed(spark, sf0001)
    files = sorted(r[0] for r in feed.select("feed_file").distinct().collect())
    src, root = os.path.join(scratch, "src"), os.path.join(scratch, "state")
    os.makedirs(src)
    # Newer files first: arrival order across batches must not matter.
    late_first = list(reversed(files))
    half = len(late_first) // 2
    _write_groups(feed, "feed_file", late_first[:half], src, "a")
    initial = tables.stored_orders(spark, sf0001)
    stream = feed_stream.feed_file_stream(spark, src, "*.parquet", max_files_per_trigger=2)
    feed_stream.run_feed_stream(spark, stream, initial, root)
    # Restart on the same checkpoint with the rest, plus a re-delivered copy of one file.
    _write_groups(feed, "feed_file", late_first[half:], src, "b")
    _write_groups(feed, "feed_file", late_first[:1], src, "c")
    stream = feed_stream.feed_file_stream(spark, src, "*.parquet", max_files_per_trigger=3)
    feed_stream.run_feed_stream(spark, stream, initial, root)

    got = feed_stream.current_orders(spark, root, initial)
    valid, _ = feed_ops.scan_order_feed(feed)
    expected = merges.upsert_orders(initial, valid, feed.agg(F.max("received_at")).first()[0])
    assert_same_rows([tuple(r) for r in got.select(NO_SYNC).collect()],
                     [tuple(r) for r in expected.select(NO_SYNC).collect()])
    untouched = initial.join(valid.select("order_id"), "order_id", "left_anti")
    kept = got.join(untouched.select("order_id", F.col("synced_at").alias("s0")), "order_id")
    assert kept.filter(F.col("synced_at") != F.col("s0")).count() == 0
    summary = spark.read.parquet(feed_stream.latest_version(spark, root, "daily_summary"))
    assert_same_rows([tuple(r) for r in summary.collect()],
                     [tuple(r) for r in reports.daily_summary(expected).collect()])
    assert len([d for d in os.listdir(os.path.join(root, "quarantine")) if d.startswith("batch=")]) >= 2


def test_exports_without_columns(spark, sf0001, scratch):
    src, out = os.path.join(scratch, "a b"), os.path.join(scratch, "state")
    os.makedirs(src)
    feed = tables.order_feed(spark, sf0001).toArrow()
    initial = tables.stored_orders(spark, sf0001)
    pq.write_table(feed.drop_columns(["status"]), os.path.join(src, "a.parquet"))
    feed_stream.run_feed_stream(spark, feed_stream.feed_file_stream(spark, src), initial, out)
    assert_same_rows([tuple(r) for r in feed_stream.current_orders(spark, out, initial).collect()], [tuple(r) for r in initial.collect()])
    assert [r["missing_columns"] for r in spark.read.parquet(f"{out}/refused").collect()] == [["status"]]

    # An optional column may be absent, in a stream and in a batch load.
    pq.write_table(feed.drop_columns(["discount_code"]), os.path.join(src, "order_feed.parquet"))
    feed_stream.run_feed_stream(spark, feed_stream.feed_file_stream(spark, src), initial, out)
    valid, _ = feed_ops.scan_order_feed(tables.order_feed(spark, src))
    expected = merges.upsert_orders(initial, valid, None)
    assert valid.filter("discount_code is not null").count() == 0 and valid.count() > 0
    assert_same_rows([tuple(r) for r in feed_stream.current_orders(spark, out, initial).select(NO_SYNC).collect()],
                     [tuple(r) for r in expected.select(NO_SYNC).collect()])


def test_batch_writes_only_the_buckets_it_touches(spark, sf0001, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "state")
    os.makedirs(src)
    feed = tables.order_feed(spark, sf0001)
    valid, _ = feed_ops.scan_order_feed(feed)
    initial = tables.stored_orders(spark, sf0001)
    pq.write_table(feed.toArrow(), os.path.join(src, "a.parquet"))
    feed_stream.run_feed_stream(spark, feed_stream.feed_file_stream(spark, src), initial, out, buckets=8)
    before = feed_stream.bucket_writers(spark, out)
    assert set(before) == set(range(8))

    # A later row completes or cancels one order of the report.
    row = valid.filter("order_date is not null and gross_sales > 0").orderBy("order_id").first()
    old = feed_stream.current_orders(spark, out, initial).filter(F.col("order_id") == row["order_id"]).first()["status"]
    late = (feed.filter((F.col("feed_file") == row["feed_file"]) & (F.col("line_no") == row["line_no"])).limit(1)
            .withColumns({"received_at": F.lit("2100-01-01 00:00:00").cast("timestamp"), "status": F.lit("Canceled" if old == "Complete" else "Complete")}))
    pq.write_table(late.toArrow(), os.path.join(src, "b.parquet"))
    feed_stream.run_feed_stream(spark, feed_stream.feed_file_stream(spark, src), initial, out, buckets=8)
    after = feed_stream.bucket_writers(spark, out)
    assert sum(after[b] != before[b] for b in after) == 1
    assert [d for d in os.listdir(f"{out}/orders/v={max(after.values()):012d}") if d.startswith("bucket=")] == [f"bucket={b}" for b in after if after[b] != before[b]]

    whole = feed_stream.current_orders(spark, out, initial)
    assert whole.count() == whole.select("order_id").distinct().count()
    summary = spark.read.parquet(feed_stream.latest_version(spark, out, "daily_summary"))
    expected = reports.daily_summary(whole)
    assert summary.dtypes == expected.dtypes
    assert_same_rows([tuple(r) for r in summary.collect()], [tuple(r) for r in expected.collect()])
    with pytest.raises(ValueError, match="new folder"):
        feed_stream.run_feed_stream(spark, feed_stream.feed_file_stream(spark, src), initial, out, buckets=9)


def test_registered_page_stream_reads_files_and_folders(spark, sf0001, scratch):
    for name in ("ingest_runs", "list_pages", "stored_orders", "stored_customers", "stored_items"):
        os.symlink(tables.table_path(sf0001, name), tables.table_path(scratch, name))
    tables.detail_pages(spark, sf0001).repartition(2).write.parquet(tables.table_path(scratch, "detail_pages"))
    expected = [tuple(r) for r in ingest.apply(spark, sf0001)["counters"].collect()]
    for base in (sf0001, scratch):
        assert_same_rows([tuple(r) for r in pages_stream.ingest_pages_stream(spark, base, f"{scratch}/{os.path.basename(base)}-out").collect()], expected)


def test_pages_stream_equals_backfill(spark, sf0001, scratch):
    pages = tables.detail_pages(spark, sf0001)
    runs = sorted(r[0] for r in pages.select("run_id").distinct().collect())
    src, root = os.path.join(scratch, "src"), os.path.join(scratch, "state")
    os.makedirs(src)
    _write_groups(pages, "run_id", runs[: len(runs) // 2], src, "a")
    stream = pages_stream.page_file_stream(spark, src, "*.parquet", max_files_per_trigger=1)
    pages_stream.run_pages_stream(spark, stream, sf0001, root)
    _write_groups(pages, "run_id", runs[len(runs) // 2:], src, "b")
    _write_groups(pages, "run_id", runs[:1], src, "c")  # re-delivered pages
    stream = pages_stream.page_file_stream(spark, src, "*.parquet", max_files_per_trigger=2)
    pages_stream.run_pages_stream(spark, stream, sf0001, root)

    whole = ingest.apply(spark, sf0001)
    for name in ("counters", "orders", "customers", "items"):
        got = pages_stream.current_state(spark, root, name)
        assert_same_rows([tuple(r) for r in got.collect()],
                         [tuple(r) for r in whole[name].collect()])
