"""Tables as one file or a folder of files, exports that lack columns, and reused output folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderlake.operators.feed import type_feed
from orderlake.plans import feed
from orderlake.sources import tables
from orderlake.streaming.feed_stream import feed_stream_upsert
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory, data_root):
    """A few tables of the smallest size, each written as a folder of part files."""
    source, base = os.path.join(data_root, "sf0.001"), str(tmp_path_factory.mktemp("tables"))
    for name in ("order_feed", "stored_orders"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{base}/{name}.parquet")
    return base


def test_stream_reads_folder_tables(spark, folders, scratch):
    streamed = feed_stream_upsert(spark, folders, scratch).drop("synced_at", "raw_data")
    loaded = feed.current_orders(spark, folders).drop("synced_at", "raw_data")
    assert_same_rows(streamed.collect(), loaded.collect())


def test_export_without_a_column_is_refused(spark, folders, scratch):
    tables.order_feed(spark, folders).drop("status").write.parquet(f"{scratch}/order_feed.parquet")
    with pytest.raises(ValueError, match="status"):
        tables.order_feed(spark, scratch)


def test_output_folder_of_another_load_is_refused(spark, folders, scratch):
    first = feed.load_order_feed(spark, folders, scratch).count()
    assert feed.load_order_feed(spark, folders, scratch).count() == first
    with pytest.raises(ValueError, match="new folder"):
        feed.load_order_feed(spark, folders, scratch, run_ts="2027-01-01 00:00:00")


def test_values_followed_by_anything_are_rejected(spark, folders):
    row = type_feed(tables.order_feed(spark, folders)).where("reject_reason is null and raw_data is not null").select("feed_file", "line_no").first()
    one = tables.order_feed(spark, folders).where((F.col("feed_file") == row[0]) & (F.col("line_no") == row[1])).limit(1)
    for column, text in (("raw_data", '{"a":1} junk'), ("raw_data", "{} {}"), ("raw_data", "{}],[{}"), ("item_quantity", "3\n"), ("order_date", "2026-01-05\n")):
        assert type_feed(one.withColumn(column, F.lit(text))).first()["reject_reason"] == f"bad {column}"
    assert type_feed(one.withColumn("raw_data", F.lit(' {"a":1, "a":2} '))).first()["reject_reason"] is None
