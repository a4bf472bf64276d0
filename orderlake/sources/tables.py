"""Readers for the stored tables, page tables and the order export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas
from orderlake.sources import exports, storage


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the table's explicit schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def stored_orders(spark, base_dir):
    return read_table(spark, base_dir, "stored_orders")


def stored_customers(spark, base_dir):
    return read_table(spark, base_dir, "stored_customers")


def stored_items(spark, base_dir):
    return read_table(spark, base_dir, "stored_items")


def ingest_runs(spark, base_dir):
    return read_table(spark, base_dir, "ingest_runs")


def list_pages(spark, base_dir):
    return read_table(spark, base_dir, "list_pages")


def detail_pages(spark, base_dir):
    return read_table(spark, base_dir, "detail_pages")


def stream_source(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str]:
    """Folder and file name pattern that a file stream of a table reads: a table is one file or a folder of them."""
    path = table_path(base_dir, name)
    return (path, "*.parquet") if storage.is_folder(spark, path) else (base_dir, f"{name}.parquet")


def order_feed(spark, base_dir):
    """The order export as delivered, every order value read as text.

    An export that lacks a required column is refused: its absent values would erase
    stored ones.  Optional columns may be absent and are then NULL.
    """
    absent = exports.missing_columns(spark, table_path(base_dir, "order_feed"))
    if absent:
        raise ValueError(f"the order export lacks the columns {', '.join(absent)}")
    return read_table(spark, base_dir, "order_feed")


def both_deliveries(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A capture table (runs, list_pages or detail_pages) of both deliveries of capture runs, put together."""
    first = f"ingest_{name}" if name == "runs" else name
    return read_table(spark, base_dir, first).unionByName(read_table(spark, base_dir, f"later_{name}"))


def export_files(spark, base_dir):
    return read_table(spark, base_dir, "export_files")
