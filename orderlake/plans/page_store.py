"""A lasting store of parsed order pages, so that no page is parsed twice.

Parsing pages is the one costly step of an ingestion.  The store keeps what it yields,
run by run, in a folder that later applications name again.  Runs arrive in deliveries; each
delivery adds one folder ``take=<id>`` with the parsed pages (partitioned by run),
the pages set aside, the match of every capped UUID and the runs themselves.  A folder
counts once it is marked as committed, so a session that stops midway leaves no run half stored.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import discovery, extraction
from orderlake.plans.staging import stage
from orderlake.sources import storage, tables

#: What a take holds, with the columns of each part.
PARTS = {
    "runs": "run_id long",
    "matched": "run_id long, order_uuid string, discovery_rank long, capture_id long, status string, captured_at timestamp",
    "quarantine": "run_id long, order_uuid string, capture_id long, reason string, captured_at timestamp",
    "pages": "order_uuid string, discovery_rank long, capture_id long, order_id string, customer_id string, customer_name string, phone string, "
             "email string, item_count int, items array<struct<item_pos: int, product_name: string, brand: string, category: string, weight: string, "
             "unit_price: decimal(10,2), qty: int, item_total: decimal(10,2)>>, run_id long",
}
ITEM_FIELDS = ("item_pos", "product_name", "brand", "category", "weight", "unit_price", "qty", "item_total")


class PageStore:
    """The parsed pages kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _takes(self) -> list[str]:
        paths = [f"{self.root}/{d}" for d in sorted(storage.list_dirs(self.spark, self.root)) if d.startswith("take=")]
        return [p for p in paths if storage.committed(self.spark, p)]

    def read(self, part: str) -> DataFrame:
        """One of ``PARTS`` over all runs held."""
        schema = PARTS[part]
        takes = [self.spark.read.schema(schema).parquet(f"{take}/{part}") for take in self._takes()]
        return reduce(DataFrame.unionByName, takes) if takes else self.spark.createDataFrame([], schema)

    def take_in(self, runs: DataFrame, list_pages: DataFrame, detail_pages: DataFrame) -> int:
        """Parse and keep the pages of those ``runs`` that the store does not hold yet; returns how many there were.

        The pages of a run are matched within its delivery.  A run without readable pages
        is held too, with no rows.  Pages of other runs are not parsed.
        """
        new = stage(self.spark, runs.join(self.read("runs"), "run_id", "left_anti"))
        count = new.count()
        if not count:
            return 0
        ids = new.select("run_id")
        captures = detail_pages.join(ids, "run_id", "left_semi")
        capped = discovery.cap_orders(discovery.distinct_order_uuids(discovery.extract_order_links(list_pages.join(ids, "run_id", "left_semi"))),
                                      discovery.resolve_date_window(new))
        matched = stage(self.spark, discovery.match_detail_pages(capped, discovery.light_pages(captures)))
        items = F.transform("items", lambda i: F.struct(*[i[f].alias(f) for f in ITEM_FIELDS]))
        pages = extraction.parse_order_pages(matched, extraction.parsed_captures(captures)).withColumn("items", items)

        take = f"{self.root}/take={uuid.uuid4().hex}"
        # A run has no more pages than its cap, so each can be one file.
        pages.repartition("run_id").write.partitionBy("run_id").parquet(f"{take}/pages")
        parsed = self.spark.read.schema(PARTS["pages"]).parquet(f"{take}/pages")
        storage.write_parquet(discovery.quarantine_failed_pages(matched, parsed), f"{take}/quarantine")
        storage.write_parquet(matched, f"{take}/matched")
        storage.write_parquet(ids, f"{take}/runs")
        storage.write_marker(self.spark, take)
        return count


def default_store(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> PageStore:
    """The store in ``store_dir``; without it one that lasts as long as the application's work folder."""
    inputs = [tables.table_path(base_dir, n) for n in ("ingest_runs", "list_pages", "detail_pages")]
    tag = hashlib.sha1(f"{base_dir} {storage.fingerprint(spark, inputs)}".encode()).hexdigest()[:12] if not store_dir else ""
    return PageStore(spark, store_dir or f"{storage.work_root(spark)}/orderlake/page_store/{tag}")


def parsed_page_store(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Take in both deliveries of capture runs and return all parsed pages held.

    Name a shared ``store_dir`` to keep the pages for later applications.
    """
    store = default_store(spark, base_dir, store_dir)
    for runs, lists, details in (("ingest_runs", "list_pages", "detail_pages"), ("later_runs", "later_list_pages", "later_detail_pages")):
        store.take_in(*(tables.read_table(spark, base_dir, name) for name in (runs, lists, details)))
    return store.read("pages").select("run_id", *[c for c in store.read("pages").columns if c != "run_id"])
