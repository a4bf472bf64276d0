"""Bringing the stored tables up to date, sitting by sitting, and publishing the reports.

Exports and capture runs change the same tables, so what they leave depends on their
order: an order first met on a page is a stub that later export rows never complete.
:func:`sync_all` applies all that happened since its last sitting, in time order, to the tables
that the last sitting wrote.  A sitting is a folder ``sitting=<number>`` that counts
once it is marked as committed; a sitting that was cut short is done again.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators import feed as feed_ops
from orderlake.operators import ingest, merges, repairs, reports
from orderlake.plans.ingest import apply_stored_runs
from orderlake.plans.page_store import default_store
from orderlake.plans.setup import ensure_table
from orderlake.plans.staging import stage
from orderlake.sources import storage, tables

TABLES = {"orders": "stored_orders", "customers": "stored_customers", "items": "stored_items"}
#: Ids of the orders that a repair dropped; only sittings that repair the tables have this part.
REPAIRED = "dropped_doubles"


@dataclass
class Sittings:
    """The sittings under ``root``, oldest first."""

    spark: SparkSession
    root: str

    def done(self) -> list[str]:
        paths = [f"{self.root}/{d}" for d in sorted(storage.list_dirs(self.spark, self.root)) if d.startswith("sitting=")]
        return [p for p in paths if storage.committed(self.spark, p)]

    def table(self, base_dir: str, name: str) -> DataFrame:
        """``orders``, ``customers`` or ``items`` as the last sitting left it; before the first, the stored table."""
        done = self.done()
        if not done:
            return ensure_table(self.spark, base_dir, TABLES[name])
        return self.spark.read.schema(schemas.TABLE_SCHEMAS[TABLES[name]]).parquet(f"{done[-1]}/{name}")

    def history(self, name: str) -> DataFrame | None:
        """``counters``, ``feed_quarantine``, ``page_quarantine`` or ``applied`` of all sittings that applied something."""
        parts = [self.spark.read.parquet(f"{sitting}/{name}") for sitting in self.done() if storage.exists(self.spark, f"{sitting}/{name}")]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def add(self, parts: dict[str, DataFrame]) -> None:
        """Write the next sitting; it counts once all its parts are there."""
        sitting = f"{self.root}/sitting={len(self.done()):06d}"
        for name, table in parts.items():
            storage.write_parquet(table, f"{sitting}/{name}")
        storage.write_marker(self.spark, sitting)


def sittings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> Sittings:
    """The sittings in ``out_dir``; without it, in a folder that lasts as long as the application's work folder."""
    tag = hashlib.sha1(base_dir.encode()).hexdigest()[:12]
    return Sittings(spark, (out_dir or f"{storage.work_root(spark)}/orderlake/sync/{tag}").rstrip("/"))


def typed_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """All export rows, typed, with the reason why a row is rejected; written once for all that read them.

    Typing checks every amount and record, which takes far longer than reading the rows again.
    """
    return storage.derived_table(spark, "typed_exports", [tables.table_path(base_dir, "order_feed")],
                                 lambda: feed_ops.type_feed(tables.order_feed(spark, base_dir)))


def sync_all(spark: SparkSession, base_dir: str, out_dir: str | None = None, until: datetime | None = None,
             store_dir: str | None = None) -> DataFrame:
    """Apply every export row and capture run up to ``until`` that no earlier sitting applied; return the orders table.

    An export row happens when it is received, a run when it starts; at equal times rows
    come first, by file and line, then runs by id.  A run whose pages are delivered after a sitting
    that covered its start is applied by the next one.  A failing run stops nothing: its
    counters say so.  Each sitting writes the three tables, the counters of its runs, and the export
    rows and pages it set aside.  Without anything new no sitting is added.
    """
    past = sittings(spark, base_dir, out_dir)
    applied = past.history("applied")
    feed, runs = tables.order_feed(spark, base_dir), tables.ingest_runs(spark, base_dir)
    if until is not None:
        feed, runs = feed.filter(F.col("received_at") <= F.lit(until)), runs.filter(F.col("started_at") <= F.lit(until))
    if applied is not None:
        since = applied.agg(F.max("last_received")).first()[0]
        feed = feed.filter(F.col("received_at") > F.lit(since)) if since is not None else feed
        runs = runs.join(past.history("counters"), "run_id", "left_anti")
    runs = stage(spark, runs)
    last = feed.agg(F.max("received_at")).first()[0]
    if last is None and runs.isEmpty():
        return past.table(base_dir, "orders")

    store = default_store(spark, base_dir, store_dir)
    store.take_in(runs, tables.list_pages(spark, base_dir), tables.detail_pages(spark, base_dir))
    orders, customers, items = (past.table(base_dir, name) for name in TABLES)
    after_runs = apply_stored_runs(spark, (orders, customers, items), store, runs)
    if applied is None:
        typed = typed_exports(spark, base_dir)
        typed = typed if until is None else typed.filter(F.col("received_at") <= F.lit(until))
    else:
        typed = stage(spark, feed_ops.type_feed(feed))  # the new rows alone
    valid, rejects = feed_ops.split_typed(typed)
    fold = merges.fold_order_events(valid, ingest.order_stub_batch(after_runs["pages"], runs))
    result = {
        "orders": merges.apply_order_fold(orders, stage(spark, fold)),
        "customers": after_runs["customers"], "items": after_runs["items"], "counters": after_runs["counters"],
        "feed_quarantine": rejects.distinct(), "page_quarantine": after_runs["quarantine"],
        "applied": spark.createDataFrame([(last,)], "last_received timestamp"),
    }
    past.add(result)
    return past.table(base_dir, "orders")


def repair_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> Sittings:
    """Bring the tables up to date, then mend orders and items in a sitting of its own, from which later loads start.

    A sitting that is already mended is left as it is.  Without ``out_dir`` the work is kept apart
    from that of :func:`sync_all`, whose tables then stay as loading left them.
    """
    past = sittings(spark, base_dir, out_dir or f"{sittings(spark, base_dir).root}-repaired")
    sync_all(spark, base_dir, past.root)
    if past.done() and storage.exists(spark, f"{past.done()[-1]}/{REPAIRED}"):
        return past
    exports, _ = feed_ops.split_typed(typed_exports(spark, base_dir))
    before, customers, items = (past.table(base_dir, name) for name in TABLES)
    orders = stage(spark, repairs.repair_orders(before, exports))
    dropped = before.join(orders.select("order_id"), "order_id", "left_anti").select("order_id")
    past.add({"orders": orders, "customers": customers, "items": repairs.repair_item_orders(items, orders), REPAIRED: dropped})
    return past


def repair_orders(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The orders table with the gaps that loading leaves filled from the export, and without doubles."""
    return repair_tables(spark, base_dir, out_dir).table(base_dir, "orders")


def repair_item_orders(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The items table with items of missing or unknown order number tied to their order."""
    return repair_tables(spark, base_dir, out_dir).table(base_dir, "items")


#: What the control totals of a report add up, and its latest date.
CONTROLS = {
    "orders_enriched": ("gross_sales", "order_date"),
    "daily_summary": ("gross_revenue", "order_date"),
    "product_sales": ("total_revenue", "last_sold"),
}


def publish_reports(spark: SparkSession, base_dir: str, out_dir: str | None = None, database: str = "default") -> DataFrame:
    """Publish the three reports over the synced tables in ``database``; return their control totals.

    They become tables of the catalog, with their files under the database's folder in the shared
    warehouse: sessions with the same catalog read them by name, others as Parquet from the folder of that
    name.  Each report is computed first and then replaced as a whole.  The totals are those of the published tables.
    """
    sync_all(spark, base_dir, out_dir)
    past = sittings(spark, base_dir, out_dir)
    orders, customers, items = (past.table(base_dir, name) for name in TABLES)
    made = {
        "orders_enriched": reports.orders_enriched(orders, customers),
        "daily_summary": reports.daily_summary(orders),
        "product_sales": reports.product_sales(items, orders),
    }
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    folder = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    totals = []
    for name, report in made.items():
        # A path of its own, so that a session with an empty catalog can replace what another one published.
        stage(spark, report).write.mode("overwrite").format("parquet").option("path", f"{folder}/{name}").saveAsTable(f"`{database}`.`{name}`")
        amount, date = CONTROLS[name]
        totals.append(spark.table(f"`{database}`.`{name}`").agg(
            F.lit(name).alias("report"), F.count(F.lit(1)).alias("row_count"), F.sum(amount).cast("decimal(30,2)").alias("total"), F.max(date).alias("last_date")))
    return reduce(DataFrame.unionByName, totals)
