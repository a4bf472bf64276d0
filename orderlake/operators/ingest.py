"""Applying capture runs to the stored tables, set-based.

A capture run discovers and caps its order pages, parses them and merges, in
discovery order, each page's order stub, its customer (only when not yet known)
and its line items.  Applying runs one after another is a sequence of keyed
upserts, and every upsert here is a fold in arrival order, so any number of
runs collapses into **one** fold per table ordered by
``(run started_at, run_id, discovery_rank[, item_pos])``.

The only coupling between runs is the known-customer rule: a run writes a
customer only if no stored row for that id has an email yet.  Because contact
merges never erase an email, a customer is written by every run that sights
it (first sighting within the run) until, and including, the first written
sighting that carries an email -- a per-customer running count over its runs,
bounded by the number of runs, never a scan of a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators import merges

RUN_ORDER = ["started_at", "run_id"]

# Reference SQL (DuckDB dialect) of the known-customer set.
KNOWN_CUSTOMERS_SQL = "SELECT customer_id FROM stored_customers WHERE email IS NOT NULL"


def known_customers(customers: DataFrame) -> DataFrame:
    """Ids whose stored email is not NULL ('' counts as an email)."""
    return customers.filter(F.col("email").isNotNull()).select("customer_id")


def first_sightings(parsed_pages: DataFrame, runs: DataFrame,
                    customers: DataFrame) -> DataFrame:
    """Per run, the first page of each not-yet-known customer id in discovery order."""
    cand = parsed_pages.filter(F.length("customer_id") > 0)
    firsts = (cand.groupBy("run_id", "customer_id")
              .agg(F.min_by(F.struct("discovery_rank", "customer_name", "phone", "email",
                                     "order_uuid"), F.col("discovery_rank")).alias("f"))
              .select("run_id", "customer_id", "f.*"))
    return (firsts.join(known_customers(customers), "customer_id", "left_anti")
            .join(runs.select(*RUN_ORDER), "run_id"))


def written_customers(sightings: DataFrame, cumulative: bool) -> DataFrame:
    """Sightings a run actually writes.

    ``cumulative``: runs apply in order, so a sighting is written only while no
    earlier written sighting of that customer carried an email.  Otherwise each
    run is evaluated alone against the given table.
    """
    if not cumulative:
        return sightings
    w = Window.partitionBy("customer_id").orderBy(*RUN_ORDER) \
        .rowsBetween(Window.unboundedPreceding, -1)
    return (sightings.withColumn("_prior_emails", F.coalesce(F.count("email").over(w), F.lit(0)))
            .filter(F.col("_prior_emails") == 0).drop("_prior_emails"))


def run_counters(runs: DataFrame, parsed_pages: DataFrame, matched: DataFrame,
                 written: DataFrame) -> DataFrame:
    """orders, customers, items, skipped, errors and the error gate of every run.

    Every capped page that gave no parsed record -- missing, not loaded or not
    parsable -- is an error.
    """
    pages = parsed_pages.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("item_count").alias("items"))
    tried = matched.groupBy("run_id").agg(F.count(F.lit(1)).alias("tried"))
    cust = written.groupBy("run_id").agg(F.count(F.lit(1)).alias("customers"))

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    out = (runs.select("run_id").join(pages, "run_id", "left").join(tried, "run_id", "left")
           .join(cust, "run_id", "left")
           .select("run_id", z("orders").alias("orders"), z("customers").alias("customers"),
                   z("items").alias("items"), (z("tried") - z("orders")).alias("errors")))
    return out.select("run_id", "orders", "customers", "items",
                      (F.col("orders") - F.col("customers")).alias("skipped"), "errors",
                      (2 * F.col("errors") > F.col("orders")).alias("failed"))


def order_stub_batch(parsed_pages: DataFrame, runs: DataFrame) -> DataFrame:
    return (parsed_pages.join(runs.select(*RUN_ORDER), "run_id")
            .select("order_id", "order_uuid", F.col("started_at").alias("run_ts"),
                    "started_at", "run_id", "discovery_rank"))


def item_batch(parsed_pages: DataFrame, runs: DataFrame) -> DataFrame:
    rows = (parsed_pages.join(runs.select(*RUN_ORDER), "run_id")
            .select("run_id", "started_at", "discovery_rank", "order_uuid", "order_id",
                    F.explode("items").alias("i")))
    return rows.select(
        "order_uuid", "order_id",
        *[F.col(f"i.{c}").alias(c) for c in
          ("product_name", "brand", "category", "weight", "unit_price", "qty", "item_total")],
        F.col("started_at").alias("run_ts"), "started_at", "run_id", "discovery_rank",
        F.col("i.item_pos").alias("item_pos"))


def customer_batch(written: DataFrame) -> DataFrame:
    return written.select("customer_id", "customer_name", "email", "phone",
                          F.col("started_at").alias("run_ts"), "started_at", "run_id",
                          "discovery_rank")


def apply_runs(orders: DataFrame, customers: DataFrame, items: DataFrame,
               runs: DataFrame, parsed_pages: DataFrame, matched: DataFrame,
               cumulative: bool = True) -> dict[str, DataFrame]:
    """The tables after applying ``runs`` in run order, and each run's counters."""
    written = written_customers(first_sightings(parsed_pages, runs, customers), cumulative)
    seq = ("started_at", "run_id", "discovery_rank")
    return {
        "orders": merges.upsert_order_uuid(orders, order_stub_batch(parsed_pages, runs), seq),
        "customers": merges.upsert_customers(customers, customer_batch(written), seq),
        "items": merges.upsert_order_items(items, item_batch(parsed_pages, runs),
                                           seq + ("item_pos",)),
        "counters": run_counters(runs, parsed_pages, matched, written),
        "written_customers": written,
    }
