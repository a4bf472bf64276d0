"""Data-quality checks across the stored tables, the export and the pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.feed import ARRIVAL_ORDER
from orderlake.operators.merges import ORDER_FROZEN

# Reference SQL (DuckDB dialect) for the checks that SQL states directly.
ORPHAN_ITEMS_SQL = """
SELECT i.order_uuid, i.order_id, i.product_name, i.qty,
       CASE WHEN i.order_id IS NULL THEN 'no order_id' ELSE 'unknown order' END AS reason
FROM stored_items i
WHERE i.order_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM stored_orders o WHERE o.order_id = i.order_id)
"""


def orphan_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Stored items with no order_id, or whose order_id matches no stored order."""
    keys = orders.select("order_id").filter(F.col("order_id").isNotNull()).distinct() \
        .withColumn("_known", F.lit(True))
    return (items.select("order_uuid", "order_id", "product_name", "qty")
            .join(keys, "order_id", "left")
            .filter(F.col("_known").isNull())
            .select("order_uuid", "order_id", "product_name", "qty",
                    F.when(F.col("order_id").isNull(), "no order_id")
                    .otherwise("unknown order").alias("reason")))


def is_stub(orders: DataFrame):
    return (F.col("order_datetime").isNull() & F.col("order_date").isNull()
            & F.col("status").isNull() & F.col("store_name").isNull())


def stub_orders(orders: DataFrame, valid_feed: DataFrame) -> DataFrame:
    """Orders holding only ids, and how many valid export rows carry their order_id."""
    counts = valid_feed.groupBy("order_id").agg(F.count(F.lit(1)).alias("feed_rows"))
    return (orders.filter(is_stub(orders)).select("order_id", "order_uuid")
            .join(counts, "order_id", "left")
            .select("order_id", "order_uuid", F.col("feed_rows").isNotNull().alias("in_feed"),
                    F.coalesce("feed_rows", F.lit(0)).cast("long").alias("feed_rows")))


def frozen_column_drift(orders: DataFrame, valid_feed: DataFrame) -> DataFrame:
    """How often stored orders disagree with their newest export row in the columns that loading never updates.

    One row per column: orders ``compared``, where only the export has a value (``unfilled``), where
    both have different ones (``differing``) and where only the stored order has one (``withdrawn``).
    All columns are counted in one pass.
    """
    newest = (valid_feed.groupBy("order_id")
              .agg(F.max(F.struct(*ARRIVAL_ORDER, *[F.col(c).alias(f"new_{c}") for c in ORDER_FROZEN])).alias("feed")).select("order_id", "feed.*"))
    pairs = orders.join(newest, "order_id")
    counts = [F.struct(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("compared"),
                       F.count_if(F.col(c).isNull() & F.col(f"new_{c}").isNotNull()).alias("unfilled"),
                       F.count_if(F.col(c) != F.col(f"new_{c}")).alias("differing"),
                       F.count_if(F.col(c).isNotNull() & F.col(f"new_{c}").isNull()).alias("withdrawn")) for c in ORDER_FROZEN]
    return pairs.agg(F.array(*counts).alias("columns")).select(F.inline("columns"))


def uuid_order_conflicts(parsed_pages: DataFrame) -> DataFrame:
    """UUIDs seen with several order numbers, and order numbers seen under several UUIDs."""
    rows = parsed_pages.filter(F.col("order_id").isNotNull()) \
        .select("run_id", "order_uuid", "order_id").distinct()

    def side(kind, key, partner):
        return (rows.groupBy(key)
                .agg(F.count_distinct(partner).alias("variants"),
                     F.count_distinct("run_id").alias("runs"))
                .filter(F.col("variants") >= 2)
                .select(F.lit(kind).alias("kind"), F.col(key).alias("conflict_value"),
                        "variants", "runs"))

    return side("uuid", "order_uuid", "order_id").unionByName(
        side("order_id", "order_id", "order_uuid"))


def reconcile_item_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose item total or quantity disagrees with their line items."""
    sums = (items.filter(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.coalesce(F.sum("item_total"), F.lit(0).cast("decimal(20,2)"))
                 .cast("decimal(20,2)").alias("item_sum"),
                 F.sum("qty").cast("long").alias("unit_sum")))
    j = orders.select("order_id", "order_items_total", "item_quantity").join(sums, "order_id")
    differs = (F.col("order_items_total").isNull()
               | (F.col("order_items_total") != F.col("item_sum"))
               | F.col("item_quantity").isNull()
               | ~F.col("item_quantity").cast("long").eqNullSafe(F.col("unit_sum")))
    return j.filter(differs).select(
        "order_id", "order_items_total", "item_sum", "item_quantity", "unit_sum",
        (F.col("order_items_total") - F.col("item_sum")).cast("decimal(21,2)")
        .alias("total_diff"))


def order_page_coverage(orders: DataFrame, parsed_pages: DataFrame) -> DataFrame:
    """Per store and month, loaded orders with and without a parsed page."""
    paged = parsed_pages.filter(F.col("order_id").isNotNull()).select("order_id").distinct() \
        .withColumn("_paged", F.lit(True))
    return (orders.select("order_id", "store_name",
                          F.trunc("order_date", "month").alias("order_month"))
            .join(paged, "order_id", "left")
            .groupBy("store_name", "order_month")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count("_paged").alias("with_page"))
            .withColumn("without_page", F.col("orders") - F.col("with_page")))
