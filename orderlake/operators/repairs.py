"""Mending what loading leaves undone in the orders and items tables.

An order first met on a captured page is a stub: later export rows never give it a
date, store or customer, so revenue reports miss it.  Pages also show some order
numbers with leading zeros, which makes a second order of one that the export
names without them, and leaves line items without an order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.feed import ARRIVAL_ORDER
from orderlake.operators.merges import ORDER_FROZEN, gathered

#: Columns that are all empty in an order known by its ids alone.
STUB_COLUMNS = ["order_datetime", "order_date", "status", "store_name"]


def _unpadded(order_id: str):
    """The order number without its leading zeros; NULL unless zeros and then a digit from 1 to 9 begin it."""
    return F.when(F.col(order_id).rlike("^0+[1-9]"), F.regexp_replace(order_id, "^0+", ""))


def complete_orders_from_export(orders: DataFrame, exports: DataFrame) -> DataFrame:
    """Fill each NULL in the columns that loading never updates with the order's first exported value.

    ``exports`` are typed export rows.  Each column is filled on its own; '' is a value and stays.
    """
    arrival = F.struct(*ARRIVAL_ORDER)
    first = gathered(exports, "order_id").groupBy("order_id").agg(*[F.min_by(c, F.when(F.col(c).isNotNull(), arrival)).alias(f"first_{c}") for c in ORDER_FROZEN])
    return (orders.join(first, "order_id", "left")
            .withColumns({c: F.coalesce(c, f"first_{c}") for c in ORDER_FROZEN}).select(orders.columns))


def drop_padded_doubles(orders: DataFrame) -> DataFrame:
    """Drop stubs whose number is that of another order behind leading zeros.

    An order without a page UUID takes the smallest one of its doubles.
    """
    stub = F.lit(True)
    for c in STUB_COLUMNS:
        stub = stub & F.col(c).isNull()
    doubles = (orders.filter(stub).select(F.col("order_id").alias("double_id"), F.col("order_uuid").alias("double_uuid"), _unpadded("order_id").alias("order_id"))
               .filter(F.col("order_id").isNotNull()).join(orders.select("order_id"), "order_id", "left_semi"))
    uuids = doubles.groupBy("order_id").agg(F.min("double_uuid").alias("double_uuid"))
    return (orders.join(doubles.select(F.col("double_id").alias("order_id")), "order_id", "left_anti")
            .join(uuids, "order_id", "left").withColumn("order_uuid", F.coalesce("order_uuid", "double_uuid")).select(orders.columns))


def repair_orders(orders: DataFrame, exports: DataFrame) -> DataFrame:
    """Orders completed from the export and without doubles.  Repairing the result again changes nothing."""
    return drop_padded_doubles(complete_orders_from_export(orders, exports))


def repair_item_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Tie items whose order number is missing or unknown to an order.

    The number without leading zeros counts first, then the page UUID where exactly one
    order has it.  Items that neither ties to an order stay as they are, repeated rows too.  Only the
    different pairs of number and UUID without an order are looked up, few beside the items.
    """
    known = orders.select("order_id")
    loose = items.select("order_id", "order_uuid").distinct().join(known, "order_id", "left_anti")
    by_number = known.select(F.col("order_id").alias("by_number"))
    by_uuid = (orders.filter(F.col("order_uuid").isNotNull()).groupBy("order_uuid")
               .agg(F.min("order_id").alias("by_uuid"), F.count(F.lit(1)).alias("sharing")).filter("sharing = 1").drop("sharing"))
    tied = (loose.withColumn("unpadded", _unpadded("order_id")).join(by_number, F.col("unpadded") == F.col("by_number"), "left")
            .join(by_uuid, "order_uuid", "left")
            .select(F.col("order_id").alias("old_id"), F.col("order_uuid").alias("old_uuid"), F.coalesce("by_number", "by_uuid").alias("new_id"))
            .filter(F.col("new_id").isNotNull()))
    same = F.col("order_id").eqNullSafe(F.col("old_id")) & F.col("order_uuid").eqNullSafe(F.col("old_uuid"))
    return items.join(tied, same, "left").withColumn("order_id", F.coalesce("new_id", "order_id")).select(items.columns)
