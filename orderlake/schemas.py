"""Explicit schemas of the stored tables, the page tables and the order export.

Every table is read with one of these schemas rather than an inferred one, so
a drifting file fails loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)

MONEY = DecimalType(10, 2)

# Order columns in table order; the export carries the same 29 without synced_at.
ORDER_FIELDS = [
    ("order_id", StringType()), ("order_uuid", StringType()),
    ("order_datetime", TimestampType()), ("order_date", DateType()),
    ("status", StringType()), ("order_type", StringType()), ("source", StringType()),
    ("store_name", StringType()), ("listing_name", StringType()),
    ("customer_id", StringType()), ("customer_name", StringType()),
    ("item_quantity", IntegerType()), ("order_items_total", MONEY),
    ("excise_tax", MONEY), ("sales_tax", MONEY), ("service_fee", MONEY),
    ("delivery_fee", MONEY), ("discount_total", MONEY), ("gross_sales", MONEY),
    ("payment_type", StringType()), ("discount_code", StringType()),
    ("customer_notes", StringType()), ("last_order_note", StringType()),
    ("last_delivery_note", StringType()), ("fulfillment_status", StringType()),
    ("fulfillment_status_reason", StringType()), ("dispatch_status", StringType()),
    ("dispatch_status_reason", StringType()), ("raw_data", StringType()),
]
ORDER_COLUMNS = [n for n, _ in ORDER_FIELDS]
ORDER_MONEY_COLUMNS = [n for n, t in ORDER_FIELDS if t == MONEY]


def _struct(fields, nullable=True):
    return StructType([StructField(n, t, nullable) for n, t in fields])


ORDERS = _struct(ORDER_FIELDS + [("synced_at", TimestampType())])
CUSTOMERS = _struct([
    ("customer_id", StringType()), ("customer_name", StringType()),
    ("email", StringType()), ("phone", StringType()), ("synced_at", TimestampType()),
])
ITEMS = _struct([
    ("order_uuid", StringType()), ("order_id", StringType()),
    ("product_name", StringType()), ("brand", StringType()), ("category", StringType()),
    ("weight", StringType()), ("unit_price", MONEY), ("qty", IntegerType()),
    ("item_total", MONEY), ("synced_at", TimestampType()),
])
CUSTOMER_COLUMNS = CUSTOMERS.fieldNames()
ITEM_COLUMNS = ITEMS.fieldNames()

INGEST_RUNS = _struct([
    ("run_id", LongType()), ("started_at", TimestampType()),
    ("start_date", StringType()), ("end_date", StringType()),
    ("days_back", IntegerType()), ("max_orders", IntegerType()),
])
LIST_PAGES = _struct([
    ("page_id", LongType()), ("run_id", LongType()), ("page_num", IntegerType()),
    ("captured_at", TimestampType()), ("html", StringType()),
])
DETAIL_PAGES = _struct([
    ("capture_id", LongType()), ("run_id", LongType()), ("order_uuid", StringType()),
    ("captured_at", TimestampType()), ("html", StringType()),
])
# The export as delivered: every order value is text.
FEED_TEXT = _struct(
    [("feed_file", StringType()), ("line_no", IntegerType()), ("received_at", TimestampType())]
    + [(n, StringType()) for n in ORDER_COLUMNS]
)
# Exports delivered as CSV files, one file a row.
EXPORT_FILES = _struct([
    ("file_id", LongType()), ("file_name", StringType()), ("received_at", TimestampType()),
    ("content", StringType()),
])
FEED_TYPED = _struct(
    [("feed_file", StringType()), ("line_no", IntegerType()), ("received_at", TimestampType())]
    + ORDER_FIELDS
)
QUARANTINE = _struct([
    ("feed_file", StringType()), ("line_no", IntegerType()), ("reason", StringType()),
])
RUN_COUNTERS = _struct([
    ("run_id", LongType()), ("orders", LongType()), ("customers", LongType()),
    ("items", LongType()), ("skipped", LongType()), ("errors", LongType()),
    ("failed", BooleanType()),
])

TABLE_SCHEMAS = {
    "stored_orders": ORDERS,
    "stored_customers": CUSTOMERS,
    "stored_items": ITEMS,
    "ingest_runs": INGEST_RUNS,
    "list_pages": LIST_PAGES,
    "detail_pages": DETAIL_PAGES,
    "later_runs": INGEST_RUNS,
    "later_list_pages": LIST_PAGES,
    "later_detail_pages": DETAIL_PAGES,
    "order_feed": FEED_TEXT,
    "export_files": EXPORT_FILES,
}
