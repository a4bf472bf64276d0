"""Reports over a few rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orderlake import schemas
from orderlake.operators import analytics, discovery, feed, quality, reports
from tests.conftest import assert_same_rows, norm

FIFTH, SIXTH = dt.date(2026, 1, 5), dt.date(2026, 1, 6)  # a Monday and a Tuesday


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)


def table(spark, schema, names: str, *rows):
    """Rows of the named columns; all other columns of ``schema`` are null, and numbers become amounts where those are."""
    kinds = {f.name: f.dataType for f in schema}
    exact = lambda name, v: Decimal(str(v)) if v is not None and kinds[name] == schemas.MONEY else v
    found = [{n: exact(n, v) for n, v in zip(names.split(), row, strict=True)} for row in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in found], schema)


def check(found, *expected):
    assert_same_rows([tuple(r) for r in found.collect()], list(expected))


@pytest.fixture(scope="module")
def orders(spark):
    return table(spark, schemas.ORDERS,
                 "order_id order_date store_name status customer_id gross_sales order_items_total excise_tax sales_tax discount_total payment_type discount_code order_datetime",
                 ("o1", FIFTH, "A", "Complete", "c1", 100, 90, 5, 5, 10, "cash", "TEN", at(5, 14)),
                 ("o2", FIFTH, "A", "Complete", None, 50, 50, 2, None, 0, "card", None, at(5, 14)),
                 ("o3", FIFTH, "A", "Canceled", "c1", 70, 70, 1, 1, 5, "cash", "TEN", at(5, 15)),
                 ("o4", None, "B", "Complete", "c2", None, None, None, None, None, None, "TEN", None),
                 ("o5", SIXTH, "A", "Complete", "c1", 30, None, 1, 1, None, "cash", None, at(6, 14)),
                 ("o6", SIXTH, "A", "complete", "c1", 999, None, 1, 1, None, "cash", None, None))


@pytest.fixture(scope="module")
def items(spark):
    return table(spark, schemas.ITEMS, "order_uuid order_id product_name brand category weight unit_price qty item_total synced_at",
                 ("u1", "o1", "Tea", "X", "drink", "1g", 10, 2, 20, at(7)),
                 ("u5", "o5", "Tea", "X", "drink", "1g", 12, 1, 12, at(8)),
                 ("u5", "o5", "Tea", "Y", "cup", None, None, 1, None, at(9)),
                 ("u9", "o9", "Pipe", None, None, None, None, None, None, at(7)),
                 ("u8", None, None, "X", None, None, 1, 1, 1, at(7)))


def test_orders_enriched(spark, orders):
    customers = table(spark, schemas.CUSTOMERS, "customer_id email phone", ("c1", "a@example.com", "555"), ("c3", "b@example.com", None))
    found = reports.orders_enriched(orders, customers).select("order_id", "email", "phone").collect()
    known = ("a@example.com", "555")
    assert [tuple(r) for r in found] == [("o4", None, None), ("o5", *known), ("o6", *known), ("o1", *known), ("o2", None, None), ("o3", *known)]


def test_daily_summary_and_its_parts(orders):
    expected = [(None, "B", 1, None, None, None, None, None),
                (SIXTH, "A", 1, 30, None, 2, None, 30.0),
                (FIFTH, "A", 2, 150, 140, 10, 10, 75.0)]
    whole = reports.daily_summary(orders)
    assert [tuple(norm(v) for v in r) for r in whole.collect()] == [tuple(norm(v) for v in r) for r in expected]

    # Parts of any split add up, and orders can be taken out again.
    early, late = orders.filter("order_id < 'o2'"), orders.filter("order_id >= 'o2'")
    parts = reports.combine_daily_parts(reports.daily_parts(early), reports.daily_parts(late))
    added = reports.daily_summary_of_parts(parts)
    assert added.collect() == whole.collect() and added.dtypes == whole.dtypes
    less = reports.combine_daily_parts(parts, reports.daily_parts(late, sign=-1))
    assert reports.daily_summary_of_parts(less).collect() == reports.daily_summary(early).collect()


def test_product_reports(orders, items):
    found = reports.product_sales(items, orders)
    check(found, ("Tea", "X", "drink", "1g", 2, 3, 32, 11.0, FIFTH, SIXTH), ("Tea", "Y", "cup", None, 1, 1, None, None, SIXTH, SIXTH),
          ("Pipe", None, None, None, 1, None, None, None, None, None), (None, "X", None, None, 0, 1, 1, 1.0, None, None))
    assert [norm(r["total_revenue"]) for r in found.collect()] == [None, None, 32.0, 1.0]
    check(quality.orphan_items(items, orders), ("u9", "o9", "Pipe", None, "unknown order"), ("u8", None, None, 1, "no order_id"))
    check(analytics.brand_sales(items), ("X", 4, 33, 3, 1), ("Y", 1, None, 1, 1), (None, None, None, 1, 1))
    dimension = analytics.product_dimension(items).drop("first_synced", "last_synced")
    check(dimension, ("Tea", "X", "drink", "1g", 3), ("Pipe", None, None, None, 1))


def test_equally_frequent_values_of_a_product(spark):
    rows = table(spark, schemas.ITEMS, "product_name brand", ("Tea", "Y"), ("Tea", "X"))
    assert analytics.product_dimension(rows).first()["brand"] == "X"


def test_order_profiles(spark, orders):
    check(analytics.payment_type_mix(orders), ("A", "cash", 2, 130, 2 / 3), ("A", "card", 1, 50, 1 / 3), ("B", None, 1, None, 1.0))
    check(analytics.discount_code_usage(orders), ("TEN", 3, 15, 2, FIFTH, FIFTH))
    check(analytics.hourly_order_profile(orders), ("A", 1, 14, 2, 2), ("A", 1, 15, 1, 0), ("A", 2, 14, 1, 1))
    states = table(spark, schemas.ORDERS, "store_name status fulfillment_status fulfillment_status_reason",
                   ("A", "Complete", "done", None), ("A", "Complete", "done", "late"), ("A", "Complete", None, None))
    check(analytics.fulfillment_status_summary(states), ("A", "Complete", "done", None, 2, 1), ("A", "Complete", None, None, 1, 0))


def test_orders_in_date_windows(spark, orders):
    windows = spark.createDataFrame([(1, FIFTH, FIFTH), (2, FIFTH, SIXTH), (3, SIXTH, FIFTH), (4, None, SIXTH)], "run_id long, window_start date, window_end date")
    found = analytics.filter_date_window(orders, windows).select("run_id", "order_id")
    check(found, *[(1, o) for o in ("o1", "o2", "o3")], *[(2, o) for o in ("o1", "o2", "o3", "o5", "o6")])


def test_export_profiles(spark):
    names = "feed_file line_no received_at order_id status"
    rows = table(spark, schemas.FEED_TEXT, names,
                 ("a", 1, at(5), "1", "New"), ("a", 1, at(5), "1", "New"), ("a", 2, at(5), "1", "New"), ("b", 1, at(9), "2", None), ("b", 1, at(9), "2", ""), ("c", 1, at(7), "3", "New"))
    check(feed.feed_duplicate_rows(rows), ("a", 1, "1", 2))
    check(feed.late_feed_rows(rows), ("b", 1, "2", at(9), at(7)))


def test_status_versions_across_days(spark):
    """Days may begin with the status that the last one ended with, or change nothing at all."""
    states = [(5, 1, "New"), (5, 2, "New"), (5, 3, "Packed"), (6, 1, "Packed"), (7, 1, "Packed"), (7, 2, "Complete"), (8, 1, None), (9, 1, None), (9, 2, "New")]
    rows = table(spark, schemas.FEED_TYPED, "feed_file line_no received_at order_id status", *[("a", n, at(day, hour), "", s) for n, (day, hour, s) in enumerate(states)],
                 ("a", 99, at(5), "7", "New"))
    check(feed.order_status_history(rows), ("", 1, "New", at(5, 1), at(5, 3), False), ("", 2, "Packed", at(5, 3), at(7, 2), False),
          ("", 3, "Complete", at(7, 2), at(8, 1), False), ("", 4, None, at(8, 1), at(9, 2), False), ("", 5, "New", at(9, 2), None, True), ("7", 1, "New", at(5), None, True))
    check(feed.order_status_transitions(rows), ("New", "Packed", 1, 1), ("Packed", "Complete", 1, 1), ("Complete", None, 1, 1), (None, "New", 1, 1))


def test_pages_captured_by_several_runs(spark):
    pages = table(spark, schemas.DETAIL_PAGES, "capture_id run_id order_uuid captured_at html",
                  (1, 1, "u", at(5), "x"), (2, 2, "u", at(6), "x"), (2, 2, "u", at(6), "x"), (3, 3, "u", at(7), None), (4, 1, "v", at(5), "x"), (5, 1, "v", at(6), "x"))
    check(discovery.recapture_counts(pages), ("u", 2, 2, at(5), at(6)))


def test_capture_coverage(spark):
    runs = table(spark, schemas.INGEST_RUNS, "run_id", (1,), (2,))
    lists = table(spark, schemas.LIST_PAGES, "run_id page_num", (1, 1), (1, 2))
    uuids = spark.createDataFrame([(1, "u"), (1, "v"), (1, "w"), (1, "x")], "run_id long, order_uuid string")
    capped = uuids.filter("order_uuid < 'x'")
    matched = spark.createDataFrame([(1, "u", "ok"), (1, "v", "missing"), (1, "w", "failed")], "run_id long, order_uuid string, status string")
    details = table(spark, schemas.DETAIL_PAGES, "capture_id run_id order_uuid", (1, 1, "u"), (1, 1, "u"), (2, 1, "w"), (3, 1, "x"), (4, 1, "z"))
    check(discovery.capture_coverage(runs, lists, uuids, capped, matched, details), (1, 2, 4, 3, 1, 1, 1, 2, 1), (2, *[0] * 8))
