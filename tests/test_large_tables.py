"""How joins and repeated steps treat tables that grow with the business."""

from __future__ import annotations

import datetime as dt

from orderlake.operators import analytics, customers, discovery, modeling
from orderlake.sources import storage

ORDERS = "order_id string, order_uuid string, order_date date, store_name string, customer_id string, status string, fulfillment_status string, gross_sales decimal(12,2)"


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def _saved(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}")
    return spark.read.parquet(f"{folder}/{name}")


def _tables(spark, scratch):
    day = dt.date(2026, 3, 2)
    orders = _saved(spark, scratch, "orders", [(str(k), f"u{k}", day + dt.timedelta(k % 9), "North", f"c{k % 4}", "Complete", "fulfilled", None) for k in range(40)], ORDERS)
    people = _saved(spark, scratch, "customers", [(f"c{k}", f"Name {k}", None, None, dt.datetime(2026, 3, 1)) for k in range(4)],
                    "customer_id string, customer_name string, email string, phone string, synced_at timestamp")
    groups = _saved(spark, scratch, "groups", [(f"c{k}", "c0", 4) for k in range(4)], "customer_id string, group_id string, group_size long")
    return orders, people, groups


def test_customer_tables_are_not_broadcast(spark, scratch, capsys):
    orders, people, groups = _tables(spark, scratch)
    master = customers.customer_master(groups, people, orders)
    assert "Broadcast" not in _plan(master, capsys)
    assert "Broadcast" not in _plan(customers.overdue_customers(master, groups, orders), capsys)
    assert [r["customer_ids"] for r in master.collect()] == [4]


def test_written_steps_broadcast_small_tables_only(spark):
    before = spark.conf.get(storage.BROADCAST_LIMIT)
    for own, inside in (("10MB", str(storage.SMALL_TABLE)), ("256k", "256k"), ("-1", "-1")):
        spark.conf.set(storage.BROADCAST_LIMIT, own)
        try:
            with storage.small_broadcasts(spark):
                assert spark.conf.get(storage.BROADCAST_LIMIT) == inside
            assert spark.conf.get(storage.BROADCAST_LIMIT) == own
        finally:
            spark.conf.set(storage.BROADCAST_LIMIT, before)


def test_features_are_computed_once_for_segments(spark, scratch, capsys):
    orders, _, _ = _tables(spark, scratch)
    items = _saved(spark, scratch, "items", [(str(k), f"kind {k % 3}", 1 + k % 5) for k in range(40)], "order_id string, category string, qty int")
    found = modeling.customer_segments(orders, items, k=2)
    assert "Aggregate" not in _plan(found, capsys) and found.count() == 4


def test_missing_pages_are_told_without_shuffling_orders_by_run(spark, scratch, capsys):
    day = dt.date(2026, 3, 2)
    orders = _saved(spark, scratch, "orders", [("1", "a", day, "N"), ("2", None, day, "N"), ("2", None, day, "N"), (None, "c", day, "N"), ("4", "d", None, "N"), ("5", "e", day, "N")],
                    "order_id string, order_uuid string, order_date date, store_name string")
    pages = _saved(spark, scratch, "pages", [("b", "2")], "order_uuid string, order_id string")
    capped = _saved(spark, scratch, "capped", [(1, "a"), (1, "c"), (2, "b")], "run_id long, order_uuid string")
    windows = _saved(spark, scratch, "windows", [(k, day, day + dt.timedelta(1), 2) for k in (1, 2, 3)], "run_id long, window_start date, window_end date, cap int")
    reached = discovery.with_reaching_runs(orders, pages, capped)
    found = discovery.orders_missing_pages(analytics.filter_date_window(reached, windows, "reached_by"), capped, windows)
    assert "LeftAnti" not in _plan(found, capsys)
    rows = sorted((r["run_id"], r["order_id"] or "", r["at_cap"]) for r in found.collect())
    assert rows == [(1, "", True), (1, "2", True), (1, "2", True), (1, "5", True), (2, "", False), (2, "1", False), (2, "5", False),
                    (3, "", False), (3, "1", False), (3, "2", False), (3, "2", False), (3, "5", False)]
