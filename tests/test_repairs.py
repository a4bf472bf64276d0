"""Repaired tables, restated revenue, overdue customers and leaking date filters, against plain Python."""

from __future__ import annotations

import datetime as dt
import re
import statistics
from collections import defaultdict

import pytest

from orderlake import schemas
from orderlake.operators import customers as customer_ops
from orderlake.operators import discovery, repairs
from orderlake.plans import feed, ingest, page_store, reports, sync
from orderlake.sources import tables
from tests.conftest import assert_same_rows

UPDATED = {"order_id", "order_uuid", "status", "fulfillment_status", "fulfillment_status_reason", "gross_sales", "discount_total", "raw_data"}


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(params=["sf0001", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


def _in_arrival_order(rows):
    return sorted(rows, key=lambda r: (r["received_at"], r["feed_file"], r["line_no"]))


def _repaired_orders(orders, exports):
    orders = {o["order_id"]: dict(o) for o in orders}
    for row in _in_arrival_order(exports):
        for c in schemas.ORDER_COLUMNS:
            if row["order_id"] in orders and c not in UPDATED and orders[row["order_id"]][c] is None:
                orders[row["order_id"]][c] = row[c]
    doubles = defaultdict(list)
    for key, o in orders.items():
        plain = key.lstrip("0")
        if all(o[c] is None for c in ("order_datetime", "order_date", "status", "store_name")) and plain != key and re.match("[1-9]", plain) and plain in orders:
            doubles[plain].append(o)
    for plain, own in doubles.items():
        if orders[plain]["order_uuid"] is None:
            orders[plain]["order_uuid"] = min((o["order_uuid"] for o in own if o["order_uuid"] is not None), default=None)
    dropped = {o["order_id"] for own in doubles.values() for o in own}
    return {key: o for key, o in orders.items() if key not in dropped}


def _repaired_item(item, orders, by_uuid):
    key = item["order_id"]
    if key in orders:
        return key
    if key and key[0] == "0" and re.match("[1-9]", key.lstrip("0")) and key.lstrip("0") in orders:
        return key.lstrip("0")
    return by_uuid[item["order_uuid"]][0] if len(by_uuid[item["order_uuid"]]) == 1 else key


def test_repaired_tables(spark, base, scratch):
    before = [r.asDict() for r in sync.sync_all(spark, base, f"{scratch}/plain").collect()]
    items = [r.asDict() for r in ingest.upsert_order_items(spark, base).collect()]
    orders = _repaired_orders(before, [r.asDict() for r in feed.scan_order_feed(spark, base).collect()])
    found = sync.repair_orders(spark, base, f"{scratch}/mended")
    assert_same_rows(_rows(found), [tuple(o[c] for c in schemas.ORDERS.fieldNames()) for o in orders.values()])
    by_uuid = defaultdict(list)
    for o in orders.values():
        if o["order_uuid"] is not None:
            by_uuid[o["order_uuid"]].append(o["order_id"])
    expected = [tuple((i | {"order_id": _repaired_item(i, orders, by_uuid)}).values()) for i in items]
    mended = sync.repair_item_orders(spark, base, f"{scratch}/mended")
    assert_same_rows(_rows(mended), expected)

    # Repairing again changes nothing, and the next load starts from the repaired tables.
    past = sync.sittings(spark, base, f"{scratch}/mended")
    assert len(past.done()) == 2
    assert_same_rows(_rows(sync.sync_all(spark, base, f"{scratch}/mended")), _rows(found))
    assert_same_rows(_rows(repairs.repair_orders(found, feed.scan_order_feed(spark, base))), _rows(found))
    assert_same_rows(_rows(repairs.repair_item_orders(mended, found)), expected)
    assert past.history("counters").count() == tables.ingest_runs(spark, base).count()


def test_doubles_and_loose_items(spark):
    orders = spark.createDataFrame(
        [("7", None, None, "S"), ("007", "u2", None, None), ("07", "u1", None, None), ("08", "u3", None, None), ("00", "u4", None, None), ("", "u4", None, "S"),
         ("09", "u5", "Complete", None), ("9", None, None, "S")], "order_id string, order_uuid string, status string, store_name string"
    ).selectExpr("*", "cast(null as timestamp) order_datetime", "cast(null as date) order_date")
    kept = repairs.drop_padded_doubles(orders)
    assert sorted((r[0], r[1] or "") for r in kept.collect()) == [("", "u4"), ("00", "u4"), ("08", "u3"), ("09", "u5"), ("7", "u1"), ("9", "")]
    items = spark.createDataFrame([("0007", None), ("0007", None), (None, "u3"), ("x", "u4"), (None, None), ("9", "u1"), ("009", "u1")], "order_id string, order_uuid string")
    found = [r[0] for r in repairs.repair_item_orders(items, kept).collect()]
    assert sorted(map(str, found)) == ["08", "7", "7", "9", "9", "None", "x"]
    assert repairs.repair_item_orders(items.limit(0), kept).count() == 0


def _summary(orders):
    groups = defaultdict(list)
    for o in orders.values():
        if o["status"] == "Complete":
            groups[o["order_date"], o["store_name"]].append(o["gross_sales"])
    return {g: (len(own), sum(v for v in own if v is not None) if any(v is not None for v in own) else None) for g, own in groups.items()}


def test_revenue_restatements(spark, base):
    orders = {r["order_id"]: r.asDict() for r in tables.stored_orders(spark, base).collect()}
    by_day = defaultdict(list)
    for r in _in_arrival_order(feed.scan_order_feed(spark, base).collect()):
        by_day[r["received_at"].date()].append(r.asDict())
    expected, known = [], _summary(orders)
    for day in sorted(by_day):
        for r in by_day[day]:
            orders[r["order_id"]] = orders.get(r["order_id"], r) | {c: r[c] for c in ("status", "gross_sales")}
        new = _summary(orders)
        for group in known.keys() | new.keys():
            old, now = known.get(group, (0, None)), new.get(group, (0, None))
            if old != now:
                expected.append((day, *group, old[0], now[0], old[1], now[1]))
        known = new
    assert_same_rows(_rows(reports.revenue_restatements(spark, base)), expected)
    current = {(r["order_date"], r["store_name"]): (r["total_orders"], r["gross_revenue"]) for r in reports.daily_summary_current(spark, base).collect()}
    assert current == known


def test_overdue_customers(spark, base):
    groups = {r["customer_id"]: r["group_id"] for r in reports.customer_identity_resolution(spark, base).collect()}
    master = {r["group_id"]: r for r in reports.customer_master(spark, base).collect()}
    days, latest = defaultdict(set), dt.date.min
    for o in reports.current_orders(spark, base).filter("status = 'Complete' and order_date is not null").collect():
        latest = max(latest, o["order_date"])
        if o["customer_id"] in groups:
            days[groups[o["customer_id"]]].add(o["order_date"])
    for k in (3, 0.5):
        expected = []
        for group, own in days.items():
            own = sorted(own)
            if len(own) >= 3 and (latest - own[-1]).days > k * (gap := statistics.median((b - a).days for a, b in zip(own, own[1:]))):
                m = master[group]
                expected.append((group, m["customer_name"], m["email"], m["phone"], own[-1], float(gap), (latest - own[-1]).days, m["gross"]))
        assert_same_rows(_rows(reports.overdue_customers(spark, base, k)), expected)


def test_no_orders_no_overdue_customers(spark, sf0001):
    customers, orders = tables.stored_customers(spark, sf0001), tables.stored_orders(spark, sf0001).limit(0)
    groups = customers.selectExpr("customer_id", "customer_id as group_id")
    assert customer_ops.overdue_customers(customer_ops.customer_master(groups, customers, orders), groups, orders).count() == 0


def test_run_window_leakage(spark, base):
    found = _rows(reports.run_window_leakage(spark, base))
    orders = {r["order_id"]: r for r in reports.current_orders(spark, base).collect()}
    store, owners = page_store.default_store(spark, base), defaultdict(set)
    for r in [*orders.values(), *store.read("pages").collect()]:
        if r["order_uuid"] is not None and r["order_id"] in orders:
            owners[r["order_uuid"]].add(r["order_id"])
    windows = {r["run_id"]: r for r in discovery.resolve_date_window(tables.both_deliveries(spark, base, "runs")).collect()}
    expected = []
    for run, uuid in {(r["run_id"], r["order_uuid"]) for r in store.read("matched").collect()}:
        w = windows[run]
        expected += [(run, uuid, o, orders[o]["order_date"], w["window_start"], w["window_end"]) for o in owners[uuid]
                     if orders[o]["order_date"] and not w["window_start"] <= orders[o]["order_date"] <= w["window_end"]]
    assert_same_rows(found, expected)
