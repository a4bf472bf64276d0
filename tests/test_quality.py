"""Quality checks, customer queries and table setup against plain Python versions."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest

from orderlake.operators import customers as customer_ops
from orderlake.operators import extraction, quality
from orderlake.plans import capture, feed as feed_plans, ingest, setup
from orderlake.plans.capture import capture_views
from orderlake.sources import tables
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def pages(spark, sf001):
    v = capture_views(spark, sf001)
    rows = v.pages.drop("items").collect()
    runs = {r["run_id"]: r["started_at"] for r in tables.ingest_runs(spark, sf001).collect()}
    return v, rows, runs


def _ordered(rows, runs):
    return sorted(rows, key=lambda r: (runs[r["run_id"]], r["run_id"], r["discovery_rank"]))


def test_create_tables_idempotent(spark, scratch, sf001):
    first = {r["name"]: tuple(r) for r in setup.create_tables(spark, scratch).collect()}
    assert set(first) == {"stored_orders", "stored_customers", "stored_items", "orders_enriched",
                          "daily_summary", "product_sales"}
    assert [first[n][2] for n in ("stored_orders", "stored_customers", "stored_items",
                                  "orders_enriched", "daily_summary", "product_sales")] == \
        [30, 5, 10, 32, 8, 10]
    assert all(v[3] == 0 for v in first.values())
    again = {r["name"]: tuple(r) for r in setup.create_tables(spark, scratch).collect()}
    assert again == first
    got = {r["name"]: r["row_count"] for r in setup.create_tables(spark, sf001).collect()}
    assert got["stored_orders"] == tables.stored_orders(spark, sf001).count()
    assert got["orders_enriched"] == got["stored_orders"]
    assert spark.sql("SELECT COUNT(*) FROM daily_summary").first()[0] == got["daily_summary"]


def test_uuid_conflicts_and_contact_changes(pages):
    v, rows, runs = pages
    by_uuid, by_oid = defaultdict(set), defaultdict(set)
    runs_u, runs_o = defaultdict(set), defaultdict(set)
    for r in rows:
        if r["order_id"] is not None:
            by_uuid[r["order_uuid"]].add(r["order_id"])
            by_oid[r["order_id"]].add(r["order_uuid"])
            runs_u[r["order_uuid"]].add(r["run_id"])
            runs_o[r["order_id"]].add(r["run_id"])
    expected = [("uuid", u, len(s), len(runs_u[u])) for u, s in by_uuid.items() if len(s) > 1]
    expected += [("order_id", o, len(s), len(runs_o[o])) for o, s in by_oid.items() if len(s) > 1]
    assert_same_rows([tuple(r) for r in quality.uuid_order_conflicts(v.pages).collect()], expected)

    last = {}
    expected = []
    for r in _ordered(rows, runs):
        if not r["customer_id"]:
            continue
        for field in ("email", "phone"):
            value = r[field]
            if value is None:
                continue
            key = (r["customer_id"], field)
            if key in last and last[key] != value:
                expected.append((r["customer_id"], field, r["run_id"], r["order_uuid"],
                                 last[key], value))
            last[key] = value
    got = customer_ops.contact_changes(v.pages, v.runs).collect()
    assert_same_rows([tuple(r) for r in got], expected)


def test_completeness_and_gate(spark, sf001, pages):
    v, rows, _ = pages
    per = defaultdict(lambda: [0] * 7)
    for r in rows:
        p = per[r["run_id"]]
        p[0] += 1
        p[1] += r["order_id"] is not None
        p[2] += r["customer_id"] is not None
        p[3] += r["email"] is not None
        p[4] += r["phone"] is not None
        p[5] += r["item_count"] > 0
        p[6] += r["item_count"]
    got = extraction.extraction_completeness(v.pages).collect()
    assert_same_rows([tuple(r) for r in got], [(k, *p) for k, p in per.items()])
    stats = ingest.run_stats(spark, sf001).collect()
    expected = [(r["run_id"], r["orders"], r["errors"], r["errors"] / (r["orders"] + r["errors"]))
                for r in stats if 2 * r["errors"] > r["orders"]]
    assert_same_rows([tuple(r) for r in ingest.run_failure_gate(spark, sf001).collect()], expected)


def test_new_and_known_customers(spark, sf001, pages):
    _, rows, runs = pages
    known = {r["customer_id"] for r in tables.stored_customers(spark, sf001).collect()
             if r["email"] is not None}
    first = {}
    for r in sorted(rows, key=lambda r: (r["run_id"], r["discovery_rank"])):
        if r["customer_id"] and r["customer_id"] not in known:
            first.setdefault((r["run_id"], r["customer_id"]), r)
    expected = [(k[0], k[1], r["discovery_rank"], r["customer_name"], r["phone"], r["email"])
                for k, r in first.items()]
    got = ingest.new_customers(spark, sf001).collect()
    assert_same_rows([tuple(r) for r in got], expected)
    rid = ingest.latest_run_id(spark, sf001)
    new_ids = {k[1] for k in first if k[0] == rid}
    expected = [(c, False) for c in known] + [(c, True) for c in new_ids - known]
    got = ingest.extend_known_customers(spark, sf001).collect()
    assert_same_rows([tuple(r) for r in got], expected)


def test_order_quality_reports(spark, sf001, pages):
    v, rows, _ = pages
    orders = feed_plans.current_orders(spark, sf001)
    o = orders.collect()
    items = ingest.current_tables(spark, sf001)["items"].collect()
    sums = defaultdict(lambda: [Decimal(0), None, 0])
    for i in items:
        if i["order_id"] is None:
            continue
        s = sums[i["order_id"]]
        s[2] += 1
        if i["item_total"] is not None:
            s[0] += i["item_total"]
        if i["qty"] is not None:
            s[1] = (s[1] or 0) + i["qty"]
    expected = []
    for r in o:
        if r["order_id"] not in sums:
            continue
        item_sum, unit_sum, _ = sums[r["order_id"]]
        if (r["order_items_total"] is None or r["order_items_total"] != item_sum
                or r["item_quantity"] is None or r["item_quantity"] != unit_sum):
            diff = None if r["order_items_total"] is None else r["order_items_total"] - item_sum
            expected.append((r["order_id"], r["order_items_total"], item_sum, r["item_quantity"],
                             unit_sum, diff))
    cur_items = ingest.current_tables(spark, sf001)["items"]
    got = quality.reconcile_item_totals(orders, cur_items).collect()
    assert_same_rows([tuple(r) for r in got], expected)

    paged = {r["order_id"] for r in rows if r["order_id"] is not None}
    cov = defaultdict(lambda: [0, 0])
    for r in o:
        m = r["order_date"].replace(day=1) if r["order_date"] is not None else None
        c = cov[(r["store_name"], m)]
        c[0] += 1
        c[1] += r["order_id"] in paged
    expected = [(s, m, n, w, n - w) for (s, m), (n, w) in cov.items()]
    got = quality.order_page_coverage(orders, v.pages).collect()
    assert_same_rows([tuple(r) for r in got], expected)

    valid = feed_plans.scan_order_feed(spark, sf001).collect()
    feed_count = defaultdict(int)
    for r in valid:
        feed_count[r["order_id"]] += 1
    expected = [(r["order_id"], r["order_uuid"], r["order_id"] in feed_count,
                 feed_count.get(r["order_id"], 0))
                for r in tables.stored_orders(spark, sf001).collect()
                if r["order_datetime"] is None and r["order_date"] is None
                and r["status"] is None and r["store_name"] is None]
    assert_same_rows([tuple(r) for r in feed_plans.stub_orders(spark, sf001).collect()], expected)
