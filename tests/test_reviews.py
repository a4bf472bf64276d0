"""Review lists and control reports against plain Python."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import Counter, defaultdict

import pytest

from orderlake import schemas
from orderlake.plans import capture, feed, page_store, reports
from orderlake.sources import tables
from tests.conftest import assert_same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(params=["sf0001", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


def test_store_daily_anomalies(spark, sf001):
    gross, days = defaultdict(float), defaultdict(set)
    for r in reports.current_orders(spark, sf001).filter("status = 'Complete' and order_date is not null").collect():
        gross[r["store_name"], r["order_date"]] += float(r["gross_sales"] or 0)
        days[r["store_name"]].add(r["order_date"])
    expected = []
    for store, own in days.items():
        every = [min(own) + dt.timedelta(k) for k in range((max(own) - min(own)).days + 1)]
        for weekday in range(7):
            values = {d: gross[store, d] for d in every if d.weekday() == weekday}
            if values and (spread := statistics.pstdev(values.values())) > 1e-9:
                mean = statistics.fmean(values.values())
                expected += [(store, d, v, mean, (v - mean) / spread) for d, v in values.items() if abs(v - mean) > 3 * spread]
    assert_same_rows(_rows(reports.store_daily_anomalies(spark, sf001)), expected)
    assert expected


def test_low_days_count_too(spark):
    from orderlake.operators.analytics import store_daily_anomalies

    monday = dt.date(2026, 1, 5)
    rows = [("S", "Complete", monday + dt.timedelta(7 * k), 100 if k != 9 else 1) for k in range(20)] + [(None, "Complete", monday, 5)]
    found = _rows(store_daily_anomalies(spark.createDataFrame(rows, "store_name string, status string, order_date date, gross_sales int")
                                        .selectExpr("*", "cast(gross_sales as decimal(10,2)) amount").drop("gross_sales").withColumnRenamed("amount", "gross_sales")))
    assert [(r[0], r[1]) for r in found] == [("S", monday + dt.timedelta(63))] and found[0][4] < -4


def test_frozen_column_drift(spark, base):
    newest = {}
    for r in feed.scan_order_feed(spark, base).collect():
        at = (r["received_at"], r["feed_file"], r["line_no"])
        if r["order_id"] not in newest or at > newest[r["order_id"]][0]:
            newest[r["order_id"]] = at, r
    pairs = [(o, newest[o["order_id"]][1]) for o in tables.stored_orders(spark, base).collect() if o["order_id"] in newest]
    updated = {"order_id", "order_uuid", "status", "fulfillment_status", "fulfillment_status_reason", "gross_sales", "discount_total", "raw_data"}
    expected = []
    for c in schemas.ORDER_COLUMNS:
        if c not in updated:
            kinds = Counter((o[c] is None, n[c] is None) if o[c] is None or n[c] is None else o[c] != n[c] for o, n in pairs)
            expected.append((c, len(pairs), kinds[True, False], kinds[True], kinds[False, True]))
    assert len(expected) == 21
    assert_same_rows(_rows(reports.frozen_column_drift(spark, base)), expected)


def test_customer_master(spark, base):
    groups = {r["customer_id"]: r["group_id"] for r in reports.customer_identity_resolution(spark, base).collect()}
    members, bought = defaultdict(list), defaultdict(list)
    for c in reports.current_customers(spark, base).collect():
        members[groups[c["customer_id"]]].append(c)
    for o in reports.current_orders(spark, base).filter("status = 'Complete'").collect():
        if o["customer_id"] in groups:
            bought[groups[o["customer_id"]]].append(o)
    expected = []
    for group, own in members.items():
        own.sort(key=lambda c: c["customer_id"])
        own.sort(key=lambda c: c["synced_at"], reverse=True)
        contacts = [next((c[f] for c in own if c[f] and c[f].strip()), None) for f in ("customer_name", "email", "phone")]
        amounts = [o["gross_sales"] for o in bought[group] if o["gross_sales"] is not None]
        dates = [o["order_date"] for o in bought[group] if o["order_date"]]
        expected.append((group, len(own), *contacts, len(bought[group]), sum(amounts) if amounts else None, min(dates, default=None), max(dates, default=None)))
    assert_same_rows(_rows(reports.customer_master(spark, base)), expected)


def test_pages_that_no_run_read(spark, base):
    runs = {r["run_id"]: r for r in tables.both_deliveries(spark, base, "runs").collect()}
    page_store.parsed_page_store(spark, base)
    store = page_store.default_store(spark, base)
    tried, listed = defaultdict(list), defaultdict(list)
    for r in store.read("matched").collect():
        tried[r["order_uuid"]].append(((runs[r["run_id"]]["started_at"], r["run_id"]), r["status"]))
    from orderlake.operators import discovery
    for r in discovery.distinct_order_uuids(discovery.extract_order_links(tables.both_deliveries(spark, base, "list_pages"))).collect():
        if r["run_id"] in runs:
            listed[r["order_uuid"]].append((runs[r["run_id"]]["started_at"], r["run_id"]))
    expected = [(u, max(tried[u])[1] if tried[u] else "over cap", len(tried[u]), max(at)[1])
                for u, at in listed.items() if all(status != "ok" for _, status in tried[u])]
    assert_same_rows(_rows(capture.recapture_worklist(spark, base)), expected)


def test_orders_that_no_page_reached(spark, base):
    found = _rows(reports.run_window_orders_missing_pages(spark, base))
    orders = reports.current_orders(spark, base).select("order_id", "order_uuid", "order_date").collect()
    store = page_store.default_store(spark, base)
    uuids, capped = defaultdict(set), defaultdict(set)
    for o in [*orders, *store.read("pages").select("order_id", "order_uuid").collect()]:
        uuids[o["order_id"]].add(o["order_uuid"])
    for r in store.read("matched").collect():
        capped[r["run_id"]].add(r["order_uuid"])
    from orderlake.operators import discovery
    expected = [(w["run_id"], o["order_id"], o["order_date"], len(capped[w["run_id"]]) == w["cap"])
                for w in discovery.resolve_date_window(tables.both_deliveries(spark, base, "runs")).collect() for o in orders
                if o["order_date"] and w["window_start"] <= o["order_date"] <= w["window_end"] and not uuids[o["order_id"]] & capped[w["run_id"]]]
    assert_same_rows(found, expected)
    assert expected


def test_export_load_report_adds_up(spark, base, scratch):
    report = feed.export_load_report(spark, base).collect()
    loaded = feed.load_order_feed_csv(spark, base, scratch)
    refused = {r["file_id"]: r["missing_columns"].split(", ") for r in spark.read.parquet(f"{scratch}/refused").collect()}
    rejected = Counter(r["file_name"] for r in spark.read.parquet(f"{scratch}/quarantine").collect())
    assert {r["file_id"] for r in report} == {r["file_id"] for r in tables.export_files(spark, base).collect()}
    assert sum(r["new_orders"] for r in report) == loaded.count() - tables.stored_orders(spark, base).count()
    for r in report:
        assert r["accepted"] == (r["file_id"] not in refused) and r["missing_columns"] == sorted(refused.get(r["file_id"], []))
        assert r["rejected"] == (rejected[r["file_name"]] if r["accepted"] else r["records"]) and r["new_orders"] <= r["records"] - r["rejected"]
