"""Forecast and segmentation, checked against their purpose on small built inputs.

Stores, customers and amounts below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderlake import schemas
from orderlake.operators import modeling


def _order(oid, day, store, gross, customer="c1", status="Complete"):
    row = {c: None for c in schemas.ORDERS.fieldNames()}
    row.update(order_id=oid, order_date=day, store_name=store, gross_sales=gross,
               customer_id=customer, status=status, synced_at=dt.datetime(2026, 1, 1))
    return tuple(row[c] for c in schemas.ORDERS.fieldNames())


def test_forecast_repeats_a_steady_weekly_pattern(spark):
    start = dt.date(2026, 1, 5)  # a Monday
    rows = []
    for i in range(56):
        day = start + dt.timedelta(days=i)
        amount = Decimal(100 + 10 * day.weekday())
        rows.append(_order(f"a{i}", day, "North", amount))
        if day.weekday() < 5:
            rows.append(_order(f"b{i}", day, None, Decimal("5.00")))  # a store with no name
    rows.append(_order("x", start, "North", Decimal("999"), status="Canceled"))
    orders = spark.createDataFrame(rows, schemas.ORDERS)
    got = modeling.store_revenue_forecast(orders, horizon_days=14).collect()
    north = sorted((r for r in got if r["store_name"] == "North"), key=lambda r: r["horizon"])
    assert len(north) == 14 and [r["horizon"] for r in north] == list(range(1, 15))
    for r in north:
        assert abs(r["forecast_gross"] - (100 + 10 * r["forecast_date"].weekday())) < 1e-9
    unnamed = [r for r in got if r["store_name"] is None]
    assert len(unnamed) == 14
    weekend = [r["forecast_gross"] for r in unnamed if r["forecast_date"].weekday() >= 5]
    assert weekend and all(v == 0.0 for v in weekend)


def test_segments_separate_distinct_customer_groups(spark):
    rows, n = [], 0
    day0 = dt.date(2026, 6, 1)
    for c in range(12):
        for k in range(20):  # frequent, recent, high spend
            n += 1
            rows.append(_order(f"o{n}", day0 - dt.timedelta(days=k), "North", Decimal("300"), f"vip{c}"))
    for c in range(12):  # one small, old order each
        n += 1
        rows.append(_order(f"o{n}", day0 - dt.timedelta(days=300), "North", Decimal("5"), f"rare{c}"))
    orders = spark.createDataFrame(rows, schemas.ORDERS)
    items = spark.createDataFrame([], schemas.ITEMS)
    got = {r["customer_id"]: r for r in modeling.customer_segments(orders, items, k=2).collect()}
    assert len(got) == 24
    vip = {got[f"vip{c}"]["segment"] for c in range(12)}
    rare = {got[f"rare{c}"]["segment"] for c in range(12)}
    assert len(vip) == 1 and len(rare) == 1 and vip != rare
    again = {r["customer_id"]: r["segment"]
             for r in modeling.customer_segments(orders, items, k=2).collect()}
    assert again == {k: v["segment"] for k, v in got.items()}


def test_forecast_uses_all_history_and_the_mean_of_unseen_weekdays(spark):
    last = dt.date(2026, 6, 1)
    recent = [_order(f"r{i}", last - dt.timedelta(days=i), "North", Decimal("100")) for i in range(56)]
    old = [_order(f"o{i}", last - dt.timedelta(days=i), "North", Decimal("900")) for i in range(70, 140)]
    short = [_order(f"s{i}", last - dt.timedelta(days=i), "South", Decimal("100")) for i in range(2)]
    first = modeling.store_revenue_forecast(spark.createDataFrame(recent, schemas.ORDERS), 7).collect()
    both = modeling.store_revenue_forecast(spark.createDataFrame(recent + old + short, schemas.ORDERS), 7).collect()
    assert all(abs(r["forecast_gross"] - 100) < 1e-9 for r in first)
    assert all(r["forecast_gross"] > 150 for r in both if r["store_name"] == "North")
    assert all(abs(r["forecast_gross"] - 100) < 1e-9 for r in both if r["store_name"] == "South")
