"""Set-based merges equal applying the batch rows one by one (a brute-force model)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators import merges
from tests.conftest import assert_same_rows

T0 = dt.datetime(2026, 1, 1)
RUN_TS = dt.datetime(2026, 2, 1)
STATUSES = ["Pending", "Complete", None, "complete"]


def _order(rng, key, with_values=True):
    row = {c: None for c in schemas.ORDER_COLUMNS}
    row["order_id"] = key
    if with_values:
        row.update(order_uuid=rng.choice([None, f"u{rng.randint(0, 3)}"]),
                   order_date=rng.choice([None, dt.date(2026, 1, rng.randint(1, 28))]),
                   status=rng.choice(STATUSES), store_name=rng.choice([None, "North", "South"]),
                   gross_sales=rng.choice([None, Decimal(rng.randint(0, 999)) / 10]),
                   discount_total=rng.choice([None, Decimal("1.00")]),
                   raw_data=rng.choice([None, "{}", '{"a":1}']),
                   customer_id=rng.choice([None, "0000001", "17"]))
    return row


def _model_orders(target, batch):
    t = {r["order_id"]: dict(r) for r in target}
    for r in batch:
        k = r["order_id"]
        if k not in t:
            t[k] = {c: r[c] for c in schemas.ORDER_COLUMNS} | {"synced_at": RUN_TS}
        else:
            for c in merges.ORDER_OVERWRITE:
                t[k][c] = r[c]
            if r["order_uuid"] is not None:
                t[k]["order_uuid"] = r["order_uuid"]
            t[k]["synced_at"] = RUN_TS
    return list(t.values())


@pytest.mark.parametrize("seed", range(4))
def test_upsert_orders_matches_row_by_row(spark, seed):
    rng = random.Random(seed)
    target = [dict(_order(rng, str(k), rng.random() < 0.8), synced_at=T0) for k in range(0, 12, 2)]
    batch = []
    for i in range(30):
        r = _order(rng, rng.choice([str(k) for k in range(12)] + [""]))
        r.update(received_at=T0 + dt.timedelta(hours=rng.randint(0, 5)), feed_file="f1",
                 line_no=i)
        batch.append(r)
        if rng.random() < 0.2:
            batch.append(dict(r))  # an identical re-delivered row
    batch.sort(key=lambda r: (r["received_at"], r["feed_file"], r["line_no"]))
    tdf = spark.createDataFrame([tuple(r[c] for c in schemas.ORDERS.fieldNames()) for r in target],
                                schemas.ORDERS)
    bdf = spark.createDataFrame(
        [tuple(r[c] for c in schemas.FEED_TYPED.fieldNames()) for r in batch], schemas.FEED_TYPED)
    got = merges.upsert_orders(tdf, bdf, RUN_TS).collect()
    expected = [tuple(r[c] for c in schemas.ORDERS.fieldNames()) for r in _model_orders(target, batch)]
    assert_same_rows([tuple(r) for r in got], expected)


def test_upsert_orders_keeps_stub_columns(spark):
    stub = {c: None for c in schemas.ORDERS.fieldNames()} | {"order_id": "1", "order_uuid": "u1",
                                                             "synced_at": T0}
    row = _order(random.Random(1), "1") | {"status": "Complete", "store_name": "North",
                                           "order_date": dt.date(2026, 4, 1), "order_uuid": None,
                                           "received_at": T0, "feed_file": "f", "line_no": 2}
    tdf = spark.createDataFrame([tuple(stub[c] for c in schemas.ORDERS.fieldNames())], schemas.ORDERS)
    bdf = spark.createDataFrame([tuple(row[c] for c in schemas.FEED_TYPED.fieldNames())],
                                schemas.FEED_TYPED)
    out = merges.upsert_orders(tdf, bdf, RUN_TS).first()
    assert (out["status"], out["store_name"], out["order_date"], out["order_uuid"]) == \
        ("Complete", None, None, "u1")


CUST = "customer_id string, customer_name string, email string, phone string, " \
       "run_ts timestamp, seq int"


def _model_customers(target, batch):
    t = {r[0]: list(r) for r in target}
    for cid, name, email, phone, ts, _ in batch:
        if not cid:
            continue
        if cid not in t:
            t[cid] = [cid, name, email, phone, ts]
        else:
            row = t[cid]
            for i, v in ((1, name), (2, email), (3, phone)):
                if v is not None:
                    row[i] = v
            row[4] = ts
    return [tuple(v) for v in t.values()]


@pytest.mark.parametrize("seed", range(4))
def test_upsert_customers_matches_row_by_row(spark, seed):
    rng = random.Random(seed)
    pick = rng.choice
    target = [(str(k), pick(["Sam", "", None]), pick([None, "", "a@x.test"]), pick([None, "1"]), T0)
              for k in range(0, 8, 2)]
    batch = [(pick([str(k) for k in range(8)] + ["", None]), pick(["Ann", "", None]),
              pick([None, "b@x.test", ""]), pick([None, "2", "3"]),
              T0 + dt.timedelta(days=i), i) for i in range(25)]
    tdf = spark.createDataFrame(target, schemas.CUSTOMERS)
    bdf = spark.createDataFrame(batch, CUST)
    got = merges.upsert_customers(tdf, bdf, ("seq",)).collect()
    assert_same_rows([tuple(r) for r in got], _model_customers(target, batch))


ITEM_BATCH = ("order_uuid string, order_id string, product_name string, brand string, "
              "category string, weight string, unit_price decimal(10,2), qty int, "
              "item_total decimal(10,2), run_ts timestamp, seq int")


def _model_items(target, batch):
    rows = [list(r) for r in target]
    for r in batch:
        uuid, oid, name, brand, cat, weight, price, qty, total, ts, _ = r
        match = None
        if uuid is not None and name is not None and qty is not None:
            for row in rows:
                if (row[0], row[2], row[7]) == (uuid, name, qty):
                    match = row
                    break
        if match is None:
            rows.append([uuid, oid, name, brand, cat, weight, price, qty, total, ts])
        else:
            match[3], match[4], match[6], match[8], match[9] = brand, cat, price, total, ts
    return [tuple(r) for r in rows]


@pytest.mark.parametrize("seed", range(4))
def test_upsert_order_items_matches_row_by_row(spark, seed):
    rng = random.Random(seed)
    pick = rng.choice
    target = [("u1", "1", "Tea", "Acme", "Drinks", "1 g", Decimal("10.00"), 2, Decimal("20.00"), T0),
              ("u1", "1", "Tea", "Acme", "Drinks", "1 g", Decimal("10.00"), None, None, T0),
              ("u2", None, "Mug", None, "", None, Decimal("0.00"), 1, Decimal("0.00"), T0)]
    batch = [(pick(["u1", "u2", None]), pick(["1", None]), pick(["Tea", "Mug", None]),
              pick(["Acme", None]), pick(["Drinks", ""]), pick(["1 g", "2 g", None]),
              pick([Decimal("9.00"), None]), pick([1, 2, 3, None]), pick([Decimal("9.00"), None]),
              T0 + dt.timedelta(days=i), i) for i in range(25)]
    tdf = spark.createDataFrame(target, schemas.ITEMS)
    bdf = spark.createDataFrame(batch, ITEM_BATCH)
    got = merges.upsert_order_items(tdf, bdf, ("seq",)).collect()
    assert_same_rows([tuple(r) for r in got], _model_items(target, batch))


def test_upsert_order_uuid(spark):
    target = [tuple({"order_id": "1", "order_uuid": "u0", "status": "Complete",
                     "synced_at": T0}.get(c) for c in schemas.ORDERS.fieldNames())]
    batch = [("1", "u1", RUN_TS, 1), ("2", "u2", RUN_TS, 2), ("2", "u3", RUN_TS + dt.timedelta(1), 3),
             ("", "u4", RUN_TS, 4), ("3", None, RUN_TS, 5)]
    tdf = spark.createDataFrame(target, schemas.ORDERS)
    bdf = spark.createDataFrame(batch, "order_id string, order_uuid string, run_ts timestamp, seq int")
    got = {r["order_id"]: r for r in merges.upsert_order_uuid(tdf, bdf, ("seq",)).collect()}
    assert set(got) == {"1", "2"}
    assert (got["1"]["order_uuid"], got["1"]["status"], got["1"]["synced_at"]) == ("u1", "Complete", T0)
    assert (got["2"]["order_uuid"], got["2"]["synced_at"]) == ("u3", RUN_TS)


def test_merge_result_does_not_depend_on_partitioning(spark):
    rng = random.Random(9)
    batch = [(str(rng.randint(0, 30)), f"n{i}", None, str(i), T0 + dt.timedelta(minutes=i), i)
             for i in range(200)]
    empty = spark.createDataFrame([], schemas.CUSTOMERS)
    a = merges.upsert_customers(empty, spark.createDataFrame(batch, CUST), ("seq",)).collect()
    b = merges.upsert_customers(empty, spark.createDataFrame(batch, CUST).repartition(7, F.rand(3)),
                                ("seq",)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_loading_twice_changes_only_sync_time(spark, sf001):
    from orderlake.operators import feed as feed_ops
    from orderlake.sources import tables

    stored = tables.stored_orders(spark, sf001)
    valid, _ = feed_ops.scan_order_feed(tables.order_feed(spark, sf001))
    once = merges.upsert_orders(stored, valid, RUN_TS)
    once = spark.createDataFrame(once.collect(), schemas.ORDERS)
    later = RUN_TS + dt.timedelta(days=1)
    twice = merges.upsert_orders(once, valid, later)
    cols = [c for c in schemas.ORDERS.fieldNames() if c != "synced_at"]
    assert_same_rows([tuple(r) for r in twice.select(cols).collect()],
                     [tuple(r) for r in once.select(cols).collect()])
    keys = {r[0] for r in valid.select("order_id").distinct().collect()}
    for r in twice.collect():
        assert (r["synced_at"] == later) == (r["order_id"] in keys)
    empty = merges.upsert_orders(once, valid.limit(0), later)
    assert_same_rows([tuple(r) for r in empty.collect()], [tuple(r) for r in once.collect()])


def test_order_folds_sort_no_input_split(spark):
    """Rows are shuffled before they are folded: a sort of a whole input split may not fit in memory."""
    rows = spark.createDataFrame([], schemas.ORDERS).withColumns({"received_at": F.col("synced_at"), "feed_file": F.lit("f"), "line_no": F.lit(1)})
    plan = merges.fold_orders(rows)._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.rindex("Exchange"):]
    assert plan.count("Exchange") == 1 and "Aggregate" not in below and "Sort" not in below
