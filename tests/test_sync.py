"""Sittings, the page store and published reports."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators import extraction, feed as feed_ops
from orderlake.plans import capture, ingest, page_store, sync
from orderlake.sources import tables
from tests.conftest import assert_same_rows


def _rows(df, drop=()):
    return [tuple(r) for r in df.drop(*drop).collect()]


def _one_by_one(spark, base):
    """The orders table after every event was applied to a dict of orders, one after another."""
    orders = {r["order_id"]: r.asDict() for r in tables.stored_orders(spark, base).collect()}
    valid, _ = feed_ops.scan_order_feed(tables.order_feed(spark, base))
    events = [((r["received_at"], 0, r["feed_file"], r["line_no"]), r.asDict()) for r in valid.distinct().collect()]
    starts = {r["run_id"]: r["started_at"] for r in tables.ingest_runs(spark, base).collect()}
    events += [((starts[r["run_id"]], 1, r["run_id"], r["discovery_rank"]), r.asDict()) for r in capture.parse_order_pages(spark, base).collect()]
    overwritten = ("status", "fulfillment_status", "fulfillment_status_reason", "gross_sales", "discount_total", "raw_data")
    for (at, kind, *_), event in sorted(events, key=lambda e: e[0]):
        key, uuid = event["order_id"], event["order_uuid"]
        if kind == 1 and not (key and uuid):
            continue
        if key not in orders:
            orders[key] = {c: event.get(c) if kind == 0 else None for c in schemas.ORDER_COLUMNS} | {"order_id": key, "order_uuid": uuid, "synced_at": at}
            continue
        if uuid is not None:
            orders[key]["order_uuid"] = uuid
        if kind == 0:
            orders[key] |= {c: event[c] for c in overwritten} | {"synced_at": at}
    return [tuple(o[c] for c in schemas.ORDERS.fieldNames()) for o in orders.values()]


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_one_sitting_equals_events_applied_one_by_one(spark, request, scratch, which):
    base = request.getfixturevalue(which)
    found = sync.sync_all(spark, base, scratch)
    assert_same_rows(_rows(found), _one_by_one(spark, base))
    whole = ingest.apply(spark, base)
    past = sync.sittings(spark, base, scratch)
    for name in ("customers", "items"):
        assert_same_rows(_rows(past.table(base, name)), _rows(whole[name]))
    assert_same_rows(_rows(past.history("counters")), _rows(whole["counters"]))


def test_several_sittings_equal_one(spark, sf0001, scratch):
    starts = sorted(r[0] for r in tables.ingest_runs(spark, sf0001).select("started_at").collect())
    store = f"{scratch}/pages"
    for until in (starts[0], starts[len(starts) // 2], None, None):
        found = sync.sync_all(spark, sf0001, f"{scratch}/three", until, store)
    past = sync.sittings(spark, sf0001, f"{scratch}/three")
    assert len(past.done()) == 3  # nothing was new in the fourth
    once = sync.sync_all(spark, sf0001, f"{scratch}/one", store_dir=store)
    assert_same_rows(_rows(found), _rows(once))
    one = sync.sittings(spark, sf0001, f"{scratch}/one")
    for name in ("customers", "items"):
        assert_same_rows(_rows(past.table(sf0001, name)), _rows(one.table(sf0001, name)))
    for name in ("counters", "feed_quarantine", "page_quarantine"):
        assert_same_rows(_rows(past.history(name)), _rows(one.history(name)))


def test_loading_and_repair_type_the_exports_once(spark, scratch, monkeypatch):
    at = dt.datetime(2024, 5, 1, 12)
    rows = {"order_feed": [{"feed_file": "a", "line_no": k, "received_at": at, "order_id": str(k), "item_quantity": q} for k, q in enumerate("12x")]}
    for name in ("order_feed", "ingest_runs", "list_pages", "detail_pages"):
        spark.createDataFrame(rows.get(name, []), schemas.TABLE_SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    typed, type_feed = [], feed_ops.type_feed
    monkeypatch.setattr(feed_ops, "type_feed", lambda feed: typed.append(feed) or type_feed(feed))
    found = sync.repair_orders(spark, scratch, f"{scratch}/out")
    assert sorted((r["order_id"], r["item_quantity"]) for r in found.collect()) == [("0", 1), ("1", 2)]
    assert len(typed) == 1
    assert [r["line_no"] for r in sync.sittings(spark, scratch, f"{scratch}/out").history("feed_quarantine").collect()] == [2]


def test_page_store_parses_no_page_twice(spark, sf0001, scratch, monkeypatch):
    parsed = []
    parse = extraction.parsed_captures
    monkeypatch.setattr(extraction, "parsed_captures", lambda pages: parsed.append(sorted(r[0] for r in pages.select("run_id").distinct().collect())) or parse(pages))
    first = _rows(page_store.parsed_page_store(spark, sf0001, scratch))
    runs = [sorted(r[0] for r in tables.read_table(spark, sf0001, f"{d}detail_pages").select("run_id").distinct().collect()) for d in ("", "later_")]
    assert parsed == runs
    assert_same_rows(_rows(page_store.parsed_page_store(spark, sf0001, scratch)), first)
    assert parsed == runs
    plain = capture.parse_order_pages(spark, sf0001)
    own = page_store.parsed_page_store(spark, sf0001, scratch).join(tables.ingest_runs(spark, sf0001).select("run_id"), "run_id", "left_semi")
    assert_same_rows(_rows(own.select(plain.columns)), _rows(plain))
    items = own.select("capture_id", F.inline("items")).select("capture_id", "item_pos", "product_name", "qty", "item_total").distinct()
    assert items.count() > 0 and own.filter("items is null or size(items) <> item_count").count() == 0


def test_one_run_parses_only_its_pages(spark, sf0001, scratch, monkeypatch):
    parsed = []
    parse = extraction.parsed_captures
    monkeypatch.setattr(extraction, "parsed_captures", lambda pages: parsed.append({r[0] for r in pages.select("run_id").distinct().collect()}) or parse(pages))
    run = ingest.latest_run_id(spark, sf0001)
    first = _rows(ingest.ingest_run(spark, sf0001, run, f"{scratch}/a", store_dir=f"{scratch}/pages"))
    assert parsed == [{run}]
    assert _rows(ingest.ingest_run(spark, sf0001, run, f"{scratch}/b", store_dir=f"{scratch}/pages")) == first and len(parsed) == 1
    assert_same_rows(first, _rows(ingest.apply(spark, sf0001, run)["counters"]))


def test_reports_are_replaced_and_readable_elsewhere(spark, sf0001, scratch):
    first = _rows(sync.publish_reports(spark, sf0001, scratch, database="published"))
    spark.sql("DROP TABLE published.daily_summary")  # as in a session whose catalog lacks it
    assert _rows(sync.publish_reports(spark, sf0001, scratch, database="published")) == first
    assert [r[0] for r in first] == ["orders_enriched", "daily_summary", "product_sales"]
    folder = spark.sql("DESCRIBE DATABASE published").filter("info_name = 'Location'").first()["info_value"].removeprefix("file:")
    read = "import pyarrow.parquet as p, sys; print([p.read_table(f'{sys.argv[1]}/{n}').num_rows for n in ('orders_enriched', 'daily_summary', 'product_sales')])"
    # Another process, which knows nothing of this session.
    out = subprocess.run([sys.executable, "-c", read, folder], capture_output=True, text=True, check=True, cwd=os.path.dirname(folder))
    assert out.stdout.strip() == str([r[1] for r in first])
