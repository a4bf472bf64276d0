"""Export typing, quarantine, JSON checks and status history.

The export rows below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from orderlake import schemas
from orderlake.operators import feed as feed_ops
from orderlake.plans import feed as feed_plans
from orderlake.sources import tables
from tests.conftest import assert_same_rows

T0 = dt.datetime(2026, 3, 1, 6, 0)


def _row(line, **values):
    base = {c: None for c in schemas.FEED_TEXT.fieldNames()}
    base.update(feed_file="f.csv", line_no=line, received_at=T0, order_id=str(line))
    base.update(values)
    return tuple(base[c] for c in schemas.FEED_TEXT.fieldNames())


CASES = [
    (_row(2, order_datetime="2026-03-01 10:00:00", order_date="2026-03-01", item_quantity="3",
          gross_sales="12.345", raw_data='{"a": 1}'), None),
    (_row(3, order_datetime="2026-03-01T10:00:00Z", gross_sales="-0.005", order_id=""), None),
    (_row(4, order_datetime="2026-03-01T10:00:00+02:00", raw_data=' {"a":1,"a":2} '), None),
    (_row(5, order_id=None), "order_id missing"),
    (_row(6, order_datetime="not recorded"), "bad order_datetime"),
    (_row(7, order_date="31/13/2026"), "bad order_date"),
    (_row(8, order_date="2026-02-30"), "bad order_date"),
    (_row(9, item_quantity="2.0"), "bad item_quantity"),
    (_row(10, item_quantity="99999999999"), "bad item_quantity"),
    (_row(11, gross_sales="N/A"), "bad gross_sales"),
    (_row(12, excise_tax=""), "bad excise_tax"),
    (_row(13, sales_tax="99999999.995"), "bad sales_tax"),
    (_row(14, raw_data='{"a":'), "bad raw_data"),
    (_row(15, raw_data="NaN"), "bad raw_data"),
    (_row(16, order_datetime="2026-03-01", gross_sales="1e3"), "bad order_datetime; bad gross_sales"),
]


def test_scan_rules(spark):
    df = spark.createDataFrame([c[0] for c in CASES], schemas.FEED_TEXT)
    typed = {r["line_no"]: r for r in feed_ops.type_feed(df).collect()}
    for row, reason in CASES:
        assert typed[row[1]]["reject_reason"] == reason, row
    r2 = typed[2]
    assert r2["order_datetime"] == dt.datetime(2026, 3, 1, 10, 0)
    assert r2["order_date"] == dt.date(2026, 3, 1) and r2["item_quantity"] == 3
    assert r2["gross_sales"] == Decimal("12.35")
    assert typed[3]["gross_sales"] == Decimal("-0.01")
    assert typed[4]["order_datetime"] == dt.datetime(2026, 3, 1, 8, 0)
    valid, rejects = feed_ops.scan_order_feed(df)
    assert valid.count() == 3
    assert rejects.columns == ["feed_file", "line_no", "reason"]


@pytest.mark.parametrize("text,expected", [
    ('{"a":1}', (True, False, 1)), (' {"a":1,"a":2} ', (True, True, 1)),
    ('{"a":{"b":1,"b":2},"c":3}', (True, True, 2)), ("[1,2]", (True, False, None)),
    ('"s"', (True, False, None)), ("NaN", (False, False, None)), ('{"a":', (False, False, None)),
    ("", (False, False, None)), ("null", (True, False, None)), ("{} {}", (False, False, None)),
])
def test_json_profile(text, expected):
    assert feed_ops.json_profile(text) == expected


def test_validate_raw_json_agrees_with_scan(spark, sf001):
    feed = tables.order_feed(spark, sf001)
    prof = {(r["feed_file"], r["line_no"]): r["valid"]
            for r in feed_ops.validate_raw_json(feed).collect()}
    typed = feed_ops.type_feed(feed).filter("raw_data IS NOT NULL").collect()
    for r in typed:
        bad = r["reject_reason"] is not None and "bad raw_data" in r["reject_reason"]
        assert prof[(r["feed_file"], r["line_no"])] == (not bad)


def test_status_history_brute_force(spark, sf001):
    valid = feed_plans.scan_order_feed(spark, sf001)
    rows = sorted({(r["order_id"], r["status"], r["received_at"], r["feed_file"], r["line_no"])
                   for r in valid.collect()}, key=lambda x: (x[0], x[2], x[3], x[4]))
    by_order = defaultdict(list)
    for r in rows:
        by_order[r[0]].append(r)
    expected = []
    for oid, rs in by_order.items():
        versions = []
        for r in rs:
            if not versions or versions[-1][1] != r[1]:
                versions.append((oid, r[1], r[2]))
        for i, (o, s, start) in enumerate(versions):
            end = versions[i + 1][2] if i + 1 < len(versions) else None
            expected.append((o, i + 1, s, start, end, end is None))
    got = feed_ops.order_status_history(valid).collect()
    assert_same_rows([tuple(r) for r in got], expected)
